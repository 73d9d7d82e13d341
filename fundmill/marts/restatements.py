"""Ownership restatements: point-in-time values compared with current values.

An ownership pair's share on a date comes from its active stake with the latest effective date. All queries use
the bitemporal history in :mod:`fundmill.plans.ownership_history`, so later deliveries never change
point-in-time results.
"""

from collections.abc import Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from fundmill.commands import command
from fundmill.defaults import QUARTER_ENDS
from fundmill.functions.dates import end_of_utc_day
from fundmill.functions.sql import literal
from fundmill.operators.bitemporal import (
    IS_CURRENT_VERSION,
    bitemporal_join,
    known_at,
    get_latest_values_by_view,
)
from fundmill.operators.timelines import in_force_on
from fundmill.plans.load import Load
from fundmill.plans.ownership_history import (
    OWNERSHIP_HISTORY,
    OWNERSHIP_PAIR_KEYS,
    update_ownership_history,
)
from fundmill.plans.silver import ENTITY, PORTFOLIO, TRANSACTION
from fundmill.sources.raw import delivered
from fundmill.warehouse.store import Warehouse


def get_shares_as_of(
    history: DataFrame, report_dates: Sequence[date], views: Mapping[str, str]
) -> DataFrame:
    """Return each view's share per ownership pair and ``report_date``, omitting rows that match no view."""
    dates_array = f"CAST(array({', '.join(map(literal, sorted(set(report_dates))))}) AS ARRAY<DATE>)"
    active_versions = history.selectExpr(
        "*",
        f"explode(filter({dates_array}, day -> {in_force_on('day')})) AS report_date",
    )
    visible_versions = active_versions.where(
        " OR ".join(f"({predicate})" for predicate in views.values())
    )
    return get_latest_values_by_view(
        visible_versions, [*OWNERSHIP_PAIR_KEYS, "report_date"], "ownership_pct", views
    )


@command
def ownership_on(
    spark: SparkSession, warehouse_dir: str, day: date, known: datetime | None = None
) -> DataFrame:
    """List the shares effective on ``day`` from the stored history, as of system time ``known`` (default: now)."""
    view = IS_CURRENT_VERSION if known is None else known_at(literal(known))
    return get_shares_as_of(
        Warehouse(spark, warehouse_dir).read(OWNERSHIP_HISTORY),
        [day],
        {"ownership_pct": view},
    )


@command
def ownership_as_known(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str | None = None,
    since: datetime | None = None,
    batch_id: str | None = None,
    report_dates: Sequence[date] = QUARTER_ENDS,
) -> DataFrame:
    """Load deliveries into the ownership history, and compare as-reported and current shares per report date."""
    history = update_ownership_history(
        Load.between(spark, raw_dir, warehouse_dir), delivered(since, None, batch_id)
    )
    views = {
        "reported_pct": known_at(end_of_utc_day("report_date")),
        "current_pct": IS_CURRENT_VERSION,
    }
    return get_shares_as_of(history, report_dates, views).selectExpr(
        "*", "NOT reported_pct <=> current_pct AS is_restated"
    )


@command
def trades_on_restated_stakes(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """List the transactions whose portfolio's stake in the entity was restated after they were ingested.

    ``booked_pct`` is the share on the business date as known at ingestion time, and ``current_pct`` is
    the same share as known now. ``raw_dir`` is only read for tables missing from the warehouse.
    """
    load = Load.between(spark, raw_dir, warehouse_dir)
    warehouse = load.warehouse
    join_keys = (PORTFOLIO.key, ENTITY.key)
    history = (
        warehouse.read(OWNERSHIP_HISTORY)
        if warehouse.has(OWNERSHIP_HISTORY)
        else update_ownership_history(load)
    )
    ownership = history.where("bridge = 'PORTFOLIO_ENTITY'").withColumnsRenamed(
        dict(zip(OWNERSHIP_PAIR_KEYS[1:], join_keys, strict=True))
    )
    has_transactions = warehouse.has(TRANSACTION.name)
    trades = (
        warehouse.read_with_archive(TRANSACTION.name)
        if has_transactions
        else load.read_silver(TRANSACTION)
    )
    trades = trades.selectExpr(
        TRANSACTION.key, *join_keys, "as_of_date", "_ingested_at AS booked_at"
    )
    views = {"booked_pct": known_at("booked_at"), "current_pct": IS_CURRENT_VERSION}
    shares = bitemporal_join(
        trades, ownership, join_keys, "as_of_date", "ownership_pct", views
    )
    return shares.where("NOT booked_pct <=> current_pct")

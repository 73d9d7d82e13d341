"""Preview the impact of a transaction delivery on closed accounting periods.

A correction does not include the original booking date, so the stored version must be looked up by ID.
The ID filters determine which month partitions to scan, and a delivery of only new IDs scans none. This is
a dry run: controllers review the impact first, then load or reject the delivery.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from fundmill.commands import command
from fundmill.defaults import PERIOD_START
from fundmill.files.scratch import materialize
from fundmill.files.segment import Segment
from fundmill.functions.hashing import row_hash
from fundmill.functions.sql import literal
from fundmill.operators.conform import validate_records, latest_records
from fundmill.plans.load import Load
from fundmill.plans.silver import TRANSACTION
from fundmill.sources.raw import delivered, ingested_before
from fundmill.warehouse.merge import (
    CHANGED_AND_NOT_STALE,
    DELIVERY_VERSION,
    prefilter_by_keys,
    find_candidate_folders,
    with_last_seen,
)
from fundmill.warehouse.store import LAST_SEEN, Warehouse

_TRANSACTION_KEYS = list(TRANSACTION.keys)
_USD_AMOUNT_COLUMN = "transaction_amount_usd"


def _prepare_valid_transactions(load: Load, raw_filter: str) -> Segment:
    """Return the deduplicated, valid transactions among the raw rows matching ``raw_filter``."""
    latest_df = latest_records(
        TRANSACTION, load.delivered(TRANSACTION.source).where(raw_filter)
    )
    records_df, reader = load.narrow(TRANSACTION, latest_df, load.read_silver)
    validated_df = validate_records(
        TRANSACTION,
        records_df,
        {parent: reader(parent) for parent in TRANSACTION.parents},
    )
    audit_exprs = (
        f"{row_hash(TRANSACTION.attributes)} AS _row_hash",
        f"{DELIVERY_VERSION} AS {LAST_SEEN}",
    )
    return materialize(
        validated_df.where("_failed_rules = ''").selectExpr(
            *TRANSACTION.columns, *audit_exprs
        ),
        "screened",
    )


def _read_stored_versions(warehouse: Warehouse, incoming: Segment) -> DataFrame:
    folders = find_candidate_folders(
        warehouse, TRANSACTION.name, incoming, _TRANSACTION_KEYS
    )
    stored_df = prefilter_by_keys(
        warehouse.read_folders(TRANSACTION.name, folders), incoming, _TRANSACTION_KEYS
    )
    months = {folder.part for folder in folders.values()}
    return with_last_seen(
        warehouse, TRANSACTION.name, stored_df, _TRANSACTION_KEYS, months, incoming
    )


def find_closed_period_changes(
    load: Load, raw_filter: str, first_open_day: date
) -> DataFrame:
    """Return the transactions matching ``raw_filter`` whose load would affect dates before ``first_open_day``.

    ``change_type`` is BACKDATED for a new transaction, MOVED_IN or MOVED_OUT if its date crosses the cutoff, and
    AMENDED otherwise. ``closed_usd_effect`` is the net change to the closed period's USD total. Invalid, unchanged
    and stale rows would have no effect and are excluded.
    """
    incoming = _prepare_valid_transactions(load, raw_filter)
    joined_df = (
        incoming.read()
        .alias("new")
        .join(
            _read_stored_versions(load.warehouse, incoming).alias("old"),
            _TRANSACTION_KEYS,
            "left",
        )
    )
    is_new = "old._row_hash IS NULL"
    was_closed, is_closed = (
        f"{side}.as_of_date < {literal(first_open_day)}" for side in ("old", "new")
    )
    changed_column_exprs = (
        f"if(new.{name} <=> old.{name}, NULL, '{name}')"
        for name in sorted(TRANSACTION.attributes)
    )
    usd_delta = f"coalesce(if({is_closed}, new.{_USD_AMOUNT_COLUMN}, NULL), 0) - coalesce(if({was_closed}, old.{_USD_AMOUNT_COLUMN}, NULL), 0)"
    return joined_df.where(
        f"({is_new} OR {CHANGED_AND_NOT_STALE}) AND ({is_closed} OR {was_closed})"
    ).selectExpr(
        *_TRANSACTION_KEYS,
        f"""CASE WHEN {is_new} THEN 'BACKDATED' WHEN NOT {was_closed} THEN 'MOVED_IN'
            WHEN NOT {is_closed} THEN 'MOVED_OUT' ELSE 'AMENDED' END AS change_type""",
        f"if({is_new}, NULL, concat_ws(',', {', '.join(changed_column_exprs)})) AS changed_columns",
        *("old.as_of_date AS stored_date", "new.as_of_date AS delivered_date"),
        *(
            f"old.{_USD_AMOUNT_COLUMN} AS stored_usd",
            f"new.{_USD_AMOUNT_COLUMN} AS delivered_usd",
        ),
        f"CAST({usd_delta} AS DECIMAL(19, 4)) AS closed_usd_effect",
    )


@command
def closed_period_changes(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str | None = None,
    first_open_day: date = PERIOD_START.date(),
    since: datetime = PERIOD_START,
    batch_id: str | None = None,
) -> DataFrame:
    """Report how transactions delivered from ``since`` onward would change closed periods, without loading them.

    If the warehouse has no transaction table yet, it is first bootstrapped from rows ingested before ``since``.
    """
    load = Load.between(spark, raw_dir, warehouse_dir)
    if not load.warehouse.has(TRANSACTION.name):
        load.run([TRANSACTION], ingested_before(since))
    return find_closed_period_changes(
        load, delivered(since, None, batch_id), first_open_day
    )

"""Detect stale master records that the source no longer sends.

Sources send no delete event when they drop a record. The stored row alone does not reveal this, because
re-ingesting an unchanged record does not rewrite it. The table's last-seen timestamps distinguish unchanged
records from those that are no longer sent. Only keys and last-seen metadata are read.
"""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fundmill.commands import command
from fundmill.defaults import PERIOD_START, REPORTING_TIME
from fundmill.functions.dates import utc_date
from fundmill.functions.sql import literal
from fundmill.operators.conform import SilverTable
from fundmill.operators.sets import union_all
from fundmill.plans import silver
from fundmill.plans.load import Load
from fundmill.sources.raw import ingested_before, ingested_since
from fundmill.warehouse.merge import with_last_seen
from fundmill.warehouse.store import LAST_SEEN, Warehouse

# Master tables that other tables reference and that have no foreign keys of their own.
ROOT_MASTER_TABLES = (silver.TEAM, silver.ENTITY, silver.ASSET, silver.MARKET_SECURITY)


def get_confirmation_status(
    warehouse: Warehouse, tables: Iterable[SilverTable], now: datetime, max_days: int
) -> DataFrame:
    """Return the last-changed and last-seen times of each record in stored tables with a single-column key.

    ``status`` is CHANGED if the record changed within ``max_days`` UTC days, CONFIRMED if it was only re-ingested
    in that window, and STALE otherwise. Rejected records do not count as confirmations.
    """

    def read_timestamps(table: SilverTable) -> DataFrame:
        stored = warehouse.read(table.name).selectExpr(
            table.key, LAST_SEEN, f"{LAST_SEEN}.ingested_at AS changed_at"
        )
        return with_last_seen(warehouse, table.name, stored, [table.key]).selectExpr(
            f"{literal(table.name)} AS table_name",
            f"{table.key} AS business_key",
            "changed_at",
            f"{LAST_SEEN}.ingested_at AS confirmed_at",
        )

    def days_since(timestamp_column: str) -> str:
        return f"datediff({utc_date(literal(now))}, {utc_date(timestamp_column)})"

    return union_all(map(read_timestamps, tables)).selectExpr(
        "*",
        f"{days_since('confirmed_at')} AS days_unconfirmed",
        f"""CASE WHEN {days_since('changed_at')} <= {max_days} THEN 'CHANGED'
            WHEN {days_since('confirmed_at')} <= {max_days} THEN 'CONFIRMED' ELSE 'STALE' END AS status""",
    )


@command
def master_record_confirmations(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str | None = None,
    max_days: int = 180,
    now: datetime = REPORTING_TIME,
    period_start: datetime = PERIOD_START,
) -> DataFrame:
    """Classify teams, entities, assets and market securities as recently changed, confirmed or stale.

    Tables missing from the warehouse are loaded first, in two steps: before and since ``period_start``.
    """
    load = Load.between(spark, raw_dir, warehouse_dir)
    missing_tables = [
        table for table in ROOT_MASTER_TABLES if not load.warehouse.has(table.name)
    ]
    for ingestion_filter in (
        ingested_before(period_start),
        ingested_since(period_start),
    ):
        load.run(missing_tables, ingestion_filter)
    return get_confirmation_status(load.warehouse, ROOT_MASTER_TABLES, now, max_days)

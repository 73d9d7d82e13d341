"""Age-based retention for raw rows: keep, archive or purge."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from fundmill.commands import command
from fundmill.defaults import REPORTING_DATE
from fundmill.functions.sql import literal
from fundmill.operators.sets import union_all
from fundmill.registry.definitions import RETENTION_POLICIES
from fundmill.registry.lookups import get_retention_policy
from fundmill.session import run_in_parallel
from fundmill.sources.raw import RawSource, ingested_before
from fundmill.sources.schemas import RAW_TABLES, TRANSACTIONS, RawTable
from fundmill.warehouse.layout import archive_table_name
from fundmill.warehouse.merge import append_missing
from fundmill.warehouse.store import Warehouse


@dataclass(frozen=True)
class RetentionPolicy:
    """Age thresholds, in days, after which a row is archived or purged. None means never."""

    archive_after_days: int | None
    purge_after_days: int | None = None


# Transactions are financial records and must never be purged.
RAW_RETENTION = {
    table: RetentionPolicy(180) if table is TRANSACTIONS else RetentionPolicy(60, 180)
    for table in RAW_TABLES
}


def get_active_policies(warehouse: Warehouse) -> dict[RawTable, RetentionPolicy]:
    """Return each raw table's active policy from the warehouse registry, falling back to the default."""
    if not warehouse.has(RETENTION_POLICIES.name):
        return RAW_RETENTION
    policies = dict(RAW_RETENTION)
    for table in RAW_TABLES:
        if row := get_retention_policy(
            warehouse.read(RETENTION_POLICIES.name), table.bronze_name
        ).first():
            policies[table] = RetentionPolicy(
                row.archive_after_days, row.purge_after_days
            )
    return policies


def _older_than_condition(days: int | None, run_date: date) -> str:
    """Express an age threshold as a literal ingestion time cutoff, so predicate pushdown can skip whole files."""
    if days is None:
        return "false"
    return ingested_before(datetime.combine(run_date - timedelta(days), time.min, UTC))


@command
def raw_retention_sweep(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str | None = None,
    run_date: date = REPORTING_DATE,
    policies: Mapping[RawTable, RetentionPolicy] | None = None,
) -> DataFrame:
    """Split the raw tables by age into live and archived rows, and count the rows kept, archived and purged.

    The live table and its archive are committed atomically. Purged rows are dropped from both, and input
    files are never modified. ``policies`` defaults to the warehouse's active policies.
    """
    raw = RawSource(spark, raw_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    policies = policies or get_active_policies(warehouse)

    def apply_retention(table: RawTable) -> DataFrame:
        should_purge = _older_than_condition(policies[table].purge_after_days, run_date)
        should_archive = _older_than_condition(
            policies[table].archive_after_days, run_date
        )
        with warehouse.change() as change:
            raw_df = raw.read(table)
            archive_table = archive_table_name(table.bronze_name)
            to_archive_df = raw_df.where(f"{should_archive} AND NOT {should_purge}")
            append_missing(change, archive_table, to_archive_df, ["_record_id"])
            if (
                warehouse.size(archive_table)
                and not warehouse.read(archive_table).where(should_purge).isEmpty()
            ):
                change.rewrite(
                    archive_table, [""], lambda df: df.where(f"NOT {should_purge}")
                )
            change.replace(
                table.bronze_name,
                raw_df.where(f"NOT {should_archive} AND NOT {should_purge}"),
            )
        action_expr = f"CASE WHEN {should_purge} THEN 'PURGE' WHEN {should_archive} THEN 'ARCHIVE' ELSE 'KEEP' END"
        return raw_df.selectExpr(
            f"{literal(table.name)} AS raw_table",
            f"{action_expr} AS action",
            "_ingested_at",
        )

    return (
        union_all(run_in_parallel(spark, apply_retention, policies))
        .groupBy("raw_table", "action")
        .agg(
            expr("count(1) AS row_count"),
            expr("min(_ingested_at) AS oldest"),
            expr("max(_ingested_at) AS newest"),
        )
    )

"""Quarantine, summarise and reprocess rejected rows.

The ``quarantine_*_rows`` jobs validate raw records without loading them. They insert new entries into the
shared quarantine table and return the pending entries for their tables, one per row and failed rule.
"""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from fundmill.commands import command
from fundmill.defaults import PERIOD_START, REPORTING_DATE
from fundmill.functions.dates import utc_date
from fundmill.functions.sql import literal
from fundmill.operators.conform import SilverTable, latest_records
from fundmill.operators.sets import union_all
from fundmill.plans import silver, silver_load
from fundmill.plans.catch_up import reprocess_rejects
from fundmill.plans.daily_jobs import JOB_CODES
from fundmill.plans.load import Load
from fundmill.plans.tables import open_tables
from fundmill.session import run_in_parallel
from fundmill.sources.raw import batch_condition, ingested_before
from fundmill.warehouse.quarantine import (
    ENTRY_COLUMNS,
    QUARANTINE,
    read_pending_entries,
    resolve_entries,
)
from fundmill.warehouse.runlog import RunLog
from fundmill.warehouse.store import Warehouse

STEWARD_JOB = "STEWARDSHIP"


def quarantine_rejects(
    load: Load, tables: Sequence[SilverTable], batch_id: str | None = None
) -> DataFrame:
    """Quarantine the rows that fail validation for the given tables, and return those tables' pending entries."""

    def validate_table(table: SilverTable) -> None:
        with load.log.change(JOB_CODES[table], table.name, "VALIDATE") as (change, run):
            records = latest_records(
                table, load.raw.read(table.source).where(batch_condition(batch_id))
            )
            rejected = silver_load.prepare(table, records, load.read_silver, run).where(
                "_failed_rules <> ''"
            )
            silver_load.sort_out(change, run, table, rejected)
            run.rows_read = None

    run_in_parallel(load.warehouse.spark, validate_table, tables)
    return union_all(
        read_pending_entries(load.warehouse, table.name) for table in tables
    ).selectExpr(*ENTRY_COLUMNS)


@command
def quarantine_master_rows(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str | None = None,
    batch_id: str | None = None,
) -> DataFrame:
    """Quarantine invalid team, fund, portfolio, entity and asset records."""
    tables = [silver.TEAM, silver.FUND, silver.PORTFOLIO, silver.ENTITY, silver.ASSET]
    return quarantine_rejects(
        Load.between(spark, raw_dir, warehouse_dir), tables, batch_id
    )


@command
def quarantine_ownership_rows(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str | None = None,
    batch_id: str | None = None,
) -> DataFrame:
    """Quarantine invalid entity and asset ownership records."""
    tables = [silver.PORTFOLIO_STAKE, silver.ASSET_STAKE]
    return quarantine_rejects(
        Load.between(spark, raw_dir, warehouse_dir), tables, batch_id
    )


@command
def quarantine_security_rows(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str | None = None,
    batch_id: str | None = None,
) -> DataFrame:
    """Quarantine invalid security, market security and market price records."""
    tables = [silver.SECURITY, silver.MARKET_SECURITY, silver.PRICE]
    return quarantine_rejects(
        Load.between(spark, raw_dir, warehouse_dir), tables, batch_id
    )


@command
def quarantine_transaction_rows(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str | None = None,
    batch_id: str | None = None,
) -> DataFrame:
    """Quarantine invalid transaction records."""
    return quarantine_rejects(
        Load.between(spark, raw_dir, warehouse_dir), [silver.TRANSACTION], batch_id
    )


@command
def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count quarantine entries by table, rule and status, with their earliest and latest ingestion times."""
    return (
        open_tables(spark, data_dir)
        .quarantine()
        .groupBy("source_table", "failed_rule", "resolution_status")
        .agg(
            expr("count(1) AS row_count"),
            expr("min(_ingested_at) AS earliest"),
            expr("max(_ingested_at) AS latest"),
        )
    )


@command
def quarantine_backlog(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORTING_DATE,
    escalate_after_days: int = 90,
) -> DataFrame:
    """Count the rejected rows pending data steward review, and how many are overdue, for each table."""
    pending_records = (
        open_tables(spark, data_dir)
        .quarantine()
        .where("resolution_status = 'PENDING'")
        .groupBy("source_table", "_bronze_record_id")
        .agg(
            expr(
                f"datediff({literal(as_of)}, {utc_date('min(_ingested_at)')}) AS age_days"
            )
        )
    )
    return pending_records.groupBy("source_table").agg(
        expr("count(1) AS pending_rows"),
        expr(f"count_if(age_days > {escalate_after_days}) AS overdue_rows"),
        expr("avg(age_days) AS mean_age_days"),
        expr("max(age_days) AS max_age_days"),
    )


@command
def quarantine_replay(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str | None = None,
    period_start: datetime = PERIOD_START,
) -> DataFrame:
    """Reprocess quarantined transactions against late-arriving portfolios, entities and securities.

    If the warehouse has no transaction table yet, it is first loaded with data ingested before ``period_start``.
    """
    load = Load.between(spark, raw_dir, warehouse_dir)
    if not load.warehouse.has(silver.TRANSACTION.name):
        Load(load.raw.where(ingested_before(period_start)), load.warehouse).run(
            [silver.TRANSACTION]
        )
    return reprocess_rejects(load, silver.TRANSACTION)


@command
def quarantine_resolve(
    spark: SparkSession, warehouse_dir: str, condition: str, status: str, notes: str
) -> DataFrame:
    """Mark pending entries matching a SQL condition as RESOLVED or REJECTED, and return the quarantine summary."""
    warehouse = Warehouse(spark, warehouse_dir)
    with RunLog(warehouse).change(STEWARD_JOB, QUARANTINE, "RESOLVE") as (change, run):
        matching_entries = (
            warehouse.read(QUARANTINE)
            .where("resolution_status = 'PENDING'")
            .where(condition)
        )
        run.rows_updated = resolve_entries(change, run, matching_entries, status, notes)
    return quarantine_summary(spark, warehouse_dir)

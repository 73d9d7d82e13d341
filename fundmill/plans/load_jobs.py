"""The full warehouse load and the daily job for each source.

Every job loads its tables from ``raw_dir`` into ``warehouse_dir`` (a new scratch warehouse if none
is given), quarantines rejected rows, logs a run per table, and returns a report read from the
stored tables. ``batch_id`` limits the raw input to one batch. Jobs are idempotent: a rerun creates
no duplicates and preserves all surrogate keys.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from fundmill.commands import command
from fundmill.operators.conform import filter_by_record_type
from fundmill.operators.sets import count_rows, union_all
from fundmill.plans import daily_jobs, gold, silver
from fundmill.plans.daily_jobs import Table
from fundmill.plans.load import Load
from fundmill.plans.position_load import rebuild_positions
from fundmill.plans.tables import StoredTableProvider
from fundmill.sources.raw import batch_condition
from fundmill.warehouse.quarantine import QUARANTINE
from fundmill.warehouse.runlog import RunLog
from fundmill.warehouse.store import Warehouse

ALL_TABLES = (*silver.SILVER_TABLES, *gold.GOLD_TABLES)

# Tables whose row counts are reported after a full load.
_SUMMARY_REPORT_TABLES = (
    *(table.source.name for table in (*gold.DIMENSIONS, gold.TRANSACTION)),
    QUARANTINE,
    *gold.GOLD_TABLE_NAMES,
)


def _run_load(
    tables: Iterable[Table],
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str | None,
    batch_id: str | None,
) -> Load:
    load = Load.between(spark, raw_dir, warehouse_dir)
    load.run(tables, batch_condition(batch_id))
    return load


def get_table_row_counts(
    warehouse: Warehouse, tables: Iterable[str], count_column: str = "row_count"
) -> DataFrame:
    """Return the row count of each stored table, computed from its data files."""
    return count_rows({table: warehouse.read(table) for table in tables}, count_column)


@command
def full_load(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str | None = None,
    batch_id: str | None = None,
    load_id: str | None = None,
) -> DataFrame:
    """Load all silver and gold tables and report row counts for the main ones.

    The load stops at the first failure and keeps the completed tables. A retry with the same
    ``load_id`` skips those tables; without one, they are reprocessed and left unchanged.
    """
    load = Load.between(spark, raw_dir, warehouse_dir, load_id)
    load.run(ALL_TABLES, batch_condition(batch_id))
    return get_table_row_counts(load.warehouse, _SUMMARY_REPORT_TABLES)


@command
def load_status(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Report each silver and gold table's row count, failed and successful run counts, and latest run status."""
    warehouse = Warehouse(spark, warehouse_dir)
    table_names = [
        *(table.name for table in silver.SILVER_TABLES),
        *gold.GOLD_TABLE_NAMES,
    ]
    run_stats_df = (
        RunLog(warehouse)
        .read()
        .where(col("target_table").isin(table_names))
        .groupBy(col("target_table").alias("table_name"))
        .agg(
            expr("count_if(status = 'FAILED') AS failed_runs"),
            expr("count_if(status = 'SUCCEEDED') AS succeeded_runs"),
            expr("max_by(status, start_time) AS last_status"),
        )
    )
    row_counts_df = get_table_row_counts(warehouse, filter(warehouse.has, table_names))
    return row_counts_df.join(run_stats_df, "table_name", "right")


@command
def silver_load_all(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str | None = None,
    batch_id: str | None = None,
) -> DataFrame:
    """Load the eleven silver tables in dependency order and reconcile their row counts with the raw input."""
    load = _run_load(silver.SILVER_TABLES, spark, raw_dir, warehouse_dir, batch_id)
    batch_source = load.raw.where(batch_condition(batch_id))
    raw_dfs = {
        table.name: filter_by_record_type(table, batch_source.read(table.source))
        for table in silver.SILVER_TABLES
    }
    runs_df = load.runs().selectExpr(
        "target_table AS table_name", "rows_read", "rows_rejected", "rows_quarantined"
    )
    return (
        count_rows(raw_dfs, "rows_raw")
        .join(
            get_table_row_counts(load.warehouse, raw_dfs, "rows_loaded"), "table_name"
        )
        .join(runs_df, "table_name")
        .selectExpr(
            "table_name",
            "rows_raw",
            "rows_read",
            "rows_loaded",
            "rows_rejected",
            "rows_quarantined",
        )
    )


@command
def gold_load_all(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the star schema from the stored silver tables, and report rows read and stored per table.

    ``raw_dir`` is read only for silver tables that don't exist in the warehouse yet.
    """
    load = _run_load(gold.GOLD_TABLES, spark, raw_dir, warehouse_dir, None)
    runs_df = load.runs().selectExpr("target_table AS table_name", "rows_read")
    return runs_df.join(
        get_table_row_counts(load.warehouse, gold.GOLD_TABLE_NAMES, "rows_written"),
        "table_name",
    )


@command
def enterprise_daily_load(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str | None = None,
    batch_id: str | None = None,
) -> DataFrame:
    """Load teams, funds and portfolios into their dimensions, and list each member with its parent."""
    warehouse = _run_load(
        daily_jobs.ENTERPRISE.tables, spark, raw_dir, warehouse_dir, batch_id
    ).warehouse

    def read_members(
        member_type: str, table: gold.GoldTable, name_column: str
    ) -> DataFrame:
        parent = table.parents[0] if table.parents else None
        return warehouse.read(table.name).selectExpr(
            f"'{member_type}' AS member_type",
            f"{table.source.key} AS enterprise_key",
            f"{name_column} AS member_name",
            f"{table.surrogate} AS surrogate_key",
            f"{parent.surrogate if parent else 'bigint(NULL)'} AS parent_surrogate_key",
            f"{parent.source.key if parent else 'string(NULL)'} AS parent_enterprise_key",
        )

    return union_all(
        [
            read_members("TEAM", gold.TEAM, "investment_team_name"),
            read_members("FUND", gold.FUND, "portfolio_group_name"),
            read_members("PORTFOLIO", gold.PORTFOLIO, "portfolio_name"),
        ]
    )


@command
def entity_daily_load(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str | None = None,
    batch_id: str | None = None,
) -> DataFrame:
    """Load entities and both ownership bridges, and count each entity's ownership records, owners and assets."""
    warehouse = _run_load(
        daily_jobs.ENTITY.tables, spark, raw_dir, warehouse_dir, batch_id
    ).warehouse
    owner_counts_df = (
        warehouse.read(gold.PORTFOLIO_OWNERSHIP.name)
        .groupBy("entity_key")
        .agg(
            expr("count(1) AS portfolio_stakes"),
            expr("count(DISTINCT portfolio_key) AS owner_portfolios"),
        )
    )
    asset_counts_df = (
        warehouse.read(gold.ASSET_OWNERSHIP.name)
        .groupBy("entity_key")
        .agg(
            expr("count(1) AS asset_stakes"),
            expr("count(DISTINCT asset_key) AS owned_assets"),
        )
    )
    return (
        warehouse.read(gold.ENTITY.name)
        .selectExpr(
            "entity_key",
            silver.ENTITY.key,
            "entity_name",
            "entity_type",
            "entity_status",
        )
        .join(owner_counts_df, "entity_key", "left")
        .join(asset_counts_df, "entity_key", "left")
        .fillna(0)
    )


@command
def asset_daily_load(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str | None = None,
    batch_id: str | None = None,
) -> DataFrame:
    """Load assets and their valuations, and return the asset dimension."""
    warehouse = _run_load(
        daily_jobs.ASSET.tables, spark, raw_dir, warehouse_dir, batch_id
    ).warehouse
    return _business_view(warehouse, gold.ASSET)


@command
def market_daily_load(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str | None = None,
    batch_id: str | None = None,
) -> DataFrame:
    """Load the vendor's securities, then their prices, and report price coverage per security."""
    warehouse = _run_load(
        daily_jobs.MARKET.tables, spark, raw_dir, warehouse_dir, batch_id
    ).warehouse
    coverage_df = (
        warehouse.read(silver.PRICE.name)
        .groupBy("wso_security_id")
        .agg(
            expr("count(1) AS price_count"),
            expr("min(price_date) AS first_price_date"),
            expr("max(price_date) AS last_price_date"),
            expr("max_by(price_close, price_date) AS last_close"),
        )
    )
    securities_df = warehouse.read(silver.MARKET_SECURITY.name).selectExpr(
        "wso_security_id", "security_name", "status"
    )
    return securities_df.join(coverage_df, "wso_security_id", "left").fillna(
        {"price_count": 0}
    )


@command
def security_daily_load(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str | None = None,
    batch_id: str | None = None,
) -> DataFrame:
    """Build the security master and return its dimension, which excludes securities with a missing parent."""
    warehouse = _run_load(
        daily_jobs.SECURITY.tables, spark, raw_dir, warehouse_dir, batch_id
    ).warehouse
    return _business_view(warehouse, gold.SECURITY)


@command
def transaction_daily_load(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str | None = None,
    batch_id: str | None = None,
) -> DataFrame:
    """Validate and upsert transactions, append the new ones to the fact table, and return it."""
    warehouse = _run_load(
        daily_jobs.TRANSACTION.tables, spark, raw_dir, warehouse_dir, batch_id
    ).warehouse
    return _business_view(warehouse, gold.TRANSACTION)


@command
def position_summary_load(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str | None = None,
    changes_only: bool = False,
) -> DataFrame:
    """Rebuild the daily positions from the stored facts, and return them with their team allocation.

    ``changes_only`` produces the same tables incrementally, re-aggregating only the positions that
    have new facts. ``raw_dir`` is read only if the facts don't exist in the warehouse yet.
    """
    load = Load.between(spark, raw_dir, warehouse_dir)
    if changes_only or not load.warehouse.has(gold.POSITION.name):
        load.run([gold.POSITION])
    else:
        rebuild_positions(load.log)
    return (
        StoredTableProvider(load.warehouse)
        .allocations()
        .selectExpr(
            "position_fact_key",
            *gold.POSITION_GRAIN,
            "position_type",
            *silver.AMOUNT_COLUMNS,
            silver.TEAM.key,
            "allocation_pct",
        )
    )


def _business_view(warehouse: Warehouse, table: gold.GoldTable) -> DataFrame:
    """Read a gold table without audit columns, placing each surrogate key just before its natural key."""
    surrogate_keys = {
        gold_table.keys[0]: [gold_table.surrogate]
        for gold_table in (table, *table.parents)
    }
    columns = [
        name
        for column in table.columns
        for name in (*surrogate_keys.get(column, ()), column)
    ]
    return warehouse.read(table.name).selectExpr(*columns)

"""One load job per silver table.

Each job deduplicates the raw data to the latest row per business key, then cleans and validates it.
Rejected rows are quarantined with their failed rules and payload. Valid rows are upserted, and only
changed rows are written. If the latest row is rejected, the job does not fall back to an older one.
Each job logs its run and returns the stored table.

``batch_id`` restricts the raw input to one batch. Parent tables are read from the warehouse, or derived
from all raw rows if missing there. If ``warehouse_dir`` is omitted, the target is a new scratch warehouse.
"""

from pyspark.sql import DataFrame, SparkSession

from fundmill.commands import command
from fundmill.operators.conform import SilverTable
from fundmill.plans import silver
from fundmill.plans.load import Load
from fundmill.plans.tables import StoredTableProvider
from fundmill.sources.raw import batch_condition


def conform(
    table: SilverTable,
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str | None,
    batch_id: str | None,
) -> DataFrame:
    """Load one silver table and return it."""
    load = Load.between(spark, raw_dir, warehouse_dir)
    load.run([table], batch_condition(batch_id))
    return StoredTableProvider(load.warehouse).silver(table)


@command
def conform_investment_team(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str | None = None,
    batch_id: str | None = None,
) -> DataFrame:
    """Load investment teams that have a name and a start date."""
    return conform(silver.TEAM, spark, raw_dir, warehouse_dir, batch_id)


@command
def conform_portfolio_group(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str | None = None,
    batch_id: str | None = None,
) -> DataFrame:
    """Load funds that have a name and reference an existing team."""
    return conform(silver.FUND, spark, raw_dir, warehouse_dir, batch_id)


@command
def conform_portfolio(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str | None = None,
    batch_id: str | None = None,
) -> DataFrame:
    """Load portfolios that have a name and reference an existing fund."""
    return conform(silver.PORTFOLIO, spark, raw_dir, warehouse_dir, batch_id)


@command
def conform_entity(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str | None = None,
    batch_id: str | None = None,
) -> DataFrame:
    """Load legal entities that have a name."""
    return conform(silver.ENTITY, spark, raw_dir, warehouse_dir, batch_id)


@command
def conform_asset(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str | None = None,
    batch_id: str | None = None,
) -> DataFrame:
    """Load assets that have a name and a type, with their latest valuation."""
    return conform(silver.ASSET, spark, raw_dir, warehouse_dir, batch_id)


@command
def conform_market_security(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str | None = None,
    batch_id: str | None = None,
) -> DataFrame:
    """Load securities from the market data vendor."""
    return conform(silver.MARKET_SECURITY, spark, raw_dir, warehouse_dir, batch_id)


@command
def conform_market_price(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str | None = None,
    batch_id: str | None = None,
) -> DataFrame:
    """Load one price per day for each existing market security."""
    return conform(silver.PRICE, spark, raw_dir, warehouse_dir, batch_id)


@command
def conform_portfolio_entity_ownership(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str | None = None,
    batch_id: str | None = None,
) -> DataFrame:
    """Load effective-dated ownership records that reference an existing portfolio and entity."""
    return conform(silver.PORTFOLIO_STAKE, spark, raw_dir, warehouse_dir, batch_id)


@command
def conform_entity_asset_ownership(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str | None = None,
    batch_id: str | None = None,
) -> DataFrame:
    """Load effective-dated ownership records that reference an existing entity and asset."""
    return conform(silver.ASSET_STAKE, spark, raw_dir, warehouse_dir, batch_id)


@command
def conform_security(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str | None = None,
    batch_id: str | None = None,
) -> DataFrame:
    """Load the security master, filling missing identifiers from the matching market security."""
    return conform(silver.SECURITY, spark, raw_dir, warehouse_dir, batch_id)


@command
def conform_transaction(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str | None = None,
    batch_id: str | None = None,
) -> DataFrame:
    """Load transactions that have all required fields and reference an existing portfolio, entity and security."""
    return conform(silver.TRANSACTION, spark, raw_dir, warehouse_dir, batch_id)

"""Outputs for external auditors: a full extract with control totals, and a reproducible sample."""

from dataclasses import replace
from datetime import date
from decimal import Decimal
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from fundmill.commands import command
from fundmill.files.control import ControlDirectory
from fundmill.files.scratch import new_scratch_dir
from fundmill.files.segment import write_segment
from fundmill.functions.dates import year_month
from fundmill.functions.hashing import percent_bucket, portable_sha256
from fundmill.functions.sql import literal, map_lookup
from fundmill.operators.sets import union_all
from fundmill.plans import gold
from fundmill.plans.silver import AMOUNT_COLUMNS, ASSET, TRANSACTION
from fundmill.plans.tables import open_tables

CURRENT_EXPORT = "current"

# Audit sampling weight of each transaction type, in percent.
SAMPLE_WEIGHTS = {
    "BUY": 30,
    "FEE": 20,
    "SELL": 15,
    "DIVIDEND": 15,
    "REVALUATION": 10,
    "INTEREST": 10,
}


def _export_by_month(df: DataFrame, path: str) -> DataFrame:
    """Write Parquet partitioned by month and read it back. Rebalancing spreads a skewed month across tasks."""
    with_month = df.selectExpr("*", f"{year_month('as_of_date')} AS month")
    with_month.hint("rebalance", "month").write.partitionBy("month").parquet(path)
    return df.sparkSession.read.schema(with_month.schema).parquet(path)


@command
def auditor_extract(
    spark: SparkSession,
    data_dir: str,
    export_dir: str | None = None,
    first_day: date = date.min,
    last_day: date = date.max,
) -> DataFrame:
    """Export both fact tables as Parquet partitioned by month, with a manifest of totals read back from the files.

    Positions are aggregated from the exported transactions, so both tables reflect the same snapshot.
    The export is published as ``<export_dir>/current`` once it is complete. The previous export is kept
    under an underscore-prefixed name, which Parquet readers skip.
    """
    exports = ControlDirectory(
        spark, export_dir or new_scratch_dir(spark, "auditor-extract")
    )
    staging_name = f"_draft-{uuid4().hex}"
    staging_dir = f"{exports.path}/{staging_name}"

    facts = (
        open_tables(spark, data_dir, first_day, last_day)
        .facts()
        .selectExpr(*gold.TRANSACTION.columns)
    )
    facts = _export_by_month(facts, f"{staging_dir}/{gold.TRANSACTION.name}")
    positions = gold.summarize_positions(facts).selectExpr(
        *gold.POSITION_GRAIN, "position_type", *AMOUNT_COLUMNS
    )
    positions = _export_by_month(positions, f"{staging_dir}/{gold.POSITION.name}")

    exported = union_all(
        df.selectExpr(
            f"{literal(table.name)} AS table_name",
            "month",
            "as_of_date",
            "transaction_amount_usd",
        )
        for table, df in {gold.TRANSACTION: facts, gold.POSITION: positions}.items()
    )
    totals = exported.groupBy("table_name", "month").agg(
        expr("count(1) AS row_count"),
        expr("min(as_of_date) AS first_date"),
        expr("max(as_of_date) AS last_date"),
        expr("sum(transaction_amount_usd) AS total_usd"),
    )
    manifest = write_segment(totals, f"{staging_dir}/manifest")

    if exports.exists(CURRENT_EXPORT):
        exports.rename(CURRENT_EXPORT, f"_replaced-{uuid4().hex}")
    exports.rename(staging_name, CURRENT_EXPORT)
    return replace(manifest, path=f"{exports.path}/{CURRENT_EXPORT}/manifest").read()


@command
def transaction_hash_sample(
    spark: SparkSession, data_dir: str, intensity: Decimal = Decimal("0.4")
) -> DataFrame:
    """Sample silver transactions at a rate, in percent, of ``intensity`` times the transaction type's weight.

    Selection depends only on a transaction's id and type, so anyone can reproduce the sample.
    """
    return (
        open_tables(spark, data_dir)
        .silver(TRANSACTION)
        .selectExpr(
            TRANSACTION.key,
            f"{percent_bucket(TRANSACTION.key)} AS bucket",
            "transaction_type",
            "as_of_date",
            "transaction_amount_usd",
        )
        .where(
            f"bucket < {literal(intensity)} * {map_lookup('transaction_type', SAMPLE_WEIGHTS)}"
        )
    )


@command
def asset_row_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash each asset's business columns so that an external copy can be checked for changes."""
    assets = open_tables(spark, data_dir).silver(ASSET)
    return assets.selectExpr(
        ASSET.key, f"{portable_sha256(ASSET.attributes)} AS row_hash"
    )

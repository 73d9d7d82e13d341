"""Source data profiling: unparseable values, duplicate keys and malformed keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from fundmill.commands import command
from fundmill.functions.parsing import parse_date, parse_decimal
from fundmill.functions.sql import literal
from fundmill.functions.text import is_blank, is_canonical_key
from fundmill.operators.conform import filter_by_record_type
from fundmill.operators.sets import union_all
from fundmill.plans import silver
from fundmill.plans.tables import open_tables
from fundmill.sources import schemas
from fundmill.sources.raw import RawSource

DATE_COLUMNS = {
    schemas.ENTERPRISE: ("start_date", "stop_date"),
    schemas.ENTITIES: ("incorporation_date", "effective_date", "end_date"),
    schemas.ASSETS: ("acquisition_date", "last_valuation_date"),
    schemas.TRANSACTIONS: ("as_of_date", "order_date"),
    schemas.MARKET: ("price_date",),
}
DECIMAL_COLUMNS = {
    schemas.ENTERPRISE: ("committed_capital",),
    schemas.ENTITIES: ("ownership_pct",),
    schemas.ASSETS: ("last_valuation_amount",),
    schemas.TRANSACTIONS: (
        "amount_portfolio",
        "amount_local",
        "amount_usd",
        "fx_rate",
        "quantity",
    ),
    schemas.MARKET: ("price_close", "price_open", "price_high", "price_low"),
}

# The prefix of each table's enterprise keys.
KEY_KINDS = {
    silver.TEAM: "IT",
    silver.FUND: "PG",
    silver.PORTFOLIO: "P",
    silver.ENTITY: "E",
    silver.ASSET: "A",
    silver.SECURITY: "SEC",
}


@command
def raw_value_validity(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Count the blank, valid and unparseable values in every raw date and decimal column."""
    raw = RawSource(spark, raw_dir)

    def profile_table(table: schemas.RawTable) -> DataFrame:
        column_specs = [
            *((column, "DATE", parse_date(column)) for column in DATE_COLUMNS[table]),
            *(
                (column, "DECIMAL", parse_decimal(column, 18, 4))
                for column in DECIMAL_COLUMNS[table]
            ),
        ]
        count_exprs = ", ".join(
            f"""struct('{column}' AS column_name, '{data_type}' AS value_kind,
                       count_if({is_blank(column)}) AS blank_count, count({parse_expr}) AS valid_count)"""
            for column, data_type, parse_expr in column_specs
        )
        totals = raw.read(table).selectExpr(
            f"array({count_exprs}) AS per_column", "count(1) AS row_count"
        )
        return totals.selectExpr(
            f"{literal(table.name)} AS raw_table", "inline(per_column)", "row_count"
        )

    return union_all(map(profile_table, DATE_COLUMNS)).selectExpr(
        "* EXCEPT (row_count)", "row_count - blank_count - valid_count AS invalid_count"
    )


@command
def duplicate_business_keys(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Find duplicate business keys in the raw data, and flag those with a tie for the latest version."""
    raw = RawSource(spark, raw_dir)
    records = union_all(
        filter_by_record_type(table, raw.read(table.source)).selectExpr(
            f"{literal(table.name)} AS table_name",
            f"{table.keys[table.key]} AS business_key",
            "_batch_id",
            "_ingested_at",
        )
        for table in silver.SILVER_TABLES
        if len(table.keys) == 1
    ).where("business_key IS NOT NULL")
    ingestion_counts = records.groupBy(
        "table_name", "business_key", "_batch_id", "_ingested_at"
    ).count()

    # The latest timestamp is tied if one batch has multiple rows with it, or its min and max batch ids differ.
    tied_within_batch = (
        "max(CASE WHEN count > 1 THEN _ingested_at END) <=> max(_ingested_at)"
    )
    tied_across_batches = """max(struct(_ingested_at, _batch_id))._batch_id
                        <> min(struct(-unix_micros(_ingested_at), _batch_id))._batch_id"""
    return (
        ingestion_counts.groupBy("table_name", "business_key")
        .agg(
            expr("sum(count) AS row_count"),
            expr("count(DISTINCT _batch_id) AS batch_count"),
            expr("min(_ingested_at) AS first_ingested_at"),
            expr("max(_ingested_at) AS last_ingested_at"),
            expr(f"{tied_within_batch} OR {tied_across_batches} AS latest_is_tied"),
        )
        .where("row_count > 1")
    )


@command
def enterprise_key_format_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """List conformed enterprise keys that do not match the expected format: the table's prefix followed by digits."""
    tables = open_tables(spark, data_dir)
    return union_all(
        (tables.own_securities() if table is silver.SECURITY else tables.silver(table))
        .where(f"NOT {is_canonical_key(table.key, prefix)}")
        .selectExpr(
            f"{literal(table.name)} AS table_name",
            f"{table.key} AS enterprise_key",
            "_bronze_record_id",
        )
        for table, prefix in KEY_KINDS.items()
    )

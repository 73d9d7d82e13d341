"""Unions and summary totals across multiple tables."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from fundmill.functions.sql import literal


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def count_rows(
    tables: Mapping[str, DataFrame], count_column: str = "row_count"
) -> DataFrame:
    """Return the row count per ``table_name`` in a single aggregation, with 0 for empty tables."""
    combined_df = union_all(
        df.selectExpr(f"{literal(name)} AS table_name", "1L AS weight")
        for name, df in tables.items()
    )
    return (
        combined_df.unionByName(_zero_count_rows(combined_df, tables))
        .groupBy("table_name")
        .agg(F.sum("weight").alias(count_column))
    )


def compute_table_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Like :func:`count_rows`, plus the first and last business date and USD total for tables with those columns."""

    def select_measures(name: str, df: DataFrame) -> DataFrame:
        date_expr, usd_expr = (
            column if column in df.columns else "NULL"
            for column in ("as_of_date", "transaction_amount_usd")
        )
        return df.selectExpr(
            f"{literal(name)} AS table_name",
            "1L AS weight",
            f"date({date_expr}) AS day",
            f"CAST({usd_expr} AS DECIMAL(28, 4)) AS usd",
        )

    combined_df = union_all(select_measures(name, df) for name, df in tables.items())
    return (
        combined_df.unionByName(
            _zero_count_rows(combined_df, tables), allowMissingColumns=True
        )
        .groupBy("table_name")
        .agg(
            expr("sum(weight) AS row_count"),
            expr("min(day) AS first_date"),
            expr("max(day) AS last_date"),
            expr("sum(usd) AS total_usd"),
        )
    )


def _zero_count_rows(df: DataFrame, table_names: Iterable[str]) -> DataFrame:
    return df.sparkSession.sql(
        f"SELECT explode(array({', '.join(map(literal, table_names))})) AS table_name, 0L AS weight"
    )

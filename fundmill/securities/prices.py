"""Gap detection for the market vendor's price series."""

from pyspark.sql import DataFrame, SparkSession

from fundmill.commands import command
from fundmill.functions.dates import (
    business_day_from_number,
    business_day_number,
    is_business_day,
)
from fundmill.plans.silver import PRICE
from fundmill.plans.tables import open_tables


def with_next_close(prices_df: DataFrame) -> DataFrame:
    """Return each business-day close with the security's next close and the business day numbers of both dates.

    A security has at most one price per day, so each window partition is bounded by the number of dates.
    """
    window_spec = "(PARTITION BY wso_security_id ORDER BY price_date)"
    return (
        prices_df.where(f"price_close IS NOT NULL AND {is_business_day('price_date')}")
        .selectExpr(
            "wso_security_id",
            "price_date",
            "price_close",
            f"{business_day_number('price_date')} AS day_number",
        )
        .selectExpr(
            "*",
            f"lead(price_date) OVER {window_spec} AS next_date",
            f"lead(price_close) OVER {window_spec} AS next_close",
            f"lead(day_number) OVER {window_spec} AS next_day_number",
        )
    )


@command
def business_day_price_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of one or more business days between consecutive closing prices of each market security."""
    return (
        with_next_close(open_tables(spark, data_dir).silver(PRICE))
        .where("next_day_number > day_number + 1")
        .selectExpr(
            "wso_security_id",
            f"{business_day_from_number('day_number + 1')} AS gap_start",
            f"{business_day_from_number('next_day_number - 1')} AS gap_end",
            "next_day_number - day_number - 1 AS missing_days",
            "price_close AS last_close",
        )
    )

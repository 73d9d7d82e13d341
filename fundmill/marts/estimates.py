"""Approximate aggregates from mergeable sketches, whose size is fixed regardless of a group's transaction count."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, hll_sketch_agg

from fundmill.commands import command
from fundmill.functions.dates import year_month
from fundmill.plans.silver import ENTITY, PORTFOLIO, SECURITY, TEAM
from fundmill.plans.tables import open_tables

# 2^14 HLL registers give a standard error of 0.8%, with near-exact counts at low cardinality.
_DISTINCT_SKETCH_BITS = 14

# This KLL sketch size keeps the rank error within about 0.02% of the group size.
_QUANTILE_SKETCH_SIZE = 16_384

QUANTILES = {"p50_usd": 0.5, "p95_usd": 0.95, "p99_usd": 0.99}


@command
def approx_team_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each team's distinct portfolio, entity and security counts, monthly and overall.

    Sketches are built once per team and month; the ALL period is the union of a team's monthly sketches.
    """
    dimension_keys = {
        "portfolio": PORTFOLIO.key,
        "entity": ENTITY.key,
        "security": SECURITY.key,
    }
    monthly_sketches = (
        open_tables(spark, data_dir)
        .facts(TEAM.key)
        .groupBy(TEAM.key, expr("trunc(as_of_date, 'MONTH') AS month"))
        .agg(
            expr("count(1) AS transactions"),
            *(
                hll_sketch_agg(key, _DISTINCT_SKETCH_BITS).alias(name)
                for name, key in dimension_keys.items()
            ),
        )
    )
    return (
        monthly_sketches.selectExpr(
            "*", f"explode(array({year_month('month')}, 'ALL')) AS period"
        )
        .groupBy(TEAM.key, "period")
        .agg(
            expr("sum(transactions) AS transaction_count"),
            *(
                expr(f"hll_sketch_estimate(hll_union_agg({name})) AS {name}_estimate")
                for name in dimension_keys
            ),
        )
    )


@command
def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of absolute amounts by security type and transaction type.

    Amounts are sketched as integer ten-thousandths of a dollar rather than doubles, so every estimate is
    an amount that occurs in the data.
    """
    sketches = (
        open_tables(spark, data_dir)
        .facts("security_type")
        .where("transaction_amount_usd IS NOT NULL")
        .selectExpr(
            "security_type", "transaction_type", "abs(transaction_amount_usd) AS size"
        )
        .groupBy("security_type", "transaction_type")
        .agg(
            expr("count(1) AS transaction_count"),
            expr(
                f"kll_sketch_agg_bigint(bigint(size * 10000), {_QUANTILE_SKETCH_SIZE}) AS sketch"
            ),
            expr("max(size) AS max_usd"),
        )
    )
    quantile_exprs = (
        f"CAST(kll_sketch_get_quantile_bigint(sketch, {rank}D) * 0.0001 AS DECIMAL(18, 4)) AS {name}"
        for name, rank in QUANTILES.items()
    )
    return sketches.selectExpr(
        "security_type",
        "transaction_type",
        "transaction_count",
        *quantile_exprs,
        "max_usd",
    )

"""Checks that ownership percentages do not sum to more than 100%."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from fundmill.commands import command
from fundmill.defaults import REPORTING_DATE
from fundmill.functions.sql import literal
from fundmill.operators.timelines import (
    in_force_on,
    find_periods,
    active_interval_totals,
)
from fundmill.plans.silver import ASSET, ASSET_STAKE, ENTITY, PORTFOLIO, PORTFOLIO_STAKE
from fundmill.plans.tables import open_tables

_OWNERSHIP_ATTRIBUTES = ("ownership_pct", "effective_date", "end_date")


@command
def ownership_sum_check(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Find portfolios and entities whose ownership stakes sum to more than 1, regardless of effective dates.

    ``current_pct`` includes only the stakes in effect on ``as_of``.
    """
    tables = open_tables(spark, data_dir)
    entity_ownership = tables.silver(PORTFOLIO_STAKE).selectExpr(
        "'BRIDGE_PE_OWNERSHIP_SUM' AS rule_code",
        f"{PORTFOLIO.key} AS owner_enterprise_key",
        *_OWNERSHIP_ATTRIBUTES,
    )
    asset_ownership = tables.silver(ASSET_STAKE).selectExpr(
        "'BRIDGE_EA_OWNERSHIP_SUM' AS rule_code",
        f"{ENTITY.key} AS owner_enterprise_key",
        *_OWNERSHIP_ATTRIBUTES,
    )
    current_pct_expr = f"if({in_force_on(literal(as_of))}, ownership_pct, 0)"
    return (
        entity_ownership.unionByName(asset_ownership)
        .groupBy("rule_code", "owner_enterprise_key")
        .agg(
            expr("count(1) AS stake_count"),
            expr("CAST(sum(ownership_pct) AS DECIMAL(18, 4)) AS total_pct"),
            expr(f"CAST(sum({current_pct_expr}) AS DECIMAL(18, 4)) AS current_pct"),
        )
        .where("total_pct > 1")
    )


@command
def overowned_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which the active ownership stakes in an entity or asset sum to more than 1."""
    tables = open_tables(spark, data_dir)
    entity_ownership = tables.silver(PORTFOLIO_STAKE).selectExpr(
        "'ENTITY' AS owned_type",
        f"{ENTITY.key} AS owned_enterprise_key",
        *_OWNERSHIP_ATTRIBUTES,
    )
    asset_ownership = tables.silver(ASSET_STAKE).selectExpr(
        "'ASSET' AS owned_type",
        f"{ASSET.key} AS owned_enterprise_key",
        *_OWNERSHIP_ATTRIBUTES,
    )
    group_keys = ["owned_type", "owned_enterprise_key"]
    totals = active_interval_totals(
        entity_ownership.unionByName(asset_ownership),
        group_keys,
        total_pct="ownership_pct",
    )
    return find_periods(
        totals,
        group_keys,
        "total_pct > 1",
        "CAST(max(total_pct) AS DECIMAL(18, 4)) AS peak_pct",
    )

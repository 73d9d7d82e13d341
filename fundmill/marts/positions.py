"""Data marts built on daily positions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from fundmill.commands import command
from fundmill.functions.sql import is_in
from fundmill.operators.dedup import top_n_per_key
from fundmill.operators.joins import skew_join
from fundmill.operators.timelines import as_of_join, latest_active_interval
from fundmill.plans import gold
from fundmill.plans.silver import (
    AMOUNT_COLUMNS,
    ASSET,
    ENTITY,
    FUND,
    PORTFOLIO,
    PORTFOLIO_STAKE,
    SECURITY,
    TEAM,
)
from fundmill.plans.tables import open_tables

# The transaction types summed into each column of the cash flow report.
CASH_FLOWS = {
    "bought_usd": ("BUY",),
    "sold_usd": ("SELL",),
    "income_usd": ("DIVIDEND", "INTEREST"),
    "fees_usd": ("FEE",),
}


@command
def position_detail(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date.min,
    last_day: date = date.max,
) -> DataFrame:
    """List every position with its portfolio, fund and entity, and its security's asset and team.

    The dimensions are joined to each other first, so the positions need three joins instead of six.
    Each join both enforces referential integrity and adds the parent's attributes.
    """
    tables = open_tables(spark, data_dir, first_day, last_day)
    funds = tables.members(gold.FUND, "portfolio_group_name", "vintage_year")
    funds = skew_join(funds, tables.members(gold.TEAM), TEAM.key, "left_semi").drop(
        TEAM.key
    )
    portfolios = skew_join(
        tables.members(gold.PORTFOLIO, "portfolio_name"), funds, FUND.key
    ).drop(FUND.key)

    securities = tables.members(
        gold.SECURITY,
        "security_type",
        "security_group",
        "security_name",
        "bank_loan_id",
        "cusip",
    )
    securities = skew_join(
        securities, tables.members(gold.ENTITY), ENTITY.key, "left_semi"
    )
    securities = skew_join(
        securities, tables.members(gold.ASSET, "asset_name", "asset_type"), ASSET.key
    )
    securities = skew_join(
        securities, tables.members(gold.TEAM, "investment_team_name"), TEAM.key
    )

    positions = tables.unresolved_positions().selectExpr(
        *gold.POSITION_GRAIN, "position_type", *reversed(AMOUNT_COLUMNS)
    )
    positions = skew_join(positions, portfolios, PORTFOLIO.key)
    positions = skew_join(
        positions, tables.members(gold.ENTITY, "entity_name", "entity_type"), ENTITY.key
    )
    return skew_join(
        positions, securities.drop(TEAM.key, ENTITY.key, ASSET.key), SECURITY.key
    )


@command
def position_by_team(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date.min,
    last_day: date = date.max,
) -> DataFrame:
    """Sum daily positions per team, unweighted and allocation-weighted; teams with the same name are combined."""
    tables = open_tables(spark, data_dir, first_day, last_day)
    # Each position is allocated to one team, so the allocation count equals the distinct position count.
    team_totals = (
        tables.allocations()
        .groupBy(TEAM.key, "as_of_date")
        .agg(
            expr("sum(transaction_amount_usd * allocation_pct) AS weighted"),
            expr("sum(transaction_amount_usd) AS total"),
            expr("count(1) AS positions"),
        )
    )
    return (
        tables.describe(team_totals, TEAM, "investment_team_name")
        .groupBy("investment_team_name", "as_of_date")
        .agg(
            expr("sum(weighted) AS weighted_amount_usd"),
            expr("sum(total) AS total_exposure_usd"),
            expr("sum(positions) AS position_count"),
        )
    )


@command
def top_positions_by_team(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """List each team's largest positions by absolute dollar amount."""
    allocations = (
        open_tables(spark, data_dir)
        .allocations()
        .where("transaction_amount_usd IS NOT NULL")
    )
    order_by = ", ".join(["abs(transaction_amount_usd) DESC", *gold.POSITION_GRAIN])
    top_positions = top_n_per_key(
        allocations, [TEAM.key], order_by, count, "position_rank"
    )
    return top_positions.selectExpr(
        TEAM.key, "position_rank", *gold.POSITION_GRAIN, "transaction_amount_usd"
    )


@command
def position_ownership_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each position to its portfolio's latest ownership stake in the entity, as of the position date.

    ``stakes_in_force`` is 0 for a position without ownership, and greater than 1 where stakes overlap.
    """
    tables = open_tables(spark, data_dir)
    join_keys = [PORTFOLIO.key, ENTITY.key]
    ownership = latest_active_interval(
        tables.silver(PORTFOLIO_STAKE), join_keys, "ownership_pct"
    )
    positions = tables.positions().selectExpr(
        *gold.POSITION_GRAIN, "transaction_amount_usd"
    )
    return as_of_join(positions, "as_of_date", ownership, join_keys).selectExpr(
        *positions.columns,
        "coalesce(in_force, 0) AS stakes_in_force",
        "ownership_pct",
        "effective_date",
    )


@command
def fund_cash_flow_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each fund's quarterly purchases, sales, income and fees, and its deployed capital.

    Only sums are needed, so this aggregates the underlying facts directly instead of the positions.
    """
    tables = open_tables(spark, data_dir)
    portfolio_totals = (
        tables.facts()
        .groupBy(PORTFOLIO.key, expr("trunc(as_of_date, 'QUARTER') AS quarter_start"))
        .agg(
            *(
                expr(
                    f"sum(CASE WHEN {is_in('transaction_type', types)} THEN transaction_amount_usd END) AS {column}"
                )
                for column, types in CASH_FLOWS.items()
            )
        )
    )
    fund_totals = (
        tables.describe(portfolio_totals, PORTFOLIO, FUND.key)
        .groupBy(FUND.key, "quarter_start")
        .agg(
            *(expr(f"coalesce(sum({column}), 0) AS {column}") for column in CASH_FLOWS)
        )
        .selectExpr(
            "*",
            f"sum(bought_usd) OVER (PARTITION BY {FUND.key} ORDER BY quarter_start) AS bought_to_date_usd",
        )
    )
    return tables.describe(
        fund_totals, FUND, "committed_capital", "committed_capital_currency"
    ).selectExpr(
        *fund_totals.columns,
        """CASE WHEN committed_capital > 0 AND committed_capital_currency = 'USD'
           THEN double(bought_to_date_usd) / double(committed_capital) END AS deployed_ratio""",
    )

"""Portfolio holdings and their mark-to-market values."""

from pyspark.sql import DataFrame, SparkSession

from fundmill.commands import command
from fundmill.operators.joins import skew_join
from fundmill.operators.timelines import as_of_join, running_totals
from fundmill.plans.silver import PORTFOLIO, PRICE, SECURITY
from fundmill.plans.tables import open_tables

HOLDING_KEYS = (PORTFOLIO.key, SECURITY.key)
SETTLED_TRADE = "transaction_status = 'SETTLED' AND transaction_type IN ('BUY', 'SELL')"


def daily_holdings(facts: DataFrame, **extra_totals: str) -> DataFrame:
    """Compute running totals of settled trades per portfolio, security and ``day``: ``held`` and ``extra_totals``."""
    trades = facts.where(f"{SETTLED_TRADE} AND quantity IS NOT NULL").withColumnRenamed(
        "as_of_date", "day"
    )
    return running_totals(
        trades,
        HOLDING_KEYS,
        held="if(transaction_type = 'BUY', quantity, -quantity)",
        **extra_totals,
    )


@command
def holdings_mark_to_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value each portfolio's holding of each security on its trading days at the last known close price.

    Only securities with an unambiguous market match are priced. Values are in the price's currency.
    """
    tables = open_tables(spark, data_dir)
    holdings = daily_holdings(tables.facts()).selectExpr(
        *HOLDING_KEYS,
        "day AS as_of_date",
        "CAST(held_change AS DECIMAL(38, 6)) AS net_quantity",
        "CAST(held AS DECIMAL(38, 6)) AS held_quantity",
    )

    matched = (
        tables.matches()
        .where("match_status = 'MATCHED'")
        .selectExpr(SECURITY.key, "wso_security_id")
    )
    prices = (
        tables.silver(PRICE)
        .where("price_close IS NOT NULL")
        .selectExpr(
            "wso_security_id",
            "price_date AS day",
            "price_date",
            "price_close",
            "currency",
        )
    )
    priced = as_of_join(
        skew_join(holdings, matched, SECURITY.key, "left"),
        "as_of_date",
        prices,
        ["wso_security_id"],
    )
    return priced.selectExpr(
        "* EXCEPT (wso_security_id)",
        "double(held_quantity) * double(price_close) AS market_value",
    )

"""Daily market risk of holdings: value at risk based on each security's estimated volatility."""

from datetime import date
from statistics import NormalDist

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from fundmill.commands import command
from fundmill.functions.dates import business_day_number
from fundmill.functions.sql import literal
from fundmill.marts.holdings import HOLDING_KEYS, daily_holdings
from fundmill.models.nested_means import HierarchicalMeansModel
from fundmill.models.position_size import SCORING_START_DATE
from fundmill.operators.joins import skew_join
from fundmill.plans.silver import MARKET_SECURITY, PRICE, SECURITY
from fundmill.plans.tables import TableProvider, open_tables
from fundmill.warehouse.store import Warehouse

VOLATILITY_MODEL = "models.daily_variance"

# A security's own history outweighs the prior from its type after about a month of daily prices.
_PRIORS = {"security_type": 20, "wso_security_id": 20}


def daily_returns(tables: TableProvider) -> DataFrame:
    """Compute the ``log_return`` between consecutive closes of each market security, scaled to one business day.

    Variance is proportional to time, so a return over n business days is divided by sqrt(n). This makes
    weekly and monthly series comparable to daily ones. A weekend close is assigned to the previous Friday.
    """
    window = "OVER (PARTITION BY wso_security_id ORDER BY price_date)"
    day_number = business_day_number(
        "date_sub(price_date, greatest(weekday(price_date) - 4, 0))"
    )
    log_return = f"(ln(price_close) - lag(ln(price_close)) {window}) / sqrt(greatest({day_number} - lag({day_number}) {window}, 1))"
    returns = (
        tables.silver(PRICE)
        .where("price_close > 0")
        .selectExpr(
            "wso_security_id",
            "price_date AS return_date",
            f"{log_return} AS log_return",
        )
        .where("log_return IS NOT NULL")
    )
    return tables.describe(returns, MARKET_SECURITY, "security_type")


def _train_variance_model(
    warehouse: Warehouse, returns: DataFrame, score_from: date, robustness: float
) -> HierarchicalMeansModel:
    """Estimate variances as the winsorised mean of squared returns before ``score_from``.

    Returns are capped at ``robustness`` standard deviations, estimated from the security's median absolute
    return, so that one bad close price does not outweigh years of history. Infinity disables the cap.
    """
    robust_stddev = f"median(nullif(abs(log_return), 0)) OVER (PARTITION BY wso_security_id) / {NormalDist().inv_cdf(0.75)}D"
    training_df = returns.where(f"return_date < {literal(score_from)}").selectExpr(
        "*", f"least(abs(log_return), double('{robustness}') * {robust_stddev}) AS move"
    )
    return HierarchicalMeansModel.train(
        warehouse, VOLATILITY_MODEL, training_df, "move * move", _PRIORS
    )


def _predict_variances(
    tables: TableProvider, model: HierarchicalMeansModel
) -> DataFrame:
    """Predict the ``variance`` of each internal security, using the vendor's id and type for matched ones."""
    matched = (
        tables.matches()
        .where("match_status = 'MATCHED'")
        .selectExpr(SECURITY.key, "wso_security_id")
    )
    internal_securities = tables.own_securities().selectExpr(
        SECURITY.key, "security_type AS own_type"
    )
    enriched = skew_join(
        internal_securities,
        tables.describe(matched, MARKET_SECURITY, "security_type"),
        SECURITY.key,
        "left",
    )
    features_df = enriched.withColumn(
        "security_type", expr("if(wso_security_id IS NULL, own_type, security_type)")
    )
    return model.predict(features_df, "variance").selectExpr(
        SECURITY.key, "own_type AS security_type", "variance", "estimated_by"
    )


@command
def position_risk_model(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    score_from: date = SCORING_START_DATE,
    confidence: float = 0.99,
    robustness: float = 5.0,
) -> DataFrame:
    """Train and save a volatility model on prices before ``score_from``, and score holdings from that date on.

    A holding is the net quantity of settled purchases and sales, valued at the trading day's USD unit price;
    fees and income carry no market risk. ``value_at_risk_usd`` is the one-day loss not exceeded with
    probability ``confidence``, and ``expected_shortfall_usd`` is the mean loss beyond it, assuming normally
    distributed returns. A security without an unambiguous market match or prices falls back to the
    volatility of its type.
    """
    tables = open_tables(spark, data_dir)
    model = _train_variance_model(
        Warehouse(spark, warehouse_dir), daily_returns(tables), score_from, robustness
    )

    priced_units = (
        "CASE WHEN transaction_amount_usd IS NOT NULL THEN abs(double(quantity)) END"
    )
    holdings = daily_holdings(
        tables.facts(), usd="abs(double(transaction_amount_usd))", units=priced_units
    )
    unit_price = (
        "coalesce(try_divide(usd_change, units_change), try_divide(usd, units))"
    )
    exposures = holdings.where(f"day >= {literal(score_from)}").selectExpr(
        "*", f"abs(held) * {unit_price} AS exposure_usd"
    )

    quantile = NormalDist().inv_cdf(confidence)
    tail_mean = NormalDist().pdf(quantile) / (1 - confidence)
    return skew_join(
        exposures, _predict_variances(tables, model), SECURITY.key
    ).selectExpr(
        *HOLDING_KEYS,
        "day AS as_of_date",
        "security_type",
        "held AS held_quantity",
        "exposure_usd",
        "sqrt(variance) AS daily_volatility",
        "estimated_by",
        f"exposure_usd * sqrt(variance) * {quantile!r}D AS value_at_risk_usd",
        f"exposure_usd * sqrt(variance) * {tail_mean!r}D AS expected_shortfall_usd",
    )


@command
def risk_model_backtest(
    spark: SparkSession,
    data_dir: str,
    score_from: date = SCORING_START_DATE,
    confidence: float = 0.99,
    robustness: float = 5.0,
) -> DataFrame:
    """Count value-at-risk breaches per security type on out-of-sample returns.

    Out-of-sample returns are not winsorised. A well calibrated model has a ``breach_rate`` near
    one minus ``confidence``.
    """
    tables = open_tables(spark, data_dir)
    returns = tables.for_reuse(daily_returns(tables))
    model = _train_variance_model(Warehouse(spark), returns, score_from, robustness)
    is_breach = f"log_return < -sqrt(variance) * {NormalDist().inv_cdf(confidence)!r}D"
    return (
        model.predict(
            returns.where(f"return_date >= {literal(score_from)}"), "variance"
        )
        .groupBy("security_type")
        .agg(
            expr("count(1) AS return_count"),
            expr(f"count_if({is_breach}) AS breach_count"),
            expr(f"count_if({is_breach}) / count(1) AS breach_rate"),
            expr("sqrt(avg(variance)) AS predicted_volatility"),
            expr("sqrt(avg(log_return * log_return)) AS realised_volatility"),
        )
    )

"""A model of expected position size, used to detect anomalous amounts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fundmill.commands import command
from fundmill.defaults import PERIOD_START
from fundmill.functions.sql import literal
from fundmill.models.nested_means import HierarchicalMeansModel
from fundmill.plans.gold import POSITION_GRAIN
from fundmill.plans.tables import open_tables
from fundmill.warehouse.store import Warehouse

SIZE_MODEL = "models.position_size"
SCORING_START_DATE = PERIOD_START.date()

# Transaction and security type set the order of magnitude. Security group only refines it, given many observations.
_PRIORS = {"transaction_type": 1, "security_type": 3, "security_group": 300}


@command
def position_size_model(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    score_from: date = SCORING_START_DATE,
) -> DataFrame:
    """Train and save a model of log position sizes before ``score_from``, and score positions from that date on.

    A ``residual`` near 7 means that a position is about a thousand times larger than predicted.
    """
    tables = open_tables(spark, data_dir)
    sizes = tables.for_reuse(
        tables.positions("security_type", "security_group")
        .where("transaction_amount_usd <> 0")
        .selectExpr(
            *POSITION_GRAIN,
            "security_type",
            "security_group",
            "ln(abs(transaction_amount_usd)) AS log_size",
        )
    )
    training_df = sizes.where(f"as_of_date < {literal(score_from)}")
    model = HierarchicalMeansModel.train(
        Warehouse(spark, warehouse_dir), SIZE_MODEL, training_df, "log_size", _PRIORS
    )
    scored = model.predict(
        sizes.where(f"as_of_date >= {literal(score_from)}"), "predicted_log_size"
    )
    return scored.selectExpr(
        *POSITION_GRAIN,
        "log_size",
        "predicted_log_size",
        "log_size - predicted_log_size AS residual",
    )

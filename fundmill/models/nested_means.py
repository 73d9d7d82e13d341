"""A regression model that predicts group means, falling back to coarser groups when data is sparse."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from fundmill.files.segment import write_segment
from fundmill.operators.joins import skew_join
from fundmill.warehouse.store import Warehouse


def _group_key(features: Sequence[str]) -> str:
    """Return a SQL expression that combines the feature values into a null-safe composite key."""
    return f"array({', '.join(f'string({feature})' for feature in features)})"


@dataclass(frozen=True)
class HierarchicalMeansModel:
    """Group means, each shrunk towards the estimate of its parent group.

    ``priors`` maps each feature, ordered from coarsest to finest, to the weight of the parent estimate
    as a pseudo-count of observations. A group with few observations therefore stays close to its parent,
    and an unseen group inherits the parent's estimate. Training is a single aggregation and the model is
    stored as a table, so high-cardinality features such as security ids are supported.
    """

    priors: dict[str, int]
    overall_mean: float | None
    groups: DataFrame

    @classmethod
    def train(
        cls,
        warehouse: Warehouse,
        name: str,
        df: DataFrame,
        target: str,
        priors: dict[str, int],
    ) -> Self:
        """Fit the model to the ``target`` expression on ``df``, and save it as the table ``name``."""
        features = list(priors)
        level_keys = ", ".join(
            _group_key(features[:depth]) for depth in range(1, len(features) + 1)
        )
        groups = (
            df.groupBy(*features)
            .agg(
                expr(f"count({target}) AS observations"),
                expr(f"sum({target}) AS total"),
            )
            .selectExpr(
                f"explode(array({level_keys})) AS feature_values",
                "observations",
                "total",
            )
            .groupBy("feature_values")
            .agg(expr("sum(observations) AS observations"), expr("sum(total) AS total"))
        )
        with warehouse.change() as change:
            # Every observation is in one group per feature, so the mean over all groups is the overall mean.
            segment = write_segment(
                groups,
                warehouse.new_folder(name),
                mean="try_divide(sum(total), sum(observations))",
            )
            change.replace(name, segment)
            change.marks[name] = {
                "priors": priors,
                "overall_mean": segment.metrics["mean"],
            }
        return cls.load(warehouse, name)

    @classmethod
    def load(cls, warehouse: Warehouse, name: str) -> Self:
        """Load the latest model saved under ``name``."""
        return cls(groups=warehouse.read(name), **warehouse.mark(name))

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the prediction as ``output_col``, and the finest feature with training data as ``estimated_by``.

        The prediction is null only if the training set was empty.
        """
        overall_mean_sql = (
            "NULL" if self.overall_mean is None else f"'{self.overall_mean!r}'"
        )
        scored = df.selectExpr(
            "*",
            f"double({overall_mean_sql}) AS {output_col}",
            "string(NULL) AS estimated_by",
        )
        features = list(self.priors)
        for depth, (feature, weight) in enumerate(self.priors.items(), start=1):
            keyed = scored.selectExpr(
                "*", f"{_group_key(features[:depth])} AS feature_values"
            )
            groups = self.groups.where(f"size(feature_values) = {depth}")
            scored = skew_join(keyed, groups, "feature_values", "left").selectExpr(
                *df.columns,
                f"coalesce((total + {weight} * {output_col}) / (observations + {weight}), {output_col}) AS {output_col}",
                f"if(observations > 0, '{feature}', estimated_by) AS estimated_by",
            )
        return scored

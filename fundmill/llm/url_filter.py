"""Rule-based URL filtering with a trained classifier as the fallback, in pure Spark SQL.

The model is a logistic regression on hashed character n-grams of the host and path. Its fixed-size
weight vector is embedded in the query plan, so scoring needs no join or shuffle.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    exp,
    explode,
    expr,
    from_json,
    get,
    lit,
    size,
    sqrt,
    transform,
    when,
)

from fundmill.files.scratch import materialize
from fundmill.functions.sql import literal, map_lookup
from fundmill.llm.corpus import balanced_sample

NGRAM_LENGTHS = (3, 4, 5)

_HOST, _PATH = (
    f"regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', {group})"
    for group in (1, 2)
)
URL_PARTS = (
    f"translate({_HOST}, '{ascii_uppercase}', '{ascii_lowercase}') AS host",
    f"{_PATH} AS path",
)


@dataclass(frozen=True)
class UrlRule:
    """Assigns ``verdict`` to URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        """The host and path, as shown in the ``rule`` output column."""
        return self.host + self.path


# Used when the caller does not supply rules.
DEFAULT_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)


@dataclass(frozen=True)
class UrlModel:
    """A logistic regression with one weight per hash bucket. Positive weights favor blocking."""

    weights: Sequence[float]

    def block_probability(self, features: Column) -> Column:
        """Return the predicted probability for an array of bucket indices, treated as a unit-length vector."""
        weights = from_json(
            lit(json.dumps([round(weight, 5) for weight in self.weights])),
            "array<double>",
        )

        def compute_margin(parsed_weights: Column) -> Column:
            return aggregate(
                features,
                lit(0.0),
                lambda acc, bucket: acc + get(parsed_weights, bucket),
            )

        # Bind the weights outside the aggregate: on in-memory rows, Spark evaluates the expression before constant folding.
        return 1 / (
            1
            + exp(-transform(array(weights), compute_margin)[0] / sqrt(size(features)))
        )


def _ngram_features(num_buckets: int) -> str:
    """Return SQL for the feature array: bucket 0 (the intercept), then the hashed n-grams of ``host`` and ``path``."""
    hashed_ngrams = [
        f"""transform(regexp_extract_all(concat('^', lower({part}), '$'), '(?s)(?=(.{{{length}}})).', 1),
            gram -> 1 + pmod(hash('{part}', gram), {num_buckets - 1}))"""
        for part in ("host", "path")
        for length in NGRAM_LENGTHS
    ]
    return f"concat(array(0), {', '.join(hashed_ngrams)}) AS features"


def train_url_model(
    labelled_urls: DataFrame,
    max_examples: int = 2000,
    num_buckets: int = 8192,
    num_steps: int = 25,
    l2: float = 1e-4,
) -> UrlModel:
    """Fit the model on at most ``max_examples`` rows with a ``url`` and a boolean ``blocked`` label.

    Runs ``num_steps`` steps of accelerated gradient descent, one Spark aggregation each, with balanced
    class weights. Rows with a null in either column are dropped. If no rows remain, all weights are
    0 and the model blocks nothing.
    """
    sample = balanced_sample(
        labelled_urls.select("url", "blocked").dropna(),
        "blocked",
        ["url"],
        max_examples,
    )
    featurized = sample.selectExpr("blocked", *URL_PARTS).selectExpr(
        "blocked", _ngram_features(num_buckets)
    )
    materialized = materialize(featurized, "url-examples", blocked="count_if(blocked)")
    weights = lookahead = [0.0] * num_buckets
    if not materialized.row_count:
        return UrlModel(weights)

    # The sample size is bounded, so coalesce to one partition and aggregate without a shuffle.
    examples = materialized.read().coalesce(1)
    blocked_count = materialized.metrics["blocked"]
    class_size = when(col("blocked"), blocked_count).otherwise(
        materialized.row_count - blocked_count
    )
    # The curvature of the logistic loss on unit vectors is at most 1/4, which determines the learning rate.
    learning_rate = 1 / (0.25 + l2)
    for step in range(num_steps):
        error = UrlModel(lookahead).block_probability(col("features")) - col(
            "blocked"
        ).cast("double")
        row_gradients = examples.select(
            "features",
            (error / (2 * class_size * sqrt(size("features")))).alias("slope"),
        )
        by_bucket = (
            row_gradients.select(explode("features").alias("bucket"), "slope")
            .groupBy("bucket")
            .sum("slope")
        )
        gradient = dict(by_bucket.collect())
        updated = [
            weight - learning_rate * (gradient.get(bucket, 0.0) + l2 * weight)
            for bucket, weight in enumerate(lookahead)
        ]
        lookahead = [
            new + step / (step + 3) * (new - old)
            for new, old in zip(updated, weights, strict=True)
        ]
        weights = updated
    return UrlModel(weights)


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    model: UrlModel,
    block_threshold: float = 0.5,
) -> DataFrame:
    """Classify each ``url``, returning ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``block_probability``.

    The longest matching rule sets the verdict, with ties going to the first listed. If no rule matches,
    ``rule`` is null and the URL is blocked when its score exceeds ``block_threshold``.

    A null URL, or one without ``://``, has an empty host and path and is scored by the intercept alone.
    Long URLs are not truncated. Rows with null or duplicate ids are classified independently. Other
    columns are ignored, and empty input produces no rows.
    """
    match_exprs = [
        f"""CASE WHEN endswith(concat('.', host), {literal("." + rule.host)})
            AND startswith(path, {literal(rule.path)}) THEN {literal(rule.name)} END"""
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    rule_verdict = map_lookup(
        "rule", {rule.name: rule.verdict for rule in reversed(rules)}
    )
    return (
        pages.selectExpr("page_id", *URL_PARTS)
        .selectExpr(
            "*",
            f"coalesce({', '.join([*match_exprs, 'string(NULL)'])}) AS rule",
            _ngram_features(len(model.weights)),
        )
        .withColumn("block_probability", model.block_probability(col("features")))
        .withColumn(
            "verdict",
            expr(
                f"coalesce({rule_verdict}, if(block_probability > {block_threshold}, 'block', 'allow'))"
            ),
        )
        .select("page_id", "host", "path", "rule", "verdict", "block_probability")
    )


def filter_pages(
    pages: DataFrame, labelled_urls: DataFrame, rules: Sequence[UrlRule] = DEFAULT_RULES
) -> DataFrame:
    """Train a model on ``labelled_urls`` and return the :func:`classify_urls` verdicts for ``pages``."""
    return classify_urls(pages, rules, train_url_model(labelled_urls))

"""Quality filtering with adaptive thresholds per language and source, in pure Spark SQL.

A single scan computes the metrics for every text. Each signal is then summarised in a quantile sketch per
language and source, and a document is rejected if a signal lies far outside the quartiles of its group.

The sketch is DDSketch (Masson, Rim and Lee, PVLDB 2019): counts per logarithmic bucket, merged by
addition. As a result, large sources are pre-aggregated before the shuffle, small sources fall back to
language or corpus thresholds without another scan, and the results are deterministic.
"""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr

from fundmill.files.scratch import materialize
from fundmill.functions.sql import literal, concat_true_names
from fundmill.llm.arrays import let, total
from fundmill.llm.corpus import read_table, anti_join_docs
from fundmill.operators.joins import skew_join

_WORD_PATTERN = literal(r"[^\x20\x09-\x0D]+")
_SYMBOL_PATTERN = literal("[#*$%&|<>]")
_CONTENT_HASH_EXPR = "xxhash64(text, lang, isnull(lang), source)"
_GROUP_KEY_EXPR = "named_struct('lang', lang, 'source', source)"

# Ratio between consecutive sketch bucket bounds. Values below the minimum are clamped to the lowest bucket.
_BUCKET_GROWTH = 1.005
_MIN_SIGNAL_VALUE = 1e-6
_ZERO_BUCKET = math.ceil(math.log(_MIN_SIGNAL_VALUE, _BUCKET_GROWTH))


@dataclass(frozen=True)
class QualitySignal:
    """A ratio that indicates poor quality when high and, if ``two_sided``, also when low.

    If the quartiles are equal or one is 0, they estimate the spread poorly, so the group's tail is used
    instead. The tail may itself be low-quality data, so that estimate is capped at ``fallback_spread``.
    The same value is used when there is no tail, or the whole corpus is too small to learn from.
    """

    name: str
    value: str
    fallback_spread: float
    two_sided: bool = False


SIGNALS = (
    QualitySignal("word_length", "word_chars / n_words", 0.4, two_sided=True),
    QualitySignal("symbols", "n_symbols / n_words", 0.03),
    QualitySignal("duplicate_lines", "n_dup_lines / n_lines", 0.12),
    QualitySignal("repeated_words", "n_repeat_words / n_words", 0.12),
)


@dataclass(frozen=True)
class QualityRules:
    """Settings for the base rule and for learning thresholds from the documents that pass it.

    A threshold lies ``fence`` times the spread beyond a quartile. The spread is the interquartile range or the
    fallback described in :class:`QualitySignal`. A group needs ``min_group_size`` documents to get its own thresholds.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    fence: float = 3.0
    min_group_size: int = 100
    signals: tuple[QualitySignal, ...] = SIGNALS


def _count_repeated_words(words: str) -> str:
    """Build a SQL expression that counts the words covered by a repeated trigram.

    Sorting makes equal trigrams adjacent. Each trigram is first sorted as one integer, with its hash in the high
    bits and its position in the low bits. Only those with a duplicate hash are then sorted and compared by their words.
    """

    def filter_adjacent_duplicates(array: str, key_template: str) -> str:
        current_key, prev_key, next_key = (
            key_template.format(item)
            for item in ("item", f"get({array}, i - 1)", f"get({array}, i + 1)")
        )
        return (
            f"filter({array}, (item, i) -> {current_key} IN ({prev_key}, {next_key}))"
        )

    first_words = f"slice({words}, 1, greatest(size({words}) - 2, 0))"
    sort_key = f"shiftleft(bigint(hash(word, {words}[i + 1], {words}[i + 2])), 32) + i"
    candidate_positions = f"transform({filter_adjacent_duplicates('tagged', 'shiftright({}, 32)')}, tag -> int(tag & {2**32 - 1}))"
    return let(
        {
            "tagged": f"sort_array(transform({first_words}, (word, i) -> {sort_key}))",
            "spelled": f"sort_array(transform({candidate_positions}, at -> struct(slice({words}, at + 1, 3) AS gram, at AS at)))",
            "starts": f"sort_array({filter_adjacent_duplicates('spelled', '{}.gram')}.at)",
        },
        total("transform(starts, (at, i) -> least(3, at - get(starts, i - 1)))"),
    )


def compute_quality_metrics(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute the counts used by the signals and the base rule result for every row, without a shuffle."""
    counts_expr = let(
        {
            "words": f"regexp_extract_all(body, {_WORD_PATTERN}, 0)",
            "lines": f"filter(split(body, '\\n'), line -> line RLIKE {_WORD_PATTERN})",
        },
        f"""array(named_struct(
            'n_words', bigint(size(words)),
            'word_chars', bigint(length(concat_ws('', words))),
            'n_symbols', bigint(regexp_count(body, {_SYMBOL_PATTERN})),
            'n_dup_lines', bigint(size(lines) - size(array_distinct(lines))),
            'n_repeat_words', {_count_repeated_words("words")},
            'n_lines', size(lines)))""",
    )
    base_failed_expr = f"n_words < {max(rules.min_words, 1)} OR 100 * n_repeat_words > {rules.max_repeat_percent} * n_words"
    return (
        docs.selectExpr(
            "doc_id",
            "lang",
            "source",
            f"{_CONTENT_HASH_EXPR} AS content",
            "coalesce(text, '') AS body",
        )
        .selectExpr(
            "doc_id",
            "string(lang)",
            "string(source)",
            "content",
            f"inline_outer({counts_expr})",
        )
        .selectExpr("*", f"{base_failed_expr} AS base_failed")
    )


def build_signal_sketches(
    metrics_df: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Count the ``documents`` that pass the base rule by ``lang``, ``source``, ``signal`` and ``bucket``."""
    bucket_entries = ", ".join(
        f"'{signal.name}', ceil(log({_BUCKET_GROWTH}D, greatest({signal.value}, {_MIN_SIGNAL_VALUE}D)))"
        for signal in rules.signals
    )
    return (
        metrics_df.where("NOT base_failed")
        .selectExpr(
            "lang", "source", f"explode(map({bucket_entries})) AS (signal, bucket)"
        )
        .groupBy("lang", "source", "signal", "bucket")
        .agg(expr("count(1) AS documents"))
    )


def learn_thresholds(
    sketches_df: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute the ``limits`` for each ``lang`` and ``source``. The input may be a union of sketches from several crawls."""
    agg_exprs = [f"sum(documents) / {len(rules.signals)} AS size"]
    threshold_exprs = []
    for signal in rules.signals:
        name = signal.name
        fallback = f"{signal.fallback_spread}D"
        signal_filter = f"FILTER (WHERE signal = '{name}')"
        agg_exprs.append(
            f"percentile(bucket, array(0.25D, 0.75D, 0.975D), documents) {signal_filter} AS {name}"
        )
        agg_exprs.append(
            f"percentile(nullif(bucket, {_ZERO_BUCKET}), 0.5D, documents) {signal_filter} AS {name}_above_zero"
        )
        quantile_buckets = (
            f"{name}[0]",
            f"{name}[1]",
            f"{name}[2]",
            f"{name}_above_zero",
        )
        q1, q3, tail_quantile, nonzero_median = (
            f"power({_BUCKET_GROWTH}D, {bucket} - 0.5D)" for bucket in quantile_buckets
        )
        # The median of the nonzero values captures the tail even when they are too rare to reach the 97.5th percentile.
        tail_spread = f"least(nullif(greatest({tail_quantile}, {nonzero_median}) - {q1}, 0D), {fallback})"
        min_spread = f"""CASE WHEN size < {rules.min_group_size} THEN {fallback}
            WHEN {name}[0] IN ({name}[1], {_ZERO_BUCKET}) THEN {tail_spread} END"""
        margin = f"{rules.fence}D * greatest({q3} - {q1}, {min_spread})"
        lower_bound = f"{q1} - {margin}" if signal.two_sided else "0D"
        threshold_exprs.append(
            f"struct({lower_bound} AS low, {q3} + {margin} AS high) AS {signal.name}"
        )

    def aggregate_thresholds(level: str, min_size: int, *group_keys: str) -> DataFrame:
        # Aggregation state stays small: one count per bucket, and at most a few thousand buckets.
        limits_expr = f"CASE WHEN size >= {min_size} THEN struct('{level}' AS learned_from, {', '.join(threshold_exprs)}) END"
        return (
            sketches_df.groupBy(*group_keys)
            .agg(*map(expr, agg_exprs))
            .selectExpr(*group_keys, f"{limits_expr} AS of_{level}")
        )

    by_source_df = aggregate_thresholds(
        "source", rules.min_group_size, "lang", "source"
    ).selectExpr("*", "struct(lang) AS language")
    by_language_df = aggregate_thresholds(
        "language", rules.min_group_size, "lang"
    ).selectExpr("struct(lang) AS language", "of_language")
    limits_col = coalesce(
        "of_source", "of_language", aggregate_thresholds("corpus", 1).scalar()
    )
    return skew_join(by_source_df, by_language_df, "language").select(
        "lang", "source", limits_col.alias("limits")
    )


def _apply_quality_rules(docs: DataFrame, rules: QualityRules) -> DataFrame:
    metrics_df = materialize(compute_quality_metrics(docs, rules), "measures").read()
    sketches_df = materialize(
        build_signal_sketches(metrics_df, rules), "sketches"
    ).read()
    thresholds = materialize(
        learn_thresholds(sketches_df, rules).selectExpr(
            f"{_GROUP_KEY_EXPR} AS peers", "limits"
        ),
        "limits",
    )
    outlier_conditions = {
        s.name: f"NOT ({s.value} BETWEEN limits.{s.name}.low AND limits.{s.name}.high)"
        for s in rules.signals
    }
    return (
        skew_join(
            metrics_df.selectExpr("*", f"{_GROUP_KEY_EXPR} AS peers"),
            thresholds.join_side(row_bytes=512),
            "peers",
            "left",
        )
        .selectExpr(
            "*",
            f"if(base_failed, 'base', {concat_true_names(outlier_conditions)}) AS reasons",
            "limits.learned_from",
        )
        .selectExpr("*", "reasons = '' AS kept")
    )


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Evaluate the quality rules for each row of ``docs`` (``doc_id``, ``text``, ``lang``, ``source``).

    Words are split on ASCII whitespace. The output contains the counts, ``base_failed``, ``kept``, the
    rejection ``reasons``, and ``learned_from``, the level at which the thresholds were learned.

    A null or empty text has all counts 0 and fails the base rule. Long texts are not truncated.
    A null language or source forms its own group. Thresholds are inclusive. Rows with a null or
    duplicate id are evaluated independently. Other columns are ignored, and empty input returns
    no rows.
    """
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return _apply_quality_rules(docs, rules).select(
        "doc_id", *count_columns, "base_failed", "kept", "reasons", "learned_from"
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, preserving all columns."""
    return anti_join_docs(
        docs,
        _apply_quality_rules(docs, rules).where("NOT kept"),
        {"doc_id": "doc_id", "content": _CONTENT_HASH_EXPR},
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quality metrics and pass/fail result of every document."""
    return evaluate_quality(read_table(spark, data_dir, "documents"))

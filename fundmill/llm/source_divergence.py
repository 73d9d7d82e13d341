"""Audit vocabulary divergence between the sources of each language, using count-cell ranking.

A term's contribution to a divergence depends only on two counts, so terms with the same two counts form one
*cell*, which is evaluated once and weighted by its number of terms. Millions of terms reduce to few cells.

* For a source's characteristic terms, a cell is a (source count, language count) pair. Cells with equal
  values are merged into a level, levels are ranked by the number of terms ahead of them, and only
  the levels that reach the top N are expanded back into terms, in UTF-8 order.
* For a pair of sources, a cell is the count in each source. A term missing from one source is computed
  from the other's own cells, so only terms that occur in both are paired.

Tasks pre-aggregate term counts before the single large shuffle. It is keyed by term, so a skewed source or
language is spread across all tasks. All arithmetic uses integers.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from fundmill.files.scratch import materialize
from fundmill.llm.corpus import read_table
from fundmill.llm.terms import LETTERS, iter_chunks
from fundmill.llm.words import run_starts
from fundmill.operators.dedup import top_n_per_key
from fundmill.operators.joins import many_to_many_join, skew_join

# Shares (relative frequencies) are expressed in parts per billion.
SCALE = 10**9

_CHUNK_BYTES, _CHUNK_ROWS = 8 << 20, 1 << 17
_COUNTS_PER_TASK = 1 << 21
_GROUP_COLUMNS = ("lang", "source")
_CELL_COLUMNS = (*_GROUP_COLUMNS, "count", "lang_count")


@dataclass(frozen=True)
class AuditConfig:
    """Audit settings: keep terms found in at least ``min_documents`` of a language, and add ``smoothing`` to every count."""

    min_documents: int = 10
    smoothing: int = 2
    top_terms: int = 10

    def share(self, count: str, total: str) -> str:
        """Build SQL for the smoothed share (at least 1) of ``count`` in ``total``, using the ``vocabulary`` size column."""
        numerator = f"(bigint({count}) + {self.smoothing})"
        denominator = f"greatest({total} + {self.smoothing} * vocabulary, 1)"
        decimal_expr = (
            f"CAST({numerator} AS DECIMAL(20, 0)) * {SCALE} DIV {denominator}"
        )
        return f"(1 + if({numerator} < {2**63 // SCALE}, {numerator} * {SCALE} DIV {denominator}, {decimal_expr}))"


def _triangular_distance(p: str, q: str) -> str:
    """Build SQL for one term's contribution to the triangular discrimination between two distributions."""
    return f"(({p} - {q}) * ({p} - {q}) DIV ({p} + {q}))"


def _count_chunk_terms(chunk: pa.Table) -> pa.Table:
    """Return ``count`` and ``documents`` per group and term in a chunk, plus an empty sentinel term for each group."""
    chunk = chunk.sort_by([(name, "ascending") for name in _GROUP_COLUMNS])
    codes = (
        chunk[name].combine_chunks().dictionary_encode().indices.to_numpy()
        for name in _GROUP_COLUMNS
    )
    is_group_start = np.logical_or(*map(run_starts, codes))
    postings = LETTERS.postings(chunk["text"])
    term_ids = np.arange(len(postings.terms)).repeat(postings.holders)
    starts = (
        run_starts(term_ids) | run_starts(is_group_start.cumsum()[postings.places])
    ).nonzero()[0]
    row_indices = np.append(postings.places[starts], is_group_start.nonzero()[0])
    zeros = np.zeros(is_group_start.sum(), np.int64)
    return pa.table(
        {
            **{name: chunk[name].take(row_indices) for name in _GROUP_COLUMNS},
            "term": pa.concat_arrays(
                [postings.terms.take(term_ids[starts]), pa.repeat("", len(zeros))]
            ),
            "count": np.append(np.add.reduceat(postings.counts, starts), zeros),
            "documents": np.append(np.diff(starts, append=len(term_ids)), zeros),
        }
    )


def _sum_counts(counts: list[pa.Table]) -> list[pa.RecordBatch]:
    grouped = pa.concat_tables(counts).group_by(
        [*_GROUP_COLUMNS, "term"], use_threads=False
    )
    sums = grouped.aggregate([("count", "sum"), ("documents", "sum")])
    return sums.rename_columns(counts[0].column_names).to_batches(1 << 16)


def _count_partition_terms(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    buffered_counts = []
    for chunk in iter_chunks(batches, _CHUNK_BYTES, _CHUNK_ROWS):
        buffered_counts.append(_count_chunk_terms(chunk))
        if sum(map(len, buffered_counts)) >= _COUNTS_PER_TASK:
            yield from _sum_counts(buffered_counts)
            buffered_counts = []
    if buffered_counts:
        yield from _sum_counts(buffered_counts)


def _build_vocabulary(docs: DataFrame, audit: AuditConfig) -> DataFrame:
    """Return ``lang_count`` and per-source counts (``uses``) for each language and retained term, including the sentinel."""
    texts_df = docs.selectExpr(
        *(f"coalesce(string({name}), '') AS {name}" for name in _GROUP_COLUMNS), "text"
    )
    return (
        texts_df.mapInArrow(
            _count_partition_terms,
            "lang string, source string, term string, count long, documents long",
        )
        .repartition("lang", "term")
        .groupBy("term", *_GROUP_COLUMNS)
        .agg(expr("sum(count) AS count"), expr("sum(documents) AS documents"))
        .groupBy("term", "lang")
        .agg(
            expr("sum(count) AS lang_count"),
            expr("sum(documents) AS documents"),
            expr("sort_array(collect_list(struct(source, count))) AS uses"),
        )
        .where(f"documents >= {audit.min_documents} OR term = ''")
        .drop("documents")
    )


def _compute_group_totals(cells: DataFrame, terms: DataFrame) -> DataFrame:
    """Return each group's ``total`` term occurrences, with its language's ``lang_total`` and ``vocabulary`` size."""
    lang_totals_df = terms.groupBy("lang").agg(
        expr("sum(lang_count) AS lang_total"),
        expr("count_if(lang_count > 0) AS vocabulary"),
    )
    return skew_join(
        cells.groupBy(*_GROUP_COLUMNS).agg(expr("sum(count * multiplicity) AS total")),
        lang_totals_df,
        "lang",
    )


def _find_characteristic_terms(
    term_counts: DataFrame, cells: DataFrame, groups: DataFrame, audit: AuditConfig
) -> DataFrame:
    scored_df = (
        skew_join(cells.where("count > 0"), groups, _GROUP_COLUMNS)
        .selectExpr(
            "*",
            f"{audit.share('count', 'total')} AS p",
            f"{audit.share('lang_count', 'lang_total')} AS q",
        )
        .where("p > q")
        .selectExpr(
            *_CELL_COLUMNS, "multiplicity", f"{_triangular_distance('p', 'q')} AS value"
        )
    )
    levels_df = scored_df.groupBy(*_GROUP_COLUMNS, "value").agg(
        expr("sum(multiplicity) AS level_size")
    )
    # Every level has at least one term, so the top N terms lie within the top N levels.
    rank_offset_expr = "sum(level_size) OVER (PARTITION BY lang, source ORDER BY value DESC) - level_size AS ahead"
    top_levels_df = top_n_per_key(
        levels_df, _GROUP_COLUMNS, "value DESC", audit.top_terms
    ).selectExpr(*_GROUP_COLUMNS, "value", rank_offset_expr)
    top_cells_df = skew_join(
        scored_df,
        top_levels_df.where(f"ahead < {audit.top_terms}"),
        [*_GROUP_COLUMNS, "value"],
    )
    top_cells_df = materialize(top_cells_df.drop("multiplicity"), "top-cells").read()
    return (
        top_n_per_key(
            skew_join(term_counts, top_cells_df, _CELL_COLUMNS),
            [*_GROUP_COLUMNS, "value"],
            "term",
            audit.top_terms,
            "place",
        )
        .selectExpr(
            *_GROUP_COLUMNS,
            "'term' AS part",
            "term AS item",
            "value",
            "int(ahead + place) AS rank",
        )
        .where(f"rank <= {audit.top_terms}")
    )


def _compute_pairwise_divergence(
    terms: DataFrame, cells: DataFrame, groups: DataFrame, audit: AuditConfig
) -> DataFrame:
    """Compute each source pair's divergence from an all-zero-count baseline, corrected for terms in either source and in both."""
    left_df = groups.selectExpr(
        *_GROUP_COLUMNS, "total", "vocabulary", f"{audit.share('0', 'total')} AS p0"
    )
    right_df = left_df.selectExpr(
        "lang", "source AS item", "total AS item_total", "p0 AS q0"
    )
    p = f"{audit.share('count', 'total')} AS p"
    q = f"{audit.share('item_count', 'item_total')} AS q"
    zero_count_distance = _triangular_distance("p0", "q0")

    source_cells_df = cells.groupBy(*_GROUP_COLUMNS, "count").agg(
        expr("sum(multiplicity) AS multiplicity")
    )
    source_cells_df = materialize(
        skew_join(source_cells_df, left_df, _GROUP_COLUMNS).selectExpr("*", p),
        "own-cells",
    ).read()
    # Each group has exactly one zero-count cell (the empty sentinel term), so the baseline is added once per pair.
    baseline = f"if(count = 0 AND source < item, vocabulary * {zero_count_distance}, 0)"
    one_sided_df = many_to_many_join(
        source_cells_df, right_df, ["lang"], also="source <> item"
    ).selectExpr(
        *_GROUP_COLUMNS,
        "item",
        f"{baseline} + multiplicity * ({_triangular_distance('p', 'q0')} - {zero_count_distance}) AS amount",
    )

    joint_cells_df = (
        terms.where("lang_count > 0")
        .selectExpr("lang", "uses", "posexplode(uses) AS (place, own)")
        .selectExpr(
            "lang",
            "own.*",
            "inline(slice(uses, place + 2, size(uses))) AS (item, item_count)",
        )
        .groupBy(*_GROUP_COLUMNS, "item", "count", "item_count")
        .agg(expr("count(1) AS multiplicity"))
    )
    correction = f"{_triangular_distance('p', 'q')} - {_triangular_distance('p', 'q0')} - {_triangular_distance('p0', 'q')} + {zero_count_distance}"
    two_sided_df = (
        skew_join(
            skew_join(joint_cells_df, left_df, _GROUP_COLUMNS),
            right_df,
            ["lang", "item"],
        )
        .selectExpr("*", p, q)
        .selectExpr(*_GROUP_COLUMNS, "item", f"multiplicity * ({correction}) AS amount")
    )
    return (
        one_sided_df.union(two_sided_df)
        .groupBy(
            "lang",
            expr("least(source, item) AS low"),
            expr("greatest(source, item) AS high"),
        )
        .agg(expr("sum(amount) AS value"))
        .selectExpr(
            "lang",
            "stack(2, low, 'pair', high, high, 'pair', low) AS (source, part, item)",
            "value",
        )
        .selectExpr(
            "*",
            "row_number() OVER (PARTITION BY lang, source ORDER BY value DESC, item) AS rank",
        )
    )


def audit_sources(docs: DataFrame, audit: AuditConfig = AuditConfig()) -> DataFrame:
    """Return rows of ``part``, ``item``, ``value`` and ``rank`` for each (``lang``, ``source``) group.

    Terms are runs of ASCII letters and non-ASCII characters in ``text``, with A-Z lowercased. Given two
    smoothed shares p and q, in parts per billion, a term's value is (p - q)² / (p + q), rounded down.
    Part "pair" ranks the language's other sources by that value summed over the language's retained terms.
    Part "term" lists the ``top_terms`` that occur in the group and are overrepresented relative to its language.

    A null text, language or source is treated as an empty string, and long texts are not truncated. A group
    without terms still gets its pair rows, with value 0 if the language retains no terms. Ties are broken by
    item in UTF-8 order. Duplicate rows count as separate documents. Other columns are ignored, and
    empty input returns no rows.
    """
    terms = materialize(_build_vocabulary(docs, audit), "terms").read()
    term_counts = terms.selectExpr("lang", "term", "lang_count", "inline(uses)")
    cells = materialize(
        term_counts.groupBy(*_CELL_COLUMNS).agg(expr("count(1) AS multiplicity")),
        "cells",
    ).read()
    groups = materialize(_compute_group_totals(cells, terms), "groups").read()
    return _compute_pairwise_divergence(terms, cells, groups, audit).union(
        _find_characteristic_terms(term_counts, cells, groups, audit)
    )


def document_source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's divergence from the other sources of its language, and its ten most characteristic terms."""
    return audit_sources(read_table(spark, data_dir, "documents"))

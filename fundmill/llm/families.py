"""Similarity join for large families of near-duplicates, computed relative to each family's centre.

A page template or a licence can have millions of variants. Their *centre* is the set of elements that a majority
of them contain. If two sets contain weights a and b of a centre of weight c, their overlap is a + b - c plus the
overlap of their symmetric *differences* from the centre. Each set's results can therefore be derived from the
centre's, using only the few elements in which they differ.

A set's *shortfall* is how far its half of a + b - c falls below its half of the overlap required for a link. Sets
with no shortfall all link to each other. They form the family's *core*, whose pairs are never enumerated. This is
only an optimization and does not affect the results.

Each set has a ``set_id``, a size ``n_shingles``, weighted shared ``elements`` and the ``anchors`` of its prefix.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from fundmill.files.scratch import materialize
from fundmill.llm.arrays import let, total
from fundmill.llm.inverted_lists import InvertedIndex
from fundmill.operators.joins import skew_join

# Weighted Boyer-Moore majority vote over a set's prefix anchors. Selects the majority anchor, if there is one.
FAMILY_KEY_EXPR = """aggregate(
    filter(elements, element -> array_contains(anchors, element.anchor)),
    struct(0L AS anchor, 0L AS lead),
    (best, next) -> struct(
        if(next.weight > best.lead, next.anchor, best.anchor) AS anchor,
        abs(best.lead + if(next.anchor = best.anchor, next.weight, -next.weight)) AS lead
    )
).anchor"""


def find_large_families(sets: DataFrame, min_members: int) -> DataFrame | None:
    """Return the sets in families with at least ``min_members`` members, or None if there is no such family."""
    sizes_df = (
        sets.groupBy("family")
        .agg(expr("count(1) AS members"))
        .where(f"members >= {min_members}")
    )
    large_families = materialize(sizes_df, "families")
    return (
        skew_join(sets, large_families.join_side(row_bytes=32), "family")
        if large_families.row_count
        else None
    )


def diff_against_centres(
    members: DataFrame, percent: int, count_links: bool
) -> DataFrame:
    """Compute each set's ``differences`` from its family's centre, its ``shortfall``, and its ``core`` id, if any.

    If ``count_links`` is false, a core only has to be connected, so it includes every set that links to the
    family's representative, the set with the lowest shortfall.
    """
    centres_df = (
        members.selectExpr("family", "members", "inline(elements)")
        .groupBy("family", "members", "signature", "weight")
        .count()
        .where("2 * count > members")
        # The collected list is bounded: a centre has fewer than twice as many elements as the average member.
        .groupBy("family")
        .agg(expr("collect_list(struct(signature, weight)) AS centre"))
    )
    elements_expr = "transform(elements, element -> struct(element.signature AS signature, element.weight AS weight))"
    closeness_expr = f"{total('elements.weight')} - {total('differences.weight')}"
    shortfall_expr = f"{2 * percent} * n_shingles - {100 + percent} * ({closeness_expr}) AS shortfall"
    diffs_df = (
        skew_join(members, centres_df, "family", "left")
        .selectExpr(
            "*",
            f"{_symmetric_difference(elements_expr, 'coalesce(centre, array())')} AS differences",
        )
        .selectExpr("set_id", "family", "copies", "differences", shortfall_expr)
    )
    diffs_df = materialize(diffs_df, "differences").read()
    core_condition = "shortfall <= 0"
    columns = diffs_df.columns
    if not count_links:
        representatives_df = diffs_df.groupBy("family").agg(
            expr("min(struct(shortfall, set_id, differences)) AS typical")
        )
        concat_expr = "concat(differences, typical.differences)"
        sym_diff_expr = _symmetric_difference("differences", "typical.differences")
        twice_overlap_expr = (
            f"{total(f'{concat_expr}.weight')} - {total(f'{sym_diff_expr}.weight')}"
        )
        diffs_df = skew_join(
            diffs_df, materialize(representatives_df, "typical").read(), "family"
        )
        core_condition = (
            f"{100 + percent} * ({twice_overlap_expr}) >= shortfall + typical.shortfall"
        )
    # Core ids are negative, so they never collide with set ids.
    return diffs_df.selectExpr(
        *columns, f"CASE WHEN {core_condition} THEN ~family END AS core"
    )


def derived_links(cell: pa.Table, percent: int) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the index of each set in a cell's ``low`` part, with the later sets in its ``high`` part that it links to.

    The cell must contain sets from a single family, sorted by ``part``.
    """
    differences = cell["differences"].combine_chunks()
    signatures, weights = (
        column.to_numpy() for column in differences.flatten().flatten()
    )
    index = InvertedIndex(
        len(cell), differences.value_parent_indices().to_numpy(), signatures, weights
    )
    shortfalls = cell["shortfall"].to_numpy()
    parts = cell["part"].to_numpy()
    high_start = parts.searchsorted(cell["high"][0].as_py())
    for probe in range(parts.searchsorted(cell["low"][0].as_py(), "right")):
        first_candidate = max(probe + 1, high_start)
        scaled_overlaps = 2 * (100 + percent) * index.overlaps(probe, first_candidate)
        yield probe, first_candidate + (
            scaled_overlaps >= shortfalls[probe] + shortfalls[first_candidate:]
        ).nonzero()[0]


def _symmetric_difference(left: str, right: str) -> str:
    """Build a SQL expression for the elements that occur in exactly one of two arrays."""
    unique_condition = (
        "NOT element <=> get(merged, at - 1) AND NOT element <=> get(merged, at + 1)"
    )
    return let(
        {"merged": f"sort_array(concat({left}, {right}))"},
        f"filter(merged, (element, at) -> {unique_condition})",
    )

"""Exact edit-distance join that uses a q-gram filter to limit the candidate pairs.

Each string is split into a fixed number of non-overlapping q-grams. k edits affect at most k of them, so
a matching string contains all the others, in order and at nearly the same offsets. Joining on individual
q-grams would pair all names containing "TERM LOAN", so the join key combines all unaffected q-grams. There
is one key per choice of k q-grams to omit (the gaps) and, on the probe side, per change in each gap's length.
Two strings therefore share a key only if they are equal outside k short gaps. Short strings are verified in
the join condition, so the number of shuffled pairs is proportional to the size of the result.
"""

import math
from collections.abc import Iterator
from itertools import accumulate, combinations

from pyspark.sql import DataFrame

from fundmill.files.scratch import materialize
from fundmill.operators.joins import many_to_many_join, skew_join
from fundmill.session import run_in_parallel, get_shuffle_partitions

_MAX_QGRAMS = 8
_MAX_KEYS_PER_PROBE = 400

# Strings up to this length are shuffled with each of their join keys. Longer ones are looked up per candidate pair.
_MAX_CARRIED_LENGTH = 64


def _gap_length_deltas(num_gaps: int, edits: int) -> Iterator[tuple[int, ...]]:
    """Yield every tuple of ``num_gaps`` length changes whose absolute values sum to at most ``edits``."""
    if not num_gaps:
        yield ()
        return
    for delta in range(-edits, edits + 1):
        yield from (
            (delta, *rest)
            for rest in _gap_length_deltas(num_gaps - 1, edits - abs(delta))
        )


def _qgram_count(max_distance: int) -> int:
    """Return the largest q-gram count within the per-probe key limit, but at least ``max_distance + 1``."""
    num_deltas = sum(1 for _ in _gap_length_deltas(max_distance, max_distance))
    allowed_counts = (
        n
        for n in range(_MAX_QGRAMS + 1)
        if math.comb(n, max_distance) * num_deltas <= _MAX_KEYS_PER_PROBE
    )
    return max(max_distance + 1, *allowed_counts)


def _keys(
    text_df: DataFrame, hash_column: str, max_distance: int, edits: int
) -> DataFrame:
    """Generate a join ``key`` per string, choice of gaps, and change in gap lengths allowed by ``edits``.

    Each row identifies its string by the hash in ``hash_column``.
    """
    num_qgrams = _qgram_count(max_distance)
    patterns = set()
    for gap_set_id, gaps in enumerate(combinations(range(num_qgrams), max_distance)):
        for deltas in _gap_length_deltas(max_distance, edits):
            runs = zip(
                (0, *(gap + 1 for gap in gaps)),
                (*gaps, num_qgrams),
                accumulate(deltas, initial=0),
                strict=True,
            )
            offsets = (
                value
                for first, end, shift in runs
                for value in (first, end, shift if first < end else 0)
            )
            patterns.add((gap_set_id, sum(deltas), *offsets))

    runs = range(max_distance + 1)
    pattern_columns = [
        "gaps",
        "growth",
        *(f"{name}_{run}" for run in runs for name in ("first", "end", "shift")),
    ]
    patterns_sql = ", ".join(
        f"struct({', '.join(map(str, pattern))})" for pattern in sorted(patterns)
    )

    def substring_expr(run: int) -> str:
        start, end = (
            f"int({name}_{run} * cut_length DIV {num_qgrams})"
            for name in ("first", "end")
        )
        return f"substr(text, {start} + shift_{run} + 1, {end} - {start})"

    return (
        # Repartition first, because a small input explodes into many keys.
        text_df.repartition(get_shuffle_partitions(text_df.sparkSession), "text")
        .selectExpr(
            "text",
            f"xxhash64(text) AS {hash_column}",
            "bigint(length(text)) AS own_length",
        )
        .selectExpr(
            "*", f"inline(array({patterns_sql})) AS ({', '.join(pattern_columns)})"
        )
        .selectExpr("*", "own_length - growth AS cut_length")
        .where("cut_length >= 0")
        .selectExpr(
            hash_column,
            f"if(own_length <= {_MAX_CARRIED_LENGTH}, text, NULL) AS {hash_column}_of",
            f"xxhash64(cut_length, gaps, {', '.join(map(substring_expr, runs))}) AS key",
        )
    )


def edit_distance_join(
    probe_df: DataFrame, other_df: DataFrame, max_distance: int
) -> DataFrame:
    """Return the distinct (``probe``, ``other``) pairs whose ``distance`` is at most ``max_distance``.

    Both inputs have a single string column. The Levenshtein distance is computed on the code points of
    whole strings, and nulls never match. The probe side generates about ten times as many keys per
    string as the other side, so pass the smaller input first.
    """
    if max_distance < 0:
        raise ValueError("the distance cannot be negative")
    distinct_dfs = (df.toDF("text").dropna().distinct() for df in (probe_df, other_df))
    probe_df, other_df = run_in_parallel(
        probe_df.sparkSession, lambda df: materialize(df, "texts").read(), distinct_dfs
    )
    probe_keys_df = _keys(probe_df, "probe_hash", max_distance, edits=max_distance)
    other_keys_df = _keys(other_df, "other_hash", max_distance, edits=0)
    candidate_condition = (
        f"(levenshtein(probe_hash_of, other_hash_of, {max_distance}) >= 0) IS NOT FALSE"
    )
    candidates_df = many_to_many_join(
        probe_keys_df, other_keys_df, ["key"], candidate_condition, exploded=True
    )
    pairs_df = candidates_df.select("probe_hash", "other_hash").distinct()
    for side, df in {"probe": probe_df, "other": other_df}.items():
        # Force a sort-merge join: strings compress so well that file size is a poor estimate of broadcast size.
        lookup_df = df.selectExpr(
            f"xxhash64(text) AS {side}_hash", f"text AS {side}"
        ).hint("merge")
        pairs_df = skew_join(pairs_df, lookup_df, f"{side}_hash")
    distances_df = pairs_df.selectExpr(
        "probe", "other", f"levenshtein(probe, other, {max_distance}) AS distance"
    )
    return distances_df.where("distance >= 0")

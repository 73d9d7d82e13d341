"""Tests that compare each operator with a brute-force reference implementation on small random inputs."""

import random
from collections import Counter
from datetime import date, timedelta
from itertools import groupby, pairwise

import pytest

from fundmill.operators import graph, matching, ordering, timelines
from fundmill.operators.joins import skew_join, left_join_children
from tests.comparing import assert_same_rows, values
from tests.deliveries import utc_timestamp


def day(offset: int) -> date:
    return date(2024, 1, 1) + timedelta(offset)


@pytest.fixture
def chance() -> random.Random:
    return random.Random(7)


@pytest.fixture
def intervals(chance) -> list[tuple]:
    """Return intervals for three keys: one with a single interval, one with a few, one with many that nest and overlap."""
    return [
        (
            key,
            day(start),
            (
                None
                if chance.random() < 0.04
                else day(start + chance.choice([1, 2, 5, 17, 60]))
            ),
            start + 1,
        )
        for key, size in enumerate([1, 4, 90])
        for start in chance.sample(range(300), size)
    ]


INTERVALS_SCHEMA = "k INT, effective_date DATE, end_date DATE, amount INT"


def in_force(intervals: list[tuple], key: int, as_of: date) -> list[tuple]:
    return [
        (start, amount)
        for k, start, end, amount in intervals
        if k == key and start <= as_of < (end or date.max)
    ]


def test_as_of_join_finds_latest_active_interval(frame, intervals):
    probes = [(key, day(offset)) for key in range(4) for offset in range(-2, 370)]
    timeline_df = timelines.latest_active_interval(
        frame(INTERVALS_SCHEMA, intervals), ["k"], "amount"
    )
    joined_df = timelines.as_of_join(
        frame("k INT, d DATE", probes), "d", timeline_df, ["k"]
    )
    active = {probe: in_force(intervals, *probe) for probe in probes}
    expected = [
        (*probe, len(active[probe]), *max(active[probe], default=(None, None)))
        for probe in probes
    ]
    assert (
        values(joined_df, "k", "d", "coalesce(in_force, 0)", "effective_date", "amount")
        == expected
    )


def test_find_periods_returns_maximal_ranges_above_threshold(frame, intervals):
    expected = []
    for key in range(3):
        totals = [
            (offset, sum(amount for _, amount in in_force(intervals, key, day(offset))))
            for offset in range(400)
        ]
        for is_above, period in groupby(totals, lambda total: total[1] > 150):
            offsets, sums = zip(*period, strict=True)
            if is_above:
                expected.append(
                    (
                        key,
                        day(offsets[0]),
                        None if offsets[-1] == 399 else day(offsets[-1] + 1),
                        max(sums),
                    )
                )
    timeline_df = timelines.active_interval_totals(
        frame(INTERVALS_SCHEMA, intervals), ["k"], total="amount"
    )
    assert (
        values(timelines.find_periods(timeline_df, ["k"], "total > 150", "max(total)"))
        == expected
    )


def test_connected_components_handles_long_chains_hubs_and_cycles(frame, chance):
    chain = chance.sample(range(200), 200)
    hub = [(1000, spoke) for spoke in range(1001, 1100)]
    edges = [
        *pairwise(chain),
        *hub,
        (2000, 2001),
        (2001, 2002),
        (2002, 2000),
        (2000, 2001),
        (3000, 3000),
    ]
    labelled = values(
        graph.connected_components(frame("src INT, dst INT", edges)),
        "component",
        "node",
    )
    members = sorted(
        [node for _, node in group]
        for _, group in groupby(labelled, lambda row: row[0])
    )
    assert members == [list(range(200)), list(range(1000, 1100)), [2000, 2001, 2002]]


def test_connected_components_is_empty_with_only_self_loops(frame):
    assert values(graph.connected_components(frame("src INT, dst INT", [(1, 1)]))) == []


def test_walks_simple_paths_and_shortest_paths_match_brute_force(
    frame, chance, monkeypatch
):
    monkeypatch.setattr(graph, "_EDGES_PER_BUNDLE", 2)
    edges = [
        (chance.randrange(9), chance.randrange(9), label) for label in range(16)
    ] + [
        (0, 0, 16),
        (0, 1, 17),
        (0, 1, 18),
    ]
    walks, frontier = [], [([node], []) for node in range(9)]
    for _ in range(4):
        frontier = [
            ([*nodes, b], [*labels, n])
            for nodes, labels in frontier
            for a, b, n in edges
            if a == nodes[-1]
        ]
        walks += frontier
    all_walks = sorted((nodes[0], nodes[-1], labels) for nodes, labels in walks)
    paths = sorted(
        (nodes[0], nodes[-1], labels)
        for nodes, labels in walks
        if len(set(nodes)) == len(nodes)
    )
    shortest = [
        min(group, key=lambda path: len(path[2]))
        for _, group in groupby(paths, lambda path: path[:2])
    ]

    edges_df = frame("src INT, dst INT, label INT", edges)
    assert values(graph.find_paths(edges_df, 4, revisit=True)) == all_walks
    assert values(graph.find_paths(edges_df, 4, revisit=False)) == paths
    assert values(graph.find_shortest_paths(edges_df, 4)) == shortest


def test_matching_equals_all_pairs_comparison(frame, chance):
    levels = [
        matching.MatchLevel("A", "a"),
        matching.MatchLevel("B", "b"),
        matching.MatchLevel("C", "c", scope="kind"),
    ]
    left, right = (
        [(n, *chance.choices(["x", "y", "z", None, None], k=4)) for n in range(size)]
        for size in (60, 12)
    )
    pairs = []
    for record in left:
        for candidate in right:
            is_equal = [
                a is not None and a == b
                for a, b in zip(record[1:], candidate[1:], strict=True)
            ]
            matched_levels = [
                level
                for level, ok in enumerate(
                    [is_equal[0], is_equal[1], is_equal[2] and is_equal[3]]
                )
                if ok
            ]
            pairs += (
                [(record[0], matched_levels[0], candidate[0])] if matched_levels else []
            )
    best_matches = {record_id: (None, None, None) for record_id, *_ in left}
    for record_id, level, candidate in sorted(pairs, reverse=True):
        best_matches[record_id] = (
            level,
            candidate,
            sum(pair[:2] == (record_id, level) for pair in pairs),
        )

    schema = "a STRING, b STRING, c STRING, kind STRING"
    inputs = (
        frame(f"id INT, {schema}", left),
        "id",
        frame(f"other INT, {schema}", right),
    )
    assert values(
        matching.find_candidate_pairs(*inputs, ["other"], levels),
        "id",
        "level",
        "other",
    ) == sorted(pairs)
    assert dict(values(matching.count_candidates(*inputs, levels))) == Counter(
        record_id for record_id, *_ in pairs
    )
    matched = values(
        matching.find_best_match(*inputs, ["other"], levels),
        "id",
        "level",
        "match.other",
        "holders",
    )
    assert matched == [
        (record_id, *outcome) for record_id, outcome in best_matches.items()
    ]


def test_rank_in_chunks_equals_single_window(frame, chance):
    df = frame(
        "k INT, name STRING",
        [
            (min(n % 7, 2), str(name))
            for n, name in enumerate(chance.sample(range(9999), 300))
        ],
    )
    ranked_df = ordering.rank_in_chunks(
        df.selectExpr("*", "left(name, 1) AS chunk"), ["k"], ["chunk"], "name"
    )
    window_exprs = (
        "row_number() OVER (PARTITION BY k ORDER BY name)",
        "count(1) OVER (PARTITION BY k)",
    )
    assert values(ranked_df, "k", "name", "rank", "key_size") == values(
        df, "k", "name", *window_exprs
    )


@pytest.mark.parametrize("chunk_seconds", [1, 4, 1_000_000])
def test_versions_are_independent_of_chunk_size(frame, chance, chunk_seconds):
    start = utc_timestamp("2025-01-01")
    rows = sorted(
        (
            key,
            start + timedelta(seconds=second),
            chance.choice(["a", "a", "a", "b", None]),
        )
        for key in range(3)
        for second in chance.sample(range(90), 50)
    )
    expected = []
    for key, key_rows in groupby(rows, lambda row: row[0]):
        starts = [next(run) for _, run in groupby(key_rows, lambda row: row[2])]
        ends = [*(row[1] for row in starts[1:]), None]
        for version, (row, end) in enumerate(zip(starts, ends, strict=True), start=1):
            expected.append((key, version, row[2], row[1], end, end is None))
    history_df = ordering.versions(
        frame("k INT, t TIMESTAMP, v STRING", rows), "k", "t", ["v"], chunk_seconds
    )
    assert values(history_df) == expected


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_equals_regular_join(frame, how):
    left_df = frame("k STRING, x INT", [("a", 1), ("a", 2), ("b", 3), (None, 4)])
    right_df = frame("k STRING, y INT", [("a", 5), ("a", 6), ("c", 7), (None, 8)])
    assert_same_rows(
        skew_join(left_df, right_df, "k", how), left_df.join(right_df, "k", how)
    )


def test_skew_join_matches_int_and_bigint_keys(frame):
    assert values(
        skew_join(frame("k INT", [(1,), (2,)]), frame("k BIGINT, y INT", [(1, 5)]), "k")
    ) == [(1, 5)]


def test_left_join_children_equals_regular_left_join(frame):
    parents_df = frame("k INT, x INT", [(1, 1), (2, 2)])
    children_df = frame("k INT, y INT", [(1, 5), (1, 6), (3, 7)])
    assert_same_rows(
        left_join_children(parents_df, children_df, "k"),
        parents_df.join(children_df, "k", "left"),
    )

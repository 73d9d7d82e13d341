import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fundmill.files import segment
from fundmill.llm import near_duplicates
from fundmill.llm.near_duplicates import (
    SimilarityConfig,
    _bucket_postings,
    drop_near_duplicates,
    jaccard_components,
)
from fundmill.llm.set_join import SortedSets, SkipJoin
from tests.comparing import values
from tests.llm.texts import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    apply_random_edits,
    prose,
    with_conflicting_columns,
)


def shingle_set(text):
    words = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def clusters_by_brute_force(rows, percent=75):
    sets = {doc_id: shingle_set(text) for doc_id, text in rows}
    labels, link_counts = {doc_id: doc_id for doc_id in sets}, Counter()
    for a, b in combinations(sets, 2):
        overlap = len(sets[a] & sets[b])
        if overlap and 100 * overlap >= percent * (
            len(sets[a]) + len(sets[b]) - overlap
        ):
            link_counts.update([a, b])
            low, high = sorted([labels[a], labels[b]])
            labels = {
                doc_id: low if label == high else label
                for doc_id, label in labels.items()
            }
    return [
        (doc_id, len(sets[doc_id]), labels[doc_id], link_counts[doc_id])
        for doc_id in sorted(sets)
    ]


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "WORD",
        "a b",
        "a  B",
        "b a",
        "École a",
        "école a",
    ]
    boilerplate = prose(rng, 40)
    for size, length in [(120, 90), (12, 400), *[(3, 30)] * 20]:
        base = prose(rng, length)
        texts += [
            " ".join(apply_random_edits(rng, base, rng.randint(0, 1 + length // 30)))
            for _ in range(size)
        ]
    texts += [" ".join(boilerplate + prose(rng, rng.randint(3, 60))) for _ in range(60)]
    chain = prose(rng, 400)
    texts += [" ".join(chain[start : start + 74]) for start in range(0, 300, 10)]
    rng.shuffle(texts)
    return list(enumerate(texts, start=-5))


def test_components_and_link_counts_match_brute_force(frame, corpus):
    docs = with_conflicting_columns(
        frame(DOCS_SCHEMA, corpus).repartition(3),
        "n_shingles",
        "set_id",
        "component_id",
    )
    assert values(jaccard_components(docs)) == clusters_by_brute_force(corpus)


def test_matches_brute_force_with_split_posting_lists_and_broadcast_disabled(
    frame, corpus, monkeypatch
):
    monkeypatch.setattr(segment, "MAX_BROADCAST_BYTES", -1)
    components_df = jaccard_components(
        frame(DOCS_SCHEMA, corpus), SimilarityConfig(percent=60, part_elements=1500)
    )
    assert values(components_df) == clusters_by_brute_force(corpus, percent=60)


@pytest.mark.parametrize("count_links", [True, False])
def test_matches_brute_force_when_clusters_are_joined_via_centroids(
    frame, corpus, count_links
):
    components_df = jaccard_components(
        frame(DOCS_SCHEMA, corpus),
        SimilarityConfig(part_elements=3000, large_family=2),
        count_links,
    )
    assert values(components_df) == [
        row[: 3 + count_links] for row in clusters_by_brute_force(corpus)
    ]


def test_template_variants_are_linked_and_counted_without_pairwise_comparison(
    frame, monkeypatch
):
    template = " ".join(prose(random.Random(2), 60))
    captured_cells = []
    original_cells = near_duplicates._cells
    monkeypatch.setattr(
        near_duplicates,
        "_cells",
        lambda *args: captured_cells.append(original_cells(*args))
        or captured_cells[-1],
    )
    components_df = jaccard_components(
        frame(
            DOCS_SCHEMA,
            [(doc_id, f"{template} visitor {doc_id}") for doc_id in range(5000)],
        )
    )
    assert values(components_df) == [(doc_id, 58, 0, 4999) for doc_id in range(5000)]
    assert [cells_df.isEmpty() for cells_df in captured_cells] == [True, True]


def test_loose_cluster_is_compared_using_only_set_differences(frame, monkeypatch):
    rng = random.Random(3)
    captured_cells = []
    original_cells = near_duplicates._cells
    template = prose(rng, 200)

    def make_variant():
        replacements = dict(zip(rng.sample(range(200), 4), prose(rng, 4), strict=True))
        return " ".join(replacements.get(i, word) for i, word in enumerate(template))

    rows = [(doc_id, make_variant()) for doc_id in range(400)]
    monkeypatch.setattr(
        near_duplicates,
        "_cells",
        lambda *args: captured_cells.append(original_cells(*args))
        or captured_cells[-1],
    )
    actual = values(jaccard_components(frame(DOCS_SCHEMA, rows)))
    assert (
        actual == clusters_by_brute_force(rows)
        and 10 < len({component for _, _, component, _ in actual}) < 390
    )
    assert (
        values(captured_cells[0], "max(size(differences))") <= [20]
        and captured_cells[1].isEmpty()
    )


def test_ties_null_ids_and_duplicate_rows(frame):
    seven_words, eight_words, nine_words = (
        " ".join("abcdefghi"[:length]) for length in (7, 8, 9)
    )
    rows = [
        (1, seven_words),
        (2, eight_words),
        (3, "x " + nine_words),
        (4, "same"),
        (4, "same"),
        (None, "same"),
        (5, "p"),
        (5, "q"),
    ]
    docs = with_conflicting_columns(
        frame(DOCS_SCHEMA, [*rows, (6, None), (7, None)]), "leaders", "component_id"
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert values(deduplicated_df, "doc_id") == [1, 3, 4, 5, 5, 6, 7]


def test_empty_table(frame):
    assert values(jaccard_components(frame(DOCS_SCHEMA, []))) == []


def test_shingle_common_to_all_sets_does_not_skew_buckets():
    buckets = list(
        _bucket_postings({set_id: np.array([42]) for set_id in range(6400)}, 64)
    )
    assert max(len(postings) for _, _, (_, _, postings) in buckets) < 200


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.tuples(st.sets(st.integers(0, 7), min_size=1), st.integers(0, 3)),
        min_size=2,
        max_size=14,
    ),
    st.lists(st.tuples(st.integers(1, 6), st.booleans()), min_size=8, max_size=8),
    st.integers(30, 100),
)
def test_skip_join_finds_exactly_the_owned_pairs(set_specs, elements, percent):
    weights, is_owned = map(np.array, zip(*elements, strict=True))
    sets_by_size = sorted(
        (n_unique + weights[list(shared)].sum(), sorted(shared))
        for shared, n_unique in set_specs
    )
    sizes, members = zip(*sets_by_size, strict=True)
    expected = []
    for a, b in combinations(range(len(sizes)), 2):
        common = sorted(set(members[a]) & set(members[b]))
        overlap = weights[common].sum()
        if (
            100 * overlap >= percent * (sizes[a] + sizes[b] - overlap)
            and is_owned[common[0]]
        ):
            expected.append((a, b))

    sets = SortedSets(
        np.array(sizes),
        np.array(list(map(len, members))),
        np.concatenate(members),
        weights,
    )
    assert (
        sorted(
            (a, b)
            for b, matches in SkipJoin(sets, is_owned, percent).links()
            for a in matches
        )
        == expected
    )

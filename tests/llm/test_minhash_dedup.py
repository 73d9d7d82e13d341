import random
from dataclasses import replace
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fundmill.files import segment
from fundmill.llm import minhash_dedup
from fundmill.llm.minhash_dedup import (
    NEAR_DUPLICATE_CONFIG,
    MinHashConfig,
    document_minhash_groups,
    minhash_components,
)
from fundmill.llm.superminhash import (
    compute_band_hashes,
    draw_permutation_step,
    signatures,
    build_verified_forest,
)
from fundmill.plain_sql import render_sql
from tests.comparing import assert_same_rows, connect, values
from tests.llm.texts import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    apply_random_edits,
    prose,
    with_conflicting_columns,
)


def signature_by_brute_force(elements, n_slots):
    """Compute the SuperMinHash signature from each element's full permutation, without early stopping."""
    signature = [2**63 - 1] * n_slots
    for element in elements:
        permutation = list(range(n_slots))
        for rank in range(n_slots):
            (swap_index,), (hash_value,) = draw_permutation_step(
                np.array([element]), rank, n_slots
            )
            permutation[rank], permutation[swap_index] = (
                permutation[swap_index],
                permutation[rank],
            )
            signature[permutation[rank]] = min(signature[permutation[rank]], hash_value)
    return signature


def make_signature_pairs(n_pairs, shared, own):
    """Return signatures for pairs of sets with `shared` common elements and `own` elements unique to each side."""
    elements = np.random.default_rng(22).integers(
        -(2**63), 2**63, (n_pairs, shared + 2 * own)
    )
    sides = elements[:, :-own], elements[:, own:]
    return [
        signatures(side.ravel(), np.full(n_pairs, shared + own), 200) for side in sides
    ]


def components_by_brute_force(rows):
    shingle_sets = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        shingle_sets.append(
            {tuple(words[start : start + 4]) for start in range(max(len(words) - 3, 1))}
            - {()}
        )
    labels = [doc_id for doc_id, _ in rows]
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if left and 100 * len(left & right) >= 80 * len(left | right):
            merged = labels[i], labels[j]
            labels = [min(merged) if label in merged else label for label in labels]
    return sorted(
        (row[0], len(shingles), label, row[0] == label)
        for row, shingles, label in zip(rows, shingle_sets, labels)
    )


def test_early_stopping_signatures_match_full_permutations():
    sizes = np.array([1, 0, 2, 7, 30, 150])
    elements = np.random.default_rng(23).integers(-(2**63), 2**63, sizes.sum())
    expected = [
        signature_by_brute_force(set_elements, 24)
        for set_elements in np.split(elements, sizes.cumsum()[:-1])
    ]
    assert signatures(elements, sizes, 24).tolist() == expected


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_standard_minhash():
    estimates = np.equal(*make_signature_pairs(2000, shared=20, own=10)).mean(axis=1)
    assert (
        estimates.mean() == pytest.approx(0.5, abs=0.003)
        and estimates.var() < 0.65 * 0.25 / 200
    )


@pytest.mark.parametrize("own", [1, 10, 100])
def test_every_pair_at_the_threshold_shares_a_band(own):
    shared_bands = np.equal(
        *(
            compute_band_hashes(side, 40)
            for side in make_signature_pairs(2000, 8 * own, own)
        )
    ).sum(axis=1)
    assert shared_bands.min() > 0 and shared_bands.mean() == pytest.approx(
        40 * 0.8**5, rel=0.03
    )
    assert max(NEAR_DUPLICATE_CONFIG.miss_chance, MinHashConfig().miss_chance) < 1e-6


@pytest.mark.parametrize("cell_shingles", [2000, NEAR_DUPLICATE_CONFIG.cell_shingles])
def test_components_match_brute_force_regardless_of_cell_size(
    frame, monkeypatch, cell_shingles
):
    if cell_shingles == 2000:
        monkeypatch.setattr(segment, "MAX_BROADCAST_BYTES", -1)
    rng = random.Random(24)
    template = prose(rng, 120)
    passage = prose(rng, 60)
    chain = [prose(rng, 90)]
    boundary_case = prose(rng, 13)
    for _ in range(30):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    word_lists = (
        [apply_random_edits(rng, template, rng.randint(2, 5)) for _ in range(90)]
        + chain
        + [boundary_case, boundary_case[:11], boundary_case[3:]]
    )
    word_lists += [passage + prose(rng, rng.randint(5, 25)) for _ in range(40)]
    texts = [
        *map(" ".join, word_lists),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "A b",
        "a\tB ",
        "É",
        "é",
    ]
    rows = list(zip(rng.sample(range(1000), len(texts)), texts, strict=True))
    docs = with_conflicting_columns(
        frame(DOCS_SCHEMA, rows), "kept", "component_id", "bands", "cell"
    ).repartition(3)
    actual = values(
        minhash_components(
            docs, replace(NEAR_DUPLICATE_CONFIG, cell_shingles=cell_shingles)
        )
    )
    assert actual == components_by_brute_force(rows)
    assert 50 < sum(kept for *_, kept in actual) < len(rows) - 50


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.sets(st.integers(0, 7), min_size=1),
            st.sets(st.integers(0, 3), min_size=1),
            st.integers(0, 1),
        ),
        min_size=1,
        max_size=10,
    ),
    st.integers(30, 100),
)
def test_forest_components_match_components_of_verified_pairs(sets, percent):
    components = {node: {node} for node in range(len(sets))}
    shingles, bands, sides = zip(*sets, strict=True)
    for a, b in combinations(components, 2):
        is_similar = 100 * len(shingles[a] & shingles[b]) >= percent * len(
            shingles[a] | shingles[b]
        )
        if (
            is_similar
            and bands[a] & bands[b]
            and (sides[a] != sides[b] or len(set(sides)) == 1)
        ):
            components |= dict.fromkeys(merged := components[a] | components[b], merged)

    columns = {
        "shingles": [*map(list, shingles)],
        "bands": [*map(list, bands)],
        "side": sides,
    }
    edges = build_verified_forest(
        pa.table(
            columns | dict.fromkeys(("set_id", "node", "popularity"), [*components])
        ),
        percent,
    )
    roots = {node: node for node in components} | dict(
        zip(*edges.to_pydict().values(), strict=True)
    )
    assert {a: {b for b in roots if roots[b] == roots[a]} for a in roots} == components


def test_connected_part_of_large_cluster_is_replicated_only_to_compare_with_outliers(
    frame, monkeypatch
):
    rng = random.Random(27)
    captured_visits = []
    original_guest_visits = minhash_dedup._guest_visits
    template = prose(rng, 100)
    texts = [[*template, f"visitor{i}"] for i in range(600)]
    for offset in range(4):
        # Two texts below the similarity threshold to the template, but with enough overlap that no bound prunes them.
        texts += [
            [*template[offset:], *suffix, last_word]
            for suffix in [prose(rng, 25)]
            for last_word in ("a", "b")
        ]
    rows = list(enumerate(map(" ".join, texts)))
    monkeypatch.setattr(
        minhash_dedup,
        "_guest_visits",
        lambda *args: captured_visits.append(original_guest_visits(*args))
        or captured_visits[0],
    )
    actual = values(
        minhash_components(
            frame(DOCS_SCHEMA, rows),
            replace(NEAR_DUPLICATE_CONFIG, cell_shingles=30_000),
        )
    )
    assert (
        actual == components_by_brute_force(rows)
        and sum(kept for *_, kept in actual) == 5
    )
    # Comparing all ten cells pairwise would produce over 5,000 replicated rows.
    assert 600 < captured_visits[0].count() < 1400


def test_null_and_duplicate_ids(frame):
    long_text, other_text = (
        " ".join(prose(random.Random(seed), 30_000)) for seed in (25, 26)
    )
    rows = [
        (None, long_text),
        (5, f"{long_text} more"),
        (5, f"{long_text} more"),
        (5, other_text),
        (3, f"{other_text} too"),
        (None, "alone"),
    ]
    assert values(
        minhash_components(frame(DOCS_SCHEMA, rows)), "doc_id", "component_id", "kept"
    ) == [
        (None, None, True),
        (None, 5, False),
        (3, 3, True),
        (5, 3, False),
        *[(5, 5, True)] * 2,
    ]


def test_document_minhash_groups_match_reference_sql(spark, tables_dir):
    expected = (
        connect(tables_dir).sql(render_sql("document_minhash_groups")).to_arrow_table()
    )
    assert_same_rows(document_minhash_groups(spark, tables_dir), expected)


def test_empty_table(frame):
    assert values(minhash_components(frame(DOCS_SCHEMA, []))) == []

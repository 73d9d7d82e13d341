import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from fundmill.llm import lexical_search, mask_search
from fundmill.llm.lexical_search import (
    RankingConfig,
    benchmark_search,
    build_index,
    rank_documents,
    search,
)
from fundmill.llm.mask_search import IndexShard, TopKResults
from fundmill.plain_sql import render_sql
from tests.comparing import assert_same_rows, connect, values
from tests.llm.texts import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    prose,
    with_conflicting_columns,
)

ITEMS_SCHEMA = "item_id long, text string"


def count_terms(text):
    return Counter(
        re.findall(
            r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+",
            (text or "").encode().lower().decode(),
        )
    )


def scores_by_brute_force(docs, items, top_k):
    docs = [(doc_id, count_terms(text)) for doc_id, text in docs if count_terms(text)]
    doc_freqs = Counter(t for _, terms in docs for t in terms)
    total_terms = sum(t.total() for _, t in docs)
    results = Counter()
    idf = {
        term: math.floor(1000 * math.log((2 * len(docs) + 2) / (2 * doc_freq + 1)))
        for term, doc_freq in doc_freqs.items()
    }
    for item_id, text in set(items):
        query_terms, scores = count_terms(text), []
        for doc_id, terms in docs:
            norm = 75 + 25 * terms.total() * len(docs) // total_terms
            score = sum(
                query_terms[t] * idf[t] * (10**9 * tf // (1000 * tf + 12 * norm))
                for t, tf in terms.items()
            )
            scores += [(-score, doc_id is None, doc_id)] * (score > 0)
        results.update(
            (item_id, rank, row[2], -row[0])
            for rank, row in enumerate(sorted(scores)[:top_k], start=1)
        )
    return results


@pytest.mark.parametrize("floors_from", [2, lexical_search._MIN_SHARDS_FOR_FLOORS])
def test_mask_search_matches_brute_force_across_shards_and_blocks(
    frame, monkeypatch, floors_from
):
    monkeypatch.setattr(lexical_search, "_MIN_SHARDS_FOR_FLOORS", floors_from)
    monkeypatch.setattr(lexical_search, "_SHARD_DOCUMENTS", 64)
    monkeypatch.setattr(mask_search, "_MAX_MASK_BITS", 500)
    rng = random.Random(21)
    vocabulary = [*prose(rng, 200), "A1", "a1", "x_y", "É", "é", "🙂"]

    def generate_text(n_words):
        return " ".join(
            rng.choices(
                vocabulary,
                [1 / (1 + n % 200) for n in range(len(vocabulary))],
                k=n_words,
            )
        )

    docs = [
        (rng.randint(-9, 10**6), generate_text(rng.randint(0, 80))) for _ in range(400)
    ]
    docs += [(doc_id, "tied words") for doc_id in (*range(12, 0, -1), None)] + [
        (None, "nameless"),
        (7, "nameless"),
    ] * 2
    docs += enumerate(EDGE_CASE_TEXTS)
    items = [(item_id, generate_text(rng.randint(1, 12))) for item_id in range(20)] + [
        (20, generate_text(900)),
        (21, "unknown"),
    ]
    items += [
        (22, "Tied tied"),
        (22, "Tied tied"),
        (22, "word"),
        (None, "nameless"),
        *enumerate(EDGE_CASE_TEXTS, start=30),
    ]
    corpus = with_conflicting_columns(
        frame(DOCS_SCHEMA, docs), "item_id", "score", "terms"
    ).repartition(2)
    queries = with_conflicting_columns(
        frame(ITEMS_SCHEMA, items), "doc_id", "query", "rank"
    )
    actual = values(
        rank_documents(corpus, queries, RankingConfig(top=5, block_terms=100))
    )
    assert Counter(actual) == scores_by_brute_force(docs, items, 5)


def test_prunes_masks_that_cannot_enter_top_k():
    postings = np.concatenate(
        [np.arange(4000), *(np.arange(term, 4000, 40 + term) for term in range(12))]
    )
    doc_freqs = np.array(
        [4000, *(len(range(term, 4000, 40 + term)) for term in range(12))]
    )
    doc_keys = np.column_stack([np.zeros(4000, int), np.arange(4000)])
    weights = np.array([1, *range(100, 112)])
    shard = IndexShard(doc_keys, doc_freqs, postings, np.ones(len(postings), np.int64))
    top_k = TopKResults(3)
    assert shard.search(np.arange(13), weights, top_k) < 100
    assert (
        top_k.entries[:, 0].tolist()
        == sorted(np.bincount(postings, weights.repeat(doc_freqs)))[:-4:-1]
    )


def test_score_floors_from_sampled_shards_keep_tied_documents(frame, monkeypatch):
    captured_floors = []
    original_floors = lexical_search._floors
    monkeypatch.setattr(
        lexical_search,
        "_floors",
        lambda *args: captured_floors.append(original_floors(*args))
        or captured_floors[-1],
    )
    monkeypatch.setattr(lexical_search, "_MIN_SHARDS_FOR_FLOORS", 2)
    docs = [
        (doc_id, "tied words" if doc_id % 2 else "other words") for doc_id in range(300)
    ] + [(300, "rare")]
    items = [(1, "tied"), (2, "rare")]
    ranked_df = rank_documents(
        frame(DOCS_SCHEMA, docs).repartition(16),
        frame(ITEMS_SCHEMA, items),
        RankingConfig(top=3),
    )
    assert Counter(values(ranked_df)) == scores_by_brute_force(docs, items, 3)
    assert [list(block.values()) for block in captured_floors] == [
        values(ranked_df.where("item_id = 1"), "min(score)")
    ]


def test_skips_shard_below_score_floor():
    doc_keys = np.column_stack([np.zeros(50, int), np.arange(50)])
    shard = IndexShard(doc_keys, np.array([50]), np.arange(50), np.arange(50))
    query = (np.array([0]), np.array([2]))
    assert shard.search(*query, TopKResults(3, floor=99)) == 0
    shard.search(*query, top_k := TopKResults(3, floor=98))
    assert top_k.entries.tolist() == [[98, 0, 49]]


def test_appended_indexes_are_searched_as_single_index(spark, frame, tmp_path):
    docs = [(1, "old news"), (2, "old old story"), (3, "fresh news"), (4, None)]
    items = [(1, "news story")]
    for batch in (docs[:2], docs[2:3], docs[3:]):
        build_index(frame(DOCS_SCHEMA, batch)).write.mode("append").parquet(
            str(tmp_path)
        )
    ranked_df = search(spark.read.parquet(str(tmp_path)), frame(ITEMS_SCHEMA, items))
    assert Counter(values(ranked_df)) == scores_by_brute_force(docs, items, 20)


def test_benchmark_search_matches_reference_sql(spark, tables_dir):
    expected = connect(tables_dir).sql(render_sql("benchmark_search")).to_arrow_table()
    assert_same_rows(benchmark_search(spark, tables_dir), expected)


def test_empty_tables(frame):
    assert (
        values(
            rank_documents(frame(DOCS_SCHEMA, []), frame(ITEMS_SCHEMA, [(1, "word")]))
        )
        == []
    )
    assert (
        values(
            rank_documents(frame(DOCS_SCHEMA, [(1, "word")]), frame(ITEMS_SCHEMA, []))
        )
        == []
    )

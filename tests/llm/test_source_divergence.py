import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from fundmill.llm import source_divergence
from fundmill.llm.source_divergence import (
    AuditConfig,
    audit_sources,
    document_source_divergence,
)
from fundmill.llm.terms import LETTERS, iter_chunks
from fundmill.plain_sql import render_sql
from tests.comparing import assert_same_rows, connect, values
from tests.llm.texts import EDGE_CASE_TEXTS, with_conflicting_columns

DOCS_SCHEMA = "text string, lang string, source string"


def tokenize(text):
    return re.findall(
        r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def audit_by_brute_force(rows, config):
    def smoothed_shares(counts, vocabulary):
        total = sum(counts[term] + config.smoothing for term in vocabulary)
        return {
            term: 1 + 10**9 * (counts[term] + config.smoothing) // total
            for term in vocabulary
        }

    def rank_by_score(scores):
        sorted_scores = sorted(
            scores.items(), key=lambda entry: (-entry[1], entry[0].encode())
        )
        return [(*entry, rank) for rank, entry in enumerate(sorted_scores, start=1)]

    counts = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    results = []
    for text, lang, source in rows:
        counts[lang or ""][source or ""].update(tokenize(text))
        doc_freqs[lang or ""].update(set(tokenize(text)))
    for lang, source_counts in counts.items():
        vocabulary = [
            term
            for term, doc_freq in doc_freqs[lang].items()
            if doc_freq >= config.min_documents
        ]
        baseline_shares, source_shares = smoothed_shares(
            sum(source_counts.values(), Counter()), vocabulary
        ), {name: smoothed_shares(c, vocabulary) for name, c in source_counts.items()}
        for source, p in source_shares.items():
            divergences = {
                name: sum((p[t] - q[t]) ** 2 // (p[t] + q[t]) for t in vocabulary)
                for name, q in source_shares.items()
                if q is not p
            }
            term_scores = {
                t: (p[t] - q) ** 2 // (p[t] + q)
                for t, q in baseline_shares.items()
                if source_counts[source][t] and p[t] > q
            }
            results += [
                (lang, source, "pair", *row) for row in rank_by_score(divergences)
            ]
            results += [
                (lang, source, "term", *row)
                for row in rank_by_score(term_scores)[: config.top_terms]
            ]
    return sorted(results)


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.none() | st.text("aAzZ@[`{ 9\nÉé🙂\x00", max_size=12), min_size=1, max_size=9
    ),
    st.integers(1, 30),
)
def test_chunked_postings_preserve_term_counts(texts, text_bytes):
    actual = []
    for chunk in iter_chunks(
        pa.table({"text": pa.array(texts, pa.string())}).to_batches(4),
        text_bytes,
        max_rows=3,
    ):
        postings, term_counts = LETTERS.postings(chunk["text"]), [
            Counter() for _ in range(len(chunk))
        ]
        terms = [
            term
            for term, doc_freq in zip(postings.terms.to_pylist(), postings.holders)
            for _ in range(doc_freq)
        ]
        for term, doc_index, count in zip(
            terms, postings.places, postings.counts, strict=True
        ):
            term_counts[doc_index][term] = count
        assert len(chunk) <= 3 and postings.sizes.tolist() == [
            counter.total() for counter in term_counts
        ]
        actual += term_counts
    assert actual == [Counter(tokenize(text)) for text in texts]


def test_audit_matches_brute_force_with_ties_and_edge_cases(frame, monkeypatch):
    monkeypatch.setattr(source_divergence, "_CHUNK_ROWS", 8)
    monkeypatch.setattr(source_divergence, "_COUNTS_PER_TASK", 60)
    # In UTF-16 order, the emoji would sort before the full-width letter.
    tied_terms = "🙂 ｚ é z zz b a1c"
    rng = random.Random(20)
    word_pool = (
        "the The THE ÉCOLE école x_y rare seldom once".split() + tied_terms.split()
    )
    rows = [
        (
            " ".join(rng.choices(word_pool, k=rng.randint(0, 6))),
            rng.choice(["en", "", None]),
            f"s{i % 5}",
        )
        for i in range(150)
    ]
    rows += [(text, "en", None) for text in EDGE_CASE_TEXTS] * 3 + [
        (None, "en", "silent")
    ]
    rows += [
        (tied_terms, "tie", "one"),
        ("other", "tie", "two"),
        ("other", "tie", "🙂"),
        ("other", "tie", "ｚ"),
    ] * 3
    rows += [
        ("few", "none kept", "a"),
        ("words", "none kept", "b"),
        *[("alone", "solo", "only")] * 3,
    ]
    docs_df = with_conflicting_columns(
        frame(DOCS_SCHEMA, rows), "term", "count", "item", "rank", "value"
    ).repartition(3)
    config = AuditConfig(min_documents=3, top_terms=7)
    assert values(audit_sources(docs_df, config)) == audit_by_brute_force(rows, config)


def test_shares_stay_exact_beyond_64_bits(spark):
    counts = [0, 9_223_372_033, 9_223_372_035, 7 * 10**13]
    counts_df = spark.sql(
        f"SELECT explode(array{tuple(counts)}) AS count, {9 * 10**13} AS total, 12345678901 AS vocabulary"
    )
    expected = [
        1 + 10**9 * (count + 2) // (9 * 10**13 + 2 * 12345678901) for count in counts
    ]
    assert values(counts_df, AuditConfig().share("count", "total")) == expected


def test_full_table_matches_reference_sql(spark, tables_dir):
    expected = (
        connect(tables_dir)
        .sql(render_sql("document_source_divergence"))
        .to_arrow_table()
    )
    assert_same_rows(document_source_divergence(spark, tables_dir), expected)


def test_empty_table(frame):
    assert values(audit_sources(frame(DOCS_SCHEMA, []))) == []

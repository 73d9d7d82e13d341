"""Compare functions that read a directory of tables with Python reference implementations on the same data."""

import base64
import hashlib
import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from fundmill.llm.near_duplicates import document_near_duplicates
from fundmill.llm.packing import document_packing
from fundmill.llm.quality import SIGNALS, document_quality
from fundmill.llm.warc import archive_pages
from tests.comparing import values
from tests.llm.test_near_duplicates import shingle_set
from tests.llm.test_packing import tokenizer_path
from tests.llm.test_quality import WORD, counts_by_brute_force


@pytest.fixture(scope="module")
def documents(tables_dir):
    return (
        pq.read_table(f"{tables_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    )


def test_near_duplicates_match_all_pairs_comparison(spark, tables_dir, documents):
    shingles_by_doc = {row["doc_id"]: shingle_set(row["text"]) for row in documents}
    clusters, degrees, inverted_index = (
        {doc_id: {doc_id} for doc_id in shingles_by_doc},
        Counter(),
        defaultdict(list),
    )
    for doc_id, shingles in shingles_by_doc.items():
        for other_id, overlap in Counter(
            other_id for shingle in shingles for other_id in inverted_index[shingle]
        ).items():
            if 100 * overlap >= 75 * (
                len(shingles) + len(shingles_by_doc[other_id]) - overlap
            ):
                degrees.update([doc_id, other_id])
                clusters |= dict.fromkeys(
                    merged := clusters[doc_id] | clusters[other_id], merged
                )
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    expected = [
        (doc_id, len(shingles), min(clusters[doc_id]), degrees[doc_id])
        for doc_id, shingles in shingles_by_doc.items()
    ]
    assert values(document_near_duplicates(spark, tables_dir)) == expected


def test_quality_filter_matches_per_group_iqr_fences(spark, tables_dir, documents):
    def compute_fences(scores, signal):
        buckets = np.array(
            [math.ceil(math.log(max(score, 1e-6), 1.005)) for score in scores]
        )
        zero_bucket = math.ceil(math.log(1e-6, 1.005))
        quantiles = np.quantile(buckets, [0.25, 0.75, 0.975])
        q1, q3, tail_quantile = 1.005 ** (quantiles - 0.5)
        spread = q3 - q1
        if quantiles[0] in (quantiles[1], zero_bucket):
            nonzero_median = (
                1.005 ** (np.median(buckets[buckets > zero_bucket]) - 0.5)
                if buckets.max() > zero_bucket
                else tail_quantile
            )
            spread = max(
                spread,
                min(
                    max(tail_quantile, nonzero_median) - q1 or math.inf,
                    signal.fallback_spread,
                ),
            )
        return q1 - 3 * spread if signal.two_sided else 0, q3 + 3 * spread

    scores_by_doc = {}
    scores_by_group = defaultdict(list)
    for row in documents:
        n_words, n_chars, n_symbols, n_duplicate_lines, n_repeated_words, failed = (
            counts_by_brute_force(row["text"] or "")
        )
        if not failed:
            n_lines = sum(bool(WORD.search(line)) for line in row["text"].split("\n"))
            group_keys = [(row["lang"], row["source"]), (row["lang"],), ()]
            doc_scores = (
                n_chars / n_words,
                n_symbols / n_words,
                n_duplicate_lines / n_lines,
                n_repeated_words / n_words,
            )
            scores_by_doc[row["doc_id"]] = group_keys, doc_scores
            for group_key in group_keys:
                scores_by_group[group_key].append(doc_scores)
    fences = {
        group_key: list(map(compute_fences, zip(*rows), SIGNALS))
        for group_key, rows in scores_by_group.items()
        if len(rows) >= 100
    }
    expected_ids = [
        doc_id
        for doc_id, (group_keys, doc_scores) in scores_by_doc.items()
        if all(
            low <= score <= high
            for score, (low, high) in zip(
                doc_scores, next(filter(None, map(fences.get, group_keys)))
            )
        )
    ]
    assert values(
        document_quality(spark, tables_dir).where("kept"), "doc_id"
    ) == expected_ids and len(expected_ids) < len(scores_by_doc)


def test_archived_pages_match_source_table_digests(spark, tables_dir):
    first_id_by_payload, expected = {}, []
    for row in (
        pq.read_table(f"{tables_dir}/pages.parquet").sort_by("page_id").to_pylist()
    ):
        payload = (row["html"] or "").encode()
        first_id = first_id_by_payload.setdefault(payload, row["page_id"])
        digest = base64.b32encode(hashlib.sha1(payload).digest())
        type_and_ref = (
            ("response", None) if first_id == row["page_id"] else ("revisit", first_id)
        )
        expected.append((row["page_id"], len(payload), digest.decode(), *type_and_ref))
    assert values(archive_pages(spark, tables_dir)) == expected


def test_packing_includes_every_token_once_and_leaves_no_gaps(
    spark, tables_dir, documents
):
    encode = Tokenizer.from_file(tokenizer_path()).encode
    tokens = {
        row["doc_id"]: [*encode(row["text"] or "", add_special_tokens=False).ids, 0]
        for row in documents
    }
    pieces = values(document_packing(spark, tables_dir).drop("doc_tokens"))
    doc_offsets = Counter()
    sequence_lengths = Counter()
    for doc_id, start, length, checksum, *_ in pieces:
        assert (start, checksum) == (
            doc_offsets[doc_id],
            zlib.crc32(np.array(tokens[doc_id][start : start + length], "<u4")),
        )
        doc_offsets[doc_id] += length
    for _, _, length, _, sequence, offset in sorted(
        pieces, key=lambda piece: piece[4:]
    ):
        assert offset == sequence_lengths[sequence] <= 1024 - length
        sequence_lengths[sequence] += length
    assert doc_offsets == {doc_id: len(ids) for doc_id, ids in tokens.items()}

import os
import random
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fundmill.llm.packing import (
    OpenSequences,
    best_fit_decreasing,
    tokenize_and_split,
    pack_documents,
    build_training_sequences,
)
from fundmill.llm.tokenization import BatchTokenizer
from tests.comparing import values
from tests.llm.texts import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    prose,
    with_conflicting_columns,
)


def tokenizer_path(name="byte_bpe_50k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(tokenizer_path())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_batch_tokenizer_matches_reference_tokenizer(name):
    rng = random.Random(12)
    reference = Tokenizer.from_file(tokenizer_path(name))
    fragments = [
        *"ab.,!'1éßí÷×жΩ🙂語 \n\t\r\x1c\x7f\x85\u00a0\u1680\u2003\u3000",
        " ",
        " ",
        "'ll",
        "the",
        "...",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 20))) for _ in range(5000)]
    actual = BatchTokenizer(reference.to_str())(pa.array(["skipped", *texts]).slice(1))
    assert [ids.tolist() for ids in actual] == [
        reference.encode(text, add_special_tokens=False).ids for text in texts
    ]


@settings(deadline=None)
@given(st.lists(st.integers(1, 16), max_size=60))
def test_places_each_chunk_in_best_fit_sequence(lengths):
    sequences, fill_levels = OpenSequences(16), {}
    for length in lengths:
        best_fit_level = max(
            (used for used in fill_levels.values() if used + length <= 16), default=0
        )
        sequence_id, offset = sequences.place(length)
        assert offset == best_fit_level == fill_levels.get(sequence_id, 0)
        fill_levels[sequence_id] = offset + length


def test_documents_round_trip_through_packed_sequences(frame, ids_of):
    rng = random.Random(13)
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *(" ".join(prose(rng, rng.randint(1, 50))) for _ in range(600)),
            ]
        )
    )
    docs = with_conflicting_columns(frame(DOCS_SCHEMA, rows), "ids", "start", "length")
    chunks_df = tokenize_and_split(docs, tokenizer_path(), window=64).selectExpr(
        "*", "'old' AS offset", "1 AS pool"
    )
    sequences = build_training_sequences(
        best_fit_decreasing(chunks_df, 64, pool_size=500), 64, pad_id=7
    ).collect()

    restored = {}
    for sequence in sequences:
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        assert [0, *accumulate(piece.length for piece in sequence.pieces)][:-1] == [
            p.offset for p in sequence.pieces
        ]
        assert ids[sequence.n_tokens :] == [7] * (
            0 if sequence.n_tokens.bit_count() == 1 else 64 - sequence.n_tokens
        )
        restored |= {
            (p.doc_id, p.start): ids[p.offset : p.offset + p.length]
            for p in sequence.pieces
        }
    ids_by_doc = {doc_id: ids_of(text) for doc_id, text in rows}
    assert restored == {
        (doc_id, start): ids[start : start + 64]
        for doc_id, ids in ids_by_doc.items()
        for start in range(0, len(ids), 64)
    }
    total_tokens = sum(sequence.n_tokens for sequence in sequences)
    assert (
        total_tokens == sum(map(len, ids_by_doc.values())) > 0.98 * 64 * len(sequences)
    )


def test_packing_is_independent_of_partitioning_and_keeps_duplicate_rows(frame, ids_of):
    docs = frame(
        DOCS_SCHEMA,
        [(None, None), (1, "same text"), (1, "same text"), (2, "some text")],
    )
    empty_crc, same_text_crc, some_text_crc = (
        zlib.crc32(np.array(ids_of(text), "<u4"))
        for text in ("", "same text", "some text")
    )
    expected = [
        (None, 0, 1, empty_crc, 1, 0, 9),
        (1, 0, 3, same_text_crc, 3, 0, 0),
        (1, 0, 3, same_text_crc, 3, 0, 3),
        (2, 0, 3, some_text_crc, 3, 0, 6),
    ]
    assert values(pack_documents(docs).drop("ids")) == expected
    assert values(pack_documents(docs.repartition(2), keep_ids=False)) == expected


def test_empty_table(frame):
    assert values(pack_documents(frame(DOCS_SCHEMA, []))) == []

"""Turning batches of texts into token ids with the ``tokenizers`` library, inside tasks."""

import codecs
import json
import re
from collections.abc import Iterable, Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from fundmill.llm.words import ranges

_CHUNKS_PER_BATCH = 2048
_OTHER, _SPACE, _LETTER, _STOP, _VISIBLE = range(5)


def _classify_byte(byte: int) -> int:
    if bytes([byte]).isalpha():
        return _LETTER
    if byte in b".,;:!?\n":
        return _STOP
    # White space beyond ASCII starts with one of these four bytes in UTF-8.
    if byte > 0x20 and byte not in b"\xc2\xe1\xe2\xe3":
        return _VISIBLE
    return _SPACE if byte == 0x20 else _OTHER


_BYTE_KINDS = bytes(map(_classify_byte, range(256)))

# A word of Latin, Greek or Cyrillic letters, which a byte-level tokenizer hands to its model in one piece.
_SINGLE_WORD_PATTERN = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏΑ-ΡΣ-ώЀ-ҁ]+")

# How such a tokenizer spells bytes: a visible one as itself, the others as the characters from 256 on.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
]
_BYTE_TO_UNICODE = "".join(
    chr(
        256 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
    )
    for byte in range(256)
)


def _find_chunk_starts(text: bytes) -> np.ndarray:
    """Offsets that no token of a byte-level tokenizer spans: a space before a word, punctuation after one."""
    data = np.frombuffer(text, np.uint8)
    kinds = np.frombuffer(text.translate(_BYTE_KINDS), np.uint8)
    cuts = np.ones(len(kinds), bool)
    cuts[1:] = (kinds[:-1] == _LETTER) & (kinds[1:] == _STOP)
    # The two bytes of ß to ÿ, the division sign apart, are a letter too.
    cuts[2:] |= (
        (data[:-2] == 0xC3)
        & (data[1:-1] >= 0x9F)
        & (data[1:-1] != 0xB7)
        & (kinds[2:] == _STOP)
    )
    cuts[:-1] |= (kinds[:-1] == _SPACE) & (
        (kinds[1:] == _LETTER) | (kinds[1:] == _VISIBLE)
    )
    return cuts.nonzero()[0]


class BatchTokenizer:
    """Gives exactly the ids of the tokenizer that the JSON ``definition`` describes, with nothing added or cut off.

    A byte-level tokenizer encodes each word by itself, and most words of a batch are repeats. So
    its texts are cut into words, and only the distinct ones are encoded, which is several times faster.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        settings = json.loads(definition)
        splitter = settings["pre_tokenizer"] or {}
        self._added_tokens = [token["content"] for token in settings["added_tokens"]]
        self._word_by_word = (
            settings["normalizer"] is None
            and splitter.get("type") == "ByteLevel"
            and splitter.get("use_regex", True)
            and not splitter["add_prefix_space"]
        )

    def __call__(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text. No text may be null."""
        as_a_whole = np.full(len(texts), not self._word_by_word)
        for token in self._added_tokens:
            as_a_whole |= pc.match_substring(texts, token).to_numpy(
                zero_copy_only=False
            )
        by_words = self._by_words(
            texts.filter(~as_a_whole) if as_a_whole.any() else texts
        )
        for text, whole in zip(texts, as_a_whole, strict=True):
            yield (
                np.array(self._ids_of_text(text.as_py()), "<u4")
                if whole
                else next(by_words)
            )

    def _by_words(self, texts: pa.Array) -> Iterator[np.ndarray]:
        chunks, chunks_per_text = self._distinct_chunks(texts.cast(pa.large_binary()))
        encoded = [
            self._encode(
                chunks.dictionary.slice(start, _CHUNKS_PER_BATCH).to_numpy(
                    zero_copy_only=False
                )
            )
            for start in range(0, len(chunks.dictionary) + 1, _CHUNKS_PER_BATCH)
        ]
        ids, lengths = map(np.concatenate, zip(*encoded, strict=True))
        extents = np.column_stack([lengths.cumsum() - lengths, lengths])
        numbers = chunks.indices.to_numpy()
        for first, last in pairwise([0, *np.cumsum(chunks_per_text)]):
            yield ids.take(ranges(*extents.take(numbers[first:last], axis=0).T))

    @staticmethod
    def _distinct_chunks(
        texts: pa.LargeBinaryArray,
    ) -> tuple[pa.DictionaryArray, list[int]]:
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        starts = [
            _find_chunk_starts(text.as_py()) + offset
            for text, offset in zip(texts, offsets, strict=False)
        ]
        cuts = np.concatenate([*starts, offsets[-1:]])
        chunks = pa.LargeStringArray.from_buffers(
            len(cuts) - 1, pa.py_buffer(cuts), data
        )
        return chunks.dictionary_encode(), list(map(len, starts))

    def _encode(self, chunks: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all chunks end to end, and how many belong to each. Plain words go straight to the model."""
        tokens_of = self._tokenizer.model.tokenize
        ids = [
            (
                [
                    token.id
                    for token in tokens_of(
                        codecs.charmap_decode(
                            chunk.encode(), "strict", _BYTE_TO_UNICODE
                        )[0]
                    )
                ]
                if _SINGLE_WORD_PATTERN.fullmatch(chunk)
                else self._ids_of_text(chunk)
            )
            for chunk in chunks
        ]
        return np.fromiter(chain.from_iterable(ids), "<u4"), np.fromiter(
            map(len, ids), np.int64
        )

    def _ids_of_text(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

"""Counting the terms of many texts at once, with Arrow's kernels inside tasks."""

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class Postings(NamedTuple):
    """The different ``terms`` of some texts, and how many ``holders`` each has.

    Term by term follow the ``places`` of those texts, in order, and the term's ``counts`` in them.
    ``sizes`` has each text's number of terms, repeats included.
    """

    terms: pa.Array
    holders: np.ndarray
    places: np.ndarray
    counts: np.ndarray
    sizes: np.ndarray


@dataclass(frozen=True)
class TermTokenizer:
    """A term is a maximal run of the ``ascii`` characters and of any beyond ASCII, after A-Z are lower-cased."""

    ascii: str

    def in_sql(self, text: str) -> str:
        """The expression for the array of a text's terms."""
        lowered = (
            f"translate({text}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
        )
        return rf"regexp_extract_all({lowered}, r'[{self.ascii}\x{{80}}-\x{{10FFFF}}]+', 0)"

    def postings(self, texts: pa.ChunkedArray) -> Postings:
        """The inverted lists of the texts. Null has no terms."""
        split = pc.ascii_split_whitespace(self._spaced(texts))
        found = split.flatten()
        encoded = found.dictionary_encode()
        is_term = pc.binary_length(found).to_numpy() > 0
        owners = np.arange(len(texts)).repeat(split.value_lengths().to_numpy())[is_term]
        pairs = encoded.indices.to_numpy()[is_term].astype(np.int64) << 32 | owners
        pairs, counts = np.unique(pairs, return_counts=True)
        holders = np.bincount(pairs >> 32, minlength=len(encoded.dictionary))
        terms = encoded.dictionary.filter(holders > 0)
        sizes = np.bincount(owners, minlength=len(texts))
        return Postings(
            terms.cast(pa.string()),
            holders[holders > 0],
            pairs & 0xFFFFFFFF,
            counts,
            sizes,
        )

    def _spaced(self, texts: pa.ChunkedArray) -> pa.Array:
        """The texts in lower case, with a space for every byte outside of terms. UTF-8 keeps the rest above 127."""
        table = bytes(
            byte if byte > 127 or chr(byte) in self.ascii else 32
            for byte in bytes(range(256)).lower()
        )
        whole = texts.cast(pa.large_string()).fill_null("").combine_chunks()
        _, offsets, data = whole.buffers()
        folded = pa.py_buffer(bytes(data or b"").translate(table))
        return pa.LargeStringArray.from_buffers(
            len(whole), offsets, folded, offset=whole.offset
        )


LETTERS = TermTokenizer(string.ascii_lowercase)
LETTERS_AND_DIGITS = TermTokenizer(string.ascii_lowercase + string.digits)


def iter_chunks(
    batches: Iterable[pa.RecordBatch], text_bytes: int, max_rows: int
) -> Iterator[pa.Table]:
    """The rows in tables of at most ``max_rows``, whose column ``text`` exceeds ``text_bytes`` by under one text."""
    held = []
    room = text_bytes
    least_cost = -(-text_bytes // max_rows)
    for batch in batches:
        costs = np.maximum(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy().astype(np.int64),
            least_cost,
        )
        while len(batch):
            taken = min(costs.cumsum().searchsorted(room) + 1, len(batch))
            held.append(batch.slice(0, taken))
            batch = batch.slice(taken)
            room = room - costs[:taken].sum()
            costs = costs[taken:]
            if room <= 0:
                yield pa.Table.from_batches(held)
                held, room = [], text_bytes
    if held:
        yield pa.Table.from_batches(held)

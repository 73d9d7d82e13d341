"""Deduplicate lines, paragraphs and passages across a corpus by hashing units of text.

Each text is split into units, and each unit is hashed from its words. The digest ignores case, whitespace
and punctuation, but not signs and operators. Digests are grouped across the corpus: the first occurrence
of each is kept, and later ones are removed and reported with their offsets in the original text.

Line and paragraph units miss a passage pasted into the middle of a line, so by default lines are split
further into sentences. Duplicate sentences are removed only in long runs, whereas a whole line or
paragraph counts as a duplicate at any length. Both can be detected in a single pass.
"""

import re
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from fundmill.files.scratch import materialize
from fundmill.llm.batches import map_rows
from fundmill.llm.corpus import read_table
from fundmill.llm.words import (
    NormalizingWordTokenizer,
    HashedWords,
    mixed,
    ranges,
    run_starts,
    segment_hashes,
    window_hashes,
)
from fundmill.operators.joins import skew_join

_UNIT_DELIMITERS = {
    "paragraph": re.compile(r"\n[^\S\n]*\n"),
    "line": re.compile("\n"),
    "sentence": re.compile("[\n.!?。！？]"),
}
# Matches signs, operators and decimal marks that are adjacent to a word or shortly precede one on the same line.
_SYMBOL_PATTERN = re.compile(
    r"(?=[-+−*/=<>%^&|~$€£.,])(?:(?<=\d)[.,](?=\d)|(?<=[^\W_])[^\w\s.,]+|[^.,](?=[^\w\n]{0,8}[^\W_]))"
)
_LONG_SENTENCE_WORDS = 12
_LANDMARK_RADIUS = 3
_ROW_TYPE = "struct<doc_id: long, content: long>"
_SPANS_TYPE = "array<struct<start: int, end: int, n_words: long, kind: string>>"
_SPAN_KINDS = ("line", "paragraph", "passage")


def _hash_symbols_into_words(text: str, words: HashedWords) -> HashedWords:
    """Mix each symbol, in place, into the hash of the word it directly follows, or otherwise the next word."""
    if symbols := [
        (match.start(), zlib.crc32(match[0].encode()))
        for match in _SYMBOL_PATTERN.finditer(text)
    ]:
        starts, symbol_hashes = np.array(symbols).T
        word_indices = words.ends.searchsorted(starts)
        np.add.at(
            words.hashes,
            word_indices,
            mixed(2 * symbol_hashes + (words.ends[word_indices] == starts)),
        )
    return words


def _find_landmarks(word_hashes: np.ndarray) -> np.ndarray:
    """Return a mask of the words whose bigram hash is a local minimum, about one in seven.

    These boundaries are content-defined: they depend only on nearby words, so they match in every copy of a passage.
    """
    bigram_hashes = np.append(window_hashes(word_hashes, 2), np.iinfo(np.int64).max)
    is_local_min = np.ones(len(word_hashes), bool)
    for distance in range(1, _LANDMARK_RADIUS + 1):
        is_local_min[distance:] &= bigram_hashes[distance:] < bigram_hashes[:-distance]
        is_local_min[:-distance] &= (
            bigram_hashes[:-distance] <= bigram_hashes[distance:]
        )
    return is_local_min


def find_unit_starts(text: str, words: HashedWords, unit: str) -> np.ndarray:
    """Return the index of the first word of each unit. The text must contain at least one word."""
    is_start = np.zeros(len(words.hashes) + 1, bool)
    is_start[
        words.starts.searchsorted(
            [
                0,
                len(text),
                *(match.end() for match in _UNIT_DELIMITERS[unit].finditer(text)),
            ]
        )
    ] = True
    if unit == "sentence":
        # A passage may start or end mid-sentence, so split long sentences at landmarks.
        lengths = np.diff(is_start.nonzero()[0])
        is_start[:-1] |= (lengths > _LONG_SENTENCE_WORDS).repeat(
            lengths
        ) & _find_landmarks(words.hashes)
        # A run of one repeated word has no landmarks, so split any remaining long units at a fixed size.
        is_start[:-1] |= (
            ranges(0, np.diff(is_start.nonzero()[0])) % _LONG_SENTENCE_WORDS == 0
        )
    return is_start[:-1].nonzero()[0]


def _find_block_spans(text: str, words: HashedWords, kind: str) -> np.ndarray:
    """Return (start, end, first word, end word, kind) per line or paragraph with words. Offsets are in code points."""
    char_bounds = np.array(
        [
            0,
            *(match.end() for match in _UNIT_DELIMITERS[kind].finditer(text)),
            len(text),
        ]
    )
    word_bounds = words.starts.searchsorted(char_bounds)
    kinds = np.full(len(char_bounds) - 1, _SPAN_KINDS.index(kind))
    return np.array(
        [char_bounds[:-1], char_bounds[1:], word_bounds[:-1], word_bounds[1:], kinds]
    ).T[word_bounds[:-1] < word_bounds[1:]]


def _blocks(text: str, words: HashedWords) -> tuple[np.ndarray, np.ndarray]:
    """Return the spans of all lines and paragraphs in text order, along with their digests.

    A single-line paragraph is listed once, as a line whose span includes the trailing blank line.
    """
    lines = _find_block_spans(text, words, "line")
    paragraphs = _find_block_spans(text, words, "paragraph")
    first_lines = lines[:, 2].searchsorted(paragraphs[:, 2])
    is_single_line = lines[first_lines, 3] == paragraphs[:, 3]
    lines[first_lines[is_single_line], :2] = paragraphs[is_single_line, :2]
    blocks = np.concatenate([lines, paragraphs])
    digests = segment_hashes(
        np.concatenate([words.hashes, words.hashes]), blocks[:, 3] - blocks[:, 2]
    )
    indices = np.concatenate([np.ones(len(lines), bool), ~is_single_line]).nonzero()[0]
    indices = indices[blocks[indices, 0].argsort(kind="stable")]
    # Invert the digests so that a whole line never matches a unit that is only part of another line.
    return blocks[indices], ~digests[indices]


def _split_into_units(ranked_df: DataFrame, unit: str, whole_lines: bool) -> DataFrame:
    """Split each row that has words into units, stored as parallel arrays.

    A unit extends to the first word of the next unit. ``digests`` holds the unit digests followed by those
    of the ``blocks``, and ``echoes`` holds the indices of digests that already occurred in the same row.
    """

    def split_rows(rows: Iterable[tuple]) -> Iterator[tuple]:
        tokenize = NormalizingWordTokenizer()
        for row_key, row_rank, text in rows:
            words = tokenize(text)
            if len(words.hashes):
                words = _hash_symbols_into_words(text, words)
                unit_starts = find_unit_starts(text, words, unit)
                lengths = np.diff(unit_starts, append=len(words.hashes))
                offsets = np.concatenate(
                    [[0], words.starts[unit_starts[1:]], [len(text)]]
                )
                digests = segment_hashes(words.hashes, lengths)
                blocks = np.empty(0)
                if whole_lines:
                    blocks, block_digests = _blocks(text, words)
                    digests = np.concatenate([digests, block_digests])
                order = digests.argsort(kind="stable")
                duplicate_indices = order[~run_starts(digests[order])]
                int_arrays = (lengths, offsets, blocks.ravel(), duplicate_indices)
                yield row_key, row_rank, digests, *(
                    array.astype(np.int32) for array in int_arrays
                )

    array_fields = "digests array<long>, lengths array<int>, offsets array<int>, blocks array<int>, echoes array<int>"
    units_df = map_rows(
        ranked_df, split_rows, f"row {_ROW_TYPE}, rank long, {array_fields}"
    )
    return units_df.selectExpr("monotonically_increasing_id() AS number", "*")


def _merge_spans(spans: list[list[int]]) -> list[tuple]:
    """Sort spans and merge overlapping ones. A merged span takes whichever kind comes last in ``_SPAN_KINDS``."""
    merged = []
    for start, end, first_word, end_word, kind in sorted(spans):
        if merged and start < merged[-1][1]:
            start, prev_end, prev_first_word, prev_end_word, prev_kind = merged.pop()
            first_word, end_word = min(first_word, prev_first_word), max(
                end_word, prev_end_word
            )
            end, kind = max(end, prev_end), max(kind, prev_kind)
        merged.append((start, end, first_word, end_word, kind))
    return [
        (start, end, end_word - first_word, _SPAN_KINDS[kind])
        for start, end, first_word, end_word, kind in merged
    ]


def _find_spans_to_remove(units_df: DataFrame, min_words: int) -> DataFrame:
    """Return the ``removed`` spans of each affected ``row``: duplicate blocks and long runs of duplicate units."""
    occurrences_df = units_df.selectExpr(
        "number", "rank", "posexplode(digests) AS (place, digest)"
    )
    duplicate_digests_df = (
        occurrences_df.groupBy("digest")
        .agg(expr("min(rank) AS first_rank"), expr("max(rank) AS last_rank"))
        .where("first_rank < last_rank")
    )
    cross_row_duplicates_df = (
        skew_join(
            occurrences_df, duplicate_digests_df, "digest", also="rank > first_rank"
        )
        .repartition("number")
        .groupBy("number")
        .agg(expr("collect_list(place) AS copies"))
    )

    def build_spans(rows: Iterable[tuple]) -> Iterator[tuple]:
        for row_key, lengths, offsets, blocks, duplicate_indices in rows:
            is_unit = duplicate_indices < len(lengths)
            is_duplicate = np.zeros(len(lengths) + 2, bool)
            is_duplicate[duplicate_indices[is_unit] + 1] = True
            run_bounds = (
                (is_duplicate[1:] != is_duplicate[:-1]).nonzero()[0].reshape(-1, 2)
            )
            word_bounds = np.append(0, lengths.cumsum())[run_bounds]
            runs = np.hstack([offsets[run_bounds], word_bounds])[
                word_bounds[:, 1] - word_bounds[:, 0] >= min_words
            ]
            spans = [[*run, _SPAN_KINDS.index("passage")] for run in runs.tolist()]
            spans += blocks.reshape(-1, 5)[
                duplicate_indices[~is_unit] - len(lengths)
            ].tolist()
            if spans:
                yield row_key, _merge_spans(spans)

    indices_expr = "concat(echoes, coalesce(copies, array())) AS places"
    duplicates_df = units_df.join(cross_row_duplicates_df, "number", "left").selectExpr(
        "row", "lengths", "offsets", "blocks", indices_expr
    )
    removals_df = map_rows(
        duplicates_df.where("size(places) > 0"),
        build_spans,
        f"row {_ROW_TYPE}, removed {_SPANS_TYPE}",
    )
    return removals_df.distinct()


def _remove_spans(rows: Iterable[tuple]) -> Iterator[tuple]:
    for doc_id, text, removed in rows:
        if removed:
            bounds = [
                0,
                *(span[field] for span in removed for field in ("start", "end")),
                len(text),
            ]
            text = "".join(
                text[start:end]
                for start, end in zip(bounds[::2], bounds[1::2], strict=True)
            )
        yield doc_id, text, removed or []


def remove_repeated_passages(
    docs: DataFrame,
    unit: str = "sentence",
    min_words: int = 25,
    rank: str = "doc_id",
    whole_lines: bool = False,
) -> DataFrame:
    """Return each row's ``doc_id``, its deduplicated ``text`` and the ``removed`` spans.

    ``unit`` is "paragraph", "line" or "sentence". Occurrences are ordered by the integer expression
    ``rank`` (nulls last), then by position. Adjacent duplicate units are removed if they total at least
    ``min_words`` words: 1 removes every duplicate, while the default keeps common phrases and still
    detects a 50-word passage whose first and last sentences differ between copies. With
    ``whole_lines``, a line or paragraph with the same words as an earlier one is also removed, at any length.

    Each span has a ``start`` and exclusive ``end`` in code points of the original text, ``n_words`` and a
    ``kind``: "passage" if it contains a run of ``min_words``, otherwise "line" or "paragraph". Spans never overlap.

    Null texts and texts without words are unchanged, and long texts are not truncated. Rows that tie for
    the earliest rank, such as duplicate rows, all keep their occurrence. Other columns are ignored, and
    empty input returns no rows.
    """
    if unit not in _UNIT_DELIMITERS:
        raise ValueError(f"unit must be one of {', '.join(_UNIT_DELIMITERS)}")
    ranked_df = docs.selectExpr(
        f"struct(bigint(doc_id) AS doc_id, xxhash64(text, {rank}) AS content) AS row",
        f"coalesce(bigint({rank}), {2**63 - 1}) AS rank",
        "text",
    )
    units_df = materialize(
        _split_into_units(ranked_df, unit, whole_lines), "units"
    ).read()
    removals = materialize(
        _find_spans_to_remove(units_df, min_words),
        "removals",
        spans="avg(size(removed))",
    )
    removals_side = removals.join_side(
        row_bytes=64 + 72 * (removals.metrics["spans"] or 0)
    )
    joined_df = skew_join(ranked_df, removals_side, "row", "left")
    output_schema = f"doc_id long, text string, removed {_SPANS_TYPE}"
    return map_rows(
        joined_df.select("row.doc_id", "text", "removed"), _remove_spans, output_schema
    )


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document without duplicate lines, paragraphs and passages, with removed word and character counts."""
    return remove_repeated_passages(
        read_table(spark, data_dir, "documents"), whole_lines=True
    ).selectExpr(
        "doc_id",
        "aggregate(removed, 0L, (words, span) -> words + span.n_words) AS n_removed_words",
        "aggregate(removed, 0L, (chars, span) -> chars + span.end - span.start) AS n_removed_chars",
        "removed",
        "text",
    )

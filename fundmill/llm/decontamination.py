"""Detect benchmark contamination with greedy string tiling, which also matches reordered passages.

A seed is an n-gram of ``min_match`` words, or the whole item if it is shorter. A single scan reduces each
document to the seeds that pass a fixed-size Bloom filter of the benchmark, which eliminates most documents.
The remaining seeds are joined with the item seeds, and each pair with enough overlap is tiled using only the
shared seeds: the longest non-overlapping common runs are marked repeatedly, using the running Karp-Rabin search
from Wise, "String Similarity via Greedy String Tiling and Running Karp-Rabin Matching" (1993).
"""

from collections import defaultdict, deque
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from fundmill.files.scratch import materialize
from fundmill.llm.batches import map_rows
from fundmill.llm.corpus import read_table, anti_join_docs
from fundmill.llm.words import NormalizingWordTokenizer, window_hashes
from fundmill.operators.joins import many_to_many_join, skew_join

_MAX_FILTER_WORDS = 1 << 22
_BLOOM_FILTER_SHIFTS = (32, 38, 44, 50)
_RADIX = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class TilingConfig:
    """Leak detection thresholds: tiles of at least ``min_match`` words must cover ``percent`` of an item.

    To avoid false positives on stock phrases, the tiles must also cover ``min_words`` words or the whole item.
    An item shorter than ``min_match`` words counts as leaked if it occurs in full.
    """

    min_match: int = 4
    percent: int = 50
    min_words: int = 10

    def words_needed(self, item_length: int) -> int:
        """Return the number of words that must be covered for an item to count as leaked."""
        return max(
            -(-self.percent * item_length // 100), min(self.min_words, item_length)
        )


class _MarkableSequence:
    """A sequence of word hashes with a mask of marked words and prefix sums for Karp-Rabin window hashing."""

    def __init__(self, words: np.ndarray):
        self.words = words
        self.marked = np.zeros(len(words), bool)
        powers = np.full(len(words), _RADIX, np.uint64).cumprod()
        self._inverse_powers = np.full(
            len(words), pow(_RADIX, -1, 2**64), np.uint64
        ).cumprod()
        self._sums = np.append(np.uint64(0), (words.view(np.uint64) * powers).cumsum())

    def free_windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions and hashes of the windows that contain no marked word."""
        marked_counts = np.append(0, self.marked.cumsum())
        starts = (marked_counts[length:] == marked_counts[:-length]).nonzero()[0]
        return (
            starts,
            (self._sums[starts + length] - self._sums[starts])
            * self._inverse_powers[starts],
        )


def _longest_match_length(
    item: _MarkableSequence, text: _MarkableSequence, min_length: int, max_length: int
) -> int:
    """Binary search the given range for the length of the longest common unmarked window. Return 0 if none exists."""
    longest, length = 0, min_length
    while min_length <= max_length:
        if set(item.free_windows(length)[1].tolist()).isdisjoint(
            text.free_windows(length)[1].tolist()
        ):
            max_length = length - 1
        else:
            longest, min_length = length, length + 1
        length = (min_length + max_length + 1) // 2
    return longest


def find_greedy_tiles(
    item_words: np.ndarray, text_words: np.ndarray, min_match: int
) -> list[tuple[int, int, int]]:
    """Return tiles as (item start, text start, length), longest first, then leftmost in the item and the text."""
    item = _MarkableSequence(item_words)
    text = _MarkableSequence(text_words)
    tiles = []
    length = min(len(item_words), len(text_words)) + 1
    while length := _longest_match_length(item, text, min_match, length - 1):
        positions_by_hash = defaultdict(deque)
        for text_pos, window_hash in zip(
            *(array.tolist() for array in text.free_windows(length)), strict=True
        ):
            positions_by_hash[window_hash].append(text_pos)
        for item_pos, window_hash in zip(
            *(array.tolist() for array in item.free_windows(length)), strict=True
        ):
            # Existing tiles are at least as long as these windows, so checking both endpoints detects any overlap.
            while (
                positions_by_hash[window_hash]
                and not item.marked[[item_pos, item_pos + length - 1]].any()
            ):
                text_pos = positions_by_hash[window_hash].popleft()
                item_span = slice(item_pos, item_pos + length)
                text_span = slice(text_pos, text_pos + length)
                if (
                    not text.marked[[text_pos, text_pos + length - 1]].any()
                    and (item_words[item_span] == text_words[text_span]).all()
                ):
                    item.marked[item_span] = text.marked[text_span] = True
                    tiles.append((item_pos, text_pos, length))
    return tiles


def _build_bloom_filter(seeds: DataFrame, count: int) -> np.ndarray:
    """Build a blocked Bloom filter of at most 32 MB, in which each seed sets four bits of one 64-bit word."""
    bitmap = np.zeros(min(1 << count.bit_length(), _MAX_FILTER_WORDS), np.int64)
    mask_expr = " | ".join(
        f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))"
        for shift in _BLOOM_FILTER_SHIFTS
    )
    slot_bits = (
        seeds.groupBy(expr(f"seed & {len(bitmap) - 1} AS slot"))
        .agg(expr(f"bit_or({mask_expr}) AS bits"))
        .toArrow()
    )
    bitmap[slot_bits["slot"].to_numpy()] = slot_bits["bits"].to_numpy()
    return bitmap


def _probe_bloom_filter(seeds: np.ndarray, bitmap: np.ndarray) -> np.ndarray:
    """Return the indices of the seeds that the Bloom filter might contain."""
    slots = bitmap.take(seeds & (len(bitmap) - 1))
    might_contain = 1
    for shift in _BLOOM_FILTER_SHIFTS:
        might_contain = might_contain & (slots >> ((seeds >> shift) & 63))
    return might_contain.nonzero()[0]


def _prepare_benchmark_items(benchmark: DataFrame, config: TilingConfig) -> DataFrame:
    def tokenize_items(rows: Iterable[tuple]) -> Iterator[tuple]:
        tokenizer = NormalizingWordTokenizer()
        for item_id, text in rows:
            words = tokenizer(text).hashes
            if width := min(config.min_match, len(words)):
                yield item_id, words, window_hashes(
                    words, width
                ), width, config.words_needed(len(words))

    tokenized_df = map_rows(
        benchmark.select("item_id", "text").distinct(),
        tokenize_items,
        f"item_id {dict(benchmark.dtypes)['item_id']}, words array<long>, seeds array<long>, width int, needed long",
    )
    return tokenized_df.selectExpr("monotonically_increasing_id() AS item", "*")


def _find_candidate_docs(
    docs: DataFrame, bitmap: np.ndarray, min_words_by_width: Mapping[int, int]
) -> DataFrame:
    """Return the documents that could cover an item, with their Bloom filter hits and word and code point offsets.

    ``min_words_by_width`` maps each seed width to the fewest covered words required by any item of that width.
    """
    bitmap_broadcast = docs.sparkSession.sparkContext.broadcast(bitmap)

    def prefilter_docs(rows: Iterable[tuple]) -> Iterator[tuple]:
        tokenizer = NormalizingWordTokenizer()
        for doc_id, content_hash, text in rows:
            words, hits = tokenizer(text), []
            for width, min_words in min_words_by_width.items():
                seeds = window_hashes(words.hashes, width)
                positions = _probe_bloom_filter(seeds, bitmap_broadcast.value)
                if (
                    len(positions)
                    and width + np.minimum(np.diff(positions), width).sum() >= min_words
                ):
                    hits.append(
                        [
                            seeds[positions],
                            positions,
                            words.starts[positions],
                            words.ends[positions + width - 1],
                        ]
                    )
            if hits:
                yield doc_id, content_hash, *np.hstack(hits)

    array_fields = ", ".join(
        f"{name} array<long>" for name in ("seeds", "places", "starts", "ends")
    )
    texts_df = docs.selectExpr("bigint(doc_id)", "xxhash64(text) AS content", "text")
    return map_rows(
        texts_df, prefilter_docs, f"doc_id long, content long, {array_fields}"
    ).selectExpr("monotonically_increasing_id() AS suspect", "*")


def _tile_pairs(pairs: Iterable[tuple]) -> Iterator[tuple]:
    """Tile each pair over the document spans its seeds cover, rebuilt from the item's words with 0 as a separator."""
    for (
        doc_id,
        content_hash,
        item_id,
        item_words,
        width,
        min_words,
        doc_positions,
        item_positions,
        starts,
        ends,
    ) in pairs:
        covered, first_indices = np.unique(
            doc_positions[:, None] + np.arange(width), return_index=True
        )
        packed = np.minimum(np.diff(covered, prepend=covered[0]), 2).cumsum()
        words, seed_positions = (
            np.zeros(packed[-1] + 1, np.int64),
            packed[covered.searchsorted(doc_positions)],
        )
        words[packed] = item_words[
            (item_positions[:, None] + np.arange(width)).ravel()[first_indices]
        ]
        tiles = sorted(
            (pos, length)
            for _, pos, length in find_greedy_tiles(item_words, words, width)
        )
        if (total := sum(length for _, length in tiles)) >= min_words:
            seed_ranges = (
                seed_positions.searchsorted([pos, pos + length - width])
                for pos, length in tiles
            )
            yield doc_id, content_hash, item_id, total / len(item_words), [
                (starts[low], ends[high]) for low, high in seed_ranges
            ]


def _compute_leaks(
    docs: DataFrame, benchmark: DataFrame, config: TilingConfig
) -> DataFrame:
    widths = range(1, config.min_match + 1)
    metric_exprs = {
        f"needed_{width}": f"min(if(width = {width}, needed, NULL))" for width in widths
    }
    items = materialize(
        _prepare_benchmark_items(benchmark, config),
        "items",
        seeds="sum(size(seeds))",
        **metric_exprs,
    )
    min_words_by_width = {
        width: min_words
        for width in widths
        if (min_words := items.metrics[f"needed_{width}"])
    }
    item_seeds_df = (
        items.read()
        .selectExpr(
            "item", "width", "needed", "posexplode(seeds) AS (item_place, seed)"
        )
        .groupBy("item", "width", "needed", "seed")
        .agg(expr("min(item_place) AS item_place"), expr("count(1) AS repeats"))
    )
    bitmap = _build_bloom_filter(item_seeds_df, items.metrics["seeds"] or 0)
    candidates_df = materialize(
        _find_candidate_docs(docs, bitmap, min_words_by_width), "suspects"
    ).read()

    shared_seeds_df = (
        many_to_many_join(
            candidates_df.selectExpr(
                "suspect", "explode(array_distinct(seeds)) AS seed"
            ),
            item_seeds_df,
            ["seed"],
        )
        .groupBy("suspect", "item", "needed")
        .agg(
            expr("sum(repeats * width) AS reach"),
            expr("collect_list(struct(seed, item_place)) AS shared"),
        )
        .where("reach >= needed")
        .selectExpr("suspect", "item", "inline(shared)")
    )
    hits_expr = (
        "inline(arrays_zip(seeds, places, starts, ends)) AS (seed, place, start, end)"
    )
    pairs_df = (
        skew_join(
            shared_seeds_df,
            candidates_df.selectExpr("suspect", "doc_id", "content", hits_expr),
            ["suspect", "seed"],
        )
        .groupBy("suspect", "doc_id", "content", "item")
        .agg(
            expr(
                "sort_array(collect_list(struct(place, item_place, start, end))) AS hits"
            )
        )
    )
    pairs_df = skew_join(pairs_df, items.read().drop("seeds"), "item").select(
        *("doc_id", "content", "item_id", "words", "width", "needed"),
        *("hits.place", "hits.item_place", "hits.start", "hits.end"),
    )
    leak_fields = f"item_id {items.columns['item_id']}, coverage double, tiles array<struct<start: long, end: long>>"
    return map_rows(pairs_df, _tile_pairs, f"doc_id long, content long, {leak_fields}")


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: TilingConfig = TilingConfig()
) -> DataFrame:
    """Return one row per row of ``docs`` and ``benchmark`` item (``item_id``, ``text``) that has leaked into it.

    The output has ``doc_id``, ``item_id``, the item's ``coverage`` from 0 to 1, and the ``tiles`` as
    code point offsets in the document, end exclusive. Case, whitespace and punctuation are ignored. In
    scripts written without spaces, each character counts as a word.

    Text that is null or has no words matches nothing. All other items are searched regardless of length,
    so an item that is a single common word matches almost every document. Long texts are not truncated. The
    coverage threshold is inclusive. Duplicate items count once, and documents with a null or duplicate id
    are searched independently. Other columns are ignored, and the result is empty if either input is empty.
    """
    return _compute_leaks(docs, benchmark, config).drop("content")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: TilingConfig = TilingConfig()
) -> DataFrame:
    """Return the rows in which :func:`find_leaks` detects no leak, preserving all columns."""
    return anti_join_docs(
        docs,
        _compute_leaks(docs, benchmark, config),
        {"doc_id": "doc_id", "content": "xxhash64(text)"},
    )


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document is ``contaminated`` and by how many items, based on that row's own text.

    ``coverage``, ``item_id`` and ``tiles`` describe the item with the highest coverage. Ties go to the lowest id.
    """
    docs = read_table(spark, data_dir, "documents")
    top_leak = expr("min(struct(-coverage, item_id, coverage, tiles)) AS worst")
    leak_summary_df = (
        _compute_leaks(docs, read_table(spark, data_dir, "benchmark"), TilingConfig())
        .distinct()
        .groupBy(expr("struct(doc_id, content) AS row"))
        .agg(expr("count(1) AS n_items"), top_leak)
    )
    doc_keys_df = docs.selectExpr(
        "struct(bigint(doc_id) AS doc_id, xxhash64(text) AS content) AS row"
    )
    return skew_join(doc_keys_df, leak_summary_df, "row", "left").selectExpr(
        *(
            "row.doc_id",
            "worst IS NOT NULL AS contaminated",
            "coalesce(n_items, 0) AS n_items",
        ),
        *(
            "coalesce(worst.coverage, 0D) AS coverage",
            "worst.item_id",
            "coalesce(worst.tiles, array()) AS tiles",
        ),
    )

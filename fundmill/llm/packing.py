"""Pack tokenized documents into training sequences using best-fit decreasing.

Only documents longer than the context window are split, into full windows and one remainder. All pieces
are then hash-partitioned into pools of a fixed expected size, and Spark sorts each pool by descending length.
Each piece goes into the open sequence with the smallest remaining capacity that fits it, found with a
segment tree over those capacities. Pools are random samples of the corpus, so packing is almost as
efficient as a global pass, and the result does not depend on how the input is partitioned.
"""

import os
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, expr

from fundmill.files.scratch import materialize
from fundmill.functions.sql import to_ddl
from fundmill.llm.batches import map_batches, map_rows
from fundmill.llm.corpus import read_table
from fundmill.llm.tokenization import BatchTokenizer
from fundmill.session import get_shuffle_partitions

CONTEXT_LENGTH = 1024
_TOKEN_ID_BYTES = 4


class OpenSequences:
    """The open sequences of one pool, indexed by remaining capacity."""

    def __init__(self, window: int):
        self._window, self._opened = window, 0
        self._with_room: list[list[int]] = [[] for _ in range(window)]
        # Max segment tree: leaf r holds r if some sequence has exactly that remaining capacity, otherwise 0.
        self._leaves = 1 << window.bit_length()
        self._tree = [0] * (2 * self._leaves)

    def place(self, length: int) -> tuple[int, int]:
        """Add a piece to the best-fitting sequence, or to a new one. Return the sequence index and the piece's offset."""
        if not 0 < length <= self._window:
            raise ValueError(
                f"a piece of {length} tokens does not fit a window of {self._window}"
            )
        if self._tree[1] >= length:
            capacity = self._tightest(length)
            sequence_index = self._with_room[capacity].pop()
            self._refresh(capacity)
        else:
            capacity = self._window
            sequence_index = self._opened
            self._opened += 1
        if capacity > length:
            self._with_room[capacity - length].append(sequence_index)
            self._refresh(capacity - length)
        return sequence_index, self._window - capacity

    def _tightest(self, length: int) -> int:
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._tree[2 * node] < length)
        return node - self._leaves

    def _refresh(self, capacity: int) -> None:
        node = self._leaves + capacity
        self._tree[node] = capacity if self._with_room[capacity] else 0
        while node := node // 2:
            self._tree[node] = max(self._tree[2 * node], self._tree[2 * node + 1])


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str, window: int = CONTEXT_LENGTH, eos_id: int = 0
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_id``, and split the result into pieces of at most ``window`` tokens.

    Each piece has ``doc_id``, its ``start`` offset within the document's ``doc_tokens`` tokens, its ``length``,
    and its ``ids`` as little-endian 32-bit integers. ``tokenizer_path`` is read only on the driver.

    A null or empty text yields only the EOS token. Long texts are not truncated. Rows with a null or
    duplicate id each produce their own pieces. Other columns are ignored, and empty input returns no rows.
    """
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text("utf-8")
    )
    eos_bytes = eos_id.to_bytes(_TOKEN_ID_BYTES, "little")

    def tokenize_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        # Disable tokenizer threading: a task gets one core, regardless of how many the executor has.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = None
        for batch in batches:
            tokenizer = tokenizer or BatchTokenizer(tokenizer_broadcast.value)
            for doc_id, token_ids in zip(
                batch["doc_id"].to_pylist(), tokenizer(batch["text"]), strict=True
            ):
                token_bytes = token_ids.tobytes() + eos_bytes
                num_tokens = len(token_ids) + 1
                for start in range(0, num_tokens, window):
                    piece = token_bytes[
                        _TOKEN_ID_BYTES * start : _TOKEN_ID_BYTES * (start + window)
                    ]
                    yield doc_id, start, len(
                        piece
                    ) // _TOKEN_ID_BYTES, piece, num_tokens

    texts_df = docs.selectExpr("bigint(doc_id) AS doc_id", "coalesce(text, '') AS text")
    return map_batches(
        texts_df,
        tokenize_partition,
        "doc_id long, start long, length long, ids binary, doc_tokens long",
    )


def best_fit_decreasing(
    pieces_df: DataFrame, window: int = CONTEXT_LENGTH, pool_size: int = 10_000
) -> DataFrame:
    """Assign each piece (``doc_id``, ``start``, ``length``) a ``sequence_id`` and an ``offset`` within that sequence.

    Offsets start at 0 and leave no gaps. Ties in length are broken by id, then start.
    Existing ``sequence_id`` and ``offset`` columns are replaced, and all other columns are preserved.
    """
    pieces_segment = materialize(pieces_df.drop("sequence_id", "offset"), "pieces")
    num_pools = pieces_segment.row_count // pool_size + 1

    def pack_partition(rows: Iterable[tuple]) -> Iterator[tuple]:
        for pool_id, pool_rows in groupby(rows, itemgetter(0)):
            sequences = OpenSequences(window)
            for _, length, *piece in pool_rows:
                sequence_index, offset = sequences.place(length)
                yield *piece, sequence_index * num_pools + pool_id, offset

    pooled_df = pieces_segment.read().selectExpr(
        f"pmod(xxhash64(doc_id, start, length), {num_pools}) AS pool",
        "struct(*) AS piece",
    )
    num_partitions = min(num_pools, get_shuffle_partitions(pieces_df.sparkSession))
    sorted_df = pooled_df.repartition(num_partitions, "pool").sortWithinPartitions(
        "pool", desc("piece.length"), "piece"
    )
    # Reuse the two column names dropped above as aliases, since they cannot collide with a piece column.
    flattened_df = sorted_df.selectExpr(
        "pool AS sequence_id", "piece.length AS offset", "piece.*"
    )
    return map_rows(
        flattened_df,
        pack_partition,
        f"{to_ddl(pieces_segment.columns)}, sequence_id long, offset long",
    )


def build_training_sequences(
    packed_df: DataFrame, window: int = CONTEXT_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Aggregate packed pieces into ``sequence_id``, ``n_tokens``, the ordered ``pieces`` and their concatenated ``ids``.

    The ids are padded to ``window``, unless the token count is a power of two and so a batch shape of its own.

    Pieces from null, empty or long texts need no special handling. Pieces with a null or duplicate
    ``doc_id`` each keep their position. Other columns are ignored, and empty input returns no rows.
    """
    pad_literal = f"X'{pad_id.to_bytes(_TOKEN_ID_BYTES, 'little').hex()}'"
    return (
        packed_df.groupBy("sequence_id")
        .agg(
            expr("sum(length) AS n_tokens"),
            expr(
                "sort_array(collect_list(struct(offset, length, doc_id, start))) AS pieces"
            ),
            expr("listagg(ids) WITHIN GROUP (ORDER BY offset) AS ids"),
        )
        .withColumn(
            "ids",
            expr(
                f"if(bit_count(n_tokens) = 1, ids, rpad(ids, {_TOKEN_ID_BYTES * window}, {pad_literal}))"
            ),
        )
    )


def pack_documents(
    docs: DataFrame, tokenizer_path: str | None = None, keep_ids: bool = True
) -> DataFrame:
    """Tokenize and pack documents, returning each piece with its position, ``ids`` and ``ids_crc32`` checksum.

    If ``keep_ids`` is false, only the packing plan is returned and no tokens are shuffled. The tokenizer
    defaults to ``byte_bpe_50k.json`` in the directory given by the ``TOKENIZER_DIR`` environment variable.
    """
    pieces_df = tokenize_and_split(
        docs,
        tokenizer_path
        or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"),
    )
    pieces_df = pieces_df.selectExpr(
        "doc_id", "start", "length", "crc32(ids) AS ids_crc32", "doc_tokens", "ids"
    )
    return best_fit_decreasing(pieces_df if keep_ids else pieces_df.drop("ids"))


def document_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the plan for packing all documents into sequences of 1,024 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"), keep_ids=False)

"""Bloom filters that separate rows that may match a key set from rows that cannot, without shuffling them.

Each filter consists of 64-bit words, built by an aggregation and probed by a broadcast join. Its size is capped,
so extra keys only raise the false positive rate. A filter never decides a result, only which rows need an exact join.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from fundmill.files.segment import Segment

_MAX_WORDS = 1 << 20

# Gives a false positive rate of about 0.5%.
_KEYS_PER_WORD = _BITS_PER_KEY = 4

# Above this load, a filter would exclude too few rows to be worth building.
_MAX_KEYS_PER_WORD = 32


class BloomFilter(NamedTuple):
    """Matches rows whose :func:`key_hash` of ``keys`` may equal the ``hashed`` expression of a row in ``listed``."""

    keys: Sequence[str]
    listed: Segment
    hashed: str = "key_hash"


def key_hash(keys: Sequence[str]) -> str:
    """Return a SQL expression that hashes the key expressions. The hash is never null."""
    return f"xxhash64({', '.join(keys)})"


def _word_index_expr(hash_expr: str, words: int) -> str:
    return f"pmod(shiftright({hash_expr}, {6 * _BITS_PER_KEY}), {words})"


def _bit_mask_expr(hash_expr: str) -> str:
    return " | ".join(
        f"shiftleft(1L, int(shiftright({hash_expr}, {6 * bit}) & 63))"
        for bit in range(_BITS_PER_KEY)
    )


def split_by_bloom_filters(
    rows: DataFrame, *bloom_filters: BloomFilter
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches of any filter and definite non-matches. Each output reads ``rows``."""
    rows, match_condition, temp_columns = _probe_bloom_filters(rows, bloom_filters)
    return rows.where(match_condition).drop(*temp_columns), rows.where(
        f"NOT ({match_condition})"
    ).drop(*temp_columns)


def with_bloom_filter_flag(
    rows: DataFrame, flag_column: str, *bloom_filters: BloomFilter
) -> DataFrame:
    """Add a boolean ``flag_column`` that is true for possible matches of any filter. Reads ``rows`` once."""
    rows, match_condition, temp_columns = _probe_bloom_filters(rows, bloom_filters)
    return rows.selectExpr("*", f"{match_condition} AS {flag_column}").drop(
        *temp_columns
    )


def _probe_bloom_filters(
    rows: DataFrame, bloom_filters: Sequence[BloomFilter]
) -> tuple[DataFrame, str, list[str]]:
    """Return the rows joined to their word in each filter, a predicate for matching any, and the added columns."""
    conditions, temp_columns = ["false"], []
    for index, (keys, key_segment, hash_expr) in enumerate(bloom_filters):
        if key_segment.row_count > _MAX_WORDS * _MAX_KEYS_PER_WORD:
            conditions.append("true")
        elif key_segment.row_count:
            words = min(math.ceil(key_segment.row_count / _KEYS_PER_WORD), _MAX_WORDS)
            hash_column, word_column, bits_column = (
                f"_sieve_{index}_{name}" for name in ("hash", "word", "bits")
            )
            bitset_df = (
                key_segment.read()
                .selectExpr(f"{hash_expr} AS listed")
                .groupBy(expr(f"{_word_index_expr('listed', words)} AS {word_column}"))
                .agg(expr(f"bit_or({_bit_mask_expr('listed')}) AS {bits_column}"))
            )
            rows = rows.selectExpr("*", f"{key_hash(keys)} AS {hash_column}")
            rows = rows.join(
                broadcast(bitset_df),
                expr(f"{_word_index_expr(hash_column, words)} = {word_column}"),
                "left",
            )
            conditions.append(
                f"(({_bit_mask_expr(hash_column)}) & ~coalesce({bits_column}, 0L)) = 0"
            )
            temp_columns += [hash_column, word_column, bits_column]
    return rows, " OR ".join(conditions), temp_columns

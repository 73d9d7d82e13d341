"""Deduplication and top-N selection per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    n: int,
    rank_column: str = "_rank",
) -> DataFrame:
    """Return the first ``n`` rows per key by ``order_by``, numbered from 1 in ``rank_column``.

    ``keys`` and ``order_by`` are SQL expressions. Spark also applies the limit before the shuffle, so a
    hot key sends at most ``n`` rows per map task. Rows are sorted by the key's hash first because
    business keys share long prefixes, which makes them slow to compare.
    """
    keys_sql = ", ".join(keys)
    window = f"PARTITION BY xxhash64({keys_sql}), {keys_sql} ORDER BY {order_by}"
    return df.selectExpr("*", f"row_number() OVER ({window}) AS {rank_column}").where(
        f"{rank_column} <= {n}"
    )


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row by ``order_by``."""
    return top_n_per_key(df, keys, order_by, 1).drop("_rank")

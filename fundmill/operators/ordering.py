"""Ranking and versioning for keys that may have too many rows for a single task.

Each key's rows are split into ordered chunks. One window runs within each chunk, and a second runs
over one summary row per chunk to supply the offsets and boundary values from neighbouring chunks.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from fundmill.files.scratch import materialize
from fundmill.functions.hashing import row_hash


def with_range_id(df: DataFrame, column: str, output_column: str) -> DataFrame:
    """Add a range partition ID that is non-decreasing in ``column`` and splits the rows roughly evenly.

    Range boundaries are sampled, so the result is materialized to give all readers the same IDs.
    """
    partitioned_df = df.repartitionByRange(column).selectExpr(
        "*", f"spark_partition_id() AS {output_column}"
    )
    return materialize(partitioned_df, "ranges").read()


def rank_in_chunks(
    df: DataFrame, keys: Sequence[str], chunk_columns: Sequence[str], order_by: str
) -> DataFrame:
    """Add ``key_size`` and each row's ``rank`` within its key, ordered by ``chunk_columns`` and then ``order_by``."""
    key_partition = ", ".join(keys)
    chunk_partition = ", ".join([*keys, *chunk_columns])
    offsets_df = (
        df.groupBy(*keys, *chunk_columns)
        .count()
        .selectExpr(
            *keys,
            *chunk_columns,
            f"sum(count) OVER (PARTITION BY {key_partition} ORDER BY {', '.join(chunk_columns)}) - count AS _before",
            f"sum(count) OVER (PARTITION BY {key_partition}) AS key_size",
        )
    )
    return df.join(offsets_df, [*keys, *chunk_columns]).selectExpr(
        "* EXCEPT (_before)",
        f"_before + row_number() OVER (PARTITION BY {chunk_partition} ORDER BY {order_by}) AS rank",
    )


def versions(
    df: DataFrame,
    key: str,
    time_column: str,
    tracked_columns: Sequence[str],
    chunk_seconds: int = 86_400,
) -> DataFrame:
    """Build the SCD Type 2 history of each key. The input must be unique on ``key`` and ``time_column``.

    A row starts a new version if its ``tracked_columns`` differ from the previous row's. Each version has a
    ``version_number`` starting at 1, and is valid from its row's timestamp until the next version's.
    """
    chunk_window = f"(PARTITION BY {key}, _chunk ORDER BY {time_column})"
    changes_df = (
        df.selectExpr(
            key,
            time_column,
            *tracked_columns,
            f"{row_hash(tracked_columns)} AS _hash",
            f"unix_seconds({time_column}) DIV {chunk_seconds} AS _chunk",
        )
        .selectExpr("*", f"_hash <=> lag(_hash) OVER {chunk_window} AS _repeats")
        .where("NOT _repeats")
        .selectExpr(
            "*",
            f"row_number() OVER {chunk_window} AS _place",
            f"lead({time_column}) OVER {chunk_window} AS _next",
        )
    )

    # A chunk's first row does not start a new version if it matches the last row of the previous chunk.
    key_window = f"(PARTITION BY {key} ORDER BY _chunk)"
    chunk_summary_df = (
        changes_df.groupBy(key, "_chunk")
        .agg(
            expr("count(1) AS _rows"),
            expr("min_by(_hash, _place) AS _first_hash"),
            expr("max_by(_hash, _place) AS _last_hash"),
            expr(f"min({time_column}) AS _first_time"),
            expr("min(_next) AS _second_time"),
        )
        .selectExpr(
            "*", f"int(_first_hash <=> lag(_last_hash) OVER {key_window}) AS _continued"
        )
        .where("_rows > _continued")
        .selectExpr(
            key,
            "_chunk",
            "_continued",
            f"sum(_rows - _continued) OVER {key_window} - _rows AS _before",
            f"lead(if(_continued = 1, _second_time, _first_time)) OVER {key_window} AS _next_chunk",
        )
    )
    return (
        changes_df.join(chunk_summary_df, [key, "_chunk"])
        .where("_place > _continued")
        .selectExpr(
            key,
            "int(_before + _place) AS version_number",
            *tracked_columns,
            f"{time_column} AS valid_from",
            "coalesce(_next, _next_chunk) AS valid_to",
            "coalesce(_next, _next_chunk) IS NULL AS is_current",
        )
    )

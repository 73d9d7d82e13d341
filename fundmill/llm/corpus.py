"""Helpers for reading corpus tables, sampling training data and filtering documents."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, struct

from fundmill.files.control import get_file_size, is_file
from fundmill.files.scratch import materialize
from fundmill.functions.sql import map_lookup

_SINGLE_SPLIT_BYTES = 128 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet``. A single small file would be read by one task, so repartition it across all cores."""
    path = f"{data_dir}/{name}.parquet"
    df = spark.read.parquet(path)
    if is_file(spark, path) and get_file_size(spark, path) <= _SINGLE_SPLIT_BYTES:
        return df.repartition(spark.sparkContext.defaultParallelism)
    return df


def anti_join_docs(
    docs: DataFrame, exclude_df: DataFrame, join_keys: Mapping[str, str]
) -> DataFrame:
    """Return the rows of ``docs`` that have no match in ``exclude_df``, preserving all columns.

    ``join_keys`` maps fixed-width columns of ``exclude_df`` to expressions over ``docs``; the join is null-safe.
    Document text is not shuffled as long as the excluded keys are small enough to broadcast.
    """
    keys_df = materialize(
        exclude_df.select(*join_keys).distinct(), "unwanted"
    ).join_side(row_bytes=16 * len(join_keys))
    docs_df = docs.select(
        struct("*").alias("document"),
        *(expr(key).alias(name) for name, key in join_keys.items()),
    )
    join_conditions = [docs_df[name].eqNullSafe(keys_df[name]) for name in join_keys]
    return docs_df.join(keys_df, join_conditions, "left_anti").select("document.*")


def balanced_sample(
    df: DataFrame, label_col: str, id_cols: Sequence[str], max_rows: int
) -> DataFrame:
    """Return a class-balanced sample of at most ``max_rows`` labelled rows, selected by a hash of ``id_cols``.

    Rare labels keep all their rows, and the remaining budget is split equally among the other labels.
    """
    labelled_df = df.where(f"{label_col} IS NOT NULL")
    counts = dict(labelled_df.groupBy(label_col).count().limit(max_rows + 1).collect())
    if len(counts) > max_rows:
        raise ValueError(f"{max_rows} rows cannot show every value of {label_col}")
    quota, remaining = 0.0, max_rows
    for i, count in enumerate(sorted(counts.values())):
        quota = min(count, remaining / (len(counts) - i))
        remaining -= quota
    # Estimate each row's rank within its label when ordered by hash.
    rank = expr(
        f"shiftrightunsigned(xxhash64({', '.join(id_cols)}), 11) / {2**53}D * {map_lookup(label_col, counts)}"
    )
    return labelled_df.where(rank < quota).orderBy(rank, label_col).limit(max_rows)

"""Segments: immutable, write-once directories of Parquet files."""

from collections.abc import Iterable, Mapping, Sequence
from contextlib import nullcontext
from dataclasses import dataclass, field, replace
from typing import Any, Self

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import broadcast, expr

from fundmill.functions.sql import alias_expressions, to_ddl, literal, quote_identifier
from fundmill.session import settings_within

MAX_BROADCAST_BYTES = 64 << 20

# If a DataFrame has this column, the write is partitioned by it.
PART_COLUMN = "_part"

# Dictionary encoding is disabled for these columns: Parquet would build each dictionary only to discard it.
_HIGH_CARDINALITY_COLUMNS = """_record_id _bronze_record_id _last_seen.record_id _row_hash raw_payload
    stm_transaction_id source_system_transaction_id position_transaction_fact_key position_fact_key
    transaction_amount_portfolio transaction_amount_local transaction_amount_usd""".split()

_WRITE_OPTIONS = {
    "compression": "zstd",
    **{
        f"parquet.enable.dictionary#{column}": "false"
        for column in _HIGH_CARDINALITY_COLUMNS
    },
    # A segment is never read before its write returns, so no _SUCCESS marker is needed.
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}

# Keep one writer open per output partition in each task, enough for five years of monthly partitions. Otherwise Spark
# sorts rows by partition and spills if they come from a large row group, which cannot be split across tasks.
_CONCURRENT_WRITER_CONF = {"spark.sql.maxConcurrentOutputFileWriters": 64}

# Each open writer buffers a page and a dictionary per column in memory, up to 1 MB each by default.
_SMALL_PAGE_OPTIONS = {
    "parquet.page.size": 128 << 10,
    "parquet.dictionary.page.size": 128 << 10,
}

# A task that exceeds the concurrent writer limit sorts its remaining rows, which take 10-20x their Parquet size
# in memory. With Spark's default split size of 128 MB, they would all spill.
_SORTED_SPLIT_BYTES = 16 << 20
_SORTED_SPLIT_CONF = {
    "spark.sql.files.maxPartitionBytes": _SORTED_SPLIT_BYTES,
    "spark.sql.files.openCostInBytes": 256 << 10,
}

# The JVM does not JIT-compile methods above this bytecode size, which whole-stage codegen exceeds when parsing wide
# rows. With this limit, Spark falls back to per-operator execution, whose smaller methods do get compiled.
_CODEGEN_LIMIT_CONF = {"spark.sql.codegen.hugeMethodLimit": 8000}


def read_parquet_paths(
    spark: SparkSession, columns: Mapping[str, str], paths: Sequence[str]
) -> DataFrame:
    """Read zero or more Parquet directories into a DataFrame. ``columns`` maps column names to SQL types."""
    if paths:
        return spark.read.schema(to_ddl(columns)).parquet(
            *paths, recursiveFileLookup=True
        )
    null_exprs = [
        f"CAST(NULL AS {sql_type}) AS {quote_identifier(name)}"
        for name, sql_type in columns.items()
    ]
    return spark.range(1).selectExpr(*null_exprs).where("false")


@dataclass(frozen=True)
class Segment:
    """A materialized dataset with its row count, ``metrics`` observed on write, and partition values (``parts``)."""

    spark: SparkSession
    path: str
    columns: dict[str, str]
    row_count: int
    metrics: dict[str, Any] = field(default_factory=dict)
    parts: Sequence[str] = ()

    @property
    def folders(self) -> dict[str, str]:
        """Mapping of each non-empty directory to its partition value, or to '' if the segment is unpartitioned."""
        partition_dirs = {
            f"{self.path}/{PART_COLUMN}={part}": part for part in self.parts
        }
        return (partition_dirs or {self.path: ""}) if self.row_count else {}

    def read(self) -> DataFrame:
        """Read the segment. Spark knows its size and can recover it without recomputing upstream lineage."""
        return read_parquet_paths(
            self.spark, self.columns, [self.path] if self.row_count else []
        )

    def join_side(self, row_bytes: float) -> DataFrame:
        """Read the segment for a join, adding a broadcast hint if it is small enough at ``row_bytes`` per row."""
        return (
            broadcast(self.read())
            if self.row_count * row_bytes <= MAX_BROADCAST_BYTES
            else self.read()
        )

    def only(self, columns: Iterable[str]) -> Self:
        """Return a view of the same files projected to the given columns."""
        return replace(self, columns={name: self.columns[name] for name in columns})


def _write(
    rows: DataFrame, path: str, folders: dict[str, str], metrics: dict[str, str]
) -> list[Segment]:
    """Write the DataFrame and return one segment per entry in ``folders``, which maps paths to SQL predicates."""
    column_types = dict(rows.dtypes)
    partition_cols = [
        column for column in ("_route", PART_COLUMN) if column_types.pop(column, None)
    ]
    for i, predicate in enumerate(folders.values()):
        metrics[f"_rows_{i}"] = f"count_if({predicate})"
        if PART_COLUMN in partition_cols:
            metrics[f"_parts_{i}"] = (
                f"collect_set(CASE WHEN {predicate} THEN {PART_COLUMN} END)"
            )
    # Collect metrics in the write stage itself, where Spark counts a retried task only once.
    observation = Observation()
    observed_df = rows.observe(observation, *map(expr, alias_expressions(metrics)))
    writer = observed_df.write.options(**_WRITE_OPTIONS).partitionBy(*partition_cols)
    conf_limits = {}
    if PART_COLUMN in partition_cols:
        writer = writer.option("parquet.block.size", _SORTED_SPLIT_BYTES).options(
            **_SMALL_PAGE_OPTIONS
        )
        conf_limits = _SORTED_SPLIT_CONF | _CODEGEN_LIMIT_CONF
    # Spark reads the writer limit at both planning and execution, so it must stay set for every partitioned write.
    with (
        settings_within(rows.sparkSession, _CONCURRENT_WRITER_CONF, conf_limits)
        if partition_cols
        else nullcontext()
    ):
        writer.parquet(path)
    stats = observation.get
    return [
        Segment(
            rows.sparkSession,
            folder,
            column_types,
            stats[f"_rows_{i}"],
            stats,
            sorted(stats.get(f"_parts_{i}", ())),
        )
        for i, folder in enumerate(folders)
    ]


def write_segment(rows: DataFrame, path: str, **metrics: str) -> Segment:
    """Write a DataFrame to a new directory, computing the SQL aggregates in ``metrics`` in the same pass."""
    return _write(rows, path, {path: "true"}, metrics)[0]


def write_segments_by_route(
    rows: DataFrame, path: str, routes: Sequence[str], **metrics: str
) -> dict[str, Segment]:
    """Write one segment per value of the ``_route`` column in a single pass."""
    folders = {
        f"{path}/_route={route}": f"_route = {literal(route)}" for route in routes
    }
    return dict(zip(routes, _write(rows, path, folders, metrics), strict=True))

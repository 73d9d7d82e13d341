"""Scratch space on storage shared by all executors."""

import re
import tempfile
from dataclasses import dataclass
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from fundmill.files.segment import Segment, write_segment


@cache
def _get_local_temp_root() -> str:
    return tempfile.mkdtemp(prefix="fundmill-")


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique directory path under ``spark.checkpoint.dir``.

    That setting is optional only in local mode. DataFrames read these directories lazily, so they are
    not deleted here and should be cleaned up along with the cluster's checkpoints.
    """
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = _get_local_temp_root()
    return f"{root.rstrip('/')}/fundmill/{prefix}-{uuid4().hex}"


def materialize(rows: DataFrame, prefix: str, **metrics: str) -> Segment:
    """Write an intermediate DataFrame to shared storage to truncate its lineage and survive executor loss."""
    return write_segment(rows, new_scratch_dir(rows.sparkSession, prefix), **metrics)


@dataclass(frozen=True, kw_only=True)
class _SegmentProjection(Segment):
    rows: DataFrame

    def read(self) -> DataFrame:
        return self.rows.select(*self.columns)


def in_place(rows: DataFrame, row_count: int) -> Segment:
    """Wrap a projection of already materialized data, with a known row count, as a segment without rewriting it."""
    return _SegmentProjection(
        rows.sparkSession, "", dict(rows.dtypes), row_count, rows=rows
    )

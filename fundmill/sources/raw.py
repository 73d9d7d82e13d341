"""Access to the input tables."""

from dataclasses import dataclass, replace
from datetime import datetime
from functools import cached_property
from typing import Self
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from fundmill.files.control import is_file
from fundmill.files.segment import Segment, write_segment
from fundmill.functions.sql import to_ddl, literal
from fundmill.sources.schemas import RawTable
from fundmill.warehouse.merge import as_frame, find_missing_rows
from fundmill.warehouse.store import Change, Warehouse

ALL_ROWS = "true"


def batch_condition(batch_id: str | None) -> str:
    """Build a SQL predicate for the raw rows of one batch, or for all rows if ``batch_id`` is None."""
    return ALL_ROWS if batch_id is None else f"_batch_id = {literal(batch_id)}"


def ingested_before(timestamp: datetime) -> str:
    """Build a SQL predicate for raw rows ingested before ``timestamp``."""
    return f"_ingested_at < {literal(timestamp)}"


def ingested_since(timestamp: datetime) -> str:
    """Build a SQL predicate for raw rows ingested at or after ``timestamp``."""
    return f"_ingested_at >= {literal(timestamp)}"


def delivered(
    since: datetime | None, before: datetime | None, batch_id: str | None
) -> str:
    """Build a SQL predicate that filters raw rows by ingestion time range and batch. None disables a filter."""
    conditions = [
        batch_condition(batch_id),
        since and ingested_since(since),
        before and ingested_before(before),
    ]
    return " AND ".join(filter(None, conditions))


def read_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a registry or policy table from a warehouse's ``meta.<name>``, falling back to ``<folder>/<name>.parquet``."""
    warehouse = Warehouse(spark, folder)
    if warehouse.has(f"meta.{name}"):
        return warehouse.read(f"meta.{name}")
    return spark.read.parquet(f"{folder}/{name}.parquet")


def new_landing_path(warehouse: Warehouse, table: RawTable) -> str:
    """Return a unique path for new bronze records that matches the glob used by streaming readers."""
    return f"{warehouse.folder_of(table.bronze_name)}/arrived-{uuid4().hex}"


def append_to_bronze(change: Change, table: RawTable, records: DataFrame) -> int:
    """Append records to a bronze table and return the number of rows written."""
    return change.append(
        table.bronze_name,
        write_segment(records, new_landing_path(change.warehouse, table)),
    ).row_count


def append_new_to_bronze(change: Change, table: RawTable, records: Segment) -> int:
    """Like :func:`append_to_bronze`, but skip records whose ``_record_id`` has ever been stored in the table."""
    new_records = find_missing_rows(
        change.warehouse, table.bronze_name, records, ["_record_id"]
    )
    return append_to_bronze(change, table, as_frame(new_records))


def _backdated_mark_name(table: RawTable) -> str:
    return f"{table.bronze_name}.backdated"


def mark_backdated(change: Change, table: RawTable, earliest_micros: int) -> None:
    """Signal to incremental loads that the change adds or repairs records ingested since ``earliest_micros``."""
    change.marks[_backdated_mark_name(table)] = [
        *change.warehouse.mark(_backdated_mark_name(table), []),
        earliest_micros,
    ]


@dataclass(frozen=True)
class RawSource:
    """Reader for the raw tables in a folder, filtered by ``condition``.

    The folder either contains one ``<name>.parquet`` file or directory per table, or is a warehouse
    with ingested bronze tables.
    """

    spark: SparkSession
    folder: str
    condition: str = ALL_ROWS

    @cached_property
    def _landed(self) -> Warehouse:
        return Warehouse(self.spark, self.folder)

    def where(self, condition: str) -> Self:
        """Return a copy of this source with an additional filter."""
        return replace(self, condition=f"({self.condition}) AND ({condition})")

    def read(self, table: RawTable) -> DataFrame:
        """Read a raw table with its declared schema."""
        if self._landed.has(table.bronze_name):
            df = self._landed.read(table.bronze_name)
        else:
            df = self.spark.read.schema(to_ddl(table.columns)).parquet(
                f"{self.folder}/{table.name}.parquet"
            )
        return df if self.condition == ALL_ROWS else df.where(self.condition)

    def backdated(self, table: RawTable) -> list[int]:
        """Return the timestamps recorded by :func:`mark_backdated`, in the order they were recorded."""
        return self._landed.mark(_backdated_mark_name(table), [])

    def read_as_stored(self, table: RawTable) -> DataFrame:
        """Read a raw table with the actual schema of its files, for schema validation."""
        if self._landed.has(table.bronze_name):
            return self.read(table)
        return self.spark.read.parquet(f"{self.folder}/{table.name}.parquet").where(
            self.condition
        )

    def stream(self, table: RawTable, max_bytes_per_trigger: int) -> DataFrame:
        """Read a raw table as a file stream, including late-arriving files.

        Bronze records are delivered at least once: a crash between write and commit produces duplicates.
        """
        path = f"{self.folder}/{table.name}.parquet"
        if self._landed.has(table.bronze_name):
            path = f"{self._landed.folder_of(table.bronze_name)}/arrived-*"
        elif is_file(self.spark, path):
            # File streams require a directory or a glob, so match the single file with a glob.
            path = f"{self.folder}/{{{table.name}}}.parquet"
        reader = self.spark.readStream.options(
            maxBytesPerTrigger=max_bytes_per_trigger, maxFileAge="36500d"
        )
        return reader.schema(to_ddl(table.columns)).parquet(path).where(self.condition)

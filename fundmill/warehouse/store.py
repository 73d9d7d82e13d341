"""Table storage as versioned Parquet folders tracked by a single manifest file.

Parquet has no atomic overwrite, so every write goes to a new folder and becomes visible only once the
manifest, ``_current.json``, references it. Replacing the manifest publishes any number of tables atomically,
and a DataFrame keeps reading the snapshot it was created from. Large tables are partitioned by month or
hash bucket, so a change rewrites only the affected partitions.

A warehouse supports any number of concurrent readers, but only one writer process at a time.
"""

import json
import math
import threading
import time
from collections import defaultdict
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from copy import deepcopy
from datetime import date
from typing import Any, NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from fundmill.files.control import ControlDirectory
from fundmill.files.scratch import new_scratch_dir
from fundmill.files.segment import Segment, read_parquet_paths, write_segment
from fundmill.operators.dedup import first_per_key
from fundmill.warehouse.layout import (
    PartitionLayout,
    archive_table_name,
    bucket_count,
    bucket_layout,
    fixed_layout,
    select_folders_to_compact,
    partition_for_write,
    last_seen_table_name,
)

# Identifies the latest accepted delivery of a key. Each row stores the value as of its last change;
# later values are kept in the table's companion last-seen table.
LAST_SEEN = "_last_seen"

_POINTER_FILE = "_current.json"

# Manifest cache TTL. Changes published by other processes are visible within this interval;
# those published by this process are visible immediately.
_REFRESH_INTERVAL_SECONDS = 1.0

# Serializes manifest updates, because tables are loaded concurrently in threads.
_publish_lock = threading.Lock()


class MissingTableError(LookupError):
    """Raised when reading a table that has never been published."""


class Folder(NamedTuple):
    """Manifest entry for a published folder.

    ``rows`` is an estimate: the write's row count split evenly across its folders. ``version`` is an
    upper bound on the versions of the folder's rows.
    """

    part: str
    rows: int
    version: int


def version_mark(table: str) -> str:
    """Return the metadata key that stores a table's version."""
    return f"{_base_table_name(table)}.version"


def _buckets_mark(table: str) -> str:
    return f"{_base_table_name(table)}.buckets"


def _base_table_name(table: str) -> str:
    return table.removeprefix(last_seen_table_name("")).removeprefix(
        archive_table_name("")
    )


class Warehouse:
    """Tables named ``layer.table`` under one root folder, which defaults to a new scratch directory."""

    _last_publication = -math.inf

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (
            str(root).rstrip("/") if root else new_scratch_dir(spark, "warehouse")
        )
        self._control = ControlDirectory(spark, self.root)
        self._last_read: tuple[float, dict[str, dict]] = (-math.inf, {})

    def tables(self) -> list[str]:
        """Return the names of all published tables."""
        return sorted(self._current()["tables"])

    def has(self, table: str) -> bool:
        """Return whether a table has been published, even if it is empty."""
        return table in self._current()["tables"]

    def places(self, table: str) -> list[str]:
        """Return the table name, followed by the name of its archive table if one exists."""
        return [table, *filter(self.has, [archive_table_name(table)])]

    def contents(self, table: str) -> dict[str, Folder]:
        """Return the folders in a table's current snapshot, keyed by path."""
        return {
            f"{self.root}/{path}": Folder(*folder)
            for path, folder in self._entry(table)["folders"].items()
        }

    def contents_with_archive(self, table: str) -> dict[str, Folder]:
        """Like :meth:`contents`, but include the folders of the archive table."""
        return {
            path: folder
            for name in self.places(table)
            for path, folder in self.contents(name).items()
        }

    def size(self, table: str) -> int:
        """Estimate a table's live row count from the manifest, without opening data files.

        The result is 0 if and only if the table is empty or does not exist.
        """
        return (
            sum(folder.rows for folder in self.contents(table).values())
            if self.has(table)
            else 0
        )

    def buckets(self, table: str) -> tuple[Sequence[str], int]:
        """Return a table's bucket keys (empty if it is not bucketed) and bucket count."""
        return tuple(self.mark(_buckets_mark(table), ((), 1)))

    def layout(self, table: str) -> PartitionLayout:
        """Return a table's current partition layout."""
        return fixed_layout(table) or bucket_layout(*self.buckets(table))

    def months(
        self, table: str, first_day: date = date.min, last_day: date = date.max
    ) -> set[str]:
        """Return the monthly partitions of a table and its archive that overlap an inclusive date range."""
        partitions = {
            folder.part for folder in self.contents_with_archive(table).values()
        }
        return {
            month
            for month in partitions
            if first_day.isoformat()[:7] <= month <= last_day.isoformat()[:7]
        }

    def folders(
        self, table: str, partitions: Collection[str] | None = None
    ) -> list[str]:
        """Return a table's folder paths, optionally limited to the given partitions."""
        selected = None if partitions is None else set(partitions)
        return [
            path
            for path, folder in self.contents(table).items()
            if selected is None or folder.part in selected
        ]

    def read(self, table: str, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a table's current snapshot, optionally limited to the given partitions."""
        return self.read_folders(table, self.folders(table, partitions))

    def read_with_archive(
        self, table: str, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Like :meth:`read`, but include archived rows."""
        folders = [
            folder
            for name in self.places(table)
            for folder in self.folders(name, partitions)
        ]
        return self.read_folders(table, folders)

    def read_folders(self, table: str, folders: Collection[str]) -> DataFrame:
        """Read the given folders of a table or its archive."""
        return read_parquet_paths(
            self.spark, self._entry(table)["columns"], list(folders)
        )

    def mark(self, name: str, default: Any = None) -> Any:
        """Return a small metadata value published atomically with the tables, such as a high-water mark."""
        return self._current()["marks"].get(name, default)

    def folder_of(self, table: str) -> str:
        """Return the base path that contains all versions of a table."""
        return f"{self.root}/{table.replace('.', '/')}"

    def new_folder(self, table: str) -> str:
        """Return a unique path for a new write to a table."""
        return f"{self.folder_of(table)}/{uuid4().hex}"

    def relative(self, folder: str) -> str:
        """Return a folder's path relative to the root, which remains valid if the warehouse is moved."""
        if not folder.startswith(f"{self.root}/"):
            raise ValueError(f"{folder} lies outside the warehouse {self.root}")
        return folder.removeprefix(f"{self.root}/")

    def is_on_disk(self, relative_path: str) -> bool:
        """Return whether a folder still exists. Folders that no table references may have been expired."""
        return self._control.exists(relative_path)

    @contextmanager
    def change(self) -> Iterator["Change"]:
        """Open a transaction that publishes its writes atomically on exit, or publishes nothing on error.

        The written partitions are then compacted or rebucketed if needed, which does not change the data.
        """
        change = Change(self)
        maintenance = Change(self)
        written_partitions = defaultdict(set)
        yield change
        self.publish(change)
        for table, segment, _ in change.writes:
            written_partitions[table].update(segment.folders.values())
        for table in filter(written_partitions.get, written_partitions):
            maintenance.tidy(table, written_partitions[table])
        if maintenance.writes:
            self.publish(maintenance)

    def publish(self, *changes: "Change") -> None:
        """Commit the changes to the manifest atomically."""
        with _publish_lock:
            manifest = self._read_pointer()
            for change in changes:
                self._apply(change, manifest)
            self._write_pointer(manifest)
            Warehouse._last_publication = time.monotonic()

    def create_if_missing(self, table: str, columns: Mapping[str, str]) -> None:
        """Publish an empty table with the given column names and SQL types, unless it already exists."""
        if not self.has(table):
            with self.change() as change:
                change.append(
                    table, Segment(self.spark, self.new_folder(table), dict(columns), 0)
                )

    def replace(self, table: str, data: DataFrame | Segment) -> DataFrame:
        """Overwrite a table with ``data`` and return the published table."""
        with self.change() as change:
            change.replace(table, data)
        return self.read(table)

    def _apply(self, change: "Change", manifest: dict[str, dict]) -> None:
        manifest["marks"] |= change.marks
        for table, segment, replaced_folders in change.writes:
            if replaced_folders is None or table not in manifest["tables"]:
                manifest["tables"][table] = {"columns": segment.columns, "folders": {}}
            entry = manifest["tables"][table]
            if schema_diff := entry["columns"].items() ^ segment.columns.items():
                raise ValueError(
                    f"new rows of {table} differ from the stored ones in {sorted(schema_diff)}"
                )
            for folder in replaced_folders or ():
                del entry["folders"][self.relative(folder)]
            rows_per_folder = math.ceil(segment.row_count / (len(segment.parts) or 1))
            version = manifest["marks"].get(version_mark(table), 0)
            for path, partition in segment.folders.items():
                entry["folders"][self.relative(path)] = Folder(
                    partition, rows_per_folder, version
                )

    def _current(self) -> dict[str, dict]:
        (cached_at, manifest), now = self._last_read, time.monotonic()
        if cached_at <= max(
            Warehouse._last_publication, now - _REFRESH_INTERVAL_SECONDS
        ):
            manifest = self._read_pointer()
            self._last_read = (now, manifest)
        return manifest

    def _read_pointer(self) -> dict[str, dict]:
        return json.loads(
            self._control.read(_POINTER_FILE) or '{"tables": {}, "marks": {}}'
        )

    def _write_pointer(self, manifest: dict[str, dict]) -> None:
        self._control.write(_POINTER_FILE, json.dumps(manifest))

    def _entry(self, table: str) -> dict[str, dict]:
        entry = self._current()["tables"].get(table)
        if entry is None:
            raise MissingTableError(f"the warehouse {self.root} has no table {table}")
        return entry


class StagingWarehouse(Warehouse):
    """A warehouse for write-audit-publish: its changes are hidden from other readers until released."""

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse.spark, warehouse.root)
        self._warehouse = warehouse
        self._pointer = warehouse._read_pointer()
        self._changes = []

    def publish(self, *changes: "Change") -> None:
        """Stage the changes, making them visible only to readers of this staging warehouse."""
        super().publish(*changes)
        self._changes.extend(changes)

    def release(self) -> None:
        """Publish all staged changes atomically. The underlying warehouse is unchanged until this is called."""
        self._warehouse.publish(*self._changes)
        self._changes.clear()

    def _read_pointer(self) -> dict[str, dict]:
        return deepcopy(self._pointer)

    def _write_pointer(self, manifest: dict[str, dict]) -> None:
        self._pointer = manifest


class Change:
    """A transaction: segments are written eagerly and published atomically. Each records the folders it replaces."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.writes: list[tuple[str, Segment, list[str] | None]] = []
        self.marks: dict[str, Any] = {}

    def bucket_by(
        self, table: str, keys: Sequence[str], expected_rows: int = 0
    ) -> None:
        """Hash-bucket a table by ``keys``, unless it already has a partition layout.

        An empty table gets a bucket count sized for ``expected_rows``. A non-empty table starts with one
        bucket and is rebucketed by :meth:`tidy`.
        """
        if not fixed_layout(table) and not self.warehouse.buckets(table)[0]:
            num_buckets = (
                1 if self.warehouse.size(table) else bucket_count(expected_rows)
            )
            self.marks.setdefault(_buckets_mark(table), (list(keys), num_buckets))

    def partition_of(self, table: str) -> str | None:
        """Return the SQL partition expression for this change's writes to a table, or None if unpartitioned."""
        bucket_spec = self.marks.get(_buckets_mark(table))
        return (
            bucket_layout(*bucket_spec) if bucket_spec else self.warehouse.layout(table)
        ).partition

    def replace(self, table: str, data: DataFrame | Segment) -> Segment:
        """Overwrite a table with ``data``."""
        return self._write(table, data, None)

    def clear(self, table: str) -> None:
        """Truncate a table, keeping its schema."""
        spark = self.warehouse.spark
        columns = dict(self.warehouse.read(table, ()).dtypes)
        self.replace(
            table, Segment(spark, self.warehouse.new_folder(table), columns, 0)
        )

    def append(self, table: str, data: DataFrame | Segment) -> Segment:
        """Append rows to a table, creating it if it does not exist."""
        return self._write(table, data, [])

    def rewrite(
        self,
        table: str,
        partitions: Collection[str],
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Rewrite the given partitions by applying ``transform``. An unpartitioned table has the one partition ''."""
        if replaced_folders := self.warehouse.folders(table, partitions):
            df = partition_for_write(
                transform(self.warehouse.read(table, partitions)),
                self.partition_of(table),
                gather=False,
            )
            self._write(
                table,
                write_segment(df, self.warehouse.new_folder(table)),
                replaced_folders,
            )

    def replace_folders(
        self, table: str, folders: Collection[str], data: DataFrame | Segment
    ) -> Segment:
        """Replace the given folders of a table with ``data``."""
        return self._write(table, data, list(folders))

    def tidy(self, table: str, partitions: Collection[str]) -> None:
        """Rebucket a table that has outgrown its bucket count, or compact small folders in fragmented partitions.

        Bronze tables are skipped because streaming readers track their folders.
        """
        warehouse, (keys, num_buckets) = self.warehouse, self.warehouse.buckets(table)
        if table.startswith("bronze.") or _buckets_mark(table) in self.marks:
            return
        base_table = _base_table_name(table)
        if (
            keys
            and (target_buckets := bucket_count(warehouse.size(base_table)))
            > num_buckets
        ):
            self.marks[_buckets_mark(table)] = (keys, target_buckets)
            for name in filter(
                warehouse.has,
                (
                    base_table,
                    archive_table_name(base_table),
                    last_seen_table_name(base_table),
                ),
            ):
                self.replace(name, warehouse.read(name))
            return

        sizes = defaultdict(dict)
        for path, folder in warehouse.contents(table).items():
            sizes[folder.part][path] = folder.rows
        if to_compact := [
            path
            for partition in partitions
            for path in select_folders_to_compact(sizes[partition])
        ]:
            df = warehouse.read_folders(table, to_compact)
            if table == last_seen_table_name(base_table):
                df = first_per_key(
                    df, [c for c in df.columns if c != LAST_SEEN], f"{LAST_SEEN} DESC"
                )
            self._write(table, df, to_compact)

    def _write(
        self, table: str, data: DataFrame | Segment, replaced_folders: list[str] | None
    ) -> Segment:
        partition = self.partition_of(table)
        if isinstance(data, Segment) and data.row_count:
            if (partition and not data.parts) or not data.path.startswith(
                f"{self.warehouse.root}/"
            ):
                data = data.read()
        if not isinstance(data, Segment):
            data = write_segment(
                partition_for_write(data, partition), self.warehouse.new_folder(table)
            )
        self.writes.append((table, data, replaced_folders))
        return data

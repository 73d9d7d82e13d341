"""Audit log of table load attempts."""

import hashlib
import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import DataFrame

from fundmill.files.control import ControlDirectory
from fundmill.files.segment import read_parquet_paths
from fundmill.functions.sql import to_ddl, literal
from fundmill.operators.dedup import first_per_key
from fundmill.warehouse.store import Change, Warehouse, version_mark

_COLUMNS = {
    **dict.fromkeys(
        ("run_id", "job_code", "target_layer", "target_table", "operation"), "string"
    ),
    **{
        f"rows_{metric}": "bigint"
        for metric in (
            "read",
            "inserted",
            "updated",
            "deleted",
            "rejected",
            "quarantined",
        )
    },
    **dict.fromkeys(("start_time", "end_time"), "timestamp"),
    **dict.fromkeys(
        ("status", "error_message", "executed_by", "load_id", "note"), "string"
    ),
}


@dataclass
class Run:
    """A single attempt to load a table. Row counts are populated as the load progresses."""

    job_code: str
    target_layer: str
    target_table: str
    operation: str
    executed_by: str
    load_id: str | None = None
    run_id: str = field(default_factory=lambda: str(uuid4()))
    start_time: datetime = field(default_factory=lambda: datetime.now(UTC))
    end_time: datetime | None = None
    status: str = "RUNNING"
    error_message: str | None = None
    rows_read: int | None = None
    rows_inserted: int = 0
    rows_updated: int = 0
    rows_deleted: int = 0
    rows_rejected: int = 0
    rows_quarantined: int = 0
    note: str | None = None
    version: int = 0


class RunLog:
    """The run log of a warehouse.

    Start and end events are written from the driver as separate small JSON files, so a failure is
    logged even when no executors are available. Events are partitioned by date and load, so each load
    lists only its own files and old dates can be expired by deleting their folders.
    """

    def __init__(self, warehouse: Warehouse, load_id: str | None = None):
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.load_id = load_id
        self._events = ControlDirectory(
            self.spark, f"{warehouse.root}/audit/run_events"
        )
        self._load_folder = hashlib.sha256((load_id or "").encode()).hexdigest()[:16]
        self._provisional: list[Run] | None = None

    @contextmanager
    def run(self, job_code: str, table: str, operation: str) -> Iterator[Run]:
        """Log a run as RUNNING on entry and as SUCCEEDED on exit.

        The run is logged as FAILED instead if it sets ``error_message`` or raises. Exceptions are re-raised.
        """
        layer = table.partition(".")[0].upper()
        run = Run(
            job_code,
            layer,
            table,
            operation,
            self.spark.sparkContext.sparkUser(),
            self.load_id,
        )
        self._record(run)
        try:
            yield run
        except BaseException as error:
            run.error_message = str(error) or repr(error)
            raise
        finally:
            if self._provisional is None or run.error_message:
                self._conclude(run)
            else:
                self._provisional.append(run)

    @contextmanager
    def provisional(self) -> Iterator[list[Run]]:
        """Keep successful runs RUNNING until the context exits, so an ``error_message`` can still fail them.

        Use this for loads into a staging warehouse, which succeed only if the staged changes are released.
        """
        self._provisional = runs = []
        try:
            yield runs
        except BaseException as error:
            for run in runs:
                run.error_message = f"Not published: {error}"
            raise
        finally:
            self._provisional = None
            for run in runs:
                self._conclude(run)

    @contextmanager
    def change(
        self, job_code: str, table: str, operation: str
    ) -> Iterator[tuple[Change, Run]]:
        """Open a logged transaction on one table. The run succeeds only after the change is published."""
        with self.run(
            job_code, table, operation
        ) as run, self.warehouse.change() as change:
            run.version = self.warehouse.mark(version_mark(table), 0) + 1
            yield change, run
            if run.rows_inserted or run.rows_updated or run.rows_deleted:
                change.marks[version_mark(table)] = run.version

    def is_empty(self) -> bool:
        """Return whether the log contains no runs."""
        return not self._events.exists()

    def read(self) -> DataFrame:
        """Return the latest state of each run."""
        return self._read([] if self.is_empty() else [self._events.path])

    def read_own(self) -> DataFrame:
        """Return the latest state of each run with this log's ``load_id``."""
        return self._read(self._events.matching(f"*/{self._load_folder}"))

    def abandon(self, runs_df: DataFrame, now: datetime, message: str) -> None:
        """Mark unfinished runs as FAILED when their job died before logging a final status."""
        failed_df = runs_df.selectExpr(
            "* EXCEPT (status, end_time, error_message)",
            "'FAILED' AS status",
            f"{literal(now)} AS end_time",
            f"{literal(message)} AS error_message",
        )
        folder = f"{self._events.path}/{now.date()}/{self._load_folder}/abandoned-{uuid4().hex}"
        failed_df.write.json(folder, timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")

    def _read(self, folders: list[str]) -> DataFrame:
        if not folders:
            return read_parquet_paths(self.spark, _COLUMNS, [])
        events_df = self.spark.read.json(
            folders, to_ddl(_COLUMNS), recursiveFileLookup=True
        )
        return first_per_key(
            events_df, ["run_id"], "status = 'SUCCEEDED' DESC, end_time DESC NULLS LAST"
        )

    def _conclude(self, run: Run) -> None:
        run.status = "FAILED" if run.error_message else "SUCCEEDED"
        run.end_time = datetime.now(UTC)
        self._record(run)

    def _record(self, run: Run) -> None:
        event_path = f"{run.start_time.date()}/{self._load_folder}/{run.run_id}.{run.status.lower()}.json"
        self._events.write(
            event_path, json.dumps(asdict(run), default=datetime.isoformat)
        )

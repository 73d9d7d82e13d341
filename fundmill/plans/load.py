"""Load any set of silver and gold tables into a warehouse."""

from collections.abc import Iterable
from concurrent.futures import Future, ThreadPoolExecutor, wait
from copy import copy
from dataclasses import dataclass
from datetime import UTC, datetime
from graphlib import TopologicalSorter
from threading import Event
from typing import Self
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from fundmill.files.segment import Segment
from fundmill.operators.conform import (
    SilverTable,
    latest_records,
    filter_by_record_type,
)
from fundmill.operators.joins import is_bulk
from fundmill.plans import silver_load
from fundmill.plans.daily_jobs import JOB_CODES, Table
from fundmill.plans.gold import GOLD_TABLES, GoldTable, SummaryTable
from fundmill.plans.gold_load import merge_gold_table
from fundmill.plans.position_load import update_positions
from fundmill.plans.security_assembly import MATCH_DECISIONS, resolve_manual_links
from fundmill.plans.silver import MARKET_SECURITY, SECURITY
from fundmill.plans.tables import DerivedTableProvider
from fundmill.sources.raw import ALL_ROWS, RawSource
from fundmill.sources.schemas import RawTable
from fundmill.warehouse.id_filters import index_ids, has_id_filters
from fundmill.warehouse.layout import (
    fixed_layout,
    needs_repartition,
    pending_table_name,
)
from fundmill.warehouse.merge import get_referenced_buckets, write_with_references
from fundmill.warehouse.quarantine import mark_reprocessed
from fundmill.warehouse.runlog import Run, RunLog
from fundmill.warehouse.store import Change, Warehouse
from fundmill.warehouse.versions import mark_read


@dataclass(frozen=True)
class LoadResult:
    """A table's completed run and, for an upsert, the merge action applied to each source key."""

    run: Run
    actions: DataFrame | None = None


class Load:
    """Loads tables from a raw source into a warehouse, logging a run for each.

    Loading is idempotent, so a failed load can be retried. A retry with the same ``load_id`` also
    skips the tables that the previous attempt completed. Replaying an old batch never overwrites
    data from later batches.
    """

    def __init__(
        self, raw: RawSource, warehouse: Warehouse, load_id: str | None = None
    ):
        self.raw = raw
        self.warehouse = warehouse
        self.log = RunLog(warehouse, load_id or str(uuid4()))
        self._resumable = load_id is not None
        self._derived = DerivedTableProvider(raw)

    @classmethod
    def between(
        cls,
        spark: SparkSession,
        raw_dir: str,
        warehouse_dir: str | None = None,
        load_id: str | None = None,
    ) -> "Load":
        """Create a load from ``raw_dir`` into ``warehouse_dir``, or into a new scratch warehouse if omitted."""
        return cls(RawSource(spark, raw_dir), Warehouse(spark, warehouse_dir), load_id)

    def into(self, warehouse: Warehouse) -> Self:
        """Return a copy of this load, with the same load ID, that writes to a draft of its warehouse."""
        draft_load = copy(self)
        draft_load.warehouse, draft_load.log = warehouse, RunLog(
            warehouse, self.log.load_id
        )
        return draft_load

    def run(
        self, tables: Iterable[Table], raw_filter: str = ALL_ROWS
    ) -> dict[Table, LoadResult]:
        """Load the tables, applying the ``raw_filter`` predicate to the raw input of the silver tables."""
        return self.run_each(dict.fromkeys(tables, raw_filter))

    def run_each(self, table_filters: dict[Table, str]) -> dict[Table, LoadResult]:
        """Load the tables, applying a separate predicate to the raw input of each silver table.

        Missing dependencies of gold tables are loaded first, from all raw rows. Independent tables
        load concurrently. After a failure no new table is started, completed tables stay published,
        and the exception is re-raised.
        """
        for table in reversed(GOLD_TABLES):
            if table in table_filters:
                missing = (
                    dep
                    for dep in self.depends_on(table)
                    if not self.warehouse.has(dep.name)
                )
                table_filters = dict.fromkeys(missing, ALL_ROWS) | table_filters
        completed_tables = self._resume() if self._resumable else set()
        failed = Event()

        def load_when_ready(
            upstream_futures: list[Future], table: Table
        ) -> LoadResult | None:
            try:
                expected_rows = self._expected_rows(table, table_filters[table])
                wait(upstream_futures)
                return (
                    None
                    if failed.is_set()
                    else self._load(table, table_filters[table], expected_rows)
                )
            except BaseException:
                failed.set()
                raise

        def index_when_loaded(load_future: Future, table: Table) -> None:
            if not load_future.exception() and load_future.result():
                index_ids(self.warehouse, table.name)
                index_ids(self.warehouse, pending_table_name(table.name))

        dependencies = {
            table: [dep for dep in self.depends_on(table) if dep in table_filters]
            for table in table_filters
        }
        load_futures: dict[Table, Future] = {}
        index_futures = []
        wrap_target = inheritable_thread_target(self.warehouse.spark)
        with ThreadPoolExecutor(2 * len(table_filters) or 1) as pool:
            for table in TopologicalSorter(dependencies).static_order():
                if table.name not in completed_tables:
                    upstream_futures = [
                        load_futures[dep]
                        for dep in dependencies[table]
                        if dep in load_futures
                    ]
                    load_futures[table] = pool.submit(
                        wrap_target(load_when_ready), upstream_futures, table
                    )
                    if has_id_filters(table.name):
                        # A table's ID filter is only needed by the next load, so downstream tables don't block on it.
                        index_futures.append(
                            pool.submit(
                                wrap_target(index_when_loaded),
                                load_futures[table],
                                table,
                            )
                        )
        for future in index_futures:
            future.result()
        return {table: future.result() for table, future in load_futures.items()}

    def depends_on(self, table: Table) -> tuple[Table, ...]:
        """Return the tables that must be loaded before this one."""
        match table:
            case GoldTable():
                return (table.source, *table.parents)
            case SummaryTable():
                return (table.facts, table.securities)
            case _:
                return silver_load.depends_on(table)

    def delivered(self, source: RawTable) -> DataFrame:
        """Return the raw rows available to this load."""
        return self.raw.read(source)

    def accept(
        self, change: Change, run: Run, table: SilverTable, raw_filter: str
    ) -> Segment:
        """Validate the latest raw row per key, quarantine the rejected rows and write the valid ones."""
        raw_df = self.delivered(table.source).where(raw_filter)
        row_count = filter_by_record_type(table, raw_df).count()
        prepared_df = self.prepare_latest(run, table, raw_df, row_count=row_count)
        repartition = needs_repartition(table.name, row_count)
        if is_bulk(row_count) and self.warehouse.size(table.name):
            return silver_load.split_and_screen_rows(
                change, run, table, prepared_df, raw_df, repartition
            )
        return silver_load.sort_out(
            change, run, table, prepared_df, None, repartition
        ).accepted

    def prepare_latest(
        self,
        run: Run,
        table: SilverTable,
        raw_df: DataFrame,
        *extra_keys: str,
        row_count: int | None = None,
    ) -> DataFrame:
        """:meth:`prepare` the latest raw row per key and ``extra_keys``, using the bulk path for large inputs."""
        if is_bulk(
            filter_by_record_type(table, raw_df).count()
            if row_count is None
            else row_count
        ):
            return silver_load.prepare_bulk(
                table, raw_df, self.read_silver, run, self.links_for(table), *extra_keys
            )
        return self.prepare(run, table, latest_records(table, raw_df, *extra_keys))

    def prepare(
        self,
        run: Run,
        table: SilverTable,
        records_df: DataFrame,
        reader: silver_load.SilverReader | None = None,
    ) -> DataFrame:
        """Conform raw rows and validate them against the tables from ``reader`` (default: :meth:`read_silver`)."""
        records_df, reader = self.narrow(table, records_df, reader or self.read_silver)
        return silver_load.prepare(
            table, records_df, reader, run, self.links_for(table)
        )

    def links_for(self, table: SilverTable) -> DataFrame | None:
        """Return the data stewards' manual matches if the table is the security master and any exist, else None."""
        if table is not SECURITY or not self.warehouse.size(MATCH_DECISIONS):
            return None
        return resolve_manual_links(
            self.warehouse.read(MATCH_DECISIONS), self.read_silver(MARKET_SECURITY)
        )

    def narrow(
        self,
        table: SilverTable,
        records_df: DataFrame,
        reader: silver_load.SilverReader,
        target: str | None = None,
    ) -> tuple[DataFrame, silver_load.SilverReader]:
        """Return the raw rows and a reader pruned to the buckets and rows that they reference.

        Batches are usually small, so pruning avoids shuffling the referenced tables. The initial load
        of ``target`` (default: ``table``) covers the full history and is not pruned.
        """
        if not silver_load.depends_on(table) or not self.warehouse.has(
            target or table.name
        ):
            return records_df, reader
        references = {
            parent.name: table.columns[parent.key] for parent in table.parents
        }
        batch = write_with_references(self.warehouse, records_df, references)

        def read_referenced_buckets(referenced_table: SilverTable) -> DataFrame:
            buckets = get_referenced_buckets(batch, referenced_table.name)
            return (
                reader(referenced_table)
                if buckets is None
                else self.warehouse.read(referenced_table.name, buckets)
            )

        return batch.read(), silver_load.make_pruned_reader(
            read_referenced_buckets, table, batch
        )

    def read_silver(self, table: SilverTable) -> DataFrame:
        """Read a silver table for validation, deriving it from all raw rows if it isn't stored yet."""
        if self.warehouse.has(table.name):
            return self.warehouse.read(table.name)
        return self._derived.accepted(table)

    def runs(self) -> DataFrame:
        """Return this load's run log entries, including previous attempts with the same load ID."""
        return self.log.read_own()

    def _expected_rows(self, table: Table, raw_filter: str) -> int:
        """Count the raw rows of a new silver table to set its initial bucket count; return 0 if not applicable."""
        if (
            not isinstance(table, SilverTable)
            or self.warehouse.has(table.name)
            or fixed_layout(table.name)
        ):
            return 0
        return filter_by_record_type(
            table, self.delivered(table.source).where(raw_filter)
        ).count()

    def _load(self, table: Table, raw_filter: str, expected_rows: int) -> LoadResult:
        if isinstance(table, SummaryTable):
            return LoadResult(update_positions(self.log))
        with self.log.change(JOB_CODES[table], table.name, "MERGE") as (change, run):
            if isinstance(table, GoldTable):
                return LoadResult(run, merge_gold_table(change, run, table))
            if not self.warehouse.has(table.name):
                mark_read(change, table.name, *silver_load.upstream_tables(table))
                change.bucket_by(table.name, list(table.keys), expected_rows)
            accepted = self.accept(change, run, table, raw_filter)
            mark_reprocessed(change, run, accepted)
            return LoadResult(
                run, silver_load.upsert_accepted(change, run, table, accepted).actions
            )

    def _resume(self) -> set[str]:
        """Close runs left open by a crashed attempt and return the names of the tables already completed."""
        previous_runs_df = self.runs()
        statuses = (
            previous_runs_df.select("target_table", "status").distinct().collect()
        )
        if any(row.status == "RUNNING" for row in statuses):
            interrupted_df = previous_runs_df.where("status = 'RUNNING'")
            self.log.abandon(
                interrupted_df,
                datetime.now(UTC),
                "Interrupted; the load was started again",
            )
        return {row.target_table for row in statuses if row.status == "SUCCEEDED"}

"""Incremental loads that read only the raw rows ingested since the last load."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from fundmill.commands import command
from fundmill.operators.conform import SilverTable
from fundmill.plans.catch_up import propagate_upstream_changes
from fundmill.plans.daily_jobs import Table
from fundmill.plans.load import Load, LoadResult
from fundmill.plans.silver import SILVER_TABLES
from fundmill.session import run_in_parallel
from fundmill.sources.schemas import RawTable


def high_water_mark_name(table: SilverTable) -> str:
    """Return the name of the mark that stores a table's latest loaded ingestion time, in microseconds."""
    return f"{table.name}.high_water"


def load_new_rows(load: Load, tables: Iterable[SilverTable]) -> dict[Table, LoadResult]:
    """Load each table from the raw rows above its high-water mark, then advance the marks.

    Existing tables with no new rows are skipped. Rows that arrive during the load are above the new mark
    and are picked up by the next run. If the load fails, the marks are unchanged and the rows are reprocessed.
    If older records have since been released or repaired, the lower bound is rewound to include the earliest one.
    """
    tables = list(tables)
    warehouse = load.warehouse

    def get_max_ingested_at(source: RawTable) -> int | None:
        return (
            load.raw.read(source)
            .selectExpr("unix_micros(max(_ingested_at))")
            .first()[0]
        )

    sources = list(dict.fromkeys(table.source for table in tables))
    backdated_times = {source: load.raw.backdated(source) for source in sources}
    upper_bounds = dict(
        zip(
            sources,
            run_in_parallel(warehouse.spark, get_max_ingested_at, sources),
            strict=True,
        )
    )

    table_filters: dict[Table, str] = {}
    new_marks = {}
    for table in tables:
        lower_bound = warehouse.mark(high_water_mark_name(table))
        upper_bound = upper_bounds[table.source]
        offset_mark_name = f"{table.name}.backdated_read"
        if unprocessed_times := backdated_times[table.source][
            warehouse.mark(offset_mark_name, 0) :
        ]:
            lower_bound = (
                None
                if lower_bound is None
                else min(lower_bound, min(unprocessed_times) - 1)
            )
            new_marks[offset_mark_name] = len(backdated_times[table.source])
        if upper_bound is not None and (
            lower_bound is None or upper_bound > lower_bound
        ):
            lower_bound_filter = (
                "true"
                if lower_bound is None
                else f"_ingested_at > timestamp_micros({lower_bound})"
            )
            table_filters[table] = (
                f"{lower_bound_filter} AND _ingested_at <= timestamp_micros({upper_bound})"
            )
            new_marks[high_water_mark_name(table)] = upper_bound
        elif not warehouse.has(table.name):
            table_filters[table] = "false"

    results = load.run_each(table_filters)
    if new_marks:
        with warehouse.change() as change:
            change.marks.update(new_marks)
    return results


@command
def silver_incremental_load(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Incrementally load all silver tables from their high-water marks and report row counts per table.

    Late-arriving data is propagated to earlier rows: securities are rematched against changed market data,
    and rejected rows are loaded once their parent has arrived.
    """
    load = Load.between(spark, raw_dir, warehouse_dir)
    load_new_rows(load, SILVER_TABLES)
    propagate_upstream_changes(load)
    aggregations = (
        F.sum(f"rows_{metric}").alias(f"rows_{metric}")
        for metric in ("read", "inserted", "updated", "rejected")
    )
    return (
        load.runs().groupBy(col("target_table").alias("table_name")).agg(*aggregations)
    )

"""Move old transactions, facts and positions from live tables to archive tables."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from fundmill.commands import command
from fundmill.defaults import PERIOD_START, SWEEP_DATES
from fundmill.files.segment import write_segment
from fundmill.functions.sql import literal
from fundmill.operators.sets import compute_table_totals, union_all
from fundmill.plans import gold, silver
from fundmill.plans.load import Load
from fundmill.registry.lookups import get_retention_policy
from fundmill.session import run_in_parallel
from fundmill.sources.raw import ingested_before, read_input
from fundmill.warehouse.layout import archive_table_name, partition_for_write
from fundmill.warehouse.runlog import RunLog
from fundmill.warehouse.store import Change, Warehouse

RETENTION_JOB = "RETENTION"

# Maps each archivable table to the dependent tables that must be archived with it.
ARCHIVABLE_TABLES = {
    silver.TRANSACTION.name: (),
    gold.TRANSACTION.name: (),
    gold.POSITION.name: (gold.POSITION.bridge,),
}


def _archive_before(change: Change, table: str, cutoff_date: date) -> int:
    """Archive rows dated before ``cutoff_date`` and return their count. Later monthly partitions are not touched."""
    months = change.warehouse.months(table, last_day=cutoff_date)
    is_old = f"as_of_date < {literal(cutoff_date)}"
    old_df = partition_for_write(
        change.warehouse.read(table, months).where(is_old),
        change.partition_of(table),
        gather=False,
    )
    archived = change.append(
        archive_table_name(table),
        write_segment(old_df, change.warehouse.new_folder(archive_table_name(table))),
    )
    change.rewrite(table, archived.parts, lambda df: df.where(f"NOT {is_old}"))
    return archived.row_count


def _live_and_archive_totals(warehouse: Warehouse) -> DataFrame:
    live_dfs = {table: warehouse.read(table) for table in ARCHIVABLE_TABLES}
    archive_dfs = {
        table: warehouse.read(archive_table_name(table)) for table in ARCHIVABLE_TABLES
    }
    return union_all(
        compute_table_totals(dfs).selectExpr(
            "table_name", f"'{tier}' AS place", "* EXCEPT (table_name)"
        )
        for tier, dfs in {"LIVE": live_dfs, "ARCHIVE": archive_dfs}.items()
    )


@command
def archive_old_facts(
    spark: SparkSession,
    warehouse_dir: str,
    run_date: date,
    policies_dir: str | None = None,
) -> DataFrame:
    """Archive transactions and facts according to their retention policies, and return live and archive totals.

    A table and its archive are updated atomically, so the job is safe to rerun or restart. Nothing is
    purged, and subsequent loads and reports still treat archived rows as existing.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    policies_df = read_input(spark, policies_dir or warehouse_dir, "retention_policies")

    def archive_table(table: str) -> None:
        with RunLog(warehouse).change(RETENTION_JOB, table, "ARCHIVE") as (change, run):
            policy, cutoff_date = (
                get_retention_policy(policies_df, table).first(),
                date.min,
            )
            if policy and policy.archive_after_days is not None:
                cutoff_date = date.fromordinal(
                    max(run_date.toordinal() - policy.archive_after_days, 1)
                )
                run.note = (
                    f"Policy {policy.policy_id} archives the days before {cutoff_date}"
                )
            run.rows_read = run.rows_deleted = _archive_before(
                change, table, cutoff_date
            )
            for dependent_table in ARCHIVABLE_TABLES[table]:
                _archive_before(change, dependent_table, cutoff_date)

    run_in_parallel(spark, archive_table, ARCHIVABLE_TABLES)
    return _live_and_archive_totals(warehouse)


@command
def gold_retention_sweep(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str | None = None,
    period_start: datetime = PERIOD_START,
    sweep_dates: Sequence[date] = SWEEP_DATES,
) -> DataFrame:
    """Load transactions ingested before the period, archive on each date, then load all. Return totals per stage."""
    tables = (silver.TRANSACTION, gold.TRANSACTION, gold.POSITION)
    load = Load.between(spark, raw_dir, warehouse_dir)
    load.run(tables, ingested_before(period_start))
    stage_totals = [
        archive_old_facts(spark, load.warehouse.root, run_date, raw_dir)
        for run_date in sweep_dates
    ]
    load.run(tables)
    stage_totals.append(_live_and_archive_totals(load.warehouse))
    return union_all(
        df.selectExpr(f"{stage} AS stage", "*")
        for stage, df in enumerate(stage_totals, start=1)
    )

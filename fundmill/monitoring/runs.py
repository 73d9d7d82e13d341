"""Run log reports and maintenance.

``log_dir`` is either a warehouse, in which case its run log is used, or a directory containing
``etl_run_log.parquet``. ``now`` defaults to the current time for a warehouse's live log, and to the end
of the reporting period for an exported log.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from fundmill.commands import command
from fundmill.defaults import PERIOD_START, REPORTING_TIME
from fundmill.files.segment import write_segments_by_route
from fundmill.functions.dates import minutes_between, seconds_between, utc_date
from fundmill.functions.sql import literal, map_lookup
from fundmill.plans.daily_jobs import DAILY_JOBS
from fundmill.sources.raw import read_input
from fundmill.warehouse.merge import append_missing
from fundmill.warehouse.runlog import RunLog
from fundmill.warehouse.store import Warehouse

SWEPT_RUN_LOG = "audit.etl_run_log"
EXECUTION_LOG = "audit.execution_log"
REJECTED_EXECUTIONS = "audit.rejected_executions"

JOB_IDS = {job.code: job_id for job_id, job in enumerate(DAILY_JOBS, start=1)}


def read_run_log(spark: SparkSession, log_dir: str) -> DataFrame:
    """Read the run log, with one row per run."""
    warehouse_log = RunLog(Warehouse(spark, log_dir))
    return (
        read_input(spark, log_dir, "etl_run_log")
        if warehouse_log.is_empty()
        else warehouse_log.read()
    )


def _get_log_as_of_time(spark: SparkSession, log_dir: str) -> datetime:
    return (
        REPORTING_TIME
        if RunLog(Warehouse(spark, log_dir)).is_empty()
        else datetime.now(UTC)
    )


@command
def recent_runs(
    spark: SparkSession, log_dir: str, now: datetime | None = None
) -> DataFrame:
    """List all runs with their durations; unfinished runs are measured up to ``now``."""
    now = now or _get_log_as_of_time(spark, log_dir)
    return read_run_log(spark, log_dir).selectExpr(
        "run_id",
        "job_code",
        "target_layer",
        "target_table",
        "operation",
        "status",
        *(
            f"rows_{metric}"
            for metric in ("read", "inserted", "updated", "deleted", "quarantined")
        ),
        f"{seconds_between('start_time', f'coalesce(end_time, {literal(now)})')} AS duration_seconds",
        "start_time",
        "end_time",
        "error_message",
    )


@command
def stale_run_cleanup(
    spark: SparkSession,
    log_dir: str,
    warehouse_dir: str | None = None,
    now: datetime | None = None,
    minutes: int = 120,
) -> DataFrame:
    """Mark runs as FAILED if a crash has left them RUNNING for more than ``minutes``.

    The full updated log is written as a table in ``warehouse_dir``. If ``log_dir`` is the same warehouse,
    its run log is also updated in place.
    """
    now = now or _get_log_as_of_time(spark, log_dir)
    message = f"Marked as failed by stale run cleanup after {minutes} minutes"
    updates = {"status": "FAILED", "end_time": now, "error_message": message}
    is_stale = f"status = 'RUNNING' AND {minutes_between('start_time', literal(now))} > {minutes}"
    runs = read_run_log(spark, log_dir)
    updated_runs = runs.selectExpr(
        *(
            f"if({is_stale}, {literal(updates[c])}, {c}) AS {c}" if c in updates else c
            for c in runs.columns
        ),
        f"{is_stale} AS was_stale",
    )
    warehouse = Warehouse(spark, warehouse_dir)
    updated_runs = warehouse.replace(SWEPT_RUN_LOG, updated_runs)
    if warehouse.root == Warehouse(spark, log_dir).root:
        RunLog(warehouse).abandon(updated_runs.where("was_stale"), now, message)
    return updated_runs.selectExpr(
        "run_id", "status", "start_time", "end_time", "error_message", "was_stale"
    )


@command
def job_sla_report(
    spark: SparkSession, log_dir: str, now: datetime | None = None
) -> DataFrame:
    """Report elapsed time, failures and SLA breaches per job, account and day."""
    now = now or _get_log_as_of_time(spark, log_dir)
    elapsed = seconds_between(
        "min(start_time)", f"max(coalesce(end_time, {literal(now)}))"
    )
    sla_minutes = map_lookup(
        "job_code", {job.code: job.sla_minutes for job in DAILY_JOBS}
    )
    return (
        read_run_log(spark, log_dir)
        .groupBy(
            "job_code", "executed_by", expr(f"{utc_date('start_time')} AS run_date")
        )
        .agg(
            expr("count(1) AS run_count"),
            expr("count_if(status = 'FAILED') AS failed_count"),
            expr("count_if(status = 'RUNNING') AS running_count"),
            expr("coalesce(sum(rows_quarantined), 0) AS rows_quarantined"),
            expr(f"{elapsed} AS elapsed_seconds"),
        )
        .selectExpr(
            "*",
            f"{sla_minutes} AS sla_minutes",
            f"elapsed_seconds > 60 * {sla_minutes} AS sla_breached",
        )
    )


@command
def table_health_report(
    spark: SparkSession,
    log_dir: str,
    rules_dir: str | None = None,
    now: datetime | None = None,
) -> DataFrame:
    """Report load statistics, time since the last successful load, and active quality rule count per table."""
    now = now or _get_log_as_of_time(spark, log_dir)
    load_stats = (
        read_run_log(spark, log_dir)
        .groupBy("target_table")
        .agg(
            expr("count(1) AS run_count"),
            expr("count_if(status = 'FAILED') AS failed_count"),
            expr("max_by(status, struct(start_time, run_id)) AS last_status"),
            expr("max(end_time) FILTER (WHERE status = 'SUCCEEDED') AS last_success"),
            expr(
                "try_divide(sum(rows_quarantined), sum(rows_read)) AS quarantine_rate"
            ),
        )
    )
    rule_counts = (
        read_input(spark, rules_dir or log_dir, "quality_rules")
        .where("is_active")
        .groupBy("target_table")
        .count()
    )
    return (
        load_stats.selectExpr(
            "*", "concat(substring_index(target_table, '.', 1), '.*') AS layer"
        )
        .join(rule_counts.toDF("target_table", "own_rules"), "target_table", "left")
        .join(rule_counts.toDF("layer", "layer_rules"), "layer", "left")
        .selectExpr(
            *load_stats.columns,
            f"{minutes_between('last_success', literal(now))} AS minutes_since_success",
            "coalesce(own_rules, 0) + coalesce(layer_rules, 0) AS active_rules",
        )
    )


def append_executions(warehouse: Warehouse, runs: DataFrame) -> int:
    """Append new runs to the execution log, routing runs of unknown jobs to the rejected executions table.

    Existing entries are immutable. Each records the sequence number of the load that appended it.
    Returns the number of entries appended.
    """
    load_counter_key = f"{EXECUTION_LOG}.loads"
    job_id = map_lookup("job_code", JOB_IDS)
    with warehouse.change() as change:
        change.marks[load_counter_key] = warehouse.mark(load_counter_key, 0) + 1
        entries = runs.selectExpr(
            "*",
            f"{job_id} AS job_id",
            f"{seconds_between('start_time', 'end_time')} AS duration_seconds",
            f"{change.marks[load_counter_key]} AS appended_in_load",
            f"if({job_id} IS NULL, 'rejected', 'known') AS _route",
        )
        accepted, rejected = write_segments_by_route(
            entries, warehouse.new_folder(EXECUTION_LOG), ["known", "rejected"]
        ).values()
        append_missing(
            change, REJECTED_EXECUTIONS, rejected.only(runs.columns), ["run_id"]
        )
        return append_missing(change, EXECUTION_LOG, accepted, ["run_id"])


@command
def execution_log_append(
    spark: SparkSession,
    log_dir: str,
    warehouse_dir: str | None = None,
    period_start: datetime = PERIOD_START,
) -> DataFrame:
    """Append the run log to the immutable execution log, and return the execution log.

    A new execution log is first backfilled with the runs before ``period_start``, as a separate load.
    """
    runs = read_run_log(spark, log_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    if not warehouse.has(EXECUTION_LOG):
        append_executions(
            warehouse, runs.where(f"start_time < {literal(period_start)}")
        )
    append_executions(warehouse, runs)
    return warehouse.read(EXECUTION_LOG).selectExpr(
        "run_id",
        "job_id",
        "status",
        "start_time",
        "duration_seconds",
        "appended_in_load",
    )

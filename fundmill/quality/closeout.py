"""Resolve quarantine entries corrected by the source, and purge resolved entries past their retention period."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from fundmill.commands import command
from fundmill.defaults import PERIOD_START, REPORTING_DATE
from fundmill.files.scratch import materialize
from fundmill.functions.dates import utc_date
from fundmill.functions.sql import alias_expressions, literal
from fundmill.operators.conform import SilverTable
from fundmill.operators.joins import skew_join
from fundmill.operators.sets import union_all
from fundmill.plans.load import Load
from fundmill.plans.silver import SILVER_TABLES
from fundmill.quality.rejects import STEWARD_JOB
from fundmill.sources.raw import ingested_before, ingested_since
from fundmill.warehouse.merge import overwrite_by_keys, with_last_seen
from fundmill.warehouse.quarantine import (
    ENTRY_KEY,
    QUARANTINE,
    read_pending_entries,
    restore_quarantined_records,
)
from fundmill.warehouse.runlog import RunLog
from fundmill.warehouse.store import LAST_SEEN, Warehouse


def _find_corrections(warehouse: Warehouse, table: SilverTable) -> DataFrame:
    """Return pending records whose business key was later accepted, with the accepted version as ``correction``."""
    rejected = restore_quarantined_records(
        read_pending_entries(warehouse, table.name), table.source
    ).selectExpr(
        *alias_expressions(table.keys),
        "_record_id",
        "struct(_ingested_at AS ingested_at, _record_id AS record_id) AS delivery",
    )
    stored = with_last_seen(
        warehouse, table.name, warehouse.read_with_archive(table.name), list(table.keys)
    )
    accepted = stored.selectExpr(*table.keys, f"{LAST_SEEN} AS correction")
    return skew_join(
        rejected, accepted, list(table.keys), also="correction > delivery"
    ).selectExpr(
        f"{literal(table.name)} AS source_table",
        "_record_id AS _bronze_record_id",
        "correction",
    )


@command
def close_corrected_entries(
    spark: SparkSession, warehouse_dir: str, run_date: date, keep_days: int = 90
) -> DataFrame:
    """Resolve pending entries whose key was later accepted, and purge those resolved over ``keep_days`` days ago.

    A resolved entry stores the ingestion time and id of the correcting record. Pending entries
    are never purged. Returns the outcome for every entry, including purged ones.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    with RunLog(warehouse).change(STEWARD_JOB, QUARANTINE, "CLOSEOUT") as (change, run):
        corrections = union_all(
            _find_corrections(warehouse, table)
            for table in SILVER_TABLES
            if warehouse.has(table.name)
        )
        resolution_updates = {
            "resolution_status": "'RESOLVED'",
            "resolved_at": "correction.ingested_at",
            "resolved_by": literal(run.executed_by),
            "resolved_by_record_id": "correction.record_id",
            "resolution_notes": "'Corrected by the source'",
        }
        is_expired = (
            f"datediff({literal(run_date)}, {utc_date('resolved_at')}) > {keep_days}"
        )
        outcomes = materialize(
            warehouse.read(QUARANTINE)
            .join(corrections, ["source_table", "_bronze_record_id"], "left")
            .selectExpr(
                "*",
                "correction IS NOT NULL AND resolution_status = 'PENDING' AS closed",
            )
            .withColumns(
                {
                    column: expr(f"if(closed, {value}, {column})")
                    for column, value in resolution_updates.items()
                }
            )
            .selectExpr(
                "*", f"resolution_status = 'RESOLVED' AND {is_expired} AS purged"
            ),
            "closeout",
            closed="count_if(closed)",
            purged="count_if(purged)",
        )
        overwrite_by_keys(
            change,
            QUARANTINE,
            outcomes.read().where("closed OR purged"),
            ENTRY_KEY,
            "NOT purged",
        )
        run.rows_read = outcomes.row_count
        run.rows_updated, run.rows_deleted = (
            outcomes.metrics["closed"],
            outcomes.metrics["purged"],
        )
    return outcomes.read().select(
        *ENTRY_KEY,
        "resolution_status",
        "resolved_by_record_id",
        "resolved_at",
        "purged",
    )


@command
def quarantine_closeout(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str | None = None,
    period_start: datetime = PERIOD_START,
    run_date: date = REPORTING_DATE,
    keep_days: int = 90,
) -> DataFrame:
    """Load silver in two steps, before and since ``period_start``, then resolve the corrected quarantine entries."""
    load = Load.between(spark, raw_dir, warehouse_dir)
    load.run(SILVER_TABLES, ingested_before(period_start))
    load.run(SILVER_TABLES, ingested_since(period_start))
    return close_corrected_entries(spark, load.warehouse.root, run_date, keep_days)

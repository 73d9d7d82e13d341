"""Load the vendor's securities from full snapshots, inferring deletes from missing rows.

A missing security is soft-deleted: it stays in ``silver.ws_online_security`` with its last values and a
``_closed_at``, so its prices are not orphaned. It is excluded from matching, so internal securities matched
to it lose the match and the identifiers filled in from it, even if they were not redelivered.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from fundmill.commands import command
from fundmill.files.scratch import materialize
from fundmill.files.segment import Segment
from fundmill.functions.sql import literal
from fundmill.operators.conform import (
    SilverTable,
    latest_records,
    filter_by_record_type,
)
from fundmill.plans import gold, silver_load
from fundmill.plans.catch_up import rematch_securities
from fundmill.plans.daily_jobs import JOB_CODES
from fundmill.plans.load import Load
from fundmill.plans.security_assembly import (
    CLOSED_AT,
    IDENTIFIER_COLUMNS,
    exclude_closed,
)
from fundmill.plans.silver import MARKET_SECURITY, SECURITY
from fundmill.sources.raw import batch_condition
from fundmill.warehouse.merge import upsert
from fundmill.warehouse.runlog import Run
from fundmill.warehouse.store import Warehouse

_MARKET = MARKET_SECURITY.name
_ID = MARKET_SECURITY.key
_LAST_SNAPSHOT_MARK = f"{_MARKET}.last_snapshot"


class SnapshotError(ValueError):
    """Raised when a snapshot is rejected. None of its data is stored."""


def apply_snapshot(
    load: Load,
    raw_df: DataFrame,
    snapshot_time: datetime,
    max_closed_percent: int = 100,
) -> DataFrame:
    """Sync the open market securities with the snapshot in ``raw_df``, and rematch the affected internal securities.

    Returns the changed rows of both tables, each with its ``action``: INSERT, UPDATE, CLOSE or REOPEN.
    A snapshot is rejected if it is older than the last one, or if it would close more than
    ``max_closed_percent`` of the open securities, which guards against truncated files. Reapplying a
    snapshot is idempotent, and completes any rematch that was interrupted by a crash.
    """
    warehouse = load.warehouse
    snapshot_time = (
        snapshot_time if snapshot_time.tzinfo else snapshot_time.replace(tzinfo=UTC)
    )
    with load.log.change(JOB_CODES[MARKET_SECURITY], _MARKET, "SNAPSHOT") as (
        change,
        run,
    ):
        if (
            watermark := warehouse.mark(_LAST_SNAPSHOT_MARK)
        ) and snapshot_time < datetime.fromisoformat(watermark):
            raise SnapshotError(
                f"the snapshot of {snapshot_time} is older than the last one, of {watermark}"
            )
        prepared = load.prepare(
            run, MARKET_SECURITY, latest_records(MARKET_SECURITY, raw_df)
        )
        snapshot = silver_load.sort_out(change, run, MARKET_SECURITY, prepared).accepted
        diff = _diff_snapshot(warehouse, run, snapshot, snapshot_time)
        new_count, reopened_count, closed_count = (
            diff.metrics[name] for name in ("new", "reopened", "closed")
        )
        if 100 * closed_count > max_closed_percent * (
            prior_open_count := snapshot.row_count
            - new_count
            - reopened_count
            + closed_count
        ):
            raise SnapshotError(
                f"the snapshot lacks {closed_count} of the {prior_open_count} open securities"
            )
        upsert(change, _MARKET, diff.only(snapshot.columns), [_ID], update_when="true")
        run.rows_inserted, run.rows_updated, run.rows_deleted = (
            new_count,
            diff.row_count - new_count - closed_count,
            closed_count,
        )
        change.marks[_LAST_SNAPSHOT_MARK] = snapshot_time.isoformat()

    if warehouse.has(SECURITY.name):
        security_changes_df = rematch_securities(load).selectExpr(
            "*", "'UPDATE' AS action"
        )
    else:
        load.run([SECURITY])
        security_changes_df = warehouse.read(SECURITY.name).selectExpr(
            "*", "'INSERT' AS action"
        )
    market_changes_df = diff.read().selectExpr("*", "string(NULL) AS match_status")
    return _to_change_records(MARKET_SECURITY, market_changes_df).union(
        _to_change_records(SECURITY, security_changes_df)
    )


def _diff_snapshot(
    warehouse: Warehouse, run: Run, snapshot: Segment, snapshot_time: datetime
) -> Segment:
    """Return the rows to upsert with their ``action``, comparing against the stored table by key and row hash only."""
    snapshot_df = snapshot.read()
    stored_df = (
        warehouse.read(_MARKET)
        if warehouse.has(_MARKET)
        else snapshot_df.where("false")
    )
    stored_state_df = stored_df.selectExpr(
        _ID, "_row_hash AS old_hash", f"{CLOSED_AT} IS NOT NULL AS was_closed"
    )
    action_expr = """CASE WHEN old_hash IS NULL THEN 'INSERT' WHEN was_closed THEN 'REOPEN'
        WHEN old_hash <> _row_hash THEN 'UPDATE' END AS action"""
    upserts_df = (
        snapshot_df.join(stored_state_df, _ID, "left")
        .selectExpr(*snapshot_df.columns, action_expr)
        .where("action IS NOT NULL")
    )
    missing_df = silver_load.with_audit_columns(
        MARKET_SECURITY,
        exclude_closed(stored_df).join(snapshot_df, _ID, "left_anti"),
        run,
    )
    closed_df = missing_df.withColumns(
        {CLOSED_AT: expr(literal(snapshot_time)), "action": lit("CLOSE")}
    )
    actions_by_metric = {"new": "INSERT", "reopened": "REOPEN", "closed": "CLOSE"}
    metrics = {
        name: f"count_if(action = '{action}')"
        for name, action in actions_by_metric.items()
    }
    return materialize(upserts_df.unionByName(closed_df), "snapshot-changes", **metrics)


def _to_change_records(table: SilverTable, df: DataFrame) -> DataFrame:
    key_exprs = f"{literal(table.name)} AS table_name", f"{table.key} AS record_key"
    return df.selectExpr(*key_exprs, "action", _ID, *IDENTIFIER_COLUMNS, "match_status")


@command
def apply_market_snapshot(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str,
    batch_id: str,
    max_closed_percent: int = 20,
) -> DataFrame:
    """Apply one batch as a full snapshot of the vendor's securities, close the missing ones, and list the changes.

    Also refreshes the security dimension if it exists, so withdrawn identifiers are removed from gold.
    """
    load = Load.between(spark, raw_dir, warehouse_dir)
    batch_df = filter_by_record_type(
        MARKET_SECURITY,
        load.raw.read(MARKET_SECURITY.source).where(batch_condition(batch_id)),
    )
    (epoch_seconds,) = batch_df.selectExpr("unix_seconds(max(_ingested_at))").first()
    if epoch_seconds is None:
        raise SnapshotError(f"the batch {batch_id} has no market securities")
    changes_df = apply_snapshot(
        load, batch_df, datetime.fromtimestamp(epoch_seconds, UTC), max_closed_percent
    )
    if load.warehouse.has(gold.SECURITY.name):
        load.run([gold.SECURITY])
    return changes_df

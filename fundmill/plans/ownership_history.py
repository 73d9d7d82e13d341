"""Maintain a bitemporal ownership history, tracking each version's valid time and system time.

The bridge tables hold only the latest version of an ownership record. Here every ingested record is kept
in a narrow statements table, and the versions of the keys in a batch are rebuilt from their statements.
Batches may therefore arrive late, twice or out of order, and only changed versions are written.
"""

from pyspark.sql import DataFrame

from fundmill.files.scratch import materialize
from fundmill.files.segment import Segment
from fundmill.functions.sql import literal
from fundmill.operators.bitemporal import build_system_time_versions
from fundmill.operators.conform import validate_records, filter_by_record_type
from fundmill.operators.dedup import first_per_key
from fundmill.operators.diff import snapshot_diff
from fundmill.operators.sets import union_all
from fundmill.plans.daily_jobs import JOB_CODES
from fundmill.plans.load import Load
from fundmill.plans.silver import ASSET_STAKE, PORTFOLIO_STAKE
from fundmill.sources.raw import ALL_ROWS
from fundmill.warehouse.merge import (
    append_missing,
    overwrite_by_keys,
    read_candidate_rows,
)
from fundmill.warehouse.store import Warehouse

OWNERSHIP_STATEMENTS = "silver.ownership_statements"
OWNERSHIP_HISTORY = "silver.ownership_history"

BRIDGES = {"PORTFOLIO_ENTITY": PORTFOLIO_STAKE, "ENTITY_ASSET": ASSET_STAKE}
OWNERSHIP_PAIR_KEYS = ("bridge", "owner_enterprise_key", "owned_enterprise_key")

_OWNERSHIP_KEYS = (*OWNERSHIP_PAIR_KEYS, "effective_date")
_TRACKED_COLUMNS = ("end_date", "ownership_pct")


def _extract_statements(load: Load, bridge: str, raw_filter: str) -> DataFrame:
    """Extract ownership statements from raw rows with non-null keys, flagging those that pass silver validation."""
    table = BRIDGES[bridge]
    records_df = filter_by_record_type(
        table, load.delivered(table.source).where(raw_filter)
    )
    records_df, reader = load.narrow(
        table, records_df, load.read_silver, OWNERSHIP_HISTORY
    )
    owner, owned = table.parents
    statements_df = validate_records(
        table, records_df, {parent: reader(parent) for parent in table.parents}
    ).selectExpr(
        f"{literal(bridge)} AS bridge",
        *(
            f"{owner.key} AS owner_enterprise_key",
            f"{owned.key} AS owned_enterprise_key",
            "effective_date",
        ),
        *(
            *_TRACKED_COLUMNS,
            "_ingested_at",
            "_bronze_record_id",
            "_failed_rules = '' AS accepted",
        ),
    )
    return statements_df.dropna(subset=list(_OWNERSHIP_KEYS))


def _latest_per_ingest_time(statements_df: DataFrame, *tiebreakers: str) -> DataFrame:
    return first_per_key(
        statements_df,
        [*_OWNERSHIP_KEYS, "_ingested_at"],
        ", ".join(["_bronze_record_id DESC", *tiebreakers]),
    )


def _build_versions(deduplicated_df: DataFrame) -> DataFrame:
    return build_system_time_versions(
        deduplicated_df.where("accepted"),
        _OWNERSHIP_KEYS,
        "_ingested_at",
        _TRACKED_COLUMNS,
    )


def _read_matching_ownership(
    warehouse: Warehouse, table: str, batch: Segment
) -> DataFrame:
    return read_candidate_rows(warehouse, table, batch, _OWNERSHIP_KEYS).join(
        batch.read(), list(_OWNERSHIP_KEYS), "left_semi"
    )


def update_ownership_history(load: Load, raw_filter: str = ALL_ROWS) -> DataFrame:
    """Merge the raw ownership records matching ``raw_filter`` into the history, and return the full history.

    Rows with the same key and ingestion time are deduplicated, keeping the highest record ID. If that row is
    valid and changes a tracked column, it closes the previous version and opens a new one; a rejected row
    leaves the history unchanged.
    """
    warehouse = load.warehouse
    with load.log.change(JOB_CODES[PORTFOLIO_STAKE], OWNERSHIP_HISTORY, "MERGE") as (
        change,
        run,
    ):
        statements_df = union_all(
            _extract_statements(load, bridge, raw_filter) for bridge in BRIDGES
        )
        batch = materialize(
            _latest_per_ingest_time(statements_df),
            "statements",
            rejected="count_if(NOT accepted)",
        )
        run.rows_read, run.rows_rejected = batch.row_count, batch.metrics["rejected"]
        for table in (OWNERSHIP_STATEMENTS, OWNERSHIP_HISTORY):
            change.bucket_by(table, _OWNERSHIP_KEYS, batch.row_count)
        append_missing(
            change, OWNERSHIP_STATEMENTS, batch, [*_OWNERSHIP_KEYS, "_bronze_record_id"]
        )

        if not warehouse.has(OWNERSHIP_HISTORY):
            run.rows_inserted = change.append(
                OWNERSHIP_HISTORY, _build_versions(batch.read())
            ).row_count
        elif batch.row_count:
            # A replayed row keeps its original validation result, even if its parents have arrived since.
            existing_df = _read_matching_ownership(
                warehouse, OWNERSHIP_STATEMENTS, batch
            ).selectExpr("*", "false AS is_new")
            combined_df = existing_df.unionByName(
                batch.read().selectExpr("*", "true AS is_new")
            )
            keys = [*_OWNERSHIP_KEYS, "known_from"]
            rebuilt_df = _build_versions(_latest_per_ingest_time(combined_df, "is_new"))
            diff_df = snapshot_diff(
                _read_matching_ownership(warehouse, OWNERSHIP_HISTORY, batch).select(
                    rebuilt_df.columns
                ),
                rebuilt_df,
                keys,
            )
            changes_df = diff_df.selectExpr(
                "change_type", "inline(array(coalesce(new_row, old_row)))"
            )
            count_exprs = {
                change_type: f"count_if(change_type = upper('{change_type}'))"
                for change_type in ("insert", "update", "delete")
            }
            changed_versions = materialize(changes_df, "versions", **count_exprs)
            overwrite_by_keys(
                change,
                OWNERSHIP_HISTORY,
                changed_versions,
                keys,
                keep_when="change_type <> 'DELETE'",
            )
            run.rows_inserted, run.rows_updated, run.rows_deleted = (
                changed_versions.metrics[change_type] for change_type in count_exprs
            )
    return warehouse.read(OWNERSHIP_HISTORY)

"""Shared quarantine table, with one entry per rejected row and failed validation rule."""

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import from_json

from fundmill.files.scratch import materialize
from fundmill.files.segment import PART_COLUMN, Segment, write_segments_by_route
from fundmill.functions.sql import to_ddl, literal, map_lookup, runtime_literal
from fundmill.operators.joins import hint_shuffle_if_bulk
from fundmill.sources.schemas import RawTable, string_columns
from fundmill.warehouse.merge import (
    append_missing,
    prefilter_by_keys,
    overwrite_by_keys,
)
from fundmill.warehouse.runlog import Run
from fundmill.warehouse.store import Change, Warehouse

QUARANTINE = "silver.quarantine"
ENTRY_KEY = ("source_table", "_bronze_record_id", "failed_rule")
ENTRY_COLUMNS = (*ENTRY_KEY, "raw_payload", "failure_detail", "resolution_status")
RESOLUTIONS = ("RESOLVED", "REJECTED", "REPROCESSED")

_LINEAGE_COLUMNS = ("_batch_id", "_ingested_at", "_source_file")
_QUARANTINE_ROUTE = "quarantine"


@dataclass(frozen=True)
class ValidationResult:
    """Segments written by validation: the ``valid`` rows keyed by route, and the quarantine ``entries``."""

    valid: dict[str, Segment]
    entries: Segment

    @property
    def accepted(self) -> Segment:
        """The valid rows written to the default route."""
        return self.valid["accepted"]


def quarantine_invalid_rows(
    change: Change,
    run: Run,
    checked_df: DataFrame,
    rule_descriptions: Mapping[str, str],
    routes: Mapping[str, str] | None = None,
    rebalance: bool = True,
    **metrics: str,
) -> ValidationResult:
    """Write valid and invalid rows in one pass, quarantine the invalid ones and record row counts in ``run``.

    ``checked_df`` must have the columns ``_failed_rules``, ``_payload``, ``_bronze_record_id``, ``_batch_id``,
    ``_ingested_at`` and ``_source_file``. ``rule_descriptions`` maps rule codes to failure details. Each valid
    row goes to the first of ``routes`` whose condition it matches, or to ``accepted`` by default. Existing
    quarantine entries are never inserted again, regardless of their resolution status. With ``rebalance``,
    rows of a partitioned table are shuffled by partition first; otherwise they are written without a shuffle.
    """
    routes = {
        _QUARANTINE_ROUTE: "failed_rule IS NOT NULL",
        **(routes or {}),
        "accepted": "true",
    }
    route_cases = " ".join(
        f"WHEN {condition} THEN {literal(name)}" for name, condition in routes.items()
    )
    entry_exprs = {
        "source_table": literal(run.target_table),
        "raw_payload": "_payload",
        "failure_detail": f"string({map_lookup('failed_rule', rule_descriptions)})",
        "resolution_status": "'PENDING'",
        "quarantined_at": runtime_literal(run.start_time, "_bronze_record_id"),
        "quarantined_by": literal(run.executed_by),
        "resolved_at": "timestamp(NULL)",
        "resolved_by": "string(NULL)",
        "resolved_by_record_id": "string(NULL)",
        "resolution_notes": "string(NULL)",
    }
    failures = "CASE WHEN _failed_rules <> '' THEN split(_failed_rules, ',') END"
    routed_df = checked_df.selectExpr(
        "*", f"posexplode_outer({failures}) AS (_failure, failed_rule)"
    ).selectExpr(
        "* EXCEPT (_failed_rules, _payload)",
        *(
            f"CASE WHEN failed_rule IS NOT NULL THEN {expr} END AS {name}"
            for name, expr in entry_exprs.items()
        ),
        f"CASE {route_cases} END AS _route",
    )
    partition = change.partition_of(run.target_table)
    routed_df = routed_df.selectExpr(
        "*", f"coalesce(source_table, {partition or literal('all')}) AS {PART_COLUMN}"
    )
    routed_df = (
        routed_df.hint("rebalance", PART_COLUMN)
        if partition and rebalance
        else routed_df
    )
    folder = change.warehouse.new_folder(run.target_table)
    metrics |= {
        "rejected": "count_if(_failure = 0)",
        "earliest": "unix_micros(min(_ingested_at))",
    }
    segments = write_segments_by_route(routed_df, folder, list(routes), **metrics)

    entries = segments.pop(_QUARANTINE_ROUTE).only(
        dict.fromkeys([*ENTRY_COLUMNS, *_LINEAGE_COLUMNS, *entry_exprs])
    )
    columns = [
        column
        for column in checked_df.columns
        if column not in ("_failed_rules", "_payload")
    ]
    valid = {
        name: (seg if partition else replace(seg, parts=())).only(columns)
        for name, seg in segments.items()
    }
    _add_entries(change, run.target_table, entries)

    run.rows_rejected = entries.metrics["rejected"]
    run.rows_quarantined = entries.row_count
    run.rows_read = run.rows_rejected + sum(
        segment.row_count for segment in valid.values()
    )
    return ValidationResult(valid, entries)


def _has_entries(warehouse: Warehouse, source_table: str) -> bool:
    return warehouse.has(QUARANTINE) and bool(
        warehouse.folders(QUARANTINE, [source_table])
    )


def _min_record_filter(records: Segment) -> str:
    """Return a lower-bound predicate on ``_ingested_at`` that holds for all entries of these records.

    This lets Parquet statistics skip the files of earlier batches.
    """
    min_ingested_at = records.metrics.get("earliest")
    return (
        "true"
        if min_ingested_at is None
        else f"_ingested_at >= timestamp_micros({min_ingested_at})"
    )


def _add_entries(change: Change, source_table: str, entries: Segment) -> None:
    if _has_entries(change.warehouse, source_table):
        append_missing(
            change, QUARANTINE, entries, ENTRY_KEY, among=_min_record_filter(entries)
        )
    else:
        change.append(QUARANTINE, entries)


def read_pending_entries(warehouse: Warehouse, source_table: str) -> DataFrame:
    """Return the unresolved quarantine entries for a source table."""
    return warehouse.read(QUARANTINE, [source_table]).where(
        "resolution_status = 'PENDING'"
    )


def restore_quarantined_records(entries_df: DataFrame, source: RawTable) -> DataFrame:
    """Rebuild raw records from the payloads of quarantine entries, deduplicated by record ID."""
    return (
        entries_df.dropDuplicates(["_bronze_record_id"])
        .withColumn(
            "payload", from_json("raw_payload", to_ddl(string_columns(*source.payload)))
        )
        .selectExpr("_bronze_record_id AS _record_id", *_LINEAGE_COLUMNS, "payload.*")
    )


def resolve_entries(
    change: Change,
    run: Run,
    entries_df: DataFrame,
    status: str,
    notes: str,
    **exprs: str,
) -> int:
    """Resolve quarantine entries with a status from ``RESOLUTIONS`` and return the number updated.

    ``exprs`` maps any additional columns to update to SQL expressions.
    """
    if status not in RESOLUTIONS:
        raise ValueError(f"{status!r} is not one of {', '.join(RESOLUTIONS)}")
    updates = {
        "resolution_status": literal(status),
        "resolved_at": literal(run.start_time),
        "resolved_by": literal(run.executed_by),
        "resolution_notes": literal(notes),
        **exprs,
    }
    resolved = materialize(
        entries_df.withColumns({name: F.expr(expr) for name, expr in updates.items()}),
        "resolved",
    )
    if resolved.row_count:
        overwrite_by_keys(change, QUARANTINE, resolved, ENTRY_KEY)
    return resolved.row_count


def mark_reprocessed(change: Change, run: Run, accepted: Segment) -> None:
    """Mark pending entries as REPROCESSED if their records passed validation in this run."""
    if accepted.row_count and _has_entries(change.warehouse, run.target_table):
        pending_df = read_pending_entries(change.warehouse, run.target_table).where(
            _min_record_filter(accepted)
        )
        pending_df = prefilter_by_keys(pending_df, accepted, ["_bronze_record_id"])
        passed_df = pending_df.join(
            hint_shuffle_if_bulk(accepted.read(), accepted.row_count),
            "_bronze_record_id",
            "left_semi",
        )
        resolve_entries(
            change,
            run,
            passed_df,
            "REPROCESSED",
            "Passed all rules when examined again",
        )

"""Load a silver table: validate raw rows, quarantine the invalid ones and upsert the rest."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundmill.files.scratch import in_place
from fundmill.files.segment import Segment
from fundmill.functions.hashing import row_hash
from fundmill.functions.sql import literal, runtime_literal
from fundmill.operators.conform import (
    LATEST_FIRST,
    SilverTable,
    clean,
    validate_records,
    validate_records_bulk,
    filter_by_record_type,
)
from fundmill.operators.dedup import first_per_key
from fundmill.operators.sets import union_all
from fundmill.operators.sieves import with_bloom_filter_flag
from fundmill.plans.security_assembly import (
    CLOSED_AT,
    IDENTIFIER_COLUMNS,
    MATCH_DECISIONS,
    MATCH_RESULT_COLUMNS,
    MATCH_LINEAGE_COLUMNS,
    assemble,
)
from fundmill.plans.silver import MARKET_SECURITY, SECURITY
from fundmill.warehouse.merge import (
    CHANGED_AND_NOT_STALE,
    DELIVERY_VERSION,
    MergeResult,
    prefilter_by_keys,
    shared_keys_bloom_filter,
    upsert,
)
from fundmill.warehouse.quarantine import ValidationResult, quarantine_invalid_rows
from fundmill.warehouse.runlog import Run
from fundmill.warehouse.store import LAST_SEEN, Change

SilverReader = Callable[[SilverTable], DataFrame]

# Appended to a deduplication key so that every rejected row forms its own group and is retained.
REJECTED_ROW_DEDUP_KEY = "CASE WHEN _failed_rules <> '' THEN _bronze_record_id END"


@dataclass(frozen=True, kw_only=True)
class ScreenedRows(Segment):
    """Accepted rows split into two segments: ``new`` (key not in the table) and ``doubtful`` (key may already exist)."""

    new: Segment
    doubtful: Segment

    def read(self) -> DataFrame:
        return self.new.read().unionByName(self.doubtful.read()).select(*self.columns)


def depends_on(table: SilverTable) -> tuple[SilverTable, ...]:
    """Return the silver tables that are read to conform ``table``."""
    return (MARKET_SECURITY,) if table is SECURITY else table.parents


def upstream_tables(table: SilverTable) -> list[str]:
    """Return the names of the tables whose changes can affect already stored or rejected rows of ``table``."""
    return [
        *(dependency.name for dependency in depends_on(table)),
        *([MATCH_DECISIONS] if table is SECURITY else []),
    ]


def make_pruned_reader(
    reader: SilverReader, table: SilverTable, records: Segment
) -> SilverReader:
    """Wrap ``reader`` to prune rows that the raw ``records`` cannot reference or match, if the batch is small."""

    def read_pruned(dependency: SilverTable) -> DataFrame:
        df = reader(dependency)
        if table is not SECURITY:
            return prefilter_by_keys(
                df, records, [dependency.key], [table.columns[dependency.key]]
            )
        candidate_dfs = (
            prefilter_by_keys(df.dropna(subset=c), records, [c], [table.columns[c]])
            for c in IDENTIFIER_COLUMNS
        )
        return union_all(candidate_dfs).dropDuplicates([dependency.key])

    return read_pruned


def prepare(
    table: SilverTable,
    records_df: DataFrame,
    reader: SilverReader,
    run: Run,
    links: DataFrame | None = None,
) -> DataFrame:
    """Conform and validate raw rows, adding the row hash, lineage columns and failed rules."""
    validated_df = validate_records(
        table, records_df, {parent: reader(parent) for parent in table.parents}
    )
    return _finalize_rows(table, validated_df, reader, run, links)


def prepare_bulk(
    table: SilverTable,
    raw_df: DataFrame,
    reader: SilverReader,
    run: Run,
    links: DataFrame | None,
    *within: str,
) -> DataFrame:
    """Bulk variant of :func:`prepare` that keeps the latest raw row per key and ``within`` columns."""
    validated_df = validate_records_bulk(
        table, raw_df, {parent: reader(parent) for parent in table.parents}, *within
    )
    return _finalize_rows(table, validated_df, reader, run, links)


def _finalize_rows(
    table: SilverTable,
    rows: DataFrame,
    reader: SilverReader,
    run: Run,
    links: DataFrame | None,
) -> DataFrame:
    if table is SECURITY:
        rows = assemble(rows, reader(MARKET_SECURITY), links)
    return with_audit_columns(
        table, rows.selectExpr("*", f"{DELIVERY_VERSION} AS {LAST_SEEN}"), run
    )


def with_audit_columns(table: SilverTable, rows: DataFrame, run: Run) -> DataFrame:
    """Add the row hash and run metadata to conformed rows."""
    hash_columns = [
        *table.attributes,
        *((*MATCH_RESULT_COLUMNS, *MATCH_LINEAGE_COLUMNS) if table is SECURITY else ()),
    ]
    audit_exprs = {
        "_row_hash": row_hash(hash_columns),
        "_source_system_id": literal(table.source.source_system_id),
        "_run_id": literal(run.run_id),
        "_version": runtime_literal(run.version, "_bronze_record_id"),
        "_conformed_at": runtime_literal(run.start_time, "_bronze_record_id"),
        "_conformed_by": literal(run.executed_by),
        **({CLOSED_AT: "timestamp(NULL)"} if table is MARKET_SECURITY else {}),
    }
    return rows.withColumns({name: F.expr(expr) for name, expr in audit_exprs.items()})


def drop_superseded(table: SilverTable, prepared_df: DataFrame) -> DataFrame:
    """Deduplicate prepared rows, keeping the latest valid row per key and all rejected rows."""
    return first_per_key(
        prepared_df, [*table.keys, REJECTED_ROW_DEDUP_KEY], LATEST_FIRST
    )


def sort_out(
    change: Change,
    run: Run,
    table: SilverTable,
    prepared_df: DataFrame,
    routes: Mapping[str, str] | None = None,
    gather: bool = True,
) -> ValidationResult:
    """Quarantine the prepared rows that fail any of the table's rules, and write the valid rows."""
    return quarantine_invalid_rows(
        change,
        run,
        prepared_df,
        {rule.code: rule.detail for rule in table.rules},
        routes,
        gather,
    )


def split_and_screen_rows(
    change: Change,
    run: Run,
    table: SilverTable,
    prepared_df: DataFrame,
    raw_df: DataFrame,
    gather: bool,
) -> ScreenedRows:
    """Variant of :func:`sort_out` for bulk loading rows prepared from ``raw_df`` into a non-empty table.

    A Bloom filter identifies rows whose keys are definitely new. These are written to a separate segment
    up front, so that :func:`upsert_accepted` can append them without copying.
    """
    existing_df = change.warehouse.read_with_archive(table.name)
    bloom_filter = shared_keys_bloom_filter(
        clean(table, filter_by_record_type(table, raw_df)),
        existing_df,
        list(table.keys),
    )
    result = sort_out(
        change,
        run,
        table,
        with_bloom_filter_flag(prepared_df, "_doubtful", bloom_filter),
        {"new": "NOT _doubtful"},
        gather,
    )
    columns = [column for column in result.accepted.columns if column != "_doubtful"]
    new_rows = result.valid["new"].only(columns)
    maybe_existing_rows = result.accepted.only(columns)
    row_count = new_rows.row_count + maybe_existing_rows.row_count
    return ScreenedRows(
        new_rows.spark,
        "",
        new_rows.columns,
        row_count,
        new_rows.metrics,
        new=new_rows,
        doubtful=maybe_existing_rows,
    )


def upsert_accepted(
    change: Change,
    run: Run,
    table: SilverTable,
    accepted: Segment,
    update_when: str = CHANGED_AND_NOT_STALE,
) -> MergeResult:
    """Upsert accepted rows without overwriting newer deliveries, and record the row counts in ``run``."""
    if isinstance(accepted, ScreenedRows):
        merge_result = upsert_accepted(
            change, run, table, accepted.doubtful, update_when
        )
        appended_df = change.append(table.name, accepted.new).read()
        run.rows_inserted += accepted.new.row_count
        inserted = in_place(
            merge_result.inserted.read().unionByName(appended_df), run.rows_inserted
        )
        actions_df = merge_result.actions.unionByName(
            appended_df.selectExpr(*table.keys, "'INSERT' AS action")
        )
        return MergeResult(inserted, merge_result.updated, actions_df)
    # Preserve the soft-delete timestamp: only a full snapshot shows whether a market security is still listed.
    preserved_columns = [CLOSED_AT] if table is MARKET_SECURITY else []
    merge_result = upsert(
        change,
        table.name,
        accepted,
        list(table.keys),
        update_when=update_when,
        preserve=preserved_columns,
    )
    run.rows_inserted, run.rows_updated = (
        merge_result.inserted.row_count,
        merge_result.updated.row_count,
    )
    return merge_result

"""Reprocess silver rows affected by late-arriving parent records and market data."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from fundmill.files.scratch import materialize
from fundmill.files.segment import write_segment
from fundmill.functions.sql import is_in
from fundmill.operators.conform import LATEST_FIRST, SilverTable
from fundmill.operators.dedup import first_per_key
from fundmill.operators.sets import union_all
from fundmill.plans import silver_load
from fundmill.plans.daily_jobs import JOB_CODES
from fundmill.plans.load import Load
from fundmill.plans.security_assembly import (
    IDENTIFIER_COLUMNS,
    MATCH_DECISIONS,
    MATCH_RESULT_COLUMNS,
    MATCH_LINEAGE_COLUMNS,
    assemble,
)
from fundmill.plans.silver import MARKET_SECURITY, SECURITY, SILVER_TABLES
from fundmill.warehouse.merge import CONTENT_CHANGED, prefilter_by_keys
from fundmill.warehouse.quarantine import (
    mark_reprocessed,
    read_pending_entries,
    restore_quarantined_records,
)
from fundmill.warehouse.versions import has_unread_changes, mark_read, consume_changes


def reprocess_rejects(load: Load, table: SilverTable) -> DataFrame:
    """Revalidate pending rows quarantined by the table's own rules, using their payloads and current parent tables.

    Quarantine entries for rows that now pass are marked REPROCESSED. Those rows are upserted unless a
    newer row with the same key exists, either stored or pending. Returns every retried row with the
    rules it originally failed and the rules it still fails.
    """
    warehouse = load.warehouse
    with load.log.change(JOB_CODES[table], table.name, "REPLAY") as (change, run):
        mark_read(change, table.name, *(parent.name for parent in table.parents))
        is_table_rule = is_in("failed_rule", (rule.code for rule in table.rules))
        pending_df = read_pending_entries(warehouse, table.name).where(is_table_rule)
        restored_df = restore_quarantined_records(pending_df, table.source)
        retried = materialize(
            silver_load.prepare(table, restored_df, load.read_silver, run), "retried"
        )
        run.rows_read = retried.row_count

        mark_reprocessed(
            change,
            run,
            materialize(retried.read().where("_failed_rules = ''"), "recovered"),
        )
        latest_valid_df = first_per_key(
            retried.read(), list(table.keys), LATEST_FIRST
        ).where("_failed_rules = ''")
        recovered = write_segment(
            latest_valid_df.drop("_failed_rules", "_payload"),
            warehouse.new_folder(table.name),
        )
        silver_load.upsert_accepted(change, run, table, recovered)

    # Each row has at most one quarantine entry per rule, so the collected sets stay small.
    original_failures_df = pending_df.groupBy("_bronze_record_id").agg(
        expr("array_join(sort_array(collect_set(failed_rule)), ',') AS first_rules")
    )
    return (
        retried.read()
        .join(original_failures_df, "_bronze_record_id")
        .selectExpr(
            *table.keys,
            "_bronze_record_id",
            "first_rules",
            "_failed_rules AS remaining_rules",
            "if(_failed_rules = '', 'REPROCESSED', 'PENDING') AS resolution_status",
        )
    )


def _has_upstream_changes(load: Load, table: SilverTable) -> bool:
    return any(
        has_unread_changes(load.warehouse, table.name, upstream)
        for upstream in silver_load.upstream_tables(table)
    )


def rematch_securities(load: Load) -> DataFrame:
    """Rematch securities affected by changes to market securities or match decisions, and return the updated rows.

    A security is affected if it shares an identifier with a changed or closed market security, was matched or
    linked to one, has a new match decision, or has an ambiguous match that may now be resolved.
    """
    warehouse = load.warehouse
    if not _has_upstream_changes(load, SECURITY):
        return warehouse.read(SECURITY.name, ())
    with load.log.change(JOB_CODES[SECURITY], SECURITY.name, "REMATCH") as (
        change,
        run,
    ):
        market_changes = materialize(
            consume_changes(change, SECURITY.name, MARKET_SECURITY.name),
            "market-changes",
        )
        securities_df = warehouse.read(SECURITY.name).withColumns(
            {c: col(f"own_{c}") for c in IDENTIFIER_COLUMNS}
        )
        match_keys = (MARKET_SECURITY.key, *IDENTIFIER_COLUMNS)
        affected_dfs = [
            prefilter_by_keys(
                securities_df.dropna(subset=column), market_changes, [column]
            )
            for column in match_keys
        ]
        affected_dfs.append(securities_df.where("match_status = 'AMBIGUOUS'"))
        if warehouse.has(MATCH_DECISIONS):
            linked_decisions_df = prefilter_by_keys(
                warehouse.read(MATCH_DECISIONS), market_changes, [MARKET_SECURITY.key]
            )
            decisions = materialize(
                consume_changes(change, SECURITY.name, MATCH_DECISIONS).union(
                    linked_decisions_df
                ),
                "decided",
            )
            affected_dfs.append(
                prefilter_by_keys(securities_df, decisions, [SECURITY.key])
            )
        deduplicated_df = union_all(affected_dfs).dropDuplicates([SECURITY.key])
        to_rematch = materialize(
            deduplicated_df.drop(*MATCH_RESULT_COLUMNS, *MATCH_LINEAGE_COLUMNS),
            "affected",
        )
        run.rows_read = to_rematch.row_count

        market_df = silver_load.make_pruned_reader(
            load.read_silver, SECURITY, to_rematch
        )(MARKET_SECURITY)
        matched_df = silver_load.with_audit_columns(
            SECURITY,
            assemble(to_rematch.read(), market_df, load.links_for(SECURITY)),
            run,
        )
        merge_result = silver_load.upsert_accepted(
            change, run, SECURITY, materialize(matched_df, "matched"), CONTENT_CHANGED
        )
    return merge_result.updated.read()


def propagate_upstream_changes(load: Load) -> None:
    """Reprocess, in dependency order, silver tables with unread changes to parents, market data or match decisions."""
    for table in SILVER_TABLES:
        if table is SECURITY:
            rematch_securities(load)
        elif _has_upstream_changes(load, table):
            reprocess_rejects(load, table)

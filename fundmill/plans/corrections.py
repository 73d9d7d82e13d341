"""Apply transaction corrections to the fact table, which is append-only during regular loads.

A fact whose silver row has changed since it was booked is overwritten, keeping its surrogate key. Two entries
are added to ``audit.fact_corrections``: a REVERSAL of the previous booking, with the amounts negated, and
a REBOOKING. The originally booked facts plus all audit entries therefore always sum to the current facts.

Corrections propagate to positions. A fact's previous and new positions are both reaggregated, and a position
with no remaining facts is deleted along with its allocation. All tables are published atomically.
"""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fundmill.commands import command
from fundmill.defaults import PERIOD_START
from fundmill.files.scratch import in_place, materialize
from fundmill.files.segment import Segment
from fundmill.functions.hashing import row_hash
from fundmill.functions.sql import alias_expressions, literal
from fundmill.operators.joins import is_bulk, hint_shuffle_if_bulk, skew_join
from fundmill.plans import gold, silver
from fundmill.plans.daily_jobs import JOB_CODES
from fundmill.plans.gold_load import parent_references, resolve_parent_keys
from fundmill.plans.load import Load
from fundmill.plans.position_load import retract_from_positions
from fundmill.sources.raw import ingested_before, ingested_since
from fundmill.warehouse.id_filters import index_ids
from fundmill.warehouse.layout import pending_table_name
from fundmill.warehouse.merge import (
    prefilter_by_keys,
    read_candidate_rows,
    upsert,
    write_with_references,
)
from fundmill.warehouse.runlog import Run, RunLog
from fundmill.warehouse.store import Change, StagingWarehouse, Warehouse
from fundmill.warehouse.versions import consume_changes

CORRECTIONS = "audit.fact_corrections"

_UPDATABLE_FACTS = replace(gold.TRANSACTION, update_when="true")
_FACT_COLUMNS = {**_UPDATABLE_FACTS.columns, **_UPDATABLE_FACTS.lineage}
_CONTENT_HASH = row_hash(_UPDATABLE_FACTS.source.attributes)
_PENDING_CORRECTIONS = pending_table_name(CORRECTIONS)


def _find_stale_facts(change: Change, run: Run) -> tuple[Segment, DataFrame]:
    """Return silver rows that differ from their facts, and a superset of those facts. Compares only keys and hashes."""
    warehouse = change.warehouse
    keys = _UPDATABLE_FACTS.keys
    incoming_df = consume_changes(
        change, CORRECTIONS, _UPDATABLE_FACTS.source.name
    ).selectExpr(*alias_expressions(_FACT_COLUMNS))
    if warehouse.size(_PENDING_CORRECTIONS):
        incoming_df = incoming_df.unionByName(
            warehouse.read(_PENDING_CORRECTIONS).join(
                incoming_df.select(keys), keys, "left_anti"
            )
        )
    hashes = incoming_df.selectExpr(*keys, f"{_CONTENT_HASH} AS current")
    source_row_count = warehouse.size(_UPDATABLE_FACTS.source.name)
    if (
        is_bulk(source_row_count)
        and (row_count := hashes.count()) > source_row_count // 2
    ):
        # When most rows have changed, prefiltering prunes too few facts to justify materializing the keys.
        hashes = in_place(hashes, row_count)
        facts_df = warehouse.read_with_archive(_UPDATABLE_FACTS.name)
    else:
        hashes = materialize(hashes, "digests")
        facts_df = read_candidate_rows(warehouse, _UPDATABLE_FACTS.name, hashes, keys)
    run.rows_read = hashes.row_count

    current_hashes_df = hint_shuffle_if_bulk(hashes.read(), hashes.row_count)
    comparison_df = facts_df.selectExpr(*keys, f"{_CONTENT_HASH} AS booked").join(
        current_hashes_df, keys
    )
    stale_keys = materialize(
        comparison_df.where("booked <> current").select(keys), "outdated"
    )
    corrected_df = prefilter_by_keys(incoming_df, stale_keys, keys).join(
        stale_keys.read(), keys, "left_semi"
    )
    return write_with_references(
        warehouse, corrected_df, parent_references(_UPDATABLE_FACTS)
    ), prefilter_by_keys(facts_df, stale_keys, keys)


def _overwrite_stale_facts(change: Change, run: Run) -> Segment:
    """Overwrite stale facts whose new parents exist in gold, and return the resulting audit entries."""
    corrected, facts_df = _find_stale_facts(change, run)
    resolved, pending = resolve_parent_keys(change, run, _UPDATABLE_FACTS, corrected)
    change.replace(_PENDING_CORRECTIONS, pending.only(_FACT_COLUMNS))
    rebooked = upsert(
        change,
        _UPDATABLE_FACTS.name,
        resolved.only(
            column
            for column in facts_df.columns
            if column != _UPDATABLE_FACTS.surrogate
        ),
        _UPDATABLE_FACTS.keys,
        update_when=_UPDATABLE_FACTS.update_when,
        preserve=("created_date", "_created_run_id"),
        surrogate=_UPDATABLE_FACTS.surrogate,
    ).updated
    run.rows_updated, run.note = (
        rebooked.row_count,
        f"{pending.row_count} corrections wait for a parent",
    )

    def build_entries(df: DataFrame, entry_type: str, sign: str) -> DataFrame:
        fact_exprs = (
            f"{sign}{column} AS {column}" if column in silver.AMOUNT_COLUMNS else column
            for column in _FACT_COLUMNS
        )
        audit_exprs = (
            f"{literal(run.run_id)} AS _run_id",
            f"{literal(run.start_time)} AS corrected_at",
        )
        return df.selectExpr(
            f"'{entry_type}' AS entry_type",
            _UPDATABLE_FACTS.surrogate,
            *fact_exprs,
            *audit_exprs,
        )

    previous_df = facts_df.join(rebooked.read(), _UPDATABLE_FACTS.keys, "left_semi")
    return change.append(
        CORRECTIONS,
        build_entries(previous_df, "REVERSAL", "-").union(
            build_entries(rebooked.read(), "REBOOKING", "")
        ),
    )


@command
def correct_facts(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Apply transaction corrections to stored facts and positions, and return the new audit entries.

    Only silver rows that changed since the last run are compared. A correction that references a security missing
    from the dimension stays pending until that security arrives. Correcting an archived fact moves it back to the
    live table.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    staging = StagingWarehouse(warehouse)
    log = RunLog(staging)
    with log.provisional():
        with log.change(
            JOB_CODES[gold.TRANSACTION], _UPDATABLE_FACTS.name, "CORRECT"
        ) as (change, run):
            entries = _overwrite_stale_facts(change, run)
        if entries.row_count and staging.has(gold.POSITION.name):
            retract_from_positions(log, entries.read().where("entry_type = 'REVERSAL'"))
        staging.release()
    index_ids(warehouse, _UPDATABLE_FACTS.name)
    return entries.read()


@command
def transaction_fact_corrections(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str | None = None,
    period_start: datetime = PERIOD_START,
) -> DataFrame:
    """Load the history and then the period, apply corrections, and return audit entries with their updated positions."""
    load = Load.between(spark, raw_dir, warehouse_dir)
    for raw_filter in (ingested_before(period_start), ingested_since(period_start)):
        load.run([silver.TRANSACTION, gold.TRANSACTION, gold.POSITION], raw_filter)
    entries_df = correct_facts(spark, load.warehouse.root)
    grain = gold.POSITION_GRAIN
    entries_segment = in_place(entries_df, entries_df.count())
    positions_df = prefilter_by_keys(
        load.warehouse.read_with_archive(gold.POSITION.name), entries_segment, grain
    )
    positions_df = positions_df.selectExpr(
        *grain, "position_fact_key", "transaction_amount_usd AS position_usd"
    )
    return skew_join(entries_df, positions_df, grain, "left").selectExpr(
        *(
            *_UPDATABLE_FACTS.keys,
            "entry_type",
            *grain,
            "transaction_status",
            "transaction_amount_usd",
        ),
        *("position_fact_key IS NOT NULL AS position_remains", "position_usd"),
    )

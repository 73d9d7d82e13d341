"""Aggregate the stored facts into positions and allocate them to teams in one atomic change.

Positions include both live and archived facts. An archived position and its allocation stay
archived until the position's amounts change.
"""

from collections.abc import Callable, Collection, Sequence
from contextlib import ExitStack
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, first

from fundmill.files.scratch import materialize
from fundmill.files.segment import (
    PART_COLUMN,
    Segment,
    write_segments_by_route,
    write_segment,
)
from fundmill.functions.sql import literal
from fundmill.operators.allocations import (
    find_allocation_violations,
    warn_of_violations,
)
from fundmill.operators.joins import skew_join
from fundmill.operators.sets import union_all
from fundmill.plans import gold
from fundmill.plans.daily_jobs import JOB_CODES
from fundmill.plans.silver import AMOUNT_COLUMNS
from fundmill.warehouse.id_filters import index_ids
from fundmill.warehouse.layout import (
    archive_table_name,
    fixed_layout,
    needs_repartition,
    partition_for_write,
)
from fundmill.warehouse.merge import (
    MergeResult,
    is_broadcastable,
    get_referenced_buckets,
    prefilter_by_keys,
    update_max_key,
    delete_by_keys,
    find_candidate_folders,
    next_surrogate_key,
    upsert,
    write_with_references,
)
from fundmill.warehouse.runlog import Run, RunLog
from fundmill.warehouse.store import Change, Warehouse
from fundmill.warehouse.versions import has_unread_changes, mark_read, consume_changes

_POSITIONS = gold.POSITION.name
_BRIDGE = gold.POSITION.bridge
_FACTS = gold.POSITION.facts.name
_SECURITIES = gold.POSITION.securities.name
_POSITION_KEY = "position_fact_key"
_PARENT_KEYS = [parent.surrogate for parent in gold.POSITION.facts.parents]
_ALLOCATION_COLUMNS = (_POSITION_KEY, "as_of_date", "security_key")
_TEAM_KEYS = (gold.TEAM.surrogate, *gold.TEAM.keys)
_MONTH_PARTITION = fixed_layout(_POSITIONS).partition
_COLLECT_MONTHS = f"collect_set({_MONTH_PARTITION})"
_BRIDGE_BY_POSITION_TABLE = {
    _POSITIONS: _BRIDGE,
    archive_table_name(_POSITIONS): archive_table_name(_BRIDGE),
}

# Writes the allocations and returns the segments not yet verified to sum to 1 per position.
AllocateFn = Callable[[Run], list[Segment]]


def rebuild_positions(log: RunLog) -> Run:
    """Rebuild all positions and allocations from all facts, preserving existing surrogate keys."""
    return _load(log, "REBUILD", _replace_positions)


def update_positions(log: RunLog) -> Run:
    """Re-aggregate only the positions with new facts, and reallocate those whose security changed teams."""
    return (
        _load(log, "MERGE", _merge_positions)
        if log.warehouse.has(_POSITIONS)
        else rebuild_positions(log)
    )


def retract_from_positions(log: RunLog, retracted_df: DataFrame) -> Run:
    """Like :func:`update_positions`, but after facts were overwritten. ``retracted_df`` holds their previous values.

    A position with no remaining facts is deleted along with its allocation. Pass a draft warehouse's
    log so that the deletes are published atomically with the new aggregates.
    """
    warehouse = log.warehouse
    grain = list(gold.POSITION_GRAIN)
    with log.change(JOB_CODES[gold.POSITION], _POSITIONS, "RETRACT") as (change, run):
        retracted_keys = materialize(
            retracted_df.select(grain), "left-positions", months=_COLLECT_MONTHS
        )
        positions_df, facts_df = (
            prefilter_by_keys(
                warehouse.read_with_archive(table, retracted_keys.metrics["months"]),
                retracted_keys,
                grain,
            )
            for table in (_POSITIONS, _FACTS)
        )
        orphaned = positions_df.join(
            facts_df.select(grain).distinct(), grain, "left_anti"
        ).select(_POSITION_KEY, "as_of_date")
        orphaned = materialize(orphaned, "emptied-positions", months=_COLLECT_MONTHS)
        for table in (_POSITIONS, _BRIDGE):
            delete_by_keys(
                change,
                table,
                orphaned,
                [_POSITION_KEY],
                within=orphaned.metrics["months"],
            )
        run.rows_read, run.rows_deleted = retracted_keys.row_count, orphaned.row_count
    return _load(
        log, "MERGE", partial(_merge_positions, also_touched=[retracted_keys.read()])
    )


def _load(
    log: RunLog, operation: str, write_positions: Callable[[Change, Run], AllocateFn]
) -> Run:
    # The bridge run starts only after the positions are written, and both runs end after the change is published.
    with ExitStack() as run_stack, log.warehouse.change() as change:
        run = run_stack.enter_context(
            log.run(JOB_CODES[gold.POSITION], _POSITIONS, operation)
        )
        allocate = write_positions(change, run)
        bridge_run = run_stack.enter_context(
            log.run(JOB_CODES[gold.POSITION], _BRIDGE, operation)
        )
        unverified_dfs = [
            segment.read() for segment in allocate(bridge_run) if segment.row_count
        ]
        violation_count = (
            find_allocation_violations(
                union_all(unverified_dfs), [_POSITION_KEY]
            ).count()
            if unverified_dfs
            else 0
        )
        bridge_run.note = warn_of_violations(violation_count, "positions")
        mark_read(change, _POSITIONS, _FACTS, _SECURITIES)
    return run


def _allocate_to_teams(positions_df: DataFrame, securities_df: DataFrame) -> DataFrame:
    teams_df = securities_df.selectExpr("security_key", *_TEAM_KEYS)
    return skew_join(
        positions_df.selectExpr(*_ALLOCATION_COLUMNS), teams_df, "security_key"
    ).selectExpr("*", gold.WHOLE_ALLOCATION)


def _read_with_location(
    warehouse: Warehouse,
    table: str,
    *columns: str,
    months: Collection[str] | None = None,
) -> DataFrame:
    return union_all(
        warehouse.read(location, months).selectExpr(
            *columns, f"{literal(location)} AS _place"
        )
        for location in warehouse.places(table)
    )


def _replace_positions(change: Change, run: Run) -> AllocateFn:
    warehouse = change.warehouse
    amounts_struct = f"struct({', '.join(AMOUNT_COLUMNS)})"
    facts_df = warehouse.read_with_archive(_FACTS)
    fact_count = expr("count(1) AS _facts")
    positions_df = summary_df = gold.summarize_positions(
        facts_df, *_PARENT_KEYS, also=[fact_count]
    )
    key_expr = next_surrogate_key(change, _POSITIONS)
    location_expr = literal(_POSITIONS)
    if warehouse.has(_POSITIONS):
        existing_df = _read_with_location(
            warehouse,
            _POSITIONS,
            *gold.POSITION_GRAIN,
            _POSITION_KEY,
            f"{amounts_struct} AS _amounts",
        )
        # Grouping both sides by exactly the grain columns, in order, co-partitions them so the join needs no extra shuffle.
        totals_df = gold.summarize_positions(
            facts_df,
            also=[*(F.max(key).alias(key) for key in _PARENT_KEYS), fact_count],
        )
        existing_by_grain_df = existing_df.groupBy(*gold.POSITION_GRAIN).agg(
            *(first(c).alias(c) for c in (_POSITION_KEY, "_amounts", "_place"))
        )
        positions_df = totals_df.join(
            existing_by_grain_df, list(gold.POSITION_GRAIN), "left"
        )
        key_expr = f"coalesce({_POSITION_KEY}, {key_expr})"
        location_expr = f"if(_amounts = {amounts_struct}, _place, {location_expr})"
        run.rows_deleted = existing_df.count()
    positions_df = partition_for_write(
        positions_df,
        _MONTH_PARTITION,
        needs_repartition(_POSITIONS, warehouse.size(_FACTS)),
    )
    positions_df = positions_df.selectExpr(
        f"{key_expr} AS {_POSITION_KEY}",
        *summary_df.columns,
        PART_COLUMN,
        f"{location_expr} AS _route",
    )
    metrics = {
        "last_key": f"max({_POSITION_KEY})",
        "facts": "coalesce(sum(_facts), 0)",
        "checksum": f"sum(hash({_POSITION_KEY}))",
    }
    routed_segments = write_segments_by_route(
        positions_df,
        warehouse.new_folder(_POSITIONS),
        warehouse.places(_POSITIONS),
        **metrics,
    )
    position_segments = {
        location: segment.only([_POSITION_KEY, *summary_df.drop("_facts").columns])
        for location, segment in routed_segments.items()
    }
    update_max_key(change, _POSITIONS, position_segments[_POSITIONS])
    run.rows_inserted = sum(
        change.replace(table, segment).row_count
        for table, segment in position_segments.items()
    )
    run.rows_read = position_segments[_POSITIONS].metrics["facts"]

    def allocate(bridge_run: Run) -> list[Segment]:
        securities_df = warehouse.read(_SECURITIES)
        bridge_segments = []
        # Positions are read month by month, and a broadcast join preserves that partitioning.
        use_broadcast = is_broadcastable(warehouse, _SECURITIES)
        securities_df = securities_df.hint("broadcast" if use_broadcast else "merge")
        for location, positions in position_segments.items():
            repartition = not use_broadcast and needs_repartition(
                _BRIDGE, positions.row_count
            )
            allocations = partition_for_write(
                _allocate_to_teams(positions.read(), securities_df),
                _MONTH_PARTITION,
                repartition,
            )
            allocations = write_segment(
                allocations,
                warehouse.new_folder(_BRIDGE),
                checksum=f"sum(hash({_POSITION_KEY}) * allocation_pct)",
            )
            bridge_segments.append(
                change.replace(_BRIDGE_BY_POSITION_TABLE[location], allocations)
            )
        bridge_run.rows_read, bridge_run.rows_deleted = (
            run.rows_inserted,
            run.rows_deleted,
        )
        bridge_run.rows_inserted = sum(segment.row_count for segment in bridge_segments)
        # The checksums match if every position's allocations sum to exactly 1, which avoids a groupBy on the bridge.
        bridge_checksum = sum(
            segment.metrics["checksum"] or 0 for segment in bridge_segments
        )
        return (
            []
            if bridge_checksum == position_segments[_POSITIONS].metrics["checksum"]
            else bridge_segments
        )

    return allocate


def _merge_positions(
    change: Change, run: Run, also_touched: Sequence[DataFrame] = ()
) -> AllocateFn:
    warehouse, run.rows_read = change.warehouse, 0
    merge_result = (
        _sum_again(change, run, also_touched)
        if has_unread_changes(warehouse, _POSITIONS, _FACTS)
        else None
    )

    def allocate(bridge_run: Run) -> list[Segment]:
        bridge_run.rows_read = 0
        pending_dfs = _reassigned_allocations(change)
        # Only positions that are new, or may have been restored from the archive, need a new allocation.
        replace_existing = bool(pending_dfs) or warehouse.size(
            archive_table_name(_BRIDGE)
        )
        if run.rows_inserted or (run.rows_updated and replace_existing):
            positions_df = (
                merge_result.inserted.read().union(merge_result.updated.read())
                if replace_existing
                else merge_result.inserted.read()
            )
            positions_df = positions_df.select(
                *_ALLOCATION_COLUMNS, gold.SECURITY.source.key
            )
            staged_positions = write_with_references(
                warehouse, positions_df, {_SECURITIES: gold.SECURITY.source.key}
            )
            securities_df = warehouse.read(
                _SECURITIES, get_referenced_buckets(staged_positions, _SECURITIES)
            )
            new_allocations_df = _allocate_to_teams(
                staged_positions.read(),
                prefilter_by_keys(securities_df, staged_positions, ["security_key"]),
            )
            pending_dfs = [
                reassigned_df.join(staged_positions.read(), _POSITION_KEY, "left_anti")
                for reassigned_df in pending_dfs
            ]
            pending_dfs.append(
                new_allocations_df.selectExpr("*", f"{literal(_BRIDGE)} AS _place")
            )
        if not pending_dfs:
            return []
        allocations_df = union_all(pending_dfs)
        if replace_existing:
            replacements = materialize(
                allocations_df, "allocations", months=_COLLECT_MONTHS
            )
            delete_by_keys(
                change,
                _BRIDGE,
                replacements,
                [_POSITION_KEY],
                within=replacements.metrics["months"],
            )
            allocations_df = replacements.read()
        bridge_segments = [
            change.append(
                location,
                allocations_df.where(f"_place = {literal(location)}").drop("_place"),
            )
            for location in warehouse.places(_BRIDGE)
        ]
        bridge_run.rows_read, bridge_run.rows_inserted = (
            sum(segment.row_count for segment in bridge_segments),
            run.rows_inserted,
        )
        bridge_run.rows_updated = bridge_run.rows_read - run.rows_inserted
        return bridge_segments

    return allocate


def _sum_again(
    change: Change, run: Run, also_touched: Sequence[DataFrame]
) -> MergeResult:
    """Re-aggregate and upsert the positions that have new facts or are in ``also_touched``, using all their facts."""
    warehouse = change.warehouse
    grain = gold.POSITION_GRAIN
    new_fact_keys_df = consume_changes(change, _POSITIONS, _FACTS).selectExpr(*grain)
    affected_keys = materialize(
        union_all([new_fact_keys_df, *also_touched]), "touched", months=_COLLECT_MONTHS
    )
    months = set(affected_keys.metrics["months"])
    facts_df = prefilter_by_keys(
        warehouse.read_with_archive(_FACTS, months), affected_keys, grain
    )
    merge_result = upsert(
        change,
        _POSITIONS,
        materialize(gold.summarize_positions(facts_df, *_PARENT_KEYS), "positions"),
        grain,
        update_when=" OR ".join(
            f"NOT new.{column} <=> old.{column}" for column in AMOUNT_COLUMNS
        ),
        surrogate=_POSITION_KEY,
        within=months,
    )
    run.rows_read = affected_keys.row_count
    run.rows_inserted, run.rows_updated = (
        merge_result.inserted.row_count,
        merge_result.updated.row_count,
    )
    return merge_result


def _reassigned_allocations(change: Change) -> list[DataFrame]:
    """Return updated allocations for securities that changed teams, or an empty list if none did.

    The bridge's ID filter prunes the scan to months with allocations for those securities. It is refreshed only
    on a team change, from the folders written since the previous one, so it adds no cost to other loads.
    """
    if not has_unread_changes(change.warehouse, _POSITIONS, _SECURITIES):
        return []
    team_changes = consume_changes(
        change, _POSITIONS, _SECURITIES, gold.MOVED_IN
    ).selectExpr("security_key", *_TEAM_KEYS)
    if not (team_changes := materialize(team_changes, "teams")).row_count:
        return []
    index_ids(change.warehouse, _BRIDGE)
    months = {
        folder.part
        for folder in find_candidate_folders(
            change.warehouse, _BRIDGE, team_changes, ["security_key"]
        ).values()
    }
    columns = *_ALLOCATION_COLUMNS, "allocation_pct", f"{_TEAM_KEYS[0]} AS _old_team"
    existing_df = _read_with_location(
        change.warehouse, _BRIDGE, *columns, months=months
    )
    joined_df = skew_join(
        prefilter_by_keys(existing_df, team_changes, ["security_key"]),
        team_changes.read(),
        "security_key",
    )
    return [joined_df.where(f"{_TEAM_KEYS[0]} <> _old_team").drop("_old_team")]

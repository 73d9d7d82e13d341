"""Incrementally load dimensions, bridges and facts from the stored silver tables.

Each load processes only the silver rows that changed since the previous one. Rows whose parent has no
surrogate key yet are held in a pending table and retried when that parent arrives. Shuffle volume
therefore scales with the size of the batch rather than the size of the warehouse.
"""

from dataclasses import replace

from pyspark.sql import DataFrame

from fundmill.files.scratch import in_place, materialize
from fundmill.files.segment import Segment, write_segments_by_route
from fundmill.functions.hashing import row_hash
from fundmill.functions.sql import alias_expressions, literal, runtime_literal
from fundmill.operators.joins import is_bulk, skew_join
from fundmill.operators.sets import union_all
from fundmill.plans.gold import MOVED_IN, GoldTable
from fundmill.warehouse.layout import (
    fixed_layout,
    needs_repartition,
    partition_for_write,
    pending_table_name,
)
from fundmill.warehouse.merge import (
    as_frame,
    is_broadcastable,
    find_missing_rows,
    get_referenced_buckets,
    prefilter_by_keys,
    update_max_key,
    delete_by_keys,
    next_surrogate_key,
    upsert,
    write_with_references,
)
from fundmill.warehouse.runlog import Run
from fundmill.warehouse.store import Change, Warehouse
from fundmill.warehouse.versions import has_unread_changes, mark_read, consume_changes


def merge_gold_table(change: Change, run: Run, table: GoldTable) -> DataFrame:
    """Upsert or append changed rows and retried pending rows. Return the ``action`` taken for each loadable key."""
    warehouse = change.warehouse
    pending_table = pending_table_name(table.name)
    is_initial_load = not warehouse.has(table.name)
    parent_names = [parent.name for parent in table.parents]
    columns = {**table.columns, **table.lineage}
    incoming = consume_changes(change, table.name, table.source.name).selectExpr(
        *alias_expressions(columns)
    )
    mark_read(change, table.name, *parent_names)

    change.bucket_by(table.name, table.keys, warehouse.size(table.source.name))
    run.rows_read = 0
    if not is_initial_load:
        has_changes = any(
            has_unread_changes(warehouse, table.name, name)
            for name in (table.source.name, *parent_names)
        )
        if (
            not has_changes
            or not (incoming := _with_released_rows(change, table, incoming)).row_count
        ):
            return as_frame(incoming).selectExpr(*table.keys, "'UNCHANGED' AS action")
        run.rows_read = incoming.row_count
        delete_by_keys(change, pending_table, incoming, table.keys)

    resolved, pending = resolve_parent_keys(change, run, table, incoming)
    if parent_names:
        change.append(pending_table, pending.only(columns))
    if is_initial_load:
        run.rows_read = resolved.row_count + pending.row_count
    if is_initial_load or table.update_when is None:
        update_max_key(change, table.name, resolved)
        run.rows_inserted = change.append(table.name, resolved).row_count
        return resolved.read().selectExpr(*table.keys, "'INSERT' AS action")

    parent_changed = (
        " OR ".join(
            f"new.{parent.surrogate} <> old.{parent.surrogate}"
            for parent in table.parents
        )
        or "false"
    )
    merge_result = upsert(
        change,
        table.name,
        resolved.only(
            column for column in resolved.columns if column != table.surrogate
        ),
        table.keys,
        update_when=table.update_when,
        preserve=("created_date", "_created_run_id"),
        derive={
            MOVED_IN: f"if({parent_changed}, new._version, coalesce(old.{MOVED_IN}, 0))"
        },
        surrogate=table.surrogate,
    )
    run.rows_inserted, run.rows_updated = (
        merge_result.inserted.row_count,
        merge_result.updated.row_count,
    )
    return merge_result.actions


def _with_released_rows(
    change: Change, table: GoldTable, changed_df: DataFrame
) -> Segment:
    """Union the changed rows with pending rows for other keys that reference a parent added since the last load.

    Bulk changes are read directly from silver: a materialized copy would be no faster to read, and they
    reference every bucket anyway.
    """
    warehouse = change.warehouse
    pending_table = pending_table_name(table.name)
    retry_dfs = []
    for parent in table.parents:
        if has_unread_changes(warehouse, table.name, parent.name) and warehouse.folders(
            pending_table
        ):
            changed_parent_keys = materialize(
                consume_changes(change, table.name, parent.name).selectExpr(
                    *parent.keys
                ),
                "keys",
            )
            retry_dfs.append(
                prefilter_by_keys(
                    warehouse.read(pending_table), changed_parent_keys, parent.keys
                )
            )
    if retry_dfs:
        pending_only_df = union_all(retry_dfs).join(
            changed_df.select(table.keys).hint("merge"), table.keys, "left_anti"
        )
        retry_dfs = [pending_only_df.dropDuplicates(table.keys)]
    if is_bulk(warehouse.size(table.source.name)) and is_bulk(
        row_count := changed_df.count()
    ):
        retry_segments = [materialize(df, "released") for df in retry_dfs]
        incoming_df = union_all([changed_df, *map(as_frame, retry_segments)])
        return in_place(
            incoming_df,
            row_count + sum(segment.row_count for segment in retry_segments),
        )
    return write_with_references(
        warehouse, union_all([changed_df, *retry_dfs]), parent_references(table)
    )


def parent_references(table: GoldTable) -> dict[str, str]:
    """Map each parent dimension to the foreign key column that references it."""
    return {parent.name: parent.source.key for parent in table.parents}


def _with_surrogate_keys(
    warehouse: Warehouse, table: GoldTable, df: DataFrame, incoming: DataFrame | Segment
) -> tuple[DataFrame, bool]:
    """Add parent surrogate keys to ``df``, a subset of ``incoming``, and also return whether it is still partitioned.

    Silver is read by month or bucket, and broadcast joins preserve that partitioning. Dimensions too large to
    broadcast are first joined to the distinct foreign key combinations, so full rows are shuffled only once.
    If only one dimension is that large, it is joined directly.
    """
    is_small_batch = isinstance(incoming, Segment) and not is_bulk(incoming.row_count)
    is_bulk_fact_load = (
        bool(fixed_layout(table.name)) and not table.update_when and not is_small_batch
    )
    is_bulk_initial_load = not isinstance(incoming, Segment) and is_bulk(
        warehouse.size(table.source.name)
    )
    keep_partitioning = is_bulk_fact_load or (
        is_bulk_initial_load and bool(warehouse.layout(table.source.name).partition)
    )
    large_parents = [
        parent
        for parent in table.parents
        if not is_small_batch and not is_broadcastable(warehouse, parent.name)
    ]
    large_parent_keys = [key for parent in large_parents for key in parent.keys]
    lookup_df = as_frame(incoming).select(large_parent_keys).distinct()
    for parent in table.parents:
        buckets = (
            get_referenced_buckets(incoming, parent.name)
            if isinstance(incoming, Segment)
            else None
        )
        dim_df = warehouse.read(parent.name, buckets).selectExpr(
            *parent.keys, parent.surrogate
        )
        if parent in large_parents:
            lookup_df = (
                dim_df
                if len(large_parents) == 1
                else skew_join(lookup_df, dim_df.hint("merge"), parent.keys)
            )
        else:
            dim_df = (
                dim_df.hint("broadcast")
                if keep_partitioning
                else prefilter_by_keys(dim_df, incoming, parent.keys)
            )
            df = skew_join(df, dim_df, parent.keys, "left")
    if large_parents:
        df = skew_join(df, lookup_df.hint("merge"), large_parent_keys, "left")
    return df, keep_partitioning and not large_parents


def resolve_parent_keys(
    change: Change, run: Run, table: GoldTable, incoming: DataFrame | Segment
) -> tuple[Segment, Segment]:
    """Look up parent surrogate keys and write gold rows in one pass. Return the resolved and pending segments."""
    warehouse = change.warehouse
    to_load = (
        incoming
        if table.update_when
        else find_missing_rows(
            warehouse, table.name, incoming, table.keys, gather=False
        )
    )
    df, is_partitioned = _with_surrogate_keys(
        warehouse, table, as_frame(to_load), incoming
    )

    is_resolved = (
        " AND ".join(f"{parent.surrogate} IS NOT NULL" for parent in table.parents)
        or "true"
    )
    now, version = (
        runtime_literal(value, table.keys[0]) for value in (run.start_time, run.version)
    )
    metadata_columns = {
        "source_system_key": table.source.source.source_system_id,
        "created_date": now,
        "_created_run_id": literal(run.run_id),
        "_version": version,
        "_route": f"if({is_resolved}, 'ready', 'waiting')",
    }
    if table.update_when:
        metadata_columns |= {
            "_row_hash": row_hash(table.source.attributes),
            "modified_date": now,
            "modified_by": literal(run.executed_by),
            "_run_id": literal(run.run_id),
            MOVED_IN: 0,
        }
    partition = change.partition_of(table.name)
    metrics = {}
    row_count = (
        incoming.row_count
        if isinstance(incoming, Segment)
        else warehouse.size(table.source.name)
    )
    should_repartition = not is_partitioned and needs_repartition(table.name, row_count)
    df = partition_for_write(
        df, partition and f"if({is_resolved}, {partition}, 'all')", should_repartition
    )
    df = df.selectExpr("*", *alias_expressions(metadata_columns))
    if table.surrogate:
        df = df.selectExpr(
            f"{next_surrogate_key(change, table.name)} AS {table.surrogate}", "*"
        )
        metrics["last_key"] = f"max({table.surrogate})"
    resolved, pending = write_segments_by_route(
        df, warehouse.new_folder(table.name), ["ready", "waiting"], **metrics
    ).values()
    return resolved, replace(pending, parts=())

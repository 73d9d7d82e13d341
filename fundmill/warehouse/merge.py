"""Upserts, appends and deletes by key, with surrogate keys that are stable across reloads.

Only folders that may contain the keys are scanned, and only partitions with changed rows are rewritten.
Archived rows count as existing: they are not reinserted, and move back to the live table when updated.
"""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, greatest

from fundmill.files.scratch import materialize
from fundmill.files.segment import Segment, write_segments_by_route, write_segment
from fundmill.functions.sql import alias_expressions, literal
from fundmill.operators.joins import is_bulk, hint_shuffle_if_bulk
from fundmill.operators.sets import union_all
from fundmill.operators.sieves import BloomFilter, key_hash, split_by_bloom_filters
from fundmill.warehouse.id_filters import prune_folders_by_id
from fundmill.warehouse.layout import (
    bucket_layout,
    needs_repartition,
    partition_for_write,
    last_seen_table_name,
)
from fundmill.warehouse.store import LAST_SEEN, Change, Folder, Warehouse

DELIVERY_VERSION = "struct(_ingested_at AS ingested_at, _bronze_record_id AS record_id)"

# Conditions under which an incoming row overwrites the existing one.
CONTENT_CHANGED = "new._row_hash <> old._row_hash"
IS_NEWER_DELIVERY = f"new.{LAST_SEEN} > old.{LAST_SEEN}"
CHANGED_AND_NOT_STALE = f"{CONTENT_CHANGED} AND new.{LAST_SEEN} >= old.{LAST_SEEN}"

# Key sets known to be at most this size are broadcast to avoid shuffling the target table.
MAX_BROADCAST_KEYS = 1_000_000


@dataclass(frozen=True)
class MergeResult:
    """The outcome of an upsert: the rows that were ``inserted`` and ``updated``.

    ``actions`` has the key of every incoming row and its ``action``: INSERT, UPDATE or UNCHANGED. It
    is evaluated lazily, so it costs nothing unless used.
    """

    inserted: Segment
    updated: Segment
    actions: DataFrame


def upsert(
    change: Change,
    table: str,
    rows: Segment,
    keys: Sequence[str],
    *,
    update_when: str = CONTENT_CHANGED,
    preserve: Sequence[str] = (),
    derive: Mapping[str, str] | None = None,
    surrogate: str | None = None,
    within: Collection[str] | None = None,
) -> MergeResult:
    """Insert new keys and update existing rows that satisfy ``update_when``, rewriting only their partitions.

    ``rows`` must have at most one row per key. ``update_when`` compares the incoming row ``new`` with the
    existing row ``old``, and ``derive`` computes columns from both. Updates keep the ``preserve`` columns
    and the ``surrogate`` key. ``within`` limits the scan to the partitions known to contain the keys.
    A newer delivery of an unchanged row triggers no rewrite; it only appends to the last-seen table.
    """
    warehouse = change.warehouse
    incoming_df = rows.read()
    change.bucket_by(table, keys, rows.row_count)
    if not (folders := find_candidate_folders(warehouse, table, rows, keys, within)):
        inserted = append(change, table, rows, surrogate)
        return MergeResult(
            inserted,
            replace(inserted, row_count=0),
            incoming_df.selectExpr(*keys, "'INSERT' AS action"),
        )

    candidate_df, existing_df, new_dfs = _overlap(
        rows, _read_with_location(warehouse, table, folders), keys
    )
    existing_df = with_last_seen(
        warehouse,
        table,
        existing_df,
        keys,
        {folder.part for folder in folders.values()},
        rows,
    )
    join_condition = expr(" AND ".join(f"new.{key} = old.{key}" for key in keys))
    joined_dfs = [
        candidate_df.alias("new").join(
            hint_shuffle_if_bulk(existing_df, rows.row_count).alias("old"),
            join_condition,
            "left",
        )
    ]
    # Left-joining an empty DataFrame just adds the target columns as nulls.
    joined_dfs += [
        new_df.alias("new").join(
            existing_df.where("false").alias("old"), join_condition, "left"
        )
        for new_df in new_dfs
    ]
    is_new = "old._home IS NULL"
    action_expr = f"CASE WHEN {is_new} THEN 'INSERT' WHEN {update_when} THEN 'UPDATE' ELSE 'UNCHANGED' END"
    last_seen_columns = dict.fromkeys(
        [*keys, *warehouse.layout(table).columns, LAST_SEEN]
    )
    is_redelivered = IS_NEWER_DELIVERY if LAST_SEEN in rows.columns else "false"

    column_exprs = {column: f"new.{column}" for column in rows.columns} | dict(
        derive or {}
    )
    column_exprs |= {
        column: f"if({is_new}, new.{column}, old.{column})" for column in preserve
    }
    column_exprs |= {surrogate: f"old.{surrogate}"} if surrogate else {}
    column_exprs |= {
        column: f"if(_route <> 'UNCHANGED', {column_exprs[column]}, NULL)"
        for column in column_exprs.keys() - last_seen_columns
    }

    def route_by_action(joined_df: DataFrame, gather: bool) -> DataFrame:
        routed_df = joined_df.withColumn("_route", expr(action_expr)).where(
            f"_route <> 'UNCHANGED' OR {is_redelivered}"
        )
        return partition_for_write(
            routed_df.selectExpr(*alias_expressions(column_exprs), "_home", "_route"),
            change.partition_of(table),
            gather,
        )

    rebalance_new_rows = not rows.parts and needs_repartition(table, rows.row_count)
    changes_df = union_all(
        [
            route_by_action(joined_dfs[0], gather=True),
            *(route_by_action(new_df, rebalance_new_rows) for new_df in joined_dfs[1:]),
        ]
    )
    metrics = {"homes": "collect_set(if(_route = 'UPDATE', _home, NULL))"}
    if surrogate:
        changes_df = changes_df.withColumn(
            surrogate,
            expr(f"coalesce({surrogate}, {next_surrogate_key(change, table)})"),
        )
        metrics["last_key"] = f"max({surrogate})"
    routes = ["INSERT", "UPDATE", "UNCHANGED"]
    inserted, updated, unchanged = write_segments_by_route(
        changes_df, warehouse.new_folder(table), routes, **metrics
    ).values()

    for physical_table, partitions in _group_partitions_by_table(
        updated.metrics["homes"]
    ).items():
        change.rewrite(
            physical_table, partitions, lambda df: _exclude_keys(df, updated, keys)
        )
    if unchanged.row_count:
        change.append(last_seen_table_name(table), unchanged.only(last_seen_columns))
    update_max_key(change, table, inserted)
    actions = union_all(
        joined_df.selectExpr(
            *(f"new.{key}" for key in keys), f"{action_expr} AS action"
        )
        for joined_df in joined_dfs
    )
    return MergeResult(
        change.append(table, inserted.only(column_exprs)),
        change.append(table, updated.only(column_exprs)),
        actions,
    )


def with_last_seen(
    warehouse: Warehouse,
    table: str,
    existing_df: DataFrame,
    keys: Sequence[str],
    partitions: Collection[str] | None = None,
    lookup_rows: Segment | None = None,
) -> DataFrame:
    """Return the rows with ``_last_seen`` advanced to their latest delivery, including unchanged redeliveries.

    Pass ``partitions`` or ``lookup_rows`` to limit the read of the last-seen table to those partitions or keys.
    """
    if not warehouse.has(last_seen_table_name(table)):
        return existing_df
    last_seen_df = prefilter_by_keys(
        warehouse.read(last_seen_table_name(table), partitions), lookup_rows, keys
    )
    latest_df = last_seen_df.groupBy(*keys).agg(
        expr(f"max({LAST_SEEN}) AS _seen_again")
    )
    max_rows = (
        lookup_rows.row_count
        if lookup_rows
        else warehouse.size(last_seen_table_name(table))
    )
    joined_df = existing_df.join(
        hint_shuffle_if_bulk(latest_df, max_rows), list(keys), "left"
    )
    return joined_df.withColumn(LAST_SEEN, greatest("_seen_again", LAST_SEEN)).drop(
        "_seen_again"
    )


def delete_by_keys(
    change: Change,
    table: str,
    rows_to_delete: Segment,
    keys: Sequence[str],
    within: Collection[str] | None = None,
) -> None:
    """Delete rows whose key is in ``rows_to_delete``, rewriting only the affected partitions."""
    if folders := find_candidate_folders(
        change.warehouse, table, rows_to_delete, keys, within
    ):
        existing_df = prefilter_by_keys(
            _read_with_location(change.warehouse, table, folders), rows_to_delete, keys
        )
        for physical_table, partitions in _group_partitions_by_table(
            existing_df.selectExpr("collect_set(_home)").first()[0]
        ).items():
            change.bucket_by(table, keys)
            change.rewrite(
                physical_table,
                partitions,
                lambda df: _exclude_keys(df, rows_to_delete, keys),
            )


def overwrite_by_keys(
    change: Change,
    table: str,
    rows: DataFrame | Segment,
    keys: Sequence[str],
    keep_when: str = "true",
) -> Segment:
    """Replace existing rows by key (delete, then insert). A row that fails ``keep_when`` acts as a delete.

    Columns that are not in the table's schema appear only in the returned segment.
    """
    rows = rows if isinstance(rows, Segment) else materialize(rows, "overwrites")
    columns = (
        change.warehouse.read(table, ()).columns
        if change.warehouse.has(table)
        else rows.columns
    )
    change.bucket_by(table, keys, rows.row_count)
    delete_by_keys(change, table, rows, keys)
    change.append(table, rows.read().where(keep_when).select(*columns))
    return rows


def append_missing(
    change: Change,
    table: str,
    rows: DataFrame | Segment,
    keys: Sequence[str],
    among: str = "true",
) -> int:
    """Append the result of :func:`find_missing_rows`, leaving existing rows untouched. Return the number appended."""
    return change.append(
        table, find_missing_rows(change.warehouse, table, rows, keys, among)
    ).row_count


def find_missing_rows(
    warehouse: Warehouse,
    table: str,
    rows: DataFrame | Segment,
    keys: Sequence[str],
    among: str = "true",
    gather: bool = True,
) -> DataFrame | Segment:
    """Return the rows whose key is not in the table, or ``rows`` unchanged if there are no candidate folders.

    ``among`` is a predicate that every existing row with a matching key is known to satisfy. An unmaterialized
    DataFrame is often a full history with few new rows, so only its keys are anti-joined with the table, and
    the other columns are then fetched for the missing keys. Callers that repartition the result themselves
    can pass ``gather=False`` to skip the rebalance.
    """
    if not (folders := find_candidate_folders(warehouse, table, rows, keys)):
        return rows
    incoming_df = as_frame(rows)
    existing_keys = (
        warehouse.read_folders(table, folders).where(among).selectExpr(*keys)
    )
    if isinstance(rows, Segment):
        candidate_df, existing_keys, new_dfs = _overlap(rows, existing_keys, keys)
        unmatched_df = candidate_df.join(
            hint_shuffle_if_bulk(existing_keys, rows.row_count), list(keys), "left_anti"
        )
        missing_df = union_all([unmatched_df, *new_dfs])
    else:
        existing_keys = hint_shuffle_if_bulk(
            existing_keys, sum(folder.rows for folder in folders.values())
        )
        missing_keys = materialize(
            incoming_df.selectExpr(*keys).join(existing_keys, list(keys), "left_anti"),
            "missing-keys",
        )
        missing_keys_df = hint_shuffle_if_bulk(
            missing_keys.read(), missing_keys.row_count
        )
        missing_df = prefilter_by_keys(incoming_df, missing_keys, keys).join(
            missing_keys_df, list(keys), "left_semi"
        )
    missing_df = missing_df.selectExpr(*incoming_df.columns)
    return missing_df.hint("rebalance", *keys) if gather else missing_df


def append(
    change: Change, table: str, rows: DataFrame | Segment, surrogate: str | None = None
) -> Segment:
    """Append rows, assigning each a new surrogate key in the ``surrogate`` column if one is given."""
    if surrogate:
        partitioned_df = partition_for_write(as_frame(rows), change.partition_of(table))
        keyed_df = partitioned_df.selectExpr(
            f"{next_surrogate_key(change, table)} AS {surrogate}", "*"
        )
        rows = write_segment(
            keyed_df, change.warehouse.new_folder(table), last_key=f"max({surrogate})"
        )
        update_max_key(change, table, rows)
    return change.append(table, rows)


def prefilter_by_keys(
    df: DataFrame,
    rows: DataFrame | Segment | None,
    keys: Sequence[str],
    key_exprs: Sequence[str] = (),
) -> DataFrame:
    """Filter ``df`` to a superset of the rows that share a key with ``rows``.

    If given, ``key_exprs`` computes the keys of ``rows``. When ``rows`` is a materialized segment, non-matching
    rows are dropped during the scan, which keeps later shuffles small. Otherwise ``df`` is returned unfiltered.
    """
    if not isinstance(rows, Segment):
        return df
    if rows.row_count > MAX_BROADCAST_KEYS:
        return split_by_bloom_filters(
            df, BloomFilter(keys, rows, key_hash(key_exprs or keys))
        )[0]
    key_hashes = broadcast(
        rows.read().selectExpr(f"{key_hash(key_exprs or keys)} AS _wanted")
    )
    return df.join(key_hashes, expr(f"{key_hash(keys)} = _wanted"), "left_semi")


def shared_keys_bloom_filter(
    incoming_df: DataFrame, existing_df: DataFrame, keys: Sequence[str]
) -> BloomFilter:
    """Build a Bloom filter of the keys present in both DataFrames, shuffling only the key hashes."""
    incoming_hashes, existing_hashes = (
        df.selectExpr(f"{key_hash(keys)} AS key_hash")
        for df in (incoming_df, existing_df)
    )
    return BloomFilter(
        keys,
        materialize(
            incoming_hashes.join(
                existing_hashes.hint("merge"), "key_hash", "left_semi"
            ),
            "shared",
        ),
    )


def is_broadcastable(warehouse: Warehouse, table: str) -> bool:
    """Return whether a dimension table is small enough to broadcast its keys."""
    return warehouse.size(table) <= MAX_BROADCAST_KEYS


def find_candidate_folders(
    warehouse: Warehouse,
    table: str,
    rows: DataFrame | Segment,
    keys: Sequence[str],
    within: Collection[str] | None = None,
) -> dict[str, Folder]:
    """Return the live and archived folders that may contain the keys of the incoming rows.

    For materialized rows, folders are pruned by the months or buckets derived from the keys, then by Bloom filter.
    """
    is_materialized = isinstance(rows, Segment)
    layout = warehouse.layout(table)
    if not any(map(warehouse.size, warehouse.places(table))) or (
        is_materialized and not rows.row_count
    ):
        return {}
    if within is None and is_materialized and layout.follows_from(keys):
        within = set(
            rows.parts
            or rows.read().selectExpr(f"collect_set({layout.partition})").first()[0]
        )
    all_folders = warehouse.contents_with_archive(table).items()
    folders = {
        path: folder
        for path, folder in all_folders
        if within is None or folder.part in within
    }
    return (
        prune_folders_by_id(warehouse, table, folders, rows, keys)
        if is_materialized
        else folders
    )


def read_candidate_rows(
    warehouse: Warehouse, table: str, rows: Segment, keys: Sequence[str]
) -> DataFrame:
    """Read a superset of the live and archived rows that share a key with the incoming rows."""
    return prefilter_by_keys(
        warehouse.read_folders(
            table, find_candidate_folders(warehouse, table, rows, keys)
        ),
        rows,
        keys,
    )


def write_with_references(
    warehouse: Warehouse, rows: DataFrame, references: Mapping[str, str]
) -> Segment:
    """Materialize rows and record which buckets of other tables their foreign keys reference.

    ``references`` maps each referenced table to a foreign key expression. See :func:`get_referenced_buckets`.
    """
    metrics = {}
    for table, foreign_key in references.items():
        if bucket_expr := bucket_layout(
            [foreign_key], warehouse.buckets(table)[1]
        ).partition:
            metrics[table.replace(".", "_")] = f"collect_set({bucket_expr})"
    return materialize(rows, "referring", **metrics)


def get_referenced_buckets(segment: Segment, table: str) -> list[str] | None:
    """Return the table's buckets recorded by :func:`write_with_references`, or None if it is not bucketed."""
    return segment.metrics.get(table.replace(".", "_"))


def as_frame(rows: DataFrame | Segment) -> DataFrame:
    """Return ``rows`` as a DataFrame, reading it if it is a segment."""
    return rows.read() if isinstance(rows, Segment) else rows


def max_key_mark(table: str) -> str:
    """Return the name of the mark that stores the table's surrogate key high-water mark."""
    return f"{table}.last_key"


def next_surrogate_key(change: Change, table: str) -> str:
    """Return a SQL expression that generates surrogate keys above the table's high-water mark.

    Evaluate it in the write stage. Tasks generate keys independently, so the sequence has gaps.
    """
    return f"monotonically_increasing_id() + {change.warehouse.mark(max_key_mark(table), 0) + 1}L"


def update_max_key(change: Change, table: str, segment: Segment) -> None:
    """Advance the table's surrogate key high-water mark to the ``last_key`` observed while writing a segment."""
    if (last_key := segment.metrics.get("last_key")) is not None:
        mark_name = max_key_mark(table)
        change.marks[mark_name] = max(last_key, change.warehouse.mark(mark_name, 0))


def _read_with_location(
    warehouse: Warehouse, table: str, folders: Collection[str]
) -> DataFrame:
    """Read the given live and archived folders, adding each row's table and partition as ``_home``."""
    partition_expr = warehouse.layout(table).partition or "''"
    return union_all(
        warehouse.read_folders(
            physical_table,
            [path for path in warehouse.folders(physical_table) if path in folders],
        ).selectExpr(
            "*", f"concat({literal(physical_table)}, '/', {partition_expr}) AS _home"
        )
        for physical_table in warehouse.places(table)
    )


def _group_partitions_by_table(homes: Collection[str]) -> dict[str, set[str]]:
    partitions_by_table: dict[str, set[str]] = {}
    for physical_table, _, partition in (location.partition("/") for location in homes):
        partitions_by_table.setdefault(physical_table, set()).add(partition)
    return partitions_by_table


def _overlap(
    rows: Segment, existing_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame, list[DataFrame]]:
    """Return the incoming and existing rows that may share a key, plus any incoming rows known to be new.

    For bulk loads, key hashes are compared first so that new rows skip the shuffle.
    """
    if not is_bulk(rows.row_count):
        return rows.read(), prefilter_by_keys(existing_df, rows, keys), []
    bloom_filter = shared_keys_bloom_filter(rows.read(), existing_df, keys)
    candidate_df, new_df = split_by_bloom_filters(rows.read(), bloom_filter)
    return candidate_df, split_by_bloom_filters(existing_df, bloom_filter)[0], [new_df]


def _exclude_keys(
    existing_df: DataFrame, rows_to_exclude: Segment, keys: Sequence[str]
) -> DataFrame:
    excluded_keys = rows_to_exclude.read().selectExpr(*keys)
    if not is_bulk(rows_to_exclude.row_count):
        return existing_df.join(broadcast(excluded_keys), list(keys), "left_anti")
    candidate_df, unmatched_df = split_by_bloom_filters(
        existing_df, BloomFilter(keys, rows_to_exclude, key_hash(keys))
    )
    return unmatched_df.unionByName(
        candidate_df.join(excluded_keys.hint("merge"), list(keys), "left_anti")
    )

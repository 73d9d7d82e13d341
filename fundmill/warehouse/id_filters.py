"""Bloom filter indexes that prune partitions for id lookups, avoiding a full scan of the id column.

A transaction's month cannot be derived from its id. Each filter is a small Parquet table of 1,024-bit blocks,
built with an aggregation and probed with a join, so it is never collected to the driver. The id's hash selects
the block, and the hash of id and partition selects one bit in each of the block's words. A single lookup
therefore covers all partitions, and the filter fills evenly regardless of partition size.

Folders are immutable, and each filter records the folders it covers. Unindexed folders are always scanned, so
a missing or stale filter affects performance but not correctness.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from fundmill.files.segment import Segment, read_parquet_paths
from fundmill.functions.sql import literal, is_in
from fundmill.operators.joins import is_bulk
from fundmill.operators.sets import union_all
from fundmill.warehouse.layout import select_folders_to_compact
from fundmill.warehouse.store import Change, Folder, Warehouse

# Below this row count, scanning is faster than building a filter.
MIN_FILTERED_ROWS = 1000

# 37 bits per id, giving about one false positive in two million lookups per partition.
_WORDS, _IDS_PER_BLOCK = 16, 28
_FILTER_SCHEMA = {
    "block": "bigint",
    **{f"word_{word}": "bigint" for word in range(_WORDS)},
}
_BLOCKS_PER_FILE = 100_000

# For up to this many ids, their block indexes are pushed down so the scan reads only matching Parquet pages.
_MAX_NAMED_IDS = 1000
_WRITE_OPTIONS = {
    "parquet.page.row.count.limit": "256",
    "parquet.enable.dictionary": "false",
    "compression": "none",
}

# Table names omit the layer prefix, so a table and its pending table are indexed on the same column.
_ID_COLUMNS = {
    "position_transaction": "stm_transaction_id",
    "position_transactions_fact": "source_system_transaction_id",
    "portfolio_daily_contributions": "stm_transaction_id",
    "position_team_bridge": "security_key",
}

# Foreign keys, which can be skewed: a single value may account for a large share of the rows.
_NON_UNIQUE_ID_COLUMNS = {"security_key"}


def _id_column(table: str) -> str | None:
    return (
        "_record_id"
        if table.startswith("bronze.")
        else _ID_COLUMNS.get(table.rpartition(".")[2])
    )


def has_id_filters(table: str) -> bool:
    """Return whether the table is configured for Bloom filter indexing."""
    return _id_column(table) is not None


def _filter_mark_name(table: str) -> str:
    return f"{table}.id_filters"


def _block_index_expr(blocks: int) -> str:
    return f"pmod(id_hash, {blocks}) AS block"


def _bit_mask_exprs(partition_expr: str) -> dict[str, str]:
    """Return, for each word of a block, the SQL bit mask that ``id_hash`` sets for the partition."""
    bit_positions = (
        f"shiftright(xxhash64(id_hash, {partition_expr}, {word // 8}), {word % 8 * 6}) & 63"
        for word in range(_WORDS)
    )
    return {
        f"word_{word}": f"shiftleft(1L, int({bit}))"
        for word, bit in enumerate(bit_positions)
    }


def _list_filters(
    warehouse: Warehouse, table: str, folders: Mapping[str, Folder]
) -> list[dict]:
    """Return metadata for the filters that cover any of ``folders``, with ``covers`` restricted to those folders."""
    scoped_filters = (
        id_filter
        | {
            "covers": [
                path
                for path in id_filter["covers"]
                if f"{warehouse.root}/{path}" in folders
            ]
        }
        for id_filter in warehouse.mark(_filter_mark_name(table), [])
    )
    return [id_filter for id_filter in scoped_filters if id_filter["covers"]]


def _unindexed_folders(
    warehouse: Warehouse, filters: Sequence[dict], folders: Mapping[str, Folder]
) -> dict[str, Folder]:
    indexed_paths = {path for id_filter in filters for path in id_filter["covers"]}
    return {
        path: folder
        for path, folder in folders.items()
        if warehouse.relative(path) not in indexed_paths
    }


def build_id_filter(
    rows: DataFrame, id_column: str, partition_expr: str, blocks: int
) -> DataFrame:
    """Build a Bloom filter on ``id_column`` and return its non-empty blocks, sorted within each Spark partition."""
    id_hashes = rows.selectExpr(
        f"xxhash64({id_column}) AS id_hash", f"{partition_expr} AS part"
    )
    return (
        (id_hashes.distinct() if id_column in _NON_UNIQUE_ID_COLUMNS else id_hashes)
        .selectExpr("*", f"pmod(id_hash, {blocks}) DIV {_BLOCKS_PER_FILE} AS stretch")
        # Ids within a task rarely share a block, so map-side aggregation would only widen the shuffled rows.
        .repartition("stretch")
        .selectExpr("*", _block_index_expr(blocks))
        .groupBy("stretch", "block")
        .agg(
            *(
                expr(f"bit_or({mask}) AS {word}")
                for word, mask in _bit_mask_exprs("part").items()
            )
        )
        .drop("stretch")
        .sortWithinPartitions("block")
    )


def index_ids(warehouse: Warehouse, table: str) -> None:
    """Build and commit a Bloom filter for unindexed live and archived folders, if the table has an id column.

    When there are too many filters, the smaller ones are compacted into the new one to keep lookups cheap.
    """
    if not has_id_filters(table) or not warehouse.has(table):
        return
    folders = warehouse.contents_with_archive(table)
    filters = _list_filters(warehouse, table, folders)
    paths_to_compact = select_folders_to_compact(
        {id_filter["path"]: id_filter["blocks"] for id_filter in filters}
    )
    filters = [
        id_filter for id_filter in filters if id_filter["path"] not in paths_to_compact
    ]
    unindexed = _unindexed_folders(warehouse, filters, folders)
    if (
        id_count := sum(folder.rows for folder in unindexed.values())
    ) < MIN_FILTERED_ROWS:
        return
    path = warehouse.new_folder(f"filters.{table}")
    num_blocks = math.ceil(id_count / _IDS_PER_BLOCK)
    partition_expr = warehouse.layout(table).partition or "''"
    filter_df = build_id_filter(
        warehouse.read_folders(table, unindexed),
        _id_column(table),
        partition_expr,
        num_blocks,
    )
    filter_df.write.options(**_WRITE_OPTIONS).parquet(path)
    filters.append(
        {
            "path": warehouse.relative(path),
            "blocks": num_blocks,
            "covers": list(map(warehouse.relative, unindexed)),
        }
    )
    change = Change(warehouse)
    change.marks[_filter_mark_name(table)] = filters
    warehouse.publish(change)


def prune_folders_by_id(
    warehouse: Warehouse,
    table: str,
    folders: Mapping[str, Folder],
    rows: Segment,
    keys: Sequence[str],
) -> dict[str, Folder]:
    """Return the folders that may contain any key in ``rows``. There are no false negatives."""
    if is_bulk(rows.row_count):
        # With this many ids, probing every partition costs more than scanning the stored ids.
        return dict(folders)
    filters = (
        _list_filters(warehouse, table, folders) if _id_column(table) in keys else []
    )
    candidates = _unindexed_folders(warehouse, filters, folders)
    if not filters:
        return candidates
    id_hashes = rows.read().selectExpr(f"xxhash64({_id_column(table)}) AS id_hash")
    pushdown_hashes = (
        [row.id_hash for row in id_hashes.collect()]
        if rows.row_count <= _MAX_NAMED_IDS
        else None
    )

    def probe_filter(filter_index: int, id_filter: dict) -> DataFrame:
        blocks_df = read_parquet_paths(
            warehouse.spark, _FILTER_SCHEMA, [f"{warehouse.root}/{id_filter['path']}"]
        )
        probes_df = id_hashes.selectExpr("*", _block_index_expr(id_filter["blocks"]))
        if pushdown_hashes is not None:
            blocks_df = blocks_df.where(
                is_in("block", {h % id_filter["blocks"] for h in pushdown_hashes})
            )
            probes_df = broadcast(probes_df)
        partitions = {
            folders[f"{warehouse.root}/{path}"].part for path in id_filter["covers"]
        }
        return (
            blocks_df.join(probes_df, "block")
            .selectExpr(
                "*",
                f"explode(array({', '.join(map(literal, sorted(partitions)))})) AS part",
            )
            .where(
                " AND ".join(
                    f"{word} & {mask} <> 0"
                    for word, mask in _bit_mask_exprs("part").items()
                )
            )
            .selectExpr(f"{filter_index} AS number", "part")
        )

    matches = set(
        map(
            tuple,
            union_all(probe_filter(*entry) for entry in enumerate(filters))
            .distinct()
            .collect(),
        )
    )
    for filter_index, id_filter in enumerate(filters):
        indexed_paths = (f"{warehouse.root}/{path}" for path in id_filter["covers"])
        candidates |= {
            path: folders[path]
            for path in indexed_paths
            if (filter_index, folders[path].part) in matches
        }
    return candidates

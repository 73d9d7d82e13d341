"""Table partitioning, compaction policy and naming of auxiliary tables.

Date-based tables are partitioned by month. Other tables that are updated by key use hash buckets, whose
count scales with table size. In both cases a change rewrites only the affected partitions.
"""

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from fundmill.files.segment import PART_COLUMN
from fundmill.functions.dates import year_month
from fundmill.operators.joins import is_bulk

MAX_FOLDERS_PER_PARTITION = 8

# Opening one more folder costs about as much as rewriting this many rows.
_ROWS_PER_FOLDER_OPENED = 256

# Table names omit the layer prefix, so archive and last-seen tables are partitioned like their base table.
_MONTHLY_PARTITION_COLUMNS = {
    "position_transaction": "as_of_date",
    "position_transactions_fact": "as_of_date",
    "position_fact": "as_of_date",
    "position_team_bridge": "as_of_date",
    "portfolio_daily_totals": "as_of_date",
    "portfolio_daily_contributions": "added.as_of_date",
    "ws_online_pricing": "price_date",
}

# Surrogate keys that determine the date: all rows with the same key have the same date.
_DATE_ENCODED_KEYS = {"position_fact_key", "position_transaction_fact_key"}

# Tables shared by several sources. Each source has its own partition, so they can load concurrently.
_SHARED_TABLE_PARTITIONS = {
    "quarantine": "source_table",
    **dict.fromkeys(
        ("delivery_fields", "unknown_fields", "schema_drift", "held_batches"),
        "raw_table",
    ),
}


class PartitionLayout(NamedTuple):
    """A table's ``partition`` expression (None if unpartitioned) and the ``columns`` it references."""

    partition: str | None = None
    columns: Sequence[str] = ()

    def follows_from(self, keys: Sequence[str]) -> bool:
        """Return whether the partition can be derived from ``keys``, e.g. the month from a price date."""
        return bool(self.partition) and set(self.columns) <= set(keys)

    def keeps_together(self, columns: Sequence[str]) -> bool:
        """Return whether rows with equal values in ``columns`` are co-located in one partition."""
        return self.follows_from(
            [
                *columns,
                *(["as_of_date"] if _DATE_ENCODED_KEYS.intersection(columns) else []),
            ]
        )


def fixed_layout(table: str) -> PartitionLayout | None:
    """Return the table's size-independent layout (by month or source), or None if it has none."""
    base_name = (
        None if table.startswith(pending_table_name("")) else table.rpartition(".")[2]
    )
    if base_name in _MONTHLY_PARTITION_COLUMNS:
        return PartitionLayout(
            year_month(_MONTHLY_PARTITION_COLUMNS[base_name]),
            [_MONTHLY_PARTITION_COLUMNS[base_name]],
        )
    return (
        PartitionLayout(
            _SHARED_TABLE_PARTITIONS[base_name], [_SHARED_TABLE_PARTITIONS[base_name]]
        )
        if base_name in _SHARED_TABLE_PARTITIONS
        else None
    )


def bucket_layout(keys: Sequence[str], num_buckets: int) -> PartitionLayout:
    """Return a layout that hash-buckets rows by ``keys``, which may be SQL expressions."""
    bucket_expr = (
        f"concat(pmod(xxhash64({', '.join(keys)}), {num_buckets}), '-of-{num_buckets}')"
    )
    return PartitionLayout(bucket_expr, keys) if num_buckets > 1 else PartitionLayout()


def bucket_count(rows: int) -> int:
    """Return the number of buckets for a table size: 1 up to a thousand rows, 32 for a million, 1,024 for a billion.

    An update rewrites one bucket and a scan opens all of them. Square-root scaling balances the two costs.
    """
    return 1 << max(math.isqrt(rows // _ROWS_PER_FOLDER_OPENED).bit_length() - 1, 0)


def select_folders_to_compact(sizes: Mapping[str, int]) -> list[str]:
    """Return the folders of a partition to compact, given their row counts; empty unless there are too many.

    Selects the smaller half, then each next folder that is no larger than the running total, so large
    folders are rarely rewritten.
    """
    selected, total_rows = [], 0
    if len(sizes) > MAX_FOLDERS_PER_PARTITION:
        for folder in sorted(sizes, key=sizes.get):
            if (
                len(sizes) - len(selected) <= MAX_FOLDERS_PER_PARTITION // 2
                and sizes[folder] > total_rows
            ):
                break
            selected.append(folder)
            total_rows += sizes[folder]
    return selected


def needs_repartition(table: str, row_count: int) -> bool:
    """Return whether a write of this size must be shuffled by partition to avoid many small files.

    Without a shuffle, every task writes one file per partition it has rows for. The bucket count grows with the
    table, so bucket files would keep shrinking. The month count does not, so bulk writes fill their files anyway.
    """
    return not (fixed_layout(table) and is_bulk(row_count))


def partition_for_write(
    rows: DataFrame, partition_expr: str | None, gather: bool = True
) -> DataFrame:
    """Add the partition column and rebalance on it, so small partitions go to one task and large ones are split.

    Pass ``gather=False`` to skip the rebalance if the rows were read by partition and not shuffled since.
    """
    if not partition_expr:
        return rows
    partitioned_df = rows.selectExpr("*", f"{partition_expr} AS {PART_COLUMN}")
    return partitioned_df.hint("rebalance", PART_COLUMN) if gather else partitioned_df


def archive_table_name(table: str) -> str:
    """Return the name of the table that stores the archived rows of ``table``."""
    return f"archive.{table}"


def last_seen_table_name(table: str) -> str:
    """Return the name of the narrow table that tracks when each key of ``table`` was last delivered unchanged."""
    return f"seen.{table}"


def pending_table_name(table: str) -> str:
    """Return the name of the table that stages rows for a gold table until their parent rows are loaded."""
    return f"waiting.{table}"

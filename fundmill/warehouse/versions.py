"""Incremental reads of the rows that changed since a downstream consumer last read a table.

Each logged run that changes a table increments its version and writes it to the ``_version`` column
of the affected rows. Folders published at or before the last consumed version are skipped.
"""

from pyspark.sql import DataFrame

from fundmill.warehouse.store import Change, Warehouse, version_mark


def _read_mark(consumer: str, table: str) -> str:
    return f"{consumer}.has_read.{table}"


def has_unread_changes(warehouse: Warehouse, consumer: str, table: str) -> bool:
    """Return whether ``table`` has changed since ``consumer`` last read it."""
    return warehouse.mark(version_mark(table), 0) > warehouse.mark(
        _read_mark(consumer, table), 0
    )


def mark_read(change: Change, consumer: str, *tables: str) -> None:
    """Advance the consumer's high-water marks to the tables' current versions when the change is published."""
    for table in tables:
        change.marks[_read_mark(consumer, table)] = change.warehouse.mark(
            version_mark(table), 0
        )


def consume_changes(
    change: Change, consumer: str, table: str, version_column: str = "_version"
) -> DataFrame:
    """Return the rows of ``table`` that changed since ``consumer`` last read it.

    The high-water mark advances only if the change is published. To consume only certain kinds of change,
    set ``version_column`` to the column that holds the version of each row's last such change.
    """
    mark_read(change, consumer, table)
    warehouse = change.warehouse
    if not has_unread_changes(warehouse, consumer, table):
        return warehouse.read(table, ())
    last_read = warehouse.mark(_read_mark(consumer, table), 0)
    new_paths = [
        path
        for path, folder in warehouse.contents_with_archive(table).items()
        if folder.version > last_read
    ]
    return warehouse.read_folders(table, new_paths).where(
        f"{version_column} > {last_read}"
    )

from datetime import date
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from fundmill.files.segment import write_segment
from fundmill.warehouse import merge
from fundmill.warehouse.merge import (
    append,
    append_missing,
    find_missing_rows,
    overwrite_by_keys,
    upsert,
)
from fundmill.warehouse.runlog import RunLog
from fundmill.warehouse.store import MissingTableError, Warehouse
from tests.comparing import values

TABLE, OTHER = "silver.things", "silver.others"


def test_multi_table_commit_is_atomic(spark, warehouse):
    warehouse.replace(TABLE, spark.range(2))
    with pytest.raises((PySparkException, Py4JJavaError)), warehouse.change() as txn:
        txn.replace(TABLE, spark.range(5))
        txn.marks["progress"] = 1
        txn.replace(
            OTHER,
            spark.range(9).selectExpr("if(id = 8, raise_error('half way'), id) AS id"),
        )

    reopened = Warehouse(spark, warehouse.root)
    assert (values(reopened.read(TABLE)), reopened.mark("progress")) == ([0, 1], None)
    with pytest.raises(MissingTableError):
        reopened.read(OTHER)


def test_reads_are_snapshot_isolated(spark, warehouse):
    before_df = warehouse.replace(TABLE, spark.range(2))
    after_df = warehouse.replace(TABLE, spark.range(0))
    assert (values(before_df), values(after_df), after_df.dtypes) == (
        [0, 1],
        [],
        [("id", "bigint")],
    )


def test_append_rejects_schema_mismatch(spark, warehouse):
    warehouse.replace(TABLE, spark.range(1))
    with pytest.raises(ValueError, match="extra"), warehouse.change() as txn:
        txn.append(TABLE, spark.range(1).selectExpr("id", "1 AS extra"))
    assert values(warehouse.read(TABLE)) == [0]


def test_overwrite_preserves_concurrently_appended_rows(spark, warehouse, frame):
    warehouse.replace(TABLE, frame("k INT, v INT", [(1, 0), (3, 0)]))
    with warehouse.change() as txn:
        overwrite_by_keys(
            txn,
            TABLE,
            frame("k INT, v INT", [(1, 1), (3, None)]),
            ["k"],
            keep_when="v IS NOT NULL",
        )
        with Warehouse(spark, warehouse.root).change() as concurrent_txn:
            concurrent_txn.append(TABLE, frame("k INT, v INT", [(2, 0)]))
    assert values(warehouse.read(TABLE)) == [(1, 1), (2, 0)]


def test_merges_prune_partitions_when_keys_include_partition_date(warehouse, frame):
    table = "silver.ws_online_pricing"
    keys = ["k", "price_date"]
    ddl = "k INT, price_date DATE, _row_hash INT"
    january, february, march = (date(2025, month, 1) for month in (1, 2, 3))
    warehouse.replace(
        table, frame(ddl, [(1, january, 0), (1, february, 0), (2, february, 0)])
    )
    # Corrupt the January partition so that any job that scans it fails.
    for file in Path(*warehouse.folders(table, ["2025-01"])).glob("*.parquet"):
        file.write_bytes(b"made-up damage")

    def stage_rows(*rows):
        return write_segment(frame(ddl, rows), warehouse.new_folder(table))

    with warehouse.change() as txn:
        upsert(txn, table, stage_rows((1, february, 1), (1, march, 1)), keys)
    with warehouse.change() as txn:
        overwrite_by_keys(txn, table, stage_rows((2, february, 2)), keys)
    with warehouse.change() as txn:
        append_missing(txn, table, stage_rows((1, march, 3), (2, march, 3)), keys)
    stored_df = warehouse.read(table, ["2025-02", "2025-03"])
    assert values(stored_df) == [
        (1, february, 1),
        (1, march, 1),
        (2, february, 2),
        (2, march, 3),
    ]


def test_upsert_rewrites_only_affected_partitions_and_date_range_read_prunes_partitions(
    warehouse, frame
):
    table = "gold.position_fact"
    ddl = "k INT, as_of_date DATE, _row_hash INT"
    warehouse.replace(
        table, frame(ddl, [(key, date(2025, 1 + key // 2, 1), 0) for key in range(6)])
    )
    february_folders = warehouse.folders(table, ["2025-02"])
    with warehouse.change() as txn:
        upsert(
            txn,
            table,
            write_segment(
                frame(ddl, [(0, date(2025, 3, 9), 1)]), warehouse.new_folder(table)
            ),
            ["k"],
        )

    assert values(warehouse.read(table), "k", "month(as_of_date)") == [
        (0, 3),
        (1, 1),
        (2, 2),
        (3, 2),
        (4, 3),
        (5, 3),
    ]
    assert warehouse.folders(table, ["2025-02"]) == february_folders
    march_df = warehouse.read(
        table, warehouse.months(table, date(2025, 3, 5), date(2025, 3, 20))
    )
    assert values(march_df, "k") == [0, 4, 5] and all(
        "=2025-03/" in file for file in march_df.inputFiles()
    )


def test_commit_replaces_pointer_on_file_system_without_overwriting_rename(
    spark, tmp_path
):
    spark.sparkContext._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.lake.link./all", tmp_path.as_uri()
    )
    viewfs_warehouse = Warehouse(spark, "viewfs://lake/all/warehouse")
    assert [
        values(viewfs_warehouse.replace(TABLE, spark.range(size))) for size in (1, 2)
    ] == [[0], [0, 1]]


@pytest.mark.parametrize("broadcast_limit", [0, merge.MAX_BROADCAST_KEYS])
def test_upsert_writes_only_changes_and_keeps_surrogate_keys(
    warehouse, frame, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(merge, "MAX_BROADCAST_KEYS", broadcast_limit)

    def upsert_batch(batch_id: int, row_hashes: dict[str, int]):
        source_df = frame("k STRING, _row_hash INT", row_hashes.items()).selectExpr(
            "*", f"{batch_id} AS made", f"{batch_id} AS changed"
        )
        with warehouse.change() as txn:
            source_segment = write_segment(source_df, warehouse.new_folder(TABLE))
            return upsert(
                txn, TABLE, source_segment, ["k"], preserve=["made"], surrogate="id"
            )

    upsert_batch(1, {"kept": 1, "same": 1, "other": 1})
    initial_ids = dict(values(warehouse.read(TABLE), "k", "id"))
    result = upsert_batch(2, {"same": 1, "other": 2, "new": 1})

    assert (result.inserted.row_count, result.updated.row_count) == (1, 1)
    assert values(result.actions) == [
        ("new", "INSERT"),
        ("other", "UPDATE"),
        ("same", "UNCHANGED"),
    ]
    df = warehouse.read(TABLE)
    assert values(df, "k", "made", "changed") == [
        ("kept", 1, 1),
        ("new", 2, 2),
        ("other", 1, 2),
        ("same", 1, 1),
    ]
    ids = dict(values(df, "k", "id"))
    assert (
        ids.pop("new") > max(initial_ids.values())
        and ids == initial_ids
        and min(ids.values()) > 0
    )

    folders = warehouse.folders(TABLE)
    upsert_batch(3, {"same": 1, "other": 2, "new": 1})
    assert warehouse.folders(TABLE) == folders


def test_append_skips_existing_keys_and_assigns_increasing_surrogate_keys(
    warehouse, frame
):
    for rows in ([(1, "first"), (2, "first")], [(2, "second"), (3, "second")]):
        with warehouse.change() as txn:
            append(
                txn,
                TABLE,
                find_missing_rows(
                    warehouse, TABLE, frame("k INT, v STRING", rows), ["k"]
                ),
                "id",
            )
            append_missing(
                txn,
                OTHER,
                write_segment(
                    frame("k INT, v STRING", rows), warehouse.new_folder(OTHER)
                ),
                ["k"],
            )
    expected = [(1, "first"), (2, "first"), (3, "second")]
    assert (
        values(warehouse.read(TABLE), "k", "v")
        == values(warehouse.read(OTHER))
        == expected
    )
    assert values(warehouse.read(TABLE), "max_by(k, id)", "count(DISTINCT id)") == [
        (3, 3)
    ]


def test_run_log_returns_latest_state_per_run(warehouse):
    log = RunLog(warehouse)
    assert values(log.read()) == []
    with log.run("JOB", TABLE, "MERGE") as run:
        assert values(log.read(), "status", "end_time") == [("RUNNING", None)]
        run.rows_read = 3
    with pytest.raises(ValueError, match="no good"), log.run("JOB", OTHER, "MERGE"):
        raise ValueError("no good\nat all")
    assert values(
        log.read(), "status", "rows_read", "error_message", "end_time >= start_time"
    ) == [
        ("FAILED", None, "no good\nat all", True),
        ("SUCCEEDED", 3, None, True),
    ]

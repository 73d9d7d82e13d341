"""Tests for read and write amplification when loading a small batch into a large warehouse."""

import random
from datetime import date
from itertools import permutations
from pathlib import Path

import pytest

from fundmill.files.scratch import materialize
from fundmill.files.segment import write_segment
from fundmill.plans import gold, silver
from fundmill.plans.load import Load
from fundmill.sources.raw import batch_condition
from fundmill.sources.retention import raw_retention_sweep
from fundmill.sources.schemas import ASSETS
from fundmill.warehouse import id_filters, layout, merge
from fundmill.warehouse.id_filters import index_ids
from fundmill.warehouse.layout import (
    MAX_FOLDERS_PER_PARTITION,
    archive_table_name,
    bucket_count,
    select_folders_to_compact,
    last_seen_table_name,
)
from fundmill.warehouse.merge import (
    CHANGED_AND_NOT_STALE,
    find_candidate_folders,
    upsert,
)
from fundmill.warehouse.runlog import RunLog
from fundmill.warehouse.store import StagingWarehouse, Warehouse
from tests.comparing import values
from tests.deliveries import MASTER_RECORDS, asset, security, team, transaction

TABLE = "silver.things"
TRADES = silver.TRANSACTION.name
TRADE_ID = silver.TRANSACTION.key


def corrupt_folders(folders):
    """Corrupt the Parquet files in the given folders so that any job reading them fails."""
    for folder in folders:
        for file in Path(folder).rglob("*.parquet"):
            file.write_bytes(b"made-up damage")


@pytest.fixture
def deliver(warehouse, frame, monkeypatch):
    """Return a function that upserts keys and row hashes as of a given day. Tables are bucketed at four or more rows."""
    monkeypatch.setattr(layout, "_ROWS_PER_FOLDER_OPENED", 1)

    def upsert_batch(day: int, hashes_by_key: dict[int, int], table: str = TABLE):
        df = frame("k INT, _row_hash INT", hashes_by_key.items()).selectExpr(
            "*", f"{day} AS _last_seen"
        )
        with warehouse.change() as change:
            upsert(
                change,
                table,
                write_segment(df, warehouse.new_folder(table)),
                ["k"],
                update_when=CHANGED_AND_NOT_STALE,
            )

    return upsert_batch


def test_bucket_count_scales_with_square_root_of_row_count():
    assert [
        bucket_count(row_count) for row_count in (0, 1023, 1024, 5000, 10**6, 10**9)
    ] == [1, 1, 2, 4, 32, 1024]


def test_redelivery_rewrites_no_rows_and_update_rewrites_one_bucket(
    spark, raw, warehouse
):
    raw.deliver("2025-01-01", *map(asset, range(4200)))
    raw.deliver("2025-01-02", asset(7))
    raw.deliver("2025-01-03", asset(7, asset_name="Renamed"))
    load = Load.between(spark, raw.path, warehouse.root)
    tables = [silver.ASSET, gold.ASSET]
    load.run(tables, batch_condition("2025-01-01"))
    before = {table: warehouse.contents(table.name) for table in tables}

    load.run(tables, batch_condition("2025-01-02"))
    assert {table: warehouse.contents(table.name) for table in tables} == before
    assert warehouse.read(last_seen_table_name(silver.ASSET.name)).columns == [
        silver.ASSET.key,
        "_last_seen",
    ]
    assert warehouse.size(last_seen_table_name(silver.ASSET.name)) == 1

    load.run(tables, batch_condition("2025-01-03"))
    for table in tables:
        assert (
            len(before[table]) == 4
            and len(before[table].keys() - warehouse.contents(table.name).keys()) == 1
        )
        assert values(
            warehouse.read(table.name), "count(1)", "count_if(asset_name = 'Renamed')"
        ) == [(4200, 1)]


def test_key_lookup_scans_only_matching_bucket(warehouse, deliver):
    deliver(1, dict.fromkeys(range(64), 0))
    (bucket,) = values(
        warehouse.read(TABLE).where("k = 5"), warehouse.layout(TABLE).partition
    )
    corrupt_folders(
        set(warehouse.folders(TABLE)) - set(warehouse.folders(TABLE, [bucket]))
    )
    deliver(2, {5: 1})
    assert values(warehouse.read(TABLE, [bucket]).where("_row_hash = 1"), "k") == [5]


def test_upsert_keeps_latest_record_in_any_batch_order_across_rebucketing(
    warehouse, deliver
):
    batches_by_day = {
        1: dict.fromkeys(range(4), 0),
        2: {0: 9, 4: 9},
        3: dict.fromkeys(range(70), 0),
    }
    for index, order in enumerate(permutations(batches_by_day)):
        table = f"{TABLE}_{index}"
        for day in order:
            deliver(day, batches_by_day[day], table)
        assert values(warehouse.read(table), "k", "_row_hash") == list(
            batches_by_day[3].items()
        )
        assert warehouse.buckets(table) == (["k"], 8)


def test_last_seen_table_stays_bounded_under_daily_full_loads(warehouse, deliver):
    for day in range(1, 14):
        deliver(day, {1: 0, 2: 0})
    assert warehouse.size(last_seen_table_name(TABLE)) <= 2 * MAX_FOLDERS_PER_PARTITION
    deliver(12, {1: 9})
    assert values(warehouse.read(TABLE)) == [(1, 0, 1), (2, 0, 1)]


def test_compaction_bounds_folder_count_without_rewriting_large_folder(
    spark, warehouse
):
    warehouse.replace(TABLE, spark.range(1000))
    (large_folder,) = warehouse.folders(TABLE)
    for row_id in range(1000, 1050):
        with warehouse.change() as change:
            change.append(TABLE, spark.range(row_id, row_id + 1, 1, 1))
        assert len(warehouse.folders(TABLE)) <= MAX_FOLDERS_PER_PARTITION
    assert large_folder in warehouse.folders(TABLE) and values(
        warehouse.read(TABLE)
    ) == list(range(1050))


def test_compaction_write_amplification_is_bounded_over_ten_years_of_daily_appends():
    rng = random.Random(1)
    folder_sizes = {}
    rows_appended = 0
    rows_rewritten = 0
    for day in range(3650):
        folder_sizes[f"day {day}"] = row_count = rng.randint(1, 2000)
        rows_appended += row_count
        if to_compact := select_folders_to_compact(folder_sizes):
            folder_sizes[f"merged {day}"] = row_count = sum(
                folder_sizes.pop(folder) for folder in to_compact
            )
            rows_rewritten += row_count
        assert len(folder_sizes) <= MAX_FOLDERS_PER_PARTITION
    assert rows_rewritten < 15 * rows_appended


@pytest.mark.parametrize("named_ids", [0, 1000])
def test_id_filters_match_all_stored_ids_with_few_false_positives(
    spark, warehouse, monkeypatch, named_ids
):
    monkeypatch.setattr(id_filters, "_MAX_NAMED_IDS", named_ids)

    def make_trades(*id_range):
        # Skew the data so that about 90% of the rows fall in January.
        date_expr = "add_months(DATE '2025-01-01', int(if(id % 10 = 0, id % 110 / 10, 0))) AS as_of_date"
        return spark.range(*id_range).selectExpr(
            f"concat('T', id) AS {TRADE_ID}", date_expr
        )

    def find_candidate_months(df):
        folders = find_candidate_folders(
            warehouse, TRADES, materialize(df, "probe"), [TRADE_ID]
        )
        return sorted(folder.part for folder in folders.values())

    warehouse.replace(TRADES, make_trades(20_000))
    assert len(find_candidate_months(make_trades(1))) == 11
    index_ids(warehouse, TRADES)
    assert find_candidate_months(make_trades(20_000, 21_000)) == []
    assert find_candidate_months(make_trades(1, 20_000, 20)) == ["2025-01"]
    assert find_candidate_months(make_trades(19_930, 19_931)) == ["2025-03"]

    with warehouse.change() as change:
        change.append(TRADES, make_trades(30_001, 30_002))
    index_ids(warehouse, TRADES)
    assert find_candidate_months(make_trades(30_001, 30_002)) == ["2025-01"]


def test_id_filters_are_compacted_without_losing_ids(spark, warehouse, monkeypatch):
    def make_trades(*id_range):
        date_expr = "make_date(2000 + id, 1, 1) AS as_of_date"
        return spark.range(*id_range, 1, 1).selectExpr(
            f"concat('T', id) AS {TRADE_ID}", date_expr
        )

    monkeypatch.setattr(id_filters, "MIN_FILTERED_ROWS", 1)
    for day in range(12):
        with warehouse.change() as change:
            change.append(TRADES, make_trades(day, day + 1))
        index_ids(warehouse, TRADES)
    assert (
        len(warehouse.mark(id_filters._filter_mark_name(TRADES)))
        <= MAX_FOLDERS_PER_PARTITION
    )
    assert (
        len(
            find_candidate_folders(
                warehouse, TRADES, materialize(make_trades(3, 20), "probe"), [TRADE_ID]
            )
        )
        == 9
    )


@pytest.mark.parametrize("broadcast_limit", [0, merge.MAX_BROADCAST_KEYS])
def test_new_and_corrected_transactions_skip_unaffected_partitions(
    spark, raw, warehouse, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(merge, "MAX_BROADCAST_KEYS", broadcast_limit)
    raw.deliver(
        "2025-04-01",
        *MASTER_RECORDS,
        *(transaction(n, as_of_date=f"2025-0{1 + n % 3}-01") for n in range(1500)),
    )
    raw.deliver(
        "2025-04-02",
        transaction("new", as_of_date="2025-04-02"),
        transaction(2, "5", as_of_date="2025-04-01"),
    )
    load = Load.between(spark, raw.path, warehouse.root)
    tables = [silver.TRANSACTION, gold.TRANSACTION, gold.POSITION]
    load.run(tables, batch_condition("2025-04-01"))
    for table in (*(table.name for table in tables), gold.POSITION.bridge):
        corrupt_folders(warehouse.folders(table, ["2025-01", "2025-02"]))

    runs = [
        result.run
        for result in load.run(tables, batch_condition("2025-04-02")).values()
    ]
    assert [(run.rows_inserted, run.rows_updated) for run in runs] == [
        (1, 1),
        (1, 0),
        (1, 0),
    ]
    assert values(
        warehouse.read(TRADES, ["2025-03", "2025-04"]),
        "count(1)",
        "sum(transaction_amount_usd)",
    ) == [(501, 50_005)]


def test_security_upsert_without_team_change_does_not_scan_allocations(
    spark, raw, warehouse
):
    raw.deliver("2025-04-01", *MASTER_RECORDS, transaction(1))
    raw.deliver("2025-04-02", security(1, security_name="Renamed"), security(2))
    load = Load.between(spark, raw.path, warehouse.root)
    load.run([silver.SECURITY, gold.POSITION], batch_condition("2025-04-01"))
    corrupt_folders(warehouse.folders(gold.POSITION.bridge))
    run = load.run(
        [silver.SECURITY, gold.SECURITY, gold.POSITION], batch_condition("2025-04-02")
    )[gold.SECURITY].run
    assert (run.rows_inserted, run.rows_updated) == (1, 1)


def test_security_team_change_scans_only_affected_allocation_partitions(
    spark, raw, warehouse, monkeypatch
):
    monkeypatch.setattr(id_filters, "MIN_FILTERED_ROWS", 1)
    trades = (
        transaction(n, of_security=n, as_of_date=f"2025-0{n}-01") for n in (1, 2, 3)
    )
    raw.deliver(
        "2025-05-01", *MASTER_RECORDS, team(2), security(2), security(3), *trades
    )
    raw.deliver(
        "2025-05-02",
        security(1, of_team=2),
        transaction(4, of_security=2, as_of_date="2025-04-01"),
    )
    raw.deliver("2025-05-03", security(2, of_team=2))
    load = Load.between(spark, raw.path, warehouse.root)
    bridge = gold.POSITION.bridge
    tables = [silver.SECURITY, gold.SECURITY, gold.POSITION]
    for batch in ("2025-05-01", "2025-05-02"):
        load.run(
            [*tables, silver.TRANSACTION, gold.TRANSACTION], batch_condition(batch)
        )
    corrupt_folders(warehouse.folders(bridge, ["2025-03"]))

    load.run(tables, batch_condition("2025-05-03"))
    allocations = warehouse.read(bridge, ["2025-01", "2025-02", "2025-04"])
    assert values(allocations, "month(as_of_date)", *gold.TEAM.keys) == [
        (1, "IT-2"),
        (2, "IT-2"),
        (4, "IT-2"),
    ]


def test_staged_changes_are_isolated_until_released(spark, warehouse):
    warehouse.replace(TABLE, spark.range(1))
    staging = StagingWarehouse(warehouse)
    with staging.change() as change:
        change.append(TABLE, spark.range(1, 2))
        change.marks["progress"] = 1
    warehouse.replace("silver.others", spark.range(1))
    assert (
        values(staging.read(TABLE)),
        values(warehouse.read(TABLE)),
        warehouse.mark("progress"),
    ) == ([0, 1], [0], None)

    staging.release()
    reopened = Warehouse(spark, warehouse.root)
    assert (
        values(reopened.read(TABLE)),
        reopened.mark("progress"),
        len(reopened.tables()),
    ) == ([0, 1], 1, 2)


def test_run_log_reads_only_files_for_its_load_id(warehouse):
    for load_id in ("monday", "a/b*", None):
        with RunLog(warehouse, load_id).run("JOB", TABLE, "MERGE"):
            pass
    runs_df = RunLog(warehouse, "a/b*").read_own()
    assert (
        values(runs_df, "load_id"),
        len(runs_df.inputFiles()),
        RunLog(warehouse).read().count(),
    ) == (["a/b*"], 2, 3)
    assert values(RunLog(warehouse, "never").read_own()) == []


@pytest.mark.parametrize("in_place", [False, True])
def test_incremental_retention_sweeps_match_single_sweep(
    spark, raw, warehouse, tmp_path, in_place
):
    for month in range(1, 10):
        raw.deliver(f"2025-0{month}-01", asset(month))
    baseline = Warehouse(spark, str(tmp_path / "once"))
    raw_retention_sweep(spark, raw.path, baseline.root, date(2025, 10, 1))
    raw_retention_sweep(spark, raw.path, warehouse.root, date(2025, 5, 1))
    raw_retention_sweep(
        spark,
        warehouse.root if in_place else raw.path,
        warehouse.root,
        date(2025, 10, 1),
    )
    for table, months in {
        ASSETS.bronze_name: [9],
        archive_table_name(ASSETS.bronze_name): [5, 6, 7, 8],
    }.items():
        assert [
            values(store.read(table), "month(_ingested_at)")
            for store in (baseline, warehouse)
        ] == [months] * 2

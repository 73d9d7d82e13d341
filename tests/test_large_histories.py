"""Tests for the shuffle, materialization and sort behavior of bulk loads. All records are synthetic."""

import time
from datetime import date

import pytest

from fundmill.files import segment
from fundmill.files.scratch import materialize
from fundmill.marts.lineage import transaction_lineage
from fundmill.operators import conform, joins
from fundmill.plans import gold, silver
from fundmill.plans.corrections import transaction_fact_corrections
from fundmill.plans.load import Load
from fundmill.plans.load_jobs import (
    gold_load_all,
    position_summary_load,
    silver_load_all,
)
from fundmill.plans.watermark import silver_incremental_load
from fundmill.sources.raw import batch_condition
from fundmill.warehouse.id_filters import build_id_filter
from fundmill.warehouse.merge import upsert
from tests.comparing import values
from tests.deliveries import MASTER_RECORDS, portfolio, security, transaction

SILVER_TRANSACTION = silver.TRANSACTION
POSITION_PIPELINE = [SILVER_TRANSACTION, gold.TRANSACTION, gold.POSITION]
MAX_PARTITION_BYTES_CONF = "spark.sql.files.maxPartitionBytes"
MAX_FILE_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"


@pytest.fixture
def history(spark, raw, warehouse, monkeypatch) -> Load:
    """Return a load over two batches above the bulk threshold. The second corrects one transaction and adds ten."""
    monkeypatch.setattr(joins, "BULK_ROWS", 5)
    raw.deliver(
        "2025-04-01",
        *MASTER_RECORDS,
        *(transaction(n, as_of_date=f"2025-0{1 + n % 3}-01") for n in range(30)),
    )
    new_records = (
        transaction(n, as_of_date=f"2025-07-{n - 20}") for n in range(30, 40)
    )
    raw.deliver(
        "2025-08-01", transaction(0, "5", as_of_date="2025-01-01"), *new_records
    )
    return Load.between(spark, raw.path, warehouse.root)


@pytest.fixture
def ranked(monkeypatch) -> list[str]:
    """Capture the IDs of raw transactions whose full rows are shuffled to find the latest record per key."""
    ids = []
    original_latest_records = conform.latest_records

    def spy_latest_records(table, records, *args):
        ids.extend(
            values(records, "transaction_id") if table is SILVER_TRANSACTION else ()
        )
        return original_latest_records(table, records, *args)

    monkeypatch.setattr(conform, "latest_records", spy_latest_records)
    return ids


def get_partition_shuffles(moved, table: str) -> list[set[str]]:
    """Return the shuffles by partition in writes to a table, excluding those of rows an upsert had to compare."""
    shuffles = moved("Exchange", f"warehouse/{table.replace('.', '/')}/")
    return [
        columns
        for columns in shuffles
        if segment.PART_COLUMN in columns and "_home" not in columns
    ]


def test_bulk_load_writes_month_partitions_without_shuffle(history, warehouse, moved):
    history.run([SILVER_TRANSACTION], batch_condition("2025-04-01"))
    assert not get_partition_shuffles(moved, SILVER_TRANSACTION.name)
    for month in ("2025-01", "2025-02", "2025-03"):
        assert (
            values(
                warehouse.read(SILVER_TRANSACTION.name, [month]), "string(as_of_date)"
            )
            == [f"{month}-01"] * 10
        )


def test_partitioned_write_sorts_large_file_in_multiple_tasks(spark, tmp_path):
    session = spark.newSession()
    source_path = str(tmp_path / "source")
    session.conf.set("spark.sql.files.minPartitionNum", 1)
    session.conf.set(MAX_PARTITION_BYTES_CONF, "1GB")
    noise_exprs = (f"xxhash64(id, {n}) AS noise_{n}" for n in range(10))
    source = segment.write_segment(
        session.range(0, 400_000, 1, 1).selectExpr(*noise_exprs, "'a' AS _part"),
        source_path,
    )
    df = source.read().selectExpr("spark_partition_id() AS task", "'b' AS _part")
    written = segment.write_segment(
        df, str(tmp_path / "copy"), tasks="size(collect_set(task))"
    )
    assert (written.row_count, written.metrics["tasks"]) == (400_000, 2)
    assert session.conf.get(MAX_PARTITION_BYTES_CONF) == "1GB"
    assert session.conf.get("spark.sql.files.openCostInBytes", None) is None


def test_bulk_changes_load_into_gold_without_intermediate_copy(
    history, warehouse, moved
):
    history.run([SILVER_TRANSACTION, gold.TRANSACTION], batch_condition("2025-04-01"))
    history.run([SILVER_TRANSACTION], batch_condition("2025-08-01"))
    copies_before = len(moved(r"ColumnarToRow.*", "/referring-"))
    run = history.run([gold.TRANSACTION])[gold.TRANSACTION].run
    assert (run.rows_read, run.rows_inserted) == (11, 10)
    assert values(
        warehouse.read(gold.TRANSACTION.name), "sum(transaction_amount_usd)"
    ) == [4000]
    assert len(moved(r"ColumnarToRow.*", "/referring-")) == copies_before


def test_upsert_repartitions_only_dated_rows_that_may_already_exist(
    spark, warehouse, moved, monkeypatch
):
    monkeypatch.setattr(joins, "BULK_ROWS", 5)
    for start, amount in ((0, 1), (9, 2)):
        df = spark.range(start, start + 10).selectExpr(
            "id", "DATE '2025-01-01' AS as_of_date", f"{amount} AS amount"
        )
        with warehouse.change() as change:
            upsert(
                change,
                gold.POSITION.name,
                materialize(df, "offered"),
                ["id"],
                update_when="true",
            )
    assert values(
        warehouse.read(gold.POSITION.name, ["2025-01"]), "count(1)", "sum(amount)"
    ) == [(19, 29)]
    assert (
        sum(
            segment.PART_COLUMN in columns
            for columns in moved("Exchange")
            if "_route" in columns
        )
        == 1
    )


def test_bulk_corrections_do_not_repartition_new_transactions(
    spark, history, raw, warehouse, moved
):
    entries_df = transaction_fact_corrections(spark, raw.path, warehouse.root)
    expected = [("REBOOKING", 5, 905), ("REVERSAL", -100, 905)]
    assert (
        values(entries_df, "entry_type", "transaction_amount_usd", "position_usd")
        == expected
    )
    assert not get_partition_shuffles(moved, SILVER_TRANSACTION.name)


def test_allocating_new_positions_prunes_amount_columns(history, warehouse, moved):
    for batch in ("2025-04-01", "2025-08-01"):
        history.run(POSITION_PIPELINE, batch_condition(batch))
    allocated = values(
        warehouse.read(gold.POSITION.bridge), "sum(allocation_pct)", "max(as_of_date)"
    )
    assert allocated == [(13, date(2025, 7, 19))]
    copies = [
        columns
        for columns in moved(r"ColumnarToRow.*", "/referring-")
        if "position_fact_key" in columns
    ]
    assert copies and not any(
        columns.intersection(silver.AMOUNT_COLUMNS) for columns in copies
    )


def test_bulk_positions_are_shuffled_once(history, warehouse, moved):
    history.run(POSITION_PIPELINE)
    assert len(moved("Exchange", "gold/position_fact/")) == 1
    assert values(
        warehouse.read(gold.POSITION.name, ["2025-01"]), "transaction_amount_usd"
    ) == [905]
    assert values(
        warehouse.read(gold.POSITION.name), "count(DISTINCT position_fact_key)"
    ) == [13]


def test_id_filter_does_not_shuffle_columns_derivable_from_hash(spark, moved):
    assert (
        materialize(
            build_id_filter(spark.range(1000), "id", "'2025-01'", 4), "filter"
        ).row_count
        == 4
    )
    assert moved("Exchange") == [{"id_hash", "stretch"}]


def test_bulk_position_summary_does_not_repartition_positions(
    spark, history, raw, warehouse, moved
):
    initial_df, rebuilt_df = (
        position_summary_load(spark, raw.path, warehouse.root) for _ in range(2)
    )
    assert values(initial_df, "count(1)", "sum(transaction_amount_usd)") == [(13, 3905)]
    assert values(rebuilt_df) == values(initial_df)
    assert not get_partition_shuffles(moved, gold.POSITION.name)


def test_bulk_gold_load_does_not_repartition_dated_tables(
    spark, history, raw, warehouse, moved
):
    rows_written = dict(
        values(
            gold_load_all(spark, raw.path, warehouse.root), "table_name", "rows_written"
        )
    )
    dated_tables = [gold.TRANSACTION.name, gold.POSITION.name, gold.POSITION.bridge]
    assert [rows_written[table] for table in dated_tables] == [40, 13, 13]
    assert not any(get_partition_shuffles(moved, table) for table in dated_tables)


def test_bulk_lineage_does_not_repartition_transactions(
    spark, history, raw, warehouse, moved
):
    lineage_df = transaction_lineage(spark, raw.path, warehouse.root)
    assert values(lineage_df, "count(_batch_id)", "sum(delivery_count)") == [(40, 41)]
    assert not get_partition_shuffles(moved, SILVER_TRANSACTION.name)


def test_bulk_silver_load_does_not_repartition_transactions(
    spark, history, raw, warehouse, moved
):
    report = silver_load_all(spark, raw.path, warehouse.root).where(
        f"table_name = '{SILVER_TRANSACTION.name}'"
    )
    assert values(report, "rows_raw", "rows_read", "rows_loaded") == [(41, 40, 40)]
    assert not get_partition_shuffles(moved, SILVER_TRANSACTION.name)


def test_bulk_backlog_above_high_water_mark_is_not_repartitioned(
    spark, history, raw, warehouse, moved
):
    report = silver_incremental_load(spark, raw.path, warehouse.root).where(
        f"table_name = '{SILVER_TRANSACTION.name}'"
    )
    assert values(report, "rows_read", "rows_inserted") == [(40, 40)]
    assert not get_partition_shuffles(moved, SILVER_TRANSACTION.name)


def test_partitioned_write_caps_codegen_method_size_at_jit_limit(
    spark, tmp_path, monkeypatch
):
    df = spark.range(3).selectExpr("id", "'a' AS _part")
    conf_key = "spark.sql.codegen.hugeMethodLimit"
    limits = []
    original_parquet = type(df.write).parquet

    def spy_parquet(writer, path):
        limits.append(spark.conf.get(conf_key))
        original_parquet(writer, path)

    monkeypatch.setattr(type(df.write), "parquet", spy_parquet)
    assert segment.write_segment(df, str(tmp_path / "parts")).row_count == 3
    assert limits == ["8000"] and spark.conf.get(conf_key, None) is None


def test_full_history_is_compared_with_facts_without_intermediate_copy(
    spark, history, raw, warehouse, moved
):
    entries_df = materialize(
        transaction_fact_corrections(spark, raw.path, warehouse.root), "entries"
    ).read()
    assert values(entries_df, "entry_type", "position_usd") == [
        ("REBOOKING", 905),
        ("REVERSAL", 905),
    ]
    assert not moved(r"ColumnarToRow.*", "/digests-")
    assert {"_wanted"} in moved("BroadcastExchange", "/entries-")


def test_allocations_to_many_securities_are_shuffled_once(
    spark, history, raw, warehouse, moved, monkeypatch
):
    monkeypatch.setattr("fundmill.warehouse.merge.MAX_BROADCAST_KEYS", 0)
    positions_df = position_summary_load(spark, raw.path, warehouse.root)
    assert values(
        positions_df, "sum(allocation_pct)", "sum(transaction_amount_usd)"
    ) == [(13, 3905)]
    assert warehouse.read(gold.POSITION.bridge, ["2025-07"]).count() == 10
    assert not get_partition_shuffles(moved, gold.POSITION.bridge)
    assert not moved("BroadcastExchange", "gold/position_team_bridge/")


def test_bulk_facts_with_large_dimensions_are_shuffled_once(
    spark, history, raw, warehouse, moved, monkeypatch
):
    monkeypatch.setattr("fundmill.warehouse.merge.MAX_BROADCAST_KEYS", 0)
    gold_load_all(spark, raw.path, warehouse.root)
    assert (
        sum("order_id" in columns for columns in moved("Exchange", "warehouse/gold/"))
        == 1
    )
    january_df = warehouse.read(gold.TRANSACTION.name, ["2025-01"])
    assert values(january_df, "count(security_key)", "sum(transaction_amount_usd)") == [
        (10, 905)
    ]
    assert values(
        warehouse.read(gold.TRANSACTION.name),
        f"count(DISTINCT {gold.TRANSACTION.surrogate})",
    ) == [40]


def test_bulk_lineage_matches_non_bulk_lineage_after_raw_purge(
    spark, history, raw, tmp_path, moved, monkeypatch
):
    history.run([SILVER_TRANSACTION, gold.TRANSACTION], batch_condition("2025-04-01"))
    raw.deliver(
        "2025-09-01", transaction(1, "6"), transaction(2, "7"), transaction("2 ", "8")
    )
    purge_condition = (
        "_batch_id = '2025-04-01' AND transaction_id IN ('T0', 'T2', 'T3')"
    )
    retained_df = history.raw.read(SILVER_TRANSACTION.source).where(
        f"NOT ({purge_condition})"
    )
    retained_df.write.parquet(
        str(tmp_path / "kept" / f"{SILVER_TRANSACTION.source.name}.parquet")
    )
    paths = str(tmp_path / "kept"), history.warehouse.root

    lineage_df = materialize(transaction_lineage(spark, *paths), "traced").read()
    first_five_df = lineage_df.where("source_system_transaction_id RLIKE '^T[0-4]$'")
    assert values(
        first_five_df, "source_system_transaction_id", "_batch_id", "delivery_count"
    ) == [
        ("T0", None, 1),
        ("T1", "2025-04-01", 2),
        ("T2", None, 2),
        ("T3", None, None),
        ("T4", "2025-04-01", 1),
    ]
    assert any(
        {"source_system_transaction_id", "_source_file"} <= columns
        for columns in moved("Exchange", "/traced-")
    )
    monkeypatch.setattr(joins, "BULK_ROWS", 1000)
    assert values(lineage_df) == values(transaction_lineage(spark, *paths))


def test_bulk_inserts_into_populated_table_are_written_once(history, raw, warehouse):
    history.run([SILVER_TRANSACTION], batch_condition("2025-04-01"))
    raw.deliver(
        "2025-09-01",
        transaction(1, as_of_date="2025-02-01"),
        transaction(40, of_security=9),
    )
    result = history.run([SILVER_TRANSACTION], "_batch_id > '2025-04-01'")[
        SILVER_TRANSACTION
    ]
    run = result.run
    assert (run.rows_read, run.rows_inserted, run.rows_updated, run.rows_rejected) == (
        13,
        10,
        1,
        1,
    )
    assert values(result.actions, "action") == ["INSERT"] * 10 + ["UNCHANGED", "UPDATE"]
    assert values(
        warehouse.read(SILVER_TRANSACTION.name),
        "count(1)",
        "sum(transaction_amount_usd)",
    ) == [(40, 3905)]
    all_written_df = warehouse.read_folders(
        SILVER_TRANSACTION.name, [warehouse.folder_of(SILVER_TRANSACTION.name)]
    )
    assert all_written_df.where("as_of_date >= DATE '2025-07-01'").count() == 10


def test_rebuilt_positions_are_shuffled_once_and_reported_without_broadcast(
    spark, history, raw, warehouse, moved
):
    history.run(POSITION_PIPELINE)
    shuffles_before = len(moved("Exchange", "gold/position_fact/"))
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    position_summary_load(session, raw.path, warehouse.root)
    # One shuffle aggregates the facts; the other is for the join with the existing keys.
    assert len(moved("Exchange", "gold/position_fact/")) - shuffles_before == 2
    report = materialize(
        position_summary_load(spark, raw.path, warehouse.root, changes_only=True),
        "report",
    )
    assert values(report.read(), "count(1)", "sum(transaction_amount_usd)") == [
        (13, 3905)
    ]
    assert not moved("BroadcastExchange", "/report-")


def test_large_dimension_reuses_silver_buckets_without_shuffle(
    history, raw, warehouse, moved
):
    raw.deliver("2025-09-01", *(portfolio(number, 1) for number in range(1, 1101)))
    history.run([gold.PORTFOLIO])
    dimension = gold.PORTFOLIO.name
    assert not moved("Exchange", "gold/portfolio_dimension/")
    count_exprs = "count(DISTINCT portfolio_key)", "count(portfolio_group_key)"
    assert values(warehouse.read(dimension), *count_exprs) == [(1100, 1100)]
    for bucket in ("0-of-2", "1-of-2"):
        assert set(
            values(
                warehouse.read(dimension, [bucket]),
                warehouse.layout(dimension).partition,
            )
        ) == {bucket}


def test_facts_with_single_large_dimension_use_one_shuffle_join(
    spark, history, raw, warehouse, moved, monkeypatch
):
    monkeypatch.setattr("fundmill.warehouse.merge.MAX_BROADCAST_KEYS", 3)
    raw.deliver(
        "2025-09-01",
        *map(security, range(2, 5)),
        security(5, of_asset=9),
        transaction(40, of_security=5),
    )
    lineage_df = transaction_lineage(spark, raw.path, warehouse.root)
    assert values(lineage_df, "count(_batch_id)", "sum(delivery_count)") == [(40, 41)]
    assert values(
        warehouse.read(f"waiting.{gold.TRANSACTION.name}"), *gold.TRANSACTION.keys
    ) == ["T40"]
    assert len(moved("Exchange", "warehouse/gold/position_transactions_fact/")) == 2


def test_bulk_orphans_of_few_missing_parents_are_rejected_without_shuffle(
    spark, history, raw, warehouse, ranked
):
    raw.deliver(
        "2025-09-01", *(transaction(number, of_security=9) for number in range(39, 60))
    )
    report = silver_load_all(spark, raw.path, warehouse.root).where(
        f"table_name = '{SILVER_TRANSACTION.name}'"
    )
    assert values(report, "rows_read", "rows_loaded", "rows_rejected") == [(60, 39, 21)]
    assert ranked == ["T0", "T0", "T39", "T39"]


def test_backlog_with_late_arriving_security_is_retried_without_shuffle(
    spark, history, raw, warehouse, ranked
):
    def run_incremental_load():
        report = silver_incremental_load(spark, raw.path, warehouse.root).where(
            f"table_name = '{SILVER_TRANSACTION.name}'"
        )
        return values(report, "rows_inserted", "rows_rejected")

    raw.deliver(
        "2025-09-01", *(transaction(number, of_security=9) for number in range(40, 60))
    )
    assert run_incremental_load() == [(40, 20)]
    raw.deliver("2025-09-02", security(9))
    assert run_incremental_load()[0][0] == 20
    assert ranked == ["T0", "T0"]


@pytest.mark.parametrize("folder", [segment.PART_COLUMN, "_route"])
def test_partitioned_write_streams_rows_without_blocking_sort(spark, tmp_path, folder):
    session = spark.newSession()
    session.conf.unset(MAX_FILE_WRITERS_CONF)

    def yield_then_wait_for_files(batches):
        yield from batches
        deadline = time.monotonic() + 30
        while len(list(tmp_path.rglob("*.parquet"))) < 36:
            assert (
                time.monotonic() < deadline
            ), "the task writes nothing until it has read all its rows"
            time.sleep(0.1)

    df = session.range(0, 72_000, 1, 1).selectExpr(
        "id", f"concat('m', id % 36) AS {folder}"
    )
    written = segment.write_segment(
        df.mapInArrow(yield_then_wait_for_files, df.schema), str(tmp_path / "parts")
    )
    assert values(written.read(), "count(1)", "count(DISTINCT id)") == [
        (72_000, 72_000)
    ]
    assert len(list(tmp_path.rglob("*.parquet"))) == 36
    assert session.conf.get(MAX_FILE_WRITERS_CONF, None) is None


def test_backlog_with_more_months_than_file_writers_is_fully_loaded(
    spark, raw, warehouse, monkeypatch
):
    monkeypatch.setattr(joins, "BULK_ROWS", 5)
    session = spark.newSession()
    months = [f"{2019 + n // 12}-{1 + n % 12:02}" for n in range(72)]
    session.conf.unset(MAX_FILE_WRITERS_CONF)
    raw.deliver(
        "2025-04-01",
        *MASTER_RECORDS,
        *(transaction(n, as_of_date=f"{months[n % 72]}-01") for n in range(144)),
    )
    report = silver_incremental_load(session, raw.path, warehouse.root).where(
        f"table_name = '{SILVER_TRANSACTION.name}'"
    )
    assert values(report, "rows_read", "rows_inserted") == [(144, 144)]
    assert warehouse.months(SILVER_TRANSACTION.name) == set(months)
    for month in (months[0], months[-1]):
        assert (
            values(
                warehouse.read(SILVER_TRANSACTION.name, [month]), "string(as_of_date)"
            )
            == [f"{month}-01"] * 2
        )

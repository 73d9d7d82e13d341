"""Tests for the side outputs that jobs write in addition to their returned result."""

from pathlib import Path

from fundmill.marts.audit import auditor_extract
from fundmill.monitoring.runs import (
    EXECUTION_LOG,
    REJECTED_EXECUTIONS,
    SWEPT_RUN_LOG,
    execution_log_append,
    read_run_log,
    stale_run_cleanup,
)
from fundmill.securities.master import (
    CHANGE_FEED,
    MATCH_REVIEW,
    security_assembly_market_wins,
    security_change_feed,
)
from fundmill.warehouse.runlog import RunLog
from tests.comparing import assert_same_rows, values
from tests.deliveries import (
    MASTER_RECORDS,
    market_security,
    utc_timestamp,
    security,
    transaction,
)


def test_new_export_overwrites_previous_export(spark, raw, tmp_path):
    export_dir = str(tmp_path / "exports")
    raw.deliver(
        "2025-04-01", *MASTER_RECORDS, transaction(1, "0.0001"), transaction(2, "2")
    )
    auditor_extract(spark, raw.path, export_dir)
    raw.deliver(
        "2025-04-02",
        *(transaction(number, "0.0001", as_of_date="2025-04-01") for number in (1, 2))
    )
    manifest_df = auditor_extract(spark, raw.path, export_dir)

    (current_dir,) = Path(export_dir).glob("[!_]*")
    assert current_dir.name == "current"
    assert [partition.name for partition in current_dir.glob("gold.*/month=*")] == [
        "month=2025-04"
    ] * 2
    assert values(manifest_df, "row_count", "string(total_usd)") == [
        (1, "0.0002"),
        (2, "0.0002"),
    ]
    assert_same_rows(spark.read.parquet(str(current_dir / "manifest")), manifest_df)


def test_ambiguous_securities_are_written_to_review_with_all_candidates(
    spark, raw, warehouse
):
    raw.deliver(
        "2025-01-01",
        security(1, cusip="C", isin="I", ticker="ONLY-OURS"),
        security(2, isin="J"),
        market_security(1, cusip="C"),
        market_security(2, isin="I"),
        market_security(3, isin="J"),
    )
    security_assembly_market_wins(spark, raw.path, warehouse.root)
    assert values(warehouse.read(MATCH_REVIEW), "match_key", "side", "record_key") == [
        ("CUSIP", "INTERNAL", "SEC-1"),
        ("CUSIP", "MARKET", "M1"),
        ("ISIN", "INTERNAL", "SEC-1"),
        ("ISIN", "MARKET", "M2"),
    ]


def test_change_feed_contains_full_old_and_new_rows(spark, raw, warehouse):
    raw.deliver("2025-01-01", security(1, isin="I"), security(2))
    raw.deliver("2025-08-01", market_security(1, isin="I", cusip="C"), security(2))
    security_change_feed(spark, raw.path, warehouse.root)
    assert values(
        warehouse.read(CHANGE_FEED), "old_row.isin", "old_row.cusip", "new_row.cusip"
    ) == [("I", None, "C")]


def test_every_run_is_logged_or_rejected_exactly_once(spark, tables_dir, warehouse):
    first_result_df = execution_log_append(spark, tables_dir, warehouse.root)
    assert_same_rows(
        execution_log_append(spark, tables_dir, warehouse.root), first_result_df
    )
    logged, rejected = (
        values(warehouse.read(table), "run_id")
        for table in (EXECUTION_LOG, REJECTED_EXECUTIONS)
    )
    assert rejected and sorted(logged + rejected) == values(
        read_run_log(spark, tables_dir), "run_id"
    )


def test_stale_run_cleanup_marks_crashed_run_failed_once(spark, warehouse):
    crashed_run = RunLog(warehouse).run("JOB", "silver.asset", "MERGE")
    crashed_run.__enter__()
    results = [
        stale_run_cleanup(
            spark, warehouse.root, warehouse.root, now=utc_timestamp("2999-01-01")
        )
        for _ in range(2)
    ]
    assert [values(df, "status", "was_stale") for df in results] == [
        [("FAILED", True)],
        [("FAILED", False)],
    ]
    assert_same_rows(
        warehouse.read(SWEPT_RUN_LOG).drop("was_stale"), RunLog(warehouse).read()
    )


def test_stale_run_cleanup_uses_current_time_for_live_log(spark, warehouse):
    crashed_run = RunLog(warehouse).run("JOB", "silver.things", "MERGE")
    crashed_run.__enter__()
    assert values(
        stale_run_cleanup(spark, warehouse.root, minutes=-1), "status", "was_stale"
    ) == [("FAILED", True)]

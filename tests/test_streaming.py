"""Tests for streaming jobs that are stopped and restarted between out-of-order deliveries."""

import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from fundmill.commands import all_commands
from fundmill.streaming.late_securities import stream_late_security_release
from fundmill.streaming.totals import (
    DELIVERY_MONITOR,
    stream_delivery_monitor,
    stream_position_totals,
)
from tests.comparing import connect, values
from tests.deliveries import (
    MASTER_RECORDS,
    utc_timestamp,
    portfolio,
    security,
    transaction,
)

STREAMING_JOBS = {
    name: job for name, job in all_commands().items() if name.startswith("stream_")
}


def test_correction_moves_amount_to_new_group_and_removes_empty_group(
    spark, raw, warehouse
):
    def refresh_totals():
        totals_df = stream_position_totals(spark, raw.path, warehouse.root)
        return values(
            totals_df,
            "portfolio_enterprise_key",
            "transaction_type",
            "transaction_count",
            "total_usd",
        )

    raw.deliver(
        "2025-01-01",
        *MASTER_RECORDS,
        portfolio(2, 1),
        transaction(1, "10"),
        transaction(2, "-1", transaction_type="FEE")
    )
    assert refresh_totals() == [("P-1", "BUY", 1, 10), ("P-1", "FEE", 1, -1)]
    raw.deliver(
        "2025-01-02",
        transaction(1, "12", of_portfolio=2),
        transaction(2, None, transaction_type="FEE", amount_local="-1"),
    )
    assert refresh_totals() == [("P-1", "FEE", 1, None), ("P-2", "BUY", 1, 12)]


def test_held_transactions_are_released_by_ingestion_time_not_processing_order(
    spark, raw, warehouse
):
    def refresh_statuses():
        held_df = stream_late_security_release(spark, raw.path, warehouse.root)
        return values(
            held_df, "security_enterprise_key", "released_at", "resolution_status"
        )

    raw.deliver(
        "2025-01-10", transaction(1, of_security=1), transaction(2, of_security=2)
    )
    assert refresh_statuses() == [
        ("SEC-1", None, "PENDING"),
        ("SEC-2", None, "PENDING"),
    ]
    raw.deliver("2025-03-01", security(1))
    assert refresh_statuses() == [
        ("SEC-1", utc_timestamp("2025-03-01"), "REPROCESSED"),
        ("SEC-2", None, "PENDING"),
    ]
    raw.deliver("2025-02-01", security(1))
    raw.deliver("2025-01-10", security(2))
    assert refresh_statuses() == [("SEC-1", utc_timestamp("2025-02-01"), "REPROCESSED")]


def test_stream_with_trigger_interval_keeps_running_and_limits_state_partitions(
    spark, raw, warehouse
):
    def read_row_counts() -> list[int]:
        return (
            values(warehouse.read(DELIVERY_MONITOR), "row_count")
            if warehouse.has(DELIVERY_MONITOR)
            else []
        )

    def wait_for_row_count(expected: int) -> None:
        deadline = time.monotonic() + 120
        while read_row_counts() != [expected]:
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.2)

    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 5000)
    raw.deliver("2025-01-01 09:00", transaction(1))
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            stream_delivery_monitor,
            session,
            raw.path,
            warehouse.root,
            interval="200 milliseconds",
        )
        try:
            wait_for_row_count(1)
            raw.deliver("2025-01-01 08:00", transaction(2))
            wait_for_row_count(2)
        finally:
            for query in session.streams.active:
                query.processAllAvailable()
                query.stop()
    assert values(future.result(), "row_count") == [2]
    assert len(list(Path(warehouse.root).glob("_checkpoints/*/state/0/[0-9]*"))) == 8
    assert session.conf.get("spark.sql.shuffle.partitions") == "5000"

"""Tests for feed freshness SLA monitoring, using synthetic data contracts."""

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, date, datetime, timedelta

from fundmill.sources.schemas import ASSETS, ENTITIES
from fundmill.streaming.freshness import ALERTS, BREACHES, stream_freshness_breaches
from tests.comparing import values
from tests.deliveries import asset, entity, utc_timestamp, team


def register_freshness_contracts(raw, *slas):
    defaults = {"contract_status": "ACTIVE", "expiration_date": date(2999, 1, 1)}
    columns = ("raw_table", "freshness_sla_minutes", "effective_date")
    contracts = (dict(zip(columns, sla, strict=True)) for sla in slas)
    records = (
        {"contract_id": n, "contract_version": n, **defaults, **terms}
        for n, terms in enumerate(contracts)
    )
    raw.register("data_contracts", *records)


def test_late_rows_split_or_withdraw_reported_breaches_and_are_counted(
    spark, raw, warehouse
):
    def get_breaches(now):
        breaches_df = stream_freshness_breaches(
            spark, raw.path, warehouse.root, now=utc_timestamp(f"2025-01-01 {now}")
        )
        rows = values(breaches_df, "silence_start", "silence_end", "overdue_seconds")
        return [
            (f"{start:%H:%M}", end and f"{end:%H:%M}", seconds)
            for start, end, seconds in rows
        ]

    def deliver_batches(*arrival_times):
        for arrival_time in arrival_times:
            raw.deliver(
                f"2025-01-01 {arrival_time}",
                asset(1),
                asset(2, asset_type=None),
                team(1),
            )

    register_freshness_contracts(raw, (ASSETS.name, 60, date(2025, 1, 1)))
    deliver_batches("01:00", "02:00", "03:00:00.000001", "08:00")
    assert get_breaches("08:30") == [
        ("02:00", "03:00", 0),
        ("03:00", "08:00", 4 * 3600 - 1),
    ]
    assert get_breaches("10:00")[2:] == [("08:00", None, 3600)]
    deliver_batches("02:30", "05:00", "11:00")
    expected = [
        ("03:00", "05:00", 3599),
        ("05:00", "08:00", 7200),
        ("08:00", "11:00", 7200),
    ]
    assert get_breaches("11:30") == get_breaches("11:45") == expected

    alerts = values(
        warehouse.read(ALERTS), "noted_at", "silence_start", "event", "late_rows"
    )
    assert [
        (f"{noted_at:%H:%M}", f"{start:%H:%M}", *rest)
        for noted_at, start, *rest in alerts
    ] == [
        ("08:30", "02:00", "RAISED", 0),
        ("08:30", "03:00", "RAISED", 0),
        ("10:00", "08:00", "RAISED", 0),
        ("11:30", "02:00", "WITHDRAWN", 2),
        ("11:30", "03:00", "SHORTENED", 2),
        ("11:30", "05:00", "RAISED", 0),
        ("11:30", "08:00", "ENDED", 0),
    ]


def test_sla_effective_on_gap_start_date_applies_even_if_zero(spark, raw):
    slas = (ASSETS.name, 10, date(2025, 1, 2)), (ASSETS.name, None, date(2025, 1, 3))
    register_freshness_contracts(raw, *slas, (ENTITIES.name, 0, date(2025, 1, 1)))
    for arrival_time in ("2025-01-01 23:00", "2025-01-02 23:59:59", "2025-01-05"):
        raw.deliver(arrival_time, asset(1))
    for arrival_time in ("2025-02-01 00:00:00", "2025-02-01 00:00:07"):
        raw.deliver(arrival_time, entity(1))
    breaches_df = stream_freshness_breaches(
        spark, raw.path, now=utc_timestamp("2025-02-01 00:00:07")
    )
    assert values(breaches_df, "raw_table", "contract_id", "breached_at") == [
        (ASSETS.name, 0, utc_timestamp("2025-01-03 00:09:59")),
        (ENTITIES.name, 2, utc_timestamp("2025-02-01")),
    ]


def test_running_stream_raises_breach_while_all_sources_are_idle(spark, raw, warehouse):
    def wait_for(condition):
        deadline = time.monotonic() + 120
        while not condition():
            assert time.monotonic() < deadline and not stream_future.done(), (
                stream_future.done() and stream_future.result()
            )
            time.sleep(0.2)

    register_freshness_contracts(raw, (ASSETS.name, 600, date(2020, 1, 1)))
    raw.deliver(f"{datetime.now(UTC) - timedelta(hours=1):%Y-%m-%d %H:%M:%S}", asset(1))
    warehouse.replace(
        "meta.data_contracts", spark.read.parquet(f"{raw.path}/data_contracts.parquet")
    )
    with ThreadPoolExecutor(1) as pool:
        folders = raw.path, warehouse.root, warehouse.root
        stream_future = pool.submit(
            stream_freshness_breaches, spark, *folders, interval="1 second"
        )
        try:
            wait_for(lambda: warehouse.has(BREACHES))
            assert warehouse.size(BREACHES) == 0
            contracts = warehouse.read("meta.data_contracts").drop(
                "freshness_sla_minutes"
            )
            warehouse.replace(
                "meta.data_contracts",
                contracts.selectExpr("*", "30 AS freshness_sla_minutes"),
            )
            wait_for(lambda: warehouse.size(BREACHES))
        finally:
            for query in spark.streams.active:
                query.stop()
    assert values(warehouse.read(ALERTS), "raw_table", "event", "silence_end") == [
        (ASSETS.name, "RAISED", None)
    ]

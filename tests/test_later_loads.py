"""Tests for loads into a populated warehouse: late-arriving, duplicate and corrected batches, and archiving."""

from datetime import date
from itertools import permutations

import pytest

from fundmill.plans import gold, silver
from fundmill.plans.archiving import archive_old_facts, gold_retention_sweep
from fundmill.plans.conform_jobs import conform_asset, conform_transaction
from fundmill.plans.load_jobs import full_load, position_summary_load
from fundmill.plans.tables import StoredTableProvider, open_tables
from fundmill.plans.watermark import silver_incremental_load
from fundmill.quality.closeout import close_corrected_entries, quarantine_closeout
from fundmill.quality.integrity import gold_integrity_check
from fundmill.quality.reconciliation import layer_reconciliation
from fundmill.quality.rejects import (
    quarantine_backlog,
    quarantine_replay,
    quarantine_transaction_rows,
)
from fundmill.warehouse.layout import archive_table_name
from fundmill.warehouse.quarantine import QUARANTINE
from tests.comparing import assert_same_rows, values
from tests.deliveries import (
    MASTER_RECORDS,
    asset,
    asset_ownership,
    market_security,
    utc_timestamp,
    security,
    transaction,
)


def folders_by_table(warehouse):
    return {table: warehouse.folders(table) for table in warehouse.tables()}


@pytest.mark.parametrize("order", list(permutations("123")), ids="".join)
def test_result_is_independent_of_batch_order(spark, raw, warehouse, order):
    for day, name in zip("123", "ABA", strict=True):
        raw.deliver(f"2025-01-0{day}", asset(1, asset_name=name), batch_id=day)
    for day in order:
        assets_df = conform_asset(spark, raw.path, warehouse.root, batch_id=day)
    assert values(assets_df, "asset_name") == ["A"]


def test_replayed_row_does_not_overwrite_later_unchanged_record(spark, raw, warehouse):
    raw.deliver("2025-01-01", *MASTER_RECORDS)
    for day, record in zip(
        "123",
        [transaction(1), transaction(1, "999", of_security=2), transaction(1)],
        strict=True,
    ):
        raw.deliver(f"2025-01-0{day}", record, batch_id=day)
        conform_transaction(spark, raw.path, warehouse.root, batch_id=day)
    raw.deliver("2025-01-04", security(2))
    quarantine_replay(spark, raw.path, warehouse.root)
    assert values(
        warehouse.read(silver.TRANSACTION.name),
        "transaction_amount_usd",
        "src_security_id",
    ) == [(100, "STM-SEC-1")]


def test_reprocessed_row_is_removed_from_quarantine_backlog(spark, raw, warehouse):
    raw.deliver("2025-01-01", *MASTER_RECORDS, transaction(1, of_security=2))
    conform_transaction(spark, raw.path, warehouse.root)
    raw.deliver("2025-01-02", security(2))
    assert values(
        conform_transaction(spark, raw.path, warehouse.root), "stm_transaction_id"
    ) == ["T1"]
    assert values(warehouse.read(QUARANTINE), "resolution_status") == ["REPROCESSED"]
    assert values(quarantine_transaction_rows(spark, raw.path, warehouse.root)) == []
    assert values(quarantine_backlog(spark, warehouse.root)) == []


def test_two_incremental_loads_equal_one_full_load(spark, raw, warehouse):
    listings = (
        market_security(2, isin="GONE"),
        market_security(3, cusip="TWICE"),
        market_security(4, cusip="TWICE"),
    )
    securities = (
        security(1, isin="LATE"),
        security(2, isin="GONE"),
        security(3, cusip="TWICE"),
    )
    raw.deliver(
        "2025-01-01",
        *MASTER_RECORDS,
        *listings,
        *securities,
        transaction(1, of_security=9),
    )
    silver_incremental_load(spark, raw.path, warehouse.root)
    raw.deliver(
        "2025-01-02",
        market_security(1, isin="LATE", cusip="C"),
        market_security(2),
        market_security(4),
        security(9),
    )
    silver_incremental_load(spark, raw.path, warehouse.root)

    incremental_tables = StoredTableProvider(warehouse)
    full_tables = open_tables(spark, raw.path)
    assert values(incremental_tables.matches(), silver.SECURITY.key, "match_status")[
        :3
    ] == [
        ("SEC-1", "MATCHED"),
        ("SEC-2", "UNMATCHED"),
        ("SEC-3", "MATCHED"),
    ]
    for table in (silver.SECURITY, silver.TRANSACTION):
        assert_same_rows(incremental_tables.silver(table), full_tables.silver(table))


def test_archived_rows_are_not_reloaded_unless_changed(spark, raw, warehouse):
    limits = [
        (silver.TRANSACTION, 9000),
        (silver.TRANSACTION, 10),
        (gold.TRANSACTION, 20),
        (gold.POSITION, 20),
    ]
    policies = (
        {"target_table": table.name, "archive_after_days": days, "is_active": True}
        for table, days in limits
    )
    raw.register(
        "retention_policies",
        *({"policy_id": number, **policy} for number, policy in enumerate(policies)),
    )
    raw.deliver(
        "2025-04-01",
        *MASTER_RECORDS,
        *(transaction(n, f"{n}00", as_of_date=f"2025-03-0{n}") for n in (1, 2, 3)),
    )
    raw.deliver(
        "2025-08-01",
        transaction(1, "101", as_of_date="2025-03-01"),
        transaction(4, "5", as_of_date="2025-03-02"),
    )
    report = gold_retention_sweep(
        spark,
        raw.path,
        warehouse.root,
        sweep_dates=[date(2025, 3, 12), date(2025, 3, 23)],
    )

    totals = {
        (stage, table, tier): usd for stage, table, tier, *_, usd in values(report)
    }
    assert {
        t: [(totals[n, t, "LIVE"], totals[n, t, "ARCHIVE"]) for n in (1, 2, 3)]
        for _, t, _ in totals
    } == {
        silver.TRANSACTION.name: [(500, 100), (None, 600), (106, 500)],
        gold.TRANSACTION.name: [(600, None), (300, 300), (305, 300)],
        gold.POSITION.name: [(600, None), (300, 300), (505, 100)],
    }
    for _ in range(2):
        archived = [
            warehouse.read(archive_table_name(table))
            for table in (gold.POSITION.name, gold.POSITION.bridge)
        ]
        assert values(
            archived[1].join(archived[0], "position_fact_key", "left"),
            "transaction_amount_usd",
        ) == [100]
        assert values(
            position_summary_load(spark, raw.path, warehouse.root),
            "transaction_amount_usd",
        ) == [100, 205, 300]
    first, second = (
        values(archive_old_facts(spark, warehouse.root, date(2025, 3, 23), raw.path))
        for _ in range(2)
    )
    assert first == second


def test_corrected_entries_are_resolved_and_later_purged(spark, raw, warehouse):
    raw.deliver(
        "2025-01-01",
        *(asset(n, asset_type="") for n in (1, 2, 3)),
        asset(4, asset_id="?"),
        asset(5),
    )
    raw.deliver(
        "2025-10-01 23:59:59", asset(1), asset(4, asset_id="?"), asset(5, asset_type="")
    )
    raw.deliver("2025-10-02", asset(2))
    outcomes_df = quarantine_closeout(spark, raw.path, warehouse.root)
    assert values(
        outcomes_df,
        "resolution_status",
        "resolved_by_record_id",
        "resolved_at",
        "purged",
    ) == [
        *[("PENDING", None, None, False)] * 4,
        ("RESOLVED", "r0013", utc_timestamp("2025-10-01 23:59:59"), True),
        ("RESOLVED", "r0017", utc_timestamp("2025-10-02"), False),
    ]
    folders_before = folders_by_table(warehouse)
    assert_same_rows(
        close_corrected_entries(spark, warehouse.root, date(2025, 12, 31)),
        outcomes_df.where("NOT purged"),
    )
    assert folders_by_table(warehouse) == folders_before


def test_duplicate_bridge_rows_and_missing_fact_are_reported(spark, raw, warehouse):
    raw.deliver(
        "2025-04-01",
        *MASTER_RECORDS,
        asset_ownership(1, 1, "1"),
        transaction(1),
        transaction(2, "5"),
        transaction(3, "?"),
    )
    full_load(spark, raw.path, warehouse.root)
    for bridge in (gold.ASSET_OWNERSHIP.name, gold.POSITION.bridge):
        warehouse.replace(bridge, warehouse.read(bridge).union(warehouse.read(bridge)))
    warehouse.replace(
        gold.TRANSACTION.name,
        warehouse.read(gold.TRANSACTION.name).where("transaction_amount_usd > 5"),
    )

    failed_df = gold_integrity_check(spark, raw.path, warehouse.root).where(
        "outcome <> 'PASS'"
    )
    assert values(failed_df, "table_name", "rows_failed") == [
        (gold.ASSET_OWNERSHIP.name, 2),
        (gold.POSITION.bridge, 2),
    ]
    assert values(layer_reconciliation(spark, warehouse.root, raw.path)) == [
        ("2025-03", 3, 105, 1, 0, 0, 0, 1, 100, 1, 105)
    ]

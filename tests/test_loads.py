"""Tests for successive loads: incremental batches, failures, restarts, high-water marks and retries."""

import pytest

from fundmill.plans import gold, position_load, silver, silver_load
from fundmill.plans.backfill import backfill
from fundmill.plans.conform_jobs import (
    conform_asset,
    conform_security,
    conform_transaction,
)
from fundmill.plans.load import Load
from fundmill.plans.load_jobs import (
    full_load,
    load_status,
    position_summary_load,
    transaction_daily_load,
)
from fundmill.plans.period_loads import entity_dimension_reload, flag_missed_corrections
from fundmill.plans.tables import StoredTableProvider
from fundmill.plans.watermark import high_water_mark_name, load_new_rows
from fundmill.quality.rejects import (
    quarantine_replay,
    quarantine_resolve,
    quarantine_rejects,
)
from fundmill.sources.raw import batch_condition
from fundmill.warehouse.merge import with_last_seen
from fundmill.warehouse.quarantine import QUARANTINE
from fundmill.warehouse.runlog import RunLog
from tests.comparing import assert_same_rows, values
from tests.deliveries import (
    MASTER_RECORDS,
    asset,
    asset_ownership,
    entity,
    market_security,
    price,
    security,
    transaction,
)


def fail(*_):
    raise OSError("storage went away")


def test_batch_merges_only_changed_rows_and_ignores_stale_versions(
    spark, raw, warehouse
):
    raw.deliver("2025-01-01", asset(1), asset(2), asset(3))
    raw.deliver(
        "2025-01-02",
        asset(1, asset_type=" land "),
        asset(2, asset_name="Pier"),
        asset(3, asset_name=""),
        asset(4),
    )
    initial_df = conform_asset(spark, raw.path, warehouse.root, batch_id="2025-01-01")
    for batch in ("2025-01-02", "2025-01-02", "2025-01-01"):
        conform_asset(spark, raw.path, warehouse.root, batch_id=batch)

    assert values(initial_df, "asset_name") == ["Site 1", "Site 2", "Site 3"]
    assert values(
        warehouse.read(silver.ASSET.name), "src_asset_id", "asset_name", "_batch_id"
    ) == [
        ("SAM-A-1", "Site 1", "2025-01-01"),
        ("SAM-A-2", "Pier", "2025-01-02"),
        ("SAM-A-3", "Site 3", "2025-01-01"),
        ("SAM-A-4", "Site 4", "2025-01-02"),
    ]
    runs = values(
        RunLog(warehouse).read(),
        "start_time",
        "rows_read",
        "rows_inserted",
        "rows_updated",
        "rows_rejected",
    )
    assert [counts for _, *counts in runs] == [
        [3, 3, 0, 0],
        [4, 1, 1, 1],
        [4, 0, 0, 1],
        [3, 0, 0, 0],
    ]
    assert values(warehouse.read(QUARANTINE), "failed_rule", "_batch_id") == [
        ("ASSET_NAME_NOT_EMPTY", "2025-01-02")
    ]


def test_new_market_data_updates_security_without_redelivery(spark, raw, warehouse):
    raw.deliver("2025-01-01", security(1, isin="I"))
    conform_security(spark, raw.path, warehouse.root)
    raw.deliver("2025-01-02", market_security(1, isin="I", cusip="C"))
    assert values(
        conform_security(spark, raw.path, warehouse.root), "cusip", "match_status"
    ) == [("C", "MATCHED")]


def test_all_null_key_rows_are_quarantined_and_resolutions_persist(
    spark, raw, warehouse
):
    raw.deliver(
        "2025-01-01",
        asset(1, asset_id="?"),
        asset(2, asset_id="?"),
        asset(3, asset_type=""),
    )
    load = Load.between(spark, raw.path, warehouse.root)
    quarantine_rejects(load, [silver.ASSET])
    quarantine_resolve(
        spark,
        warehouse.root,
        "failed_rule = 'NOT_NULL_EK'",
        "REJECTED",
        "Sent by mistake",
    )
    load.run([silver.ASSET])
    assert values(
        warehouse.read(QUARANTINE),
        "failed_rule",
        "resolution_status",
        "resolution_notes",
    ) == [
        ("ASSET_TYPE_NOT_EMPTY", "PENDING", None),
        *[("NOT_NULL_EK", "REJECTED", "Sent by mistake")] * 2,
    ]


def test_dimension_reload_preserves_surrogate_keys(spark, raw):
    raw.deliver("2025-01-01", entity(1), entity(2))
    raw.deliver("2025-08-01", entity(2, entity_name="Renamed"), entity(3))
    members = values(
        entity_dimension_reload(spark, raw.path),
        "entity_enterprise_key",
        "entity_key",
        "first_run_key",
    )
    (_, key_1, old_key_1), (_, key_2, old_key_2), (_, key_3, old_key_3) = members
    assert (key_1, key_2, None) == (old_key_1, old_key_2, old_key_3) and key_3 > max(
        key_1, key_2
    )


def test_ownership_treats_null_and_max_end_dates_as_equal(spark, raw, warehouse):
    raw.deliver(
        "2025-01-01",
        entity(1),
        asset(1),
        asset(2),
        asset_ownership(1, 1, "1"),
        asset_ownership(1, 2, "1"),
    )
    raw.deliver(
        "2025-01-02",
        asset_ownership(1, 1, "1", end_date="9999-12-31"),
        asset_ownership(1, 2, "1", end_date="2030-01-01"),
    )
    load = Load.between(spark, raw.path, warehouse.root)
    for batch in ("2025-01-01", "2025-01-02"):
        result = load.run(
            [silver.ASSET_STAKE, gold.ASSET_OWNERSHIP], batch_condition(batch)
        )[gold.ASSET_OWNERSHIP]
    assert values(result.actions, "asset_enterprise_key", "action") == [
        ("A-1", "UNCHANGED"),
        ("A-2", "UPDATE"),
    ]


def test_failed_load_aborts_and_resumes_on_restart(spark, raw, warehouse, monkeypatch):
    raw.deliver(
        "2025-01-01", *MASTER_RECORDS, transaction(1), transaction(2, usd="none")
    )
    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="storage went away"
    ):
        patch.setattr(silver_load, "assemble", fail)
        full_load(spark, raw.path, warehouse.root, load_id="monday")
    assert not {
        silver.SECURITY.name,
        silver.TRANSACTION.name,
        gold.SECURITY.name,
    } & set(warehouse.tables())
    assert warehouse.has(silver.MARKET_SECURITY.name)
    unsuccessful_df = RunLog(warehouse).read().where("status <> 'SUCCEEDED'")
    assert values(unsuccessful_df, "target_table", "status", "error_message") == [
        (silver.SECURITY.name, "FAILED", "storage went away")
    ]

    # Simulate a killed process, which leaves its run log entry open.
    crashed_run = RunLog(warehouse, "monday").run("JOB", gold.POSITION.name, "REBUILD")
    crashed_run.__enter__()
    row_counts = dict(
        values(full_load(spark, raw.path, warehouse.root, load_id="monday"))
    )

    assert (row_counts[gold.POSITION.name], row_counts[QUARANTINE]) == (1, 1)
    status_df = load_status(spark, warehouse.root)
    assert values(status_df, "succeeded_runs", "last_status") == [(1, "SUCCEEDED")] * 22
    assert values(status_df.where("failed_runs = 1"), "table_name") == [
        gold.POSITION.name,
        silver.SECURITY.name,
    ]


def test_facts_are_append_only_and_positions_are_replaced_atomically(
    spark, raw, warehouse, monkeypatch
):
    raw.deliver("2025-01-01", *MASTER_RECORDS, transaction(1, "100"))
    (key,) = values(
        position_summary_load(spark, raw.path, warehouse.root), "position_fact_key"
    )
    raw.deliver(
        "2025-01-02",
        transaction(1, "150"),
        transaction(2, "5"),
        transaction(3, "7", as_of_date="2020-01-01"),
    )
    transaction_daily_load(spark, raw.path, warehouse.root, batch_id="2025-01-02")
    facts = values(
        flag_missed_corrections(warehouse),
        "position_transaction_fact_key",
        "transaction_amount_usd",
        "missed_correction",
    )
    assert facts[0][1:] == (100, True) and {fact[1:] for fact in facts[1:]} == {
        (5, False),
        (7, False),
    }

    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="storage went away"
    ):
        patch.setattr(position_load, "warn_of_violations", fail)
        position_summary_load(spark, raw.path, warehouse.root)
    assert values(
        StoredTableProvider(warehouse).allocations(), "transaction_amount_usd"
    ) == [100]
    rebuilt_df = position_summary_load(spark, "not read", warehouse.root)
    assert values(
        rebuilt_df, "transaction_amount_usd", f"sign(position_fact_key - {key})"
    ) == [(7, 1), (105, 0)]


def test_high_water_mark_advances_only_after_merge_commits(
    spark, raw, warehouse, monkeypatch
):
    load = Load.between(spark, raw.path, warehouse.root)
    tables = [silver.MARKET_SECURITY, silver.PRICE]
    raw.deliver(
        "2025-01-03 08:00:00.000001", market_security(1), price(1, "2025-01-02")
    )
    load_new_rows(load, tables)
    high_water_mark = warehouse.mark(high_water_mark_name(silver.PRICE))

    raw.deliver(
        "2025-01-03 08:00:00.000002", price(1, "20250102", "11"), price(1, "2020-01-02")
    )
    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="storage went away"
    ):
        patch.setattr(silver_load, "sort_out", fail)
        load_new_rows(load, tables)
    assert warehouse.mark(high_water_mark_name(silver.PRICE)) == high_water_mark

    run = load_new_rows(load, tables)[silver.PRICE].run
    assert (run.rows_read, run.rows_inserted, run.rows_updated) == (2, 1, 1)
    assert load_new_rows(load, tables) == {}


def test_replay_recovers_rows_once_without_overwriting_newer_versions(
    spark, raw, warehouse
):
    orphans = (
        transaction(1, of_security=2),
        transaction(2, of_security=2),
        transaction(3, of_security=3),
    )
    raw.deliver("2025-01-01", *MASTER_RECORDS, *orphans)
    conform_transaction(spark, raw.path, warehouse.root)
    raw.deliver("2025-01-02", security(2), transaction(2, "200", of_security=2))
    conform_transaction(spark, raw.path, warehouse.root, batch_id="2025-01-02")

    replayed_df = quarantine_replay(spark, raw.path, warehouse.root)
    assert values(replayed_df, "resolution_status") == [
        "PENDING",
        "REPROCESSED",
        "REPROCESSED",
    ]
    assert values(warehouse.read(QUARANTINE), "resolution_status") == values(
        replayed_df, "resolution_status"
    )
    stored_df = warehouse.read(silver.TRANSACTION.name)
    assert values(stored_df, "stm_transaction_id", "transaction_amount_usd") == [
        ("T1", 100),
        ("T2", 200),
    ]

    folders_before = [warehouse.folders(table) for table in warehouse.tables()]
    assert values(
        quarantine_replay(spark, raw.path, warehouse.root), "stm_transaction_id"
    ) == ["T3"]
    assert [warehouse.folders(table) for table in warehouse.tables()] == folders_before


def test_backfill_equals_loading_batch_by_batch(spark, raw):
    batches = {
        "z": [asset(1), asset(2), asset(3, asset_type=None)],
        "a": [
            asset(1, asset_name="Pier"),
            asset(2, asset_name="Lost"),
            asset(2, asset_name=" "),
            asset(3),
        ],
        "m": [asset(1), asset(2), asset(3, asset_name="Quay"), asset(4, asset_id="?")],
    }
    incremental_load = Load.between(spark, raw.path)
    counts = []
    for number, (batch, records) in enumerate(batches.items(), start=1):
        raw.deliver(f"2025-01-0{number}", *records, batch_id=batch)
        run = incremental_load.run([silver.ASSET], batch_condition(batch))[
            silver.ASSET
        ].run
        counts.append(
            (
                batch,
                len(records),
                run.rows_read,
                run.rows_rejected,
                run.rows_inserted,
                run.rows_updated,
            )
        )

    backfill_load = Load.between(spark, raw.path)
    assert values(
        backfill(backfill_load, silver.ASSET).drop("rows_unchanged")
    ) == sorted(counts)
    for table in (silver.ASSET.name, QUARANTINE):
        audit_columns = "_run_id", "_version", "_conformed_at", "quarantined_at"
        warehouses, keys = (backfill_load.warehouse, incremental_load.warehouse), [
            silver.ASSET.key
        ]
        assert_same_rows(
            *(
                with_last_seen(wh, table, wh.read(table), keys).drop(*audit_columns)
                for wh in warehouses
            )
        )


def test_warns_with_count_of_positions_whose_allocations_do_not_sum_to_one(
    spark, raw, warehouse, monkeypatch
):
    raw.deliver(
        "2025-04-01",
        *MASTER_RECORDS,
        transaction(1),
        transaction(2),
        transaction(3, transaction_type="FEE"),
    )
    for pct in ("1.0000", "0.9995", "0.9000"):
        monkeypatch.setattr(
            gold, "WHOLE_ALLOCATION", f"CAST({pct} AS DECIMAL(5, 4)) AS allocation_pct"
        )
        position_summary_load(spark, raw.path, warehouse.root)
    runs = values(
        RunLog(warehouse).read().where("operation = 'REBUILD'"),
        "start_time",
        "rows_read",
        "note",
    )
    expected_last_runs = [
        (3, None),
        (2, "The allocations of 2 positions do not add up to 1"),
    ]
    assert [run[1:] for run in runs] == [(3, None), (2, None)] * 2 + expected_last_runs


def test_repeated_load_reuses_codegen_cache(spark, raw):
    compilation_metric = (
        spark._jvm.org.apache.spark.metrics.source.CodegenMetrics.METRIC_COMPILATION_TIME()
    )
    raw.deliver("2025-01-01", asset(1), asset(2, asset_name=""))
    Load.between(spark, raw.path).run([silver.ASSET, gold.ASSET])
    count_before = compilation_metric.getCount()
    Load.between(spark, raw.path).run([silver.ASSET, gold.ASSET])
    assert compilation_metric.getCount() == count_before

"""Tests that bulk loads match regular loads while minimizing full-row shuffles. All records are synthetic."""

from datetime import date

import pytest

from fundmill.files.scratch import materialize
from fundmill.operators import joins, sieves
from fundmill.operators.conform import (
    validate_records,
    validate_records_bulk,
    latest_records,
)
from fundmill.operators.sieves import BloomFilter, key_hash, split_by_bloom_filters
from fundmill.plans import gold, silver
from fundmill.plans.archiving import archive_old_facts
from fundmill.plans.backfill import backfill
from fundmill.plans.load import Load
from fundmill.sources.raw import batch_condition
from fundmill.warehouse import merge
from fundmill.warehouse.layout import archive_table_name, last_seen_table_name
from tests.comparing import assert_same_rows, values
from tests.deliveries import MASTER_RECORDS, security, team, transaction

SILVER_TRANSACTION = silver.TRANSACTION


@pytest.fixture
def history(spark, raw, warehouse) -> Load:
    """Return a load over two batches; the second has duplicate, corrected and invalid versions of earlier transactions."""
    raw.deliver(
        "2025-04-01",
        *MASTER_RECORDS,
        *(transaction(n, as_of_date=f"2025-0{1 + n % 3}-01") for n in range(30)),
    )
    redelivered = (
        transaction(0, as_of_date="2025-01-01"),
        transaction(1, "5"),
        transaction(2, of_security=9),
    )
    null_key_records = [transaction(0, transaction_id=None)] * 2
    orphans = transaction(50, of_portfolio=9, of_entity=9), transaction(
        51, security_id=None
    )
    raw.deliver(
        "2025-04-02",
        *redelivered,
        *null_key_records,
        *orphans,
        *map(transaction, range(30, 40)),
        transaction("39 ", "7"),
    )
    return Load.between(spark, raw.path, warehouse.root)


@pytest.fixture
def in_bulk(monkeypatch):
    monkeypatch.setattr(joins, "BULK_ROWS", 5)


@pytest.mark.parametrize(
    "max_words, most_passed", [(1 << 20, 1200), (64, 4000), (1, 10_000)]
)
def test_bloom_filter_has_no_false_negatives_at_any_size(
    spark, monkeypatch, max_words, most_passed
):
    monkeypatch.setattr(sieves, "_MAX_WORDS", max_words)
    keys_df = materialize(spark.range(0, 10_000, 10), "listed")
    matched, unmatched = map(
        values,
        split_by_bloom_filters(
            spark.range(10_000), BloomFilter(["id"], keys_df, key_hash(["id"]))
        ),
    )
    assert sorted(matched + unmatched) == list(range(10_000))
    assert set(range(0, 10_000, 10)) <= set(matched) and len(matched) <= most_passed


@pytest.mark.parametrize("within", [(), ("_batch_id",)])
def test_bulk_validation_matches_regular_validation(history, within):
    raw = history.raw.read(SILVER_TRANSACTION.source)
    parents = {
        parent: history.read_silver(parent) for parent in SILVER_TRANSACTION.parents
    }
    raw = raw.union(raw.where("transaction_id IS NULL OR transaction_id = 'T7'"))
    expected = validate_records(
        SILVER_TRANSACTION, latest_records(SILVER_TRANSACTION, raw, *within), parents
    )
    assert_same_rows(
        validate_records_bulk(SILVER_TRANSACTION, raw, parents, *within), expected
    )


def test_bulk_load_avoids_full_row_joins_with_parent_tables(history, in_bulk, moved):
    run = history.run([SILVER_TRANSACTION])[SILVER_TRANSACTION].run
    assert (run.rows_inserted, run.rows_rejected) == (39, 5)
    exchanged_columns = set().union(
        *moved("(?:Broadcast)?Exchange", "silver/position_transaction")
    )
    assert exchanged_columns and not any(
        column.startswith("_found_") for column in exchanged_columns
    )


def test_bulk_backfill_avoids_full_row_joins_with_parent_tables(
    history, in_bulk, moved
):
    counts = values(
        backfill(history, SILVER_TRANSACTION),
        "rows_inserted",
        "rows_updated",
        "rows_unchanged",
        "rows_rejected",
    )
    assert counts == [(10, 1, 1, 5), (30, 0, 0, 0)]
    exchanged_columns = set().union(
        *moved("(?:Broadcast)?Exchange", "silver/position_transaction")
    )
    assert exchanged_columns and not any(
        column.startswith("_found_") for column in exchanged_columns
    )


def test_bulk_upsert_inserts_updates_and_records_last_seen(
    history, warehouse, monkeypatch
):
    monkeypatch.setattr(joins, "BULK_ROWS", 0)
    history.run([SILVER_TRANSACTION], batch_condition("2025-04-01"))
    actions = history.run([SILVER_TRANSACTION], batch_condition("2025-04-02"))[
        SILVER_TRANSACTION
    ].actions
    assert values(actions) == [
        ("T0", "UNCHANGED"),
        ("T1", "UPDATE"),
        *((f"T{n}", "INSERT") for n in range(30, 40)),
    ]
    assert values(
        warehouse.read(SILVER_TRANSACTION.name),
        "count(1)",
        "sum(transaction_amount_usd)",
    ) == [(40, 3812)]
    assert values(warehouse.read(SILVER_TRANSACTION.name, ["2025-03"]), "count(1)") == [
        21
    ]
    assert values(
        warehouse.read(last_seen_table_name(SILVER_TRANSACTION.name)),
        SILVER_TRANSACTION.key,
    ) == ["T0"]


def test_prefilter_reduces_rows_when_keys_exceed_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(merge, "MAX_BROADCAST_KEYS", 10)
    candidates = values(
        merge.prefilter_by_keys(
            spark.range(10_000), materialize(spark.range(100), "keys"), ["id"]
        )
    )
    assert candidates[:100] == list(range(100)) and len(candidates) < 400


@pytest.mark.parametrize(
    "broadcast_limit, most_shuffles", [(merge.MAX_BROADCAST_KEYS, 1), (0, 5)]
)
def test_bulk_fact_load_resolves_surrogate_keys_with_bounded_shuffles(
    history, raw, warehouse, in_bulk, moved, monkeypatch, broadcast_limit, most_shuffles
):
    monkeypatch.setattr(merge, "MAX_BROADCAST_KEYS", broadcast_limit)
    raw.deliver(
        "2025-04-01",
        security(2, of_team=2),
        transaction(60, of_security=2),
        transaction(61, of_security=2),
    )
    tables = [
        silver.TEAM,
        silver.SECURITY,
        SILVER_TRANSACTION,
        gold.TEAM,
        gold.SECURITY,
        gold.TRANSACTION,
    ]
    history.run(tables, batch_condition("2025-04-01"))
    raw.deliver("2025-04-02", team(2), transaction(61, "3", of_security=2))
    assert (
        history.run(tables, batch_condition("2025-04-02"))[
            gold.TRANSACTION
        ].run.rows_inserted
        == 12
    )

    facts = warehouse.read(gold.TRANSACTION.name)
    for parent in gold.TRANSACTION.parents:
        facts = facts.join(
            warehouse.read(parent.name), [*parent.keys, parent.surrogate], "left_semi"
        )
    assert values(
        facts,
        f"count(DISTINCT {gold.TRANSACTION.surrogate})",
        "sum(transaction_amount_usd)",
    ) == [(42, 4010)]
    assert (
        sum("order_id" in columns for columns in moved("Exchange", "warehouse/gold/"))
        <= most_shuffles
    )


def test_archiving_does_not_shuffle(spark, history, raw, warehouse, moved):
    policy = {
        "policy_id": 1,
        "is_active": True,
        "layer": "silver",
        "retention_days": 3650,
        "archive_after_days": 30,
    }
    raw.register(
        "retention_policies", {**policy, "target_table": SILVER_TRANSACTION.name}
    )
    history.run([SILVER_TRANSACTION, gold.POSITION], batch_condition("2025-04-01"))
    archive_old_facts(spark, warehouse.root, date(2025, 3, 20), raw.path)
    assert [
        warehouse.read(table).count()
        for table in (
            SILVER_TRANSACTION.name,
            archive_table_name(SILVER_TRANSACTION.name),
        )
    ] == [10, 20]
    assert moved("Exchange", "/archive/") == []

"""Tests for correcting transactions that are already loaded into the fact table."""

from datetime import date

import pytest

from fundmill.plans import gold, position_load, silver
from fundmill.plans.corrections import CORRECTIONS, correct_facts
from fundmill.plans.load import Load
from fundmill.plans.tables import StoredTableProvider
from fundmill.sources.raw import batch_condition
from tests.comparing import values
from tests.deliveries import MASTER_RECORDS, asset, security, team, transaction

FACTS = gold.TRANSACTION.name
ID = "source_system_transaction_id"
USD = "transaction_amount_usd"
TRADING_TABLES = (silver.TRANSACTION, gold.TRANSACTION, gold.POSITION)
FEBRUARY = date(2025, 2, 3)
MARCH = date(2025, 3, 3)


def test_corrections_update_facts_positions_and_allocations_atomically(
    spark, raw, warehouse, monkeypatch
):
    def read_allocations():
        columns = (
            silver.SECURITY.key,
            "as_of_date",
            "transaction_type",
            silver.TEAM.key,
            USD,
        )
        return values(StoredTableProvider(warehouse).allocations(), *columns)

    extra_master_records = team(2), security(2, of_team=2), security(3, of_asset=9)
    original_transactions = [
        *(transaction(number) for number in (1, 2, 3, 4)),
        transaction(5, "7", transaction_type="FEE"),
    ]
    raw.deliver(
        "2025-04-01", *MASTER_RECORDS, *extra_master_records, *original_transactions
    )
    raw.deliver(
        "2025-04-02",
        *(
            transaction(1, "150"),
            transaction(2, as_of_date=str(FEBRUARY)),
            transaction(3),
        ),
        *(
            transaction(4, of_security=3),
            transaction(5, "7", of_security=2, transaction_type="FEE"),
        ),
    )
    load = Load.between(spark, raw.path, warehouse.root)
    for day in ("2025-04-01", "2025-04-02"):
        load.run(TRADING_TABLES, batch_condition(day))
    surrogate_keys = values(
        warehouse.read(FACTS), ID, gold.TRANSACTION.surrogate, "created_date"
    )
    folders_before = {table: warehouse.folders(table) for table in warehouse.tables()}

    with monkeypatch.context() as patch, pytest.raises(NameError):
        patch.delattr(position_load, "_sum_again")
        correct_facts(spark, warehouse.root)
    assert {
        table: warehouse.folders(table) for table in warehouse.tables()
    } == folders_before

    assert values(
        correct_facts(spark, warehouse.root),
        ID,
        "entry_type",
        silver.SECURITY.key,
        "as_of_date",
        USD,
    ) == [
        ("T1", "REBOOKING", "SEC-1", MARCH, 150),
        ("T1", "REVERSAL", "SEC-1", MARCH, -100),
        ("T2", "REBOOKING", "SEC-1", FEBRUARY, 100),
        ("T2", "REVERSAL", "SEC-1", MARCH, -100),
        ("T5", "REBOOKING", "SEC-2", MARCH, 7),
        ("T5", "REVERSAL", "SEC-1", MARCH, -7),
    ]
    moved_allocations = ("SEC-1", FEBRUARY, "BUY", "IT-1", 100), (
        "SEC-2",
        MARCH,
        "FEE",
        "IT-2",
        7,
    )
    assert read_allocations() == sorted(
        [*moved_allocations, ("SEC-1", MARCH, "BUY", "IT-1", 350)]
    )
    assert [
        warehouse.read(table).count()
        for table in (gold.POSITION.name, gold.POSITION.bridge)
    ] == [3, 3]

    # The correction of T4 is deferred until the asset referenced by its new security arrives.
    raw.deliver("2025-04-03", asset(9))
    load.run([silver.ASSET, gold.ASSET, gold.SECURITY], batch_condition("2025-04-03"))
    assert values(correct_facts(spark, warehouse.root), ID) == ["T4", "T4"]
    assert read_allocations() == sorted(
        [
            *moved_allocations,
            ("SEC-1", MARCH, "BUY", "IT-1", 250),
            ("SEC-3", MARCH, "BUY", "IT-1", 100),
        ]
    )
    assert (
        values(warehouse.read(FACTS), ID, gold.TRANSACTION.surrogate, "created_date")
        == surrogate_keys
    )
    assert values(warehouse.read(CORRECTIONS), f"407 + sum({USD})") == values(
        warehouse.read(FACTS), f"sum({USD})"
    )

    fact_folders = warehouse.folders(FACTS)
    assert (
        values(correct_facts(spark, warehouse.root)) == []
        and warehouse.folders(FACTS) == fact_folders
    )

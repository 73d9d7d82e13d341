"""Tests for previewing how a batch would change closed accounting periods."""

from datetime import date

from fundmill.plans import silver
from fundmill.plans.load import Load
from fundmill.quality.closed_periods import (
    closed_period_changes,
    find_closed_period_changes,
)
from fundmill.sources.raw import batch_condition
from tests.comparing import values
from tests.deliveries import MASTER_RECORDS, utc_timestamp, transaction

APRIL = date(2025, 4, 1)
TRANSACTION_TABLE = silver.TRANSACTION.name


def test_check_predicts_closed_period_changes_without_committing(spark, raw, warehouse):
    def closed_period_total():
        return values(
            warehouse.read(TRANSACTION_TABLE).where(f"as_of_date < '{APRIL}'"),
            "sum(transaction_amount_usd)",
        )[0]

    open_period = {"as_of_date": str(APRIL)}
    closed_records = map(transaction, ("amended", "out", "same", "bad", "stale"))
    raw.deliver(
        "2025-04-02",
        *MASTER_RECORDS,
        *closed_records,
        transaction("in", **open_period),
        transaction("open", **open_period),
    )
    raw.deliver("2025-04-09", transaction("stale"))
    raw.deliver(
        "2025-04-03",
        *(
            transaction("amended", "130", order_id="O1"),
            transaction("out", **open_period),
            transaction("in", "7"),
        ),
        *(
            transaction("late", "1"),
            transaction("same"),
            transaction("bad", None),
            transaction("stale", "5"),
        ),
        *(transaction("open", "2", **open_period), transaction("new", **open_period)),
    )
    load = Load.between(spark, raw.path, warehouse.root)
    for batch in ("2025-04-02", "2025-04-09"):
        load.run([silver.TRANSACTION], batch_condition(batch))
    folders_before = {table: warehouse.folders(table) for table in warehouse.tables()}
    total_before = closed_period_total()

    changes_df = find_closed_period_changes(load, batch_condition("2025-04-03"), APRIL)
    assert values(
        changes_df,
        "stm_transaction_id",
        "change_type",
        "changed_columns",
        "closed_usd_effect",
    ) == [
        ("Tamended", "AMENDED", "order_id,transaction_amount_usd", 30),
        ("Tin", "MOVED_IN", "as_of_date,transaction_amount_usd", 7),
        ("Tlate", "BACKDATED", None, 1),
        ("Tout", "MOVED_OUT", "as_of_date", -100),
    ]
    assert {
        table: warehouse.folders(table) for table in warehouse.tables()
    } == folders_before

    load.run([silver.TRANSACTION], batch_condition("2025-04-03"))
    assert closed_period_total() - total_before == 30 + 7 + 1 - 100


def test_check_scans_only_partitions_containing_incoming_ids(spark, raw):
    raw.deliver(
        "2025-04-01",
        *MASTER_RECORDS,
        *(transaction(n, as_of_date=f"2025-0{1 + n % 3}-01") for n in range(1500)),
    )
    raw.deliver(
        "2025-04-02",
        transaction("new", as_of_date="2025-01-05"),
        transaction(1, as_of_date="2025-04-02"),
    )
    changes_df = closed_period_changes(
        spark, raw.path, first_open_day=APRIL, since=utc_timestamp("2025-04-02")
    )
    assert values(changes_df, "stm_transaction_id", "change_type") == [
        ("T1", "MOVED_OUT"),
        ("Tnew", "BACKDATED"),
    ]
    assert {
        file.split("/")[-2] for file in changes_df.inputFiles() if "/silver/" in file
    } == {"_part=2025-02"}

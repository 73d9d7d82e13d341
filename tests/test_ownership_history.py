"""Tests for the bitemporal ownership history."""

from datetime import date
from decimal import Decimal

import pytest

from fundmill.marts.restatements import (
    ownership_as_known,
    ownership_on,
    trades_on_restated_stakes,
)
from fundmill.plans.load import Load
from fundmill.plans.ownership_history import OWNERSHIP_HISTORY, update_ownership_history
from fundmill.sources.raw import batch_condition
from tests.comparing import assert_same_rows, values
from tests.deliveries import (
    MASTER_RECORDS,
    utc_timestamp,
    portfolio_ownership,
    transaction,
)


@pytest.fixture
def restated(raw):
    """Return raw data with 50% ownership restated to 40% and back, then a late-arriving record of 90%."""
    raw.deliver("2025-01-01", *MASTER_RECORDS, portfolio_ownership(1, 1, "0.5"))
    raw.deliver(
        "2025-03-31 23:59:59.999999",
        portfolio_ownership(1, 1, "0.4"),
        transaction(1),
        batch_id="restated",
    )
    raw.deliver(
        "2025-04-01", portfolio_ownership(1, 1, "0.7"), portfolio_ownership(1, 1, "7")
    )
    raw.deliver(
        "2025-05-01",
        portfolio_ownership(1, 1, "0.50"),
        transaction(2),
        transaction(3, as_of_date="2020-01-01"),
    )
    raw.deliver("2025-06-01", portfolio_ownership(1, 1, ".5"))
    raw.deliver(
        "2025-07-01",
        portfolio_ownership(
            1, 1, "0.9", effective_date="2025-06-30", end_date="2025-09-30"
        ),
    )
    return raw


def shares(df, *columns):
    return [
        tuple(float(v) if isinstance(v, Decimal) else v for v in row)
        for row in values(df, *columns)
    ]


def test_reports_show_as_reported_and_current_ownership(spark, restated, warehouse):
    report = ownership_as_known(spark, restated.path, warehouse.root).where(
        "report_date >= DATE '2024-12-31'"
    )
    assert shares(
        report, "string(report_date)", "reported_pct", "current_pct", "is_restated"
    ) == [
        ("2024-12-31", None, 0.5, True),
        ("2025-03-31", 0.4, 0.5, True),
        ("2025-06-30", 0.5, 0.9, True),
        ("2025-09-30", 0.5, 0.5, False),
        ("2025-12-31", 0.5, 0.5, False),
    ]
    assert warehouse.read(OWNERSHIP_HISTORY).count() == 4
    for known_at, expected_pct in {
        "2025-04-30": "0.4",
        "2025-05-01": "0.5",
        "2025-07-01": "0.9",
    }.items():
        ownership_df = ownership_on(
            spark, warehouse.root, date(2025, 8, 1), utc_timestamp(known_at)
        )
        assert values(ownership_df, "ownership_pct") == [Decimal(expected_pct)]
    trades_df = trades_on_restated_stakes(spark, restated.path, warehouse.root)
    assert shares(trades_df, "stm_transaction_id", "booked_pct", "current_pct") == [
        ("T1", 0.4, 0.5)
    ]


def test_late_restatement_splits_version_and_reload_is_idempotent(
    spark, restated, warehouse
):
    load = Load.between(spark, restated.path, warehouse.root)
    assert (
        update_ownership_history(load, f"NOT {batch_condition('restated')}").count()
        == 2
    )
    replayed_df = update_ownership_history(load, batch_condition("restated"))
    assert_same_rows(
        replayed_df, update_ownership_history(Load.between(spark, restated.path))
    )
    folders_before = warehouse.folders(OWNERSHIP_HISTORY)
    update_ownership_history(load)
    assert warehouse.folders(OWNERSHIP_HISTORY) == folders_before


def test_out_of_order_partial_loads_equal_full_replay(spark, odd_dir, warehouse):
    load = Load.between(spark, odd_dir, warehouse.root)
    for bucket in range(2):
        history_df = update_ownership_history(
            load, f"pmod(hash(_record_id), 2) = {bucket}"
        )
    assert_same_rows(history_df, update_ownership_history(Load.between(spark, odd_dir)))

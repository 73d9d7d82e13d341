"""Tests for distinguishing unchanged but reconfirmed master records from stale ones."""

from fundmill.quality.confirmations import master_record_confirmations
from tests.comparing import values
from tests.deliveries import asset, utc_timestamp


def test_unchanged_redelivery_confirms_record_but_rejected_redelivery_does_not(
    spark, raw, warehouse
):
    def get_confirmations(now):
        report_df = master_record_confirmations(
            spark, raw.path, warehouse.root, max_days=30, now=utc_timestamp(now)
        )
        return values(
            report_df, "business_key", "changed_at", "days_unconfirmed", "status"
        )

    raw.deliver("2025-06-01", *map(asset, (1, 2, 3, 4)))
    raw.deliver(
        "2025-07-01",
        asset(1),
        asset(2, asset_name="Renamed"),
        asset(3, asset_type=None),
    )
    assert get_confirmations("2025-07-31 23:59") == [
        ("A-1", utc_timestamp("2025-06-01"), 30, "CONFIRMED"),
        ("A-2", utc_timestamp("2025-07-01"), 30, "CHANGED"),
        ("A-3", utc_timestamp("2025-06-01"), 60, "STALE"),
        ("A-4", utc_timestamp("2025-06-01"), 60, "STALE"),
    ]
    assert {status for *_, status in get_confirmations("2025-08-01")} == {"STALE"}

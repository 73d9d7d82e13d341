"""Tests for fuzzy name matching, data steward decisions and full market snapshots. All securities are synthetic."""

import random

import pytest

from fundmill.operators.edit_distance import edit_distance_join
from fundmill.plans import gold
from fundmill.plans.backfill import backfill
from fundmill.plans.load import Load
from fundmill.plans.silver import MARKET_SECURITY, SECURITY
from fundmill.plans.tables import DerivedTableProvider, StoredTableProvider
from fundmill.securities.decisions import (
    AMBIGUOUS_REVIEW,
    REJECTED_DECISIONS,
    record_decisions,
    resolve_security_master,
)
from fundmill.securities.names import NAME_REVIEW, security_name_candidates
from fundmill.securities.snapshots import SnapshotError, apply_market_snapshot
from fundmill.sources.raw import RawSource
from fundmill.warehouse.runlog import RunLog
from tests.comparing import assert_same_rows, values
from tests.deliveries import MASTER_RECORDS, market_security, utc_timestamp, security

DECISIONS_SCHEMA = "security_enterprise_key STRING, wso_security_id STRING, decided_by STRING, decided_at TIMESTAMP"


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        previous_row, row = row, [i]
        for right_char, diagonal, above in zip(right, previous_row, previous_row[1:]):
            row.append(
                min(diagonal + (left_char != right_char), above + 1, row[-1] + 1)
            )
    return row[-1]


def list_table_folders(warehouse, *tables):
    return [warehouse.folders(table.name) for table in tables]


@pytest.mark.parametrize("max_distance", [0, 1, 2, 3])
def test_edit_distance_join_matches_brute_force(frame, max_distance):
    rng = random.Random(max_distance)

    def apply_random_edits(chars):
        chars = list(chars)
        for _ in range(rng.randint(0, 2)):
            index = rng.randint(0, len(chars))
            chars[index : index + rng.randint(0, 1)] = rng.choices(
                "abé🙂", k=rng.randint(0, 1)
            )
        return "".join(chars)

    base_names = [
        rng.choices("abé🙂", k=length)
        for length in (0, 1, 2, 3, 5, 7, 8, 9, 12, 17, 40)
    ]
    left_names, right_names = (
        [apply_random_edits(chars) for chars in base_names * 12] for _ in range(2)
    )
    distances = {
        (left, right, edit_distance(left, right))
        for left in set(left_names)
        for right in set(right_names)
    }
    expected = sorted(row for row in distances if row[2] <= max_distance)
    input_dfs = (
        frame("name STRING", zip([*names, None])) for names in (left_names, right_names)
    )
    assert values(edit_distance_join(*input_dfs, max_distance)) == expected
    assert {distance for *_, distance in expected} == set(range(max_distance + 1))


def test_name_candidates_have_rank_total_count_and_confidence(spark, raw, warehouse):
    long_name = "Harbour Loan " * 3000
    internal_names = ["\tpier  bond", "Quay Note", "Dock", " ", long_name, "Zzz"]
    market_names = [
        "PIER BOND",
        "Pier Bonds",
        "Pier Fund Two",
        *["Quay Notes"] * 4,
        "Quay Vote",
        "",
        f"X{long_name[:-2]}",
    ]
    raw.deliver(
        "2025-01-01",
        *(
            security(n, security_name=name, cusip="SAME" if name == "Dock" else None)
            for n, name in enumerate(internal_names)
        ),
        *(
            market_security(n, security_name=name)
            for n, name in enumerate(market_names)
        ),
        market_security("D", security_name="Dock", cusip="SAME"),
    )
    assert values(
        security_name_candidates(spark, raw.path, warehouse.root, listed=2)
    ) == [
        ("SEC-0", "M0", 0, 1, 2, "FUZZY"),
        ("SEC-0", "M1", 1, 2, 2, None),
        ("SEC-1", "M3", 1, 1, 5, None),
        ("SEC-1", "M4", 1, 2, 5, None),
        ("SEC-4", "M9", 2, 1, 1, "FUZZY"),
    ]
    assert values(warehouse.read(NAME_REVIEW), "security_name", "market_name")[0] == (
        internal_names[0],
        "PIER BOND",
    )


def test_manual_matches_persist_across_deliveries_and_backfills_until_withdrawn(
    spark, raw, warehouse, frame
):
    def record_matches(day, *matches):
        rows = [
            (
                f"SEC-{internal}",
                market and f"M{market}",
                "a steward",
                utc_timestamp(day),
            )
            for internal, market in matches
        ]
        record_decisions(warehouse, frame(DECISIONS_SCHEMA, rows))

    def resolve_matches():
        return values(
            resolve_security_master(load),
            "wso_security_id",
            "isin",
            "match_confidence",
            "cascade_disagrees",
        )

    cusip_duplicates = market_security(1, cusip="TWICE", isin="ONE"), market_security(
        2, cusip="TWICE"
    )
    raw.deliver(
        "2025-01-01",
        *cusip_duplicates,
        security(1, cusip="TWICE"),
        security(2, cusip="TWICE"),
        security(3),
    )
    load = Load.between(spark, raw.path, warehouse.root)
    record_matches("2025-01-02", (1, 2), (3, 3), (9, 1))
    assert resolve_matches() == [
        (None, None, None, False),
        ("M1", "ONE", "LOW", False),
        ("M2", None, "MANUAL", True),
    ]
    assert values(warehouse.read(REJECTED_DECISIONS), SECURITY.key, "reason") == [
        ("SEC-3", "UNKNOWN_MARKET_SECURITY"),
        ("SEC-9", "UNKNOWN_SECURITY"),
    ]
    assert values(warehouse.read(AMBIGUOUS_REVIEW), "record_key") == [
        "M1",
        "M2",
        "SEC-2",
    ]

    raw.deliver(
        "2025-02-01", market_security(2, isin="TWO"), market_security(3, isin="THREE")
    )
    record_matches("2025-01-01", (1, 1))
    expected = [
        ("M1", "ONE", "HIGH", False),
        ("M2", "TWO", "MANUAL", True),
        ("M3", "THREE", "MANUAL", False),
    ]
    assert resolve_matches() == expected
    backfill(load, SECURITY)
    folders_after_backfill = list_table_folders(warehouse, SECURITY)
    assert (
        resolve_matches() == expected
        and list_table_folders(warehouse, SECURITY) == folders_after_backfill
    )

    record_matches("2025-03-01", (1, None))
    assert resolve_matches() == [expected[0], expected[0], expected[2]]


def test_snapshot_closes_missing_securities_and_matches_fresh_load(
    spark, raw, warehouse
):
    def apply_and_verify(day, **limits):
        changes_df = apply_market_snapshot(
            spark, raw.path, warehouse.root, day, **{"max_closed_percent": 50, **limits}
        )
        fresh_provider = DerivedTableProvider(
            RawSource(spark, raw.path, f"_batch_id IN ('firm', '{day}')")
        )
        for table in (MARKET_SECURITY, SECURITY):
            assert_same_rows(
                *(
                    p.silver(table).drop("_bronze_record_id")
                    for p in (StoredTableProvider(warehouse), fresh_provider)
                )
            )
        return values(
            changes_df,
            "record_key",
            "action",
            "wso_security_id",
            "isin",
            "match_status",
        )

    m1, m2, m3 = (
        market_security(n, cusip=cusip, isin=f"I{n}")
        for n, cusip in enumerate("ABB", start=1)
    )
    raw.deliver(
        "2024-12-31",
        *MASTER_RECORDS[:-1],
        security(1, cusip="A"),
        security(2, cusip="B"),
        batch_id="firm",
    )
    raw.deliver("2025-01-01", m1, m2, m3, market_security(4))
    raw.deliver("2025-01-02", m2, market_security(4, isin="NEW"))
    raw.deliver("2025-01-03", m1, m2, market_security(4, isin="NEW"))
    assert [row[1] for row in apply_and_verify("2025-01-01")] == ["INSERT"] * 6
    Load.between(spark, raw.path, warehouse.root).run([gold.SECURITY])

    with pytest.raises(SnapshotError, match="lacks 2 of the 4"):
        apply_and_verify("2025-01-02", max_closed_percent=49)
    assert apply_and_verify("2025-01-02") == [
        ("M1", "CLOSE", "M1", "I1", None),
        ("M3", "CLOSE", "M3", "I3", None),
        ("M4", "UPDATE", "M4", "NEW", None),
        ("SEC-1", "UPDATE", None, None, "UNMATCHED"),
        ("SEC-2", "UPDATE", "M2", "I2", "MATCHED"),
    ]
    assert values(warehouse.read(gold.SECURITY.name), "isin") == [None, "I2"]
    assert apply_and_verify("2025-01-03") == [
        ("M1", "REOPEN", "M1", "I1", None),
        ("SEC-1", "UPDATE", "M1", "I1", "MATCHED"),
    ]
    closed_df = warehouse.read(MARKET_SECURITY.name).where("_closed_at IS NOT NULL")
    assert values(closed_df, "wso_security_id", "_closed_at") == [
        ("M3", utc_timestamp("2025-01-02"))
    ]

    folders_before = list_table_folders(warehouse, MARKET_SECURITY, SECURITY)
    assert (
        apply_and_verify("2025-01-03") == []
        and list_table_folders(warehouse, MARKET_SECURITY, SECURITY) == folders_before
    )
    with pytest.raises(SnapshotError, match="older"):
        apply_and_verify("2025-01-01")
    runs_df = (
        RunLog(warehouse)
        .read()
        .where("operation = 'SNAPSHOT' AND status = 'SUCCEEDED'")
    )
    counts = values(
        runs_df, "start_time", "rows_inserted", "rows_updated", "rows_deleted"
    )
    assert [row[1:] for row in counts] == [(4, 0, 0), (0, 1, 2), (0, 1, 0), (0, 0, 0)]

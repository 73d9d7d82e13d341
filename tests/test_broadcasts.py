"""Check that data that scales with the input is not broadcast, even if its files are small. All records are synthetic."""

from datetime import date

import pytest

from fundmill.files.scratch import materialize
from fundmill.operators import joins
from fundmill.operators.edit_distance import edit_distance_join
from fundmill.operators.matching import (
    MatchLevel,
    find_best_match,
    find_candidate_pairs,
)
from fundmill.securities.names import security_name_candidates
from fundmill.sources.schemas import TRANSACTIONS
from tests.comparing import values
from tests.deliveries import market_security, security


@pytest.mark.parametrize("pairs_per_cell", [1, joins.PAIRS_PER_CELL])
def test_name_matching_does_not_broadcast_names_or_join_keys(
    spark, raw, moved, monkeypatch, pairs_per_cell
):
    monkeypatch.setattr(joins, "PAIRS_PER_CELL", pairs_per_cell)
    market_securities = (
        market_security(n, security_name=name)
        for n, name in enumerate(["Acme Note 2031", "Acme Note 2041"])
    )
    raw.deliver(
        "2025-01-01", security(1, security_name="Acme Note 2030"), *market_securities
    )
    candidates_df = security_name_candidates(spark, raw.path)
    assert values(candidates_df, "wso_security_id", "name_distance") == [
        ("M0", 1),
        ("M1", 2),
    ]
    assert not any(
        columns & {"probe_hash", "other_hash", "probe", "other"}
        for columns in moved("BroadcastExchange")
    )


def test_edit_distance_join_handles_texts_too_long_to_inline_with_join_keys(frame):
    probes = ["a" * 64, "b" * 90]
    candidates = ["a" * 63, "a" * 66, "b" * 89 + "c", "b" * 87 + "ccc"]
    matches_df = edit_distance_join(
        frame("text STRING", zip(probes)), frame("text STRING", zip(candidates)), 2
    )
    assert values(matches_df) == [
        (probes[0], candidates[0], 1),
        (probes[0], candidates[1], 2),
        (probes[1], candidates[2], 1),
    ]


def test_candidate_matching_does_not_broadcast_identifiers(frame, moved):
    internal_table = materialize(
        frame("id INT, cusip STRING, isin STRING", [(1, "c", "i"), (2, None, None)]),
        "own",
    )
    market_table = materialize(
        frame("other INT, cusip STRING, isin STRING", [(7, "c", "i"), (8, None, "i")]),
        "market",
    )
    match_args = (
        internal_table.read(),
        "id",
        market_table.read(),
        ["other"],
        [MatchLevel("C", "cusip"), MatchLevel("I", "isin")],
    )
    assert values(materialize(find_candidate_pairs(*match_args), "pairs").read()) == [
        (1, 7, 0),
        (1, 8, 1),
    ]
    assert values(
        materialize(find_best_match(*match_args), "best").read(), "id", "match.other"
    ) == [(1, 7), (2, None)]
    assert moved("BroadcastExchange") == []

"""Tests for resolving value routes through lookup tables and rules. All mappings and identifiers are synthetic."""

import json

import pytest

from fundmill.registry.value_routes import (
    LOOKUP_PAIRS,
    ROUTE_VIOLATIONS,
    resolve_value_routes,
)
from tests.comparing import values
from tests.deliveries import MASTER_RECORDS, market_security, security

MARKET = "silver.ws_online_security"


def register(raw, *routes):
    mappings = [
        ("loan", MARKET, "bank_loan_id", "wso_security_id", None),
        (
            "match",
            "match.best_candidates",
            "wso_security_id",
            "security_enterprise_key",
            None,
        ),
        (
            "asset",
            "gold.security_dimension",
            "security_enterprise_key",
            "asset_enterprise_key",
            None,
        ),
        ("chop", None, None, None, "nullif(substr(value, 2), '')"),
    ]
    columns = (
        "mapping_code",
        "lookup_table",
        "from_column",
        "to_column",
        "rule_expression",
    )
    raw.register(
        "value_mappings",
        *(dict(zip(columns, row, strict=True), is_active=True) for row in mappings),
    )
    columns = ("route_code", "start_column", "mapping_codes", "declared_type")
    rows = (
        (code, column, json.dumps(steps), cardinality)
        for code, column, steps, cardinality in routes
    )
    defaults = {"start_table": MARKET, "is_active": True}
    raw.register(
        "value_routes",
        *(dict(zip(columns, row, strict=True), **defaults) for row in rows),
    )


def test_resolves_multi_hop_routes_and_reports_cardinality_violations(
    spark, raw, warehouse
):
    identifiers = {
        1: ("L1", None),
        2: ("L2", "SHARED"),
        3: ("L2", "SHARED"),
        4: ("LOST", "WEAKER"),
    }
    raw.deliver(
        "2025-01-01",
        *MASTER_RECORDS[:-1],
        *(
            market_security(number, bank_loan_id=loan, cusip=cusip)
            for number, (loan, cusip) in identifiers.items()
        ),
        *(
            security(1, bank_loan_id="L1", cusip="WEAKER"),
            security(2, of_asset=9, bank_loan_id="L1"),
        ),
        security(3, cusip="SHARED"),
    )
    register(
        raw,
        ("ASSET", "bank_loan_id", ["loan", "match", "asset"], "N:1"),
        ("CHOPPED", "bank_loan_id", ["chop", "chop"], "1:1"),
        ("LOAN", "bank_loan_id", ["loan", "match"], "N:M"),
        ("MARKET", "wso_security_id", ["match"], "1:1"),
    )
    assert values(resolve_value_routes(spark, raw.path, warehouse.root)) == [
        ("ASSET", "L1", "A-1", 1, "RESOLVED"),
        ("ASSET", "L2", "A-1", 1, "RESOLVED"),
        ("ASSET", "LOST", "", 0, "UNRESOLVED"),
        ("CHOPPED", "L1", "", 0, "UNRESOLVED"),
        ("CHOPPED", "L2", "", 0, "UNRESOLVED"),
        ("CHOPPED", "LOST", "ST", 1, "RESOLVED"),
        ("LOAN", "L1", "SEC-1,SEC-2", 2, "SEVERAL_TARGETS"),
        ("LOAN", "L2", "SEC-3", 1, "RESOLVED"),
        ("LOAN", "LOST", "", 0, "UNRESOLVED"),
        ("MARKET", "M1", "SEC-1,SEC-2", 2, "SEVERAL_TARGETS"),
        ("MARKET", "M2", "SEC-3", 1, "SHARED_TARGET"),
        ("MARKET", "M3", "SEC-3", 1, "SHARED_TARGET"),
        ("MARKET", "M4", "", 0, "UNRESOLVED"),
    ]
    assert values(warehouse.read(ROUTE_VIOLATIONS), "source_value") == [
        "M1",
        "M2",
        "M3",
    ]
    pair_counts_df = warehouse.read(LOOKUP_PAIRS).groupBy("mapping_code").count()
    assert values(pair_counts_df) == [("asset", 2), ("loan", 4), ("match", 4)]


@pytest.mark.parametrize(
    ("steps", "declared", "message"),
    [
        (["gone"], "1:1", "lacks active mappings: gone"),
        ([], "1:1", "lacks"),
        (["chop"], "2:1", "declared"),
    ],
)
def test_invalid_route_raises_error_with_route_code(
    spark, raw, steps, declared, message
):
    register(raw, ("BROKEN", "cusip", steps, declared))
    with pytest.raises(ValueError, match=f"BROKEN .*{message}"):
        resolve_value_routes(spark, raw.path)

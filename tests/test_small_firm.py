"""End-to-end load of a small synthetic firm with seven invalid rows, checked against hand-computed results."""

import json

import pytest

from fundmill.marts.hierarchy import entity_asset_hierarchy, investment_hierarchy
from fundmill.marts.positions import position_by_team
from fundmill.monitoring.runs import recent_runs
from fundmill.plans.load_jobs import full_load
from fundmill.securities.matches import market_orphan_securities, security_match_cascade
from fundmill.warehouse.quarantine import QUARANTINE
from fundmill.warehouse.store import Warehouse
from tests.comparing import values
from tests.deliveries import (
    RawFolder,
    asset,
    asset_ownership,
    entity,
    fund,
    market_security,
    portfolio,
    portfolio_ownership,
    price,
    security,
    team,
    transaction,
)

VALID_ROWS = [
    *map(team, (1, 2, 3)),
    *(
        fund(number, team_number)
        for number, team_number in enumerate((1, 1, 2, 3, 1), start=1)
    ),
    *(
        portfolio(number, fund_number)
        for number, fund_number in enumerate((1, 1, 2, 3, 3, 4, 5), start=1)
    ),
    *map(entity, range(1, 6)),
    *map(asset, range(1, 8)),
    *(
        portfolio_ownership(*pair, "0.5")
        for pair in ((1, 1), (2, 1), (1, 2), (4, 3), (5, 3), (7, 4), (6, 5))
    ),
    portfolio_ownership(
        1, 2, "0.1", effective_date="2019-01-01", end_date="2020-01-01"
    ),
    *(
        asset_ownership(owner, asset_number, "1")
        for asset_number, owner in enumerate((1, 1, 2, 3, 4, 4, 5), start=1)
    ),
    security(1, cusip="SHARED", ticker="ONE"),
    security(2, ticker="TWO"),
    security(3, isin="ISIN3"),
    security(4, of_team=2),
    security(5, bank_loan_id="LOAN5", cusip="SHARED"),
    security(6, bank_loan_id="UNLISTED"),
    security(7, security_type="WARRANT", ticker="TWO"),
    security(8, of_asset=99),
    market_security(1, cusip="SHARED", isin="ISIN1"),
    market_security(2, ticker="TWO"),
    market_security(3, isin="ISIN3", cusip="CUSIP3", ticker="THREE"),
    market_security(4, bank_loan_id="LOAN5"),
    market_security(5, cusip="SHARED"),
    market_security(6, cusip="NOT-HELD"),
    *(price(number, day) for number in (1, 3) for day in ("2025-01-02", "2025-01-03")),
    transaction(1, "100.5"),
    transaction(2, "-0.5"),
    transaction(3, "7", of_security=4),
    transaction(4, "9", of_security=8),
]
INVALID_ROWS = {
    "TEAM_NAME_NOT_EMPTY": team(99, team_name=None),
    "PG_TEAM_EXISTS": fund(99, 404),
    "ENTITY_NAME_NOT_EMPTY": entity(99, entity_name="   "),
    "ASSET_TYPE_NOT_EMPTY": asset(99, asset_type=None, asset_name=' "Dock"\n\\ 9 '),
    "SEC_TYPE_VALID": security(99, security_type="STAMPS"),
    "TXN_SECURITY_EXISTS": transaction(99, of_security=404),
    "PRICE_DATE_VALID": price(1, "yesterday"),
}


@pytest.fixture(scope="module")
def delivered(tmp_path_factory) -> str:
    raw_folder = RawFolder(tmp_path_factory.mktemp("firm"))
    raw_folder.deliver("2025-01-01", *VALID_ROWS, *INVALID_ROWS.values())
    return raw_folder.path


@pytest.fixture(scope="module")
def firm(spark, delivered, tmp_path_factory) -> Warehouse:
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("warehouse")))
    full_load(spark, delivered, warehouse.root, load_id="first")
    return warehouse


def test_table_row_counts(firm):
    assert {table: firm.read(table).count() for table in firm.tables()} == {
        "silver.investment_team": 3,
        "silver.portfolio_group": 5,
        "silver.portfolio": 7,
        "silver.entity": 5,
        "silver.asset": 7,
        "silver.ws_online_security": 6,
        "silver.ws_online_pricing": 4,
        "silver.portfolio_entity_ownership": 8,
        "silver.entity_asset_ownership": 7,
        "silver.security": 8,
        "silver.position_transaction": 4,
        "silver.quarantine": 7,
        "gold.investment_team_dimension": 3,
        "gold.portfolio_group_dimension": 5,
        "gold.portfolio_dimension": 7,
        "gold.entity_dimension": 5,
        "gold.asset_dimension": 7,
        "gold.security_dimension": 7,
        "gold.portfolio_entity_bridge": 8,
        "gold.entity_asset_bridge": 7,
        "gold.position_transactions_fact": 3,
        "gold.position_fact": 2,
        "gold.position_team_bridge": 2,
        "waiting.gold.portfolio_group_dimension": 0,
        "waiting.gold.portfolio_dimension": 0,
        "waiting.gold.portfolio_entity_bridge": 0,
        "waiting.gold.entity_asset_bridge": 0,
        "waiting.gold.security_dimension": 1,
        "waiting.gold.position_transactions_fact": 1,
    }


def test_invalid_rows_are_quarantined_with_failed_rule_and_full_payload(firm):
    quarantined_rows = values(firm.read(QUARANTINE), "failed_rule", "raw_payload")
    assert {rule: json.loads(payload) for rule, payload in quarantined_rows} == {
        rule: dict.fromkeys(table.payload) | payload
        for rule, (table, payload) in INVALID_ROWS.items()
    }


def test_securities_match_by_precedence(spark, firm):
    assert values(
        security_match_cascade(spark, firm.root).where("match_status <> 'UNMATCHED'")
    ) == [
        ("SEC-1", "M1", "AMBIGUOUS", "CUSIP_AMBIGUOUS", "LOW"),
        ("SEC-2", "M2", "MATCHED", "TICKER_TYPE", "MEDIUM"),
        ("SEC-3", "M3", "MATCHED", "ISIN", "HIGH"),
        ("SEC-5", "M4", "MATCHED", "BANK_LOAN_ID", "HIGH"),
    ]
    enriched_df = firm.read("gold.security_dimension").where("isin IS NOT NULL")
    assert values(enriched_df, "isin", "cusip", "ticker") == [
        ("ISIN1", "SHARED", "ONE"),
        ("ISIN3", "CUSIP3", "THREE"),
    ]
    assert values(market_orphan_securities(spark, firm.root), "wso_security_id") == [
        "M6"
    ]


def test_hierarchies_exclude_expired_ownership_and_keep_all_portfolios(spark, firm):
    pairs = values(
        investment_hierarchy(spark, firm.root),
        "portfolio_enterprise_key",
        "entity_enterprise_key",
    )
    assert len(pairs) == 8 and ("P-3", None) in pairs
    assert entity_asset_hierarchy(spark, firm.root).count() == 7


def test_positions_are_attributed_to_security_team(spark, firm):
    exposure = values(
        position_by_team(spark, firm.root),
        "investment_team_name",
        "weighted_amount_usd",
        "position_count",
    )
    assert exposure == [("Team 1", 100, 1), ("Team 2", 7, 1)]


def test_second_load_is_logged_without_rewriting_tables(spark, firm, delivered):
    assert values(recent_runs(spark, firm.root), "status") == ["SUCCEEDED"] * 22
    folders_before = {table: firm.folders(table) for table in firm.tables()}
    full_load(spark, delivered, firm.root)
    assert {table: firm.folders(table) for table in firm.tables()} == folders_before
    assert values(recent_runs(spark, firm.root), "status") == ["SUCCEEDED"] * 44

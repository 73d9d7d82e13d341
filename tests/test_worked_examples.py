"""Test jobs and reports on three small input batches against hand-calculated results."""

from datetime import date
from decimal import Decimal
from hashlib import sha256

import pytest

from fundmill.commands import all_commands
from tests.comparing import values
from tests.deliveries import (
    RawFolder,
    asset,
    asset_ownership,
    entity,
    fund,
    market_security,
    utc_timestamp,
    portfolio,
    portfolio_ownership,
    price,
    security,
    team,
    transaction,
)

SPRING_DELIVERY = [
    *(team(1), team(2, start_date="soon")),
    *(fund(1, 1, committed_capital="2000", committed_capital_ccy="usd"), fund(2, 2)),
    *(portfolio(1, 1), portfolio("2X", 1), portfolio(3, 2)),
    *(entity(1), entity(2)),
    *(asset(1, last_valuation_amount="1000"), asset(2), asset(3)),
    *(
        portfolio_ownership(1, 1, "0.5"),
        portfolio_ownership(1, 2, "0.6"),
        portfolio_ownership("2X", 1, "2"),
    ),
    *(asset_ownership(1, 1, "0.4"), asset_ownership(2, 1, "0.5")),
    *(security(1, isin="I"), security(2, cusip="C"), security(3, of_asset=9)),
    *(
        market_security(1, isin="I"),
        market_security(2, cusip="C"),
        market_security(3, cusip=" C "),
    ),
    *(
        price(1, "2025-02-28", "9"),
        price(1, "2025-03-05", "12"),
        price(7, "2025-03-05"),
    ),
    *(
        transaction(1, "100", quantity="10"),
        transaction(2, "-3", transaction_type="FEE"),
    ),
    *(transaction(3, "50", of_security=3), transaction(4, "8", of_portfolio=3)),
]
SUMMER_DELIVERY = [
    entity(2, entity_name="Renamed"),
    *(asset(2, asset_type="land"), asset(3, asset_name="Pier"), asset(4)),
    *(portfolio_ownership(1, 1, "0.50"), portfolio_ownership(1, 2, "0.8")),
    price(1, "20250305", "13"),
    transaction(2, "-4", transaction_type="FEE"),
    transaction(
        5, "-60", transaction_type="SELL", quantity="4", as_of_date="2025-07-10"
    ),
]
WINTER_DELIVERY = [
    transaction(
        5, "-60", transaction_type="SELL", quantity="4", as_of_date="2025-07-10"
    )
]

TEAM, PORTFOLIO, ENTITY, ASSET, SECURITY = (
    f"{kind}_enterprise_key"
    for kind in ("investment_team", "portfolio", "entity", "asset", "security")
)


def register(
    raw_folder: RawFolder, name: str, columns: str, rows: list[tuple], **same
) -> None:
    raw_folder.register(
        name, *(dict(zip(columns.split(), row, strict=True), **same) for row in rows)
    )


@pytest.fixture(scope="module")
def delivered(tmp_path_factory) -> str:
    raw_folder = RawFolder(tmp_path_factory.mktemp("worked"))
    raw_folder.deliver("2025-04-01", *SPRING_DELIVERY, batch_id="spring")
    raw_folder.deliver("2025-08-01", *SUMMER_DELIVERY, batch_id="summer")
    raw_folder.deliver("2025-12-31", *WINTER_DELIVERY, batch_id="winter")
    keys = [
        (1, 5, "book", '["b"]', "FOREIGN", "src_txn_mgmt_raw", "portfolio_id"),
        (2, 0, "hub", "[]", "NATURAL", None, None),
        (3, 1, "book", '["b", "b"]', "PRIMARY", "src_enterprise_raw", "portfolio_id"),
    ]
    columns = (
        "key_id source_system_id key_name key_aliases key_type raw_table raw_column"
    )
    register(raw_folder, "key_registry", columns, keys, is_active=True)
    mappings = [(7, 1, 2, "STM-", "", False), (8, 3, 2, "ENT-P-", "P-", True)]
    columns = "crosswalk_id from_key_id to_key_id strip_prefix add_prefix bidirectional"
    register(raw_folder, "key_crosswalk", columns, mappings, is_active=True)
    register(
        raw_folder,
        "quality_rules",
        "target_table",
        [("silver.*",), ("bronze.*",)],
        is_active=True,
    )

    job = {"job_code": "PL_ASSET_DAILY"}
    runs = [
        (
            "a",
            utc_timestamp("2025-05-01 02:00"),
            utc_timestamp("2025-05-01 02:05"),
            "FAILED",
        ),
        (
            "b",
            utc_timestamp("2025-05-01 02:30"),
            utc_timestamp("2025-05-01 02:50"),
            "SUCCEEDED",
        ),
        (
            "c",
            utc_timestamp("2025-05-02 02:00"),
            utc_timestamp("2025-05-02 02:10"),
            "SUCCEEDED",
        ),
    ]
    common = {
        "target_table": "silver.asset",
        "executed_by": "loader",
        "rows_read": 1,
        "rows_quarantined": 0,
    }
    register(
        raw_folder,
        "etl_run_log",
        "run_id start_time end_time status",
        runs,
        **job,
        **common,
    )
    contracts = [
        (1, 1, "ACTIVE", None, date(2025, 5, 2)),
        (2, 2, "ACTIVE", 10, None),
        (3, 3, "RETIRED", 10, None),
    ]
    columns = "contract_id contract_version contract_status delivery_sla_minutes expiration_date"
    common = {
        "raw_table": "src_asset_mgmt_raw",
        "source_system_id": 3,
        "owner": "assets",
        "freshness_sla_minutes": 60,
    }
    register(
        raw_folder,
        "data_contracts",
        columns,
        contracts,
        effective_date=date(2025, 5, 1),
        **job,
        **common,
    )
    return raw_folder.path


@pytest.mark.parametrize(
    ("name", "options", "column", "expected"),
    [
        ("key_path_walks", {"start_key": "1"}, "path", ["book → hub"]),
        (
            "key_paths_between",
            {"start_key": "3", "end_key": "hub"},
            "path_crosswalk_ids",
            ["[8]"],
        ),
        (
            "key_shortest_paths",
            {"start_key": "book", "end_key": "3"},
            "path_crosswalk_ids",
            ["[7,8]"],
        ),
        ("cross_system_key_resolution", {"end_key": "hub"}, "source_value", []),
        (
            "position_by_team",
            {"first_day": date(2025, 7, 10)},
            "total_exposure_usd",
            [-60],
        ),
        (
            "transaction_hash_sample",
            {"intensity": Decimal(10)},
            "stm_transaction_id",
            ["T1", "T2", "T3", "T5"],
        ),
    ],
)
def test_command_options_control_returned_rows(
    spark, delivered, name, options, column, expected
):
    assert values(all_commands()[name](spark, delivered, **options), column) == expected

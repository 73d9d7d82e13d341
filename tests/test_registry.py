import json

import pytest

from fundmill.registry import lookups
from tests.comparing import values
from tests.deliveries import utc_timestamp


@pytest.fixture
def systems(frame):
    return frame(
        "source_system_id BIGINT, system_code STRING, is_active BOOLEAN",
        [(1, "ERP", True), (2, "CRM", False)],
    )


def listed(df, column: str) -> list:
    return [row[column] for row in df.collect()]


def test_system_job_and_contract_lookups(frame, systems):
    jobs_df = frame(
        "source_system_id BIGINT, job_code STRING, is_active BOOLEAN",
        [(1, "B", True), (1, "A", False), (2, "C", True)],
    )
    contracts_df = frame(
        "source_system_id BIGINT, job_code STRING, contract_version INT, contract_status STRING",
        [
            (1, "B", 1, "ACTIVE"),
            (1, "B", 2, "ACTIVE"),
            (1, "B", 3, "RETIRED"),
            (2, "C", 9, "ACTIVE"),
        ],
    )
    assert listed(lookups.list_source_systems(systems), "system_code") == ["ERP"]
    assert listed(
        lookups.get_jobs_for_system(jobs_df, systems, "ERP", include_inactive=True),
        "job_code",
    ) == ["A", "B"]
    assert listed(
        lookups.get_active_contracts(contracts_df, systems), "contract_version"
    ) == [2, 1, 9]
    assert listed(
        lookups.get_active_contracts(contracts_df, systems, "C"), "system_code"
    ) == ["CRM"]


def test_table_lookups_do_not_match_partial_names(frame):
    rules_df = frame(
        "rule_code STRING, target_table STRING, severity STRING, is_active BOOLEAN",
        [
            ("OWN", "silver.entity", "EXPECT", True),
            ("LAYER", "silver.*", "EXPECT_OR_FAIL", True),
            ("OFF", "silver.entity", "EXPECT", False),
            ("LONGER", "silver.entity_asset_ownership", "EXPECT", True),
        ],
    )
    consumers_df = frame(
        "consumer_name STRING, consuming_tables STRING, criticality STRING, is_active BOOLEAN",
        [
            ("Lab", '["gold.a_b"]', "P2", True),
            ("Desk", '["x", "gold.a_b"]', "P0", True),
            ("No", '["gold.a_bc"]', "P0", True),
        ],
    )
    assert listed(
        lookups.get_rules_for_table(rules_df, "silver.entity"), "rule_code"
    ) == ["LAYER", "OWN"]
    assert listed(
        lookups.get_retention_policy(
            rules_df.selectExpr("*", "1 AS policy_id"), "silver.entity"
        ),
        "rule_code",
    ) == ["OWN"]
    assert listed(
        lookups.get_consumers_for_table(consumers_df, "gold.a_b"), "consumer_name"
    ) == ["Desk", "Lab"]

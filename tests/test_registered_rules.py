import logging
import re
from datetime import date
from decimal import Decimal

import duckdb
import pytest

from fundmill.operators.allocations import find_allocation_violations
from fundmill.plain_sql import render_sql
from fundmill.quality.allocations import check_dated_allocations
from fundmill.sources.schemas import RAW_TABLES
from tests.comparing import connect, values
from tests.deliveries import transaction

BRONZE_QUERIES = {table.bronze_name: f"FROM {table.name}" for table in RAW_TABLES}
SILVER_QUERIES = {
    f"silver.{table}": render_sql(f"conform_{job or table}")
    for table, job in {
        "investment_team": None,
        "portfolio_group": None,
        "portfolio": None,
        "entity": None,
        "asset": None,
        "security": None,
        "portfolio_entity_ownership": None,
        "entity_asset_ownership": None,
        "ws_online_security": "market_security",
        "ws_online_pricing": "market_price",
        "position_transaction": "transaction",
    }.items()
}
OUTCOMES = {"EXPECT_OR_FAIL": "FAIL", "EXPECT_OR_DROP": "DROP", "EXPECT": "WARN"}


@pytest.fixture(scope="module")
def database(odd_dir):
    connection = connect(odd_dir)
    connection.sql("CREATE SCHEMA bronze; CREATE SCHEMA silver")
    for table, query in (BRONZE_QUERIES | SILVER_QUERIES).items():
        connection.sql(f"CREATE TABLE {table} AS {query}")
    return connection


def evaluate_rules_in_duckdb(connection, layer: str, tables):
    """Yield (rule code, table, outcome, failing IDs) for each active rule and target table in the layer.

    The IDs are the first column of the failing rows, or None if DuckDB cannot evaluate the rule.
    """
    rules = connection.sql(
        f"FROM quality_rules WHERE is_active AND target_table LIKE '{layer}.%'"
    )
    for rule in rules.to_arrow_table().to_pylist():
        # By default, DuckDB's trim also removes non-breaking spaces.
        expression = re.sub(r"trim\((\w+)\)", r"trim(\1, ' ')", rule["rule_expression"])
        column = rule["target_column"]
        failure_clause = {
            "UNIQUENESS": f"QUALIFY count({column}) OVER (PARTITION BY {column}) > 1",
            "REFERENTIAL": f"WHERE ({column} IN (SELECT {column} FROM {expression})) IS NOT TRUE",
        }.get(rule["rule_type"], f"WHERE ({expression}) IS NOT TRUE")
        for table in (
            tables if rule["target_table"].endswith("*") else [rule["target_table"]]
        ):
            try:
                failing_ids = [
                    row[0]
                    for row in connection.sql(
                        f"FROM {table} {failure_clause}"
                    ).fetchall()
                ]
            except duckdb.Error:
                failing_ids = None
            yield rule["rule_code"], table, OUTCOMES[rule["severity"]], failing_ids


@pytest.fixture
def things(spark, frame, tmp_path):
    df = frame(
        "_bronze_record_id STRING, n INT, hidden INT",
        [("a", 0, 0), ("b", 1, 0), ("c", 1, 0), ("d", None, 0)],
    )
    df.write.parquet(str(tmp_path / "things"))
    return spark.read.parquet(str(tmp_path / "things")).drop("hidden")


def test_allocations_must_sum_to_one_within_tolerance(frame):
    shares = [(1, "0.3333"), (1, "0.6657"), (2, "0.9989"), (3, "0.5"), (3, "0.5011")]
    allocations_df = frame(
        "id INT, allocation_pct DECIMAL(5, 4)",
        [(key, Decimal(share)) for key, share in shares],
    )
    assert values(find_allocation_violations(allocations_df, ["id"]), "id") == [2, 3]


def test_dated_allocations_count_each_team_once_and_only_warn(frame, caplog):
    def make_date(day: int | None) -> date | None:
        return day and date(2025, 1, day)

    allocations_df = frame(
        """entity_enterprise_key STRING, investment_team_enterprise_key STRING, allocation_pct DECIMAL(5, 4),
           effective_date DATE, end_date DATE""",
        [
            ("E", team, Decimal("0.5"), make_date(start), make_date(end))
            for team, start, end in [("A", 2, 6), ("A", 3, 5), ("B", 4, 7)]
        ],
    )
    positions_df = frame(
        "as_of_date DATE", [(make_date(day),) for day in range(1, 9)]
    ).selectExpr(
        "*",
        "'P' portfolio_enterprise_key",
        "'E' entity_enterprise_key",
        "'S' security_enterprise_key",
        "'BUY' transaction_type",
    )
    with caplog.at_level(logging.WARNING):
        violations_df = check_dated_allocations(positions_df, allocations_df)
    assert values(
        violations_df, "day(as_of_date)", "team_count", "total_allocation"
    ) == [
        (2, 1, 0.5),
        (4, 2, 1.5),
        (6, 1, 0.5),
    ]
    assert "3 positions" in caplog.text

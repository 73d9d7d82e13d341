"""Compare every job and report that can be expressed in plain SQL with its reference query on fuzzed tables."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from fundmill.commands import all_commands
from fundmill.marts.views import warehouse_sql
from fundmill.plain_sql import render_sql, statements
from fundmill.plans.load_jobs import full_load
from fundmill.quality.integrity import gold_integrity_check
from tests.comparing import assert_same_rows, connect, values

COMMANDS = all_commands()
COMMANDS_WITH_SQL = sorted(COMMANDS.keys() & statements().keys())
REPORTS = [
    name
    for name in COMMANDS_WITH_SQL
    if "data_dir" in inspect.signature(COMMANDS[name]).parameters
]

# Like surrogate keys, these columns have values that the reference SQL cannot reproduce.
FREE_TEXT_COLUMNS = {"raw_payload", "failure_detail"}


@pytest.fixture(scope="module")
def database(odd_dir):
    return connect(odd_dir)


@pytest.fixture(scope="module")
def loaded_dir(spark, odd_dir, tmp_path_factory) -> str:
    warehouse_dir = str(tmp_path_factory.mktemp("loaded"))
    full_load(spark, odd_dir, warehouse_dir)
    return warehouse_dir


@pytest.fixture(scope="module")
def results(spark, odd_dir, request):
    """Yield a future for each selected command. Commands run concurrently because each alone leaves cores idle."""

    def run_command(name: str):
        df = COMMANDS[name](spark, odd_dir)
        surrogate_keys = [
            column
            for column, dtype in df.dtypes
            if column.endswith("_key") and dtype == "bigint"
        ]
        return df.drop(
            *set(surrogate_keys) - {"source_system_key"}, *FREE_TEXT_COLUMNS
        ).toArrow()

    selected_commands = [
        item.callspec.params["name"]
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(run_command, name) for name in selected_commands}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", REPORTS)
def test_report_on_loaded_warehouse_matches_reference_sql(
    name, spark, loaded_dir, database
):
    assert_same_rows(
        COMMANDS[name](spark, loaded_dir),
        database.sql(render_sql(name)).to_arrow_table(),
    )


def test_loaded_star_schema_passes_integrity_checks(spark, loaded_dir):
    checks_df = gold_integrity_check(spark, "no raw tables are needed", loaded_dir)
    assert len(set(values(checks_df, "table_name"))) == 11
    assert set(values(checks_df, "outcome", "rows_checked > 0")) == {("PASS", True)}


def test_surrogate_keys_resolve_to_matching_enterprise_keys(spark, loaded_dir):
    joined_df = warehouse_sql(
        spark,
        loaded_dir,
        """SELECT count(*) = (SELECT sum(position_count) FROM position_by_team),
               every(f.portfolio_enterprise_key = p.portfolio_enterprise_key
                   AND f.entity_enterprise_key = e.entity_enterprise_key
                   AND f.security_enterprise_key = s.security_enterprise_key
                   AND b.investment_team_key = s.investment_team_key)
           FROM gold_position_fact f
           JOIN gold_position_team_bridge b ON b.position_fact_key = f.position_fact_key
           JOIN gold_portfolio_dimension p ON p.portfolio_key = f.portfolio_key
           JOIN gold_entity_dimension e ON e.entity_key = f.entity_key
           JOIN gold_security_dimension s ON s.security_key = f.security_key""",
    )
    assert values(joined_df) == [(True, True)]

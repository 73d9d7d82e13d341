"""Common registry queries. Inactive rows are excluded by default."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from fundmill.functions.parsing import parse_json_strings
from fundmill.functions.sql import literal, is_in


def _filter_active(df: DataFrame, include_inactive: bool) -> DataFrame:
    return df if include_inactive else df.where("is_active")


def list_source_systems(
    systems: DataFrame, include_inactive: bool = False
) -> DataFrame:
    """Return the source systems, ordered by system code."""
    return _filter_active(systems, include_inactive).orderBy("system_code")


def get_jobs_for_system(
    jobs: DataFrame,
    systems: DataFrame,
    system_code: str,
    include_inactive: bool = False,
) -> DataFrame:
    """Return the jobs that load a source system, ordered by job code."""
    system = systems.where(f"system_code = {literal(system_code)}")
    return (
        _filter_active(jobs, include_inactive)
        .join(system, "source_system_id", "left_semi")
        .orderBy("job_code")
    )


def get_rules_for_table(
    rules: DataFrame, table: str, include_inactive: bool = False
) -> DataFrame:
    """Return the rules that apply to a table or its entire layer, ordered by descending severity."""
    targets = [table, f"{table.partition('.')[0]}.*"]
    applicable_rules = _filter_active(rules, include_inactive).where(
        is_in("target_table", targets)
    )
    return applicable_rules.orderBy(desc("severity"), "rule_code")


def get_contracts_for_job(
    contracts: DataFrame, job_code: str | None = None, include_inactive: bool = False
) -> DataFrame:
    """Return the data contracts for a job, or for all jobs if ``job_code`` is None."""
    job_contracts = (
        contracts
        if job_code is None
        else contracts.where(f"job_code = {literal(job_code)}")
    )
    return (
        job_contracts
        if include_inactive
        else job_contracts.where("contract_status = 'ACTIVE'")
    )


def get_active_contracts(
    contracts: DataFrame, systems: DataFrame, job_code: str | None = None
) -> DataFrame:
    """Return the active contracts for one or all jobs, with their system code, latest version first per job."""
    return (
        get_contracts_for_job(contracts, job_code)
        .join(systems.select("source_system_id", "system_code"), "source_system_id")
        .orderBy("job_code", desc("contract_version"))
    )


def get_consumers_for_table(
    consumers: DataFrame, table: str, include_inactive: bool = False
) -> DataFrame:
    """Return the downstream consumers of a table, most critical (P0) first."""
    reads_table = (
        f"array_contains({parse_json_strings('consuming_tables')}, {literal(table)})"
    )
    return (
        _filter_active(consumers, include_inactive)
        .where(reads_table)
        .orderBy("criticality", "consumer_name")
    )


def get_retention_policy(policies: DataFrame, table: str) -> DataFrame:
    """Return a table's effective retention policy, if any: the active policy with the highest id."""
    return (
        policies.where(f"is_active AND target_table = {literal(table)}")
        .orderBy(desc("policy_id"))
        .limit(1)
    )

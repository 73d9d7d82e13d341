"""Star schema integrity constraints. Parquet does not enforce constraints, so they are checked after the load."""

from pyspark.sql import DataFrame, SparkSession

from fundmill.commands import command
from fundmill.operators.expectations import Expectation
from fundmill.plans import gold
from fundmill.plans.load import Load
from fundmill.quality.registered_rules import rule_results

# Key columns of the tables that have a composite unique key.
_COMPOSITE_KEYS = {
    gold.PORTFOLIO_OWNERSHIP.name: ("portfolio_key", "entity_key", "effective_date"),
    gold.ASSET_OWNERSHIP.name: ("entity_key", "asset_key", "effective_date"),
    gold.POSITION.name: gold.POSITION_GRAIN,
    gold.POSITION.bridge: ("position_fact_key", "investment_team_key"),
}


def _expect_unique(column: str) -> Expectation:
    return Expectation(
        f"{column.upper()}_UNIQUE", "UNIQUENESS", column, "", "EXPECT_OR_FAIL"
    )


def _expect_foreign_key(column: str, parent_table: str) -> Expectation:
    return Expectation(
        f"{column.upper()}_EXISTS",
        "REFERENTIAL",
        column,
        parent_table,
        "EXPECT_OR_FAIL",
    )


def _expect_condition(rule_code: str, condition: str) -> Expectation:
    return Expectation(rule_code, "VALIDITY", None, condition, "EXPECT_OR_FAIL")


def _expect_parent_keys(table: gold.GoldTable) -> list[Expectation]:
    return [
        _expect_foreign_key(parent.surrogate, parent.name) for parent in table.parents
    ]


def star_schema_constraints() -> dict[str, list[Expectation]]:
    """Return the unique key, foreign key and value range constraints for every gold table."""
    constraints = {}
    for table in (*gold.DIMENSIONS, gold.TRANSACTION):
        constraints[table.name] = [
            _expect_unique(table.surrogate),
            _expect_unique(*table.keys),
            *_expect_parent_keys(table),
        ]
    for bridge in (gold.PORTFOLIO_OWNERSHIP, gold.ASSET_OWNERSHIP):
        constraints[bridge.name] = [
            _expect_condition(
                "SHARE_IN_RANGE", "ownership_pct > 0 AND ownership_pct <= 1"
            ),
            _expect_condition(
                "ENDS_AFTER_START", "end_date IS NULL OR end_date > effective_date"
            ),
            *_expect_parent_keys(bridge),
        ]
    constraints[gold.POSITION.name] = [
        _expect_unique("position_fact_key"),
        *_expect_parent_keys(gold.TRANSACTION),
    ]
    constraints[gold.POSITION.bridge] = [
        _expect_condition(
            "SHARE_IN_RANGE", "allocation_pct > 0 AND allocation_pct <= 1"
        ),
        _expect_foreign_key("position_fact_key", gold.POSITION.name),
        _expect_foreign_key(gold.TEAM.surrogate, gold.TEAM.name),
    ]
    for table_name in _COMPOSITE_KEYS:
        constraints[table_name].append(_expect_unique("composite_key"))
    return constraints


@command
def gold_integrity_check(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count the stored gold rows that violate a unique key, foreign key or range constraint.

    ``raw_dir`` is read only to load gold tables that are missing from the warehouse.
    """
    load = Load.between(spark, raw_dir, warehouse_dir)
    load.run(table for table in gold.GOLD_TABLES if not load.warehouse.has(table.name))

    def read_table(name: str) -> DataFrame:
        key_exprs = (
            [f"struct({', '.join(_COMPOSITE_KEYS[name])}) AS composite_key"]
            if name in _COMPOSITE_KEYS
            else []
        )
        return load.warehouse.read_with_archive(name).selectExpr("*", *key_exprs)

    return rule_results(spark, star_schema_constraints(), read_table)

"""Ownership hierarchy marts across teams, funds, portfolios, entities and assets."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from fundmill.commands import command
from fundmill.defaults import REPORTING_DATE
from fundmill.files.scratch import materialize
from fundmill.functions.sql import literal
from fundmill.operators.conform import SilverTable, filter_valid_rows
from fundmill.operators.dedup import first_per_key
from fundmill.operators.joins import many_to_many_join, skew_join, left_join_children
from fundmill.operators.ordering import versions
from fundmill.operators.timelines import in_force_on, not_ended_by
from fundmill.plans import gold
from fundmill.plans.silver import (
    ASSET,
    ASSET_STAKE,
    ENTITY,
    FUND,
    PORTFOLIO,
    PORTFOLIO_STAKE,
    TEAM,
)
from fundmill.plans.tables import TableProvider, open_tables
from fundmill.session import run_in_parallel
from fundmill.sources.raw import RawSource
from fundmill.warehouse.store import Warehouse

ENTITY_HISTORY = "gold.entity_history"

_OWNERSHIP_COLUMNS = ("ownership_pct", "effective_date", "end_date")


def _get_active_stakes(
    tables: TableProvider, stake_table: SilverTable, as_of: date, include_future: bool
) -> DataFrame:
    """Return the stakes active on ``as_of``. The caller's joins drop rows with an unmatched foreign key on either side."""
    date_predicate = not_ended_by if include_future else in_force_on
    parent_keys = (parent.key for parent in stake_table.parents)
    return (
        tables.unresolved(stake_table)
        .where(date_predicate(literal(as_of)))
        .selectExpr(*parent_keys, *_OWNERSHIP_COLUMNS)
    )


@command
def investment_hierarchy(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORTING_DATE,
    include_future: bool = True,
) -> DataFrame:
    """List every portfolio with its fund, its team and each of its unexpired entity stakes."""
    tables = open_tables(spark, data_dir)
    fund_columns = ("portfolio_group_name", "vintage_year", "strategy", "fund_status")
    entity_columns = ("entity_name", "entity_type", "entity_status")
    teams = tables.members(gold.TEAM, "investment_team_name")
    funds = skew_join(tables.members(gold.FUND, *fund_columns), teams, TEAM.key)
    portfolios = skew_join(
        tables.members(gold.PORTFOLIO, "portfolio_name"), funds, FUND.key
    )
    stakes = _get_active_stakes(tables, PORTFOLIO_STAKE, as_of, include_future)
    stakes = skew_join(stakes, tables.members(gold.ENTITY, *entity_columns), ENTITY.key)
    return left_join_children(
        *run_in_parallel(spark, tables.for_reuse, [portfolios, stakes]), PORTFOLIO.key
    ).selectExpr(
        *teams.columns,
        FUND.key,
        *fund_columns,
        PORTFOLIO.key,
        "portfolio_name",
        ENTITY.key,
        *_OWNERSHIP_COLUMNS,
        *entity_columns,
    )


@command
def entity_asset_hierarchy(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORTING_DATE,
    include_future: bool = True,
) -> DataFrame:
    """List every entity with each of its unexpired asset stakes and the asset's full valuation."""
    tables = open_tables(spark, data_dir)
    assets = tables.members(
        gold.ASSET,
        "asset_name",
        "asset_type",
        "asset_subtype",
        "asset_status",
        "location_country",
        "last_valuation_amount",
        "last_valuation_currency",
    )
    stakes = skew_join(
        _get_active_stakes(tables, ASSET_STAKE, as_of, include_future),
        assets,
        ASSET.key,
    )
    entities = tables.members(gold.ENTITY, "entity_name", "entity_type")
    return left_join_children(
        *run_in_parallel(spark, tables.for_reuse, [entities, stakes]), ENTITY.key
    )


@command
def look_through_exposure(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Compute each portfolio's indirect ownership of each asset through its entities, and the resulting exposure.

    If several stakes for the same pair are active on ``as_of``, the one with the latest effective date is used.
    """
    tables = open_tables(spark, data_dir)

    def get_ownership(stake_table: SilverTable, pct_column: str) -> DataFrame:
        owner = stake_table.parents[0]
        parent_keys = [parent.key for parent in stake_table.parents]
        active = _get_active_stakes(tables, stake_table, as_of, include_future=False)
        latest = first_per_key(active, parent_keys, "effective_date DESC").selectExpr(
            *parent_keys, f"ownership_pct AS {pct_column}"
        )
        return materialize(
            skew_join(latest, tables.silver(owner), owner.key, "left_semi"), "shares"
        ).read()

    indirect_ownership = (
        many_to_many_join(
            get_ownership(PORTFOLIO_STAKE, "of_entity"),
            get_ownership(ASSET_STAKE, "of_asset"),
            [ENTITY.key],
        )
        .groupBy(PORTFOLIO.key, ASSET.key)
        .agg(
            expr("count(1) AS entity_count"),
            expr(
                "CAST(sum(of_entity * of_asset) AS DECIMAL(18, 8)) AS look_through_pct"
            ),
        )
    )
    assets = tables.members(
        gold.ASSET, "last_valuation_amount", "last_valuation_currency"
    )
    return skew_join(indirect_ownership, assets, ASSET.key).selectExpr(
        *indirect_ownership.columns,
        "CAST(look_through_pct * last_valuation_amount AS DECIMAL(28, 2)) AS exposure_amount",
        "last_valuation_currency",
    )


@command
def entity_history(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild and publish the SCD Type 2 history of every entity from its valid raw records."""
    valid_rows = filter_valid_rows(
        ENTITY, RawSource(spark, raw_dir).read(ENTITY.source), {}, latest_only=False
    )
    deduplicated = first_per_key(
        valid_rows, [ENTITY.key, "_ingested_at"], "_bronze_record_id DESC"
    )
    history = versions(
        deduplicated, ENTITY.key, "_ingested_at", list(ENTITY.attributes)
    )
    return Warehouse(spark, warehouse_dir).replace(ENTITY_HISTORY, history)

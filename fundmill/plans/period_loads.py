"""Two-step loads that show what changed during a reporting period.

Each job first loads the raw rows ingested before ``period_start``, then merges the later ones into
the stored tables, and reports the final rows along with how the second run affected them.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fundmill.commands import command
from fundmill.defaults import PERIOD_START
from fundmill.functions.sql import literal
from fundmill.operators.joins import skew_join
from fundmill.operators.sets import union_all
from fundmill.plans import daily_jobs, gold, silver
from fundmill.plans.load import Load, LoadResult
from fundmill.plans.watermark import load_new_rows
from fundmill.sources.raw import ingested_before, ingested_since
from fundmill.warehouse.store import Warehouse


def _run_number_expr(run_id_column: str, second_result: LoadResult | None) -> str:
    return f"if({run_id_column} = {literal(second_result and second_result.run.run_id)}, 2, 1)"


@command
def asset_change_merge(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str | None = None,
    period_start: datetime = PERIOD_START,
) -> DataFrame:
    """Merge a period's asset records into the stored assets, writing only rows that changed.

    ``action`` is INSERT, UPDATE or UNCHANGED for assets that were ingested in the period and passed
    validation, and KEPT for all others.
    """
    table = silver.ASSET
    load = Load.between(spark, raw_dir, warehouse_dir)
    load.run([table], ingested_before(period_start))
    second_result = load.run([table], ingested_since(period_start))[table]
    return (
        load.warehouse.read(table.name)
        .join(second_result.actions, table.key, "left")
        .selectExpr(
            table.key,
            "coalesce(action, 'KEPT') AS action",
            *table.attributes,
            "_bronze_record_id",
        )
    )


@command
def price_watermark_merge(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str | None = None,
    period_start: datetime = PERIOD_START,
) -> DataFrame:
    """Load market data up to a period, resume from the stored watermark, and show which run wrote each price."""
    load = Load.between(spark, raw_dir, warehouse_dir)
    initial_load = Load(load.raw.where(ingested_before(period_start)), load.warehouse)
    load_new_rows(initial_load, daily_jobs.MARKET.tables)
    second_result = load_new_rows(load, daily_jobs.MARKET.tables).get(silver.PRICE)
    return load.warehouse.read(silver.PRICE.name).selectExpr(
        *silver.PRICE.columns,
        f"{_run_number_expr('_run_id', second_result)} AS written_in_run",
    )


@command
def entity_dimension_reload(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str | None = None,
    period_start: datetime = PERIOD_START,
) -> DataFrame:
    """Reload the entity dimension with a period's records, updating attributes and preserving surrogate keys."""
    tables = [silver.ENTITY, gold.ENTITY]
    natural_key = silver.ENTITY.key
    load = Load.between(spark, raw_dir, warehouse_dir)
    load.run(tables, ingested_before(period_start))
    first_run_keys_df = load.warehouse.read(gold.ENTITY.name).selectExpr(
        natural_key, "entity_key AS first_run_key"
    )
    second_result = load.run(tables, ingested_since(period_start))[gold.ENTITY]
    return (
        load.warehouse.read(gold.ENTITY.name)
        .join(first_run_keys_df, natural_key, "left")
        .selectExpr(
            natural_key,
            "entity_key",
            "first_run_key",
            f"{_run_number_expr('_created_run_id', second_result)} AS created_in_run",
            f"{_run_number_expr('_run_id', second_result)} AS modified_in_run",
            "entity_name",
            "entity_type",
            "entity_status",
        )
    )


@command
def ownership_bridge_merge(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str | None = None,
    period_start: datetime = PERIOD_START,
) -> DataFrame:
    """Merge a period's new, restated and closed ownership records into the two ownership bridges.

    ``action`` is INSERT, UPDATE or UNCHANGED for records that were ingested in the period and passed
    validation, and KEPT for all others. Portfolios, entities and assets are fully loaded beforehand.
    """
    bridges = {
        "PORTFOLIO_ENTITY": gold.PORTFOLIO_OWNERSHIP,
        "ENTITY_ASSET": gold.ASSET_OWNERSHIP,
    }
    tables = [table for bridge in bridges.values() for table in (bridge.source, bridge)]
    load = Load.between(spark, raw_dir, warehouse_dir)
    load.run(tables, ingested_before(period_start))
    second_results = load.run(tables, ingested_since(period_start))

    def build_bridge_report(label: str, bridge: gold.GoldTable) -> DataFrame:
        owner, owned = bridge.parents
        valid_keys_df = second_results[bridge.source].actions.drop("action")
        actions_df = valid_keys_df.join(
            second_results[bridge].actions, bridge.keys, "left"
        ).fillna({"action": "UNCHANGED"})
        return (
            load.warehouse.read(bridge.name)
            .join(actions_df, bridge.keys, "left")
            .selectExpr(
                f"{literal(label)} AS bridge",
                f"{owner.source.key} AS owner_enterprise_key",
                f"{owned.source.key} AS owned_enterprise_key",
                "effective_date",
                f"{owner.surrogate} AS owner_key",
                f"{owned.surrogate} AS owned_key",
                "ownership_pct",
                "end_date",
                "coalesce(action, 'KEPT') AS action",
            )
        )

    return union_all(
        build_bridge_report(label, bridge) for label, bridge in bridges.items()
    )


def flag_missed_corrections(warehouse: Warehouse) -> DataFrame:
    """Return the stored facts with ``missed_correction`` set where the date, status or USD amount differs in silver.

    Loads never update facts, so the flag identifies stale rows. Corrections that reference a security
    missing from the dimension could not have been loaded and are ignored.
    """
    compared_struct = "struct(as_of_date, transaction_status, transaction_amount_usd)"
    transactions_df = warehouse.read_with_archive(silver.TRANSACTION.name)
    loadable_df = skew_join(
        transactions_df,
        warehouse.read(gold.SECURITY.name),
        silver.SECURITY.key,
        "left_semi",
    )
    current_df = loadable_df.selectExpr(
        "stm_transaction_id AS source_system_transaction_id",
        f"{compared_struct} AS current",
    )
    return (
        warehouse.read_with_archive(gold.TRANSACTION.name)
        .join(current_df, "source_system_transaction_id", "left")
        .selectExpr(
            "* EXCEPT (current)",
            f"current IS NOT NULL AND current <> {compared_struct} AS missed_correction",
        )
    )


@command
def transaction_fact_append(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str | None = None,
    period_start: datetime = PERIOD_START,
) -> DataFrame:
    """Append a period's transactions to the insert-only fact table, and show which facts missed a correction."""
    load = Load.between(spark, raw_dir, warehouse_dir)
    load.run(daily_jobs.TRANSACTION.tables, ingested_before(period_start))
    second_result = load.run(
        daily_jobs.TRANSACTION.tables, ingested_since(period_start)
    )[gold.TRANSACTION]
    return flag_missed_corrections(load.warehouse).selectExpr(
        "source_system_transaction_id",
        "position_transaction_fact_key",
        f"{_run_number_expr('_created_run_id', second_result)} AS loaded_in_run",
        "as_of_date",
        "transaction_status",
        "transaction_amount_usd",
        "missed_correction",
    )

"""Reconciliation checks for rows dropped between layers and for inconsistent amounts."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from fundmill.commands import command
from fundmill.functions.dates import year_month
from fundmill.functions.sql import literal
from fundmill.operators.conform import clean, latest_records
from fundmill.operators.joins import skew_join
from fundmill.operators.sets import union_all
from fundmill.plans import gold
from fundmill.plans.silver import (
    AMOUNT_COLUMNS,
    ASSET,
    ENTITY,
    SECURITY,
    TEAM,
    TRANSACTION,
)
from fundmill.plans.tables import DerivedTableProvider, StoredTableProvider, open_tables
from fundmill.sources.raw import RawSource
from fundmill.warehouse.layout import pending_table_name
from fundmill.warehouse.quarantine import QUARANTINE, restore_quarantined_records


@command
def gold_unresolved_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the silver securities and transactions excluded from gold, with one row per missing parent."""
    tables = open_tables(spark, data_dir)
    securities = tables.own_securities()
    unresolved_securities = union_all(
        skew_join(
            securities, tables.silver(parent), parent.key, "left_anti"
        ).selectExpr(
            SECURITY.key,
            f"'{label}' AS missing_parent",
            f"{parent.key} AS parent_enterprise_key",
        )
        for label, parent in {"TEAM": TEAM, "ENTITY": ENTITY, "ASSET": ASSET}.items()
    )
    unresolved_transactions = skew_join(
        tables.silver(TRANSACTION), unresolved_securities, SECURITY.key, "left_semi"
    )
    return unresolved_securities.selectExpr(
        f"{literal(SECURITY.name)} AS source_table",
        f"{SECURITY.key} AS business_key",
        "missing_parent",
        "parent_enterprise_key",
    ).unionByName(
        unresolved_transactions.selectExpr(
            f"{literal(TRANSACTION.name)} AS source_table",
            f"{TRANSACTION.key} AS business_key",
            "'SECURITY' AS missing_parent",
            f"{SECURITY.key} AS parent_enterprise_key",
        )
    )


def _derived_layers(tables: DerivedTableProvider) -> dict[str, DataFrame]:
    resolved = tables.resolved_securities.selectExpr(SECURITY.key, "true AS resolved")
    classified = skew_join(
        tables.examined(TRANSACTION), resolved, SECURITY.key, "left"
    ).selectExpr(
        *gold.POSITION_GRAIN,
        *AMOUNT_COLUMNS,
        "CASE WHEN _failed_rules <> '' THEN 'rejected' WHEN resolved THEN 'fact' ELSE 'unresolved' END AS fate",
    )
    classified = tables.for_reuse(classified)
    by_outcome = {
        outcome: classified.where(f"fate = '{outcome}'")
        for outcome in ("rejected", "unresolved", "fact")
    }
    return {
        "source": classified,
        **by_outcome,
        "position": gold.summarize_positions(by_outcome["fact"]),
    }


def _stored_layers(
    tables: StoredTableProvider, raw: RawSource | None
) -> dict[str, DataFrame]:
    warehouse = tables.warehouse
    accepted = tables.silver(TRANSACTION)

    def deduplicate_and_clean(records: DataFrame) -> DataFrame:
        return clean(TRANSACTION, latest_records(TRANSACTION, records)).drop(
            "_ingested_at"
        )

    entries = warehouse.read(QUARANTINE, [TRANSACTION.name]).where(
        "resolution_status IN ('PENDING', 'REJECTED')"
    )
    rejected = deduplicate_and_clean(
        restore_quarantined_records(entries, TRANSACTION.source)
    ).join(accepted, TRANSACTION.key, "left_anti")
    return {
        "source": (
            deduplicate_and_clean(raw.read(TRANSACTION.source))
            if raw
            else accepted.unionByName(rejected)
        ),
        "rejected": rejected,
        "unresolved": warehouse.read(pending_table_name(gold.TRANSACTION.name)),
        "fact": tables.facts(),
        "position": tables.positions(),
    }


@command
def layer_reconciliation(
    spark: SparkSession, data_dir: str, raw_dir: str | None = None
) -> DataFrame:
    """Reconcile monthly transaction counts and USD totals across layers.

    Each transaction is rejected, reaches silver with an unresolved security, or becomes a fact; facts
    are then aggregated into positions. For a warehouse, each layer is totalled from its own stored
    table, so data loss between layers shows as a difference. Source totals come from ``raw_dir`` if given,
    otherwise from silver plus the quarantine. For a raw directory, the result is what a load would produce.
    """
    tables = open_tables(spark, data_dir)
    if isinstance(tables, StoredTableProvider):
        layers = _stored_layers(tables, RawSource(spark, raw_dir) if raw_dir else None)
    else:
        layers = _derived_layers(tables)
    month_expr = f"coalesce({year_month('as_of_date')}, 'UNDATED') AS month"
    all_layers = union_all(
        df.selectExpr(
            f"'{layer}' AS layer", month_expr, "transaction_amount_usd AS usd"
        )
        for layer, df in layers.items()
    )
    agg_exprs = []
    for layer in layers:
        agg_exprs.append(f"count_if(layer = '{layer}') AS {layer}_count")
        agg_exprs.append(
            f"coalesce(sum(usd) FILTER (WHERE layer = '{layer}'), 0) AS {layer}_usd"
        )
    return all_layers.groupBy("month").agg(*map(expr, agg_exprs))


@command
def transaction_fx_reconciliation(
    spark: SparkSession, data_dir: str, tolerance: Decimal = Decimal("0.01")
) -> DataFrame:
    """List facts whose USD amount differs from the local amount times the FX rate by more than ``tolerance``."""
    tables = open_tables(spark, data_dir)
    mismatches = (
        tables.facts("security_name")
        .selectExpr(
            "*", "round(transaction_amount_local * base_fx_rate, 4) AS expected_usd"
        )
        .selectExpr("*", "transaction_amount_usd - expected_usd AS difference_usd")
        .where(f"abs(difference_usd) > {literal(tolerance)}")
    )
    entities = tables.silver(ENTITY).selectExpr(ENTITY.key, "entity_name")
    return skew_join(mismatches, entities, ENTITY.key, "left").selectExpr(
        "source_system_transaction_id",
        "as_of_date",
        "entity_name",
        "security_name",
        "transaction_amount_usd",
        "CAST(expected_usd AS DECIMAL(38, 4)) AS expected_usd",
        "CAST(difference_usd AS DECIMAL(38, 4)) AS difference_usd",
    )

"""Publish a strictly matched variant of the security master, and the security master's change feed."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fundmill.commands import command
from fundmill.defaults import PERIOD_START
from fundmill.operators.diff import snapshot_diff
from fundmill.operators.joins import skew_join
from fundmill.operators.matching import (
    IDENTIFIER_FIELDS,
    count_candidates,
    explode_identifiers,
    level_name_expr,
)
from fundmill.plans.security_assembly import (
    IDENTIFIER_COLUMNS,
    MATCH_LEVELS,
    with_best_match,
)
from fundmill.plans.silver import MARKET_SECURITY, SECURITY
from fundmill.plans.tables import DerivedTableProvider, open_tables
from fundmill.session import run_in_parallel
from fundmill.sources.raw import RawSource, ingested_before
from fundmill.warehouse.store import Warehouse

STRICT_MASTER = "silver.security_market_wins"
MATCH_REVIEW = "silver.security_match_review"
CHANGE_FEED = "silver.security_changes"


def build_strict_master(internal_df: DataFrame, market_df: DataFrame) -> DataFrame:
    """Override internal identifiers with non-null market identifiers for securities with exactly one candidate."""
    counts_df = count_candidates(internal_df, SECURITY.key, market_df, MATCH_LEVELS)
    override_exprs = {
        c: f"coalesce(CASE WHEN match_count = 1 THEN match.{c} END, {c}) AS {c}"
        for c in IDENTIFIER_COLUMNS
    }
    return (
        with_best_match(internal_df, market_df)
        .join(counts_df, SECURITY.key, "left")
        .selectExpr(
            *(override_exprs.get(column, column) for column in internal_df.columns),
            """CASE WHEN match_count = 1 THEN 'MATCHED' WHEN match_count > 1 THEN 'AMBIGUOUS'
               ELSE 'UNMATCHED' END AS match_status""",
            f"{level_name_expr(MATCH_LEVELS)} AS match_key",
            "CASE WHEN match_count = 1 THEN 'EXACT' END AS match_confidence",
            "coalesce(match_count, 0) AS match_count",
        )
    )


def build_review_list(ambiguous_df: DataFrame, market_df: DataFrame) -> DataFrame:
    """List the ambiguous securities (side INTERNAL) and all their candidates (side MARKET) by identifier.

    A security's candidates are the MARKET rows that share one of its listed identifiers. Listing each side
    once per identifier avoids a row explosion when many records on both sides share a placeholder value.
    """
    internal_ids_df = explode_identifiers(
        ambiguous_df,
        MATCH_LEVELS,
        "'INTERNAL' AS side",
        f"{SECURITY.key} AS record_key",
        "security_name",
    )
    market_ids_df = explode_identifiers(
        market_df,
        MATCH_LEVELS,
        "'MARKET' AS side",
        "wso_security_id AS record_key",
        "security_name",
    )
    shared_ids_df = (
        internal_ids_df.select(*IDENTIFIER_FIELDS)
        .distinct()
        .join(
            market_ids_df.select(*IDENTIFIER_FIELDS).distinct(), list(IDENTIFIER_FIELDS)
        )
    )
    review_df = skew_join(
        internal_ids_df.unionByName(market_ids_df), shared_ids_df, IDENTIFIER_FIELDS
    )
    return review_df.selectExpr(
        f"{level_name_expr(MATCH_LEVELS)} AS match_key", "* EXCEPT (level)"
    )


@command
def security_assembly_market_wins(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish a security master in which market identifiers take precedence and ambiguous matches go to review."""
    tables = open_tables(spark, data_dir)
    internal_df, market_df = run_in_parallel(
        spark,
        tables.for_reuse,
        [tables.own_securities(), tables.silver(MARKET_SECURITY)],
    )
    with Warehouse(spark, warehouse_dir).change() as change:
        master_df = change.replace(
            STRICT_MASTER, build_strict_master(internal_df, market_df)
        ).read()
        change.replace(
            MATCH_REVIEW,
            build_review_list(master_df.where("match_status = 'AMBIGUOUS'"), market_df),
        )
    return master_df.selectExpr(
        SECURITY.key,
        *IDENTIFIER_COLUMNS,
        "match_status",
        "match_key",
        "match_confidence",
        "match_count",
    )


@command
def security_change_feed(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str | None = None,
    period_start: datetime = PERIOD_START,
) -> DataFrame:
    """Publish the changes to the security master since ``period_start``, with full before and after rows."""
    raw = RawSource(spark, raw_dir)
    old_df = DerivedTableProvider(raw.where(ingested_before(period_start))).silver(
        SECURITY
    )
    new_df = DerivedTableProvider(raw).silver(SECURITY)
    changes_df = snapshot_diff(
        old_df, new_df, [SECURITY.key], ignore=["_bronze_record_id"]
    )
    return (
        Warehouse(spark, warehouse_dir)
        .replace(CHANGE_FEED, changes_df)
        .selectExpr(
            SECURITY.key,
            "change_type",
            "changed_columns",
            "old_row.match_status AS old_match_status",
            "new_row.match_status AS new_match_status",
        )
    )

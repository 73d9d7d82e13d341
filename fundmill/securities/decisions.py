"""Record and apply data stewards' manual matches between internal and market securities.

Decisions are stored in a separate table and applied on every load and rematch of the security master. A manual
match therefore persists across redeliveries and rebuilds, and picks up changes to the linked market security.
"""

from pyspark.sql import DataFrame, SparkSession

from fundmill.commands import command
from fundmill.files.scratch import materialize
from fundmill.operators.dedup import first_per_key
from fundmill.operators.joins import skew_join
from fundmill.plans.catch_up import rematch_securities
from fundmill.plans.load import Load
from fundmill.plans.security_assembly import (
    IDENTIFIER_COLUMNS,
    MATCH_DECISIONS,
    MATCH_RESULT_COLUMNS,
    with_best_match,
)
from fundmill.plans.silver import MARKET_SECURITY, SECURITY
from fundmill.plans.tables import StoredTableProvider
from fundmill.quality.rejects import STEWARD_JOB
from fundmill.securities.master import build_review_list
from fundmill.warehouse.merge import upsert
from fundmill.warehouse.runlog import RunLog
from fundmill.warehouse.store import Warehouse

REJECTED_DECISIONS = "silver.security_refused_decisions"
AMBIGUOUS_REVIEW = "silver.security_ambiguous_review"


def record_decisions(warehouse: Warehouse, decisions_df: DataFrame) -> None:
    """Store rows of ``security_enterprise_key``, ``wso_security_id``, ``decided_by`` and ``decided_at``.

    A security's latest decision counts, and of simultaneous ones that with the least market id. A null
    market id withdraws the link. Rows without a security or a time are left out.
    """
    with RunLog(warehouse).change(STEWARD_JOB, MATCH_DECISIONS, "MERGE") as (
        change,
        run,
    ):
        valid_df = decisions_df.dropna(subset=[SECURITY.key, "decided_at"]).selectExpr(
            SECURITY.key,
            MARKET_SECURITY.key,
            "decided_by",
            "decided_at",
            f"{run.version} AS _version",
        )
        latest_df = first_per_key(
            valid_df,
            [SECURITY.key],
            f"decided_at DESC, {MARKET_SECURITY.key} NULLS LAST, decided_by",
        )
        staged = materialize(latest_df, "decisions")
        merge_result = upsert(
            change,
            MATCH_DECISIONS,
            staged,
            [SECURITY.key],
            update_when="new.decided_at > old.decided_at",
        )
        run.rows_read = staged.row_count
        run.rows_inserted, run.rows_updated = (
            merge_result.inserted.row_count,
            merge_result.updated.row_count,
        )


def resolve_security_master(load: Load) -> DataFrame:
    """Load the security master with the stored decisions applied, and publish the steward review tables.

    These list the rejected decisions with a reason, and the securities that are still ambiguous
    with their candidates. Returns each security's match. ``cascade_disagrees`` flags a manual
    match where identifier-based matching now selects a different market security.
    """
    warehouse = load.warehouse
    tables = StoredTableProvider(load.warehouse)
    load.run([MARKET_SECURITY, SECURITY])
    rematch_securities(load)
    master_df = warehouse.read(SECURITY.name)
    internal_df = tables.own_securities()
    market_df = tables.silver(MARKET_SECURITY)

    def filter_internal_by_master(condition: str) -> DataFrame:
        return internal_df.join(master_df.where(condition), SECURITY.key, "left_semi")

    with warehouse.change() as change:
        change.replace(
            AMBIGUOUS_REVIEW,
            build_review_list(
                filter_internal_by_master("match_status = 'AMBIGUOUS'"), market_df
            ),
        )
        if warehouse.has(MATCH_DECISIONS):
            change.replace(
                REJECTED_DECISIONS,
                _find_rejected_decisions(warehouse.read(MATCH_DECISIONS), master_df),
            )

    overridden_df = with_best_match(
        filter_internal_by_master("match_confidence = 'MANUAL'"), market_df
    )
    cascade_matches_df = overridden_df.selectExpr(
        SECURITY.key, "match.wso_security_id AS chosen"
    )
    return skew_join(master_df, cascade_matches_df, SECURITY.key, "left").selectExpr(
        *(
            SECURITY.key,
            MARKET_SECURITY.key,
            *IDENTIFIER_COLUMNS,
            *MATCH_RESULT_COLUMNS,
        ),
        f"(chosen <> {MARKET_SECURITY.key}) IS TRUE AS cascade_disagrees",
    )


def _find_rejected_decisions(
    decisions_df: DataFrame, master_df: DataFrame
) -> DataFrame:
    manual_matches_df = decisions_df.dropna(subset=MARKET_SECURITY.key).drop("_version")
    return (
        manual_matches_df.join(
            master_df.select(SECURITY.key, "match_status", "match_confidence"),
            SECURITY.key,
            "left",
        )
        .where("NOT match_confidence <=> 'MANUAL'")
        .selectExpr(
            *manual_matches_df.columns,
            "if(isnull(match_status), 'UNKNOWN_SECURITY', 'UNKNOWN_MARKET_SECURITY') AS reason",
        )
    )


@command
def apply_match_decisions(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str,
    decisions_path: str | None = None,
) -> DataFrame:
    """Record stewards' match decisions from a Parquet table, and apply all stored decisions to the security master."""
    load = Load.between(spark, raw_dir, warehouse_dir)
    if decisions_path:
        record_decisions(load.warehouse, spark.read.parquet(decisions_path))
    return resolve_security_master(load)

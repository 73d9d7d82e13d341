"""Suggest market securities by fuzzy name matching for internal securities with no identifier match."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from fundmill.commands import command
from fundmill.files.scratch import materialize
from fundmill.operators.dedup import top_n_per_key
from fundmill.operators.edit_distance import edit_distance_join
from fundmill.operators.joins import skew_join
from fundmill.plans.silver import MARKET_SECURITY, SECURITY
from fundmill.plans.tables import TableProvider, open_tables
from fundmill.session import run_in_parallel
from fundmill.warehouse.store import Warehouse

NAME_REVIEW = "silver.security_name_review"

_NORMALIZED_NAME = (
    r"trim(regexp_replace(upper(security_name), r'[ \xA0\x09-\x0D]+', ' '))"
)


def find_name_candidates(
    tables: TableProvider, max_distance: int = 2, listed: int = 5
) -> DataFrame:
    """Return the top ``listed`` market securities by name edit distance for each unmatched security, with both names.

    Names are compared after uppercasing and collapsing whitespace; blank names never match.
    ``candidate_count`` counts all candidates within ``max_distance``. A sole or strictly closest one is marked FUZZY.
    Matching runs on distinct names, so a name shared by many securities does not cause join fan-out.
    """
    unmatched_df = tables.silver(SECURITY).where("match_status = 'UNMATCHED'")
    internal_df = unmatched_df.selectExpr(
        SECURITY.key, "security_name", f"{_NORMALIZED_NAME} AS probe"
    ).where("probe <> ''")
    market_df = tables.silver(MARKET_SECURITY).selectExpr(
        MARKET_SECURITY.key,
        "security_name AS market_name",
        f"{_NORMALIZED_NAME} AS other",
    )
    internal_df, market_df = run_in_parallel(
        internal_df.sparkSession,
        tables.for_reuse,
        [internal_df, market_df.where("other <> ''")],
    )
    name_pairs_df = materialize(
        edit_distance_join(
            internal_df.select("probe"), market_df.select("other"), max_distance
        ),
        "names",
    ).read()

    # Use sort-merge joins instead of broadcasting: both sides grow with the tables, even if their files look small.
    counts_df = (
        skew_join(
            name_pairs_df, market_df.groupBy("other").count().hint("merge"), "other"
        )
        .groupBy("probe", "distance")
        .agg(expr("sum(count) AS count"))
        .groupBy("probe")
        .agg(
            expr("sum(count) AS candidate_count"),
            expr("min_by(count, distance) AS closest_count"),
        )
    )
    top_per_name_df = top_n_per_key(
        market_df, ["other"], MARKET_SECURITY.key, listed
    ).drop("_rank")
    candidates_df = skew_join(name_pairs_df, top_per_name_df.hint("merge"), "other")
    ranked_df = top_n_per_key(
        candidates_df,
        ["probe"],
        f"distance, {MARKET_SECURITY.key}",
        listed,
        "candidate_rank",
    )
    return skew_join(
        internal_df,
        ranked_df.join(counts_df.hint("merge"), "probe").hint("merge"),
        "probe",
    ).selectExpr(
        *(
            SECURITY.key,
            MARKET_SECURITY.key,
            "distance AS name_distance",
            "candidate_rank",
            "candidate_count",
        ),
        "CASE WHEN candidate_rank = 1 AND closest_count = 1 THEN 'FUZZY' END AS match_confidence",
        *("security_name", "market_name"),
    )


@command
def security_name_candidates(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    max_distance: int = 2,
    listed: int = 5,
) -> DataFrame:
    """Suggest the market securities closest in name to each unmatched security, and publish them for review."""
    suggestions_df = find_name_candidates(
        open_tables(spark, data_dir), max_distance, listed
    )
    return (
        Warehouse(spark, warehouse_dir)
        .replace(NAME_REVIEW, suggestions_df)
        .drop("security_name", "market_name")
    )

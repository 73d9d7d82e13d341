"""Reports on how internal securities match the market vendor's.

Matching always uses the original internal identifiers, never those filled in from an earlier match.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from fundmill.commands import command
from fundmill.operators.graph import connected_components
from fundmill.operators.joins import skew_join
from fundmill.operators.matching import (
    IDENTIFIER_FIELDS,
    find_candidate_pairs,
    explode_identifiers,
    level_name_expr,
)
from fundmill.operators.ordering import rank_in_chunks, with_range_id
from fundmill.plans.security_assembly import IDENTIFIER_COLUMNS, MATCH_LEVELS
from fundmill.plans.silver import MARKET_SECURITY, SECURITY, TRANSACTION
from fundmill.plans.tables import TableProvider, open_tables

_MATCH_COLUMNS = (*IDENTIFIER_COLUMNS, "security_type")


@command
def security_match_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each security by loan ID, then CUSIP, then ISIN, then ticker and type, and assign a match confidence."""
    return open_tables(spark, data_dir).matches()


@command
def security_match_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List and rank every market security that matches an internal security on any identifier, for steward review."""
    return rank_candidates(open_tables(spark, data_dir))


def rank_candidates(tables: TableProvider) -> DataFrame:
    """Return every pair that shares an identifier, ranked per security by match level and then market ID."""
    market_df = tables.silver(MARKET_SECURITY).selectExpr(
        "wso_security_id", *_MATCH_COLUMNS
    )
    market_df = with_range_id(market_df, "wso_security_id", "id_range")
    internal_df = tables.for_reuse(
        tables.own_securities().selectExpr(SECURITY.key, *_MATCH_COLUMNS)
    )
    pairs_df = find_candidate_pairs(
        internal_df,
        SECURITY.key,
        market_df,
        ["wso_security_id", "id_range"],
        MATCH_LEVELS,
    )
    return rank_in_chunks(
        pairs_df, [SECURITY.key], ["level", "id_range"], "wso_security_id"
    ).selectExpr(
        SECURITY.key,
        "wso_security_id",
        f"{level_name_expr(MATCH_LEVELS)} AS match_key",
        "rank AS match_rank",
        "key_size AS match_count",
    )


@command
def security_match_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the match outcomes per security type, with the transaction volume for each."""
    tables = open_tables(spark, data_dir)
    volumes_df = (
        tables.silver(TRANSACTION)
        .groupBy(SECURITY.key)
        .agg(
            expr("count(1) AS transactions"),
            expr("sum(abs(transaction_amount_usd)) AS gross"),
        )
    )
    outcomes_df = (
        tables.silver(SECURITY)
        .join(volumes_df, SECURITY.key, "left")
        .groupBy(
            "security_type",
            "match_status",
            expr("coalesce(match_key, 'NONE') AS match_key"),
        )
        .agg(
            expr("count(1) AS security_count"),
            expr("coalesce(sum(transactions), 0) AS transaction_count"),
            expr("coalesce(sum(gross), 0) AS gross_usd"),
        )
    )
    return outcomes_df.selectExpr(
        "* EXCEPT (transaction_count, gross_usd)",
        "security_count / sum(security_count) OVER (PARTITION BY security_type) AS share_of_type",
        "transaction_count",
        "gross_usd",
    )


@command
def market_orphan_securities(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the market securities that share no identifier with any internal security."""
    tables = open_tables(spark, data_dir)
    market_df = tables.silver(MARKET_SECURITY)
    internal_ids_df = explode_identifiers(
        tables.own_securities(), MATCH_LEVELS
    ).distinct()
    candidates_df = skew_join(
        explode_identifiers(market_df, MATCH_LEVELS, "wso_security_id"),
        internal_ids_df,
        IDENTIFIER_FIELDS,
        "left_semi",
    )
    orphans_df = market_df.join(candidates_df, "wso_security_id", "left_anti")
    return orphans_df.selectExpr(
        "wso_security_id", "security_type", "security_name", "status"
    )


@command
def duplicate_market_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the identifiers shared by multiple market securities, which make matches ambiguous."""
    return (
        explode_identifiers(
            open_tables(spark, data_dir).silver(MARKET_SECURITY),
            MATCH_LEVELS,
            "wso_security_id",
        )
        .groupBy(*IDENTIFIER_FIELDS)
        .agg(
            expr("count(1) AS security_count"),
            expr("min(wso_security_id) AS first_wso_security_id"),
            expr("max(wso_security_id) AS last_wso_security_id"),
        )
        .where("security_count > 1")
        .selectExpr(
            f"{level_name_expr(MATCH_LEVELS)} AS identifier_kind",
            "identifier_value",
            "identifier_scope AS security_type",
            f"* EXCEPT ({', '.join(IDENTIFIER_FIELDS)})",
        )
    )


@command
def security_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster internal and market securities into connected components linked by shared identifiers.

    A cluster with multiple records from one side indicates a duplicate or a conflict. Each record is linked
    only to the minimum node for each of its identifiers, so an identifier on n records produces n edges.
    """
    tables = open_tables(spark, data_dir)
    internal_df = tables.own_securities().selectExpr(
        "'INTERNAL' AS side", f"{SECURITY.key} AS record_key", *_MATCH_COLUMNS
    )
    market_df = tables.silver(MARKET_SECURITY).selectExpr(
        "'MARKET' AS side", "wso_security_id AS record_key", *_MATCH_COLUMNS
    )
    nodes_df = internal_df.unionByName(market_df).selectExpr(
        "*", "concat(side, ':', record_key) AS node"
    )
    records_df = tables.for_reuse(nodes_df)

    identifiers_df = explode_identifiers(records_df, MATCH_LEVELS, "node AS src")
    min_nodes_df = identifiers_df.groupBy(*IDENTIFIER_FIELDS).agg(
        expr("min(src) AS dst"), expr("count(1) AS holders")
    )
    edges_df = skew_join(
        identifiers_df, min_nodes_df.where("holders > 1"), IDENTIFIER_FIELDS
    )

    components_df = connected_components(edges_df)
    clusters_df = components_df.groupBy("component").agg(
        expr("min(node) AS cluster_id"),
        expr("count_if(startswith(node, 'INTERNAL:')) AS internal_count"),
        expr("count_if(startswith(node, 'MARKET:')) AS market_count"),
    )
    return records_df.join(
        skew_join(components_df, clusters_df, "component"), "node", "left"
    ).selectExpr(
        "side",
        "record_key",
        "coalesce(cluster_id, node) AS cluster_id",
        "coalesce(internal_count, bigint(side = 'INTERNAL')) AS internal_count",
        "coalesce(market_count, bigint(side = 'MARKET')) AS market_count",
    )

"""Build the security master by matching internal securities to vendor market data."""

from pyspark.sql import DataFrame

from fundmill.operators.joins import skew_join
from fundmill.operators.matching import MatchLevel, find_best_match, level_name_expr

# Public identifiers to match on, in descending order of priority.
MATCH_LEVELS = (
    MatchLevel("BANK_LOAN_ID", "bank_loan_id"),
    MatchLevel("CUSIP", "cusip"),
    MatchLevel("ISIN", "isin"),
    MatchLevel("TICKER_TYPE", "ticker", scope="security_type"),
)
IDENTIFIER_COLUMNS = tuple(level.column for level in MATCH_LEVELS)

# Columns added by assemble(): the match result and the lineage of the identifiers.
MATCH_RESULT_COLUMNS = ("match_status", "match_key", "match_confidence")
MATCH_LINEAGE_COLUMNS = (
    "wso_security_id",
    *(f"own_{column}" for column in IDENTIFIER_COLUMNS),
)

# The table of data stewards' manual matches, and the soft-delete timestamp for securities the vendor no longer lists.
MATCH_DECISIONS = "silver.security_match_decisions"
CLOSED_AT = "_closed_at"

_MARKET_COLUMNS = ("wso_security_id", *IDENTIFIER_COLUMNS)


def exclude_closed(df: DataFrame) -> DataFrame:
    """Filter out silver rows that were soft-deleted by a full snapshot."""
    return df.where(f"{CLOSED_AT} IS NULL") if CLOSED_AT in df.columns else df


def resolve_manual_links(decisions_df: DataFrame, market_df: DataFrame) -> DataFrame:
    """Join manual match decisions to active market securities, returning their identifiers in a ``linked`` struct."""
    identifiers_df = exclude_closed(market_df).selectExpr(
        "wso_security_id", f"struct({', '.join(_MARKET_COLUMNS)}) AS linked"
    )
    return skew_join(decisions_df, identifiers_df, "wso_security_id").select(
        "security_enterprise_key", "linked"
    )


def with_best_match(internal_df: DataFrame, market_df: DataFrame) -> DataFrame:
    """Add each internal security's highest-priority market match, breaking ties by lowest ``wso_security_id``."""
    return find_best_match(
        internal_df,
        "_bronze_record_id",
        exclude_closed(market_df),
        _MARKET_COLUMNS,
        MATCH_LEVELS,
    )


def assemble(
    internal_df: DataFrame, market_df: DataFrame, links_df: DataFrame | None = None
) -> DataFrame:
    """Match securities to market data, add the match status and confidence, and fill in missing identifiers.

    Internal values always take precedence. A CUSIP should be unique, so a match on one shared by
    several market securities is marked AMBIGUOUS. Ticker matches get lower confidence because tickers are reused.
    A link from :func:`resolve_manual_links` overrides any identifier match and gets MANUAL confidence.
    """
    matched_df = with_best_match(internal_df, market_df)
    is_manual = "false"
    if links_df is not None:
        matched_df = skew_join(matched_df, links_df, "security_enterprise_key", "left")
        is_manual = "linked IS NOT NULL"
        override_exprs = (
            f"if({is_manual}, NULL, level) AS level",
            "coalesce(linked, match) AS match",
        )
        matched_df = matched_df.selectExpr("* EXCEPT (level, match)", *override_exprs)
    level_name = level_name_expr(MATCH_LEVELS)
    is_ambiguous = f"{level_name} = 'CUSIP' AND holders > 1"
    return matched_df.selectExpr(
        *(
            f"coalesce({c}, match.{c}) AS {c}" if c in IDENTIFIER_COLUMNS else c
            for c in internal_df.columns
        ),
        f"""CASE WHEN {is_manual} THEN 'MATCHED' WHEN level IS NULL THEN 'UNMATCHED' WHEN {is_ambiguous} THEN 'AMBIGUOUS'
            ELSE 'MATCHED' END AS match_status""",
        f"CASE WHEN {is_ambiguous} THEN 'CUSIP_AMBIGUOUS' ELSE {level_name} END AS match_key",
        f"""CASE WHEN {is_manual} THEN 'MANUAL' WHEN {is_ambiguous} THEN 'LOW' WHEN {level_name} = 'TICKER_TYPE' THEN 'MEDIUM'
            WHEN level IS NOT NULL THEN 'HIGH' END AS match_confidence""",
        "match.wso_security_id",
        *(f"{column} AS own_{column}" for column in IDENTIFIER_COLUMNS),
    )

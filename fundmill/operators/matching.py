"""Match records across two tables on identifiers ranked by precedence.

Each record is exploded into one row per non-null identifier, so all levels are matched in a single
equi-join and missing identifiers are filtered out before it.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from fundmill.functions.sql import map_lookup
from fundmill.operators.dedup import first_per_key
from fundmill.operators.joins import many_to_many_join, skew_join

IDENTIFIER_FIELDS = ("identifier_value", "identifier_scope", "level")

_HAS_IDENTIFIER = "identifier_value IS NOT NULL AND identifier_scope IS NOT NULL"


@dataclass(frozen=True)
class MatchLevel:
    """An identifier column to match on. If ``scope`` is set, records must also be equal in that column."""

    name: str
    column: str
    scope: str | None = None

    @property
    def is_present(self) -> str:
        """A SQL predicate that is true if a record's identifier and scope (if any) are non-null."""
        return " AND ".join(
            f"{column} IS NOT NULL" for column in (self.column, self.scope) if column
        )


def level_name_expr(levels: Sequence[MatchLevel], index_expr: str = "level") -> str:
    """Return a SQL expression that maps an index into ``levels`` to that level's name."""
    return map_lookup(index_expr, dict(enumerate(level.name for level in levels)))


def _identifier_struct_expr(index: int, level: MatchLevel) -> str:
    scope = level.scope or "''"
    return f"struct({index} AS level, {level.column} AS identifier_value, {scope} AS identifier_scope)"


def _explode_identifiers_expr(levels: Sequence[MatchLevel]) -> str:
    return f"inline(array({', '.join(_identifier_struct_expr(index, level) for index, level in enumerate(levels))}))"


def explode_identifiers(
    records: DataFrame, levels: Sequence[MatchLevel], *columns: str
) -> DataFrame:
    """Return one row per record and non-null identifier, with ``columns`` and the ``IDENTIFIER_FIELDS``."""
    return records.selectExpr(*columns, _explode_identifiers_expr(levels)).where(
        _HAS_IDENTIFIER
    )


def find_best_match(
    records: DataFrame,
    record_id: str,
    targets: DataFrame,
    target_columns: Sequence[str],
    levels: Sequence[MatchLevel],
) -> DataFrame:
    """Return every record with its match in ``targets`` at the highest-precedence level that has one.

    Adds that ``level``, the number of targets matching at it (``holders``), and ``match``: the smallest
    of them as a struct of ``target_columns``. All three are null for unmatched records. Targets are
    aggregated to one row per identifier first, so a widely shared identifier causes no join fan-out.
    """
    lookup_df = (
        explode_identifiers(
            targets, levels, f"struct({', '.join(target_columns)}) AS other"
        )
        .groupBy(*IDENTIFIER_FIELDS)
        .agg(expr("min(other) AS match"), expr("count(1) AS holders"))
    )
    has_no_identifier = f"NOT ({' OR '.join(level.is_present for level in levels)})"
    exploded_df = records.selectExpr("*", _explode_identifiers_expr(levels)).where(
        f"{_HAS_IDENTIFIER} OR level = 0 AND {has_no_identifier}"
    )
    # Force a sort-merge join: Spark would size the lookup by its few source columns and broadcast millions of rows.
    joined_df = skew_join(
        exploded_df, lookup_df.hint("merge"), IDENTIFIER_FIELDS, "left"
    )
    best_match_df = first_per_key(joined_df, [record_id], "holders IS NULL, level")
    return best_match_df.selectExpr(
        *records.columns,
        "CASE WHEN holders > 0 THEN level END AS level",
        "holders",
        "match",
    )


def find_candidate_pairs(
    records: DataFrame,
    record_id: str,
    targets: DataFrame,
    target_columns: Sequence[str],
    levels: Sequence[MatchLevel],
) -> DataFrame:
    """Return every record-target pair that matches at any level, with its highest-precedence matching ``level``."""
    matched_df = many_to_many_join(
        explode_identifiers(records, levels, record_id),
        explode_identifiers(targets, levels, *target_columns),
        IDENTIFIER_FIELDS,
        exploded=True,
    )
    return matched_df.groupBy(record_id, *target_columns).agg(
        expr("min(level) AS level")
    )


def best_candidates(
    records: DataFrame,
    record_id: str,
    targets: DataFrame,
    target_columns: Sequence[str],
    levels: Sequence[MatchLevel],
) -> DataFrame:
    """Like :func:`find_candidate_pairs`, but generate only the pairs at each record's best matching level."""
    target_identifiers_df = explode_identifiers(targets, levels, *target_columns)
    matched_df = skew_join(
        explode_identifiers(records, levels, record_id),
        target_identifiers_df.select(*IDENTIFIER_FIELDS).distinct(),
        IDENTIFIER_FIELDS,
    )
    best_level_df = first_per_key(matched_df, [record_id], "level")
    return many_to_many_join(
        best_level_df, target_identifiers_df, IDENTIFIER_FIELDS
    ).select(record_id, *target_columns, "level")


def count_candidates(
    records: DataFrame, record_id: str, targets: DataFrame, levels: Sequence[MatchLevel]
) -> DataFrame:
    """Count the :func:`find_candidate_pairs` results for each matched record, without generating the pairs.

    Uses the inclusion-exclusion principle: add the targets that match at one level, subtract those that
    match at two, and so on. Each term is a count per combination of identifiers.
    """
    terms = []
    for size in range(1, len(levels) + 1):
        for subset in combinations(enumerate(levels), size):
            all_present = " AND ".join(level.is_present for _, level in subset)
            terms.append(
                f"CASE WHEN {all_present} THEN array({', '.join(_identifier_struct_expr(*c) for c in subset)}) END"
            )
    explode_terms_expr = f"explode(array_compact(array({', '.join(terms)}))) AS shared"

    target_counts_df = (
        targets.selectExpr(explode_terms_expr)
        .groupBy("shared")
        .agg(expr("count(1) AS holders"))
    )
    return (
        skew_join(
            records.selectExpr(record_id, explode_terms_expr),
            target_counts_df,
            "shared",
        )
        .groupBy(record_id)
        .agg(expr("sum(if(size(shared) % 2 = 1, holders, -holders)) AS match_count"))
    )

"""Operators for bitemporal data, which has both a valid time (effective dates) and a system time (when known).

A *version* is a :mod:`fundmill.operators.timelines` interval with a system-time range from ``known_from``
(inclusive) to ``known_to`` (exclusive); a null ``known_to`` marks the current version. A restatement closes
one version and opens another, so point-in-time queries remain reproducible.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from fundmill.operators.joins import skew_join
from fundmill.operators.ordering import versions
from fundmill.operators.timelines import in_force_on

IS_CURRENT_VERSION = "known_to IS NULL"


def known_at(system_time: str) -> str:
    """Return a SQL predicate that selects the versions that were current at ``system_time``."""
    return f"known_from <= {system_time} AND (known_to IS NULL OR known_to > {system_time})"


def build_system_time_versions(
    records: DataFrame, keys: Sequence[str], time_col: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Build versions from at most one record per key and ``time_col``. Unchanged records open no new version."""
    keyed = records.selectExpr(
        f"struct({', '.join(keys)}) AS _key", time_col, *tracked_cols
    )
    intervals = versions(keyed, "_key", time_col, tracked_cols)
    return intervals.selectExpr(
        "_key.*", *tracked_cols, "valid_from AS known_from", "valid_to AS known_to"
    )


def get_latest_values_by_view(
    active_versions: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    views: Mapping[str, str],
) -> DataFrame:
    """Return the ``value_col`` of each group's version with the latest effective date, in one column per view.

    A view is a system-time predicate such as :func:`known_at` or ``IS_CURRENT_VERSION``. Its column is null
    if no version matches.
    """
    agg_exprs = (
        f"max_by({value_col}, effective_date) FILTER (WHERE {predicate}) AS {name}"
        for name, predicate in views.items()
    )
    return active_versions.groupBy(*group_cols).agg(*map(expr, agg_exprs))


def bitemporal_join(
    df: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    date_col: str,
    value_col: str,
    views: Mapping[str, str],
) -> DataFrame:
    """Add to each row the ``value_col`` effective on its ``date_col``, as in :func:`get_latest_values_by_view`.

    The rows of ``df`` must be distinct. Views may reference its columns, so each row can have its own system
    time. Both time axes are part of the join condition, so the join emits only the few candidate versions.
    """
    join_condition = f"{in_force_on(date_col)} AND ({' OR '.join(f'({predicate})' for predicate in views.values())})"
    intervals = history.select(
        *keys, "effective_date", "end_date", "known_from", "known_to", value_col
    )
    return get_latest_values_by_view(
        skew_join(df, intervals, keys, "left", join_condition),
        df.columns,
        value_col,
        views,
    )

"""Validate effective-dated allocations of positions to teams."""

from decimal import Decimal

from pyspark.sql import DataFrame

from fundmill.files.scratch import materialize
from fundmill.operators.allocations import (
    TOLERANCE,
    exceeds_tolerance,
    warn_of_violations,
)
from fundmill.operators.timelines import (
    as_of_join,
    running_totals,
    active_interval_totals,
)
from fundmill.plans.gold import POSITION_GRAIN
from fundmill.plans.silver import ENTITY, TEAM


def check_dated_allocations(
    positions_df: DataFrame, allocations_df: DataFrame, tolerance: Decimal = TOLERANCE
) -> DataFrame:
    """Return and warn about misallocated positions, given effective-dated team allocations per entity.

    Each row of ``allocations_df`` assigns a team an ``allocation_pct`` of every position in an entity, from its
    ``effective_date`` until its ``end_date``. Positions with no allocated team are not reported.
    Totals are computed once per entity and change date, which avoids joining positions to individual allocations.
    """
    team_totals_df = active_interval_totals(
        allocations_df, [ENTITY.key, TEAM.key], held="1", pct="allocation_pct"
    )
    team_count_delta = "int(held > 0) - int(held - held_change > 0)"
    entity_totals_df = running_totals(
        team_totals_df, [ENTITY.key], team_count=team_count_delta, total="pct_change"
    )
    timeline_df = entity_totals_df.selectExpr(
        ENTITY.key,
        "day",
        "team_count",
        "CAST(total AS DECIMAL(18, 4)) AS total_allocation",
    )
    allocated_df = as_of_join(
        positions_df.selectExpr(*POSITION_GRAIN),
        "as_of_date",
        timeline_df,
        [ENTITY.key],
    )
    violations = materialize(
        allocated_df.where(f"team_count > 0 AND {exceeds_tolerance(tolerance)}"),
        "misallocated",
    )
    warn_of_violations(violations.row_count, "positions")
    return violations.read()

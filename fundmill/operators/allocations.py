"""Validation that allocation percentages sum to 1. Violations only log a warning."""

import logging
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from fundmill.functions.sql import literal

TOLERANCE = Decimal("0.001")

logger = logging.getLogger(__name__)


def exceeds_tolerance(tolerance: Decimal = TOLERANCE) -> str:
    """Return a SQL predicate that is true when ``total_allocation`` differs from 1 by more than ``tolerance``."""
    return f"abs(total_allocation - 1) > {literal(tolerance)}"


def find_allocation_violations(
    allocations: DataFrame, keys: Sequence[str], tolerance: Decimal = TOLERANCE
) -> DataFrame:
    """Return the keys whose ``allocation_pct`` does not sum to 1 within ``tolerance``, with ``total_allocation``."""
    totals = allocations.groupBy(*keys).agg(
        expr("sum(allocation_pct) AS total_allocation")
    )
    return totals.where(exceeds_tolerance(tolerance))


def warn_of_violations(count: int, label: str) -> str | None:
    """Log a warning if there are any violations, and return its message."""
    if not count:
        return None
    message = f"The allocations of {count} {label} do not add up to 1"
    logger.warning(message)
    return message

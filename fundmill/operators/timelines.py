"""Temporal operators: effective-dated intervals, running totals and as-of joins.

An *interval* is active from its ``effective_date`` (inclusive) to its ``end_date`` (exclusive); a null
end is open-ended. A *timeline* has at most one row per key and ``day``, valid until the key's next
row. Even a hot key has at most one row per calendar day, so windows over a timeline are safe from skew.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from fundmill.operators.joins import skew_join

_PAGE_SIZE = 32


def in_force_on(day: str) -> str:
    """Return a SQL predicate that is true if an interval is active on ``day``."""
    return f"effective_date <= {day} AND {not_ended_by(day)}"


def not_ended_by(day: str) -> str:
    """Return a SQL predicate that is true if an interval is active on ``day`` or starts later."""
    return f"(end_date IS NULL OR end_date > {day})"


def _day_window_spec(keys: Sequence[str]) -> str:
    return f"PARTITION BY {', '.join(keys)} ORDER BY day"


def _interval_endpoints(intervals: DataFrame) -> DataFrame:
    """Emit a row for each interval's start ``day`` with ``sign`` 1, and for its end day, if any, with -1."""
    endpoints_expr = "stack(2, effective_date, 1, end_date, -1) AS (day, sign)"
    return intervals.selectExpr("*", endpoints_expr).where("day IS NOT NULL")


def running_totals(
    changes: DataFrame, keys: Sequence[str], **amounts: str
) -> DataFrame:
    """Return a timeline of each amount's cumulative sum through ``day``, with the daily sum as ``<name>_change``."""
    daily_df = changes.groupBy(*keys, "day").agg(
        *(expr(f"sum({amount}) AS {name}_change") for name, amount in amounts.items())
    )
    return daily_df.selectExpr(
        "*",
        *(
            f"sum({name}_change) OVER ({_day_window_spec(keys)}) AS {name}"
            for name in amounts
        ),
    )


def active_interval_totals(
    intervals: DataFrame, keys: Sequence[str], **amounts: str
) -> DataFrame:
    """Return a timeline of each amount summed over the active intervals, using a sweep line over their endpoints."""
    signed_amounts = {
        name: f"if(sign > 0, {amount}, -({amount}))" for name, amount in amounts.items()
    }
    return running_totals(_interval_endpoints(intervals), keys, **signed_amounts)


def find_periods(
    timeline: DataFrame, keys: Sequence[str], condition: str, *aggregates: str
) -> DataFrame:
    """Find the maximal contiguous periods where ``condition`` holds (gaps and islands), with SQL aggregates for each.

    ``period_end`` is the first day after the period, or null if the period is open-ended.
    """
    islands_df = timeline.selectExpr(
        "*",
        f"lead(day) OVER ({_day_window_spec(keys)}) AS _until",
        f"count_if(({condition}) IS NOT TRUE) OVER ({_day_window_spec(keys)}) AS _breaks",
    )
    return (
        islands_df.where(condition)
        .groupBy(*keys, "_breaks")
        .agg(
            *map(
                expr,
                [
                    "min(day) AS period_start",
                    "max_by(_until, day) AS period_end",
                    *aggregates,
                ],
            )
        )
        .drop("_breaks")
    )


def latest_active_interval(
    intervals: DataFrame, keys: Sequence[str], *columns: str
) -> DataFrame:
    """Return a timeline of the active interval count (``in_force``) and the most recently started active interval.

    That interval is given by its ``effective_date`` and ``columns``, which are null when none is active.

    Comparing each change date of a key with each of its intervals would be quadratic. Instead, as in a
    segment tree, change dates are numbered as slots, and an interval covers its slots with at most two
    aligned blocks per power of two. A slot belongs to one block per power of two, and takes the latest
    interval across those blocks.
    """
    slots_df = _interval_endpoints(intervals).selectExpr(
        *keys,
        "day",
        "sign",
        f"struct(effective_date, {', '.join(columns)}) AS newest",
        "end_date",
        f"dense_rank() OVER ({_day_window_spec(keys)}) - 1 AS slot",
        f"sum(sign) OVER ({_day_window_spec(keys)}) AS in_force",
    )
    slots_df = slots_df.selectExpr(
        "*", f"max(slot) OVER (PARTITION BY {', '.join(keys)}) + 1 AS slot_count"
    )
    explode_powers_expr = "explode(sequence(0, length(bin(slot_count)) - 1)) AS power"

    slot_ranges_df = slots_df.groupBy(*keys, "newest", "end_date", "slot_count").agg(
        expr("min(slot) AS first_slot"),
        expr("if(end_date IS NULL, slot_count, max(slot)) AS end_slot"),
    )
    blocks_df = (
        slot_ranges_df.selectExpr("*", explode_powers_expr)
        .selectExpr(
            "*",
            "-shiftright(-first_slot, power) AS first_block",
            "shiftright(end_slot, power) AS end_block",
        )
        .where("first_block < end_block")
        .selectExpr(
            *keys,
            "power",
            "explode(array(first_block, end_block - 1)) AS block",
            "newest",
        )
        .groupBy(*keys, "power", "block")
        .agg(expr("max(newest) AS newest"))
    )
    slot_blocks_df = (
        slots_df.selectExpr(*keys, "day", "in_force", "slot", explode_powers_expr)
        .selectExpr("*", "shiftright(slot, power) AS block")
        .join(blocks_df, [*keys, "power", "block"], "left")
    )
    latest_df = slot_blocks_df.groupBy(*keys, "day", "in_force").agg(
        expr("max(newest) AS newest")
    )
    return latest_df.selectExpr(*keys, "day", "in_force", "newest.*")


def as_of_join(
    df: DataFrame, as_of_date: str, timeline: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add to each row the value columns of its key's latest timeline row on or before ``as_of_date``.

    The values are null if there is no such row. ``df`` is neither sorted nor grouped: the timeline is split
    into pages, and each row joins the one page covering its date and looks up its entry there. Hot keys are
    therefore split as in any other join, and a small timeline requires no shuffle of ``df`` at all.
    """
    value_columns = [
        column for column in timeline.columns if column not in (*keys, "day")
    ]
    pages_df = (
        timeline.selectExpr(
            *keys,
            f"struct(day, {', '.join(value_columns)}) AS entry",
            f"lead(day) OVER ({_day_window_spec(keys)}) AS next_day",
            f"(row_number() OVER ({_day_window_spec(keys)}) - 1) DIV {_PAGE_SIZE} AS page",
        )
        .groupBy(*keys, "page")
        .agg(
            expr("min(entry.day) AS _page_start"),
            expr("max_by(next_day, entry.day) AS _page_end"),
            expr("sort_array(collect_list(entry), false) AS _entries"),
        )
        .drop("page")
    )
    range_condition = f"{as_of_date} >= _page_start AND (_page_end IS NULL OR {as_of_date} < _page_end)"
    return (
        skew_join(df, pages_df, keys, "left", range_condition)
        .selectExpr(
            *df.columns,
            f"get(filter(_entries, entry -> entry.day <= {as_of_date}), 0) AS _entry",
        )
        .selectExpr(*df.columns, *(f"_entry.{column}" for column in value_columns))
    )

"""Monitor the six feeds for arrival gaps that breach their contracts' freshness SLAs.

The stream aggregates incoming rows to the first and last ingestion time per source and minute, so state
grows with elapsed time rather than data volume. Gaps are recomputed from that state after every
micro-batch. A watermark would drop a late row; here it splits the gap it falls into or withdraws the breach.

``audit.freshness_breaches`` holds the currently known breaches. ``audit.freshness_alerts`` gets one
row each time a breach is RAISED, ENDED or SHORTENED by a delivery, or WITHDRAWN, with ``late_rows``
counting the rows that fell within a previously reported gap.
"""

from collections.abc import Collection
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from fundmill.commands import command
from fundmill.defaults import REPORTING_TIME
from fundmill.files.scratch import materialize
from fundmill.files.segment import read_parquet_paths, write_segment
from fundmill.functions.dates import utc_date, utc_minute
from fundmill.functions.sql import literal, is_in
from fundmill.monitoring.contracts import with_contract_in_force
from fundmill.operators.diff import snapshot_diff
from fundmill.operators.joins import skew_join
from fundmill.operators.sets import union_all
from fundmill.sources.raw import RawSource, read_input
from fundmill.sources.schemas import RAW_TABLES
from fundmill.warehouse.follow import MICRO_BATCH_BYTES, run_stream
from fundmill.warehouse.runlog import RunLog
from fundmill.warehouse.store import Warehouse

FRESHNESS_JOB = "FRESHNESS_WATCH"
ARRIVALS = "audit.source_arrivals"
BREACHES = "audit.freshness_breaches"
ALERTS = "audit.freshness_alerts"

_GAP_KEYS = ("raw_table", "silence_start")
_EVALUATED_AT_MARK = f"{BREACHES}.judged_at"
_ARRIVAL_COLUMNS = {"raw_table": "string", "_ingested_at": "timestamp"}


def _bucket_arrivals(
    arrival_counts: DataFrame, sub_minute_sources: Collection[str]
) -> DataFrame:
    """Return the first and last arrival per source and minute. Sources with any sub-minute SLA keep every timestamp."""
    bucket_expr = f"if({is_in('raw_table', sub_minute_sources)}, _ingested_at, {utc_minute('_ingested_at')}) AS slot"
    aggregates = expr("min(_ingested_at) AS first_at"), expr(
        "max(_ingested_at) AS last_at"
    )
    return arrival_counts.groupBy("raw_table", expr(bucket_expr)).agg(*aggregates)


def find_breaches(buckets: DataFrame, contracts: DataFrame, now: datetime) -> DataFrame:
    """Find the gaps after arrival buckets that exceed the SLA of the contract in effect on the day the gap began.

    One window is partitioned by source and day; the other sees one row per day. The last gap extends to ``now``.
    """
    merged_buckets = (
        buckets.groupBy("raw_table", expr(f"{utc_date('slot')} AS day"), "slot")
        .agg(expr("min(first_at) AS first_at"), expr("max(last_at) AS silence_start"))
        .selectExpr(
            "*",
            "lead(first_at) OVER (PARTITION BY raw_table, day ORDER BY slot) AS later_that_day",
        )
    )
    days = (
        buckets.groupBy("raw_table", expr(f"{utc_date('slot')} AS day"))
        .agg(expr("min(first_at) AS first_at"))
        .selectExpr(
            "raw_table",
            "day",
            "lead(first_at) OVER (PARTITION BY raw_table ORDER BY day) AS on_a_later_day",
        )
    )
    sla_micros = "freshness_sla_minutes * 60000000L"
    overdue_micros = f"unix_micros(coalesce(silence_end, {literal(now)})) - unix_micros(silence_start) - {sla_micros}"
    return (
        merged_buckets.join(
            with_contract_in_force(days, contracts, "freshness_sla_minutes"),
            ["raw_table", "day"],
        )
        .selectExpr("*", "coalesce(later_that_day, on_a_later_day) AS silence_end")
        .where(f"{overdue_micros} > 0")
        .selectExpr(
            *(*_GAP_KEYS, "silence_end", "contract_id", "freshness_sla_minutes"),
            f"timestamp_micros(unix_micros(silence_start) + {sla_micros}) AS breached_at",
            f"({overdue_micros}) DIV 1000000 AS overdue_seconds",
        )
    )


def _count_late_rows(
    arrival_counts: DataFrame, previous_breaches: DataFrame, last_evaluated_at: datetime
) -> DataFrame:
    """Count the late-arriving rows that fall within each previously reported gap."""
    gaps = previous_breaches.selectExpr(
        *_GAP_KEYS, f"coalesce(silence_end, {literal(last_evaluated_at)}) AS until"
    )
    gaps_by_day = gaps.selectExpr(
        "*",
        f"explode(sequence({utc_date('silence_start')}, {utc_date('until')})) AS day",
    )
    arrivals_with_day = arrival_counts.selectExpr(
        "*", f"{utc_date('_ingested_at')} AS day"
    )
    is_within_gap = "silence_start < _ingested_at AND _ingested_at < until"
    late_arrivals = skew_join(
        arrivals_with_day, gaps_by_day, ["raw_table", "day"], also=is_within_gap
    )
    return late_arrivals.groupBy(*_GAP_KEYS).agg(expr("sum(count) AS late_rows"))


def _build_alerts(
    previous_breaches: DataFrame,
    breaches: DataFrame,
    late_counts: DataFrame,
    now: datetime,
) -> DataFrame:
    old_df, new_df = (
        df.select(*_GAP_KEYS, "silence_end") for df in (previous_breaches, breaches)
    )
    event_expr = """CASE change_type WHEN 'INSERT' THEN 'RAISED' WHEN 'DELETE' THEN 'WITHDRAWN'
        ELSE if(old_row.silence_end IS NULL, 'ENDED', 'SHORTENED') END AS event"""
    changes = snapshot_diff(old_df, new_df, _GAP_KEYS).join(
        late_counts, list(_GAP_KEYS), "left"
    )
    return changes.selectExpr(
        *_GAP_KEYS,
        "new_row.silence_end",
        event_expr,
        "coalesce(late_rows, 0) AS late_rows",
        f"{literal(now)} AS noted_at",
    )


def monitor_freshness(
    warehouse: Warehouse, arrivals: DataFrame, contracts: DataFrame, now: datetime
) -> None:
    """Record arrivals (``raw_table``, ``_ingested_at``) and update the breaches and alerts as of ``now``.

    All three tables are committed atomically, so replayed rows raise no alerts and are not counted as late.
    """
    with RunLog(warehouse).change(FRESHNESS_JOB, BREACHES, "STREAM") as (change, run):
        arrival_counts = materialize(
            arrivals.groupBy(*_ARRIVAL_COLUMNS).count().dropna(),
            "instants",
            arrived="sum(count)",
        )
        (sub_minute_sources,) = (
            contracts.where("freshness_sla_minutes < 1")
            .selectExpr("collect_set(raw_table)")
            .first()
        )
        buckets = change.append(
            ARRIVALS, _bucket_arrivals(arrival_counts.read(), sub_minute_sources)
        ).read()
        if warehouse.has(ARRIVALS):
            buckets = buckets.union(warehouse.read(ARRIVALS))
        breaches = change.replace(
            BREACHES, find_breaches(buckets, contracts, now)
        ).read()

        previous_breaches = (
            warehouse.read(BREACHES)
            if warehouse.has(BREACHES)
            else breaches.where("false")
        )
        late_counts = _count_late_rows(
            arrival_counts.read(),
            previous_breaches,
            datetime.fromisoformat(warehouse.mark(_EVALUATED_AT_MARK, str(now))),
        )
        event_metrics = {
            event.lower(): f"count_if(event = '{event}')"
            for event in ("RAISED", "WITHDRAWN")
        }
        alerts_df = _build_alerts(previous_breaches, breaches, late_counts, now)
        folder = warehouse.new_folder(ALERTS)
        alerts = change.append(
            ALERTS,
            write_segment(alerts_df, folder, late="sum(late_rows)", **event_metrics),
        )
        change.marks[_EVALUATED_AT_MARK] = now.isoformat()

        run.rows_read = arrival_counts.metrics["arrived"] or 0
        run.rows_inserted, run.rows_deleted = (
            alerts.metrics["raised"],
            alerts.metrics["withdrawn"],
        )
        run.rows_updated = alerts.row_count - run.rows_inserted - run.rows_deleted
        run.note = (
            f"{alerts.metrics['late'] or 0} rows came after their silence was reported"
        )


@command
def stream_freshness_breaches(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str | None = None,
    contracts_dir: str | None = None,
    now: datetime = REPORTING_TIME,
    interval: str | None = None,
    micro_batch_bytes: int = MICRO_BATCH_BYTES,
) -> DataFrame:
    """Report each arrival gap that exceeds its source's freshness SLA, exactly once.

    With an ``interval`` the job runs continuously and uses wall-clock time instead of ``now``, so it raises
    breaches even while all sources are idle. Contracts are reloaded for every micro-batch.
    """
    raw, warehouse, has_evaluated = (
        RawSource(spark, raw_dir),
        Warehouse(spark, warehouse_dir),
        False,
    )

    def process_micro_batch(arrivals: DataFrame) -> None:
        nonlocal has_evaluated
        contracts = read_input(spark, contracts_dir or raw_dir, "data_contracts")
        monitor_freshness(
            warehouse, arrivals, contracts, datetime.now(UTC) if interval else now
        )
        has_evaluated = True

    streams = [
        raw.stream(table, micro_batch_bytes).selectExpr(
            f"{literal(table.name)} AS raw_table", "_ingested_at"
        )
        for table in RAW_TABLES
    ]
    if interval:
        heartbeat = spark.readStream.format("rate").option("numPartitions", 1).load()
        streams.append(
            heartbeat.selectExpr(
                "string(NULL) AS raw_table", "timestamp AS _ingested_at"
            )
        )
    run_stream(union_all(streams), warehouse, BREACHES, process_micro_batch, interval)
    if not has_evaluated:
        process_micro_batch(read_parquet_paths(spark, _ARRIVAL_COLUMNS, []))
    return warehouse.read(BREACHES)

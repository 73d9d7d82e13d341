"""Running totals over the transaction feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from fundmill.commands import command
from fundmill.files.scratch import materialize
from fundmill.files.segment import write_segment
from fundmill.functions.dates import utc_date
from fundmill.functions.parsing import parse_date
from fundmill.operators.conform import filter_valid_rows
from fundmill.operators.dedup import first_per_key
from fundmill.plans.load import Load
from fundmill.plans.silver import PORTFOLIO, TRANSACTION
from fundmill.sources.raw import RawSource
from fundmill.streaming.conform import parent_reader
from fundmill.warehouse.follow import MICRO_BATCH_BYTES, run_stream
from fundmill.warehouse.id_filters import index_ids
from fundmill.warehouse.merge import (
    IS_NEWER_DELIVERY,
    DELIVERY_VERSION,
    overwrite_by_keys,
    read_candidate_rows,
    upsert,
)
from fundmill.warehouse.store import LAST_SEEN, Change, Warehouse

PORTFOLIO_TOTALS = "gold.portfolio_daily_totals"
CONTRIBUTIONS = "gold.portfolio_daily_contributions"
DELIVERY_MONITOR = "audit.transaction_deliveries"

_GROUP_KEYS = (PORTFOLIO.key, "as_of_date", "transaction_type")

# A total is null when all of its amounts are null, so non-null amounts are counted as well.
_MEASURES = ("transaction_count", "amount_count", "amount_sum")


def _replace_contributions(change: Change, valid_df: DataFrame) -> DataFrame:
    """Upsert each transaction's latest contribution; return the new (``added``) and previous (``withdrawn``) values."""
    warehouse, key = change.warehouse, TRANSACTION.key
    incoming_df = valid_df.selectExpr(
        key,
        f"{DELIVERY_VERSION} AS {LAST_SEEN}",
        f"struct({', '.join(_GROUP_KEYS)}, transaction_amount_usd) AS added",
    )
    latest = first_per_key(incoming_df, [key], f"{LAST_SEEN} DESC")
    if not warehouse.has(CONTRIBUTIONS):
        return (
            change.append(CONTRIBUTIONS, latest)
            .read()
            .selectExpr("added", "if(false, added, NULL) AS withdrawn")
        )

    latest = materialize(latest, "contributions")
    existing_df = read_candidate_rows(warehouse, CONTRIBUTIONS, latest, [key])
    updates_df = (
        latest.read()
        .alias("new")
        .join(existing_df.alias("old"), expr(f"new.{key} = old.{key}"), "left")
        .where(f"old.{key} IS NULL OR {IS_NEWER_DELIVERY}")
        .selectExpr("new.*", "old.added AS withdrawn")
    )
    return overwrite_by_keys(change, CONTRIBUTIONS, updates_df, [key]).read()


def update_totals(warehouse: Warehouse, valid_df: DataFrame) -> None:
    """Incrementally apply valid transactions to the stored totals, updating only the affected groups.

    A correction retracts the transaction's previous contribution. Contributions and totals are
    committed atomically, so reapplying the same rows is a no-op.
    """
    with warehouse.change() as change:
        deltas = (
            _replace_contributions(change, valid_df)
            .selectExpr("stack(2, added, 1, withdrawn, -1) AS (entry, sign)")
            .where("entry IS NOT NULL")
            .selectExpr("entry.*", "sign")
            .groupBy(*_GROUP_KEYS)
            .agg(
                expr("sum(sign) AS transaction_count"),
                expr(
                    "sum(if(transaction_amount_usd IS NULL, 0, sign)) AS amount_count"
                ),
                expr(
                    "CAST(coalesce(sum(sign * transaction_amount_usd), 0) AS DECIMAL(38, 4)) AS amount_sum"
                ),
            )
        )
        if not warehouse.has(PORTFOLIO_TOTALS):
            change.append(PORTFOLIO_TOTALS, deltas)
            return
        deltas = materialize(deltas, "deltas")
        existing_df = read_candidate_rows(
            warehouse, PORTFOLIO_TOTALS, deltas, _GROUP_KEYS
        )
        totals = (
            deltas.read()
            .alias("delta")
            .join(existing_df.alias("old"), list(_GROUP_KEYS), "left")
            .selectExpr(
                *_GROUP_KEYS,
                *(
                    f"delta.{name} + coalesce(old.{name}, 0) AS {name}"
                    for name in _MEASURES
                ),
            )
        )
        overwrite_by_keys(
            change,
            PORTFOLIO_TOTALS,
            totals,
            _GROUP_KEYS,
            keep_when="transaction_count > 0",
        )


@command
def stream_position_totals(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str | None = None,
    interval: str | None = None,
    micro_batch_bytes: int = MICRO_BATCH_BYTES,
) -> DataFrame:
    """Maintain daily totals per portfolio and transaction type, applying corrections as they arrive."""
    load = Load.between(spark, raw_dir, warehouse_dir)
    read_parent = parent_reader(load, TRANSACTION)

    def process_batch(batch_df: DataFrame) -> None:
        batch_df, read_batch_parent = load.narrow(
            TRANSACTION, batch_df, read_parent, CONTRIBUTIONS
        )
        parents = {parent: read_batch_parent(parent) for parent in TRANSACTION.parents}
        update_totals(
            load.warehouse,
            filter_valid_rows(TRANSACTION, batch_df, parents, latest_only=False),
        )
        index_ids(load.warehouse, CONTRIBUTIONS)

    run_stream(
        load.raw.stream(TRANSACTION.source, micro_batch_bytes),
        load.warehouse,
        PORTFOLIO_TOTALS,
        process_batch,
        interval,
    )
    return load.warehouse.read(PORTFOLIO_TOTALS).selectExpr(
        *_GROUP_KEYS,
        "transaction_count",
        "CASE WHEN amount_count > 0 THEN amount_sum END AS total_usd",
    )


@command
def stream_delivery_monitor(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str | None = None,
    backdated_days: int = 7,
    interval: str | None = None,
    micro_batch_bytes: int = MICRO_BATCH_BYTES,
) -> DataFrame:
    """Count total, undated, future-dated and backdated transaction rows per ingestion date.

    The streaming state is only one row per day, so no watermark is needed and late rows are always counted.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    daily_counts = (
        RawSource(spark, raw_dir)
        .stream(TRANSACTION.source, micro_batch_bytes)
        .selectExpr(
            f"{utc_date('_ingested_at')} AS ingest_date",
            f"{parse_date('as_of_date')} AS as_of_date",
        )
        .selectExpr("ingest_date", "datediff(ingest_date, as_of_date) AS lag_days")
        .groupBy("ingest_date")
        .agg(
            expr("count(1) AS row_count"),
            expr("count_if(lag_days IS NULL) AS undated_rows"),
            expr("count_if(lag_days < 0) AS future_rows"),
            expr(f"count_if(lag_days > {backdated_days}) AS backdated_rows"),
            expr("max(lag_days) AS max_lag_days"),
        )
    )

    def process_batch(batch_df: DataFrame) -> None:
        with warehouse.change() as change:
            updated_counts = write_segment(
                batch_df, warehouse.new_folder(DELIVERY_MONITOR)
            )
            upsert(
                change,
                DELIVERY_MONITOR,
                updated_counts,
                ["ingest_date"],
                update_when="true",
            )

    run_stream(
        daily_counts,
        warehouse,
        DELIVERY_MONITOR,
        process_batch,
        interval,
        output_mode="update",
        max_state_partitions=8,
    )
    return warehouse.read(DELIVERY_MONITOR)

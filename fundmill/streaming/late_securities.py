"""Streaming handling of transactions whose security arrives late."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from fundmill.commands import command
from fundmill.files.segment import write_segment
from fundmill.operators.joins import skew_join
from fundmill.plans.silver import SECURITY, TRANSACTION
from fundmill.sources.raw import RawSource
from fundmill.warehouse.follow import MICRO_BATCH_BYTES, run_stream
from fundmill.warehouse.merge import overwrite_by_keys, upsert
from fundmill.warehouse.store import Warehouse

HELD_TRANSACTIONS = "silver.held_transactions"
KNOWN_SECURITIES = "silver.security_first_seen"

_SECURITY_WAS_KNOWN = "(released_at <= held_at) IS TRUE"


def _with_release_status(
    transactions: DataFrame, known_securities: DataFrame
) -> DataFrame:
    return skew_join(transactions, known_securities, SECURITY.key, "left").selectExpr(
        *transactions.columns,
        "known_at AS released_at",
        "if(known_at IS NULL, 'PENDING', 'REPROCESSED') AS resolution_status",
    )


def update_held_transactions(warehouse: Warehouse, batch_df: DataFrame) -> None:
    """Update the held transactions table from a micro-batch of security and transaction rows.

    A security's first-seen timestamp can only move earlier, so a transaction that is not held now
    never will be and does not need to be stored. A held transaction is re-evaluated whenever a row for
    its security is read, and is deleted if that row shows the security was already known at ingestion.
    """
    key = SECURITY.key
    transactions = batch_df.where("is_transaction").selectExpr(
        "_record_id", key, "_ingested_at AS held_at"
    )
    securities = (
        batch_df.where("NOT is_transaction")
        .groupBy(key)
        .agg(expr("min(_ingested_at) AS known_at"))
    )
    with warehouse.change() as change:
        batch_securities = write_segment(
            securities, warehouse.new_folder(KNOWN_SECURITIES)
        )
        upsert(
            change,
            KNOWN_SECURITIES,
            batch_securities,
            [key],
            update_when="new.known_at < old.known_at",
        )
        if not warehouse.has(HELD_TRANSACTIONS):
            change.append(
                HELD_TRANSACTIONS,
                _with_release_status(transactions, batch_securities.read()).where(
                    f"NOT {_SECURITY_WAS_KNOWN}"
                ),
            )
            return

        known_securities = warehouse.read(KNOWN_SECURITIES).unionByName(
            batch_securities.read()
        )
        known_securities = known_securities.groupBy(key).agg(
            expr("min(known_at) AS known_at")
        )
        affected_df = skew_join(
            warehouse.read(HELD_TRANSACTIONS), batch_securities.read(), key, "left_semi"
        )
        status_df = _with_release_status(
            affected_df.select(*transactions.columns), known_securities
        ).unionByName(
            _with_release_status(transactions, known_securities).where(
                f"NOT {_SECURITY_WAS_KNOWN}"
            )
        )
        # Deduplicate, because a replayed micro-batch contains rows that are already stored.
        overwrite_by_keys(
            change,
            HELD_TRANSACTIONS,
            status_df.distinct(),
            ["_record_id"],
            f"NOT {_SECURITY_WAS_KNOWN}",
        )


@command
def stream_late_security_release(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str | None = None,
    interval: str | None = None,
    micro_batch_bytes: int = MICRO_BATCH_BYTES,
) -> DataFrame:
    """Hold transactions ingested before their security, and release them when it arrives."""
    raw = RawSource(spark, raw_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    securities, transactions = (
        raw.stream(table.source, micro_batch_bytes).selectExpr(
            "_record_id",
            f"{table.columns[SECURITY.key]} AS {SECURITY.key}",
            "_ingested_at",
            f"{table is TRANSACTION} AS is_transaction",
        )
        for table in (SECURITY, TRANSACTION)
    )
    stream_df = securities.unionByName(transactions).where(
        f"{SECURITY.key} IS NOT NULL"
    )
    run_stream(
        stream_df,
        warehouse,
        HELD_TRANSACTIONS,
        lambda batch_df: update_held_transactions(warehouse, batch_df),
        interval,
    )
    return warehouse.read(HELD_TRANSACTIONS)

"""Rebuild a silver table from its full history, with the same result as loading each batch in order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from fundmill.commands import command
from fundmill.files.scratch import materialize
from fundmill.functions.sql import alias_expressions
from fundmill.operators.conform import SilverTable, filter_by_record_type
from fundmill.operators.joins import skew_join
from fundmill.operators.sets import union_all
from fundmill.plans import silver_load
from fundmill.plans.daily_jobs import JOB_CODES
from fundmill.plans.load import Load
from fundmill.plans.silver import TRANSACTION
from fundmill.warehouse.quarantine import mark_reprocessed
from fundmill.warehouse.store import LAST_SEEN


def _with_merge_actions(table: SilverTable, prepared_df: DataFrame) -> DataFrame:
    """Add each valid row's merge ``_action`` and a ``_final`` flag marking the last write for its key.

    The input has at most one row per key and batch, so window size is bounded by the number of batches.
    """
    keys = ", ".join(table.keys)
    window_columns = {
        "_key_hash": f"xxhash64({keys})",
        "_alone": silver_load.REJECTED_ROW_DEDUP_KEY,
    }
    key_window = f"PARTITION BY _key_hash, {keys}, _alone"
    action = "CASE WHEN _previous IS NULL THEN 'INSERT' WHEN _previous <> _row_hash THEN 'UPDATE' ELSE 'UNCHANGED' END"
    last_write = f"max(CASE WHEN _action <> 'UNCHANGED' THEN _batch_order END) OVER ({key_window})"
    return (
        prepared_df.selectExpr("*", *alias_expressions(window_columns))
        .selectExpr(
            "*",
            f"lag(_row_hash) OVER ({key_window} ORDER BY _batch_order) AS _previous",
        )
        .selectExpr("*", f"{action} AS _action")
        .selectExpr("*", f"_batch_order = {last_write} AS _final")
        .withColumn(LAST_SEEN, expr(f"max({LAST_SEEN}) OVER ({key_window})"))
        .drop("_batch_order", "_previous", *window_columns)
    )


def backfill(load: Load, table: SilverTable) -> DataFrame:
    """Overwrite a table with the result of loading all its batches in order, and return row counts per batch.

    Runs in a single pass instead of one load per batch, because a row's merge action depends only on the
    previous valid row for its key. Batches are ordered by earliest ingestion time, then by ID. Archived rows
    whose keys are rebuilt move back to the live table.
    """
    raw_df = load.raw.read(table.source)
    batches_df = materialize(
        filter_by_record_type(table, raw_df)
        .groupBy("_batch_id")
        .agg(
            expr("count(1) AS rows_raw"),
            expr("struct(min(_ingested_at), _batch_id) AS _batch_order"),
        ),
        "batches",
    ).read()

    with load.log.change(JOB_CODES[table], table.name, "REBUILD") as (change, run):
        prepared_df = load.prepare_latest(run, table, raw_df, "_batch_id")
        actions_df = _with_merge_actions(
            table,
            skew_join(prepared_df, batches_df.drop("rows_raw"), "_batch_id", "left"),
        )
        written = silver_load.sort_out(
            change, run, table, actions_df, routes={"superseded": "NOT _final"}
        )
        final = written.accepted
        change.replace(
            table.name,
            final.only(c for c in final.columns if c not in ("_action", "_final")),
        )
        for archive in load.warehouse.places(table.name)[1:]:
            change.replace(
                archive,
                load.warehouse.read(archive).join(
                    final.read(), list(table.keys), "left_anti"
                ),
            )
        mark_reprocessed(change, run, final)
        run.rows_inserted = final.row_count

    rejected_df = (
        written.entries.read().select("_batch_id", "_bronze_record_id").distinct()
    )
    outcomes_df = union_all(
        [
            rejected_df.selectExpr("_batch_id", "'REJECT' AS _action"),
            *(
                segment.read().select("_batch_id", "_action")
                for segment in written.valid.values()
            ),
        ]
    )
    counts_df = outcomes_df.groupBy("_batch_id").agg(
        expr("count(1) AS rows_read"),
        expr("count_if(_action = 'REJECT') AS rows_rejected"),
        expr("count_if(_action = 'INSERT') AS rows_inserted"),
        expr("count_if(_action = 'UPDATE') AS rows_updated"),
        expr("count_if(_action = 'UNCHANGED') AS rows_unchanged"),
    )
    return batches_df.select("_batch_id", "rows_raw").join(counts_df, "_batch_id")


@command
def transaction_batch_backfill(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the silver transactions from all batches, and return insert, update and reject counts per batch."""
    return backfill(Load.between(spark, raw_dir, warehouse_dir), TRANSACTION)

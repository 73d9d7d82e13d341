"""Run Structured Streaming queries that write to a warehouse."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from fundmill.warehouse.store import Warehouse

# A backlog is processed in micro-batches of about this size, to limit reprocessing after a failure.
MICRO_BATCH_BYTES = 256 * 2**30

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def run_stream(
    stream_df: DataFrame,
    warehouse: Warehouse,
    checkpoint_name: str,
    process_batch: Callable[[DataFrame], None],
    interval: str | None = None,
    output_mode: str = "append",
    max_state_partitions: int | None = None,
) -> None:
    """Call ``process_batch`` on each micro-batch until the stream is drained or, with an interval, stopped.

    Progress is checkpointed inside the warehouse under ``checkpoint_name``. The last micro-batch is replayed
    after a crash, so ``process_batch`` must commit a single change and be idempotent. Streams with little
    state can set ``max_state_partitions``, since each state store partition writes a file per micro-batch.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream_df.writeStream.foreachBatch(lambda batch_df, _: process_batch(batch_df))
        .outputMode(output_mode)
        .option(
            "checkpointLocation", f"{warehouse.root}/_checkpoints/{checkpoint_name}"
        )
        .trigger(**trigger)
    )
    # The query copies the session config at startup, so the override only needs to cover start().
    with _limit_shuffle_partitions(stream_df.sparkSession, max_state_partitions):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def _limit_shuffle_partitions(spark: SparkSession, limit: int | None) -> Iterator[None]:
    if limit is None or int(spark.conf.get(_SHUFFLE_PARTITIONS)) <= limit:
        yield
        return
    original_value = spark.conf.get(_SHUFFLE_PARTITIONS, None)
    spark.conf.set(_SHUFFLE_PARTITIONS, limit)
    try:
        yield
    finally:
        if original_value is None:
            spark.conf.unset(_SHUFFLE_PARTITIONS)
        else:
            spark.conf.set(_SHUFFLE_PARTITIONS, original_value)

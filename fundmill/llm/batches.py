"""Apply Python functions to DataFrame partitions, using Arrow for input and output."""

from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_ROWS_PER_BATCH = 256


def _to_python_values(column: pa.Array) -> Iterable:
    if pa.types.is_list(column.type) and pa.types.is_integer(column.type.value_type):
        return column.to_numpy(zero_copy_only=False)
    return column.to_pylist()


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_BATCH):
            yield from zip(
                *map(_to_python_values, batch.slice(start, _ROWS_PER_BATCH).columns),
                strict=True,
            )


def map_batches(
    df: DataFrame,
    transform: Callable[[Iterable[pa.RecordBatch]], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Stream each partition through ``transform``, which takes Arrow batches and yields tuples matching ``schema``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = iter(transform(batches))
        while chunk := list(islice(results, _ROWS_PER_BATCH)):
            columns = zip(zip(*chunk, strict=True), arrow_schema.types, strict=True)
            yield pa.record_batch(
                [pa.array(values, dtype) for values, dtype in columns],
                schema=arrow_schema,
            )

    return df.mapInArrow(process_partition, schema)


def map_rows(
    df: DataFrame, transform: Callable[[Iterable[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Like :func:`map_batches`, but ``transform`` takes row tuples instead of Arrow batches.

    Integer arrays are passed as NumPy arrays. Only a few hundred rows are converted to Python objects at a time.
    """
    return map_batches(df, lambda batches: transform(_rows(batches)), schema)

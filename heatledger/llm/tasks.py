"""Run Python functions over Arrow batches inside Spark tasks."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import islice, starmap

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from heatledger.functions.columns import Expression, as_column

# Number of rows converted to Python objects at a time; the rest of a batch stays in Arrow format to save memory.
_BATCH_SIZE = 512


def apply_batch_udf(
    func: Callable[[Iterator[tuple]], Iterable], return_type: str, *columns: Expression
) -> Column:
    """Apply ``func`` as an Arrow UDF that takes the rows of a batch and yields one ``return_type`` value per row."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batch(*arrays: pa.Array) -> pa.Array:
        return pa.chunked_array(
            _iter_arrow_arrays(func(_iter_rows(arrays)), arrow_type), arrow_type
        ).combine_chunks()

    return arrow_udf(process_batch, spark_type)(*map(as_column, columns))


def apply_row_udf(func: Callable, return_type: str, *columns: Expression) -> Column:
    """Apply ``func`` to each row's ``columns`` and return a column of type ``return_type``."""
    return apply_batch_udf(lambda rows: starmap(func, rows), return_type, *columns)


def map_partitions(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream each partition through ``func``, which may yield any number of rows."""
    spark_type = DataType.fromDDL(schema)
    arrow_type = to_arrow_type(spark_type)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = func(row for batch in batches for row in _iter_rows(batch.columns))
        return map(
            pa.RecordBatch.from_struct_array, _iter_arrow_arrays(results, arrow_type)
        )

    return df.mapInArrow(process_partition, spark_type)


def _iter_rows(arrays: Sequence[pa.Array]) -> Iterator[tuple]:
    for start in range(0, len(arrays[0]), _BATCH_SIZE):
        yield from zip(
            *[array.slice(start, _BATCH_SIZE).to_pylist() for array in arrays]
        )


def _iter_arrow_arrays(values: Iterable, arrow_type: pa.DataType) -> Iterator[pa.Array]:
    values = iter(values)
    while chunk := list(islice(values, _BATCH_SIZE)):
        yield pa.array(chunk, arrow_type)

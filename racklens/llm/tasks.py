"""Utilities for running Arrow and NumPy code on size-bounded batches in Spark tasks."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from racklens.llm.arrays import slice_by_budget

# Bytes of text a task processes at a time. Intermediate arrays use about 20x as much memory.
BLOCK_BYTES = 4 << 20

# Number of vector entries packed into each shuffled row.
_ENTRIES_PER_ROW = 32

Batches = Iterator[pa.RecordBatch]


class _PickleByValue:
    """Wrapper that serializes a value with its class definitions and unpickles to that value."""

    def __init__(self, value):
        self.value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self.value),)


def broadcast(spark: SparkSession, value) -> Broadcast:
    """Broadcast a size-bounded model to executors that do not have this package installed."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


@contextmanager
def lent(spark: SparkSession, value) -> Iterator[Broadcast]:
    """Broadcast `value` for the duration of the context and destroy the broadcast on exit."""
    broadcast_var = broadcast(spark, value)
    try:
        yield broadcast_var
    finally:
        broadcast_var.destroy()


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Run `mapInArrow` on batches capped at about `BLOCK_BYTES`, regardless of session config."""

    def split_batches(batches: Batches) -> Batches:
        for batch in batches:
            n_rows = max(
                1, ceil(len(batch) / max(1, round(batch.nbytes / BLOCK_BYTES)))
            )
            yield from (
                batch.slice(start, n_rows) for start in range(0, len(batch), n_rows)
            )

    return df.mapInArrow(lambda batches: func(split_batches(batches)), schema)


def text_blocks(
    batches: Iterable[pa.RecordBatch], column: str | int = "text"
) -> Batches:
    """Split batches of any size at row boundaries into blocks of about `BLOCK_BYTES` of text."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        yield from (
            batch[row_slice] for row_slice in slice_by_budget(sizes, BLOCK_BYTES)
        )


def with_arrow_columns(
    df: DataFrame,
    input_cols: Sequence[str],
    output_ddl: str,
    compute: Callable[..., Sequence],
) -> DataFrame:
    """Add the columns in `output_ddl` by applying `compute` to Arrow arrays of `input_cols`.

    Does not shuffle. Existing columns that share a name with an output column are replaced. All
    others are preserved, regardless of their names.
    """
    added_schema = StructType.fromDDL(output_ddl)
    types = [to_arrow_type(field.dataType) for field in added_schema]
    names = [name.lower() for name in df.columns]
    input_indices = [names.index(name.lower()) for name in input_cols]
    replaced_names = {name.lower() for name in added_schema.names}
    retained_indices = [i for i, name in enumerate(names) if name not in replaced_names]
    renamed_df = df.toDF(*map(str, range(len(names))))
    schema = StructType(
        [renamed_df.schema[i] for i in retained_indices] + added_schema.fields
    )
    out_names = schema.names
    is_text = df.dtypes[input_indices[0]][1] == "string"

    def append_columns(batches: Batches) -> Batches:
        for block in text_blocks(batches, input_indices[0]) if is_text else batches:
            values = compute(*(block[i] for i in input_indices))
            arrays = [
                pa.array(column, dtype)
                for column, dtype in zip(values, types, strict=True)
            ]
            yield pa.record_batch(
                [*(block[i] for i in retained_indices), *arrays], names=out_names
            )

    result_df = map_batches(renamed_df, append_columns, schema)
    return result_df.toDF(
        *(df.columns[i] for i in retained_indices), *added_schema.names
    )


def with_safe_column_names(df: DataFrame, column: str) -> tuple[DataFrame, str]:
    """Rename columns by position to avoid collisions, and also return the new name of `column`."""
    names = [f"column_{i}" for i in range(len(df.columns))]
    return df.toDF(*names), names[df.columns.index(column)]


def sum_vectors(
    df: DataFrame, size: int, to_vectors: Callable[[Batches], Iterable[np.ndarray]]
) -> np.ndarray:
    """Sum the vectors of length `size` that `to_vectors` produces for each partition.

    Spark aggregates the partial sums by block, so the driver collects one vector regardless of the
    number of tasks.
    """
    shape = (ceil(size / _ENTRIES_PER_ROW), _ENTRIES_PER_ROW)
    names = [f"entry_{i}" for i in range(_ENTRIES_PER_ROW)]

    def sum_batches(batches: Batches) -> Batches:
        total = np.zeros(shape)
        for vector in to_vectors(batches):
            total.ravel()[:size] += vector.ravel()
        block_ids = np.flatnonzero(total.any(axis=1))
        yield pa.record_batch([block_ids, *total[block_ids].T], names=["block", *names])

    blocks = map_batches(
        df, sum_batches, "block long, " + ", ".join(f"{n} double" for n in names)
    )
    block_ids, *sums = blocks.groupBy("block").sum(*names).toArrow().columns
    result = np.zeros(shape)
    result[block_ids.to_numpy()] = np.column_stack(
        [column.to_numpy() for column in sums]
    )
    return result.ravel()[:size]

"""Helpers for running array code on size-bounded batches in Spark tasks and joining the results to the input rows."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import tillhouse
from tillhouse.llm.arrays import run_offsets
from tillhouse.operators.joins import skew_join

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(tillhouse)

Value = TypeVar("Value")

SLICE_SIZE = 2**20


def share(spark: SparkSession, factory: Callable[[], Value]) -> Callable[[], Value]:
    """Broadcast a factory function. Each Python worker calls it once and caches the result for later tasks."""
    broadcast = spark.sparkContext.broadcast({"recipe": cloudpickle.dumps(factory)})

    def get_value() -> Value:
        if "value" not in broadcast.value:
            broadcast.value["value"] = cloudpickle.loads(broadcast.value["recipe"])()
        return broadcast.value["value"]

    return get_value


def bounded_slices(column: pa.Array, size: int = SLICE_SIZE) -> Iterator[slice]:
    """Yield slices of consecutive rows with about ``size`` bytes or list elements in total. Rows are never split."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(column.type) else pc.binary_length
    )
    cumulative_sizes = np.cumsum(
        length_fn(column).fill_null(0).to_numpy(), dtype=np.int64
    )
    return (
        slice(start, end)
        for start, end in pairwise(run_offsets(cumulative_sizes // size).tolist())
    )


def bounded_batches(
    batches: Iterable[pa.RecordBatch], size_by: str, size: int = SLICE_SIZE
) -> Iterator[pa.RecordBatch]:
    return (
        batch[rows]
        for batch in batches
        for rows in bounded_slices(batch[size_by], size)
    )


def group_aligned_batches(
    batches: Iterable[pa.RecordBatch],
    keys: Sequence[str],
    size_by: str,
    size: int = SLICE_SIZE,
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Like :func:`bounded_batches` for rows sorted by numeric keys, but keep groups intact and yield their offsets."""

    def get_group_offsets(batch: pa.RecordBatch) -> np.ndarray:
        return run_offsets(*(batch[key].to_numpy() for key in keys))

    buffer: list[pa.RecordBatch] = []
    for batch in bounded_batches(batches, size_by, size):
        last_group_start = get_group_offsets(batch)[-2]
        if last_group_start or (
            buffer and any(buffer[-1][key][-1] != batch[key][0] for key in keys)
        ):
            aligned_batch, buffer = (
                pa.concat_batches([*buffer, batch[:last_group_start]]),
                [],
            )
            yield aligned_batch, get_group_offsets(aligned_batch)
        buffer.append(batch[last_group_start:])
    if buffer:
        aligned_batch = pa.concat_batches(buffer)
        yield aligned_batch, get_group_offsets(aligned_batch)


def map_column(
    function: Callable[[pa.Array], pa.Array],
    column: Column | str,
    return_type: str,
    size: int = SLICE_SIZE,
) -> Column:
    """Apply an Arrow array function to size-bounded slices of a text or list column."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            function(batch[rows])
            for batch in batches
            for rows in bounded_slices(batch, size)
        )

    # Mark the UDF nondeterministic, or the optimizer inlines it into every filter and column that uses its result.
    return F.arrow_udf(apply, return_type).asNondeterministic()(column)


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def content_hash() -> Column:
    """Return the SHA-256 of each row's text."""
    return F.unhex(F.sha2(text_or_empty(), 256))


def temp_column_name() -> str:
    return f"_{uuid.uuid4().hex}"


def expand_struct(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a top-level column, replacing any existing column with the same name."""
    temp_col = temp_column_name()
    df = df.withColumn(temp_col, struct_col)
    return df.withColumns(
        {field: F.col(temp_col)[field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def attach(
    df: DataFrame, key: Column, results_df: DataFrame, result_key: str
) -> DataFrame:
    """Left join the non-key columns of ``results_df``, which must have at most one row per key. Hot keys are salted."""
    key_col = temp_column_name()
    result_col = temp_column_name()
    lookup_df = results_df.select(
        result_key, F.struct(*results_df.drop(result_key).columns)
    ).toDF(key_col, result_col)
    joined_df = skew_join(
        df.withColumn(key_col, key), lookup_df, [key_col], "left", salted=True
    )
    return expand_struct(joined_df, F.col(result_col)).drop(key_col, result_col)

"""Helpers for applying Python functions to DataFrame partitions as streams of small Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from subtally.llm.rows import with_fields

BATCH_BYTES = 4 * 1024 * 1024

Item = TypeVar("Item")
Rows = Iterator[tuple]


def batch_by_weight(
    items: Iterable[Item], weight_fn: Callable[[Item], int], limit: int
) -> Iterator[list[Item]]:
    """Group consecutive items into batches, yielding each once its total weight reaches or exceeds `limit`."""
    batch, total = [], 0
    for item in items:
        batch.append(item)
        total += weight_fn(item)
        if total >= limit:
            yield batch
            batch, total = [], 0
    if batch:
        yield batch


def map_partitions_to_batches(
    df: DataFrame, func: Callable[[Rows], Iterable[Sequence]], schema: str
) -> DataFrame:
    """Apply `func` to each partition. It takes row tuples and yields batches with one array per column of `schema`."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True)
        )
        for columns in func(rows):
            yield _to_record_batch(columns, arrow_schema)
        _release_buffers()

    _limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(process_partition, schema)


def map_partitions_to_rows(
    df: DataFrame, func: Callable[[Rows], Iterable[tuple]], schema: str
) -> DataFrame:
    """Apply `func` to each partition. It takes row tuples and yields tuples that match `schema`."""

    def generate_batches(rows: Rows) -> Iterator[Sequence]:
        for batch in batch_by_weight(func(rows), _estimate_row_bytes, BATCH_BYTES):
            yield list(zip(*batch, strict=True))

    return map_partitions_to_batches(df, generate_batches, schema)


def add_computed_columns(
    df: DataFrame,
    input_col: Column,
    init_fn: Callable[[], Callable[[list], Iterable[tuple]]],
    schema: str,
) -> DataFrame:
    """Add the columns of `schema`, computed from `input_col`, replacing existing columns with the same names.

    Each task calls `init_fn` once to get a function that maps a list of input values to one tuple per value.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    @arrow_udf(spark_schema)
    def compute_columns(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compute = init_fn()
        for batch in batches:
            columns = list(zip(*compute(batch.to_pylist()), strict=True)) or [[]] * len(
                arrow_schema
            )
            yield _to_record_batch(columns, arrow_schema).to_struct_array()
        _release_buffers()

    _limit_arrow_batch_size(df.sparkSession)
    return with_fields(df, compute_columns(input_col), spark_schema.names)


def sum_vectors(
    df: DataFrame, func: Callable[[Rows], np.ndarray], size: int
) -> np.ndarray:
    """Sum the per-partition vectors returned by `func`. Spark aggregates them, so only the total is collected."""

    def emit_nonzero_entries(rows: Rows) -> Iterator[Sequence]:
        vector = func(rows)
        indices = np.flatnonzero(vector)
        yield indices, vector[indices]

    sums = (
        map_partitions_to_batches(df, emit_nonzero_entries, "place long, value double")
        .groupBy("place")
        .sum("value")
        .toArrow()
    )
    total = np.zeros(size)
    total[sums[0].to_numpy()] = sums[1].to_numpy()
    return total


def _to_record_batch(columns: Sequence, arrow_schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        pa.array(column, field.type)
        for column, field in zip(columns, arrow_schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)


def _release_buffers() -> None:
    """Release unused Arrow memory, which a reused Python worker would otherwise retain between tasks."""
    pa.default_memory_pool().release_unused()


def _estimate_row_bytes(row: tuple[Any, ...]) -> int:
    return sum(
        64 + len(value) if isinstance(value, bytes | str) else 64 for value in row
    )


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap batches at `BATCH_BYTES`. With documents, Spark's default of 10,000 rows could exhaust worker memory."""
    if spark._jsparkSession.sessionState().conf().arrowMaxBytesPerBatch() > BATCH_BYTES:
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)

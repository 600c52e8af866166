"""Helpers for combining and deduplicating DataFrames, and for creating and collecting small ones."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Literal

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc_nulls_last
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Deduplication sort columns in priority order, each preferring its highest or lowest value. Nulls always sort last.
Precedence = Mapping[str, Literal["highest", "lowest"]]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def precedence_sort_order(precedence: Precedence) -> list[Column]:
    """Return sort expressions that put the highest-precedence row first."""
    sort_functions = {"highest": desc_nulls_last, "lowest": asc_nulls_last}
    return [
        sort_functions[direction](column) for column, direction in precedence.items()
    ]


def deduplicate_by_key(
    df: DataFrame, key_cols: Sequence[str], precedence: Precedence
) -> DataFrame:
    """Keep the first complete row for each key, ordered by `precedence`.

    Spark applies a map-side window group limit to this pattern, so a hot key shuffles only one row
    per task.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*key_cols).orderBy(*precedence_sort_order(precedence))
    )
    return (
        df.withColumn("_position", row_number)
        .where(col("_position") == 1)
        .drop("_position")
    )


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from a few local rows. Using Arrow gives it a known size and avoids Python workers."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def collect_summary(summary: DataFrame, max_rows: int) -> list[Row]:
    """Collect a small aggregate to the driver, raising an error rather than truncating if it exceeds `max_rows`."""
    rows = summary.take(max_rows + 1)
    if len(rows) > max_rows:
        raise ValueError(
            f"expected a summary of at most {max_rows} rows of {summary.columns}"
        )
    return rows

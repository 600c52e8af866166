"""Test helpers for building small inputs and comparing results regardless of row order."""

import csv
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from subtally.definitions import compile_definition
from subtally.models.graph import Models
from subtally.operators.frames import create_small_df
from subtally.sources.plain_tables import PlainTable
from subtally.sources.raw import SOURCE_COLUMNS, raw_schema
from subtally.sources.tables import Table

EXPORT_LINES_ARROW_SCHEMA = pa.schema(
    {
        "line_id": pa.int64(),
        "source_name": pa.string(),
        "file_name": pa.string(),
        "exported_on": pa.date32(),
        "line_no": pa.int64(),
        "line_text": pa.string(),
    }
)

# Make small inputs run like large ones: no automatic broadcast joins, and groups spread across many tasks.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.shuffle.partitions": 7,
}

_SPARK_TYPE_NAMES = {"varchar": "string", "integer": "int"}


def write_source(path: Path, source: str, rows: Iterable[Sequence]) -> None:
    schema = (
        EXPORT_LINES_ARROW_SCHEMA
        if source == "export_lines"
        else pa.schema(dict.fromkeys(SOURCE_COLUMNS[source], "string"))
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def write_tables(data_dir: Path, tables: Mapping[str, Iterable[Sequence]]) -> str:
    """Write each source and 'export_lines' as Parquet and return the directory. Omitted tables are empty."""
    for source in SOURCE_COLUMNS:
        write_source(data_dir / f"raw_{source}.parquet", source, tables.get(source, []))
    write_source(
        data_dir / "export_lines.parquet",
        "export_lines",
        tables.get("export_lines", []),
    )
    return str(data_dir)


def write_csv_exports(
    export_dir: Path, tables: Mapping[str, Iterable[Sequence]], suffix: str = ""
) -> str:
    """Write one CSV export for each given source and return the directory."""
    export_dir.mkdir(exist_ok=True)
    for source, rows in tables.items():
        with (export_dir / f"{source}{suffix}.csv").open(
            "w", newline="", encoding="utf-8"
        ) as file:
            csv.writer(file).writerows([SOURCE_COLUMNS[source], *rows])
    return str(export_dir)


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def make_models(spark: SparkSession, **tables: Sequence[Sequence]) -> Models:
    """Build the models from the given raw rows per source. Omitted tables are empty."""
    return Models(
        lambda source: create_small_df(
            spark, tables.get(source, []), raw_schema(source).toDDL()
        )
    )


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, optionally selecting only the given columns."""
    return sort_rows(df.select(*columns).collect() if columns else df.collect())


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def run_reference_sql(name: str, data_dir: str) -> duckdb.DuckDBPyRelation:
    connection = duckdb.connect()
    for file in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(file)).create_view(file.stem)
    return connection.sql(compile_definition(name))


def assert_matches_reference(actual_df: DataFrame, name: str, data_dir: str) -> None:
    """Assert that the DataFrame has the same columns, types and rows as the named reference SQL query."""
    expected = run_reference_sql(name, data_dir)
    types = [str(column_type).lower() for column_type in expected.types]
    assert actual_df.dtypes == [
        (n, _SPARK_TYPE_NAMES.get(t, t))
        for n, t in zip(expected.columns, types, strict=True)
    ]
    assert_same_rows(actual_df.collect(), expected.fetchall())


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that rows match in any order, comparing floats with a tolerance and other values exactly."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert all(
            _values_match(*pair) for pair in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopped_before_commit(table: Table | PlainTable, after: int = 0) -> Iterator[None]:
    """Inject and expect a crash once the block has made `after` commits to the table and written the next one's files."""
    table_cls = type(table)
    last_version = table.version() + after
    original_publish = table_cls._publish

    def publish_or_crash(self: Table | PlainTable, commit) -> None:
        if self.location == table.location and self.version() >= last_version:
            raise SimulatedCrash("stopped before a commit")
        original_publish(self, commit)

    with patch.object(table_cls, "_publish", publish_or_crash), pytest.raises(
        Exception, match="stopped before a commit"
    ):
        yield


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override the Spark session configuration."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)

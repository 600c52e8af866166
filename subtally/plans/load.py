"""Load CSV exports into raw tables with all columns as strings.

Each delivered source replaces its table atomically, so an interrupted load leaves no partial table. If a source
is missing, or its files do not match that source, a warning is logged and the existing table is kept.
"""

import logging
from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    create_map,
    expr,
    inline,
    isnull,
    lit,
    when,
)

from subtally.operators.concurrent import side_by_side
from subtally.operators.frames import create_small_df, union_all
from subtally.sources.csv_files import CsvDropFolder
from subtally.sources.csv_lines import with_line_numbers
from subtally.sources.export_lines import parse_lines, rejects
from subtally.sources.partitioned import write_partitioned
from subtally.sources.raw import SOURCE_COLUMNS, raw_schema
from subtally.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

_REJECTS_SCHEMA = "file_name string, line_no bigint, line_text string, problem string"


class LoadResult(NamedTuple):
    """A source's load status ('loaded', 'skipped' or 'refused'), stored row count and rejected line count."""

    source: str
    status: str
    row_count: int
    rejected_lines: int


def load_folder(
    drop_folder: CsvDropFolder,
    warehouse: Warehouse,
    sources: Iterable[str] = SOURCE_COLUMNS,
) -> list[LoadResult]:
    """Load `sources` from a folder of CSV files. A source whose file fingerprint is unchanged is not reloaded.

    Each table's metadata records the detected `delimiters`, and its data files keep each row's CSV file name.
    """

    def get_numbered_rejects(written_df: DataFrame) -> DataFrame:
        return with_line_numbers(written_df.filter("NOT is_record"), written_df).filter(
            "line_no > 1"
        )

    def load_source(source: str) -> LoadResult:
        if not drop_folder.has(source):
            return _keep_existing_table(
                warehouse, source, "skipped", "nothing was delivered"
            )
        fingerprint = drop_folder.fingerprint(source)
        if warehouse.raw(source).notes().get("files") != fingerprint:
            scan_result = drop_folder.scan(source)
            if scan_result.refusal:
                return _keep_existing_table(
                    warehouse, source, "refused", scan_result.refusal
                )
            source_metadata = {
                "files": fingerprint,
                "delimiters": scan_result.delimiters,
            }
            _write_raw_and_rejects(
                warehouse,
                source,
                scan_result.lines,
                source_metadata,
                get_numbered_rejects,
                headers=scan_result.files,
            )
        return _get_loaded_result(warehouse, source)

    return side_by_side(warehouse.spark, load_source, list(sources))


def load_lines(lines_df: DataFrame, warehouse: Warehouse) -> list[LoadResult]:
    """Load exports delivered as a table of lines. Lines from unknown sources are ignored."""

    def load_source(source: str) -> LoadResult:
        if lines_df.filter(col("source_name") == source).isEmpty():
            return _keep_existing_table(
                warehouse, source, "skipped", "nothing was delivered"
            )
        _write_raw_and_rejects(
            warehouse,
            source,
            parse_lines(lines_df, source),
            {},
            lambda df: df.filter("NOT is_record"),
        )
        return _get_loaded_result(warehouse, source)

    return side_by_side(warehouse.spark, load_source, list(SOURCE_COLUMNS))


def build_load_report(warehouse: Warehouse, results: Sequence[LoadResult]) -> DataFrame:
    """Return control totals for every stored column, for reconciliation with the source system."""
    return union_all(
        _compute_column_totals(warehouse.raw(result.source).read(), result)
        for result in results
    )


def build_dialect_report(
    warehouse: Warehouse, results: Sequence[LoadResult]
) -> DataFrame:
    """Return the control totals of a loaded folder, with the delimiters detected for each source."""
    source_delimiters = [
        (r.source, ", ".join(warehouse.raw(r.source).notes().get("delimiters", [])))
        for r in results
    ]
    delimiter = create_map(*(lit(item) for pair in source_delimiters for item in pair))[
        col("source_name")
    ]
    return build_load_report(warehouse, results).select(
        "source_name",
        "column_name",
        delimiter.alias("delimiter"),
        "row_count",
        "null_count",
        "total_chars",
    )


def _compute_column_totals(df: DataFrame, result: LoadResult) -> DataFrame:
    column_stats = [
        expr(
            f"('{name}' AS name, count_if({name} IS NULL) AS nulls, sum(length({name})) AS chars)"
        )
        for name in df.columns
    ]
    return (
        df.agg(count("*").alias("row_count"), array(*column_stats).alias("columns"))
        .select("row_count", inline("columns"))
        .select(
            lit(result.source).alias("source_name"),
            col("name").alias("column_name"),
            lit(result.status).alias("status"),
            "row_count",
            col("nulls").alias("null_count"),
            coalesce("chars", lit(0)).alias("total_chars"),
            lit(result.rejected_lines).cast("bigint").alias("rejected_lines"),
        )
    )


def _write_raw_and_rejects(
    warehouse: Warehouse,
    source: str,
    parsed_df: DataFrame,
    source_metadata: dict,
    get_rejects: Callable[[DataFrame], DataFrame],
    headers: int = 0,
) -> None:
    """Parse and write all lines in one pass, with valid records in one partition and other lines in another.

    The valid partition becomes the raw table. It is committed last because its metadata marks the source as loaded.
    """
    table = warehouse.raw(source)
    observation = Observation()
    temp_dir = table.draft_folder()
    is_record = isnull("problem")
    flagged_df = parsed_df.withColumns(
        {"line_text": when(~is_record, col("line_text")), "is_record": is_record}
    )
    count_metrics = count_if("is_record").alias("rows"), count("*").alias("lines")
    write_partitioned(
        flagged_df.observe(observation, *count_metrics), temp_dir, ["is_record"]
    )

    rejected_count = observation.get["lines"] - observation.get["rows"] - headers
    if rejected_count:
        rejects_df = rejects(
            get_rejects(
                warehouse.spark.read.schema(flagged_df.schema).parquet(temp_dir)
            )
        )
    else:
        rejects_df = create_small_df(warehouse.spark, [], _REJECTS_SCHEMA)
    warehouse.rejected(source).replace(rejects_df)
    metadata = {
        **source_metadata,
        "rows": observation.get["rows"],
        "rejected": rejected_count,
    }
    table.adopt(f"{temp_dir}/is_record=true", raw_schema(source), metadata)


def _get_loaded_result(warehouse: Warehouse, source: str) -> LoadResult:
    metadata = warehouse.raw(source).notes()
    level = logging.WARNING if metadata["rejected"] else logging.INFO
    logger.log(
        level,
        "%s: %d rows loaded, %d lines set aside",
        source,
        metadata["rows"],
        metadata["rejected"],
    )
    return LoadResult(source, "loaded", metadata["rows"], metadata["rejected"])


def _keep_existing_table(
    warehouse: Warehouse, source: str, status: str, reason: str
) -> LoadResult:
    logger.warning("%s: %s, so any older table stays", source, reason)
    table = warehouse.raw(source)
    return LoadResult(source, status, table.read().count() if table.exists() else 0, 0)

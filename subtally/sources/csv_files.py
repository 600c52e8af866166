"""Read and write folders of CSV files with header rows, preserving every value as an unmodified string.

Reading needs no options. Each file's delimiter is detected as the one that yields the most known columns in its header.
Lines may end in LF or CRLF, and quoted values may contain line breaks.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from fnmatch import fnmatch
from operator import itemgetter
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_size,
    bit_xor,
    bool_or,
    col,
    expr,
    lit,
    min_by,
    regexp_extract,
    struct,
    transform,
)

from subtally.functions.csv_fields import (
    has_odd_quotes,
    header_names,
    split_fields,
    without_return,
)
from subtally.operators.frames import create_small_df
from subtally.operators.joins import join_dimension
from subtally.sources.csv_lines import (
    by_delimiter,
    join_multiline_records,
    with_line_numbers,
    scan_lines,
)
from subtally.sources.export_lines import layout_of, records, values_and_problem
from subtally.sources.paths import StoragePath, list_files, modified_since_oldest
from subtally.sources.raw import SOURCE_COLUMNS
from subtally.sources.scratch import materialize

DELIMITERS = {",": "comma", ";": "semicolon", "\t": "tab", "|": "pipe"}

# Gzip files are not splittable and are read by a single task, so limit their size.
ROWS_PER_COMPRESSED_FILE = 500_000

# Escape quotes by doubling them, treat backslashes as literals, and preserve leading and trailing whitespace.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Summary metrics across all files, observed during the header detection job.
_HEADER_SUMMARY_EXPRS = {
    "files": "count(*)",
    "delimiters": "array_join(sort_array(collect_set(if(known > 0, delimiter, NULL))), '')",
    "has_open_quotes": "count_if(has_open_quote) > 0",
    "foreign_file": "coalesce(min(if(known = 0, file_name, NULL)), '')",
}


def write_csv(df: DataFrame, folder: str, *, compress: bool = False) -> None:
    """Export a DataFrame as UTF-8 CSV files with headers. Nulls and empty strings both become empty fields.

    Files are written to a temporary sibling of `folder`, which is renamed on completion, so an interrupted write leaves
    the previous export intact. The previous export is then retained as `_<name>.replaced-<id>`. Raises FileExistsError
    if `folder` contains anything other than a previous export. If `compress` is set, the files are gzipped.
    """
    spark, export_id = df.sparkSession, uuid4().hex
    target_path = StoragePath(spark, folder)
    if not all(
        name == "_SUCCESS" or fnmatch(name.removesuffix(".gz"), "part-*.csv")
        for name in target_path.children()
    ):
        raise FileExistsError(f"{folder} holds something other than an earlier export")
    temp_path = target_path.sibling(f"_{target_path.name}.draft-{export_id}")
    compression_options = (
        {"compression": "gzip", "maxRecordsPerFile": ROWS_PER_COMPRESSED_FILE}
        if compress
        else {}
    )
    df.write.options(**_CSV_OPTIONS, **compression_options, emptyValue="").csv(
        str(temp_path)
    )
    if target_path.exists():
        target_path.move_to(
            target_path.sibling(f"_{target_path.name}.replaced-{export_id}")
        )
    temp_path.move_to(target_path)


@dataclass(frozen=True)
class ParsedFiles:
    """Parsed CSV `lines`, with their values and `problem` column, plus metadata from the file headers.

    Header lines are included, with `problem` set to 'header'. `refusal` is the reason the files cannot be treated as
    the full table: a header has no known columns, or no header is usable.
    """

    lines: DataFrame
    files: int
    delimiters: list[str]
    refusal: str | None


def parse_files(lines: DataFrame, columns: Sequence[str]) -> ParsedFiles:
    """Parse `columns` from the output of `scan_lines`, using each file's own header.

    A first pass detects the headers without splitting data lines. If it finds no unclosed quotes, lines are then parsed
    directly from the files.
    """
    observation = Observation()
    layouts = materialize(
        _detect_file_layouts(lines, columns).observe(
            observation,
            *(expr(sql).alias(name) for name, sql in _HEADER_SUMMARY_EXPRS.items()),
        )
    )
    file_count, delimiters, has_open_quotes, unrecognized_file = itemgetter(
        *_HEADER_SUMMARY_EXPRS
    )(observation.get)
    if has_open_quotes and delimiters:
        lines = join_multiline_records(lines, layouts, delimiters)
    parsed_lines = (
        join_dimension(lines, layouts, "file_name", "inner", spread_by="line_text")
        .withColumn("line_text", without_return("line_text"))
        .withColumn("fields", by_delimiter(delimiters or [","], split_fields))
        .select(*lines.columns, "header", *values_and_problem(columns))
        .withColumn("problem", expr("if(line_text = header, 'header', problem)"))
        .drop("header")
    )
    rejection_reason = (
        f"the header of {unrecognized_file} has no known column"
        if unrecognized_file
        else None if delimiters else "no usable header"
    )
    return ParsedFiles(
        parsed_lines,
        file_count,
        [DELIMITERS[delimiter] for delimiter in delimiters],
        rejection_reason,
    )


def read_csv(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read `columns` from the CSV files at `path`, skipping malformed records."""
    return records(parse_files(scan_lines(spark, path), columns).lines).select(*columns)


@dataclass(frozen=True)
class CsvDropFolder:
    """A CSV landing folder. A source's files are `<source>.csv`, `<source>_*.csv` and all files in `<source>/`."""

    spark: SparkSession
    folder: str

    def has(self, source: str) -> bool:
        subfolder_glob = StoragePath(self.spark, f"{self.folder}/{source}/[^_.]*")
        return (
            subfolder_glob.matches_any()
            or StoragePath(
                self.spark, f"{self.folder}/{source}{{,_*}}.csv"
            ).matches_any()
        )

    def files(self, source: str) -> DataFrame:
        """List the source's files with `list_files`, adding `exported_on` from the last yyyy-mm-dd in each path."""
        if not self.has(source):
            return create_small_df(
                self.spark, [], "file_name string, exported_on date, fingerprint long"
            )
        export_date = regexp_extract("file_name", r".*(\d{4}-\d\d-\d\d)", 1).try_cast(
            "date"
        )
        return list_files(self.spark, self._pattern(source)).withColumn(
            "exported_on", export_date
        )

    def fingerprint(self, source: str) -> str:
        """Return a hash that changes when a source file is added, removed or rewritten. Reads metadata only."""
        return str(self.files(source).agg(bit_xor("fingerprint")).first()[0])

    def scan(self, source: str, file_filter: Column | None = None) -> ParsedFiles:
        return parse_files(
            scan_lines(self.spark, self._pattern(source), file_filter),
            SOURCE_COLUMNS[source],
        )

    def parsed(self, source: str, files: DataFrame | None = None) -> DataFrame:
        """Return numbered data lines from at least the given `files`, with the same schema as `parse_lines`."""
        materialized_lines = materialize(
            self.scan(
                source, None if files is None else modified_since_oldest(files)
            ).lines
        )
        return (
            with_line_numbers(materialized_lines, materialized_lines)
            .filter("line_no > 1")
            .withColumn("line_id", lit(None).cast("long"))
        )

    def _pattern(self, source: str) -> str:
        return f"{self.folder}/{{{source}.csv,{source}_*.csv,{source}}}"


def _detect_file_layouts(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Detect each file's `header`, `delimiter` and layout, and whether any line has an unclosed quote.

    `known` is the number of expected columns found in the header, or -1 if the header has malformed quoting.
    """
    contains_column_sql = " OR ".join(
        f"contains(line_text, '{name}')" for name in columns
    )
    # Group by the few candidate header lines to avoid the sort needed to take the first string across all lines.
    headers = (
        lines.groupBy(
            "file_name",
            expr(f"if(block = 0 AND ({contains_column_sql}), line_text, '')").alias(
                "header"
            ),
        )
        .agg(
            expr("min(if(block = 0, position, NULL)) AS position"),
            bool_or(has_odd_quotes(col("line_text"))).alias("is_odd"),
        )
        .groupBy("file_name")
        .agg(
            min_by("header", "position").alias("header"),
            bool_or("is_odd").alias("has_open_quote"),
        )
        .withColumn("header", without_return("header"))
        # A file with CR-only line endings would otherwise be parsed as one long header with no records.
        .withColumn("header", expr(r"if(contains(header, '\r'), '', header)"))
    )
    header = col("header")
    candidate_parses = [
        struct(
            lit(delimiter).alias("mark"), header_names(header, delimiter).alias("names")
        )
        for delimiter in DELIMITERS
    ]
    match_counts = transform(
        "readings.names",
        lambda names: array_size(array_intersect(names, lit(list(columns)))),
    )
    return (
        headers.withColumn("readings", array(*candidate_parses))
        .withColumn("known", match_counts)
        .withColumn(
            "best",
            expr("get(readings, int(array_position(known, array_max(known))) - 1)"),
        )
        .select(
            *headers.columns,
            expr("coalesce(array_max(known), -1) AS known"),
            col("best.mark").alias("delimiter"),
            *layout_of(col("best.names"), columns),
        )
    )

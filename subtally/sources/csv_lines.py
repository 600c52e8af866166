"""Read the physical lines of text files in blocks, assign line numbers, and reassemble multiline records."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    sequence,
    sort_array,
    struct,
    when,
)

from subtally.functions.csv_fields import (
    has_odd_quotes,
    may_begin_record,
    may_end_record,
    split_fields,
    without_return,
)
from subtally.operators.joins import join_dimension, split_by_keys
from subtally.operators.ordered import (
    preceding_max,
    lead_struct,
    lag_struct,
    row_number,
    with_window_measures,
)
from subtally.sources.scratch import materialize, materialize_with_check

# A quote that is not closed within this many lines is treated as unmatched, and its line is rejected.
MAX_RECORD_LINES = 100_000

_LINE_KEY = ["file_name", "line_no"]


def scan_lines(
    spark: SparkSession, path: str, file_filter: Column | None = None
) -> DataFrame:
    """(file_name, block, position, line_text) for every line, with any carriage return that ends it.

    Many tasks read one large file. Positions are consecutive within a block, and hold only for this one reading.
    """
    text_df = spark.read.text(path, lineSep="\n")
    return (text_df if file_filter is None else text_df.filter(file_filter)).selectExpr(
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS position",
        "value AS line_text",
    )


def with_line_numbers(lines: DataFrame, materialized_lines: DataFrame) -> DataFrame:
    """Add `line_no` to a subset of `materialized_lines`: position in the block plus preceding blocks' line count."""
    preceding_count = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("block")
    ) - col("lines")
    offsets = (
        materialized_lines.groupBy("file_name", "block")
        .agg(F.min("position").alias("first"), count("*").alias("lines"))
        .select(
            "file_name", "block", (preceding_count + 1 - col("first")).alias("offset")
        )
    )
    joined_df = join_dimension(
        lines,
        materialize(offsets),
        ["file_name", "block"],
        "inner",
        spread_by="position",
    )
    return joined_df.withColumn("line_no", col("position") + col("offset")).drop(
        "block", "position", "offset"
    )


def by_delimiter(
    delimiters: Sequence[str], build_expr: Callable[[Column, str], Column]
) -> Column:
    """Apply `build_expr` to `line_text` with each row's `delimiter`. Regex patterns stay literal so they compile once."""
    line = col("line_text")
    return coalesce(
        *(
            when(col("delimiter") == delimiter, build_expr(line, delimiter))
            for delimiter in delimiters
        )
    )


def join_multiline_records(
    lines: DataFrame, layouts: DataFrame, delimiters: Sequence[str]
) -> DataFrame:
    """Merge the lines of each multiline record into a single row at the position of its first line.

    A multiline record spans from one line with an odd number of quotes to the next. Lines are merged only if they form
    a well-formed record with the header's field count in `layouts`, so an unmatched quote invalidates only its own line.
    """
    materialized_lines, has_multiple_blocks = materialize_with_check(lines, "block > 0")
    # Line numbers only need to be consecutive, so positions can be used directly for single-block files.
    lines = (
        with_line_numbers(materialized_lines, materialized_lines)
        if has_multiple_blocks
        else materialized_lines.drop("block").withColumnRenamed("position", "line_no")
    )
    spans = _find_multiline_spans(lines, layouts, delimiters).withColumn(
        "line_no", explode(sequence("first", "last"))
    )
    span_lines, may_overlap = materialize_with_check(spans, "first_also_ends")
    candidate_lines, standalone_lines = split_by_keys(
        lines, span_lines.select(_LINE_KEY)
    )

    record_text = array_join(
        sort_array(collect_list(struct("line_no", "line_text")))["line_text"], "\n"
    )
    candidate_records = (
        candidate_lines.join(span_lines, _LINE_KEY)
        .groupBy("file_name", "first", "last", "delimiter", "width")
        .agg(record_text.alias("line_text"))
        .withColumn("line_text", without_return("line_text"))
        .filter(array_size(by_delimiter(delimiters, split_fields)) == col("width"))
    )
    valid_records = materialize(
        _drop_overlapping_spans(candidate_records) if may_overlap else candidate_records
    )
    merged_line_keys = valid_records.select(
        "file_name", explode(sequence("first", "last")).alias("line_no")
    )
    merged_records = valid_records.select(
        "file_name", col("first").alias("line_no"), "line_text"
    )
    return (
        standalone_lines.unionByName(
            candidate_lines.join(merged_line_keys, _LINE_KEY, "left_anti")
        )
        .unionByName(merged_records)
        .selectExpr("file_name", "0L AS block", "line_no AS position", "line_text")
    )


def _find_multiline_spans(
    lines: DataFrame, layouts: DataFrame, delimiters: Sequence[str]
) -> DataFrame:
    """Return the `first` and `last` line numbers of each candidate multiline record."""
    dialects = layouts.select("file_name", "delimiter", "width")
    odd_quote_lines = join_dimension(
        lines.filter(has_odd_quotes(col("line_text"))),
        dialects,
        "file_name",
        "inner",
        spread_by="line_no",
    )
    boundaries = odd_quote_lines.withColumns(
        {
            "begins": by_delimiter(delimiters, may_begin_record),
            "ends": by_delimiter(delimiters, may_end_record),
        }
    )
    boundary_pairs = with_window_measures(
        materialize(boundaries.drop("line_text")),
        ["file_name"],
        ["line_no"],
        next=lead_struct("line_no", "ends"),
    )
    return boundary_pairs.filter(
        f"begins AND next.ends AND next.line_no - line_no < {MAX_RECORD_LINES}"
    ).selectExpr(
        "file_name",
        "line_no AS first",
        "next.line_no AS last",
        "ends AS first_also_ends",
        "delimiter",
        "width",
    )


def _drop_overlapping_spans(candidate_records: DataFrame) -> DataFrame:
    """Keep alternating candidates in each chain of spans where one span's last line is the next span's first.

    Counting from the end of the chain leaves only the first quote unmatched, if any: an unclosed quote before a valid record.
    """
    descending_order = [-col("first")]
    ranked_df = with_window_measures(
        candidate_records,
        ["file_name"],
        descending_order,
        place=row_number(),
        later=lag_struct("first"),
    )
    chain_end_rank = when(~col("last").eqNullSafe(col("later.first")), col("place"))
    chained_df = with_window_measures(
        ranked_df,
        ["file_name"],
        descending_order,
        later_end=preceding_max(chain_end_rank),
    )
    return chained_df.filter(
        (col("place") - coalesce(chain_end_rank, "later_end")) % 2 == 0
    ).select(candidate_records.columns)

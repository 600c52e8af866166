"""Raw layer audits that surface data quality issues that staging would hide.

Audits take a `read_raw` callable, which returns a source's raw table, and report under the full
table name, such as 'raw_payments'. Records are identified by the value of their table's first column.
"""

from collections.abc import Callable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    datediff,
    explode,
    isnotnull,
    isnull,
    last_day,
    length,
    lit,
    map_from_arrays,
    when,
)

from subtally.functions.dates import MONTH, month_of
from subtally.functions.text import (
    parse_date,
    parse_money,
    ascii_lower,
    blank_as_null,
    normalize_label,
    trim_spaces,
)
from subtally.models.staging import stg_subscription_events
from subtally.operators.frames import create_small_df, union_all
from subtally.operators.series import fill_gaps
from subtally.quality.checks import find_orphan_rows, find_unaccepted_values
from subtally.sources.raw import SOURCE_COLUMNS

RawTableReader = Callable[[str], DataFrame]

OPTIONAL_COLUMNS = {
    "acquisition_channel",
    "email",
    "end_date",
    "previous_plan_id",
    "new_plan_id",
}
DATE_COLUMNS = {
    "signup_date",
    "start_date",
    "end_date",
    "event_date",
    "loaded_at",
    "payment_date",
}
MONEY_COLUMNS = {"monthly_price", "amount"}

# Accepted values for each (source, column), after trimming and lowercasing.
ACCEPTED_VALUES = {
    ("payments", "status"): ("succeeded", "failed", "refunded"),
    ("payments", "currency"): ("usd",),
    ("plans", "tier"): ("0", "1", "2", "3", "4"),
    ("plans", "billing_interval"): ("monthly", "annual"),
    ("subscriptions", "status"): ("active", "canceled", "superseded"),
    ("subscription_events", "event_type"): (
        "created",
        "reactivated",
        "upgraded",
        "downgraded",
        "canceled",
    ),
}

# Maps each (source, column) foreign key to the parent source it references.
FOREIGN_KEYS = {
    ("subscriptions", "customer_id"): "customers",
    ("subscriptions", "plan_id"): "plans",
    ("subscription_events", "subscription_id"): "subscriptions",
    ("subscription_events", "previous_plan_id"): "plans",
    ("subscription_events", "new_plan_id"): "plans",
    ("payments", "subscription_id"): "subscriptions",
}

# Maps each count column in the reporting calendar to its source and the date column used to group by month.
CALENDAR_COUNTS = {
    "customer_rows": ("customers", "signup_date"),
    "subscription_rows": ("subscriptions", "start_date"),
    "event_rows": ("subscription_events", "event_date"),
    "payment_rows": ("payments", "payment_date"),
}

# Profiling pre-aggregates chunks of about CHUNK_BYTES, then merges the counts with one task per CELLS_PER_TASK cells.
CHUNK_BYTES = 32 * 1024 * 1024
CELLS_PER_TASK = 2_000_000


def find_duplicate_ids(read_raw: RawTableReader) -> DataFrame:
    """Return duplicate ids. A `version_count` of 1 means exact duplicates; more means conflicting rows."""
    return union_all(
        read_raw(source)
        .groupBy(*columns)
        .count()
        .groupBy(_table_name(source), _record_id(source))
        .agg(F.sum("count").alias("row_count"), count("*").alias("version_count"))
        for source, columns in SOURCE_COLUMNS.items()
    ).filter(col("row_count") > 1)


def find_missing_values(read_raw: RawTableReader) -> DataFrame:
    """Return records with a null in a required column. Blank or unparseable strings are not flagged."""
    findings = []
    for source, columns in SOURCE_COLUMNS.items():
        is_missing = {
            name: isnull(name) for name in columns if name not in OPTIONAL_COLUMNS
        }
        failing_df = _explode_failing_columns(read_raw(source), is_missing)
        findings.append(
            failing_df.select(_table_name(source), "column_name", _record_id(source))
        )
    return _count_findings(union_all(findings))


def find_unaccepted_labels(read_raw: RawTableReader) -> DataFrame:
    """Return labels not in `ACCEPTED_VALUES`, ignoring case and padding, with their row counts."""
    return union_all(
        find_unaccepted_values(
            read_raw(source).select(normalize_label(column).alias("bad_value")),
            "bad_value",
            accepted_values,
        ).select(_table_name(source), lit(column).alias("column_name"), "*")
        for (source, column), accepted_values in ACCEPTED_VALUES.items()
    )


def find_foreign_key_violations(read_raw: RawTableReader) -> DataFrame:
    """Return records whose foreign key has no parent, including the orphan events that the MRR bridge drops.

    Key matching is consistent with staging: only the optional plan ids on events are trimmed.
    """
    findings = []
    for (source, column), parent_source in FOREIGN_KEYS.items():
        join_key = blank_as_null(column) if column in OPTIONAL_COLUMNS else col(column)
        child_df = read_raw(source).select(
            _record_id(source), join_key.alias("missing_id")
        )
        orphan_df = find_orphan_rows(child_df, "missing_id", read_raw(parent_source))
        findings.append(
            orphan_df.select(_table_name(source), lit(column).alias("column_name"), "*")
        )
    return _count_findings(union_all(findings))


def find_unparseable_rows(read_raw: RawTableReader) -> DataFrame:
    """Return one row per non-null date or amount that fails to parse, with the `reason` and the full `record`."""
    findings = []
    for source, columns in SOURCE_COLUMNS.items():
        is_unparseable = {
            name: isnotnull(name)
            & (parse_date(name) if name in DATE_COLUMNS else parse_money(name)).isNull()
            for name in columns
            if name in DATE_COLUMNS | MONEY_COLUMNS
        }
        record = map_from_arrays(lit(list(columns)), array(*columns)).alias("record")
        failing_df = _explode_failing_columns(read_raw(source), is_unparseable)
        findings.append(
            failing_df.select(
                _table_name(source), "column_name", _record_id(source), record
            )
        )
    column_name = col("column_name")
    reason = when(column_name.isin(*sorted(DATE_COLUMNS)), "unreadable_date").otherwise(
        "unreadable_amount"
    )
    return union_all(findings).withColumns(
        {"raw_value": col("record")[column_name], "reason": reason}
    )


def count_unparseable_values(quarantine_df: DataFrame) -> DataFrame:
    """Count the rows from `find_unparseable_rows` by record and failing value."""
    return _count_findings(
        quarantine_df.select("table_name", "column_name", "record_id", "raw_value")
    )


def profile_columns(read_raw: RawTableReader) -> DataFrame:
    """Compute exact null, blank, padded and distinct counts for every column, from one scan of each table.

    Values are pre-aggregated in bounded chunks to avoid repeatedly normalizing and shuffling frequent ones. A single
    shuffle then co-locates all variants of a normalized value, with the partition count scaled to the number of cells.
    """
    group_keys = ["table_name", "column_name"]
    tables = {
        source: read_raw(source).select(*columns)
        for source, columns in SOURCE_COLUMNS.items()
    }
    partial_counts = union_all(
        _count_values_per_chunk(df).select(_table_name(source), "*")
        for source, df in tables.items()
    )
    row_widths = union_all(
        df.select(lit(len(df.columns)).alias("width")) for df in tables.values()
    )
    cell_count = row_widths.agg(F.sum("width")).first()[0] or 0
    num_partitions = max(
        cell_count // CELLS_PER_TASK + 1,
        partial_counts.sparkSession.sparkContext.defaultParallelism,
    )
    value, row_count = col("value"), col("rows")
    normalized_counts = (
        partial_counts.withColumn("trimmed", trim_spaces("value"))
        .select(*partial_counts.columns, ascii_lower("trimmed").alias("cleaned"))
        .repartition(num_partitions, *group_keys, "cleaned")
        .groupBy(*group_keys, "cleaned", value)
        .agg(F.sum(row_count).alias("rows"))
        .groupBy(*group_keys, "cleaned")
        .agg(
            F.sum(row_count).alias("rows"),
            F.sum(when(value != trim_spaces("value"), row_count)).alias("padded"),
            count(value).alias("spellings"),
            F.max(length(value)).alias("longest"),
        )
    )
    all_columns_df = create_small_df(
        partial_counts.sparkSession,
        [
            (f"raw_{source}", name)
            for source, columns in SOURCE_COLUMNS.items()
            for name in columns
        ],
        "table_name string, column_name string",
    )
    sum_exprs = {
        "row_count": row_count,
        "null_count": when(isnull("cleaned"), row_count),
        "blank_count": when(col("cleaned") == "", row_count),
        "padded_count": "padded",
        "distinct_count": "spellings",
    }
    return (
        union_all([normalized_counts, all_columns_df])
        .groupBy(*group_keys)
        .agg(
            *(
                coalesce(F.sum(expr), lit(0)).alias(name)
                for name, expr in sum_exprs.items()
            ),
            count("cleaned").alias("distinct_cleaned"),
            F.max("longest").alias("max_length"),
        )
    )


def build_month_spine(read_raw: RawTableReader) -> DataFrame:
    """Return one row per month from the earliest to the latest date across all sources, with row counts per source."""
    dated_rows = union_all(
        read_raw(source).select(
            month_of(parse_date(date_column)).alias("month_start"),
            lit(True).alias(count_column),
        )
        for count_column, (source, date_column) in CALENDAR_COUNTS.items()
    )
    monthly_counts = dated_rows.groupBy("month_start").agg(
        *(count(count_column).alias(count_column) for count_column in CALENDAR_COUNTS)
    )
    return fill_gaps(
        monthly_counts, "month_start", MONTH, flows=list(CALENDAR_COUNTS)
    ).select(
        "month_start", last_day("month_start").alias("month_end"), *CALENDAR_COUNTS
    )


def find_late_arrivals(raw_events: DataFrame) -> DataFrame:
    """Return late-arriving events, flagging those loaded in a later month, which restate an earlier month."""
    events = stg_subscription_events(
        raw_events, parse_date("loaded_at").alias("loaded_at")
    )
    return events.filter(col("loaded_at") > col("event_date")).select(
        "event_id",
        "subscription_id",
        "event_type",
        "event_date",
        "loaded_at",
        datediff("loaded_at", "event_date").alias("lag_days"),
        (month_of("loaded_at") > col("event_date")).alias("is_later_month"),
    )


def _table_name(source: str) -> Column:
    return lit(f"raw_{source}").alias("table_name")


def _record_id(source: str) -> Column:
    return col(SOURCE_COLUMNS[source][0]).alias("record_id")


def _count_values_per_chunk(df: DataFrame) -> DataFrame:
    """Count string values per chunk as (column_name, value, rows). A `groupBy` would buffer all of a task's values."""
    chunk_bytes = CHUNK_BYTES

    def iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        buffer, buffered_bytes = [], 0
        for batch in batches:
            buffer.append(batch)
            buffered_bytes += batch.nbytes
            if buffered_bytes >= chunk_bytes:
                yield pa.Table.from_batches(buffer)
                buffer, buffered_bytes = [], 0
        if buffer:
            yield pa.Table.from_batches(buffer)

    def count_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            for name in chunk.column_names:
                values, counts = chunk[name].value_counts().flatten()
                yield pa.record_batch(
                    [pa.repeat(name, len(values)), values, counts],
                    ["column_name", "value", "rows"],
                )

    return df.mapInArrow(count_values, "column_name string, value string, rows bigint")


def _explode_failing_columns(
    df: DataFrame, failure_conditions: Mapping[str, Column]
) -> DataFrame:
    """Explode each row into one row per failing column, identified by `column_name`, in a single scan."""
    failing_columns = array(
        *(when(condition, name) for name, condition in failure_conditions.items())
    )
    return df.withColumn("column_name", explode(failing_columns)).filter(
        isnotnull("column_name")
    )


def _count_findings(findings: DataFrame) -> DataFrame:
    return findings.groupBy(*findings.columns).agg(count("*").alias("row_count"))

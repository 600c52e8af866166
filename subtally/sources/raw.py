"""Schemas and readers for the five billing system exports, stored as raw tables of string columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from subtally.sources.plain_tables import PlainTable

# The columns of each source in file order; the first is its ID column.
SOURCE_COLUMNS = {
    "customers": (
        "customer_id",
        "signup_date",
        "acquisition_channel",
        "country",
        "company_size",
        "email",
    ),
    "plans": ("plan_id", "plan_name", "tier", "monthly_price", "billing_interval"),
    "subscriptions": (
        "subscription_id",
        "customer_id",
        "plan_id",
        "start_date",
        "end_date",
        "status",
    ),
    "subscription_events": (
        "event_id",
        "subscription_id",
        "event_type",
        "event_date",
        "previous_plan_id",
        "new_plan_id",
        "loaded_at",
    ),
    "payments": (
        "payment_id",
        "subscription_id",
        "amount",
        "currency",
        "status",
        "payment_date",
    ),
}

EXPORT_LINES_SCHEMA = "line_id bigint, source_name string, file_name string, exported_on date, line_no bigint, line_text string"


def raw_schema(source: str) -> StructType:
    return StructType(
        [StructField(name, StringType()) for name in SOURCE_COLUMNS[source]]
    )


def get_raw_path(data_dir: str, source: str) -> str:
    """Return a source's path in a data directory: a single Parquet file or a directory of them."""
    return f"{data_dir}/raw_{source}.parquet"


def get_landing_table(
    spark: SparkSession, warehouse_dir: str, source: str
) -> PlainTable:
    """Return the warehouse's landing table for a source."""
    return PlainTable(spark, f"{warehouse_dir}/raw/{source}")


def resolve_raw_path(spark: SparkSession, data_dir: str, source: str) -> str:
    """Return the path of a source's Parquet files in a warehouse or a plain data directory."""
    return get_landing_table(spark, data_dir, source).folder() or get_raw_path(
        data_dir, source
    )


def read_raw(spark: SparkSession, data_dir: str, source: str) -> DataFrame:
    """Read a source from a warehouse or a plain data directory. The explicit schema avoids a schema inference job."""
    return spark.read.schema(raw_schema(source)).parquet(
        resolve_raw_path(spark, data_dir, source)
    )


def read_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the CSV exports that have been delivered but not yet loaded, one row per line."""
    return spark.read.schema(EXPORT_LINES_SCHEMA).parquet(
        f"{data_dir}/export_lines.parquet"
    )


def require_columns(df: DataFrame, source: str) -> None:
    """Raise `ValueError` if any source column is missing from `df` or is not a string."""
    dtypes = dict(df.dtypes)
    invalid_columns = [
        name for name in SOURCE_COLUMNS[source] if dtypes.get(name) != "string"
    ]
    if invalid_columns:
        raise ValueError(
            f"raw table {source} lacks the text columns {', '.join(invalid_columns)}"
        )

"""CSV import and export for a directory of raw tables and delivered export lines."""

from pyspark.sql import DataFrame, SparkSession

from subtally.sources import csv_files
from subtally.sources.raw import SOURCE_COLUMNS, read_export_lines, read_raw
from subtally.sources.scratch import new_scratch_path
from subtally.sources.tables import Table


def export_csv(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    source: str = "customers",
) -> DataFrame:
    """Export a raw table to the `target` directory as CSV with a header, and read the files back."""
    output_dir = target or new_scratch_path(spark, "export")
    columns = SOURCE_COLUMNS[source]
    csv_files.write_csv(read_raw(spark, data_dir, source), output_dir)
    return csv_files.read_csv(spark, output_dir, columns).select(*columns)

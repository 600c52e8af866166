"""Tests that loads, builds and data quality checks avoid unnecessary full-table sorts and shuffles."""

from pyspark.sql.functions import col, lit, nullif

from subtally.plans.load import load_folder
from subtally.quality.checks import find_orphan_rows
from subtally.sources import csv_files
from subtally.sources.csv_files import CsvDropFolder, write_csv
from subtally.sources.partitioned import write_partitioned
from subtally.sources.raw import read_raw
from subtally.sources.warehouse import Warehouse
from tests.costs import stages_of
from tests.support import collect_sorted


def test_compressed_csv_export_round_trips_across_multiple_files(
    spark, tmp_path, messy_dir, monkeypatch
):
    monkeypatch.setattr(csv_files, "ROWS_PER_COMPRESSED_FILE", 50)
    customers_df = read_raw(spark, messy_dir, "customers")
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    for _ in range(2):
        write_csv(customers_df, str(tmp_path / "drop" / "customers"), compress=True)
    assert len(list((tmp_path / "drop" / "customers").glob("part-*.csv.gz"))) == 3
    assert ("customers", "loaded", 130, 0) in load_folder(
        CsvDropFolder(spark, str(tmp_path / "drop")), warehouse
    )
    assert collect_sorted(warehouse.raw("customers").read()) == collect_sorted(
        customers_df.replace("", None)
    )


def test_partitioned_write_does_not_buffer_rows_or_change_session_conf(spark, tmp_path):
    df = spark.range(1_000).withColumn("side", (col("id") % 2).cast("int"))
    conf_before = spark.conf.getAll
    with stages_of(spark) as stages:
        write_partitioned(df, str(tmp_path / "table"), ["side"])
    assert [stage.peakExecutionMemory() for stage in stages] == [
        0
    ] and spark.conf.getAll == conf_before
    assert collect_sorted(
        spark.read.parquet(str(tmp_path / "table"))
    ) == collect_sorted(df)


def test_find_orphan_rows_shuffles_only_candidate_rows(spark, large_data_plans):
    child_df = spark.range(50_000).withColumn("parent", nullif(col("id") % 100, lit(0)))
    with stages_of(spark) as stages:
        orphans = collect_sorted(find_orphan_rows(child_df, "parent", spark.range(99)))
    assert orphans == [(child_id, 99) for child_id in range(99, 50_000, 100)]
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 5_000

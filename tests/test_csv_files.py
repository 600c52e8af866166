"""Tests for reading and writing CSV directories. The malformed files are synthetic test data."""

import csv
import io
import random
from datetime import date
from itertools import product

import pytest

from subtally.operators.frames import create_small_df
from subtally.sources.csv_files import CsvDropFolder, read_csv, write_csv
from tests.support import sort_rows, collect_sorted, settings

COLUMNS = ("first", "middle", "last")


def make_text_df(spark, rows):
    return create_small_df(spark, rows, ", ".join(f"{name} string" for name in COLUMNS))


def write_drop_files(drop_dir, files):
    for name, text in files.items():
        (drop_dir / name).parent.mkdir(exist_ok=True)
        (drop_dir / name).write_bytes(text.encode())
    return str(drop_dir)


def test_export_round_trips_through_spark_and_python_readers(spark, tmp_path):
    values = [
        "".join(chars)
        for length in range(4)
        for chars in product('a ",\n\r\\\t#\0語', repeat=length)
    ]
    rows = [
        (value, value, value) for value in (*values, None, "NA", "null", "x" * 200_000)
    ]
    expected = sort_rows(tuple(value or None for value in row) for row in rows)
    write_csv(make_text_df(spark, rows), str(tmp_path / "out"))

    assert (
        collect_sorted(read_csv(spark, str(tmp_path / "out"), COLUMNS), *COLUMNS)
        == expected
    )
    csv.field_size_limit(10**6)
    python_rows = []
    for file in (tmp_path / "out").glob("*.csv"):
        with file.open(newline="", encoding="utf-8") as lines:
            python_rows += [
                tuple(row[name] or None for name in COLUMNS)
                for row in csv.DictReader(lines)
            ]
    assert sort_rows(python_rows) == expected


def test_reexport_replaces_directory_and_keeps_backup(spark, tmp_path):
    for value in "ab":
        write_csv(make_text_df(spark, [(value, value, value)]), str(tmp_path / "out"))
    assert collect_sorted(read_csv(spark, str(tmp_path / "out"), COLUMNS), "first") == [
        ("b",)
    ]
    assert any(
        "a,a,a" in file.read_text() for file in tmp_path.glob("_out.replaced-*/*.csv")
    )


def test_export_rejects_directory_with_unrelated_files(spark, tmp_path):
    with pytest.raises(FileExistsError):
        write_csv(
            make_text_df(spark, []), write_drop_files(tmp_path, {"notes.txt": "keep"})
        )
    assert (tmp_path / "notes.txt").exists()


def test_reads_multiline_csv_split_across_tasks(spark, tmp_path, large_data_plans):
    rng, buffer = random.Random(4), io.StringIO()
    rows = [
        tuple("".join(rng.choices('ab",\n\r', k=rng.randint(1, 6))) for _ in COLUMNS)
        for _ in range(1_500)
    ]
    csv.writer(buffer).writerows([COLUMNS, *rows])
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 4_000}):
        assert collect_sorted(
            read_csv(
                spark,
                write_drop_files(tmp_path, {"one.csv": buffer.getvalue()}),
                COLUMNS,
            )
        ) == sorted(rows)


def test_files_without_unclosed_quotes_are_scanned_directly(spark, tmp_path):
    files = {
        "payments.csv": "payment_id\n" + '"1"\n' * 3_000,
        "customers.csv": 'customer_id\n"a\nb"\n',
    }
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 4_000}):
        lines_df = (
            CsvDropFolder(spark, write_drop_files(tmp_path, files))
            .scan("payments")
            .lines
        )
        assert any(file.endswith("payments.csv") for file in lines_df.inputFiles())
        assert lines_df.select("block").distinct().count() > 2


def test_line_numbers_are_continuous_across_file_blocks(spark, tmp_path):
    files = {
        "payments.csv": "payment_id\n"
        + "".join(f"{line_no}\n" for line_no in range(2, 3_001))
    }
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 1_000}):
        lines_df = CsvDropFolder(spark, write_drop_files(tmp_path, files)).parsed(
            "payments"
        )
    assert collect_sorted(lines_df, "line_no", "payment_id") == [
        (line_no, str(line_no)) for line_no in range(2, 3_001)
    ]

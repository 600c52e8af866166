"""Tests for warehouse loads, builds, data quality checks and refreshes, including recovery from interrupted runs."""

import json
from unittest.mock import Mock

import duckdb
import pytest

from subtally import cli
from subtally.models.graph import Models
from subtally.plans import queries
from subtally.plans.build import (
    MART_CONTROL_COLUMNS,
    STAR_SCHEMA,
    OutdatedMartsError,
    build_marts,
    rebuild_marts,
)
from subtally.plans.load import load_folder
from subtally.plans.refresh import refresh_warehouse
from subtally.quality.consistency import check_mart_consistency
from subtally.quality.queries import check_unreadable_values
from subtally.sources.csv_files import CsvDropFolder, read_csv, write_csv
from subtally.sources.raw import SOURCE_COLUMNS
from subtally.sources.tables import Table
from subtally.sources.warehouse import MART_SOURCES, Warehouse
from tests.example import EXAMPLE_TABLES
from tests.support import (
    write_csv_exports,
    make_models,
    physical_plan,
    collect_sorted,
    stopped_before_commit,
    write_tables,
)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


def get_table_versions(warehouse):
    tables = [
        *map(warehouse.raw, SOURCE_COLUMNS),
        *map(warehouse.mart, MART_CONTROL_COLUMNS),
        warehouse.report("violations"),
    ]
    return {table.location.rpartition("/")[2]: table.version() for table in tables}


def test_load_overwrites_only_delivered_sources(spark, tmp_path, warehouse, caplog):
    first_batch = {source: EXAMPLE_TABLES[source] for source in ("plans", "payments")}
    load_folder(
        CsvDropFolder(spark, write_csv_exports(tmp_path / "first", first_batch)),
        warehouse,
    )
    second_batch = {"payments": [EXAMPLE_TABLES["payments"][0], ("cut", "short")]}
    results = load_folder(
        CsvDropFolder(spark, write_csv_exports(tmp_path / "second", second_batch)),
        warehouse,
    )

    assert {
        ("plans", "skipped", 4, 0),
        ("payments", "loaded", 1, 1),
        ("customers", "skipped", 0, 0),
    } <= set(results)
    assert "plans: nothing was delivered" in caplog.text
    assert (
        collect_sorted(warehouse.raw("payments").read())
        == EXAMPLE_TABLES["payments"][:1]
    )
    (rejected_row,) = warehouse.rejected("payments").read().collect()
    assert (
        rejected_row.file_name.endswith("second/payments.csv")
        and rejected_row.line_text == "cut,short"
    )


def test_unclosed_quote_rejects_and_reports_only_affected_row(
    spark, tmp_path, warehouse
):
    drop_folder = CsvDropFolder(
        spark, write_csv_exports(tmp_path / "drop", EXAMPLE_TABLES)
    )
    lines = [
        f"{customer_id},2023-01-10,direct,US,1-10,a@example.com"
        for customer_id in range(1, 101)
    ]
    lines[2] = lines[2].replace("a@", '"a@')
    (tmp_path / "drop" / "customers.csv").write_text(
        "\n".join([",".join(SOURCE_COLUMNS["customers"]), *lines])
    )
    result = refresh_warehouse(drop_folder, warehouse)
    assert ("customers", "loaded", 99, 1) in result.loads
    assert collect_sorted(result.report.filter("stage = 'reject'")) == [
        ("reject", "customers", 1, "fail")
    ]
    assert collect_sorted(
        warehouse.rejected("customers").read(), "line_no", "line_text"
    ) == [(4, lines[2])]


def test_csv_export_round_trips_with_default_options(
    spark, tmp_path, messy_dir, warehouse
):
    customers_df = Models.read(spark, messy_dir).raw("customers")
    write_csv(customers_df, str(tmp_path / "drop" / "customers"))
    assert ("customers", "loaded", 130, 0) in load_folder(
        CsvDropFolder(spark, str(tmp_path / "drop")), warehouse
    )
    assert collect_sorted(warehouse.raw("customers").read()) == collect_sorted(
        customers_df.replace("", None)
    )


@pytest.mark.parametrize(
    "text",
    ["id,x\n1,2\n", "plan_id:tier\n1:0\n", "plan_id,tier\r1,0\r", '"plan_id\n1\n', ""],
)
def test_load_rejects_invalid_header_and_preserves_existing_table(
    spark, tmp_path, warehouse, text
):
    warehouse.raw("plans").replace(make_models(spark, **EXAMPLE_TABLES).raw("plans"))
    (tmp_path / "plans.csv").write_bytes(text.encode())
    assert ("plans", "refused", 4, 0) in load_folder(
        CsvDropFolder(spark, str(tmp_path)), warehouse
    )


def test_header_only_file_truncates_table(spark, tmp_path, warehouse):
    drop_folder = CsvDropFolder(
        spark, write_csv_exports(tmp_path / "drop", {"plans": []})
    )
    assert ("plans", "loaded", 0, 0) in load_folder(drop_folder, warehouse)
    assert collect_sorted(warehouse.read_raw("plans")) == []


def test_external_readers_and_spark_sql_return_only_current_rows(
    spark, tmp_path, warehouse
):
    for payments in (EXAMPLE_TABLES["payments"], EXAMPLE_TABLES["payments"][:4]):
        load_folder(
            CsvDropFolder(
                spark,
                write_csv_exports(
                    tmp_path / "drop", EXAMPLE_TABLES | {"payments": payments}
                ),
            ),
            warehouse,
        )
        queries.publish_warehouse(
            spark, warehouse.location, warehouse.location, prefix="twice_"
        )
        assert spark.table("twice_raw.payments").count() == len(payments)
        assert (
            spark.table("twice_staging.stg_payments").count()
            == spark.table("twice_marts.payment_facts").count()
        )

    assert spark.read.parquet(f"{warehouse.location}/marts/dim_customers").count() == 3
    facts_path = f"{warehouse.location}/marts/payment_facts"
    assert sorted(
        duckdb.sql(f"SELECT payment_id FROM '{facts_path}/*/*.parquet'").fetchall()
    ) == [("1",), ("2",)]
    for facts_df in (
        spark.read.parquet(facts_path),
        spark.table("twice_marts.payment_facts"),
    ):
        february_df = facts_df.filter("payment_month = DATE '2023-02-01'")
        assert collect_sorted(february_df, "payment_id") == [("2",)]
        assert "PartitionFilters: [isnotnull(payment_month" in physical_plan(
            february_df
        )

    load_folder(
        CsvDropFolder(spark, write_csv_exports(tmp_path / "drop", EXAMPLE_TABLES)),
        warehouse,
    )
    assert spark.table("twice_staging.stg_payments").count() == 5
    rebuild_marts(warehouse)
    assert spark.table("twice_marts.payment_facts").count() == 5


@pytest.mark.parametrize("mart", STAR_SCHEMA)
def test_mart_reads_exactly_its_declared_sources(spark, mart):
    mock_read_raw = Mock(side_effect=make_models(spark, **EXAMPLE_TABLES).raw)
    Models(mock_read_raw).named(mart)
    assert {call.args[0] for call in mock_read_raw.call_args_list} == set(
        MART_SOURCES[mart]
    )


def test_build_rejects_raw_table_with_missing_column(spark, warehouse):
    valid_models = make_models(spark, **EXAMPLE_TABLES)
    with pytest.raises(ValueError, match="payments lacks the text columns currency"):
        build_marts(
            Models(lambda source: valid_models.raw(source).drop("currency")), warehouse
        )


def test_interrupted_refresh_resumes_without_rerunning_completed_steps(
    spark, tmp_path, warehouse
):
    drop_folder = CsvDropFolder(
        spark, write_csv_exports(tmp_path / "drop", EXAMPLE_TABLES)
    )
    for table in (warehouse.raw("payments"), warehouse.mart("dim_customers")):
        with stopped_before_commit(table):
            refresh_warehouse(drop_folder, warehouse)
    for _ in range(2):
        result = refresh_warehouse(drop_folder, warehouse)
        assert set(get_table_versions(warehouse).values()) == {1}
        assert [test.failures for test in result.tests.failed] == [1, 1]

    write_csv_exports(
        tmp_path / "drop",
        {
            source: EXAMPLE_TABLES[source][:-1]
            for source in ("payments", "subscription_events")
        },
    )
    assert refresh_warehouse(drop_folder, warehouse).tests.passed
    assert [
        get_table_versions(warehouse)[name]
        for name in ("customers", "payments", "payment_facts")
    ] == [1, 2, 2]


def test_queries_use_materialized_marts_only_when_up_to_date(
    spark, tmp_path, warehouse
):
    def get_total_ltv_and_input_layers():
        customers_df = Models.read(spark, warehouse.location).dim_customers
        layers = {
            file.partition(warehouse.location)[2].split("/")[1]
            for file in customers_df.inputFiles()
        }
        return sum(row.lifetime_value for row in customers_df.collect()), layers

    load_folder(
        CsvDropFolder(spark, write_csv_exports(tmp_path / "first", EXAMPLE_TABLES)),
        warehouse,
    )
    rebuild_marts(warehouse)
    assert get_total_ltv_and_input_layers() == (213, {"marts"})
    load_folder(
        CsvDropFolder(
            spark,
            write_csv_exports(
                tmp_path / "second", {"payments": EXAMPLE_TABLES["payments"][:1]}
            ),
        ),
        warehouse,
    )
    assert get_total_ltv_and_input_layers() == (15, {"raw"})
    with pytest.raises(OutdatedMartsError, match="payment_facts"):
        queries.executive_dashboard(spark, warehouse.location)


def test_quarantine_stores_full_records_without_duplicates_on_rerun(spark, tmp_path):
    invalid_row = ("8", "11", "15", "USD", None, "10/01/2023")
    data_dir = write_tables(tmp_path / "data", {"payments": [invalid_row]})
    quarantine_path = str(tmp_path / "quarantine")
    for _ in range(2):
        check_unreadable_values(spark, data_dir, quarantine_path)
    (quarantined,) = Table(spark, quarantine_path).read().collect()
    assert (quarantined.reason, quarantined.record) == (
        "unreadable_date",
        dict(zip(SOURCE_COLUMNS["payments"], invalid_row, strict=True)),
    )


def test_consistency_check_detects_marts_from_different_builds(spark):
    marts = {
        name: make_models(spark, **EXAMPLE_TABLES).named(name)
        for name in MART_CONTROL_COLUMNS
    }
    marts["payment_facts"] = marts["payment_facts"].filter("payment_id <> '3'")
    assert collect_sorted(
        check_mart_consistency(marts), "check_name", "mismatches", "passed"
    ) == [
        ("churned_mrr_per_month", 0, True),
        ("lifetime_value_per_customer", 1, False),
    ]


@pytest.mark.parametrize(
    ("stale", "kept", "finding"),
    [
        (
            "mrr_by_month",
            "event_month <> '2023-03-01'",
            ("churned_mrr_per_month", 0, 1),
        ),
        (
            "churn_by_tier",
            "event_month <> '2023-03-01'",
            ("churned_mrr_per_month", 1, 0),
        ),
        ("dim_customers", "customer_id <> '2'", ("lifetime_value_per_customer", 0, 1)),
    ],
)
def test_consistency_check_fails_on_key_missing_from_either_mart(
    spark, stale, kept, finding
):
    marts = {
        name: make_models(spark, **EXAMPLE_TABLES).named(name)
        for name in MART_CONTROL_COLUMNS
    }
    failed_checks_df = check_mart_consistency(
        marts | {stale: marts[stale].filter(kept)}
    ).filter("NOT passed")
    assert collect_sorted(
        failed_checks_df, "check_name", "mismatches", "missing_keys"
    ) == [finding]


def test_cli_requires_month_end_as_of_date(capsys):
    with pytest.raises(SystemExit):
        cli.main(["query", "mrr_snapshot", "anywhere", "--as-of", "2023-02-15"])
    assert "not the last day of a month" in capsys.readouterr().err


def test_cli_end_to_end_from_csv_to_report(spark, tmp_path, warehouse, capsys):
    drop_dir = write_csv_exports(tmp_path / "drop", EXAMPLE_TABLES)
    report_path = str(tmp_path / "report")
    assert cli.main(["load", drop_dir, warehouse.location]) == 0
    assert cli.main(["build", warehouse.location, "--strict"]) == 0
    assert cli.main(["test", warehouse.location]) == 1
    assert (
        cli.main(
            [
                "query",
                "mrr_snapshot",
                warehouse.location,
                "--as-of",
                "2023-02-28",
                "--csv",
                report_path,
            ]
        )
        == 0
    )
    assert collect_sorted(read_csv(spark, report_path, ["mrr"]), "mrr") == [
        ("164.00",),
        ("198.00",),
    ]

    assert (
        cli.main(
            [
                "sql",
                "SELECT count(*) AS n FROM stg_payments",
                warehouse.location,
                "--csv",
                report_path,
            ]
        )
        == 0
    )
    assert collect_sorted(read_csv(spark, report_path, ["n"]), "n") == [("5",)]

    slice_args = [
        "--where",
        "tier=3",
        "--where",
        "country=DE",
        "--grain",
        "year",
        "--months",
        "2023-02",
        "2023-12",
    ]
    assert (
        cli.main(
            [
                "query",
                "dashboard_slicing",
                warehouse.location,
                *slice_args,
                "--csv",
                report_path,
            ]
        )
        == 0
    )
    assert collect_sorted(
        read_csv(spark, report_path, ["churned_mrr", "payments"])
    ) == [("149.00", "1")]

    refund_batch = {"payments": [("1", "11", "15", "USD", "refunded", "2023-07-01")]}
    assert (
        cli.main(
            [
                "merge",
                write_csv_exports(tmp_path / "weekly", refund_batch, "_2023-07-03"),
                warehouse.location,
            ]
        )
        == 0
    )
    assert collect_sorted(
        warehouse.merged("payments").read().filter("payment_id = '1'"), "status"
    ) == [("refunded",)]

    assert cli.main(["query", "executive_dashboard", warehouse.location]) == 1
    assert cli.main(["update", str(tmp_path / "weekly"), warehouse.location]) == 0
    statement = "SELECT sum(lifetime_value) AS cash, (SELECT count(*) FROM raw.payments) AS n FROM marts.dim_customers"
    assert (
        cli.main(
            ["sql", statement, warehouse.location, "--publish", "--csv", report_path]
        )
        == 0
    )
    assert collect_sorted(read_csv(spark, report_path, ["cash", "n"])) == [
        ("198.00", "7")
    ]

    assert cli.main(["list"]) == 0
    assert "receivables_aging" in capsys.readouterr().out

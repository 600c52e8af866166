"""Tests that merges and the incremental MRR bridge are unaffected by batching, interruptions and reruns."""

import os
from datetime import date

import pytest

from subtally.plans import queries
from subtally.plans.build import MART_CONTROL_COLUMNS, STAR_SCHEMA, rebuild_marts
from subtally.sources.raw import read_export_lines
from subtally.sources.warehouse import Warehouse
from tests.example import EXAMPLE_TABLES
from tests.support import (
    assert_matches_reference,
    collect_sorted,
    write_source,
)

EXPORT_DAYS = [date(2025, 1, day) for day in (7, 14, 21)]


@pytest.fixture
def warehouse(spark, tmp_path, messy_dir):
    return Warehouse(spark, str(tmp_path / "warehouse"), messy_dir)


@pytest.fixture
def lines(spark, messy_dir):
    return read_export_lines(spark, messy_dir)


def assert_resumed_query_matches_reference(name, warehouse):
    result_df = getattr(queries, name)(
        warehouse.spark, warehouse.raw_dir, warehouse.location
    )
    assert_matches_reference(result_df, name, warehouse.raw_dir)


def prepare_event_folder(data_dir, tables):
    """Write plans and subscriptions, then return the data directory and the path to write event files to."""
    for source in ("plans", "subscriptions"):
        write_source(data_dir / f"raw_{source}.parquet", source, tables[source])
    return str(data_dir), data_dir / "raw_subscription_events.parquet"


def test_incremental_refresh_processes_data_added_after_mid_month_run(
    spark, tmp_path, warehouse
):
    def refresh_and_get_closing_balance():
        queries.incremental_mrr_refresh(spark, data_dir, warehouse.location)
        return collect_sorted(warehouse.mart("incremental_mrr").read())[-1][-1]

    data_dir, events_dir = prepare_event_folder(tmp_path / "data", EXAMPLE_TABLES)
    write_source(
        events_dir / "may_15.parquet",
        "subscription_events",
        EXAMPLE_TABLES["subscription_events"][:5],
    )
    os.utime(events_dir / "may_15.parquet", (1e9, 1e9))
    assert refresh_and_get_closing_balance() == 12

    # Corrupt the first file, preserving its size and modification time, to verify that it is not read again.
    (events_dir / "may_15.parquet").write_bytes(
        bytes((events_dir / "may_15.parquet").stat().st_size)
    )
    os.utime(events_dir / "may_15.parquet", (1e9, 1e9))
    write_source(
        events_dir / "june_30.parquet",
        "subscription_events",
        EXAMPLE_TABLES["subscription_events"][5:],
    )
    assert refresh_and_get_closing_balance() == 27
    may = date(2023, 5, 1)
    assert collect_sorted(warehouse.report("mrr_restatements").read())[-1] == (
        may,
        may,
        2,
        -22,
        -22,
        27,
        False,
    )

    with_late_subscription = [
        *EXAMPLE_TABLES["subscriptions"],
        ("9999", "3", "2", "2023-06-01", "2023-06-28", "canceled"),
    ]
    prepare_event_folder(
        tmp_path / "data", EXAMPLE_TABLES | {"subscriptions": with_late_subscription}
    )
    assert refresh_and_get_closing_balance() == 12

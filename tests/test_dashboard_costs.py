"""Test that a selective dashboard slice over large marts shuffles only the matching fact rows."""

import pytest

from subtally.metrics.dashboard import Dashboard, Slice
from subtally.plans.build import read_current_marts, rebuild_marts
from subtally.sources.warehouse import Warehouse
from tests.costs import generate_raw_tables, stages_of
from tests.support import collect_sorted, write_tables


@pytest.fixture(scope="module")
def board(spark, tmp_path_factory):
    data_dir = write_tables(
        tmp_path_factory.mktemp("raw"),
        generate_raw_tables(customers=200, payments=40_000),
    )
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("warehouse")), data_dir)
    rebuild_marts(warehouse)
    return Dashboard(read_current_marts(warehouse))


@pytest.mark.parametrize(
    "filters", [{"country": ["DE"]}, {"country": ["DE"], "currency": ["USD"]}]
)
def test_facts_outside_the_slice_are_not_shuffled(
    spark, board, large_data_plans, filters
):
    with stages_of(spark) as stages:
        rows = collect_sorted(
            board.answer(Slice(filters)),
            "ending_mrr",
            "payments",
            "collected_cash",
            "new_customers",
        )
    assert rows == [(150, 2_000, 30_000, 10)]
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 10_000

"""Test dashboard slices on the example data for join fan-out, balances summed over time and unfiltered metrics."""

from datetime import date

import pytest

from subtally.metrics.dashboard import Dashboard, Slice
from subtally.plans.build import STAR_SCHEMA, build_marts
from subtally.plans.queries import dashboard_slicing
from subtally.sources.warehouse import Warehouse
from tests.example import EXAMPLE_TABLES
from tests.support import make_models, collect_sorted


@pytest.fixture(scope="module")
def board(spark, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("warehouse")))
    build_marts(make_models(spark, **EXAMPLE_TABLES), warehouse)
    return Dashboard({name: warehouse.mart(name).read() for name in STAR_SCHEMA})


def month(number):
    return date(2023, number, 1)


def test_quarter_grain_sums_flows_and_uses_ending_balance(board):
    assert collect_sorted(board.answer(Slice(grain="quarter"))) == [
        (month(1), 49, 49, 149, 5, 223, 0.8, 3, 213),
        (month(4), 27, -22, 0, 0, 0, None, 0, 0),
    ]


def test_date_range_includes_opening_balance(board):
    result_df = board.answer(
        Slice(grain="year", first_month=month(2), last_month=month(2))
    )
    assert collect_sorted(
        result_df, "ending_mrr", "net_mrr_change", "payments", "new_customers"
    ) == [(198, 34, 2, 1)]


def test_customer_filter_applies_to_all_metrics_without_fan_out(board):
    result_df = board.answer(Slice({"country": ["US"]}, "year"))
    assert collect_sorted(result_df) == [(month(1), 12, 12, 0, 2, 64, 1.0, 1, 64)]


def test_combined_tier_and_country_filters_select_churned_customer(board):
    assert collect_sorted(board.answer(Slice({"tier": ["3"], "country": ["DE"]}))) == [
        (month(1), 149, 149, 0, 1, 149, 1.0, 1, 149),
        (month(2), 149, 0, 0, 1, 0, 0.0, 0, 0),
        (month(3), 0, -149, 149, 0, 0, None, 0, 0),
    ]
    assert collect_sorted(board.answer(Slice({"tier": ["3"], "country": ["US"]}))) == []


def test_payment_filter_selects_customers_with_matching_payments(board):
    result_df = board.answer(Slice({"status": ["refunded"]}, "year"))
    assert collect_sorted(result_df) == [(month(1), 15, 15, 149, 1, 0, 0.0, 1, 149)]


@pytest.mark.parametrize(
    ("column", "balances"),
    [
        ("country", {"US": 49, "DE": 149, "GB": 0}),
        ("tier", {"1": 0, "2": 49, "3": 149}),
    ],
)
def test_slice_balances_sum_to_company_total(board, column, balances):
    def get_february_mrr(filters):
        return (
            board.answer(Slice(filters, "year", last_month=month(2))).first().ending_mrr
        )

    assert {
        value: get_february_mrr({column: [value]}) for value in balances
    } == balances
    assert sum(balances.values()) == get_february_mrr({})


def test_plans_are_filtered_by_tier(board):
    assert collect_sorted(board.plans(Slice({"tier": ["1"]})), "plan_id") == [
        ("2",),
        ("3",),
    ]


def test_none_filter_matches_null_values(board):
    assert collect_sorted(
        board.answer(Slice({"initial_tier": [None]})), "period_start", "new_customers"
    ) == [(month(2), 1)]


@pytest.mark.parametrize(
    "request_fields", [{"filters": {"email": ["x"]}}, {"grain": "week"}]
)
def test_rejects_unknown_filter_or_grain(request_fields):
    with pytest.raises(ValueError):
        Slice(**request_fields)

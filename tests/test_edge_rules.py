"""Edge case tests for report business rules, using synthetic data and hand-calculated expected values."""

from datetime import date

import pytest

from subtally.metrics import queries as metrics
from subtally.quality import queries as quality
from tests.example import EXAMPLE_TABLES
from tests.support import assert_same_rows, collect_sorted, write_tables

EDGE_CASE_TABLES = {
    "plans": [
        ("1", "Free", "0", "0", "monthly"),
        ("2", "Small", "1", "10", "monthly"),
        ("3", "Large", " 2", "40", " Monthly"),
        ("4", "Custom", None, "5", ""),
    ],
    "customers": [
        ("a", "2023-11-03", "ads", "US", "1-4", None),
        ("b", "2023-11-20", None, None, "1-4", None),
        ("c", "2024-01-09", "ads", "US", "", None),
        ("d", "soon", "ads", "us", "1-4", None),
    ],
    "subscriptions": [
        ("1", "a", "3", "2023-11-03", "2024-03-01", "canceled"),
        ("2", "a", "2", "2023-12-01", "2023-12-10", "canceled"),
        ("3", "a", "2", "2024-01-20", None, "canceled"),
        ("4", "b", "4", "2023-11-20", "2024-01-05", "superseded"),
        ("5", "b", "2", "2024-01-05", None, "Active\t"),
        ("6", "gone", "1", "2024-02-01", "2024-02-02", "canceled"),
    ],
    "subscription_events": [
        ("1", "1", "created", "2023-11-03", None, "3", "2023-11-03"),
        ("2", "2", "canceled", "2023-12-10", "2", None, "2023-12-10"),
        ("2", "2", "canceled", "2023-12-10", "2", None, "2023-12-11"),
        ("3", "5", "downgraded", "2024-01-05", "4", "2", "2024-01-05"),
        ("4", "3", "canceled", "2024-04-02", "2", None, "2024-04-02"),
        ("5", "6", "canceled", None, "77", None, None),
        ("6", "99", "canceled", "2024-01-15", "3", None, "2024-01-15"),
    ],
    "payments": [
        ("1", "1", "40", "usd", " Succeeded", "2023-11-03"),
        ("1", "1", "40", "usd", " Succeeded", "2023-11-03"),
        ("2", "2", "10", "EUR", "succeeded", "2023-11-30"),
        ("3", "4", None, "USD", None, "2023-11-20"),
        ("3", "4", None, "USD", None, "2023-11-20"),
        ("4", "99", "7", "USD", "failed", "never"),
    ],
}
NOV, DEC, JAN, FEB, MAR, APR = (
    date(2023 + (month < 11), month, 1) for month in (11, 12, 1, 2, 3, 4)
)


@pytest.fixture(scope="module")
def edges(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("edges"), EDGE_CASE_TABLES)


def test_mrr_rollup_uses_ending_balance_and_skips_undated_events(spark, edges):
    rollup_df = metrics.mrr_rollup(spark, edges)
    assert collect_sorted(
        rollup_df, "grain", "period_start", "churned_mrr", "ending_mrr", "growth"
    ) == [
        ("quarter", date(2023, 10, 1), 20, 20, None),
        ("quarter", JAN, 0, 25, 0.25),
        ("quarter", APR, 10, 15, -0.4),
        ("year", date(2023, 1, 1), 20, 20, None),
        ("year", JAN, 10, 15, -0.25),
    ]


def test_waterfall_reports_higher_priced_downgrade_as_contraction_and_fills_zeros(
    spark, edges
):
    waterfall_df = metrics.mrr_waterfall(spark, edges)
    assert waterfall_df.count() == 20
    assert collect_sorted(
        waterfall_df.filter(waterfall_df.event_month == JAN),
        "step_no",
        "component",
        "amount",
    ) == [
        (1, "new", 0),
        (2, "expansion", 0),
        (3, "contraction", -5),
        (4, "churn", 0),
        (5, "reactivation", 0),
    ]


def test_churn_events_keep_duplicates_and_undated_rows_but_drop_orphans(spark, edges):
    assert collect_sorted(metrics.churn_events(spark, edges)) == [
        *[("2", "a", date(2023, 12, 10), "2", "1", 10, NOV)] * 2,
        ("4", "a", date(2024, 4, 2), "2", "1", 10, NOV),
        ("5", "gone", None, "77", "unknown", 0, None),
    ]


def test_customer_churning_in_two_months_counts_once_per_tier(spark, edges):
    assert collect_sorted(metrics.churn_tier_summary(spark, edges)) == [
        ("1", 3, 1, 30, 1.0),
        ("unknown", 1, 1, 0, 0.0),
    ]


def test_ltv_segments_group_by_exact_value_including_null(spark, edges):
    segments_df = metrics.ltv_by_segment(spark, edges).filter(
        "segment_type IN ('country', 'cohort_month', 'total')"
    )
    assert collect_sorted(segments_df.drop("active_customers")) == [
        ("cohort_month", None, 1, 0, 0.0),
        ("cohort_month", "2023-11-01", 2, 50, 25.0),
        ("cohort_month", "2024-01-01", 1, 0, 0.0),
        ("country", None, 1, 0, 0.0),
        ("country", "US", 2, 50, 25.0),
        ("country", "us", 1, 0, 0.0),
        ("total", None, 4, 50, 12.5),
    ]


def test_not_null_check_flags_only_nulls_in_required_columns(spark, edges):
    assert collect_sorted(quality.check_not_null(spark, edges)) == [
        ("raw_customers", "country", "b", 1),
        ("raw_payments", "amount", "3", 2),
        ("raw_payments", "status", "3", 2),
        ("raw_plans", "tier", "4", 1),
        ("raw_subscription_events", "event_date", "5", 1),
        ("raw_subscription_events", "loaded_at", "5", 1),
    ]


def test_accepted_values_check_flags_blanks_and_tabs_but_ignores_case_padding_and_nulls(
    spark, edges
):
    assert collect_sorted(quality.check_accepted_values(spark, edges)) == [
        ("raw_payments", "currency", "eur", 1),
        ("raw_plans", "billing_interval", "", 1),
        ("raw_subscriptions", "status", "active\t", 1),
    ]


def test_overlap_check_compares_all_earlier_periods_and_allows_adjacent_ones(
    spark, edges
):
    assert collect_sorted(quality.check_period_overlap(spark, edges)) == [
        ("2", "a", DEC, date(2023, 12, 10), MAR, 9),
        ("3", "a", date(2024, 1, 20), None, MAR, 41),
    ]


def test_month_spine_has_no_gaps_and_counts_duplicates_and_orphans(spark, edges):
    assert collect_sorted(quality.month_spine(spark, edges)) == [
        (NOV, date(2023, 11, 30), 2, 2, 1, 5),
        (DEC, date(2023, 12, 31), 0, 1, 2, 0),
        (JAN, date(2024, 1, 31), 1, 2, 2, 0),
        (FEB, date(2024, 2, 29), 0, 1, 0, 0),
        (MAR, date(2024, 3, 31), 0, 0, 0, 0),
        (APR, date(2024, 4, 30), 0, 0, 1, 0),
    ]


def test_transitions_count_only_for_tiers_with_open_periods_at_month_start(
    spark, edges
):
    rates_df = metrics.tier_transition_rates(spark, edges).filter(
        "cancellations + upgrades + downgrades > 0"
    )
    assert collect_sorted(rates_df) == [
        (JAN, "unknown", 1, 0, 0, 1, 0.0, 0.0, 1.0),
        (APR, "1", 2, 1, 0, 0, 0.5, 0.0, 0.0),
    ]


def test_growth_is_null_after_month_without_signups(spark, edges):
    assert collect_sorted(metrics.signup_trend(spark, edges)) == [
        (NOV, 2, 2, 1.0, None),
        (DEC, 0, 2, 0.0, -1.0),
        (JAN, 1, 3, 1.0, None),
    ]


def test_payment_outcomes_keep_null_months_and_statuses_as_groups(spark, edges):
    expected = [
        (None, "failed", 1, 7, 1.0),
        (NOV, None, 1, 0, 1 / 3),
        (NOV, "succeeded", 2, 50, 2 / 3),
    ]
    assert_same_rows(metrics.payment_outcomes(spark, edges).collect(), expected)


def test_renewal_calendar_excludes_closed_periods_without_end_date(spark, edges):
    expected = [(date(2025, month, 1), "1", 1, 10, 0, 0) for month in range(1, 13)]
    assert collect_sorted(metrics.renewal_calendar(spark, edges)) == expected


def test_churn_rates_are_zero_for_months_without_activity(spark, tmp_path):
    monthly_df = metrics.unit_economics(
        spark, write_tables(tmp_path, EXAMPLE_TABLES), as_of=date(2023, 6, 30)
    )
    rates = collect_sorted(
        monthly_df,
        "snapshot_month",
        "quick_ratio",
        "gross_mrr_churn_rate",
        "net_mrr_churn_rate",
    )
    assert [rates[3][1:], rates[5][1:]] == [(None, 0.0, 0.0)] * 2
    assert rates[4][1:] == pytest.approx((15 / 37, 37 / 49, 37 / 49))

"""Tests against hand-calculated results for three synthetic customers, plus invariants that hold for any dataset."""

from datetime import date

import pytest
from pyspark.sql.functions import trunc

from subtally.metrics import billing, lifecycle, revenue
from subtally.models.graph import Models
from subtally.quality import raw_audit
from tests.example import EXAMPLE_TABLES
from tests.support import make_models, collect_sorted


@pytest.fixture(scope="module")
def models(spark):
    return make_models(spark, **EXAMPLE_TABLES)


def month(month_number):
    return date(2023, month_number, 1)


def test_mrr_bridge_excludes_inactive_months_and_orphan_events(models):
    assert collect_sorted(models.mrr_by_month) == [
        (month(1), 164, 0, 0, 0, 0, 164, 164),
        (month(2), 0, 34, 0, 0, 0, 34, 198),
        (month(3), 0, 0, 0, 0, 149, -149, 49),
        (month(5), 0, 0, 15, 37, 0, -22, 27),
    ]


def test_dim_customers_includes_first_plan_and_lifetime_value(models):
    assert collect_sorted(models.dim_customers.drop("signup_date", "company_size")) == [
        ("1", month(1), "organic", "US", "1", 15, 3, 64, True),
        ("2", month(1), "unknown", "DE", "3", 149, 2, 149, False),
        ("3", month(2), " social ", "GB", None, None, 0, 0, False),
    ]


def test_churn_is_attributed_to_previous_tier(models):
    assert collect_sorted(models.churn_by_tier) == [(month(3), "3", 1, 149)]


def test_payment_facts_keeps_latest_version_and_orphan_payments(models):
    assert collect_sorted(
        models.payment_facts,
        "payment_id",
        "customer_id",
        "status",
        "is_successful_payment",
    ) == [
        ("1", "1", "succeeded", 1),
        ("2", "1", "succeeded", 1),
        ("3", "2", "succeeded", 1),
        ("4", "2", "refunded", 0),
        ("5", None, "succeeded", 1),
    ]


def test_reconciliation_attributes_all_drift_to_orphan_cancellation(models):
    reconciliation_df = revenue.mrr_reconciliation(
        models.stg_subscription_events,
        models.stg_subscriptions,
        models.stg_plans,
        models.subscription_periods,
        as_of=date(2023, 6, 30),
    )
    assert collect_sorted(
        reconciliation_df,
        "snapshot_month",
        "snapshot_mrr",
        "drift",
        "orphan_mrr",
        "unexplained_mrr",
    ) == [
        *(
            (month(month_number), mrr, 0, 0, 0)
            for month_number, mrr in enumerate([164, 198, 49, 49, 27], start=1)
        ),
        (month(6), 12, -15, -15, 0),
    ]


def test_billing_schedule_keeps_clamped_day_and_includes_end_date(models):
    charges_df = billing.billing_schedule(
        models.subscription_periods, models.stg_plans
    ).filter("subscription_id = '21'")
    expected_dates = [date(2023, 1, 31), date(2023, 2, 28), date(2023, 3, 28)]
    assert collect_sorted(charges_df, "charge_date", "amount") == [
        (charge_date, 149) for charge_date in expected_dates
    ]


def test_raw_audits_detect_duplicates_orphans_and_late_arrivals(models):
    assert collect_sorted(
        raw_audit.find_duplicate_ids(models.raw), "record_id", "version_count"
    ) == [("1", 1), ("2", 2)]
    assert collect_sorted(
        raw_audit.find_foreign_key_violations(models.raw), "table_name", "record_id"
    ) == [
        ("raw_payments", "5"),
        ("raw_subscription_events", "7"),
    ]
    late_arrivals_df = raw_audit.find_late_arrivals(models.raw("subscription_events"))
    assert collect_sorted(
        late_arrivals_df, "event_id", "lag_days", "is_later_month"
    ) == [("4", 4, True)]


def test_periods_round_trip_through_events(spark, models):
    derived_events = (
        lifecycle.events_from_periods(models.subscription_periods)
        .orderBy("event_date")
        .collect()
    )
    raw_events = [
        (
            str(event_id),
            e.subscription_id,
            e.event_type,
            str(e.event_date),
            e.previous_plan_id,
            e.new_plan_id,
            None,
        )
        for event_id, e in enumerate(derived_events)
    ]
    rebuilt_df = lifecycle.periods_from_events(
        make_models(
            spark, **EXAMPLE_TABLES | {"subscription_events": raw_events}
        ).mrr_movements
    )
    columns = (
        "subscription_id",
        "customer_id",
        "plan_id",
        "mrr",
        "start_date",
        "end_date",
        "status",
    )
    assert collect_sorted(rebuilt_df, *columns) == collect_sorted(
        models.subscription_periods, *columns
    )


def test_month_end_mrr_by_plan_and_customer_matches_snapshot_on_messy_data(
    spark, messy_dir
):
    models = Models.read(spark, messy_dir)
    periods_df = models.subscription_periods
    as_of = date(2024, 3, 31)
    daily_mrr_df = revenue.daily_mrr_by_plan(periods_df, models.stg_plans, as_of)
    month_end_df = daily_mrr_df.filter("snapshot_date = last_day(snapshot_date)")
    monthly_totals_df = month_end_df.groupBy(trunc("snapshot_date", "month")).sum("mrr")
    customer_mrr_df = revenue.customer_mrr_by_month(
        periods_df.fillna("nobody", ["customer_id"]), as_of
    )
    expected = collect_sorted(
        revenue.mrr_snapshot(periods_df, as_of), "snapshot_month", "mrr"
    )
    assert (
        collect_sorted(monthly_totals_df)
        == collect_sorted(customer_mrr_df.groupBy("snapshot_month").sum("mrr"))
        == expected
    )

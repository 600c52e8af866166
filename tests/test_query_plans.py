"""Tests for physical plan properties that determine whether a query scales on a cluster."""

import re

import pytest

from subtally.metrics import queries as metrics
from subtally.models.graph import Models
from tests.support import physical_plan

# Maximum shuffle count for each query that builds a single lazy plan, assuming small dimension tables.
SHUFFLE_BUDGETS = {
    "mrr_rollup": 2,
    "mrr_waterfall": 2,
    "mrr_snapshot": 4,
    "mrr_reconciliation": 5,
    "mrr_bridge_by_segment": 3,
    "daily_mrr_by_plan": 4,
    "customer_mrr_by_month": 2,
    "net_revenue_retention": 3,
    "churn_events": 0,
    "cohort_retention": 4,
    "survival_by_tier": 2,
    "involuntary_churn": 6,
    "billing_schedule": 0,
    "billing_reconciliation": 2,
    "receivables_aging": 2,
    "revenue_recognition": 4,
    "payment_outcomes": 3,
    "payment_failure_spikes": 3,
    "approx_frequent_payment_values": 1,
}


@pytest.fixture(scope="module")
def data_dir(test_data):
    return str(test_data / "sf0.001")


@pytest.mark.parametrize("name", SHUFFLE_BUDGETS)
def test_query_meets_shuffle_budget_without_cross_joins_or_python_udfs(
    spark, data_dir, name
):
    plan = physical_plan(getattr(metrics, name)(spark, data_dir))
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython|InPandas", plan)
    assert len(re.findall(r"\bExchange ", plan)) <= SHUFFLE_BUDGETS[name]


def test_payments_are_partially_deduplicated_before_shuffle(spark, data_dir):
    _, pre_shuffle_plan = physical_plan(
        Models.read(spark, data_dir).stg_payments
    ).split("Exchange ")
    assert re.search("WindowGroupLimit.*Partial", pre_shuffle_plan)


def test_customer_dimension_does_not_read_contact_data(spark, data_dir):
    assert "email" not in physical_plan(Models.read(spark, data_dir).dim_customers)


def test_mrr_bridge_prunes_subscriptions_to_id_column(spark, data_dir):
    assert "ReadSchema: struct<subscription_id:string>" in physical_plan(
        Models.read(spark, data_dir).mrr_by_month
    )


def test_customer_months_are_exploded_after_last_shuffle(spark, data_dir):
    post_shuffle_plan = physical_plan(
        metrics.customer_mrr_by_month(spark, data_dir)
    ).partition("Exchange ")[0]
    assert "Generate explode" in post_shuffle_plan


def test_large_dimension_is_joined_on_salted_key(spark, data_dir, large_data_plans):
    plan = physical_plan(Models.read(spark, data_dir).payment_facts)
    assert re.search(r"SortMergeJoin \[subscription_id#\d+, _salt", plan)


def test_payment_facts_scans_payments_once_without_broadcasts(
    spark, data_dir, large_data_plans
):
    plan = physical_plan(Models.read(spark, data_dir).payment_facts)
    assert (
        plan.count("FileScan parquet [payment_id") == 1
        and len(re.findall(r"\bExchange ", plan)) == 3
    )


def test_cash_ledger_uses_one_window_shuffle_for_non_skewed_customers(
    spark, data_dir, large_data_plans
):
    non_skewed_plan = physical_plan(
        metrics.customer_cash_ledger(spark, data_dir)
    ).partition("FileScan")[0]
    assert re.findall(r"\bExchange (\w+\(\w+)", non_skewed_plan) == [
        "hashpartitioning(customer_id"
    ]

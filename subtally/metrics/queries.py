"""Business metric queries over a directory of raw tables. `as_of` is the reporting cutoff date."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from subtally.functions.dates import AS_OF
from subtally.metrics import (
    billing,
    customers,
    lifecycle,
    payments,
    retention,
    revenue,
    sketches,
)
from subtally.models.graph import Models
from subtally.sources.scratch import new_scratch_path
from subtally.sources.tables import Table


def mrr_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the MRR bridge by quarter and year."""
    return revenue.mrr_rollup(Models.read(spark, data_dir).mrr_by_month)


def mrr_waterfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly MRR movements as signed amounts in long format."""
    return revenue.mrr_waterfall(Models.read(spark, data_dir).mrr_by_month)


def mrr_snapshot(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Compute MRR and customer counts at each month end."""
    return revenue.mrr_snapshot(
        Models.read(spark, data_dir).subscription_periods, as_of
    )


def unit_economics(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute annual recurring revenue, revenue per account, quick ratio and MRR churn rates by month."""
    models = Models.read(spark, data_dir)
    return revenue.unit_economics(
        models.mrr_by_month,
        revenue.mrr_snapshot(models.subscription_periods, as_of),
        as_of,
    )


def mrr_reconciliation(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Reconcile the event ledger balance with the period snapshot and break down the drift."""
    models = Models.read(spark, data_dir)
    return revenue.mrr_reconciliation(
        models.stg_subscription_events,
        models.stg_subscriptions,
        models.stg_plans,
        models.subscription_periods,
        as_of,
    )


def mrr_bridge_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the MRR bridge by acquisition channel and country, with subtotals."""
    models = Models.read(spark, data_dir)
    return revenue.mrr_bridge_by_segment(models.mrr_movements, models.stg_customers)


def daily_mrr_by_plan(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute MRR, subscriptions and distinct customers per plan and day."""
    models = Models.read(spark, data_dir)
    return revenue.daily_mrr_by_plan(
        models.subscription_periods, models.stg_plans, as_of
    )


def customer_mrr_by_month(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return each customer's MRR, tier and change at each month end."""
    return revenue.customer_mrr_by_month(
        Models.read(spark, data_dir).subscription_periods, as_of
    )


def net_revenue_retention(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute year-over-year net and gross revenue retention."""
    return retention.net_revenue_retention(
        customer_mrr_by_month(spark, data_dir, as_of)
    )


def churn_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cancellation with the canceled plan and the customer's cohort."""
    models = Models.read(spark, data_dir)
    return retention.churn_events(
        models.mrr_movements, models.stg_plans, models.stg_customers
    )


def churn_tier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize all-time churn counts and churned MRR per tier."""
    models = Models.read(spark, data_dir)
    return retention.churn_tier_summary(models.mrr_movements, models.stg_plans)


def churn_winback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute win-back counts, time to reactivation and regained MRR."""
    return retention.churn_winback(Models.read(spark, data_dir).mrr_movements)


def involuntary_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split churn by whether the cancellation followed a failed payment."""
    models = Models.read(spark, data_dir)
    return retention.involuntary_churn(models.mrr_movements, models.stg_payments)


def cohort_retention(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute retained customers and MRR per signup cohort and month."""
    models = Models.read(spark, data_dir)
    return retention.cohort_retention(
        models.stg_customers, models.subscription_periods, as_of
    )


def survival_by_tier(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute the survival curve of subscription periods for each tier."""
    return retention.survival_by_tier(
        Models.read(spark, data_dir).subscription_periods, as_of
    )


def tier_transition_rates(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute monthly churn, upgrade and downgrade rates per tier."""
    models = Models.read(spark, data_dir)
    return retention.tier_transition_rates(
        models.subscription_periods, models.mrr_movements, models.stg_plans, as_of
    )


def customer_event_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's plan changes in order, with the time between them and the running MRR."""
    return lifecycle.customer_event_timeline(Models.read(spark, data_dir).mrr_movements)


def periods_from_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the subscription history from the event log alone."""
    return lifecycle.periods_from_events(Models.read(spark, data_dir).mrr_movements)


def events_from_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive an event log from the subscription history."""
    return lifecycle.events_from_periods(
        Models.read(spark, data_dir).subscription_periods
    )


def event_sequence_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events that violate the subscription state machine."""
    return lifecycle.event_sequence_audit(Models.read(spark, data_dir).mrr_movements)


def plan_migration_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize customer and MRR migration between plans."""
    return lifecycle.plan_migration_matrix(Models.read(spark, data_dir).mrr_movements)


def subscription_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each period back to the root of its contiguous subscription chain."""
    return lifecycle.subscription_chains(Models.read(spark, data_dir).stg_subscriptions)


def signup_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly signup growth and seasonality."""
    return customers.signup_trend(Models.read(spark, data_dir).stg_customers)


def free_to_paid_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute free-to-paid conversions and time to convert."""
    models = Models.read(spark, data_dir)
    return customers.free_to_paid_conversion(
        models.customer_cohorts, models.subscription_periods
    )


def ltv_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize lifetime value by channel, country, company size, initial tier and cohort."""
    return customers.ltv_by_segment(Models.read(spark, data_dir).dim_customers)


def cohort_ltv_curve(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute cumulative cash per customer by signup cohort and cohort age."""
    models = Models.read(spark, data_dir)
    return customers.cohort_ltv_curve(
        models.stg_customers, models.stg_subscriptions, models.stg_payments, as_of
    )


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers by lifetime value in each country."""
    return customers.top_customers(Models.read(spark, data_dir).dim_customers)


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer percentile's share of total lifetime value."""
    return customers.revenue_concentration(Models.read(spark, data_dir).dim_customers)


def customer_cash_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each collected payment with the customer's cumulative and trailing 90-day cash totals."""
    return customers.customer_cash_ledger(Models.read(spark, data_dir).payment_facts)


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts by shared contact addresses and compute each group's lifetime value."""
    models = Models.read(spark, data_dir)
    return customers.linked_accounts(models.raw("customers"), models.dim_customers)


def billing_schedule(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Generate the expected charges for every paid period."""
    models = Models.read(spark, data_dir)
    return billing.billing_schedule(
        models.subscription_periods, models.stg_plans, as_of
    )


def renewal_calendar(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Project the charges and annual renewals of active subscriptions for each of the next twelve months."""
    models = Models.read(spark, data_dir)
    return billing.renewal_calendar(
        models.subscription_periods, models.stg_plans, as_of
    )


def billing_reconciliation(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Find revenue leakage and billing errors per subscription and month."""
    schedule = billing_schedule(spark, data_dir, as_of)
    return billing.billing_reconciliation(
        schedule, Models.read(spark, data_dir).stg_payments, as_of
    )


def receivables_aging(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return outstanding charges by age."""
    models = Models.read(spark, data_dir)
    return billing.receivables_aging(
        models.subscription_periods, models.stg_plans, models.stg_payments, as_of
    )


def revenue_recognition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cash, recognized revenue and deferred revenue per currency and month."""
    models = Models.read(spark, data_dir)
    return billing.revenue_recognition(
        models.stg_payments, models.stg_subscriptions, models.stg_plans
    )


def payment_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly mix of succeeded, failed and refunded payments."""
    return payments.payment_outcomes(Models.read(spark, data_dir).stg_payments)


def payment_failure_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily failure rates and flag spikes against the trailing four-week baseline."""
    return payments.payment_failure_spikes(Models.read(spark, data_dir).stg_payments)


def failed_payment_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether and when each failed payment was recovered."""
    return payments.failed_payment_recovery(Models.read(spark, data_dir).stg_payments)


def payment_duplicate_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much duplicate and outdated messages would overstate each month's cash."""
    return payments.payment_duplicate_impact(
        Models.read(spark, data_dir).payment_messages
    )


def approx_paying_customers(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Estimate distinct paying customers per country and period, storing monthly sketches in the table at `target`."""
    models = Models.read(spark, data_dir)
    monthly = sketches.paying_customer_sketches(
        models.stg_payments, models.stg_subscriptions, models.stg_customers
    )
    sketch_table = Table(
        spark, target or new_scratch_path(spark, "paying-customers")
    ).replace(monthly)
    return sketches.approx_paying_customers(sketch_table.read())


def approx_ltv_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate lifetime value quantiles of paying customers per acquisition channel."""
    return sketches.approx_ltv_quantiles(Models.read(spark, data_dir).dim_customers)


def approx_frequent_payment_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent subscriptions and price points in raw payments."""
    return sketches.approx_frequent_payment_values(
        Models.read(spark, data_dir).raw("payments")
    )

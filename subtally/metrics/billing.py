"""Billing metrics: expected charges, payment reconciliation, receivables aging and revenue recognition."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    call_function,
    col,
    count,
    count_if,
    datediff,
    explode,
    floor,
    isnotnull,
    isnull,
    least,
    lit,
    sequence,
    when,
)

from subtally.functions.dates import (
    AS_OF,
    billing_day,
    month_end,
    month_of,
    months_apart,
)
from subtally.functions.money import (
    CHARGE_TYPE,
    PRICE_TYPE,
    coalesce_zero,
    sum_amount,
    sum_amount_over,
)
from subtally.functions.text import coalesce_unknown
from subtally.models.staging import has_status
from subtally.operators.frames import union_all
from subtally.operators.joins import join_catalogue, join_dimension


def billing_schedule(
    periods: DataFrame, plans: DataFrame, as_of: date = AS_OF
) -> DataFrame:
    """Return every expected charge for paid subscription periods through `as_of`.

    Monthly plans are billed their MRR each month; all others are billed 12 times their MRR each year.
    A charge can fall on its period's end date.
    """
    return _explode_charges(
        _with_billing_terms(periods, plans, as_of), first_step=lit(0)
    ).select(
        "subscription_id",
        "charge_no",
        "customer_id",
        "plan_id",
        "charge_date",
        "amount",
    )


def renewal_calendar(
    periods: DataFrame, plans: DataFrame, as_of: date = AS_OF, months: int = 12
) -> DataFrame:
    """Forecast charges by month and tier for the periods active on `as_of`, assuming none changes.

    Annual renewals are broken out because each is a customer decision and they are the month's largest risk.
    Canceled or superseded periods with no end date will not be billed and are excluded.
    """
    is_closed = isnull("end_date") & (has_status("canceled") | has_status("superseded"))
    active_periods = periods.filter(
        (col("start_date") <= as_of) & (col("valid_date") > as_of) & ~is_closed
    )
    elapsed_cycles = floor(
        months_apart(lit(as_of), "start_date") / col("step_months")
    ).cast("int")
    is_yearly = col("step_months") == 12
    return (
        _explode_charges(
            _with_billing_terms(active_periods, plans, month_end(as_of, months)),
            first_step=elapsed_cycles,
        )
        .filter(col("charge_date") > as_of)
        .groupBy(
            month_of("charge_date").alias("billing_month"),
            coalesce_unknown("tier").alias("tier"),
        )
        .agg(
            count("*").alias("charges"),
            sum_amount("amount").alias("amount"),
            count_if(is_yearly).alias("yearly_renewals"),
            sum_amount("amount", is_yearly).alias("yearly_amount"),
        )
    )


def billing_reconciliation(
    schedule: DataFrame, payments: DataFrame, as_of: date = AS_OF
) -> DataFrame:
    """Find and classify discrepancies between collected cash and expected charges, by subscription and month."""
    charges = schedule.select(
        "subscription_id",
        col("charge_date").alias("day"),
        col("amount").alias("charged"),
    )
    receipts = _filter_collected_payments(payments, as_of).select(
        "subscription_id", col("payment_date").alias("day"), "amount"
    )
    expected = col("expected_amount")
    collected = col("collected_amount")
    discrepancy_type = (
        when(expected == 0, "unexpected")
        .when(collected == 0, "unpaid")
        .when(collected < expected, "underpaid")
        .otherwise("overpaid")
    )
    return (
        union_all([charges, receipts])
        .groupBy("subscription_id", month_of("day").alias("billing_month"))
        .agg(
            sum_amount("charged").alias("expected_amount"),
            sum_amount("amount").alias("collected_amount"),
        )
        .filter(expected != collected)
        .withColumns({"difference": collected - expected, "finding": discrepancy_type})
    )


def receivables_aging(
    periods: DataFrame, plans: DataFrame, payments: DataFrame, as_of: date = AS_OF
) -> DataFrame:
    """Return outstanding charges with aging buckets, applying each subscription's payments to its oldest charges first.

    All charges in a period are equal, so integer division finds the first outstanding one and settled
    charges are never generated.
    """
    payment_totals = (
        _filter_collected_payments(payments, as_of)
        .groupBy("subscription_id")
        .agg(F.sum("amount").alias("cash"))
    )
    accounts = (
        _with_billing_terms(periods, plans, as_of)
        .join(payment_totals.filter(col("cash") > 0), "subscription_id", "left")
        .withColumn("cash", coalesce_zero("cash"))
    )
    settled_count = least(
        call_function("div", col("cash"), col("amount")), col("last_step") + 1
    ).cast("int")
    unpaid_amount = least("amount", col("amount") * col("charge_no") - col("cash"))
    days_overdue = datediff(lit(as_of), "charge_date")
    aging_bucket = (
        when(days_overdue <= 30, "0-30")
        .when(days_overdue <= 60, "31-60")
        .when(days_overdue <= 90, "61-90")
        .otherwise("91+")
    )
    return _explode_charges(accounts, first_step=settled_count).select(
        "subscription_id",
        "charge_no",
        "customer_id",
        "charge_date",
        "amount",
        unpaid_amount.cast(CHARGE_TYPE).alias("unpaid_amount"),
        days_overdue.alias("days_overdue"),
        aging_bucket.alias("age_band"),
    )


def revenue_recognition(
    payments: DataFrame, subscriptions: DataFrame, plans: DataFrame
) -> DataFrame:
    """Compute cash, recognized revenue and the deferred balance by currency and month, including future months.

    Annual plan payments are recognized over 12 months: one twelfth, truncated to cents, in each of the first 11
    and the remainder in the last. Payments are aggregated by month before they are amortized.
    """
    annual_plans = plans.filter(col("billing_interval") == "annual").select("plan_id")
    annual_subscriptions = join_catalogue(
        subscriptions, annual_plans, "plan_id", "left_semi"
    ).select("subscription_id", lit(11).alias("months_deferred"))
    collected_payments = payments.filter(has_status("succeeded")).dropna(
        subset=["amount", "payment_date"]
    )
    monthly_cents = call_function("div", col("amount"), lit("0.12").cast(PRICE_TYPE))
    receipts = (
        join_dimension(
            collected_payments,
            annual_subscriptions,
            "subscription_id",
            "left",
            spread_by="payment_id",
        )
        .fillna({"months_deferred": 0})
        .groupBy(
            "currency", month_of("payment_date").alias("paid_in"), "months_deferred"
        )
        .agg(
            F.sum("amount").alias("cash"),
            (F.sum(monthly_cents) * lit("0.01").cast(PRICE_TYPE)).alias("share"),
        )
    )
    age = col("age")
    months_deferred = col("months_deferred")
    recognized = when(age < months_deferred, col("share")).otherwise(
        col("cash") - col("share") * months_deferred
    )
    cumulative_window = Window.partitionBy("currency").orderBy("revenue_month")
    return (
        receipts.withColumn("age", explode(sequence(lit(0), months_deferred)))
        .groupBy("currency", add_months("paid_in", age).alias("revenue_month"))
        .agg(
            sum_amount("cash", age == 0).alias("cash"),
            sum_amount(recognized).alias("recognized"),
        )
        .withColumn(
            "deferred_balance",
            sum_amount_over(col("cash") - col("recognized"), cumulative_window),
        )
    )


def _filter_collected_payments(payments: DataFrame, as_of: date) -> DataFrame:
    return payments.filter(
        has_status("succeeded")
        & (col("payment_date") <= as_of)
        & isnotnull("subscription_id")
    )


def _with_billing_terms(periods: DataFrame, plans: DataFrame, as_of: date) -> DataFrame:
    """Return paid periods with their charge amount, billing interval in months, and last billable date and cycle."""
    interval_months = when(col("billing_interval") == "monthly", 1).otherwise(12)
    plan_intervals = plans.select("plan_id", interval_months.alias("step_months"))
    cutoff_date = least("valid_date", lit(as_of))
    return (
        join_catalogue(periods, plan_intervals, "plan_id")
        .filter(col("mrr") > 0)
        .withColumns(
            {
                "amount": (col("mrr") * col("step_months")).cast(CHARGE_TYPE),
                "last_day": cutoff_date,
                "last_step": floor(
                    months_apart(cutoff_date, "start_date") / col("step_months")
                ).cast("int"),
            }
        )
    )


def _explode_charges(billing_terms: DataFrame, first_step: Column) -> DataFrame:
    """Generate one row per charge, starting at the zero-based billing cycle `first_step`."""
    cycles = when(first_step <= col("last_step"), sequence(first_step, "last_step"))
    return (
        billing_terms.withColumn("step", explode(cycles))
        .withColumns(
            {
                "charge_no": col("step") + 1,
                "charge_date": billing_day(
                    col("start_date"), col("step_months"), col("step")
                ),
            }
        )
        .filter(col("charge_date") <= col("last_day"))
    )

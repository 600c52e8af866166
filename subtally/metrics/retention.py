"""Retention, churn and win-back metrics."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    bool_and,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    greatest,
    isnotnull,
    isnull,
    lag,
    least,
    lit,
    product,
    when,
)

from subtally.functions.dates import AS_OF, MONTH, month_end, month_of, months_apart
from subtally.functions.money import safe_divide, sum_amount
from subtally.functions.text import coalesce_unknown
from subtally.metrics.coverage import (
    customer_changes,
    accumulate_changes,
    period_changes,
)
from subtally.metrics.lifecycle import scan_timeline
from subtally.models.intermediate import cancellations, is_event_type
from subtally.models.staging import has_status
from subtally.operators.frames import union_all
from subtally.operators.joins import join_catalogue, join_dimension
from subtally.operators.ordered import lead_struct
from subtally.operators.series import as_of_join


def churn_events(
    movements: DataFrame, plans: DataFrame, customers: DataFrame
) -> DataFrame:
    """Build the churn fact at event grain: each cancellation with the canceled plan and the customer's cohort."""
    cohorts = customers.select(
        "customer_id", month_of("signup_date").alias("cohort_month")
    )
    return join_dimension(
        cancellations(movements, plans),
        cohorts,
        "customer_id",
        "left",
        spread_by="event_id",
    ).select(
        "event_id",
        "customer_id",
        "event_date",
        col("previous_plan_id").alias("plan_id"),
        "tier",
        col("previous_mrr").alias("churned_mrr"),
        "cohort_month",
    )


def churn_tier_summary(movements: DataFrame, plans: DataFrame) -> DataFrame:
    """Summarize all-time churn per tier. Uses the movements because monthly distinct counts are not additive."""
    return (
        cancellations(movements, plans)
        .groupBy("tier")
        .agg(
            count("*").alias("cancellations"),
            count_distinct("customer_id").alias("churned_customers"),
            sum_amount("previous_mrr").alias("churned_mrr"),
        )
        .withColumn(
            "mrr_share",
            safe_divide("churned_mrr", F.sum("churned_mrr").over(Window.partitionBy())),
        )
    )


def churn_winback(movements: DataFrame) -> DataFrame:
    """Compute win-back counts, time to reactivation and regained MRR per cancellation month.

    A cancellation is won back if the customer's very next lifecycle event is a reactivation.
    """
    timeline = scan_timeline(
        movements, next=lead_struct("event_type", "event_date", "new_mrr")
    )
    is_won_back = col("next.event_type") == "reactivated"
    days_to_reactivate = when(is_won_back, datediff("next.event_date", "event_date"))
    return (
        timeline.filter(is_event_type("canceled"))
        .groupBy(month_of("event_date").alias("churn_month"))
        .agg(
            count("*").alias("cancellations"),
            sum_amount("previous_mrr").alias("churned_mrr"),
            count_if(is_won_back).alias("won_back"),
            count_if(days_to_reactivate <= 90).alias("won_back_90d"),
            sum_amount("next.new_mrr", is_won_back).alias("regained_mrr"),
            safe_divide(count_if(is_won_back), count("*")).alias("winback_rate"),
            avg(days_to_reactivate).alias("mean_days_away"),
        )
    )


def involuntary_churn(movements: DataFrame, payments: DataFrame) -> DataFrame:
    """Classify monthly churn by the payment outcome on the subscription's last billing day before cancellation.

    Churn is 'involuntary' if every payment on that day failed, 'never_billed' if there was no such day,
    and otherwise 'voluntary'.
    """
    churn_days = (
        movements.filter(is_event_type("canceled") & isnotnull("event_date"))
        .groupBy("subscription_id", "customer_id", col("event_date").alias("day"))
        .agg(
            count("*").alias("cancellations"),
            F.sum("previous_mrr").alias("churned_mrr"),
        )
    )
    billing_days = (
        payments.dropna(subset=["subscription_id", "payment_date"])
        .groupBy("subscription_id", col("payment_date").alias("day"))
        .agg(bool_and(has_status("failed")).alias("all_failed"))
    )
    churn_kind = when(isnull("all_failed"), "never_billed").when(
        col("all_failed"), "involuntary"
    )
    return (
        as_of_join(churn_days, billing_days, by="subscription_id", on="day")
        .groupBy(
            month_of("day").alias("event_month"),
            churn_kind.otherwise("voluntary").alias("churn_kind"),
        )
        .agg(
            F.sum("cancellations").alias("cancellations"),
            count_distinct("customer_id").alias("churned_customers"),
            sum_amount("churned_mrr").alias("churned_mrr"),
        )
    )


def net_revenue_retention(customer_months: DataFrame) -> DataFrame:
    """Compute revenue retention relative to the same customers' MRR twelve months earlier.

    Net retention includes expansion; gross retention caps each customer at their earlier MRR.
    """
    customer_window = Window.partitionBy("customer_id").orderBy("snapshot_month")
    return (
        customer_months.withColumn("base", lag("mrr", 12).over(customer_window))
        .filter(col("base") > 0)
        .groupBy("snapshot_month")
        .agg(
            count("*").alias("base_customers"),
            count_if(col("mrr") > 0).alias("retained_customers"),
            sum_amount("base").alias("base_mrr"),
            sum_amount("mrr").alias("current_mrr"),
            safe_divide(F.sum("mrr"), F.sum("base")).alias("net_retention"),
            safe_divide(F.sum(least("mrr", "base")), F.sum("base")).alias(
                "gross_retention"
            ),
        )
    )


def signup_cohorts(customers: DataFrame, as_of: date = AS_OF) -> DataFrame:
    """Return the customer_id and cohort_month of customers who signed up in or before the month of `as_of`."""
    cohorts = customers.select(
        "customer_id", month_of("signup_date").alias("cohort_month")
    )
    return cohorts.filter(col("cohort_month") <= as_of)


def cohort_retention(
    customers: DataFrame, periods: DataFrame, as_of: date = AS_OF
) -> DataFrame:
    """Build the retention triangle: each signup cohort's customers and MRR at each subsequent month end."""
    cohorts = signup_cohorts(customers, as_of)
    signups = cohorts.select(
        "cohort_month", col("cohort_month").alias("day"), lit(1).alias("cohort_size")
    )
    changes = (
        customer_changes(periods, MONTH, as_of)
        .join(cohorts, "customer_id")
        .withColumn("day", greatest("day", "cohort_month"))
    )
    count_columns = ["cohort_size", "customers", "paying_customers"]
    return accumulate_changes(
        union_all([changes, signups]), count_columns, MONTH, as_of, ["cohort_month"]
    ).select(
        "cohort_month",
        months_apart("day", "cohort_month").alias("months_since"),
        "cohort_size",
        col("customers").alias("active_customers"),
        "paying_customers",
        "mrr",
        safe_divide("customers", "cohort_size").alias("retention"),
    )


def survival_by_tier(periods: DataFrame, as_of: date = AS_OF) -> DataFrame:
    """Compute each tier's Kaplan-Meier curve, with a row for every duration at which a period was canceled.

    Periods that are still active or ended in a plan change are censored rather than churned.
    """
    duration_counts = (
        periods.withColumn(
            "duration_days", datediff(least("valid_date", lit(as_of)), "start_date")
        )
        .filter(col("duration_days") >= 0)
        .groupBy(coalesce_unknown("tier").alias("tier"), "duration_days")
        .agg(
            count("*").alias("ended"),
            count_if(has_status("canceled") & (col("end_date") <= as_of)).alias(
                "churned"
            ),
        )
    )
    tier_window = Window.partitionBy("tier")
    survival = product(1 - safe_divide("churned", "at_risk")).over(
        tier_window.orderBy("duration_days")
    )
    return (
        duration_counts.withColumn(
            "at_risk", F.sum("ended").over(tier_window.orderBy(desc("duration_days")))
        )
        .filter(col("churned") > 0)
        .select(
            "tier", "duration_days", "at_risk", "churned", survival.alias("survival")
        )
    )


def tier_transition_rates(
    periods: DataFrame, movements: DataFrame, plans: DataFrame, as_of: date = AS_OF
) -> DataFrame:
    """Compute monthly churn, upgrade and downgrade rates per tier, relative to the periods open at month start."""
    prior_month_end = month_end(as_of, -1)
    changes = period_changes(
        periods.withColumn("tier", coalesce_unknown("tier")),
        MONTH,
        prior_month_end,
        ["tier"],
    )
    opening_counts = accumulate_changes(
        changes, ["subscriptions"], MONTH, prior_month_end, ["tier"]
    ).select(add_months("day", 1).alias("event_month"), "tier", "subscriptions")
    tiers = plans.select(
        col("plan_id").alias("previous_plan_id"), coalesce_unknown("tier").alias("tier")
    )
    transitions = join_catalogue(movements, tiers, "previous_plan_id").select(
        "event_month", "tier", "event_type"
    )
    return (
        union_all([opening_counts, transitions])
        .groupBy("event_month", "tier")
        .agg(
            F.sum("subscriptions").alias("open_periods"),
            count_if(is_event_type("canceled")).alias("cancellations"),
            count_if(is_event_type("upgraded")).alias("upgrades"),
            count_if(is_event_type("downgraded")).alias("downgrades"),
        )
        .filter(col("open_periods") > 0)
        .withColumns(
            {
                "churn_rate": safe_divide("cancellations", "open_periods"),
                "upgrade_rate": safe_divide("upgrades", "open_periods"),
                "downgrade_rate": safe_divide("downgrades", "open_periods"),
            }
        )
    )

"""Published fact and dimension tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_or,
    coalesce,
    count,
    count_distinct,
    lit,
)

from subtally.functions.dates import month_of
from subtally.functions.money import (
    TOTAL_TYPE,
    coalesce_zero,
    sum_amount,
    sum_amount_over,
)
from subtally.models.intermediate import (
    booked_mrr_change,
    cancellations,
    customer_cohorts,
    is_event_type,
)
from subtally.models.staging import has_status
from subtally.operators.joins import HotKeys, join_dimension

# MRR bridge columns that are additive over time, unlike the ending_mrr balance.
MRR_FLOW_COLUMNS = (
    "new_mrr",
    "expansion_mrr",
    "reactivation_mrr",
    "contraction_mrr",
    "churned_mrr",
    "net_mrr_change",
)


def dim_plans(plans: DataFrame) -> DataFrame:
    """Build the plan dimension, including unused plans."""
    return plans.select(
        "plan_id", "plan_name", "tier", "monthly_price", "billing_interval"
    )


def dim_customers(
    customers: DataFrame,
    subscriptions: DataFrame,
    plans: DataFrame,
    payments: DataFrame,
) -> DataFrame:
    """Build the customer dimension with cohort, initial plan, subscription count, lifetime value and active flag.

    Lifetime value is the sum of successful payments, without currency conversion. Refunded payments are excluded
    rather than subtracted. Payments are aggregated per subscription before joining, so no join fans out.
    """
    payment_totals = (
        payments.filter(has_status("succeeded"))
        .groupBy("subscription_id")
        .agg(F.sum("amount").alias("cash"))
    )
    return customer_cohorts(
        customers,
        subscriptions.join(payment_totals, "subscription_id", "left"),
        plans,
        total_subscriptions=count("*"),
        lifetime_value=F.sum("cash"),
        is_currently_active=bool_or(has_status("active")),
    ).withColumns(
        {
            "total_subscriptions": coalesce("total_subscriptions", lit(0)),
            "lifetime_value": coalesce_zero("lifetime_value").cast(TOTAL_TYPE),
            "is_currently_active": coalesce("is_currently_active", lit(False)),
        }
    )


def monthly_flows(
    movements: DataFrame, /, segment_cols: Sequence[str] = (), **extra_aggs: Column
) -> DataFrame:
    """Aggregate `MRR_FLOW_COLUMNS` and any `extra_aggs` by segment and month.

    Contraction is reported as an absolute value but keeps its sign in the net change, so the five flows
    reconcile with the net change only if no downgrade raises the price.
    """
    return movements.groupBy(*segment_cols, "event_month").agg(
        sum_amount("new_mrr", is_event_type("created")).alias("new_mrr"),
        sum_amount("mrr_change", is_event_type("upgraded")).alias("expansion_mrr"),
        sum_amount("new_mrr", is_event_type("reactivated")).alias("reactivation_mrr"),
        sum_amount(F.abs("mrr_change"), is_event_type("downgraded")).alias(
            "contraction_mrr"
        ),
        sum_amount("previous_mrr", is_event_type("canceled")).alias("churned_mrr"),
        sum_amount(booked_mrr_change()).alias("net_mrr_change"),
        *(expr.alias(name) for name, expr in extra_aggs.items()),
    )


def with_ending_mrr(flows: DataFrame, segment_cols: Sequence[str] = ()) -> DataFrame:
    """Add each segment's running MRR balance to the monthly flows. The null month (undated events) sorts last."""
    segment_window = Window.partitionBy(*segment_cols).orderBy(
        asc_nulls_last("event_month")
    )
    return flows.withColumn(
        "ending_mrr", sum_amount_over("net_mrr_change", segment_window)
    )


def mrr_by_month(movements: DataFrame) -> DataFrame:
    """Build the MRR bridge: flows, net change and ending balance for each month that has a movement."""
    return with_ending_mrr(monthly_flows(movements))


def bridge_of_flows(flows: DataFrame) -> DataFrame:
    """Merge partial monthly `MRR_FLOW_COLUMNS` totals, such as a stored bridge and new event flows, into one bridge."""
    return with_ending_mrr(
        flows.groupBy("event_month").agg(
            *(sum_amount(flow).alias(flow) for flow in MRR_FLOW_COLUMNS)
        )
    )


def churn_by_tier(movements: DataFrame, plans: DataFrame) -> DataFrame:
    """Aggregate churned customers and MRR by month and previous plan tier. Free plan churn is included with 0 MRR."""
    return (
        cancellations(movements, plans)
        .groupBy("event_month", "tier")
        .agg(
            count_distinct("customer_id").alias("churned_customers"),
            sum_amount("previous_mrr").alias("churned_mrr"),
        )
    )


def payment_facts(
    payments: DataFrame, subscriptions: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Build the payment fact table with customer ID (null for orphan payments), month and 0/1 status flags."""
    customer_lookup = subscriptions.select("subscription_id", "customer_id")
    return join_dimension(
        payments,
        customer_lookup,
        "subscription_id",
        "left",
        spread_by="payment_id",
        hot=hot_keys,
    ).select(
        "payment_id",
        "subscription_id",
        "customer_id",
        "payment_date",
        month_of("payment_date").alias("payment_month"),
        "amount",
        "currency",
        "status",
        has_status("succeeded").cast("int").alias("is_successful_payment"),
        has_status("failed").cast("int").alias("is_failed_payment"),
        has_status("refunded").cast("int").alias("is_refunded_payment"),
    )

"""Intermediate models that apply business rules to staging data: subscription periods, cohorts and MRR movements."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    isnotnull,
    lit,
    min_by,
    struct,
    when,
)

from subtally.functions.dates import month_of, coalesce_open_end
from subtally.functions.money import coalesce_zero
from subtally.functions.text import coalesce_unknown
from subtally.operators.joins import HotKeys, join_catalogue, join_dimension
from subtally.operators.ordered import nulls_last

# Maps lifecycle event types to MRR movement types. Unlisted event types are classified as 'other'.
MOVEMENT_TYPES = {
    "created": "new",
    "reactivated": "reactivation",
    "upgraded": "expansion",
    "downgraded": "contraction",
    "canceled": "churn",
}

COHORT_COLUMNS = (
    "customer_id",
    "signup_date",
    "cohort_month",
    "acquisition_channel",
    "country",
    "company_size",
    "initial_tier",
    "initial_mrr",
)


def subscription_periods(subscriptions: DataFrame, plans: DataFrame) -> DataFrame:
    """Add plan tier and price to periods, dropping those with unknown plans. Each covers [start_date, valid_date)."""
    prices = plans.select("plan_id", "tier", col("monthly_price").alias("mrr"))
    return join_catalogue(subscriptions, prices, "plan_id").select(
        "subscription_id",
        "customer_id",
        "plan_id",
        "tier",
        "mrr",
        "start_date",
        "end_date",
        coalesce_open_end("end_date").alias("valid_date"),
        "status",
    )


def customer_cohorts(
    customers: DataFrame,
    subscriptions: DataFrame,
    plans: DataFrame,
    **extra_aggs: Column,
) -> DataFrame:
    """Return each customer with their signup month and the tier and price of their earliest known plan.

    `extra_aggs` are additional aggregates over all of the customer's subscriptions, computed in the same pass.
    """
    prices = plans.select(
        "plan_id",
        struct(
            col("tier").alias("initial_tier"), col("monthly_price").alias("initial_mrr")
        ).alias("plan"),
    )
    sort_key = when(
        isnotnull("plan"), struct(*nulls_last("start_date"), "subscription_id")
    )
    customer_summary = (
        join_catalogue(subscriptions, prices, "plan_id", "left")
        .groupBy("customer_id")
        .agg(
            min_by("plan", sort_key).alias("plan"),
            *(expr.alias(name) for name, expr in extra_aggs.items()),
        )
        .select("customer_id", "plan.*", *extra_aggs)
    )
    return (
        customers.withColumn("cohort_month", month_of("signup_date"))
        .join(customer_summary, "customer_id", "left")
        .select(*COHORT_COLUMNS, *extra_aggs)
    )


def priced_events(events: DataFrame, plans: DataFrame) -> DataFrame:
    """Enrich events with their month, previous and new plan prices (0 if unknown), MRR change and movement type.

    The movement type is determined by the event type, regardless of the sign of the MRR change.
    """
    for prefix in ("previous", "new"):
        prices = plans.select("plan_id", "monthly_price").toDF(
            f"{prefix}_plan_id", f"{prefix}_mrr"
        )
        events = join_catalogue(events, prices, f"{prefix}_plan_id", "left").select(
            *events.columns, coalesce_zero(f"{prefix}_mrr").alias(f"{prefix}_mrr")
        )
    movement_types = create_map(
        *(lit(item) for pair in MOVEMENT_TYPES.items() for item in pair)
    )
    return events.withColumns(
        {
            "event_month": month_of("event_date"),
            "mrr_change": col("new_mrr") - col("previous_mrr"),
            "movement_type": coalesce(movement_types[col("event_type")], lit("other")),
        }
    )


def mrr_movements(
    events: DataFrame,
    subscriptions: DataFrame,
    plans: DataFrame,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Return priced and classified events with their customer ID, dropping events for unknown subscriptions."""
    customer_lookup = subscriptions.select("subscription_id", "customer_id")
    movements = priced_events(
        join_dimension(
            events,
            customer_lookup,
            "subscription_id",
            "inner",
            spread_by="event_id",
            hot=hot_keys,
        ),
        plans,
    )
    leading_cols = [
        "event_id",
        "subscription_id",
        "customer_id",
        "event_date",
        "event_month",
    ]
    return movements.select(
        *leading_cols, *(name for name in movements.columns if name not in leading_cols)
    )


def cancellations(movements: DataFrame, plans: DataFrame) -> DataFrame:
    """Return churn movements with the previous plan's tier, defaulting to 'unknown'."""
    tiers = plans.select(col("plan_id").alias("previous_plan_id"), "tier")
    churn = join_catalogue(
        movements.filter(is_event_type("canceled")), tiers, "previous_plan_id", "left"
    )
    return churn.withColumn("tier", coalesce_unknown("tier"))


def is_event_type(*event_types: str) -> Column:
    return col("event_type").isin(*event_types)


def booked_mrr_change() -> Column:
    """Return a priced event's signed contribution to the MRR balance."""
    return coalesce_zero(
        when(is_event_type("created", "reactivated"), col("new_mrr"))
        .when(
            is_event_type("upgraded", "downgraded"),
            col("new_mrr") - col("previous_mrr"),
        )
        .when(is_event_type("canceled"), -col("previous_mrr"))
    )

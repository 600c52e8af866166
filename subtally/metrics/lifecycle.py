"""Customer lifecycle metrics based on the order of events and subscription periods.

A reseller can account for a large share of all rows, so nothing here uses a window partitioned by customer.
Sequences come from `with_window_measures`, which handles this skew by splitting large customers across tasks.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    nullif,
    regexp_extract,
    struct,
    when,
)

from subtally.functions.money import TOTAL_TYPE, coalesce_zero, safe_divide, sum_amount
from subtally.models.intermediate import (
    MOVEMENT_TYPES,
    booked_mrr_change,
    is_event_type,
)
from subtally.models.staging import has_status
from subtally.operators.graphs import find_roots
from subtally.operators.ordered import (
    WindowMeasure,
    preceding_max,
    lead_struct,
    nulls_last,
    lag_struct,
    row_number,
    running_sum,
    with_window_measures,
)

_EVENT_COLUMNS = (
    "event_id",
    "subscription_id",
    "event_type",
    "event_date",
    "previous_plan_id",
    "new_plan_id",
    "previous_mrr",
    "new_mrr",
)


def lifecycle_events(movements: DataFrame) -> DataFrame:
    """Return the movements that have a lifecycle event type, a customer and a date."""
    events = movements.filter(
        is_event_type(*MOVEMENT_TYPES)
        & isnotnull("customer_id")
        & isnotnull("event_date")
    )
    return events.select("customer_id", *_EVENT_COLUMNS)


def timeline_order() -> list[Column | str]:
    """Return the sort keys that define a total order over a customer's events.

    Event IDs increase numerically over time, so shorter IDs sort first.
    """
    return [
        "event_date",
        length("event_id").alias("id_length"),
        "event_id",
        "event_type",
        "subscription_id",
        *nulls_last("previous_plan_id", "new_plan_id"),
    ]


def scan_timeline(movements: DataFrame, **measures: WindowMeasure) -> DataFrame:
    """Deduplicate redelivered lifecycle events and compute window measures over each customer's timeline."""
    return with_window_measures(
        lifecycle_events(movements).distinct(),
        ["customer_id"],
        timeline_order(),
        **measures,
    )


def customer_event_timeline(movements: DataFrame) -> DataFrame:
    """Return each customer's events with a sequence number, days since the previous event and running MRR.

    The running MRR can be negative if events are missing.
    """
    timeline = scan_timeline(
        movements,
        seq_no=row_number(),
        before=lag_struct("event_date"),
        balance=running_sum(booked_mrr_change()),
    )
    return timeline.select(
        "customer_id",
        "seq_no",
        *_EVENT_COLUMNS,
        datediff("event_date", "before.event_date").alias("days_since_previous"),
        col("balance").cast(TOTAL_TYPE).alias("customer_mrr"),
    )


def periods_from_events(movements: DataFrame) -> DataFrame:
    """Rebuild the SCD Type 2 subscription history from the event log.

    Every event except a cancellation opens a period, and the customer's next event closes it.
    """
    timeline = scan_timeline(
        movements, seq_no=row_number(), next=lead_struct("event_type", "event_date")
    )
    status = when(isnull("next"), "active").when(
        col("next.event_type") == "canceled", "canceled"
    )
    return timeline.filter(~is_event_type("canceled")).select(
        "customer_id",
        "seq_no",
        "subscription_id",
        col("new_plan_id").alias("plan_id"),
        col("new_mrr").alias("mrr"),
        col("event_date").alias("start_date"),
        col("next.event_date").alias("end_date"),
        status.otherwise("superseded").alias("status"),
    )


def event_sequence_audit(movements: DataFrame) -> DataFrame:
    """Find invalid state transitions in each customer's timeline, which indicate missing or out-of-order events."""
    timeline = scan_timeline(
        movements, seq_no=row_number(), before=lag_struct("event_type", "new_plan_id")
    )
    was_canceled = col("before.event_type") == "canceled"
    problem = (
        when(isnull("before"), when(~is_event_type("created"), "missing_start"))
        .when(is_event_type("created"), "repeated_start")
        .when(is_event_type("reactivated"), when(~was_canceled, "already_active"))
        .when(was_canceled, "not_active")
        .when(
            ~col("previous_plan_id").eqNullSafe(col("before.new_plan_id")),
            "plan_mismatch",
        )
    )
    return timeline.select(
        "customer_id",
        "seq_no",
        "event_id",
        "event_type",
        "event_date",
        col("before.event_type").alias("preceding_type"),
        problem.alias("problem"),
    ).filter(isnotnull("problem"))


def events_from_periods(periods: DataFrame) -> DataFrame:
    """Derive an event log from the subscription history, to backfill or cross-check the source log.

    A plan change is classified as an upgrade or downgrade by tier, then by price, or as a renewal if neither differs.
    """
    history = with_window_measures(
        periods.dropna(subset=["customer_id", "start_date"]).withColumns(
            {"tier": _strip_leading_zeros("tier"), "mrr": coalesce_zero("mrr")}
        ),
        ["customer_id"],
        ["start_date", "valid_date", "subscription_id"],
        before=lag_struct("plan_id", "tier", "mrr", "status"),
    )
    # Compare numeric strings by length, then lexicographically, to support any number of digits.
    tier, previous_tier = (
        struct(length(name), col(name)) for name in ("tier", "before.tier")
    )
    change_type = (
        when(
            col("tier") != col("before.tier"),
            when(tier > previous_tier, "upgraded").otherwise("downgraded"),
        )
        .when(col("mrr") > col("before.mrr"), "upgraded")
        .when(col("mrr") < col("before.mrr"), "downgraded")
        .otherwise("renewed")
    )
    activation_type = when(isnull("before"), "created").when(
        col("before.status") == "canceled", "reactivated"
    )
    start_event = struct(
        coalesce(activation_type, change_type).alias("event_type"),
        "customer_id",
        col("start_date").alias("event_date"),
        when(activation_type.isNull(), col("before.plan_id")).alias("previous_plan_id"),
        col("plan_id").alias("new_plan_id"),
    )
    cancel_event = struct(
        lit("canceled").alias("event_type"),
        "customer_id",
        when(has_status("canceled"), col("end_date")).alias("event_date"),
        col("plan_id").alias("previous_plan_id"),
        lit(None).cast("string").alias("new_plan_id"),
    )
    return history.select(
        "subscription_id", inline(array(start_event, cancel_event))
    ).filter(isnotnull("event_date"))


def _strip_leading_zeros(tier_column: str) -> Column:
    """Strip leading zeros from an all-digit tier; return null for any other tier."""
    return nullif(regexp_extract(tier_column, r"\A0*([0-9]+)\z", 1), lit(""))


def plan_migration_matrix(movements: DataFrame) -> DataFrame:
    """Aggregate migrations, customers and MRR change for each pair of plans.

    `contrary_moves` counts upgrades that decrease MRR and downgrades that increase it.
    """
    change = col("mrr_change")
    has_sign_mismatch = (is_event_type("upgraded") & (change < 0)) | (
        is_event_type("downgraded") & (change > 0)
    )
    return (
        movements.filter(col("previous_plan_id") != col("new_plan_id"))
        .groupBy("previous_plan_id", "new_plan_id")
        .agg(
            count("*").alias("moves"),
            count_distinct("customer_id").alias("customers"),
            sum_amount(change).alias("mrr_change"),
            count_if(has_sign_mismatch).alias("contrary_moves"),
        )
        .withColumn(
            "origin_share",
            safe_divide(
                "moves", F.sum("moves").over(Window.partitionBy("previous_plan_id"))
            ),
        )
    )


def subscription_chains(subscriptions: DataFrame) -> DataFrame:
    """Trace each period back through its plan changes to the root of its contiguous subscription chain."""
    nodes = _with_predecessors(
        subscriptions.dropna(subset=["customer_id", "start_date"])
    )
    return find_roots(nodes, node="subscription_id", parent="predecessor").select(
        "subscription_id",
        "customer_id",
        col("predecessor.subscription_id").alias("predecessor_id"),
        col("root.subscription_id").alias("root_id"),
        col("root.start_date").alias("chain_start"),
        col("depth").alias("plan_changes"),
    )


def _with_predecessors(periods: DataFrame) -> DataFrame:
    """Add each period's predecessor: the customer's latest earlier period that was superseded on its start date.

    Every period emits a row for its start date, and a superseded period also emits a candidate row for its
    end date. A window over each customer and day, in period order, finds the latest preceding candidate
    without a self-join.
    """
    sort_keys = ["start_date", *nulls_last("end_date"), "subscription_id"]
    starts = struct(col("start_date").alias("day"), lit(False).alias("is_offer"))
    ends = struct(
        when(has_status("superseded"), col("end_date")).alias("day"),
        lit(True).alias("is_offer"),
    )
    boundaries = periods.select(
        "subscription_id",
        "customer_id",
        "start_date",
        "end_date",
        inline(array(starts, ends)),
    ).filter(isnotnull("day"))
    latest_candidate = preceding_max(when(col("is_offer"), struct(*sort_keys)))
    predecessor = when(
        isnotnull("offer"), struct("offer.subscription_id", "offer.start_date")
    )
    return (
        with_window_measures(
            boundaries,
            ["customer_id", "day"],
            [*sort_keys, "is_offer"],
            offer=latest_candidate,
        )
        .filter(~col("is_offer"))
        .select(
            "subscription_id",
            "customer_id",
            "start_date",
            predecessor.alias("predecessor"),
        )
    )

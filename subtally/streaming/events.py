"""Streaming jobs for raw plan events. Subscriptions and plans are static staging tables.

Events can arrive months late and must still be counted, so there are no watermarks: sums and latest-event
aggregates are order-independent. Events are joined to subscriptions within each micro-batch, because a
stream-static join could not split a skewed subscription key.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, struct, when, window
from pyspark.sql.streaming import StreamingQuery

from subtally.functions.money import coalesce_zero, sum_amount
from subtally.metrics.lifecycle import lifecycle_events, timeline_order
from subtally.models.intermediate import (
    MOVEMENT_TYPES,
    cancellations,
    is_event_type,
    mrr_movements,
)
from subtally.models.marts import bridge_of_flows, mrr_by_month
from subtally.models.staging import stg_subscription_events
from subtally.operators.joins import join_dimension
from subtally.sources.tables import Table
from subtally.streaming.runtime import (
    AggregateSink,
    AppendSink,
    UpsertSink,
    deduplicate_stream,
    start_stream,
)


def start_event_intake(
    raw_events: DataFrame,
    subscriptions: DataFrame,
    accepted: Table,
    quarantine: Table,
    every: str | None = None,
) -> StreamingQuery:
    """Deduplicate events and append them to `accepted`, or to `quarantine` if the MRR bridge cannot use them.

    The `route` column gives the reason: 'orphan', 'undated' or 'other_type'. The state store holds every event seen.
    """
    known_subscriptions = subscriptions.select(
        "subscription_id", lit(True).alias("is_known")
    )
    route = (
        when(isnull("is_known"), "orphan")
        .when(isnull("event_date"), "undated")
        .when(is_event_type(*MOVEMENT_TYPES), "accepted")
        .otherwise("other_type")
    )

    def route_events(events: DataFrame) -> DataFrame:
        joined_df = join_dimension(
            events, known_subscriptions, "subscription_id", "left", spread_by="event_id"
        )
        return joined_df.select(*events.columns, route.alias("route"))

    is_accepted = col("route") == "accepted"
    new_events = deduplicate_stream(stg_subscription_events(raw_events))
    return start_stream(
        new_events,
        route_events,
        AppendSink(accepted, is_accepted),
        AppendSink(quarantine, ~is_accepted),
        every=every,
    )


def start_mrr_bridge(
    raw_events: DataFrame,
    subscriptions: DataFrame,
    plans: DataFrame,
    target: Table,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the monthly MRR bridge. A late event updates its month's movements and all later balances."""
    return start_stream(
        stg_subscription_events(raw_events),
        lambda events: mrr_by_month(mrr_movements(events, subscriptions, plans)),
        AggregateSink(target, bridge_of_flows),
        every=every,
    )


def start_churn_windows(
    raw_events: DataFrame,
    subscriptions: DataFrame,
    plans: DataFrame,
    target: Table,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain cancellations and churned MRR per tier over four-week sliding windows that start every Monday."""
    # Windows are aligned to 1970-01-01, a Thursday. Using timestamp_ntz keeps their boundaries at midnight.
    sliding_window = window(
        col("event_date").cast("timestamp_ntz"), "28 days", "7 days", startTime="4 days"
    )

    def compute_windowed_churn(events: DataFrame) -> DataFrame:
        daily_churn = (
            cancellations(mrr_movements(events, subscriptions, plans), plans)
            .groupBy("event_date", "tier")
            .agg(
                count("*").alias("cancellations"),
                sum_amount("previous_mrr").alias("churned_mrr"),
            )
        )
        bounds = (
            col(f"window.{bound}").cast("date").alias(f"window_{bound}")
            for bound in ("start", "end")
        )
        return daily_churn.withColumn("window", sliding_window).select(
            *bounds, "tier", "cancellations", "churned_mrr"
        )

    return start_stream(
        stg_subscription_events(raw_events),
        compute_windowed_churn,
        AggregateSink(target, _aggregate_window_totals),
        every=every,
    )


def _aggregate_window_totals(windows: DataFrame) -> DataFrame:
    return windows.groupBy("window_start", "window_end", "tier").agg(
        F.sum("cancellations").alias("cancellations"),
        sum_amount("churned_mrr").alias("churned_mrr"),
    )


def start_customer_state(
    raw_events: DataFrame,
    subscriptions: DataFrame,
    plans: DataFrame,
    target: Table,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain each customer's current plan and MRR from their latest event by event time, not arrival order.

    Each batch upserts only the customers it contains. New events are compared with the stored `last_event`.
    """

    def compute_batch_states(events: DataFrame) -> DataFrame:
        customer_events = lifecycle_events(
            mrr_movements(events, subscriptions, plans)
        ).select(
            "customer_id",
            col("event_date").alias("first_event_date"),
            struct(*timeline_order(), "new_mrr").alias("last_event"),
        )
        return _aggregate_customer_states(customer_events)

    sink = UpsertSink(target, "customer_id", merge=_aggregate_customer_states)
    return start_stream(
        stg_subscription_events(raw_events), compute_batch_states, sink, every=every
    )


def _aggregate_customer_states(sightings: DataFrame) -> DataFrame:
    last_event = col("last_event")
    is_active = last_event["event_type"] != "canceled"
    return (
        sightings.groupBy("customer_id")
        .agg(
            F.min("first_event_date").alias("first_event_date"),
            F.max(last_event).alias("last_event"),
        )
        .select(
            "customer_id",
            is_active.alias("is_active"),
            when(is_active, last_event["new_plan_id"]).alias("plan_id"),
            coalesce_zero(when(is_active, last_event["new_mrr"])).alias("mrr"),
            "first_event_date",
            *(
                last_event[name].alias(f"last_{name}")
                for name in ("event_id", "event_type", "event_date")
            ),
            last_event,
        )
    )

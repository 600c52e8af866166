"""Streaming jobs for raw payment processor messages, which may be duplicated, corrected or out of order."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_set,
    count,
    count_if,
    datediff,
    explode,
    isnotnull,
)
from pyspark.sql.streaming import StreamingQuery

from subtally.models.intermediate import is_event_type, priced_events
from subtally.models.marts import payment_facts
from subtally.models.staging import (
    PAYMENT_PRECEDENCE,
    has_status,
    get_latest_payments,
    payment_messages,
    stg_subscription_events,
)
from subtally.operators.frames import union_all
from subtally.sources.tables import Table
from subtally.streaming.runtime import UpsertSink, deduplicate_stream, start_stream

FIRST_PAYMENT_DAYS = 14
EPISODE_GAP_DAYS = 7


def start_payment_upsert(
    raw_payments: DataFrame,
    subscriptions: DataFrame,
    target: Table,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert messages into the payment fact table. A message replaces the stored row only if it is a later version.

    The cost depends only on batch size: the query is stateless and does not read the target table.
    """
    return start_stream(
        payment_messages(raw_payments),
        lambda messages: payment_facts(get_latest_payments(messages), subscriptions),
        UpsertSink(target, "payment_id", PAYMENT_PRECEDENCE),
        every=every,
    )


def start_first_payment(
    raw_events: DataFrame,
    raw_payments: DataFrame,
    plans: DataFrame,
    target: Table,
    every: str | None = None,
) -> StreamingQuery:
    """Match each paid plan start to its first successful payment within two weeks, if any.

    A stream-stream outer join requires a watermark, which would drop late data. Instead, the state holds
    each subscription's sets of start dates and payment dates, bounded at one entry per calendar day.
    Whichever side arrives last completes the match.
    """
    start_dates = (
        priced_events(stg_subscription_events(raw_events), plans)
        .filter(is_event_type("created", "reactivated") & (col("new_mrr") > 0))
        .select("subscription_id", "event_date")
    )
    payment_dates = (
        payment_messages(raw_payments)
        .filter(has_status("succeeded"))
        .select("subscription_id", "payment_date")
    )
    subscription_dates = (
        union_all([start_dates, payment_dates])
        .filter(isnotnull("subscription_id"))
        .groupBy("subscription_id")
        .agg(
            collect_set("event_date").alias("start_days"),
            collect_set("payment_date").alias("paid_days"),
        )
    )
    return start_stream(
        subscription_dates,
        _match_first_payments,
        UpsertSink(target, "subscription_id"),
        every=every,
    )


def _match_first_payments(calendars: DataFrame) -> DataFrame:
    eligible_dates = F.filter(
        "paid_days",
        lambda day: datediff(day, "start_date").between(0, FIRST_PAYMENT_DAYS),
    )
    return (
        calendars.withColumn("start_date", explode("start_days"))
        .select(
            "subscription_id",
            "start_date",
            array_min(eligible_dates).alias("first_paid_on"),
        )
        .withColumn("days_to_pay", datediff("first_paid_on", "start_date"))
    )


def start_failure_episodes(
    raw_payments: DataFrame, episodes: Table, every: str | None = None
) -> StreamingQuery:
    """Sessionize each subscription's failed payments into episodes, with at most a week between attempts.

    Attempts are deduplicated in the state store. New ones are merged with the subscription's
    stored episodes, so a late attempt can combine two episodes into one.
    """
    failed_attempts = deduplicate_stream(
        payment_messages(raw_payments)
        .filter(has_status("failed"))
        .select("payment_id", "subscription_id", "payment_date")
        .dropna(subset=["subscription_id", "payment_date"])
    )
    return start_stream(
        failed_attempts,
        _build_daily_episodes,
        UpsertSink(episodes, "subscription_id", merge=_merge_episodes),
        every=every,
    )


def _build_daily_episodes(attempts: DataFrame) -> DataFrame:
    payment_date = col("payment_date")
    by_day = attempts.groupBy(
        "subscription_id",
        payment_date.alias("first_failure"),
        payment_date.alias("last_failure"),
    )
    return by_day.agg(count("*").alias("attempts"))


def _merge_episodes(episodes: DataFrame) -> DataFrame:
    """Merge episodes that overlap or are within `EPISODE_GAP_DAYS`. At most two per subscription share a start date."""
    window = Window.partitionBy("subscription_id").orderBy("first_failure")
    previous_end = F.max("last_failure").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        episodes.withColumn(
            "follows_gap", datediff("first_failure", previous_end) > EPISODE_GAP_DAYS
        )
        .withColumn("episode_no", count_if("follows_gap").over(window))
        .groupBy("subscription_id", "episode_no")
        .agg(
            F.min("first_failure").alias("first_failure"),
            F.max("last_failure").alias("last_failure"),
            F.sum("attempts").alias("attempts"),
        )
        .drop("episode_no")
    )

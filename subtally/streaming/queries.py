"""Entry points that run the streaming jobs on a directory of raw tables.

Each job processes all new files, stops, and returns its output table. Calling it again with the
same `target` resumes from the checkpoint; the default target is a new scratch directory.
"""

from pyspark.sql import DataFrame, SparkSession

from subtally.models.graph import Models
from subtally.sources.raw import get_raw_path
from subtally.sources.scratch import new_scratch_path
from subtally.sources.tables import Table
from subtally.streaming import events, payments
from subtally.streaming.runtime import read_raw_stream


def stream_event_intake(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return the deduplicated plan events, each with its route: 'accepted' or the quarantine reason."""
    accepted, quarantine = (
        _table(spark, target, name)
        for name in ("accepted_events", "quarantined_events")
    )
    raw_events = _open_source_stream(spark, data_dir, "subscription_events")
    models = Models.read(spark, data_dir)
    events.start_event_intake(
        raw_events, models.stg_subscriptions, accepted, quarantine
    ).awaitTermination()
    return accepted.read().unionByName(quarantine.read())


def stream_mrr_bridge(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return the monthly MRR bridge, including late events."""
    table = _table(spark, target, "mrr_bridge")
    raw_events = _open_source_stream(spark, data_dir, "subscription_events")
    models = Models.read(spark, data_dir)
    events.start_mrr_bridge(
        raw_events, models.stg_subscriptions, models.stg_plans, table
    ).awaitTermination()
    return table.read()


def stream_churn_windows(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return churn per tier over four-week windows that slide weekly."""
    table = _table(spark, target, "churn_windows")
    raw_events = _open_source_stream(spark, data_dir, "subscription_events")
    models = Models.read(spark, data_dir)
    events.start_churn_windows(
        raw_events, models.stg_subscriptions, models.stg_plans, table
    ).awaitTermination()
    return table.read()


def stream_customer_state(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return each customer's current plan and MRR."""
    table = _table(spark, target, "customer_states")
    raw_events = _open_source_stream(spark, data_dir, "subscription_events")
    models = Models.read(spark, data_dir)
    events.start_customer_state(
        raw_events, models.stg_subscriptions, models.stg_plans, table
    ).awaitTermination()
    return table.read().drop("last_event")


def stream_payment_upsert(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return the payment fact table with the latest version of each payment."""
    table = _table(spark, target, "payment_facts")
    raw_payments = _open_source_stream(spark, data_dir, "payments")
    models = Models.read(spark, data_dir)
    payments.start_payment_upsert(
        raw_payments, models.stg_subscriptions, table
    ).awaitTermination()
    return table.read()


def stream_first_payment(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return each paid plan start with its first successful payment within two weeks, if any."""
    table = _table(spark, target, "paid_starts")
    raw_events, raw_payments = (
        _open_source_stream(spark, data_dir, name)
        for name in ("subscription_events", "payments")
    )
    plans = Models.read(spark, data_dir).stg_plans
    payments.start_first_payment(
        raw_events, raw_payments, plans, table
    ).awaitTermination()
    return table.read()


def stream_failure_episodes(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return each subscription's episodes of failed payment attempts, for collections follow-up."""
    table = _table(spark, target, "failure_episodes")
    payments.start_failure_episodes(
        _open_source_stream(spark, data_dir, "payments"), table
    ).awaitTermination()
    return table.read()


def _open_source_stream(spark: SparkSession, data_dir: str, source: str) -> DataFrame:
    """Stream a raw source through a glob matching only its path, since file streams reject single-file paths."""
    path = get_raw_path(data_dir, source)
    return read_raw_stream(spark, f"{path[:-1]}[{path[-1]}]", source)


def _table(spark: SparkSession, target: str | None, name: str) -> Table:
    return Table(spark, f"{target or new_scratch_path(spark, 'streams')}/{name}")

"""Tests that streaming output matches the reference results despite out-of-order data and job interruptions."""

import os
import shutil
import time
from datetime import date
from pathlib import Path

import pytest

from subtally.sources.tables import Table
from subtally.streaming.events import start_event_intake
from subtally.streaming.payments import start_failure_episodes
from subtally.streaming.runtime import read_raw_stream
from tests.support import collect_sorted, settings, write_source

# Maps each streaming query to the last table it writes.
STREAMS = {
    "stream_event_intake": "quarantined_events",
    "stream_mrr_bridge": "mrr_bridge",
    "stream_churn_windows": "churn_windows",
    "stream_customer_state": "customer_states",
    "stream_payment_upsert": "payment_facts",
    "stream_first_payment": "paid_starts",
    "stream_failure_episodes": "failure_episodes",
}


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": 2}):
        yield


def test_late_attempt_merges_two_failure_episodes_in_running_stream(spark, tmp_path):
    def process_failed_payments(*days):
        rows = [
            (str(day), "1", "5", "USD", "failed", f"2024-01-{day:02}") for day in days
        ]
        write_source(tmp_path / "draft.parquet", "payments", rows)
        (tmp_path / "draft.parquet").rename(tmp_path / "in" / f"{len(days)}.parquet")
        query.processAllAvailable()
        return collect_sorted(
            episodes.read(), "first_failure", "last_failure", "attempts"
        )

    (tmp_path / "in").mkdir()
    first_day = date(2024, 1, 1)
    last_day = date(2024, 1, 15)
    episodes = Table(spark, str(tmp_path / "episodes"))
    query = start_failure_episodes(
        read_raw_stream(spark, str(tmp_path / "in"), "payments"), episodes, "1 second"
    )
    try:
        assert process_failed_payments(1, 15, 15) == [
            (first_day, first_day, 1),
            (last_day, last_day, 1),
        ]
        assert process_failed_payments(8, 1) == [(first_day, last_day, 3)]
    finally:
        query.stop()


def test_micro_batches_clean_up_scratch_files(spark, tmp_path):
    for i in range(5):
        day = f"2024-01-0{i + 1}"
        write_source(
            tmp_path / "payments" / f"{i}.parquet",
            "payments",
            [(day, "1", "5", "USD", "failed", day)],
        )
        event = (day, "1", "created", day, None, "2", day)
        write_source(
            tmp_path / "subscription_events" / f"{i}.parquet",
            "subscription_events",
            [event],
        )
    sources = ("payments", "subscription_events")
    payments_df, events_df = (
        read_raw_stream(spark, str(tmp_path / name), name, max_batch_bytes=1)
        for name in sources
    )
    episodes, accepted, quarantine = (
        Table(spark, str(tmp_path / name)) for name in "abc"
    )
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.glob("*/*"))

    start_failure_episodes(payments_df, episodes).awaitTermination()
    start_event_intake(
        events_df, spark.sql("SELECT '1' AS subscription_id"), accepted, quarantine
    ).awaitTermination()
    assert episodes.notes() == accepted.notes() == {"last_batch": 4}
    assert (collect_sorted(episodes.read(), "attempts"), accepted.read().count()) == (
        [(5,)],
        5,
    )
    assert set(checkpoint_dir.glob("*/*")) == paths_before

"""Helpers for generating test data at any scale and collecting Spark stage metrics."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession

from tests.example import EXAMPLE_TABLES


def generate_raw_tables(customers: int, payments: int) -> dict[str, list[tuple]]:
    """Generate synthetic raw tables with one subscription per customer and one in twenty customers in Germany."""
    customer_ids = [str(n) for n in range(customers)]
    day = "2023-01-10"
    return {
        "plans": EXAMPLE_TABLES["plans"],
        "customers": [
            (key, day, "direct", "US" if int(key) % 20 else "DE", "1-10", None)
            for key in customer_ids
        ],
        "subscriptions": [(key, key, "2", day, None, "active") for key in customer_ids],
        "subscription_events": [
            (key, key, "created", day, None, "2", day) for key in customer_ids
        ],
        "payments": [
            (str(n), customer_ids[n % customers], "15", "USD", "succeeded", day)
            for n in range(payments)
        ],
    }


@contextmanager
def stages_of(spark: SparkSession) -> Iterator[list]:
    """Yield a list that is populated on exit with the metrics of every stage run inside the block."""
    sc = spark.sparkContext
    job_group = uuid4().hex
    stages = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield stages
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stage_ids = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    stages.extend(
        sc._jsc.sc().statusStore().lastStageAttempt(n)
        for n in stage_ids
        if tracker.getStageInfo(n)
    )
    assert stages

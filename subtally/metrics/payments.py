"""Payment operations metrics: outcomes, failures and the impact of duplicate messages."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    isnotnull,
    lit,
    struct,
    unix_date,
    when,
)

from subtally.functions.dates import month_of
from subtally.functions.money import safe_divide, sum_amount
from subtally.models.staging import has_status, get_latest_payments
from subtally.operators.frames import deduplicate_by_key, union_all
from subtally.operators.joins import join_dimension, materialize_dimension
from subtally.operators.series import as_of_join


def payment_outcomes(payments: DataFrame) -> DataFrame:
    """Compute the count, amount and share of each month's payments per status."""
    return (
        payments.groupBy(month_of("payment_date").alias("payment_month"), "status")
        .agg(count("*").alias("payments"), sum_amount("amount").alias("amount"))
        .withColumn(
            "payment_share",
            safe_divide(
                "payments", F.sum("payments").over(Window.partitionBy("payment_month"))
            ),
        )
    )


def payment_failure_spikes(
    payments: DataFrame, baseline_days: int = 28, factor: int = 3, min_failures: int = 5
) -> DataFrame:
    """Compare each day's failure rate with the baseline rate of the preceding `baseline_days` days.

    A day is a spike if it has at least `min_failures` failures and its rate exceeds `factor` times the baseline.
    """
    daily_counts = (
        payments.filter(isnotnull("payment_date"))
        .groupBy("payment_date")
        .agg(
            count("*").alias("payments"),
            count_if(has_status("failed")).alias("failures"),
        )
    )
    baseline_window = Window.orderBy(unix_date("payment_date")).rangeBetween(
        -baseline_days, -1
    )
    baseline_payments, baseline_failures = (
        F.sum(name).over(baseline_window) for name in ("payments", "failures")
    )
    # Compare the rates by cross-multiplying. Use decimals because the products can overflow a bigint.
    failures, attempts = (
        col(name).cast("decimal(19,0)") for name in ("failures", "payments")
    )
    is_spike = (failures >= min_failures) & (
        failures * baseline_payments > attempts * baseline_failures * factor
    )
    return daily_counts.withColumns(
        {
            "failure_rate": safe_divide("failures", "payments"),
            "baseline_rate": safe_divide(baseline_failures, baseline_payments),
            "is_spike": coalesce(is_spike, lit(False)),
        }
    )


def failed_payment_recovery(payments: DataFrame, within_days: int = 14) -> DataFrame:
    """Match each failed payment to the subscription's first successful payment in the next `within_days` days.

    Failures and successes are deduplicated to one row per subscription and day before matching, so the cost
    of a hot key is bounded by the number of calendar days.
    """
    join_keys = ["subscription_id", "payment_date"]
    completed = payments.filter(has_status("failed") | has_status("succeeded")).dropna(
        subset=join_keys
    )
    attempts = materialize_dimension(
        completed.select("payment_id", *join_keys, "amount", "status")
    )
    failures = attempts.filter(has_status("failed"))
    successes = deduplicate_by_key(
        attempts.filter(has_status("succeeded")), join_keys, {"payment_id": "lowest"}
    ).select(
        *join_keys, struct("payment_id", "amount", "payment_date").alias("success")
    )
    delay_days = datediff("success.payment_date", "payment_date")
    failure_days = failures.select(*join_keys).distinct()
    matches = as_of_join(
        failure_days,
        successes,
        by="subscription_id",
        on="payment_date",
        forward=True,
        same_day=False,
    )
    return join_dimension(
        failures,
        matches.filter(delay_days <= within_days),
        join_keys,
        "left",
        spread_by="payment_id",
    ).select(
        "payment_id",
        *join_keys,
        "amount",
        col("success.payment_id").alias("recovery_payment_id"),
        col("success.amount").alias("recovered_amount"),
        delay_days.alias("days_to_recover"),
    )


def payment_duplicate_impact(messages: DataFrame) -> DataFrame:
    """Count exact duplicates and outdated message versions per month, and how much they would overstate cash."""
    versions = messages.groupBy(*messages.columns).agg(count("*").alias("copies"))
    is_kept = col("is_kept")
    succeeded = has_status("succeeded")
    combined = union_all(
        [
            versions.withColumn("is_kept", lit(False)),
            get_latest_payments(versions).withColumn("is_kept", lit(True)),
        ]
    )
    raw_row_count = F.sum(when(~is_kept, col("copies")))
    return (
        combined.groupBy(month_of("payment_date").alias("payment_month"))
        .agg(
            raw_row_count.alias("raw_rows"),
            (raw_row_count - count_if(~is_kept)).alias("copy_rows"),
            (count_if(~is_kept) - count_if(is_kept)).alias("outdated_rows"),
            count_if(is_kept).alias("kept_rows"),
            sum_amount(col("amount") * col("copies"), succeeded & ~is_kept).alias(
                "raw_cash"
            ),
            sum_amount("amount", succeeded & is_kept).alias("kept_cash"),
        )
        .withColumn("overstated_cash", col("raw_cash") - col("kept_cash"))
    )

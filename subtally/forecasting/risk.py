"""Subscription churn and payment failure risk models.

Both models train only on data dated up to their cutoff. They read payment messages rather than
staged payments, so that later corrections cannot leak into the point-in-time training data.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_max,
    bool_and,
    col,
    collect_set,
    count,
    count_if,
    datediff,
    explode,
    floor,
    lag,
    last_day,
    least,
    lit,
    sequence,
    struct,
)

from subtally.forecasting.rate_model import bucketize, fit_rate_model
from subtally.functions.dates import months_apart
from subtally.functions.text import normalize_label
from subtally.models.staging import has_status, split_payments_at_cutoff
from subtally.operators.joins import join_dimension
from subtally.sources.scratch import materialize

CHURN_FACTORS = (
    "plan_id",
    "company_size",
    "acquisition_channel",
    "age",
    "last_failure",
)
FAILURE_FACTORS = ("country", "recent_outcome", "failure_record")


def churn_risk(
    periods: DataFrame, customers: DataFrame, messages: DataFrame, cutoff: date
) -> DataFrame:
    """Predict the three-month churn probability of each subscription period active at `cutoff`, a month end.

    The model trains on earlier quarterly snapshots of active periods, going back to the first period, so
    every label is known by the cutoff. `churned` is the actual outcome, as far as the available data shows.
    """
    failures = (
        messages.filter(has_status("failed") & (col("payment_date") <= cutoff))
        .groupBy("subscription_id")
        .agg(collect_set("payment_date").alias("failure_days"))
    )
    snapshot = col("day")
    last_failure = array_max(
        F.filter("failure_days", lambda failed_on: failed_on <= snapshot)
    )
    bounds = (least("valid_date", lit(cutoff)), col("start_date"))
    quarter_offsets = sequence(
        *(floor(months_apart(lit(cutoff), bound) / 3).cast("int") for bound in bounds)
    )
    started_periods = periods.filter(col("start_date") <= cutoff)
    examples = (
        materialize(
            _join_customer_attributes(started_periods, customers).join(
                failures, "subscription_id", "left"
            )
        )
        .withColumn("back", explode(quarter_offsets))
        .withColumn("day", last_day(add_months(lit(cutoff), -3 * col("back"))))
        .withColumn("horizon", last_day(add_months(snapshot, 3)))
        .filter((col("start_date") <= snapshot) & (snapshot < col("valid_date")))
        .withColumns(
            {
                "age": bucketize(
                    datediff(snapshot, "start_date"), 30, 60, 90, 180, 270, 365, 545
                ),
                "last_failure": bucketize(datediff(snapshot, last_failure), 14, 31, 92),
                "churned": has_status("canceled")
                & (col("valid_date") <= col("horizon")),
            }
        )
    )
    model = fit_rate_model(
        examples.filter(snapshot < cutoff),
        "binomial",
        col("churned").cast("int"),
        CHURN_FACTORS,
    )
    return examples.filter(snapshot == cutoff).select(
        "subscription_id",
        "customer_id",
        "churned",
        model.rate().alias("churn_probability"),
    )


def payment_failure_risk(
    messages: DataFrame, subscriptions: DataFrame, customers: DataFrame, cutoff: date
) -> DataFrame:
    """Predict the failure probability of each payment dated after `cutoff`, using features as of the previous day.

    The model trains on payments as of `cutoff`. Its features are the customer's country
    and the subscription's prior billing history; `is_failed` is the actual outcome.
    """
    join_keys = ["subscription_id", "payment_date"]
    is_held_out = col("payment_date") > cutoff
    charges = split_payments_at_cutoff(messages, cutoff)
    countries = _join_customer_attributes(subscriptions, customers).select(
        "subscription_id", "country"
    )
    features = _build_billing_history_features(messages).join(
        countries, "subscription_id", "left"
    )
    examples = materialize(
        join_dimension(
            charges, features, join_keys, "left", spread_by="payment_id"
        ).select(
            "payment_id",
            "payment_date",
            has_status("failed").alias("is_failed"),
            *FAILURE_FACTORS
        )
    )
    model = fit_rate_model(
        examples.filter(~is_held_out),
        "binomial",
        col("is_failed").cast("int"),
        FAILURE_FACTORS,
    )
    return examples.filter(is_held_out).select(
        "payment_id", "is_failed", model.rate().alias("failure_probability")
    )


def _join_customer_attributes(
    subscriptions: DataFrame, customers: DataFrame
) -> DataFrame:
    """Add the customer's normalized channel, country and company size to each subscription; null if unknown."""
    attributes = (
        normalize_label(name).alias(name)
        for name in ("acquisition_channel", "country", "company_size")
    )
    return join_dimension(
        subscriptions,
        customers.select("customer_id", *attributes),
        "customer_id",
        "left",
        spread_by="subscription_id",
    )


def _build_billing_history_features(messages: DataFrame) -> DataFrame:
    """Build features for each subscription and payment date, using only outcomes from strictly earlier dates."""
    daily_outcomes = (
        messages.dropna(subset=["subscription_id", "payment_date"])
        .groupBy("subscription_id", "payment_date")
        .agg(bool_and(has_status("failed")).alias("all_failed"))
    )
    billing_window = Window.partitionBy("subscription_id").orderBy("payment_date")
    prior_window = billing_window.rowsBetween(Window.unboundedPreceding, -1)
    days_since_prev = datediff("payment_date", lag("payment_date").over(billing_window))
    # Smooth with a prior of 10 billing days at the baseline failure rate of 5%.
    failure_rate = (count_if("all_failed").over(prior_window) + 0.5) / (
        count("*").over(prior_window) + 10
    )
    return daily_outcomes.select(
        "subscription_id",
        "payment_date",
        struct(
            lag("all_failed").over(billing_window), bucketize(days_since_prev, 10, 45)
        ).alias("recent_outcome"),
        bucketize(failure_rate, 0.01, 0.025, 0.035, 0.05, 0.08, 0.12, 0.18, 0.25).alias(
            "failure_record"
        ),
    )

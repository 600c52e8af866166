"""Forecast the cash collected from each customer over the next six months."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, greatest, lit, struct, when

from subtally.forecasting.rate_model import bucketize, fit_rate_model
from subtally.functions.dates import month_end, months_apart, coalesce_open_end
from subtally.functions.money import TOTAL_TYPE, coalesce_zero, sum_amount
from subtally.functions.text import normalize_label
from subtally.models.staging import has_status, split_payments_at_cutoff
from subtally.operators.joins import join_catalogue
from subtally.sources.scratch import materialize

HORIZON_MONTHS = 6

COLLECTION_FACTORS = ("standing_and_size", "acquisition_channel", "commitment", "age")
UNCOMMITTED_CASH_FACTORS = ("standing_and_size", "age")


def ltv_prediction(
    customers: DataFrame,
    subscriptions: DataFrame,
    plans: DataFrame,
    messages: DataFrame,
    cutoff: date,
) -> DataFrame:
    """Return predicted and actual cash over the next six months for each customer signed up by month-end `cutoff`.

    A customer's active plans determine their committed billing. Two models are trained on the six months before
    the cutoff: one for the share of committed billing collected after churn, plan changes and failed payments,
    and one for cash from free, prepaid and lapsed customers with no commitment.
    """
    training_cutoff = month_end(cutoff, -HORIZON_MONTHS)
    known_recent_cash = when(col("start_date") <= cutoff, col("recent_cash"))
    snapshots = (
        join_catalogue(subscriptions, plans, "plan_id", "left")
        .join(_aggregate_half_year_cash(messages, cutoff), "subscription_id", "left")
        .groupBy("customer_id")
        .agg(
            _customer_snapshot(
                training_cutoff, before="old_cash", after=known_recent_cash
            ).alias("then"),
            _customer_snapshot(cutoff, before="recent_cash", after="coming_cash").alias(
                "now"
            ),
        )
    )
    profiles = materialize(
        customers.filter(col("signup_date") <= cutoff).join(
            snapshots, "customer_id", "left"
        )
    )

    training = _build_examples(profiles, "then", training_cutoff)
    cash = col("cash")
    committed = col("committed")
    collection_model = fit_rate_model(
        training.filter(committed > 0),
        "gaussian",
        cash,
        COLLECTION_FACTORS,
        exposure=committed,
    )
    uncommitted_model = fit_rate_model(
        training.filter(committed <= 0), "gaussian", cash, UNCOMMITTED_CASH_FACTORS
    )
    predicted = when(committed > 0, collection_model.rate() * committed).otherwise(
        uncommitted_model.rate()
    )
    return _build_examples(profiles, "now", cutoff).select(
        "customer_id", cash.alias("actual_cash"), predicted.alias("predicted_cash")
    )


def _aggregate_half_year_cash(messages: DataFrame, cutoff: date) -> DataFrame:
    """Sum cash per subscription for the two half years up to the cutoff (as known at the cutoff) and the one after."""
    payment_date = col("payment_date")

    def sum_half_year(offset: int) -> Column:
        start_exclusive, end_inclusive = (
            month_end(cutoff, HORIZON_MONTHS * n) for n in (offset - 1, offset)
        )
        return sum_amount(
            "amount", (payment_date > start_exclusive) & (payment_date <= end_inclusive)
        )

    return (
        split_payments_at_cutoff(messages, cutoff)
        .filter(has_status("succeeded"))
        .groupBy("subscription_id")
        .agg(
            sum_half_year(-1).alias("old_cash"),
            sum_half_year(0).alias("recent_cash"),
            sum_half_year(1).alias("coming_cash"),
        )
    )


def _customer_snapshot(as_of: date, before: str, after: Column | str) -> Column:
    """Aggregate a customer's subscriptions into their billing state on `as_of` and the cash collected afterwards.

    An annual plan's commitment is its renewal, if due within the horizon. For other plans it is the monthly price
    over the horizon, or the prior half year's cash (`before`) if higher, as with usage billing and custom quotes.
    """
    is_active = (col("start_date") <= as_of) & (coalesce_open_end("end_date") > as_of)
    price = col("monthly_price")
    is_renewal_due = months_apart(lit(as_of), "start_date") % 12 >= 12 - HORIZON_MONTHS
    committed_billing = when(
        col("billing_interval") == "annual", when(is_renewal_due, price * 12)
    ).otherwise(greatest(price * HORIZON_MONTHS, before))
    return struct(
        sum_amount(committed_billing, is_active).alias("committed"),
        F.max(when(is_active, coalesce_zero(price) > 0)).alias("is_paying"),
        sum_amount(after).alias("cash"),
    )


def _build_examples(profiles: DataFrame, snapshot_col: str, as_of: date) -> DataFrame:
    """Return model features, committed billing and target cash for customers signed up by `as_of`."""
    committed = coalesce_zero(f"{snapshot_col}.committed")
    is_paying = col(f"{snapshot_col}.is_paying")
    status = (
        when(committed > 0, "billed")
        .when(is_paying, "prepaid")
        .when(~is_paying, "free")
        .otherwise("lapsed")
    )
    return profiles.filter(col("signup_date") <= as_of).select(
        "customer_id",
        struct(status, normalize_label("company_size")).alias("standing_and_size"),
        normalize_label("acquisition_channel").alias("acquisition_channel"),
        bucketize(committed, 100, 300, 1000).alias("commitment"),
        bucketize(datediff(lit(as_of), "signup_date"), 45, 180, 365).alias("age"),
        committed.alias("committed"),
        coalesce_zero(f"{snapshot_col}.cash").cast(TOTAL_TYPE).alias("cash"),
    )

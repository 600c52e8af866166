"""Staging models for the raw string tables: cast types, trim spaces, normalise case and deduplicate payments.

IDs are left unchanged, and invalid rows are not dropped. Unparseable dates and amounts become
null and are reported by `subtally.quality`.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnotnull

from subtally.functions.text import (
    UNKNOWN,
    parse_date_sql,
    parse_money_sql,
    trim_spaces_sql,
)
from subtally.operators.frames import Precedence, deduplicate_by_key

# Keep each payment's latest message by date. Tie-breakers make the result deterministic regardless of arrival order.
PAYMENT_PRECEDENCE: Precedence = {
    "payment_date": "highest",
    "amount": "highest",
    "status": "lowest",
    "currency": "lowest",
    "subscription_id": "lowest",
}

# Column cleaning expressions for each source, written in SQL so that the published views can reuse them.
CLEANED_COLUMNS = {
    "customers": (
        "customer_id",
        f"{parse_date_sql('signup_date')} AS signup_date",
        f"coalesce(acquisition_channel, '{UNKNOWN}') AS acquisition_channel",
        f"{trim_spaces_sql('country')} AS country",
        f"{trim_spaces_sql('company_size')} AS company_size",
    ),
    "plans": (
        "plan_id",
        f"{trim_spaces_sql('plan_name')} AS plan_name",
        f"lower({trim_spaces_sql('tier')}) AS tier",
        f"{parse_money_sql('monthly_price')} AS monthly_price",
        f"lower({trim_spaces_sql('billing_interval')}) AS billing_interval",
    ),
    "subscriptions": (
        "subscription_id",
        "customer_id",
        "plan_id",
        f"{parse_date_sql('start_date')} AS start_date",
        f"{parse_date_sql('end_date')} AS end_date",
        f"lower({trim_spaces_sql('status')}) AS status",
    ),
    "subscription_events": (
        "event_id",
        "subscription_id",
        f"lower({trim_spaces_sql('event_type')}) AS event_type",
        f"{parse_date_sql('event_date')} AS event_date",
        f"nullif({trim_spaces_sql('previous_plan_id')}, '') AS previous_plan_id",
        f"nullif({trim_spaces_sql('new_plan_id')}, '') AS new_plan_id",
    ),
    "payments": (
        "payment_id",
        "subscription_id",
        f"{parse_money_sql('amount')} AS amount",
        f"upper({trim_spaces_sql('currency')}) AS currency",
        f"lower({trim_spaces_sql('status')}) AS status",
        f"{parse_date_sql('payment_date')} AS payment_date",
    ),
}


def stg_customers(raw: DataFrame, *extra: Column | str) -> DataFrame:
    """Clean customers and drop contact data. Null acquisition channels become 'unknown'; others are unchanged."""
    return _clean_source(raw, "customers", *extra)


def stg_plans(raw: DataFrame) -> DataFrame:
    """Clean the plan catalogue. The tier remains a string, and prices are monthly even for annual plans."""
    return _clean_source(raw, "plans")


def stg_subscriptions(raw: DataFrame, *extra: Column | str) -> DataFrame:
    """Clean subscription periods. The end date is exclusive, and null for open periods."""
    return _clean_source(raw, "subscriptions", *extra)


def stg_subscription_events(raw: DataFrame, *extra: Column | str) -> DataFrame:
    """Clean subscription events, keeping duplicates and orphans. Blank plan IDs become null (no plan)."""
    return _clean_source(raw, "subscription_events", *extra)


def payment_messages(raw: DataFrame, *extra: Column | str) -> DataFrame:
    """Clean payment processor messages, keeping duplicates and superseded versions."""
    return _clean_source(raw, "payments", *extra)


def get_latest_payments(messages: DataFrame) -> DataFrame:
    """Return the latest version of each payment according to `PAYMENT_PRECEDENCE`."""
    return deduplicate_by_key(messages, ["payment_id"], PAYMENT_PRECEDENCE)


def split_payments_at_cutoff(messages: DataFrame, cutoff: date) -> DataFrame:
    """Return each payment's latest version as of `cutoff` and its latest version after it, excluding null dates."""
    flagged_messages = messages.withColumn("is_later", col("payment_date") > cutoff)
    versions = deduplicate_by_key(
        flagged_messages, ["payment_id", "is_later"], PAYMENT_PRECEDENCE
    )
    return versions.filter(isnotnull("payment_date")).drop("is_later")


def stg_payments(raw: DataFrame, *extra: Column | str) -> DataFrame:
    """Clean and deduplicate payments, keeping the latest version of each."""
    return get_latest_payments(payment_messages(raw, *extra))


def has_status(status: str) -> Column:
    """Check whether a staged payment or period has the given status. A null status evaluates to false."""
    return col("status").eqNullSafe(status)


def _clean_source(raw: DataFrame, source: str, *extra: Column | str) -> DataFrame:
    return raw.select(*map(expr, CLEANED_COLUMNS[source]), *extra)

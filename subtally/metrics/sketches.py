"""Approximate metrics from fixed-size sketches, which merge map-side and are therefore robust to skew."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    map_from_arrays,
    percentile_approx,
    xxhash64,
)

from subtally.functions.dates import calendar_periods, month_of
from subtally.functions.text import parse_money, coalesce_unknown
from subtally.models.staging import has_status
from subtally.operators.joins import join_dimension, materialize_dimension

# 2**14 HyperLogLog registers use 16 KB and give an average error of 0.8%.
_HLL_LG_CONFIG_K = 14

# Limits the relative rank error of quantiles to 1/10,000.
_QUANTILE_ACCURACY = 10_000

# Tracking this many items keeps the error of each count within 0.04% of the total row count.
_MAX_ITEMS_TRACKED = 10_000


def paying_customer_sketches(
    payments: DataFrame, subscriptions: DataFrame, customers: DataFrame
) -> DataFrame:
    """Build a HyperLogLog sketch of paying customers for each month and country."""
    customer_lookup = subscriptions.select("subscription_id", "customer_id").dropna()
    countries = customers.select("customer_id", "country")
    payers = materialize_dimension(
        join_dimension(
            customer_lookup,
            countries,
            "customer_id",
            "left",
            spread_by="subscription_id",
        )
    )
    successful_payments = payments.filter(
        has_status("succeeded") & isnotnull("payment_date")
    )
    return (
        join_dimension(
            successful_payments,
            payers,
            "subscription_id",
            "inner",
            spread_by="payment_id",
        )
        .groupBy(
            month_of("payment_date").alias("payment_month"),
            coalesce_unknown("country").alias("country"),
        )
        .agg(hll_sketch_agg(xxhash64("customer_id"), _HLL_LG_CONFIG_K).alias("sketch"))
    )


def approx_paying_customers(
    sketches: DataFrame, grains: Sequence[str] = ("month", "quarter", "year")
) -> DataFrame:
    """Estimate distinct paying customers per calendar period and country by merging the monthly sketches."""
    return (
        sketches.select(calendar_periods("payment_month", *grains), "country", "sketch")
        .groupBy("grain", "period_start", "country")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("paying_customers"))
    )


def approx_ltv_quantiles(
    dim_customers: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate lifetime value percentiles for paying customers by acquisition channel."""
    quantiles = percentile_approx(
        "lifetime_value", [p / 100 for p in percentiles], _QUANTILE_ACCURACY
    )
    return (
        dim_customers.filter(col("lifetime_value") > 0)
        .groupBy("acquisition_channel")
        .agg(
            count("*").alias("customers"),
            map_from_arrays(lit(list(percentiles)), quantiles).alias("values"),
        )
        .select("*", explode("values").alias("percentile_no", "ltv"))
        .select("acquisition_channel", "percentile_no", "customers", "ltv")
    )


def approx_frequent_payment_values(raw_payments: DataFrame) -> DataFrame:
    """Find subscription IDs and amounts that appear in roughly 1% or more of payment messages, in one pass.

    The 0.75% threshold allows for sketch error: all values above 1% are included and all below 0.5% are excluded.
    """
    min_share = 0.0075
    tracked_cols = {
        "subscription_id": col("subscription_id"),
        "amount": parse_money("amount").cast("string"),
    }
    top_k_aggs = [
        call_function(
            "approx_top_k", expr, lit(int(1 / min_share) + 1), lit(_MAX_ITEMS_TRACKED)
        ).alias(name)
        for name, expr in tracked_cols.items()
    ]
    return (
        raw_payments.agg(count("*").alias("total_rows"), *top_k_aggs)
        .unpivot("total_rows", list(tracked_cols), "column_name", "items")
        .select(
            "column_name", inline("items").alias("item", "estimated_rows"), "total_rows"
        )
        .filter(
            isnotnull("item") & (col("estimated_rows") >= col("total_rows") * min_share)
        )
    )

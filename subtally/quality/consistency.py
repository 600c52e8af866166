"""Cross-mart consistency checks. Marts are committed independently, so they can come from different builds."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, isnotnull, isnull, lit

from subtally.functions.money import coalesce_zero, sum_amount
from subtally.models.staging import has_status
from subtally.operators.frames import union_all


def check_mart_consistency(marts: Mapping[str, DataFrame]) -> DataFrame:
    """Reconcile summary marts against their detail marts, returning one row per metric.

    Amounts are compared per month or per customer, because errors can cancel out in grand totals. `mismatches` counts
    keys whose amounts differ; `missing_keys` counts keys found only in the detail, e.g. when the summary is stale.
    """
    successful_payments = marts["payment_facts"].filter(
        has_status("succeeded") & isnotnull("customer_id")
    )
    comparisons = {
        "churned_mrr_per_month": (
            marts["mrr_by_month"].select("event_month", "churned_mrr"),
            marts["churn_by_tier"].select("event_month", "churned_mrr"),
        ),
        "lifetime_value_per_customer": (
            marts["dim_customers"].select("customer_id", "lifetime_value"),
            successful_payments.select("customer_id", "amount"),
        ),
    }
    return union_all(
        _reconcile_amounts(check_name, summary_df, detail_df)
        for check_name, (summary_df, detail_df) in comparisons.items()
    )


def _reconcile_amounts(
    check_name: str, summary_df: DataFrame, detail_df: DataFrame
) -> DataFrame:
    """Compare amounts by key. Both inputs must have columns (key, amount), and summary amounts must be non-null."""
    detail_totals = (
        detail_df.toDF("detail_key", "amount")
        .groupBy("detail_key")
        .agg(sum_amount("amount").alias("detailed"))
    )
    mismatch_count = count_if(col("stated") != coalesce_zero("detailed"))
    missing_count = count_if(isnull("stated"))
    return (
        summary_df.toDF("key", "stated")
        .join(detail_totals, col("key").eqNullSafe(col("detail_key")), "full")
        .agg(
            lit(check_name).alias("check_name"),
            count("*").alias("compared"),
            mismatch_count.alias("mismatches"),
            missing_count.alias("missing_keys"),
            sum_amount("stated").alias("summary_total"),
            sum_amount("detailed").alias("detail_total"),
            (mismatch_count + missing_count == 0).alias("passed"),
        )
    )

"""Customer acquisition and lifetime value (LTV) metrics."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    explode,
    greatest,
    inline,
    isnotnull,
    lag,
    least,
    lit,
    pmod,
    sequence,
    split,
    struct,
    when,
    xxhash64,
    year,
)

from subtally.functions.dates import AS_OF, MONTH, month_of, months_apart
from subtally.functions.money import (
    TOTAL_TYPE,
    safe_divide,
    sum_amount,
    sum_amount_over,
)
from subtally.functions.text import ascii_lower, trim_spaces
from subtally.metrics.retention import signup_cohorts
from subtally.models.staging import has_status
from subtally.operators.frames import union_all
from subtally.operators.graphs import connected_components
from subtally.operators.joins import join_dimension, materialize_dimension
from subtally.operators.ordered import (
    group_sum,
    row_number,
    running_sum,
    with_window_measures,
    trailing_sum,
)
from subtally.operators.series import fill_gaps
from subtally.sources.scratch import materialize

LTV_SEGMENTS = (
    "acquisition_channel",
    "country",
    "company_size",
    "initial_tier",
    "cohort_month",
)

_RANKING_SHARDS = 1024


def signup_trend(customers: DataFrame) -> DataFrame:
    """Return gap-filled monthly signup counts with their running total, share of the year and monthly growth."""
    monthly_signups = customers.groupBy(
        month_of("signup_date").alias("signup_month")
    ).agg(count("*").alias("signups"))
    month_window = Window.orderBy("signup_month")
    year_window = Window.partitionBy(year("signup_month"))
    previous_signups = lag("signups").over(month_window)
    return fill_gaps(
        monthly_signups, "signup_month", MONTH, flows=["signups"]
    ).withColumns(
        {
            "cumulative_signups": F.sum("signups").over(month_window),
            "year_share": safe_divide("signups", F.sum("signups").over(year_window)),
            "growth": safe_divide(col("signups") - previous_signups, previous_signups),
        }
    )


def free_to_paid_conversion(cohorts: DataFrame, periods: DataFrame) -> DataFrame:
    """Compute free-to-paid conversion counts, rate and median days to convert, by cohort and channel.

    The median is exact. It is computed from a histogram of days to convert, whose size is bounded by the date range.
    """
    first_paid = (
        periods.filter(col("mrr") > 0)
        .groupBy("customer_id")
        .agg(F.min("start_date").alias("paid_from"))
    )
    days_to_convert = datediff("paid_from", "signup_date")
    histogram = (
        cohorts.filter(isnotnull("signup_date") & (col("initial_mrr") == 0))
        .join(first_paid, "customer_id", "left")
        .groupBy(
            "cohort_month",
            "acquisition_channel",
            when(days_to_convert < 0, 0).otherwise(days_to_convert).alias("wait"),
        )
        .count()
    )

    def count_customers(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    converted_count = count_customers(isnotnull("wait"))
    return histogram.groupBy("cohort_month", "acquisition_channel").agg(
        F.sum("count").alias("free_customers"),
        converted_count.alias("converted"),
        count_customers(col("wait") <= 90).alias("converted_90d"),
        safe_divide(converted_count, F.sum("count")).alias("conversion_rate"),
        F.percentile("wait", 0.5, col("count")).alias("median_days"),
    )


def ltv_by_segment(
    dim_customers: DataFrame, segments: Sequence[str] = LTV_SEGMENTS
) -> DataFrame:
    """Compute customer counts and total and mean LTV for each value of each segment column, plus a grand total.

    Aggregating at customer grain avoids fan-out from subscriptions and payments.
    """
    segment_values = {name: col(name) for name in segments} | {"total": lit(None)}
    segment_structs = [
        struct(
            lit(name).alias("segment_type"), value.cast("string").alias("segment_value")
        )
        for name, value in segment_values.items()
    ]
    return (
        dim_customers.select(
            "lifetime_value", "is_currently_active", inline(array(*segment_structs))
        )
        .groupBy("segment_type", "segment_value")
        .agg(
            count("*").alias("customers"),
            count_if("is_currently_active").alias("active_customers"),
            sum_amount("lifetime_value").alias("total_ltv"),
        )
        .withColumn("mean_ltv", safe_divide("total_ltv", "customers"))
    )


def cohort_ltv_curve(
    customers: DataFrame,
    subscriptions: DataFrame,
    payments: DataFrame,
    as_of: date = AS_OF,
) -> DataFrame:
    """Compute cumulative cash collected per customer, by signup cohort and months since signup.

    Payments dated before the cohort month count toward month 0. Cohorts are joined to subscriptions
    first, so the much larger payments table is joined only once.
    """
    cohorts = signup_cohorts(customers, as_of)
    subscription_keys = subscriptions.select("subscription_id", "customer_id")
    cohort_lookup = join_dimension(
        subscription_keys, cohorts, "customer_id", "inner", spread_by="subscription_id"
    ).drop("customer_id")
    collected_payments = payments.filter(
        has_status("succeeded") & (col("payment_date") <= as_of)
    )
    cohort_payments = join_dimension(
        collected_payments,
        materialize_dimension(cohort_lookup),
        "subscription_id",
        "inner",
        spread_by="payment_id",
    ).select(
        "cohort_month",
        greatest(month_of("payment_date"), "cohort_month").alias("month"),
        "amount",
    )
    monthly_totals = (
        union_all([cohort_payments, cohorts.withColumn("month", col("cohort_month"))])
        .groupBy("cohort_month", "month")
        .agg(count("customer_id").alias("signups"), sum_amount("amount").alias("cash"))
    )
    cumulative_window = Window.partitionBy("cohort_month").orderBy("month")
    return (
        fill_gaps(
            monthly_totals,
            "month",
            MONTH,
            by=["cohort_month"],
            through=as_of,
            flows=["signups", "cash"],
        )
        .select(
            "cohort_month",
            months_apart("month", "cohort_month").alias("months_since"),
            F.sum("signups").over(cumulative_window).alias("cohort_size"),
            "cash",
            sum_amount_over("cash", cumulative_window).alias("cumulative_cash"),
        )
        .withColumn("cash_per_customer", safe_divide("cumulative_cash", "cohort_size"))
    )


def top_customers(dim_customers: DataFrame, per_country: int = 10) -> DataFrame:
    """Return each country's top customers by LTV, with their share of the country's total positive LTV.

    Ranks and sums are computed per shard first to avoid skewing the largest country into a single task.
    """
    sort_keys = [desc("lifetime_value"), "customer_id"]
    shard_window = Window.partitionBy("country", "shard")
    country_window = Window.partitionBy("country")
    top_per_shard = (
        dim_customers.filter(col("lifetime_value") > 0)
        .withColumn("shard", pmod(xxhash64("customer_id"), lit(_RANKING_SHARDS)))
        .withColumns(
            {
                "shard_rank": F.row_number().over(shard_window.orderBy(*sort_keys)),
                "shard_value": F.sum("lifetime_value").over(shard_window),
            }
        )
        .filter(col("shard_rank") <= per_country)
    )
    country_ltv = F.sum(when(col("shard_rank") == 1, col("shard_value"))).over(
        country_window
    )
    return top_per_shard.select(
        "country",
        F.row_number().over(country_window.orderBy(*sort_keys)).alias("rank_no"),
        "customer_id",
        "lifetime_value",
        "is_currently_active",
        safe_divide("lifetime_value", country_ltv).alias("country_share"),
    ).filter(col("rank_no") <= per_country)


def revenue_concentration(dim_customers: DataFrame) -> DataFrame:
    """Aggregate LTV by exact customer percentile, ranked from highest to lowest LTV.

    Customers with equal LTV share one contiguous rank range, which is split at percentile boundaries.
    Only distinct values are sorted, so the many customers with zero LTV collapse into a single row.
    """
    rank_ranges = with_window_measures(
        dim_customers.groupBy("lifetime_value").count(),
        by=[],
        order=[-col("lifetime_value")],
        run_end=running_sum("count"),
        everyone=group_sum("count"),
    )
    range_start = col("run_end") - col("count")
    range_end = col("run_end")
    total_customers = col("everyone")

    def get_percentile(rank: Column) -> Column:
        return call_function("div", rank * 100, total_customers) + 1

    def get_end_rank(percentile: Column) -> Column:
        return call_function("div", percentile * total_customers + 99, lit(100))

    percentile = col("percentile_no")
    split_ranges = rank_ranges.withColumn(
        "percentile_no",
        explode(sequence(get_percentile(range_start), get_percentile(range_end - 1))),
    ).withColumn(
        "customers",
        least(range_end, get_end_rank(percentile))
        - greatest(range_start, get_end_rank(percentile - 1)),
    )
    cumulative_window = Window.orderBy("percentile_no")
    global_window = Window.partitionBy()
    return (
        split_ranges.filter(col("customers") > 0)
        .groupBy(percentile.cast("int").alias("percentile_no"))
        .agg(
            F.sum("customers").alias("customers"),
            sum_amount(col("lifetime_value") * col("customers")).alias("total_ltv"),
            F.min("lifetime_value").alias("min_ltv"),
            F.max("lifetime_value").alias("max_ltv"),
        )
        .withColumn(
            "cumulative_share",
            safe_divide(
                F.sum("total_ltv").over(cumulative_window),
                F.sum("total_ltv").over(global_window),
            ),
        )
    )


def customer_cash_ledger(payment_facts: DataFrame) -> DataFrame:
    """Return collected payments with a per-customer sequence number, running total and trailing 90-day total."""
    columns = ["payment_id", "customer_id", "payment_date", "amount"]
    ledger = with_window_measures(
        payment_facts.filter(has_status("succeeded")).select(*columns).dropna(),
        ["customer_id"],
        ["payment_date", "payment_id"],
        payment_no=row_number(),
        cash_to_date=running_sum("amount"),
        cash_90d=trailing_sum("amount", day="payment_date", days=90),
    )
    return ledger.withColumns(
        {name: col(name).cast(TOTAL_TYPE) for name in ("cash_to_date", "cash_90d")}
    )


def linked_accounts(raw_customers: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Group accounts connected by shared email addresses, returning each customer's group with its size and LTV.

    Each account is linked to the minimum customer ID for each of its addresses, so an address shared by
    n accounts produces n edges rather than n squared. Email addresses are never included in the output.
    """
    emails = (
        raw_customers.select(
            "customer_id", explode(split("email", ";")).alias("address")
        )
        .filter(col("address").contains("@"))
        .withColumn("address", trim_spaces("address"))
        .withColumn("address", ascii_lower("address"))
    )
    shared_emails = (
        emails.groupBy("address")
        .agg(F.min("customer_id").alias("first_user"), count("*").alias("uses"))
        .filter(col("uses") > 1)
    )
    edges = join_dimension(
        emails,
        materialize_dimension(shared_emails),
        "address",
        "inner",
        spread_by="customer_id",
    )
    components = connected_components(edges.select("customer_id", "first_user")).toDF(
        "customer_id", "group_id"
    )

    group_members = materialize(
        dim_customers.join(components, "customer_id", "left").select(
            "customer_id",
            coalesce("group_id", "customer_id").alias("group_id"),
            "lifetime_value",
        )
    )
    group_totals = group_members.groupBy("group_id").agg(
        count("*").alias("group_size"), sum_amount("lifetime_value").alias("group_ltv")
    )
    return join_dimension(
        group_members, group_totals, "group_id", "inner", spread_by="customer_id"
    ).select("customer_id", "group_id", "group_size", "group_ltv")

"""Point-in-time metrics from subscription periods, without a range join to a date spine.

Each period emits a positive price delta at its start and a negative one at its end. Deltas are summed
by date, and a running total gives the value on each date. This takes two rows per period, regardless
of period length or calendar granularity.

With `MONTH`, values are as of month end.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from subtally.functions.dates import CalendarUnit
from subtally.functions.money import coalesce_zero, sum_amount, sum_amount_over
from subtally.operators.series import fill_gaps


def period_changes(
    periods: DataFrame, unit: CalendarUnit, through: date, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the deltas in `subscriptions`, `paid_subscriptions` and `mrr` per group and `day`.

    Empty or reversed periods produce a zero delta on their start date. Periods with no start date are dropped.
    """
    start = col("start_date")
    end = col("valid_date")
    price = coalesce_zero("mrr")
    clamped_end = when(start <= end, end).otherwise(start)

    def build_delta(day: Column, sign: int, amount: Column) -> Column:
        return struct(day.alias("day"), lit(sign).alias("sign"), amount.alias("amount"))

    return (
        periods.withColumns(
            {"start_date": unit.start_of(start), "valid_date": unit.start_of(end)}
        )
        .select(
            *by,
            (price > 0).alias("is_paid"),
            inline(
                array(
                    build_delta(start, 1, price), build_delta(clamped_end, -1, -price)
                )
            ),
        )
        .filter(col("day") <= through)
        .groupBy(*by, "day")
        .agg(
            F.sum("sign").alias("subscriptions"),
            F.sum(when(col("is_paid"), col("sign")).otherwise(0)).alias(
                "paid_subscriptions"
            ),
            sum_amount("amount").alias("mrr"),
        )
    )


def customer_changes(
    periods: DataFrame, unit: CalendarUnit, through: date, by: Sequence[str] = ()
) -> DataFrame:
    """Compute `period_changes` per customer, adding the deltas in distinct `customers` and `paying_customers`.

    A customer contributes +1 when their active period count rises above 0 and -1 when it returns to 0,
    which turns an exact distinct count into a sum. The window processes one row per date, regardless of
    how many periods a customer has.
    """
    customer_window = Window.partitionBy(*by, "customer_id").orderBy("day")

    def compute_customer_delta(delta_col: str) -> Column:
        active_count = F.sum(delta_col).over(customer_window)
        customer_delta = (active_count > 0).cast("long") - (
            active_count - col(delta_col) > 0
        ).cast("long")
        return when(isnotnull("customer_id"), customer_delta).otherwise(0)

    return period_changes(periods, unit, through, [*by, "customer_id"]).withColumns(
        {
            "customers": compute_customer_delta("subscriptions"),
            "paying_customers": compute_customer_delta("paid_subscriptions"),
        }
    )


def accumulate_changes(
    changes: DataFrame,
    count_cols: Sequence[str],
    unit: CalendarUnit,
    through: date,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute running totals of `mrr` and `count_cols` per group, for every `day` from the group's first change."""
    cumulative_window = Window.partitionBy(*by).orderBy("day")
    net_changes = changes.groupBy(*by, "day").agg(
        *(F.sum(name).alias(name) for name in (*count_cols, "mrr"))
    )
    running_totals = net_changes.select(
        *by,
        "day",
        *(
            coalesce(F.sum(name).over(cumulative_window), lit(0)).alias(name)
            for name in count_cols
        ),
        sum_amount_over("mrr", cumulative_window).alias("mrr"),
    )
    return fill_gaps(running_totals, "day", unit, by=by, through=through)

"""Generic data quality checks. Each returns its violations, so an empty result means the check passed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    greatest,
    isnotnull,
    least,
    lit,
)

from subtally.functions.dates import coalesce_open_end
from subtally.operators.frames import union_all
from subtally.operators.joins import (
    HotKeys,
    can_broadcast,
    join_dimension,
    materialize_dimension,
    split_by_keys,
)
from subtally.operators.ordered import preceding_max, with_window_measures


def find_duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """Return the non-null values of `column` that occur more than once, with their `row_count`."""
    return _count_by_value(df.filter(isnotnull(column)), column).filter(
        col("row_count") > 1
    )


def find_unaccepted_values(
    df: DataFrame, column: str, accepted_values: Sequence[str]
) -> DataFrame:
    """Return the values of `column` not in `accepted_values`, with their `row_count`. Nulls are ignored."""
    return _count_by_value(df.filter(~col(column).isin(*accepted_values)), column)


def find_orphan_rows(
    child_df: DataFrame, foreign_key: str, parent_df: DataFrame
) -> DataFrame:
    """Return child rows whose non-null `foreign_key` has no parent. Each table's first column must be its id."""
    return (
        flag_orphans(child_df, child_df, foreign_key, parent_df, "_is_orphan")
        .filter("_is_orphan")
        .drop("_is_orphan")
    )


def flag_orphans(
    df: DataFrame,
    child_df: DataFrame,
    foreign_key: str,
    parent_df: DataFrame,
    flag_column: str,
) -> DataFrame:
    """Add a boolean `flag_column` marking orphan rows in `df`, which is `child_df` plus any previously added flags.

    If the parent is too large to broadcast, only the child's distinct keys are shuffled. The missing keys are
    usually few enough to broadcast back; otherwise, only rows that might match one of them are shuffled.
    """
    parent_ids = parent_df.select(col(parent_df.columns[0]).alias(foreign_key))
    if can_broadcast(parent_ids):
        joined_df = df.join(
            parent_ids.distinct().withColumn(flag_column, lit(False)),
            foreign_key,
            "left",
        )
        return joined_df.select(
            *df.columns,
            coalesce(flag_column, isnotnull(foreign_key)).alias(flag_column)
        )
    missing_keys = materialize_dimension(
        child_df.select(foreign_key)
        .dropna()
        .distinct()
        .join(parent_ids, foreign_key, "left_anti")
    )
    flagged_keys = missing_keys.withColumn(flag_column, lit(True))
    hot_keys = HotKeys(child_df, foreign_key)
    if can_broadcast(flagged_keys):
        joined_df = df.join(flagged_keys, foreign_key, "left")
    else:
        candidate_df, valid_df = split_by_keys(df, missing_keys)
        joined_df = union_all(
            [
                join_dimension(
                    candidate_df,
                    flagged_keys,
                    foreign_key,
                    "left",
                    spread_by=child_df.columns[0],
                    hot=hot_keys,
                ),
                valid_df,
            ]
        )
    return joined_df.select(*df.columns, isnotnull(flag_column).alias(flag_column))


def find_overlapping_periods(subscriptions: DataFrame) -> DataFrame:
    """Return periods that start before an earlier period for the same customer ends. Adjacent periods are allowed."""
    periods = subscriptions.dropna(subset=["customer_id", "start_date"]).select(
        "subscription_id", "customer_id", "start_date", "end_date"
    )
    period_end = coalesce_open_end("end_date")
    order_by = ["start_date", period_end, "subscription_id"]
    history = with_window_measures(
        periods, ["customer_id"], order_by, earlier_end=preceding_max(period_end)
    )
    overlap_days = datediff(least(period_end, "earlier_end"), "start_date")
    return history.filter(col("start_date") < col("earlier_end")).withColumn(
        "overlap_days", greatest(overlap_days, lit(0))
    )


def _count_by_value(df: DataFrame, column: str) -> DataFrame:
    return df.groupBy(column).agg(count("*").alias("row_count"))

"""Operators on time series that already have at most one row per key and date.

The date range bounds the size of such a series, so each window partition is small even if its key was
skewed before aggregation.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    explode,
    last,
    lead,
    least,
    lit,
    sequence,
    struct,
    when,
)

from subtally.functions.dates import CalendarUnit


def fill_gaps(
    series_df: DataFrame,
    on: str,
    unit: CalendarUnit,
    *,
    by: Sequence[str] = (),
    through: date | None = None,
    flows: Sequence[str] = (),
) -> DataFrame:
    """Fill in the missing periods of each series, from its first period to `through` (default: its last period).

    In added rows, the `flows` columns are zero-filled and all others are forward-filled as balances.
    Rows with a null date or a date after `through` are dropped.
    """
    date_col, offset = col(on), col("_offset")
    next_date = lead(date_col).over(Window.partitionBy(*by).orderBy(date_col))
    gap = unit.distance(next_date, date_col) - 1
    missing_periods = (
        least(gap, unit.distance(lit(through), date_col))
        if through
        else coalesce(gap, unit.distance(date_col, date_col))
    )
    zero_filled_flows = {
        name: when(offset == 0, col(name)).otherwise(
            lit(0).cast(series_df.schema[name].dataType)
        )
        for name in flows
    }
    return (
        series_df.withColumn("_missing", missing_periods)
        .withColumn(
            "_offset", explode(when(col("_missing") >= 0, sequence(lit(0), "_missing")))
        )
        .withColumns({on: unit.advance(date_col, offset), **zero_filled_flows})
        .select(*series_df.columns)
    )


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    *,
    by: str,
    on: str,
    forward: bool = False,
    same_day: bool = True,
) -> DataFrame:
    """Join each left row to the nearest right row with the same key, with nulls if there is no match.

    The match is the latest row on or before `on`, or with `forward` the earliest row on or after it.
    If `same_day` is false, exact date matches are excluded. Both sides are unioned and sorted in one
    pass, which avoids the row explosion of a range join.
    """
    value_columns = [name for name in right.columns if name not in (by, on)]
    candidates_df = right.select(by, on, struct(*value_columns).alias("_offer"))
    is_left = col("_offer").isNull()
    window = Window.partitionBy(by).orderBy(
        desc(on) if forward else asc(on), is_left == lit(same_day)
    )
    nearest_match = last("_offer", ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        left.unionByName(candidates_df, allowMissingColumns=True)
        .withColumn("_nearest", nearest_match)
        .filter(is_left)
        .select(*left.columns, "_nearest.*")
    )

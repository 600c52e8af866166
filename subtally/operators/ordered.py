"""Skew-tolerant window functions.

`Window.partitionBy(customer)` sorts all of a customer's rows in one task, and one customer can hold a third
of the table. `with_window_measures` uses such a window only for non-skewed groups. It range-partitions skewed
groups into equally sized slices and evaluates the windows within each slice. Only the first and last group of
a slice can span other slices, so the carryover table has at most two rows per slice.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    greatest,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    unix_date,
)

from subtally.operators.frames import (
    collect_summary,
    get_shuffle_partitions,
    create_small_df,
)
from subtally.operators.joins import can_broadcast, materialize_dimension
from subtally.sources.scratch import materialize

_SLICE_COLUMN = "_slice"
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class _WindowLayout:
    """The partition keys and sort order of a window."""

    by: Sequence[str]
    order: Sequence[Column | str]

    @property
    def rows(self) -> WindowSpec:
        """Window over a group's rows within one slice."""
        return Window.partitionBy(*self.by, _SLICE_COLUMN).orderBy(*self.order)

    @property
    def slices(self) -> WindowSpec:
        """Window over a group's per-slice aggregates."""
        return Window.partitionBy(*self.by).orderBy(_SLICE_COLUMN)


@dataclass(frozen=True)
class WindowMeasure:
    """A window function split into a slice-local result and a carryover from other slices.

    `inside` is the window over the slice, `summary` aggregates a group's rows in a slice (per `day`
    column, if set), `carry` is a window over those aggregates, and `combine` merges the two results.
    """

    inside: Callable[[_WindowLayout], Column]
    summary: Callable[[_WindowLayout], Column]
    carry: Callable[[_WindowLayout, Column], Column]
    combine: Callable[[Column, Column], Column]
    day: str | None = None


def _add(inside: Column, carried: Column) -> Column:
    return inside + coalesce(carried, lit(0))


def running_sum(value: Column | str) -> WindowMeasure:
    """Return the cumulative sum of a non-null value, including the current row."""
    return WindowMeasure(
        inside=lambda layout: F.sum(value).over(
            layout.rows.rowsBetween(*_CUMULATIVE_FRAME)
        ),
        summary=lambda layout: F.sum(value),
        carry=lambda layout, summary: F.sum(summary).over(
            layout.slices.rowsBetween(*_PRECEDING_FRAME)
        ),
        combine=_add,
    )


def row_number() -> WindowMeasure:
    """Return the 1-based row number within the group, as a bigint."""
    return running_sum(lit(1))


def group_sum(value: Column | str) -> WindowMeasure:
    """Return the sum of a non-null value over the whole group."""
    return WindowMeasure(
        inside=lambda layout: F.sum(value).over(
            layout.rows.rowsBetween(*_UNBOUNDED_FRAME)
        ),
        summary=lambda layout: F.sum(value),
        carry=lambda layout, summary: F.sum(summary).over(
            layout.slices.rowsBetween(*_UNBOUNDED_FRAME)
        )
        - summary,
        combine=_add,
    )


def trailing_sum(value: str, day: str, days: int) -> WindowMeasure:
    """Return the rolling sum of a non-null value over the `days` whole days ending on the current row's `day`."""

    def compute_trailing_sum(amount: Column | str, *partition_columns: str) -> Column:
        """Subtract two running sums, because a sliding frame would be recomputed for every day."""
        window = Window.partitionBy(*partition_columns).orderBy(unix_date(day))
        expired_sum = F.sum(amount).over(
            window.rangeBetween(Window.unboundedPreceding, -days)
        )
        return F.sum(amount).over(window) - coalesce(expired_sum, lit(0))

    return WindowMeasure(
        inside=lambda layout: compute_trailing_sum(value, *layout.by, _SLICE_COLUMN),
        summary=lambda layout: F.sum(value),
        carry=lambda layout, summary: compute_trailing_sum(summary, *layout.by)
        - compute_trailing_sum(summary, *layout.by, _SLICE_COLUMN),
        combine=_add,
        day=day,
    )


def preceding_max(value: Column | str) -> WindowMeasure:
    """Return the maximum non-null value in the preceding rows, or null if there is none."""
    return WindowMeasure(
        inside=lambda layout: F.max(value).over(
            layout.rows.rowsBetween(*_PRECEDING_FRAME)
        ),
        summary=lambda layout: F.max(value),
        carry=lambda layout, summary: F.max(summary).over(
            layout.slices.rowsBetween(*_PRECEDING_FRAME)
        ),
        combine=greatest,
    )


def lag_struct(*columns: str) -> WindowMeasure:
    """Return the previous row's `columns` as a struct, or null for the group's first row."""
    return WindowMeasure(
        inside=lambda layout: lag(struct(*columns)).over(layout.rows),
        summary=lambda layout: max_by(struct(*columns), struct(*layout.order)),
        carry=lambda layout, summary: lag(summary).over(layout.slices),
        combine=coalesce,
    )


def lead_struct(*columns: str) -> WindowMeasure:
    """Return the next row's `columns` as a struct, or null for the group's last row."""
    return WindowMeasure(
        inside=lambda layout: lead(struct(*columns)).over(layout.rows),
        summary=lambda layout: min_by(struct(*columns), struct(*layout.order)),
        carry=lambda layout, summary: lead(summary).over(layout.slices),
        combine=coalesce,
    )


def nulls_last(*columns: str) -> list[Column]:
    """Return ascending sort keys that put each column's nulls last and also work inside a struct."""
    return [
        key for name in columns for key in (isnull(name).alias(f"no_{name}"), col(name))
    ]


def with_window_measures(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    **measures: WindowMeasure,
) -> DataFrame:
    """Add one column per measure, partitioned by `by` and sorted ascending by `order`.

    The `by` columns must be non-null; an empty `by` treats the table as one group. `order` must have no ties.
    A group is skewed if it exceeds one task's share of the rows, so there are fewer skewed groups than tasks.
    """
    if not by:
        return with_sliced_window_measures(rows, by, order, **measures)
    rows, num_partitions = materialize_dimension(rows), get_shuffle_partitions(
        rows.sparkSession
    )

    def with_unsliced_measures(df: DataFrame) -> DataFrame:
        window_columns = {
            name: measure.inside(_WindowLayout(by, order))
            for name, measure in measures.items()
        }
        return (
            df.withColumn(_SLICE_COLUMN, lit(0))
            .withColumns(window_columns)
            .drop(_SLICE_COLUMN)
        )

    if can_broadcast(rows):
        return with_unsliced_measures(rows)
    skewed_keys_df = (
        rows.groupBy(*by)
        .count()
        .filter(col("count") > rows.count() / num_partitions)
        .select(*by)
    )
    if not (skewed_keys := collect_summary(skewed_keys_df, num_partitions)):
        return with_unsliced_measures(rows)
    broadcast_keys_df = broadcast(
        create_small_df(rows.sparkSession, skewed_keys, skewed_keys_df.schema.toDDL())
    )
    skewed_df = with_sliced_window_measures(
        rows.join(broadcast_keys_df, list(by), "left_semi"), by, order, **measures
    )
    return with_unsliced_measures(
        rows.join(broadcast_keys_df, list(by), "left_anti").select(rows.columns)
    ).unionByName(skewed_df)


def with_sliced_window_measures(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    **measures: WindowMeasure,
) -> DataFrame:
    """Add measures like `with_window_measures`, but range-partition every group. Use when all groups are large.

    The sliced rows are materialized because Spark derives the range boundaries from a sample.
    """
    layout = _WindowLayout(by, order)
    sliced_df = materialize(
        rows.repartitionByRange(*by, *order).withColumn(
            _SLICE_COLUMN, spark_partition_id()
        )
    )
    boundary_df = _filter_boundary_groups(sliced_df, by)

    # One slice per task: hash partitioning would put several slices in some tasks and none in others.
    windowed_df = sliced_df.repartitionById(
        get_shuffle_partitions(rows.sparkSession), _SLICE_COLUMN
    ).withColumns({name: measure.inside(layout) for name, measure in measures.items()})
    for day in dict.fromkeys(measure.day for measure in measures.values()):
        join_keys = [*by, _SLICE_COLUMN] if day is None else [*by, _SLICE_COLUMN, day]
        carryover_df = _compute_carryover(
            boundary_df,
            layout,
            join_keys,
            {n: m for n, m in measures.items() if m.day == day},
        )
        # Daily carryover also grows with the date range, so let Spark choose the join from its materialized size.
        windowed_df = windowed_df.join(
            broadcast(carryover_df) if day is None else materialize(carryover_df),
            join_keys,
            "left",
        )

    measure_columns = [
        m.combine(col(name), col(f"_carry_{name}")).alias(name)
        for name, m in measures.items()
    ]
    return windowed_df.select(*rows.columns, *measure_columns)


def _filter_boundary_groups(sliced_df: DataFrame, by: Sequence[str]) -> DataFrame:
    if not by:
        return sliced_df
    group_key = struct(*by)
    bounds_df = sliced_df.groupBy(_SLICE_COLUMN).agg(
        F.min(group_key).alias("_first"), F.max(group_key).alias("_last")
    )
    return sliced_df.join(broadcast(bounds_df), _SLICE_COLUMN).filter(
        (group_key == col("_first")) | (group_key == col("_last"))
    )


def _compute_carryover(
    boundary_df: DataFrame,
    layout: _WindowLayout,
    keys: list[str],
    measures: dict[str, WindowMeasure],
) -> DataFrame:
    summary_columns = [
        measure.summary(layout).alias(name) for name, measure in measures.items()
    ]
    carryover_columns = [
        measure.carry(layout, col(name)).alias(f"_carry_{name}")
        for name, measure in measures.items()
    ]
    return (
        boundary_df.groupBy(*keys)
        .agg(*summary_columns)
        .select(*keys, *carryover_columns)
    )

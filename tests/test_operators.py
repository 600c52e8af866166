"""Compare generic operators with naive implementations on skewed data where one key has a third of the rows."""

import random
from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    dayofmonth,
    lag,
    lead,
    lit,
    pmod,
    row_number,
    spark_partition_id,
    struct,
    unix_date,
    when,
)

from subtally.functions.dates import MONTH
from subtally.operators import joins, ordered
from subtally.operators.frames import collect_summary, create_small_df
from subtally.operators.graphs import connected_components, find_roots
from subtally.operators.series import as_of_join, fill_gaps
from tests.support import physical_plan, collect_sorted, settings

MANY_TASKS = {"spark.sql.shuffle.partitions": 24}


def make_skewed_df(spark, num_rows):
    """Create a DataFrame where key 0 has a third of the rows, concentrated on two dates."""
    key = when(col("id") % 3 == 0, 0).otherwise(pmod(F.hash("id"), lit(500)))
    day = date_add(
        lit(date(2024, 1, 1)), pmod(F.hash("id", "id"), when(key == 0, 2).otherwise(40))
    )
    return spark.range(num_rows, numPartitions=8).withColumns(
        {"key": key, "day": day, "value": col("id") % 17 - 5}
    )


def largest_partition_share(df):
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, large_data_plans, how):
    fact_df = make_skewed_df(spark, 30_000).withColumn(
        "key", when(col("id") % 5 > 0, col("key"))
    )
    dim_df = spark.range(0, 500, 2).select(
        col("id").cast("int").alias("key"), (col("id") * 7).alias("label")
    )
    joined_df = joins.join_dimension(fact_df, dim_df, "key", how, spread_by="id")
    assert collect_sorted(joined_df) == collect_sorted(fact_df.join(dim_df, "key", how))


@pytest.mark.parametrize("hot_key", [0, None])
def test_salted_join_distributes_hot_key_across_partitions(
    spark, large_data_plans, hot_key
):
    fact_df = make_skewed_df(spark, 300_000).replace(0, hot_key, ["key"])
    dim_df = spark.range(500).select(col("id").cast("int").alias("key"))
    with settings(spark, MANY_TASKS):
        assert largest_partition_share(fact_df.join(dim_df, "key", "left")) > 0.33
        assert (
            largest_partition_share(
                joins.join_dimension(fact_df, dim_df, "key", "left", spread_by="id")
            )
            < 0.1
        )


def test_aqe_splits_partition_skewed_by_duplicate_facts(spark, large_data_plans):
    fact_df = make_skewed_df(spark, 300_000).withColumn(
        "message", when(col("key") == 0, 0).otherwise(col("id"))
    )
    dim_df = spark.range(500).select(col("id").cast("int").alias("key"))
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(spark, MANY_TASKS | skew_join_conf):
        joined_df = joins.join_dimension(
            fact_df, dim_df, "key", "left", spread_by="message"
        )
        partition_ids = (
            joined_df.withColumn("task", spark_partition_id())
            .toArrow()["task"]
            .to_pandas()
        )
    assert partition_ids.value_counts(normalize=True).max() < 0.1


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_small_fact_table_prunes_large_dimension_before_shuffle(spark, how):
    fact_df = create_small_df(
        spark, [(1, 5), (2, 5), (3, -1), (4, None)], "id int, key bigint"
    )
    dim_df = spark.range(2_000_000).toDF("key").withColumn("label", -col("key"))
    joined_df = joins.join_dimension(fact_df, dim_df, "key", how, spread_by="id")
    assert "LeftSemi, BuildRight" in physical_plan(joined_df)
    assert collect_sorted(joined_df) == collect_sorted(
        fact_df.join(dim_df.where("key < 10"), "key", how)
    )


def test_salted_join_distributes_hot_composite_key(spark, large_data_plans):
    fact_df = make_skewed_df(spark, 300_000)
    dim_df = (
        fact_df.select("key", "day").distinct().withColumn("label", dayofmonth("day"))
    )
    with settings(spark, MANY_TASKS):
        joined_df = joins.join_dimension(
            fact_df, dim_df, ["key", "day"], "left", spread_by="id"
        ).where("label = day(day)")
        assert joined_df.count() == 300_000 and largest_partition_share(joined_df) < 0.1


def test_undersized_bitmap_has_false_positives_but_no_false_negatives(
    spark, large_data_plans, monkeypatch
):
    monkeypatch.setattr(joins, "BITMAP_WORDS", 8)
    split_dfs = joins.split_by_keys(spark.range(5_000), spark.range(0, 5_000, 50))
    candidates, unmatched = (set(collect_sorted(df)) for df in split_dfs)
    assert {(key,) for key in range(0, 5_000, 50)} < candidates and len(
        candidates
    ) < 1_500
    assert not candidates & unmatched and len(candidates | unmatched) == 5_000


def test_catalogue_is_broadcast_only_when_small(spark, large_data_plans):
    fact_df = spark.range(100)
    assert "Broadcast" in physical_plan(
        joins.join_catalogue(fact_df, spark.range(10), "id")
    )
    assert "Broadcast" not in physical_plan(
        joins.join_catalogue(fact_df, spark.range(10**9), "id")
    )


@pytest.mark.parametrize("by", [["key"], []])
def test_window_measures_match_native_window_functions(spark, large_data_plans, by):
    df = make_skewed_df(spark, 3_000)
    window = Window.partitionBy(*by).orderBy("day", "id")
    sparse_value = when(col("id") % 701 == 0, col("value"))
    trailing_window = (
        Window.partitionBy(*by).orderBy(unix_date("day")).rangeBetween(-6, 0)
    )
    cases = [
        (ordered.row_number(), row_number().over(window)),
        (ordered.running_sum("value"), F.sum("value").over(window)),
        (ordered.group_sum("value"), F.sum("value").over(Window.partitionBy(*by))),
        (ordered.trailing_sum("value", "day", 7), F.sum("value").over(trailing_window)),
        (
            ordered.preceding_max(sparse_value),
            F.max(sparse_value).over(window.rowsBetween(Window.unboundedPreceding, -1)),
        ),
        (ordered.lag_struct("id"), lag(struct("id")).over(window)),
        (ordered.lead_struct("id"), lead(struct("id")).over(window)),
    ]
    with settings(spark, MANY_TASKS):
        result_df = ordered.with_window_measures(
            df, by, ["day", "id"], **{f"m{n}": case[0] for n, case in enumerate(cases)}
        )
        assert collect_sorted(result_df) == collect_sorted(
            df.select("*", *(native_expr for _, native_expr in cases))
        )


def test_window_measures_distribute_hot_key_across_partitions(spark, large_data_plans):
    with settings(spark, MANY_TASKS):
        result_df = ordered.with_window_measures(
            make_skewed_df(spark, 60_000),
            ["key"],
            ["day", "id"],
            place=ordered.row_number(),
        )
        assert largest_partition_share(result_df.where("place > 0")) < 0.1


def test_fill_gaps_zero_fills_flows_and_forward_fills_balances(spark):
    january, february, march, april, june = (
        date(2024, month, 1) for month in (1, 2, 3, 4, 6)
    )
    rows = [
        ("a", january, 5, 5),
        ("a", march, 2, 7),
        ("a", june, 1, 8),
        ("a", None, 9, 9),
        ("b", june, 1, 1),
    ]
    series_df = create_small_df(
        spark, rows, "key string, month date, flow int, balance int"
    )
    filled_df = fill_gaps(
        series_df, "month", MONTH, by=["key"], through=date(2024, 4, 30), flows=["flow"]
    )
    assert collect_sorted(filled_df) == [
        ("a", january, 5, 5),
        ("a", february, 0, 5),
        ("a", march, 2, 7),
        ("a", april, 0, 7),
    ]


@pytest.mark.parametrize("forward", [False, True])
@pytest.mark.parametrize("same_day", [False, True])
def test_as_of_join_matches_nearest_date(spark, forward, same_day):
    rows = [
        (key, date(2024, 1, 1) + timedelta(offset))
        for key in "ab"
        for offset in range(20)
    ]
    left_rows = random.Random(1).sample(rows, 25)
    right_rows = random.Random(2).sample(rows, 10)

    def find_nearest_date(key, day):
        candidates = [
            d
            for k, d in right_rows
            if k == key and (same_day if d == day else (d > day) == forward)
        ]
        return min(candidates, key=lambda d: abs(d - day), default=None)

    left_df, right_df = (
        create_small_df(spark, data, "key string, day date")
        for data in (left_rows, right_rows)
    )
    right_df = right_df.withColumn("found", col("day"))
    joined_df = as_of_join(
        left_df, right_df, by="key", on="day", forward=forward, same_day=same_day
    )
    assert collect_sorted(joined_df) == [
        (key, day, find_nearest_date(key, day)) for key, day in sorted(left_rows)
    ]


def test_find_roots_handles_deep_and_wide_trees(spark):
    parents = {0: None, 1000: None, 5000: None} | {n: n - 1 for n in range(1, 300)}
    parents |= dict.fromkeys(range(1001, 1500), 1000)
    rows = [
        (node, None if parent is None else {"id": parent})
        for node, parent in parents.items()
    ]
    roots_df = find_roots(
        create_small_df(spark, rows, "id int, parent struct<id: int>"), "id", "parent"
    )
    expected = [(n, 0, n) for n in range(300)] + [
        (n, 1000, min(n - 1000, 1)) for n in range(1000, 1500)
    ]
    assert collect_sorted(roots_df, "id", "root.id", "depth") == [
        *expected,
        (5000, 5000, 0),
    ]


@pytest.mark.parametrize("shape", ["ordered path", "shuffled path", "sparse"])
def test_connected_components_match_naive_union_find(spark, shape):
    rng = random.Random(shape)
    nodes = list(range(300)) if shape == "ordered path" else rng.sample(range(300), 300)
    edges = list(zip(nodes, nodes[1:], strict=False))
    if shape == "sparse":
        edges = [tuple(rng.choices(nodes, k=2)) for _ in range(170)] + [(5, 5)]
    components = {node: {node} for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    expected = sorted(
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    )
    assert (
        collect_sorted(
            connected_components(create_small_df(spark, edges, "a int, b int"))
        )
        == expected
    )


def test_connected_components_cleans_up_intermediate_checkpoints(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.glob("*/*"))
    assert (
        connected_components(
            spark.range(40).select("id", col("id") + 1).toDF("a", "b")
        ).count()
        == 40
    )
    assert len(set(checkpoint_dir.glob("*/*")) - paths_before) == 1


def test_collect_summary_raises_when_row_limit_is_exceeded(spark):
    assert len(collect_summary(spark.range(3), 3)) == 3
    with pytest.raises(ValueError, match="at most 3 rows"):
        collect_summary(spark.range(4), 3)

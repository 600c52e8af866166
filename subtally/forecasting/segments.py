"""Clustering customers by value, plan changes, age and activity.

K-means needs dozens of passes and several starts. Customers are therefore counted into a fine grid once,
whose size depends on the spread of the features alone, and MLlib clusters the weighted cells. Those centres
are only seeds: Lloyd's algorithm then settles them on every customer's exact point, usually in a pass or two.
"""

import math
from collections.abc import Sequence
from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    datediff,
    greatest,
    isnotnull,
    lit,
    log1p,
    rint,
    stddev_pop,
    struct,
)

from subtally.functions.dates import AS_OF
from subtally.operators.concurrent import side_by_side
from subtally.sources.scratch import materialize

KMEANS_RUNS = 3

# The centres have settled when none moves by more than this many standard deviations in a pass.
TOLERANCE = 0.005

# The side of a grid cell, in standard deviations.
_GRID_CELL_SIZE = 0.125

# A fixed layout of the cells makes the seeded starts the same on any cluster.
_CELL_PARTITIONS = 2

# Sums of floats depend on the order in which tasks finish. Cutting that noise off keeps reruns identical.
_ROUND_DECIMALS = 7


def customer_segments(
    dim_customers: DataFrame, segments: int = 5, as_of: date = AS_OF
) -> DataFrame:
    """Each dated customer's segment, numbered from 1 by descending mean lifetime value."""
    features = {
        "value": log1p(greatest(col("lifetime_value").cast("double"), lit(0.0))),
        "plans": log1p("total_subscriptions"),
        "age": datediff(lit(as_of), "signup_date"),
        "activity": col("is_currently_active").cast("int"),
    }
    customers = materialize(
        dim_customers.filter(isnotnull("signup_date"))
        .withColumns(features)
        .select("customer_id", "lifetime_value", *features)
    )
    points = customers.withColumns(_standardize_features(customers, list(features)))
    centres = refine_centroids(
        points.select(*features), _init_centroids(points.select(*features), segments)
    )
    clustered = points.withColumn("cluster", _nearest(list(features), centres))

    worth = (
        clustered.groupBy("cluster").agg(avg("lifetime_value").alias("mean")).collect()
    )
    ranking = [
        row.cluster for row in sorted(worth, key=lambda row: (-row.mean, row.cluster))
    ]
    segment_no = array_position(lit(ranking).cast("array<int>"), col("cluster")).cast(
        "int"
    )
    return clustered.select(
        "customer_id", "lifetime_value", segment_no.alias("segment_no")
    )


def _standardize_features(
    rows: DataFrame, features: Sequence[str]
) -> dict[str, Column]:
    """Each feature scaled to mean 0 and variance 1, or 0 if it is constant."""
    moments = rows.agg(
        *(array(avg(name), stddev_pop(name)).alias(name) for name in features)
    ).first()
    scaled = {}
    for name in features:
        mean, deviation = (
            round(moment or 0.0, _ROUND_DECIMALS) for moment in moments[name]
        )
        scaled[name] = (col(name) - mean) / deviation if deviation else lit(0.0)
    return scaled


def refine_centroids(
    points: DataFrame, centres: list[list[float]]
) -> list[list[float]]:
    """Move each centre to the mean of the points nearest to it, until they settle. One without points stays put."""
    while True:
        clusters = points.groupBy(_nearest(points.columns, centres)).avg(
            *points.columns
        )
        means = {
            number: [round(at, _ROUND_DECIMALS) for at in mean]
            for number, *mean in clusters.collect()
        }
        moved = [means.get(number, centre) for number, centre in enumerate(centres)]
        if max(map(math.dist, moved, centres)) <= TOLERANCE:
            return moved
        centres = moved


def _init_centroids(points: DataFrame, count: int) -> list[list[float]]:
    """The best of several k-means runs on the grid cells that hold the points."""
    cell = array(
        *(
            rint(col(name) / _GRID_CELL_SIZE) * _GRID_CELL_SIZE
            for name in points.columns
        )
    )
    cells = (
        points.groupBy(cell.alias("cell"))
        .count()
        .repartition(_CELL_PARTITIONS, "cell")
        .sortWithinPartitions("cell")
        .select(array_to_vector("cell").alias("features"), "count")
        .cache()
    )
    try:
        if cells.count() <= 1:
            return [[0.0] * len(points.columns)]
        runs = side_by_side(
            points.sparkSession,
            lambda seed: KMeans(
                k=count,
                seed=seed,
                weightCol="count",
                maxIter=100,
                tol=0.005,
                solver="row",
            ).fit(cells),
            range(KMEANS_RUNS),
        )
    finally:
        cells.unpersist()
    best = min(runs, key=lambda run: run.summary.trainingCost)
    return sorted(
        centre.round(_ROUND_DECIMALS).tolist() for centre in best.clusterCenters()
    )


def _nearest(features: Sequence[str], centres: Sequence[Sequence[float]]) -> Column:
    """The number of the centre closest to each row's point."""
    candidates = []
    for number, centre in enumerate(centres):
        distance = sum(
            (col(name) - at) ** 2 for name, at in zip(features, centre, strict=True)
        )
        candidates.append(
            struct(distance.alias("distance"), lit(number).alias("number"))
        )
    return array_min(array(*candidates))["number"]

"""Generalized linear models for rates, fitted on aggregated data and scored as a native column expression.

With categorical factors, the sums of outcome and exposure per combination of levels are sufficient
statistics. A single aggregation therefore reduces any number of rows to a small table, and MLlib
converges to the same optimum on that table as it would on the original rows.
"""

import json
import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    exp,
    explode,
    greatest,
    lit,
    parse_json,
)

from subtally.operators.frames import collect_summary
from subtally.sources.scratch import materialize

# Each factor level has a weight. Larger models are rejected: their factors have too many levels to be categorical.
MAX_WEIGHTS = 1_000_000

# Feature limit of MLlib's direct solver; larger models need an iterative solver.
_DIRECT_SOLVER_WEIGHTS = 4_096

# Floating-point sums depend on task completion order. Rounding keeps reruns deterministic.
_ROUND_DECIMALS = 8

# Inverse link function for each family, mapping the linear predictor to a rate.
_INVERSE_LINKS = {
    "binomial": lambda score: 1 / (1 + exp(-score)),
    "poisson": exp,
    "gaussian": lambda score: greatest(score, lit(0.0)),
}


@dataclass(frozen=True)
class RateModel:
    """A fitted model: `family` is 'binomial' for a probability, 'poisson' for a count, 'gaussian' for an amount."""

    family: str
    intercept: float = -math.inf
    level_weights: Mapping[str, Mapping[str, float]] = field(default_factory=dict)
    slopes: Mapping[str, float] = field(default_factory=dict)

    def rate(self) -> Column:
        """Return the predicted rate as an expression over the model's factor and trend columns; never null."""
        score = lit(self.intercept)
        for factor, weights in self.level_weights.items():
            weight_by_level = parse_json(lit(json.dumps(weights))).cast(
                "map<string, double>"
            )
            score += coalesce(weight_by_level[_factor_level(factor)], lit(0.0))
        for trend, slope in self.slopes.items():
            score += col(trend) * slope
        return _INVERSE_LINKS[self.family](score)


def fit_rate_model(
    df: DataFrame,
    family: str,
    outcome: Column,
    factors: Sequence[str],
    *,
    exposure: Column | None = None,
    trends: Sequence[str] = (),
    penalty: float = 1e-3,
) -> RateModel:
    """Fit `outcome` per unit of `exposure` (1 per row by default) with a ridge `penalty`.

    `factors` are categorical columns. `trends` are numeric columns and should have low cardinality.
    If no group has a positive outcome, the model predicts 0.
    """
    grouped = materialize(
        df.groupBy(
            *(_factor_level(factor).alias(factor) for factor in factors), *trends
        ).agg(
            F.sum(outcome).cast("double").alias("outcome"),
            F.sum(lit(1) if exposure is None else exposure)
            .cast("double")
            .alias("exposure"),
        )
    )
    if grouped.filter(col("outcome") > 0).isEmpty():
        return RateModel(family)

    tagged = grouped.withColumn(
        "tags", array(*(concat(lit(f"{factor}="), factor) for factor in factors))
    )
    vocabulary = sorted(
        tag
        for (tag,) in collect_summary(
            tagged.select(explode("tags")).distinct(), MAX_WEIGHTS
        )
    )
    levels = [tag.split("=", 1) for tag in vocabulary]
    one_hot = CountVectorizerModel.from_vocabulary(
        vocabulary, "tags", "one_hot"
    ).transform(tagged)
    examples = VectorAssembler(
        inputCols=["one_hot", *trends], outputCol="features"
    ).transform(one_hot)
    estimator, train_df = _prepare_regression(
        examples, family, len(vocabulary) + len(trends)
    )
    try:
        model = (
            estimator.setWeightCol("exposure")
            .setRegParam(penalty)
            .setMaxIter(100)
            .fit(train_df.cache())
        )
    finally:
        train_df.unpersist()

    weights = [round(float(weight), _ROUND_DECIMALS) for weight in model.coefficients]
    level_weights = defaultdict(dict)
    for (factor, level), weight in zip(levels, weights[: len(levels)], strict=True):
        level_weights[factor][level] = weight
    slopes = dict(zip(trends, weights[len(levels) :], strict=True))
    intercept = round(model.intercept, _ROUND_DECIMALS)
    return RateModel(family, intercept, dict(level_weights), slopes)


def bucketize(value: Column, *upper_bounds: float) -> Column:
    """Return the bucket index of `value`: the number of ascending bounds it exceeds. Nulls are preserved."""
    return sum((value > bound).cast("int") for bound in upper_bounds)


def _factor_level(factor: str) -> Column:
    return coalesce(col(factor).cast("string"), lit(""))


def _prepare_regression(
    examples: DataFrame, family: str, num_features: int
) -> tuple[Estimator, DataFrame]:
    """Choose an estimator for the family and feature count, and return it with training data in its input format."""
    rates = examples.select(
        "features", (col("outcome") / col("exposure")).alias("label"), "exposure"
    )
    if num_features <= _DIRECT_SOLVER_WEIGHTS or family == "poisson":
        return GeneralizedLinearRegression(family=family), rates
    if family == "gaussian":
        return LinearRegression(standardization=False), rates
    outcomes = examples.selectExpr(
        "features", "stack(2, 1d, outcome, 0d, exposure - outcome) AS (label, exposure)"
    )
    return LogisticRegression(standardization=False), outcomes

"""Evaluation metrics for predictions on holdout data. Each report is a single row, with null for undefined metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from subtally.functions.money import safe_divide
from subtally.operators.ordered import running_sum, with_window_measures


def probability_quality(
    scored: DataFrame, happened: str, probability: str
) -> DataFrame:
    """Compute the ROC AUC and the actual and predicted positive rates."""
    counts_by_score = scored.groupBy(col(probability).alias("score")).agg(
        count_if(happened).cast("double").alias("positives"),
        count_if(~col(happened)).cast("double").alias("negatives"),
        F.sum(probability).alias("expected"),
    )
    ranked = with_window_measures(
        counts_by_score, [], ["score"], negatives_so_far=running_sum("negatives")
    )
    negatives_below = col("negatives_so_far") - col("negatives") / 2
    row_count = F.sum("positives") + F.sum("negatives")
    return ranked.withColumn("wins", col("positives") * negatives_below).agg(
        coalesce(row_count, lit(0)).cast("bigint").alias("rows"),
        safe_divide(F.sum("wins"), F.sum("positives") * F.sum("negatives")).alias(
            "area_under_roc"
        ),
        safe_divide(F.sum("positives"), row_count).alias("actual_share"),
        safe_divide(F.sum("expected"), row_count).alias("predicted_share"),
    )


def amount_quality(scored: DataFrame, actual: str, predicted: str) -> DataFrame:
    """Compute the actual and predicted totals and the WAPE (total absolute error divided by the actual total)."""
    return scored.agg(
        count("*").alias("rows"),
        F.sum(actual).cast("double").alias("actual_total"),
        F.sum(predicted).alias("predicted_total"),
        safe_divide(F.sum(F.abs(col(predicted) - col(actual))), F.sum(actual)).alias(
            "relative_error"
        ),
    )

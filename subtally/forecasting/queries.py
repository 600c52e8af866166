"""Forecasting and ML queries over a directory of raw tables.

Trained models are evaluated on a holdout of the last months up to `as_of`, a month end. Predictions and
evaluation metrics are written under `target` (a new scratch directory by default), and the metrics are logged.
"""

import logging
from collections.abc import Callable
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from subtally.forecasting import markov, risk, segments, trends, value
from subtally.forecasting.evaluation import amount_quality, probability_quality
from subtally.functions.dates import AS_OF, month_end
from subtally.metrics import revenue
from subtally.models.graph import Models
from subtally.sources.scratch import new_scratch_path
from subtally.sources.tables import Table

logger = logging.getLogger(__name__)


def tier_mix_projection(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Project the tier mix of current customers over three years, using observed monthly transitions."""
    customer_months = revenue.customer_mrr_by_month(
        Models.read(spark, data_dir).subscription_periods, as_of
    )
    return markov.tier_mix_projection(customer_months, as_of=as_of)


def expected_value_by_tier(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Estimate discounted future MRR per customer in each tier, accounting for upgrades, churn and reactivation."""
    customer_months = revenue.customer_mrr_by_month(
        Models.read(spark, data_dir).subscription_periods, as_of
    )
    return markov.expected_value_by_tier(customer_months, as_of=as_of)


def mrr_forecast(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Forecast the next six months of MRR by channel and country."""
    models = Models.read(spark, data_dir)
    return trends.mrr_forecast(
        revenue.monthly_flows_by_segment(models.mrr_movements, models.stg_customers),
        as_of,
    )


def customer_segments(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Cluster customers into five segments by lifetime value, plan changes, tenure and activity."""
    return segments.customer_segments(
        Models.read(spark, data_dir).dim_customers, as_of=as_of
    )


def churn_risk(
    spark: SparkSession, data_dir: str, target: str | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Return the latest quarter's churn probability and actual outcome for each subscription active at its start."""
    models = Models.read(spark, data_dir)
    cutoff = month_end(as_of, -3)
    scores = risk.churn_risk(
        models.subscription_periods,
        models.stg_customers,
        models.payment_messages,
        cutoff,
    )
    return _publish(scores, probability_quality, "churn_risk", target)


def payment_failure_risk(
    spark: SparkSession, data_dir: str, target: str | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Return the failure probability and actual outcome for each charge in the latest quarter."""
    models = Models.read(spark, data_dir)
    cutoff = month_end(as_of, -3)
    scores = risk.payment_failure_risk(
        models.payment_messages, models.stg_subscriptions, models.stg_customers, cutoff
    )
    return _publish(scores, probability_quality, "payment_failure_risk", target)


def ltv_prediction(
    spark: SparkSession, data_dir: str, target: str | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Return predicted and actual cash collected per customer over the last six months."""
    models = Models.read(spark, data_dir)
    predictions = value.ltv_prediction(
        models.stg_customers,
        models.stg_subscriptions,
        models.stg_plans,
        models.payment_messages,
        month_end(as_of, -6),
    )
    return _publish(predictions, amount_quality, "ltv_prediction", target)


def signup_forecast(
    spark: SparkSession, data_dir: str, target: str | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Return predicted and actual daily signups for the last six months."""
    start_date = month_end(as_of, -6) + timedelta(days=1)
    forecast = trends.signup_forecast(
        Models.read(spark, data_dir).stg_customers, start_date, as_of
    )
    return _publish(forecast, amount_quality, "signup_forecast", target)


def _publish(
    predictions: DataFrame,
    evaluate: Callable[[DataFrame, str, str], DataFrame],
    name: str,
    target: str | None,
) -> DataFrame:
    """Write predictions and their metrics. The last two columns must be the actual and predicted values, in order."""
    spark = predictions.sparkSession
    output_dir = f"{target or new_scratch_path(spark, 'models')}/{name}"
    stored_df = Table(spark, f"{output_dir}/predictions").replace(predictions).read()
    metrics_df = (
        Table(spark, f"{output_dir}/quality")
        .replace(evaluate(stored_df, *stored_df.columns[-2:]))
        .read()
    )
    logger.info("%s on held-out data: %s", name, metrics_df.first().asDict())
    return stored_df

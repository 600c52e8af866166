"""Entry points for querying the staging and intermediate models from a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from subtally.models.graph import Models


def stg_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed and cleaned customers, without contact data."""
    return Models.read(spark, data_dir).stg_customers


def stg_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed and cleaned plan catalogue."""
    return Models.read(spark, data_dir).stg_plans


def stg_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed and cleaned subscription history."""
    return Models.read(spark, data_dir).stg_subscriptions


def stg_subscription_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed and cleaned subscription event log."""
    return Models.read(spark, data_dir).stg_subscription_events


def stg_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each payment, typed and cleaned."""
    return Models.read(spark, data_dir).stg_payments


def subscription_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subscription period with its price and a bounded validity range."""
    return Models.read(spark, data_dir).subscription_periods


def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer with their signup cohort and initial plan."""
    return Models.read(spark, data_dir).customer_cohorts


def mrr_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return subscription events as priced and classified MRR movements with their customer ID."""
    return Models.read(spark, data_dir).mrr_movements

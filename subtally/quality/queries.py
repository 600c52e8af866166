"""Data quality reports over a folder of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from subtally.models.graph import Models
from subtally.quality import checks, raw_audit
from subtally.sources.scratch import materialize, new_scratch_path
from subtally.sources.tables import Table


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate primary keys, distinguishing exact duplicates from conflicting versions."""
    return raw_audit.find_duplicate_ids(Models.read(spark, data_dir).raw)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report raw records with a null in a required column."""
    return raw_audit.find_missing_values(Models.read(spark, data_dir).raw)


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report labels that are not among their column's accepted values."""
    return raw_audit.find_unaccepted_labels(Models.read(spark, data_dir).raw)


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report records whose foreign keys have no matching parent."""
    return raw_audit.find_foreign_key_violations(Models.read(spark, data_dir).raw)


def check_period_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report subscription periods that overlap an earlier period for the same customer."""
    return checks.find_overlapping_periods(
        Models.read(spark, data_dir).stg_subscriptions
    )


def check_unreadable_values(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Report unparseable dates and amounts, and overwrite the quarantine table at `target` with their full rows."""
    quarantine = Table(spark, target or new_scratch_path(spark, "quarantine"))
    quarantine.replace(
        raw_audit.find_unparseable_rows(Models.read(spark, data_dir).raw)
    )
    return raw_audit.count_unparseable_values(quarantine.read())


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report events that were loaded after their event date."""
    return raw_audit.find_late_arrivals(
        Models.read(spark, data_dir).raw("subscription_events")
    )


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every raw column for nulls, blanks, padding and distinct values before and after normalization."""
    return raw_audit.profile_columns(Models.read(spark, data_dir).raw)


def month_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reporting calendar with monthly row counts per source to expose gaps."""
    return raw_audit.build_month_spine(Models.read(spark, data_dir).raw)

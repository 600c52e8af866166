"""Publish a warehouse to the session catalog as the raw, staging, intermediate and marts schemas.

Tables are external, so the catalog points at the same directories that other tools read. Staging and intermediate
models are views over the raw tables. With a shared metastore, the catalog entries persist across sessions.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, count, expr, inline, lit
from pyspark.sql.types import StructType

from subtally.functions.dates import OPEN_END
from subtally.metrics.retention import churn_events
from subtally.models.intermediate import MOVEMENT_TYPES
from subtally.models.staging import CLEANED_COLUMNS, PAYMENT_PRECEDENCE
from subtally.operators.frames import union_all
from subtally.plans.build import (
    MART_CONTROL_COLUMNS,
    PARTITION_COLUMNS,
    read_current_marts,
    rebuild_marts,
)
from subtally.sources.paths import StoragePath
from subtally.sources.raw import SOURCE_COLUMNS, resolve_raw_path, raw_schema
from subtally.sources.warehouse import Warehouse

SCHEMAS = ("raw", "staging", "intermediate", "marts")
PUBLISHED_MARTS = (*MART_CONTROL_COLUMNS, "churn_events")


def publish(warehouse: Warehouse, prefix: str = "") -> None:
    """Refresh the marts and register every table and view as `<prefix><schema>.<name>`.

    Published objects reflect later loads and builds, except `churn_events`, which is refreshed only on publish.
    """
    if not f"{prefix}raw".isidentifier():
        raise ValueError("a prefix may hold only letters, digits and underscores")
    spark = warehouse.spark
    rebuild_marts(warehouse, resume=True)
    if warehouse.current_mart("churn_events") is None:
        marts = read_current_marts(warehouse)
        churn_events_df = churn_events(
            marts["movement_facts"], marts["dim_plans"], marts["dim_customers"]
        )
        warehouse.mart("churn_events").replace(
            churn_events_df, {"built_from": warehouse.raw_state("churn_events")}
        )

    for schema in SCHEMAS:
        spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {prefix}{schema} {_location_clause(spark, f'{warehouse.location}/{schema}')}"
        )
    for source in SOURCE_COLUMNS:
        _register_external_table(
            spark,
            f"{prefix}raw.{source}",
            resolve_raw_path(spark, warehouse.data_dir, source),
            raw_schema(source),
        )
    for name in PUBLISHED_MARTS:
        mart = warehouse.mart(name)
        mart.settle()
        _register_external_table(
            spark,
            f"{prefix}marts.{name}",
            mart.location,
            mart.read().schema,
            PARTITION_COLUMNS.get(name, ()),
        )
    for name, statement in _build_view_definitions(prefix).items():
        spark.sql(f"CREATE OR REPLACE VIEW {prefix}{name} AS {statement}")


def describe_published_columns(spark: SparkSession, prefix: str = "") -> DataFrame:
    """Return the data type, row count and null count of every published column, queried through the catalog."""
    return union_all(
        _profile_table(
            spark,
            schema,
            table.name,
            f"{prefix}{schema}.{table.name}",
            table.tableType == "VIEW",
        )
        for schema in SCHEMAS
        for table in spark.catalog.listTables(f"{prefix}{schema}")
        if not table.isTemporary
    )


def _register_external_table(
    spark: SparkSession,
    name: str,
    path: str,
    schema: StructType,
    partition_columns: Sequence[str] = (),
) -> None:
    """Create or replace an external table. Only external tables are dropped, since that leaves their data intact."""
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise FileExistsError(f"{name} exists and is not a published table")
        spark.sql(f"DROP TABLE {name}")
    partition_clause = (
        f"PARTITIONED BY ({', '.join(partition_columns)})" if partition_columns else ""
    )
    # A table created with this setting disabled discovers partitions from storage, so it sees months added by a rebuild.
    conf_key = "spark.sql.hive.manageFilesourcePartitions"
    original_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, False)
    try:
        spark.sql(
            f"CREATE TABLE {name} ({schema.toDDL()}) USING parquet {partition_clause} {_location_clause(spark, path)}"
        )
    finally:
        spark.conf.set(conf_key, original_value)


def _location_clause(spark: SparkSession, path: str) -> str:
    escaped_path = (
        StoragePath(spark, path).absolute.replace("\\", "\\\\").replace("'", "\\'")
    )
    return f"LOCATION '{escaped_path}'"


def _build_view_definitions(prefix: str) -> dict[str, str]:
    """Return the staging and intermediate models as Spark SQL, since a catalog stores views only as SQL text."""
    staging_queries = {
        name: f"SELECT {', '.join(CLEANED_COLUMNS[name])} FROM {prefix}raw.{name}"
        for name in SOURCE_COLUMNS
    }
    sort_directions = {"highest": "DESC", "lowest": "ASC"}
    dedup_order = ", ".join(
        f"{column} {sort_directions[preference]} NULLS LAST"
        for column, preference in PAYMENT_PRECEDENCE.items()
    )
    movement_type_cases = " ".join(
        f"WHEN '{event_type}' THEN '{movement_type}'"
        for event_type, movement_type in MOVEMENT_TYPES.items()
    )
    staging_prefix = f"{prefix}staging.stg_"
    return {
        f"staging.stg_{source}": statement
        for source, statement in staging_queries.items()
    } | {
        "staging.stg_payments": f"""
            SELECT * EXCEPT (place)
            FROM (
                SELECT *, row_number() OVER (PARTITION BY payment_id ORDER BY {dedup_order}) AS place
                FROM ({staging_queries["payments"]})
            )
            WHERE place = 1""",
        "intermediate.subscription_periods": f"""
            SELECT subscription_id, customer_id, plan_id, tier, monthly_price AS mrr, start_date, end_date,
                coalesce(end_date, DATE '{OPEN_END}') AS valid_date, status
            FROM {staging_prefix}subscriptions JOIN {staging_prefix}plans USING (plan_id)""",
        "intermediate.customer_cohorts": f"""
            SELECT customer_id, signup_date, trunc(signup_date, 'month') AS cohort_month, acquisition_channel,
                country, company_size, earliest.tier AS initial_tier, earliest.mrr AS initial_mrr
            FROM {staging_prefix}customers
            LEFT JOIN (
                SELECT customer_id, min_by((tier, mrr), (start_date IS NULL, start_date, subscription_id)) AS earliest
                FROM {prefix}intermediate.subscription_periods
                GROUP BY customer_id
            ) USING (customer_id)""",
        "intermediate.mrr_movements": f"""
            SELECT event_id, subscription_id, customer_id, event_date, trunc(event_date, 'month') AS event_month,
                event_type, previous_plan_id, new_plan_id,
                coalesce(plan_left.monthly_price, 0.00) AS previous_mrr,
                coalesce(plan_entered.monthly_price, 0.00) AS new_mrr,
                new_mrr - previous_mrr AS mrr_change,
                CASE event_type {movement_type_cases} ELSE 'other' END AS movement_type
            FROM {staging_prefix}subscription_events
            JOIN {staging_prefix}subscriptions USING (subscription_id)
            LEFT JOIN {staging_prefix}plans plan_left ON plan_left.plan_id = previous_plan_id
            LEFT JOIN {staging_prefix}plans plan_entered ON plan_entered.plan_id = new_plan_id""",
    }


def _profile_table(
    spark: SparkSession, schema: str, name: str, qualified_name: str, is_view: bool
) -> DataFrame:
    df = spark.table(qualified_name)
    column_stats = [
        expr(
            f"('{column}' AS column_name, '{data_type}' AS data_type, count_if(`{column}` IS NULL) AS null_count)"
        )
        for column, data_type in df.dtypes
    ]
    return (
        df.agg(count("*").alias("row_count"), array(*column_stats).alias("columns"))
        .select("row_count", inline("columns"))
        .select(
            lit(schema).alias("schema_name"),
            lit(name).alias("object_name"),
            "column_name",
            lit("view" if is_view else "table").alias("object_type"),
            "data_type",
            "row_count",
            "null_count",
        )
    )

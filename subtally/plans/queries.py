"""Entry points for warehouse jobs that read a directory of raw tables.

Each job writes under `target` (default: a new scratch directory) and returns the stored data or a report on it.
"""

from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from subtally.functions.dates import AS_OF
from subtally.metrics.dashboard import Dashboard, Slice
from subtally.models.graph import Models
from subtally.operators.frames import union_all
from subtally.plans import build, incremental, load, publish
from subtally.plans.refresh import refresh_warehouse
from subtally.quality import consistency
from subtally.sources.csv_files import CsvDropFolder, write_csv
from subtally.sources.raw import (
    SOURCE_COLUMNS,
    resolve_raw_path,
    read_export_lines,
    read_raw,
)
from subtally.sources.scratch import new_scratch_path
from subtally.sources.warehouse import Warehouse

# The panels of the standard dashboard page.
DASHBOARD_PANELS = {
    "company_by_quarter": Slice(grain="quarter"),
    "this_year_by_month": Slice(first_month=date(AS_OF.year, 1, 1), last_month=AS_OF),
    "us_direct_by_quarter": Slice(
        {"country": ["US"], "acquisition_channel": ["direct"]}, "quarter"
    ),
    "active_customers_in_usd": Slice(
        {"is_currently_active": [True], "currency": ["USD"]}, "year"
    ),
    "top_tier_churn": Slice({"tier": ["3", "4"]}, "quarter"),
    "top_tiers_in_germany": Slice({"tier": ["3", "4"], "country": ["DE"]}, "year"),
}


def build_marts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Rebuild the star schema and report the row count and control total of each stored mart."""
    return build.compute_control_totals(_build_warehouse(spark, data_dir, target))


def dim_customers(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish the customer dimension: cohort, first plan, lifetime value and activity."""
    return _publish(spark, data_dir, target, "dim_customers")


def dim_plans(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish the plan dimension."""
    return _publish(spark, data_dir, target, "dim_plans")


def mrr_by_month(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish the monthly MRR bridge: five movement types, net change and ending balance."""
    return _publish(spark, data_dir, target, "mrr_by_month")


def churn_by_tier(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish the churn fact table: churned customers and MRR per month and tier."""
    return _publish(spark, data_dir, target, "churn_by_tier")


def payment_facts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish the payment fact table: one row per transaction with its customer, month and outcome."""
    return _publish(spark, data_dir, target, "payment_facts")


def executive_dashboard(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return monthly revenue, churn, cash and acquisition metrics. Build the marts if missing; raise if outdated."""
    return Dashboard(
        build.read_current_marts(_get_or_build_warehouse(spark, data_dir, target))
    ).executive_view()


def dashboard_slicing(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    request: Slice | None = None,
) -> DataFrame:
    """Query the requested slice (default: all `DASHBOARD_PANELS`). Build the marts if missing; raise if outdated."""
    dashboard = Dashboard(
        build.read_current_marts(_get_or_build_warehouse(spark, data_dir, target))
    )
    return union_all(
        dashboard.answer(panel_slice).select(
            lit(panel_name).alias("panel"), lit(panel_slice.grain).alias("grain"), "*"
        )
        for panel_name, panel_slice in (
            {"requested": request} if request else DASHBOARD_PANELS
        ).items()
    )


def mart_consistency(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Check that shared metrics reconcile across the stored marts, building the marts if missing."""
    warehouse = _get_or_build_warehouse(spark, data_dir, target)
    return consistency.check_mart_consistency(
        {name: warehouse.mart(name).read() for name in build.MART_CONTROL_COLUMNS}
    )


def publish_warehouse(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    prefix: str | None = None,
) -> DataFrame:
    """Publish the raw, staging, intermediate and marts schemas, and list the published columns.

    Without a `target`, `prefix` defaults to a unique value to avoid overwriting existing schemas.
    """
    if prefix is None:
        prefix = "" if target else f"subtally_{uuid4().hex[:8]}_"
    publish.publish(_create_warehouse(spark, target, data_dir), prefix)
    return publish.describe_published_columns(spark, prefix)


def incremental_mrr_refresh(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Apply unprocessed event files to the stored MRR bridge and return the restatement log."""
    return incremental.refresh_bridge(_create_warehouse(spark, target, data_dir))


def _create_warehouse(
    spark: SparkSession, target: str | None, raw_dir: str | None = None
) -> Warehouse:
    return Warehouse(spark, target or new_scratch_path(spark, "warehouse"), raw_dir)


def _build_warehouse(
    spark: SparkSession, data_dir: str, target: str | None
) -> Warehouse:
    """Build the marts using the files' actual schemas instead of the declared ones, so they can be validated."""
    warehouse = _create_warehouse(spark, target, data_dir)
    models = Models(
        lambda name: spark.read.parquet(resolve_raw_path(spark, data_dir, name)),
        merged=warehouse.current_merge,
    )
    build.build_marts(
        models,
        warehouse,
        built_from={name: warehouse.raw_state(name) for name in build.STAR_SCHEMA},
    )
    return warehouse


def _get_or_build_warehouse(
    spark: SparkSession, data_dir: str, target: str | None
) -> Warehouse:
    """Return the warehouse at `data_dir` if it has all marts; otherwise use `target`, rebuilding if any is missing."""

    def has_marts(warehouse: Warehouse) -> bool:
        return all(warehouse.mart(name).exists() for name in build.STAR_SCHEMA)

    source_warehouse = Warehouse(spark, data_dir)
    warehouse = (
        source_warehouse
        if has_marts(source_warehouse)
        else _create_warehouse(spark, target, data_dir)
    )
    if not has_marts(warehouse):
        build.rebuild_marts(warehouse)
    return warehouse


def _publish(
    spark: SparkSession, data_dir: str, target: str | None, name: str
) -> DataFrame:
    mart_df = Models.read(spark, data_dir).named(name)
    return (
        _create_warehouse(spark, target)
        .mart(name)
        .replace(mart_df, partition_by=build.PARTITION_COLUMNS.get(name, ()))
        .read()
    )

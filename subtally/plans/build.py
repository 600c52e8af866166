"""Rebuild the star schema: staging and intermediate models as views, marts as tables."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from subtally.functions.money import sum_amount
from subtally.models.graph import Models
from subtally.models.marts import churn_by_tier, dim_customers, mrr_by_month
from subtally.operators.concurrent import side_by_side
from subtally.operators.frames import union_all
from subtally.operators.joins import can_broadcast
from subtally.plans.patch import patch_for
from subtally.quality.raw_audit import find_unparseable_rows
from subtally.quality.suite import DataQualityError
from subtally.sources.raw import SOURCE_COLUMNS, require_columns
from subtally.sources.warehouse import MART_SOURCES, Warehouse

VIEW_NAMES = (
    "stg_customers",
    "stg_plans",
    "stg_subscriptions",
    "stg_subscription_events",
    "stg_payments",
    "subscription_periods",
    "customer_cohorts",
    "mrr_movements",
)

# Maps each mart to the column summed for its control total.
MART_CONTROL_COLUMNS = {
    "dim_customers": "lifetime_value",
    "dim_plans": "monthly_price",
    "mrr_by_month": "net_mrr_change",
    "churn_by_tier": "churned_mrr",
    "payment_facts": "amount",
}

# The marts, plus the two tables needed to slice any metric by customer or plan.
STAR_SCHEMA = (*MART_CONTROL_COLUMNS, "movement_facts", "dim_subscriptions")

# Enables partition pruning for queries that filter by month.
PARTITION_COLUMNS = {"payment_facts": ("payment_month",)}

_SUBSCRIPTION_OWNER_COLUMNS = ("subscription_id", "customer_id")

# Groups run in parallel. Aggregates are built from the stored fact tables, so payments are deduplicated
# only once and events are joined to subscriptions only once.
_PARALLEL_BUILD_GROUPS = (
    ("payment_facts", "dim_customers"),
    ("movement_facts", "mrr_by_month", "churn_by_tier"),
    ("dim_plans", "dim_subscriptions"),
)


class OutdatedMartsError(Exception):
    """Raised when data has been loaded or merged since the marts were built."""


def rebuild_marts(
    warehouse: Warehouse, *, strict: bool = False, resume: bool = False
) -> None:
    """Build the marts from the warehouse's raw layer and merged exports.

    With `resume`, up-to-date marts are skipped, and large ones that only lack some merged exports are patched.
    """
    current_marts = (
        set(STAR_SCHEMA) - set(find_outdated_marts(warehouse)) if resume else ()
    )
    raw_states = {
        name: warehouse.raw_state(name)
        for name in STAR_SCHEMA
        if name not in current_marts
    }
    build_marts(
        _create_source_models(warehouse),
        warehouse,
        strict=strict,
        skip=current_marts,
        built_from=raw_states,
        patch=resume,
    )


def build_ready_marts(warehouse: Warehouse, ready_sources: Collection[str]) -> None:
    """Rebuild outdated marts that depend only on `ready_sources`. Other sources may still be loading."""
    buildable_marts = [
        name for name in STAR_SCHEMA if set(MART_SOURCES[name]) <= set(ready_sources)
    ]
    raw_states = {
        name: warehouse.raw_state(name)
        for name in buildable_marts
        if not warehouse.is_current(name)
    }
    _write_marts(
        _create_source_models(warehouse),
        warehouse,
        set(STAR_SCHEMA) - raw_states.keys(),
        raw_states,
    )


def find_outdated_marts(warehouse: Warehouse) -> list[str]:
    """Return the star schema tables that are missing or predate the last load or merge of any of their sources."""
    return [name for name in STAR_SCHEMA if not warehouse.is_current(name)]


def read_current_marts(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Return the stored star schema tables by name. Raise `OutdatedMartsError` rather than serve stale data."""
    if outdated_marts := find_outdated_marts(warehouse):
        raise OutdatedMartsError(
            f"build {warehouse.location} again; out of date: {', '.join(outdated_marts)}"
        )
    return {name: warehouse.mart(name).read() for name in STAR_SCHEMA}


def build_marts(
    models: Models,
    warehouse: Warehouse,
    *,
    strict: bool = False,
    skip: Collection[str] = (),
    built_from: Mapping[str, str] | None = None,
    patch: bool = False,
) -> None:
    """Register the views in `VIEW_NAMES` and atomically replace each table in `STAR_SCHEMA`.

    An unparseable date or amount becomes null; with `strict` it fails the build before anything is written.
    `built_from` gives the `raw_state` to store in each table's metadata; a table without one is always outdated.
    `patch` reuses stored rows unaffected by any merge, and requires `models` to read from this warehouse.
    """
    side_by_side(
        warehouse.spark,
        lambda source: require_columns(models.raw(source), source),
        list(SOURCE_COLUMNS),
    )
    if strict:
        _require_parseable_values(models)
    _write_marts(models, warehouse, skip, built_from or {}, patch)
    register_views(models, VIEW_NAMES)


def register_views(
    models: Models, names: Sequence[str] = (*VIEW_NAMES, *MART_CONTROL_COLUMNS)
) -> None:
    """Register each named model as a temporary view of the same name."""
    for name in names:
        models.named(name).createOrReplaceTempView(name)


def compute_control_totals(warehouse: Warehouse) -> DataFrame:
    """Return the row count and control total of each stored mart."""
    return union_all(
        warehouse.mart(name)
        .read()
        .agg(
            lit(name).alias("mart_name"),
            count("*").alias("row_count"),
            sum_amount(column).alias("control_total"),
        )
        for name, column in MART_CONTROL_COLUMNS.items()
    )


def _create_source_models(warehouse: Warehouse) -> Models:
    return Models(warehouse.read_raw, merged=warehouse.current_merge)


def _write_marts(
    models: Models,
    warehouse: Warehouse,
    skip: Collection[str],
    built_from: Mapping[str, str],
    patch: bool = False,
) -> None:
    def build_group(mart_names: Sequence[str]) -> None:
        for name in mart_names:
            mart = warehouse.mart(name)
            metadata = {"built_from": built_from.get(name)}
            partition_columns = PARTITION_COLUMNS.get(name, ())
            if name in skip:
                mart.settle()
            elif patch and (mart_patch := patch_for(warehouse, name)):
                affected_df, unaffected_df = mart_patch.split(mart.read())
                updated_df = mart_patch.revised(affected_df)
                patched_df = unaffected_df.unionByName(
                    updated_df.hint("rebalance", *partition_columns)
                    if partition_columns
                    else updated_df
                )
                mart.replace(patched_df, metadata, partition_columns, regroup=False)
            else:
                # A shuffle join with subscriptions already leaves the facts evenly partitioned.
                needs_repartition = bool(partition_columns) and can_broadcast(
                    models.raw("subscriptions").select(*_SUBSCRIPTION_OWNER_COLUMNS)
                )
                mart.replace(
                    _get_mart_df(name, models, warehouse),
                    metadata,
                    partition_columns,
                    needs_repartition,
                )

    side_by_side(warehouse.spark, build_group, _PARALLEL_BUILD_GROUPS)


def _get_mart_df(name: str, models: Models, warehouse: Warehouse) -> DataFrame:
    if name == "mrr_by_month":
        return mrr_by_month(warehouse.mart("movement_facts").read())
    if name == "churn_by_tier":
        return churn_by_tier(warehouse.mart("movement_facts").read(), models.stg_plans)
    if name == "dim_customers":
        payments_df = warehouse.mart("payment_facts").read()
        return dim_customers(
            models.stg_customers,
            models.stg_subscriptions,
            models.stg_plans,
            payments_df,
        )
    return models.named(name)


def _require_parseable_values(models: Models) -> None:
    if invalid_row := find_unparseable_rows(models.raw).first():
        raise DataQualityError(
            f"{invalid_row.table_name}.{invalid_row.column_name} of record {invalid_row.record_id} is unreadable: {invalid_row.raw_value!r}"
        )

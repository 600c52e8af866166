"""The models wired together over one set of raw tables."""

from collections.abc import Callable
from functools import cache, cached_property

from pyspark.sql import DataFrame, SparkSession

from subtally.models import intermediate, marts, staging
from subtally.operators.joins import HotKeys
from subtally.sources.raw import SOURCE_COLUMNS
from subtally.sources.warehouse import Warehouse

TableResolver = Callable[[str], DataFrame | None]


def _mart(build: Callable[["Models"], DataFrame]) -> cached_property:
    """A model that is read from its stored table where there is a current one, and computed otherwise."""

    def rows(models: "Models") -> DataFrame:
        stored = models.stored(build.__name__)
        return build(models) if stored is None else stored

    return cached_property(rows)


class Models:
    """Every model as a lazy DataFrame.

    `raw` returns the raw table of a source, such as 'payments'. `stored` returns a mart that has already
    been built from those tables, or None. `merged` returns a source's cleaned table with later exports
    applied, which then takes the place of its staging model, or None.
    """

    def __init__(
        self,
        raw: Callable[[str], DataFrame],
        stored: TableResolver = lambda name: None,
        merged: TableResolver = lambda source: None,
    ):
        self.raw = cache(raw)
        self.stored = cache(stored)
        self._merged = merged

    @classmethod
    def of(cls, warehouse: Warehouse) -> "Models":
        """The models over a warehouse, with its merged exports. They reuse those of its marts that are current."""
        return cls(warehouse.read_raw, warehouse.current_mart, warehouse.current_merge)

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "Models":
        """The models over a warehouse's folder, or over a folder of `raw_<source>.parquet` tables."""
        return cls.of(Warehouse(spark, data_dir))

    def named(self, model: str) -> DataFrame:
        """The model of this name, such as 'dim_customers'."""
        return getattr(self, model)

    @cached_property
    def stg_customers(self) -> DataFrame:
        return self._staged("customers", staging.stg_customers, "is_current")

    @cached_property
    def stg_plans(self) -> DataFrame:
        return staging.stg_plans(self.raw("plans"))

    @cached_property
    def stg_subscriptions(self) -> DataFrame:
        return self._staged("subscriptions", staging.stg_subscriptions)

    @cached_property
    def stg_subscription_events(self) -> DataFrame:
        return self._staged("subscription_events", staging.stg_subscription_events)

    @cached_property
    def payment_messages(self) -> DataFrame:
        return staging.payment_messages(self.raw("payments"))

    @cached_property
    def stg_payments(self) -> DataFrame:
        facts = self.stored("payment_facts")
        if facts is not None:
            return facts.select(*SOURCE_COLUMNS["payments"])
        return self._staged("payments", staging.stg_payments)

    @cached_property
    def subscription_periods(self) -> DataFrame:
        return intermediate.subscription_periods(self.stg_subscriptions, self.stg_plans)

    @cached_property
    def customer_cohorts(self) -> DataFrame:
        return intermediate.customer_cohorts(
            self.stg_customers, self.stg_subscriptions, self.stg_plans
        )

    @cached_property
    def mrr_movements(self) -> DataFrame:
        return self.movement_facts

    @_mart
    def movement_facts(self) -> DataFrame:
        hot = HotKeys(self.raw("subscription_events"), "subscription_id")
        return intermediate.mrr_movements(
            self.stg_subscription_events, self.stg_subscriptions, self.stg_plans, hot
        )

    @_mart
    def dim_subscriptions(self) -> DataFrame:
        return self.stg_subscriptions.select(
            "subscription_id", "customer_id", "plan_id"
        )

    @_mart
    def dim_customers(self) -> DataFrame:
        return marts.dim_customers(
            self.stg_customers,
            self.stg_subscriptions,
            self.stg_plans,
            self.stg_payments,
        )

    @_mart
    def dim_plans(self) -> DataFrame:
        return marts.dim_plans(self.stg_plans)

    @_mart
    def mrr_by_month(self) -> DataFrame:
        return marts.mrr_by_month(self.mrr_movements)

    @_mart
    def churn_by_tier(self) -> DataFrame:
        return marts.churn_by_tier(self.mrr_movements, self.stg_plans)

    @_mart
    def payment_facts(self) -> DataFrame:
        hot = HotKeys(self.raw("payments"), "subscription_id")
        return marts.payment_facts(self.stg_payments, self.stg_subscriptions, hot)

    def _staged(
        self,
        source: str,
        clean: Callable[[DataFrame], DataFrame],
        is_current: str = "true",
    ) -> DataFrame:
        cleaned = clean(self.raw(source))
        merged = self._merged(source)
        return (
            cleaned
            if merged is None
            else merged.filter(is_current).select(cleaned.columns)
        )

"""Warehouse table layout and freshness checks."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from subtally.sources.paths import StoragePath
from subtally.sources.plain_tables import PlainTable
from subtally.sources.raw import (
    SOURCE_COLUMNS,
    get_landing_table,
    get_raw_path,
    read_raw,
)
from subtally.sources.tables import TableIncrement, Table

# The upstream sources of each star schema table. Any other mart is assumed to depend on all sources.
MART_SOURCES = {
    "dim_customers": ("customers", "plans", "subscriptions", "payments"),
    "dim_plans": ("plans",),
    "dim_subscriptions": ("subscriptions",),
    "payment_facts": ("subscriptions", "payments"),
    "movement_facts": ("plans", "subscriptions", "subscription_events"),
    "mrr_by_month": ("plans", "subscriptions", "subscription_events"),
    "churn_by_tier": ("plans", "subscriptions", "subscription_events"),
}


@dataclass(frozen=True)
class Warehouse:
    """A directory of tables: `raw/`, `merged/` and `rejected/` per source, `marts/`, and `reports/` for run reports.

    If `raw_dir` is set, raw tables are read from that data directory or other warehouse instead.
    """

    spark: SparkSession
    location: str
    raw_dir: str | None = None

    @property
    def data_dir(self) -> str:
        """The directory that the warehouse reads its raw tables from."""
        return self.raw_dir or self.location

    def raw(self, source: str) -> PlainTable:
        return get_landing_table(self.spark, self.data_dir, source)

    def merged(self, source: str) -> Table:
        return Table(self.spark, f"{self.location}/merged/{source}")

    def rejected(self, source: str) -> Table:
        return Table(self.spark, f"{self.location}/rejected/{source}")

    def mart(self, name: str) -> PlainTable:
        return PlainTable(self.spark, f"{self.location}/marts/{name}")

    def report(self, name: str) -> Table:
        return Table(self.spark, f"{self.location}/reports/{name}")

    def read_raw(self, source: str) -> DataFrame:
        return read_raw(self.spark, self.data_dir, source)

    def source_state(self, source: str) -> str:
        """Return a raw table's current fingerprint. A merged table seeded from it stores this as `started_from`."""
        return str(
            self.raw(source).version()
            or StoragePath(self.spark, get_raw_path(self.data_dir, source)).stamp()
        )

    def raw_state(self, mart: str) -> str:
        """Return a fingerprint of a mart's raw and merged sources. The built mart stores this as `built_from`."""
        sources = MART_SOURCES.get(mart, SOURCE_COLUMNS)
        return " ".join(
            f"{self.source_state(source)}+{self.merged(source).version()}"
            for source in sources
        )

    def current_merge(self, source: str) -> DataFrame | None:
        """Read the source's merged table, or return None if it is missing or superseded by a full load."""
        table = self.merged(source)
        return (
            table.read()
            if table.notes().get("started_from") == self.source_state(source)
            else None
        )

    def merged_since(
        self, mart: str, version: int | None = None
    ) -> dict[str, TableIncrement] | None:
        """Return the rows merged into each source since the mart, or an earlier `version` of it, was built.

        Return None if these would not cover all changes: a source was fully reloaded, or the mart's lineage is unknown.
        """
        built_from = self.mart(mart).notes(version).get("built_from")
        sources = MART_SOURCES.get(mart, SOURCE_COLUMNS)
        recorded_states = (built_from or "").split()
        if len(recorded_states) != len(sources):
            return None
        increments = {}
        for source, recorded_state in zip(sources, recorded_states, strict=True):
            raw_fingerprint, _, merged_version = recorded_state.rpartition("+")
            if raw_fingerprint != self.source_state(source):
                return None
            table = self.merged(source)
            base_version = int(merged_version)
            if base_version > table.version():
                return None
            if table.notes().get("started_from") == raw_fingerprint:
                # If the merged table was seeded after the build, skip its initial rows: the mart already has them.
                while table.notes(base_version).get("started_from") != raw_fingerprint:
                    base_version += 1
                if increment := table.additions(base_version):
                    increments[source] = increment
        return increments

    def current_mart(self, name: str) -> DataFrame | None:
        """Read the stored mart, or return None if it is missing or stale."""
        return self.mart(name).read() if self.is_current(name) else None

    def is_current(self, mart: str) -> bool:
        """Return whether the mart exists and none of its sources has been loaded or merged since it was built."""
        built_from = self.mart(mart).notes().get("built_from")
        return built_from is not None and built_from == self.raw_state(mart)

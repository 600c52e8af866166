"""Versioned working tables with atomic appends and upserts.

Overwriting a Parquet directory deletes it first, so readers see partial data and an interrupted job loses
the table. A `Table` only ever adds files: Spark writes a new directory (a "part") under `data/`, and a small
file under `commits/` then lists the parts that make up the table. The same commit stores the table properties
(`notes`), such as the exports applied so far, so data and job progress stay consistent after a failure.

A table supports one writer at a time and any number of readers.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Any, NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, pmod, rank, xxhash64
from pyspark.sql.types import StructType

from subtally.operators.frames import (
    Precedence,
    precedence_sort_order,
    create_small_df,
    union_all,
)
from subtally.operators.joins import split_by_keys
from subtally.sources.paths import StoragePath

MAX_PARTS = 12

# A large compacted part of an upserted table is hash-partitioned by key into buckets of about this size.
BUCKET_BYTES = 256 * 1024 * 1024
MAX_BUCKETS = 4_096

TableProperties = Mapping[str, Any]


class TableIncrement(NamedTuple):
    """A table's rows as of an `earlier` version, and those `added` since. Both may include superseded rows."""

    earlier: DataFrame
    added: DataFrame


@dataclass(frozen=True)
class _Commit:
    """Metadata for one table version. `parts` maps its data directories, oldest first, to their size in bytes.

    `buckets` maps each bucketed part to its bucket count, which is a power of two.
    """

    version: int = 0
    schema: dict = field(default_factory=dict)
    parts: dict[str, int] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)
    key: str | None = None
    precedence: dict[str, str] = field(default_factory=dict)
    buckets: dict[str, int] = field(default_factory=dict)


class Table:
    """A stored table at `location` that can be replaced, appended to or upserted into atomically."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")
        self._known = _Commit()

    def version(self) -> int:
        """Return the current version, which is the number of commits so far."""
        return self._latest().version

    def exists(self) -> bool:
        return self.version() > 0

    def has_data(self) -> bool:
        """Return whether any batch has been written, even an empty one."""
        return bool(self._latest().parts)

    def notes(self, version: int | None = None) -> dict[str, Any]:
        """Return the table properties set since the last overwrite, as of the latest or the given version."""
        return dict(
            (self._latest() if version is None else self._commit(version)).notes
        )

    def read(self) -> DataFrame:
        """Read a snapshot of the current version. Later writes do not affect the returned DataFrame.

        Only rows with upserted keys are shuffled to resolve their versions; all other rows are just scanned.
        """
        commit = self._written()
        df = self._scan(commit, list(commit.parts))
        if commit.key is None or len(commit.parts) == 1:
            return df.drop("_part")
        updates = df.filter(col("_part") > 0)
        candidates, unchanged = split_by_keys(
            df.filter(col("_part") == 0), updates.select(commit.key)
        )
        return unchanged.drop("_part").unionByName(
            _resolve_row_versions(candidates.unionByName(updates), commit)
        )

    def read_keys(self, keys: DataFrame) -> DataFrame:
        """Read the rows matching a single-column DataFrame of upsert keys, scanning only their buckets."""
        commit = self._written()
        key_buckets = keys.select(_bucket(*keys.columns, MAX_BUCKETS)).distinct()
        bucket_ids = (
            [bucket for (bucket,) in key_buckets.collect()] if commit.buckets else None
        )
        row_versions, _ = split_by_keys(
            self._scan(commit, list(commit.parts), bucket_ids), keys
        )
        return _resolve_row_versions(
            row_versions.join(keys.distinct(), keys.columns, "left_semi"), commit
        )

    def additions(self, version: int) -> TableIncrement | None:
        """Return the increment written after `version`, if any. It includes older rows compacted with new ones."""
        base_commit = self._commit(version)
        latest_commit = self._written()
        new_parts = [
            name for name in latest_commit.parts if name not in base_commit.parts
        ]
        return (
            TableIncrement(
                self._scan(base_commit, list(base_commit.parts)),
                self._scan(latest_commit, new_parts),
            )
            if new_parts
            else None
        )

    def create(self, schema: StructType) -> "Table":
        """Create an empty table. The table must not exist yet."""
        self._publish(_Commit(1, schema.jsonValue()))
        return self

    def replace(self, rows: DataFrame, notes: TableProperties | None = None) -> "Table":
        """Overwrite the table's data with `rows` and its properties with `notes`."""
        self._publish(
            _Commit(
                self.version() + 1,
                rows.schema.jsonValue(),
                self._write(rows),
                dict(notes or {}),
            )
        )
        return self

    def note(self, notes: TableProperties) -> "Table":
        """Update table properties in a metadata-only commit."""
        latest = self._written()
        self._publish(
            replace(latest, version=latest.version + 1, notes={**latest.notes, **notes})
        )
        return self

    def append(self, rows: DataFrame, notes: TableProperties | None = None) -> "Table":
        """Append `rows`, creating the table if it does not exist."""
        return self._add(rows, notes or {}, None, {})

    def upsert(
        self,
        rows: DataFrame,
        key: str,
        notes: TableProperties | None = None,
        precedence: Precedence | None = None,
    ) -> "Table":
        """Replace all stored rows for each non-null `key` in `rows`, unless they rank higher by `precedence`.

        Upserts are merge-on-read: only `rows` are written and no existing data is read, so the cost is
        independent of table size. Row versions are resolved when the table is read or compacted.
        """
        return self._add(rows, notes or {}, key, dict(precedence or {}))

    def unreferenced_folders(self) -> list[str]:
        """List data directories of old versions and failed writes, for a retention policy to delete between writes."""
        active_parts = self._latest().parts
        return [
            self._folder(name)
            for name in self._path("data").children()
            if name not in active_parts
        ]

    def _add(
        self,
        rows: DataFrame,
        notes: TableProperties,
        key: str | None,
        precedence: dict[str, str],
    ) -> "Table":
        latest = self._latest()
        if (len(latest.parts) > 1 or latest.buckets) and (
            latest.key,
            latest.precedence,
        ) != (key, precedence):
            raise ValueError(
                f"{self.location} is merged on {latest.key} by {latest.precedence or 'recency'}"
            )
        schema = StructType.fromJson(latest.schema) if latest.version else rows.schema
        if dict(rows.dtypes) != {
            column.name: column.dataType.simpleString() for column in schema
        }:
            raise ValueError(
                f"{self.location} holds {schema.simpleString()}, not {rows.schema.simpleString()}"
            )
        parts = latest.parts | self._write(rows)
        notes = {**latest.notes, **notes}
        commit = _Commit(
            latest.version + 1,
            schema.jsonValue(),
            parts,
            notes,
            key,
            precedence,
            latest.buckets,
        )
        self._publish(self._folded(commit) if len(parts) > MAX_PARTS else commit)
        return self

    def _folded(self, commit: _Commit) -> _Commit:
        """Compact the newest parts, at least two. Older parts are included once newer ones reach their size."""
        names = list(commit.parts)
        sizes = list(commit.parts.values())
        start = next(
            (i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])),
            len(sizes) - 2,
        )
        retained_parts = {name: commit.parts[name] for name in names[:start]}
        compacted_df = _resolve_row_versions(self._scan(commit, names[start:]), commit)
        num_buckets = (
            min(1 << (sum(sizes[start:]) // BUCKET_BYTES).bit_length(), MAX_BUCKETS)
            if commit.key
            else 1
        )
        bucket_counts = {
            name: count
            for name, count in commit.buckets.items()
            if name in retained_parts
        }
        if num_buckets == 1:
            return replace(
                commit,
                parts=retained_parts | self._write(compacted_df.hint("rebalance")),
                buckets=bucket_counts,
            )
        bucketed_df = compacted_df.withColumn(
            "_bucket", _bucket(commit.key, num_buckets)
        ).hint("rebalance", "_bucket")
        new_part = self._write(bucketed_df, "_bucket")
        return replace(
            commit,
            parts=retained_parts | new_part,
            buckets=bucket_counts | dict.fromkeys(new_part, num_buckets),
        )

    def _scan(
        self,
        commit: _Commit,
        parts: Sequence[str],
        bucket_ids: Sequence[int] | None = None,
    ) -> DataFrame:
        """Read and union `parts`, adding each part's index in the list as `_part`.

        `bucket_ids` are computed modulo `MAX_BUCKETS`. If given, all other buckets are pruned from bucketed parts.
        """
        schema = StructType.fromJson(commit.schema)

        def scan_part(name: str) -> DataFrame:
            df = self.spark.read.schema(schema).parquet(self._folder(name))
            if bucket_ids is not None and "_bucket" in df.columns:
                df = df.filter(
                    col("_bucket").isin(
                        {bucket % commit.buckets[name] for bucket in bucket_ids}
                    )
                )
            return df.drop("_bucket")

        part_dfs = [scan_part(name) for name in parts] or [
            create_small_df(self.spark, [], schema.toDDL())
        ]
        return union_all(
            df.withColumn("_part", lit(index)) for index, df in enumerate(part_dfs)
        )

    def _write(self, rows: DataFrame, *partition_by: str) -> dict[str, int]:
        name = uuid4().hex
        rows.write.partitionBy(*partition_by).parquet(self._folder(name))
        return {name: self._path(f"data/{name}").size()}

    def _publish(self, commit: _Commit) -> None:
        staging_file = self._path(f"commits/_draft-{uuid4().hex}")
        staging_file.write_new_text(json.dumps(asdict(commit)))
        staging_file.move_to(self._commit_file(commit.version))
        self._known = commit

    def _latest(self) -> _Commit:
        """Find the latest commit. Versions are contiguous, so an exponential search avoids listing the commit log."""
        version, stride = self._known.version, 1
        while stride:
            if self._commit_file(version + stride).exists():
                version, stride = version + stride, stride * 2
            else:
                stride //= 2
        if version != self._known.version:
            self._known = self._commit(version)
        return self._known

    def _commit(self, version: int) -> _Commit:
        return (
            _Commit(**json.loads(self._commit_file(version).read_text()))
            if version
            else _Commit()
        )

    def _written(self) -> _Commit:
        if not self.exists():
            raise FileNotFoundError(f"no table has been written to {self.location}")
        return self._known

    def _folder(self, part: str) -> str:
        return f"{self.location}/data/{part}"

    def _commit_file(self, version: int) -> StoragePath:
        return self._path(f"commits/{version:010d}.json")

    def _path(self, relative_path: str) -> StoragePath:
        return StoragePath(self.spark, f"{self.location}/{relative_path}")


def _bucket(key: str, buckets: int) -> Column:
    return pmod(xxhash64(key), lit(buckets)).cast("int")


def _resolve_row_versions(df: DataFrame, commit: _Commit) -> DataFrame:
    """Keep each key's top-ranked rows, by precedence and then newest part. Keep all rows if there is no key."""
    if commit.key is not None:
        window = Window.partitionBy(commit.key).orderBy(
            *precedence_sort_order(commit.precedence), desc("_part")
        )
        df = df.withColumn("_rank", rank().over(window)).filter(col("_rank") == 1)
    return df.drop("_part", "_rank")

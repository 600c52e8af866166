"""Tables stored as plain Parquet directories at a stable path, so that any tool can read them.

Overwriting a directory deletes it first, so readers see partial data and an interrupted job loses the table. Each new
version is therefore written to a staging directory and renamed into place once complete. The previous version is
retained under `_history/<name>/` in the same parent directory.
"""

import json
from collections.abc import Mapping, Sequence
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from subtally.operators.frames import create_small_df
from subtally.sources.partitioned import write_partitioned
from subtally.sources.paths import StoragePath

# Parquet readers ignore files whose names begin with an underscore.
_METADATA_FILE = "_table.json"


class PlainTable:
    """A Parquet table at `location` that supports only full overwrites, by one writer at a time.

    A query that is running while the table is replaced fails rather than mixing two versions.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")
        parent, _, name = self.location.rpartition("/")
        self._history = f"{parent or '.'}/_history/{name}"

    def folder(self) -> str | None:
        """Return the current data directory, if any: `location`, unless a writer is between its last two renames."""
        candidates = (self.location, f"{self._history}/next")
        return next(
            (
                path
                for path in candidates
                if self._path(f"{path}/{_METADATA_FILE}").exists()
            ),
            None,
        )

    def exists(self) -> bool:
        return self.folder() is not None

    def version(self) -> int:
        """Return the current version number, or 0 if the table has never been written."""
        return self._description(self.folder()).get("version", 0)

    def notes(self, version: int | None = None) -> dict[str, Any]:
        """Return the table properties of the current version or of a retained earlier one."""
        return self._description(self._folder_of(version)).get("notes", {})

    def read(self, version: int | None = None) -> DataFrame:
        """Read the current version or a retained earlier one."""
        path = self._folder_of(version)
        if path is None:
            raise FileNotFoundError(f"no table has been written to {self.location}")
        schema = StructType.fromJson(self._description(path)["schema"])
        return self.spark.read.schema(schema).parquet(path).select(schema.names)

    def replace(
        self,
        df: DataFrame,
        notes: Mapping[str, Any] | None = None,
        partition_by: Sequence[str] = (),
        regroup: bool = True,
    ) -> "PlainTable":
        """Overwrite the table with `df`, writing evenly sized files to each `partition_by` partition.

        With `regroup=False`, the rebalance shuffle is skipped and each task writes its own file per partition.
        """
        staging_dir = self.draft_folder()
        if partition_by:
            write_partitioned(
                df.hint("rebalance", *partition_by) if regroup else df,
                staging_dir,
                partition_by,
            )
        else:
            df.write.parquet(staging_dir)
        return self.adopt(staging_dir, df.schema, notes)

    def draft_folder(self) -> str:
        """Return a unique staging path that can be renamed to the table location."""
        return f"{self._history}/draft-{uuid4().hex}"

    def adopt(
        self,
        staging_dir: str,
        schema: StructType,
        notes: Mapping[str, Any] | None = None,
    ) -> "PlainTable":
        """Publish the Parquet files in `staging_dir` as the new version of the table."""
        if all(name.startswith("_") for name in self._path(staging_dir).children()):
            # Other tools need at least one file to infer the schema.
            create_small_df(self.spark, [], schema.toDDL()).write.mode(
                "append"
            ).parquet(staging_dir)
        metadata = {
            "version": self.version() + 1,
            "schema": schema.jsonValue(),
            "notes": dict(notes or {}),
        }
        self._path(f"{staging_dir}/{_METADATA_FILE}").write_new_text(
            json.dumps(metadata)
        )
        self._publish(staging_dir)
        return self

    def settle(self) -> None:
        """Complete a pending overwrite, including one that was interrupted between renames."""
        table_path = self._path(self.location)
        pending_path = self._path(f"{self._history}/next")
        if pending_path.exists():
            if table_path.exists():
                table_path.move_to(self._path(f"{self._history}/v{self.version()}"))
            pending_path.move_to(table_path)
            # The session caches file listings for catalog tables, and any of them may point to this location.
            self.spark._jsparkSession.sessionState().catalog().invalidateAllCachedTables()

    def _publish(self, staging_dir: str) -> None:
        if self._path(self.location).exists() and self.folder() != self.location:
            raise FileExistsError(f"{self.location} holds something other than a table")
        if (
            self.folder() == self.location
            and self._path(f"{self._history}/next").exists()
        ):
            # Move aside the pending version of an interrupted write. It was never visible to readers.
            self._path(f"{self._history}/next").move_to(self._path(self.draft_folder()))
        self.settle()
        self._path(staging_dir).move_to(self._path(f"{self._history}/next"))
        self.settle()

    def _folder_of(self, version: int | None) -> str | None:
        return (
            self.folder()
            if version is None or version == self.version()
            else f"{self._history}/v{version}"
        )

    def _description(self, path: str | None) -> dict[str, Any]:
        return (
            json.loads(self._path(f"{path}/{_METADATA_FILE}").read_text())
            if path
            else {}
        )

    def _path(self, location: str) -> StoragePath:
        return StoragePath(self.spark, location)

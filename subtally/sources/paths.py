"""File utilities for any file system that Spark can read."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros, xxhash64


class StoragePath:
    """A file or folder accessed through the session's Hadoop configuration. Provides no delete operations."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._path.toString()

    @property
    def name(self) -> str:
        return self._path.getName()

    @property
    def absolute(self) -> str:
        """The fully qualified path, independent of the working directory."""
        return self._files.makeQualified(self._path).toString()

    @property
    def uri(self) -> str:
        """The full URI, including the scheme, for use with other file libraries."""
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    def sibling(self, name: str) -> "StoragePath":
        return StoragePath(
            self._spark,
            f"{self._files.makeQualified(self._path).getParent().toString()}/{name}",
        )

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def matches_any(self) -> bool:
        """Return whether this path has any matches when treated as a glob pattern."""
        return bool(self._files.globStatus(self._path))

    def children(self) -> list[str]:
        """Return the sorted entry names in this folder, or an empty list if it does not exist."""
        entries = self._files.listStatus(self._path) if self.exists() else []
        return sorted(entry.getPath().getName() for entry in entries)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        return self._files.getContentSummary(self._path).getLength()

    def stamp(self) -> str:
        """Return a token that changes when this file is rewritten or this folder gains or loses a file; empty if missing."""
        return (
            f"{self.size()}@{self._files.getFileStatus(self._path).getModificationTime()}"
            if self.exists()
            else ""
        )

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_new_text(self, text: str) -> None:
        """Write `text` to a new file. Fails if the file already exists."""
        stream = self._files.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def move_to(self, target: "StoragePath") -> None:
        """Rename this path to `target`, which must not already exist."""
        if target.exists() or not self._files.rename(self._path, target._path):
            raise FileExistsError(f"cannot move {self} to {target}")


def file_fingerprint() -> Column:
    """Return a hash of the row's source file metadata, which changes whenever that file is rewritten."""
    return xxhash64(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time"
    )


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Return (file_name, modified, fingerprint) for each file Spark would read at `path`. Reads metadata only."""
    return spark.read.load(path, "binaryFile").select(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_modification_time").alias("modified"),
        file_fingerprint().alias("fingerprint"),
    )


def modified_since_oldest(files: DataFrame) -> Column:
    """Return a scan predicate that prunes files modified before the oldest entry in `files`."""
    min_modified_micros = files.agg(unix_micros(F.min("modified"))).first()[0]
    return col("_metadata.file_modification_time") >= timestamp_micros(
        lit(min_modified_micros).cast("long")
    )

"""Write Parquet to a small number of partitions without sorting the rows first."""

from collections import Counter
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

# A task that writes to more partitions than this falls back to sorting its remaining rows.
MAX_OPEN_FILES = 64

_MAX_WRITERS_CONF_KEY = "spark.sql.maxConcurrentOutputFileWriters"
_lock = Lock()
_active_writes: Counter[SparkSession] = Counter()


def write_partitioned(df: DataFrame, folder: str, partition_by: Sequence[str]) -> None:
    """Write Parquet with one open file per task and partition. The default sort would buffer or spill all rows."""
    with _enable_concurrent_writers(df.sparkSession):
        df.write.partitionBy(*partition_by).parquet(folder, compression="zstd")


@contextmanager
def _enable_concurrent_writers(spark: SparkSession) -> Iterator[None]:
    """Enable concurrent writers, a session-only config, while any such write is active. Preserves a caller-set value."""
    with _lock:
        owns_conf = (
            spark in _active_writes
            or spark.conf.get(_MAX_WRITERS_CONF_KEY, None) is None
        )
        if owns_conf:
            spark.conf.set(_MAX_WRITERS_CONF_KEY, MAX_OPEN_FILES)
            _active_writes[spark] += 1
    try:
        yield
    finally:
        if owns_conf:
            with _lock:
                _active_writes[spark] -= 1
                if not _active_writes[spark]:
                    del _active_writes[spark]
                    spark.conf.unset(_MAX_WRITERS_CONF_KEY)

"""Scratch storage that is shared by all executors and survives executor loss."""

import atexit
import shutil
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count_if, expr

CHECKPOINT_DIR_CONF_KEY = "spark.checkpoint.dir"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the session's shared checkpoint directory.

    Paths are grouped in one directory per application ID, which can be deleted once the application has ended.
    Only a local session with no checkpoint directory falls back to a temporary directory, which is deleted at exit.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_CONF_KEY, None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_CONF_KEY} to a folder that all executors share"
            )
        temp_dir = tempfile.mkdtemp(prefix="subtally-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        sc.setCheckpointDir(temp_dir)
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/{sc.applicationId}/{prefix}-{uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage by writing it to scratch storage.

    Unlike `checkpoint()`, Parquet gives the optimizer accurate size statistics and supports column pruning.
    """
    return _written(rows, new_scratch_path(rows.sparkSession, "pinned"))


def materialize_with_check(rows: DataFrame, condition: str) -> tuple[DataFrame, bool]:
    """Return the materialized DataFrame and whether any row matches the SQL condition, computed in the same job."""
    observation = Observation()
    return (
        materialize(rows.observe(observation, count_if(expr(condition)).alias("rows"))),
        observation.get["rows"] > 0,
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a scoped `materialize` for a job's intermediate results. Their directory is deleted after the block."""
    scratch_dir = new_scratch_path(spark, "passes")
    try:
        yield lambda rows: _written(rows, f"{scratch_dir}/{uuid4().hex}")
    finally:
        path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(scratch_dir)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache a DataFrame for the duration of the block. Lost partitions are recomputed."""
    rows.persist()
    try:
        rows.count()
        yield rows.select("*")
    finally:
        rows.unpersist()


def _written(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)

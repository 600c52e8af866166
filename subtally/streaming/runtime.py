"""File stream sources and exactly-once micro-batch sinks.

Spark replays the last batch after a restart. Each table records the batch ID in the same commit as the
batch's data, so writes are idempotent: a replayed batch is detected and skipped.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable
from contextlib import nullcontext
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery

from subtally.operators.frames import Precedence, create_small_df
from subtally.sources.raw import raw_schema
from subtally.sources.scratch import cached
from subtally.sources.tables import Table

Transform = Callable[[DataFrame], DataFrame]

_LAST_BATCH_KEY = "last_batch"


def read_raw_stream(
    spark: SparkSession, location: str, source: str, max_batch_bytes: int = 2**32
) -> DataFrame:
    """Stream a raw source's Parquet files from `location`, splitting any backlog into size-limited batches.

    `maxFileAge` is raised because by default Spark ignores files more than a week older than the newest one.
    """
    reader = spark.readStream.schema(raw_schema(source))
    return reader.options(
        maxBytesPerTrigger=max_batch_bytes, maxFileAge="36500d"
    ).parquet(location)


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the first batch that contains it, however late its duplicates arrive.

    `dropDuplicates` would shuffle every copy of a row to one task, whereas an aggregation combines them map-side.
    A row is new if its earliest and latest batch timestamps are equal.
    """
    return (
        stream_df.withColumn("_batch_time", current_timestamp())
        .groupBy(*stream_df.columns)
        .agg((F.min("_batch_time") == F.max("_batch_time")).alias("_is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )


@dataclass(frozen=True)
class Sink(ABC):
    """Base class for writing micro-batches to a table."""

    table: Table

    @abstractmethod
    def write(self, df: DataFrame, notes: dict[str, int]) -> None: ...


@dataclass(frozen=True)
class AppendSink(Sink):
    """Appends the incoming rows that match `where`."""

    where: Column

    def write(self, df: DataFrame, notes: dict[str, int]) -> None:
        self.table.append(df.filter(self.where), notes)


@dataclass(frozen=True)
class AggregateSink(Sink):
    """Overwrites a small aggregate table with the result of applying `merge` to its existing and incoming rows."""

    merge: Transform

    def write(self, df: DataFrame, notes: dict[str, int]) -> None:
        self.table.replace(self.merge(self.table.read().unionByName(df)), notes)


@dataclass(frozen=True)
class UpsertSink(Sink):
    """Upserts incoming rows by `key`.

    Incoming rows replace existing ones, subject to `precedence` if set, without reading the table. If `merge`
    is set, they are instead combined with the existing rows for the same keys.
    """

    key: str
    precedence: Precedence | None = None
    merge: Transform | None = None

    def write(self, df: DataFrame, notes: dict[str, int]) -> None:
        if not (self.merge and self.table.has_data()):
            self.table.upsert(
                self.merge(df) if self.merge else df, self.key, notes, self.precedence
            )
            return
        with cached(df) as updates_df:
            combined_df = self.table.read_keys(updates_df.select(self.key)).unionByName(
                updates_df
            )
            self.table.upsert(self.merge(combined_df), self.key, notes, self.precedence)


def start_stream(
    stream_df: DataFrame, transform: Transform, *sinks: Sink, every: str | None = None
) -> StreamingQuery:
    """Apply `transform` to each micro-batch and write it to the sinks, checkpointing under the first sink's table.

    `every` is the trigger interval, such as '5 minutes'. Without it, the query processes available data and stops.
    Every evaluation of a stateful stream's batch updates its state. Each sink evaluates the batch once, so it is
    cached when there are multiple sinks.
    """
    if missing_tables := [sink.table for sink in sinks if not sink.table.exists()]:
        schema = transform(
            create_small_df(stream_df.sparkSession, [], stream_df.schema.toDDL())
        ).schema
        for table in missing_tables:
            table.create(schema)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        pending_sinks = [
            sink
            for sink in sinks
            if batch_id > sink.table.notes().get(_LAST_BATCH_KEY, -1)
        ]
        if not pending_sinks:
            # Spark commits a batch's state only when its rows are consumed, so a replay must still be evaluated.
            batch_df.write.format("noop").mode("append").save()
            return
        with cached(batch_df) if len(sinks) > 1 else nullcontext(batch_df) as input_df:
            output_df = transform(input_df)
            for sink in pending_sinks:
                sink.write(output_df, {_LAST_BATCH_KEY: batch_id})

    return (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", f"{sinks[0].table.location}/progress")
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
        .start()
    )

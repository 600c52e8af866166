"""Split documents into shards of near-equal byte size using histogram sort.

Documents are ordered by a hash key. Each pass counts the exact bytes below a list of probe keys, reading only keys
and sizes, and adds probes wherever a boundary is still too far from its target. Once all boundaries have converged, the
documents are shuffled once. See Solomonik and Kale, "Highly Scalable Parallel Sorting" (2010).
"""

import math
from bisect import bisect_right
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    floor,
    get,
    lit,
    octet_length,
    row_number,
    shiftleft,
    shiftrightunsigned,
    split,
    struct,
    when,
    xxhash64,
)

from subtally.operators.frames import collect_summary, get_shuffle_partitions
from subtally.sources.scratch import materialize

# A key is a text hash followed by an id hash, so identical texts sort together but can still be split.
_TEXT_BITS, _ID_BITS = 36, 26
_PROBES_PER_BOUNDARY = 32
MAX_PARTITIONS = 16_384


@dataclass(frozen=True, order=True)
class _Boundary:
    """A split key, with the cumulative byte size and row count below it."""

    key: int
    size: int
    rows: int


@dataclass(frozen=True)
class _HistogramBin:
    """The documents between two adjacent probes, represented by their tightest enclosing boundaries."""

    start: _Boundary
    end: _Boundary

    @property
    def holds_one_text(self) -> bool:
        return self.start.key >> _ID_BITS == (self.end.key - 1) >> _ID_BITS

    def probes(self) -> range:
        """Return evenly spaced keys inside the bin. They fall between distinct texts unless the bin has only one."""
        unit = 1 if self.holds_one_text else 1 << _ID_BITS
        step = unit * math.ceil(
            (self.end.key - self.start.key) / unit / _PROBES_PER_BOUNDARY
        )
        return range(self.start.key // unit * unit + step, self.end.key, step)


def shard_by_bytes(docs: DataFrame, shards: int, tolerance: float = 0.001) -> DataFrame:
    """Add `size`, `shard` and `slot` to `docs` (doc_id, text), replacing any existing columns with those names.

    `size` is the text's UTF-8 byte length plus 1, or 1 for a null text. `slot` numbers a shard's rows consecutively
    from 0. Each shard boundary deviates from its target by at most `tolerance` times the shard size or half the largest
    document, whichever is greater. Identical texts share a shard unless that would violate this bound. Null ids are
    treated like any other id. Duplicate rows are all kept in one shard, regardless of their total size. The result does
    not depend on the input partitioning.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    size = coalesce(octet_length("text"), lit(0)).cast("long") + 1
    key_prefix = shiftleft(
        shiftrightunsigned(xxhash64("text"), 64 - _TEXT_BITS), _ID_BITS
    )
    key = key_prefix + shiftrightunsigned(xxhash64("doc_id"), 64 - _ID_BITS)

    # Split each shard into partitions, one per task, so that no task has to sort a whole shard.
    partitions_per_shard = math.ceil(
        min(get_shuffle_partitions(docs.sparkSession), MAX_PARTITIONS) / shards
    )
    bounds = _find_boundaries(
        materialize(docs.select(key.alias("key"), size.alias("size"))),
        shards,
        partitions_per_shard,
        tolerance,
    )
    slot_offsets = [
        bound.rows - bounds[i - i % partitions_per_shard].rows
        for i, bound in enumerate(bounds)
    ]

    keyed = docs.drop("size", "shard", "slot").select(
        struct("*").alias("row"), key.alias("key"), size.alias("size")
    )
    assigned = keyed.withColumn(
        "piece", _find_floor_index([bound.key for bound in bounds], col("key"))
    )
    position = (
        row_number().over(Window.partitionBy("piece").orderBy("key", "row.doc_id")) - 1
    )
    return assigned.repartitionById(len(bounds), "piece").select(
        "row.*",
        "size",
        floor(col("piece") / partitions_per_shard).cast("int").alias("shard"),
        (get(_long_array_literal(slot_offsets), col("piece")) + position).alias("slot"),
    )


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write the result of `shard_by_bytes` to a new directory, partitioned as `shard=<n>/` with files sorted by slot."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )


def _find_boundaries(
    keys: DataFrame, shards: int, partitions_per_shard: int, tolerance: float
) -> list[_Boundary]:
    """Find each partition's lower boundary. Those inside a shard only balance tasks, so they can be approximate."""
    total_size, max_size = keys.agg(F.sum("size"), F.max("size")).first()
    n_partitions = shards * partitions_per_shard if total_size else 1
    bounds = {0: _Boundary(0, 0, 0)}
    step = (1 << _TEXT_BITS) // (n_partitions * _PROBES_PER_BOUNDARY) << _ID_BITS
    probes = set(range(0, 1 << (_TEXT_BITS + _ID_BITS), step))
    while len(bounds) < n_partitions:
        bins = _build_histogram(keys, sorted(probes))
        probes = {0}
        for partition in set(range(n_partitions)) - bounds.keys():
            target = total_size * partition // n_partitions
            target_bin = bins[
                bisect_right(bins, target, key=lambda b: b.start.size) - 1
            ]
            nearest = min(
                target_bin.start,
                target_bin.end,
                key=lambda bound: abs(bound.size - target),
            )
            max_error = (
                total_size / n_partitions / 4
                if partition % partitions_per_shard
                else tolerance * total_size / shards
            )
            if target_bin.holds_one_text:
                max_error = max(max_error, max_size / 2)
            if abs(nearest.size - target) <= max_error or not target_bin.probes():
                bounds[partition] = nearest
            else:
                probes.update(
                    target_bin.probes(), (target_bin.start.key, target_bin.end.key)
                )
    return _clamp_and_sort_boundaries(bounds, partitions_per_shard)


def _clamp_and_sort_boundaries(
    bounds: dict[int, _Boundary], partitions_per_shard: int
) -> list[_Boundary]:
    """Return the boundaries in key order, clamping each approximate inner boundary to its shard's range."""
    shard_starts = sorted(
        bounds[partition] for partition in range(0, len(bounds), partitions_per_shard)
    )
    sorted_bounds = []
    for shard, (start, end) in enumerate(
        zip(shard_starts, [*shard_starts[1:], max(bounds.values())], strict=True)
    ):
        inner_bounds = (
            bounds.get(shard * partitions_per_shard + i, start)
            for i in range(1, partitions_per_shard)
        )
        sorted_bounds += [
            start,
            *sorted(min(max(bound, start), end) for bound in inner_bounds),
        ]
    return sorted_bounds


def _build_histogram(keys: DataFrame, probes: Sequence[int]) -> list[_HistogramBin]:
    """Return the non-empty bins between the sorted probes, in key order."""
    bin_stats = keys.groupBy(_find_floor_index(probes, col("key")).alias("bin")).agg(
        F.min("key"), F.max("key"), F.sum("size"), count("*")
    )
    bins, prev_end = [], _Boundary(0, 0, 0)
    for _, min_key, max_key, size, n_rows in sorted(
        collect_summary(bin_stats, len(probes))
    ):
        bins.append(
            _HistogramBin(
                _Boundary(min_key, prev_end.size, prev_end.rows),
                _Boundary(max_key + 1, prev_end.size + size, prev_end.rows + n_rows),
            )
        )
        prev_end = bins[-1].end
    return bins


def _find_floor_index(bounds: Sequence[int], key: Column) -> Column:
    """Binary-search the sorted bounds for the index of the last one that is at most `key`."""
    bounds_array = _long_array_literal(bounds)
    steps = lit([1 << bit for bit in reversed(range(len(bounds).bit_length()))])
    return aggregate(
        steps,
        lit(0),
        lambda idx, step: idx
        + when(get(bounds_array, idx + step) <= key, step).otherwise(0),
    )


def _long_array_literal(values: Sequence[int]) -> Column:
    """Build an array<long> literal whose values are sent to the JVM in a single call, regardless of length."""
    return split(lit(",".join(map(str, values))), ",").cast("array<long>")

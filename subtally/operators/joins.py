"""Joins between a large fact table and a dimension table with one row per key."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    struct,
    xxhash64,
)

from subtally.operators.frames import create_small_df
from subtally.sources.scratch import materialize

CATALOGUE_BROADCAST_BYTES = 16 * 1024 * 1024

# Hot keys are detected by sampling one in SAMPLING_FACTOR fact rows. Each is split into salt buckets of about
# ROWS_PER_SALT_BUCKET rows, or larger ones if capped at MAX_SALT_BUCKETS. Keys outside the top MAX_HOT_KEYS each
# hold under 0.1% of the rows; skew from those keys and from exact duplicates is left to adaptive query execution.
SAMPLING_FACTOR = 100
ROWS_PER_SALT_BUCKET = 1_000
MAX_SALT_BUCKETS = 4_096
MAX_HOT_KEYS = 1_000

# Maximum number of 64-bit words in the bitmap filter used when a key set is too large to broadcast.
BITMAP_WORDS = 1 << 22


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate without running a job. The estimate is very large if the size is unknown."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def can_broadcast(rows: DataFrame) -> bool:
    """Check whether the DataFrame's estimated size is within the session's broadcast threshold."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(rows) <= threshold


def materialize_dimension(dimension: DataFrame) -> DataFrame:
    """Materialize a derived dimension, unless already broadcastable, so `join_dimension` has a reliable size estimate.

    Estimates after filters, joins and aggregations are far too high. Writing out the dimension is cheap
    compared with an unnecessary shuffle of the fact table.
    """
    return dimension if can_broadcast(dimension) else materialize(dimension)


def join_catalogue(
    facts: DataFrame, catalogue: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join a small reference table that does not grow with data volume, such as the plans.

    Shuffling on a low-cardinality key would be heavily skewed, so a catalogue within `CATALOGUE_BROADCAST_BYTES`
    is broadcast regardless of the session's threshold. Otherwise Spark chooses the join strategy.
    """
    is_small = estimate_size_bytes(catalogue) <= CATALOGUE_BROADCAST_BYTES
    return facts.join(broadcast(catalogue) if is_small else catalogue, key, how)


class HotKeys:
    """Lazily detect and cache a source's hot keys, reading only the key column."""

    def __init__(self, source: DataFrame, key: str):
        self._source, self._key = source, key

    @cached_property
    def pieces(self) -> DataFrame:
        sample = self._source.select(self._key).sample(1 / SAMPLING_FACTOR, seed=0)
        hot_keys = _find_hot_keys(sample, col(self._key))
        return create_small_df(
            hot_keys.sparkSession, hot_keys.collect(), hot_keys.schema.toDDL()
        )


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    key: str | Sequence[str],
    how: str,
    *,
    spread_by: str,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join a fact table to a potentially large dimension, handling skewed join keys.

    If either side is below the session's broadcast threshold, the other is not shuffled. Otherwise fact rows
    with a hot key (including null) are salted by `spread_by`, a column that distinguishes them, and only those
    keys' dimension rows are replicated per salt bucket. The salt is a hash, so partitioning is deterministic
    across task retries. If `hot` is omitted, hot keys are detected from a hash-based sample of `facts`.

    `how` is 'inner', 'left', 'left_semi' or 'left_anti'.
    """
    join_keys = [key] if isinstance(key, str) else list(key)
    if can_broadcast(dimension):
        return facts.join(dimension, join_keys, how)
    if can_broadcast(facts):
        return facts.join(
            dimension.join(facts.select(join_keys), join_keys, "left_semi"),
            join_keys,
            how,
        )

    key_expr = col(key) if isinstance(key, str) else struct(*join_keys)
    sample = facts.filter(xxhash64(spread_by) % SAMPLING_FACTOR == 0)
    hot_keys = broadcast(hot.pieces if hot else _find_hot_keys(sample, key_expr))
    is_hot = key_expr.eqNullSafe(col("_hot_key"))
    num_buckets = coalesce("_pieces", lit(1))
    salted_facts = facts.join(hot_keys, is_hot, "left").select(
        *facts.columns, pmod(F.hash(spread_by), num_buckets).alias("_salt")
    )
    replicated_dimension = dimension.join(hot_keys, is_hot, "left").select(
        *dimension.columns, explode(sequence(lit(0), num_buckets - 1)).alias("_salt")
    )
    return salted_facts.join(replicated_dimension, [*join_keys, "_salt"], how).drop(
        "_salt"
    )


def split_by_keys(
    rows: DataFrame, keys: DataFrame, words: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into possible matches and definite non-matches on the columns of `keys`, without shuffling `rows`.

    A key set too large to broadcast is hashed into a bounded bitmap (a single-hash Bloom filter). The false
    positive rate is about 0.1% per 270,000 keys, and rows with the same key always go to the same output.
    Setting `words` below `BITMAP_WORDS` raises that rate by a factor of `BITMAP_WORDS / words`.
    """
    if can_broadcast(keys):
        matched, unmatched = (
            rows.join(keys, keys.columns, how) for how in ("left_semi", "left_anti")
        )
        return matched.select(rows.columns), unmatched.select(rows.columns)
    key_hash = xxhash64(*keys.columns)
    word_index = pmod(shiftright(key_hash, 6), lit(words or BITMAP_WORDS))
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap = broadcast(
        keys.groupBy(word_index.alias("_word")).agg(bit_or(bit_mask).alias("_bits"))
    )
    is_set = (word_index == col("_word")) & (bit_mask.bitwiseAND(col("_bits")) != 0)
    return rows.join(bitmap, is_set, "left_semi"), rows.join(
        bitmap, is_set, "left_anti"
    )


def _find_hot_keys(sample: DataFrame, key: Column) -> DataFrame:
    """Return up to `MAX_HOT_KEYS` of the most frequent keys, with the number of salt buckets for each."""
    num_buckets = ceil(count("*") * SAMPLING_FACTOR / ROWS_PER_SALT_BUCKET)
    return (
        sample.groupBy(key.alias("_hot_key"))
        .agg(num_buckets.alias("_pieces"))
        .filter(col("_pieces") > 1)
        .orderBy(desc("_pieces"), "_hot_key")
        .limit(MAX_HOT_KEYS)
        .withColumn("_pieces", least("_pieces", lit(MAX_SALT_BUCKETS)).cast("int"))
    )

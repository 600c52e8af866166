"""Helpers for filtering, sampling and adding columns to documents while avoiding shuffles of their text."""

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, shiftrightunsigned, xxhash64

from subtally.operators.frames import collect_summary, create_small_df
from subtally.operators.joins import BITMAP_WORDS, split_by_keys

BROADCAST_IDS = 2_000_000
# At one id per two bits, the bitmap still filters out 60% of the non-matching rows.
BITMAP_IDS = 32 * BITMAP_WORDS
MAX_CLASSES = 1_000


def with_fields(
    rows: DataFrame, struct: Column, field_names: Sequence[str]
) -> DataFrame:
    """Add the named fields of `struct` as columns, replacing any existing columns with the same names."""
    temp_col = f"_{uuid4().hex}"
    return (
        rows.withColumn(temp_col, struct)
        .withColumns({name: col(temp_col)[name] for name in field_names})
        .drop(temp_col)
    )


def document_key() -> Column:
    """Return a join key that distinguishes documents even when `doc_id` is null or duplicated."""
    return F.struct("doc_id", xxhash64("text").alias("text_hash"))


def filter_by_ids(
    docs: DataFrame, ids: DataFrame, how: str, key: Column | None = None
) -> DataFrame:
    """Keep ('left_semi') or remove ('left_anti') the rows whose `key` is in the materialized one-column table `ids`.

    The key defaults to the column of the same name. Up to `BROADCAST_IDS` ids are broadcast to avoid shuffling the
    text. Up to `BITMAP_IDS`, a fixed-size bitmap prefilters the rows, and only possible matches are shuffled for the
    exact join. Larger id sets use a regular join. All three strategies return the same rows.
    """
    key = col(ids.columns[0]) if key is None else key
    key_col, n_ids = f"_{uuid4().hex}", ids.count()
    lookup = ids.toDF(key_col)
    if n_ids <= BROADCAST_IDS:
        return docs.join(broadcast(lookup), key == col(key_col), how)
    if n_ids > BITMAP_IDS:
        return docs.join(lookup, key == col(key_col), how)

    # Cast the key, since equal values only have equal hashes if their types match.
    keyed = docs.select(
        F.struct("*").alias("row"),
        key.cast(lookup.schema[key_col].dataType).alias(key_col),
    )
    candidates, unmatched = split_by_keys(keyed, lookup)
    filtered = candidates.join(lookup, key_col, how).select("row.*")
    return filtered.union(unmatched.select("row.*")) if how == "left_anti" else filtered


def hash_fraction(*columns: Column | str) -> Column:
    """Hash the columns to a pseudo-random number in [0, 1) that is deterministic across task retries."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(1 << 53)


def sample_per_label(labels: DataFrame, limit: int) -> DataFrame:
    """Sample about `limit` distinct (doc_id, label) rows per label, capped in total at `limit` times the label count.

    `draw` is a row's expected rank in a random ordering of its label's rows, which avoids a per-label sort. Labels
    with fewer than `limit` rows are kept in full. Rows with nulls are dropped.
    """
    labels = labels.select("doc_id", "label").dropna()
    label_counts = collect_summary(labels.groupBy("label").count(), MAX_CLASSES)
    schema = f"label {dict(labels.dtypes)['label']}, size long"
    with_counts = labels.join(
        broadcast(create_small_df(labels.sparkSession, label_counts, schema)), "label"
    )
    ranked = with_counts.select(
        "doc_id", "label", (hash_fraction("doc_id") * col("size")).alias("draw")
    )
    return (
        ranked.filter(col("draw") < limit)
        .distinct()
        .orderBy("draw", "label")
        .limit(limit * len(label_counts))
    )

"""Approximate nearest neighbour search by inner product, using shifted Hilbert curves.

Candidates and queries are range-partitioned along each of several curves. A query is scored against the candidates
in a window around its position on each curve, and the per-window top-k results are merged. The required window size
depends on the data, so it is calibrated to cover the exact neighbours of a small sample of probe queries.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    length,
    lit,
    sequence,
    struct,
)

from subtally.llm.hilbert import ShiftedHilbertCurves
from subtally.llm.rows import hash_fraction
from subtally.llm.tasks import (
    Rows,
    batch_by_weight,
    map_partitions_to_rows,
    map_partitions_to_batches,
)
from subtally.operators.frames import deduplicate_by_key, create_small_df
from subtally.operators.joins import join_dimension
from subtally.operators.ordered import running_sum, with_sliced_window_measures
from subtally.sources.scratch import materialize

RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"
_SHORTLIST_SCHEMA = "query_id long, found binary"
_NEIGHBOUR_DTYPE = np.dtype([("vec_id", "<i8"), ("score", "<f8")])
_QUERIES_PER_MATMUL = 256


@dataclass(frozen=True)
class SearchResult:
    """The `neighbours` found, the window's half-width in rows, and the recall measured on the probe queries."""

    neighbours: DataFrame
    window: int
    recall: float


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    n_curves: int = 8,
    target_recall: float = 0.95,
    block_rows: int = 2_048,
    fit_rows: int = 4_096,
    probe_queries: int = 200,
) -> SearchResult:
    """Search `vectors` for the `k` largest inner products with each of `queries`; both are (vec_id, embedding).

    Neighbours are returned as (query_id, rank, vec_id, score). Ties are broken by the smaller id, the query's own id
    is excluded, and all candidates are returned if there are fewer than `k`. Scores are exact, in double precision.
    The projections are fitted on `fit_rows` sampled candidates and the window on `probe_queries` sampled queries, but
    every row is indexed and searched. A task compares at most `block_rows` candidates with as many queries at a time.

    Rows with a null id are dropped, as are vectors that are null, all zero, or have null or non-finite components.
    Rows are deduplicated by id. Shorter vectors are zero-padded to the length of the longest.
    """
    candidate_df, query_df = materialize(_prepare_vectors(vectors)), materialize(
        _prepare_vectors(queries)
    )
    aggs = [count("*"), F.max(length("vector")), F.max("norm")]
    (n_candidates, max_bytes, max_norm), (n_queries, max_query_bytes, _) = (
        df.agg(*aggs).first() for df in (candidate_df, query_df)
    )
    if not n_candidates or not n_queries:
        return SearchResult(
            create_small_df(vectors.sparkSession, [], RESULT_SCHEMA), 0, 1.0
        )
    dim = max(max_bytes, max_query_bytes) // 8
    candidate_df, query_df = candidate_df.drop("norm"), query_df.drop("norm")

    curves = ShiftedHilbertCurves(
        _unpack_vectors(_sample_vectors(candidate_df, n_candidates, fit_rows), dim)[1],
        max_norm,
        n_curves,
    )
    positions = materialize(
        _compute_curve_positions(candidate_df, query_df, curves, dim)
    )
    ground_truth = _find_exact_neighbours(
        candidate_df,
        _sample_vectors(query_df, n_queries, probe_queries),
        k,
        dim,
        block_rows,
    )
    gaps = _compute_required_windows(materialize(ground_truth), positions)
    window = max(
        int(np.quantile(gaps, target_recall, method="higher")) if len(gaps) else 0,
        2 * k + 2,
    )

    tiles = _build_tiles(
        candidate_df, query_df, positions, window, n_candidates, block_rows
    )
    neighbours = _merged(_search_tiles(tiles, k, dim), k)
    return SearchResult(
        neighbours, window, float(np.mean(gaps <= window)) if len(gaps) else 1.0
    )


def _prepare_vectors(df: DataFrame) -> DataFrame:
    """Return the valid, deduplicated vectors as (vec_id, vector, norm), with each vector packed as doubles."""

    def pack_partition(rows: Rows) -> Iterator[tuple]:
        for vec_id, components in rows:
            vector = np.array(components, np.float64)
            if np.isfinite(vector).all() and vector.any():
                yield vec_id, vector.tobytes(), float(np.hypot.reduce(abs(vector)))

    typed = df.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    ).dropna()
    deduplicated = deduplicate_by_key(typed, ["vec_id"], {"embedding": "lowest"})
    return map_partitions_to_rows(
        deduplicated, pack_partition, "vec_id long, vector binary, norm double"
    )


def _sample_vectors(df: DataFrame, n_rows: int, sample_size: int) -> list[tuple]:
    oversampled = df.filter(hash_fraction("vec_id") < (2 * sample_size + 20) / n_rows)
    return [
        (row.vec_id, bytes(row.vector))
        for row in oversampled.orderBy(hash_fraction("vec_id")).take(sample_size)
    ]


def _unpack_vectors(rows: Sequence[tuple], dim: int) -> tuple[np.ndarray, np.ndarray]:
    """Return an id array and a zero-padded vector matrix from rows whose last fields are (vec_id, vector)."""
    packed = b"".join(row[-1].ljust(8 * dim, b"\0") for row in rows)
    return np.array([row[-2] for row in rows], np.int64), np.frombuffer(packed).reshape(
        len(rows), dim
    )


def _compute_curve_positions(
    candidate_df: DataFrame, query_df: DataFrame, curves: ShiftedHilbertCurves, dim: int
) -> DataFrame:
    """Return one row per vector and curve, with running counts of candidates (`place`) and queries (`turn`).

    A query sorts before candidates with the same key, which puts it next to the lowest-id duplicates of its vector.
    """

    def compute_keys(df: DataFrame, is_stored: bool) -> DataFrame:
        def encode_partition(rows: Rows) -> Iterator[Sequence]:
            for batch in batch_by_weight(rows, lambda _: dim, 500_000):
                ids, vectors = _unpack_vectors(batch, dim)
                for curve, keys in enumerate(
                    curves.stored_keys(vectors)
                    if is_stored
                    else curves.query_keys(vectors)
                ):
                    yield ids, np.full(len(ids), curve), keys

        return map_partitions_to_batches(
            df, encode_partition, "vec_id long, curve int, key long"
        ).withColumn("is_stored", lit(is_stored))

    candidate_flag = col("is_stored").cast("int")
    return with_sliced_window_measures(
        materialize(
            compute_keys(candidate_df, True).union(compute_keys(query_df, False))
        ),
        ["curve"],
        ["key", "is_stored", "vec_id"],
        place=running_sum(candidate_flag),
        turn=running_sum(1 - candidate_flag),
    ).drop("key")


def _find_exact_neighbours(
    candidate_df: DataFrame, probes: Sequence[tuple], k: int, dim: int, block_rows: int
) -> DataFrame:
    """Find the exact neighbours of the probe queries with a single blockwise scan of all candidates."""

    def scan_partition(rows: Rows) -> Iterator[tuple]:
        top_k: dict[int, np.ndarray] = {}
        for block in batch_by_weight(rows, lambda _: 1, block_rows):
            for query_id, matches in _search_block(probes, block, k, dim):
                top_k[query_id] = _select_top_k(
                    np.concatenate([top_k.get(query_id, matches[:0]), matches]), k
                )
        return ((query_id, matches.tobytes()) for query_id, matches in top_k.items())

    return _merged(
        map_partitions_to_rows(candidate_df, scan_partition, _SHORTLIST_SCHEMA), k
    )


def _compute_required_windows(
    ground_truth: DataFrame, positions: DataFrame
) -> np.ndarray:
    """For each exact neighbour of a probe query, return the smallest window that covers it on at least one curve.

    Both broadcast tables have at most (number of probes * `k` * number of curves) rows.
    """
    query_positions = positions.filter(~col("is_stored")).select(
        col("vec_id").alias("query_id"), "curve", "place"
    )
    probe_pairs = query_positions.withColumnRenamed("place", "origin").join(
        broadcast(ground_truth), "query_id"
    )
    pairs = positions.filter("is_stored").join(
        broadcast(probe_pairs), ["vec_id", "curve"]
    )
    gaps = pairs.groupBy("query_id", "vec_id").agg(
        F.min(F.abs(col("place") - col("origin"))).alias("gap")
    )
    return np.array([row.gap for row in gaps.collect()])


def _build_tiles(
    candidate_df: DataFrame,
    query_df: DataFrame,
    positions: DataFrame,
    window: int,
    n_candidates: int,
    block_rows: int,
) -> DataFrame:
    """Assign rows to tiles: one candidate block of a curve, plus one batch (`shift`) of queries whose windows overlap it."""
    first_block, last_block = (
        floor(
            (least(greatest(col("place") + offset, lit(1)), lit(n_candidates)) - 1)
            / block_rows
        )
        for offset in (-window, window)
    )
    block = struct("curve", "number").alias("block")
    query_positions = positions.filter(~col("is_stored")).withColumn(
        "shift", floor(col("turn") / block_rows)
    )
    block_numbers = explode(sequence(first_block, last_block))
    tile_keys = materialize(
        query_positions.withColumn("number", block_numbers)
        .select(block, "shift")
        .distinct()
    )
    query_tiles = (
        query_positions.join(query_df, "vec_id")
        .withColumn("number", block_numbers)
        .withColumn("block", block)
    )

    candidate_positions = positions.filter("is_stored").withColumn(
        "number", floor((col("place") - 1) / block_rows)
    )
    candidate_tiles = join_dimension(
        candidate_positions.withColumn("block", block),
        tile_keys,
        "block",
        "inner",
        spread_by="vec_id",
    )
    columns = ["block", "shift", "is_stored", "vec_id", "vector"]
    return (
        candidate_tiles.join(candidate_df, "vec_id")
        .select(columns)
        .union(query_tiles.select(columns))
    )


def _search_tiles(tiles: DataFrame, k: int, dim: int) -> DataFrame:
    def search_partition(rows: Rows) -> Iterator[tuple]:
        for _, tile in groupby(rows, itemgetter(0, 1, 2)):
            sides = {
                is_stored: list(side)
                for is_stored, side in groupby(tile, itemgetter(3))
            }
            for query_id, matches in _search_block(sides[False], sides[True], k, dim):
                yield query_id, matches.tobytes()

    flattened = tiles.select("block.*", "shift", "is_stored", "vec_id", "vector")
    tile_cols = ["curve", "number", "shift"]
    return map_partitions_to_rows(
        flattened.repartition(*tile_cols).sortWithinPartitions(*tile_cols, "is_stored"),
        search_partition,
        _SHORTLIST_SCHEMA,
    )


def _search_block(
    queries: Iterable[tuple], block: Sequence[tuple], k: int, dim: int
) -> Iterator[tuple]:
    """Yield (query_id, top `k` matches in the block) for each query.

    A matrix product prefilters the candidates. Its rounding depends on a vector's position in the matrix, so the
    remaining candidates are rescored with a left-to-right sum, which gives identical vectors identical scores.
    """
    ids, vectors = _unpack_vectors(block, dim)
    cutoff = max(len(ids) - k - 1, 0)
    max_abs = abs(vectors).max()
    for batch in batch_by_weight(queries, lambda _: 1, _QUERIES_PER_MATMUL):
        query_ids, query_vectors = _unpack_vectors(batch, dim)
        approx_scores = query_vectors @ vectors.T
        thresholds = np.partition(approx_scores, cutoff, axis=1)[
            :, cutoff
        ] - 1e-12 * max_abs * abs(query_vectors).sum(axis=1)
        masks = (approx_scores >= thresholds[:, None]) & (ids != query_ids[:, None])
        for query_id, query, mask in zip(
            query_ids.tolist(), query_vectors, masks, strict=True
        ):
            indices = mask.nonzero()[0]
            matches = np.empty(len(indices), _NEIGHBOUR_DTYPE)
            matches["vec_id"], matches["score"] = (
                ids[indices],
                (vectors[indices] * query).cumsum(axis=1)[:, -1],
            )
            yield query_id, _select_top_k(matches, k)


def _select_top_k(matches: np.ndarray, k: int) -> np.ndarray:
    """Return the top `k` distinct matches, ordered by descending score and then by id."""
    matches = matches[np.lexsort((matches["vec_id"], -matches["score"]))]
    is_first = np.ones(len(matches), bool)
    is_first[1:] = matches["vec_id"][1:] != matches["vec_id"][:-1]
    return matches[is_first][:k]


def _merged(shortlists: DataFrame, k: int) -> DataFrame:
    """Incrementally merge each query's shortlists into its overall top `k`."""

    def merge_partition(rows: Rows) -> Iterator[tuple]:
        for query_id, group in groupby(rows, itemgetter(0)):
            top_k = np.empty(0, _NEIGHBOUR_DTYPE)
            for batch in batch_by_weight(
                (packed for _, packed in group), len, 1_000_000
            ):
                top_k = _select_top_k(
                    np.concatenate(
                        [top_k, np.frombuffer(b"".join(batch), _NEIGHBOUR_DTYPE)]
                    ),
                    k,
                )
            yield from (
                (query_id, rank, *neighbour)
                for rank, neighbour in enumerate(top_k.tolist(), 1)
            )

    return map_partitions_to_rows(
        shortlists.repartition("query_id").sortWithinPartitions("query_id"),
        merge_partition,
        RESULT_SCHEMA,
    )

import math
from itertools import product

import numpy as np
import pytest

from subtally.llm import queries
from subtally.llm.hilbert import compute_hilbert_keys
from subtally.llm.neighbours import find_nearest_neighbours
from subtally.operators.frames import create_small_df
from tests.support import collect_sorted


def make_embeddings(spark, rows):
    rows_with_conflicting_column = [(*row, "clash") for row in rows]
    return create_small_df(
        spark,
        rows_with_conflicting_column,
        "vec_id long, embedding array<float>, vector string",
    ).repartition(3)


def recall(neighbours, vectors, k):
    """Return recall@k with every twentieth vector as a query, asserting that the reported scores are exact."""
    scores = vectors[::20].astype(float) @ vectors.T.astype(float)
    assert all(
        score == pytest.approx(scores[query // 20, vec_id], abs=1e-12)
        for query, _, vec_id, score in neighbours
    )
    scores[range(len(scores)), range(0, len(vectors), 20)] = -np.inf
    top_k = np.argsort(-scores.round(12), kind="stable")[:, :k]
    ground_truth = {(20 * n, vec_id) for n, row in enumerate(top_k) for vec_id in row}
    assert len(neighbours) == len(ground_truth)
    return len(
        ground_truth & {(query, vec_id) for query, _, vec_id, _ in neighbours}
    ) / len(ground_truth)


@pytest.mark.parametrize(("axes", "bits"), [(1, 4), (2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_once_in_unit_steps(axes, bits):
    cells = np.array(list(product(range(2**bits), repeat=axes)))
    keys = compute_hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_clustered_vectors_with_varying_norms_need_only_narrow_windows(
    spark, large_data_plans
):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(60, 32))[rng.integers(0, 60, 12_000)] + rng.normal(
        0, 0.15, (12_000, 32)
    )
    vectors = (vectors * rng.uniform(0.9, 1.1, (12_000, 1))).astype(np.float32)
    vectors[::3] = vectors[0]
    embeddings = make_embeddings(spark, enumerate(vectors.tolist()))
    result = find_nearest_neighbours(
        embeddings, embeddings.filter("vec_id % 20 = 0"), k=10, block_rows=64
    )
    assert result.window < 300
    assert recall(collect_sorted(result.neighbours), vectors, 10) >= 0.9


def test_windows_widen_to_reach_target_recall_on_unclustered_vectors(spark, test_data):
    embeddings = queries.read_table(spark, str(test_data / "sf0.1"), "embeddings")
    vectors = np.array(
        [
            embedding
            for _, embedding in collect_sorted(embeddings, "vec_id", "embedding")
        ]
    )
    result = find_nearest_neighbours(
        embeddings,
        embeddings.filter("vec_id % 20 = 0"),
        k=20,
        block_rows=32,
        probe_queries=30,
    )
    assert (
        recall(collect_sorted(result.neighbours), vectors, 20) >= 0.9
        and result.recall >= 0.95
    )
    assert (
        recall(
            collect_sorted(queries.curve_neighbours(spark, str(test_data / "sf0.1"))),
            vectors,
            20,
        )
        >= 0.9
    )


def test_handles_edge_case_rows(spark):
    valid_rows = [
        (0, [1, 0]),
        (0, [1, 0]),
        (4, [2, 5]),
        (3, [2, -5]),
        (5, [3]),
        (6, [-1, 0]),
    ]
    invalid_rows = [
        (20, None),
        (40, [0, 0]),
        (60, [1, None]),
        (7, [math.nan, 1]),
        (8, [math.inf, 1]),
    ]
    invalid_rows += [(9, []), (None, [9, 9])]
    embeddings = make_embeddings(spark, valid_rows + invalid_rows)
    neighbours = find_nearest_neighbours(
        embeddings, embeddings.filter("vec_id % 20 = 0"), k=20
    ).neighbours
    assert collect_sorted(neighbours) == [
        (0, 1, 5, 3.0),
        (0, 2, 3, 2.0),
        (0, 3, 4, 2.0),
        (0, 4, 6, -1.0),
    ]


def test_single_vector_has_no_neighbours(spark):
    embeddings = make_embeddings(spark, [(0, [1, 2])])
    assert (
        collect_sorted(find_nearest_neighbours(embeddings, embeddings, k=3).neighbours)
        == []
    )

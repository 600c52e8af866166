import random
import re
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from subtally.llm import jaccard, queries
from subtally.llm.jaccard import drop_near_duplicates, find_jaccard_components
from subtally.llm.parity import ParitySketcher, fold_shingles
from tests.llm.corpus import make_documents, apply_random_edits, generate_text
from tests.support import assert_matches_reference, sort_rows, collect_sorted


def brute_force_clusters(rows, width=5, percent=75):
    shingles = {}
    for doc_id, text in rows:
        words = re.findall(
            r"[^\x20\x09-\x0D]+",
            re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
        )
        shingles[doc_id] = {
            tuple(words[pos : pos + width])
            for pos in range(max(len(words) - width + 1, bool(words)))
        }
    component = {doc_id: doc_id for doc_id in shingles}
    for left, right in combinations(shingles, 2):
        overlap = len(shingles[left] & shingles[right])
        if overlap and 100 * overlap >= percent * (
            len(shingles[left]) + len(shingles[right]) - overlap
        ):
            low, high = sorted((component[left], component[right]))
            component = {
                doc_id: low if label == high else label
                for doc_id, label in component.items()
            }
    return sort_rows(
        (doc_id, len(shingles[doc_id]), component[doc_id]) for doc_id, _ in rows
    )


def make_borderline_corpus():
    """Build groups of near-duplicates of varying length, with similarities on both sides of the threshold.

    Also includes one skewed group, documents with shared boilerplate and a chain of overlapping documents.
    """
    rng = random.Random(1)
    texts = []
    for n_words in (3, 6, 9, 20, 60, 100, 125, 135, 170, 400, 510, 530, 2_100):
        base = generate_text(rng, n_words)
        texts += [
            apply_random_edits(rng, base, rng.randint(0, 1 + n_words // 22))
            for _ in range(8)
        ]
        texts += [
            " ".join(base.split()[: n_words * percent // 100])
            for percent in (70, 76, 80)
        ]
    skewed_base = generate_text(rng, 80)
    boilerplate = generate_text(rng, 60)
    chain_words = generate_text(rng, 200).split()
    texts += [
        apply_random_edits(rng, skewed_base, rng.randint(0, 5)) for _ in range(150)
    ]
    texts += [
        f"{boilerplate} {generate_text(rng, rng.randint(2, 40))}" for _ in range(60)
    ]
    texts += [" ".join(chain_words[pos : pos + 60]) for pos in range(0, 140, 7)]
    return list(zip(rng.sample(range(-50, 5_000), len(texts)), texts, strict=True))


def test_components_match_brute_force_when_groups_span_many_tiles(
    spark, large_data_plans
):
    rows = make_borderline_corpus()
    assert collect_sorted(
        find_jaccard_components(make_documents(spark, rows), chunk_shingles=2_000)
    ) == brute_force_clusters(rows)


def test_custom_shingle_width_and_threshold_with_multiple_buckets_per_task(
    spark, monkeypatch
):
    monkeypatch.setattr(jaccard, "_MAX_TASKS", 3)
    rows = make_borderline_corpus()
    assert collect_sorted(
        find_jaccard_components(make_documents(spark, rows), words=3, percent=60)
    ) == brute_force_clusters(rows, 3, 60)


def test_sample_documents_match_reference(spark, test_data):
    data_dir = str(test_data / "sf0.01")
    assert_matches_reference(
        queries.jaccard_join(spark, data_dir), "jaccard_join", data_dir
    )


def test_handles_edge_case_rows(spark):
    long_text = generate_text(random.Random(2), 200_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (4, "One two"),
        (5, "one\x0bTWO "),
        (5, "one\x0bTWO "),
        (6, "one two x"),
    ]
    rows += [
        (7, "É"),
        (8, "é"),
        (9, "a b c d e f g"),
        (10, "a b c d e f g h"),
        (11, long_text),
        (12, f"{long_text} end"),
    ]
    docs = make_documents(
        spark,
        [(*row, 0, 0) for row in [*rows, (None, "one two")]],
        "node int, block int",
    )
    assert collect_sorted(find_jaccard_components(docs)) == [
        (None, 1, None),
        *brute_force_clusters(rows),
    ]
    assert [label for *_, label in brute_force_clusters(rows)] == [
        1,
        2,
        3,
        4,
        4,
        4,
        6,
        7,
        8,
        9,
        9,
        11,
        11,
    ]


def test_deduplication_keeps_one_row_per_component(spark):
    rows = [
        (3, "a b", "x"),
        (2, "A B", "y"),
        (2, "A B", "y"),
        (4, None, None),
        (5, None, "z"),
        (None, "a b", "w"),
    ]
    deduplicated = drop_near_duplicates(
        make_documents(spark, rows, "component_id string")
    )
    assert collect_sorted(deduplicated) == [
        (None, "a b", "w"),
        (2, "A B", "y"),
        (4, None, None),
        (5, None, "z"),
    ]


@pytest.mark.parametrize("buckets", [1, 7, 10_000_000])
def test_finds_shared_blocks_for_any_bucket_count(buckets):
    keys = np.random.default_rng(3).integers(0, 2**64, 8, np.uint64)
    batches = [
        [(1, keys[[0, 1, 2]]), (2, keys[[2, 3]])],
        [(3, keys[[1, 4]])],
        [(4, keys[[2, 5]]), (5, keys[[6, 7]])],
    ]
    packed_rows = sorted(
        row
        for batch in batches
        for row in jaccard._pack_blocks_by_bucket(batch, buckets)
    )
    doc_ids_by_block = defaultdict(list)
    for doc_ids, blocks in jaccard._find_repeated_blocks(packed_rows):
        for doc_id, block in zip(doc_ids.tolist(), blocks.tolist(), strict=True):
            doc_ids_by_block[block].append(doc_id)
    assert sorted(map(sorted, doc_ids_by_block.values())) == [[1, 2, 4], [1, 3]]


hash_sets = st.sets(st.integers(0, 2**64 - 1), max_size=60)


@settings(deadline=None, database=None)
@given(hash_sets, hash_sets, hash_sets)
def test_sketch_hamming_distance_never_exceeds_symmetric_difference(
    common, left_only, right_only
):
    sets = [common | left_only, common | right_only]
    left, right = (np.array(sorted(hashes), np.uint64) for hashes in sets)
    assert np.bitwise_count(
        fold_shingles(left, 128) ^ fold_shingles(right, 128)
    ).sum() <= len(sets[0] ^ sets[1])


def test_similar_sets_share_a_key_when_all_hashes_fall_in_one_block():
    sketcher = ParitySketcher(5, 75)
    superset = np.array([1, 2, 4, 8], np.uint64)
    assert sketcher.are_linked(superset, superset[:3])
    assert set(sketcher.block_keys(superset, 0)) & set(
        sketcher.block_keys(superset[:3], 0)
    )


def test_compatible_set_sizes_share_a_band():
    sketcher = ParitySketcher(5, 75)
    assert all(
        sketcher.bands(size * 4 // 3)[0] in sketcher.bands(size)
        for size in range(1, 10_000)
    )


def test_rejects_thresholds_too_low_to_filter():
    with pytest.raises(ValueError):
        ParitySketcher(5, 40)

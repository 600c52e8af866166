import random
import zlib
from collections import defaultdict

import pytest

from subtally.llm import queries
from subtally.llm.sharding import shard_by_bytes, write_shards
from tests.llm.corpus import make_documents, generate_text
from tests.support import collect_sorted, settings


def assert_balanced(rows, num_shards, tolerance=0.001):
    by_shard = defaultdict(list)
    for row in rows:
        by_shard[row.shard].append(row)
    total_bytes = sum(row.size for row in rows)
    cumulative_bytes = 0
    assert set(by_shard) <= set(range(num_shards))
    for shard in range(num_shards):
        assert sorted(row.slot for row in by_shard[shard]) == list(
            range(len(by_shard[shard]))
        )
        cumulative_bytes += sum(row.size for row in by_shard[shard])
        max_deviation = (
            max(tolerance * total_bytes / num_shards, max(row.size for row in rows) / 2)
            + 1
        )
        assert (
            abs(cumulative_bytes - total_bytes * (shard + 1) / num_shards)
            <= max_deviation
        )


@pytest.mark.parametrize("tasks", [2, 23])
def test_shards_are_balanced_with_skewed_texts(spark, tasks):
    rng = random.Random(7)
    rows = [
        (n, generate_text(rng, rng.randint(1, 30)) if n % 3 else "the same text " * 8)
        for n in range(3_000)
    ]
    with settings(spark, {"spark.sql.shuffle.partitions": tasks}):
        sharded_rows = shard_by_bytes(make_documents(spark, rows), 5).collect()
    assert_balanced(sharded_rows, 5)
    assert sorted((row.doc_id, row.text) for row in sharded_rows) == rows


def test_duplicate_texts_share_a_shard_regardless_of_partitioning(spark):
    rng = random.Random(8)
    texts = [generate_text(rng, 10) for _ in range(200)] * 3 + [generate_text(rng, 100)]
    docs_df = make_documents(spark, enumerate(texts))
    sharded_rows = collect_sorted(shard_by_bytes(docs_df, 8))
    assert len({(text, shard) for _, text, _, shard, _ in sharded_rows}) == len(
        set(texts)
    )
    assert sharded_rows == collect_sorted(
        shard_by_bytes(docs_df.repartition(5, "text"), 8)
    )


def test_shards_and_writes_edge_case_rows(spark, tmp_path):
    rows = [(1, None), (2, ""), (3, "é€"), (3, "é€"), (None, "x"), (4, "y" * 3_000_000)]
    sharded_df = shard_by_bytes(
        make_documents(
            spark, [(*row, "k", "s") for row in rows], "key string, shard string"
        ),
        16,
    )
    assert sharded_df.columns == ["doc_id", "text", "key", "size", "shard", "slot"]
    assert collect_sorted(sharded_df, "size", "key") == [
        (size, "k") for size in (1, 1, 2, 6, 6, 3_000_001)
    ]
    assert_balanced(sharded_df.collect(), 16)

    write_shards(sharded_df, str(tmp_path / "shards"))
    assert collect_sorted(
        spark.read.parquet(str(tmp_path / "shards")), *sharded_df.columns
    ) == collect_sorted(sharded_df)


def test_sample_documents_are_shuffled_once(spark, test_data):
    data_dir = str(test_data / "sf0.01")
    sharded_df = queries.byte_shards(spark, data_dir)
    assert (
        sharded_df._jdf.queryExecution().executedPlan().toString().count("Exchange ")
        == 1
    )
    assert_balanced(sharded_df.collect(), 16)
    source_rows = collect_sorted(
        queries.read_table(spark, data_dir, "documents"), "doc_id", "text"
    )
    assert collect_sorted(sharded_df, "doc_id", "text_crc32") == [
        (doc_id, zlib.crc32(text.encode())) for doc_id, text in source_rows
    ]

import random

import pytest

import corpus_pipeline
from subtally.llm import queries
from subtally.operators.frames import create_small_df
from tests.llm.corpus import apply_random_edits, generate_text
from tests.support import collect_sorted

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, score string, row int",
    "labels": "doc_id long, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<float>",
}
NATIVE_QUERIES = [
    queries.byte_shards,
    queries.benchmark_contamination,
    queries.license_scan,
]
OTHER_QUERIES = [
    queries.jaccard_join,
    queries.pseudo_likelihood,
    queries.language_id,
    queries.warc_round_trip,
    queries.toxicity_scores,
    queries.bpe_round_trip,
    queries.curve_neighbours,
    corpus_pipeline.run,
]


def write_data_folder(spark, data_dir, **tables):
    for name, schema in SCHEMAS.items():
        create_small_df(spark, tables.get(name, []), schema).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    return write_data_folder(spark, tmp_path_factory.mktemp("empty"))


def test_each_stage_drops_only_the_expected_documents(spark, tmp_path):
    # The corpus is synthetic, including the toxic examples.
    rng = random.Random(21)
    benchmark_item = generate_text(rng, 25)
    rows = [
        (n, generate_text(rng, 80, lang), lang)
        for n, lang in enumerate(["north", "south"] * 80)
    ]
    rows += [
        (200, None, "north"),
        (201, "1 2 3", None),
        (202, "日本語のテキストです", None),
    ]
    rows += [(n, f"{generate_text(rng, 40)} idiot", "north") for n in range(300, 330)]
    rows += [
        (400, rows[0][1], "north"),
        (401, apply_random_edits(rng, rows[1][1], 1), "south"),
    ]
    rows += [(500, f"{generate_text(rng, 30)} {benchmark_item}", "north")]
    data_dir = write_data_folder(
        spark,
        tmp_path,
        documents=[(*row, "kept", None) for row in rows],
        labels=[(n, int(300 <= n < 400)) for n, *_ in rows],
        benchmark=[(1, benchmark_item)],
    )

    docs, dropped_ids = queries.read_table(spark, data_dir, "documents"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, data_dir).write.parquet(f"{tmp_path}/{name}")
        filtered = spark.read.parquet(f"{tmp_path}/{name}")
        assert filtered.dtypes == docs.dtypes and filtered.exceptAll(docs).isEmpty()
        docs, dropped_ids[name] = filtered, [
            doc_id for (doc_id,) in collect_sorted(docs.exceptAll(filtered), "doc_id")
        ]
    assert dropped_ids == {
        "language_id": [200, 201, 202],
        "toxicity": list(range(300, 330)),
        "jaccard_join": [400, 401],
        "decontamination": [500],
    }
    assert collect_sorted(corpus_pipeline.run(spark, data_dir)) == collect_sorted(
        queries.tokenized(docs)
    )


@pytest.mark.parametrize(
    "query", NATIVE_QUERIES + OTHER_QUERIES, ids=lambda query: query.__name__
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


@pytest.mark.parametrize("query", NATIVE_QUERIES, ids=lambda query: query.__name__)
def test_native_query_plans_avoid_python_udfs_and_cross_joins(spark, test_data, query):
    plan = (
        query(spark, str(test_data / "sf0.001"))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert not any(
        node in plan
        for node in ("Python", "Arrow", "Pandas", "Cartesian", "NestedLoop")
    )

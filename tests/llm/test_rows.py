import pytest

from subtally.llm import rows
from subtally.llm.rows import document_key, filter_by_ids
from subtally.operators import joins
from subtally.operators.frames import create_small_df
from subtally.sources.scratch import materialize
from tests.llm.corpus import make_documents
from tests.support import sort_rows, collect_sorted


@pytest.fixture(
    params=[(1_000, 1_000), (0, 1_000), (0, 0)], ids=["broadcast", "bitmap", "shuffle"]
)
def each_plan(request, large_data_plans, monkeypatch):
    """Force each join strategy in turn. The bitmap is a single word, so it produces many false positives."""
    monkeypatch.setattr(rows, "BROADCAST_IDS", request.param[0])
    monkeypatch.setattr(rows, "BITMAP_IDS", request.param[1])
    monkeypatch.setattr(joins, "BITMAP_WORDS", 1)


def test_filter_by_ids_is_consistent_across_join_strategies(spark, each_plan):
    data = [(doc_id, f"text {doc_id}", "a", 1) for doc_id in [*range(200), 5, 6, None]]
    docs = create_small_df(
        spark, data, "doc_id int, text string, row string, _word int"
    )
    target_ids = range(0, 300, 5)
    ids = create_small_df(
        spark, [(doc_id,) for doc_id in [*target_ids, 5, None]], "doc_id long"
    )
    assert collect_sorted(filter_by_ids(docs, ids, "left_semi")) == sort_rows(
        row for row in data if row[0] in target_ids
    )
    assert collect_sorted(filter_by_ids(docs, ids, "left_anti")) == sort_rows(
        row for row in data if row[0] not in target_ids
    )
    assert filter_by_ids(docs, ids, "left_anti").dtypes == docs.dtypes


def test_document_key_distinguishes_rows_with_null_or_duplicate_ids(spark, each_plan):
    docs = make_documents(
        spark, [(None, "goes"), (None, "stays"), (1, "goes"), (1, None)]
    )
    keys_to_drop = materialize(
        docs.filter("text = 'goes'").select(document_key().alias("document"))
    )
    assert collect_sorted(
        filter_by_ids(docs, keys_to_drop, "left_anti", document_key())
    ) == [(None, "stays"), (1, None)]

import random

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from corpus_pipeline import MIN_LANGUAGE_SCORE
from subtally.llm import queries
from subtally.llm.language import identify_language, spectrum, train_language_classifier
from tests.llm.corpus import SYLLABLES, make_documents, generate_text
from tests.support import collect_sorted


def make_labelled_rows(seed, rows_per_language):
    rng = random.Random(seed)
    languages = list(SYLLABLES) * rows_per_language
    return [
        (n, generate_text(rng, rng.randint(4, 60), language), language)
        for n, language in enumerate(languages)
    ]


@pytest.fixture(scope="module")
def classifier(spark):
    invalid_rows = [
        (900, None, "north"),
        (901, "123", "numbers"),
        (902, "no label", None),
        (None, "no id", "south"),
    ]
    docs = make_documents(
        spark, make_labelled_rows(9, 60) + invalid_rows, "lang string"
    )
    return train_language_classifier(docs, examples_per_language=40, landmarks=30)


def test_identifies_language_of_held_out_texts(spark, classifier):
    predictions = identify_language(
        make_documents(spark, make_labelled_rows(10, 50), "lang string"), classifier
    ).collect()
    assert classifier.languages == sorted(SYLLABLES)
    assert all(
        row.lang_pred == row.lang and 0.4 < row.score <= 1 for row in predictions
    )


def test_matches_exact_kernel_ridge_regression_when_all_examples_are_landmarks(spark):
    def kernel(left_rows, right_rows):
        sets = [
            [set(spectrum(text).tolist()) for _, text, _ in rows]
            for rows in (left_rows, right_rows)
        ]
        return np.array(
            [[len(a & b) / (len(a) * len(b)) ** 0.5 for b in sets[1]] for a in sets[0]]
        )

    train_rows = make_labelled_rows(11, 8)
    test_rows = make_labelled_rows(12, 5)
    languages = sorted(SYLLABLES)
    targets = np.array(
        [[lang == language for language in languages] for *_, lang in train_rows], float
    )
    outputs = kernel(test_rows, train_rows) @ np.linalg.solve(
        kernel(train_rows, train_rows) + np.eye(len(train_rows)), targets
    )

    model = train_language_classifier(
        make_documents(spark, train_rows, "lang string"), ridge=1.0
    )
    scores = collect_sorted(
        identify_language(make_documents(spark, test_rows, "lang string"), model),
        "doc_id",
        "score",
    )
    assert [score for _, score in scores] == pytest.approx(
        outputs.max(axis=1).clip(0, 1), abs=1e-3
    )


@pytest.mark.parametrize(("n_languages", "landmarks"), [(200, 384), (40, 10)])
def test_every_language_gets_a_landmark(spark, n_languages, landmarks):
    # Synthetic languages with disjoint four-character alphabets.
    rng = random.Random(21)
    alphabets = {
        f"lang{n}": [chr(0x4E00 + 4 * n + offset) for offset in range(4)]
        for n in range(n_languages)
    }

    def make_corpus(per_language):
        rows = [
            (n, "".join(rng.choices(alphabets[lang], k=150)), lang)
            for n, lang in enumerate([*alphabets] * per_language)
        ]
        return make_documents(spark, rows, "lang string")

    predictions = identify_language(
        make_corpus(1), train_language_classifier(make_corpus(10), landmarks=landmarks)
    ).collect()
    assert (
        sum(
            row.lang_pred == row.lang and row.score >= MIN_LANGUAGE_SCORE
            for row in predictions
        )
        == n_languages
    )


def test_handles_edge_case_rows(spark, classifier):
    rng = random.Random(13)
    mixed_language_text = "ka ka " * 200_000 + generate_text(rng, 2_000, "east")
    texts = [
        None,
        "",
        "12 + 3 = 15 ½ …",
        mixed_language_text,
        "zaglietto",
        "zaglietto",
        "日本語のテキストです",
    ]
    docs = make_documents(
        spark, [(n, text, "old") for n, text in enumerate(texts)], "score string"
    )
    predictions = [
        row[1:]
        for row in collect_sorted(
            identify_language(docs, classifier), "doc_id", "lang_pred", "score"
        )
    ]
    assert predictions[:3] == [("und", 0.0)] * 3
    assert (
        predictions[3][0] == "east"
        and predictions[4] == predictions[5]
        and predictions[4][0] == "south"
    )
    assert predictions[6][0] in SYLLABLES and predictions[6][1] < 0.1


def test_predicts_undetermined_without_training_examples(spark):
    empty_model = train_language_classifier(
        make_documents(spark, [(1, "text", None)], "lang string")
    )
    assert collect_sorted(
        identify_language(make_documents(spark, [(1, "text")]), empty_model)
    ) == [(1, "text", "und", 0.0)]


def test_accuracy_on_held_out_sample_documents(spark, test_data):
    data_dir = str(test_data / "sf0.01")
    predictions = queries.language_id(spark, data_dir).join(
        queries.read_table(spark, data_dir, "documents"), "doc_id"
    )
    assert (
        predictions.filter("held_out")
        .agg(avg((col("lang") == col("lang_pred")).cast("int")))
        .first()[0]
        >= 0.98
    )

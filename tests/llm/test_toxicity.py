import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from subtally.llm import queries
from subtally.llm.levenshtein import FuzzyLexicon
from subtally.llm.toxic_lexicon import learn_lexicon
from subtally.llm.toxicity import score_toxicity, train_toxicity_model
from subtally.operators.frames import create_small_df
from tests.llm.corpus import make_documents, apply_random_edits, generate_text
from tests.support import collect_sorted

# All texts in this file, including the insults, are synthetic test data.
INSULTS = ["idiot", "loser", "worthless"]


def edit_distance(word, term):
    row = range(len(term) + 1)
    for i, word_char in enumerate(word, 1):
        prev_row, row = row, [i]
        for j, term_char in enumerate(term):
            row.append(
                min(
                    prev_row[j] + (word_char != term_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


@settings(deadline=None, database=None)
@given(
    st.dictionaries(st.from_regex("[abc]{1,6}-?", fullmatch=True), st.integers(0, 2)),
    st.lists(st.text("abcd")),
)
def test_automaton_matches_reference_edit_distance(max_edits, words):
    def distance(word, term):
        prefixes = (
            [word[:end] for end in range(len(word) + 1)]
            if term.endswith("-")
            else [word]
        )
        return min(edit_distance(prefix, term.removesuffix("-")) for prefix in prefixes)

    lexicon = FuzzyLexicon(max_edits)
    for word in words:
        matches = [
            (distance(word, term), term)
            for term in max_edits
            if distance(word, term) <= max_edits[term]
        ]
        assert lexicon.nearest(word) == (min(matches)[::-1] if matches else None)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(14)
    toxic = [
        f"{generate_text(rng, 15)} {rng.choice(INSULTS)} {generate_text(rng, 15)}"
        for _ in range(90)
    ]
    toxic += [
        f"{generate_text(rng, 20)} grumb{generate_text(rng, 1, 'south')}"
        for _ in range(20)
    ]
    duplicated_text = (
        f"{generate_text(rng, 40)} idiot bystander {generate_text(rng, 40)}"
    )
    toxic += [apply_random_edits(rng, duplicated_text, 1) for _ in range(100)]
    clean = [
        f"{generate_text(rng, 15)} {rng.choice(['closer', 'idiom', ''])} {generate_text(rng, 15)}"
        for _ in range(600)
    ]
    clean += ["a bystander", None, ""]
    labels = [(n, int(n < len(toxic))) for n in range(len(toxic + clean))] + [
        (None, 1),
        (5, None),
        (10_000, 1),
    ]
    docs_df = make_documents(spark, enumerate(toxic + clean))
    return train_toxicity_model(
        docs_df, create_small_df(spark, labels, "doc_id long, toxic int")
    )


def score_texts(spark, model, *texts):
    return [
        score
        for _, score in collect_sorted(
            score_toxicity(make_documents(spark, enumerate(texts)), model),
            "doc_id",
            "score",
        )
    ]


def test_detects_misspelled_and_inflected_terms(spark, model):
    assert (
        min(
            score_texts(
                spark,
                model,
                "you IDIOT!",
                "what an id*ot",
                "a l0ser",
                "so wurthles",
                "grumbling",
            )
        )
        > 0.5
    )


def test_ignores_benign_lookalikes_and_cooccurring_words(spark, model):
    assert (
        max(
            score_texts(
                spark,
                model,
                "come closer",
                "an idiom",
                "a bystander",
                generate_text(random.Random(15), 5_000),
            )
        )
        < 0.1
    )


def test_quoted_insults_are_not_scored_as_toxic(spark, model):
    quoted, reported, plain, direct = score_texts(
        spark,
        model,
        'The word "idiot" is rude.',
        "Somebody said idiot.",
        "Such an idiot.",
        '"Hello." You idiot.',
    )
    assert score_texts(spark, model, "« idiot »")[0] < 0.5
    assert quoted < 0.2 and quoted < reported < plain < direct and plain > 0.9


def test_scores_edge_case_rows(spark, model):
    long_text = generate_text(random.Random(16), 300_000) + " idiot"
    rows = [
        (1, None, 9),
        (2, "", 9),
        (3, long_text, 9),
        (None, "idiot", None),
        (None, "idiot", None),
    ]
    scored_df = score_toxicity(make_documents(spark, rows, "score int"), model)
    assert [
        (doc_id, hits, round(score))
        for doc_id, hits, score in collect_sorted(
            scored_df, "doc_id", "n_hits", "score"
        )
    ] == [
        (None, 1, 1),
        (None, 1, 1),
        (1, 0, 0),
        (2, 0, 0),
        (3, 1, 1),
    ]


def test_score_is_zero_without_toxic_training_examples(spark):
    labels_df = create_small_df(spark, [(1, 0)], "doc_id long, toxic int")
    empty_model = train_toxicity_model(make_documents(spark, [(1, "fine")]), labels_df)
    assert score_texts(spark, empty_model, "idiot") == [0.0]


def test_oversized_lexicon_raises_instead_of_truncating(spark):
    rows = [(insult, 1) for insult in INSULTS] * 10 + [("fine", 0)] * 300
    examples_df = create_small_df(spark, rows, "text string, label int")
    assert set(learn_lexicon(examples_df, max_words=100).max_edits) == set(INSULTS)
    with pytest.raises(ValueError, match="at most 2 rows"):
        learn_lexicon(examples_df, max_words=2)


def test_downsampling_preserves_held_out_accuracy_and_scores(spark):
    rng = random.Random(17)

    def make_example(toxic):
        insult = rng.choice(INSULTS) if toxic and rng.random() < 0.9 else ""
        lookalike = "w{}{}thless".format(
            *rng.choices("abcdefghijklmnpqsuvxyzäöüéèàñçåø0123456789", k=2)
        )
        benign_word = lookalike if rng.random() < (0.3 if toxic else 0.15) else ""
        return (
            f"{generate_text(rng, 10)} {insult} {generate_text(rng, 10)} {benign_word}",
            toxic,
            bool(insult),
        )

    train_rows, held_out_rows = (
        [make_example(int(n % 10 == 0)) for n in range(size)] for size in (6_000, 1_000)
    )
    train_df = make_documents(
        spark, [(n, *row[:2]) for n, row in enumerate(train_rows)], "toxic int"
    )
    full_model, sampled_model = (
        train_toxicity_model(train_df, train_df, examples_per_label=limit)
        for limit in (6_000, 400)
    )
    held_out_df = make_documents(
        spark, [(n, row[0]) for n, row in enumerate(held_out_rows)]
    )
    scored_rows = collect_sorted(
        score_toxicity(held_out_df, sampled_model), "doc_id", "n_hits", "score"
    )
    assert [(hits > 0, score >= 0.5) for _, hits, score in scored_rows] == [
        (row[2], row[2]) for row in held_out_rows
    ]
    assert sampled_model.background == pytest.approx(full_model.background, rel=0.3)
    assert sampled_model.lexicon.unseen["worthless", 2] == pytest.approx(
        full_model.lexicon.unseen["worthless", 2], abs=0.1
    )


def test_accuracy_on_held_out_sample_documents(spark, test_data):
    data_dir = str(test_data / "sf0.1")
    scored_df = queries.toxicity_scores(spark, data_dir).join(
        queries.read_table(spark, data_dir, "labels"), "doc_id"
    )
    outcomes = collect_sorted(scored_df.filter("held_out"), "toxic", "predicted")
    true_positives = outcomes.count((1, 1))
    # About 1 in 15 sample texts labelled toxic contains no abusive word, so some false negatives are unavoidable.
    assert (
        outcomes.count((1, 0)) <= 0.08 * true_positives
        and outcomes.count((0, 1)) <= 0.05 * true_positives
    )

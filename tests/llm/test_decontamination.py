import random
import re

import pytest

from subtally.llm import decontamination, queries
from subtally.llm.decontamination import (
    drop_contaminated,
    find_benchmark_matches,
    flag_contaminated,
)
from subtally.operators.frames import create_small_df
from tests.llm.corpus import make_documents, generate_text
from tests.support import collect_sorted

# Synthetic questions written for these tests.
QUESTION_TEMPLATE = "{} walks {} {} to the lake and then {} walks {} {} back. How far has {} walked when {} gets home?"
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Tom", 3, "miles", "Tom", 4, "miles", "Tom", "Tom"
)
LENGTHENED_QUESTION = QUESTION_TEMPLATE.format(
    "Mary Ann", "twenty-five", "km", "Mary Ann", "1 1/2", "km", "Mary Ann", "Mary Ann"
)
BENCHMARK_ITEMS = [
    (1, ORIGINAL_QUESTION),
    (1, ORIGINAL_QUESTION),
    (2, "Why do cats purr so?"),
    (3, "12 + 7 + 5 = 24"),
    (4, "Yes."),
    (None, None),
]


@pytest.fixture(scope="module")
def benchmark(spark):
    return create_small_df(spark, BENCHMARK_ITEMS, "item_id long, text string")


@pytest.mark.parametrize("broadcast_windows", [0, 1_000])
def test_flags_copies_without_false_positives(
    spark, benchmark, large_data_plans, monkeypatch, broadcast_windows
):
    monkeypatch.setattr(decontamination, "BROADCAST_WINDOWS", broadcast_windows)
    cases = [
        (ORIGINAL_QUESTION, True, False),
        (ORIGINAL_QUESTION.upper(), True, False),
        (ORIGINAL_QUESTION.lower().replace(" ", " |\n"), True, False),
        (
            QUESTION_TEMPLATE.format(
                "Zoë", "1,200.5", "km", "Zoë", "seven", "km", "Zoë", "Zoë"
            ),
            True,
            True,
        ),
        (" ".join(ORIGINAL_QUESTION.split()[:14]), True, False),
        ("why do cats purr so", True, False),
        ("12 + 7 + 5 = 24", True, False),
        (
            QUESTION_TEMPLATE.format("Ann", 3, "kg", "Bob", 3, "hours", "Cid", "Dee"),
            False,
            False,
        ),
        (" ".join(ORIGINAL_QUESTION.split()[:9]), False, False),
        (" ".join(reversed(ORIGINAL_QUESTION.split())), False, False),
        ("10 20 30 40 Yes.", False, False),
    ]
    rng = random.Random(18)
    docs = make_documents(
        spark,
        [
            (n, f"{generate_text(rng, n)} {case[0]} {generate_text(rng, n)}")
            for n, case in enumerate(cases)
        ],
    )
    flagged = collect_sorted(
        flag_contaminated(docs, benchmark), "doc_id", "contaminated", "reparameterised"
    )
    assert [row[1:] for row in flagged] == [case[1:] for case in cases]


@pytest.mark.parametrize("broadcast_windows", [0, 1_000])
def test_matches_copies_with_longer_values(
    spark, benchmark, large_data_plans, monkeypatch, broadcast_windows
):
    monkeypatch.setattr(decontamination, "BROADCAST_WINDOWS", broadcast_windows)
    inconsistent_question = QUESTION_TEMPLATE.format(
        "Mary Ann", 3, "kg", "Bob Lee", 3, "hours", "Cid Ray", "Dee Dee"
    )
    docs = make_documents(
        spark,
        [
            (1, LENGTHENED_QUESTION),
            (2, f"see 1 2 3 Task: {LENGTHENED_QUESTION}"),
            (3, inconsistent_question),
        ],
    )
    matches = find_benchmark_matches(docs, benchmark)
    assert collect_sorted(matches.select("document.doc_id", *matches.columns[1:])) == [
        (1, 1, 23, 1.0, True, 0),
        (2, 1, 23, 1.0, True, 4),
    ]


def test_item_with_long_values_matches_shortened_and_verbatim_copies(spark):
    docs = make_documents(
        spark,
        [
            (1, ORIGINAL_QUESTION),
            (2, LENGTHENED_QUESTION),
            (3, f"Task: {LENGTHENED_QUESTION}"),
            (4, LENGTHENED_QUESTION.upper()),
        ],
    )
    matches = find_benchmark_matches(
        docs,
        create_small_df(spark, [(5, LENGTHENED_QUESTION)], "item_id long, text string"),
    )
    assert collect_sorted(matches.select("document.doc_id", *matches.columns[2:])) == [
        (1, 30, 1.0, True, 0),
        (2, 30, 1.0, False, 0),
        (3, 30, 1.0, False, 1),
        (4, 30, 1.0, False, 0),
    ]


def test_name_after_capitalised_prefix_must_be_substituted_consistently(spark):
    # Synthetic benchmark item written for this test.
    template = "{} hid the key where only {} would ever think to look"
    cases = [(1, "Mary Ann", "Mary Ann"), (2, "Bob Lee", "Mary Ann")]
    docs = make_documents(
        spark,
        [(doc_id, f"Riddle: {template.format(*names)}") for doc_id, *names in cases],
    )
    items = create_small_df(
        spark, [(6, template.format("Tom", "Tom"))], "item_id long, text string"
    )
    assert collect_sorted(flag_contaminated(docs, items), "doc_id", "contaminated") == [
        (1, True),
        (2, False),
    ]


def test_flags_reparameterised_items_with_few_fixed_words(spark):
    # Synthetic questions and near misses written for this test.
    sort_template = "Sort the numbers {} from lowest to highest and add {} to each one"
    items = [
        "What is 15% of 80 dollars?",
        "Convert 5 miles to km.",
        sort_template.format("4 8 1 9 3 7 2 6 5 " * 2, 10),
    ]
    cases = [
        ("so: What is 20% of 50 euros? well", True),
        ("Task: What is twenty-five percent of 60 dollars?", True),
        ("Convert 3 kg to pounds.", True),
        (sort_template.format("14 18 11 19 13 17 12 16 15 " * 2, 20), True),
        ("Rent is 30% of 900 dollars.", False),
        ("What is 20% of 20 dollars?", True),
        ("What is 20 dollars of 20 dollars?", False),
        ("What is 20% of that?", False),
        ("14 18 11 19 13 17 12 16 15 " * 4, False),
    ]
    docs = make_documents(spark, [(n, text) for n, (text, _) in enumerate(cases)])
    flagged = flag_contaminated(
        docs, create_small_df(spark, enumerate(items), "item_id long, text string")
    )
    expected = [(n, float(is_copy), is_copy) for n, (_, is_copy) in enumerate(cases)]
    assert collect_sorted(flagged, "doc_id", "coverage", "reparameterised") == expected


@pytest.mark.parametrize("broadcast_windows", [0, 1_000])
def test_matches_short_items_with_one_word_substituted(
    spark, large_data_plans, monkeypatch, broadcast_windows
):
    monkeypatch.setattr(decontamination, "BROADCAST_WINDOWS", broadcast_windows)
    rng = random.Random(20)
    items = {n: generate_text(rng, n).split() for n in range(8, 23)}
    copies = [
        (n, [*words[:pos], "other", *words[pos + 1 :]])
        for n, words in items.items()
        for pos in range(n)
    ]
    half_copies = [
        (n, [*words[: n // 2], *generate_text(rng, n, "south").split()])
        for n, words in items.items()
    ]
    texts = [
        " ".join([generate_text(rng, n % 2 * 30, "south"), *words])
        for n, words in copies + half_copies
    ]
    benchmark = create_small_df(
        spark,
        [(n, " ".join(words)) for n, words in items.items()],
        "item_id long, text string",
    )
    matches = find_benchmark_matches(
        make_documents(spark, enumerate(texts)), benchmark
    ).select("document.doc_id", "item_id")
    assert collect_sorted(matches) == [
        (doc_id, n) for doc_id, (n, _) in enumerate(copies)
    ]


def test_match_reports_item_id_and_position(spark, benchmark):
    matches = find_benchmark_matches(
        make_documents(
            spark, [(8, f"Here is one: {ORIGINAL_QUESTION} Again: {ORIGINAL_QUESTION}")]
        ),
        benchmark,
    )
    assert collect_sorted(matches.select("document.doc_id", *matches.columns[1:])) == [
        (8, 1, 23, 1.0, False, 3)
    ]


def test_handles_edge_case_rows(spark, benchmark):
    long_text = f"{generate_text(random.Random(19), 200_000)} {ORIGINAL_QUESTION}"
    rows = [
        (None, ORIGINAL_QUESTION),
        (None, "fine"),
        (1, None),
        (2, ""),
        (3, ORIGINAL_QUESTION),
        (3, ORIGINAL_QUESTION),
        (4, long_text),
    ]
    docs = make_documents(
        spark, [(*row, "x", 0) for row in rows], "document string, item_id int"
    )
    expected_counts = [(None, 0), (None, 1), (1, 0), (2, 0), (3, 1), (3, 1), (4, 1)]
    assert (
        collect_sorted(flag_contaminated(docs, benchmark), "doc_id", "n_items")
        == expected_counts
    )
    assert collect_sorted(drop_contaminated(docs, benchmark)) == [
        (None, "fine", "x", 0),
        (1, None, "x", 0),
        (2, "", "x", 0),
    ]
    assert drop_contaminated(docs, benchmark.limit(0)).count() == len(rows)


def test_sample_documents_are_flagged_iff_they_contain_a_benchmark_item(
    spark, test_data
):
    def normalise(text):
        return " ".join(re.findall(r"\w+", text.casefold()))

    data_dir = str(test_data / "sf0.01")
    items = [
        normalise(text)
        for (text,) in collect_sorted(
            queries.read_table(spark, data_dir, "benchmark"), "text"
        )
    ]
    texts = [
        (row.doc_id, normalise(row.text))
        for row in queries.read_table(spark, data_dir, "documents").collect()
    ]
    expected = sorted(
        (doc_id, any(item in text for item in items)) for doc_id, text in texts
    )
    assert (
        collect_sorted(
            queries.benchmark_contamination(spark, data_dir), "doc_id", "contaminated"
        )
        == expected
    )

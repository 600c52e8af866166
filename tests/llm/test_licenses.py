import random
import re
from itertools import pairwise

import pytest

from subtally.llm.licenses import (
    BASE_PHRASES,
    TEMPLATES,
    WORD_PATTERN,
    scan_licenses,
    extract_bigrams,
)
from tests.llm.corpus import make_documents, apply_random_edits, generate_text
from tests.support import assert_same_rows, collect_sorted


def brute_force_matches(doc_id, text, percent, stride=20):
    """Compute the expected scan result by comparing every block of words with every template."""
    words = re.findall(WORD_PATTERN, text.lower())
    phrase_matches = [
        (pos, label)
        for phrase, label in BASE_PHRASES.items()
        for pos in range(len(words))
        if words[pos : pos + len(phrase.split())] == phrase.split()
    ]
    template_matches = []
    for start in range(0, max(len(words) - stride, 1), stride):
        block_bigrams = {
            " ".join(pair) for pair in pairwise(words[start : start + 2 * stride])
        }
        for template, label in TEMPLATES.items():
            template_bigrams = set(extract_bigrams(template))
            if 100 * len(block_bigrams & template_bigrams) >= percent * len(
                template_bigrams
            ):
                template_matches.append(
                    (
                        len(block_bigrams & template_bigrams) / len(template_bigrams),
                        -start,
                        label,
                    )
                )
    starts = [pos for pos, _ in phrase_matches]
    base_labels = {label for _, label in phrase_matches}
    return (
        *(
            doc_id,
            len(words),
            len(phrase_matches),
            min(starts, default=None),
            max(starts, default=None),
        ),
        *(
            ",".join(sorted(labels))
            for labels in (
                base_labels,
                base_labels | {label for *_, label in template_matches},
            )
        ),
        *(
            (max(template_matches)[0], -max(template_matches)[1])
            if template_matches
            else (0.0, None)
        ),
    )


@pytest.mark.parametrize("percent", [50, 80, 100])
def test_prefilters_do_not_drop_matches(spark, percent):
    rng = random.Random(17)

    def generate_text_with_notices():
        notices = (
            apply_random_edits(rng, notice, rng.randint(0, 2))
            for notice in rng.choices(list(TEMPLATES), k=2)
        )
        return "\n".join(
            f"{generate_text(rng, rng.randint(0, 70))} {notice}" for notice in notices
        )

    rows = [(n, generate_text_with_notices()) for n in range(300)]
    actual = scan_licenses(make_documents(spark, rows), percent=percent).collect()
    assert_same_rows(actual, [brute_force_matches(*row, percent) for row in rows])


def test_known_examples_and_edge_case_rows(spark):
    rows = [
        (None, "Released under\nthe MIT license."),
        (1, None),
        (2, "?!"),
        (3, "ALL rights_reserved; see CC-BY, cc by"),
        (3, "ALL rights_reserved; see CC-BY, cc by"),
        (4, "Rights for all who reserved. écc by"),
        (5, "word " * 300_000 + "General Public License"),
    ]
    actual = scan_licenses(
        make_documents(spark, [(*row, 1, 2) for row in rows], "words int, labels int")
    )
    assert collect_sorted(actual) == [
        (None, 5, 0, None, None, "", "mit", 1.0, 0),
        (1, 0, 0, None, None, "", "", 0.0, None),
        (2, 0, 0, None, None, "", "", 0.0, None),
        *[(3, 8, 3, 0, 6, "cc-by,reserved", "cc-by,reserved", 1.0, 0)] * 2,
        (4, 7, 0, None, None, "", "", 0.0, None),
        (5, 300_003, 1, 300_000, 300_000, "gpl", "gpl", 0.0, None),
    ]

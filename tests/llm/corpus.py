"""Helpers for building small synthetic corpora."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from subtally.operators.frames import create_small_df

SYLLABLES = {
    "north": "ka ki ko tta lla nen uu aa hy vä mi sa".split(),
    "south": "za zo gli cci ono etto bel pra mo ri tu".split(),
    "east": "ща жи ко ва ну ст ре мо до ль".split(),
}


def make_documents(
    spark: SparkSession, rows: Iterable[Sequence], extra_schema: str = ""
) -> DataFrame:
    """Create a three-partition DataFrame with (doc_id, text) plus any columns in `extra_schema`."""
    return create_small_df(
        spark, rows, f"doc_id long, text string{extra_schema and ', '}{extra_schema}"
    ).repartition(3)


def generate_text(rng: random.Random, n_words: int, language: str = "north") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    """Return the text with random word-level edits applied."""
    words = text.split()
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = (
            generate_text(rng, rng.randint(0, 2)).split() or words[pos : pos + 1]
        )
    return " ".join(words)

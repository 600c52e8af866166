"""Learn a lexicon of abusive words, stems and their spelling variants from labelled texts."""

import math
import re
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, log

from subtally.llm.levenshtein import STEM_MARKER, FuzzyLexicon, Match
from subtally.llm.tasks import (
    Rows,
    batch_by_weight,
    map_partitions_to_rows,
    map_partitions_to_batches,
)
from subtally.operators.frames import collect_summary
from subtally.sources.scratch import materialize

# Matches words, including embedded symbols used to evade filters.
WORD_PATTERN = re.compile(r"\w+(?:[*@$!]\w+)*")

# Individual inflected forms may be too rare to score, so prefixes of these lengths are scored too.
STEM_LENGTHS = (4, 5, 6)


@dataclass(frozen=True)
class Lexicon:
    """Terms with their maximum edit distances, and the probability that a matching word makes a text toxic.

    `known` holds the probabilities of words seen in training. `unseen` is the fallback, keyed by (term, edit distance).
    """

    max_edits: Mapping[str, int]
    known: Mapping[str, float]
    unseen: Mapping[Match, float]

    def toxicity(self, word: str, match: Match) -> float:
        return self.known.get(word, self.unseen[match])


def max_edit_distance(term: str) -> int:
    """Return the allowed edit distance: one per four characters, capped at two, or zero for a stem."""
    return 0 if term.endswith(STEM_MARKER) else min(len(term) // 4, 2)


def learn_lexicon(
    examples_df: DataFrame, max_words: int, clean_weight: float = 1.0
) -> Lexicon:
    """Learn a lexicon from the materialized `examples_df` (text, label), where label 1 is toxic and 0 is clean.

    Includes every term and spelling variant the data supports. Raises ValueError if either count exceeds `max_words`.

    If the labels were sampled at different rates, `clean_weight` is the weight of a clean example relative to a
    toxic one. Probabilities are reweighted accordingly, while statistical significance uses the unweighted counts.
    """
    counts_df = materialize(_count_words_by_label(examples_df))
    toxic, clean = counts_df.agg(F.sum("toxic"), F.sum("clean")).first()
    if not toxic or not clean:
        return Lexicon({}, {}, {})
    base_rate = toxic / (toxic + clean)

    candidates = _select_candidate_terms(counts_df, base_rate, clean_weight, max_words)
    max_edits = {
        word: max_edit_distance(word)
        for word in _drop_confounded_terms(examples_df, candidates, clean_weight)
    }
    precision = {
        word: (candidates[word][0] + base_rate / 4) / (sum(candidates[word]) + 1 / 4)
        for word in max_edits
    }
    return _classify_spelling_variants(
        counts_df, max_edits, precision, base_rate, clean_weight, max_words
    )


def _extract_words_and_stems(text: str) -> tuple[set[str], set[str]]:
    words = set(WORD_PATTERN.findall(text.lower()))
    return words, {
        word[:length] + STEM_MARKER
        for length in STEM_LENGTHS
        for word in words
        if len(word) >= length
    }


def _count_words_by_label(examples_df: DataFrame) -> DataFrame:
    """Count the toxic and clean texts that contain each word or stem."""

    def count_partition(rows: Rows) -> Iterator[Sequence]:
        for batch in batch_by_weight(rows, lambda row: len(row[0]) + 100, 4_000_000):
            doc_freqs = {0: Counter(), 1: Counter()}
            for text, label in batch:
                doc_freqs[label].update(chain(*_extract_words_and_stems(text)))
            for label, counter in doc_freqs.items():
                yield list(counter), [label] * len(counter), list(counter.values())

    partial_df = map_partitions_to_batches(
        examples_df.select("text", "label"),
        count_partition,
        "word string, label int, texts long",
    )
    toxic = col("texts") * col("label")
    return partial_df.groupBy("word").agg(
        F.sum(toxic).alias("toxic"), F.sum(col("texts") - toxic).alias("clean")
    )


def _select_candidate_terms(
    counts_df: DataFrame, base_rate: float, clean_weight: float, max_words: int
) -> dict[str, tuple[int, int]]:
    """Return words that occur mostly in toxic texts with their (toxic, clean) counts, most significant first.

    Significance is the log-likelihood ratio against the base rate. Its threshold is corrected for multiple
    comparisons across all words frequent enough to be tested.
    """
    doc_freq = col("toxic") + col("clean")
    frequent_df = counts_df.filter(doc_freq >= 3)
    log_likelihood_ratio = sum(
        coalesce(col(name) * log(col(name) / doc_freq / rate), lit(0.0))
        for name, rate in (("toxic", base_rate), ("clean", 1 - base_rate))
    )
    weighted_doc_freq = col("toxic") + clean_weight * col("clean")
    is_mostly_toxic = (
        col("toxic")
        > weighted_doc_freq * (1 + _correct_for_sampling(base_rate, clean_weight)) / 2
    )
    is_candidate = is_mostly_toxic & (
        log_likelihood_ratio > math.log(frequent_df.count() + 1)
    )
    ranked_df = frequent_df.filter(is_candidate).orderBy(
        log_likelihood_ratio.desc(), _is_stem(), desc(F.length("word")), "word"
    )
    return {
        word: (toxic, clean)
        for word, toxic, clean in collect_summary(ranked_df, max_words)
    }


def _correct_for_sampling(toxic_rate: float, clean_weight: float) -> float:
    """Convert the toxic rate in the sample to the rate in the full population."""
    return toxic_rate / (toxic_rate + clean_weight * (1 - toxic_rate))


def _is_stem() -> Column:
    return col("word").endswith(STEM_MARKER)


def _drop_confounded_terms(
    examples_df: DataFrame,
    candidates: Mapping[str, tuple[int, int]],
    clean_weight: float,
) -> list[str]:
    """Drop candidates that merely co-occur with stronger ones, such as neutral words in a duplicated toxic text.

    After excluding the toxic texts explained by any single stronger candidate, over a fifth must remain, and they
    must outnumber the weighted clean texts. A stem never explains away a word, since only whole words are fuzzy
    matched. A stem is also explained away by a longer candidate it prefixes, so "pathetic" does not flag "path".
    """
    rank = {word: i for i, word in enumerate(candidates)}

    def pair_with_top_term(rows: Rows) -> Iterator[tuple]:
        for (text,) in rows:
            words, stems = (
                tokens & rank.keys() for tokens in _extract_words_and_stems(text)
            )
            for terms, confounders in ((words, words), (stems, words | stems)):
                top_term = min(confounders, key=rank.get, default=None)
                yield from ((word, top_term) for word in terms if word != top_term)

    pairs_df = map_partitions_to_rows(
        examples_df.filter(col("label") == 1).select("text"),
        pair_with_top_term,
        "word string, leader string",
    )
    explained_counts = dict(
        pairs_df.groupBy("word", "leader")
        .count()
        .groupBy("word")
        .max("count")
        .collect()
    )
    for word, (toxic, _) in candidates.items():
        for stem in _extract_words_and_stems(word)[1] - {word}:
            explained_counts[stem] = max(explained_counts.get(stem, 0), toxic)
    return [
        word
        for word, (toxic, clean) in candidates.items()
        if toxic - explained_counts.get(word, 0) > max(clean_weight * clean, toxic / 5)
    ]


def _classify_spelling_variants(
    counts_df: DataFrame,
    max_edits: Mapping[str, int],
    precision: Mapping[str, float],
    base_rate: float,
    clean_weight: float,
    max_words: int,
) -> Lexicon:
    """Distinguish misspellings of a term from unrelated words within its edit distance, such as "closer" for "loser".

    Words seen in training are scored from the labels of their texts. Words seen only once determine the prior for
    unseen words at the same edit distance from the same term. `precision` and `base_rate` are sample statistics.
    """

    def match_terms(rows: Rows) -> Iterator[tuple]:
        nearest = FuzzyLexicon(max_edits).nearest
        return (
            (word, toxic, clean, *match)
            for word, toxic, clean in rows
            if (match := nearest(word))
        )

    matches_df = map_partitions_to_rows(
        counts_df.filter(~_is_stem()),
        match_terms,
        "word string, toxic long, clean long, term string, edits int",
    )
    variants = collect_summary(
        materialize(matches_df.filter(col("word") != col("term"))), max_words
    )
    singleton_counts = Counter(
        (term, edits, toxic)
        for _, toxic, clean, term, edits in variants
        if toxic + clean == 1
    )

    priors = {}
    for term, max_distance in max_edits.items():
        for edits in range(max_distance + 1):
            toxic, clean = (
                singleton_counts[term, edits, 1],
                singleton_counts[term, edits, 0],
            )
            priors[term, edits] = (toxic + 0.99 - edits**2 / len(term)) / (
                toxic + clean_weight * clean + 1
            )

    known = {}
    term_probs = {
        term: _correct_for_sampling(rate, clean_weight)
        for term, rate in precision.items()
    }
    for word, toxic, clean, term, edits in variants:
        log_odds = (
            math.log(priors[term, edits] / (1 - priors[term, edits]))
            + toxic * math.log(precision[term] / base_rate)
            + clean * math.log((1 - precision[term]) / (1 - base_rate))
        )
        known[word] = term_probs[term] * (1 + math.tanh(log_odds / 2)) / 2
    return Lexicon(
        max_edits,
        known,
        {match: prior * term_probs[match[0]] for match, prior in priors.items()},
    )

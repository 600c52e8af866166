"""Score texts for toxicity using a fuzzy lexicon and the context of each hit.

Every word is looked up in the lexicon, allowing for misspellings. A hit's context window determines the probability
that it is direct abuse rather than quoted or reported speech. A text is toxic if any of its hits is abusive.
"""

import math
import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from subtally.llm.hashing import hash_shingles
from subtally.llm.levenshtein import FuzzyLexicon
from subtally.llm.rows import sample_per_label
from subtally.llm.tasks import Rows, add_computed_columns, map_partitions_to_rows
from subtally.llm.toxic_lexicon import WORD_PATTERN, Lexicon, learn_lexicon
from subtally.operators.frames import deduplicate_by_key
from subtally.sources.scratch import materialize

WINDOW_WORDS = 5

# English, French, German and Spanish cues for reported speech and second-person address.
REPORTING_WORDS = frozenset(
    """said says wrote writes called calling quoted quotes word words term insult slur
    dit écrit traité mot terme insulte sagte schrieb nannte wort begriff beleidigung
    dijo escribió llamó palabra término insulto""".split()
)
SECOND_PERSON_WORDS = frozenset(
    "you your yourself tu toi vous du dich dein tú eres usted".split()
)

# Matches a quoted passage within a single line, or an email-style quoted line.
_QUOTATION_PATTERN = re.compile(
    r""" "[^"\n]{1,300}" | [“„][^“”\n]{1,300}[”“] | «[^»\n]{1,300}» | (?<!\w)['‘][^'’\n]{1,300}['’](?!\w) | ^>.*""",
    re.MULTILINE | re.VERBOSE,
)

# Prior weights for the log odds that a hit is abusive. In order: the intercept and word log-odds coefficient for
# unquoted hits, a separate intercept for quoted hits (updated only by quoted examples), and the coefficients for
# nearby reporting and second-person words, which apply to both kinds of hit.
PRIOR_WEIGHTS = (0.0, 1.0, -1.5, -1.5, 0.5)
_PRIOR_STRENGTH = 2.0
_MAX_CACHED_WORDS = 300_000

Hit = tuple[float, float, float, float, float]


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, context feature weights, and the background toxicity rate of texts without hits."""

    lexicon: Lexicon
    weights: tuple[float, ...] = PRIOR_WEIGHTS
    background: float = 0.0


def train_toxicity_model(
    docs_df: DataFrame,
    labels_df: DataFrame,
    examples_per_label: int = 20_000,
    max_words: int = 500_000,
) -> ToxicityModel:
    """Train a model on `docs_df` (doc_id, text) and a stratified random sample of `labels_df` (doc_id, toxic).

    The sample has up to roughly `examples_per_label` rows per label, and at most twice that in total. Labels other
    than 0 and 1, null ids and blank texts are ignored, and texts are deduplicated. If either class is missing,
    every score is 0. The lexicon is shipped to every task and is never truncated: a ValueError is raised if the
    sample supports more than `max_words` terms or spelling variants.

    Counts are reweighted by each label's sampling rate, so scores are probabilities over all labelled texts.
    """
    valid_labels_df = labels_df.select(
        "doc_id", col("toxic").cast("int").alias("label")
    ).filter(col("label").isin(0, 1))
    sampled_df = docs_df.select("doc_id", "text").join(
        broadcast(sample_per_label(valid_labels_df, examples_per_label)), "doc_id"
    )
    examples_df = materialize(_deduplicate_by_minhash(sampled_df))
    label_counts = Counter(
        dict(valid_labels_df.dropna().groupBy("label").count().collect())
    )
    clean_weight = max(label_counts[0], examples_per_label) / max(
        label_counts[1], examples_per_label
    )
    lexicon = learn_lexicon(examples_df, max_words, clean_weight)
    return (
        _fit_context_weights(examples_df, lexicon, clean_weight)
        if lexicon.max_edits
        else ToxicityModel(lexicon)
    )


def score_toxicity(docs_df: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score` (0 to 1), `n_hits` and `n_quoted` for the full `text`, replacing columns with those names.

    Texts without hits, including null or empty ones, get the model's background score. No other column is used.
    """

    def create_scorer() -> Callable[[list], Iterator[tuple]]:
        matcher = _LexiconMatcher(model.lexicon)

        def score_text(text: str | None) -> tuple[float, int, int]:
            hits = matcher.hits(text)
            no_abuse_prob = (
                math.exp(-np.logaddexp(0, np.dot(hits, model.weights)).sum())
                if hits
                else 1.0
            )
            return (
                1 - (1 - model.background) * no_abuse_prob,
                len(hits),
                int(sum(quoted for _, _, quoted, *_ in hits)),
            )

        return lambda texts: map(score_text, texts)

    return add_computed_columns(
        docs_df,
        col("text").cast("string"),
        create_scorer,
        "score double, n_hits long, n_quoted long",
    )


class _LexiconMatcher:
    """Matches texts against a lexicon, keeping a bounded cache of non-abusive words."""

    def __init__(self, lexicon: Lexicon):
        self._lexicon = lexicon
        self._nearest = FuzzyLexicon(lexicon.max_edits).nearest
        self._harmless: set[str] = set()

    def hits(self, text: str | None) -> list[Hit]:
        """Return a feature vector for each hit, with features in the order of `PRIOR_WEIGHTS`."""
        text = (text or "").lower()
        words = WORD_PATTERN.findall(text)
        log_odds = self._abusive(set(words))
        if not log_odds:
            return []
        quote_boundaries = [
            offset
            for match in _QUOTATION_PATTERN.finditer(text)
            for offset in match.span()
        ]
        hits = []
        for i, (word, match) in enumerate(
            zip(words, WORD_PATTERN.finditer(text), strict=True)
        ):
            if word in log_odds:
                window = words[max(i - WINDOW_WORDS, 0) : i + WINDOW_WORDS + 1]
                quoted = bisect_right(quote_boundaries, match.start()) % 2
                reported, addressed = (
                    not cues.isdisjoint(window)
                    for cues in (REPORTING_WORDS, SECOND_PERSON_WORDS)
                )
                base_features = (
                    (0.0, 0.0, 1.0) if quoted else (1.0, log_odds[word], 0.0)
                )
                hits.append((*base_features, float(reported), float(addressed)))
        return hits

    def _abusive(self, words: set[str]) -> dict[str, float]:
        """Return the log odds of words with toxicity above 0.5, capped so that context can still override them."""
        if len(self._harmless) > _MAX_CACHED_WORDS:
            self._harmless.clear()
        log_odds = {}
        uncached_words = words - self._harmless
        for word in uncached_words:
            if (match := self._nearest(word)) and (
                prob := min(self._lexicon.toxicity(word, match), 0.95)
            ) > 0.5:
                log_odds[word] = round(math.log(prob / (1 - prob)), 1)
        self._harmless.update(uncached_words.difference(log_odds))
        return log_odds


def _deduplicate_by_minhash(examples_df: DataFrame) -> DataFrame:
    """Keep one example per label and minimum shingle hash, so that duplicated texts do not inflate the counts."""

    def add_minhash(rows: Rows) -> Iterator[tuple]:
        for text, label, draw in rows:
            if len(shingles := hash_shingles(text and text.encode(), 8)):
                yield text, label, draw, int(shingles[0] >> np.uint64(1))

    input_df = examples_df.select(col("text").cast("string"), "label", "draw")
    hashed_df = map_partitions_to_rows(
        input_df, add_minhash, "text string, label int, draw int, family long"
    )
    return deduplicate_by_key(
        hashed_df, ["family", "label"], {"draw": "lowest"}
    ).select("text", "label")


def _fit_context_weights(
    examples_df: DataFrame, lexicon: Lexicon, clean_weight: float
) -> ToxicityModel:
    """Fit the context weights with AdaGrad, regularized toward their priors. Clean examples get weight `clean_weight`.

    Only each example's distinct hit features and their counts are collected, and those have low cardinality.
    """

    def count_hits(rows: Rows) -> Iterator[tuple]:
        matcher = _LexiconMatcher(lexicon)
        for text, label in rows:
            yield label, sorted(
                [*hit, float(count)]
                for hit, count in Counter(matcher.hits(text)).items()
            )

    hit_counts_df = map_partitions_to_rows(
        examples_df, count_hits, "label int, hits array<array<double>>"
    )
    patterns = sorted(hit_counts_df.groupBy("label", "hits").count().collect())
    no_hit_counts = Counter(
        {label: count for label, hits, count in patterns if not hits}
    )
    background = min(
        (no_hit_counts[1] + 0.1)
        / (no_hit_counts[1] + clean_weight * no_hit_counts[0] + 1),
        0.25,
    )
    patterns = [pattern for pattern in patterns if pattern.hits]
    if not patterns:
        return ToxicityModel(lexicon, PRIOR_WEIGHTS, background)

    is_toxic, sample_weights = np.array(
        [(label, n if label else clean_weight * n) for label, _, n in patterns]
    ).T
    hit_matrix = np.array([hit for pattern in patterns for hit in pattern.hits])
    features = hit_matrix[:, :-1]
    hit_counts = hit_matrix[:, -1]
    pattern_idx = np.repeat(
        np.arange(len(patterns)), [len(pattern.hits) for pattern in patterns]
    )
    weights = np.array(PRIOR_WEIGHTS)
    squared_grad_sum = 1.0
    for _ in range(300):
        log_odds = features @ weights
        clean_prob = (1 - background) * np.exp(
            -np.bincount(pattern_idx, hit_counts * np.logaddexp(0, log_odds))
        )
        pattern_grad = sample_weights * np.where(
            is_toxic, clean_prob / (1 - clean_prob), -1
        )
        abuse_prob = (1 + np.tanh(log_odds / 2)) / 2
        gradient = features.T @ (
            pattern_grad[pattern_idx] * hit_counts * abuse_prob
        ) - _PRIOR_STRENGTH * (weights - PRIOR_WEIGHTS)
        squared_grad_sum += gradient**2
        weights += 0.5 * gradient / np.sqrt(squared_grad_sum)
    return ToxicityModel(lexicon, tuple(weights.tolist()), background)

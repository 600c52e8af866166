"""Language identification by kernel ridge regression on a string kernel.

The blended-spectrum presence kernel counts the character n-grams of every length up to `MAX_NGRAM_LENGTH` that two
texts share, normalized so that self-similarity is 1. The Nystrom method approximates it using a few landmark texts,
and a one-vs-rest ridge regression is fitted for each language.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from subtally.llm.hashing import sorted_distinct
from subtally.llm.rows import sample_per_label
from subtally.llm.tasks import (
    Rows,
    add_computed_columns,
    batch_by_weight,
    map_partitions_to_rows,
    sum_vectors,
)
from subtally.operators.frames import deduplicate_by_key
from subtally.sources.scratch import materialize

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4

# N-grams are hashed to this many bits, which bounds the model size regardless of script or text length.
_NGRAM_HASH_BITS = 20
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_MAX_PRESENCE_CELLS = 2_000_000
# Kernel values are quantized with this scale so that their sums are exact regardless of aggregation order.
_QUANTIZATION_SCALE = 2.0**16
_ASCII_NON_LETTERS = bytes(code for code in range(128) if not chr(code).isalpha())
_TO_SPACES = bytes.maketrans(_ASCII_NON_LETTERS, b" " * len(_ASCII_NON_LETTERS))


@dataclass(frozen=True)
class LanguageClassifier:
    """A trained classifier. `weights` has one row per landmark n-gram and one column per language.

    The weights are the landmarks' presence matrix times the regression coefficients. Multiplying a batch's presence
    matrix by the weights is therefore equivalent to multiplying its kernel matrix by the coefficients.
    """

    languages: Sequence[str]
    grams: np.ndarray
    weights: np.ndarray


def train_language_classifier(
    docs: DataFrame,
    examples_per_language: int = 5_000,
    landmarks: int = 384,
    ridge: float = 0.01,
) -> LanguageClassifier:
    """Train a classifier on a stratified random sample of `docs` (doc_id, text, lang).

    On average, at most `examples_per_language` rows are sampled per language. Examples and landmarks are roughly
    balanced across languages, and every language gets at least one landmark, even if the total exceeds `landmarks`.
    Rows with no id, no language or no letters are ignored, and duplicate rows count once. If there are no examples,
    the returned classifier has no languages.
    """
    labelled = docs.select(
        "doc_id", col("lang").cast("string").alias("label"), col("text").cast("string")
    )
    sample = labelled.join(
        broadcast(sample_per_label(labelled, examples_per_language)),
        ["doc_id", "label"],
    )
    examples = materialize(
        deduplicate_by_key(
            sample.filter(col("text").rlike(r"\p{L}")),
            ["label", "draw"],
            {"text": "lowest"},
        )
    )
    languages = sorted(
        label for (label,) in examples.select("label").distinct().collect()
    )
    if not languages:
        return LanguageClassifier(
            [], np.zeros(0, np.uint32), np.zeros((0, 0), np.float32)
        )

    sample_keys = examples.select("label", "draw")
    landmark_keys = (
        sample_keys.join(
            broadcast(sample_keys.groupBy("label").agg(F.min("draw").alias("lowest"))),
            "label",
        )
        .orderBy(col("draw") > col("lowest"), "draw", "label")
        .limit(max(landmarks, len(languages)))
        .drop("lowest")
    )
    basis = _LandmarkIndex(
        _collect_ngram_sets(examples.join(broadcast(landmark_keys), ["label", "draw"]))
    )
    moments = _compute_normal_equations(
        examples.select("text", "label"), basis, languages
    )

    eigenvalues, eigenvectors = np.linalg.eigh(basis.kernel(basis.spectra))
    above_cutoff = eigenvalues > 1e-3
    whitening = eigenvectors[:, above_cutoff] / np.sqrt(eigenvalues[above_cutoff])
    covariance = whitening.T @ moments[:, : len(basis)] @ whitening + ridge * np.eye(
        above_cutoff.sum()
    )
    coefficients = whitening @ np.linalg.solve(
        covariance, whitening.T @ moments[:, len(basis) :]
    )
    return LanguageClassifier(languages, basis.grams, basis.gram_weights(coefficients))


def identify_language(docs: DataFrame, classifier: LanguageClassifier) -> DataFrame:
    """Classify the full `text` and add `lang_pred` and `score`, replacing any existing columns with those names.

    The score is the highest regression output, clipped to [0, 1]; ties are broken alphabetically by language. A text
    that is null or has no letters gets 'und' with score 0, as does every text if the classifier has no languages.
    """

    def make_predictor() -> Callable[[list], Iterator[tuple]]:
        column_lookup = _lookup_ngram_columns(classifier.grams)
        weights = np.vstack(
            [classifier.weights, np.zeros((1, len(classifier.languages)), np.float32)]
        )

        def predict(texts: list[str | None]) -> Iterator[tuple]:
            for batch in batch_by_weight(
                map(spectrum, texts),
                lambda ngrams: len(ngrams) + len(weights),
                _MAX_PRESENCE_CELLS,
            ):
                presence = np.zeros((len(batch), len(weights)), np.float32)
                for row, ngrams in zip(presence, batch, strict=True):
                    row[column_lookup.take(ngrams)] = 1
                for ngrams, scores in zip(
                    batch, (presence @ weights).tolist(), strict=True
                ):
                    if len(ngrams) and scores:
                        best_score = max(scores)
                        yield classifier.languages[scores.index(best_score)], min(
                            max(best_score / len(ngrams) ** 0.5, 0.0), 1.0
                        )
                    else:
                        yield UNDETERMINED, 0.0

        return predict

    return add_computed_columns(
        docs,
        col("text").cast("string"),
        make_predictor,
        "lang_pred string, score double",
    )


def spectrum(text: str | None) -> np.ndarray:
    """Return the sorted hashes of the text's distinct n-grams, or an empty array if it has no letters.

    Case is ignored, and ASCII digits and punctuation are treated as spaces.
    """
    if not text or not any(map(str.isalpha, text)):
        return np.zeros(0, np.uint32)
    normalized = f" {text.lower()} ".encode().translate(_TO_SPACES).decode()
    code_points = np.frombuffer(normalized.encode("utf-32-le"), np.uint32)
    hashes = [code_points * _HASH_MULTIPLIER]
    for prefix_length in range(1, MAX_NGRAM_LENGTH):
        hashes.append(
            (hashes[-1][:-1] ^ code_points[prefix_length:]) * _HASH_MULTIPLIER
        )
    return sorted_distinct(np.concatenate(hashes) >> np.uint32(32 - _NGRAM_HASH_BITS))


class _LandmarkIndex:
    """An inverted index that maps each n-gram to a bitmap of the landmark texts containing it."""

    def __init__(self, spectra: Sequence[np.ndarray]):
        self.spectra = spectra
        self.grams = sorted_distinct(np.concatenate(spectra))
        self._norms = np.sqrt([len(ngrams) for ngrams in spectra])
        self._holders = np.zeros((len(self.grams), (len(spectra) + 7) // 8), np.uint8)
        for index, ngrams in enumerate(spectra):
            self._holders[np.searchsorted(self.grams, ngrams), index // 8] |= (
                0x80 >> index % 8
            )

    def __len__(self) -> int:
        return len(self.spectra)

    def kernel(self, spectra: Sequence[np.ndarray]) -> np.ndarray:
        """Compute the kernel matrix, with one row per text and one column per landmark."""
        column_lookup = _lookup_ngram_columns(self.grams)
        kernel_matrix = np.zeros((len(spectra), len(self)))
        for row, ngrams in zip(kernel_matrix, spectra, strict=True):
            vocab_indices = column_lookup[ngrams]
            vocab_indices = vocab_indices[vocab_indices < len(self.grams)]
            for offset in range(0, len(vocab_indices), 32_768):
                bits = np.unpackbits(
                    self._holders[vocab_indices[offset : offset + 32_768]],
                    axis=1,
                    count=len(self),
                )
                row += bits.sum(axis=0, dtype=np.uint16) / np.sqrt(len(ngrams))
        return kernel_matrix / self._norms

    def gram_weights(self, coefficients: np.ndarray) -> np.ndarray:
        """Return n-gram weights, quantized so each text's sum is exact in float32 regardless of its batch position."""
        weights = np.zeros((len(self.grams), coefficients.shape[1]))
        for ngrams, row in zip(
            self.spectra, coefficients / self._norms[:, None], strict=True
        ):
            weights[np.searchsorted(self.grams, ngrams)] += row
        step = 2.0 ** (np.ceil(np.log2(abs(weights).sum(axis=0).max())) - 23)
        return (np.round(weights / step) * step).astype(np.float32)


def _lookup_ngram_columns(ngrams: np.ndarray) -> np.ndarray:
    """Build a lookup table from each hash to its index in `ngrams`. Unknown hashes map to `len(ngrams)`."""
    column_lookup = np.full(1 << _NGRAM_HASH_BITS, len(ngrams), np.int32)
    column_lookup[ngrams] = np.arange(len(ngrams))
    return column_lookup


def _collect_ngram_sets(landmarks: DataFrame) -> list[np.ndarray]:
    texts = landmarks.select("text")
    packed = map_partitions_to_rows(
        texts,
        lambda rows: ((spectrum(text).tobytes(),) for (text,) in rows),
        "grams binary",
    )
    return [
        np.frombuffer(ngrams, np.uint32)
        for (ngrams,) in sorted(packed.distinct().collect())
        if ngrams
    ]


def _compute_normal_equations(
    examples: DataFrame, basis: _LandmarkIndex, languages: Sequence[str]
) -> np.ndarray:
    """Return [K'K | K'Y], where K is the example-by-landmark kernel matrix and Y holds one-hot language labels."""
    shape = (len(basis), len(basis) + len(languages))

    def accumulate_moments(rows: Rows) -> np.ndarray:
        moments = np.zeros(shape)
        for batch in batch_by_weight(rows, lambda row: len(row[0]) + 1_000, 2_000_000):
            kernel = (
                np.round(
                    basis.kernel([spectrum(text) for text, _ in batch])
                    * _QUANTIZATION_SCALE
                )
                / _QUANTIZATION_SCALE
            )
            targets = np.array(
                [[label == language for language in languages] for _, label in batch]
            )
            moments += kernel.T @ np.hstack([kernel, targets])
        return moments.ravel()

    return sum_vectors(examples, accumulate_moments, shape[0] * shape[1]).reshape(shape)

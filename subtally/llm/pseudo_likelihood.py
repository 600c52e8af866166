"""Document scoring by masked pseudo-likelihood: the sum of log P(word | left and right context) over all words.

Every word frequent enough to train on gets a dedicated symbol in the window network, with no cap on vocabulary size.
Rarer words are hashed into shared symbols, and a word's probability within its symbol is its share of the exact corpus
counts, so no word is ever out of vocabulary.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby, pairwise

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    explode,
    lit,
    log,
    pmod,
    try_divide,
)

from subtally.llm.hashing import hash_words_batch, find_run_starts
from subtally.llm.rows import document_key, hash_fraction
from subtally.llm.tasks import (
    BATCH_BYTES,
    Rows,
    batch_by_weight,
    map_partitions_to_rows,
    map_partitions_to_batches,
)
from subtally.llm.window_network import (
    PAD_SYMBOL,
    CONTEXT_RADIUS,
    MIN_SYMBOLS,
    EMBEDDING_DIM,
    WindowNetwork,
    aligned_copy,
    init_parameters,
)
from subtally.operators.joins import join_dimension
from subtally.sources.scratch import materialize

SHARED_SYMBOLS = 256
# Fractions of the corpus after which the per-task networks are averaged. They diverge fastest early in training.
AVERAGING_POINTS = (0.03, 0.15, 0.5, 1.0)

_TEXT_BATCH_BYTES = 2_000_000
_BLOCK_ROWS = 1_024
_RANGE_BITS = 10


@dataclass(frozen=True)
class Vocabulary:
    """The words broadcast to tasks, most frequent first, and the corpus-wide count of each symbol.

    The first `n_own` words have dedicated symbols.
    """

    words: np.ndarray
    counts: np.ndarray
    symbol_counts: np.ndarray
    n_own: int

    @cached_property
    def index(self) -> pd.Index:
        """Word-to-rank lookup, built once per worker and reused across its tasks."""
        return pd.Index(self.words)


@dataclass(frozen=True)
class MaskedLanguageModel:
    """The trained parameters, the vocabulary, and a materialized (word, count) table covering every word hash."""

    parameters: np.ndarray
    vocabulary: Vocabulary
    word_counts: DataFrame


def train_masked_model(
    docs: DataFrame,
    epochs: int = 1,
    learning_rate: float = 0.01,
    carried_words: int = 2_000_000,
    min_count: int = 5,
) -> MaskedLanguageModel:
    """Count and train on every word in `text`. Words are split on whitespace and ASCII letters are lowercased.

    Each word that occurs at least `min_count` times gets its own embedding and output, so the network, which every task
    holds, grows with the vocabulary. Counts of rarer words are broadcast if the word makes up at least
    1 / `carried_words` of the corpus; all others are looked up with a join.

    Each task trains on its own documents, and the networks are averaged at the `AVERAGING_POINTS`, so scores depend
    slightly on the partitioning. An empty corpus gives a model with a uniform distribution over symbols.
    """
    texts = docs.select(
        col("text").cast("binary"), hash_fraction("doc_id").alias("turn")
    )
    word_counts = materialize(_count_words(texts.select("text")))
    vocabulary = _build_vocabulary(word_counts, carried_words, min_count)
    parameters = init_parameters(vocabulary.symbol_counts)
    rounds = (
        list(zip((0.0, *AVERAGING_POINTS), AVERAGING_POINTS, strict=False)) * epochs
    )
    for round_index, (start, end) in enumerate(rounds):
        round_texts = texts.where((col("turn") >= start) & (col("turn") < end)).select(
            "text"
        )
        _train_and_average(
            round_texts,
            vocabulary,
            parameters,
            learning_rate * (1 - round_index / len(rounds)),
        )
    return MaskedLanguageModel(parameters, vocabulary, word_counts)


def score_pseudo_likelihood(docs: DataFrame, model: MaskedLanguageModel) -> DataFrame:
    """Return (doc_id, n_tokens, log_likelihood, pseudo_perplexity) for every row of `docs` (doc_id, text).

    Logarithms are natural. A text that is null or has no words gets log_likelihood 0 and a null pseudo_perplexity.
    Unseen words are given a count of 1. Rows with null or duplicate ids are scored independently.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (model.parameters, model.vocabulary)
    )

    def score_partition(rows: Rows) -> Iterator[tuple]:
        parameters, vocabulary = broadcast_model.value
        network = WindowNetwork(aligned_copy(parameters))
        totals = vocabulary.symbol_counts
        log_counts = np.log(np.append(vocabulary.counts, 1))
        log_totals = np.log(totals[:SHARED_SYMBOLS] + 1)
        for batch in batch_by_weight(rows, _text_bytes, _TEXT_BATCH_BYTES):
            stream = _TokenStream(
                [text for text, *_ in batch], vocabulary.index, vocabulary.n_own
            )
            log_probs = network.log_probabilities(stream.symbols, stream.positions)
            # Only shared symbols need adjusting: a word with a dedicated symbol gets its full probability.
            shared_idx = stream.sharing
            log_probs[shared_idx] += (
                log_counts[stream.ranks[shared_idx]]
                - log_totals[stream.symbols[stream.positions[shared_idx]]]
            )
            doc_scores = np.bincount(stream.owners, log_probs, len(batch)).tolist()
            rare_idx = shared_idx[stream.ranks[shared_idx] < 0]
            rare_words = stream.words[rare_idx]
            offsets = (
                stream.owners[rare_idx].searchsorted(np.arange(len(batch) + 1)).tolist()
            )
            for i, (_, doc_key) in enumerate(batch):
                yield doc_key, stream.lengths[i], doc_scores[i], rare_words[
                    offsets[i] : offsets[i + 1]
                ]

    key_type = f"struct<doc_id: {dict(docs.select('doc_id').toDF('id').dtypes)['id']}, text_hash: long>"
    schema = f"document {key_type}, n_tokens long, partial double, rare array<long>"
    scored = materialize(
        map_partitions_to_rows(
            docs.select(col("text").cast("binary"), document_key()),
            score_partition,
            schema,
        )
    )
    broadcast_model.destroy()

    rare_words = scored.dropDuplicates(["document"]).select(
        "document", explode("rare").alias("word")
    )
    repeated_words = model.word_counts.where(col("count") > 1)
    rare_counts = join_dimension(
        rare_words, repeated_words, "word", "inner", spread_by="document"
    )
    corrections = rare_counts.groupBy("document").agg(F.sum(log("count")).alias("rest"))
    log_likelihood = col("partial") + coalesce("rest", lit(0.0))
    return scored.join(corrections, "document", "left").select(
        "document.doc_id",
        "n_tokens",
        log_likelihood.alias("log_likelihood"),
        exp(try_divide(-log_likelihood, "n_tokens")).alias("pseudo_perplexity"),
    )


class _TokenStream:
    """Texts concatenated into `symbols`, with padding between them so that no context window spans two texts.

    `words`, their vocabulary `ranks` (-1 if absent), their `positions` in `symbols` and their text indices
    (`owners`) are parallel arrays. `sharing` holds the indices of words without a dedicated symbol, and
    `lengths` holds each text's word count.
    """

    def __init__(
        self, texts: Sequence[bytes | None], word_index: pd.Index, n_dedicated: int
    ):
        hashes, self.lengths = hash_words_batch(texts)
        self.words, self.owners = hashes.view(np.int64), np.repeat(
            np.arange(len(texts)), self.lengths
        )
        self.ranks = word_index.get_indexer(self.words)
        self.positions = (
            np.arange(CONTEXT_RADIUS, CONTEXT_RADIUS + len(self.words))
            + CONTEXT_RADIUS * self.owners
        )
        self.symbols = np.full(
            len(self.words) + CONTEXT_RADIUS * (len(texts) + 1), PAD_SYMBOL, np.int32
        )
        self.sharing = np.flatnonzero((self.ranks < 0) | (self.ranks >= n_dedicated))
        self.symbols[self.positions] = SHARED_SYMBOLS + self.ranks
        self.symbols[self.positions[self.sharing]] = self.words[self.sharing] & (
            SHARED_SYMBOLS - 1
        )


def _text_bytes(row: tuple) -> int:
    return len(row[0] or b"") + 100


def _count_words(texts: DataFrame) -> DataFrame:
    """Return the exact (word, count) for every word hash.

    Most words are rare, so map-side aggregation still leaves many pairs. They are packed by hash range before the
    shuffle, which is much cheaper than one row per word.
    """

    def count_partition(rows: Rows) -> Iterator[tuple]:
        text_batches = batch_by_weight(rows, _text_bytes, _TEXT_BATCH_BYTES)
        hashes = (
            hash_words_batch([text for (text,) in text_batch])[0]
            for text_batch in text_batches
        )
        for batch in batch_by_weight(hashes, lambda words: len(words) + 16, 3_000_000):
            pairs = np.column_stack(
                np.unique(np.concatenate(batch).view(np.int64), return_counts=True)
            )
            ranges = pairs[:, 0] >> (64 - _RANGE_BITS)
            for start, end in pairwise([*find_run_starts(ranges).tolist(), len(pairs)]):
                yield int(ranges[start]), pairs[start:end].tobytes()

    partial_counts = map_partitions_to_rows(
        texts, count_partition, "range long, pairs binary"
    )
    shuffled = partial_counts.repartition("range").sortWithinPartitions("range")
    return map_partitions_to_batches(shuffled, _merge_counts, "word long, count long")


def _merge_counts(ranges: Rows) -> Iterator[Sequence]:
    """Merge each hash range's packed counts incrementally, so memory is bounded by one range's distinct words."""
    for _, group in groupby(ranges, lambda row: row[0]):
        words = counts = np.empty(0, np.int64)
        for batch in batch_by_weight((packed for _, packed in group), len, BATCH_BYTES):
            pairs = np.frombuffer(b"".join(batch), np.int64).reshape(-1, 2)
            words = np.append(words, pairs[:, 0])
            counts = np.append(counts, pairs[:, 1])
            order = words.argsort(kind="stable")
            starts = find_run_starts(words[order])
            words = words[order[starts]]
            counts = np.add.reduceat(counts[order], starts)
        yield words, counts


def _build_vocabulary(
    word_counts: DataFrame, carried_words: int, min_count: int
) -> Vocabulary:
    shared_counts = np.zeros(SHARED_SYMBOLS, np.int64)
    for symbol, count in (
        word_counts.groupBy(pmod("word", lit(SHARED_SYMBOLS))).sum("count").collect()
    ):
        shared_counts[symbol] = count

    frequent = word_counts.where(
        col("count") >= min(min_count, int(shared_counts.sum()) / carried_words)
    ).toArrow()
    words = frequent["word"].to_numpy()
    counts = frequent["count"].to_numpy()
    order = np.lexsort((words, -counts))
    dedicated_idx = order[: np.count_nonzero(counts >= min_count)]
    np.subtract.at(
        shared_counts, words[dedicated_idx] % SHARED_SYMBOLS, counts[dedicated_idx]
    )
    padding = np.zeros(
        max(MIN_SYMBOLS - SHARED_SYMBOLS - len(dedicated_idx), 0), np.int64
    )
    return Vocabulary(
        words[order],
        counts[order],
        np.concatenate([shared_counts, counts[dedicated_idx], padding]),
        len(dedicated_idx),
    )


def _train_and_average(
    texts: DataFrame,
    vocabulary: Vocabulary,
    parameters: np.ndarray,
    learning_rate: float,
) -> None:
    """Update `parameters` in place with one training pass over the texts.

    One network is trained per core. Each returns deltas for only the parameter rows it used, and these are averaged
    weighted by usage count. This keeps a rare word's update from being diluted by tasks that never saw the word.
    """
    sc = texts.sparkSession.sparkContext
    broadcast_model = sc.broadcast((parameters, vocabulary.words[: vocabulary.n_own]))

    def train_partition(rows: Rows) -> Iterator[tuple]:
        initial_params, dedicated_words = broadcast_model.value
        network = WindowNetwork(aligned_copy(initial_params))
        index = pd.Index(dedicated_words)
        rng = np.random.default_rng(0)
        for batch in batch_by_weight(rows, _text_bytes, _TEXT_BATCH_BYTES):
            stream = _TokenStream([text for (text,) in batch], index, len(index))
            network.learn(
                stream.symbols, rng.permutation(stream.positions), learning_rate
            )
        usage_counts = network.uses()
        for offset in range(0, len(network.rows), _BLOCK_ROWS):
            if len(
                used_idx := offset
                + np.flatnonzero(usage_counts[offset : offset + _BLOCK_ROWS])
            ):
                deltas = network.rows.take(used_idx, axis=0) - initial_params.reshape(
                    -1, EMBEDDING_DIM
                ).take(used_idx, axis=0)
                yield offset, usage_counts[used_idx].astype(
                    np.float32
                ).tobytes(), *_pack_deltas(used_idx - offset, deltas)

    delta_schema = "places binary, changes binary"
    blocks = map_partitions_to_rows(
        texts.coalesce(sc.defaultParallelism),
        train_partition,
        f"first long, uses binary, {delta_schema}",
    )
    shuffled = blocks.repartition("first").sortWithinPartitions("first")
    for offset, *packed in map_partitions_to_rows(
        shuffled, _average_blocks, f"first long, {delta_schema}"
    ).collect():
        indices, deltas = _unpack_deltas(*packed)
        parameters.reshape(-1, EMBEDDING_DIM)[offset + indices] += deltas
    broadcast_model.destroy(blocking=True)


def _average_blocks(blocks: Rows) -> Iterator[tuple]:
    for offset, updates in groupby(blocks, lambda block: block[0]):
        weighted_sums = np.zeros((_BLOCK_ROWS, EMBEDDING_DIM))
        total_weights = np.zeros((_BLOCK_ROWS, 1))
        for _, usage_counts, *packed in updates:
            (indices, deltas), weights = (
                _unpack_deltas(*packed),
                np.frombuffer(usage_counts, np.float32)[:, None],
            )
            weighted_sums[indices] += weights * deltas
            total_weights[indices] += weights
        indices = np.flatnonzero(total_weights)
        yield offset, *_pack_deltas(
            indices, weighted_sums[indices] / total_weights[indices]
        )


def _pack_deltas(indices: np.ndarray, deltas: np.ndarray) -> tuple[bytes, bytes]:
    """Serialize a block's ascending row indices as a bitmap and their deltas as float16, which is precise enough."""
    return (
        np.packbits(np.bincount(indices)).tobytes(),
        deltas.astype(np.float16).tobytes(),
    )


def _unpack_deltas(
    packed_indices: bytes, packed_deltas: bytes
) -> tuple[np.ndarray, np.ndarray]:
    bitmap = np.unpackbits(np.frombuffer(packed_indices, np.uint8))
    return np.flatnonzero(bitmap), np.frombuffer(packed_deltas, np.float16).reshape(
        -1, EMBEDDING_DIM
    )

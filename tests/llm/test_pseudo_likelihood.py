import math
import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from subtally.llm import hashing, pseudo_likelihood, window_network
from subtally.llm.hashing import hash_words
from subtally.llm.pseudo_likelihood import (
    SHARED_SYMBOLS,
    score_pseudo_likelihood,
    train_masked_model,
)
from subtally.llm.window_network import MIN_PARAMETERS, MIN_SYMBOLS, WindowNetwork
from tests.costs import stages_of
from tests.llm.corpus import make_documents, generate_text
from tests.support import assert_same_rows, collect_sorted


def generate_sentences(rng, count):
    """Generate sentences with a unique verb and object per subject, so adjacent words in one determine each other."""
    return " ".join(
        f"subject{n} verb{n} object{n}" for n in rng.choices(range(12), k=count)
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(3)
    return train_masked_model(
        make_documents(spark, [(n, generate_sentences(rng, 300)) for n in range(900)]),
        learning_rate=0.03,
    )


@pytest.fixture
def network():
    return WindowNetwork(np.random.default_rng(0).normal(0, 0.3, MIN_PARAMETERS))


def test_symbol_probabilities_sum_to_one(network):
    windows = np.array(
        [
            [5, 900, symbol, window_network.PAD_SYMBOL, 7]
            for symbol in range(MIN_SYMBOLS)
        ]
    ).ravel()
    assert np.exp(
        network.log_probabilities(windows, np.arange(2, len(windows), 5))
    ).sum() == pytest.approx(1)


def test_gradient_matches_finite_differences(network):
    rng = np.random.default_rng(1)
    symbols = rng.integers(0, MIN_SYMBOLS, 60)
    positions = np.arange(2, 58)
    delta = rng.normal(0, 1e-6, MIN_PARAMETERS)
    logp_plus, logp_minus = (
        WindowNetwork(network.parameters + step).log_probabilities(symbols, positions)
        for step in (delta, -delta)
    )
    assert network.gradient(symbols, positions) @ delta == pytest.approx(
        (logp_minus - logp_plus).sum() / 2, rel=1e-4
    )


def test_large_network_unigram_initialisation_normalisation_and_gradient():
    rng = np.random.default_rng(2)
    counts = rng.integers(1, 100, 40_000)
    initial_params = window_network.init_parameters(counts)
    windows = np.array(
        [
            [5, 39_999, symbol, window_network.PAD_SYMBOL, 7]
            for symbol in range(len(counts))
        ]
    ).ravel()
    centres = np.arange(2, len(windows), 5)
    initial_probs = np.exp(
        WindowNetwork(initial_params).log_probabilities(windows, centres)
    )
    assert np.allclose(initial_probs, counts / counts.sum(), rtol=0.011, atol=0)

    large_network = WindowNetwork(rng.normal(0, 0.3, len(initial_params)))
    delta = rng.normal(0, 1e-6, len(initial_params))
    assert np.exp(
        large_network.log_probabilities(windows, centres)
    ).sum() == pytest.approx(1)
    logp_plus, logp_minus = (
        WindowNetwork(large_network.parameters + step).log_probabilities(
            windows, centres
        )
        for step in (delta, -delta)
    )
    assert large_network.gradient(windows, centres) @ delta == pytest.approx(
        (logp_minus - logp_plus).sum() / 2, rel=1e-4
    )


def test_context_distinguishes_infrequent_words_with_same_hash_bucket_and_count(spark):
    rng = random.Random(7)
    topics = {topic: [f"{topic}{n}" for n in range(600)] for topic in ("sea", "land")}
    phrases = [
        f"{topic} {word} {topic}" for topic, words in topics.items() for word in words
    ] * 100
    phrases += [f"common{n}" for n in range(1_000)] * 110
    rng.shuffle(phrases)
    docs = make_documents(spark, [(n, " ".join(phrases[n::500])) for n in range(500)])
    trained_model = train_masked_model(docs, epochs=2, learning_rate=0.03)

    sea, land = (
        {hash_words(word.encode())[0] % SHARED_SYMBOLS: word for word in words}
        for words in topics.values()
    )
    texts = [
        " ".join(
            f"sea {words[bucket]} sea" for bucket in sorted(sea.keys() & land.keys())
        )
        for words in (sea, land)
    ]
    on_topic, off_topic = sorted(
        score_pseudo_likelihood(
            make_documents(spark, enumerate(texts)), trained_model
        ).collect()
    )
    assert off_topic.pseudo_perplexity > 2 * on_topic.pseudo_perplexity
    assert trained_model.vocabulary.n_own == 2_202


def test_predicts_held_out_text_from_bidirectional_context(spark, model):
    rng = random.Random(4)
    words = generate_sentences(rng, 100).split()
    texts = [" ".join(words), " ".join(rng.sample(words, len(words)))]
    scores = collect_sorted(
        score_pseudo_likelihood(make_documents(spark, enumerate(texts)), model),
        "doc_id",
        "pseudo_perplexity",
    )
    # With left context only, all 12 subjects are equally likely, so perplexity would be at least 12 ** (1 / 3) = 2.29.
    assert scores[0][1] < 1.5 and scores[1][1] > 36


def test_joined_and_in_memory_word_counts_give_same_scores(spark, large_data_plans):
    rng = random.Random(5)
    rows = [(n, generate_text(rng, 500)) for n in range(60)]
    docs = make_documents(spark, [*rows, rows[7]])
    in_memory_model, join_model = (
        train_masked_model(docs, learning_rate=0, carried_words=limit)
        for limit in (10**6, 6_500)
    )
    assert (
        MIN_SYMBOLS
        < len(join_model.vocabulary.words) + 256
        < len(in_memory_model.vocabulary.words) / 2
    )
    scores = score_pseudo_likelihood(docs, join_model).collect()
    assert_same_rows(scores, score_pseudo_likelihood(docs, in_memory_model).collect())

    # An untrained network predicts from unigram frequencies alone.
    texts = dict(docs.collect())
    words, counts = np.unique(
        [word for _, text in docs.collect() for word in text.split()],
        return_counts=True,
    )
    unigram_probs = dict(zip(words, counts / counts.sum(), strict=True))
    for row in scores:
        assert row.log_likelihood == pytest.approx(
            sum(math.log(unigram_probs[w]) for w in texts[row.doc_id].split()), rel=0.01
        )


def test_handles_edge_case_rows(spark, model):
    long_text = generate_sentences(random.Random(6), 100_000)
    rows = [
        (1, None),
        (2, " "),
        (3, "unheard of"),
        (3, "unheard of"),
        (None, "unheard of"),
        (4, long_text),
    ]
    scores = collect_sorted(
        score_pseudo_likelihood(
            make_documents(spark, [(*row, 1) for row in rows], "n_tokens int"), model
        )
    )
    assert scores[1:3] == [(1, 0, 0.0, None), (2, 0, 0.0, None)]
    assert [row[:2] for row in scores] == [
        (None, 2),
        (1, 0),
        (2, 0),
        (3, 2),
        (3, 2),
        (4, 300_000),
    ]
    assert (
        -math.inf < scores[0][2] == pytest.approx(scores[3][2]) and scores[5][3] < 1.5
    )


def test_empty_corpus_gives_uniform_symbol_distribution(spark):
    empty_model = train_masked_model(make_documents(spark, []))
    assert (
        collect_sorted(score_pseudo_likelihood(make_documents(spark, []), empty_model))
        == []
    )
    (row,) = score_pseudo_likelihood(
        make_documents(spark, [(1, "two words")]), empty_model
    ).collect()
    assert row.pseudo_perplexity == pytest.approx(MIN_SYMBOLS, rel=1e-4)


def test_word_counts_are_exact_without_shuffling_a_row_per_word(spark):
    texts = [
        " ".join(f"w{word}" for word in range(1_000 * n, 1_000 * n + 1_500))
        + " the The"
        for n in range(300)
    ]
    with stages_of(spark) as stages:
        trained_model = train_masked_model(
            make_documents(spark, enumerate([*texts, None, ""])).coalesce(4)
        )
    expected = Counter(hash_words(" ".join(texts).encode()).view(np.int64).tolist())
    assert sorted(trained_model.word_counts.collect()) == sorted(expected.items())
    assert sum(stage.shuffleWriteRecords() for stage in stages) < len(expected) / 10


def test_merges_all_counts_for_a_range_larger_than_one_batch():
    words = np.arange(100_000)
    partial_counts = [
        (0, np.column_stack([words + shift, words * 0 + 2**31]).tobytes())
        for shift in range(8)
    ]
    ((merged_words, counts),) = pseudo_likelihood._merge_counts(iter(partial_counts))
    assert np.array_equal(merged_words, np.arange(100_007))
    assert np.array_equal(
        counts, 2**31 * np.convolve(np.ones(100_000, int), np.ones(8, int))
    )


def test_only_long_words_are_hashed_individually(monkeypatch):
    hash_calls = []
    long_word = b"incomprehensibilities"
    monkeypatch.setattr(
        hashing, "xxh3_64_intdigest", lambda word: hash_calls.append(word) or 0
    )
    stream = pseudo_likelihood._TokenStream(
        [b"a fair ordinary characterisation", long_word], pd.Index([1]), 1
    )
    assert len(stream.words) == 5 and hash_calls == [long_word]


def test_batch_hashing_matches_per_text_hashing():
    rng = random.Random(8)
    # Synthetic byte strings that cover words of every length and every byte as a potential separator.
    texts = [rng.randbytes(size) for size in range(300) for _ in range(20)]
    texts += [
        None,
        b"",
        b" \t\r\n",
        "Öl\u00a0UND Ärger ".encode(),
        *(b"A%cz" % byte for byte in range(256)),
    ]
    for batch in texts, [], [None], [b"a"]:
        hashes, lengths = hashing.hash_words_batch(batch)
        assert lengths.tolist() == [len(hash_words(text)) for text in batch]
        assert hashes.tolist() == [
            word for text in batch for word in hash_words(text).tolist()
        ]


def test_bulk_training_matches_incremental_minibatches_and_counts_parameter_usage():
    rng = np.random.default_rng(3)
    initial_params = window_network.init_parameters(rng.integers(1, 100, 9_000))
    symbols, positions = rng.integers(0, 9_000, 25_004), rng.permutation(25_000) + 2
    bulk = WindowNetwork(initial_params.copy())
    incremental = WindowNetwork(initial_params.copy())
    bulk.learn(symbols, positions, 0.01)
    for offset in range(0, len(positions), 2_048):
        incremental.learn(symbols, positions[offset : offset + 2_048], 0.01)
    assert np.allclose(bulk.parameters, incremental.parameters, rtol=0, atol=1e-6)

    usage_network = WindowNetwork(rng.normal(0, 0.3, len(initial_params)))
    symbols, positions = np.array(
        [window_network.PAD_SYMBOL, *range(8_999, 0, -173)]
    ), np.array([*range(2, 50), 7])
    usage_network.learn(symbols, positions, 0)
    gradients = (
        usage_network.gradient(symbols, np.array([pos])).reshape(
            usage_network.rows.shape
        )
        for pos in positions
    )
    expected = sum(gradient.any(axis=1) for gradient in gradients)
    expected[: MIN_PARAMETERS // window_network.EMBEDDING_DIM - MIN_SYMBOLS - 1] = len(
        positions
    )
    assert np.array_equal(usage_network.uses(), expected)


@pytest.mark.filterwarnings("error")
@pytest.mark.parametrize("shift", [-200, -95, 60, 200])
def test_softmax_is_numerically_stable_for_extreme_logits(shift):
    rng = np.random.default_rng(4)
    baseline = WindowNetwork(rng.normal(0, 0.3, MIN_PARAMETERS).astype(np.float32))
    shifted = WindowNetwork(baseline.parameters.copy())
    window_network._unpack_layers(shifted.parameters)[-1][:, :, 0] += shift
    windows = rng.integers(0, MIN_SYMBOLS, 60), np.arange(2, 58)
    assert np.allclose(
        shifted.log_probabilities(*windows),
        baseline.log_probabilities(*windows),
        rtol=0,
        atol=1e-3,
    )
    assert np.allclose(
        shifted.gradient(*windows), baseline.gradient(*windows), rtol=0, atol=1e-3
    )

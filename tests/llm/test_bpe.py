import base64
import random
import struct
from hashlib import sha256
from pathlib import Path

import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from subtally.llm import bpe, queries
from subtally.operators.frames import create_small_df
from tests.llm.corpus import make_documents, generate_text
from tests.support import collect_sorted


@pytest.fixture(scope="module")
def whole_text_ids():
    lines = map(bytes.split, Path(queries.rank_file()).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    encoding = tiktoken.Encoding(
        "whole", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: b"".join(
        struct.pack("<I", token) for token in encoding.encode_ordinary(text or "")
    )


@settings(deadline=None, database=None, max_examples=500)
@given(st.text("as't l1 \n\r\t\x1c\x85\xa0.,é́日。", max_size=40), st.integers(1, 5))
def test_splitting_into_spans_preserves_pretokenization(text, span_chars):
    pieces = [
        piece
        for span in bpe.split_into_spans(text, span_chars)
        for piece in regex.findall(bpe.SPLIT_PATTERN, span)
    ]
    assert pieces == regex.findall(bpe.SPLIT_PATTERN, text)


def test_edge_case_texts_match_reference_encoding_and_round_trip(spark, whole_text_ids):
    texts = [
        None,
        "",
        "it's  \n\n we'll\t",
        "<|endoftext|>",
        "🙂 日本語。" * 50,
        "\0",
        "twice",
        "twice",
    ]
    texts += [generate_text(random.Random(20), 200_000, "east"), "é1" * 150_000]
    docs = make_documents(
        spark,
        [(n or None, text, "old") for n, text in enumerate(texts)],
        "token_ids string",
    )
    decoded = bpe.decode(
        bpe.encode(docs, queries.rank_file(), span_chars=16), queries.rank_file()
    )
    for row in decoded.collect():
        assert (
            row.token_ids == whole_text_ids(row.text)
            and row.n_tokens == len(row.token_ids) // 4
        )
        assert row.decoded == (row.text or "").encode()


def test_whitespace_run_exceeding_regex_engine_limit_round_trips(spark):
    text = "\x1c\xa0".join(["a", "  " * 600_000 + "b"])
    encoded = bpe.encode(make_documents(spark, [(1, text)]), queries.rank_file())
    assert bpe.decode(encoded, queries.rank_file()).first().decoded == text.encode()


def test_decode_returns_raw_bytes_or_null(spark, whole_text_ids):
    rare_char_ids = whole_text_ids("\U0001d11e")
    encoded = create_small_df(
        spark,
        enumerate([rare_char_ids[:4], None, b"\1", b"\xff" * 4]),
        "n int, token_ids binary",
    )
    first, *rest = [
        decoded
        for _, decoded in collect_sorted(
            bpe.decode(encoded, queries.rank_file()), "n", "decoded"
        )
    ]
    assert (
        "\U0001d11e".encode().startswith(first)
        and 0 < len(first) < 4
        and rest == [None] * 3
    )


def test_sample_document_digests_match_reference(spark, test_data, whole_text_ids):
    data_dir = str(test_data / "sf0.001")
    texts = collect_sorted(
        queries.read_table(spark, data_dir, "documents"), "doc_id", "text"
    )
    assert collect_sorted(queries.bpe_round_trip(spark, data_dir)) == [
        (
            doc_id,
            len(token_ids) // 4,
            sha256(token_ids).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )
        for doc_id, text in texts
        for token_ids in [whole_text_ids(text)]
    ]

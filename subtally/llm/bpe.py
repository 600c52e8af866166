"""Byte-level BPE encoding and decoding with tiktoken and a local rank file.

Token ids are stored as one binary value per document, packed as little-endian unsigned 32-bit integers. This is
the layout that training data loaders memory-map.
"""

import base64
import re
from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from subtally.llm.tasks import add_computed_columns

# Pre-tokenization pattern for the GPT-2 family of vocabularies. Each match is encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Boundaries that no match or lookahead crosses: the start of whitespace, and punctuation after a letter or
# digit. The ranges are Latin, kana and Han characters whose category is the same in every Unicode version.
_SAFE_BOUNDARY_PATTERN = re.compile(
    r"(?<=\S)[ \t\r\n]|(?<=[0-9A-Za-zぁ-ん一-龥])[!-/:-@、。，]"
)
SPAN_CHARS = 16_384

_TOKEN_ID_DTYPE = np.dtype("<u4")
_ENCODED = "token_ids binary, n_tokens long"
_DECODED = "decoded binary"


def encode(docs: DataFrame, rank_file: str, span_chars: int = SPAN_CHARS) -> DataFrame:
    """Tokenize `text` and add `token_ids` and `n_tokens`, replacing any existing columns with those names.

    Long texts are encoded in spans of about `span_chars`, but the ids match tiktoken's output for the whole text
    without special tokens. Null and empty texts have no tokens. Rows are encoded independently, so duplicates and
    nulls elsewhere have no effect. `rank_file` is read on the driver and shipped to the executors.
    """
    return _apply_codec(
        docs, col("text").cast("string"), _Codec.encode, _ENCODED, rank_file, span_chars
    )


def decode(encoded: DataFrame, rank_file: str) -> DataFrame:
    """Decode `token_ids` into a `decoded` column of raw bytes, which may contain partial UTF-8 characters.

    The result is null if the ids are null, truncated or not all in the vocabulary.
    """
    return _apply_codec(encoded, col("token_ids"), _Codec.decode, _DECODED, rank_file)


def round_trip(docs: DataFrame, rank_file: str) -> DataFrame:
    """Encode and then decode in one Python worker per task; chaining `encode` and `decode` would use two."""
    return _apply_codec(
        docs,
        col("text").cast("string"),
        _Codec.round_trip,
        f"{_ENCODED}, {_DECODED}",
        rank_file,
    )


def split_into_spans(text: str, span_chars: int) -> Iterator[str]:
    """Split the text into spans, each ending at the first safe boundary after `span_chars` characters."""
    start = 0
    while boundary := _SAFE_BOUNDARY_PATTERN.search(text, start + span_chars):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


class _Codec:
    """Per-task BPE encoder and decoder. Each public method returns the new column values for one row."""

    # tiktoken's regex engine overflows its stack on runs of about a million characters.
    LONGEST_SPAN = 200_000

    def __init__(self, ranks: bytes, span_chars: int):
        self._ranks = ranks
        self._span_chars = max(span_chars, 1)
        self._splitting = _build_encoding(ranks, SPLIT_PATTERN)
        self._unsplit = None

    def encode(self, text: str | None) -> tuple[bytes, int]:
        ids = b"".join(
            np.array(self._ids(span), _TOKEN_ID_DTYPE).tobytes()
            for span in split_into_spans(text or "", self._span_chars)
        )
        return ids, len(ids) // _TOKEN_ID_DTYPE.itemsize

    def decode(self, ids: bytes | None) -> tuple[bytes | None]:
        if ids is None or len(ids) % _TOKEN_ID_DTYPE.itemsize:
            return (None,)
        tokens = np.frombuffer(ids, _TOKEN_ID_DTYPE)
        spans = (
            tokens[start : start + self._span_chars].tolist()
            for start in range(0, len(tokens), self._span_chars)
        )
        try:
            return (b"".join(map(self._splitting.decode_bytes, spans)),)
        except KeyError:
            return (None,)

    def round_trip(self, text: str | None) -> tuple[bytes, int, bytes | None]:
        ids, n_tokens = self.encode(text)
        return ids, n_tokens, *self.decode(ids)

    def _ids(self, span: str) -> list[int]:
        if len(span) <= self.LONGEST_SPAN:
            return self._splitting.encode_ordinary(span)
        self._unsplit = self._unsplit or _build_encoding(self._ranks, r"(?s).+")
        return [
            token
            for piece in regex.findall(SPLIT_PATTERN, span)
            for token in self._unsplit.encode_ordinary(piece)
        ]


def _apply_codec(
    df: DataFrame,
    input_col: Column,
    method: Callable,
    schema: str,
    rank_file: str,
    span_chars: int = SPAN_CHARS,
) -> DataFrame:
    ranks = Path(rank_file).read_bytes()

    def create_batch_mapper() -> Callable[[list], Iterator[tuple]]:
        return partial(map, partial(method, _Codec(ranks, span_chars)))

    return add_computed_columns(df, input_col, create_batch_mapper, schema)


def _build_encoding(ranks: bytes, pattern: str) -> tiktoken.Encoding:
    entries = (line.split() for line in ranks.splitlines() if line)
    mergeable_ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    return tiktoken.Encoding(
        "local", pat_str=pattern, mergeable_ranks=mergeable_ranks, special_tokens={}
    )

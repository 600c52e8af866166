"""Hash words and shingles into arrays of 64-bit integers."""

from collections.abc import Sequence

import numpy as np
from xxhash import xxh3_64_intdigest

# 2^64 divided by the golden ratio, the standard multiplier for multiplicative hashing.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def hash_words(text: bytes | None) -> np.ndarray:
    """Hash each word of a UTF-8 text in order, after lowercasing A-Z and splitting on ASCII whitespace."""
    words = (text or b"").lower().split()
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def hash_words_batch(texts: Sequence[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated `hash_words` output for all texts, and the word count of each text.

    Creating a Python object per word costs far more than hashing it. For up to 16 bytes XXH3 is a few multiplications,
    so those words are hashed with vectorized operations directly on the byte buffer.
    """
    data = b" ".join([b"", *(text or b"" for text in texts), b" " * 8]).lower()
    codes = np.frombuffer(data, np.uint8)
    is_space = (codes == 32) | (codes - 9 <= 4)
    word_bounds = np.flatnonzero(is_space[1:] != is_space[:-1])
    starts = word_bounds[::2] + 1
    sizes = word_bounds[1::2] - word_bounds[::2]

    hashes = np.empty(len(starts), np.uint64)
    for min_size, max_size, hash_fn in (
        (1, 3, _xxh3_len_1to3),
        (4, 8, _xxh3_len_4to8),
        (9, 16, _xxh3_len_9to16),
    ):
        indices = np.flatnonzero((sizes >= min_size) & (sizes <= max_size))
        hashes[indices] = hash_fn(codes, starts.take(indices), sizes.take(indices))
    indices = np.flatnonzero(sizes > 16)
    spans = zip(starts[indices].tolist(), sizes[indices].tolist(), strict=True)
    hashes[indices] = np.fromiter(
        (xxh3_64_intdigest(data[start : start + size]) for start, size in spans),
        np.uint64,
        len(indices),
    )

    text_bounds = np.cumsum([0, *(len(text or b"") + 1 for text in texts)])
    return hashes, np.diff(np.searchsorted(starts, text_bounds))


def hash_shingles(text: bytes | None, width: int) -> np.ndarray:
    """Return the sorted, distinct hashes of all `width`-word shingles. A shorter text forms a single shingle."""
    word_hashes = hash_words(text)
    n_shingles = max(len(word_hashes) - width + 1, 1)
    shingles = word_hashes[:n_shingles]
    for offset in range(1, min(width, len(word_hashes))):
        shingles = (
            shingles * GOLDEN_RATIO_64 + word_hashes[offset : offset + n_shingles]
        )
    return sorted_distinct(shingles)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Sort and deduplicate values. Several times faster than `np.unique` on short integer arrays."""
    values = np.sort(values)
    return values[find_run_starts(values)]


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start.nonzero()[0]


def _xxh3_len_1to3(
    codes: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    first, middle, last = (
        _read_little_endian(codes, starts + offset, 1)
        for offset in (0, sizes >> 1, sizes - 1)
    )
    value = (
        middle << 24 | first << 16 | sizes.astype(np.uint64) << 8 | last
    ) ^ 0x87275A9B
    value *= 0xC2B2AE3D27D4EB4F
    value ^= value >> 29
    value *= 0x165667B19E3779F9
    return value ^ value >> 32


def _xxh3_len_4to8(
    codes: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    value = (
        _read_little_endian(codes, starts, 4) << 32
        | _read_little_endian(codes, starts + sizes - 4, 4)
    ) ^ 0xC73AB174C5ECD5A2
    value ^= (value << 49 | value >> 15) ^ (value << 24 | value >> 40)
    value *= 0x9FB21C651E98DF25
    value ^= (value >> 35) + sizes.astype(np.uint64)
    value *= 0x9FB21C651E98DF25
    return value ^ value >> 28


def _xxh3_len_9to16(
    codes: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    head = _read_little_endian(codes, starts, 8) ^ 0x6782737BEA4239B9
    tail = _read_little_endian(codes, starts + sizes - 8, 8) ^ 0xAF56BC3B0996523A
    value = (
        sizes.astype(np.uint64)
        + head.byteswap()
        + tail
        + (head * tail ^ _multiply_high64(head, tail))
    )
    value ^= value >> 37
    value *= 0x165667919E3779F9
    return value ^ value >> 32


def _multiply_high64(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the upper 64 bits of each 128-bit product."""
    (left_high, left_low), (right_high, right_low) = (
        (factor >> 32, factor & 0xFFFFFFFF) for factor in (left, right)
    )
    cross = left_high * right_low + (left_low * right_low >> 32)
    return (
        left_high * right_high
        + (cross >> 32)
        + (left_low * right_high + (cross & 0xFFFFFFFF) >> 32)
    )


def _read_little_endian(codes: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """Read a little-endian unsigned integer of `size` bytes at each offset in `starts`."""
    uint_view = np.ndarray(len(codes) - size + 1, f"<u{size}", codes, strides=1)
    return uint_view[starts].astype(np.uint64, copy=False)

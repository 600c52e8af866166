"""Parity sketches of shingle sets.

Each shingle flips the bit indexed by its hash, so shingles common to two sets cancel out, and the Hamming distance
between two sketches is at most the size of the sets' symmetric difference. A sketch is used in two forms. At its full
width of 2^64 bits it is split into equal blocks, each keyed by the XOR of its set bit positions. Folded to a few bits
per shingle, it prunes most candidate pairs before the exact set comparison.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np

from subtally.llm.hashing import GOLDEN_RATIO_64, find_run_starts, hash_shingles

# The first size band ends at 2^7 shingles. Each subsequent band quadruples the upper bound and the number of blocks.
_FIRST_BAND_BITS = 7
_FOLDED_BITS_PER_SHINGLE = 4


class ParitySketcher:
    """Builds sketches with no false negatives for pairs of sets with a Jaccard similarity of at least `percent`."""

    def __init__(self, words: int, percent: int):
        if words < 1 or not 60 <= percent <= 100:
            raise ValueError(
                "shingles need at least one word, and the similarity must be from 60 to 100 percent"
            )
        self.words, self.percent = words, percent
        # Use enough blocks that even a band's largest sets occupy clearly more than can differ in a matching set.
        size = 1 << _FIRST_BAND_BITS
        bits = _FIRST_BAND_BITS - 1
        while -math.expm1(-size / 2**bits) * 2**bits < 1.25 * self.max_distance(size):
            bits += 1
        self._first_block_bits = bits

    def shingles(self, text: bytes | None) -> np.ndarray:
        return hash_shingles(text, self.words)

    def max_distance(self, size: int) -> int:
        """Return the largest possible symmetric difference between a set of this size and a matching set."""
        return size * (100 - self.percent) // self.percent

    def bands(self, size: int) -> range:
        """Return the set's size band, plus the next if it could hold a larger match. An empty set has no bands."""
        first_band, last_band = (
            max((n - 1).bit_length() - _FIRST_BAND_BITS + 1, 0) // 2
            for n in (size, size + self.max_distance(size))
        )
        return range(first_band, last_band + 1 if size else first_band)

    def block_keys(self, shingles: np.ndarray, band: int) -> np.ndarray:
        """Return one key per occupied block. A key's lowest bit distinguishes the set's two bands.

        Matching sets differ in at most `max_distance` blocks, so any larger selection includes an equal block. The
        rare set with too few occupied blocks for this guarantee gets a fallback key, shared by all such sets in the band.
        """
        blocks = shingles >> np.uint64(64 - self._first_block_bits - 2 * band)
        keys = np.bitwise_xor.reduceat(shingles, find_run_starts(blocks))
        if len(keys) <= self.max_distance(len(shingles)):
            keys = np.append(keys, np.uint64(0))
        return (keys + np.uint64(band)) * GOLDEN_RATIO_64 << np.uint64(1) | np.uint64(
            band % 2
        )

    def are_linked(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Check whether the exact Jaccard similarity of two non-empty sets meets the threshold."""
        n_common = len(np.intersect1d(left, right, assume_unique=True))
        return 100 * n_common >= self.percent * (len(left) + len(right) - n_common)

    def spanning_links(
        self, sets: Sequence[np.ndarray], labels: Sequence[int]
    ) -> Iterator[tuple[int, int]]:
        """Yield (label, smallest label in its connected component) wherever the two differ.

        Sets with equal labels start out connected. Pairs that are already connected are skipped, so each near
        duplicate costs only one exact comparison.
        """
        sizes = np.array([len(shingles) for shingles in sets])
        width = 64 * math.ceil(_FOLDED_BITS_PER_SHINGLE * sizes.mean() / 64)
        sketches = np.array([fold_shingles(shingles, width) for shingles in sets])
        components = np.array(labels)
        for i in range(1, len(sets)):
            candidates = np.flatnonzero(components[:i] != components[i])
            hamming = np.bitwise_count(sketches[candidates] ^ sketches[i]).sum(
                axis=1, dtype=np.int64
            )
            min_distance = np.maximum(hamming, abs(sizes[candidates] - sizes[i]))
            candidates = candidates[
                min_distance * (100 + self.percent)
                <= (sizes[candidates] + sizes[i]) * (100 - self.percent)
            ]
            while len(candidates):
                j, candidates = candidates[0], candidates[1:]
                if self.are_linked(sets[i], sets[j]):
                    low, high = sorted((components[i], components[j]))
                    components[components == high] = low
                    candidates = candidates[components[candidates] != low]
        yield from {
            (label, root)
            for label, root in zip(labels, components.tolist(), strict=True)
            if label != root
        }


def fold_shingles(shingles: np.ndarray, width: int) -> np.ndarray:
    """Return a parity sketch of `width` bits, packed as uint64 words. `width` must be a multiple of 64."""
    flip_counts = np.bincount(
        (shingles % np.uint64(width)).astype(np.intp), minlength=width
    )
    return np.packbits(flip_counts & 1).view(np.uint64)

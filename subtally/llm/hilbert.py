"""Order vectors along shifted Hilbert curves for maximum inner product search."""

import numpy as np

NUM_AXES = 10
BITS_PER_AXIS = 6


def compute_hilbert_keys(grid_coords: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of grid coordinates. The number of axes times `bits` must be below 64.

    Vectorized implementation of Skilling, "Programming the Hilbert Curve" (2004).
    """
    axes = grid_coords.T.astype(np.int64, order="C")
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_set = (axis >> level & 1).astype(bool)
            swap_mask = np.where(is_set, 0, (axes[0] ^ axis) & low_mask)
            axis ^= swap_mask
            axes[0] ^= np.where(is_set, low_mask, swap_mask)
    keys = np.zeros(len(grid_coords), np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            keys = keys << 1 | (keys ^ axis >> level) & 1
    return keys


class ShiftedHilbertCurves:
    """A set of Hilbert curves, each with its own random projection and grid shift.

    Stored vectors are mapped onto the unit sphere by adding a coordinate, and queries are normalized to unit length.
    This reduces maximum inner product search to nearest neighbor search, which suits a locality-preserving curve.
    """

    def __init__(self, sample: np.ndarray, largest_norm: float, count: int):
        """Build `count` random projections, biased towards the directions of highest variance in `sample`."""
        self._largest_norm = largest_norm
        points = self._lifted(sample)
        rng = np.random.default_rng(0)
        self._mean = points.mean(axis=0)
        points = points - self._mean
        self._grids = []
        for _ in range(count):
            basis = np.linalg.qr(points.T @ rng.normal(size=(len(points), NUM_AXES)))[0]
            std = max((points @ basis).std(), 1e-12)
            self._grids.append(
                (basis / (8 * std), 0.5 + rng.uniform(-0.06, 0.06, basis.shape[1]))
            )

    def stored_keys(self, vectors: np.ndarray) -> list[np.ndarray]:
        """Return the Hilbert keys of candidate vectors, one array per curve."""
        return self._keys(self._lifted(vectors))

    def query_keys(self, vectors: np.ndarray) -> list[np.ndarray]:
        """Return the Hilbert keys of query vectors, one array per curve."""
        scaled = vectors / abs(vectors).max(axis=1, keepdims=True)
        return self._keys(
            np.pad(
                scaled / np.linalg.norm(scaled, axis=1, keepdims=True), ((0, 0), (0, 1))
            )
        )

    def _lifted(self, vectors: np.ndarray) -> np.ndarray:
        scaled = vectors / self._largest_norm
        return np.column_stack(
            [scaled, np.sqrt(np.maximum(1 - (scaled * scaled).sum(axis=1), 0))]
        )

    def _keys(self, points: np.ndarray) -> list[np.ndarray]:
        projected = (
            (points - self._mean) @ projection + shift
            for projection, shift in self._grids
        )
        return [
            compute_hilbert_keys(
                np.clip(coords * 2**BITS_PER_AXIS, 0, 2**BITS_PER_AXIS - 1),
                BITS_PER_AXIS,
            )
            for coords in projected
        ]

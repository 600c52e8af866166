"""A small neural network that predicts a masked symbol from its left and right context.

The context embeddings feed one tanh hidden layer. The output is a hierarchical softmax: a softmax over groups, a
softmax over the group's classes, and a binary tree down to the symbol. It is exactly normalised, every symbol has its
own embedding and leaf, and prediction cost is logarithmic in the vocabulary size.
"""

from collections.abc import Iterator
from itertools import islice, pairwise
from typing import NamedTuple

import numpy as np

CONTEXT_RADIUS = 2
NUM_GROUPS = 32
NUM_CLASSES = NUM_GROUPS * NUM_GROUPS
# Pads both ends of a text. It appears as context but is never a prediction target.
PAD_SYMBOL = -1
# Row width of the parameter matrix: dense layers first, then one row per embedding, then one per internal tree node.
EMBEDDING_DIM = 8

_MINIBATCH_SIZE = 2_048
_HIDDEN_DIM = 24
_CONTEXT_OFFSETS = np.array(
    [offset for offset in range(-CONTEXT_RADIUS, CONTEXT_RADIUS + 1) if offset]
)
_NUM_HIDDEN_WEIGHTS = _HIDDEN_DIM * 2 * CONTEXT_RADIUS * EMBEDDING_DIM
_NUM_DENSE_WEIGHTS = _NUM_HIDDEN_WEIGHTS + (1 + NUM_GROUPS) * NUM_GROUPS * _HIDDEN_DIM
_EMBEDDING_ROW_OFFSET = _NUM_DENSE_WEIGHTS // EMBEDDING_DIM - PAD_SYMBOL
# Scores are independent of batch size, and larger batches amortise the per-call overhead.
_SCORING_BATCH_SIZE = 32_768
# Each training step flushes the CPU cache, so indices are precomputed for this many steps at a time.
_PREFETCH_STEPS = 8
_CACHE_LINE_BYTES = 64
_ONES = np.ones(max(NUM_GROUPS, EMBEDDING_DIM), np.float32)

# The smallest network has one symbol per class. Each additional symbol adds an embedding and an internal tree node.
MIN_SYMBOLS = NUM_CLASSES
MIN_PARAMETERS = (_EMBEDDING_ROW_OFFSET + MIN_SYMBOLS) * EMBEDDING_DIM


def init_parameters(symbol_counts: np.ndarray) -> np.ndarray:
    """Initialise parameters to predict the unigram distribution. Requires at least `MIN_SYMBOLS` symbols."""
    vocab_size = len(symbol_counts)
    rng = np.random.default_rng(0)
    parameters = np.zeros(
        MIN_PARAMETERS + 2 * EMBEDDING_DIM * (vocab_size - MIN_SYMBOLS), np.float32
    )
    tree = _SoftmaxTree(vocab_size)
    rows, (hidden, outputs) = parameters.reshape(-1, EMBEDDING_DIM), _unpack_layers(
        parameters
    )
    rows[_EMBEDDING_ROW_OFFSET + PAD_SYMBOL : tree.first_fork] = (
        0.3 * rng.standard_normal((vocab_size + 1, EMBEDDING_DIM), np.float32)
    )
    hidden[:] = rng.normal(0, hidden.shape[1] ** -0.5, hidden.shape)
    counts = np.bincount(tree.classes, symbol_counts + 0.01).reshape(
        NUM_GROUPS, NUM_GROUPS
    )
    outputs[0, :, 0] = np.log(counts.sum(axis=1) / counts.sum())
    outputs[1:, :, 0] = np.log(counts / counts.sum(axis=1, keepdims=True))
    left_counts, right_counts = tree.turn_counts(symbol_counts + 0.01)
    rows[tree.first_fork :, 0] = np.log(right_counts / left_counts)
    return parameters


def aligned_copy(parameters: np.ndarray) -> np.ndarray:
    """Return a cache-line-aligned copy, so that no row needs two memory fetches."""
    buffer = np.empty(parameters.nbytes + _CACHE_LINE_BYTES, np.uint8)
    aligned = np.ndarray(
        parameters.shape,
        parameters.dtype,
        buffer,
        -buffer.ctypes.data % _CACHE_LINE_BYTES,
    )
    aligned[:] = parameters
    return aligned


class WindowNetwork:
    """A masked-symbol model backed by a flat parameter array, which `learn` updates in place.

    The vocabulary size is inferred from the parameter count. Activations have one row per masked position, and the
    first hidden unit is a constant bias input. Internal tree nodes read the first `EMBEDDING_DIM` hidden units.
    Throughput is highest when each call processes many minibatches.
    """

    def __init__(self, parameters: np.ndarray):
        self.parameters = parameters
        self.rows = parameters.reshape(-1, EMBEDDING_DIM)
        self._tree = _SoftmaxTree(
            MIN_SYMBOLS + (len(parameters) - MIN_PARAMETERS) // (2 * EMBEDDING_DIM)
        )
        self._hidden, outputs = _unpack_layers(parameters)
        self._outputs = list(outputs)
        (self._sum, self._square_sum), self._steps = (
            np.zeros((2, _NUM_DENSE_WEIGHTS), parameters.dtype),
            0,
        )
        self._row_square, self._slots = np.zeros(
            len(self.rows), parameters.dtype
        ), np.zeros(len(self.rows), np.int32)
        self._times_seen = np.zeros(self._tree.first_fork, np.int64)
        self._times_masked = np.zeros(len(self._tree.classes), np.int64)
        # View each row as a single item so that numpy writes it in one operation rather than element by element.
        self._whole_rows = self.rows.view(f"V{EMBEDDING_DIM * parameters.itemsize}")

    def uses(self) -> np.ndarray:
        """Return the number of training examples that contributed to each row in `rows`."""
        counts = np.concatenate(
            [self._times_seen, self._tree.turn_counts(self._times_masked).sum(axis=0)]
        )
        counts[: _NUM_DENSE_WEIGHTS // EMBEDDING_DIM] = self._times_masked.sum()
        return counts

    def log_probabilities(
        self, symbols: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Return the natural log probability of the symbol at each position, given its context."""
        log_probs = np.empty(len(positions))
        with _suppress_softmax_warnings():
            for batch in _iter_batches(
                symbols, positions, self._tree, _SCORING_BATCH_SIZE
            ):
                log_probs[batch.places] = self._score(batch)
        return log_probs

    def gradient(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the gradient of the negative log-likelihood, summed over `positions`."""
        gradient = np.zeros_like(self.parameters)
        with _suppress_softmax_warnings():
            for dense_grad, rows, row_grads in self._sparse_gradients(
                symbols, positions
            ):
                gradient[:_NUM_DENSE_WEIGHTS] += dense_grad
                gradient.reshape(-1, EMBEDDING_DIM)[rows] += row_grads
        return gradient

    def learn(
        self, symbols: np.ndarray, positions: np.ndarray, learning_rate: float
    ) -> None:
        """Run one training step per minibatch: Adam on the dense layers, RMSProp on only the sparse rows used."""
        position_counts = np.bincount(positions, minlength=len(symbols))
        np.add.at(self._times_masked, symbols, position_counts)
        np.add.at(
            self._times_seen,
            symbols + _EMBEDDING_ROW_OFFSET,
            sum(np.roll(position_counts, offset) for offset in _CONTEXT_OFFSETS),
        )
        with _suppress_softmax_warnings():
            for dense_grad, rows, row_grads in self._sparse_gradients(
                symbols, positions
            ):
                self._step_rows(rows, row_grads, learning_rate)
                self._step_layers(dense_grad, learning_rate)

    def _score(self, batch: "_Batch") -> np.ndarray:
        inputs, weights = batch.split(_take_unchecked(self.rows, batch.rows))
        hidden = self._hidden_layer(inputs)
        log_odds = _forward_tree_nodes(batch.paths, weights, hidden)[1]
        log_probs = batch.paths.sums(
            np.minimum(log_odds, 0) - np.log(1 + np.exp(-abs(log_odds)))
        )
        for level in batch.choices:
            scales, target_logits = self._softmax(hidden, level)[1:]
            log_probs += target_logits + np.log(scales)
        return log_probs

    def _step_rows(
        self, rows: np.ndarray, gradients: np.ndarray, learning_rate: float
    ) -> None:
        # A row's first updates are the largest, which helps rare symbols. Epsilon damps updates from small gradients.
        mean_square = 0.01 / EMBEDDING_DIM * _row_sums(
            gradients * gradients
        ) + 0.99 * _take_unchecked(self._row_square, rows)
        self._row_square[rows] = mean_square
        gradients *= _expand_to_rows(learning_rate / np.sqrt(mean_square + 0.01))
        updated_rows = np.subtract(
            _take_unchecked(self.rows, rows), gradients, out=gradients
        )
        self._whole_rows.put(
            rows, updated_rows.view(self._whole_rows.dtype), mode="wrap"
        )

    def _step_layers(self, gradient: np.ndarray, learning_rate: float) -> None:
        """Apply Adam in place. The accumulators are 10x and 100x its moments, so epsilon 0.001 appears as 0.01."""
        self._steps += 1
        # The small offset keeps the accumulators of unused parameters out of the slow subnormal range.
        gradient += 1e-18
        self._sum *= 0.9
        self._sum += gradient
        self._square_sum *= 0.99
        self._square_sum += np.multiply(gradient, gradient, out=gradient)
        step = np.sqrt(self._square_sum, out=gradient)
        step += 0.01
        np.divide(self._sum, step, out=step)
        step *= learning_rate * (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        self.parameters[:_NUM_DENSE_WEIGHTS] -= step

    def _sparse_gradients(
        self, symbols: np.ndarray, positions: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield each minibatch's dense gradient, the indices of the sparse rows it used, and their gradients.

        Gradients are computed lazily, so each uses the parameters current at the time it is requested.
        """
        batches = _iter_batches(symbols, positions, self._tree, _MINIBATCH_SIZE)
        while prefetched := [
            (batch, _RowAccumulator(batch.rows, self._slots))
            for batch in islice(batches, _PREFETCH_STEPS)
        ]:
            for batch, accumulator in prefetched:
                dense_grad, row_grads = self._backward(batch)
                row_grads = accumulator.merge(row_grads)
                yield dense_grad, accumulator.distinct, row_grads

    def _backward(self, batch: "_Batch") -> tuple[np.ndarray, np.ndarray]:
        """Return the gradient of the dense layers and one gradient per entry in `batch.rows`."""
        # Overwrite the gathered rows with their gradients to keep more of the working set in the CPU cache.
        row_buffer = _take_unchecked(self.rows, batch.rows)
        inputs, weights = batch.split(row_buffer)
        hidden = self._hidden_layer(inputs)
        dense_grad = np.zeros(_NUM_DENSE_WEIGHTS, row_buffer.dtype)
        hidden_weight_grad, output_weight_grads = _unpack_layers(dense_grad)
        grad_from_tree = _backward_tree_nodes(batch.paths, weights, hidden)
        hidden_grad, grad_from_classes = (
            self._back_through_softmax(hidden, level, output_weight_grads)
            for level in batch.choices
        )
        hidden_grad += grad_from_classes
        hidden_grad[:, :EMBEDDING_DIM] += grad_from_tree
        hidden_grad *= np.subtract(
            1, np.multiply(hidden, hidden, out=hidden), out=hidden
        )
        hidden_grad.T.dot(inputs, out=hidden_weight_grad)
        hidden_grad.dot(self._hidden, out=inputs)
        return dense_grad, row_buffer

    def _hidden_layer(self, inputs: np.ndarray) -> np.ndarray:
        hidden = inputs.dot(self._hidden.T)
        np.tanh(hidden, out=hidden)
        hidden[:, 0] = 1
        return hidden

    def _softmax(
        self, hidden: np.ndarray, level: "_Choice", shifted: bool = False
    ) -> tuple[np.ndarray, ...]:
        """Return the exponentiated logits, normalisation factor and target logit for each position.

        Subtracting the maximum logit is slow, so it is done only when a sum is close to overflow or underflow.
        """
        logits = np.empty((len(hidden), NUM_GROUPS), hidden.dtype)
        for layer, span in level.spans:
            hidden[span].dot(self._outputs[layer].T, out=logits[span])
        if shifted:
            logits -= logits.max(axis=1, keepdims=True)
        target_logits = _take_unchecked(logits.ravel(), level.targets)
        exp_sums = _row_sums(np.exp(logits, out=logits))
        scales = 1 / exp_sums
        if shifted or exp_sums.dot(exp_sums) + scales.dot(scales) < 1e36:
            return logits, scales, target_logits
        return self._softmax(hidden, level, shifted=True)

    def _back_through_softmax(
        self, hidden: np.ndarray, level: "_Choice", output_weight_grads: np.ndarray
    ) -> np.ndarray:
        """Return one softmax level's hidden-unit gradient and write its weight gradients to `output_weight_grads`."""
        logit_grads, scales, _ = self._softmax(hidden, level)
        logit_grads *= scales[:, None]
        logit_grads.put(
            level.targets, _take_unchecked(logit_grads.ravel(), level.targets) - 1
        )
        hidden_grad = np.empty_like(hidden)
        for layer, span in level.spans:
            span_grads = logit_grads[span]
            span_grads.T.dot(hidden[span], out=output_weight_grads[layer])
            span_grads.dot(self._outputs[layer], out=hidden_grad[span])
        return hidden_grad


class _SoftmaxTree:
    """Partitions symbols, most frequent first, into `classes` of increasing size so common symbols have short paths.

    A class of n symbols uses a binary heap layout, with internal nodes at indices 1 to n - 1 and leaves at n to 2n - 1.
    """

    def __init__(self, vocab_size: int):
        geometric_offsets = (
            np.rint(
                np.geomspace(1, vocab_size - NUM_CLASSES + 1, NUM_CLASSES * 3 // 4 + 1)
            ).astype(np.intp)
            - 1
        )
        node_offsets = np.append(np.zeros(NUM_CLASSES // 4, np.intp), geometric_offsets)
        class_sizes = np.diff(node_offsets) + 1
        self.first_fork = _EMBEDDING_ROW_OFFSET + vocab_size
        self.classes = np.repeat(np.arange(NUM_CLASSES, dtype=np.int16), class_sizes)
        self._to_leaf = (2 * class_sizes - np.cumsum(class_sizes)).astype(np.int32)
        self._to_row = self.first_fork + node_offsets[:-1] - 1

    def class_order(self, symbols: np.ndarray, batch_size: int) -> np.ndarray:
        """Return the indices that sort each batch of `batch_size` consecutive symbols by class."""
        classes = self.classes.take(symbols)
        order = np.empty(len(symbols), np.intp)
        for start in range(0, len(symbols), batch_size):
            order[start : start + batch_size] = start + classes[
                start : start + batch_size
            ].argsort(kind="stable")
        return order

    def locate(self, symbols: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return each symbol's class, its leaf index and depth in that class's heap, and the heap's row offset."""
        classes = self.classes.take(symbols)
        leaves = symbols + _take_unchecked(self._to_leaf, classes)
        return (
            classes,
            leaves,
            np.frexp(leaves)[1].astype(np.int8) - 1,
            _take_unchecked(self._to_row, classes),
        )

    def turn_counts(self, symbol_counts: np.ndarray) -> np.ndarray:
        """Return how often each internal node branches left (-1) and right (1), given `symbol_counts`."""
        branch_counts = []
        for leaf_counts in np.split(
            symbol_counts, np.flatnonzero(np.diff(self.classes)) + 1
        ):
            heap = np.concatenate([np.zeros_like(leaf_counts), leaf_counts])
            end = len(leaf_counts)
            while end > 1:
                start = (end + 1) // 2
                heap[start:end] = (
                    heap[2 * start : 2 * end : 2] + heap[2 * start + 1 : 2 * end : 2]
                )
                end = start
            branch_counts.append(heap[2:])
        return np.concatenate(branch_counts).reshape(-1, 2).T


class _TreePaths:
    """The internal nodes on the paths to a batch of leaves.

    Each entry has its leaf's batch index (`owners`), its parameter row (`forks`) and its branch, -1 or 1 (`turns`).
    Nodes are stored level by level from the leaves up, longest paths first. The paths that reach a level therefore
    form a prefix, and summing along paths only needs contiguous slices.
    """

    def __init__(self, leaves: np.ndarray, depths: np.ndarray, row_offsets: np.ndarray):
        order = (-depths).argsort(kind="stable")
        levels = np.arange(int(depths[order[0]]) + 1, dtype=np.int8)
        widths = (-_take_unchecked(depths, order)).searchsorted(-levels)
        self._widths = widths.tolist()
        self._ranks = np.empty_like(order)
        self._ranks[order] = np.arange(len(order))
        self.owners = np.concatenate([order[:width] for width in self._widths])
        children = _take_unchecked(leaves, self.owners) >> levels.astype(
            leaves.dtype
        ).repeat(widths)
        self.forks = _take_unchecked(row_offsets, self.owners) + (children >> 1)
        self.turns = (children & 1).astype(np.float32) * 2 - 1

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum the internal nodes' `values` along each leaf's path."""
        sums = np.zeros((len(self._ranks), *values.shape[1:]), values.dtype)
        start = 0
        for width in self._widths[:-1]:
            sums[:width] += values[start : start + width]
            start += width
        return _take_unchecked(sums, self._ranks)


class _RowAccumulator:
    """Deduplicates row indices into `distinct` without sorting, using a scratch table with one slot per row.

    Most rows occur once and need no accumulation. For the rest, duplicates are added to one canonical occurrence.
    """

    def __init__(self, rows: np.ndarray, slots: np.ndarray):
        slots[rows] = indices = np.arange(len(rows), dtype=slots.dtype)
        canonical = _take_unchecked(slots, rows)
        self._kept = np.flatnonzero(canonical == indices)
        self._others = np.flatnonzero(canonical != indices)
        self.distinct, self._leaders = _take_unchecked(
            rows, self._kept
        ), _take_unchecked(canonical, self._others).astype(np.intp)

    def merge(self, gradients: np.ndarray) -> np.ndarray:
        """Return the summed gradient for each distinct row. Modifies `gradients` in place."""
        # View the floats as complex numbers to add two elements at a time.
        pairs = gradients.view(f"c{2 * gradients.itemsize}")
        duplicates = _take_unchecked(pairs, self._others)
        for pair in range(EMBEDDING_DIM // 2):
            np.add.at(pairs[:, pair], self._leaders, duplicates[:, pair])
        return _take_unchecked(gradients, self._kept)


class _Choice(NamedTuple):
    """One softmax level for a batch: the output layer per span of positions, and the target logits' flat indices."""

    spans: list[tuple[int, slice]]
    targets: np.ndarray


class _Batch(NamedTuple):
    """The masked positions at indices `places`. `rows` indexes their context embeddings, then their tree nodes."""

    places: np.ndarray
    rows: np.ndarray
    paths: _TreePaths
    choices: tuple[_Choice, _Choice]

    def split(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Split `values`, aligned with `rows`, into two views: the concatenated context per position and the nodes."""
        first_node = len(self.rows) - len(self.paths.forks)
        return (
            values[:first_node].reshape(-1, len(_CONTEXT_OFFSETS) * EMBEDDING_DIM),
            values[first_node:],
        )


def _iter_batches(
    symbols: np.ndarray, positions: np.ndarray, tree: _SoftmaxTree, batch_size: int
) -> Iterator[_Batch]:
    """Yield consecutive batches of positions, each sorted by class so that a group needs one matrix multiplication."""
    order = tree.class_order(symbols.take(positions), batch_size)
    starts = _take_unchecked(positions, order) - CONTEXT_RADIUS
    embedding_rows = symbols + _EMBEDDING_ROW_OFFSET
    context_rows = np.stack(
        [
            _take_unchecked(embedding_rows[CONTEXT_RADIUS + offset :], starts)
            for offset in _CONTEXT_OFFSETS
        ],
        axis=1,
    )
    classes, *heap_locations = tree.locate(
        _take_unchecked(symbols[CONTEXT_RADIUS:], starts)
    )
    groups, local_classes = np.divmod(classes, NUM_GROUPS)
    logit_offsets = NUM_GROUPS * np.arange(batch_size)
    group_ids = np.arange(NUM_GROUPS + 1, dtype=groups.dtype)
    for batch_start in range(0, len(positions), batch_size):
        span, offsets = (
            slice(batch_start, batch_start + batch_size),
            logit_offsets[: len(positions) - batch_start],
        )
        paths = _TreePaths(*(column[span] for column in heap_locations))
        bounds = pairwise(groups[span].searchsorted(group_ids).tolist())
        group_spans = [
            (layer, slice(start, end))
            for layer, (start, end) in enumerate(bounds, 1)
            if start < end
        ]
        levels = _Choice([(0, slice(None))], offsets + groups[span]), _Choice(
            group_spans, offsets + local_classes[span]
        )
        yield _Batch(
            order[span],
            np.concatenate([context_rows[span].ravel(), paths.forks]),
            paths,
            levels,
        )


def _suppress_softmax_warnings() -> np.errstate:
    """Suppress overflow and divide-by-zero warnings, since an out-of-range softmax is recomputed."""
    return np.errstate(over="ignore", divide="ignore")


def _forward_tree_nodes(
    paths: _TreePaths, weights: np.ndarray, hidden: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the input features and the log odds of the correct branch for each node on a target symbol's path."""
    features = _take_unchecked(
        hidden.reshape(-1, EMBEDDING_DIM), paths.owners * (_HIDDEN_DIM // EMBEDDING_DIM)
    )
    return features, _row_sums(weights * features) * paths.turns


def _backward_tree_nodes(
    paths: _TreePaths, weights: np.ndarray, hidden: np.ndarray
) -> np.ndarray:
    """Return the gradient of the hidden units read by tree nodes. Overwrites `weights` with their gradients."""
    features, log_odds = _forward_tree_nodes(paths, weights, hidden)
    logit_grads = _expand_to_rows(paths.turns * (np.tanh(log_odds * 0.5) - 1) * 0.5)
    weights *= logit_grads
    hidden_grad = paths.sums(weights)
    np.multiply(features, logit_grads, out=weights)
    return hidden_grad


def _unpack_layers(parameters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return views of the hidden layer and the output layers: one over groups, then one per group over its classes."""
    hidden = parameters[:_NUM_HIDDEN_WEIGHTS]
    outputs = parameters[_NUM_HIDDEN_WEIGHTS:_NUM_DENSE_WEIGHTS]
    return hidden.reshape(_HIDDEN_DIM, -1), outputs.reshape(-1, NUM_GROUPS, _HIDDEN_DIM)


def _expand_to_rows(factors: np.ndarray) -> np.ndarray:
    """Repeat each factor across a full row. Broadcasting is slow on rows this short."""
    return factors.repeat(EMBEDDING_DIM).reshape(-1, EMBEDDING_DIM)


def _row_sums(values: np.ndarray) -> np.ndarray:
    """Sum each row. On short rows, a dot product with ones is much faster than `sum`."""
    return values.dot(_ONES[: values.shape[1]])


def _take_unchecked(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return `values[indices]` using numpy's fastest `take` mode. The indices must be in bounds."""
    return values.take(indices, axis=0, mode="wrap")

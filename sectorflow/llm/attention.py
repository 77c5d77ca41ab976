"""A single-block causal self-attention network in numpy, with manual backpropagation.

Attention is followed by a layer-normalised feed-forward layer, each with a residual connection.
A single head needs no separate key and output projections, since they fold into the query and
value matrices. Likewise, the layer norm's gain and bias fold into the next layer. Positions are
encoded as a learned relative position bias. The output is a hierarchical softmax over the whole
vocabulary: the network predicts the next token's class, then each branch on the path to the token.
"""

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from sectorflow.llm.batches import lengths_to_offsets, segment_indices
from sectorflow.llm.id_trees import EMPTY_PATHS, TreePaths

# Logits are clipped to at most this far below the maximum, so that no probability is 0.
MAX_LOGIT_GAP = 30
MIN_VARIANCE = 1e-2


@dataclass(frozen=True)
class ModelConfig:
    """Model dimensions. A window predicts ``stride`` tokens, with ``overlap`` more as left context.

    The defaults are small enough to train on a whole corpus at a few microseconds per token.
    """

    width: int = 8
    stride: int = 12
    overlap: int = 4
    n_classes: int = 24
    inner_width: int = 16


class ContextWindows:
    """Sliding windows over documents, in which each token and document end is predicted once.

    ``eos_id`` terminates each document and pads the context before its start, so that no window
    crosses a document boundary.
    """

    def __init__(
        self, ids: np.ndarray, offsets: np.ndarray, eos_id: int, shape: ModelConfig
    ):
        lengths = np.diff(offsets)
        n_windows = lengths // shape.stride + 1
        starts = lengths_to_offsets(shape.overlap + 1 + n_windows * shape.stride)
        padded_ids = np.full(starts[-1], eos_id, np.int32)
        padded_ids[segment_indices(starts[:-1] + shape.overlap + 1, lengths)] = ids
        self.owners = np.repeat(np.arange(len(lengths)), n_windows)
        window_offsets = (
            segment_indices(np.zeros_like(lengths), n_windows) * shape.stride
        )
        self._views = sliding_window_view(padded_ids, shape.overlap + shape.stride + 1)
        self._starts = starts[self.owners] + window_offsets
        self._n_left = lengths[self.owners] + 1 - window_offsets
        self._stride = shape.stride

    def __len__(self) -> int:
        return len(self.owners)

    def __getitem__(
        self, index: slice | np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return inputs, targets, and a mask that is false for padding targets."""
        windows = self._views[self._starts[index]]
        target_mask = np.arange(self._stride) < self._n_left[index, None]
        return (
            windows[:, :-1].astype(np.intp),
            windows[:, -self._stride :].astype(np.intp),
            target_mask,
        )


def _shifted_exp(logits: np.ndarray) -> np.ndarray:
    """Approximate ``exp(logit - column max)`` in place.

    Uses a second-order Taylor series at ``x / 256``, squared eight times, because ``np.exp`` is
    several times slower on CPUs where it is not vectorised. The result is positive and callers
    always normalise it, so probabilities sum to 1 despite the small approximation error.
    """
    logits -= logits.max(axis=0) - 256
    np.clip(logits, 256 - MAX_LOGIT_GAP, 256, out=logits)
    np.square(logits, out=logits)
    logits *= 0.5 / 256**2
    logits += 0.5
    for _ in range(8):
        np.square(logits, out=logits)
    return logits


def _flat_class_indices(classes: np.ndarray) -> np.ndarray:
    """Return the flat index of each target's class in an ``(n_classes, n_targets)`` array."""
    return classes.ravel() * classes.size + np.arange(classes.size)


def _reshape_by_window(table: np.ndarray, n_windows: int) -> np.ndarray:
    """View an array with one column per target as a stack of per-window matrices."""
    return table.reshape(len(table), n_windows, -1).swapaxes(0, 1)


def _matmul_by_window(matrices: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Multiply each window's matrix by that window's columns of ``table``."""
    product = np.empty((matrices.shape[1], table.shape[1]), table.dtype)
    np.matmul(
        matrices,
        _reshape_by_window(table, len(matrices)),
        out=_reshape_by_window(product, len(matrices)),
    )
    return product


def scatter_add_rows(
    table: np.ndarray, row_indices: np.ndarray, updates: np.ndarray
) -> None:
    """Add ``updates[:, i]`` to ``table[row_indices[i]]`` in place, accumulating duplicate indices."""
    for column, values in zip(table.T, updates):
        np.add.at(column, row_indices, values)


class _ForwardPass(NamedTuple):
    """Activations. All but ``context`` have one column per target, so numpy works on long rows."""

    context: np.ndarray
    own: np.ndarray
    queries: np.ndarray
    attention: np.ndarray
    attended: np.ndarray
    scale: np.ndarray
    normed: np.ndarray
    inner: np.ndarray
    hidden: np.ndarray
    odds: np.ndarray


class AttentionNetwork:
    """Named views of a flat parameter vector: ``dense``, then a row per token and internal node."""

    def __init__(self, shape: ModelConfig, parameters: np.ndarray):
        width = shape.width
        window_size = shape.overlap + shape.stride
        inner_width = shape.inner_width
        sizes = [
            width * n_rows
            for n_rows in (width, width, inner_width, inner_width, shape.n_classes)
        ]
        sizes += [inner_width, shape.n_classes, window_size]
        *dense, sparse = np.split(parameters, np.cumsum(sizes))
        *matrices, self.inner_bias, self.class_bias, self.position_bias = dense
        self.shape = shape
        self.dense = parameters[: sum(sizes)]
        self.query, self.value, self.widen, self.narrow, self.output, sparse = (
            part.reshape(-1, width) for part in (*matrices, sparse)
        )
        self.embeddings, self.forks = np.split(
            sparse, [(len(sparse) + shape.n_classes) // 2]
        )
        distances = (
            shape.overlap + np.arange(shape.stride) - np.arange(window_size)[:, None]
        )
        self._is_visible = distances >= 0
        self._distances = np.maximum(distances, 0)

    @staticmethod
    def initial(
        shape: ModelConfig, vocab_size: int, class_logits: np.ndarray, seed: int
    ) -> np.ndarray:
        """Initialise parameters to predict the class frequencies and branch priors in any context."""
        rng = np.random.default_rng(seed)
        width = shape.width
        parts = [
            rng.normal(0, 0.1 / width**0.5, width * width),
            rng.normal(0, 1 / width**0.5, width * width),
            rng.normal(0, 1 / width**0.5, shape.inner_width * width),
            np.zeros(shape.inner_width * width),
            np.zeros(shape.n_classes * width),
            np.zeros(shape.inner_width),
            class_logits,
            -np.log1p(np.arange(shape.overlap + shape.stride)),
            rng.normal(0, 0.1, vocab_size * width),
            np.zeros((vocab_size - shape.n_classes) * width),
        ]
        return np.concatenate(parts).astype(np.float32)

    def _forward(self, inputs: np.ndarray) -> _ForwardPass:
        context = self.embeddings.take(inputs, axis=0)
        query_inputs = (
            context[:, self.shape.overlap :].reshape(-1, self.shape.width).T.copy()
        )
        queries = self.query.T @ query_inputs
        window_bias = np.where(
            self._is_visible, self.position_bias[self._distances], -np.inf
        )
        biases = np.tile(window_bias, len(inputs))
        scores = _matmul_by_window(context, queries)
        scores += biases
        attention = _shifted_exp(scores)
        attention *= np.isfinite(biases)
        attention *= 1 / attention.sum(axis=0)
        attended = _matmul_by_window(context.mT, attention)
        hidden = self.value.T @ attended
        hidden += query_inputs
        normed = hidden - hidden.sum(axis=0) / len(hidden)
        scale = 1 / np.sqrt(
            np.einsum("wt,wt->t", normed, normed) / len(normed) + MIN_VARIANCE
        )
        normed *= scale
        inner = self.widen @ normed
        inner += self.inner_bias[:, None]
        inner.clip(0, np.inf, out=inner)
        hidden += self.narrow.T @ inner
        logits = self.output @ hidden
        logits += self.class_bias[:, None]
        exp_logits = _shifted_exp(logits)
        return _ForwardPass(
            context,
            query_inputs,
            queries,
            attention,
            attended,
            scale,
            normed,
            inner,
            hidden,
            exp_logits,
        )

    def _margins(self, hidden: np.ndarray, paths: TreePaths) -> tuple[np.ndarray, ...]:
        """Return the log odds of each branch taken, with its hidden state and node vector."""
        states = hidden.T.take(paths.places, axis=0)
        node_vectors = self.forks.take(paths.forks, axis=0)
        margins = (states * node_vectors) @ np.ones(len(hidden), hidden.dtype)
        margins += paths.priors
        margins *= paths.sides
        return (
            margins.clip(-MAX_LOGIT_GAP, MAX_LOGIT_GAP, out=margins),
            states,
            node_vectors,
        )

    def log_probabilities(
        self, inputs: np.ndarray, classes: np.ndarray, paths: TreePaths = EMPTY_PATHS
    ) -> np.ndarray:
        """Return the natural log probability of each target's class and path in a batch of windows."""
        cache = self._forward(inputs)
        class_log_probs = np.log(
            cache.odds.take(_flat_class_indices(classes)) / cache.odds.sum(axis=0)
        )
        margins, _, _ = self._margins(cache.hidden, paths)
        path_log_probs = -np.bincount(
            paths.places, np.log(1 + np.exp(-margins)), classes.size
        )
        return (class_log_probs + path_log_probs).reshape(classes.shape)

    def gradients(
        self,
        inputs: np.ndarray,
        classes: np.ndarray,
        target_mask: np.ndarray,
        paths: TreePaths,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return gradients of the summed loss for ``dense``, each input embedding and path node."""
        cache = self._forward(inputs)
        loss_weights = target_mask.ravel().astype(cache.odds.dtype)
        d_logits = np.multiply(
            cache.odds, loss_weights / cache.odds.sum(axis=0), out=cache.odds
        )
        np.subtract.at(d_logits.reshape(-1), _flat_class_indices(classes), loss_weights)
        d_hidden = self.output.T @ d_logits
        margins, states, node_vectors = self._margins(cache.hidden, paths)
        d_node_logits = (
            paths.sides * loss_weights.take(paths.places) / (-1 - np.exp(margins))
        )
        scatter_add_rows(
            d_hidden.T,
            paths.places,
            np.multiply(node_vectors.T, d_node_logits, order="C"),
        )
        d_node_vectors = np.multiply(states.T, d_node_logits, order="C").T

        d_inner = self.narrow @ d_hidden
        d_inner *= cache.inner > 0
        d_residual = self.widen.T @ d_inner
        d_residual -= d_residual.sum(axis=0) / len(d_residual)
        d_residual -= cache.normed * (
            np.einsum("wt,wt->t", d_residual, cache.normed) / len(d_residual)
        )
        d_residual *= cache.scale
        d_residual += d_hidden

        d_attended = self.value @ d_residual
        d_scores = _matmul_by_window(cache.context, d_attended)
        d_scores -= np.einsum("wt,wt->t", d_attended, cache.attended)
        d_scores *= cache.attention
        d_queries = _matmul_by_window(cache.context.mT, d_scores)
        d_query_inputs = self.query @ d_queries
        d_query_inputs += d_residual

        by_window = partial(_reshape_by_window, n_windows=len(inputs))
        d_context = by_window(cache.attention) @ by_window(d_attended).mT
        d_context += by_window(d_scores) @ by_window(cache.queries).mT
        d_context[:, self.shape.overlap :] += by_window(d_query_inputs).mT
        d_biases = np.ones(len(inputs), d_scores.dtype) @ by_window(d_scores).swapaxes(
            0, 1
        )
        d_dense = [
            cache.own @ d_queries.T,
            cache.attended @ d_residual.T,
            d_inner @ cache.normed.T,
            cache.inner @ d_hidden.T,
            d_logits @ cache.hidden.T,
            d_inner @ np.ones_like(loss_weights),
            d_logits @ np.ones_like(loss_weights),
            np.bincount(self._distances.ravel(), d_biases.ravel()),
        ]
        return (
            np.concatenate([part.ravel() for part in d_dense]),
            d_context,
            d_node_vectors,
        )

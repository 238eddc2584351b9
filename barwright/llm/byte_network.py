"""A small convolutional network over the UTF-8 bytes of a text.

The convolution outputs are max-pooled over chunks with 50% overlap. A dense layer encodes each chunk,
and the chunk encodings are mean- and max-pooled to predict one probability per text.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from barwright.llm.arrays import sizes_to_offsets, segment_ids, concat_ranges
from barwright.llm.text import flatten_bytes

NUM_FILTERS = 48
FILTER_BYTES = 4
HIDDEN_UNITS = 32
STRIDE = 64

_PAD_ID = 256
_VOCAB_SIZE = 257
# Strides per convolution batch, kept small so that the filter responses fit in the CPU cache.
_STRIDES_PER_BATCH = 512


class ByteNetwork(NamedTuple):
    """Network weights. ``filters`` is indexed by kernel position, byte value and filter."""

    filters: np.ndarray
    dense: np.ndarray
    dense_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, log_odds: float = 0.0, seed: int = 0) -> "ByteNetwork":
        """Initialize a random network with zero output weights, so it predicts ``log_odds`` for every text."""
        rng = np.random.default_rng(seed)
        return cls(
            rng.normal(0, 0.2, (FILTER_BYTES, _VOCAB_SIZE, NUM_FILTERS)).astype(
                np.float32
            ),
            rng.normal(0, NUM_FILTERS**-0.5, (NUM_FILTERS, HIDDEN_UNITS)),
            np.zeros(HIDDEN_UNITS),
            np.zeros(2 * HIDDEN_UNITS),
            np.array([log_odds]),
        )

    def probabilities(self, texts: pa.LargeStringArray) -> np.ndarray:
        """Predict the probability of label 1 for each full text. An empty text is one chunk of padding."""
        strides = _Strides.of(texts)
        batch_starts = range(0, strides.symbols.shape[1], _STRIDES_PER_BATCH)
        peaks = [
            self._peaks(strides.symbols[:, start : start + _STRIDES_PER_BATCH])
            for start in batch_starts
        ]
        return self._combine(np.concatenate(peaks), strides).probabilities

    def gradients(
        self, texts: pa.LargeStringArray, labels: np.ndarray
    ) -> "ByteNetwork":
        """Compute the gradient of the mean cross-entropy loss with respect to each weight."""
        strides = _Strides.of(texts)
        responses = np.stack(list(self._responses(strides.symbols)))
        peaks = responses.max(axis=0)
        state = self._combine(peaks, strides)

        d_logits = (state.probabilities - labels) / len(labels)
        n_chunks = np.diff(strides.chunk_bounds)
        text_ids = segment_ids(n_chunks)
        is_max = state.hidden == state.summary[text_ids, HIDDEN_UNITS:]
        max_share = (
            is_max
            / np.add.reduceat(is_max, strides.chunk_bounds[:-1], dtype=float)[text_ids]
        )
        w_mean, w_max = np.split(self.output, 2)
        d_hidden = (
            d_logits[text_ids, None]
            * (w_mean / n_chunks[text_ids, None] + w_max * max_share)
            * (state.hidden > 0)
        )

        d_pooled = d_hidden @ self.dense.T
        left_is_max = peaks[strides.left] >= peaks[strides.right]
        d_peaks = np.zeros(peaks.shape)
        d_peaks[strides.left] += d_pooled * left_is_max
        d_peaks[strides.right] += d_pooled * ~left_is_max
        positions = (responses == peaks).argmax(axis=0)
        stride_ids = np.arange(len(peaks))[:, None]
        d_filters = np.zeros_like(self.filters)
        for shift in range(FILTER_BYTES):
            indices = strides.symbols[positions + shift, stride_ids].astype(
                np.intp
            ) * NUM_FILTERS + np.arange(NUM_FILTERS)
            d_filters[shift].flat = np.bincount(
                indices.ravel(), d_peaks.ravel(), _VOCAB_SIZE * NUM_FILTERS
            )
        return ByteNetwork(
            d_filters,
            state.pooled.T @ d_hidden,
            d_hidden.sum(axis=0),
            d_logits @ state.summary,
            d_logits.sum(keepdims=True),
        )

    def _responses(self, symbols: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the filter responses of all strides, one position at a time."""
        symbols = symbols.astype(np.intp)
        for position in range(STRIDE):
            response = self.filters[0].take(symbols[position], axis=0)
            for shift in range(1, FILTER_BYTES):
                response += self.filters[shift].take(symbols[position + shift], axis=0)
            yield response

    def _peaks(self, symbols: np.ndarray) -> np.ndarray:
        responses = self._responses(symbols)
        peaks = next(responses)
        for response in responses:
            np.maximum(peaks, response, out=peaks)
        return peaks

    def _combine(self, peaks: np.ndarray, strides: "_Strides") -> "_Activations":
        # Max-pooled responses are close to 1 at initialization; centring them speeds up training.
        pooled = np.maximum(peaks[strides.left], peaks[strides.right]).astype(float) - 1
        hidden = np.maximum(pooled @ self.dense + self.dense_bias, 0)
        starts = strides.chunk_bounds[:-1]
        n_chunks = np.diff(strides.chunk_bounds)
        summary = np.hstack(
            [
                np.add.reduceat(hidden, starts) / n_chunks[:, None],
                np.maximum.reduceat(hidden, starts),
            ]
        )
        log_odds = summary @ self.output + self.output_bias
        return _Activations(
            pooled, hidden, summary, np.exp(-np.logaddexp(0, -log_odds))
        )


def train_network(
    texts: pa.LargeStringArray,
    labels: np.ndarray,
    steps: int,
    batch_size: int = 16,
    lr: float = 0.01,
    seed: int = 0,
) -> ByteNetwork:
    """Train with Adam and a decaying learning rate on class-balanced batches.

    The output bias is then corrected for the true class prior. If either class is missing, training
    is skipped: every text scores nearly 0 if all labels are 0, and nearly 1 otherwise.
    """
    negatives = np.flatnonzero(labels == 0)
    positives = np.flatnonzero(labels == 1)
    if not len(negatives) or not len(positives):
        return ByteNetwork.untrained(-10.0 if len(negatives) else 10.0)

    rng = np.random.default_rng(seed)
    network = ByteNetwork.untrained(seed=seed)
    moments = [(np.zeros_like(weights), np.zeros_like(weights)) for weights in network]
    for step in range(1, steps + 1):
        batch = np.concatenate(
            [rng.choice(indices, batch_size // 2) for indices in (negatives, positives)]
        )
        gradients = network.gradients(texts.take(batch), labels[batch])
        step_size = (
            lr * (1 - step / (steps + 1)) * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
        )
        for weights, gradient, (first_moment, second_moment) in zip(
            network, gradients, moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 + 1e-20 - second_moment)
            weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return network._replace(
        output_bias=network.output_bias + np.log(len(positives) / len(negatives))
    )


class _Activations(NamedTuple):
    pooled: np.ndarray
    hidden: np.ndarray
    summary: np.ndarray
    probabilities: np.ndarray


class _Strides(NamedTuple):
    """Texts split into strides, one per column of ``symbols``, each with ``FILTER_BYTES - 1`` lookahead bytes.

    A chunk spans the adjacent strides ``left`` and ``right``, or the single stride of a short text.
    """

    symbols: np.ndarray
    left: np.ndarray
    right: np.ndarray
    chunk_bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.LargeStringArray) -> "_Strides":
        data, byte_offsets = flatten_bytes(texts)
        sizes = np.diff(byte_offsets)
        n_strides = np.maximum(-(-sizes // STRIDE), 1)
        stride_offsets = sizes_to_offsets(n_strides)
        remaining_bytes = (
            np.repeat(sizes, n_strides) - concat_ranges(0, n_strides) * STRIDE
        )
        symbols = np.full(
            (stride_offsets[-1], STRIDE + FILTER_BYTES - 1), _PAD_ID, np.uint16
        )
        symbols[:, :STRIDE][np.arange(STRIDE) < remaining_bytes[:, None]] = data
        non_final = np.flatnonzero(remaining_bytes > STRIDE)
        symbols[non_final, STRIDE:] = symbols[non_final + 1, : FILTER_BYTES - 1]
        n_chunks = np.maximum(n_strides - 1, 1)
        left = concat_ranges(stride_offsets[:-1], n_chunks)
        return cls(
            np.ascontiguousarray(symbols.T),
            left,
            left + np.repeat(n_strides > 1, n_chunks),
            sizes_to_offsets(n_chunks),
        )

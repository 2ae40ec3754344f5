"""A convolutional text classifier in NumPy: hashed word embeddings, filters of several widths, and max pooling."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from tillhouse.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    expand_ranges,
)
from tillhouse.llm.texts import Texts, Words

# A word embedding concatenates rows from three tables. Two are indexed by independent hashes of the word, so a single
# collision cannot make two words identical. The third is indexed by a prefix hash, which inflected forms share.
_TABLES = 3
_TABLE_BITS = 18
_CHANNELS = 4
_STEM_BYTES = 6
_WIDTHS, _FILTERS_PER_WIDTH = (1, 2, 3), 8
_FILTERS = len(_WIDTHS) * _FILTERS_PER_WIDTH
_WORDS_PER_SEGMENT = 16
_SEGMENT_BATCH_SIZE = 256


def hash_words(column: pa.Array) -> list[np.ndarray]:
    """Return one array per text, with each word's embedding table indices packed into a single integer."""
    words = Words(Texts.of(column))
    stem_hashes = words.lowered.hashes(
        words.starts, np.minimum(words.ends, words.starts + _STEM_BYTES)
    )
    packed = words.hashes() >> (64 - 2 * _TABLE_BITS) << _TABLE_BITS | stem_hashes & (
        2**_TABLE_BITS - 1
    )
    return np.split(packed.view(np.int64), words.offsets[1:-1])


class _Segments(NamedTuple):
    """Texts split into ``counts`` fixed-length segments each. Zero padding fills the last one and separates texts."""

    words: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[np.ndarray]) -> _Segments:
        lengths = np.array([len(text) for text in texts])
        counts = -(-(lengths + max(_WIDTHS) - 1) // _WORDS_PER_SEGMENT)
        words = np.zeros(counts.sum() * _WORDS_PER_SEGMENT + max(_WIDTHS) - 1, np.int64)
        words[
            expand_ranges(lengths_to_offsets(counts)[:-1] * _WORDS_PER_SEGMENT, lengths)
        ] = np.concatenate(texts)
        return cls(words, counts)


class ConvNet:
    """Text CNN that max-pools each filter per segment. The maximum across segments captures whether a pattern
    occurs, the mean captures how often, and a logistic output layer combines both.
    """

    def __init__(self, seed: int = 0):
        self._random = np.random.default_rng(seed)
        self._embeddings = 0.05 * self._random.standard_normal(
            (_TABLES << _TABLE_BITS, _CHANNELS), np.float32
        )
        # All filters share one matrix; weights beyond a filter's width are masked to zero.
        word_positions = np.arange(max(_WIDTHS)).repeat(_TABLES * _CHANNELS)
        self._reach = word_positions[:, None] < np.repeat(_WIDTHS, _FILTERS_PER_WIDTH)
        self._filters = (
            self._random.normal(0, 0.1, self._reach.shape) * self._reach
        ).astype(np.float32)
        self._filters[: _TABLES * _CHANNELS : _CHANNELS] += 0.3
        self._filter_bias = np.tile(
            np.linspace(-1, 0.5, _FILTERS_PER_WIDTH, dtype=np.float32), len(_WIDTHS)
        )
        self._output = np.full(2 * _FILTERS, 0.05, np.float32)
        self._output_bias = np.zeros(1, np.float32)

    @classmethod
    def from_bytes(cls, weights: bytes) -> ConvNet:
        network = cls()
        values = np.frombuffer(weights, "<f4")
        for param in network._parameters():
            param[:], values = (
                values[: param.size].reshape(param.shape),
                values[param.size :],
            )
        return network

    def to_bytes(self) -> bytes:
        return b"".join(param.astype("<f4").tobytes() for param in self._parameters())

    def scores(self, texts: Sequence[np.ndarray]) -> np.ndarray:
        """Return the positive-class probability for each text encoded by :func:`hash_words`."""
        segments = _Segments.of(texts)
        batch_size = _SEGMENT_BATCH_SIZE * _WORDS_PER_SEGMENT
        n_words = segments.counts.sum() * _WORDS_PER_SEGMENT
        batches = (
            segments.words[start : start + batch_size + max(_WIDTHS) - 1]
            for start in range(0, n_words, batch_size)
        )
        segment_max = np.concatenate(
            [self._convolve(self._embed(batch))[1].max(axis=0) for batch in batches]
        )
        return self._classify(
            self._pool(np.maximum(segment_max + self._filter_bias, 0), segments.counts)
        )

    def fit(
        self,
        texts: Sequence[np.ndarray],
        labels: np.ndarray,
        prior: float,
        steps: int = 400,
    ) -> ConvNet:
        """Train with Adam on class-balanced batches, reweighted to ``prior``, the overall fraction of positive labels.

        If either class has no examples, training is skipped and every text scores ``prior``.
        """
        self._output_bias[0] = np.log(prior / (1 - prior))
        class_indices = [np.flatnonzero(labels == label) for label in (0, 1)]
        if not all(map(len, class_indices)):
            self._output[:] = 0
            return self
        loo_correction = self._start_from_counts(texts, labels)
        batch_labels = np.repeat([0, 1], 12)
        sample_weights = np.where(batch_labels, prior, 1 - prior) / 12
        optimisers = [_Adam(param) for param in self._parameters()[1:]]
        for step in range(steps):
            batch = np.concatenate(
                [self._random.choice(indices, 12) for indices in class_indices]
            )
            segments = _Segments.of([texts[index] for index in batch])
            embedding_ids, embedding_grads, *dense_grads = self._gradients(
                segments, batch_labels, sample_weights, loo_correction
            )
            lr_scale = 1 - step / steps
            np.subtract.at(self._embeddings, embedding_ids, lr_scale * embedding_grads)
            for optimiser, gradient in zip(optimisers, dense_grads):
                optimiser.step(gradient, 0.03 * lr_scale)
        return self

    def _parameters(self) -> list[np.ndarray]:
        return [
            self._embeddings,
            self._filters,
            self._filter_bias,
            self._output,
            self._output_bias,
        ]

    def _start_from_counts(
        self, texts: Sequence[np.ndarray], labels: np.ndarray
    ) -> np.ndarray:
        """Initialise the first embedding channel with each row's smoothed log-count ratio between the classes.

        Max pooling alone is slow to learn rare words. Returns a leave-one-out correction per label: a training text's
        own contribution to the initial value. Training subtracts it so words look as they would in unseen texts.
        """
        counts = np.zeros((2, len(self._embeddings)), np.float32)
        for text, label in zip(texts, labels):
            counts[label, _embedding_indices(text)] += 1
        class_ratio = (counts[1].sum() + 1) / (counts[0].sum() + 1)

        def log_count_ratio(negative: np.ndarray, positive: np.ndarray) -> np.ndarray:
            return np.maximum(
                np.log((positive + 1) / (negative * class_ratio + 1 + class_ratio)), 0
            )

        self._embeddings[:, 0] = initial = log_count_ratio(*counts)
        loo_counts = np.maximum(counts - 1, 0)
        return initial - np.stack(
            [
                log_count_ratio(loo_counts[0], counts[1]),
                log_count_ratio(counts[0], loo_counts[1]),
            ]
        )

    def _gradients(
        self,
        segments: _Segments,
        labels: np.ndarray,
        sample_weights: np.ndarray,
        loo_correction: np.ndarray,
    ) -> tuple[np.ndarray, ...]:
        """Backpropagate the weighted log loss.

        Returns the embedding indices and their gradients, followed by the filter and output layer gradients.
        """
        text_ids = lengths_to_segment_ids(segments.counts)
        embedding_ids = _embedding_indices(segments.words)
        embedded = self._embed(segments.words)
        word_labels = np.pad(
            labels[text_ids].repeat(_WORDS_PER_SEGMENT), (0, max(_WIDTHS) - 1)
        )
        embedded[:, :, 0] -= loo_correction[word_labels[:, None], embedding_ids]
        windows, responses = self._convolve(embedded)
        segment_max = responses.max(axis=0)
        activations = np.maximum(segment_max + self._filter_bias, 0)
        features = self._pool(activations, segments.counts)
        grad_logits = (sample_weights * (self._classify(features) - labels)).astype(
            np.float32
        )

        grad_max, grad_mean = np.split(grad_logits[:, None] * self._output, 2, axis=1)
        is_text_max = activations == features[text_ids, :_FILTERS]
        grad_max /= np.add.reduceat(
            is_text_max, lengths_to_offsets(segments.counts)[:-1], dtype=np.float32
        )
        grad_segment_max = (activations > 0) * (
            is_text_max * grad_max[text_ids]
            + (grad_mean * _mean_scale(segments.counts))[text_ids]
        )
        is_segment_max = responses == segment_max
        grad_responses = (
            is_segment_max
            * (grad_segment_max / is_segment_max.sum(axis=0, dtype=np.float32))
        ).reshape(-1, _FILTERS)
        active_windows = np.flatnonzero(grad_responses.any(axis=1))
        positions, segment_ids = np.divmod(active_windows, len(text_ids))
        active_ids = embedding_ids[
            (segment_ids * _WORDS_PER_SEGMENT + positions)[:, None]
            + np.arange(max(_WIDTHS))
        ]
        return (
            active_ids.ravel(),
            (grad_responses[active_windows] @ self._filters.T).reshape(-1, _CHANNELS),
            windows[active_windows].T @ grad_responses[active_windows] * self._reach,
            grad_segment_max.sum(axis=0),
            grad_logits @ features,
            grad_logits.sum(keepdims=True),
        )

    def _embed(self, words: np.ndarray) -> np.ndarray:
        return self._embeddings.take(_embedding_indices(words), axis=0)

    def _convolve(self, embedded: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the word windows and filter responses, both ordered by position in the segment, then by segment."""
        input_dim = len(self._filters)
        windows = sliding_window_view(embedded.ravel(), input_dim)[
            :: _TABLES * _CHANNELS
        ]
        windows = (
            windows.reshape(-1, _WORDS_PER_SEGMENT, input_dim)
            .transpose(1, 0, 2)
            .reshape(-1, input_dim)
        )
        return windows, (windows @ self._filters).reshape(
            _WORDS_PER_SEGMENT, -1, _FILTERS
        )

    def _pool(self, activations: np.ndarray, counts: np.ndarray) -> np.ndarray:
        starts = lengths_to_offsets(counts)[:-1]
        return np.hstack(
            [
                np.maximum.reduceat(activations, starts),
                np.add.reduceat(activations, starts) * _mean_scale(counts),
            ]
        )

    def _classify(self, features: np.ndarray) -> np.ndarray:
        return 0.5 + 0.5 * np.tanh(
            0.5 * (features.astype(np.float64) @ self._output + self._output_bias)
        )


def _embedding_indices(words: np.ndarray) -> np.ndarray:
    indices = [
        words >> table * _TABLE_BITS & (2**_TABLE_BITS - 1) | table << _TABLE_BITS
        for table in range(_TABLES)
    ]
    return np.stack(indices, axis=1)


def _mean_scale(counts: np.ndarray) -> np.ndarray:
    """Return the mean-pooling factor, damped for short texts and scaled so a sparse pattern's mean is near its max."""
    return (8 / (counts[:, None] + 4)).astype(np.float32)


class _Adam:
    def __init__(self, parameters: np.ndarray):
        self._parameters, self._steps = parameters, 0
        self._mean = np.zeros_like(parameters)
        self._square = np.zeros_like(parameters)

    def step(self, gradient: np.ndarray, learning_rate: float) -> None:
        self._steps += 1
        self._mean += 0.1 * (gradient - self._mean)
        self._square += 0.01 * (gradient**2 - self._square)
        denominator = np.sqrt(self._square / (1 - 0.99**self._steps)) + 1e-8
        self._parameters -= (
            learning_rate * self._mean / (1 - 0.9**self._steps) / denominator
        )

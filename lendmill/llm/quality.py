"""A byte-level convolutional network for text quality classification.

Each document is split into overlapping chunks that cover the full text. Learned filters are
convolved over each chunk's byte embeddings and max-pooled. Chunk features are averaged, weighted by
byte count, and a logistic unit outputs the probability. See Kim, "Convolutional Neural Networks for
Sentence Classification" (2014), and Zhang et al., "Character-level Convolutional Networks" (2015).
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from lendmill.llm.arrays import lengths_to_offsets, segment_ids, concat_ranges
from lendmill.llm.text import Texts
from lendmill.llm.training import (
    Adam,
    SampleLimits,
    collect_labelled_sample,
    prior_logit,
    sigmoid,
    with_scores,
)

CHANNELS = 4
FILTERS = 16
FILTER_BYTES = 8
STRIDE = 120
# Chunks overlap just enough for every filter-width window to fit inside one chunk.
CHUNK_BYTES = STRIDE + FILTER_BYTES - 1

_PADDING_ID = 256
_REPEAT_BYTES = 4
_REPEAT_LOOKBACK = 24
_CHUNKS_PER_BATCH = 2048
_TEXTS_PER_STEP = 64
_CHUNKS_PER_TEXT = 3


@dataclass(frozen=True)
class ByteConvNet:
    """The parameters of the network.

    The input for each byte is its ``embedding``, plus the ``echo`` vector if the byte n-gram
    starting there also occurred shortly before. This lets filters detect repetitive text even when
    its period exceeds the filter width.
    """

    embedding: np.ndarray
    echo: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def fit(
        cls, texts: Texts, labels: np.ndarray, steps: int = 400, seed: int = 0
    ) -> Self:
        """Train by stochastic gradient descent on chunks sampled at random from the texts.

        Unless both classes are present, the model always predicts the smoothed prior of label 1.
        """
        rng = np.random.default_rng(seed)

        def init_weights(scale: float, *shape: int) -> np.ndarray:
            return rng.normal(0, scale, shape).astype(np.float32)

        model = cls(
            embedding=init_weights(0.1, CHANNELS, _PADDING_ID + 1),
            echo=init_weights(0.5, CHANNELS),
            filters=init_weights(0.2, FILTERS, FILTER_BYTES * CHANNELS),
            filter_bias=init_weights(0, FILTERS),
            output=init_weights(0, FILTERS),
            output_bias=np.array([prior_logit(labels)], np.float32),
        )
        if not 0 < labels.sum() < len(labels):
            return model
        chunks, optimizer = _Chunks(texts), Adam(list(vars(model).values()))
        for step in range(steps):
            rows = rng.integers(len(texts), size=_TEXTS_PER_STEP)
            byte_ids = chunks.symbols(chunks.draw(rows.repeat(_CHUNKS_PER_TEXT), rng))
            optimizer.step(
                model.gradients(byte_ids, labels[rows]), 0.03 * (1 - step / steps)
            )
        return model

    def predict(self, texts: Texts) -> np.ndarray:
        """Return the probability of label 1 for each text, using all of its chunks."""
        chunks = _Chunks(texts)
        logits = np.empty(len(chunks.text))
        for start in range(0, len(logits), _CHUNKS_PER_BATCH):
            batch = slice(start, start + _CHUNKS_PER_BATCH)
            byte_ids = chunks.symbols(batch)
            pooled = np.full((FILTERS, byte_ids.shape[1]), -np.inf, np.float32)
            for window in self._windows(byte_ids, _find_local_repeats(byte_ids)):
                np.maximum(pooled, self.filters @ window, out=pooled)
            logits[batch] = self.output @ self._activate(pooled)
        weights = np.maximum(np.minimum(chunks.lengths, STRIDE), 1)
        mean_logits = np.bincount(chunks.text, weights * logits) / np.bincount(
            chunks.text, weights
        )
        return sigmoid(mean_logits + self.output_bias)

    def gradients(self, byte_ids: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Compute the gradients of the mean log loss.

        Each label must correspond to the same number of consecutive chunks.
        """
        is_repeat = _find_local_repeats(byte_ids)
        chunks_per_text = byte_ids.shape[1] // len(labels)
        windows = self._windows(byte_ids, is_repeat)
        feature_maps = self.filters @ windows
        features = self._activate(feature_maps.max(axis=0))
        logits = (self.output @ features).reshape(-1, chunks_per_text).mean(
            axis=1
        ) + self.output_bias
        grad_logits = (sigmoid(logits) - labels).repeat(
            chunks_per_text
        ) / byte_ids.shape[1]

        # Max-pooling backpropagates each filter's gradient only to each chunk's argmax window.
        grad_pooled = np.outer(self.output, grad_logits) * (features > 0)
        max_idx = feature_maps.argmax(axis=0)
        chunk_idx = np.arange(byte_ids.shape[1])
        positions = max_idx[..., None] + np.arange(FILTER_BYTES), chunk_idx[:, None]
        grad_inputs = grad_pooled[..., None, None] * self.filters.reshape(
            FILTERS, 1, -1, CHANNELS
        )
        grad_inputs = grad_inputs.reshape(-1, CHANNELS)
        selected_ids = byte_ids[positions].ravel()
        return [
            np.stack(
                [
                    np.bincount(selected_ids, grad, _PADDING_ID + 1)
                    for grad in grad_inputs.T
                ]
            ),
            is_repeat[positions].ravel() @ grad_inputs,
            np.einsum("fc,fci->fi", grad_pooled, windows[max_idx, :, chunk_idx]),
            grad_pooled.sum(axis=1),
            features @ grad_logits,
            grad_logits.sum(keepdims=True),
        ]

    def _windows(self, byte_ids: np.ndarray, is_repeat: np.ndarray) -> np.ndarray:
        """Return the convolution input windows, with shape (position, input, chunk)."""
        inputs = [
            row.take(byte_ids) + weight * is_repeat
            for row, weight in zip(self.embedding, self.echo)
        ]
        stacked = np.stack(inputs, axis=1).reshape(-1, byte_ids.shape[1])
        windows = sliding_window_view(stacked, FILTER_BYTES * CHANNELS, axis=0)[
            ::CHANNELS
        ]
        return windows.transpose(0, 2, 1)

    def _activate(self, pooled: np.ndarray) -> np.ndarray:
        return np.maximum(pooled + self.filter_bias[:, None], 0)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    bound: SampleLimits = SampleLimits(),
) -> ByteConvNet:
    """Fit the network on a sample of the labelled documents, limited in size by ``bound``."""
    return ByteConvNet.fit(*collect_labelled_sample(docs, labels, label, bound))


def score_quality(
    docs: DataFrame, model: ByteConvNet, threshold: float = 0.3
) -> DataFrame:
    """Add ``score`` (the probability of high quality) and ``predicted`` without a shuffle.

    Scores depend only on the text, so ids may be null or duplicated. A null or empty text is scored
    as one chunk of padding, and long texts are not truncated. Empty input gives empty output.
    Existing ``score`` and ``predicted`` columns are overwritten; all others are preserved.
    """
    return with_scores(docs, model.predict, threshold)


class _Chunks:
    """Chunks of a batch of texts, with their source ``text`` indices and ``lengths`` in bytes."""

    def __init__(self, texts: Texts):
        counts = np.maximum(-(-texts.lengths // STRIDE), 1)
        self.text = segment_ids(counts)
        self._starts = texts.offsets[self.text] + STRIDE * concat_ranges(0, counts)
        self.lengths = np.minimum(
            texts.offsets[self.text + 1] - self._starts, CHUNK_BYTES
        )
        self._first = lengths_to_offsets(counts)
        self._text_lengths = texts.lengths
        self._bytes_from = sliding_window_view(
            np.pad(texts.data, (0, CHUNK_BYTES)), CHUNK_BYTES
        )

    def draw(self, text_idx: np.ndarray, rng: np.random.Generator) -> np.ndarray:
        """Sample a random byte from each given text and return the index of its chunk."""
        byte_offset = rng.integers(np.maximum(self._text_lengths[text_idx], 1))
        return self._first[text_idx] + byte_offset // STRIDE

    def symbols(self, chunk_idx: np.ndarray | slice) -> np.ndarray:
        """Return the padded byte ids of the given chunks, one column per chunk."""
        byte_ids = self._bytes_from[self._starts[chunk_idx]].T.astype(
            np.int16, order="C"
        )
        byte_ids[np.arange(CHUNK_BYTES)[:, None] >= self.lengths[chunk_idx]] = (
            _PADDING_ID
        )
        return byte_ids


def _find_local_repeats(byte_ids: np.ndarray) -> np.ndarray:
    """Flag positions whose ``_REPEAT_BYTES``-byte n-gram also starts shortly before in the chunk."""
    ngrams = np.zeros((CHUNK_BYTES - _REPEAT_BYTES + 1, byte_ids.shape[1]), np.uint32)
    for offset in range(_REPEAT_BYTES):
        ngrams = ngrams << 8 | byte_ids[offset : offset + len(ngrams)].astype(np.uint8)
    is_repeat = np.zeros(ngrams.shape, bool)
    for distance in range(1, _REPEAT_LOOKBACK + 1):
        is_repeat[distance:] |= ngrams[distance:] == ngrams[:-distance]
    is_repeat &= byte_ids[_REPEAT_BYTES - 1 :] != _PADDING_ID
    return np.pad(is_repeat, ((0, _REPEAT_BYTES - 1), (0, 0)))

"""A toxicity classifier over bags of subwords.

A word's embedding is the sum of the embeddings of its character n-grams and of the word itself. A
text's embedding is the average over its words and feeds a linear softmax layer, which is trained
jointly with the embeddings. This is robust to misspellings, which share most n-grams with the
original word. See Joulin et al., "Bag of Tricks for Efficient Text Classification", and Bojanowski
et al., "Enriching Word Vectors with Subword Information" (both 2017).
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import DataFrame

from lendmill.llm.bm25 import count_term_frequencies
from lendmill.llm.text import Texts
from lendmill.llm.training import (
    Adam,
    SampleLimits,
    collect_labelled_sample,
    prior_logit,
    sigmoid,
    with_scores,
)

_BUCKET_BITS = 18
BUCKETS = 1 << _BUCKET_BITS
DIMENSIONS = 8
SUBWORD_CHARACTERS = (3, 4, 5)
# Cap on a word's weight in a text's average, regardless of text length or term frequency.
MAX_SHARE = 0.02

_NORMALIZATION_TABLE = bytes(
    b if b > 0x7F or bytes([b]).isalnum() else 0x20 for b in range(256)
).lower()
_SIGNIFICANT_SHARE = 1 / 300
_PRIOR_MENTIONS = 2
_LABEL_SMOOTHING = 0.1
_NO_SUBWORD = BUCKETS
_HASH_BASE = np.uint32(0x9E3779B1)


class SubwordBags:
    """Texts as bags of words, and their distinct words as bags of hashed subwords.

    Words are lowercased alphanumeric runs, with a space as the boundary marker at each end.
    """

    def __init__(self, texts: Texts):
        words = texts.translate(_NORMALIZATION_TABLE).words()
        word_ids, text_ids, counts = count_term_frequencies(
            words.ids, words.counts, len(words.vocabulary)
        )
        self._word = word_ids
        self._text = text_ids
        self._texts = len(texts)
        self._share = np.minimum(counts / words.counts[text_ids], MAX_SHARE).astype(
            np.float32
        )

        joined_vocab = b" ".join(
            [b"", *words.vocabulary.to_numpy(zero_copy_only=False), b""]
        )
        padded = joined_vocab.decode(errors="replace").lower() + " " * max(
            SUBWORD_CHARACTERS
        )
        codepoints = np.frombuffer(padded.encode("utf-32-le"), "<u4")
        boundaries = np.flatnonzero(codepoints == ord(" "))[: len(words.vocabulary) + 1]
        self._starts = boundaries[:-1]
        self._lengths = np.diff(boundaries)
        size = boundaries[-1]

        hashes = codepoints[:size] * _HASH_BASE
        in_word = np.ones(size, bool)
        self._subwords = []
        hash_sums = np.zeros(size, np.uint32)
        for offset in range(1, max(SUBWORD_CHARACTERS)):
            hashes = (
                hashes ^ hashes >> 15 ^ codepoints[offset : offset + size]
            ) * _HASH_BASE
            if offset + 1 in SUBWORD_CHARACTERS:
                self._subwords.append(
                    np.where(in_word, _hash_to_bucket(hashes), _NO_SUBWORD)
                )
                hash_sums += hashes * in_word
            in_word &= codepoints[offset : offset + size] != ord(" ")
        self._whole_words = _hash_to_bucket(
            np.add.reduceat(hash_sums, self._starts, dtype=np.uint32)
        )

    def average(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-bucket values for each word, then average over each text's words."""
        values = np.pad(values, (0, 1))
        by_character = sum(values.take(buckets) for buckets in self._subwords)
        by_word = (
            np.add.reduceat(by_character, self._starts) + values[self._whole_words]
        )
        return np.bincount(
            self._text, by_word.take(self._word) * self._share, self._texts
        )

    def spread(self, errors: np.ndarray) -> np.ndarray:
        """Backpropagate per-text errors to per-bucket gradients (the transpose of ``average``)."""
        return self._by_bucket(errors.take(self._text) * self._share)

    def mentions(self, text_mask: np.ndarray) -> np.ndarray:
        """Return each bucket's approximate document frequency among the selected texts."""
        presence = np.minimum(self._share / _SIGNIFICANT_SHARE, 1)
        return self._by_bucket(text_mask.take(self._text) * presence)

    def _by_bucket(self, weights: np.ndarray) -> np.ndarray:
        by_word = np.bincount(self._word, weights, len(self._starts))
        gradient = np.bincount(self._whole_words, by_word, BUCKETS + 1).astype(float)
        by_character = by_word.repeat(self._lengths)
        for buckets in self._subwords:
            gradient += np.bincount(buckets, by_character, BUCKETS + 1)
        return gradient[:BUCKETS].astype(np.float32)


@dataclass(frozen=True)
class SubwordClassifier:
    """A model with an ``embedding`` column per bucket, and an ``output`` row and ``bias`` per label."""

    embedding: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def fit(
        cls, texts: Texts, labels: np.ndarray, steps: int = 30, seed: int = 0
    ) -> Self:
        """Train the embeddings and softmax layer jointly by minimizing cross-entropy.

        The per-text loss is bounded, so the model does not memorize texts with no evidence for
        their label. Unless both classes are present, it always predicts the smoothed positive rate.
        """
        unscaled = np.zeros((DIMENSIONS, BUCKETS), np.float32)
        output = (
            np.random.default_rng(seed)
            .normal(0, 0.5, (2, DIMENSIONS))
            .astype(np.float32)
        )
        model = cls(unscaled.copy(), output, np.array([0, prior_logit(labels)]))
        if not 0 < labels.sum() < len(labels):
            return model
        bags = SubwordBags(texts)
        learning_rates = _bucket_learning_rates(bags, labels)
        signs = np.array([-1, 1])
        embedding_optimizer = Adam([unscaled])
        output_optimizer = Adam([model.output, model.bias])
        for step in range(steps):
            errors = model._probabilities(bags) - labels
            true_class_prob = 1 - np.abs(errors)
            errors *= true_class_prob / (true_class_prob + _LABEL_SMOOTHING)
            bucket_grad = bags.spread(errors)
            decay = 1 - step / steps
            embedding_optimizer.step(
                [np.outer(model._contrast, bucket_grad)], 1.5 * decay
            )
            output_grad = np.outer(signs, model.embedding @ bucket_grad)
            output_optimizer.step([output_grad, signs * errors.sum()], 0.1 * decay)
            np.multiply(unscaled, learning_rates, out=model.embedding)
        return model

    def predict(self, texts: Texts) -> np.ndarray:
        """Return the probability of label 1 for each text, without truncation."""
        return self._probabilities(SubwordBags(texts))

    @property
    def _contrast(self) -> np.ndarray:
        return self.output[1] - self.output[0]

    def _probabilities(self, bags: SubwordBags) -> np.ndarray:
        """Compute the two-class softmax from the logit difference, taken before averaging."""
        return sigmoid(
            bags.average(self._contrast @ self.embedding) + self.bias[1] - self.bias[0]
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    bound: SampleLimits = SampleLimits(),
) -> SubwordClassifier:
    """Fit the classifier on a sample of the labelled documents, limited in size by ``bound``."""
    return SubwordClassifier.fit(*collect_labelled_sample(docs, labels, label, bound))


def score_toxicity(
    docs: DataFrame, model: SubwordClassifier, threshold: float = 0.3
) -> DataFrame:
    """Add ``score``, the probability that a text is toxic, and ``predicted``, without a shuffle.

    Scores depend only on the text, so ids may be null or duplicated. Null texts and texts without
    words are scored from the bias alone, and long texts are not truncated. Empty input gives empty
    output. Existing ``score`` and ``predicted`` columns are overwritten; all others are preserved.
    """
    return with_scores(docs, model.predict, threshold)


def _bucket_learning_rates(bags: SubwordBags, labels: np.ndarray) -> np.ndarray:
    """Return per-bucket learning rates, highest for buckets overrepresented in positive texts.

    With a uniform rate, the model would overfit to each text's rare words before finding the few
    predictive ones. Uses the log-count ratio of Wang and Manning, "Baselines and Bigrams" (2012).
    """
    observed = bags.mentions(labels)
    overall = bags.mentions(np.ones(len(labels)))
    expected = overall * observed.sum() / max(overall.sum(), 1)
    log_ratio = np.log(
        (observed + _PRIOR_MENTIONS) / (expected + _PRIOR_MENTIONS)
    ).clip(0.1)
    return (log_ratio / log_ratio.max()) ** 3


def _hash_to_bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> 32 - _BUCKET_BITS).astype(np.int32)

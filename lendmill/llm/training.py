"""Shared utilities for the NumPy classifiers: training set sampling, an optimizer and scoring."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, length, xxhash64

from lendmill.llm.corpus import text_bytes
from lendmill.llm.runtime import make_text_udf
from lendmill.llm.text import Texts
from lendmill.operators.dedup import earliest_per_key
from lendmill.session import checkpoint


@dataclass(frozen=True)
class SampleLimits:
    """The maximum row count and total text size of a training sample."""

    rows: int = 6_000
    total_bytes: int = 16 << 20


def collect_labelled_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, limits: SampleLimits
) -> tuple[Texts, np.ndarray]:
    """Collect untruncated texts and their labels, in ``doc_id`` hash order, up to ``limits``.

    The sample is independent of partitioning. Rows are excluded if the label is not 0 or 1
    (including null) or the text exceeds a quarter of the byte limit. The sample is deduplicated
    by id and by text.
    """
    valid = labels.select("doc_id", col(label_col).cast("double").alias("label"))
    valid = valid.filter("label IN (0, 1)").join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    sampled_labels = valid.withColumn("draw", xxhash64("doc_id")).orderBy(
        "draw", "label"
    )
    sampled_labels = broadcast(sampled_labels.limit(limits.rows))
    texts = docs.select("doc_id", text_bytes()).filter(
        length("text") <= limits.total_bytes // 4
    )
    sample = checkpoint(
        earliest_per_key(texts.join(sampled_labels, "doc_id"), ["draw"], ["label"])
    )

    sizes = (
        sample.select("draw", length("text").alias("size")).toArrow().sort_by("draw")
    )
    over_limit = sizes["draw"].filter(
        np.cumsum(sizes["size"].to_numpy()) > limits.total_bytes
    )
    if len(over_limit):
        sample = sample.filter(col("draw") < over_limit[0].as_py())
    rows = sample.toArrow().sort_by("draw")
    text_ids = rows["text"].combine_chunks().dictionary_encode().indices.to_numpy()
    rows = rows.take(np.unique(text_ids, return_index=True)[1])
    return Texts.of(rows["text"]), rows["label"].to_numpy()


def with_scores(
    docs: DataFrame, predict: Callable[[Texts], np.ndarray], threshold: float
) -> DataFrame:
    """Add the model's ``score`` for each text, and ``predicted``: 1 if >= ``threshold``, else 0.

    The model is broadcast. Its size depends only on its shape, not on the training data.
    """
    broadcast_predict = docs.sparkSession.sparkContext.broadcast(predict)

    def score_batch(texts: pa.Array) -> np.ndarray:
        return broadcast_predict.value(Texts.of(texts))

    scored = docs.withColumn(
        "score", make_text_udf(score_batch, "double")(text_bytes())
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits.astype(np.float64)))


def prior_logit(labels: np.ndarray) -> float:
    """Return the log odds of label 1, with add-one (Laplace) smoothing."""
    return float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))


class Adam:
    """The Adam optimizer (Kingma and Ba, ICLR 2015). Updates the parameters in place."""

    def __init__(self, parameters: Sequence[np.ndarray], epsilon: float = 1e-8):
        self._parameters = parameters
        self._epsilon = epsilon
        self._steps = 0
        self._means = [np.zeros_like(param) for param in parameters]
        self._squares = [np.zeros_like(param) for param in parameters]

    def step(self, gradients: Sequence[np.ndarray], learning_rate: float) -> None:
        self._steps += 1
        for param, gradient, first_moment, second_moment in zip(
            self._parameters, gradients, self._means, self._squares, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            denominator = (
                np.sqrt(second_moment / (1 - 0.99**self._steps)) + self._epsilon
            )
            param -= learning_rate / (1 - 0.9**self._steps) * first_moment / denominator

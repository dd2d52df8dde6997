import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from lendmill.llm.backoff_automaton import Smoothing
from lendmill.llm.language_model import score_documents
from tests.llm.samples import make_corpus, make_edge_case_rows
from tests.support import assert_same_rows

END_TOKEN = b""


class ReferenceModel:
    """Reference n-gram language model, computed directly from the smoothing formula."""

    def __init__(self, texts: list[str | None], order: int):
        self.order = order
        self.grams = Counter()
        self.histories = Counter()
        for text in texts:
            for history, word in self.events(text):
                for start in range(len(history) + 1):
                    self.grams[history[start:], word] += 1
                    self.histories[history[start:]] += 1
        self.vocabulary = [word for history, word in self.grams if not history]

    def events(self, text: str | None) -> list[tuple]:
        tokens = [END_TOKEN, *(text or "").encode().lower().split(), END_TOKEN]
        return [
            (tuple(tokens[max(0, n - self.order + 1) : n]), tokens[n])
            for n in range(1, len(tokens))
        ]

    def probability(self, history: tuple, word: bytes) -> float:
        ngram_count = self.grams[history, word]
        history_count = self.histories[history]
        if not history:
            return (ngram_count + 1) / (history_count + len(self.vocabulary) + 1)
        prior = Smoothing.scale * max(history_count, 1) ** Smoothing.growth
        return (ngram_count + prior * self.probability(history[1:], word)) / (
            history_count + prior
        )

    def scores(self, text: str | None) -> tuple:
        events = self.events(text)
        return (
            len(events),
            sum(self.grams[(), word] > 0 for _, word in events),
            self.histories[()],
            sum(math.log10(self.probability((), word)) for _, word in events),
            sum(math.log10(self.probability(*event)) for event in events),
        )


def make_phrase_rows(count: int) -> list[tuple]:
    rng = random.Random(5)
    phrases = [
        "the Cat sat",
        "the dog\tran off",
        "a a a a",
        "sat on the mat",
        "É",
        "off",
    ]
    return [
        (
            n,
            " ".join(
                [*rng.choices(phrases, k=rng.randint(0, 40)), f"rare{n}" * (n % 4 == 0)]
            ),
        )
        for n in range(count)
    ]


@pytest.mark.parametrize(
    ("order", "sizes"),
    [
        (3, {}),
        (2, {"block_bytes": 900}),
        (4, {"block_bytes": 2000, "shard_grams": 1500}),
    ],
)
def test_automaton_matches_reference_model(spark, order, sizes):
    rows = [*make_phrase_rows(90), *make_edge_case_rows()]
    held_out = {doc_id: doc_id is None or doc_id % 3 == 0 for doc_id, _ in rows}
    model = ReferenceModel(
        [text for doc_id, text in rows if not held_out[doc_id]], order
    )
    assert_same_rows(
        score_documents(
            make_corpus(spark, rows), col("doc_id") % 3 != 0, order, **sizes
        ),
        [(doc_id, held_out[doc_id], *model.scores(text)) for doc_id, text in rows],
    )


def test_reference_probabilities_sum_to_one_for_any_history():
    model = ReferenceModel([text for _, text in make_phrase_rows(30)], 3)
    for history in [
        (END_TOKEN,),
        (END_TOKEN, b"the"),
        (b"the", b"cat"),
        (b"cat", b"the"),
        (b"x", b"y"),
    ]:
        total = sum(
            model.probability(history, word) for word in [*model.vocabulary, b"unseen"]
        )
        assert total == pytest.approx(1)


@pytest.mark.parametrize(
    "texts", [[], [None], ["a b"]], ids=["no rows", "no text", "words"]
)
def test_log_probabilities_are_zero_without_training_rows(spark, texts):
    scored_df = score_documents(make_corpus(spark, list(enumerate(texts))), lit(False))
    lengths = [len((text or "").split()) + 1 for text in texts]
    assert_same_rows(
        scored_df, [(0, True, length, 0, 0, 0.0, 0.0) for length in lengths]
    )

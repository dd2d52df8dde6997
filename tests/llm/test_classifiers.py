import random

import numpy as np
import pytest

from lendmill.llm import quality
from lendmill.llm.quality import ByteConvNet, fit_quality_model, score_quality
from lendmill.llm.toxicity import (
    BUCKETS,
    SubwordBags,
    SubwordClassifier,
    fit_toxicity_model,
    score_toxicity,
)
from lendmill.llm.training import SampleLimits, collect_labelled_sample
from tests.llm.samples import (
    make_corpus,
    make_edge_case_rows,
    make_prose,
    make_texts,
    words,
)
from tests.samples import create_dataframe
from tests.support import assert_same_rows

# Harmless placeholder insults for the tests, each mapped to a misspelling.
INSULTS = {
    "blockhead": "blokhead",
    "nincompoop": "NINCOMPOOOP",
    "dümmling": "DÜMMLINGE",
}


def make_corrupted_text(rng: random.Random) -> str:
    """Generate synthetic low-quality text by corrupting random words."""
    corrupt_word = rng.choice(
        [lambda w: f"{w}###", lambda w: f"{w.upper()}!!", lambda w: f"{w} " * 30]
    )
    return " ".join(map(corrupt_word, words(rng, 60)))


@pytest.fixture(scope="module")
def network() -> ByteConvNet:
    rng = random.Random(11)
    texts = [make_prose(rng, rng.randint(1, 20)) for _ in range(150)] + [
        make_corrupted_text(rng) for _ in range(50)
    ]
    return ByteConvNet.fit(make_texts(texts), np.repeat([1.0, 0.0], [150, 50]))


@pytest.fixture(scope="module")
def classifier() -> SubwordClassifier:
    rng = random.Random(12)
    texts = [make_prose(rng, 6) for _ in range(300)]
    texts += [
        f"{make_prose(rng, 3)} {rng.choice(list(INSULTS))}! {make_prose(rng, 3)}"
        for _ in range(60)
    ]
    return SubwordClassifier.fit(make_texts(texts), np.repeat([0.0, 1.0], [300, 60]))


class TestQuality:
    def test_separates_unseen_clean_and_corrupted_texts(self, network):
        rng = random.Random(13)
        assert (
            network.predict(
                make_texts([make_prose(rng, n) for n in range(1, 60)])
            ).min()
            > 0.7
        )
        assert (
            network.predict(
                make_texts([make_corrupted_text(rng) for _ in range(60)])
            ).max()
            < 0.3
        )

    def test_corrupted_suffix_lowers_score_of_long_text(self, network):
        rng = random.Random(14)
        clean_text = make_prose(rng, 2000)
        corrupted_suffix = " ".join(make_corrupted_text(rng) for _ in range(500))
        clean_score, corrupted_score = network.predict(
            make_texts([clean_text, clean_text + corrupted_suffix])
        )
        assert corrupted_score < 0.3 < clean_score

    def test_gradients_match_finite_differences(self):
        rng = random.Random(15)
        texts = make_texts([make_prose(rng, 9)[:60], "ha ha ha ha ha ha"])
        labels = np.array([1.0, 0.0])
        model = ByteConvNet.fit(texts, labels, steps=3)

        def compute_loss() -> float:
            return -np.log(np.abs(1 - labels - model.predict(texts))).mean()

        gradients = model.gradients(quality._Chunks(texts).symbols(slice(None)), labels)
        for weights, gradient in zip(vars(model).values(), gradients, strict=True):
            step = 1e-3 * gradient / np.linalg.norm(gradient)
            weights += step
            loss_plus = compute_loss()
            weights -= 2 * step
            slope = (loss_plus - compute_loss()) / 2e-3
            weights += step
            assert slope == pytest.approx(np.linalg.norm(gradient), rel=0.05)


class TestToxicity:
    def test_flags_unseen_misspellings_but_not_clean_texts(self, classifier):
        rng = random.Random(16)
        misspelled_texts = [
            f"{make_prose(rng, 3)} {word}, {make_prose(rng, 2)}"
            for word in INSULTS.values()
        ]
        assert classifier.predict(make_texts(misspelled_texts)).min() >= 0.3
        assert (
            classifier.predict(
                make_texts([make_prose(rng, n) for n in range(60)])
            ).max()
            < 0.3
        )

    def test_predicts_prior_when_training_texts_have_no_words(self):
        model = SubwordClassifier.fit(make_texts([None, "?!"]), np.array([0.0, 1.0]))
        assert model.predict(make_texts(["any words"])) == pytest.approx([0.5])

    def test_gradient_is_transpose_of_average(self):
        bags = SubwordBags(make_texts([text for _, text in make_edge_case_rows()]))
        rng = np.random.default_rng(0)
        weights = rng.random(BUCKETS)
        errors = rng.random(len(make_edge_case_rows()))
        assert bags.average(weights) @ errors == pytest.approx(
            weights @ bags.spread(errors)
        )


@pytest.mark.parametrize(
    ("fixture", "score"), [("network", score_quality), ("classifier", score_toxicity)]
)
def test_row_score_depends_only_on_its_text(spark, request, fixture, score):
    model = request.getfixturevalue(fixture)
    docs = make_corpus(spark, make_edge_case_rows())
    scored_df = score(docs, model)
    assert scored_df.columns == docs.columns and scored_df.count() == docs.count()
    for row in scored_df.collect():
        assert row.score == pytest.approx(
            model.predict(make_texts([row.text]))[0], abs=1e-5
        )
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
    assert score(make_corpus(spark, []), model).collect() == []


@pytest.mark.parametrize("fit", [fit_quality_model, fit_toxicity_model])
@pytest.mark.parametrize(
    ("labels", "share"), [([], 0.5), ([1, None], 2 / 3), ([0, 0], 1 / 3)]
)
def test_predicts_prior_when_training_texts_are_empty(spark, fit, labels, share):
    docs = make_corpus(spark, [(0, None), (1, "")])
    model = fit(
        docs,
        create_dataframe(spark, "doc_id long, mark int", list(enumerate(labels))),
        "mark",
    )
    assert model.predict(make_texts([""])) == pytest.approx([share])


def test_sample_respects_limits_regardless_of_partitioning(spark):
    rows = [(n, f"{n:010}") for n in range(200)]
    labels = create_dataframe(
        spark, "doc_id long, mark int", [(n, n % 3) for n in range(-100, 150)]
    )

    def collect_sample(partitions: int, limits: SampleLimits) -> list[tuple]:
        return list(
            zip(
                *collect_labelled_sample(
                    make_corpus(spark, rows, partitions), labels, "mark", limits
                )
            )
        )

    row_limited_sample = collect_sample(1, SampleLimits(40, 10**6))
    assert len(row_limited_sample) == 40 and all(
        int(text) % 3 == label < 2 for text, label in row_limited_sample
    )
    assert_same_rows(collect_sample(5, SampleLimits(40, 105)), row_limited_sample[:10])

import random

import pytest

from lendmill.llm.sentence_dedup import SpanThreshold, find_repeated_sentences
from lendmill.llm.spans import kept_text
from tests.llm.samples import make_corpus, make_edge_case_rows, make_sentence, words
from tests.support import assert_same_rows


def run_sentence_dedup(spark, rows, threshold=SpanThreshold()):
    return find_repeated_sentences(make_corpus(spark, rows), threshold).select(
        "doc_id", kept_text()
    )


def get_spans_with_context(
    sentences: list[str], start: int, stop: int, threshold: SpanThreshold
) -> set[tuple]:
    """Return a span's dedup keys: the span alone if long enough, else padded with left or right context."""
    span = tuple(sentences[start:stop])
    length = len("".join(span).encode())
    context_bytes = threshold.ample_bytes - length
    if context_bytes <= 0 or (
        len(span) >= threshold.sentences and length >= threshold.least_bytes
    ):
        return {(b"", span, b"")}
    before = "".join(sentences[:start]).encode()
    after = "".join(sentences[stop:]).encode()
    keys = (before[-context_bytes:], span, b""), (b"", span, after[:context_bytes])
    return {key for key in keys if len(key[0] + key[2]) == context_bytes}


@pytest.mark.parametrize(
    "size", [SpanThreshold(), SpanThreshold(2, 1, 10**6)], ids=["usual", "any two"]
)
def test_dedup_matches_brute_force(spark, size):
    rng = random.Random(4)
    sentence_pool = [make_sentence(rng, count) for count in (1, 1, 2, 5, 9, 14, 45)]
    documents = [rng.choices(sentence_pool, k=rng.randint(0, 12)) for _ in range(60)]
    documents += [documents[0]] * 30

    seen, expected = set(), []
    for doc_id, sentences in enumerate(documents):
        removed = set()
        for start in range(len(sentences)):
            for stop in range(start + 1, len(sentences) + 1):
                keys = get_spans_with_context(sentences, start, stop, size)
                if keys & seen:
                    removed.update(range(start, stop))
                seen |= keys
        retained = [
            f"{text} "
            for position, text in enumerate(sentences)
            if position not in removed
        ]
        expected.append((doc_id, "".join(retained)))

    rows = [
        (n, "".join(f"{text} " for text in texts)) for n, texts in enumerate(documents)
    ]
    assert_same_rows(run_sentence_dedup(spark, rows, size), expected)


def test_sentence_boundaries_and_normalization(spark):
    rows = [
        (1, 'It costs 3.50 now! "Really?" Yes\nOwn words.'),
        (2, 'Intro.\n\nIt costs 3.50 now!\n"Really?"   Yes \nOutro.'),
        (3, 'It costs 3.50 now! "Really?" yes\n'),
        (4, "一つ。二つ！三つ？一つ。二つ！三つ？四つ"),
        (None, "一つ。二つ！三つ？"),
    ]
    expected = [
        rows[0],
        (2, "Intro.\n\nOutro."),
        rows[2],
        (4, "一つ。二つ！三つ？四つ"),
        (None, ""),
    ]
    assert_same_rows(
        run_sentence_dedup(spark, rows, SpanThreshold(3, 1, 999)), expected
    )


def test_removes_only_complete_sentences_from_unaligned_passage(spark):
    rng = random.Random(21)
    start, middle, end = (make_sentence(rng, count) for count in (22, 7, 22))
    passage = f"{start.lower()} {middle} {end.removesuffix('.')}"
    rows = [
        (1, f"One {passage} one."),
        (2, f"Two {passage} two."),
        (3, f"Three. {middle} Three."),
    ]
    expected = [rows[0], (2, rows[1][1].replace(f"{middle} ", "")), rows[2]]
    assert_same_rows(run_sentence_dedup(spark, rows), expected)


def test_keeps_only_first_occurrence_of_passage_in_unpunctuated_text(spark):
    rng = random.Random(19)
    passages = [words(rng, 51) for _ in range(100)]
    texts = [
        " ".join(
            [*words(rng, rng.randint(0, 90)), *passage, *words(rng, rng.randint(0, 90))]
        )
        for passage in passages * 2
    ]
    deduped = dict(run_sentence_dedup(spark, list(enumerate(texts))).collect())
    for first_id, passage in enumerate(passages):
        duplicate_id = first_id + len(passages)
        before, after = texts[duplicate_id].split(" ".join(passage))
        assert deduped[first_id] == texts[first_id]
        assert deduped[duplicate_id].startswith(before) and deduped[
            duplicate_id
        ].endswith(after.lstrip())
        assert (
            len(texts[duplicate_id].split()) - len(deduped[duplicate_id].split()) >= 30
        )


def test_trims_repeated_words_but_preserves_normal_length_sentences(spark):
    prefix = " ".join(words(random.Random(20), 49))
    rows = [(1, f"{prefix} one."), (2, f"{prefix} two."), (3, "so " * 5000)]
    deduped = dict(run_sentence_dedup(spark, rows).collect())
    assert [deduped[1], deduped[2]] == [rows[0][1], rows[1][1]] and 0 < len(
        deduped[3]
    ) < 100


@pytest.mark.parametrize(
    "rows", [make_edge_case_rows(), [(1, None)], []], ids=["odd", "no text", "no rows"]
)
def test_rows_without_duplicates_are_unchanged(spark, rows):
    assert_same_rows(run_sentence_dedup(spark, rows), rows)

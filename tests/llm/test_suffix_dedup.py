import random

import numpy as np
import pytest
from pyspark.sql.functions import coalesce, lit, size

from lendmill.llm import suffix_dedup
from lendmill.llm.arrays import concat_ranges
from lendmill.llm.prefix_free import PrefixFreeParse, Triggers
from lendmill.llm.spans import kept_bytes, kept_text
from lendmill.llm.suffix_dedup import find_repeated_bytes
from tests.llm.samples import make_corpus, make_edge_case_rows, make_prose, make_texts
from tests.support import assert_same_rows


def brute_force_dedup(rows, min_length: int) -> dict[tuple, tuple[bytes, int]]:
    """Compute each row's retained bytes and removed span count by brute force. Assumes distinct IDs."""
    seen, results = set(), {}
    for row in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        data = (row[1] or "").encode()
        removed = np.zeros(len(data), bool)
        for start in range(len(data) - min_length + 1):
            if data[start : start + min_length] in seen:
                removed[start : start + min_length] = True
            seen.add(data[start : start + min_length])
        span_count = np.count_nonzero(np.diff(removed.astype(int), prepend=0) == 1)
        results[row] = np.frombuffer(data, np.uint8)[~removed].tobytes(), span_count
    return results


def make_repetitive_texts(seed: int) -> list[str]:
    """Generate near-duplicates, shared substrings of varying length, periodic texts and a common footer."""
    rng = random.Random(seed)
    source = make_prose(rng, 20)
    footer = make_prose(rng, 9)[:110]
    texts = [source, source, "a" * 400, "ab" * 200, "\x00" * 150, "no no no yes " * 30]
    for length in range(90, 112):
        start = rng.randrange(len(source) - length)
        substring = source[start : start + length]
        texts.append(
            make_prose(rng, 2) + substring + make_prose(rng, rng.randint(0, 2))
        )
    for _ in range(8):
        position = rng.randrange(len(source))
        texts.append(source[:position] + "#" + source[position + rng.randint(0, 1) :])
    texts += [make_prose(rng, 2) + footer + make_prose(rng, 1) for _ in range(25)]
    texts += ["".join(rng.choices("xy", weights=[15, 1], k=300)) for _ in range(5)]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("length", [7, 20, 99, 100])
def test_every_match_contains_a_trigger(length):
    triggers = Triggers(length)
    for text in make_repetitive_texts(0):
        texts = make_texts([text])
        positions = triggers.find(texts)
        starts = np.arange(len(texts.data) - length + 1)
        assert (
            positions[positions.searchsorted(starts)] + triggers.width
            <= starts + length
        ).all()


@pytest.mark.parametrize("length", [12, 100])
def test_prefix_free_parse_matches_naive_suffix_sort(length):
    texts = make_texts([text.encode()[:250] for text in make_repetitive_texts(1)])
    positions = concat_ranges(texts.offsets[:-1], texts.lengths - length + 1)
    parsed = PrefixFreeParse(texts, Triggers(length))
    order, _ = parsed.sort_suffixes(positions)

    ends = texts.offsets[texts.owner_of(order) + 1]
    suffixes = [texts.data[start:end].tobytes() for start, end in zip(order, ends)]
    assert sorted(order) == positions.tolist() and suffixes == sorted(suffixes)
    assert len(parsed.dictionary) < len(parsed.parse)


@pytest.mark.parametrize(
    ("length", "shard_excerpts"), [(100, 10_000), (100, 8), (21, 200)]
)
def test_dedup_matches_brute_force(spark, length, shard_excerpts):
    rows = [*enumerate(make_repetitive_texts(length), -5), *make_edge_case_rows()]
    result_df = find_repeated_bytes(make_corpus(spark, rows), length, shard_excerpts)
    expected = brute_force_dedup(rows, length)
    assert_same_rows(
        result_df.select(
            "doc_id", coalesce(kept_bytes(), lit(b"")), size("removed_spans")
        ),
        [(row[0], *expected[row]) for row in rows],
    )


def test_shuffle_bucket_count_scales_with_corpus_size(spark, monkeypatch):
    group_sizes = {}
    map_groups = suffix_dedup.map_groups

    def spy_map_groups(df, keys, *args):
        group_sizes[keys[0]] = [
            row["count"] for row in df.groupBy(*keys).count().collect()
        ]
        return map_groups(df, keys, *args)

    monkeypatch.setattr(suffix_dedup, "map_groups", spy_map_groups)
    monkeypatch.setattr(suffix_dedup, "BUCKET_TEXT_BYTES", 5000, raising=False)
    rows = [*enumerate(make_repetitive_texts(2)), *make_edge_case_rows()]
    result_df = find_repeated_bytes(make_corpus(spark, rows, partitions=3))

    expected = brute_force_dedup(rows, 100)
    assert_same_rows(
        result_df.select(
            "doc_id", coalesce(kept_bytes(), lit(b"")), size("removed_spans")
        ),
        [(row[0], *expected[row]) for row in rows],
    )
    corpus_bytes = sum(len((text or "").encode()) for _, text in rows)
    assert (
        len(group_sizes["bucket"]) >= corpus_bytes / 5000
        and max(group_sizes["bucket"]) <= 3
    )


def test_range_hashes_are_distinct_and_depend_only_on_content():
    bit_flips = [
        bytes(offset) + bytes([bit]) + bytes(99 - offset)
        for offset in range(100)
        for bit in (1, 128)
    ]
    values = [
        *bit_flips,
        *map(bytes, range(90, 140)),
        b"a" * 8 + b"b" * 8,
        b"b" * 8 + b"a" * 8,
    ]

    def compute_hashes(byte_strings: list[bytes]) -> list[int]:
        texts = make_texts(byte_strings)
        return suffix_dedup._hash_ranges(
            texts, texts.offsets[:-1], texts.offsets[1:]
        ).tolist()

    assert len(set(compute_hashes(values))) == len(values)
    assert (
        compute_hashes(values * 4)
        == [compute_hashes([value])[0] for value in values] * 4
    )


def test_keeps_rows_with_same_id_separate_and_drops_partial_utf8_characters(spark):
    passage = make_prose(random.Random(3), 6)
    rows = [
        (1, f"{passage}é"),
        (2, f"{passage}è!"),
        (2, "short"),
        (None, passage),
        (3, None),
    ]
    docs = make_corpus(spark, rows)
    result_df = find_repeated_bytes(docs)
    assert set(result_df.columns) == set(docs.columns)
    assert_same_rows(
        result_df.select("doc_id", kept_text()),
        [rows[0], (2, "!"), rows[2], (None, ""), (3, None)],
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]], ids=["no rows", "no text"])
def test_empty_input_has_no_removed_spans(spark, rows):
    result = find_repeated_bytes(make_corpus(spark, rows)).collect()
    assert [row.removed_spans for row in result] == [[]] * len(rows)

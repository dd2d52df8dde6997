import random
from collections import Counter
from itertools import combinations, product

import numpy as np
import pytest
from pyspark.sql.functions import array, lit, xxhash64

from lendmill.llm import groups, hamming
from lendmill.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    find_near_duplicate_groups,
)
from tests.llm.samples import make_corpus, make_edge_case_rows, words
from tests.samples import create_dataframe
from tests.support import assert_same_rows


def hamming_distance(a: int, b: int) -> int:
    return ((a ^ b) % 2**64).bit_count()


def make_clustered_fingerprints(count: int) -> list[int]:
    """Generate fingerprints: two thirds within a few bits of one of three centres, the rest random."""
    rng = random.Random(1)
    centres = [0, 2**64 - 1, rng.getrandbits(64)]
    clustered = [
        rng.choice(centres)
        ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 3)))
        for _ in range(2 * count // 3)
    ]
    values = {*clustered, *(rng.getrandbits(64) for _ in range(count // 3))}
    return sorted(value - 2**64 * (value >> 63) for value in values)


def test_fingerprint_is_bitwise_majority_of_spark_xxhash64(spark):
    cases = {
        "": [],
        " One\x0b": ["one"],
        "É  b C": ["É b c"],
        "a b c d": ["a b c", "b c d"],
        "x X\nx\tx x y z": ["x x x"] * 3 + ["x x y", "x y z"],
    }
    for text, shingles in cases.items():
        hashes = (
            spark.range(1).select(array(*map(xxhash64, map(lit, shingles)))).first()[0]
        )
        votes = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
        expected = sum(1 << bit for bit in range(64) if 2 * votes[bit] > len(hashes))
        assert fingerprint(text.encode()) % 2**64 == expected


def test_bit_counts_do_not_overflow_on_long_text():
    assert fingerprint(b"word " * 200_000) == fingerprint(b"word word word")


@pytest.mark.parametrize(
    ("max_distance", "patches"),
    [
        (2, {}),
        (0, {}),
        (3, {"PROBE_COST": 0.1, "COUNTED_BUCKETS": 5}),
        (2, {"PROBE_COST": 0.01, "FINGERPRINTS_PER_TASK": 100}),
        (2, {"_part_count": lambda *_: 2}),
    ],
    ids=["plain", "equal only", "poor estimates", "whole lookups", "two parts"],
)
def test_hamming_pairs_match_brute_force(spark, monkeypatch, max_distance, patches):
    for name, value in patches.items():
        monkeypatch.setattr(hamming, name, value)
    values = make_clustered_fingerprints(450)
    fingerprints_df = create_dataframe(
        spark, "fingerprint long", [(value,) for value in values]
    ).repartition(3)
    pairs = set(
        map(tuple, hamming.find_hamming_pairs(fingerprints_df, max_distance).collect())
    )
    assert pairs == {
        (b, a)
        for a, b in combinations(values, 2)
        if hamming_distance(a, b) <= max_distance
    }


def test_threshold_allocation_minimizes_cost():
    costs = np.random.default_rng(0).random((3, 4, 50)).cumsum(axis=1)
    thresholds, total_costs = hamming.allocate_thresholds(costs)
    valid_allocations = [
        allocation for allocation in product(range(4), repeat=3) if sum(allocation) == 3
    ]
    assert (thresholds.sum(axis=0) == 0).all()
    for query in range(50):
        min_cost = min(
            costs[range(3), allocation, query].sum() for allocation in valid_allocations
        )
        chosen_cost = costs[range(3), thresholds[:, query] + 1, query].sum()
        assert [total_costs[query], chosen_cost] == pytest.approx([min_cost] * 2)


def test_skips_skewed_bit_partitions_and_falls_back_to_full_fingerprint():
    def get_thresholds(*bucket_sizes: int) -> list[int]:
        bit_ranges = [range(21), range(21, 42), range(42, 64)]
        partitions = [
            hamming.BitPartition(tuple(bits), 0, np.array([0]), np.array([size]))
            for bits, size in zip(bit_ranges, bucket_sizes)
        ]
        return (
            hamming.MultiIndexSearch(tuple(partitions), 2)
            .thresholds(np.array([0]))[:, 0]
            .tolist()
        )

    assert get_thresholds(1, 1, 1) == [0, 0, 0, -1]
    assert get_thresholds(10**6, 1, 1) == [-1, 1, 0, -1]
    assert get_thresholds(10**6, 10**6, 1) == [-1, -1, 2, -1]
    assert get_thresholds(10**6, 10**6, 10**6) == [-1, -1, -1, 2]


def test_correlated_bits_share_a_partition():
    same_parity = np.add.outer(range(64), range(64)) % 2 == 0
    expected = {tuple(range(0, 64, 2)), tuple(range(1, 64, 2))}
    assert set(hamming.group_bits(np.where(same_parity, -0.5, 0.01), 2)) == expected


@pytest.fixture(scope="module")
def rows_and_groups():
    """Return rows and their brute-force groups: incremental edits, one third exact duplicates, edge cases."""
    rng = random.Random(2)
    tokens, texts = words(rng, 1500), []
    for _ in range(60):
        tokens[rng.randrange(len(tokens))] = "edit"
        texts.append(" ".join(tokens))
    texts += ["The same page"] * 40 + [" ".join(words(rng, 30)) for _ in range(20)]
    rows = [
        *zip(rng.sample(range(-50, 900), len(texts)), texts),
        *make_edge_case_rows(),
    ]
    fingerprints = [fingerprint((text or "").encode()) for _, text in rows]
    components = {n: frozenset([n]) for n in range(len(rows))}
    for a, b in combinations(range(len(rows)), 2):
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 2:
            components.update(
                dict.fromkeys(
                    components[a] | components[b], components[a] | components[b]
                )
            )
    assert (
        max(len({fingerprints[n] for n in group}) for group in components.values()) > 3
    )
    component_ids = [
        min({rows[m][0] for m in components[n]} - {None}, default=None)
        for n in range(len(rows))
    ]
    return rows, [
        (row[0], value, component_id)
        for row, value, component_id in zip(rows, fingerprints, component_ids)
    ]


def test_groups_match_brute_force(spark, rows_and_groups, as_if_large, monkeypatch):
    monkeypatch.setattr(groups, "LINKS_IN_MEMORY", 8)
    rows, expected = rows_and_groups
    assert_same_rows(find_near_duplicate_groups(make_corpus(spark, rows)), expected)


def test_keeps_one_row_per_group_with_all_columns(spark, rows_and_groups):
    rows, expected = rows_and_groups
    docs = make_corpus(spark, rows)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert Counter(row.doc_id for row in deduped_df.collect()) == Counter(
        {row[2] for row in expected}
    )


def test_empty_corpus(spark):
    assert find_near_duplicate_groups(make_corpus(spark, [])).collect() == []

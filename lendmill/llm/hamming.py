"""Exact search for pairs of 64-bit fingerprints within a given Hamming distance.

The bits are split into partitions, each with a threshold of at least -1. If ``threshold + 1``
summed over all partitions equals ``max_distance + 1``, then any two fingerprints within
``max_distance`` are within the threshold in at least one partition. Thresholds are chosen per
fingerprint to minimize its query cost, avoiding partitions where it has many candidates. See Qin
et al., "GPH: Similarity Search in Hamming Space" (ICDE 2018).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, desc, posexplode

from lendmill.llm.arrays import find
from lendmill.llm.runtime import Columns, map_partitions, num_splits, sum_counts

BITS = 64
# Shuffling one probe costs about as much as verifying this many candidates.
PROBE_COST = 32
# Exact sizes are kept for this many of the largest buckets; the rest use the mean bucket size.
COUNTED_BUCKETS = 1 << 16
FINGERPRINTS_PER_TASK = 1 << 16
_KEYS_PER_BATCH = 1 << 20


def find_hamming_pairs(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return all pairs ``high`` > ``low`` within ``max_distance`` bits, possibly with duplicates.

    ``fingerprints`` must have distinct values in the long column ``fingerprint``, and is scanned
    multiple times. Cost estimates affect only performance, never which pairs are found.
    """
    count = fingerprints.count()
    fingerprints = fingerprints.select("fingerprint")
    fingerprints = fingerprints.coalesce(num_splits(count, FINGERPRINTS_PER_TASK))
    bit_groups = group_bits(
        _bit_correlations(fingerprints, count), _part_count(count, max_distance)
    )
    search = MultiIndexSearch(
        _profile_bit_partitions(fingerprints, bit_groups, count), max_distance
    )

    entries_df = map_partitions(
        fingerprints, search.entries, "part int, bucket long, low long"
    )
    probes_df = map_partitions(
        fingerprints, search.probes, "part int, bucket long, high long"
    )
    candidates_df = probes_df.join(entries_df, ["part", "bucket"]).select("high", "low")
    return candidates_df.filter(
        f"high > low AND bit_count(high ^ low) <= {max_distance}"
    )


@dataclass(frozen=True)
class BitPartition:
    """A subset of bit positions. Fingerprints that match on these bits share a bucket."""

    bits: tuple[int, ...]
    mean_size: float
    counted_buckets: np.ndarray
    counted_sizes: np.ndarray

    def bucket(self, fingerprints: np.ndarray) -> np.ndarray:
        return fingerprints & _mask(self.bits)

    def size(self, buckets: np.ndarray) -> np.ndarray:
        return np.append(self.counted_sizes, self.mean_size)[
            find(self.counted_buckets, buckets)
        ]

    def ring(
        self, fingerprints: np.ndarray, distance: int
    ) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield ``(rows, buckets)`` batches of the buckets exactly ``distance`` bits away."""
        if not len(fingerprints):
            return
        flip_masks = np.array(
            [_mask(bits) for bits in combinations(self.bits, distance)], np.int64
        )
        batch_size = num_splits(_KEYS_PER_BATCH, max(1, len(flip_masks)))
        for start in range(0, len(fingerprints), batch_size):
            rows = slice(start, start + batch_size)
            yield rows, self.bucket(fingerprints[rows])[:, None] ^ flip_masks


_FULL_WIDTH_PARTITION = BitPartition(
    tuple(range(BITS)), 0, np.zeros(0, np.int64), np.zeros(0)
)


@dataclass(frozen=True)
class MultiIndexSearch:
    """Generates the index entries and probes for each fingerprint.

    In a very large cluster of near-duplicates, every partition has oversized buckets. A fingerprint
    then falls back to an exact lookup of each possible neighbor in an extra full-width partition.
    This bounds its cost and ensures that oversized buckets are never probed.
    """

    parts: tuple[BitPartition, ...]
    max_distance: int

    @property
    def cost_limit(self) -> float:
        return PROBE_COST * _hamming_ball_size(BITS, self.max_distance)

    def entries(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            fingerprints = batch["fingerprint"].to_numpy()
            for part_id, part in enumerate((*self.parts, _FULL_WIDTH_PARTITION)):
                indexed = fingerprints[
                    part.size(part.bucket(fingerprints)) <= self.cost_limit
                ]
                yield {
                    "part": np.full(len(indexed), part_id),
                    "bucket": part.bucket(indexed),
                    "low": indexed,
                }

    def probes(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            fingerprints = batch["fingerprint"].to_numpy()
            thresholds = self.thresholds(fingerprints)
            for part_id, part in enumerate((*self.parts, _FULL_WIDTH_PARTITION)):
                for distance in range(self.max_distance + 1):
                    queries = fingerprints[thresholds[part_id] >= distance]
                    for rows, buckets in part.ring(queries, distance):
                        yield {
                            "part": np.full(buckets.size, part_id),
                            "bucket": buckets.ravel(),
                            "high": queries[rows].repeat(buckets.shape[1]),
                        }

    def thresholds(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return each fingerprint's threshold per partition, with the full-width partition last."""
        costs = np.full(
            (len(self.parts), self.max_distance + 2, len(fingerprints)), np.inf
        )
        costs[:, 0] = 0
        best_costs = np.full(len(fingerprints), np.inf)
        for distance in range(self.max_distance + 1):
            for part, part_costs in zip(self.parts, costs):
                # Skip thresholds whose probes alone cost at least as much as the best plan so far.
                rows = np.flatnonzero(
                    best_costs
                    > PROBE_COST * _hamming_ball_size(len(part.bits), distance)
                )
                for chunk, buckets in part.ring(fingerprints[rows], distance):
                    ring_cost = (PROBE_COST + part.size(buckets)).sum(axis=1)
                    part_costs[distance + 1, rows[chunk]] = (
                        part_costs[distance, rows[chunk]] + ring_cost
                    )
            thresholds, best_costs = allocate_thresholds(costs)
        use_full_width = best_costs > self.cost_limit
        return np.vstack(
            [
                np.where(use_full_width, -1, thresholds),
                np.where(use_full_width, self.max_distance, -1),
            ]
        )


def allocate_thresholds(costs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's minimum-cost valid thresholds and their cost, using dynamic programming.

    ``costs[part, threshold + 1, query]`` covers thresholds from -1 to the maximum distance.
    """
    num_parts, num_choices, num_queries = costs.shape
    # Minimum cost of allocating each budget (sum of threshold + 1) to the partitions seen so far.
    min_costs = np.full((num_choices, num_queries), np.inf)
    min_costs[0] = 0
    allocations = np.zeros(costs.shape, np.int64)
    for part_id in range(num_parts):
        for budget in reversed(range(num_choices)):
            candidate_costs = costs[part_id, : budget + 1] + min_costs[budget::-1]
            allocations[part_id, budget], min_costs[budget] = candidate_costs.argmin(
                axis=0
            ), candidate_costs.min(axis=0)

    thresholds = np.zeros((num_parts, num_queries), np.int64)
    remaining_budget = np.full(num_queries, num_choices - 1)
    for part_id in reversed(range(num_parts)):
        budget = allocations[part_id, remaining_budget, np.arange(num_queries)]
        thresholds[part_id], remaining_budget = budget - 1, remaining_budget - budget
    return thresholds, min_costs[-1]


def group_bits(correlations: np.ndarray, parts: int) -> list[tuple[int, ...]]:
    """Partition the bits evenly, greedily grouping the most strongly correlated ones.

    This concentrates skew in a few partitions, which threshold allocation can then avoid.
    """
    abs_corr = np.abs(correlations) * (1 - np.eye(BITS))
    unassigned, groups = list(range(BITS)), []
    for remaining_parts in range(parts, 0, -1):
        width = len(unassigned) // remaining_parts
        group = [
            unassigned.pop(
                int(abs_corr[np.ix_(unassigned, unassigned)].sum(axis=0).argmax())
            )
        ]
        while len(group) < width:
            group.append(
                unassigned.pop(
                    int(abs_corr[np.ix_(group, unassigned)].sum(axis=0).argmax())
                )
            )
        groups.append(tuple(sorted(group)))
    return groups


def _part_count(count: int, max_distance: int) -> int:
    """Return the lowest-cost partition count for ``count`` uniformly distributed fingerprints."""

    def estimate_cost(parts: int) -> float:
        width = BITS // parts
        probe_counts = np.array(
            [
                _hamming_ball_size(width, radius)
                for radius in range(-1, max_distance + 1)
            ]
        )
        costs = np.tile(probe_counts * (PROBE_COST + count / 2**width), (parts, 1))
        return allocate_thresholds(costs[:, :, None])[1][0]

    return min(range(1, max_distance + 2), key=estimate_cost)


def _bit_correlations(fingerprints: DataFrame, count: int) -> np.ndarray:
    def count_cooccurrences(batch: pa.RecordBatch) -> np.ndarray:
        bits = (batch["fingerprint"].to_numpy()[:, None] >> np.arange(BITS) & 1).astype(
            float
        )
        return (bits.T @ bits).astype(np.int64)

    joint_probs = sum_counts(fingerprints, count_cooccurrences, (BITS, BITS)) / max(
        count, 1
    )
    covariance = joint_probs - np.outer(joint_probs.diagonal(), joint_probs.diagonal())
    std_products = np.sqrt(np.outer(covariance.diagonal(), covariance.diagonal()))
    return np.divide(
        covariance,
        std_products,
        out=np.zeros_like(std_products),
        where=std_products > 0,
    )


def _profile_bit_partitions(
    fingerprints: DataFrame, bit_groups: list[tuple[int, ...]], count: int
) -> tuple[BitPartition, ...]:
    bucket_keys = array(
        *[col("fingerprint").bitwiseAND(_mask(bits)) for bits in bit_groups]
    )
    bucket_sizes_df = fingerprints.select(
        posexplode(bucket_keys).alias("part", "bucket")
    )
    bucket_sizes_df = (
        bucket_sizes_df.groupBy("part", "bucket").count().filter("count > 1")
    )
    largest_buckets = (
        bucket_sizes_df.orderBy(desc("count"))
        .limit(COUNTED_BUCKETS)
        .toArrow()
        .sort_by("bucket")
    )
    part_ids, buckets, sizes = (column.to_numpy() for column in largest_buckets.columns)
    return tuple(
        BitPartition(
            bits,
            count / 2 ** len(bits),
            buckets[part_ids == part_id],
            sizes[part_ids == part_id],
        )
        for part_id, bits in enumerate(bit_groups)
    )


def _mask(bits: tuple[int, ...]) -> int:
    """Return a signed 64-bit mask with the given bits set."""
    return sum(-(1 << bit) if bit == BITS - 1 else 1 << bit for bit in bits)


def _hamming_ball_size(width: int, radius: int) -> int:
    return sum(math.comb(width, distance) for distance in range(radius + 1))

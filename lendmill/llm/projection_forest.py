"""A forest of random projection trees with overlapping splits (spill trees).

Each node splits its unit vectors by the sign of their projection onto a per-node random direction.
Vectors close to the hyperplane go to both children. Directions are chosen by hashing the node id,
so every task builds the same trees and nothing is fitted or stored. See Liu et al., "An
Investigation of Practical Approximate Nearest Neighbor Algorithms" (2004), on spill trees, and
Dasgupta and Sinha, "Randomized Partition Trees for Exact Nearest Neighbor Search" (2013).
"""

import math
from dataclasses import dataclass
from functools import lru_cache
from statistics import NormalDist

import numpy as np

from lendmill.llm.arrays import lengths_to_offsets, splitmix64

_NUM_DIRECTIONS = 2048
_NODE_BITS = 44


@dataclass(frozen=True)
class ProjectionForest:
    """Parameters of a random projection forest.

    Trees are deep enough for leaves of about ``leaf_size`` vectors, ignoring overlap. A vector
    within ``spill`` standard deviations of a hyperplane goes to both children. The forest has at
    least ``least_trees`` trees, and more if needed for a pair at the similarity threshold to share
    a leaf with probability ``recall``. More similar pairs have higher recall.
    """

    leaf_size: int = 256
    spill: float = 0.1
    least_trees: int = 8
    recall: float = 0.995
    seed: int = 0

    def depth(self, num_vectors: np.ndarray) -> np.ndarray:
        return np.maximum(np.ceil(np.log2(num_vectors / self.leaf_size)), 1).astype(int)

    def trees(self, depth: int, cosine: float) -> int:
        collision_prob = (1 - _separation_probability(cosine, self.spill)) ** depth
        required_trees = math.log1p(-self.recall) / math.log1p(
            -min(collision_prob, self.recall)
        )
        return max(self.least_trees, math.ceil(required_trees))

    def leaves(
        self, vectors: np.ndarray, depth: int, num_trees: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each unit vector's sorted leaf ids across all trees, and per-vector offsets."""
        directions = _random_directions(self.seed, vectors.shape[1])
        rows, leaves = [], []
        for tree in range(num_trees):
            row = np.arange(len(vectors))
            node = np.ones(len(vectors), np.int64)
            for _ in range(depth):
                direction = directions[
                    splitmix64(tree << _NODE_BITS | node) % _NUM_DIRECTIONS
                ]
                projection = np.einsum("ij,ij->i", vectors[row], direction)
                left = projection < self.spill
                right = projection >= -self.spill
                row = np.concatenate((row[left], row[right]))
                node = np.concatenate((2 * node[left], 2 * node[right] + 1))
            rows.append(row)
            leaves.append(tree << _NODE_BITS | node)
        row = np.concatenate(rows)
        leaf = np.concatenate(leaves)
        return leaf[np.lexsort((leaf, row))], lengths_to_offsets(np.bincount(row))


@lru_cache(maxsize=2)
def _random_directions(seed: int, dimensions: int) -> np.ndarray:
    return np.random.default_rng(seed).standard_normal((_NUM_DIRECTIONS, dimensions))


@lru_cache
def _separation_probability(cosine: float, spill: float) -> float:
    """Return the probability that a split separates two vectors.

    Their projections are jointly normal with correlation ``cosine``.
    """
    normal, steps = NormalDist(), 1000
    residual_std = math.sqrt(max(1 - cosine**2, 1e-12))
    tail_prob = normal.cdf(-spill)
    projections = (
        -normal.inv_cdf(tail_prob * (step + 0.5) / steps) for step in range(steps)
    )
    conditional_probs = (
        normal.cdf(-(spill + cosine * x) / residual_std) for x in projections
    )
    return 2 * tail_prob * sum(conditional_probs) / steps

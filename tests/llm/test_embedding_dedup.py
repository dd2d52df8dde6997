import math

import numpy as np
import pytest

from lendmill.llm import embedding_dedup
from lendmill.llm.embedding_dedup import find_near_duplicate_vectors
from lendmill.llm.groups import label_components
from lendmill.llm.projection_forest import ProjectionForest
from tests.llm.samples import with_conflicting_columns
from tests.samples import create_dataframe
from tests.support import assert_same_rows

SCHEMA = "vec_id long, embedding array<double>, label int"


def normalize_vectors(values: np.ndarray) -> np.ndarray:
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def make_vectors_at_cosine(
    rng: np.random.Generator, vectors: np.ndarray, cosine: float
) -> np.ndarray:
    noise = rng.standard_normal(vectors.shape)
    orthogonal = normalize_vectors(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def table(spark, rows):
    return with_conflicting_columns(
        create_dataframe(spark, SCHEMA, rows).repartition(3)
    )


@pytest.mark.parametrize("depth", [3, 12, 24])
def test_pairs_at_threshold_share_a_leaf_at_any_depth(depth):
    rng = np.random.default_rng(0)
    forest = ProjectionForest()
    base_vectors = normalize_vectors(rng.standard_normal((500, 64)))
    vectors = np.vstack((base_vectors, make_vectors_at_cosine(rng, base_vectors, 0.93)))
    leaves, offsets = forest.leaves(vectors, depth, forest.trees(depth, 0.93))
    leaf_sets = [set(leaf_ids.tolist()) for leaf_ids in np.split(leaves, offsets[1:-1])]
    assert (
        np.mean([bool(a & b) for a, b in zip(leaf_sets[:500], leaf_sets[500:])]) >= 0.97
    )
    if depth > 3:
        assert np.mean([bool(a & b) for a, b in zip(leaf_sets, leaf_sets[1:500])]) < 0.1


@pytest.mark.parametrize("tile_vectors", [1024, 40])
def test_neighbour_counts_and_groups_match_brute_force(spark, tile_vectors):
    rng = np.random.default_rng(1)
    seeds = normalize_vectors(rng.standard_normal((60, 24)))
    chain = [seeds[:10]]
    for _ in range(4):
        chain.append(make_vectors_at_cosine(rng, chain[-1], 0.94))
    # A dense cluster whose core is a clique and whose outer vectors match only part of the core.
    cluster = np.vstack(
        [
            make_vectors_at_cosine(rng, seeds[[20] * 60], c)
            for c in (0.995, 0.983, 0.955)
        ]
    )
    vectors = np.vstack(
        [
            seeds,
            *chain,
            cluster,
            make_vectors_at_cosine(rng, seeds, 0.9299),
            seeds[[30] * 9],
        ]
    )
    labels = (rng.random(len(vectors)) < 0.15).astype(int)

    adjacency = (vectors @ vectors.T >= 0.93) & (labels[:, None] == labels)
    component_ids = label_components(len(vectors), *np.nonzero(adjacency))
    expected = [
        (n, adjacency[n].sum() - 1, component_ids[n], component_ids[n] == n)
        for n in range(len(vectors))
    ]

    rows = [
        (n, (vector * (1 + n % 2)).tolist(), labels[n])
        for n, vector in enumerate(vectors)
    ]
    forest = ProjectionForest(leaf_size=64, recall=0.999999)
    result_df = find_near_duplicate_vectors(
        table(spark, rows), 0.93, forest, tile_vectors
    )
    assert_same_rows(result_df, expected)


def test_counts_near_duplicates_without_pairwise_comparison(spark, monkeypatch):
    tiles, original = [], embedding_dedup._tiles

    def spy_tiles(*args):
        tiles.append(original(*args))
        return tiles[0]

    monkeypatch.setattr(embedding_dedup, "_tiles", spy_tiles)
    rng = np.random.default_rng(2)
    cluster = make_vectors_at_cosine(
        rng, normalize_vectors(rng.standard_normal((1, 24))).repeat(2000, axis=0), 0.999
    )
    rows = [(n, vector.tolist(), 1) for n, vector in enumerate(cluster)]
    result_df = find_near_duplicate_vectors(table(spark, rows), tile_vectors=100)
    assert_same_rows(result_df, [(n, 1999, 0, n == 0) for n in range(2000)])
    assert tiles[0].count() == tiles[0].select("node", "leaf").distinct().count()


def test_edge_case_rows(spark, as_if_large):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    singletons = [(n, vector, 1) for n, vector in enumerate(invalid_vectors * 2, 10)]
    singletons += [
        (30, [1.0, 1.0], None),
        (31, [1.0, 1.0], None),
        (32, [1.0, 1.0, 0.0], 1),
    ]
    duplicates = [
        (2, [1e300, 1e300], 1),
        (3, [1e-300, 1e-300], 1),
        (None, [1.0, 1.0], 1),
    ]
    assert_same_rows(
        find_near_duplicate_vectors(
            table(spark, [*singletons, *duplicates, duplicates[1]])
        ),
        [
            *[(row[0], 0, row[0], True) for row in singletons],
            *[(vec_id, 3, 2, vec_id == 2) for vec_id in (2, 3, 3, None)],
        ],
    )


def test_empty_table(spark):
    assert find_near_duplicate_vectors(table(spark, [])).collect() == []

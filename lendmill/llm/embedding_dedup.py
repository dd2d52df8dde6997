"""Cluster near-duplicate embeddings by cosine similarity using a random projection forest.

Identical vectors are deduplicated, the distinct vectors are routed to leaves, and comparisons run
within each leaf. Pairs are never shuffled: for each vector, a leaf emits only a link count and one
connected peer. A pair that shares multiple leaves is counted only in the first one.

Splits cannot separate a large cluster of near-duplicates, so leaf size is unbounded. However, by
the triangle inequality, all vectors within half the threshold angle of a centroid are linked to
each other. Link counts within such a *clique* are derived from its size, and its members are
compared only with vectors outside it.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    first,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from lendmill.llm.arrays import bounded_slices, find_run_starts
from lendmill.llm.groups import label_components, with_component_id
from lendmill.llm.projection_forest import ProjectionForest
from lendmill.llm.runtime import Columns, map_groups, map_partitions, settle
from lendmill.operators.joins import Lookup
from lendmill.sources.tables import schema_to_ddl

# Only this many of the largest leaves get a centroid. Clusters in the rest are compared pairwise.
MAX_CLIQUE_CENTROIDS = 512

_VECTOR_SPACE_KEYS = ["label", "dimensions"]
_LEAF_KEYS = [*_VECTOR_SPACE_KEYS, "leaf"]
_CONTENT_KEYS = ["label", "hash", "second_hash"]
_ELEMENTS_PER_BATCH = 1 << 20
_TOLERANCE = 1e-9
_VALID_VECTOR_FILTER = """
    label IS NOT NULL AND exists(embedding, x -> x != 0)
    AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('Infinity'))
"""


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.93,
    forest: ProjectionForest = ProjectionForest(),
    tile_vectors: int = 1024,
) -> DataFrame:
    """Link vectors that share a ``label`` and have cosine similarity of at least ``threshold``.

    ``vectors`` must have ``vec_id``, ``embedding`` and ``label`` columns. Returns one row per input
    row with ``vec_id``, ``n_links`` (the number of other rows linked to it), ``component_id`` (the
    minimum id in its connected component) and ``kept`` (whether ``vec_id`` equals ``component_id``).
    Similarity is computed in double precision. There are no false positives, and ``forest`` controls
    recall. Leaves with more than ``tile_vectors`` vectors are compared in tiles, which does not
    affect the result.

    A row has no links if its label is null, or its vector is null, empty, all zeros, or contains a
    null or non-finite element. Vectors of different dimensions are never linked. Duplicate rows are
    linked to each other. A row with a null id is linked as usual, but never supplies a component id
    and is not kept. Empty input produces empty output. Other columns are ignored.
    """
    hashed_df = vectors.select(
        col("vec_id").cast("long"),
        "embedding",
        when(expr(_VALID_VECTOR_FILTER), col("label")).alias("label"),
        xxhash64("embedding").alias("hash"),
        xxhash64(lit(1), "embedding").alias("second_hash"),
    )
    distinct_df = (
        hashed_df.filter("label IS NOT NULL")
        .groupBy(*_CONTENT_KEYS)
        .agg(
            first("embedding").alias("embedding"),
            count("*").alias("copies"),
            F.min("vec_id").alias("first_id"),
        )
    )
    nodes = settle(distinct_df.withColumn("node", monotonically_increasing_id()))

    routed = _with_clique(
        _with_leaves(nodes, forest, threshold), threshold, tile_vectors
    )
    tile_links_df = map_groups(
        _tiles(routed, tile_vectors),
        [*_LEAF_KEYS, "low_block", "high_block"],
        partial(_compare_tile, threshold),
        "node long, links long, peer long",
    )
    links_df = settle(tile_links_df.union(_links_within_cliques(routed)))

    summary_df = with_component_id(
        nodes.drop("embedding"), links_df.select("node", "peer")
    )
    summary_df = summary_df.join(
        links_df.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
    )
    summary_df = summary_df.selectExpr(
        *_CONTENT_KEYS, "component_id", "copies - 1 + nvl(links, 0) AS n_links"
    )
    links_lookup = Lookup(summary_df.filter("n_links > 0"), _CONTENT_KEYS)
    joined_df = links_lookup.attach_to(hashed_df.drop("embedding"), "left")
    component_id = coalesce("component_id", "vec_id")
    return joined_df.select(
        "vec_id",
        zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        coalesce(col("vec_id") == component_id, lit(False)).alias("kept"),
    )


def _with_leaves(
    nodes: DataFrame, forest: ProjectionForest, threshold: float
) -> DataFrame:
    """Add a ``leaves`` column. Tree depth depends on the vector count per label and dimension."""
    dimensions = size("embedding").alias("dimensions")
    nodes = nodes.select("node", "copies", "label", "embedding", dimensions)
    with_counts_df = Lookup(
        nodes.groupBy(*_VECTOR_SPACE_KEYS).count(), _VECTOR_SPACE_KEYS
    ).attach_to(nodes)
    column_names = nodes.columns

    def assign_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            dimensions = batch["dimensions"].to_numpy()
            depths = forest.depth(batch["count"].to_numpy())
            for dim, depth in set(zip(dimensions.tolist(), depths.tolist())):
                group = batch.filter((dimensions == dim) & (depths == depth))
                for chunk in bounded_slices(
                    np.full(len(group), dim), _ELEMENTS_PER_BATCH
                ):
                    unit_vectors = _l2_normalize(group["embedding"][chunk])
                    trees = forest.trees(depth, threshold)
                    leaves, offsets = forest.leaves(unit_vectors, depth, trees)
                    columns = {name: group[name][chunk] for name in column_names}
                    yield {
                        **columns,
                        "leaves": pa.ListArray.from_arrays(offsets, leaves),
                    }

    return settle(
        map_partitions(
            with_counts_df,
            assign_leaves,
            f"{schema_to_ddl(dict(nodes.dtypes))}, leaves array<long>",
        )
    )


def _with_clique(routed: DataFrame, threshold: float, tile_vectors: int) -> DataFrame:
    """Add ``clique``: the index of the first centroid within half the threshold angle, or -1."""
    centroids = _compute_centroids(routed, tile_vectors)
    if not len(centroids):
        return routed.withColumn("clique", lit(-1))
    half_angle_cosine = math.sqrt((1 + threshold) / 2) + _TOLERANCE

    def assign_cliques(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        centroid_dims = centroids.value_lengths().to_numpy()
        for batch in batches:
            dimensions = batch["dimensions"].to_numpy()
            clique_ids = np.full(len(batch), -1)
            for dim in np.intersect1d(dimensions, centroid_dims):
                rows = np.flatnonzero(dimensions == dim)
                centroid_ids = np.flatnonzero(centroid_dims == dim)
                cosines = (
                    _l2_normalize(batch["embedding"].take(rows))
                    @ _l2_normalize(centroids.take(centroid_ids)).T
                )
                is_close = cosines >= half_angle_cosine
                clique_ids[rows] = np.where(
                    is_close.any(axis=1), centroid_ids[is_close.argmax(axis=1)], -1
                )
            yield {**dict(zip(batch.column_names, batch.columns)), "clique": clique_ids}

    return settle(
        map_partitions(
            routed, assign_cliques, f"{schema_to_ddl(dict(routed.dtypes))}, clique int"
        )
    )


def _compute_centroids(routed: DataFrame, tile_vectors: int) -> pa.ListArray:
    """Return the centroids of leaves with more than ``tile_vectors`` vectors, largest leaf first."""
    members_df = routed.select(
        *_VECTOR_SPACE_KEYS, explode("leaves").alias("leaf"), "embedding"
    )
    oversized_leaves_df = (
        members_df.groupBy(*_LEAF_KEYS).count().filter(col("count") > tile_vectors)
    )
    largest_leaves_df = settle(
        oversized_leaves_df.orderBy(desc("count")).limit(MAX_CLIQUE_CENTROIDS)
    )
    centroids_df = (
        members_df.join(broadcast(largest_leaves_df), _LEAF_KEYS)
        .select(*_LEAF_KEYS, "count", posexplode("embedding").alias("axis", "value"))
        .groupBy(*_LEAF_KEYS, "count", "axis")
        .agg(struct("axis", avg("value").alias("mean")).alias("component"))
        .groupBy(*_LEAF_KEYS, "count")
        .agg(sort_array(collect_list("component"))["mean"].alias("centre"))
    )
    return (
        centroids_df.toArrow()
        .sort_by([("count", "descending")])["centre"]
        .combine_chunks()
    )


def _links_within_cliques(routed: DataFrame) -> DataFrame:
    members_df = routed.filter("clique >= 0").select(
        "node", "copies", "label", "clique"
    )
    cliques_df = members_df.groupBy("label", "clique").agg(
        F.sum("copies").alias("size"), F.min("node").alias("peer")
    )
    joined_df = Lookup(cliques_df, ["label", "clique"]).attach_to(members_df)
    return joined_df.selectExpr("node", "size - copies AS links", "peer")


def _tiles(routed: DataFrame, tile_vectors: int) -> DataFrame:
    """Return one row per (vector, leaf, tile), with the vector's preceding leaves in ``earlier``.

    Oversized leaves are split into blocks, and each tile is a pair of blocks. The last blocks are
    reserved for the leaf's largest clique and are not paired with each other.
    """
    members_df = routed.select("*", posexplode("leaves").alias("number", "leaf"))
    members_df = members_df.withColumn(
        "earlier", F.slice("leaves", 1, col("number"))
    ).drop("leaves")
    largest_clique = F.max(when(col("clique") >= 0, struct("count", "clique")))
    inner_size = zeroifnull(largest_clique["count"])
    layouts_df = (
        members_df.groupBy(*_LEAF_KEYS, "clique")
        .count()
        .groupBy(*_LEAF_KEYS)
        .agg(
            F.sum("count").alias("size"),
            largest_clique["clique"].alias("inner_clique"),
            ceil(inner_size / tile_vectors).alias("inner_blocks"),
            ceil((F.sum("count") - inner_size) / tile_vectors).alias("outer_blocks"),
        )
        .filter(col("size") > tile_vectors)
    )
    inner_blocks = zeroifnull("inner_blocks")
    outer_blocks = greatest("outer_blocks", lit(1))
    is_inner = col("clique") == col("inner_clique")
    node_hash = xxhash64("node")
    block = when(is_inner, outer_blocks + pmod(node_hash, inner_blocks)).otherwise(
        pmod(node_hash, outer_blocks)
    )
    num_paired_blocks = when(is_inner, outer_blocks).otherwise(
        outer_blocks + inner_blocks
    )
    return (
        Lookup(layouts_df, _LEAF_KEYS)
        .attach_to(members_df, "left")
        .withColumns(
            {"block": block, "other": explode(sequence(lit(0), num_paired_blocks - 1))}
        )
        .select(
            *members_df.drop("number").columns,
            "block",
            least("block", "other").alias("low_block"),
            greatest("block", "other").alias("high_block"),
        )
    )


def _compare_tile(threshold: float, tile: pa.Table) -> Columns:
    """Return each linked vector's link count and a connected peer, skipping pairs counted elsewhere."""
    unit_vectors = _l2_normalize(tile["embedding"].combine_chunks())
    block_ids = tile["block"].to_numpy()
    clique_ids = tile["clique"].to_numpy()
    adjacency = np.triu(unit_vectors @ unit_vectors.T >= threshold, 1) & (
        (clique_ids[:, None] != clique_ids) | (clique_ids < 0)
    )
    if tile["low_block"][0] != tile["high_block"][0]:
        adjacency &= block_ids[:, None] != block_ids
    linked_rows = np.flatnonzero(adjacency.any(axis=0) | adjacency.any(axis=1))
    tile = tile.take(linked_rows)
    adjacency = adjacency[np.ix_(linked_rows, linked_rows)]
    for in_shared_leaf in _iter_shared_leaf_members(tile["earlier"].combine_chunks()):
        adjacency[in_shared_leaf] &= ~in_shared_leaf

    src, dst = np.nonzero(adjacency)
    node_ids = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    link_counts = np.bincount(src, copies[dst], len(node_ids)) + np.bincount(
        dst, copies[src], len(node_ids)
    )
    peer_ids = node_ids[label_components(len(node_ids), src, dst)]
    return {
        "node": node_ids[link_counts > 0],
        "links": link_counts[link_counts > 0],
        "peer": peer_ids[link_counts > 0],
    }


def _iter_shared_leaf_members(earlier_leaves: pa.ListArray) -> Iterator[np.ndarray]:
    """Yield a boolean membership mask for each earlier leaf shared by two or more vectors."""
    leaf_ids = earlier_leaves.flatten().to_numpy()
    row_indices = pc.list_parent_indices(earlier_leaves).to_numpy()
    order = np.argsort(leaf_ids)
    for member_rows in np.split(
        row_indices[order], find_run_starts(leaf_ids[order])[1:]
    ):
        if len(member_rows) > 1:
            yield np.bincount(member_rows, minlength=len(earlier_leaves)) > 0


def _l2_normalize(embeddings: pa.ListArray) -> np.ndarray:
    """L2-normalize vectors of equal dimension. Max-abs scaling first avoids overflow when squaring."""
    values = (
        embeddings.flatten().cast(pa.float64()).to_numpy().reshape(len(embeddings), -1)
    )
    values = values / np.abs(values).max(axis=1, keepdims=True)
    return values / np.linalg.norm(values, axis=1, keepdims=True)

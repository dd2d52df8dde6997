"""Group linked near-duplicates into connected components."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count

from lendmill.llm.runtime import Columns, map_partitions, num_splits
from lendmill.operators.components import connected_components
from lendmill.operators.joins import Lookup
from lendmill.session import checkpoint_with_metrics

LINKS_IN_MEMORY = 1 << 20


def with_component_id(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Add the minimum ``node`` and minimum ``first_id`` of each node's connected component.

    The new columns are ``component`` and ``component_id``, respectively. ``nodes`` has one row per
    ``node``, and ``links`` is a two-column edge list.
    """
    links, metrics = checkpoint_with_metrics(links.toDF("a", "b"), links="count(*)")
    # Contract each partition's edges to star graphs first, which saves most distributed iterations.
    coalesced_df = links.coalesce(num_splits(metrics["links"], LINKS_IN_MEMORY))
    labels_df = connected_components(
        map_partitions(coalesced_df, _contract_partition, "a long, b long")
    )

    labeled_df = Lookup(labels_df, ["node"]).attach_to(nodes, "left")
    labeled_df = labeled_df.withColumn("component", coalesce("component", "node"))
    components_df = labeled_df.groupBy("component").agg(
        F.min("first_id").alias("component_id"), count("*").alias("members")
    )
    joined_df = Lookup(components_df.filter("members > 1"), ["component"]).attach_to(
        labeled_df, "left"
    )
    return joined_df.withColumn(
        "component_id", coalesce("component_id", "first_id")
    ).drop("members")


def label_components(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Label each node in ``range(size)`` with its component's minimum node, given edges ``a``-``b``."""
    parents = np.arange(size)
    while len(a):
        np.minimum.at(parents, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        is_unmerged = parents[a] != parents[b]
        a = parents[a[is_unmerged]]
        b = parents[b[is_unmerged]]
    return parents


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    edge_buffer: list[np.ndarray] = []
    for batch in batches:
        edge_buffer.append(
            np.column_stack([batch["a"].to_numpy(), batch["b"].to_numpy()])
        )
        if sum(map(len, edge_buffer)) >= LINKS_IN_MEMORY:
            yield _contract_edges(np.concatenate(edge_buffer))
            edge_buffer = []
    if edge_buffer:
        yield _contract_edges(np.concatenate(edge_buffer))


def _contract_edges(links: np.ndarray) -> Columns:
    nodes, node_indices = np.unique(links.ravel(), return_inverse=True)
    return {
        "a": nodes,
        "b": nodes[
            label_components(len(nodes), node_indices[0::2], node_indices[1::2])
        ],
    }

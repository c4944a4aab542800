"""Connected components of a graph stored as an edge list."""

from collections.abc import Iterator
from itertools import count, islice

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from tickwright.sources.scratch import materialize

# Number of Arrow batches a task processes at once: one million edges at the default batch size.
_BATCHES_PER_CHUNK = 100


def connected_components(edges: DataFrame) -> DataFrame:
    """Return a ``component`` label for every ``node`` in an edge list without self-loops.

    In each iteration, every task contracts its edges into stars centred on the nodes with the
    lowest hashes. Each node is assigned to its lowest-ranked hub, and the graph is reduced to the
    edges between the resulting sets. Rehashing in each iteration eliminates a constant fraction of
    the nodes, so the iteration count is logarithmic even for a long path whose edges are spread
    across all tasks (randomised contraction; Bögeholz, Brand and Todor, 2020).
    """
    edges = edges.toDF("node", "hub")
    parent_mappings = []
    for iteration in count():
        ranked = edges.select(
            "node", "hub", _rank("node", iteration), _rank("hub", iteration)
        )
        stars = materialize(
            ranked.mapInPandas(_contract_to_stars, edges.schema), "stars"
        )
        lowest_hub = F.min(struct(_rank("hub", iteration), "hub"))["hub"]
        parents = stars.groupBy("node").agg(lowest_hub.alias("component"))
        if stars.isEmpty():
            break
        parent_mappings.append(parents)
        edges = (
            stars.join(parents, "node")
            .join(parents.toDF("hub", "hub_component"), "hub")
            .select(col("component").alias("node"), col("hub_component").alias("hub"))
            .where(col("node") != col("hub"))
            .distinct()
        )

    labels = parent_mappings.pop() if parent_mappings else parents
    for parents in reversed(parent_mappings):
        labels = parents.join(
            labels.toDF("component", "merged_into"), "component", "left"
        ).select("node", coalesce("merged_into", "component").alias("component"))
    return labels


def _rank(column: str, iteration: int) -> Column:
    return xxhash64(lit(iteration), column).alias(f"{column}_rank")


def _contract_to_stars(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Map each node to the lowest-ranked node reachable within its chunk of edges."""
    while chunk := list(islice(frames, _BATCHES_PER_CHUNK)):
        edges = pd.concat(chunk)
        rank_order = np.argsort(np.concatenate([edges["node_rank"], edges["hub_rank"]]))
        endpoints = np.empty_like(rank_order)
        endpoints[rank_order], nodes = pd.factorize(
            np.concatenate([edges["node"], edges["hub"]])[rank_order]
        )
        hubs = _min_reachable_nodes(endpoints.reshape(2, -1), len(nodes))
        yield pd.DataFrame({"node": nodes, "hub": nodes[hubs]})


def _min_reachable_nodes(endpoints: np.ndarray, num_nodes: int) -> np.ndarray:
    """Return the lowest node index reachable from each node.

    ``endpoints`` holds zero-based node indices and has shape ``(2, num_edges)``.
    """
    hubs = np.arange(num_nodes)
    while True:
        lower, higher = np.sort(hubs[endpoints], axis=0)
        if np.array_equal(lower, higher):
            return hubs
        np.minimum.at(hubs, higher, lower)
        while not np.array_equal(hubs, hubs[hubs]):
            hubs = hubs[hubs]

"""Connected components of a graph of codes.

Implements the alternating algorithm of Kiveris et al., "Connected Components in MapReduce and
Beyond" (2014). The number of iterations is logarithmic rather than linear in the path length.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from sectorflow.sources.scratch import materialize


def _compress_paths(edges: DataFrame) -> DataFrame:
    """Compress paths within each Arrow batch using union-find, like a map-side combiner."""

    def compress_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parent: dict[str, str] = {}
            for edge in zip(*batch.to_pydict().values()):
                low, high = sorted(find_root(parent, node) for node in edge)
                if low != high:
                    parent[high] = low
            roots = [find_root(parent, node) for node in parent]
            yield pa.record_batch([list(parent), roots], schema=batch.schema)

    def find_root(parent: dict[str, str], node: str) -> str:
        while node in parent:
            parent[node] = parent.get(parent[node], parent[node])
            node = parent[node]
        return node

    return edges.mapInArrow(compress_batches, edges.schema)


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF("low", "least")
    return edges.join(min_neighbours, "low", "left").selectExpr(
        "high", "coalesce(least, low) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    min_neighbours = edges.groupBy("high").agg(expr("min(low) AS least"))
    relinked_edges = edges.join(min_neighbours, "high").selectExpr(
        "if(low = least, high, low) high", "least low"
    )
    return relinked_edges.distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return True if every component is a star: a node with a smaller neighbour has no other edge."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_leaf)")
    nodes = endpoints.groupBy("node").agg(
        expr("any(is_leaf) AND count(*) > 1 AS is_inner")
    )
    return nodes.where("is_inner").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """Return ``node, component`` for an edge list given as two string columns.

    Each component is identified by its minimum node. Those nodes, including isolated ones, are
    omitted from the output.
    """
    pairs = links.toDF("a", "b").where("a != b")
    edges = pairs.selectExpr("greatest(a, b) AS high", "least(a, b) AS low").distinct()
    edges = materialize(_compress_paths(edges))
    while not _has_converged(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.toDF("node", "component")

"""Connected components for graphs of any size and shape.

Each iteration runs the large-star and small-star steps of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014). Both are an aggregation and a join, so a high-degree node's neighbours are
never collected in one task. Between iterations, each task also contracts the edges in its own partition.
"""

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, inline, lit, when

from fixledger.functions.expressions import make_struct
from fixledger.operators.keys import join_lookup
from fixledger.session import checkpoint

# Number of Arrow batches a task contracts at a time, which bounds its memory use.
_BATCHES_PER_CHUNK = 200


def connected_components(
    edges: DataFrame, src_column: str, dst_column: str
) -> DataFrame:
    """Return each non-root ``node`` with the smallest node id in its component as ``root``.

    Node ids are integers. A node missing from the result is its own root.
    """
    contracted = _contract_edges(
        edges.select(col(src_column).cast("long"), col(dst_column).cast("long"))
    )
    while not _has_converged(contracted):
        contracted = _contract_edges(_small_star(checkpoint(_large_star(contracted))))
    return contracted


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node points to exactly one root and no root has an outgoing edge."""
    endpoints = array(
        make_struct(node="node", points=lit(1)), make_struct(node="root", points=lit(0))
    )
    degrees = (
        edges.select(inline(endpoints))
        .groupBy("node")
        .agg(F.sum("points").alias("out"), count("*").alias("all"))
    )
    return degrees.filter((col("out") > 0) & (col("all") > 1)).isEmpty()


def _min_root_per_node(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's root with that root's own smallest root, if it has one."""
    joined = join_lookup(edges, _min_root_per_node(edges), {"node": "root"})
    return joined.select("node", coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all of its roots to the smallest of those roots."""
    src_node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    return join_lookup(edges, _min_root_per_node(edges), ["node"]).select(
        src_node.alias("node"), "lowest"
    )


def _contract_edges(edges: DataFrame) -> DataFrame:
    return checkpoint(
        edges.dropna()
        .distinct()
        .mapInArrow(_contract_edge_chunks, "node long, root long")
    )


def _contract_edge_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in batched(batches, _BATCHES_PER_CHUNK):
        yield find_local_components(
            np.stack(
                [column.to_numpy() for column in pa.Table.from_batches(chunk).columns]
            )
        )


def find_local_components(endpoints: np.ndarray) -> pa.RecordBatch:
    """Map each non-root node in a task's 2 x N array of edge endpoints to the smallest node in its local component."""
    nodes, endpoints = np.unique(endpoints, return_inverse=True)
    left, right = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (left != right).any():
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        left, right = roots[left], roots[right]
    non_root_mask = nodes != nodes[roots]
    return pa.record_batch(
        [nodes[non_root_mask], nodes[roots[non_root_mask]]], names=["node", "root"]
    )

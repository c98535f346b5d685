"""Connected components of a graph with integer nodes.

Implements the alternating large-star and small-star algorithm of Kiveris et al., "Connected
Components in MapReduce and Beyond" (2014). The iteration count is logarithmic in path length, the
edge count never grows, and no adjacency lists are collected. Between iterations each partition also
runs local path compression, like a map-side combiner, which eliminates most iterations.
"""

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from salesvane.operators.joins import skew_safe_join
from salesvane.session import get_rows_per_task
from salesvane.sources.staging import self_contained, stage

# Maximum number of Arrow batches of edges that a task buffers in memory.
_MAX_BUFFERED_BATCHES = 100


@self_contained
def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """Label each ``node`` that has a neighbour with the minimum node ID of its ``component``."""
    parent_edges = edges.filter(col(left) != col(right)).select(
        greatest(left, right).cast("long").alias("node"),
        least(left, right).cast("long").alias("parent"),
    )
    parent_edges = _compress_paths_per_partition(parent_edges)
    while not _has_converged(parent_edges):
        parent_edges = _compress_paths_per_partition(
            _small_star(stage(_large_star(parent_edges)))
        )
    roots = parent_edges.select(col("parent").alias("node"), "parent")
    return parent_edges.union(roots).distinct().withColumnRenamed("parent", "component")


def _find_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge from its parent to that parent's minimum parent, if it has one."""
    grandparents = _find_min_parents(edges).withColumnRenamed("node", "parent")
    joined = skew_safe_join(edges, grandparents, ["parent"], "left", spread_by=["node"])
    return joined.select(
        "node", coalesce("lowest", "parent").alias("parent")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node, and all its other parents, to its minimum parent."""
    child = when(col("parent") == col("lowest"), col("node")).otherwise(col("parent"))
    joined = skew_safe_join(
        edges, _find_min_parents(edges), ["node"], spread_by=["parent"]
    )
    return joined.select(child.alias("node"), col("lowest").alias("parent")).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node has exactly one root, treating each parent as its own root."""
    candidates = edges.union(edges.select("parent", "parent"))
    conflicts = candidates.groupBy("node").agg(
        (F.min("parent") < F.max("parent")).alias("disputed")
    )
    return conflicts.filter("disputed").isEmpty()


def _compress_paths_per_partition(edges: DataFrame) -> DataFrame:
    """Point each node directly at the minimum node reachable within its partition."""

    # Nested functions are pickled by value, so executors do not need this package installed.
    def compress_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in itertools.batched(batches, _MAX_BUFFERED_BATCHES):
            ids = np.stack(
                [column.to_numpy() for column in pa.Table.from_batches(chunk).columns]
            )
            nodes, endpoints = np.unique(ids, return_inverse=True)
            endpoints = endpoints.reshape(ids.shape)
            root = np.arange(len(nodes))
            while (endpoints[0] != endpoints[1]).any():
                np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
                while (root[root] != root).any():
                    root = root[root]
                endpoints = root[endpoints]
            is_child = nodes[root] != nodes
            yield pa.record_batch(
                {"node": nodes[is_child], "parent": nodes[root][is_child]}
            )

    edges = stage(edges)
    num_partitions = max(
        1, math.ceil(edges.count() / get_rows_per_task(edges.sparkSession))
    )
    return stage(
        edges.coalesce(num_partitions).mapInArrow(
            compress_paths, "node long, parent long"
        )
    )

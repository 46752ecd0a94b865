"""Connected components of an edge list, with partition-local contraction before the distributed algorithm."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from erario.llm.batches import Columns, map_batches
from erario.llm.staging import workspace
from erario.operators.components import connected_components

LINKS_PER_TASK = 1_000_000


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Replace a partition's edges with one star graph per local component, preserving connectivity."""
    edge_arrays = [
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    ]
    if not edge_arrays:
        return
    nodes, (src, dst) = np.unique(np.hstack(edge_arrays), return_inverse=True)
    root = np.arange(len(nodes))
    while (unmerged := root[src] != root[dst]).any():
        src = root[src[unmerged]]
        dst = root[dst[unmerged]]
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(root, root[root]):
            root = root[root]
    yield {"node": nodes, "root": nodes[root]}


def find_connected_components(
    edges: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Label each ``node`` of an integer edge list with the smallest node in its ``component``.

    The smallest node itself has no row. Edges are first repartitioned evenly and contracted within each
    partition, which sparsifies dense components and saves the distributed algorithm most of its iterations.
    """
    with workspace(edges.sparkSession) as stage:
        edges = stage(edges)
        partitioned_edges = edges.repartition(edges.count() // links_per_task + 1)
        return connected_components(
            map_batches(partitioned_edges, _contract_edges, "node long, root long")
        )

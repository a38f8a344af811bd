"""Connected components of a document graph."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gridlens.llm.arrays import factorize_rows
from gridlens.llm.runtime import materialize
from gridlens.operators.components import connected_components
from gridlens.sources.scratch import Scratch

# A task can merge this many edges in under 100 MB of memory.
EDGES_PER_TASK = 500_000


def local_connected_components(
    nodes: np.ndarray, neighbours: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes of an edge list and the smallest node in each one's component."""
    endpoints = np.concatenate([nodes, neighbours])
    unique_idx, codes = factorize_rows(endpoints)
    roots, (left, right) = np.arange(len(unique_idx)), codes.reshape(2, -1)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        left, right = roots[left], roots[right]
        left, right = left[left != right], right[left != right]
    return endpoints[unique_idx], endpoints[unique_idx][roots]


def _merge_partition(
    links_per_task: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def merge_edges(edges: pa.Table) -> pa.RecordBatch:
        return pa.record_batch(
            list(local_connected_components(*(c.to_numpy() for c in edges.columns))),
            ["node", "neighbour"],
        )

    buffered = []
    for batch in batches:
        edges = pa.Table.from_batches([*buffered, batch])
        while len(edges) >= links_per_task:
            yield merge_edges(edges[:links_per_task])
            edges = edges[links_per_task:]
        buffered = edges.to_batches() if len(edges) else []
    if buffered:
        yield merge_edges(pa.Table.from_batches(buffered))


def label_components(
    edges: DataFrame, scratch: Scratch, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` of a materialized edge list (``node``, ``neighbour``) with its ``component``.

    A component is identified by one of its nodes. Each partition first merges its edges locally, ``links_per_task``
    at a time, then rounds of distributed contraction combine the partial results.
    """
    if links_per_task < 1:
        raise ValueError("links_per_task must be positive")
    star_edges = edges.mapInArrow(
        partial(_merge_partition, links_per_task), "node BIGINT, neighbour BIGINT"
    )
    return materialize(
        connected_components(materialize(star_edges, scratch), scratch), scratch
    )

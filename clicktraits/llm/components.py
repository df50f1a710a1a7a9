"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from clicktraits.operators.joins import lookup_join
from clicktraits.sources.scratch import materialize

EDGE_SCHEMA = "high BIGINT, low BIGINT"

_LINKS_IN_MEMORY = 1 << 20


def _to_star_edges(edges: np.ndarray) -> pa.RecordBatch:
    """Link each non-root node to the minimum node in its component. ``edges`` has one edge per column."""
    nodes, endpoints = np.unique(edges.astype(np.int64), return_inverse=True)
    parent = np.arange(len(nodes))
    endpoints = endpoints.reshape(2, -1)
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_leaf = nodes != nodes[parent]
    return pa.record_batch({"high": nodes[is_leaf], "low": nodes[parent][is_leaf]})


def contract_edges(edge_arrays: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Contract 2 x N edge arrays into ``EDGE_SCHEMA`` batches with the same connectivity, locally in bounded memory."""
    buffer, num_edges = [], 0
    for edges in edge_arrays:
        buffer.append(edges)
        num_edges += edges.shape[1]
        if num_edges >= _LINKS_IN_MEMORY:
            yield _to_star_edges(np.hstack(buffer))
            buffer, num_edges = [], 0
    if buffer:
        yield _to_star_edges(np.hstack(buffer))


def _contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return contract_edges(
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    )


def _find_min_neighbours(edges_df: DataFrame) -> DataFrame:
    return materialize(
        edges_df.groupBy("high").agg({"low": "min"}).toDF("node", "lowest")
    )


def connected_components(input_df: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the minimum node in its connected component.

    ``input_df`` is an edge list with two BIGINT columns. Each task first contracts a bounded subset of the edges. The
    number of iterations that follow is logarithmic in component size. Each uses a min aggregation with map-side
    combining and a lookup join that splits hot keys, so no task has to hold a node's entire neighbourhood.
    """
    materialized_df = materialize(input_df)
    coalesced_df = materialized_df.coalesce(
        max(1, math.ceil(materialized_df.count() / _LINKS_IN_MEMORY))
    )
    edges_df = materialize(coalesced_df.mapInArrow(_contract_batches, EDGE_SCHEMA))
    while True:
        min_neighbours_df = _find_min_neighbours(edges_df)
        # Small-star: keep each node's edge to its minimum neighbour, and relink its other smaller neighbours to it.
        small_star_df = lookup_join(
            edges_df, min_neighbours_df.toDF("high", "lowest"), ["high"], ["low"]
        )
        # Large-star: relink each node's larger neighbours to its minimum neighbour.
        large_star_df = lookup_join(
            small_star_df,
            min_neighbours_df.toDF("lowest", "onward"),
            ["lowest"],
            ["high", "low"],
        )
        updated_df = large_star_df.selectExpr(
            "if(low = lowest, high, low) AS high",
            "coalesce(onward, lowest) AS low",
            "low != lowest OR onward IS NOT NULL AS changed",
        )
        edges_df = materialize(
            updated_df.groupBy("high", "low")
            .agg({"changed": "max"})
            .toDF("high", "low", "changed")
        )
        if edges_df.where("changed").isEmpty():
            return edges_df.selectExpr("high AS node", "low AS root")
        edges_df = edges_df.drop("changed")

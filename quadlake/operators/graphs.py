"""Find hierarchy roots and connected components in a logarithmic number of staged iterations."""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from quadlake.actions import union_all
from quadlake.operators.joins import lookup_join
from quadlake.storage.scratch import stage

# Each task contracts this many edges at a time and retains about as many nodes from earlier batches.
MAX_LOCAL_NODES = 1_000_000


def resolve_ancestor_roots(parents: DataFrame) -> DataFrame:
    """Return the root ancestor (``top``) and ``depth`` for each (node, parent) row.

    Both are null for nodes in a cycle and their descendants. Pointer jumping doubles the distance
    each unresolved node covers per iteration. It is safe to stop once an iteration resolves no
    nodes, because any longer path to a root would contain a node that had just been resolved.
    """
    pointers = stage(
        parents.selectExpr("node", "parent AS top", "1L AS depth", "false AS done")
    )
    while True:
        next_pointers = pointers.selectExpr(
            "node AS top", "top AS next_top", "depth AS next_depth", "done AS next_done"
        )
        progress = Observation()
        updated_pointers = lookup_join(
            pointers.filter("NOT done"), next_pointers, "top", "left"
        ).selectExpr(
            "node",
            "coalesce(next_top, top) AS top",
            "depth + coalesce(next_depth, 0) AS depth",
            "next_done IS NOT FALSE AS done",
            "true AS moved",
        )
        pointers = stage(
            union_all([updated_pointers, pointers.filter("done")])
            .observe(
                progress,
                F.expr("count_if(moved AND done) AS arrived"),
                F.expr("count_if(NOT done) AS open"),
            )
            .drop("moved")
        )
        if not (progress.get["arrived"] and progress.get["open"]):
            return pointers.selectExpr(
                "node", "if(done, top, NULL) AS top", "if(done, depth, NULL) AS depth"
            )


def find_component_roots(size: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """For each of ``size`` nodes, return the smallest node index in its connected component."""
    roots = np.arange(size)
    while src.size:
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        roots_differ = roots[src] != roots[dst]
        src = roots[src[roots_differ]]
        dst = roots[dst[roots_differ]]
    return roots


def _build_star_edges(links: Sequence[pa.RecordBatch]) -> pa.RecordBatch:
    """Return an edge from each node to the smallest node in its component, excluding self-loops."""
    endpoints = pa.chunked_array([batch[side] for side in range(2) for batch in links])
    nodes = endpoints.unique().sort()
    roots = find_component_roots(
        len(nodes), *np.split(pc.index_in(endpoints, nodes).to_numpy(), 2)
    )
    non_root_indices = np.flatnonzero(roots != np.arange(len(nodes)))
    columns = [nodes.take(non_root_indices), nodes.take(roots[non_root_indices])]
    return pa.record_batch(columns, schema=links[0].schema)


def _contract_edges(
    batches: Iterable[pa.RecordBatch], max_nodes: int
) -> Iterator[pa.RecordBatch]:
    """Contract a partition's edges with `_build_star_edges`, flushing the buffer when it is full."""
    buffer, num_new_edges = [], 0
    for batch in batches:
        buffer.append(batch)
        if (num_new_edges := num_new_edges + len(batch)) >= max_nodes:
            buffer = [_build_star_edges(buffer)]
            num_new_edges = 0
            if len(buffer[0]) >= max_nodes:
                yield buffer.pop()
    if buffer:
        yield _build_star_edges(buffer)


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    min_neighbours = edges.groupBy("node").agg(
        F.expr("least(node, min(neighbour)) AS least")
    )
    return lookup_join(edges, min_neighbours, "node")


def _star_step(links: DataFrame) -> DataFrame:
    """Run one large-star and one small-star step. Edges always point to the smaller node."""
    bidirectional_edges = union_all(
        [links, links.selectExpr("neighbour AS node", "node AS neighbour")]
    )
    large_star_edges = stage(
        _with_min_neighbour(bidirectional_edges)
        .filter("neighbour > node")
        .selectExpr("neighbour AS node", "least AS neighbour")
        .distinct()
    )
    return _with_min_neighbour(large_star_edges).selectExpr(
        "if(neighbour = least, node, neighbour) AS node", "least AS neighbour"
    )


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node is either a leaf pointing to one centre or has only incoming edges."""
    node_centres = links.selectExpr(
        "stack(2, node, neighbour, neighbour, neighbour) AS (node, centre)"
    )
    return node_centres.distinct().groupBy("node").count().filter("count > 1").isEmpty()


def find_connected_components(
    edges: DataFrame, max_local_nodes: int = MAX_LOCAL_NODES
) -> DataFrame:
    """Return (node, group) rows, where ``group`` is the smallest node in the connected component.

    ``edges`` must have two columns. Nodes with no edge to another node are omitted.

    Implements the alternating algorithm of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014). It uses only min aggregations and joins, so a high-degree node's neighbours are
    never collected in one task. Each task contracts its edges locally between steps, so most inputs
    converge in one or two iterations.
    """
    links = edges.toDF("a", "b").filter("a != b")
    links = links.selectExpr("greatest(a, b) AS node", "least(a, b) AS neighbour")
    contract_partition = partial(_contract_edges, max_nodes=max_local_nodes)
    while True:
        links = stage(links.mapInArrow(contract_partition, links.schema))
        if _is_star_forest(links):
            membership_expr = (
                "stack(2, node, neighbour, neighbour, neighbour) AS (node, group)"
            )
            return links.selectExpr(membership_expr).distinct()
        links = _star_step(links)

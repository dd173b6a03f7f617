"""Find near-duplicate embeddings: all pairs within a label that meet a cosine similarity threshold.

Identical vectors are deduplicated into one node. Each label's nodes are hash-partitioned into
blocks, and each pair of blocks forms a *tile*, so a skewed label is spread across the cluster.
Within a tile, vectors are projected onto the table's principal axes, so the leading coordinates
account for most of each dot product. Dot products are accumulated in stages, and a pair is pruned
once its partial sum plus the product of the two remaining norms falls below the threshold. The
projection residual of a high-dimensional vector is processed last. Pruning uses a true upper bound,
so there are no false negatives.

Each tile returns a link count and a representative per node, never the pairs themselves.
"""

from collections.abc import Iterator
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadlake.llm.corpus import left_join_by_key, apply_session_defaults
from quadlake.operators.graphs import find_component_roots, find_connected_components
from quadlake.operators.joins import lookup_join
from quadlake.storage.scratch import stage

# Maximum number of principal axes retained per vector length.
MAX_AXES = 256
# Axes for the most common vector lengths are sent to every task, up to this many values in total.
# For other lengths, each tile computes its own axes.
MAX_SHARED_VALUES = 1 << 21

# Each node is replicated once per block in its label, so blocks grow with the label up to this size.
MAX_BLOCK_BYTES = 16 << 20

_MAX_SHARED_LENGTHS = 16
_STAGES = 4
_VALUES_PER_BATCH = 1 << 19
# Above this fraction of candidate pairs, a dense matrix product is cheaper than gathering them.
_DENSE_FRACTION = 0.03
# Rounding error from the projection changes a cosine similarity by far less than this.
_ROUNDING_TOLERANCE = 1e-9


def _to_scaled_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack equal-length vectors as rows, scaling each by a power of two so no square overflows."""
    matrix = pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _second_moments(matrix: np.ndarray) -> np.ndarray:
    """Compute the second-moment matrix of the L2-normalized rows.

    Vectors longer than `MAX_AXES` use a fixed random projection. The resulting sketch is additive
    over rows and approximately spans the leading axes (Halko, Martinsson and Tropp, 2011).
    """
    normalized = _l2_normalize(matrix)
    length = matrix.shape[1]
    if length <= MAX_AXES:
        return normalized.T @ normalized
    return normalized.T @ (
        normalized @ np.random.default_rng(0).normal(size=(length, _num_axes(length)))
    )


def _num_axes(length: int) -> int:
    return max(1, min(length, MAX_AXES, MAX_SHARED_VALUES // length))


def _leading_axes(moments: np.ndarray) -> np.ndarray:
    return np.linalg.svd(moments, full_matrices=False).U


def principal_axes(vectors: DataFrame) -> dict[int, np.ndarray]:
    """Compute the normalized vectors' principal axes, as columns, per common ``vector`` length."""
    counts_df = vectors.groupBy(F.size("vector").alias("length")).count()
    common_lengths = [
        n
        for n, _ in counts_df.orderBy(F.desc("count"), "length").take(
            _MAX_SHARED_LENGTHS
        )
    ]
    running_totals = accumulate(length * _num_axes(length) for length in common_lengths)
    lengths = [
        length
        for length, total in zip(common_lengths, running_totals)
        if total <= MAX_SHARED_VALUES
    ]

    def sum_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            sizes = pc.list_value_length(batch["vector"]).to_numpy()
            for length in np.intersect1d(sizes, lengths).astype(int).tolist():
                matrix = _to_scaled_matrix(batch["vector"].filter(sizes == length))
                sums[length] = sums.get(length, 0) + _second_moments(matrix).ravel()
        for length, moments in sums.items():
            columns = [np.full(len(moments), length), np.arange(len(moments)), moments]
            yield pa.record_batch(columns, ["length", "cell", "moment"])

    schema = "length long, cell long, moment double"
    partial_sums_df = vectors.select("vector").mapInArrow(sum_moments, schema)
    moments_table = (
        partial_sums_df.groupBy("length", "cell")
        .agg(F.sum("moment").alias("moment"))
        .toArrow()
    )
    vector_lengths, _, moments = (
        column.to_numpy() for column in moments_table.sort_by("cell").columns
    )
    return {
        n: _leading_axes(moments[vector_lengths == n].reshape(n, -1)) for n in lengths
    }


def _paired_dot_products(
    matrix: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    products = np.zeros(len(left))
    batch_size = max(1, _VALUES_PER_BATCH // matrix.shape[1])
    for offset in range(0, len(left), batch_size):
        batch = slice(offset, offset + batch_size)
        products[batch] = np.einsum(
            "ij,ij->i", matrix[left[batch]], matrix[right[batch]]
        )
    return products


def find_similar_pairs(
    matrix: np.ndarray,
    axes: np.ndarray,
    left_indices: np.ndarray,
    right_indices: np.ndarray,
    threshold: float,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of (left, right) row indices with cosine similarity at least ``threshold``."""
    norms = np.linalg.norm(matrix, axis=1)
    projected = _l2_normalize(matrix) @ axes
    if axes.shape[1] < matrix.shape[1]:
        projected = np.hstack([projected, _l2_normalize(matrix) - projected @ axes.T])
    boundaries = np.unique(
        [*np.linspace(0, axes.shape[1], _STAGES + 1).astype(int), projected.shape[1]]
    )
    stages = [
        (projected[:, start:end].copy(), np.linalg.norm(projected[:, end:], axis=1))
        for start, end in pairwise(boundaries)
    ]
    right_stages = [coords[right_indices].T for coords, _ in stages]
    batch_size = max(1, _VALUES_PER_BATCH // len(right_indices))
    for offset in range(0, len(left_indices), batch_size):
        batch = left_indices[offset : offset + batch_size]
        sums = 0
        remaining_stages = iter(stages)
        for (coords, tail_norms), right_coords in zip(remaining_stages, right_stages):
            sums = sums + coords[batch] @ right_coords
            is_candidate = (
                sums + np.outer(tail_norms[batch], tail_norms[right_indices])
                >= threshold - _ROUNDING_TOLERANCE
            )
            if is_candidate.mean() <= _DENSE_FRACTION:
                break
        left, right = np.nonzero(is_candidate)
        left, right, sums = batch[left], right_indices[right], sums[left, right]
        for coords, tail_norms in remaining_stages:
            sums += _paired_dot_products(coords, left, right)
            is_candidate = (
                sums + tail_norms[left] * tail_norms[right]
                >= threshold - _ROUNDING_TOLERANCE
            )
            left = left[is_candidate]
            right = right[is_candidate]
            sums = sums[is_candidate]
        borderline = np.flatnonzero(sums < threshold + _ROUNDING_TOLERANCE)
        a, b = left[borderline], right[borderline]
        sums[borderline] = _paired_dot_products(matrix, a, b) / (norms[a] * norms[b])
        yield left[sums >= threshold], right[sums >= threshold]


def _compare_tiles(nodes_df: DataFrame, threshold: float, tile_rows: int) -> DataFrame:
    """Return the tile-local link count and component root for each linked node in each tile."""
    shared_axes = principal_axes(nodes_df)

    def compare_tile(tile: pa.Table) -> pa.Table:
        node, copies, block, low, high = (
            tile[name].to_numpy() for name in ("node", "copies", "block", "low", "high")
        )
        left_indices = np.flatnonzero(block == low)
        right_indices = np.flatnonzero(block == high)
        link_counts = np.zeros(len(tile), np.int64)
        roots = np.arange(len(tile))
        matrix = _to_scaled_matrix(tile["vector"])
        axes = (
            shared_axes[matrix.shape[1]]
            if matrix.shape[1] in shared_axes
            else _leading_axes(_second_moments(matrix))
        )
        pair_batches = find_similar_pairs(
            matrix, axes, left_indices, right_indices, threshold
        )
        for left, right in pair_batches if right_indices.size else ():
            if low[0] == high[0]:
                left, right = left[left < right], right[left < right]
            np.add.at(link_counts, left, copies[right])
            np.add.at(link_counts, right, copies[left])
            roots = find_component_roots(len(tile), roots[left], roots[right])[roots]
        return pa.table(
            {"node": node, "root": node[roots], "links": link_counts}
        ).filter(link_counts > 0)

    with_length_df = nodes_df.withColumn("length", F.size("vector"))
    num_blocks_sql = f"greatest(sqrt(count(*) / {tile_rows}), count(*) * length * 8 / {MAX_BLOCK_BYTES})"
    block_counts_df = with_length_df.groupBy("label", "length").agg(
        F.expr(f"ceil({num_blocks_sql}) AS blocks")
    )
    return (
        lookup_join(with_length_df, block_counts_df, ["label", "length"])
        .selectExpr("*", "pmod(xxhash64(node), blocks) AS block")
        .selectExpr("*", "explode(sequence(0, blocks - 1)) AS partner")
        .selectExpr(
            "*", "least(block, partner) AS low", "greatest(block, partner) AS high"
        )
        .drop("blocks", "partner", "first_id", "key")
        .groupBy("label", "length", "low", "high")
        .applyInArrow(compare_tile, "node long, root long, links long")
    )


def _node_key(vector: Column) -> Column:
    """Build a join key from the label and a 128-bit hash, far cheaper to sort than the vector."""
    length = F.size(vector)
    return F.struct("label", F.xxhash64(length, vector), F.xxhash64(vector, length))


def with_components(
    vectors: DataFrame, threshold: float = 0.93, tile_rows: int = 512
) -> DataFrame:
    """Group near-duplicate embeddings within each ``label`` into connected components.

    Two rows are linked if the cosine similarity of their ``embedding`` values, computed in double
    precision, is at least ``threshold``. Adds ``n_links``, the number of other rows linked
    directly; ``component_id``, the minimum ``vec_id`` in the row's component, including its own;
    and ``kept``, whether the row's ``vec_id`` equals its ``component_id``.

    A row has no links if its label is null, or if its vector is null, empty, all zeros or contains
    a null or non-finite element. Vectors of different lengths are never linked. Each row counts as
    a separate vector, so duplicate rows link to each other. ``component_id`` is null only if every
    id in the component is null. Labels with more than ``tile_rows`` nodes use multiple tiles.
    """
    if threshold > 1:
        raise ValueError("No cosine is greater than 1")
    vector = F.col("embedding").cast("array<double>").alias("vector")
    nodes_df = stage(
        apply_session_defaults(vectors)
        .select("vec_id", "label", vector)
        .filter("label IS NOT NULL AND exists(vector, x -> x != 0)")
        .filter("forall(vector, x -> abs(x) < double('infinity'))")
        .groupBy("label", "vector")
        .agg(F.expr("min(bigint(vec_id)) AS first_id"), F.count("*").alias("copies"))
        .withColumns(
            {"node": F.monotonically_increasing_id(), "key": _node_key(F.col("vector"))}
        )
    )
    tile_results_df = stage(_compare_tiles(nodes_df, threshold, tile_rows))
    link_counts_df = tile_results_df.groupBy("node").agg(F.sum("links").alias("links"))
    linked_df = link_counts_df.join(
        find_connected_components(tile_results_df.select("node", "root")), "node"
    )
    membership_df = nodes_df.join(linked_df, "node", "left").withColumn(
        "group", F.coalesce("group", "node")
    )
    components_df = membership_df.groupBy("group").agg(
        F.min("first_id").alias("component_id")
    )
    n_links = F.expr("copies - 1 + coalesce(links, 0) AS n_links")
    lookup_df = lookup_join(membership_df, components_df, "group").select(
        "key", n_links, "component_id"
    )
    return (
        left_join_by_key(vectors, _node_key(vector), lookup_df)
        .withColumn("n_links", F.expr("coalesce(n_links, 0)"))
        .withColumn("component_id", F.expr("coalesce(component_id, bigint(vec_id))"))
        .withColumn("kept", F.expr("vec_id <=> component_id"))
    )

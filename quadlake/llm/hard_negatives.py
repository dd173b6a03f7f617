"""Mine (anchor, positive, hard negative) triplets for contrastive training.

Vectors are quantized to integers so that scores and ties are identical on every machine. Anchors
and candidates are hash-partitioned into blocks, and each pair of blocks forms a tile that one task
multiplies with `strassen`. The score matrix is never shuffled: each task keeps a small top-k heap
per anchor, and Spark merges the heaps across tiles. The search runs in two passes:

1. Find each anchor's top-scoring rows with the same label, using only that label's tiles.
2. For each positive, find the top-scoring rows with other labels in a window just below its score.
   A row that outscores a positive is likely mislabelled, so it is not used as its negative.
"""

import heapq
import math
from collections import defaultdict
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quadlake.llm.arrays import concat_ranges, run_start_mask
from quadlake.llm.corpus import apply_session_defaults
from quadlake.llm.strassen import inner_products
from quadlake.storage.scratch import stage

# Target number of vector components per block, at eight bytes each.
BLOCK_VALUES = 1 << 19

# Maximum number of label hash groups. Their sizes are collected to the driver.
_LABEL_GROUPS = 1024
# Side length of the square subtiles multiplied at a time, so that scores fit in the CPU cache.
_SUBTILE_SIZE = 512
# Per-row overhead in vector components, so that blocks of short vectors are also bounded.
_ROW_VALUES = 8
_LOWEST, _HIGHEST = -(2**63), 2**63 - 1
_RESULT_COLUMNS = ("anchor_id", "window", "found_id", "score")


@dataclass(frozen=True)
class MiningConfig:
    """Configuration for triplet mining.

    Attributes:
        scale: quantization factor; a component x becomes floor(scale * x).
        positives: maximum number of positives per anchor.
        negatives: maximum number of negatives per positive.
        low_percent, high_percent: bounds on a negative's score, as percentages of the positive's.
    """

    scale: int = 256
    positives: int = 5
    negatives: int = 5
    low_percent: int = 80
    high_percent: int = 100

    def __post_init__(self):
        if min(self.scale, self.positives, self.negatives) < 1:
            raise ValueError(
                "The scale and the numbers of positives and negatives start at 1"
            )
        if not 0 <= self.low_percent <= self.high_percent <= 100:
            raise ValueError("The window must lie between 0 and 100 percent")


class _TopKHeaps:
    """Bounded min-heaps of (score, -candidate), one per anchor and score window.

    Candidates must be offered in ascending id order so that ties go to the smaller id.
    """

    def __init__(self, lows: np.ndarray, highs: np.ndarray, size: int):
        self.lows = lows.copy()
        self.highs = highs
        self.size = size
        self.heaps: dict[tuple[int, int], list] = defaultdict(list)

    def offer(
        self, scores: np.ndarray, eligible: np.ndarray, rows: slice, columns: slice
    ) -> None:
        """Update the heaps from one subtile, looping only over scores that can enter a heap."""
        lows, highs = self.lows[rows], self.highs[rows]
        anchors, candidates = np.nonzero(
            eligible & (scores >= lows.min(axis=1, keepdims=True))
        )
        values = scores[anchors, candidates][:, None]
        idx, windows = np.nonzero(
            (lows[anchors] <= values) & (values <= highs[anchors])
        )
        entries = np.stack(
            [
                anchors[idx] + rows.start,
                windows,
                values[idx, 0],
                candidates[idx] + columns.start,
            ]
        )
        for anchor, window, score, candidate in self._best_per_heap(entries).T.tolist():
            heap = self.heaps[anchor, window]
            push = heapq.heappush if len(heap) < self.size else heapq.heappushpop
            push(heap, (score, -candidate))
            if len(heap) == self.size:
                self.lows[anchor, window] = min(heap[0][0] + 1, _HIGHEST)

    def _best_per_heap(self, entries: np.ndarray) -> np.ndarray:
        anchors, windows, scores, _ = entries
        entries = entries[:, np.lexsort((~scores, windows, anchors))]
        idx = np.arange(len(scores))
        return entries[
            :,
            idx - np.maximum.accumulate(idx * run_start_mask(*entries[:2])) < self.size,
        ]

    def entries(self) -> np.ndarray:
        """Return all heap entries as parallel arrays of anchor, window, candidate and score."""
        rows = [
            (*key, -neg_idx, score)
            for key, heap in self.heaps.items()
            for score, neg_idx in heap
        ]
        return np.array(rows, np.int64).reshape(-1, 4).T


def _to_padded_matrix(lists: pa.ChunkedArray, fill_value: int = 0) -> np.ndarray:
    """Convert integer lists to matrix rows, padding shorter ones with ``fill_value``."""
    lengths = pc.list_value_length(lists).to_numpy()
    matrix = np.full((len(lists), lengths.max(initial=1)), fill_value, np.int64)
    indices = np.repeat(np.arange(len(lists)), lengths), concat_ranges(0, lengths)
    matrix[indices] = pc.list_flatten(lists).to_numpy()
    return matrix


def _fits_int64(
    scores: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray | bool:
    """Check which scores fit in int64, recomputing them exactly only for very large norms."""
    max_norms = [
        np.linalg.norm(side.astype(float), axis=1).max() for side in (left, right)
    ]
    return (
        math.prod(max_norms) < 2**62
        or left.astype(object) @ right.astype(object).T == scores
    )


def _subtile_slices(count: int) -> list[slice]:
    return [
        slice(start, start + _SUBTILE_SIZE) for start in range(0, count, _SUBTILE_SIZE)
    ]


def _search_tile(
    anchors: pa.Table, candidates: pa.Table, same_label: bool, size: int
) -> pa.Table:
    """Return the tile's top ``size`` candidates for each anchor and score window."""
    sides = anchors, candidates.sort_by("vec_id")
    anchor_ids, candidate_ids = (side["vec_id"].to_numpy() for side in sides)
    left, right = (_to_padded_matrix(side["vector"]) for side in sides)
    labels = anchors["label"].unique()
    left_labels, right_labels = (
        pc.index_in(side["label"], labels).fill_null(-1).to_numpy() for side in sides
    )
    heaps = _TopKHeaps(
        _to_padded_matrix(anchors["lows"], _HIGHEST),
        _to_padded_matrix(anchors["highs"], _LOWEST),
        size,
    )
    for rows, columns in product(
        _subtile_slices(len(left)), _subtile_slices(len(right))
    ):
        scores = inner_products(left[rows], right[columns])
        eligible = (left_labels[rows, None] == right_labels[columns]) == same_label
        eligible &= anchor_ids[rows, None] != candidate_ids[columns]
        heaps.offer(
            scores,
            eligible & _fits_int64(scores, left[rows], right[columns]),
            rows,
            columns,
        )
    anchor, window, candidate, score = heaps.entries()
    return pa.table(
        [anchor_ids[anchor], window, candidate_ids[candidate], score], _RESULT_COLUMNS
    )


def _replicate_to_tiles(
    anchors: DataFrame, candidates: DataFrame, group: Column, block_values: int
) -> tuple[DataFrame, DataFrame]:
    """Replicate both sides so that each anchor-candidate pair in a group shares exactly one tile.

    The block count scales with group size, so a hot label does not cause partition skew.
    """

    def count_blocks(df: DataFrame) -> list[int]:
        sizes = dict(
            df.groupBy(group).agg(F.sum(F.col("length") + _ROW_VALUES)).collect()
        )
        return [
            math.ceil(sizes.get(group_id, 0) / block_values)
            for group_id in range(_LABEL_GROUPS)
        ]

    def lookup_count(counts: list[int]) -> Column:
        return F.expr(f"array({', '.join(map(str, counts))})")[group]

    row_blocks = count_blocks(anchors)
    col_blocks = count_blocks(candidates)
    spark = anchors.sparkSession
    n_tiles = math.sumprod(row_blocks, col_blocks)
    # Tiles are compute-heavy for their size, so AQE must not coalesce their partitions.
    n_partitions = max(1, min(n_tiles, 16 * spark.sparkContext.defaultParallelism))

    def replicate(
        df: DataFrame, blocks: list[int], other_blocks: list[int], tile_index: str
    ) -> DataFrame:
        replicated = df.filter(lookup_count(other_blocks) > 0).select(
            "*",
            group.alias("label_group"),
            F.pmod(F.xxhash64("vec_id"), lookup_count(blocks)).cast("int").alias("own"),
            F.explode(F.sequence(F.lit(0), lookup_count(other_blocks) - 1)).alias(
                "other"
            ),
        )
        tile_expr = f"({tile_index}) * {_LABEL_GROUPS} + label_group AS tile"
        return replicated.selectExpr(*df.columns, tile_expr).repartition(
            n_partitions, "tile"
        )

    return (
        replicate(anchors, row_blocks, col_blocks, f"own * {max(col_blocks)}L + other"),
        replicate(
            candidates, col_blocks, row_blocks, f"other * {max(col_blocks)}L + own"
        ),
    )


def _search_top_k(
    anchors: DataFrame,
    candidates: DataFrame,
    same_label: bool,
    size: int,
    block_values: int,
) -> DataFrame:
    """Rank the top candidates in each score window given by the anchors' ``lows`` and ``highs``."""

    def search_tile(tile_anchors: pa.Table, tile_candidates: pa.Table) -> pa.Table:
        return _search_tile(tile_anchors, tile_candidates, same_label, size)

    group = F.pmod(F.xxhash64("label"), F.lit(_LABEL_GROUPS if same_label else 1)).cast(
        "int"
    )
    left, right = _replicate_to_tiles(anchors, candidates, group, block_values)
    tiles = left.groupBy("tile").cogroup(right.toDF(*right.columns).groupBy("tile"))
    matches = tiles.applyInArrow(
        search_tile, ", ".join(f"{name} long" for name in _RESULT_COLUMNS)
    )
    # Spark also applies the rank limit within each task, before the shuffle.
    by_score = Window.partitionBy("anchor_id", "window").orderBy(
        F.desc("score"), "found_id"
    )
    return matches.withColumn("rank", F.row_number().over(by_score)).filter(
        F.col("rank") <= size
    )


def _quantize_vectors(vectors: DataFrame, is_anchor: Column, scale: int) -> DataFrame:
    """Drop invalid rows and return one row per id with its label, integer vector and anchor flag."""
    scaled = apply_session_defaults(vectors).select(
        F.expr("bigint(vec_id) AS vec_id"),
        "label",
        F.expr(f"transform(embedding, x -> double(x) * {scale}) AS scaled"),
        F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
    )
    valid = scaled.filter("vec_id IS NOT NULL AND label IS NOT NULL")
    valid = valid.filter(f"forall(scaled, x -> abs(x) < {2**63}D)")
    row_expr = "struct(label, transform(scaled, x -> floor(x)) AS vector)"
    return (
        valid.groupBy("vec_id")
        .agg(
            F.expr(f"min({row_expr}) AS row"), F.expr("bool_or(is_anchor) AS is_anchor")
        )
        .selectExpr("vec_id", "row.*", "size(row.vector) AS length", "is_anchor")
    )


def _percent_of(score: str, percent: int, rounding: str) -> str:
    """Build SQL for a rounded percentage of a score, avoiding overflow and floating point."""
    return f"bigint({rounding}(cast({score} AS decimal(19)) * {percent} / 100))"


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    mining: MiningConfig = MiningConfig(),
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Mine triplets for each anchor by exhaustive search over (vec_id, embedding, label) rows.

    Returns ``anchor_id``, ``positive_id``, the ``rank`` of ``negative_id`` among that positive's
    negatives, ``positive_score`` and ``negative_score``. A score is the integer inner product with
    the anchor. Ranking is by descending score, then ascending id. An anchor yields fewer triplets
    if too few candidates qualify, and a positive with a negative score has an empty window.

    Rows are dropped if their id, label or vector is null, or if a component is null, non-finite or
    overflows int64 after scaling. Pairs whose score overflows int64 are skipped. Vectors may have
    any length: shorter or empty ones are zero-padded. Rows are deduplicated by id, keeping the
    smallest (label, vector). Other columns are ignored, and empty input gives an empty result.
    """
    quantized = stage(_quantize_vectors(vectors, is_anchor, mining.scale))
    anchors = quantized.filter("is_anchor").drop("is_anchor")
    candidates = quantized.drop("is_anchor")
    unbounded = {"lows": F.lit([_LOWEST]), "highs": F.lit([_HIGHEST])}
    top_positives = _search_top_k(
        anchors.withColumns(unbounded), candidates, True, mining.positives, block_values
    )
    positives_agg = F.expr(
        "sort_array(collect_list(struct(rank, found_id, score))) AS positives"
    )
    positive_lists = top_positives.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        positives_agg
    )
    with_positives = stage(anchors.join(positive_lists, "vec_id"))
    low = _percent_of("positive.score", mining.low_percent, "ceil")
    high = _percent_of("positive.score", mining.high_percent, "floor")
    with_windows = with_positives.selectExpr(
        *anchors.columns,
        f"transform(positives, positive -> {low}) AS lows",
        f"transform(positives, positive -> {high}) AS highs",
    )
    negatives = _search_top_k(
        with_windows, candidates, False, mining.negatives, block_values
    )
    positives = with_positives.selectExpr("vec_id AS anchor_id", "positives")
    return negatives.join(positives, "anchor_id").selectExpr(
        "anchor_id",
        "positives[window].found_id AS positive_id",
        "rank",
        "found_id AS negative_id",
        "positives[window].score AS positive_score",
        "score AS negative_score",
    )

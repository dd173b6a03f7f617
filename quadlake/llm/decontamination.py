"""Find documents that contain an exact or approximate match of a benchmark item.

Texts are compared as lowercase UTF-8 bytes, with each run of ASCII punctuation and whitespace
collapsed to a single space. There are three steps:

1. Scan the corpus for candidate regions using the `screen` prefilter, which has no false negatives.
2. Join the regions with their items and partition them into tiles. Each task builds a `cgk` index
   of its tile's items, and windows that collide with an item give its candidate positions.
3. Verify the candidates with the exact edit distance.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadlake.actions import create_small_df, union_all
from quadlake.llm import cgk
from quadlake.llm.arrays import FlatTexts, flatten
from quadlake.llm.corpus import (
    DOCUMENT_KEY,
    join_by_document_key,
    select_keyed_texts,
    unique_column_name,
    valid_text,
)
from quadlake.llm.edits import substring_distance
from quadlake.llm.screen import ScreenIndex, build_screen_index, find_candidate_regions
from quadlake.llm.words import SPACE, normalize_texts
from quadlake.operators.joins import lookup_join
from quadlake.storage.scratch import stage

# Bytes of benchmark items whose screen index is broadcast for each corpus scan.
SCAN_BYTES = 16 << 20
# Bytes of benchmark items per tile. Their index takes about 1 KB per byte, and at most 16 KB.
BENCHMARK_BLOCK_BYTES = 32 << 10

_TILE_BYTES = 8 << 20
_REGIONS_SCHEMA = "doc_id long, text_key long, item_key long, region binary"


def _normalize_texts(texts: pa.Array) -> FlatTexts:
    data, offsets = normalize_texts(texts)
    after_space = np.append(True, data == SPACE)
    after_space[offsets] = True
    is_extra_space = (data == SPACE) & after_space[:-1]
    return FlatTexts(
        data[~is_extra_space],
        offsets - np.searchsorted(np.flatnonzero(is_extra_space), offsets),
    )


def _prepare_benchmark_items(benchmark: DataFrame) -> DataFrame:
    """Return distinct rows of ``item_id``, normalized ``item`` text and its ``item_key`` hash."""

    def normalize(texts: pa.Array) -> pa.Array:
        return pc.utf8_rtrim(_normalize_texts(texts).to_arrow().cast(pa.string()), " ")

    item = F.arrow_udf(normalize, "string")(valid_text()).cast("binary").alias("item")
    items_df = benchmark.select(F.col("item_id").cast("long"), item).distinct()
    return stage(items_df.withColumn("item_key", F.xxhash64("item"))).filter(
        "length(item) > 0"
    )


def _screened(texts: DataFrame, items: pa.Table, edit_rate: float) -> DataFrame:
    """Scan the corpus for candidate regions that may contain one of ``items``."""
    screen_index = build_screen_index(
        flatten(items["item"].combine_chunks()), edit_rate
    )
    broadcast_index = texts.sparkSession.sparkContext.broadcast(
        (*screen_index, items["item_key"].to_numpy())
    )

    def extract_regions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        *index_fields, item_keys = broadcast_index.value
        for batch in batches:
            normalized = _normalize_texts(batch["text"])
            item_indices, rows, starts, ends = find_candidate_regions(
                ScreenIndex(*index_fields), normalized
            )
            regions = pa.array(
                [
                    normalized.data[start:end].tobytes()
                    for start, end in zip(starts, ends)
                ],
                pa.binary(),
            )
            keys = batch.select(DOCUMENT_KEY).take(rows)
            yield keys.append_column("item_key", item_keys[item_indices]).append_column(
                "region", regions
            )

    regions_df = stage(texts.mapInArrow(extract_regions, _REGIONS_SCHEMA).distinct())
    broadcast_index.destroy()
    return regions_df


def _iter_candidates(
    texts: FlatTexts,
    item_indices: np.ndarray,
    items: Sequence[bytes],
    *index_args: float,
) -> Iterator[tuple[int, int, int]]:
    """Yield (row, item index, approximate byte offset) where each region's item may start."""
    window_sizes = np.array([cgk.choose_window_size(item) for item in items])[
        item_indices
    ]
    for size in np.unique(window_sizes).tolist():
        starts = cgk.window_starts(texts, np.flatnonzero(window_sizes == size), size)
        hit, item, shift = cgk.find_collisions(
            cgk.build_index(items, size, *index_args), texts, starts
        ).T
        rows = np.searchsorted(texts.offsets, hit, "right") - 1
        candidates = np.stack([rows, item, hit - shift], axis=1)[
            item_indices[rows] == item
        ]
        yield from np.unique(candidates, axis=0).tolist()


def _verify_candidates(
    texts: FlatTexts, candidates: Iterator, items: Sequence[bytes], edit_rate: float
) -> dict:
    """Return the minimum edit distance per (row, item) among candidates within ``edit_rate``."""
    min_edits, covered = {}, (-1, -1, -1)
    for row, item_index, offset in candidates:
        if (
            min_edits.get((row, item_index)) == 0
            or covered[:2] == (row, item_index)
            and offset <= covered[2]
        ):
            continue
        item = items[item_index]
        max_edits = int(edit_rate * len(item))
        # One check covers every candidate offset up to ``max_edits`` bytes ahead.
        covered = row, item_index, offset + max_edits
        padding = max_edits + cgk.window_stride(len(item))
        start = max(texts.offsets[row], offset - padding)
        end = min(texts.offsets[row + 1], offset + max_edits + len(item) + padding)
        edits = substring_distance(item, texts.data[start:end].tobytes())
        if edits <= min_edits.get((row, item_index), max_edits):
            min_edits[row, item_index] = edits
    return min_edits


def _search_regions(
    region_items_df: DataFrame,
    num_blocks: int,
    edit_rate: float,
    recall: float,
    seed: int,
) -> DataFrame:
    """Return the edit distance (``edits``) for each region that matches its joined item.

    Each block of items is split into tiles by data volume to avoid skew from frequent items.
    """

    def search_tile(tile: pa.Table) -> pa.Table:
        (batch,) = tile.sort_by("item_key").combine_chunks().to_batches()
        texts = flatten(batch["region"])
        encoded_items = batch["item"].dictionary_encode()
        items = encoded_items.dictionary.to_pylist()
        item_indices = encoded_items.indices.to_numpy()
        candidates = _iter_candidates(
            texts, item_indices, items, edit_rate, recall, seed
        )
        min_edits = _verify_candidates(texts, candidates, items, edit_rate)
        matched_rows = pa.array([row for row, _ in min_edits], pa.int64())
        keys = pa.table(batch.select([*DOCUMENT_KEY, "item_key"]).take(matched_rows))
        return keys.append_column("edits", pa.array(min_edits.values(), pa.int64()))

    bucketed_df = region_items_df.withColumn(
        "block", F.pmod("item_key", F.lit(num_blocks))
    )
    num_tiles = F.expr(
        f"ceil(sum(length(region) + length(item)) / {_TILE_BYTES}) AS tiles"
    )
    return (
        lookup_join(bucketed_df, bucketed_df.groupBy("block").agg(num_tiles), "block")
        .withColumn("tile", F.pmod(F.xxhash64(*DOCUMENT_KEY), "tiles"))
        .groupBy("block", "tile")
        .applyInArrow(
            search_tile, "doc_id long, text_key long, item_key long, edits long"
        )
    )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    max_edit_rate: float = 0.1,
    target_recall: float = 0.95,
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
    scan_bytes: int = SCAN_BYTES,
    seed: int = 0,
) -> DataFrame:
    """Return each distinct contaminated document's key and a ``leaks`` array of (item_id, edits).

    There are no false positives. Null and empty texts never match, nor do items without a letter
    or digit. Texts are searched in full regardless of length. Null ids are treated like any other
    id, duplicate rows in either table count once, and other columns are ignored.

    Args:
        benchmark: a DataFrame with ``item_id`` and ``text`` columns.
        max_edit_rate: the maximum number of edits per byte of an item.
        target_recall: the recall for matches at the maximum edit rate, whether the edits are
            random, evenly spaced or clustered. Closer matches have higher recall, and exact
            matches are always found.
        block_bytes: limits the size of the index each task builds.
        scan_bytes: limits the broadcast screen index. Larger benchmarks require multiple scans.
    """
    if not (0 <= max_edit_rate < 0.5 and 0 < target_recall < 1):
        raise ValueError(
            "max_edit_rate must be in [0, 0.5) and target_recall in (0, 1)"
        )
    texts_df = select_keyed_texts(docs, valid_text())
    prepared_df = _prepare_benchmark_items(benchmark)
    items_df = prepared_df.select("item_key", "item").distinct()
    total_bytes = items_df.agg(F.sum(F.length("item"))).first()[0] or 1
    num_scans = math.ceil(total_bytes / scan_bytes)
    region_dfs = [create_small_df(docs.sparkSession, [], _REGIONS_SCHEMA)]
    for scan in range(num_scans):
        if scan_items := items_df.filter(
            F.pmod("item_key", F.lit(num_scans)) == scan
        ).toArrow():
            region_dfs.append(_screened(texts_df, scan_items, max_edit_rate))
    region_items_df = lookup_join(union_all(region_dfs), items_df, "item_key")
    num_blocks = math.ceil(total_bytes / block_bytes)
    matches_df = _search_regions(
        region_items_df, num_blocks, max_edit_rate, target_recall, seed
    )
    min_edits_df = matches_df.groupBy(*DOCUMENT_KEY, "item_key").agg(
        F.min("edits").alias("edits")
    )
    leaks_agg = F.expr("sort_array(collect_list(struct(item_id, edits))) AS leaks")
    # Materialize so the size is known and a small result joins without shuffling the corpus.
    return stage(
        min_edits_df.join(prepared_df.drop("item"), "item_key")
        .groupBy(*DOCUMENT_KEY)
        .agg(leaks_agg)
    )


def with_leaks(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Add the ``leaks`` column from `find_leaks`; uncontaminated documents get an empty array."""
    leaks = F.coalesce("leaks", F.array())
    return join_by_document_key(
        docs, find_leaks(docs, benchmark, **options)
    ).withColumn("leaks", leaks)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop the documents flagged by `find_leaks` and return the remaining rows unchanged."""
    temp_name = unique_column_name(docs, "leaks")
    leaks_df = find_leaks(docs, benchmark, **options).withColumnRenamed(
        "leaks", temp_name
    )
    return (
        join_by_document_key(docs, leaks_df)
        .filter(F.col(temp_name).isNull())
        .drop(temp_name)
    )

"""Exact substring deduplication with suffix arrays.

A *window* is a substring of ``min_bytes`` bytes within one document. A single machine cannot sort
the suffixes of a whole corpus, so windows are partitioned into shards that co-locate equal ones:

1. A window's seed is the minimum hash of its shorter substrings, so equal windows have equal
   seeds. A window whose seed occurs in no other document has no duplicate and is skipped.
2. A seed's partition key (``home``) is the first document that contains it. Consecutive windows
   with the same key are shuffled as one *fragment*, so a copied passage is not split. A seed in
   very many documents is its own key, which spreads large near-duplicate clusters over all shards.
3. Fragments are deduplicated. Each shard of distinct fragments gets a suffix array by external
   induced sorting, in which equal windows are adjacent and have a long common prefix.
"""

import math
from collections.abc import Iterator
from functools import partial
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadlake.llm.arrays import (
    FlatTexts,
    byte_gram_hashes,
    flatten,
    merge_intervals,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    sliding_extreme,
)
from quadlake.llm.corpus import (
    DOCUMENT_KEY,
    join_by_document_key,
    remove_spans,
    select_keyed_texts,
    stage_and_release,
    text_bytes,
    with_struct_fields,
)
from quadlake.llm.external import ExternalPriorityQueue, SpillConfig
from quadlake.llm.induced_sort import suffix_array
from quadlake.llm.seeds import (
    SHARD_BYTES,
    SeedOccurrences,
    Seeds,
    assign_shards,
    join_shared_seeds,
)
from quadlake.storage.scratch import CHECKPOINT_SETTING, interim, create_scratch_folder

SPILL_SETTING = "spark.quadlake.spillDir"

# These limits do not affect the result, only which shard sorts a window.
CROWDED_HOLDERS = 256
MAX_FRAGMENT_WINDOWS = 2048

_HASH_BATCH_SIZE = 1 << 15
_DIGEST_BYTES = 16
_NO_WINDOW = np.iinfo(np.int64).max


def _extract_window_seeds(docs: pa.RecordBatch, window: int) -> Seeds:
    """Return the start and window count of each run of consecutive windows with the same seed."""
    data, offsets = flatten(docs["text"])
    gram_size = math.ceil(window * 0.6)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = True
    starts = [np.zeros(0, np.int64)]
    keys = [np.zeros(0, np.uint64)]
    for pos in range(0, len(data) - window + 1, _HASH_BATCH_SIZE):
        hashes = byte_gram_hashes(
            data[pos : pos + _HASH_BATCH_SIZE + window - 1], gram_size
        )
        minima = sliding_extreme(np.minimum, hashes, window - gram_size + 1)
        run_starts = np.flatnonzero(
            run_start_mask(minima) | is_boundary[pos : pos + len(minima)]
        )
        starts.append(run_starts + pos)
        keys.append(mix64(minima[run_starts]))
    starts = np.concatenate(starts)
    keys = np.concatenate(keys)
    rows = np.searchsorted(offsets, starts, "right") - 1
    lengths = (
        np.minimum(np.append(starts[1:], len(data)), offsets[rows + 1] - window + 1)
        - starts
    )
    valid = np.flatnonzero(lengths > 0)
    return Seeds(
        keys[valid], rows[valid], (starts - offsets[rows])[valid], lengths[valid]
    )


def _extract_fragments(
    docs: pa.RecordBatch, seeds: Seeds, holders: SeedOccurrences, window: int
) -> pa.Table:
    partition_keys = np.where(
        holders.total > CROWDED_HOLDERS, seeds.key, holders.first_id
    )
    first_seeds, ends = merge_intervals(
        run_start_mask(seeds.row, partition_keys),
        seeds.position,
        seeds.position + seeds.length,
    )
    n_fragments = -((seeds.position[first_seeds] - ends) // MAX_FRAGMENT_WINDOWS)
    first_seeds = np.repeat(first_seeds, n_fragments)
    starts = seeds.position[first_seeds] + MAX_FRAGMENT_WINDOWS * concat_ranges(
        0, n_fragments
    )
    ends = (
        np.minimum(np.repeat(ends, n_fragments), starts + MAX_FRAGMENT_WINDOWS)
        + window
        - 1
    )
    rows, (data, offsets) = seeds.row[first_seeds], flatten(docs["text"])
    content = data.tobytes()
    spans = zip((offsets[rows] + starts).tolist(), (offsets[rows] + ends).tolist())
    fragments = pa.array([content[start:end] for start, end in spans], pa.binary())
    keys = {name: docs[name].take(rows) for name in DOCUMENT_KEY}
    return pa.table(
        keys
        | {"start": starts, "home": partition_keys[first_seeds], "fragment": fragments}
    )


def _propagate_min_ids(
    ids: np.ndarray, order: np.ndarray, lcp: np.ndarray, window: int, space: SpillConfig
) -> None:
    """Set each window's id, in place, to the minimum in its group of equal windows."""

    def update_ids(positions: np.ndarray, current_ids: np.ndarray, min_ids) -> None:
        ids[positions] = np.where(current_ids == _NO_WINDOW, current_ids, min_ids)

    running_min, group_start = _NO_WINDOW, 0
    for block in space.blocks(len(order)):
        current_ids, is_start = ids.take(order[block]), np.append(
            True, lcp[block] < window
        )
        starts = np.flatnonzero(is_start)
        min_ids = np.minimum.reduceat(np.append(running_min, current_ids), starts)
        update_ids(order[block], current_ids, min_ids[np.cumsum(is_start[1:])])
        if len(starts) > 1 or block.stop == len(order):
            # The group that began in an earlier block has ended, so its minimum id is now known.
            pending = order[group_start : block.start]
            for part in space.blocks(len(pending)):
                update_ids(pending[part], ids.take(pending[part]), min_ids[0])
            group_start = block.start + starts[-1] - 1
        running_min = min_ids[-1]


def _find_first_occurrences(
    batches: Iterator[pa.RecordBatch], window: int, space: SpillConfig
) -> Iterator[pa.RecordBatch]:
    """Yield each fragment span in a shard whose windows first occur in the same document."""
    text_queue = ExternalPriorityQueue(space)
    metadata_queue = ExternalPriorityQueue(space)
    size = 0
    for batch in batches:
        data, offsets = flatten(batch["fragment"])
        digests = np.frombuffer(
            flatten(batch["digest"]).data.tobytes(), np.int64
        ).reshape(-1, 2)
        metadata = np.stack(
            [np.diff(offsets), batch["first_id"].to_numpy(), *digests.T]
        )
        block_starts = np.flatnonzero(run_start_mask(offsets[:-1] // space.block))
        for first_row, part in zip(
            block_starts, np.split(metadata, block_starts[1:], axis=1)
        ):
            metadata_queue.append(size + int(offsets[first_row]), part)
        text_queue.append(size, data[None])
        size += len(data)
    text = space.zeros(size, np.uint8)
    ids = space.zeros(size, np.int64)
    output_queue = ExternalPriorityQueue(space)
    while text_queue:
        pos, (data,) = text_queue.pop()
        text[pos : pos + len(data)] = data
    order, lcp = suffix_array(text, space)
    while metadata_queue:
        pos, metadata = metadata_queue.pop()
        lengths, first_ids = metadata[:2]
        ids[pos : pos + lengths.sum()] = np.repeat(first_ids, lengths)
        # Exclude windows that would overlap the separator at the end of each fragment.
        ids[
            concat_ranges(
                pos + np.cumsum(lengths) - window, np.full(len(lengths), window)
            )
        ] = _NO_WINDOW
        output_queue.append(pos, metadata)
    _propagate_min_ids(ids, order, lcp, window, space)
    while output_queue:
        pos, metadata = output_queue.pop()
        offsets = lengths_to_offsets(metadata[0])
        yield _merge_window_runs(
            ids[pos : pos + offsets[-1]], offsets, metadata[2:].T, window
        )


def _merge_window_runs(
    ids: np.ndarray, offsets: np.ndarray, digests: np.ndarray, window: int
) -> pa.RecordBatch:
    """Convert runs of equal ``ids`` in consecutive fragments to the byte spans of their windows."""
    boundaries = np.flatnonzero(run_start_mask(ids))
    runs = np.flatnonzero(ids[boundaries] != _NO_WINDOW)
    rows = np.searchsorted(offsets, boundaries[runs], "right") - 1
    digest = FlatTexts(
        digests[rows].ravel().view(np.uint8), _DIGEST_BYTES * np.arange(len(rows) + 1)
    )
    return pa.record_batch(
        {
            "digest": digest.to_arrow(),
            "first_byte": boundaries[runs] - offsets[rows],
            "end_byte": boundaries[runs + 1] - offsets[rows] + window - 1,
            "earliest_id": ids[boundaries[runs]],
        }
    )


def _get_spill_dir(spark: SparkSession) -> str:
    if spill_dir := spark.conf.get(SPILL_SETTING, None):
        return spill_dir
    scratch_uri = urlsplit(create_scratch_folder(spark))
    if scratch_uri.scheme not in ("", "file"):
        raise RuntimeError(
            f"{CHECKPOINT_SETTING} is not mounted, so set {SPILL_SETTING}"
        )
    return scratch_uri.path


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = 50,
    shard_bytes: int = SHARD_BYTES,
    space: SpillConfig | None = None,
) -> DataFrame:
    """Remove every ``min_bytes`` substring that also occurs in a document with a smaller id.

    Adds ``kept``, the remaining bytes, and ``removed``, the maximal spans of removed bytes.
    ``kept`` is binary, since a span may end inside a character. Substrings are matched against the
    original input and never cross document boundaries.

    Each input row produces one output row. Null, empty and shorter texts are unchanged, and
    duplicates within one text or between rows with the same id are retained. A row with a null id
    is unordered, so it is unchanged and causes no removals elsewhere. Very long texts are processed
    in full, and other columns pass through unless their names collide with the added ones.

    Args:
        shard_bytes: the target shard size. A larger shard spills instead of using more memory.
        space: the spill configuration for sorting. Defaults to the shared checkpoint directory or,
            since tasks need a mounted path, to ``spark.quadlake.spillDir`` if that is set.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    space = space or SpillConfig(_get_spill_dir(docs.sparkSession))

    def sort_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _find_first_occurrences(batches, min_bytes, space)

    build_fragments = partial(
        join_shared_seeds,
        assign_shards(
            select_keyed_texts(docs, text_bytes()).filter("doc_id IS NOT NULL"),
            shard_bytes,
        ),
        partial(_extract_window_seeds, window=min_bytes),
        partial(_extract_fragments, window=min_bytes),
        "doc_id long, text_key long, start long, home long, fragment binary",
    )
    digest = f"unhex(left(sha2(fragment, 256), {2 * _DIGEST_BYTES})) AS digest"
    with interim(build_fragments) as extracted:
        fragments = stage_and_release(
            extracted.selectExpr("*", "length(fragment) AS size", digest)
        )
    # Induced sorting accesses the text randomly, which is fastest when it fits in the CPU cache.
    n_shards = math.ceil(
        2 * (fragments.agg(F.sum("size")).first()[0] or 1) / shard_bytes
    )
    first_occurrences = (
        fragments.groupBy("home", "digest", "fragment")
        .agg(F.min("doc_id").alias("first_id"))
        .selectExpr(
            f"pmod(xxhash64(home), {n_shards}) AS shard",
            "concat(fragment, X'FF') AS fragment",
            "digest",
            "first_id",
        )
        .groupBy("shard")
        .applyInArrow(
            sort_shard,
            "digest binary, first_byte long, end_byte long, earliest_id long",
        )
    )
    span = "struct(start + first_byte AS start, start + end_byte AS end)"
    spans = (
        fragments.join(first_occurrences, "digest")
        .filter("earliest_id < doc_id")
        .groupBy(*DOCUMENT_KEY)
        .agg(F.expr(f"collect_set({span}) AS removed"))
    )
    return with_struct_fields(
        join_by_document_key(docs, stage_and_release(spans)),
        remove_spans(F.col("removed")),
    )

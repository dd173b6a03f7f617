"""Join every seed in a corpus with the earliest document that contains it.

A seed is the hash of a short substring. A corpus has about one per dozen bytes, far too many for
one row each, so they are shuffled as packed arrays:

1. Documents are hash-partitioned into shards of a few megabytes. Each shard emits one entry (an
   *offer*) per distinct seed, so even a passage in a third of the corpus sends one entry per shard.
2. Offers are shuffled into hash buckets. A bucket responds only for seeds in multiple documents.
3. Each shard is reread and cogrouped with its responses, which identify a seed by its rank within
   the shard.

The result has one match per seed occurrence, never one per pair of documents.

The combined shuffle volume is several times the corpus size. Each step therefore processes its
shards or buckets in a few passes, and releases intermediate data before the next one begins.

When seeds are so dense that their offers would far exceed the corpus size, `mark_shared_seeds` runs
as a prefilter. It sends four bytes per seed and gets one bit back; only marked seeds are emitted.
"""

import math
from collections.abc import Callable
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quadlake.actions import union_all
from quadlake.llm.arrays import (
    flatten,
    argsort_hashes,
    rows_of,
    run_start_mask,
    iter_text_slices,
)
from quadlake.llm.corpus import DOCUMENT_KEY, stage_and_release
from quadlake.storage.scratch import interim

SHARD_BYTES = 4 << 20
# Each pass scans the whole input of its step, so a larger corpus gets larger passes, not more.
SHARDS_PER_PASS, MAX_PASSES = 64, 4

# Per-row overhead, which also bounds the size of a shard of empty texts.
_ROW_BYTES = 32
# A response has the fields of an offer except for the key, which is incompressible.
_RANK, _FIRST_ID, _FIRST_POSITION, _HOLDERS, _KEY = _OFFER = range(5)
_RESPONSE_FIELDS = _OFFER[:_KEY]
_MESSAGE_SCHEMA = "receiver long, sender long, entries binary"


class Seeds(NamedTuple):
    """Seed occurrences: a uniformly distributed 64-bit ``key`` and its location in a text."""

    key: np.ndarray
    row: np.ndarray
    position: np.ndarray
    length: np.ndarray


class SeedOccurrences(NamedTuple):
    """The first occurrence in the corpus and the document count of each seed in a `Seeds`."""

    first_id: np.ndarray
    first_position: np.ndarray
    total: np.ndarray


SeedFinder = Callable[[pa.RecordBatch], Seeds]


def _assign_buckets(keys: np.ndarray, count: int) -> np.ndarray:
    """Range-partition keys into ``count`` buckets, preserving key order."""
    return ((keys >> 32) + (1 << 31)) * count >> 32


def _build_messages(
    payloads: list[bytes], receivers: np.ndarray, sender: int
) -> pa.Table:
    return pa.table(
        {
            "receiver": receivers.astype(np.int64),
            "sender": np.full(len(receivers), sender),
            "entries": pa.array(payloads, pa.binary()),
        }
    )


def _pack(entries: np.ndarray, receivers: np.ndarray, sender: int) -> pa.Table:
    """Serialise entries into one row per receiver. ``receivers`` must be sorted.

    Bytes of equal significance are stored together so that the shuffle codec can compress them.
    """
    planes = np.ascontiguousarray(entries, "<i8").view(np.uint8)
    planes = planes.reshape(len(entries), len(receivers), 8).transpose(0, 2, 1)
    starts = np.flatnonzero(run_start_mask(receivers))
    payloads = [
        planes[..., a:b].tobytes() for a, b in pairwise([*starts, len(receivers)])
    ]
    return _build_messages(payloads, receivers[starts], sender)


def _unpack_entries(messages: pa.Table, fields: range) -> tuple[np.ndarray, np.ndarray]:
    """Deserialise rows written by `_pack` into entries and the sender of each entry."""
    parts = [
        np.frombuffer(payload.as_buffer(), np.uint8).reshape(len(fields), 8, -1)
        for payload in messages["entries"]
    ]
    planes = np.concatenate([np.zeros((len(fields), 8, 0), np.uint8), *parts], axis=2)
    entries = np.stack(list(planes.transpose(1, 0, 2)), axis=2).view("<i8")[..., 0]
    return entries, np.repeat(
        messages["sender"].to_numpy(), [part.shape[2] for part in parts]
    )


def _read_shard(
    shard: pa.Table, find_seeds: SeedFinder
) -> tuple[pa.RecordBatch, Seeds]:
    """Return a shard's deduplicated documents, sorted by id, and their seeds."""
    ids, text_keys = (shard[name].to_numpy() for name in DOCUMENT_KEY)
    order = np.lexsort((text_keys, ids))
    distinct_rows = order[run_start_mask(ids[order], text_keys[order])]
    (docs,) = shard.take(distinct_rows).combine_chunks().to_batches()
    seed_batches = []
    for offset, texts in iter_text_slices(docs["text"]):
        seeds = find_seeds(docs.slice(offset, len(texts)))
        seed_batches.append(
            seeds._replace(key=seeds.key.view(np.int64), row=seeds.row + offset)
        )
    return docs, Seeds(*map(np.concatenate, zip(*seed_batches)))


def _distinct_entries(ids: np.ndarray, seeds: Seeds) -> np.ndarray:
    """Aggregate seeds into one entry per key, sorted by key."""
    order = argsort_hashes(seeds.key)
    keys, rows = seeds.key[order], seeds.row[order]
    starts = np.flatnonzero(run_start_mask(keys))
    doc_counts = np.add.reduceat(run_start_mask(keys, rows), starts, dtype=np.int64)
    positions = seeds.position[order[starts]]
    return np.stack(
        [np.arange(len(starts)), ids[rows[starts]], positions, doc_counts, keys[starts]]
    )


def _resolve_shared_seeds(offers: pa.Table) -> pa.Table:
    """Send each shard the corpus-wide entry for each of its shared seeds."""
    entries, shards = _unpack_entries(offers, _OFFER)
    order = argsort_hashes(entries[_KEY])
    is_start = run_start_mask(entries[_KEY][order])
    shared = np.flatnonzero(
        ~(is_start & np.roll(is_start, -1)) | (entries[_HOLDERS][order] > 1)
    )
    ranks, ids, positions, doc_counts = entries[:_KEY].take(order[shared], axis=1)
    shards = shards[order[shared]]
    starts = np.flatnonzero(is_start[shared])
    groups = rows_of(np.append(starts, len(ranks)))
    first_ids = np.minimum.reduceat(ids, starts)[groups]
    positions[ids != first_ids] = np.iinfo(np.int64).max
    first_positions = np.minimum.reduceat(positions, starts)[groups]
    totals = np.add.reduceat(doc_counts, starts)[groups]
    responses = np.stack([ranks, first_ids, first_positions, totals])
    order = np.argsort(shards, kind="stable")
    return _pack(
        responses.take(order, axis=1), shards[order], offers["receiver"][0].as_py()
    )


class ShardedTexts(NamedTuple):
    """Texts with a ``shard`` column, and the total number of shards."""

    texts: DataFrame
    count: int


def assign_shards(texts: DataFrame, shard_bytes: int = SHARD_BYTES) -> ShardedTexts:
    """Hash-partition `select_keyed_texts` rows into shards of about ``shard_bytes``.

    Ids must be non-null. Duplicate rows go to the same shard, so the input is deduplicated first if
    they would make a shard too large.
    """
    size = F.max(F.octet_length("text").cast("long") + _ROW_BYTES).alias("size")
    doc_stats = texts.groupBy(*DOCUMENT_KEY).agg(size, F.count("*").alias("rows"))
    total_bytes, max_dup_bytes = doc_stats.selectExpr(
        "sum(size)", "max(size * (rows - 1))"
    ).first()
    count = math.ceil((total_bytes or 1) / shard_bytes)
    texts = texts.distinct() if (max_dup_bytes or 0) > shard_bytes else texts
    return ShardedTexts(
        texts.withColumn("shard", F.pmod(F.xxhash64(*DOCUMENT_KEY), F.lit(count))),
        count,
    )


def _mark_duplicate_fingerprints(offers: pa.Table) -> pa.Table:
    """Send each shard one bit per fingerprint: 1 if its low bit is set or it is a duplicate."""
    data, offsets = flatten(offers["entries"].combine_chunks())
    fingerprints = data.view("<u4")
    ranked = np.sort(
        (fingerprints >> 1).astype(np.int64) << 32 | np.arange(len(fingerprints))
    )
    is_start = run_start_mask(ranked >> 32)
    mask = (fingerprints & 1).astype(bool)
    mask[ranked[~(is_start & np.roll(is_start, -1))] & 0xFFFFFFFF] = True
    payloads = [
        np.packbits(mask[a:b]).tobytes()
        for a, b in pairwise(offsets // fingerprints.itemsize)
    ]
    return _build_messages(
        payloads, offers["sender"].to_numpy(), offers["receiver"][0].as_py()
    )


def mark_shared_seeds(dealt: ShardedTexts, find_seeds: SeedFinder) -> DataFrame:
    """Return one bit per distinct seed in each shard, unset only if it occurs once in the corpus.

    Seeds are compared by bucket and a 31-bit fingerprint. A collision only costs one extra offer.
    """
    shards, count = dealt

    def emit_fingerprints(shard: pa.Table) -> pa.Table:
        keys = np.sort(_read_shard(shard, find_seeds)[1].key)
        is_start = run_start_mask(keys)
        # The low bit flags seeds that are duplicated within the shard.
        fingerprints = (keys & ~1 | ~np.roll(is_start, -1))[is_start].astype("<u4")
        buckets = _assign_buckets(keys[is_start], count)
        starts = np.flatnonzero(run_start_mask(buckets))
        payloads = [
            fingerprints[a:b].tobytes() for a, b in pairwise([*starts, len(buckets)])
        ]
        return _build_messages(payloads, buckets[starts], shard["shard"][0].as_py())

    offers = shards.groupBy("shard").applyInArrow(emit_fingerprints, _MESSAGE_SCHEMA)
    return offers.groupBy("receiver").applyInArrow(
        _mark_duplicate_fingerprints, _MESSAGE_SCHEMA
    )


def _decode_shared_mask(buckets: np.ndarray, marks: pa.Table) -> np.ndarray:
    """Decode one shard's `mark_shared_seeds` bitmaps, given the buckets of its distinct seeds."""
    sizes = np.diff(np.flatnonzero(run_start_mask(buckets)), append=len(buckets))
    bits = [
        np.unpackbits(np.frombuffer(payload.as_buffer(), np.uint8), count=size)
        for payload, size in zip(marks.sort_by("sender")["entries"], sizes, strict=True)
    ]
    return np.concatenate([np.zeros(0, np.uint8), *bits]).view(bool)


class _Pass(NamedTuple):
    """One of ``total`` passes that together cover all shards or buckets."""

    number: int
    total: int

    def groups(self, df: DataFrame, column: str) -> GroupedData:
        return df.filter(F.col(column) % self.total == self.number).groupBy(column)


def _run_in_passes(count: int, step: Callable[[_Pass], DataFrame]) -> DataFrame:
    """Stage a step over ``count`` shards or buckets, with one pass's shuffles on disk at a time."""
    n_passes = min(math.ceil(count / SHARDS_PER_PASS), MAX_PASSES)
    return union_all(
        stage_and_release(step(_Pass(number, n_passes))) for number in range(n_passes)
    )


def join_shared_seeds(
    dealt: ShardedTexts,
    find_seeds: SeedFinder,
    use: Callable[[pa.RecordBatch, Seeds, SeedOccurrences], pa.Table],
    schema: StructType | str,
    needs_positions: bool = False,
    marks: DataFrame | None = None,
) -> DataFrame:
    """Call ``use`` on each shard of documents with the seeds that also occur in another document.

    The result is staged, and no intermediate data remains on disk.

    Args:
        find_seeds: returns a batch's seeds; those with equal keys are ordered by row and position.
        use: maps a shard's documents, shared seeds and their occurrences to rows of ``schema``.
        needs_positions: whether ``use`` reads the first positions, which are otherwise zero.
        marks: `mark_shared_seeds` output for the same shards and seeds. Does not affect the result.
    """
    shards, count = dealt

    def build_offers(shard: pa.Table, shard_marks: pa.Table | None) -> pa.Table:
        docs, seeds = _read_shard(shard, find_seeds)
        entries = _distinct_entries(docs["doc_id"].to_numpy(), seeds)
        entries[_FIRST_POSITION] *= needs_positions
        if shard_marks is not None:
            entries = entries.compress(
                _decode_shared_mask(_assign_buckets(entries[_KEY], count), shard_marks),
                axis=1,
            )
        return _pack(
            entries, _assign_buckets(entries[_KEY], count), shard["shard"][0].as_py()
        )

    def apply_responses(shard: pa.Table, shard_responses: pa.Table) -> pa.Table:
        docs, seeds = _read_shard(shard, find_seeds)
        entries, _ = _unpack_entries(shard_responses, _RESPONSE_FIELDS)
        index_by_rank = np.full(len(seeds.key), -1)
        index_by_rank[entries[_RANK]] = np.arange(entries.shape[1])
        order = argsort_hashes(seeds.key)
        entry_indices = np.empty_like(seeds.key)
        entry_indices[order] = index_by_rank[
            run_start_mask(seeds.key[order]).cumsum() - 1
        ]
        shared = np.flatnonzero(entry_indices >= 0)
        occurrences = SeedOccurrences(
            *entries[_FIRST_ID:].take(entry_indices[shared], axis=1)
        )
        return use(docs, Seeds(*(column[shared] for column in seeds)), occurrences)

    def emit_offers(pass_: _Pass) -> DataFrame:
        grouped = pass_.groups(shards, "shard")
        if marks is None:
            return grouped.applyInArrow(
                lambda shard: build_offers(shard, None), _MESSAGE_SCHEMA
            )
        return grouped.cogroup(pass_.groups(marks, "receiver")).applyInArrow(
            build_offers, _MESSAGE_SCHEMA
        )

    def resolve_offers(offers: DataFrame, pass_: _Pass) -> DataFrame:
        return pass_.groups(offers, "receiver").applyInArrow(
            _resolve_shared_seeds, _MESSAGE_SCHEMA
        )

    def compute_responses() -> DataFrame:
        with interim(partial(_run_in_passes, count, emit_offers)) as offers:
            return _run_in_passes(count, partial(resolve_offers, offers))

    def join_responses(responses: DataFrame, pass_: _Pass) -> DataFrame:
        cogrouped = pass_.groups(shards, "shard").cogroup(
            pass_.groups(responses, "receiver")
        )
        return cogrouped.applyInArrow(apply_responses, schema)

    with interim(compute_responses) as responses:
        return _run_in_passes(count, partial(join_responses, responses))

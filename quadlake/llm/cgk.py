"""An LSH index for finding fixed-size windows within a small edit distance of benchmark items.

Uses the CGK embedding of Chakraborty, Goldenberg and Koucký (2016). At each step, a random walk
emits the current symbol, and a hash bit of the step and symbol decides whether it advances. Two
walks misaligned by an edit resynchronize, so a small edit distance gives a small Hamming distance.
Sampling outputs is then a locality-sensitive hash, as in Zhang and Zhang, "EmbedJoin" (2017).

The number of walks is calibrated on copies of the items with the maximum allowed number of edits,
placed randomly, evenly spaced or in one cluster. Each placement must reach the target recall.
"""

from collections.abc import Iterator, Sequence
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from quadlake.llm.arrays import GOLDEN_RATIO_64, FlatTexts, flatten, concat_ranges

WINDOW_SIZES = (1, 2, 3, 4, 6, 8, 12, 16, 24, 32, 48, 64, 96, 128, 192, 256)
TABLES_PER_WALK = 8
MAX_WALKS = 256
# Recall trials per edit placement, capped by both count and total bytes.
TRIALS, TRIAL_BYTES = 300, 256 << 10

# Eight sampled bytes make one 64-bit signature.
_SAMPLES_PER_TABLE = 8
_WALK_BATCH_SIZE = 4
_EMBEDDED_BYTES = 8 << 20
# An index entry is a signature hash with the window ID packed into these low bits.
_WINDOW_MASK = np.uint64((1 << 26) - 1)


class WindowIndex(NamedTuple):
    """An LSH index over item windows of a single ``size``.

    Attributes:
        coins: per step and walk, the multiplier and addend of the hash that advances the walk.
        samples: per walk and table, the steps whose outputs form the signature.
        entries: per table, the sorted index entries.
        items, shifts: per window, its item ID and its start offset within that item.
        recall: the fraction of edited item copies found, for the worst-case edit placement.
    """

    size: int
    coins: np.ndarray
    samples: np.ndarray
    entries: np.ndarray
    items: np.ndarray
    shifts: np.ndarray
    recall: float


def window_stride(size: int) -> int:
    """Return the stride of document windows. Item windows start at every byte, so some align."""
    return max(1, size // 8)


def choose_window_size(item: bytes) -> int:
    """Return the largest window size that fits inside the item at any offset in a document."""
    return max(
        size for size in WINDOW_SIZES if size + window_stride(size) - 1 <= len(item)
    )


def window_starts(texts: FlatTexts, rows: np.ndarray, size: int) -> np.ndarray:
    """Return window start offsets for ``rows``. A text's last window may extend past its end."""
    stride = window_stride(size)
    counts = -(-np.maximum(np.diff(texts.offsets)[rows] - size, 0) // stride) + 1
    return np.repeat(texts.offsets[rows], counts) + stride * concat_ranges(0, counts)


def _iter_signatures(
    texts: FlatTexts, starts: np.ndarray, hash_params: np.ndarray, samples: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Split ``starts`` into batches and yield each batch with its per-table signatures."""
    n_steps, _, n_walks, _ = hash_params.shape
    batch_size = max(1, _EMBEDDED_BYTES // (n_steps * max(n_walks, 8)))
    for batch in np.split(starts, range(batch_size, len(starts), batch_size)):
        positions = batch[:, None] + np.arange(n_steps // 2)
        ends = texts.offsets[np.searchsorted(texts.offsets, batch, "right")]
        windows = np.zeros((len(batch), n_steps), np.uint8)
        windows[:, : n_steps // 2] = texts.data.take(positions, mode="clip") * (
            positions < ends[:, None]
        )
        pointers = np.tile(n_steps * np.arange(len(batch)), (n_walks, 1))
        embedded = np.empty((n_steps, n_walks, len(batch)), np.uint8)
        for symbols, (multipliers, addends) in zip(embedded, hash_params):
            windows.take(pointers, out=symbols, mode="clip")
            pointers += (symbols * multipliers + addends) >> 7
        sampled = [embedded[steps, np.arange(n_walks)[:, None]] for steps in samples]
        keys = (
            np.stack(sampled, axis=-1)
            .view(np.uint64)
            .reshape(n_walks * TABLES_PER_WALK, -1)
        )
        yield batch, (keys ^ keys >> 32) * GOLDEN_RATIO_64 & ~_WINDOW_MASK


def find_collisions(
    index: WindowIndex, texts: FlatTexts, starts: np.ndarray
) -> np.ndarray:
    """Return (start, item, shift) rows for windows sharing a signature with an indexed window."""
    collisions = [np.zeros(0, np.int64)]
    batches = (
        _iter_signatures(texts, starts, index.coins, index.samples)
        if starts.size
        else ()
    )
    for batch, signatures in batches:
        pairs = []
        for keys, entries in zip(signatures, index.entries):
            bucket_starts = entries.searchsorted(keys)
            hits = np.flatnonzero(
                entries.take(bucket_starts, mode="clip") & ~_WINDOW_MASK == keys
            )
            counts = (
                entries.searchsorted(keys[hits] | _WINDOW_MASK, "right")
                - bucket_starts[hits]
            )
            window_ids = (
                entries[concat_ranges(bucket_starts[hits], counts)] & _WINDOW_MASK
            ).view(np.int64)
            pairs.append(np.repeat(batch[hits], counts) * len(index.items) + window_ids)
        collisions.append(np.unique(np.concatenate(pairs)))
    hit_starts, window_ids = np.divmod(np.concatenate(collisions), len(index.items))
    return np.stack(
        [hit_starts, index.items[window_ids], index.shifts[window_ids]], axis=1
    )


def _random_positions(
    length: int, edits: int, random: np.random.Generator
) -> np.ndarray:
    return random.choice(length, edits, replace=False)


def _evenly_spaced_positions(
    length: int, edits: int, random: np.random.Generator
) -> np.ndarray:
    return ((np.arange(edits) + random.random()) * length / max(edits, 1)).astype(int)


def _clustered_positions(
    length: int, edits: int, random: np.random.Generator
) -> np.ndarray:
    return random.integers(length - 2 * edits + 1) + _random_positions(
        2 * edits, edits, random
    )


_EDIT_PLACEMENTS = (_random_positions, _evenly_spaced_positions, _clustered_positions)


def _generate_edited_copies(
    items: Sequence[bytes], size: int, edit_rate: float, random: np.random.Generator
) -> Iterator[bytes]:
    """Yield a maximally edited copy per placement and item, randomly offset within the stride."""
    for placement, item in product(_EDIT_PLACEMENTS, items):
        copy = bytearray(item)
        positions = placement(len(item), int(edit_rate * len(item)), random)
        edit_types, source_positions = random.integers(
            [[3], [len(item)]], size=(2, len(positions))
        ).tolist()
        for pos, edit_type, source_pos in zip(
            np.sort(positions)[::-1].tolist(), edit_types, source_positions
        ):
            n_deleted, n_inserted = ((0, 1), (1, 1), (1, 0))[edit_type]
            copy[pos : pos + n_deleted] = item[source_pos : source_pos + n_inserted]
        yield b"\x01" * random.integers(window_stride(size)) + copy


def build_index(
    items: Sequence[bytes], size: int, edit_rate: float, target_recall: float, seed: int
) -> WindowIndex:
    """Index the items of one window size, adding walks until recall reaches ``target_recall``."""
    random = np.random.default_rng([seed, size])
    item_ids = np.flatnonzero([choose_window_size(item) == size for item in items])
    texts = flatten(pa.array([items[item_id] for item_id in item_ids], pa.binary()))
    lengths = np.diff(texts.offsets)
    counts = lengths - size + 1
    shifts = concat_ranges(0, counts)
    # Index each additional window-sized segment of a long item as if it were a separate item.
    is_indexed = (shifts <= size) | (shifts % size < window_stride(size))
    windows = np.repeat(item_ids, counts)[is_indexed], shifts[is_indexed]
    # Much longer items therefore get several chances to match, so only short ones need trials.
    short_ids = random.permutation(item_ids[lengths <= 2 * lengths.min()])
    trial_ids = np.resize(short_ids, np.clip(TRIAL_BYTES // lengths.min(), 1, TRIALS))
    copies = _generate_edited_copies(
        [items[item_id] for item_id in trial_ids], size, edit_rate, random
    )
    trials, trial_ids = flatten(pa.array(copies, pa.binary())), np.tile(
        trial_ids, len(_EDIT_PLACEMENTS)
    )
    # Add a margin of two standard errors so that the target also holds for unseen copies.
    required_recall = min(
        1, target_recall + 2 * (target_recall * (1 - target_recall) / TRIALS) ** 0.5
    )
    found = np.zeros(len(trial_ids), bool)
    recall = 0.0
    subindexes = []
    while recall < required_recall:
        if len(subindexes) * _WALK_BATCH_SIZE >= MAX_WALKS:
            raise ValueError(
                f"{MAX_WALKS} walks find only {recall:.0%}; allow fewer edits"
            )
        hash_params = random.integers(
            256, size=(2 * size, 2, _WALK_BATCH_SIZE, 1), dtype=np.uint8
        )
        jitter = random.random((_SAMPLES_PER_TABLE, _WALK_BATCH_SIZE, TABLES_PER_WALK))
        samples = (
            (np.arange(_SAMPLES_PER_TABLE)[:, None, None] + jitter)
            * 2
            * size
            / _SAMPLES_PER_TABLE
        ).astype(int)
        batches = _iter_signatures(
            texts,
            concat_ranges(texts.offsets[:-1], counts)[is_indexed],
            hash_params,
            samples,
        )
        keys = np.concatenate([keys for _, keys in batches], axis=1)
        entries = np.sort(keys | np.arange(keys.shape[1], dtype=np.uint64), axis=1)
        subindexes.append(
            WindowIndex(size, hash_params, samples, entries, *windows, 0.0)
        )
        starts = window_starts(trials, np.flatnonzero(~found), size)
        hit_starts, hit_item_ids, _ = find_collisions(subindexes[-1], trials, starts).T
        rows = np.searchsorted(trials.offsets, hit_starts, "right") - 1
        found[rows[trial_ids[rows] == hit_item_ids]] = True
        recall = float(found.reshape(len(_EDIT_PLACEMENTS), -1).mean(axis=1).min())
    return subindexes[0]._replace(
        coins=np.concatenate([subindex.coins for subindex in subindexes], axis=2),
        samples=np.concatenate([subindex.samples for subindex in subindexes], axis=1),
        entries=np.concatenate([subindex.entries for subindex in subindexes]),
        recall=recall,
    )

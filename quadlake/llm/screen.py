"""Prefilter a corpus to regions that may contain a benchmark item, with no false negatives.

Each item is split into non-overlapping byte n-grams. An edit changes at most one n-gram and shifts
the later ones by at most one byte. By the pigeonhole principle, a copy with k edits at any positions
preserves all but at most k n-grams, and the item start positions they imply are within k bytes of
each other.
"""

from typing import NamedTuple

import numpy as np

from quadlake.llm.arrays import (
    FlatTexts,
    byte_gram_hashes,
    merge_intervals,
    concat_ranges,
    run_start_mask,
)

MAX_PIECE_BYTES = 8

_SLOTS_PER_PIECE, _MIN_SLOT_BITS = 8, 20
# Scan texts in chunks small enough for their hashes to fit in the CPU cache.
_CHUNK_BYTES = 1 << 16


class ScreenIndex(NamedTuple):
    """N-gram index of benchmark items. Uses about four bytes of memory per indexed byte.

    Attributes:
        lengths, edits, needed: Each item's byte length, maximum edit distance and required number
            of matching n-grams.
        tables: One tuple per n-gram width, holding the width, an occupancy mask of hash prefixes,
            and the sorted n-gram hashes with their item indices and offsets.
    """

    lengths: np.ndarray
    edits: np.ndarray
    needed: np.ndarray
    tables: list[tuple]


def _hash_to_slots(hashes: np.ndarray, occupied: np.ndarray) -> np.ndarray:
    return (hashes >> (65 - len(occupied).bit_length())).view(np.int64)


def build_screen_index(items: FlatTexts, edit_rate: float) -> ScreenIndex:
    """Build an n-gram index of non-empty items.

    Each item uses the largest width, up to `MAX_PIECE_BYTES`, that leaves two n-grams intact after
    the allowed edits, or one for very short items.
    """
    lengths, tables = np.diff(items.offsets), []
    max_edits = (edit_rate * lengths).astype(np.int64)
    widths = np.clip(lengths // (max_edits + 1 + (max_edits > 1)), 1, MAX_PIECE_BYTES)
    for width in np.unique(widths).tolist():
        item_indices = np.flatnonzero(widths == width).astype(np.int32)
        counts = lengths[item_indices] // width
        ngram_items = np.repeat(item_indices, counts)
        offsets = (width * concat_ranges(0, counts)).astype(np.int32)
        ngram_bytes = items.data[
            concat_ranges(items.offsets[item_indices], width * counts)
        ]
        hashes = byte_gram_hashes(ngram_bytes, width)[::width]
        slot_bits = max((_SLOTS_PER_PIECE * len(hashes)).bit_length(), _MIN_SLOT_BITS)
        occupied = np.zeros(1 << slot_bits, bool)
        order = np.argsort(hashes)
        occupied[_hash_to_slots(hashes, occupied)] = True
        tables.append(
            (width, occupied, hashes[order], ngram_items[order], offsets[order])
        )
    return ScreenIndex(lengths, max_edits, lengths // widths - max_edits, tables)


def _find_piece_matches(data: np.ndarray, table: tuple) -> np.ndarray:
    """Return the position, item index and offset within the item for each n-gram match."""
    width, occupied, hashes, items, offsets = table
    data_hashes = byte_gram_hashes(data, width)
    positions = np.flatnonzero(
        occupied.take(_hash_to_slots(data_hashes, occupied), mode="clip")
    )
    first_indices = hashes.searchsorted(data_hashes[positions])
    counts = hashes.searchsorted(data_hashes[positions], "right") - first_indices
    ngram_indices = concat_ranges(first_indices, counts)
    return np.stack(
        [np.repeat(positions, counts), items[ngram_indices], offsets[ngram_indices]]
    )


def _find_candidate_starts(
    index: ScreenIndex, texts: FlatTexts, start: int, end: int
) -> np.ndarray:
    """Return the item, row and position of each start implied by enough n-gram matches in a chunk."""
    matches = [
        _find_piece_matches(texts.data[start:end], table) for table in index.tables
    ]
    positions, items, offsets = np.concatenate(matches, axis=1)
    rows = texts.offsets.searchsorted(start + positions, "right") - 1
    candidates = np.stack([items, rows, start + positions - offsets])
    candidates = candidates[:, np.lexsort(candidates[::-1])]
    last_indices = np.arange(len(rows)) + index.needed[candidates[0]] - 1
    item_diff, row_diff, start_diff = (
        candidates.take(last_indices, axis=1, mode="clip") - candidates
    )
    has_enough_matches = (
        (item_diff == 0) & (row_diff == 0) & (start_diff <= index.edits[candidates[0]])
    )
    return candidates[:, has_enough_matches & (last_indices < len(rows))]


def find_candidate_regions(index: ScreenIndex, texts: FlatTexts) -> np.ndarray:
    """Return item, row, start and end arrays for regions that cover every approximate match.

    Start and end are byte offsets into ``texts.data``.
    """
    max_match_bytes = int((index.lengths + index.edits).max())
    step = max(_CHUNK_BYTES, 2 * max_match_bytes)
    chunk_starts = range(0, len(texts.data) + 1, step)
    candidates = np.concatenate(
        [
            _find_candidate_starts(index, texts, pos, pos + step + max_match_bytes)
            for pos in chunk_starts
        ],
        1,
    )
    items, rows, candidate_starts = candidates[:, np.lexsort(candidates[::-1])]
    starts = np.maximum(candidate_starts - index.edits[items], texts.offsets[rows])
    ends = np.minimum(
        candidate_starts + (index.lengths + index.edits)[items], texts.offsets[rows + 1]
    )
    first_indices, ends = merge_intervals(run_start_mask(items, rows), starts, ends)
    return np.stack(
        [items[first_indices], rows[first_indices], starts[first_indices], ends]
    )

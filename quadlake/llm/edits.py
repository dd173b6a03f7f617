"""Exact edit distances between sequences of hashable symbols."""

from collections import defaultdict
from collections.abc import Hashable, Iterator, Sequence


def _myers_last_row(
    pattern: Sequence[Hashable], text: Sequence[Hashable], anchored: bool
) -> Iterator:
    """Yield the last row of the edit distance matrix using Myers' bit-vector algorithm (1999)."""
    symbol_masks = defaultdict(int)
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << position
    distance = length = len(pattern)
    full_mask = (1 << length) - 1
    vert_pos, vert_neg = full_mask, 0
    yield distance
    for symbol in text:
        match_mask = symbol_masks.get(symbol, 0) | vert_neg
        diag_zero = (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask
        horiz_pos = (vert_neg | ~(diag_zero | vert_pos) & full_mask) << 1 | anchored
        horiz_neg = (vert_pos & diag_zero) << 1
        distance += (horiz_pos >> length) - (horiz_neg >> length)
        vert_pos = (horiz_neg | ~(diag_zero | horiz_pos)) & full_mask
        vert_neg = horiz_pos & diag_zero & full_mask
        yield distance


def edit_distance(left: Sequence[Hashable], right: Sequence[Hashable]) -> int:
    """Return the Levenshtein distance between two sequences."""
    *_, distance = _myers_last_row(left, right, anchored=True)
    return distance


def substring_distance(pattern: bytes, text: bytes) -> int:
    """Return the minimum `edit_distance` between ``pattern`` and any substring of ``text``."""
    return 0 if pattern in text else min(_myers_last_row(pattern, text, anchored=False))

"""Collinear chaining and alignment of the matches between two sequences of words."""

from bisect import bisect_right
from collections.abc import Iterator, Sequence
from functools import cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from quadlake.llm.arrays import lengths_to_offsets
from quadlake.llm.edits import edit_distance

# Stop extending an alignment once its score falls this many edits below the best so far.
_X_DROP = 6
_NO_CHAIN = (float("-inf"), -1)
# The edit distance lower bound counts this many most frequent words separately and pools the rest.
_COUNTED_WORDS = 3


class Anchor(NamedTuple):
    """A match of ``length`` words at ``start`` in the text and ``source_start`` in the source."""

    start: int
    source_start: int
    length: int


class Alignment(NamedTuple):
    """A word span of the text aligned to a span of the source at a cost of ``edits`` edits."""

    start: int
    end: int
    source_start: int
    source_end: int
    edits: int


class _MaxFenwickTree:
    """A 1-indexed Fenwick tree for prefix maximum queries."""

    def __init__(self, size: int):
        self._nodes = [_NO_CHAIN] * (size + 1)

    def offer(self, index: int, value: tuple) -> None:
        # Each node on the update path covers the previous one, so stop at the first unchanged node.
        while index < len(self._nodes) and self._nodes[index] < value:
            self._nodes[index] = value
            index += index & -index

    def up_to(self, index: int) -> tuple:
        best = _NO_CHAIN
        while index:
            best = max(best, self._nodes[index])
            index -= index & -index
        return best


def find_maximal_matches(
    ngrams: np.ndarray, source_ngrams: np.ndarray, width: int
) -> np.ndarray:
    """Find all maximal exact matches of two short texts, given their n-grams of ``width`` words.

    Each row has the fields of an `Anchor`. Starts and ends alternate on each diagonal, so matches
    do not need to be scanned word by word.
    """
    equal = np.zeros((len(ngrams) + 2, len(source_ngrams) + 2), bool)
    equal[1:-1, 1:-1] = ngrams[:, None] == source_ngrams
    cells, step = equal.ravel(), equal.shape[1] + 1
    x, y = divmod(np.flatnonzero(cells[step:] != cells[:-step]), equal.shape[1])
    starts, ends = np.argsort(y - x, kind="stable").reshape(-1, 2).T
    return np.array([x[starts], y[starts], x[ends] - x[starts] + width - 1]).T


def chain_anchors(
    anchors: Sequence[Anchor], gap_cost: float, overlap: int = 0
) -> list[list]:
    """Partition anchors into collinear chains, highest-scoring chain first.

    A chain's score is its total anchor length minus ``gap_cost`` per word skipped in either text.
    That cost separates into one term per anchor, so a sweep along the text finds each anchor's best
    predecessor as a prefix maximum over source positions, in O(n log n) overall. An anchor's
    last ``overlap`` words count as skipped, and so may be shared with the next anchor.
    """
    ends = [(x + length - overlap, y + length - overlap) for x, y, length in anchors]
    source_ends = sorted({y for _, y in ends})
    events = [(end, False, i) for i, (end, _) in enumerate(ends)]
    events += [(anchor.start, True, i) for i, anchor in enumerate(anchors)]
    tree = _MaxFenwickTree(len(source_ends))
    scores = {}
    predecessors = {}
    for _, is_start, i in sorted(events):
        if is_start:
            x, y, length = anchors[i]
            best, predecessor = tree.up_to(bisect_right(source_ends, y))
            prefix_score = best - gap_cost * (x + y)
            scores[i] = length + max(prefix_score, 0)
            predecessors[i] = predecessor if prefix_score > 0 else None
        else:
            value = scores[i] + gap_cost * sum(ends[i]), i
            tree.offer(bisect_right(source_ends, ends[i][1]), value)
    chains = []
    for i in sorted(scores, key=scores.get, reverse=True):
        chain = []
        while i in predecessors:
            chain.append(anchors[i])
            i = predecessors.pop(i)
        if chain:
            chains.append(chain[::-1])
    return chains


def _extend_alignment(
    words: Sequence, source: Sequence, edit_rate: float
) -> tuple[int, int, int]:
    """Return the best prefix alignment within ``edit_rate`` as (length, source length, edits).

    Tracks the furthest-reaching point on every diagonal for each edit count.
    """
    best = (0, 0, 0)
    best_score = 0.0
    frontier = {0: 0}
    edits = 0
    while frontier:
        next_frontier: dict[int, int] = {}
        for diagonal, x in frontier.items():
            limit = min(len(words), len(source) - diagonal)
            while x < limit and words[x] == source[x + diagonal]:
                x += 1
            score = edit_rate * x - edits
            if x > limit or score < best_score - _X_DROP:
                continue
            if score >= best_score:
                best, best_score = (x, x + diagonal, edits), score
            for shift, step in ((-1, 1), (0, 1), (1, 0)):
                next_frontier[diagonal + shift] = max(
                    next_frontier.get(diagonal + shift, 0), x + step
                )
        frontier, edits = next_frontier, edits + 1
    return best


def _verify_anchors(
    chain: Sequence[Anchor], words: Sequence, source: Sequence
) -> list[Alignment]:
    """Trim overlaps between consecutive anchors and keep those whose words match exactly."""
    blocks: list[Alignment] = []
    for x, y, length in chain:
        skip = max(0, blocks[-1].end - x, blocks[-1].source_end - y) if blocks else 0
        if (
            skip < length
            and words[x + skip : x + length] == source[y + skip : y + length]
        ):
            blocks.append(Alignment(x + skip, x + length, y + skip, y + length, 0))
    return blocks


def _gap_edits(
    blocks: Sequence[Alignment], words: Sequence, source: Sequence
) -> list[int]:
    return [
        edit_distance(words[a.end : b.start], source[a.source_end : b.source_start])
        for a, b in pairwise(blocks)
    ]


def align_chain(
    chain: Sequence[Anchor],
    words: Sequence,
    source: Sequence,
    edit_rate: float,
    reach: int,
) -> Iterator[Alignment]:
    """Align a chain's gaps exactly, and extend both ends by at most ``reach`` words.

    A chain that needs more than ``edit_rate`` edits per word is split at its highest-cost gap.
    """
    blocks = _verify_anchors(chain, words, source)
    gap_edits = _gap_edits(blocks, words, source)
    pending = [(0, len(blocks) - 1)] if blocks else []
    while pending:
        first, last = pending.pop()
        (x, _, y, _, _), (_, x_end, _, y_end, _) = blocks[first], blocks[last]
        left_context = (
            words[max(0, x - reach) : x][::-1],
            source[max(0, y - reach) : y][::-1],
        )
        left = _extend_alignment(*left_context, edit_rate)
        right = _extend_alignment(
            words[x_end : x_end + reach], source[y_end : y_end + reach], edit_rate
        )
        edits = sum(gap_edits[first:last]) + left[2] + right[2]
        alignment = Alignment(
            x - left[0], x_end + right[0], y - left[1], y_end + right[1], edits
        )
        if first == last or edits <= edit_rate * (alignment.end - alignment.start):
            yield alignment
        else:
            split = max(
                range(first, last),
                key=lambda i: (gap_edits[i], min(i - first, last - i)),
            )
            pending += [(split + 1, last), (first, split)]


def _lcs_bit_vectors(words: Sequence, source: Sequence) -> list[int]:
    """Return a bit vector per prefix of ``words``, marking source words that add no LCS length."""
    match_masks: dict = {}
    for i, word in enumerate(source):
        match_masks[word] = match_masks.get(word, 0) | 1 << i
    rows = [bits := -1]
    for word in words:
        matches = bits & match_masks.get(word, 0)
        rows.append(bits := (bits + matches) | (bits - matches))
    return rows


def _edit_lower_bounds(
    boxes: np.ndarray, words: np.ndarray, source: np.ndarray
) -> np.ndarray:
    """Compute a lower bound on each box's edit distance from word counts, ignoring word order."""
    equal = words[:, None] == source
    distinct, counts = np.unique(words, return_counts=True)
    top_words = distinct[counts.argsort()[-_COUNTED_WORDS:], None]

    def count_words(
        text: np.ndarray, is_shared: np.ndarray, starts, ends
    ) -> np.ndarray:
        indicators = np.zeros((len(top_words) + 1, len(text) + 1), bool)
        indicators[:-1, 1:] = top_words == text
        indicators[-1, 1:] = is_shared & ~indicators[:, 1:].any(axis=0)
        prefix_sums = indicators.cumsum(axis=1, dtype=np.int32)
        return prefix_sums.take(ends, axis=1) - prefix_sums.take(starts, axis=1)

    x, x_end, y, y_end = boxes
    text_counts = count_words(words, equal.any(1), x, x_end)
    source_counts = count_words(source, equal.any(0), y, y_end)
    return np.maximum(x_end - x, y_end - y) - np.minimum(
        text_counts, source_counts
    ).sum(axis=0)


def find_candidate_boxes(
    start_anchors: np.ndarray,
    end_anchors: np.ndarray,
    words: np.ndarray,
    source: np.ndarray,
    edit_rate: float,
    min_words: int,
    uncovered: np.ndarray,
) -> np.ndarray:
    """Find spans from a start anchor to an end anchor that could align within ``edit_rate``.

    A *box* is a column with the first four fields of an `Alignment`. Each contains at least one
    ``uncovered`` word. Boxes are sorted by their edit distance lower bound, ascending.
    """
    prefix_sums = lengths_to_offsets(uncovered)
    (x, y), (x_end, y_end) = (
        start_anchors.T[:2, :, None],
        end_anchors.T[:2] + end_anchors.T[2],
    )
    length = x_end - x
    is_candidate = (
        (length >= min_words) & (prefix_sums[x_end] > prefix_sums[x]) & (y_end > y)
    )
    start_idx, end_idx = np.nonzero(
        is_candidate & (abs(length - (y_end - y)) <= edit_rate * length)
    )
    boxes = np.array([x[start_idx, 0], x_end[end_idx], y[start_idx, 0], y_end[end_idx]])
    if not boxes.size:
        return boxes
    lower_bounds = _edit_lower_bounds(boxes, words, source)
    feasible = np.flatnonzero(lower_bounds <= edit_rate * length[start_idx, end_idx])
    return boxes[:, feasible[lower_bounds[feasible].argsort(kind="stable")]]


def _chained_edits(
    box: list, anchors: np.ndarray, words: list, source: list, gap_cost
) -> int:
    """Count the edits along the best anchor chain on the diagonals between a box's corners."""
    x, x_end, y, y_end = box
    diagonals, (low, high) = anchors[:, 1] - anchors[:, 0], sorted(
        (y - x, y_end - x_end)
    )
    clipped_anchors = []
    for u, v, length in anchors[(low <= diagonals) & (diagonals <= high)].tolist():
        if (skip := max(x - u, y - v, 0)) < (stop := min(x_end - u, y_end - v, length)):
            clipped_anchors.append(Anchor(u + skip, v + skip, stop - skip))
    blocks = _verify_anchors(chain_anchors(clipped_anchors, gap_cost)[0], words, source)
    blocks = [
        Alignment(x, x, y, y, 0),
        *blocks,
        Alignment(x_end, x_end, y_end, y_end, 0),
    ]
    return sum(_gap_edits(blocks, words, source))


def align_boxes(
    boxes: np.ndarray,
    anchors: np.ndarray,
    words: list,
    source: list,
    edit_rate: float,
    gap_cost: float,
    uncovered: np.ndarray,
) -> Iterator[Alignment]:
    """Greedily yield alignments covering every ``uncovered`` word in a box within ``edit_rate``.

    The box with the most uncovered words is tried first, and each alignment clears its span of
    ``uncovered`` in place. A box is aligned along its best chain, falling back to the exact edit
    distance only if that exceeds the edit budget. The first box usually succeeds; after a failure,
    subsequent boxes are prefiltered with a lower bound.
    """
    get_lcs_vectors = cache(lambda x, y: _lcs_bit_vectors(words[x:], source[y:]))

    def passes_lcs_bound(x: int, x_end: int, y: int, y_end: int) -> bool:
        n_unmatched = (
            get_lcs_vectors(x, y)[x_end - x] % (1 << (y_end - y))
        ).bit_count()
        return n_unmatched + max(x_end - x - y_end + y, 0) <= edit_rate * (x_end - x)

    def align(x: int, x_end: int, y: int, y_end: int) -> Alignment | None:
        max_edits = edit_rate * (x_end - x)
        edits = _chained_edits([x, x_end, y, y_end], anchors, words, source, gap_cost)
        if edits > max_edits:
            edits = edit_distance(words[x:x_end], source[y:y_end])
        return Alignment(x, x_end, y, y_end, edits) if edits <= max_edits else None

    while boxes.size:
        prefix_sums = lengths_to_offsets(uncovered)
        gains = prefix_sums[boxes[1]] - prefix_sums[boxes[0]]
        boxes = boxes[:, np.argsort(-gains, kind="stable")[: np.count_nonzero(gains)]]
        alignment, is_first = None, True
        while boxes.size and not alignment:
            box, boxes = boxes[:, 0].tolist(), boxes[:, 1:]
            alignment = align(*box) if is_first or passes_lcs_bound(*box) else None
            is_first = False
        if alignment:
            uncovered[alignment.start : alignment.end] = False
            yield alignment

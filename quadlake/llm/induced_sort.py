"""Build a shard's suffix and longest common prefix (LCP) arrays by external-memory induced sorting.

The method follows Bingmann, Fischer and Osipov, "Inducing Suffix and LCP Arrays in External Memory"
(2013). A suffix is S-type (`_RISING`) if it is smaller than the next one and L-type (`_FALLING`)
otherwise. A leftmost S-type (LMS) suffix, or "valley", is an S-type suffix after an L-type one.
Given the sorted LMS suffixes, an ascending pass over a priority queue sorts the L-type suffixes,
and a descending pass sorts the S-type ones. LMS suffixes are sorted by assigning lexicographic
names to the LMS substrings and recursively sorting the suffixes of that reduced text.

Each queue tuple is (position, reference, lcp): the suffixes at ``position`` and ``reference`` share
a prefix of ``lcp`` symbols. Inducing decrements both positions and increments the LCP. If the
reference is still the suffix's neighbour when it is dequeued, the stored LCP is reused; otherwise
it is recomputed from the text.

Only a few blocks and the queue's buffer are held in memory. Texts and results are memory-mapped.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow.compute as pc

from quadlake.llm.arrays import (
    FlatTexts,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
)
from quadlake.llm.external import ExternalPriorityQueue, SpillConfig

_FALLING, _RISING, _OUTSIDE = range(3)
_STEP_BACK = np.array([[-1], [-1], [1]])
_NO_SUFFIX = -1
# Number of padding symbols after a text, which also caps the read width of a comparison step.
_PADDING = 1024
# Bit width of each of the three integers packed into a sort key.
_BITS = 21


def suffix_array(data: np.ndarray, space: SpillConfig) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and each suffix's LCP with its predecessor, in bytes.

    The LCP array has an extra trailing zero, so reversing both arrays describes descending order.
    """
    if space.block >= 1 << (_BITS - 1):
        raise ValueError(f"A block must have fewer than {1 << (_BITS - 1)} elements")
    text = space.zeros(len(data) + _PADDING, np.uint8)
    text[: len(data)] = data
    return _RecursionLevel(text, np.arange(257), space).sort()


def _rank_chains(keys: np.ndarray, inducers: np.ndarray) -> np.ndarray:
    """Rank elements by key and then by the rank of their inducer, using pointer doubling."""
    ranks = np.zeros(len(keys), np.int64)
    tied = np.arange(len(keys))
    while tied.size:
        keys = np.sort(keys << _BITS | tied)
        tied = keys & ((1 << _BITS) - 1)
        run_starts = run_start_mask(keys >> _BITS)
        old_ranks = ranks[tied]
        idx = np.arange(len(tied))
        deltas = np.maximum.accumulate(idx * run_starts) - np.maximum.accumulate(
            idx * run_start_mask(old_ranks)
        )
        ranks[tied] = old_ranks + deltas
        run_starts[:-1] &= run_starts[1:]
        tied = tied[np.flatnonzero(~run_starts)]
        parents = inducers[tied]
        keys = ranks[tied] << _BITS | ranks[parents]
        inducers[tied] = inducers[parents]
    return ranks


class _RecursionLevel:
    """Suffix sorter for the text at one recursion level.

    ``bounds`` partitions the alphabet into buckets that determine queue priority. A bucket holds
    either one symbol, whose suffixes stream through the queue, or several that fit in one block.
    """

    def __init__(self, padded_text: np.ndarray, bounds: np.ndarray, space: SpillConfig):
        self.text = padded_text
        self.bounds = bounds
        self.space = space
        self.size = len(padded_text) - _PADDING
        self.index_type = np.int32 if len(padded_text) < 1 << 31 else np.int64
        self.slopes = self._find_slopes()

    def sort(self) -> tuple[np.ndarray, np.ndarray]:
        if not self.size:
            return self._reversed([])
        lms = self._find_valleys()
        names = self.space.zeros(len(lms) - 1 + _PADDING, self.index_type)
        fits_in_memory = 8 * self.size <= self.space.memory_bytes
        splits = (self._name_by_sorting if fits_in_memory else self._name_by_inducing)(
            lms, names
        )
        bounds = np.unique([0, *splits, *(split + 1 for split in splits)]).astype(
            self.index_type
        )
        reduced = _RecursionLevel(names, bounds, self.space)
        return self._induce(self._valley_tuples(lms, *reduced.sort()), fields=3)

    def _find_slopes(self) -> np.ndarray:
        suffix_types = self.space.zeros(self.size + 1, np.uint8)
        suffix_types[-1] = _OUTSIDE
        for block in reversed(list(self.space.blocks(self.size - 1))):
            symbols = self.text[block]
            next_symbols = self.text[block.start + 1 : block.stop + 1]
            differs = symbols != next_symbols
            # A run of equal symbols inherits the suffix type of its last position.
            run_types = np.append(
                (symbols < next_symbols)[differs], suffix_types[block.stop]
            )
            suffix_types[block] = run_types[np.cumsum(differs) - differs]
        return suffix_types

    def _find_valleys(self) -> np.ndarray:
        """Return the LMS positions, followed by the text length as a sentinel."""
        lms = self.space.zeros(self.size // 2 + 1, self.index_type)
        count = 0
        for block in self.space.blocks(self.size - 1):
            starts = (
                np.flatnonzero(self.slopes[1:][block] > self.slopes[block])
                + block.start
                + 1
            )
            lms[count : count + len(starts)] = starts
            count += len(starts)
        lms[count] = self.size
        return lms[: count + 1]

    def _name_by_sorting(self, lms: np.ndarray, names: np.ndarray) -> list[int]:
        """Fill ``names`` with the rank of each LMS substring, sorting in memory.

        Returns the first name in each block of sorted substrings, followed by the last name.
        """
        lengths = np.diff(lms) + 1
        # An LMS substring sorts after any it is a prefix of, so sort the complements in reverse.
        # Two padding symbols make the last substring sort before any other that starts with it.
        lengths[-1:] += 1
        symbols = ~self.text.take(concat_ranges(lms[:-1], lengths))
        key_bytes = symbols.astype(symbols.dtype.newbyteorder(">")).view(np.uint8)
        encoded = (
            FlatTexts(key_bytes, lengths_to_offsets(lengths) * symbols.itemsize)
            .to_arrow()
            .dictionary_encode()
        )
        ranks = len(encoded.dictionary) - pc.rank(encoded.dictionary).to_numpy().view(
            np.int64
        )
        names[: len(encoded)] = ranks.take(encoded.indices.to_numpy())
        offsets = [*range(0, len(encoded), self.space.block), len(encoded) - 1]
        return (
            np.bincount(names[: len(encoded)])
            .cumsum()
            .searchsorted(offsets, "right")
            .tolist()
        )

    def _name_by_inducing(self, lms: np.ndarray, names: np.ndarray) -> list[int]:
        """Like `_name_by_sorting`, for LMS substrings that do not fit in memory."""
        count = len(lms) - 1
        lms_ids = self.space.zeros(self.size, self.index_type)
        for block in self.space.blocks(count):
            lms_ids[lms[block]] = np.arange(block.start, block.stop) + 1
        unsorted = (
            lms[None, block].astype(np.int64) for block in self.space.blocks(count)
        )
        order, _ = self._induce(unsorted, fields=1)
        splits, n_seen, name, previous = [], 0, -1, (0, 0)
        for block in self.space.blocks(self.size):
            ids = lms_ids.take(order[block])
            if not (ids := ids[np.flatnonzero(ids)] - 1).size:
                continue
            starts = np.append(previous[0], lms.take(ids))
            lengths = np.append(previous[1], lms[1:].take(ids) - starts[1:] + 1)
            limits = np.where(lengths[1:] == lengths[:-1], lengths[1:], 0)
            ranks = name + np.cumsum(
                self._compare(starts[1:], starts[:-1], limits) < lengths[1:]
            )
            names[ids] = ranks
            splits += ranks[-n_seen % self.space.block :: self.space.block].tolist()
            n_seen = n_seen + len(ids)
            name = int(ranks[-1])
            previous = (starts[-1], lengths[-1])
        return [*splits, max(name, 0)]

    def _valley_tuples(
        self, lms: np.ndarray, order: np.ndarray, lcp: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Map the reduced text's suffix and LCP arrays to LMS tuples at this level."""
        for ids, refs, reduced_lcp in self._tuples(order, lcp):
            positions = lms.take(ids)
            prefix_ends = lms.take(ids + reduced_lcp)
            extra_lcp = self._compare(
                prefix_ends, lms.take(refs + reduced_lcp), self.size
            )
            total_lcp = prefix_ends - positions + extra_lcp
            yield np.stack([positions, lms.take(refs), total_lcp], dtype=np.int64)

    def _tuples(self, order: np.ndarray, lcp: np.ndarray) -> Iterator[np.ndarray]:
        for block in self.space.blocks(len(order)):
            previous = order[block.start - 1] if block.start else _NO_SUFFIX
            refs = np.append(previous, order[block][:-1])
            yield np.stack([order[block], refs, lcp[block]], dtype=np.int64)

    def _reversed(self, blocks: Iterable[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Materialize one pass and return its positions and LCP values in reverse order."""
        order = self.space.zeros(self.size, self.index_type)
        lcp = self.space.zeros(self.size + 1, self.index_type)
        count = 0
        for tuples in blocks:
            dest = slice(count, count := count + tuples.shape[1])
            order[dest] = tuples[0]
            if len(tuples) > 1:
                lcp[dest] = tuples[2]
        return order[:count][::-1], lcp[: count + 1][::-1]

    def _induce(
        self, lms_tuples: Iterable[np.ndarray], fields: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Induce the order of all suffixes from the LMS order. ``fields=1`` skips LCP values."""
        l_pass = self._reversed(self._sweep(lms_tuples, _FALLING, fields))
        l_tuples = (
            tuples[:fields].take(
                np.flatnonzero(self.slopes.take(tuples[0]) == _FALLING), axis=1
            )
            for tuples in self._tuples(*l_pass)
        )
        del l_pass
        return self._reversed(self._sweep(l_tuples, _RISING, fields))

    def _sweep(
        self, seeds: Iterable[np.ndarray], suffix_type: int, fields: int
    ) -> Iterator[np.ndarray]:
        """Yield the ``seeds`` merged with all the suffixes of ``suffix_type`` that they induce."""
        queue = ExternalPriorityQueue(self.space)
        n_buckets = len(self.bounds) - 1
        scan_order = (
            np.arange(n_buckets)
            if suffix_type == _FALLING
            else np.arange(n_buckets)[::-1]
        )
        induced_priority = (2 * scan_order).astype(np.min_scalar_type(2 * n_buckets))
        # In a single-symbol bucket, induced suffixes come before the seeds.
        seed_priority = induced_priority + (np.diff(self.bounds) == 1)
        if suffix_type == _FALLING:
            last = np.array([[self.size - 1], [self.size], [0]])[:fields]
            queue.push(induced_priority[self._ranges(last[0])], last)
        for tuples in seeds:
            queue.push(seed_priority.take(self._ranges(tuples[0])), tuples)
        previous = _NO_SUFFIX
        while queue:
            priority, tuples = queue.pop()
            low, high = self.bounds[scan_order[priority // 2] :][:2].tolist()
            if high - low > 1:
                tuples, inducing = self._induce_within(
                    tuples, suffix_type, low, high, previous
                )
            else:
                inducing = np.flatnonzero(
                    self.slopes.take(tuples[0] - 1) == suffix_type
                )
                if fields > 1:
                    same_symbol = np.ones(tuples.shape[1], bool)
                    same_symbol[0] = (
                        previous != _NO_SUFFIX and self.text[previous] == low
                    )
                    self._settle(
                        tuples, np.append(previous, tuples[0, :-1]), same_symbol
                    )
            yield tuples
            previous = tuples[0, -1]
            induced = tuples.take(inducing, axis=1)
            induced += _STEP_BACK[:fields]
            queue.push(induced_priority.take(self._ranges(induced[0])), induced)

    def _ranges(self, positions: np.ndarray) -> np.ndarray:
        symbols = self.text.take(positions)
        return (
            symbols
            if symbols.itemsize == 1
            else self.bounds[1:].searchsorted(symbols, "right")
        )

    def _induce_within(
        self, queued: np.ndarray, suffix_type: int, low: int, high: int, previous: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sort a multi-symbol bucket, including the suffixes induced within that bucket.

        Also returns the indices of the sorted tuples that induce a suffix in a later bucket.
        """
        layers = [queued[0]]
        inducing = []
        cross_bucket = []
        while layers[-1].size:
            preceding = layers[-1] - 1
            symbols = self.text.take(preceding)
            induces = self.slopes.take(preceding) == suffix_type
            in_bucket = (symbols >= low) & (symbols < high)
            inducing.append(np.flatnonzero(induces & in_bucket))
            cross_bucket.append(induces & ~in_bucket)
            layers.append(preceding[inducing[-1]])
        positions = np.concatenate(layers)
        offsets = lengths_to_offsets([len(layer) for layer in layers])
        count = queued.shape[1]
        queue_order = np.arange(count)
        tie_breaker = np.full(len(positions), count)
        tie_breaker[:count] = queue_order + (count + 1) * (
            self.slopes.take(queued[0]) != suffix_type
        )
        symbols = self.text.take(positions).astype(np.int64)
        symbols = symbols - low if suffix_type == _FALLING else high - symbols
        inducers = np.concatenate(
            [queue_order, *(offset + rows for offset, rows in zip(offsets, inducing))]
        )
        ranks = _rank_chains(symbols << _BITS | tie_breaker, inducers)
        order = np.empty_like(positions)
        order[ranks] = np.arange(len(positions))
        ordered = np.empty((len(queued), len(positions)), np.int64)
        ordered[0] = positions[order]
        if len(queued) > 1:
            ordered[1], same_symbol = np.append(
                previous, ordered[0, :-1]
            ), ~run_start_mask(symbols[order])
            tuples = queued
            for layer_ranks, rows in zip(np.split(ranks, offsets[1:-2]), inducing):
                self._settle(
                    tuples, ordered[1][layer_ranks], same_symbol.take(layer_ranks)
                )
                ordered[2][layer_ranks] = tuples[2]
                tuples = tuples.take(rows, axis=1) + _STEP_BACK
        return ordered, np.flatnonzero(np.concatenate(cross_bucket).take(order))

    def _settle(
        self, tuples: np.ndarray, neighbours: np.ndarray, same_symbol: np.ndarray
    ) -> None:
        """Set each tuple's reference to its neighbour in place, recomputing only stale LCP values.

        ``same_symbol`` marks the suffixes that start with the same symbol as their neighbour.
        """
        positions, refs, lcp = tuples
        lcp *= same_symbol
        stale = np.flatnonzero(same_symbol & (refs != neighbours))
        lcp[stale] = self._compare(positions[stale], neighbours[stale], self.size)
        refs[:] = neighbours

    def _compare(self, left: np.ndarray, right: np.ndarray, limits) -> np.ndarray:
        """Compute the LCP of each suffix pair, capped at ``limits``, reading in growing chunks."""
        limits = np.minimum(limits, self.size - np.maximum(left, right))
        lcp, pending = np.zeros(len(left), np.int64), np.flatnonzero(limits > 0)
        offset, width = 0, 16 // self.text.itemsize
        while pending.size:
            lhs, rhs = (
                self._read(side[pending] + offset, width) for side in (left, right)
            )
            differs = lhs != rhs
            match_lengths = differs.argmax(axis=1)
            full_matches = np.flatnonzero((match_lengths == 0) & ~differs[:, 0])
            match_lengths[full_matches] = width
            lcp[pending] = offset + match_lengths
            offset, pending = offset + width, pending[full_matches]
            pending = pending[limits[pending] > offset]
            width = min(_PADDING, max(width, self.space.block // max(len(pending), 1)))
        return np.minimum(lcp, limits)

    def _read(self, positions: np.ndarray, width: int) -> np.ndarray:
        """Read a row of ``width`` symbols at each position, fetching each row as a single item."""
        stride = self.text.itemsize
        windows = np.ndarray(
            self.size, f"V{width * stride}", self.text, strides=(stride,)
        )
        return windows[positions].view(self.text.dtype).reshape(-1, width)

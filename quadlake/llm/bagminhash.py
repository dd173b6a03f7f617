"""Bags of word shingles, their BagMinHash signatures and their weighted Jaccard similarity."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from quadlake.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    rows_of,
    run_start_mask,
)
from quadlake.llm.words import (
    normalize_texts,
    hash_ngrams,
    sort_within_texts,
    split_words,
)

_MAX_BURST = 64
_COLUMN_BATCH_SIZE = 4096


class Bags(NamedTuple):
    """One multiset per text: sorted distinct ``elements``, with their counts as ``weights``."""

    elements: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    @property
    def totals(self) -> np.ndarray:
        return np.add.reduceat(self.weights, self.offsets[:-1])

    def digest(self, salt: int) -> np.ndarray:
        """Return a 64-bit hash of each bag. Equal bags have equal hashes."""
        terms = mix64(
            mix64(self.elements + np.uint64(salt)) + self.weights.view(np.uint64)
        )
        return np.add.reduceat(terms, self.offsets[:-1]).view(np.int64)

    def unrolled(self) -> np.ndarray:
        """Return one hash per occurrence, reducing bag intersection to set intersection."""
        return np.repeat(self.elements, self.weights) + concat_ranges(
            0, self.weights
        ).view(np.uint64)


def shingle_bags(texts: pa.Array, width: int) -> Bags:
    """Build a bag of ``width``-word shingles per text. A shorter text yields a single shingle."""
    words = split_words(normalize_texts(texts), ideographs_apart=True)
    padded = np.zeros(len(words.hashes) + width * len(texts), np.uint64)
    text_starts = words.offsets[:-1] + width * np.arange(len(texts))
    padded[concat_ranges(text_starts, np.diff(words.offsets))] = words.hashes
    counts = np.maximum(np.diff(words.offsets) - width + 1, 1)
    offsets = lengths_to_offsets(counts)
    shingles = sort_within_texts(
        hash_ngrams(padded, width)[concat_ranges(text_starts, counts)], offsets
    )
    is_run_start = run_start_mask(shingles)
    is_run_start[offsets[:-1]] = True
    run_starts = np.flatnonzero(is_run_start)
    weights = np.diff(run_starts, append=len(shingles))
    return Bags(shingles[run_starts], weights, np.searchsorted(run_starts, offsets))


def compute_signatures(bags: Bags, size: int) -> np.ndarray:
    """Compute a BagMinHash signature of ``size`` components for each bag.

    Two bags match on a component with probability equal to their weighted Jaccard similarity.

    This is Ertl's BagMinHash (2018) with integer weight levels. Every element has a unit-rate
    Poisson process per level, and each signature component is the earliest arrival assigned to it
    from any level within the element's weight. The levels form a binary hierarchy: one process
    covers each of (0, 1], (1, 2], (2, 4], (4, 8] and so on, and random bits assign each arrival to a
    single level. The cost is therefore logarithmic in the weight, and a process stops as soon as
    its time exceeds the signature's largest component.
    """
    process_counts = np.frexp(bags.weights - 1)[1] + 1
    depths = concat_ranges(0, process_counts)
    rows = np.repeat(rows_of(bags.offsets), process_counts)
    seeds = mix64(np.repeat(bags.elements, process_counts) + depths.view(np.uint64))
    lower_bounds = 1 << depths >> 1
    rates, residuals = (
        np.maximum(lower_bounds, 1),
        np.repeat(bags.weights, process_counts) - lower_bounds,
    )
    min_times = np.full((len(bags.offsets) - 1, size), np.inf)
    last_times, n_drawn = np.zeros(len(seeds)), 0
    while seeds.size:
        counters = np.arange(
            n_drawn, n_drawn := n_drawn + min(max(n_drawn // 2, 1), _MAX_BURST)
        )
        bits = mix64(seeds + (counters.view(np.uint64) * GOLDEN_RATIO_64)[:, None])
        wait_times = -np.log(((bits >> 11).view(np.int64) + 1) * 2.0**-53) / rates
        times = last_times + (
            wait_times if len(wait_times) == 1 else np.cumsum(wait_times, axis=0)
        )
        bits = mix64(bits)
        components = rows * size + ((bits >> 32).view(np.int64) * size >> 32)
        within_weight = bits.view(np.int64) & (rates - 1) < residuals
        valid_times = np.where(within_weight, times, np.inf)
        np.minimum.at(min_times.ravel(), components.ravel(), valid_times.ravel())
        active = np.flatnonzero(times[-1] < min_times.max(axis=1)[rows])
        rows, seeds, rates, residuals, last_times = (
            column[active] for column in (rows, seeds, rates, residuals, times[-1])
        )
    # Round to float32 because the last bit of the logarithm can differ between platforms.
    return min_times.astype(np.float32).view(np.uint32)


def band_keys(bags: Bags, n_bands: int, rows_per_band: int) -> np.ndarray:
    """Hash each bag's signature into one LSH key per band of ``rows_per_band`` components."""
    components = compute_signatures(bags, n_bands * rows_per_band).reshape(
        -1, n_bands, rows_per_band
    )
    keys = np.arange(1, n_bands + 1, dtype=np.uint64)
    for row in range(rows_per_band):
        keys = mix64(keys * GOLDEN_RATIO_64 + components[..., row])
    return keys.view(np.int64)


def paired_similarities(left: Bags, right: Bags) -> np.ndarray:
    """Compute the weighted Jaccard similarity of the left and right bags at each index."""
    sides = (
        np.split(bags.unrolled(), np.cumsum(bags.totals)[:-1]) for bags in (left, right)
    )
    overlaps = np.array(
        [len(np.intersect1d(a, b, assume_unique=True)) for a, b in zip(*sides)]
    )
    return overlaps / (left.totals + right.totals - overlaps)


def similarity_matrix(bags: Bags) -> np.ndarray:
    """Compute all pairwise weighted Jaccard similarities. The diagonal is not meaningful."""
    totals = bags.totals
    order = np.argsort(occurrences := bags.unrolled(), kind="stable")
    is_run_start = run_start_mask(occurrences[order])
    shared = np.flatnonzero(~(is_run_start & np.roll(is_run_start, -1)))
    rows = rows_of(lengths_to_offsets(totals))[order[shared]]
    columns = np.cumsum(is_run_start[shared]) - 1
    overlaps = np.zeros((len(totals), len(totals)))
    splits = np.flatnonzero(run_start_mask(columns // _COLUMN_BATCH_SIZE))[1:]
    for batch_rows, batch_cols in zip(
        np.split(rows, splits), np.split(columns % _COLUMN_BATCH_SIZE, splits)
    ):
        incidence = np.zeros((len(totals), batch_cols.max(initial=0) + 1), np.float32)
        incidence[batch_rows, batch_cols] = 1
        overlaps += incidence @ incidence.T
    return overlaps / (totals + totals[:, None] - overlaps)

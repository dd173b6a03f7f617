"""Fuzzy substring deduplication: find passages that nearly duplicate an earlier document.

Every word k-mer is a seed, and a passage starts and ends with an exactly matching seed. Each seed
is joined to the earliest document that contains it, the matches with each such source are chained,
and the chains are aligned word by word with that source.

That alone would miss a passage whose parts first appeared in other documents. However, all
documents containing a seed share its first occurrence, so a passage and its source share the first
occurrences of both endpoints. These two locations form the key of a *segment*. Each segment not yet
covered by a passage is chained and aligned with the segments that have the same key in all earlier
texts, until it is covered or no candidates remain.

The larger the corpus, the more seeds are shared by chance, and the number of segments grows
quadratically with that fraction. Only their endpoints are therefore stored, at most one per word.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from quadlake.llm.arrays import (
    GOLDEN_RATIO_64,
    FlatTexts,
    flatten,
    argsort_hashes,
    list_array,
    merge_intervals,
    mix64,
    concat_ranges,
    rows_of,
    run_start_mask,
    struct_array,
    iter_text_slices,
)
from quadlake.llm.chaining import (
    Alignment,
    Anchor,
    align_boxes,
    align_chain,
    chain_anchors,
    find_candidate_boxes,
    find_maximal_matches,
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
from quadlake.llm.seeds import (
    SHARD_BYTES,
    SeedOccurrences,
    Seeds,
    assign_shards,
    join_shared_seeds,
    mark_shared_seeds,
)
from quadlake.llm.words import Words, hash_ngrams, split_words
from quadlake.operators.bloom import apply_to_candidates, split_by_bloom_filter
from quadlake.operators.joins import lookup_join
from quadlake.storage.scratch import interim

# Texts may share an id, so a seed's position also encodes some bits of its text's hash as a tag.
_TAGS, _POSITIONS = 1 << 24, 1 << 32
_SOURCE_KEY = ("source_id", "source_tag")
# First occurrences are bucketed into blocks of this many words to reduce the number of keys.
_PLACE_WORDS = 16
# Segments that start in the same block of this many bytes get a combined coverage check first.
_NEARBY_BYTES = 512
# Segments with the same key are compared in tiles of about this many rows per side.
_TILE_ROWS = 2000
# Tiles are small but CPU-heavy, so the task count is set explicitly instead of left to Spark.
_TILE_TASKS_PER_CORE = 16
_SKETCH_BITS = 1024
# Segments are built from about this many endpoints at a time.
_SLICE_ENDS = 8192

# A segment's passages start before word ``head``, end at or after word ``tail``, and have at most
# ``budget`` edits (-1 if it can only be a source). Its endpoints are ``low`` to ``high`` words
# further apart than their first occurrences; each edit changes that offset by at most one.
_SHAPE_COLUMNS = ("n_words", "head", "tail", "budget", "low", "high")
_SEGMENTS_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in (*DOCUMENT_KEY, "key")]
    + [(name, pa.int32()) for name in ("start", "end", *_SHAPE_COLUMNS)]
)
_ENDPOINT_TYPE = pa.struct(
    [("is_later", pa.bool_()), ("place", pa.int64())]
    + [
        (n, pa.int32())
        for n in ("start", "end", "start_byte", "end_byte", "low", "high", "copy")
    ]
)
_CANDIDATES_SCHEMA = pa.schema(
    [
        (name, pa.int64())
        for name in (*DOCUMENT_KEY, *_SOURCE_KEY, "first_word", "start")
    ]
    + [("text", pa.binary()), ("chains", pa.list_(pa.list_(pa.list_(pa.int64()))))]
    + [("ends", pa.list_(_ENDPOINT_TYPE))]
)
# True if a segment can be a duplicate and is not fully covered by its text's sorted ``cuts``.
_IS_UNCOVERED_SQL = """budget >= 0 AND end >
    aggregate(cuts, bigint(start), (x, cut) -> if(cut.start <= x, greatest(x, cut.end), x))"""
_SPAN_COLUMNS = ("start", "end", "source_start", "source_end")
_PASSAGES_SCHEMA = pa.schema(
    (name, pa.int64())
    for name in (*DOCUMENT_KEY, "source_id", *_SPAN_COLUMNS, "n_words", "edits")
)


@dataclass(frozen=True)
class PassageRule:
    """Match thresholds and search parameters for duplicate passages.

    Attributes:
        min_words: minimum passage length. Words are whitespace-delimited, and ASCII letters are
            compared case-insensitively. Each Chinese or Japanese character counts as a word.
        max_edit_rate: maximum word insertions, deletions and substitutions per passage word.
        seed_words: seed length, and thus the number of words that must match exactly at each end
            of a passage. Changing every fifth word still leaves four consecutive matches.
        gap_cost: chain score penalty per skipped word; each matching word scores one.
    """

    min_words: int = 50
    max_edit_rate: float = 0.2
    seed_words: int = 4
    gap_cost: float = 0.1

    def __post_init__(self):
        if not 0 < self.seed_words <= self.min_words:
            raise ValueError("A seed must fit into the shortest passage")

    @property
    def stretch_words(self) -> int:
        """Maximum passage length that segments capture; longer passages are found in parts."""
        return 2 * self.min_words


def _tokenize(text: bytes) -> Words:
    lowercased = FlatTexts(
        np.frombuffer(text.lower(), np.uint8), np.array([0, len(text)])
    )
    return split_words(lowercased, ideographs_apart=True)


def _split_batch_words(texts: pa.Array, hashed: bool = True) -> Words:
    """Tokenize a batch of texts, with byte spans relative to the start of each text."""
    data, offsets = flatten(texts)
    lowercased = FlatTexts(np.frombuffer(data.tobytes().lower(), np.uint8), offsets)
    words = split_words(lowercased, ideographs_apart=True, hashed=hashed)
    text_starts = np.repeat(offsets[:-1], np.diff(words.offsets))
    return words._replace(
        starts=words.starts - text_starts, ends=words.ends - text_starts
    )


def _required_tag_count(texts: DataFrame) -> int:
    """Return the tag count: one if ids are unique, as tags are a fifth of the seed shuffle size."""
    return 1 if texts.groupBy("doc_id").count().where("count > 1").isEmpty() else _TAGS


def _extract_word_seeds(docs: pa.RecordBatch, length: int, tags: int) -> Seeds:
    """Extract all k-mers of ``length`` words."""
    words = _split_batch_words(docs["text"])
    rows = rows_of(words.offsets)
    ngrams = hash_ngrams(words.hashes, length)
    seed_starts = np.flatnonzero(rows[: len(ngrams)] == rows[length - 1 :])
    tag_offsets = docs["text_key"].to_numpy() % tags * _POSITIONS
    rows = rows[seed_starts]
    positions = seed_starts + (tag_offsets - words.offsets[:-1])[rows]
    return Seeds(
        ngrams[seed_starts], rows, positions, np.full(len(seed_starts), length)
    )


class _SeedRuns(NamedTuple):
    """Runs of consecutive seeds whose first occurrences are also consecutive within one block."""

    row: np.ndarray
    source_id: np.ndarray
    source_position: np.ndarray
    start: np.ndarray
    end: np.ndarray


def _merge_seeds(seeds: Seeds, holders: SeedOccurrences) -> _SeedRuns:
    starts = seeds.position % _POSITIONS
    source_pos = holders.first_position
    run_keys = (
        starts - np.arange(len(starts)),
        source_pos - starts,
        source_pos // _PLACE_WORDS,
    )
    run_starts = np.flatnonzero(run_start_mask(seeds.row, holders.first_id, *run_keys))
    columns = (
        column[run_starts]
        for column in (seeds.row, holders.first_id, source_pos, starts)
    )
    return _SeedRuns(*columns, np.maximum.reduceat(starts + seeds.length, run_starts))


def _group_anchors_by_source(
    runs: _SeedRuns, doc_ids: np.ndarray, min_span: int
) -> Iterator:
    """Yield (row, source, anchors) where matches with an earlier text span ``min_span``+ words."""
    tags, source_pos = divmod(runs.source_position, _POSITIONS)
    columns = np.stack(
        [runs.row, runs.source_id, tags, source_pos - runs.start, runs.start, runs.end]
    )
    columns = columns[:, runs.source_id < doc_ids[runs.row]]
    columns = columns[:, np.lexsort(columns[-2::-1])]
    group_starts, ends = merge_intervals(run_start_mask(*columns[:-2]), *columns[-2:])
    rows, source_ids, tags, diagonals, starts = columns[:-1, group_starts]
    anchors = np.stack([starts, starts + diagonals, ends - starts], axis=1)
    group_starts = np.flatnonzero(run_start_mask(rows, source_ids, tags))
    keep = (
        np.maximum.reduceat(ends, group_starts)
        - np.minimum.reduceat(starts, group_starts)
        >= min_span
    )
    for first, last in zip(
        group_starts[keep], np.append(group_starts, len(rows))[1:][keep]
    ):
        group_anchors = list(map(Anchor._make, anchors[first:last].tolist()))
        yield rows[first], {
            "source_id": source_ids[first],
            "source_tag": tags[first],
        }, group_anchors


def _find_chain_regions(
    anchors: list[Anchor], rule: PassageRule
) -> list[tuple[int, int, list]]:
    """Return disjoint word ranges, each with the chains that can be extended within it.

    Chains shorter than ``min_words`` are skipped; the segment comparison handles them.
    """
    regions = []
    for chain in sorted(
        chain_anchors(anchors, rule.gap_cost, overlap=rule.seed_words - 1)
    ):
        start = chain[0].start
        end = chain[-1].start + chain[-1].length
        if end - start >= rule.min_words:
            start = max(0, start - rule.min_words)
            end = end + rule.min_words
            chains = []
            if regions and start < regions[-1][1]:
                start, prev_end, chains = regions.pop()
                end = max(end, prev_end)
            chains.append(chain)
            regions.append((start, end, chains))
    return regions


class _EndpointRuns(NamedTuple):
    """Candidate passage endpoints: adjacent `_SeedRuns` from one first-occurrence block (``place``).

    Their positions are offset by ``low`` to ``high`` words from their first occurrence. Runs within
    the same long exact copy of an earlier text share a ``copy`` id; all others have -1.
    ``is_later`` is true if their document id is greater than that of the first occurrence.
    """

    row: np.ndarray
    is_later: np.ndarray
    place: np.ndarray
    start: np.ndarray
    end: np.ndarray
    start_byte: np.ndarray
    end_byte: np.ndarray
    low: np.ndarray
    high: np.ndarray
    copy: np.ndarray


def _merge_endpoint_runs(
    runs: _SeedRuns, doc_ids: np.ndarray, words: Words, rule: PassageRule
) -> _EndpointRuns:
    """Merge adjacent runs, since a text that repeats a single word has one run per word."""
    diagonals = runs.start - runs.source_position % _POSITIONS
    is_boundary = run_start_mask(
        runs.row, runs.source_id, runs.source_position // _POSITIONS
    )
    is_boundary[1:] |= runs.start[1:] != runs.end[:-1] - rule.seed_words + 1
    group_starts = np.flatnonzero(is_boundary | run_start_mask(diagonals))
    copy_ids = rows_of(np.append(group_starts, len(is_boundary)))
    lengths = np.maximum.reduceat(runs.end, group_starts) - runs.start[group_starts]
    copy_ids[
        (lengths[copy_ids] < rule.min_words) | (runs.source_id >= doc_ids[runs.row])
    ] = -1
    blocks = runs.source_position // _PLACE_WORDS
    group_starts = np.flatnonzero(
        is_boundary | run_start_mask(blocks, runs.start // _PLACE_WORDS, copy_ids)
    )
    rows = runs.row[group_starts]
    source_ids = runs.source_id[group_starts]
    starts = runs.start[group_starts]
    ends = np.maximum.reduceat(runs.end, group_starts)
    return _EndpointRuns(
        row=rows,
        is_later=source_ids < doc_ids[rows],
        place=mix64(
            mix64(source_ids.view(np.uint64)) + blocks[group_starts].view(np.uint64)
        ).view(np.int64),
        start=starts,
        end=ends,
        start_byte=words.starts[words.offsets[rows] + starts],
        end_byte=words.ends[words.offsets[rows] + ends - 1],
        low=np.minimum.reduceat(diagonals, group_starts),
        high=np.maximum.reduceat(diagonals, group_starts),
        copy=copy_ids[group_starts],
    )


def _find_candidate_endpoints(
    runs: _EndpointRuns, rule: PassageRule
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the run pairs that can bound a passage or its source, and their minimum edit counts.

    An edit invalidates at most ``seed_words`` seeds. An insertion invalidates one fewer in the
    source, and partly offsets its own cost by lengthening the passage. Pairs within one exact copy
    are excluded: chaining already covers the copy, and any duplicate of part of it also duplicates
    the original.
    """
    seed_words = rule.seed_words
    edit_rate = rule.max_edit_rate
    row_offsets = runs.row * (runs.end.max(initial=0) + rule.stretch_words)
    starts = runs.start + row_offsets
    ends = runs.end + row_offsets
    min_length = rule.min_words - int(edit_rate * rule.min_words)
    first_tails = np.maximum(
        ends.searchsorted(starts + min_length), np.arange(len(starts))
    )
    tail_limits = starts.searchsorted(
        ends + rule.stretch_words - 2 * seed_words, "right"
    )
    counts = np.maximum(tail_limits - first_tails, 0)
    heads = np.repeat(np.arange(len(starts)), counts)
    tails = concat_ranges(first_tails, counts)
    missing_seeds = np.append(0, starts[1:] - ends[:-1] + seed_words - 1)
    edits = -(-missing_seeds // seed_words)
    seed_cost = min(1 / seed_words, (1 - edit_rate) / max(seed_words - 1, 1))
    costs = np.maximum(seed_cost * missing_seeds, (1 - edit_rate) * edits).cumsum()
    edits = edits.cumsum()
    # The tolerance allows for floating-point error in the cumulative sums.
    is_feasible = (
        costs[tails] - costs[heads] <= edit_rate * (ends[tails] - starts[heads]) + 0.01
    )
    is_feasible &= (runs.copy[heads] < 0) | (runs.copy[heads] != runs.copy[tails])
    heads = heads[is_feasible]
    tails = tails[is_feasible]
    return heads, tails, edits[tails] - edits[heads]


def _build_segments(docs: pa.RecordBatch, rule: PassageRule) -> pa.RecordBatch:
    """Build segments from each text's ``ends``, merging those with equal keys and nearby starts."""
    fields = docs["ends"].value_parent_indices(), *docs["ends"].flatten().flatten()
    runs = _EndpointRuns(*(field.cast(pa.int64()).to_numpy() for field in fields))
    heads, tails, edits = _find_candidate_endpoints(runs, rule)
    rows = runs.row[heads]
    starts = runs.start[heads]
    ends = runs.end[tails]
    can_be_duplicate = np.logical_and(runs.is_later[heads], runs.is_later[tails])
    can_be_duplicate &= ends - starts >= rule.min_words
    budgets = (rule.max_edit_rate * (ends - starts)).astype(np.int64)
    budgets[~can_be_duplicate | (edits > budgets)] = -1
    block_hashes = runs.place.view(np.uint64)
    keys = block_hashes[heads] * GOLDEN_RATIO_64 + block_hashes[tails]
    buckets = starts // rule.min_words
    lows = runs.low[tails] - runs.high[heads]
    highs = runs.high[tails] - runs.low[heads]
    order = argsort_hashes(keys)
    order = order[np.argsort(rows[order], kind="stable")]
    group_starts = np.flatnonzero(
        run_start_mask(rows[order], keys[order], buckets[order])
    )
    min_cols = (starts, runs.start[tails], lows)
    max_cols = (ends, runs.end[heads], highs, budgets)
    start, tail, low = (
        np.minimum.reduceat(column[order], group_starts) for column in min_cols
    )
    end, head, high, budget = (
        np.maximum.reduceat(column[order], group_starts) for column in max_cols
    )
    rows = rows[order[group_starts]]
    keys = keys[order[group_starts]]
    columns = [
        *docs.select(DOCUMENT_KEY).take(rows).columns,
        keys.view(np.int64),
        np.minimum.reduceat(runs.start_byte[heads[order]], group_starts),
        np.maximum.reduceat(runs.end_byte[tails[order]], group_starts),
        *(end - start, head - start, tail - start, budget, low, high),
    ]
    return pa.record_batch(columns, _SEGMENTS_SCHEMA.names).cast(_SEGMENTS_SCHEMA)


def _iter_segment_batches(
    batches: Iterator[pa.RecordBatch], rule: PassageRule
) -> Iterator:
    for batch in batches:
        slice_ids = batch["ends"].offsets.to_numpy()[:-1] // _SLICE_ENDS
        for first, end in pairwise(
            [*np.flatnonzero(run_start_mask(slice_ids)), len(batch)]
        ):
            yield _build_segments(batch.slice(first, end - first), rule)


def _extract_excerpts(
    docs: pa.RecordBatch, runs: _SeedRuns, words: Words, rule: PassageRule
) -> Iterator[dict]:
    for row, source, anchors in _group_anchors_by_source(
        runs, docs["doc_id"].to_numpy(), rule.min_words
    ):
        word_slice = slice(*words.offsets[row : row + 2])
        for first, last, chains in _find_chain_regions(anchors, rule):
            start = words.starts[word_slice][first]
            end = words.ends[word_slice][:last][-1]
            text = docs["text"][row].as_buffer()[start:end].to_pybytes()
            excerpt = {
                "first_word": first,
                "start": start,
                "text": text,
                "chains": chains,
            }
            yield {
                name: docs[name][row].as_py() for name in DOCUMENT_KEY
            } | source | excerpt


def _build_alignment_candidates(
    docs: pa.RecordBatch, seeds: Seeds, holders: SeedOccurrences, rule: PassageRule
) -> pa.Table:
    """Return the excerpts to align, with their source and chains, and each text's `_EndpointRuns`."""
    all_runs = _merge_seeds(seeds, holders)
    excerpts = []
    tables = []
    for first, texts in iter_text_slices(docs["text"]):
        chunk = docs.slice(first, len(texts))
        words = _split_batch_words(texts, hashed=False)
        run_slice = slice(*all_runs.row.searchsorted([first, first + len(texts)]))
        runs = _SeedRuns(
            all_runs.row[run_slice] - first,
            *(column[run_slice] for column in all_runs[1:]),
        )
        excerpts += _extract_excerpts(chunk, runs, words, rule)
        doc_ids = chunk["doc_id"].to_numpy()
        fields = _merge_endpoint_runs(runs, doc_ids, words, rule)._asdict()
        offsets = fields.pop("row").searchsorted(np.arange(len(doc_ids) + 1))
        endpoints = list_array(offsets, struct_array(**fields).cast(_ENDPOINT_TYPE))
        tables.append(
            pa.table(chunk.select(DOCUMENT_KEY).append_column("ends", endpoints))
        )
    tables.insert(0, pa.Table.from_pylist(excerpts, _CANDIDATES_SCHEMA))
    return pa.concat_tables(tables, promote_options="default")


def _build_passage_row(
    row: dict, words: Words, source: Words, source_start: int, alignment: Alignment
) -> dict:
    return row | {
        "start": row["start"] + words.starts[alignment.start],
        "end": row["start"] + words.ends[alignment.end - 1],
        "source_start": source_start + source.starts[alignment.source_start],
        "source_end": source_start + source.ends[alignment.source_end - 1],
        "n_words": alignment.end - alignment.start,
        "edits": alignment.edits,
    }


def _align_excerpt(
    excerpt: dict, source: Words, source_hashes: list, rule: PassageRule
) -> Iterator:
    words = _tokenize(excerpt["text"])
    hashes = words.hashes.tolist()
    offset = excerpt["first_word"]
    chains = [
        [Anchor(x - offset, y, size) for x, y, size in chain]
        for chain in excerpt["chains"]
    ]
    # Splitting a chain can trim the start of an anchor that is a passage by itself.
    chains += [
        [anchor]
        for chain in chains
        for anchor in chain
        if anchor.length >= rule.min_words
    ]
    covered = np.zeros(len(hashes), bool)
    for chain in chains:
        if covered[chain[0].start : chain[-1].start + chain[-1].length].all():
            continue
        for alignment in align_chain(
            chain, hashes, source_hashes, rule.max_edit_rate, rule.min_words
        ):
            if alignment.end - alignment.start >= rule.min_words:
                covered[alignment.start : alignment.end] = True
                yield _build_passage_row(excerpt, words, source, 0, alignment)


def _align_excerpt_batches(
    batches: Iterator[pa.RecordBatch], rule: PassageRule
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        passages = []
        for source_text, excerpts in groupby(batch.to_pylist(), itemgetter("source")):
            source_hashes = (source := _tokenize(source_text)).hashes.tolist()
            for excerpt in excerpts:
                passages += _align_excerpt(excerpt, source, source_hashes, rule)
        yield pa.RecordBatch.from_pylist(passages, _PASSAGES_SCHEMA)


def _build_word_sketches(words: Words, starts, ends: np.ndarray) -> np.ndarray:
    """Build a bitset per text, hashing each word in the given range to one bit."""
    counts = np.maximum(ends - starts, 0)
    hashes = words.hashes[concat_ranges(words.offsets[:-1] + starts, counts)]
    order = argsort_hashes(hashes)
    indices = np.arange(len(hashes), dtype=np.uint64)
    rows = np.repeat(np.arange(len(counts)), counts)[order]
    hashes = hashes[order]
    # Each occurrence of a repeated word is hashed separately.
    occurrence_idx = indices - np.maximum.accumulate(
        indices * run_start_mask(hashes, rows)
    )
    bits = np.zeros((len(counts), _SKETCH_BITS), bool)
    bits[rows, mix64(hashes + occurrence_idx) % _SKETCH_BITS] = True
    return np.packbits(bits, axis=1).view(np.uint64)


def _find_candidate_sources(
    segments: pa.RecordBatch, words: Words
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each uncovered segment with the sources in its tile that may fit its edit budget."""
    names = ("tile", "doc_id", *_SHAPE_COLUMNS)
    tiles, doc_ids, lengths, heads, tails, budgets, lows, highs = (
        segments[n].to_numpy() for n in names
    )
    # Each word between the endpoints that is missing from a source costs one edit.
    required = _build_word_sketches(words, heads, tails)
    absent = ~_build_word_sketches(words, 0, lengths)
    for first, end in pairwise([*np.flatnonzero(run_start_mask(tiles)), len(tiles)]):
        first_uncovered = first + budgets[first:end].searchsorted(0)
        for idx in range(first_uncovered, end):
            earlier = slice(
                first, first + doc_ids[first:first_uncovered].searchsorted(doc_ids[idx])
            )
            missing = np.bitwise_count(required[idx] & absent[earlier]).sum(axis=1)
            shifts = np.maximum(lows[earlier] - highs[idx], lows[idx] - highs[earlier])
            if (
                sources := np.flatnonzero(np.maximum(missing, shifts) <= budgets[idx])
            ).size:
                yield idx, first + sources


def _uncovered_word_mask(segment: dict, words: Words) -> np.ndarray:
    uncovered = np.ones(len(words.hashes), bool)
    starts = segment["start"] + words.starts
    for span in segment["cuts"]:
        uncovered[slice(*starts.searchsorted([span["start"], span["end"]]))] = False
    return uncovered


def _align_segment(
    segment: dict,
    anchors: np.ndarray,
    words: np.ndarray,
    source: np.ndarray,
    uncovered: np.ndarray,
    rule: PassageRule,
) -> Iterator[Alignment]:
    starts, _, lengths = anchors.T
    heads = anchors[starts + rule.seed_words <= segment["head"]]
    tails = anchors[starts + lengths - rule.seed_words >= segment["tail"]]
    boxes = find_candidate_boxes(
        heads, tails, words, source, rule.max_edit_rate, rule.min_words, uncovered
    )
    if boxes.size:
        texts = words.tolist(), source.tolist()
        yield from align_boxes(
            boxes, anchors, *texts, rule.max_edit_rate, rule.gap_cost, uncovered
        )


def _compare_tiles(table: pa.Table, rule: PassageRule) -> pa.Table:
    order = [
        (name, "ascending")
        for name in ("tile", "budget", *DOCUMENT_KEY, "start", "n_words")
    ]
    (segments,) = table.sort_by(order).combine_chunks().to_batches()
    words = _split_batch_words(segments["text"])
    doc_ids = segments["doc_id"].to_numpy()
    passages = []
    ngrams = hash_ngrams(words.hashes, rule.seed_words)

    def get_words_and_seeds(idx: int) -> tuple[Words, np.ndarray]:
        first, end = words.offsets[idx : idx + 2]
        row_words = Words(*(column[first:end] for column in words[:-1]), None)
        return row_words, ngrams[first : end - rule.seed_words + 1]

    for idx, sources in _find_candidate_sources(segments, words):
        (row,), (target, seeds) = segments.slice(
            idx, 1
        ).to_pylist(), get_words_and_seeds(idx)
        uncovered = _uncovered_word_mask(row, target)
        for source_idx in sources:
            if not uncovered.any():
                break
            source, source_seeds = get_words_and_seeds(source_idx)
            anchors = find_maximal_matches(seeds, source_seeds, rule.seed_words)
            for alignment in _align_segment(
                row, anchors, target.hashes, source.hashes, uncovered, rule
            ):
                passage = _build_passage_row(
                    row,
                    target,
                    source,
                    segments["start"][source_idx].as_py(),
                    alignment,
                )
                passages.append(passage | {"source_id": doc_ids[source_idx]})
    return pa.Table.from_pylist(passages, _PASSAGES_SCHEMA)


def _with_cut_spans(df: DataFrame, passages: DataFrame) -> DataFrame:
    """Add a ``cuts`` column with the sorted spans of the ``passages`` in each row's text."""
    cut_spans = F.expr("sort_array(collect_set(struct(start, end))) AS cuts")
    joined = df.join(
        passages.groupBy(*DOCUMENT_KEY).agg(cut_spans), list(DOCUMENT_KEY), "left"
    )
    return joined.withColumn("cuts", F.coalesce("cuts", F.array()))


def _filter_uncovered_segments(segments: DataFrame, passages: DataFrame) -> DataFrame:
    """Return the ``segments`` that can be duplicates and are not fully covered by ``passages``.

    Most lie well inside a known passage. Segments with nearby starts are therefore checked as one
    merged span first, and are shuffled individually only if that span is not covered.
    """
    bucket = F.expr(f"xxhash64(doc_id, start div {_NEARBY_BYTES})")
    targets = segments.where("budget >= 0").withColumn("nearby", bucket)
    bounds = F.min("start").alias("start"), *(
        F.max(n).alias(n) for n in ("end", "budget")
    )
    merged = targets.groupBy(*DOCUMENT_KEY, "nearby").agg(*bounds)
    uncovered_buckets = stage_and_release(
        _with_cut_spans(merged, passages).where(_IS_UNCOVERED_SQL).select("nearby")
    )
    candidates = split_by_bloom_filter(
        targets, uncovered_buckets, "nearby"
    ).candidates.drop("nearby")
    return _with_cut_spans(candidates, passages).where(_IS_UNCOVERED_SQL).drop("cuts")


def _select_segments_to_compare(
    candidates: DataFrame, passages: DataFrame, rule: PassageRule
) -> DataFrame:
    """Return the segments not covered by ``passages``, along with their candidate sources."""
    endpoints = candidates.select(*DOCUMENT_KEY, "ends").where("size(ends) > 0")
    segments = endpoints.mapInArrow(
        partial(_iter_segment_batches, rule=rule), from_arrow_schema(_SEGMENTS_SCHEMA)
    )
    join_condition = F.expr(
        "a.key = b.key AND b.doc_id < a.doc_id"
        " AND greatest(a.low - b.high, b.low - a.high) <= a.budget"
    )
    uncovered = stage_and_release(_filter_uncovered_segments(segments, passages))
    # Join each side to the other's per-key bounds, so a hot key cannot cause a join explosion.
    # The bounds are rebalanced as in `lookup_join`, so that a skewed partition can be split.
    bounds = F.min("low").alias("low"), F.max("high").alias("high")
    latest = uncovered.groupBy("key").agg(
        *bounds, *(F.max(n).alias(n) for n in ("doc_id", "budget"))
    )
    sources = apply_to_candidates(lambda df: df, segments, uncovered, "key")
    sources = sources.alias("b").join(
        latest.hint("rebalance").alias("a"), join_condition, "semi"
    )
    sources = stage_and_release(sources)
    earliest = sources.groupBy("key").agg(*bounds, F.min("doc_id").alias("doc_id"))
    uncovered = uncovered.alias("a").join(
        earliest.hint("rebalance").alias("b"), join_condition, "semi"
    )
    return uncovered.unionByName(sources.withColumn("budget", F.lit(-1)))


def _with_segment_text(segments: DataFrame, texts: DataFrame) -> DataFrame:
    """Add the corresponding substring of ``text`` to each of the staged ``segments``."""
    texts = split_by_bloom_filter(texts, segments, "doc_id").candidates
    texts = texts.join(
        segments.select(*DOCUMENT_KEY).distinct(), list(DOCUMENT_KEY), "semi"
    )
    text = F.expr("substring(text, start + 1, end - start)")
    return (
        segments.hint("merge").join(texts, list(DOCUMENT_KEY)).withColumn("text", text)
    )


def _replicate_to_tiles(segments: DataFrame, tile_rows: int) -> DataFrame:
    """Replicate segments so that each (uncovered, source) pair with equal keys shares one tile."""
    grid_sizes = segments.groupBy("key").agg(
        F.expr(f"ceil(count_if(budget >= 0) / {tile_rows}) AS height"),
        F.expr(f"ceil(count_if(budget < 0) / {tile_rows}) AS width"),
    )
    return (
        lookup_join(segments, grid_sizes.where("height > 0 AND width > 0"), "key")
        .withColumn(
            "own",
            F.expr("pmod(xxhash64(doc_id, start), if(budget < 0, width, height))"),
        )
        .withColumn(
            "other", F.expr("explode(sequence(0, if(budget < 0, height, width) - 1))")
        )
        .withColumn(
            "cell", F.expr("if(budget < 0, other * width + own, own * width + other)")
        )
        .selectExpr(
            "xxhash64(key, cell) AS tile",
            *DOCUMENT_KEY,
            "start",
            "text",
            "cuts",
            *_SHAPE_COLUMNS,
        )
    )


def _compare_segments(
    segments: DataFrame, passages: DataFrame, rule: PassageRule, tile_rows: int
) -> DataFrame:
    """Return ``passages`` plus those found in the segments from `_select_segments_to_compare`.

    Among identical segments, only the earliest is compared, and only for its uncovered words.
    """

    def compare_group(table: pa.Table) -> pa.Table:
        return _compare_tiles(table, rule)

    dedup_keys = ["key", "text", "n_words", "low", "high"]
    uncovered = segments.where("budget >= 0")
    earliest = F.expr(
        "min(struct(doc_id, text_key, start, end, head, tail, budget)) AS first"
    )
    sources = segments.where("budget < 0").groupBy(*dedup_keys).agg(earliest)
    uncovered = uncovered.join(sources, dedup_keys, "left")
    exact_matches = uncovered.where("first.doc_id < doc_id").selectExpr(
        "*",
        "first.doc_id AS source_id",
        "first.start AS source_start",
        "first.end AS source_end",
        "0 AS edits",
    )
    passages = passages.union(
        stage_and_release(exact_matches.select(*_PASSAGES_SCHEMA.names))
    )
    remaining = uncovered.where("(first.doc_id < doc_id) IS NOT TRUE").drop("first")
    overlapping = F.expr("filter(cuts, cut -> cut.start < end AND start < cut.end)")
    remaining = (
        _with_cut_spans(remaining, passages)
        .where(_IS_UNCOVERED_SQL)
        .withColumn("cuts", overlapping)
    )
    remaining = remaining.unionByName(
        sources.select(*dedup_keys, "first.*"), allowMissingColumns=True
    )
    remaining = stage_and_release(remaining)
    n_groups = remaining.count() // tile_rows + 1
    n_tasks = min(
        n_groups,
        _TILE_TASKS_PER_CORE * remaining.sparkSession.sparkContext.defaultParallelism,
    )
    tiles = _replicate_to_tiles(remaining, tile_rows).withColumn(
        "group", F.pmod("tile", F.lit(n_groups))
    )
    tiles = tiles.repartition(n_tasks, "group").groupBy("group")
    return passages.union(
        tiles.applyInArrow(compare_group, from_arrow_schema(_PASSAGES_SCHEMA))
    )


def _drop_nested_passages(passages: DataFrame) -> DataFrame:
    """Drop passages contained in another passage from the same source."""
    order = ("start", F.desc("end"), "edits", "source_start", "source_end")
    window = Window.partitionBy(*DOCUMENT_KEY, "source_id").orderBy(*order)
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    annotated = passages.withColumn("reached", prev_max_end)
    return annotated.where("reached IS NULL OR reached < end").drop("reached")


def find_passages(
    docs: DataFrame,
    rule: PassageRule = PassageRule(),
    shard_bytes: int = SHARD_BYTES,
    tile_rows: int = _TILE_ROWS,
) -> DataFrame:
    """Return one row per passage that duplicates part of a document with a smaller id.

    Each row has the document key, ``source_id``, the byte spans ``start`` to ``end`` and
    ``source_start`` to ``source_end``, ``n_words`` and ``edits``. Passages may overlap. Together
    they cover every duplicate passage of up to twice the minimum length, regardless of its source,
    and thus every longer one composed of those. If the same words have several sources, not all
    are reported.

    Null, empty and short texts yield no passages, nor do duplicates within one text or between rows
    with the same id. Rows with a null id are ignored, and duplicate rows count once.
    """
    sharded = assign_shards(
        select_keyed_texts(docs, text_bytes()).where("doc_id IS NOT NULL"), shard_bytes
    )
    schema = from_arrow_schema(_CANDIDATES_SCHEMA)
    texts = sharded.texts.drop("shard")
    tags = _required_tag_count(texts)
    extract_seeds = partial(_extract_word_seeds, length=rule.seed_words, tags=tags)
    build_candidates = partial(_build_alignment_candidates, rule=rule)
    marks = stage_and_release(mark_shared_seeds(sharded, extract_seeds))
    tag_expr = f"pmod(text_key, {tags}) AS source_tag"
    sources = texts.selectExpr("doc_id AS source_id", tag_expr, "text AS source")
    join_seeds = partial(
        join_shared_seeds,
        sharded,
        extract_seeds,
        build_candidates,
        schema,
        needs_positions=True,
        marks=marks,
    )
    with interim(join_seeds) as candidates:
        sources = split_by_bloom_filter(sources, candidates, "source_id").candidates
        # Use a plain join so that AQE can split the skewed partition of a frequently quoted source.
        joined = candidates.drop("ends").join(sources, list(_SOURCE_KEY))
        passages = joined.mapInArrow(
            partial(_align_excerpt_batches, rule=rule),
            from_arrow_schema(_PASSAGES_SCHEMA),
        )
        passages = stage_and_release(passages)
        segments = stage_and_release(
            _select_segments_to_compare(candidates, passages, rule)
        )
    segments = stage_and_release(_with_segment_text(segments, texts))
    return _drop_nested_passages(_compare_segments(segments, passages, rule, tile_rows))


def remove_repeated_passages(docs: DataFrame, **options) -> DataFrame:
    """Remove the passages found by `find_passages`, keeping each only in its source document.

    Adds the ``kept`` bytes, the merged ``removed`` byte spans, and the sorted ``source_ids``. Rows
    without a passage keep their full text and get empty lists. Very long texts are searched in
    full. Other columns pass through unless their names collide with the added ones.
    """
    removals = (
        find_passages(docs, **options)
        .groupBy(*DOCUMENT_KEY)
        .agg(
            F.expr("collect_set(struct(start, end)) AS removed"),
            F.expr("sort_array(collect_set(source_id)) AS source_ids"),
        )
    )
    removals = stage_and_release(removals)
    # Most texts have nothing to remove, so they bypass the shuffle and the Python workers.
    candidates, unchanged = split_by_bloom_filter(docs, removals, "doc_id")
    joined = join_by_document_key(candidates, removals).withColumn(
        "source_ids", F.coalesce("source_ids", F.array())
    )
    unchanged = unchanged.withColumns(
        {"kept": text_bytes(), "removed": F.array(), "source_ids": F.array()}
    )
    return with_struct_fields(joined, remove_spans(F.col("removed"))).unionByName(
        unchanged
    )

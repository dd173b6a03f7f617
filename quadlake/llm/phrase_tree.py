"""Count frequent phrases in a corpus using a distributed word-level suffix tree.

The tree is partitioned vertically, as in ERA (Mansour, Allam, Skiadopoulos and Kalnis, 2011):

1. Count suffixes by their first word. A prefix with too many is *split*: its suffixes are recounted
   with a prefix one word longer. This spreads hot prefixes like "the" and "of the" across groups.
2. Pack the resulting prefixes into groups whose suffixes fit the memory budget.
3. Truncate each suffix to the maximum phrase length and shuffle it to its group as a leaf.
   Duplicates are pre-aggregated, so a line repeated in a third of the corpus costs a leaf per batch.
4. Build each group's subtrees independently. A node's count is the sum over the leaves below it.

Only the nodes of split prefixes span multiple groups, and Spark sums their partial counts. Hashes
are used for partitioning but never for suffix equality, so all counts are exact.
"""

import string
from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from quadlake.llm.arrays import (
    GOLDEN_RATIO_64,
    FlatTexts,
    flatten,
    argsort_hashes,
    list_array,
    mix64,
    factorize_values,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    spans_to_array,
)
from quadlake.llm.corpus import apply_session_defaults, stage_and_release, valid_text
from quadlake.llm.words import hash_spans
from quadlake.storage.scratch import scratch_scope

# Maximum number of suffixes a task builds subtrees for at once; each uses about 150 bytes.
MAX_SUFFIXES_PER_GROUP = 1_000_000

UNKNOWN_LANGUAGE = "und"

# Phrases never cross these delimiters. Words within a phrase are separated by spaces and tabs.
PHRASE_DELIMITERS = b".,;:!?\n\v\f\r"
_NORMALIZATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + PHRASE_DELIMITERS + b"\t",
    string.ascii_lowercase.encode() + b"\n" * len(PHRASE_DELIMITERS) + b" ",
)
_SPACE, _BREAK = b" \n"

# These two bound the size of the broadcast plan: prefixes are packed by hash bucket (cell), and
# splits are capped per prefix length. Beyond a trillion words, the groups grow instead.
_NUM_CELLS = 1 << 16
_MAX_SPLITS = 1 << 21
_CHUNK_BYTES = 2 << 20

_LEAF_SCHEMA = pa.schema(
    {
        "prefix_group": pa.int64(),
        "lang": pa.string(),
        "n_leaves": pa.int64(),
        "n_bytes": pa.int64(),
        "packed": pa.binary(),
    }
)
_NODE_SCHEMA = pa.schema(
    {
        "lang": pa.string(),
        "phrase": pa.string(),
        "n_words": pa.int32(),
        "count": pa.int64(),
    }
)


class _Suffixes(NamedTuple):
    """The suffixes of a chunk of text, one starting at each word.

    Attributes:
        vocabulary: the distinct words, each with a trailing space.
        words: each word's index in the vocabulary.
        hashes: each word's hash, salted with its language.
        lengths: each suffix's length in words, up to the next delimiter or the tree depth.
    """

    lang: str
    vocabulary: pa.Array
    words: np.ndarray
    hashes: np.ndarray
    lengths: np.ndarray


class SuffixPartitioning(NamedTuple):
    """Partitioning plan that assigns each suffix to a group.

    Attributes:
        split: sorted hashes of the split prefixes for each prefix length, starting at one word.
        first_group, n_groups: the range of groups assigned to each cell (prefix hash bucket).
    """

    split: list[np.ndarray]
    first_group: np.ndarray
    n_groups: np.ndarray

    def groups_of(self, prefixes: np.ndarray) -> np.ndarray:
        quotients, cells = np.divmod(prefixes, _NUM_CELLS)
        return self.first_group[cells] + quotients % self.n_groups[cells]


def select_text_and_language(docs: DataFrame) -> DataFrame:
    """Select binary ``text``, ``lang`` (`UNKNOWN_LANGUAGE` if null) and its hash, ``lang_key``."""
    lang = F.coalesce(
        F.make_valid_utf8(F.col("lang").cast("string")), F.lit(UNKNOWN_LANGUAGE)
    )
    text = valid_text().cast("binary").alias("text")
    return apply_session_defaults(docs).select(
        lang.alias("lang"), F.xxhash64(lang).alias("lang_key"), text
    )


def _read_chunk(text: bytes, lang: str, lang_key: int, depth: int) -> _Suffixes:
    """Extract the suffixes of normalized text, which must end with a delimiter."""
    data = np.frombuffer(text, np.uint8)
    is_word_byte = (data != _SPACE) & (data != _BREAK)
    starts, ends = np.flatnonzero(np.diff(is_word_byte, prepend=False)).reshape(-1, 2).T
    clause_ends = starts.searchsorted(np.flatnonzero(data == _BREAK))
    lengths = np.repeat(clause_ends, np.diff(clause_ends, prepend=0)) - np.arange(
        len(starts)
    )
    space_delimited = np.frombuffer(text.replace(b"\n", b" "), np.uint8)
    encoded = spans_to_array(space_delimited, starts, ends + 1).dictionary_encode()
    vocabulary = flatten(encoded.dictionary)
    words = encoded.indices.to_numpy()
    hashes = hash_spans(
        vocabulary.data, vocabulary.offsets[:-1], vocabulary.offsets[1:]
    )
    hashes = mix64(hashes + np.int64(lang_key).view(np.uint64))
    return _Suffixes(
        lang, encoded.dictionary, words, hashes[words], np.minimum(lengths, depth)
    )


def _read_suffixes(
    batches: Iterator[pa.RecordBatch], depth: int
) -> Iterator[_Suffixes]:
    """Yield the suffixes of all texts in single-language chunks that end at a delimiter."""
    for batch in batches:
        batch = batch.sort_by("lang")
        lang_starts = np.flatnonzero(run_start_mask(factorize_values(batch["lang"])))
        for first, last in pairwise([*lang_starts, len(batch)]):
            lang = batch["lang"][first].as_py()
            lang_key = batch["lang_key"][first].as_py()
            text = b"\n".join([*batch["text"][first:last].to_pylist(), b""]).translate(
                _NORMALIZATION_TABLE
            )
            start = 0
            while start < len(text):
                end = text.find(b"\n", start + _CHUNK_BYTES) + 1 or len(text)
                if (
                    suffixes := _read_chunk(text[start:end], lang, lang_key, depth)
                ).words.size:
                    yield suffixes
                start = end


def _find_unsplit_prefixes(
    suffixes: _Suffixes, split: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and length of each suffix's shortest unsplit prefix.

    The end of a suffix counts as a terminator word, after which it cannot be split further.
    """
    prefixes = suffixes.hashes.copy()
    active = np.arange(len(suffixes.words))
    lengths = np.ones(len(active), np.uint8)
    for length, hashes in enumerate(split, 1):
        current = prefixes[active].view(np.int64)
        active = active[
            hashes.take(hashes.searchsorted(current), mode="clip") == current
        ]
        has_next = suffixes.lengths[active] > length
        next_hashes = suffixes.hashes.take(active + length, mode="clip") * has_next
        prefixes[active], lengths[active] = (
            mix64(prefixes[active] * GOLDEN_RATIO_64 + next_hashes),
            length + 1,
        )
        active = active[has_next]
    return prefixes.view(np.int64), lengths


def _count_prefixes(
    batches: Iterator[pa.RecordBatch], split: Broadcast, depth: int
) -> Iterator[pa.RecordBatch]:
    """Count the prefixes that are one word longer than the longest split prefixes."""
    for suffixes in _read_suffixes(batches, depth):
        prefixes, lengths = _find_unsplit_prefixes(suffixes, split.value)
        prefix_counts = np.unique_counts(prefixes[lengths > len(split.value)])
        yield pa.record_batch(list(prefix_counts), ["prefix", "count"])


def _pack_cells(sizes: np.ndarray, budget: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin-pack cells into groups (next fit), spreading oversized cells over half-full groups."""
    first_group = []
    n_groups = np.where(sizes > budget, -(-2 * sizes // budget), 1)
    total_groups, capacity = 1, budget
    for size, count in zip(sizes.tolist(), n_groups.tolist()):
        if size > capacity:
            total_groups = total_groups + count
            capacity = budget
        first_group.append(total_groups - count)
        capacity = max(capacity - size, 0)
    return np.array(first_group), n_groups


def partition_vertically(
    texts: DataFrame, depth: int, budget: int
) -> SuffixPartitioning:
    """Partition the prefixes of ``texts`` into groups of up to ``budget`` leaves.

    ``texts`` is the output of `select_text_and_language`. Requires one scan for each prefix length
    at which some prefix is still too frequent.
    """
    split = []
    cell_sizes = np.zeros(_NUM_CELLS, np.int64)
    threshold = None
    while len(split) < depth:
        broadcast_split = texts.sparkSession.sparkContext.broadcast(split)
        count_prefixes = partial(_count_prefixes, split=broadcast_split, depth=depth)
        partial_counts = texts.mapInArrow(count_prefixes, "prefix long, count long")
        with scratch_scope():
            counts = stage_and_release(
                partial_counts.groupBy("prefix").agg(F.expr("sum(count) AS count"))
            )
            if threshold is None:
                total = counts.agg(F.sum("count")).first()[0] or 0
                threshold = max(budget // 2, total // _MAX_SPLITS)
            is_split = (F.col("count") > threshold) & F.lit(len(split) + 1 < depth)
            hot_prefixes = counts.where(is_split).toArrow()["prefix"].to_numpy()
            # A complete suffix above the threshold is pre-aggregated into a few leaves.
            size = F.sum(F.least("count", F.lit(threshold)))
            cells = (
                counts.where(~is_split)
                .groupBy(F.pmod("prefix", F.lit(_NUM_CELLS)))
                .agg(size)
            )
            cell_ids, increments = (
                column.to_numpy() for column in cells.toArrow().columns
            )
        cell_sizes[cell_ids] += increments
        if not hot_prefixes.size:
            break
        split = [*split, np.sort(hot_prefixes)]
    return SuffixPartitioning(split, *_pack_cells(cell_sizes, budget))


def _pack_leaves(
    suffixes: _Suffixes, partitioning: SuffixPartitioning, depth: int
) -> Iterator[dict]:
    """Yield one compressed row per group with its leaves' counts, lengths, prefix lengths and words."""
    prefixes, prefix_lengths = _find_unsplit_prefixes(suffixes, partitioning.split)
    groups = partitioning.groups_of(prefixes)
    positions = np.arange(len(prefixes))
    columns = []
    suffix_hashes = np.zeros(len(positions), np.uint64)
    for offset in range(depth):
        word_ids = suffixes.words.take(positions + offset, mode="clip")
        columns.append(np.where(offset < suffixes.lengths, word_ids, -1))
        suffix_hashes = (
            suffix_hashes + columns[-1].astype(np.uint64)
        ) * GOLDEN_RATIO_64
    # Cluster leaves by first word to improve compression.
    order = argsort_hashes(suffixes.hashes << 48 | mix64(suffix_hashes) >> 16)
    order = order[
        np.argsort(
            groups[order].astype(np.min_scalar_type(groups.max())), kind="stable"
        )
    ]
    run_starts = np.flatnonzero(run_start_mask(*(column[order] for column in columns)))
    counts = np.diff(run_starts, append=len(order)).astype("<u4")
    leaves = order[run_starts]
    lengths = suffixes.lengths[leaves]
    groups = groups[leaves]
    leaf_words = flatten(
        suffixes.vocabulary.take(suffixes.words[concat_ranges(leaves, lengths)])
    )
    byte_offsets = leaf_words.offsets[lengths_to_offsets(lengths)]
    fields = counts, lengths.astype(np.uint8), prefix_lengths[leaves]
    for first, last in pairwise([*np.flatnonzero(run_start_mask(groups)), len(leaves)]):
        text = leaf_words.data[byte_offsets[first] : byte_offsets[last]]
        payload = b"".join([*(field[first:last] for field in fields), text])
        compressed = pa.compress(payload, "zstd", asbytes=True)
        row = groups[first], suffixes.lang, last - first, len(payload), compressed
        yield dict(zip(_LEAF_SCHEMA.names, row))


def _unpack_leaves(
    rows: list[dict],
) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
    """Decompress packed rows into their leaves' counts, lengths, prefix lengths and words."""
    parts = []
    for row in rows:
        payload = np.frombuffer(
            pa.decompress(row["packed"], row["n_bytes"], "zstd"), np.uint8
        )
        parts.append(np.split(payload, row["n_leaves"] * np.cumsum([4, 1, 1])))
    counts, lengths, prefix_lengths, text = map(np.concatenate, zip(*parts))
    words = FlatTexts(text, np.append(0, np.flatnonzero(text == _SPACE) + 1)).to_arrow()
    return counts.view("<u4").astype(np.int64), lengths, prefix_lengths, words


def _build_subtree_levels(
    rows: list[dict], min_count: int
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Build subtrees from packed leaves level by level, yielding each level's phrases and counts.

    Nodes below ``min_count`` are pruned unless they are shared with other groups.
    """
    counts, lengths, prefix_lengths, words = _unpack_leaves(rows)
    word_offsets = lengths_to_offsets(lengths)
    leaves = np.arange(len(counts))
    parents = np.zeros(len(leaves), np.int64)
    level = 0
    yield pa.array([""]), counts.sum(keepdims=True)
    while leaves.size:
        edges = factorize_values(words.take(word_offsets[leaves] + level))
        nodes = factorize_values(pa.array(parents << 32 | edges)).astype(np.int64)
        level = level + 1
        totals, representatives = np.zeros((2, nodes.max() + 1), np.int64)
        np.add.at(totals, nodes, counts[leaves])
        representatives[nodes] = leaves
        keep = (totals >= min_count) | (prefix_lengths[representatives] > level)
        paths = word_offsets[representatives[keep], None] + np.arange(level)
        word_lists = list_array(
            level * np.arange(len(paths) + 1), words.take(paths.ravel())
        )
        phrases = pc.binary_join(word_lists, b"").cast(pa.string())
        yield pc.utf8_rtrim(phrases, " "), totals[keep]
        is_active = keep[nodes] & (lengths[leaves] > level)
        leaves = leaves[is_active]
        parents = nodes[is_active]


def _build_group_subtrees(leaves: pa.Table, min_count: int) -> pa.Table:
    rows_by_lang, levels = {}, []
    for row in leaves.to_pylist():
        rows_by_lang.setdefault(row["lang"], []).append(row)
    for lang, rows in rows_by_lang.items():
        for level, (phrases, counts) in enumerate(
            _build_subtree_levels(rows, min_count)
        ):
            columns = (
                pa.repeat(lang, len(counts)),
                phrases,
                pa.repeat(level, len(counts)),
                counts,
            )
            levels.append(
                pa.table(list(columns), _NODE_SCHEMA.names).cast(_NODE_SCHEMA)
            )
    return pa.concat_tables(levels)


def count_phrases(
    texts: DataFrame, depth: int, min_count: int, budget: int = MAX_SUFFIXES_PER_GROUP
) -> DataFrame:
    """Count phrases of up to ``depth`` words that occur at least ``min_count`` times per ``lang``.

    ``texts`` is the output of `select_text_and_language`. The empty ``phrase``, with ``n_words`` 0,
    has the total number of words as its ``count``.
    """
    plan = partition_vertically(texts, depth, budget)
    broadcast_plan = texts.sparkSession.sparkContext.broadcast(tuple(plan))

    def emit_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for suffixes in _read_suffixes(batches, depth):
            rows = _pack_leaves(
                suffixes, SuffixPartitioning(*broadcast_plan.value), depth
            )
            yield pa.RecordBatch.from_pylist(list(rows), _LEAF_SCHEMA)

    def build_group(leaves: pa.Table) -> pa.Table:
        return _build_group_subtrees(leaves, min_count)

    leaves = texts.mapInArrow(emit_leaves, from_arrow_schema(_LEAF_SCHEMA))
    nodes = leaves.groupBy("prefix_group").applyInArrow(
        build_group, from_arrow_schema(_NODE_SCHEMA)
    )
    totals = nodes.groupBy("lang", "phrase", "n_words").agg(
        F.expr("sum(count) AS count")
    )
    return totals.where(F.col("count") >= min_count)

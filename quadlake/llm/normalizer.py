"""SentencePiece normalisation that tracks the source offset of each output byte."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from quadlake.llm.arrays import FlatTexts, lengths_to_offsets, concat_ranges
from quadlake.llm.words import SPACE

# The character SentencePiece uses to represent a space within pieces.
SPACE_MARK = "\u2581"


class Aligned(NamedTuple):
    """Flattened texts with a mapping from each byte to its offset in the source data."""

    data: np.ndarray
    offsets: np.ndarray
    origins: np.ndarray

    def without(self, indices: np.ndarray) -> "Aligned":
        """Return the texts with the bytes at ``indices`` removed. The indices must be sorted."""
        if not indices.size:
            return self
        offsets = self.offsets - np.searchsorted(indices, self.offsets)
        return Aligned(
            np.delete(self.data, indices), offsets, np.delete(self.origins, indices)
        )


def _find_occurrences(texts: FlatTexts | Aligned, pattern: bytes) -> np.ndarray:
    """Return the start offsets of ``pattern``, excluding matches that cross a text boundary."""
    starts = np.flatnonzero(texts.data == pattern[0])
    starts = starts[
        starts + len(pattern)
        <= texts.offsets[texts.offsets.searchsorted(starts, "right")]
    ]
    for i, byte in enumerate(pattern):
        starts = starts[texts.data[starts + i] == byte]
    return starts


def _character_starts(data: np.ndarray) -> np.ndarray:
    """Return the start offset of the UTF-8 character containing each byte."""
    starts = np.arange(len(data))
    continuation_indices = np.flatnonzero(data & 0xC0 == 0x80)
    for _ in range(3):
        starts[continuation_indices] = starts[continuation_indices - 1]
    return starts


class CharacterMap:
    """A model's compiled rules: a double-array trie of source strings, and their replacements."""

    def __init__(self, compiled: bytes):
        trie_bytes = int.from_bytes(compiled[:4], "little")
        units = np.frombuffer(compiled[4 : 4 + trie_bytes], "<u4").astype(np.int64)
        # Unpack the bit fields of each unit in the Darts-clone format.
        self._labels = units & 0x800000FF
        self._values = units & 0x7FFFFFFF
        self._has_leaf = units >> 8 & 1 == 1
        self._children = units >> 10 << ((units & 0x200) >> 6)
        self.replacements = np.frombuffer(compiled[4 + trie_bytes :], np.uint8)
        self._terminators = np.flatnonzero(self.replacements == 0)

    def matches(self, texts: FlatTexts) -> np.ndarray:
        """Return a (start, length, replacement start, replacement length) column per rule match."""
        results, length = [np.zeros((4, 0), np.int64)], 0
        starts = np.arange(len(texts.data) if self._labels.size else 0)
        nodes = np.repeat(self._children[:1], len(starts))
        is_boundary = np.zeros(len(starts) + 1, bool)
        is_boundary[texts.offsets if starts.size else 0] = True
        while starts.size:
            symbols = texts.data[starts + length]
            nodes, length = nodes ^ symbols, length + 1
            matched = np.flatnonzero(self._labels[nodes] == symbols)
            starts, nodes = starts[matched], nodes[matched]
            terminals = np.flatnonzero(self._has_leaf[nodes])
            nodes = nodes ^ self._children[nodes]
            repl_starts = self._values[nodes[terminals]]
            repl_lengths = (
                self._terminators[self._terminators.searchsorted(repl_starts)]
                - repl_starts
            )
            results.append(
                np.stack(
                    [
                        starts[terminals],
                        np.full(len(terminals), length),
                        repl_starts,
                        repl_lengths,
                    ]
                )
            )
            has_next = ~is_boundary[starts + length]
            starts, nodes = starts[has_next], nodes[has_next]
        return np.concatenate(results, axis=1)


def _select_leftmost_matches(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of the non-overlapping matches selected by a greedy left-to-right scan.

    Matches must be sorted by start offset. Only overlapping matches need a sequential check.
    """
    is_selected = np.ones(len(starts), bool)
    is_selected[1:] = starts[1:] >= np.maximum.accumulate(ends)[:-1]
    last_end = 0
    for i in np.flatnonzero(~is_selected).tolist():
        last_end = ends[i - 1] if is_selected[i - 1] else last_end
        is_selected[i] = starts[i] >= last_end
    return is_selected


class Normalizer(NamedTuple):
    """A SentencePiece model's normalisation rules.

    Attributes:
        protected: the model's user-defined pieces, which no rule may change.
        squeezes_spaces: whether to remove leading, trailing and repeated spaces.
        adds_space: whether to prepend a space to each text, or append it if ``space_is_suffix``.
    """

    rules: CharacterMap
    protected: Sequence[bytes]
    squeezes_spaces: bool
    adds_space: bool
    space_is_suffix: bool

    def normalize(self, texts: FlatTexts) -> tuple[Aligned, np.ndarray]:
        """Return the normalised texts with unescaped spaces, and each text's source end offset."""
        result, is_space = self._apply_rules(texts)
        starts = texts.offsets[:-1]
        ends = texts.offsets[1:].copy()
        if self.squeezes_spaces:
            non_space_indices = np.append(np.flatnonzero(~is_space), len(is_space))
            starts = non_space_indices[non_space_indices.searchsorted(starts)]
            result = result.without(_find_extra_spaces(result))
        if (mark_starts := _find_occurrences(result, SPACE_MARK.encode())).size:
            result = result._replace(data=result.data.copy())
            result.data[mark_starts] = SPACE
            result = result.without(
                concat_ranges(mark_starts + 1, np.full(len(mark_starts), 2))
            )
        is_non_empty = np.diff(texts.offsets) > 0
        if self.squeezes_spaces:
            non_space_ends = np.append(0, np.flatnonzero(result.data != SPACE) + 1)
            trimmed_ends = non_space_ends[
                non_space_ends.searchsorted(result.offsets[1:], "right") - 1
            ]
            trimmed_ends = np.maximum(trimmed_ends, result.offsets[:-1])
            trailing_counts = result.offsets[1:] - trimmed_ends
            ends[trailing_counts > 0] = result.origins[
                trimmed_ends[trailing_counts > 0]
            ]
            result = result.without(concat_ranges(trimmed_ends, trailing_counts))
            is_non_empty = np.diff(result.offsets) > 0
        needs_space = is_non_empty & self.adds_space
        insert_indices = (
            result.offsets[1:] if self.space_is_suffix else result.offsets[:-1]
        )
        origins = ends if self.space_is_suffix else starts
        padded = Aligned(
            np.insert(result.data, insert_indices[needs_space], SPACE),
            result.offsets + lengths_to_offsets(needs_space),
            np.insert(
                result.origins, insert_indices[needs_space], origins[needs_space]
            ),
        )
        return padded, ends

    def _apply_rules(self, texts: FlatTexts) -> tuple[Aligned, np.ndarray]:
        """Apply leftmost-longest replacements and flag source bytes that map to a single space."""
        matches = [
            self.rules.matches(texts) + np.array([[0], [0], [len(texts.data)], [0]])
        ]
        for piece in sorted(self.protected, key=len):
            starts = _find_occurrences(texts, piece)
            matches.append(np.stack([starts, np.full(len(starts), len(piece))] * 2))
        # Reverse so that protected pieces take precedence at each offset, then the longest rule.
        matches = np.concatenate(matches, axis=1)[:, ::-1]
        is_space = texts.data == SPACE
        if not matches.size:
            return Aligned(*texts, _character_starts(texts.data)), is_space
        matches = matches[:, np.unique(matches[0], return_index=True)[1]]
        starts, lengths, repl_starts, repl_lengths = matches[
            :, _select_leftmost_matches(matches[0], matches[0] + matches[1])
        ]
        read_starts = np.arange(len(texts.data))
        counts = np.ones(len(texts.data), np.int64)
        counts[concat_ranges(starts, lengths)] = 0
        read_starts[starts], counts[starts] = repl_starts, repl_lengths
        buffer = np.concatenate([texts.data, self.rules.replacements])
        maps_to_space = (repl_lengths == 1) & (buffer[repl_starts] == SPACE)
        is_space[concat_ranges(starts, lengths)] = np.repeat(maps_to_space, lengths)
        data = buffer[concat_ranges(read_starts, counts)]
        offsets = lengths_to_offsets(counts)[texts.offsets]
        return (
            Aligned(data, offsets, np.repeat(_character_starts(texts.data), counts)),
            is_space,
        )


def _find_extra_spaces(texts: Aligned) -> np.ndarray:
    """Return the offsets of leading and repeated spaces, except repeats within one replacement."""
    spaces = np.flatnonzero(texts.data == SPACE)
    is_text_start = np.isin(spaces, texts.offsets)
    is_run_start = is_text_start | (np.diff(spaces, prepend=-2) > 1)
    run_starts = np.flatnonzero(is_run_start)[np.cumsum(is_run_start) - 1]
    return spaces[
        is_text_start[run_starts]
        | (texts.origins[spaces] != texts.origins[spaces[run_starts]])
    ]

"""Vectorised word splitting and hashing for batches of texts."""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quadlake.llm.arrays import (
    GOLDEN_RATIO_64,
    FlatTexts,
    sliding_uint64,
    flatten,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)

SPACE = ord(" ")
# The UTF-8 lead bytes of U+3000 to U+9FFF: Chinese characters, kana and their punctuation.
_FIRST_IDEOGRAPH, _LAST_IDEOGRAPH = 0xE3, 0xE9

# ASCII punctuation and control characters become spaces; all other bytes are unchanged.
_PUNCTUATION_TO_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else SPACE for byte in range(256)
)


class Words(NamedTuple):
    """The words of `FlatTexts`: hashes, byte spans in the flat data, and offsets per text."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def normalize_texts(texts: pa.Array) -> FlatTexts:
    """Lowercase texts and replace each ASCII punctuation mark with a space."""
    data, offsets = flatten(pc.utf8_lower(texts))
    return FlatTexts(
        np.frombuffer(data.tobytes().translate(_PUNCTUATION_TO_SPACE), np.uint8),
        offsets,
    )


def split_words(
    texts: FlatTexts, ideographs_apart: bool = False, hashed: bool = True
) -> Words:
    """Split texts into words on ASCII spaces and control characters.

    Chinese and Japanese have no spaces. With ``ideographs_apart``, each such character is a word.
    Hashing accounts for over half of the cost, so the hashes are None unless ``hashed`` is true.
    """
    in_word = texts.data > SPACE
    joined = np.zeros(len(in_word) + 1, bool)
    joined[1:-1] = in_word[1:] & in_word[:-1]
    joined[texts.offsets] = False
    if ideographs_apart:
        leads = np.flatnonzero(texts.data[:-2] >= _FIRST_IDEOGRAPH)
        leads = leads[texts.data[leads] <= _LAST_IDEOGRAPH]
        # Match only complete characters, so a slice of malformed text splits as it does in context.
        for step in (1, 2):
            leads = leads[
                joined[leads + step] & (texts.data[leads + step] >> 6 == 0b10)
            ]
        joined[leads] = joined[leads + 3] = False
    starts = np.flatnonzero(in_word & ~joined[:-1])
    ends = np.flatnonzero(in_word & ~joined[1:]) + 1
    hashes = hash_spans(texts.data, starts, ends) if hashed else None
    return Words(hashes, starts, ends, np.searchsorted(starts, texts.offsets))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash non-empty spans, eight bytes at a time."""
    chunks = sliding_uint64(data)

    def hash_chunks(pos: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        unused_bits = (8 * np.maximum(8 - remaining, 0)).view(np.uint64)
        return mix64(
            (chunks[pos] << unused_bits) + remaining.view(np.uint64) * GOLDEN_RATIO_64
        )

    lengths = ends - starts
    hashes = hash_chunks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    counts = (lengths[long_spans] - 1) // 8
    pos = np.repeat(starts[long_spans], counts) + 8 * concat_ranges(1, counts)
    tail_hashes = hash_chunks(pos, np.repeat(ends[long_spans], counts) - pos)
    hashes[long_spans] += np.add.reduceat(tail_hashes, lengths_to_offsets(counts)[:-1])
    return hashes


def hash_ngrams(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every n-gram of ``width`` consecutive words."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        hashes = mix64(hashes[:-step] * GOLDEN_RATIO_64 + hashes[step:])
        covered = covered + step
    return hashes


def sort_within_texts(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a copy of ``values`` sorted within each text."""
    values = values.copy()
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    return values

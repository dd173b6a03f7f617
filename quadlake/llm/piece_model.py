"""SentencePiece encoder that returns token IDs with their byte offsets in the source text."""

from collections import defaultdict
from itertools import chain

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from quadlake.llm.arrays import (
    FlatTexts,
    flatten,
    list_array,
    lengths_to_offsets,
    concat_ranges,
    struct_array,
)
from quadlake.llm.normalizer import SPACE_MARK, CharacterMap, Normalizer
from quadlake.llm.words import SPACE

# Field numbers and enum values of the SentencePiece model protobuf.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_PIECE_TEXT = 1
_PIECE_TYPE = 3
_USER_DEFINED = 4
_BYTE = 6
_MODEL_TYPE, _SPACE_IS_SUFFIX, _BPE = 3, 24, 2
_CHARACTER_MAP = 2
_ADDS_SPACE = 3
_SQUEEZES_SPACES = 4
_ESCAPES_SPACES = 5
_VARINT = 0
_DELIMITED = 2
_FIXED_BYTES = {1: 8, 5: 4}


def _read_varint(message: bytes, pos: int) -> tuple[int, int]:
    value = shift = 0
    while message[pos] > 127:
        value = value | (message[pos] & 127) << shift
        shift = shift + 7
        pos = pos + 1
    return value | message[pos] << shift, pos + 1


def _fields(message: bytes) -> dict[int, list]:
    """Parse a protobuf message into lists of values keyed by field number."""
    fields, pos = defaultdict(list), 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        value, pos = (
            (_FIXED_BYTES[tag & 7], pos)
            if tag & 7 in _FIXED_BYTES
            else _read_varint(message, pos)
        )
        if tag & 7 != _VARINT:
            value, pos = message[pos : pos + value], pos + value
        fields[tag >> 3].append(value)
    return fields


def _parse_settings(messages: list[bytes]) -> dict:
    """Merge partial protobuf messages, keeping the last value of each field."""
    return {
        field_number: values[-1]
        for field_number, values in _fields(b"".join(messages)).items()
    }


def _disable_normalizer(model: bytes) -> bytes:
    """Return the serialized model with overrides appended that disable text normalization."""
    tags = (_CHARACTER_MAP << 3 | _DELIMITED, _ADDS_SPACE << 3, _SQUEEZES_SPACES << 3)
    overrides = b"".join(bytes([tag, 0]) for tag in tags)
    return model + bytes([_NORMALIZER << 3 | _DELIMITED, len(overrides)]) + overrides


class PieceEncoder:
    """Normalizes text, tokenizes it with SentencePiece and aligns the tokens to the source."""

    def __init__(self, model: bytes):
        fields = _fields(model)
        trainer_spec = _parse_settings(fields[_TRAINER])
        normalizer_spec = _parse_settings(fields[_NORMALIZER])
        if not normalizer_spec.get(_ESCAPES_SPACES, True):
            raise ValueError("Models that keep spaces unescaped are not supported")
        pieces = [_parse_settings([piece]) for piece in fields[_PIECES]]
        piece_types = [piece.get(_PIECE_TYPE) for piece in pieces]
        unescaped_pieces = [
            piece[_PIECE_TEXT].replace(SPACE_MARK.encode(), b" ") for piece in pieces
        ]
        self._normalizer = Normalizer(
            CharacterMap(normalizer_spec.get(_CHARACTER_MAP, b"")),
            [
                piece[_PIECE_TEXT]
                for piece, piece_type in zip(pieces, piece_types)
                if piece_type == _USER_DEFINED
            ],
            squeezes_spaces=bool(normalizer_spec.get(_SQUEEZES_SPACES, True)),
            adds_space=bool(normalizer_spec.get(_ADDS_SPACE, True)),
            space_is_suffix=bool(trainer_spec.get(_SPACE_IS_SUFFIX)),
        )
        self._sizes = np.array(
            [
                1 if t == _BYTE else len(text)
                for text, t in zip(unescaped_pieces, piece_types)
            ]
        )
        self._merger = SentencePieceProcessor(model_proto=_disable_normalizer(model))
        # If no BPE merge can cross a word boundary, each distinct word is encoded only once.
        has_multiword_pieces = any(
            b" " in text.lstrip(b" ") for text in unescaped_pieces
        )
        self._merges_by_word = (
            trainer_spec.get(_MODEL_TYPE) == _BPE and not has_multiword_pieces
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a struct of token ``ids`` and source byte ``starts`` and ``ends``."""
        source = flatten(texts)
        (data, offsets, source_positions), source_ends = self._normalizer.normalize(
            source
        )
        ids, token_lengths = self._segment(FlatTexts(data, offsets))
        byte_offsets = lengths_to_offsets(token_lengths)
        piece_offsets = np.searchsorted(byte_offsets, offsets)
        counts = np.diff(piece_offsets)
        starts = (
            source_positions[byte_offsets[:-1]] - np.repeat(source.offsets[:-1], counts)
        ).astype(np.int32)
        ends = np.roll(starts, -1)
        ends[piece_offsets[1:][counts > 0] - 1] = (source_ends - source.offsets[:-1])[
            counts > 0
        ]
        columns = {"ids": ids, "starts": starts, "ends": ends}
        return struct_array(
            **{name: list_array(piece_offsets, v) for name, v in columns.items()}
        )

    def _segment(self, texts: FlatTexts) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize normalized texts into flat arrays of token IDs and token byte lengths."""
        is_boundary = np.zeros(len(texts.data) + 1, bool)
        if self._merges_by_word:
            is_boundary[1:-1] = (texts.data[1:] == SPACE) & (texts.data[:-1] != SPACE)
        is_boundary[texts.offsets] = True
        words = (
            FlatTexts(texts.data, np.flatnonzero(is_boundary))
            .to_arrow()
            .dictionary_encode()
        )
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        encoded = (
            self._merger.encode(distinct_words, num_threads=1) if distinct_words else []
        )
        counts = np.fromiter(map(len, encoded), np.int64, len(encoded))
        offsets = lengths_to_offsets(counts)
        ids = np.fromiter(chain.from_iterable(encoded), np.int32)
        token_lengths = self._sizes[ids]
        unk_indices = np.flatnonzero(ids == self._merger.unk_id())
        for word_idx in np.unique(np.searchsorted(offsets, unk_indices, "right") - 1):
            surfaces = self._merger.encode(
                distinct_words[word_idx].decode(), out_type=str
            )
            surface_lengths = [
                len(surface.replace(SPACE_MARK, " ").encode()) for surface in surfaces
            ]
            token_lengths[offsets[word_idx] : offsets[word_idx + 1]] = surface_lengths
        word_indices = words.indices.to_numpy()
        token_indices = concat_ranges(offsets[word_indices], counts[word_indices])
        return ids[token_indices], token_lengths[token_indices]

"""Encode texts into SentencePiece ids with their source spans, and decode ids into texts.

Neither operation shuffles. The model file is read once on the driver and serialised with the tasks,
so executors do not need access to the file.
"""

from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from quadlake.llm.arrays import struct_array, iter_text_slices
from quadlake.llm.corpus import apply_session_defaults, valid_text, with_struct_fields
from quadlake.llm.piece_model import PieceEncoder

_ENCODING_SCHEMA = "ids array<int>, starts array<int>, ends array<int>"
# Each distinct word is merged once per slice, so larger slices save work, but span alignment needs
# about 35 times the slice size in memory.
_SLICE_BYTES, _SLICE_ROWS = 256 << 10, 10_000


def _decode(processor: SentencePieceProcessor, ids: pa.Array) -> pa.Array:
    rows = ids.to_numpy(zero_copy_only=False)
    texts = [None if row is None else processor.decode(row.tolist()) for row in rows]
    return pa.array(texts, pa.string())


def with_token_ids(docs: DataFrame, model_file: str, decode: bool = False) -> DataFrame:
    """Add the token ``ids`` of ``text``, without BOS and EOS, and their ``starts`` and ``ends``.

    The ids match SentencePiece's output. Piece ``i`` spans bytes ``starts[i]`` up to ``ends[i]``
    of the UTF-8 text. When one character or rule produces several pieces, the last gets the span
    and the others get empty spans. With ``decode``, ``decoded`` is the text decoded from the ids.

    Each row is encoded independently and without truncation. A null or empty text produces empty
    lists, and invalid UTF-8 bytes are first replaced with U+FFFD.
    """
    model = Path(model_file).read_bytes()
    encoder = PieceEncoder(model)
    decoder = SentencePieceProcessor(model_proto=model) if decode else None

    def encode_pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # Pieces use five times the memory of their text, so yield each slice immediately.
        for texts in batches:
            for _, text_slice in iter_text_slices(texts, _SLICE_BYTES, _SLICE_ROWS):
                encoded = encoder.encode(text_slice)
                fields = dict(zip(encoded.type.names, encoded.flatten()))
                if decode:
                    fields["decoded"] = _decode(decoder, fields["ids"])
                yield struct_array(**fields)
            # Workers are reused, and Arrow would otherwise retain memory freed by earlier tasks.
            pa.default_memory_pool().release_unused()

    encode = F.arrow_udf(
        encode_pieces, _ENCODING_SCHEMA + (", decoded string" if decode else "")
    )
    return with_struct_fields(apply_session_defaults(docs), encode(valid_text()))


def decode_token_ids(ids: Column | str, model_file: str) -> Column:
    """Decode a list of ids into text. A null list returns null, and null ids are skipped."""
    decoder = SentencePieceProcessor(model_proto=Path(model_file).read_bytes())

    def decode_pieces(id_lists: pa.Array) -> pa.Array:
        return _decode(decoder, id_lists)

    return F.arrow_udf(decode_pieces, "string")(F.array_compact(ids))

"""Shared helpers and input conventions for document tables.

A document has an integer ``doc_id`` and a ``text``; null text is treated as empty. Both columns may
contain duplicates and nulls: per-document results are keyed by the id and a hash of the text, so
duplicate rows get the same result and different texts with the same id get separate results.
Other columns pass through unchanged, unless a result column of the same name overwrites them.
"""

from threading import Lock

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quadlake.llm.arrays import (
    FlatTexts,
    flatten,
    list_array,
    merge_intervals,
    lengths_to_offsets,
    run_start_mask,
    struct_array,
)
from quadlake.operators.joins import lookup_join
from quadlake.session import configure
from quadlake.storage.scratch import stage

DOCUMENT_KEY = ("doc_id", "text_key")
BYTE_SPANS_SCHEMA = "array<struct<start: bigint, end: bigint>>"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# The config is session-wide, so track each session's original value and number of active writes.
_cleanup_overrides: dict[SparkSession, tuple[str, int]] = {}
_cleanup_overrides_lock = Lock()


def apply_session_defaults(rows: DataFrame) -> DataFrame:
    """Apply defaults for any configs unset in the DataFrame's session and return ``rows``."""
    configure(rows.sparkSession)
    return rows


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet file or directory at ``<folder>/<name>.parquet``."""
    return apply_session_defaults(spark.read.parquet(f"{folder}/{name}.parquet"))


def _update_cleanup_refcount(spark: SparkSession, change: int) -> None:
    """Enable shuffle cleanup while any thread is writing; restore the config after the last one."""
    with _cleanup_overrides_lock:
        original, refcount = _cleanup_overrides.pop(spark, None) or (
            spark.conf.get(_SHUFFLE_CLEANUP_CONF),
            0,
        )
        if refcount := refcount + change:
            _cleanup_overrides[spark] = original, refcount
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true" if refcount else original)


def stage_and_release(rows: DataFrame) -> DataFrame:
    """Materialize a plan that shuffles the corpus and release its shuffle files immediately."""
    _update_cleanup_refcount(rows.sparkSession, +1)
    try:
        return stage(rows)
    finally:
        _update_cleanup_refcount(rows.sparkSession, -1)


def text_bytes() -> Column:
    """Return the ``text`` column as binary, treating null as empty."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")


def valid_text() -> Column:
    """Return the ``text`` column with invalid UTF-8 sequences replaced by U+FFFD."""
    return F.make_valid_utf8(text_bytes().cast("string"))


def _document_key() -> list[Column]:
    return [
        F.expr("bigint(doc_id) AS doc_id"),
        F.xxhash64(text_bytes()).alias("text_key"),
    ]


def select_keyed_texts(docs: DataFrame, text: Column) -> DataFrame:
    """Select the `DOCUMENT_KEY` columns and the given ``text`` expression."""
    return apply_session_defaults(docs).select(*_document_key(), text.alias("text"))


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``rows``."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


def left_join_by_key(rows: DataFrame, key: Column, lookup_df: DataFrame) -> DataFrame:
    """Left join the non-key columns of ``lookup_df``, which must have one row per ``key``."""
    key_name = unique_column_name(rows, "_key")
    value_columns = [column for column in lookup_df.columns if column != "key"]
    keyed_df = rows.withColumn(key_name, key).drop(*value_columns)
    return lookup_join(
        keyed_df, lookup_df.withColumnRenamed("key", key_name), key_name, "left"
    ).drop(key_name)


def join_by_document_key(docs: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Left join ``docs`` with ``lookup_df``, which must have one row per `DOCUMENT_KEY`."""
    keyed_df = lookup_df.withColumn("key", F.struct(*DOCUMENT_KEY)).drop(*DOCUMENT_KEY)
    return left_join_by_key(docs, F.struct(*_document_key()), keyed_df)


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Expand an expensive struct into columns, evaluating it once regardless of later filters."""
    temp_name = unique_column_name(rows, "_fields")
    rows = rows.select("*", F.explode(F.array(struct)).alias(temp_name))
    fields = rows.schema[temp_name].dataType.names
    return rows.withColumns({field: F.col(temp_name)[field] for field in fields}).drop(
        temp_name
    )


def remove_spans(spans: Column) -> Column:
    """Remove byte ``spans`` (see `BYTE_SPANS_SCHEMA`) from ``text``.

    Returns a struct of the remaining bytes (``kept``) and the merged spans (``removed``).
    """

    def remove_batch_spans(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        data, offsets = flatten(texts)
        rows = pc.list_parent_indices(span_lists).to_numpy()
        starts, ends = (field.to_numpy() for field in span_lists.flatten().flatten())
        first_indices, ends = merge_intervals(run_start_mask(rows), starts, ends)
        rows = rows[first_indices]
        starts = starts[first_indices]
        boundaries = (np.stack([starts, ends]) + offsets[rows]).T.ravel()
        segment_lengths = np.diff(boundaries, prepend=0, append=len(data))
        keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
        span_offsets = np.searchsorted(rows, np.arange(len(offsets)))
        return struct_array(
            kept=FlatTexts(
                data[keep_mask],
                offsets - lengths_to_offsets(ends - starts)[span_offsets],
            ).to_arrow(),
            removed=list_array(span_offsets, struct_array(start=starts, end=ends)),
        )

    sorted_spans = F.sort_array(F.coalesce(spans, F.array().cast(BYTE_SPANS_SCHEMA)))
    return F.arrow_udf(remove_batch_spans, f"kept binary, removed {BYTE_SPANS_SCHEMA}")(
        text_bytes(), sorted_spans
    )

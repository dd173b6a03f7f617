"""Extract new and changed documents from the NDJSON person feed.

Most records match the stored version, so validation and change detection run on a narrow line index
and only changed documents are serialized. Lines that are byte-identical to one in the previous load
skip parsing. Unredacted text is never shuffled: `bloom` filters lines within their partitions.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadlake.actions import union_all
from quadlake.entities import PERSON
from quadlake.operators.bloom import apply_to_candidates
from quadlake.operators.changes import IS_CHANGE, mark_changes
from quadlake.operators.joins import lookup_join
from quadlake.operators.ordering import SkewAwareWindow, position
from quadlake.sources.arrays import explode_response_elements
from quadlake.sources.ndjson import (
    classify_lines,
    hashed_fingerprints,
    line_documents,
    line_fingerprints,
    line_hash,
)
from quadlake.storage.scratch import stage

FEED_ORDER = ("run_date", "received_at", "line_id")
BATCH_KEY = ("run_date", "batch_id")
IS_REJECTED = "kind IN ('malformed', 'no_key', 'failed_batch')"
# Reserve more IDs per day than a day's responses can contain, so line IDs never collide.
LINES_PER_DAY = 2**46


def array_responses_to_lines(responses: DataFrame) -> DataFrame:
    """Convert array responses (run_date, batch_id, received_at, body) to redacted feed lines.

    Responses are deduplicated, and each invalid response becomes a single malformed line.
    """
    elements = stage(
        explode_response_elements(
            responses.select(*BATCH_KEY, "received_at", "body")
        ).distinct()
    )
    window = SkewAwareWindow(
        elements, ["run_date"], ["received_at", "batch_id", "element_no"]
    )
    record_expr = """'{"type":"record","data":' || coalesce(person_data, '{}') || '}'"""
    return window.annotate(elements, place=position()).selectExpr(
        f"unix_date(run_date) * {LINES_PER_DAY}L + place AS line_id",
        *BATCH_KEY,
        "received_at",
        f"if(outcome = 'failed', outcome, {record_expr}) AS line_text",
    )


def index_lines(lines: DataFrame) -> DataFrame:
    """Stage one row per distinct line, with its kind, person ID and redacted document fingerprint."""
    return stage(line_fingerprints(lines).distinct())


def index_with_hashes(lines: DataFrame, line_cache: DataFrame | None) -> DataFrame:
    """Like `index_lines`, but add ``line_hash`` and skip parsing lines in the `seen_lines` cache."""
    if line_cache is None:
        return stage(hashed_fingerprints(lines).distinct())
    hashes = lines.withColumn("line_hash", line_hash()).drop("line_text")
    joined = stage(lookup_join(hashes, line_cache, "line_hash", "left"))
    cache_hits = joined.filter("person_id IS NOT NULL").withColumn(
        "kind", F.lit("record")
    )
    cache_misses = joined.filter("person_id IS NULL")
    parsed = apply_to_candidates(hashed_fingerprints, lines, cache_misses, "line_id")
    return stage(parsed.unionByName(cache_hits).distinct())


def seen_lines(line_index: DataFrame) -> DataFrame:
    """Build the next load's line cache from the output of `index_with_hashes`."""
    return (
        line_index.select("line_hash", "person_id", "fingerprint").dropna().distinct()
    )


def index_without_fingerprints(lines: DataFrame) -> DataFrame:
    """Like `index_lines`, but omit fingerprints, which require running Python on every line."""
    return stage(classify_lines(lines).distinct())


def failed_batches(classified_lines: DataFrame) -> DataFrame:
    """Return the keys of batches with a malformed line, whose responses may be incomplete."""
    return classified_lines.filter("kind = 'malformed'").select(*BATCH_KEY).distinct()


def mark_failed_batches(line_index: DataFrame) -> DataFrame:
    """Set ``kind`` to 'failed_batch' for records in failed batches."""
    failed = failed_batches(line_index).selectExpr("*", "true AS _failed")
    kind_expr = F.expr("if(_failed AND kind = 'record', 'failed_batch', kind)")
    return (
        lookup_join(line_index, failed, BATCH_KEY, "left")
        .withColumn("kind", kind_expr)
        .drop("_failed")
    )


def get_rejected_lines(line_index: DataFrame) -> DataFrame:
    """Return rejected lines with their ``reason``, omitting the unredacted text."""
    return line_index.filter(IS_REJECTED).selectExpr(
        "line_id", *BATCH_KEY, "kind AS reason", "person_id"
    )


def read_records(
    lines: DataFrame, redacted: Sequence[str] = PERSON.sensitive
) -> DataFrame:
    """Return the documents from successful batches, deduplicated by ``line_id``."""
    numbered = line_documents(lines, redacted).withColumn(
        "copy", F.monotonically_increasing_id()
    )
    parsed = stage(numbered)
    line_counts = parsed.groupBy("line_id").agg(
        F.expr("min(copy) first_copy"), F.expr("count(*) n")
    )
    valid_records = lookup_join(
        parsed.filter("kind = 'record'"), failed_batches(parsed), BATCH_KEY, "left_anti"
    )
    with_first_copy = lookup_join(
        valid_records, line_counts.filter("n > 1").drop("n"), "line_id", "left"
    )
    return with_first_copy.filter("copy = coalesce(first_copy, copy)").drop(
        "kind", "copy", "first_copy"
    )


def compare_records(
    records: DataFrame, line_index: DataFrame, stored_fingerprints: DataFrame
) -> DataFrame:
    """Add ``change_kind`` to ``records``, a subset of ``line_index``, comparing in feed order."""
    window = SkewAwareWindow(line_index, PERSON.keys, FEED_ORDER)
    return mark_changes(records.filter("kind = 'record'"), stored_fingerprints, window)


def load_changed_documents(lines: DataFrame, compared_records: DataFrame) -> DataFrame:
    """Return the new and changed ``compared_records`` with their redacted ``person_data``."""
    changes = stage(
        compared_records.filter(IS_CHANGE).drop("kind", "person_id", "line_hash")
    )
    raw_lines = lines.select("line_id", "line_text")
    parsed = apply_to_candidates(line_documents, raw_lines, changes, "line_id")
    documents = parsed.select("line_id", "person_id", "person_data")
    return changes.join(documents.dropDuplicates(["line_id"]), "line_id")


def audit_batches(line_index: DataFrame, compared_records: DataFrame) -> DataFrame:
    """Return each batch's record counts by outcome and its inserted and unchanged person IDs."""
    outcomes = union_all(
        [
            line_index.select(*BATCH_KEY, "kind"),
            compared_records.select(*BATCH_KEY, "change_kind", "person_id"),
        ]
    )
    is_inserted = IS_CHANGE
    is_unchanged = f"NOT ({IS_CHANGE})"
    received_count = f"count_if(kind = 'record' OR {IS_REJECTED})"
    return outcomes.groupBy(*BATCH_KEY).agg(
        F.expr("count_if(kind = 'malformed') > 0 AS failed"),
        F.expr(f"{received_count} AS received"),
        F.expr(f"count_if({is_inserted}) AS inserted"),
        F.expr(f"count_if({is_unchanged}) AS unchanged"),
        F.expr(f"{received_count} - count(change_kind) AS rejected"),
        F.expr(
            f"sort_array(collect_set(if({is_inserted}, person_id, NULL))) AS inserted_ids"
        ),
        F.expr(
            f"sort_array(collect_set(if({is_unchanged}, person_id, NULL))) AS unchanged_ids"
        ),
    )

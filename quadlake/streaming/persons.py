"""Streaming jobs for the person feed. Malformed lines are rejected without failing their batch.

Per-person state lives in a stored table rather than Spark's keyed state, which sends all of a
person's lines in a micro-batch to one task; a placeholder account can make up much of the feed. The
table is keyed, so a micro-batch reads only its persons' buckets, however long the stream has run.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quadlake.actions import create_small_df, union_all
from quadlake.entities import PERSON
from quadlake.jobs.layers import Layers, versions_from_changes
from quadlake.operators import feed
from quadlake.operators.changes import IS_CHANGE, mark_changes
from quadlake.operators.joins import semi_join_on_keys
from quadlake.operators.ordering import SkewAwareWindow, latest_per_key, running_total
from quadlake.sources.ndjson import classify_lines, line_fingerprints
from quadlake.sources.tables import filter_by_run_dates
from quadlake.storage.store import Load, Store
from quadlake.streaming.sink import get_run_dates, start_exactly_once_stream

PROGRESS_WINDOW = "15 seconds"

# Parquet predicate pushdown works on numeric columns, but not on TIMESTAMP_NTZ.
_RECEIVED_MICROS = "timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01', received_at)"


def _append_new_lines(
    batch_df: DataFrame, load: Load, build_index: Callable = line_fingerprints
) -> DataFrame:
    """Deduplicate lines across micro-batches, append their index to ``lines`` and return it."""
    index = (
        build_index(batch_df)
        .distinct()
        .withColumn("received_micros", F.expr(_RECEIVED_MICROS))
    )
    if "lines" in load.store:
        # A duplicate has the same date and timestamp as its original, so other files are skipped.
        run_dates, min_micros = batch_df.selectExpr(
            "collect_set(run_date)", f"min({_RECEIVED_MICROS})"
        ).first()
        seen = filter_by_run_dates(load.store.read("lines"), run_dates).filter(
            F.col("received_micros") >= min_micros
        )
        index = index.join(seen, "line_id", "left_anti")
    return load.append("lines", index, partition_by=["run_date"]).drop(
        "received_micros"
    )


def count_rejected_lines(store: Store) -> DataFrame:
    """Count the lines that a stream has rejected so far, by run date and reason."""
    return (
        feed.get_rejected_lines(store.read("lines"))
        .groupBy("run_date", "reason")
        .count()
    )


def load_layers(
    lines: DataFrame, layers: Layers, every: str | None = None
) -> StreamingQuery:
    """Start a stream that updates the three person layers. Micro-batches must be in feed order.

    Each micro-batch is published under the policies in effect when it starts.
    """

    def write_batch(batch_df: DataFrame, load: Load) -> None:
        layers.update_policies()
        index = _append_new_lines(batch_df, load)
        compared = feed.compare_records(index, index, layers.fingerprints(index))
        versions = versions_from_changes(
            feed.load_changed_documents(batch_df, compared), PERSON, ["line_id"]
        )
        layers.refresh(load, layers.append_history(load, versions))

    return start_exactly_once_stream(lines, layers.store, write_batch, every)


def emit_changes(
    lines: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Append to ``versions`` each redacted document that differs from its person's previous one."""
    empty_state = create_small_df(
        store.spark, [], "person_id string, fingerprint string, version_no bigint"
    )

    def write_batch(batch_df: DataFrame, load: Load) -> None:
        index = _append_new_lines(batch_df, load)
        previous_state = (
            store.read_keys("known", index) if "known" in store else empty_state
        )
        window = SkewAwareWindow(index, PERSON.keys, feed.FEED_ORDER)
        changes = mark_changes(
            index.filter("kind = 'record'"), previous_state, window
        ).filter(IS_CHANGE)
        version_increments = union_all(
            [
                window.settle(changes).selectExpr("*", "1L AS step"),
                previous_state.selectExpr("person_id", "version_no AS step"),
            ]
        )
        versioned = window.annotate(
            version_increments, version_no=running_total("step")
        ).drop("step")
        emitted = load.append(
            "versions", feed.load_changed_documents(batch_df, versioned)
        )
        latest_state = latest_per_key(
            emitted.select(*previous_state.columns), PERSON.keys, ["version_no"]
        )
        load.upsert("known", latest_state, PERSON.keys, bucket_by=PERSON.keys)

    return start_exactly_once_stream(lines, store, write_batch, every)


def track_progress(
    lines: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain line, record and malformed-line counts in ``progress``, per run and time window.

    Micro-batches may arrive in any order: late lines are counted and late duplicates are ignored.
    """
    keys = ["run_date", "window_start"]
    count_conditions = {
        "line_count": "true",
        "records": "kind = 'record'",
        "malformed": "kind = 'malformed'",
    }

    def write_batch(batch_df: DataFrame, load: Load) -> None:
        new_lines = _append_new_lines(batch_df, load, classify_lines)
        counts = new_lines.select(
            "run_date",
            F.window("received_at", PROGRESS_WINDOW).start.alias("window_start"),
            *(
                F.expr(f"bigint({condition}) AS {name}")
                for name, condition in count_conditions.items()
            ),
        )
        if "progress" in store:
            previous_counts = filter_by_run_dates(
                store.read("progress"), get_run_dates(new_lines)
            )
            counts = counts.unionByName(
                semi_join_on_keys(previous_counts, counts, keys)
            )
        totals = counts.groupBy(*keys).agg(
            *(F.sum(name).alias(name) for name in count_conditions)
        )
        load.upsert("progress", totals, keys)

    return start_exactly_once_stream(lines, store, write_batch, every)

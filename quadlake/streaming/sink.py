"""Write a stream to a store, publishing one load per micro-batch.

Streaming state lives in the store's tables, by run date, rather than in Spark's state store. So
executor state does not grow, late rows are never dropped, and a micro-batch reads only its own
dates. Small loads from successive micro-batches are compacted as they accumulate.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from quadlake.actions import collect_bounded
from quadlake.storage.scratch import scratch_scope
from quadlake.storage.store import Load, Store

STREAM_ID_PROPERTY = "sql.streaming.queryId"


def get_run_dates(df: DataFrame) -> list[date]:
    """Return the distinct run dates in a micro-batch."""
    return [
        row.run_date
        for row in collect_bounded(df.select("run_date").distinct(), "run dates")
    ]


def start_exactly_once_stream(
    stream: DataFrame,
    store: Store,
    write_batch: Callable[[DataFrame, Load], None],
    every: str | None = None,
) -> StreamingQuery:
    """Start or resume a stream that commits each micro-batch exactly once.

    The checkpoint lives in the store, and the batch ID is committed atomically with the tables, so
    a micro-batch that Spark replays after a restart is either fully reprocessed or skipped.
    ``every`` is the trigger interval, such as "1 minute". Without it, the stream processes the
    available data and stops.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Batch IDs restart with a new checkpoint, which also gives the stream a new query ID.
        commit_id = f"{store.spark.sparkContext.getLocalProperty(STREAM_ID_PROPERTY)}/{batch_id}"
        if commit_id == store.notes.get("last_piece"):
            return
        load = store.begin()
        with scratch_scope():
            write_batch(batch_df, load)
        for table_name in list(load.tables):
            load.tidy(table_name)
        load.publish(last_piece=commit_id)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream.writeStream.option("checkpointLocation", f"{store.folder}/_checkpoint")
        .trigger(**trigger)
        .foreachBatch(process_batch)
        .start()
    )

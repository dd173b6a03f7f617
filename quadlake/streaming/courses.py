"""Streaming ingestion of course responses."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from quadlake.jobs.course import store_courses
from quadlake.jobs.layers import Layers
from quadlake.operators.courses import parse_course_pages
from quadlake.storage.scratch import stage
from quadlake.storage.store import Load
from quadlake.streaming.sink import start_exactly_once_stream


def load_layers(
    responses: DataFrame, layers: Layers, every: str | None = None
) -> StreamingQuery:
    """Start a stream that updates the course layers and quarantine for all terms.

    Micro-batches must contain complete run dates, in date order, because a page's result depends on
    all of its attempts. Each micro-batch is published under the policies in effect when it starts.
    """

    def write_batch(batch_df: DataFrame, load: Load) -> None:
        layers.update_policies()
        parsed_pages = stage(parse_course_pages(batch_df), layers.store.spark)
        layers.refresh(load, store_courses(load, layers, parsed_pages))

    return start_exactly_once_stream(responses, layers.store, write_batch, every)

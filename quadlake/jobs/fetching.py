"""Fetch from remote services and persist the responses so downstream steps never refetch."""

import logging
import time
from collections.abc import Iterator
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadlake.entities import PERSON
from quadlake.functions import json_values
from quadlake.operators.joins import semi_join_on_keys
from quadlake.operators.ordering import SkewAwareWindow, position
from quadlake.sources.arrays import read_reply
from quadlake.sources.ndjson import get_person_id, read_line
from quadlake.sources.remote import Endpoint, Retry, SendFunction, fetch
from quadlake.storage.scratch import stage
from quadlake.storage.store import Store

log = logging.getLogger(__name__)

# Maximum factor by which the size can grow from one wave of requests to the next.
WAVE_GROWTH_FACTOR = 16


def _redact_document(document: dict) -> tuple[str, str]:
    json_values.remove(document, PERSON.sensitive)
    return get_person_id(document), json_values.render(document)


def redacted_array(body: str) -> list[tuple[str, str]] | None:
    """Like `redacted_records`, but for the legacy person API, which returns a JSON array."""
    elements = read_reply(body)
    if any(outcome == "failed" for _, outcome, *_ in elements):
        return None
    return [(person_id, document) for *_, person_id, document in elements if person_id]


def redacted_records(body: str) -> list[tuple[str, str]] | None:
    """Parse an NDJSON response into (person_id, redacted document) pairs, or None if malformed.

    This runs in the task that received the response, so sensitive fields never leave its memory.
    """
    records = []
    for kind, document in map(read_line, body.split("\n")):
        if kind == "malformed":
            return None
        if kind == "record":
            records.append(_redact_document(document))
    return records


# Per-service limits: maximum attempts, retry delay in seconds, and concurrent requests.
ID_SOURCES = Endpoint(
    ("run_date", "source_name", "page_id"),
    Retry(3, delay=30),
    in_flight=5,
    per="source_name",
    row_keys=("data", "rows", "ET_EMP_LIST", "resources"),
)
TERM_CALENDAR = Endpoint(("run_date",), Retry(3, delay=30), in_flight=1)
COURSE_PAGES = Endpoint(
    ("run_date", "strm", "page_id"),
    Retry(3, delay=30),
    in_flight=4,
    row_keys=("courses",),
)
TERM_LOOKUPS = Endpoint(
    ("run_date", "person_id", "lookup_role"),
    Retry(5, delay=10, backoff=3),
    in_flight=10,
)
PERSON_DOCUMENTS = Endpoint(
    ("run_date", "route", "batch_no"),
    Retry(6, delay=10),
    in_flight=5,
    accept=redacted_records,
    kept="records array<struct<person_id: string, person_data: string>>",
    # A batch takes minutes, so an interruption loses well under an hour of work.
    wave=40,
    senders=8,
)
LEGACY_PERSON_DOCUMENTS = replace(PERSON_DOCUMENTS, in_flight=8, accept=redacted_array)

# Source endpoint for each input table.
ENDPOINTS = {
    "term_responses": TERM_CALENDAR,
    "course_responses": COURSE_PAGES,
    "id_responses": ID_SOURCES,
    "lookup_responses": TERM_LOOKUPS,
    "person_lines": PERSON_DOCUMENTS,
}


def next_wave_size(endpoint: Endpoint, size: int, seconds: float) -> int:
    """Estimate how many requests fit in ``wave_seconds``, given that ``size`` took ``seconds``."""
    estimated_size = int(size * endpoint.wave_seconds / max(seconds, 0.001))
    return max(endpoint.wave, min(estimated_size, size * WAVE_GROWTH_FACTOR))


def _stage_ordered_requests(
    requests_df: DataFrame, key_cols: list[str]
) -> tuple[DataFrame, int]:
    """Stage requests range-partitioned by ``_turn``, a 1-based sequence number per request key.

    Returns the staged requests and the number of distinct keys.
    """
    keys_df = stage(
        requests_df.select(*key_cols).distinct().withColumn("_queue", F.lit("all"))
    )
    ranked_keys_df = SkewAwareWindow(keys_df, ["_queue"], key_cols).annotate(
        keys_df, _turn=position()
    )
    numbered_df = requests_df.join(stage(ranked_keys_df.drop("_queue")), key_cols)
    num_keys = keys_df.count()
    num_files = len(requests_df.inputFiles())
    partition_id = F.expr(f"int((_turn - 1) * {num_files} div {num_keys})")
    return stage(numbered_df.repartitionById(num_files, partition_id)), num_keys


def _iter_waves(
    requests_df: DataFrame, endpoint: Endpoint
) -> Iterator[tuple[DataFrame, Endpoint]]:
    """Yield the staged requests in ordered waves, each with the endpoint settings to use.

    Empty input yields one empty wave. Publishing a wave has a fixed cost, so faster services get
    larger waves. For very fast services, response parsing dominates, so each sender gets its own
    task.
    """
    if requests_df.count() <= endpoint.wave:
        yield requests_df, endpoint
        return
    ordered_df, num_keys = _stage_ordered_requests(
        requests_df, endpoint.named_by(requests_df)
    )
    offset, size = 0, endpoint.wave
    while offset < num_keys:
        wave_df = ordered_df.filter(
            F.col("_turn").between(offset + 1, offset + size)
        ).drop("_turn")
        start = time.monotonic()
        is_fast = size >= WAVE_GROWTH_FACTOR * endpoint.wave
        yield wave_df, replace(endpoint, senders=1) if is_fast else endpoint
        offset = offset + size
        size = next_wave_size(endpoint, size, time.monotonic() - start)


def fetch_in_waves(
    store: Store,
    requests_df: DataFrame,
    endpoint: Endpoint,
    send: SendFunction,
    afresh: bool = False,
) -> Iterator[DataFrame]:
    """Send the requests with no successful result in ``store`` and yield each wave's results.

    Waves are sent lazily and published before they are yielded, so an interruption loses only the
    wave in progress. A request that exhausts its retries is stored as an error and does not block
    the others. With ``afresh``, previously successful requests are also resent.
    """
    key_cols = endpoint.named_by(requests_df)
    requests_df = stage(requests_df)
    upsert_keys = []
    if "results" in store:
        grouped_results = semi_join_on_keys(
            store.read("results"), requests_df, key_cols
        ).groupBy(*key_cols)
        outcomes_df = stage(grouped_results.agg(F.expr("every(outcome = 'ok') AS ok")))
        # Append when there are no results to replace, which avoids a join on every later read.
        if not outcomes_df.isEmpty():
            upsert_keys = key_cols
            if not afresh:
                requests_df = stage(
                    requests_df.join(outcomes_df.filter("ok"), key_cols, "left_anti")
                )
    for wave_df, wave_endpoint in _iter_waves(requests_df, endpoint):
        load = store.begin()
        results_df = load.upsert(
            "results", fetch(wave_df, wave_endpoint, send), upsert_keys
        )
        load.tidy("results")
        load.publish()
        yield results_df


def fetch_and_store(
    store: Store,
    requests_df: DataFrame,
    endpoint: Endpoint,
    send: SendFunction,
    afresh: bool = False,
) -> DataFrame:
    """Run `fetch_in_waves` to completion and return all results in ``store``."""
    for wave_number, _ in enumerate(
        fetch_in_waves(store, requests_df, endpoint, send, afresh), 1
    ):
        log.info("Landed wave %d in %s", wave_number, store.folder)
    return store.read("results")

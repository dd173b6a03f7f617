"""Refetch selected persons between nightly loads, so a lost response does not delay them a day."""

import logging
from collections.abc import Callable
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadlake.actions import run_concurrently, union_all
from quadlake.functions import documents
from quadlake.jobs.fetching import PERSON_DOCUMENTS, fetch_and_store
from quadlake.jobs.person import PersonJob
from quadlake.operators import payloads
from quadlake.operators.joins import lookup_join
from quadlake.sources.remote import Endpoint, SendFunction
from quadlake.sources.tables import filter_by_run_dates
from quadlake.storage.scratch import scratch_scope, stage
from quadlake.storage.store import Store

log = logging.getLogger(__name__)

# Updates are not resumable, so the wave size only limits the work per task. The size is fixed so
# that all senders share a single queue.
PERSON_UPDATES = replace(PERSON_DOCUMENTS, wave=1000, wave_seconds=0)

_OUTCOME_SQL = """CASE WHEN any(failed) THEN 'failed'
                   WHEN count(arrived) = 0 THEN 'no_document'
                   WHEN count(known) = 0 THEN 'new'
                   WHEN count(stored) > 0 THEN 'changed'
                   ELSE 'unchanged' END"""


def get_queued_ids(job: PersonJob) -> DataFrame:
    """Return the person IDs that the job's last run failed to update."""
    if "queue" not in job.store:
        return job.layers.store.read("current").select("person_id").filter("false")
    return filter_by_run_dates(job.store.read("queue"), job.finished_dates[-1:]).select(
        "person_id"
    )


def _to_versions(
    records: DataFrame, current: DataFrame, run_date: date | None
) -> DataFrame:
    """Convert records to versions that sort after each person's latest, even with clock skew."""
    return lookup_join(records, current, "person_id", "left").select(
        "person_id",
        "person_data",
        documents.fingerprint("person_data").alias("fingerprint"),
        F.expr(
            "greatest(received_at, modified_at + INTERVAL 1 MICROSECOND) AS inserted_at"
        ),
        F.expr("array(batch_no, place) AS ordinal"),
        F.greatest("run_date", F.lit(run_date).cast("date")).alias("run_date"),
    )


def update_persons(
    job: PersonJob,
    ids: DataFrame,
    send: SendFunction,
    endpoint: Endpoint = PERSON_UPDATES,
    enrich_requests: Callable[[DataFrame], DataFrame] = lambda requests: requests,
) -> DataFrame:
    """Fetch ``ids`` from the person API and upsert only those persons into the job's lake.

    Responses are redacted on arrival and stored using the job's rules, under its last run date.
    Each ID's ``outcome`` is appended to ``updates`` and returned: 'failed' if its request failed
    after retries, otherwise 'no_document', 'new', 'changed' or 'unchanged'. Null and duplicate IDs
    are ignored, as are documents that were not part of the corresponding request.

    Args:
        send: sends one request of at most the job's batch size; see `remote`.
        enrich_requests: adds any extra columns that ``send`` needs to the request rows.
    """
    layers = job.layers
    run_date = max(job.finished_dates, default=None)
    layers.update_policies()
    load = layers.store.begin()
    with scratch_scope():
        route_cols = {
            "run_date": F.lit(run_date or date.today()),
            "route": F.lit("ids"),
        }
        unique_ids = stage(
            ids.select("person_id").dropna().distinct().withColumns(route_cols)
        )
        requests, current = run_concurrently(
            job.spark,
            lambda: stage(
                payloads.id_payloads(unique_ids, job.id_batch_size).withColumns(
                    route_cols
                )
            ),
            lambda: stage(
                layers.store.read_keys("current", unique_ids).drop("person_data")
            ),
        )
        responses = fetch_and_store(
            Store(job.spark), enrich_requests(requests), endpoint, send
        )
        requested_ids = requests.selectExpr(
            "batch_no", "explode(person_ids) AS person_id"
        )
        records = (
            responses.selectExpr(
                "batch_no", "received_at", "posexplode(records) AS (place, record)"
            )
            .select("batch_no", "received_at", "place", "record.*")
            .join(requested_ids, requested_ids.columns, "left_semi")
        )
        incoming = stage(_to_versions(records, current, run_date))
        stored = layers.offer_versions(load, incoming, current)
        dfs_by_flag = {"arrived": incoming, "known": current, "stored": stored}
        flags = [
            df.selectExpr("person_id", f"true AS {flag}")
            for flag, df in dfs_by_flag.items()
        ]
        batch_status = responses.selectExpr("batch_no", "outcome = 'failed' AS failed")
        outcomes = (
            union_all([requested_ids.join(batch_status, "batch_no"), *flags])
            .groupBy(F.lit(run_date).cast("date").alias("run_date"), "person_id")
            .agg(F.expr(f"{_OUTCOME_SQL} AS outcome"))
        )
        written = load.append("updates", outcomes)
        if failed_count := batch_status.filter("failed").count():
            log.error("%d requests of the update kept failing", failed_count)
    load.publish(failed_update_requests=failed_count)
    return written


def with_stored_state(store: Store, persons: DataFrame) -> DataFrame:
    """Add each person's current ``person_data``, count of ``versions`` and sorted ``services``."""
    history = store.read("history").join(persons, "person_id", "left_semi")
    state_dfs = [
        store.read_keys("current", persons).select("person_id", "person_data"),
        store.read_keys("curated", persons).select("person_id", "service"),
        history.selectExpr("person_id", "true AS version"),
    ]
    passthrough_cols = [*persons.drop("person_id").columns, "person_data"]
    return (
        union_all([persons, *state_dfs])
        .groupBy("person_id")
        .agg(
            *(F.max(name).alias(name) for name in passthrough_cols),
            F.expr("count(version) AS versions"),
            F.expr("sort_array(collect_list(service)) AS services"),
        )
        .select(*persons.columns, "person_data", "versions", "services")
    )

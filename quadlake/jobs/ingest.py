"""Standalone loads for NDJSON files, JSON array responses, registrations and feed replays."""

import logging
import time
from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from quadlake.actions import create_small_df, run_concurrently, union_all
from quadlake.operators import feed, policies
from quadlake.sources.arrays import explode_response_elements
from quadlake.sources.ndjson import line_documents, read_ndjson_folders
from quadlake.sources.tables import SCHEMAS, filter_by_run_dates
from quadlake.storage.scratch import scratch_scope, stage
from quadlake.storage.store import Store

log = logging.getLogger(__name__)


def ingest_ndjson(store: Store, folder: str) -> DataFrame:
    """Overwrite ``records`` with the redacted records from dated NDJSON folders and return them.

    Invalid lines are skipped individually. The ``malformed`` and ``no_key`` line counts are
    recorded in ``store.notes``.
    """
    skip_metrics = Observation()
    count_exprs = [
        F.expr(f"count_if(kind = '{kind}') AS {kind}")
        for kind in ("malformed", "no_key")
    ]
    lines_df = line_documents(read_ndjson_folders(store.spark, folder)).observe(
        skip_metrics, *count_exprs
    )
    records_df = lines_df.filter("kind = 'record'").select(
        "run_date", "person_id", "person_data"
    )
    load = store.begin()
    load.replace("records", records_df, partition_by=["run_date"])
    log.info("Skipped lines in %s: %s", folder, skip_metrics.get)
    load.publish(**skip_metrics.get)
    return store.read("records")


def ingest_arrays(store: Store, responses_df: DataFrame) -> DataFrame:
    """Load JSON array responses (run_date, batch_id, body) and return loaded and rejected rows.

    Redacted documents overwrite ``records``. Elements without a key and malformed responses
    overwrite ``quarantine``, without their payloads, and are counted in ``store.notes`` as
    ``no_key`` and ``failed``.
    """
    skip_metrics, load = Observation(), store.begin()
    count_exprs = [
        F.expr(f"count_if(outcome = '{kind}') AS {kind}")
        for kind in ("failed", "no_key")
    ]
    with scratch_scope():
        parsed_df = explode_response_elements(
            responses_df.select(*feed.BATCH_KEY, "body")
        )
        elements_df = stage(parsed_df.observe(skip_metrics, *count_exprs))
        rejected_df = elements_df.filter("outcome != 'loaded'").drop(
            "person_id", "person_data"
        )
        written_dfs = run_concurrently(
            store.spark,
            lambda: load.replace(
                "records", elements_df.filter("outcome = 'loaded'"), ["run_date"]
            ),
            lambda: load.replace("quarantine", rejected_df),
        )
    log.info("Skipped in array replies: %s", skip_metrics.get)
    load.publish(**skip_metrics.get)
    return union_all(written_dfs)


def register_policies(store: Store, registrations_df: DataFrame) -> DataFrame:
    """Upsert the ``policies`` table from a registration log and return it.

    The ``registrations`` table stores each registration once with its ``reject_reason``, so
    replaying a log is idempotent and late-arriving registrations are applied in event-time order.
    """
    combined_df = new_df = policies.validate_registrations(registrations_df)
    if "registrations" in store:
        new_df = stage(
            new_df.join(store.read("registrations"), "registration_id", "left_anti")
        )
        combined_df = new_df.unionByName(store.read("registrations"))
    if "registrations" not in store or not new_df.isEmpty():
        affected_df = policies.get_latest_policies(
            combined_df.join(new_df, list(policies.POLICY_KEYS), "semi")
        )
        load = store.begin()
        *_, rejected_count = run_concurrently(
            store.spark,
            lambda: load.upsert("policies", affected_df, policies.POLICY_KEYS),
            lambda: load.append("registrations", new_df),
            new_df.filter("reject_reason IS NOT NULL").count,
        )
        if rejected_count:
            log.warning(
                "%d registrations were rejected; see %s", rejected_count, store.folder
            )
        load.publish()
    return store.read("policies")


def register_policy(
    store: Store, entity: str, service: str, paths: Sequence[str]
) -> DataFrame:
    """Register a service's access policy, effective now, and return all stored policies."""
    row = (
        time.time_ns(),
        entity,
        service,
        list(paths),
        datetime.now(UTC).replace(tzinfo=None),
    )
    registration_df = create_small_df(store.spark, [row], SCHEMAS["service_policies"])
    if reason := policies.validate_registrations(registration_df).first().reject_reason:
        raise ValueError(f"The policy of {service} is refused: {reason}")
    return register_policies(store, registration_df)


def index_feed(store: Store, lines_df: DataFrame) -> DataFrame:
    """Index the feed, parsing only lines that are not already in the store's ``seen_lines``."""
    seen_df = store.read("seen_lines") if "seen_lines" in store else None
    return feed.index_with_hashes(lines_df, seen_df)


def record_changes(
    store: Store,
    lines_df: DataFrame,
    fingerprints_df: DataFrame,
    run_dates: Sequence[date],
) -> DataFrame:
    """Write the changed person documents for ``run_dates`` to ``changes`` and return that table.

    Only those dates are read from ``lines_df``. They are compared with the changes stored for other
    dates, using ``fingerprints_df`` as the initial baseline. Replaying a date overwrites only that
    date's rows.
    """
    lines_df = filter_by_run_dates(lines_df, run_dates)
    index_df = index_feed(store, lines_df)
    records_df = feed.mark_failed_batches(index_df)
    if "changes" in store:
        stored_df = store.read("changes").filter(
            ~F.col("run_date").isin(list(run_dates))
        )
        other_dates_df = stored_df.withColumn("kind", F.lit("record")).drop(
            "change_kind", "person_data"
        )
        records_df, index_df = union_all([records_df, other_dates_df]), union_all(
            [index_df, other_dates_df]
        )
    compared_df = filter_by_run_dates(
        feed.compare_records(records_df, index_df, fingerprints_df), run_dates
    )
    changes_df = feed.load_changed_documents(lines_df, compared_df)
    run_dates_df = create_small_df(store.spark, zip(run_dates), "run_date date")
    load = store.begin()
    run_concurrently(
        store.spark,
        lambda: load.upsert(
            "changes", changes_df, ["run_date"], run_dates_df, ["run_date"]
        ),
        lambda: load.replace("seen_lines", feed.seen_lines(index_df)),
    )
    load.publish()
    return store.read("changes")

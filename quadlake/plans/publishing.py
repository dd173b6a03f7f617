"""Queries that maintain the policy, current and curated tables and serve their consumers."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from quadlake.actions import run_concurrently, union_all
from quadlake.entities import COURSE, PERSON, Entity
from quadlake.jobs import layers
from quadlake.jobs.ingest import register_policies
from quadlake.jobs.serving import read_records
from quadlake.operators import courses, feed, ordering, policies, views
from quadlake.operators.changes import IS_CHANGE
from quadlake.operators.feed import FEED_ORDER
from quadlake.plans.history import latest_per_key
from quadlake.sources.tables import Inputs, Source, open_inputs
from quadlake.storage.scratch import create_scratch_folder, stage
from quadlake.storage.store import Store


def _load_person_policies(inputs: Inputs) -> policies.Policies:
    return policies.get_current_policies(inputs.read("service_policies"), PERSON)


def _get_changed_persons(
    lines: DataFrame, index: DataFrame, current: DataFrame
) -> DataFrame:
    """Return the latest changed document for each person with changes in the feed."""
    changes = feed.compare_records(
        feed.mark_failed_batches(index), index, current
    ).filter(IS_CHANGE)
    latest = feed.load_changed_documents(
        lines, ordering.latest_per_key(changes, PERSON.keys, FEED_ORDER)
    )
    versions = layers.versions_from_changes(latest, PERSON, ["line_id"])
    return versions.withColumnRenamed("inserted_at", "modified_at")


def upsert_service_policy(
    spark: SparkSession, source: Source, lake: str | None = None
) -> DataFrame:
    """Apply the registration log to the stored policy table and return the updated table."""
    policy_log = open_inputs(spark, source).read("service_policies")
    return register_policies(Store(spark, lake), policy_log)


def effective_policy_paths(spark: SparkSession, source: Source) -> DataFrame:
    """Return an access report of each service's effective policy paths."""
    return policies.get_effective_paths(
        open_inputs(spark, source).read("service_policies")
    )


def upsert_current(
    spark: SparkSession, source: Source, lake: str | None = None
) -> DataFrame:
    """Write the current table, upsert the feed's changes and return the action for each person."""
    inputs = open_inputs(spark, source)
    store = Store(spark, lake)
    snapshot = layers.current_from_history(inputs.history(PERSON), PERSON)
    lines = inputs.read("person_lines")
    initial_load = store.begin()
    current, index = run_concurrently(
        spark,
        lambda: initial_load.replace("current", snapshot, bucket_by=PERSON.keys),
        lambda: feed.index_lines(lines),
    )
    initial_load.publish()

    load = store.begin()
    layers.upsert_current(load, PERSON, _get_changed_persons(lines, index, current))
    load.publish()

    action_expr = "if(run_date IS NULL, 'kept', if(was_stored, 'updated', 'inserted'))"
    return (
        store.read("current")
        .join(
            current.selectExpr("person_id", "true AS was_stored"), "person_id", "left"
        )
        .selectExpr(
            "person_id", f"{action_expr} AS action", "person_data", "modified_at"
        )
    )


def fan_out_services(
    spark: SparkSession, source: Source, lake: str | None = None
) -> DataFrame:
    """Rebuild the curated person table with each service's view of every current person."""
    store = Store(spark, lake)
    person_policies = _load_person_policies(open_inputs(spark, source))
    layers.rebuild_views(store, PERSON, latest_per_key(spark, source), person_policies)
    return layers.read_published_views(store)


def scan_service(
    spark: SparkSession, source: Source, service: str = "storm_alerts"
) -> DataFrame:
    """Write the curated person table and read one service's partition."""
    lake = create_scratch_folder(spark)
    fan_out_services(spark, source, lake)
    return layers.read_service(Store(spark, lake), service)


def replace_by_key(
    spark: SparkSession, source: Source, lake: str | None = None
) -> DataFrame:
    """Refresh the curated table for changed persons only and return a diff of their views."""
    inputs = open_inputs(spark, source)
    store = Store(spark, lake)
    lines = inputs.read("person_lines")
    current, index, person_policies = run_concurrently(
        spark,
        lambda: stage(layers.current_from_history(inputs.history(PERSON), PERSON)),
        lambda: feed.index_lines(lines),
        lambda: _load_person_policies(inputs),
    )
    changed, _ = run_concurrently(
        spark,
        lambda: stage(_get_changed_persons(lines, index, current)),
        lambda: layers.rebuild_views(store, PERSON, current, person_policies),
    )
    before = store.read("curated")
    load = store.begin()
    layers.replace_views(load, PERSON, changed, person_policies)
    load.publish()

    after = store.read("curated")
    old_views, new_views = (
        table.join(changed, "person_id", "left_semi") for table in (before, after)
    )
    return views.compare_views(old_views, new_views, PERSON).selectExpr(
        "service", "person_id", "action", "new_data AS person_data", "modified_at"
    )


def policy_backfill(
    spark: SparkSession, source: Source, lake: str | None = None
) -> DataFrame:
    """Backfill previously loaded views with later policy changes and return the differences."""
    policy_log = open_inputs(spark, source).read("service_policies")
    registrations = policies.collect_accepted_registrations(policy_log, PERSON)
    current = stage(latest_per_key(spark, source))
    store = Store(spark, lake)
    if "curated" not in store:
        load = store.begin()
        past_views = views.build_views_as_of_modification(
            current, PERSON, registrations
        )
        load.replace("curated", past_views, ["service"], PERSON.keys)
        load.publish()
    return layers.backfill_views(
        store, PERSON, current, policies.apply_registrations(registrations)
    )


def service_change_feed(spark: SparkSession, source: Source) -> DataFrame:
    """Return, for each service, only the person versions that changed its view."""
    inputs = open_inputs(spark, source)
    return views.build_change_feed(
        inputs.history(PERSON), PERSON, _load_person_policies(inputs)
    )


def _get_default_lookup_keys(inputs: Inputs) -> dict[Entity, DataFrame]:
    """Return the keys of persons with submitted patches and of courses in the latest run."""
    latest_responses = inputs.read(
        "course_responses", inputs.run_dates("course_responses")[-1:]
    )
    return {
        PERSON: inputs.read("person_patches").dropna(subset=PERSON.keys),
        COURSE: courses.filter_accepted_courses(
            courses.cast_keys(courses.flatten_pages(latest_responses))
        ),
    }


def read_by_key(
    spark: SparkSession, source: Source, keys: Mapping[Entity, DataFrame] | None = None
) -> DataFrame:
    """Build a lake, look up documents and views by key, and report unknown keys.

    ``keys`` defaults to the persons with submitted patches and the courses in the latest run.
    """
    inputs = open_inputs(spark, source)
    lake = create_scratch_folder(spark)

    def load_and_read(entity: Entity, requested_keys: DataFrame) -> DataFrame:
        layers.Layers.set_up(Store(spark, f"{lake}/{entity.name}"), entity, inputs)
        records = views.with_record_columns(
            read_records(lake, entity, requested_keys), entity
        )
        return records.select(
            "entity", "record_key", "layer", "service", "document", "modified_at"
        )

    requests = (keys or _get_default_lookup_keys(inputs)).items()
    return union_all(
        run_concurrently(
            spark, *(partial(load_and_read, *request) for request in requests)
        )
    )

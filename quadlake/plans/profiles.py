"""Queries for schema profiling, drift detection and access auditing."""

from pyspark.sql import DataFrame, SparkSession

from quadlake.actions import union_all
from quadlake.entities import COURSE, PERSON
from quadlake.operators import feed, profiling
from quadlake.operators.changes import get_latest_versions
from quadlake.plans.history import latest_per_key
from quadlake.plans.publishing import effective_policy_paths
from quadlake.sources.ndjson import extract_line_paths
from quadlake.sources.tables import Source, open_inputs
from quadlake.storage.scratch import stage


def schema_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile stored persons and courses, returning each path, its types and when it was seen."""
    inputs = open_inputs(spark, source)
    return union_all(
        profiling.profile_schema(inputs.history(entity), entity)
        for entity in (PERSON, COURSE)
    )


def schema_drift(spark: SparkSession, source: Source) -> DataFrame:
    """Return the paths and types in the redacted person feed that never appear in history."""
    inputs = open_inputs(spark, source)
    profile = profiling.profile_schema(inputs.history(PERSON), PERSON)
    feed_paths = extract_line_paths(inputs.read("person_lines"))
    # Remove duplicates and failed batches from the few drifted rows rather than the whole feed.
    drifted = stage(profiling.detect_schema_drift(feed_paths, profile).distinct())
    return profiling.summarize_drift(
        feed.mark_failed_batches(drifted).filter("kind = 'record'"), PERSON
    )


def policy_path_usage(spark: SparkSession, source: Source) -> DataFrame:
    """Count current documents per allowed path. A path with no matches is misspelt or outdated."""
    inputs = open_inputs(spark, source)
    paths = effective_policy_paths(spark, source)
    return union_all(
        profiling.count_path_usage(
            get_latest_versions(inputs.history(entity), entity), paths, entity
        )
        for entity in (PERSON, COURSE)
    )


def path_exposure(spark: SparkSession, source: Source) -> DataFrame:
    """Report the services with access to each current person field and the persons affected."""
    paths = effective_policy_paths(spark, source)
    return profiling.compute_field_exposure(
        latest_per_key(spark, source), paths, PERSON
    )


def sensitive_field_scan(spark: SparkSession, source: Source) -> DataFrame:
    """Find sensitive keys in person history, including those that exact-path redaction misses."""
    return profiling.find_sensitive_keys(
        open_inputs(spark, source).history(PERSON), PERSON
    )

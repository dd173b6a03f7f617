"""Profile stored documents: duplicates, schema drift and field exposure to services."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadlake.entities import VERSION_ORDER, Entity
from quadlake.functions import documents
from quadlake.operators.history import stage_fingerprints
from quadlake.operators.joins import lookup_join
from quadlake.operators.policies import ancestor_paths_sql
from quadlake.storage.scratch import stage


def find_duplicate_documents(history: DataFrame, entity: Entity) -> DataFrame:
    """Return each version's fingerprint and ``same_as``, the first matching version of any key."""
    versions = stage_fingerprints(history.drop("inserted_at"), entity)
    first_versions = versions.groupBy("fingerprint").agg(
        F.expr("min(version_id) AS same_as")
    )
    return lookup_join(versions, first_versions, "fingerprint").select(
        *versions.columns, "same_as"
    )


def profile_schema(history: DataFrame, entity: Entity) -> DataFrame:
    """Return occurrence counts and first and last seen times for each path and JSON type."""
    return (
        history.select("inserted_at", F.inline(documents.key_counts(entity.document)))
        .groupBy("path", "json_type")
        .agg(
            F.expr("sum(occurrences) AS occurrences"),
            F.expr("count(*) AS documents"),
            F.expr("min(inserted_at) AS first_seen"),
            F.expr("max(inserted_at) AS last_seen"),
        )
        .select(F.lit(entity.name).alias("entity"), "*")
    )


def detect_schema_drift(observed: DataFrame, profile: DataFrame) -> DataFrame:
    """Return the ``observed`` rows whose path and type are missing from a `profile_schema` result.

    ``drift`` indicates whether the path or only its type is new. Rows with a null path are kept too.
    """
    known_types = stage(
        profile.groupBy("path").agg(F.expr("collect_set(json_type) AS known_types"))
    )
    return (
        observed.join(known_types, "path", "left")
        .filter("array_contains(known_types, json_type) IS NOT TRUE")
        .selectExpr(
            *observed.columns,
            "if(known_types IS NULL, 'new_path', 'new_type') AS drift",
        )
    )


def summarize_drift(drifted: DataFrame, entity: Entity) -> DataFrame:
    """Return the first run, record count and distinct key count for each new path and type."""
    return drifted.groupBy("path", "json_type", "drift").agg(
        F.expr("min(run_date) AS first_run"),
        F.expr("count(*) AS records"),
        F.expr(f"count(DISTINCT {', '.join(entity.keys)}) AS {entity.name}s"),
    )


def _filter_entity_paths(paths: DataFrame, entity: Entity) -> DataFrame:
    return paths.filter(F.col("entity") == entity.name)


def count_path_usage(current: DataFrame, paths: DataFrame, entity: Entity) -> DataFrame:
    """Count the current documents that have data at or below each allowed path."""
    populated_path = F.explode(documents.populated_paths(entity.document)).alias("path")
    path_counts = (
        current.select(populated_path)
        .groupBy("path")
        .agg(F.expr("count(*) AS matched"))
    )
    return (
        _filter_entity_paths(paths, entity)
        .join(path_counts, "path", "left")
        .withColumn("documents", current.agg(F.count("*")).scalar())
        .selectExpr(
            "entity",
            "service",
            "path",
            "documents",
            "coalesce(matched, 0) AS matched",
            "matched IS NULL AS is_dead",
        )
    )


def compute_field_exposure(
    current: DataFrame, paths: DataFrame, entity: Entity
) -> DataFrame:
    """Return each populated field's document count and the services allowed to read it."""
    count_col = f"{entity.name}s"
    field_counts = (
        current.select(F.explode(documents.leaf_paths(entity.document)).alias("path"))
        .groupBy("path")
        .agg(F.count("*").alias(count_col))
    )
    grants = _filter_entity_paths(paths, entity).selectExpr(
        "service", "path AS granted"
    )
    return (
        field_counts.selectExpr(
            "*", f"explode(array_append({ancestor_paths_sql('path')}, path)) AS granted"
        )
        .join(grants, "granted", "left")
        .groupBy("path", count_col)
        .agg(F.expr("sort_array(collect_set(service)) AS services"))
    )


def find_sensitive_keys(history: DataFrame, entity: Entity) -> DataFrame:
    """Find JSON keys that match a sensitive field name, case-insensitively and at any depth.

    The result includes their paths but never their values.
    """
    sensitive_names = [name.rpartition(".")[2] for name in entity.sensitive]
    latest_version_sql = f"max(struct({', '.join(VERSION_ORDER)}))"
    matches = (
        history.withColumn(
            "path",
            F.explode(documents.find_key_paths(entity.document, sensitive_names)),
        )
        .groupBy(*entity.keys, "path")
        .agg(
            F.expr("count(*) AS versions"),
            F.expr("min(inserted_at) AS first_seen"),
            F.expr(f"{latest_version_sql} AS last_seen"),
        )
    )
    latest_versions = history.groupBy(*entity.keys).agg(
        F.expr(f"{latest_version_sql} AS latest")
    )
    return matches.join(latest_versions, list(entity.keys)).selectExpr(
        *entity.keys,
        "path",
        "versions",
        "first_seen",
        "last_seen = latest AS in_current",
    )

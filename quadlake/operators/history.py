"""Query and transform the version history of any entity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadlake.entities import VERSION_ORDER, Entity
from quadlake.functions import documents
from quadlake.functions.arrow import expand_struct
from quadlake.operators.ordering import (
    SkewAwareWindow,
    lead_value,
    key_row_count,
    latest_per_key,
    position,
    lag_value,
)
from quadlake.storage.scratch import stage


def version_window(history: DataFrame, entity: Entity) -> SkewAwareWindow:
    """Return a window partitioned by entity key and ordered by version."""
    return SkewAwareWindow(history, entity.keys, VERSION_ORDER)


def with_previous_document(history: DataFrame, entity: Entity) -> DataFrame:
    """Add ``previous_document``, null for a key's first version."""
    window = version_window(history, entity)
    return window.annotate(history, previous_document=lag_value(entity.document))


def build_validity_intervals(history: DataFrame, entity: Entity) -> DataFrame:
    """Build SCD Type 2 intervals from ``valid_from`` (inclusive) to ``valid_to`` (exclusive)."""
    versions = history.select("version_id", *entity.keys, "inserted_at")
    numbered = version_window(versions, entity).annotate(
        versions, version_no=position(), valid_to=lead_value("inserted_at")
    )
    return numbered.selectExpr(
        "version_id",
        *entity.keys,
        "version_no",
        "inserted_at AS valid_from",
        "valid_to",
        "valid_to IS NULL AS is_current",
    )


def build_quarterly_snapshots(history: DataFrame, entity: Entity) -> DataFrame:
    """Return each key's current version as of the start (midnight) of each quarter in the history.

    Versions are first deduplicated to the latest per key and cutoff, so the window processes at most
    one row per quarter regardless of how often a key changes.
    """
    adjusted_date = "to_date(inserted_at - INTERVAL 1 MICROSECOND)"
    max_date = history.agg(F.to_date(F.max("inserted_at"))).scalar()
    with_cutoff = history.selectExpr(
        "*", f"add_months(trunc({adjusted_date}, 'quarter'), 3) AS first_cut"
    )
    next_cutoff = f"lead(first_cut) OVER (PARTITION BY {', '.join(entity.keys)} ORDER BY first_cut)"
    return (
        latest_per_key(with_cutoff, [*entity.keys, "first_cut"], VERSION_ORDER)
        .selectExpr("*", f"date_sub({next_cutoff}, 1) AS until")
        .withColumn("until", F.least("until", max_date))
        .filter("first_cut <= until")
        .selectExpr(
            "explode(sequence(first_cut, until, INTERVAL 3 MONTHS)) AS as_of",
            *entity.keys,
            "version_id",
            entity.document,
            "inserted_at AS modified_at",
        )
    )


def stage_fingerprints(history: DataFrame, entity: Entity) -> DataFrame:
    """Replace each document with its ``fingerprint`` and stage the result to avoid reparsing."""
    fingerprinted = history.withColumn(
        "fingerprint", documents.fingerprint(entity.document)
    )
    return stage(fingerprinted.drop(entity.document))


def _drop_unchanged_versions(
    history: DataFrame, entity: Entity, window: SkewAwareWindow
) -> DataFrame:
    """Drop consecutive duplicate versions, recording the original row number and count per key."""
    with_previous = window.annotate(
        stage_fingerprints(history, entity),
        _before=lag_value("fingerprint"),
        _place=position(),
        _versions=key_row_count(),
    )
    return with_previous.filter("NOT _before <=> fingerprint").drop("_before")


def compact(history: DataFrame, entity: Entity) -> DataFrame:
    """Drop consecutive duplicate versions; ``absorbed`` counts those dropped after each row."""
    window = version_window(history, entity)
    changed_versions = window.settle(
        _drop_unchanged_versions(history, entity, window).drop("fingerprint")
    )
    duplicate_counts = window.annotate(
        changed_versions, _next=lead_value("_place")
    ).selectExpr("version_id", "coalesce(_next - 1, _versions) - _place AS absorbed")
    return history.join(duplicate_counts, "version_id")


def find_reversions(history: DataFrame, entity: Entity) -> DataFrame:
    """Find versions that revert to an earlier document, from ``steps_back`` changes before."""
    window = version_window(history, entity)
    version_cols = ("version_id", *entity.keys, "inserted_at")
    changed_versions = _drop_unchanged_versions(history, entity, window).select(
        *version_cols, "fingerprint"
    )
    numbered = window.annotate(window.settle(changed_versions), change_no=position())
    return (
        window.annotate(
            window.settle(numbered),
            within=["fingerprint"],
            restores_version_id=lag_value("version_id"),
            restored_no=lag_value("change_no"),
        )
        .filter("restored_no IS NOT NULL")
        .selectExpr(
            *version_cols,
            "restores_version_id",
            "change_no - restored_no AS steps_back",
        )
    )


def scrub(history: DataFrame, entity: Entity) -> DataFrame:
    """Redact sensitive fields from every version and count them in ``removed``.

    Versions with no sensitive fields keep their exact original text.
    """
    redacted = history.select(
        "*", expand_struct(documents.redact(entity.document, entity.sensitive))
    )
    document = F.coalesce("scrubbed", entity.document)
    return redacted.withColumn(entity.document, document).drop("scrubbed")


def find_scrubbed_versions(scrubbed: DataFrame, entity: Entity) -> DataFrame:
    """Return the versions modified by `scrub`, flagging any that now duplicate the previous one."""
    is_duplicate = documents.fingerprint(entity.document).eqNullSafe(
        documents.fingerprint("previous_document")
    )
    redacted_versions = with_previous_document(scrubbed, entity).filter("removed > 0")
    return redacted_versions.select(
        "version_id",
        *entity.keys,
        "removed",
        entity.document,
        is_duplicate.alias("now_redundant"),
    )


def _compute_leaf_changes(history: DataFrame, entity: Entity) -> DataFrame:
    """Return versions whose text differs from the previous one, with a leaf-level ``changes`` array."""
    changed_versions = with_previous_document(history, entity).filter(
        f"previous_document != {entity.document}"
    )
    changes = documents.diff_leaves("previous_document", entity.document).alias(
        "changes"
    )
    return changed_versions.select(
        "version_id", *entity.keys, "inserted_at", expand_struct(F.struct(changes))
    )


def diff_versions(history: DataFrame, entity: Entity) -> DataFrame:
    """Return the values each version added (positive ``delta``) or removed, by path."""
    changes = _compute_leaf_changes(history, entity).selectExpr("*", "inline(changes)")
    return changes.select("version_id", "path", "leaf_value", *entity.keys, "delta")


def rank_change_hotspots(history: DataFrame, entity: Entity) -> DataFrame:
    """Rank paths by change frequency within each month, with version and distinct key counts."""
    changed_paths = _compute_leaf_changes(history, entity).selectExpr(
        "trunc(to_date(inserted_at), 'month') AS month_start",
        *entity.keys,
        "array_distinct(changes.path) AS paths",
        "size(paths) = 1 AS is_sole_cause",
    )
    return (
        changed_paths.selectExpr("*", "explode(paths) AS path")
        .groupBy("month_start", "path")
        .agg(
            F.expr("count(*) AS versions"),
            F.expr(f"count(DISTINCT {', '.join(entity.keys)}) AS {entity.name}s"),
            F.expr("count_if(is_sole_cause) AS sole_cause"),
        )
        .selectExpr(
            "*",
            "rank() OVER (PARTITION BY month_start ORDER BY versions DESC) path_rank",
        )
    )

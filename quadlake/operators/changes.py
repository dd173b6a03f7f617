"""Change data capture: detect documents that differ from their previous version."""

from pyspark.sql import DataFrame

from quadlake.actions import union_all
from quadlake.entities import VERSION_ORDER, Entity
from quadlake.functions import documents
from quadlake.operators.ordering import SkewAwareWindow, latest_per_key, lag_value

IS_CHANGE = "change_kind != 'unchanged'"


def get_latest_versions(history: DataFrame, entity: Entity) -> DataFrame:
    """Return each key's latest version, with its ``modified_at`` time and a ``versions`` count."""
    latest = latest_per_key(history, entity.keys, VERSION_ORDER, count_as="versions")
    return latest.withColumnRenamed("inserted_at", "modified_at")


def get_latest_fingerprints(history: DataFrame, entity: Entity) -> DataFrame:
    """Return the fingerprint of each key's latest version without parsing older versions."""
    fingerprint = documents.fingerprint(entity.document).alias("fingerprint")
    return get_latest_versions(history, entity).select(*entity.keys, fingerprint)


def mark_changes(
    incoming: DataFrame, stored_fingerprints: DataFrame, window: SkewAwareWindow
) -> DataFrame:
    """Add ``change_kind``: 'new', 'changed' or 'unchanged'.

    Each row's ``fingerprint`` is compared with the previous row's, or with ``stored_fingerprints``
    for a key's first row. For a new key with A, A, B, A, only the second A is unchanged. Stored
    fingerprints are unioned in with null ordering columns that sort first, so one shuffle suffices.
    """
    baseline = stored_fingerprints.selectExpr(
        *window.keys, "fingerprint", "true AS _is_known"
    )
    with_previous = window.annotate(
        union_all([incoming, baseline]), _before=lag_value("fingerprint")
    )
    change_kind_expr = """CASE WHEN _before IS NULL THEN 'new'
                   WHEN _before = fingerprint THEN 'unchanged'
                   ELSE 'changed' END"""
    return with_previous.filter("_is_known IS NULL").selectExpr(
        *incoming.columns, f"{change_kind_expr} AS change_kind"
    )

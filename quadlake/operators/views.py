"""Per-service views: each document projected to the paths a service is allowed to read.

Every operator here parses a document once for all services and needs no join with the policies.
"""

from bisect import bisect_right
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from quadlake.entities import Entity
from quadlake.functions.arrow import make_arrow_udf
from quadlake.functions.documents import (
    VersionPairParser,
    build_allowlist_tree,
    build_key_tree,
)
from quadlake.functions.json_values import (
    differing_parts,
    is_meaningful,
    is_same,
    parse,
    project,
    render,
)
from quadlake.functions.variants import to_canonical_json
from quadlake.operators.history import with_previous_document
from quadlake.operators.policies import FULL_SERVICE, Policies, apply_registrations


class _ServiceGroup:
    """Builds the views for all services of one entity under one set of policies."""

    def __init__(self, entity: Entity, policies: Policies):
        self.allowed = {
            service: build_allowlist_tree(paths) for service, paths in policies.items()
        }
        self.services = [*policies, FULL_SERVICE]
        self.identity = build_key_tree(entity.identity)
        self.full_view_needs = set(entity.full_view_needs)
        self.read_pair = VersionPairParser()

    def cut(self, document: dict, service: str) -> dict:
        return (
            document
            if service == FULL_SERVICE
            else project(document, self.allowed[service])
        )

    def view(self, document: dict, service: str) -> dict | None:
        """Return the service's view, or None if it lacks required fields or non-identity data."""
        if service == FULL_SERVICE and not self.full_view_needs <= document.keys():
            return None
        view = self.cut(document, service)
        return view if is_meaningful(view, self.identity) else None

    def views(self, json_text: str) -> dict[str, dict]:
        document = parse(json_text)
        return {
            name: view for name in self.services if (view := self.view(document, name))
        }

    def rendered_views(self, json_text: str) -> list[tuple[str, str]]:
        return [
            (service, render(view)) for service, view in self.views(json_text).items()
        ]

    def changed_views(self, old_json: str | None, new_json: str) -> list[tuple]:
        """Return (service, action, new view) for each service whose view changed."""
        old, new = self.read_pair(old_json or "{}", new_json)
        removed, added = differing_parts(old, new)
        events = []
        for service in self.services:
            if is_same(self.cut(removed, service), self.cut(added, service)):
                continue
            old_view = self.view(old, service)
            new_view = self.view(new, service)
            if new_view:
                events.append(
                    (service, "updated" if old_view else "inserted", render(new_view))
                )
            elif old_view:
                events.append((service, "deleted", None))
        return events


def _explode_by_service(
    current: DataFrame, entity: Entity, view_fn, *input_cols: str
) -> DataFrame:
    views_udf = make_arrow_udf(
        view_fn, f"array<struct<service: string, {entity.document}: string>>"
    )
    exploded = current.select(
        *entity.keys, F.inline(views_udf(*input_cols)), "modified_at"
    )
    return exploded.select("service", *entity.keys, entity.document, "modified_at")


def service_views(current: DataFrame, entity: Entity, policies: Policies) -> DataFrame:
    """Return one curated row per key and service, skipping views with no meaningful data."""
    return _explode_by_service(
        current, entity, _ServiceGroup(entity, policies).rendered_views, entity.document
    )


def view_count(entity: Entity, policies: Policies) -> Column:
    """Return a column counting the curated rows each document produces."""
    service_group = _ServiceGroup(entity, policies)

    def count_views(json_text):
        return len(service_group.views(json_text))

    return make_arrow_udf(count_views, "bigint")(entity.document)


def build_views_as_of_modification(
    current: DataFrame, entity: Entity, registrations: Sequence[Row]
) -> DataFrame:
    """Build curated rows using the policies in effect at each document's ``modified_at``.

    This matches what incremental loads produce without a rebuild.
    """
    policy_times = [registration.registered_at for registration in registrations]
    groups_by_version: dict[int, _ServiceGroup] = {}

    def render_views_as_of(json_text, modified_at):
        version = bisect_right(policy_times, modified_at)
        if version not in groups_by_version:
            groups_by_version[version] = _ServiceGroup(
                entity, apply_registrations(registrations[:version])
            )
        return groups_by_version[version].rendered_views(json_text)

    policy_times_col = F.lit([ts.isoformat() for ts in policy_times]).cast(
        "array<timestamp_ntz>"
    )
    policy_version = F.size(
        F.filter(policy_times_col, lambda ts: ts <= F.col("modified_at"))
    )
    views = _explode_by_service(
        current, entity, render_views_as_of, entity.document, "modified_at"
    )
    return views.withColumn("policy_version", policy_version.cast("long"))


def with_record_columns(df: DataFrame, entity: Entity) -> DataFrame:
    """Add the columns that all entities share: ``entity``, ``record_key`` and ``document``.

    ``record_key`` is the key value for a single-column key, or a JSON array for a composite key.
    """
    key_exprs = [
        f"trim(BOTH '[]' FROM {to_canonical_json(f'array({key})')})"
        for key in entity.keys
    ]
    composite_key_sql = f"concat('[', concat_ws(',', {', '.join(key_exprs)}), ']')"
    return df.selectExpr(
        "*",
        f"'{entity.name}' AS entity",
        f"{composite_key_sql if len(key_exprs) > 1 else entity.keys[0]} AS record_key",
        f"{entity.document} AS document",
    )


def to_records(df: DataFrame, entity: Entity, *extra_cols: str) -> DataFrame:
    """Project current or curated rows to the common record schema.

    Keeps the columns added by `with_record_columns`, plus ``modified_at`` and ``extra_cols``.
    """
    records = with_record_columns(df, entity)
    return records.select(
        "entity", *extra_cols, "record_key", "document", "modified_at"
    )


def compare_views(old: DataFrame, new: DataFrame, entity: Entity) -> DataFrame:
    """Full outer join two curated tables on service and entity key.

    Each row has ``action``, ``old_data``, ``new_data`` and the new ``modified_at``.
    """
    join_keys = ["service", *entity.keys]
    action_sql = """CASE WHEN old_data IS NULL THEN 'inserted'
                     WHEN new_data IS NULL THEN 'deleted'
                     ELSE 'replaced' END"""
    old_views = old.selectExpr(*join_keys, f"{entity.document} AS old_data")
    new_views = new.selectExpr(
        *join_keys, f"{entity.document} AS new_data", "modified_at"
    )
    return old_views.join(new_views, join_keys, "full").selectExpr(
        *join_keys, f"{action_sql} AS action", "old_data", "new_data", "modified_at"
    )


def build_change_feed(
    history: DataFrame, entity: Entity, policies: Policies
) -> DataFrame:
    """Return one row per version and service whose view changed from the previous version.

    ``action`` is 'inserted', 'updated' or 'deleted', and the document column holds the new view.
    """
    event_schema = f"struct<service: string, action: string, {entity.document}: string>"
    events_udf = make_arrow_udf(
        _ServiceGroup(entity, policies).changed_views, f"array<{event_schema}>"
    )
    version_cols = ("version_id", *entity.keys, "inserted_at")
    return (
        with_previous_document(history, entity)
        .filter(f"NOT previous_document <=> {entity.document}")
        .select(
            *version_cols, F.inline(events_udf("previous_document", entity.document))
        )
        .select("service", *version_cols, "action", entity.document)
    )

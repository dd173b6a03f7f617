"""Publish documents stored as nested typed columns, with one typed table per service.

Consumers get native columns and a schema with only the fields their policy allows. Documents stay
typed end to end, so the job's query plans contain no Python UDFs.
"""

import re
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadlake.actions import run_concurrently
from quadlake.entities import Entity
from quadlake.functions import typed
from quadlake.functions.documents import build_allowlist_tree, build_key_tree
from quadlake.operators.ordering import latest_per_key
from quadlake.operators.policies import FULL_SERVICE, Policies
from quadlake.storage.store import Store


def _service_table_name(service: str) -> str:
    """Return a folder name that is unique to the service and safe on any file system."""
    return "view_" + re.sub("[^a-z0-9_]", lambda match: f"-{ord(match[0]):x}-", service)


def build_typed_view(
    current: DataFrame, entity: Entity, paths: Sequence[str] | None
) -> DataFrame:
    """Project the documents in ``current`` to ``paths`` and drop those with no meaningful content.

    If ``paths`` is None, build the full view, which keeps all fields.
    """
    document = F.col(entity.document)
    data_type = current.schema[entity.document].dataType
    if paths is None:
        for name in entity.full_view_needs:
            current = current.filter(
                typed.has_any_path(document, data_type, {name: {}})
            )
    else:
        # Wrap the projection in a generator so it is evaluated once, not for each leaf tested.
        projected = current.withColumn(
            entity.document,
            typed.project(document, data_type, build_allowlist_tree(paths)),
        )
        current = projected.withColumn(entity.document, F.explode(F.array(document)))
        data_type = current.schema[entity.document].dataType
    return current.filter(
        typed.is_meaningful(document, data_type, build_key_tree(entity.identity))
    )


def publish_typed(
    store: Store,
    documents: DataFrame,
    entity: Entity,
    policies: Policies,
    order_by: Sequence[str] = ("modified_at",),
) -> None:
    """Publish the latest redacted document per key as ``current``, along with each service's view.

    ``documents`` must contain the entity's keys, its document in any nested type, ``modified_at``
    and the ``order_by`` columns. All tables are updated atomically, and the tables of removed
    services are dropped.
    """
    data_type = documents.schema[entity.document].dataType
    sensitive = build_key_tree(entity.sensitive)
    redacted = typed.redact(F.col(entity.document), data_type, sensitive)
    redacted_df = documents.dropna(subset=entity.keys).withColumn(
        entity.document, redacted
    )
    columns = [*entity.keys, entity.document, "modified_at"]
    latest = latest_per_key(
        redacted_df.select(*dict.fromkeys([*columns, *order_by])), entity.keys, order_by
    )
    load = store.begin()
    paths_by_service = {**policies, FULL_SERVICE: None}
    for service in store.notes.get("services", ()):
        del load.tables[_service_table_name(service)]
    current = load.replace("current", latest.select(*columns))

    def write_view(service: str) -> None:
        load.replace(
            _service_table_name(service),
            build_typed_view(current, entity, paths_by_service[service]),
        )

    run_concurrently(
        store.spark, *(partial(write_view, service) for service in paths_by_service)
    )
    load.publish(services=list(paths_by_service), policy_version=policies.version)


def read_typed_views(store: Store) -> dict[str, DataFrame]:
    """Return the published table for each service."""
    return {
        service: store.read(_service_table_name(service))
        for service in store.notes["services"]
    }

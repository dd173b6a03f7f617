"""Migrate an existing installation from its relational database to a new lake."""

from collections.abc import Callable, Mapping
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quadlake.actions import run_concurrently
from quadlake.entities import COURSE, PERSON, Entity
from quadlake.jobs.layers import Layers, registered_with
from quadlake.operators.policies import POLICY_KEYS, validate_registrations
from quadlake.sources.database import DEFAULT_NUM_READERS, DatabaseTable
from quadlake.sources.tables import SCHEMAS
from quadlake.storage.scratch import scratch_scope, stage
from quadlake.storage.store import Store

# Maps each lake folder to the name, schema and key columns of its source database table.
SOURCE_TABLES = {
    "policies": (
        "service_policies",
        "entity string, service string, paths array<string>, registered_at timestamp_ntz,"
        " revisions bigint",
        POLICY_KEYS,
    ),
    PERSON.name: ("person_history", SCHEMAS["person_history"], ("version_id",)),
    COURSE.name: ("course_history", SCHEMAS["course_history"], ("version_id",)),
}


def get_source_tables(
    connect: Callable[[], Any], placeholder: str = "?", **table_names: str
) -> dict[str, DatabaseTable]:
    """Return the `SOURCE_TABLES` of a database. ``table_names`` overrides their default names."""
    return {
        dataset: DatabaseTable(
            connect,
            table_names.get(dataset, default_name),
            StructType.fromDDL(ddl),
            keys,
            placeholder,
        )
        for dataset, (default_name, ddl, keys) in SOURCE_TABLES.items()
    }


def _copy_and_verify(
    spark: SparkSession, table: DatabaseTable, readers: int
) -> DataFrame:
    df = stage(table.read(spark, readers))
    if (copied_count := df.count()) != (source_count := table.count()):
        raise RuntimeError(
            f"{table.name} has {source_count} rows, but {copied_count} were read; is it in use?"
        )
    return df


def _publish_policies(store: Store, policies: DataFrame) -> None:
    """Publish the policies, recording each as a regular registration that later ones can revise."""
    derived_id = (
        "-1 - shiftrightunsigned(xxhash64(entity, service), 1) AS registration_id"
    )
    registrations = policies.selectExpr(
        derived_id, *POLICY_KEYS, "paths", "registered_at"
    )
    load = store.begin()
    load.replace("policies", policies)
    load.replace("registrations", validate_registrations(registrations))
    load.publish(imported=True)


def import_lake(
    spark: SparkSession,
    tables: Mapping[str, DatabaseTable],
    lake: str,
    readers: int = DEFAULT_NUM_READERS,
) -> list[Layers]:
    """Copy the source tables into ``lake``, then build and return the layers for later loads.

    ``tables`` comes from `get_source_tables`. Versions are imported as is, without redaction or
    change detection. Database access is read-only and uses at most ``readers`` connections. Nothing
    is published unless every table is copied in full. The import is idempotent, and rerunning it
    completes an interrupted one. A lake populated in any other way is rejected.
    """
    stores = {dataset: Store(spark, f"{lake}/{dataset}") for dataset in SOURCE_TABLES}
    pending = [
        dataset for dataset, store in stores.items() if not store.notes.get("imported")
    ]
    if any(stores[dataset].tables for dataset in pending):
        raise ValueError(f"{lake} already holds tables; import into a new folder")

    def open_layers(entity: Entity) -> Layers:
        layers = Layers(
            stores[entity.name], entity, partial(registered_with, spark, lake, entity)
        )
        if entity.name in staged:
            layers.start_from(staged[entity.name], imported=True)
        return layers

    with scratch_scope():
        staged = {
            dataset: _copy_and_verify(spark, tables[dataset], readers)
            for dataset in pending
        }
        if "policies" in staged:
            _publish_policies(stores["policies"], staged["policies"])
        return run_concurrently(
            spark, *(partial(open_layers, entity) for entity in (PERSON, COURSE))
        )

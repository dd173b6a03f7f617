"""Rebuild a lake from historical documents and registrations, reproducing the original loads.

Each load builds views with the policies in effect at the time, and only for changed documents. The
result therefore shows what each service actually saw, unlike a rebuild with the current policies.
"""

from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadlake.actions import collect_bounded, run_concurrently
from quadlake.entities import COURSE, PERSON, Entity
from quadlake.functions import documents
from quadlake.functions.arrow import expand_struct
from quadlake.jobs.ingest import register_policies
from quadlake.jobs.layers import (
    ARRIVAL_ORDER,
    Layers,
    versions_from_history,
    get_policy_store,
)
from quadlake.operators.policies import Policies, policies_in_table
from quadlake.sources.tables import Inputs
from quadlake.storage.scratch import scratch_scope, stage
from quadlake.storage.store import Store


class PolicyPeriod(NamedTuple):
    """The versions of an entity that arrived between one policy registration and the next."""

    start: datetime
    entity: Entity
    versions: DataFrame


def _timestamp_literal(time: datetime) -> Column:
    return F.lit(time.isoformat()).cast("timestamp_ntz")


def _split_policy_periods(inputs: Inputs, entity: Entity) -> list[PolicyPeriod]:
    """Return the non-empty policy periods, redacting and partitioning the history in one pass."""
    registrations = inputs.read("service_policies").filter(
        F.col("entity") == entity.name
    )
    registration_times = collect_bounded(
        registrations.select("registered_at").distinct(), "registration times"
    )
    starts = [datetime.min, *sorted(row.registered_at for row in registration_times)]
    prior_starts = F.filter(
        F.array(*map(_timestamp_literal, starts)),
        lambda start: start <= F.col("inserted_at"),
    )
    versions = versions_from_history(inputs.history(entity), entity).select(
        *entity.keys,
        expand_struct(
            documents.canonicalize_and_fingerprint(
                entity.document, entity.document, entity.sensitive
            )
        ),
        *ARRIVAL_ORDER,
        (F.size(prior_starts) - 1).alias("period"),
    )
    partitioned = stage(versions, by="period")
    return [
        PolicyPeriod(
            starts[index],
            entity,
            partitioned.filter(F.col("period") == index).drop("period"),
        )
        for (index,) in collect_bounded(
            partitioned.select("period").distinct(), "periods"
        )
    ]


def replay(inputs: Inputs, lake: str) -> dict[Entity, Store]:
    """Populate a new lake by replaying policy registrations and document loads chronologically.

    Registrations are applied first when timestamps tie. Rejected ones are logged and stored with
    their reason in the lake's ``registrations``. Returns the store of each entity.
    """
    spark = inputs.spark
    registrations = inputs.read("service_policies")
    policy_store = get_policy_store(spark, lake)
    stores = {
        entity: Store(spark, f"{lake}/{entity.name}") for entity in (PERSON, COURSE)
    }
    if any(store.tables for store in (policy_store, *stores.values())):
        raise ValueError(f"{lake} already holds tables; replay into a new folder")

    def prepare_entity(entity: Entity) -> list[PolicyPeriod]:
        empty_history = inputs.history(entity).filter("false")
        Layers(stores[entity], entity, lambda: Policies({})).start_from(empty_history)
        return _split_policy_periods(inputs, entity)

    with scratch_scope():
        person_periods, course_periods = run_concurrently(
            spark, lambda: prepare_entity(PERSON), lambda: prepare_entity(COURSE)
        )
        for start, entity, versions in sorted(
            person_periods + course_periods, key=lambda period: period.start
        ):
            policies = register_policies(
                policy_store,
                registrations.filter(
                    F.col("registered_at") <= _timestamp_literal(start)
                ),
            )
            layers = Layers(
                stores[entity], entity, partial(policies_in_table, policies, entity)
            )
            load = layers.store.begin()
            layers.offer_versions(load, versions)
            load.publish()
        register_policies(policy_store, registrations)
    return stores

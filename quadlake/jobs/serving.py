"""Serve key lookups for persons or courses from a lake."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadlake.actions import union_all
from quadlake.entities import Entity
from quadlake.storage.scratch import stage
from quadlake.storage.store import Store


def read_records(
    lake: str, entity: Entity, keys: DataFrame, service: str | None = None
) -> DataFrame:
    """Return the records for ``keys``, labeled by ``layer``, reading only their buckets and pages.

    A stored key returns its 'current' document and one 'curated' row per view. An unknown key
    returns one 'missing' row without a document. With ``service``, only that service's views and
    the missing keys are returned, so no document outside its policy is read. Keys are deduplicated
    and matched exactly.
    """
    store = Store(keys.sparkSession, f"{lake}/{entity.name}")
    key_columns = list(entity.keys)
    schema = store.schema("current")
    cast_keys = [F.col(key).cast(schema[key].dataType) for key in key_columns]
    requested_keys = stage(keys.select(*cast_keys).distinct())
    current, views = (
        store.read_keys(table, requested_keys) for table in ("current", "curated")
    )
    layers = {"missing": requested_keys.join(current, key_columns, "left_anti")}
    if service is None:
        layers |= {"current": current, "curated": views}
    else:
        layers["curated"] = views.filter(F.col("service") == service)
    combined = union_all(
        df.withColumn("layer", F.lit(layer)) for layer, df in layers.items()
    )
    result = combined.select(
        *key_columns, "layer", "service", entity.document, "modified_at"
    )
    return result.fillna("", "service")

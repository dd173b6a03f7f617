"""Expose a lake's history tables as inputs to the predefined queries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadlake.entities import Entity
from quadlake.jobs.layers import ARRIVAL_ORDER, read_policy_log
from quadlake.operators.ordering import SkewAwareWindow, position, running_maximum
from quadlake.sources.tables import Inputs
from quadlake.storage.scratch import stage
from quadlake.storage.store import Store


def to_history_table(history_df: DataFrame, entity: Entity) -> DataFrame:
    """Convert a lake's history to the input history schema, preserving version order.

    ``inserted_at`` becomes a running maximum per key. Otherwise, a late-arriving version from an
    earlier run would appear to be the latest.
    """
    timestamped_df = SkewAwareWindow(history_df, entity.keys, ARRIVAL_ORDER).annotate(
        history_df, since=running_maximum("inserted_at")
    )
    versions_df = stage(timestamped_df.withColumn("entity", F.lit(entity.name)))
    global_window = SkewAwareWindow(versions_df, ["entity"], ARRIVAL_ORDER)
    return global_window.annotate(versions_df, version_id=position()).selectExpr(
        "version_id", *entity.keys, entity.document, "since AS inserted_at"
    )


class LakeInputs(Inputs):
    """Wraps ``inputs`` to reflect the current histories and policies in ``lake``."""

    def __init__(self, inputs: Inputs, lake: str):
        super().__init__(inputs.spark, inputs.folder)
        self.inputs, self.lake = inputs, lake
        self._histories: dict[Entity, DataFrame] = {}

    def _table(self, name: str) -> DataFrame:
        if name == "service_policies":
            return read_policy_log(self.inputs, self.lake)
        return self.inputs.read(name)

    def history(self, entity: Entity) -> DataFrame:
        if entity not in self._histories:
            history_df = Store(self.spark, f"{self.lake}/{entity.name}").read("history")
            self._histories[entity] = stage(to_history_table(history_df, entity))
        return self._histories[entity]

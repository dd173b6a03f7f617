"""Sync the three term tables of a relational database with the term runs.

Spark writes the new rows to a staging table in regular batches. A single database transaction then
moves a run's rows into all three tables, so readers never see a partially updated calendar.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quadlake.actions import union_all
from quadlake.jobs.export import summarize
from quadlake.operators import terms
from quadlake.operators.terms import SLICE_KEY, TERM_COLUMNS, TERM_KEY
from quadlake.sources.database import DatabaseTable, execute_transaction, work_table
from quadlake.sources.tables import filter_by_run_dates
from quadlake.storage.scratch import stage
from quadlake.storage.store import Store

_COLUMN_TYPES = dict.fromkeys((*TERM_COLUMNS, "service", "term_data"), "string") | {
    "rownumber": "int",
    "modified_at": "timestamp_ntz",
}
# Each layer's columns, key, and partition columns for partial overwrites, if any.
_LAYERS = {
    "raw": ((*TERM_KEY, "term_data", "modified_at"), TERM_KEY, ()),
    "current": ((*TERM_COLUMNS, "modified_at"), TERM_KEY, ()),
    "curated": (
        ("service", *TERM_COLUMNS, "modified_at"),
        (*SLICE_KEY, "strm"),
        SLICE_KEY,
    ),
}


def _union_layers(**layers: DataFrame) -> DataFrame:
    combined = union_all(
        df.withColumn("layer", F.lit(layer)) for layer, df in layers.items()
    )
    return combined.fillna("", "service")


class TermExporter:
    """Exports to ``term_raw``, ``term_current`` and ``term_curated``, creating them if needed."""

    def __init__(
        self, spark: SparkSession, connect: Callable[[], Any], placeholder: str = "?"
    ):
        self.spark = spark
        self.connect = connect
        self.placeholder = placeholder
        self.tables: dict[str, DatabaseTable] = {}
        for layer, (columns, keys, _) in _LAYERS.items():
            schema = StructType.fromDDL(
                ", ".join(f"{name} {_COLUMN_TYPES[name]}" for name in columns)
            )
            self.tables[layer] = DatabaseTable(
                connect, f"term_{layer}", schema, keys, placeholder
            )
            self.tables[layer].create()

    @contextmanager
    def _uploaded(self, df: DataFrame, *label_columns: str) -> Iterator[DatabaseTable]:
        df = df.select(*label_columns, "layer", *_COLUMN_TYPES)
        keys = [*label_columns, "layer", "service", *TERM_KEY]
        with work_table(
            self.connect, df.schema, keys, self.placeholder
        ) as staging_table:
            if failed_rows := summarize(
                staging_table, staging_table.write(df)
            ).failed_rows:
                raise RuntimeError(
                    f"{failed_rows} term rows did not reach the database; nothing changed"
                )
            yield staging_table

    def _switch(self, staging_table: DatabaseTable, **filters: Any) -> None:
        statements = [
            statement
            for layer, (*_, partition_by) in _LAYERS.items()
            for statement in self.tables[layer].replacement(
                staging_table, partition_by, layer=layer, **filters
            )
        ]
        execute_transaction(self.connect, statements)

    def publish(self, store: Store) -> None:
        """Export a term job's latest tables. Curated partitions absent from the lake are kept."""
        with self._uploaded(
            _union_layers(**{layer: store.read(layer) for layer in _LAYERS})
        ) as staging_table:
            self._switch(staging_table)

    def follow(
        self, responses: DataFrame, career: str = terms.UNDERGRADUATE
    ) -> Iterator[date]:
        """Apply the term job's runs to the database, yielding each date once its run completes.

        All calendars are validated first; failed or rejected ones are never uploaded.
        """
        calendars = stage(terms.validate_term_calendars(responses))
        runs = terms.evaluate_term_runs(calendars, career, terms.TermRun())
        valid = filter_by_run_dates(
            calendars, [run.run_date for run in runs if run.replaces_snapshot]
        )
        snapshots = valid.filter("row_no IS NOT NULL")
        windows = terms.filter_publishable_windows(valid).filter(
            F.col("acad_career") == career
        )
        combined = _union_layers(
            raw=snapshots,
            current=snapshots.drop("term_data"),
            curated=windows.withColumnRenamed("published_on", "run_date"),
        )
        with self._uploaded(combined, "run_date") as staging_table:
            for run in runs:
                if run.replaces_snapshot:
                    self._switch(staging_table, run_date=run.run_date)
                yield run.run_date

    def read(self) -> DataFrame:
        """Read all three tables, labeled by ``layer``. Only curated rows have a ``service``."""
        layers = {
            layer: table.read(self.spark, readers=1)
            for layer, table in self.tables.items()
        }
        non_key_columns = (name for name in TERM_COLUMNS if name not in TERM_KEY)
        columns = (
            "layer",
            "service",
            *TERM_KEY,
            *non_key_columns,
            "term_data",
            "modified_at",
        )
        return _union_layers(**layers).select(*columns)

    def read_service(self, service: str = terms.ACTIVE_TERMS_SERVICE) -> DataFrame:
        """Read one service's terms, pushing the key filter down to the database."""
        return self.tables["curated"].read(
            self.spark, readers=1, where={"service": service}
        )

"""Replicate lake tables to a relational database for SQL-only consumers."""

import logging
from collections.abc import Callable
from datetime import date
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadlake.actions import union_all
from quadlake.entities import Entity
from quadlake.sources.database import DEFAULT_NUM_READERS, DatabaseTable
from quadlake.storage.scratch import scratch_scope, stage
from quadlake.storage.store import Store

log = logging.getLogger(__name__)


class ExportResult(NamedTuple):
    """Counts of the rows sent, and of the batches and rows that failed after all retries."""

    rows: int
    failed_batches: int
    failed_rows: int


def summarize(target: DatabaseTable, batch_results_df: DataFrame) -> ExportResult:
    """Aggregate a table's per-batch write results and log any failures."""
    *counts, error = batch_results_df.selectExpr(
        "coalesce(sum(row_count), 0)",
        "count(error)",
        "coalesce(sum(if(error IS NULL, 0, row_count)), 0)",
        "min(error)",
    ).first()
    if (result := ExportResult(*counts)).failed_batches:
        log.error("Not all rows reached %s: %s, e.g. %s", target.name, result, error)
    return result


def _differences(
    target: DatabaseTable, source_df: DataFrame, readers: int = DEFAULT_NUM_READERS
) -> tuple[DataFrame, DataFrame]:
    """Return the new or changed source rows, and the keys that exist only in the target."""
    keys = list(target.keys)
    columns = target.schema.names
    row_hash = F.xxhash64(*columns, *map(F.isnull, columns)).alias("_digest")
    target_df = stage(
        target.read(source_df.sparkSession, readers).select(*keys, row_hash)
    )
    changed_df = source_df.select(*columns, row_hash).join(
        target_df, target_df.columns, "left_anti"
    )
    return changed_df, target_df.join(source_df, keys, "left_anti")


def sync_table(target: DatabaseTable, source_df: DataFrame) -> ExportResult:
    """Sync a database table with ``source_df``, writing only the differences.

    New and changed rows are upserted and keys missing from the source are deleted, which removes
    views that a service may no longer access. Syncing again retries only the failed batches.
    """
    target.create()
    upserts_df, deletes_df = _differences(target, source_df)
    return summarize(
        target,
        target.write(upserts_df, overwrite=True).union(target.delete(deletes_df)),
    )


class DatabaseExporter:
    """Exports to ``<entity>_current`` and ``<entity>_curated``, creating the tables if needed.

    Each key is updated atomically across both tables. ``limits`` accepts ``batch_size`` (in keys),
    the number of concurrent ``writers`` and the per-batch ``retry`` policy. ``readers`` is the
    number of tasks used to read a table.
    """

    def __init__(
        self,
        store: Store,
        entity: Entity,
        connect: Callable[[], Any],
        placeholder: str = "?",
        readers: int = DEFAULT_NUM_READERS,
        **limits,
    ):
        self.store = store
        self.entity = entity
        self.readers = readers
        self.limits = limits
        self.tables: dict[str, DatabaseTable] = {}
        for layer, keys in (
            ("current", entity.keys),
            ("curated", (*entity.keys, "service")),
        ):
            schema = (
                store.read(layer).select(*keys, entity.document, "modified_at").schema
            )
            table_name = f"{entity.name}_{layer}"
            self.tables[layer] = DatabaseTable(
                connect, table_name, schema, keys, placeholder
            )
            self.tables[layer].create(indexed=keys[len(entity.keys) :])

    def _outdated_keys(self, since: date | None) -> DataFrame:
        keys = self.entity.keys
        if since:
            return (
                self.store.read("current")
                .filter(f"run_date >= DATE '{since}'")
                .select(*keys)
            )
        return union_all(
            diff_df.select(*keys)
            for layer, table in self.tables.items()
            for diff_df in _differences(table, self.store.read(layer), self.readers)
        ).distinct()

    def _outdated_rows(self, since: date | None) -> list[DataFrame]:
        """Return the rows to export per layer, skipping the diff if both targets are empty."""
        if not since and not any(table.count() for table in self.tables.values()):
            return [
                self.store.read(layer).dropna(subset=self.entity.keys)
                for layer in self.tables
            ]
        outdated_keys_df = stage(self._outdated_keys(since))
        return [self.store.read_keys(layer, outdated_keys_df) for layer in self.tables]

    def publish(self, since: date | None = None) -> ExportResult:
        """Export only the outdated keys and return the export counts.

        With ``since``, export the keys changed by runs on or after that date without reading the
        database. Otherwise, compare both tables with the lake, which also retries failed batches
        and propagates backfills and scrubs.
        """
        with scratch_scope():
            documents_df, views_df = self._outdated_rows(since)
            current_table, curated_table = self.tables.values()
            batch_results_df = current_table.write_with_details(
                documents_df, curated_table, views_df, **self.limits
            )
            return summarize(current_table, batch_results_df)

    def read(self) -> DataFrame:
        """Read both database tables, tagged by ``layer``. Current rows have an empty ``service``."""
        return union_all(
            table.read(self.store.spark, self.readers).withColumn("layer", F.lit(layer))
            for layer, table in self.tables.items()
        ).fillna("", "service")

    def read_service(self, service: str) -> DataFrame:
        """Read one service's views, pushing the filter down to the database."""
        views_df = self.tables["curated"].read(
            self.store.spark, self.readers, {"service": service}
        )
        return views_df.drop("service")

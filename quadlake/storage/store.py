"""Parquet tables with atomic multi-table commits.

Plain Parquet has neither transactions nor MERGE, so a store follows this protocol:

* A load writes only to new folders, ``<table>/load=<id>``, and nothing is ever overwritten.
* It commits by adding a small manifest to ``_published`` that lists each table's folders. Readers
  use the latest manifest, so they see all of a load or none of it, even if the writer fails.
* An upsert writes only the changed keys. Reads drop older rows of those keys with an anti join.
* A keyed table is partitioned into buckets (see `layout`). Reading or updating keys touches only
  their buckets, and each bucket is compacted or split as needed.
"""

import json
import operator
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import asdict, replace
from functools import reduce
from itertools import batched, count
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from quadlake.actions import run_concurrently, union_all
from quadlake.session import configure
from quadlake.storage.files import Folder
from quadlake.storage.layout import (
    ROOT_BUCKET,
    BUCKET_COLUMN,
    BucketPart,
    Table,
    split_bucket,
)
from quadlake.storage.scratch import SMALL_ROW_GROUP_OPTIONS, create_scratch_folder

BUCKET_KEYS_SETTING = "spark.quadlake.bucketKeys"
DEFAULT_BUCKET_KEYS = 250_000
# Tiered compaction: this many deltas of the same tier in a bucket are merged into one.
MAX_UPSERTS = 16
# Up to this many keys are pushed down to the Parquet reader, which skips pages without them.
SMALL_KEY_SET_THRESHOLD = 100
PARQUET_PAGE_ROWS = 200

# Spark converts longer IN lists to a min/max range before pushing them down to Parquet.
_VALUES_PER_FILTER = 10


def _get_string_partition_columns(
    schema: StructType, partition_by: Sequence[str]
) -> list[str]:
    """Return the string partition columns, which are URL-encoded to form valid folder names."""
    return [name for name in partition_by if schema[name].dataType == StringType()]


class Store:
    """The tables in one folder, at the latest published version or as of version ``number``.

    If no folder is given, a scratch folder is used.
    """

    def __init__(
        self, spark: SparkSession, folder: str | None = None, number: int | None = None
    ):
        self.spark = configure(spark)
        self.folder = folder or create_scratch_folder(spark)
        self._published = Folder(spark, f"{self.folder}/_published")
        self.number = self._newest_number() if number is None else number
        manifest = {"notes": {}, "tables": {}}
        if self.number:
            manifest = json.loads(self._published.read_text(f"{self.number}.json"))
        self.notes: dict[str, Any] = manifest["notes"]
        self.tables = {
            name: Table.from_json(table) for name, table in manifest["tables"].items()
        }

    def _newest_number(self) -> int:
        """Find the latest version. Versions have no gaps, so a few probes avoid a full listing."""
        number, stride = 0, 1
        while stride:
            if self._published.has(f"{number + stride}.json"):
                number, stride = number + stride, stride * 2
            else:
                stride //= 2
        return number

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def _table(self, name: str) -> Table:
        if name not in self.tables:
            raise LookupError(f"{self.folder} has no published table {name!r}")
        return self.tables[name]

    def schema(self, name: str) -> StructType:
        """Return a table's schema without reading its data files."""
        return self._table(name).struct

    def read(self, name: str, near: DataFrame | None = None) -> DataFrame:
        """Read a snapshot of a table, unaffected by later loads.

        If ``near`` is given, buckets that contain none of its keys are pruned.
        """
        return self.rows_of(name, self._buckets_near(name, near))

    def _buckets_near(self, name: str, near: DataFrame | None) -> Table:
        table = self._table(name)
        if near is None or len(table.buckets) == 1:
            return table
        non_null_keys = near.dropna(subset=table.bucket_by)
        return table.only(non_null_keys.agg(F.collect_set(table.bucket())).first()[0])

    def last_written(self, name: str) -> DataFrame:
        """Read the rows written by the latest load, including all rows of the keys it changed."""
        return self.rows_of(name, self._table(name).since(f"{self.number:09d}"))

    def read_keys(self, name: str, keys: DataFrame) -> DataFrame:
        """Read the rows of a keyed table that match ``keys``, which should be materialized."""
        table = self._table(name)
        lookup_keys = keys.select(*table.bucket_by).dropna().distinct()
        collected_keys = lookup_keys.select("*", table.bucket()).take(
            SMALL_KEY_SET_THRESHOLD + 1
        )
        if len(collected_keys) > SMALL_KEY_SET_THRESHOLD:
            return self.rows_of(name, self._buckets_near(name, keys), lookup_keys)
        rows = self.rows_of(
            name, table.only({key[BUCKET_COLUMN] for key in collected_keys})
        )
        for column, values in zip(table.bucket_by, zip(*collected_keys)):
            predicates = (
                F.col(column).isin(*chunk)
                for chunk in batched({*values}, _VALUES_PER_FILTER)
            )
            rows = rows.filter(reduce(operator.or_, predicates))
        return (
            rows.join(lookup_keys, table.bucket_by, "left_semi")
            if table.bucket_by[1:]
            else rows
        )

    def rows_of(
        self, name: str, table: Table, lookup_keys: DataFrame | None = None
    ) -> DataFrame:
        """Read the rows of the given table snapshot, which need not be published.

        ``lookup_keys`` is applied first, so no other keys enter the anti join that drops stale rows.
        """

        def filter_by_keys(rows: DataFrame) -> DataFrame:
            return (
                rows
                if lookup_keys is None
                else rows.join(lookup_keys, table.bucket_by, "left_semi")
            )

        rows = filter_by_keys(
            self.scan(name, table.folders(), table.struct, table.partition_by)
        )
        upserts = table.only(table.buckets, slice(1, None))
        for replaced in map(filter_by_keys, self.replaced_keys(name, upserts)):
            key_conditions = [
                f"stored.{key} = replaced.{key}" for key in replaced.columns[:-1]
            ]
            is_stale = F.expr(
                " AND ".join([*key_conditions, "stored.load < replaced.load"])
            )
            rows = rows.alias("stored").join(
                replaced.alias("replaced"), is_stale, "left_anti"
            )
        return rows.drop("load", BUCKET_COLUMN)

    def replaced_keys(self, name: str, table: Table) -> Iterator[DataFrame]:
        """Yield the replaced keys, with ``load`` last, for each set of upsert key columns."""
        schema = table.struct
        upserts_by_keys = defaultdict(lambda: defaultdict(set))
        for load_id, (folder, keys) in table.upserts.items():
            upserts_by_keys[tuple(keys)][folder].add(load_id)
        for keys, loads_by_folder in upserts_by_keys.items():
            data_layout, key_layout = (schema, table.partition_by), (
                StructType([schema[k] for k in keys]),
                (),
            )
            yield union_all(
                self.scan(
                    folder,
                    table.folders(load_ids),
                    *(data_layout if folder == name else key_layout),
                )
                for folder, load_ids in loads_by_folder.items()
            ).select(*keys, "load")

    def scan(
        self,
        name: str,
        folders: Iterable[str],
        schema: StructType,
        partition_by: Sequence[str],
    ) -> DataFrame:
        """Read all rows in the given folders under ``name``, with their ``load`` and bucket."""
        base_path = f"{self.folder}/{name}"
        encoded_columns = _get_string_partition_columns(schema, partition_by)
        select_exprs = [
            (
                f"coalesce(url_decode({column}), '') AS {column}"
                if column in encoded_columns
                else column
            )
            for column in schema.names
        ]
        return (
            self.spark.read.schema(
                StructType([*schema]).add("load", "string").add(BUCKET_COLUMN, "long")
            )
            .option("basePath", base_path)
            .parquet(*(f"{base_path}/{folder}" for folder in folders))
            .selectExpr(*select_exprs, "load", BUCKET_COLUMN)
        )

    def begin(self) -> "Load":
        """Start a load on top of the published tables."""
        return Load(self)

    def commit(self, load: "Load") -> None:
        """Publish a load, unless another was published since it began."""
        notes = self.notes | load.notes
        tables = {name: asdict(table) for name, table in load.tables.items()}
        manifest = json.dumps({"notes": notes, "tables": tables})
        self._published.create_text(f"{load.number}.json", manifest)
        self.number, self.tables, self.notes = load.number, dict(load.tables), notes

    def unused_folders(self) -> list[str]:
        """List the folders of superseded or aborted loads, which a retention policy may remove."""
        referenced, candidates = set(), []
        for name, table in self.tables.items():
            key_load_ids = {
                load_id
                for load_id, (folder, _) in table.upserts.items()
                if folder != name
            }
            referenced |= {
                f"{self.folder}/{name}/{folder}" for folder in table.folders()
            }
            referenced |= {
                f"{self.folder}/{name}.keys/{folder}"
                for folder in table.folders(key_load_ids)
            }
        partly_referenced = {
            folder.rpartition(f"/{BUCKET_COLUMN}=")[0] for folder in referenced
        }

        def list_paths(folder: str, after: str = "", before: str = "~") -> list[str]:
            names = Folder(self.spark, folder).names()
            return [f"{folder}/{name}" for name in names if after < name < before]

        for table in list_paths(self.folder):
            for load_path in list_paths(table, "load=", f"load={self.number + 1:09d}"):
                candidates += (
                    list_paths(load_path, BUCKET_COLUMN)
                    if load_path in partly_referenced
                    else [load_path]
                )
        return [folder for folder in candidates if folder not in referenced]


class Load:
    """A transaction whose writes and ``notes`` are invisible to readers until `publish`.

    Different tables may be written from different threads.
    """

    def __init__(self, store: Store):
        self.store = store
        self.number = store.number + 1
        self.tables = dict(store.tables)
        self.notes: dict[str, Any] = {}
        self._writes = count(1)
        self._capacity = int(
            store.spark.conf.get(BUCKET_KEYS_SETTING, str(DEFAULT_BUCKET_KEYS))
        )

    def _save(
        self, name: str, load_id: str, table: Table, rows: DataFrame
    ) -> DataFrame:
        """Write one folder in the table's layout, and return a scan of it."""
        partition_columns, location = (
            table.partition_by,
            f"{self.store.folder}/{name}/load={load_id}",
        )
        encoded_columns = {
            column: F.url_encode(column)
            for column in _get_string_partition_columns(rows.schema, partition_columns)
        }
        output_rows = rows.withColumns(encoded_columns)
        if len(table.buckets) > 1:
            partition_columns = [BUCKET_COLUMN, *partition_columns]
            output_rows = output_rows.select("*", table.bucket()).hint(
                "rebalance", *partition_columns
            )
        elif table.bucket_by:
            location += f"/{BUCKET_COLUMN}={min(table.buckets)}"
        writer = output_rows.write
        if table.bucket_by:
            sorted_rows = output_rows.sortWithinPartitions(
                *partition_columns, *table.bucket_by
            )
            writer = sorted_rows.write.option(
                "parquet.page.row.count.limit", PARQUET_PAGE_ROWS
            )
        writer.options(**SMALL_ROW_GROUP_OPTIONS).parquet(
            location, partitionBy=partition_columns or None
        )
        return self.store.scan(
            name, [f"load={load_id}"], rows.schema, table.partition_by
        )

    def _write(
        self,
        name: str,
        table: Table,
        rows: DataFrame,
        keys: Sequence[str] = (),
        changed: DataFrame | None = None,
        merged: int = 1,
    ) -> Table:
        """Write one load to the buckets of ``table`` and return the new parts. See `upsert`."""
        schema = table.struct
        if dict(rows.dtypes) != {
            column.name: column.dataType.simpleString() for column in schema
        }:
            raise ValueError(
                f"{name} is {schema.simpleString()}, not {rows.schema.simpleString()}"
            )
        # The ID sorts after those of all earlier writes and is unique to this attempt.
        load_id = f"{self.number:09d}-{next(self._writes):04d}-{uuid4().hex[:12]}"
        writes, key_folder = [lambda: self._save(name, load_id, table, rows)], name
        if changed is not None:
            key_folder, key_table = f"{name}.keys", replace(table, partition_by=[])
            writes.append(
                lambda: self._save(
                    key_folder, load_id, key_table, changed.select(*keys)
                )
            )
        written_rows, *written_keys = run_concurrently(self.store.spark, *writes)
        buckets = {bucket: [] for bucket in table.buckets}
        if table.bucket_by:
            affected_rows = union_all(
                [written_rows.selectExpr("*", "true AS _is_row"), *written_keys]
            )
            aggregates = (
                F.approx_count_distinct(F.xxhash64(*table.bucket_by)),
                F.count("_is_row") > 0,
            )
            for bucket, *stats in (
                affected_rows.groupBy(BUCKET_COLUMN).agg(*aggregates).collect()
            ):
                buckets[bucket] = [BucketPart(load_id, *stats, merged)]
        elif not keys or not [written_rows, *written_keys][-1].isEmpty():
            buckets[ROOT_BUCKET] = [BucketPart(load_id, merged=merged)]
        upserts = {load_id: [key_folder, list(keys)]} if keys else {}
        return replace(table, upserts=upserts).holding(buckets)

    def replace(
        self,
        name: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        bucket_by: Sequence[str] = (),
        expected_keys: int = 0,
    ) -> DataFrame:
        """Replace the table's contents with ``rows``, and return the written rows.

        ``bucket_by`` makes it a keyed table. Pass ``expected_keys`` to avoid later bucket splits.
        """
        buckets = {
            bucket: []
            for bucket in split_bucket(ROOT_BUCKET, expected_keys, self._capacity)
        }
        self.tables[name] = Table(
            rows.schema.jsonValue(), [*partition_by], [*bucket_by], buckets
        )
        return self.append(name, rows)

    def rewrite(self, name: str, rows: DataFrame) -> DataFrame:
        """Like `replace`, but keep the table's partition and bucket columns."""
        table = self.tables[name]
        key_count = sum(map(table.size, table.buckets))
        return self.replace(name, rows, table.partition_by, table.bucket_by, key_count)

    def append(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Append ``rows`` to the table, and return the written rows."""
        return self.upsert(name, rows, (), None, partition_by)

    def upsert(
        self,
        name: str,
        rows: DataFrame,
        keys: Sequence[str],
        changed: DataFrame | None = None,
        partition_by: Sequence[str] = (),
        bucket_by: Sequence[str] = (),
    ) -> DataFrame:
        """Delete all stored rows of the changed keys, insert ``rows`` and return the written rows.

        The changed keys come from ``rows``, or from ``changed``, which may list extra keys to delete
        without inserting. A key may match many rows, such as a whole slice, but must not be null.
        In a keyed table, ``keys`` must include the bucket columns. ``partition_by`` and
        ``bucket_by`` apply only when the table is created.
        """
        if name not in self.tables:
            return self.replace(name, rows, partition_by, bucket_by)
        new_parts = self._write(name, self.tables[name], rows, keys, changed)
        self.tables[name] = self.tables[name].followed_by(new_parts)
        if keys or new_parts.bucket_by:
            self.tidy(name)
        return self.store.rows_of(name, new_parts)

    def tidy(self, name: str) -> None:
        """Rewrite oversized or upsert-heavy buckets, splitting as needed, and compact small loads."""
        table = self.tables[name]
        if buckets_to_rewrite := {*table.worn_buckets(self._capacity)}:
            splits = (
                split_bucket(bucket, table.size(bucket), self._capacity)
                for bucket in buckets_to_rewrite
            )
            target = table.holding({bucket: [] for split in splits for bucket in split})
            new_parts = self._write(
                name, target, self.store.rows_of(name, table.only(buckets_to_rewrite))
            )
            table = table.only(table.buckets.keys() - buckets_to_rewrite).followed_by(
                new_parts
            )
        while compaction_groups := table.runs_of(MAX_UPSERTS):
            (merged, *keys), buckets = compaction_groups.popitem()
            recent_parts = table.only(buckets, slice(-MAX_UPSERTS, None))
            retained_parts = (
                table.buckets | table.only(buckets, slice(-MAX_UPSERTS)).buckets
            )
            key_dfs = (
                df.drop("load").distinct()
                for df in self.store.replaced_keys(name, recent_parts)
            )
            rows = self.store.rows_of(name, recent_parts).hint(
                "rebalance", *table.partition_by
            )
            compacted_parts = self._write(
                name,
                recent_parts,
                rows,
                keys,
                next(key_dfs, None),
                merged * MAX_UPSERTS,
            )
            table = table.holding(retained_parts).followed_by(compacted_parts)
        self.tables[name] = table

    def compact(self, name: str) -> None:
        """Rewrite a table as one load of evenly sized files."""
        table = self.tables[name]
        self.rewrite(
            name, self.store.rows_of(name, table).hint("rebalance", *table.partition_by)
        )

    def publish(self, **notes: Any) -> None:
        """Commit the load. ``notes`` record progress and persist until overwritten."""
        self.notes |= notes
        self.store.commit(self)

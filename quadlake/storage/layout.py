"""Metadata that maps a stored table to its Parquet folders.

A keyed table is partitioned by the low bits of its key's hash, and so is every upsert to it. Bucket
1 holds all keys, buckets 2 and 3 split them by the lowest bit, 4 to 7 by the lowest two, and so on.
A full bucket can therefore be split without rewriting any other, and a table that starts empty
gains buckets as its key count grows. A table without a key always has a single bucket.
"""

import math
from collections import defaultdict
from collections.abc import Collection, Iterable, Iterator
from dataclasses import dataclass, field, replace
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BUCKET_COLUMN = "key_bucket"
ROOT_BUCKET = 1


class BucketPart(NamedTuple):
    """Metadata for the data that one load wrote to one bucket.

    Attributes:
        keys: approximate number of keys written or replaced, in a keyed table.
        has_rows: false if the load only deleted keys.
        merged: number of small loads compacted into this part.
    """

    load: str
    keys: int = 0
    has_rows: bool = True
    merged: int = 1


def _bucket_count_at_level(bucket: int) -> int:
    """Return the number of buckets needed to cover all keys at this bucket's level."""
    return 2 ** (bucket.bit_length() - 1)


def split_bucket(bucket: int, key_count: int, capacity: int) -> range:
    """Return the buckets to split ``bucket`` into so that each is at most half full."""
    bucket_count = _bucket_count_at_level(bucket)
    target_count = (
        bucket_count << max(math.ceil(2 * key_count / capacity) - 1, 0).bit_length()
    )
    return range(target_count + bucket - bucket_count, 2 * target_count, bucket_count)


@dataclass(frozen=True)
class Table:
    """Metadata for a table, or for a subset of its parts.

    Attributes:
        buckets: the parts of each bucket, oldest first.
        upserts: for each upsert load, the folder that lists the replaced keys, and the key columns.
    """

    schema: dict
    partition_by: list[str]
    bucket_by: list[str]
    buckets: dict[int, list[BucketPart]]
    upserts: dict[str, list] = field(default_factory=dict)

    @classmethod
    def from_json(cls, state: dict) -> "Table":
        buckets = {
            int(bucket): list(map(BucketPart._make, parts))
            for bucket, parts in state["buckets"].items()
        }
        return cls(**state | {"buckets": buckets})

    @property
    def struct(self) -> StructType:
        return StructType.fromJson(self.schema)

    @property
    def loads(self) -> list[str]:
        return sorted({part.load for parts in self.buckets.values() for part in parts})

    def size(self, bucket: int) -> int:
        """Return the approximate number of keys scanned in a bucket, including replaced ones."""
        return sum(part.keys for part in self.buckets[bucket])

    def bucket(self) -> Column:
        """Return an expression for a row's bucket, assuming it is one of this table's buckets."""
        types = {column.name: column.dataType.simpleString() for column in self.struct}
        key_sql = ", ".join(
            f"try_cast({name} AS {types[name]})" for name in self.bucket_by
        )
        buckets_by_modulus = defaultdict(list)
        for bucket in self.buckets:
            buckets_by_modulus[_bucket_count_at_level(bucket)].append(str(bucket))

        def bucket_sql(modulus: int) -> str:
            return f"{modulus} + pmod(xxhash64({key_sql}), {modulus})"

        *smaller_moduli, max_modulus = sorted(buckets_by_modulus)
        sql = bucket_sql(max_modulus)
        for modulus in smaller_moduli:
            exists_sql = (
                f"{bucket_sql(modulus)} IN ({', '.join(buckets_by_modulus[modulus])})"
            )
            sql = f"if({exists_sql}, {bucket_sql(modulus)}, {sql})"
        return F.expr(sql).alias(BUCKET_COLUMN)

    def holding(self, buckets: dict[int, list[BucketPart]]) -> "Table":
        """Return a copy of the table that contains only the given buckets and parts."""
        load_ids = replace(self, buckets=buckets).loads
        upserts = {
            load_id: self.upserts[load_id]
            for load_id in load_ids
            if load_id in self.upserts
        }
        return replace(self, buckets=buckets, upserts=upserts)

    def only(self, buckets: Iterable[int], part_slice: slice = slice(None)) -> "Table":
        """Return a copy restricted to the given buckets and a slice of each bucket's parts."""
        return self.holding(
            {bucket: self.buckets[bucket][part_slice] for bucket in buckets}
        )

    def since(self, load_id: str) -> "Table":
        """Return a copy restricted to the parts written by ``load_id`` and later loads."""
        buckets = self.buckets.items()
        return self.holding(
            {
                bucket: [part for part in parts if part.load >= load_id]
                for bucket, parts in buckets
            }
        )

    def followed_by(self, newer: "Table") -> "Table":
        """Return a copy extended with the parts, and any new buckets, of a ``newer`` write."""
        updated = {
            bucket: self.buckets.get(bucket, []) + parts
            for bucket, parts in newer.buckets.items()
        }
        upserts = self.upserts | newer.upserts
        return replace(self, upserts=upserts).holding(self.buckets | updated)

    def folders(self, load_ids: Collection[str] | None = None) -> Iterator[str]:
        """Yield the data folders or, given ``load_ids``, the folders of their replaced keys."""
        for bucket, parts in self.buckets.items():
            for part in parts:
                if part.has_rows if load_ids is None else part.load in load_ids:
                    yield f"load={part.load}" + (
                        f"/{BUCKET_COLUMN}={bucket}" if self.bucket_by else ""
                    )

    def worn_buckets(self, capacity: int) -> list[int]:
        """Return buckets over capacity, or with several upserts totalling more than the base part."""
        return [
            bucket
            for bucket, parts in self.buckets.items()
            if self.size(bucket) > capacity
            or parts[2:]
            and self.size(bucket) > 2 * parts[0].keys
        ]

    def runs_of(self, length: int) -> dict[tuple, list[int]]:
        """Group buckets whose last ``length`` deltas share a merge count and upsert keys by both."""
        buckets_by_signature = defaultdict(list)
        for bucket, parts in self.buckets.items():
            if len(parts) > length:
                recent_parts = parts[-length:]
                signatures = {
                    (part.merged, *self.upserts.get(part.load, [()])[-1])
                    for part in recent_parts
                }
                if len(signatures) == 1:
                    buckets_by_signature[signatures.pop()].append(bucket)
        return buckets_by_signature

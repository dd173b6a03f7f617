"""Utilities for building DataFrames and running Spark actions in jobs."""

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Config and per-date summaries are far below this; anything larger must not go to the driver.
MAX_COLLECTED_ROWS = 100_000
# Minimum target rows per split; below this, an extra scan costs more than parallel parsing saves.
MIN_SHARE_ROWS = 20_000
# Each split rescans all rows, so beyond this the extra reads cancel out the parsing speedup.
MAX_SCAN_SPLITS = 6


def collect_bounded(
    df: DataFrame, description: str, limit: int = MAX_COLLECTED_ROWS
) -> list[Row]:
    """Collect a bounded-size DataFrame, raising instead of truncating if it exceeds ``limit``."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise ValueError(f"More than {limit} {description}")
    return rows


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame whose size is known to the optimizer."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def rebalance_scan(df: DataFrame, column: str) -> DataFrame:
    """Split a skewed scan into enough tasks for an expensive next step to use every core.

    Spark partitions a scan by total file size, so a date filter leaves few non-empty partitions.
    In that case the data is scanned several times, each scan keeping one hash bucket of ``column``.
    Reading is cheap compared to parsing and, unlike a shuffle, writes no unredacted text to disk.
    """
    partition_counts = (
        df.select(F.spark_partition_id().alias("task")).groupBy("task").count()
    )
    sizes = [size for _, size in partition_counts.collect()] or [1]
    target_size = max(
        sum(sizes) / df.sparkSession.sparkContext.defaultParallelism, MIN_SHARE_ROWS
    )
    if (num_splits := min(round(max(sizes) / target_size), MAX_SCAN_SPLITS)) < 2:
        return df
    bucket = F.pmod(F.xxhash64(column), F.lit(num_splits))
    return union_all(df.where(bucket == bucket_id) for bucket_id in range(num_splits))


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently so straggler tasks don't leave executors idle."""
    if len(actions) == 1:
        return [actions[0]()]
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]

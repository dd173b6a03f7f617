"""Intermediate tables in the cluster's shared checkpoint folder.

They are written rather than cached, so they survive executor loss, and Spark knows their actual
size when it chooses between a broadcast join and a shuffle join.
"""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from quadlake.storage.files import TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# Readers decode thousands of rows of a row group at once, and a row may hold an entire response.
SMALL_ROW_GROUP_OPTIONS = {"parquet.block.size": 16 << 20}

_scoped_temp_folders: ContextVar[list[TemporaryFolder] | None] = ContextVar(
    "scratch", default=None
)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not context.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="quadlake-"))
    return context.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder shared by all executors and return its location."""
    folder = TemporaryFolder(spark, _get_checkpoint_dir(spark))
    if (scoped_folders := _scoped_temp_folders.get()) is not None:
        scoped_folders.append(folder)
    return folder.location


def stage(
    rows: DataFrame, spark: SparkSession | None = None, by: str | None = None
) -> DataFrame:
    """Eagerly materialize ``rows`` to Parquet and return a scan of the result.

    Pass ``spark`` to read the result in another session, for example to leave a streaming session
    where adaptive execution may be off. ``by`` partitions the output to enable partition pruning.
    """
    spark = spark or rows.sparkSession
    location = f"{create_scratch_folder(spark)}/rows"
    rows.write.options(**SMALL_ROW_GROUP_OPTIONS).parquet(location, partitionBy=by)
    return spark.read.schema(rows.schema).parquet(location)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Clean up scratch folders created in the block, so they do not accumulate in long jobs."""
    scoped_folders: list[TemporaryFolder] = []
    token = _scoped_temp_folders.set(scoped_folders)
    try:
        yield
    finally:
        _scoped_temp_folders.reset(token)
        for folder in scoped_folders:
            folder.discard()


@contextmanager
def interim(make: Callable[[], DataFrame]) -> Iterator[DataFrame]:
    """Yield ``make()`` and clean up what it staged on exit. Data staged by the block is kept."""
    outer_folders = _scoped_temp_folders.get()
    with scratch_scope():
        df = make()
        _scoped_temp_folders.set(outer_folders)
        yield df

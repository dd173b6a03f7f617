"""Session settings that the library depends on."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Upstream systems sometimes send duplicate JSON keys; the last value is used.
REQUIRED_SETTINGS = {"spark.sql.variant.allowDuplicateKeys": "true"}

DEFAULT_SETTINGS = {
    # Split skewed join partitions at lower thresholds, even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # JSON compresses about 10x and is slow to parse, so spread even small inputs across all cores.
    "spark.sql.files.openCostInBytes": "128k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # String sizes vary by orders of magnitude, so limit Arrow batches by byte size.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20),
}

# These apply only to sessions created by `build_session`.
STANDALONE_SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # A load runs many small queries, so planning and codegen overhead adds up.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the required settings and any defaults not already set on the session."""
    for name, value in REQUIRED_SETTINGS.items():
        spark.conf.set(name, value)
    defaults = dict(DEFAULT_SETTINGS)
    sc = spark.sparkContext
    if sc.master.startswith("local"):
        # Local mode does not benefit from Spark's default of 200 shuffle partitions.
        defaults["spark.sql.shuffle.partitions"] = str(sc.defaultParallelism)
    for name, value in defaults.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a configured session. ``master`` defaults to the one set by spark-submit."""
    builder = SparkSession.builder.appName("quadlake")
    builder = builder.config(map=STANDALONE_SESSION_SETTINGS | dict(settings or {}))
    if master:
        builder = builder.master(master)
    return configure(builder.getOrCreate())

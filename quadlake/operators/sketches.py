"""Approximate aggregations using sketches that can be merged across partitions and runs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadlake.entities import Entity
from quadlake.functions import documents

# 2**14 registers give a standard error of 0.8% in at most 16 KB.
SKETCH_PRECISION = 14
# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def build_source_sketches(listed_ids: DataFrame) -> DataFrame:
    """Build one HyperLogLog ``sketch`` of the listed IDs per run and source."""
    return listed_ids.groupBy("run_date", "source_name").agg(
        F.hll_sketch_agg("person_id", SKETCH_PRECISION).alias("sketch")
    )


def estimate_source_overlap(sketches: DataFrame) -> DataFrame:
    """Estimate distinct IDs for each pair of sources: per source, union and intersection."""
    sources = sketches.groupBy("source_name").agg(
        F.expr("hll_union_agg(sketch) AS sketch")
    )
    return (
        sources.alias("a")
        .join(sources.alias("b"), F.expr("a.source_name < b.source_name"))
        .selectExpr(
            "a.source_name AS source_a",
            "b.source_name AS source_b",
            "hll_sketch_estimate(a.sketch) AS ids_a",
            "hll_sketch_estimate(b.sketch) AS ids_b",
            "hll_sketch_estimate(hll_union(a.sketch, b.sketch)) AS ids_union",
        )
        .selectExpr(
            "*",
            "greatest(0, least(ids_a, ids_b, ids_a + ids_b - ids_union)) ids_shared",
        )
    )


def estimate_path_cardinality(history: DataFrame, entity: Entity) -> DataFrame:
    """Return the exact leaf count and approximate distinct value count for each path."""
    distinct_count_sql = (
        f"hll_sketch_estimate(hll_sketch_agg(leaf_value, {SKETCH_PRECISION}))"
    )
    return (
        history.select(F.inline(documents.leaf_values(entity.document)))
        .groupBy("path")
        .agg(
            F.expr("count(*) AS occurrences"),
            F.expr(f"{distinct_count_sql} AS distinct_values"),
        )
    )


def summarize_document_sizes(history: DataFrame, entity: Entity) -> DataFrame:
    """Return exact totals and approximate quantiles of document size in bytes, per month."""
    return (
        history.selectExpr(
            "trunc(to_date(inserted_at), 'month') AS month_start",
            f"bigint(octet_length({entity.document})) AS size",
        )
        .groupBy("month_start")
        .agg(
            F.expr("count(*) AS documents"),
            F.expr("sum(size) AS total_bytes"),
            F.expr("max(size) AS max_bytes"),
            F.expr(
                f"approx_percentile(size, array(0.5, 0.9, 0.99), {QUANTILE_ACCURACY}) sizes"
            ),
        )
        .selectExpr(
            f"'{entity.name}' AS entity",
            "*",
            "sizes[0] p50",
            "sizes[1] p90",
            "sizes[2] p99",
        )
        .drop("sizes")
    )

"""Approximate and ML queries: sketches, quantiles and small models."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from quadlake.actions import union_all
from quadlake.entities import COURSE, PERSON
from quadlake.operators import models, population, sketches
from quadlake.plans.history import latest_per_key
from quadlake.sources.tables import Source, open_inputs
from quadlake.storage.store import Store


def approx_source_overlap(
    spark: SparkSession, source: Source, lake: str | None = None
) -> DataFrame:
    """Upsert one sketch per run and source, then estimate source overlap from stored sketches."""
    inputs = open_inputs(spark, source)
    store = Store(spark, lake)
    pages = population.parse_id_pages(
        inputs.read("id_sources"), inputs.read("id_responses")
    )
    source_sketches = sketches.build_source_sketches(
        population.explode_listed_ids(pages)
    )
    load = store.begin()
    load.upsert("sketches", source_sketches, ["run_date", "source_name"])
    load.publish()
    return sketches.estimate_source_overlap(store.read("sketches"))


def approx_path_cardinality(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate each person field's cardinality, to distinguish identifiers from category codes."""
    return sketches.estimate_path_cardinality(
        open_inputs(spark, source).history(PERSON), PERSON
    )


def approx_document_sizes(spark: SparkSession, source: Source) -> DataFrame:
    """Return the size distribution of stored documents per entity and month."""
    inputs = open_inputs(spark, source)
    return union_all(
        sketches.summarize_document_sizes(inputs.history(entity), entity)
        for entity in (PERSON, COURSE)
    )


def change_likelihood_model(
    spark: SparkSession,
    source: Source,
    cutoff: datetime = datetime(2025, 11, 1),
    horizon: timedelta = timedelta(days=60),
) -> DataFrame:
    """Predict which person records will change soon, so slow fetches can prioritize them."""
    history = open_inputs(spark, source).history(PERSON)
    return models.predict_change_likelihood(history, PERSON, cutoff, horizon)


def lookup_time_model(spark: SparkSession, source: Source) -> DataFrame:
    """Fit lookup latency against the number of term rows returned, to estimate run duration."""
    return models.fit_lookup_times(open_inputs(spark, source).read("lookup_responses"))


def document_shape_clusters(
    spark: SparkSession,
    source: Source,
    clusters: int = 8,
    steps: int = models.STEPS_PER_SPLIT,
) -> DataFrame:
    """Cluster current person documents by populated fields to find common shapes and outliers."""
    section_paths = ("/studentInfo", "/employeeInfo")
    return models.cluster_by_shape(
        latest_per_key(spark, source), PERSON, section_paths, clusters, steps
    )

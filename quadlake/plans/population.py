"""Queries over the ID sources. IDs are compared exactly: no trimming and no case folding."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadlake.actions import run_concurrently
from quadlake.entities import PERSON
from quadlake.operators import feed, lookups, population
from quadlake.operators.population import RUN_PERSON_KEY
from quadlake.sources.tables import Inputs, Source, filter_by_run_dates, open_inputs
from quadlake.storage.scratch import stage


def _pages(inputs: Inputs) -> DataFrame:
    return population.parse_id_pages(
        inputs.read("id_sources"), inputs.read("id_responses")
    )


def _read_healthy_pages(inputs: Inputs) -> tuple[DataFrame, list[date]]:
    pages = stage(_pages(inputs))
    healthy_dates = population.healthy_dates(inputs.read("id_sources"), pages)
    return filter_by_run_dates(pages, healthy_dates), healthy_dates


def read_source_ids(spark: SparkSession, source: Source) -> DataFrame:
    """Count the occurrences of each ID per run in each records, HR and directory source."""
    source_ids = population.explode_listed_ids(_pages(open_inputs(spark, source)))
    return source_ids.groupBy("run_date", "source_name", "person_id").agg(
        F.expr("count(*) mentions")
    )


def source_health_gate(spark: SparkSession, source: Source) -> DataFrame:
    """Report source health per run, flagging runs aborted by a failed or empty source."""
    inputs = open_inputs(spark, source)
    return population.summarize_source_health(
        inputs.read("id_sources"), inputs.read("id_responses")
    )


def classify_population(spark: SparkSession, source: Source) -> DataFrame:
    """Return each run's IDs with their roles and expected lookup counts."""
    return population.classify(_pages(open_inputs(spark, source)))


def population_union(spark: SparkSession, source: Source) -> DataFrame:
    """Return each run's distinct IDs with the sources that list them."""
    source_ids = population.explode_listed_ids(_pages(open_inputs(spark, source)))
    return source_ids.groupBy(*RUN_PERSON_KEY).agg(
        F.expr("sort_array(collect_set(source_name)) sources")
    )


def population_intersect(spark: SparkSession, source: Source) -> DataFrame:
    """Return the IDs that are both student and faculty in a run, and so need two lookups."""
    return (
        classify_population(spark, source)
        .filter("expected_lookups = 2")
        .select(*RUN_PERSON_KEY)
    )


def population_except(spark: SparkSession, source: Source) -> DataFrame:
    """Return the IDs that are neither student nor faculty in a run, and so need no lookup."""
    return (
        classify_population(spark, source)
        .filter("expected_lookups = 0")
        .select(*RUN_PERSON_KEY)
    )


def population_overlap(spark: SparkSession, source: Source) -> DataFrame:
    """Return exact ID counts per run: total, students, faculty, both and neither."""
    runs = open_inputs(spark, source).read("id_responses").select("run_date").distinct()
    counts = (
        classify_population(spark, source)
        .groupBy("run_date")
        .agg(
            F.expr("count(*) AS all_ids"),
            F.expr("count_if(is_student) AS students"),
            F.expr("count_if(is_faculty) AS faculty"),
            F.expr("count_if(expected_lookups = 2) AS both_roles"),
            F.expr("count_if(expected_lookups = 0) AS neither_role"),
        )
    )
    return runs.join(counts, "run_date", "left").fillna(0)


def population_churn(spark: SparkSession, source: Source) -> DataFrame:
    """Return the persons who joined, left or changed roles between consecutive healthy runs."""
    pages, healthy_dates = _read_healthy_pages(open_inputs(spark, source))
    return population.compute_churn(population.classify(pages), healthy_dates)


def vanished_persons(spark: SparkSession, source: Source) -> DataFrame:
    """Return stored persons missing from the latest healthy run. Loads never delete them."""
    inputs = open_inputs(spark, source)
    pages, healthy_dates = _read_healthy_pages(inputs)
    return population.find_unlisted_persons(
        inputs.history(PERSON), pages, max(healthy_dates, default=None)
    )


def reprocess_queue(spark: SparkSession, source: Source) -> DataFrame:
    """Return IDs with a failed lookup or no document in a healthy run, and when each recovered."""
    inputs = open_inputs(spark, source)
    (pages, _), line_index = run_concurrently(
        spark,
        lambda: _read_healthy_pages(inputs),
        lambda: feed.index_without_fingerprints(inputs.read("person_lines")),
    )
    bundles = lookups.aggregate_lookups(
        population.classify(pages), inputs.read("lookup_responses")
    )
    return lookups.find_ids_to_refetch(
        bundles, feed.mark_failed_batches(line_index).filter("kind = 'record'")
    )

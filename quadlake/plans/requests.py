"""Queries that build person API requests from the population."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadlake.actions import union_all
from quadlake.jobs.fetching import ENDPOINTS
from quadlake.jobs.person import LegacyPersonJob
from quadlake.operators import batching, lookups, payloads
from quadlake.operators.payloads import ID_BATCH_SIZE, TERM_BATCH_ROWS
from quadlake.operators.population import RUN_PERSON_KEY
from quadlake.plans.population import classify_population
from quadlake.sources.responses import summarize_attempts
from quadlake.sources.tables import Source, open_inputs
from quadlake.storage.scratch import stage


def _responses(spark: SparkSession, source: Source) -> DataFrame:
    return open_inputs(spark, source).read("lookup_responses")


def _build_lookup_bundles(spark: SparkSession, source: Source) -> DataFrame:
    return lookups.aggregate_lookups(
        classify_population(spark, source), _responses(spark, source)
    )


def _stage_route_rows(
    spark: SparkSession, source: Source, route: str, *columns: str
) -> DataFrame:
    route_rows = _build_lookup_bundles(spark, source).filter(F.col("route") == route)
    return stage(route_rows.select(*RUN_PERSON_KEY, *columns))


def _get_batch_slots(batches: DataFrame) -> DataFrame:
    return batching.explode_batch_members(batches).select(
        *RUN_PERSON_KEY, "weight", "batch_no", "slot"
    )


def lookup_per_key(spark: SparkSession, source: Source) -> DataFrame:
    """Return the outcome of every expected term lookup, including missing, failed and empty ones."""
    population = classify_population(spark, source)
    return lookups.classify_lookup_outcomes(population, _responses(spark, source))


def lookup_stats(spark: SparkSession, source: Source) -> DataFrame:
    """Count lookups by outcome per run and role. Failed and missing ones also count as empty."""
    return (
        lookup_per_key(spark, source)
        .groupBy("run_date", "lookup_role")
        .agg(
            F.expr("count(*) AS queried"),
            F.expr("count_if(outcome = 'rows') AS with_rows"),
            F.expr("count_if(outcome != 'rows') AS empty"),
            F.expr("count_if(outcome = 'failed') AS failed"),
            F.expr("count_if(outcome = 'missing') AS missing"),
            F.expr("sum(term_rows) AS term_rows"),
        )
    )


def normalize_lookup_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Normalize student and faculty term rows into person request entries."""
    return lookups.extract_request_entries(_responses(spark, source))


def route_by_lookup(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per run and ID with its student terms, faculty terms and request route."""
    return lookups.aggregate_lookups_with_terms(
        classify_population(spark, source), _responses(spark, source)
    )


def lookup_with_placeholder(spark: SparkSession, source: Source) -> DataFrame:
    """Return each ID's student rows or a placeholder, excluding failed lookups (legacy logic)."""
    ids = classify_population(spark, source).select(*RUN_PERSON_KEY)
    return lookups.get_term_rows_or_placeholder(ids, _responses(spark, source))


def batch_fixed_size(
    spark: SparkSession, source: Source, size: int = ID_BATCH_SIZE
) -> DataFrame:
    """Split each run's ID-only route into consecutive batches of ``size`` IDs."""
    return payloads.build_id_batches(
        _stage_route_rows(spark, source, "ids", "route"), size
    )


def batch_even_split(spark: SparkSession, source: Source, parts: int = 5) -> DataFrame:
    """Split each run's population into consecutive batches whose sizes differ by at most one."""
    ids = stage(classify_population(spark, source).select(*RUN_PERSON_KEY))
    return batching.assign_even_batches(ids, ["run_date"], ["person_id"], parts)


def batch_weight_cap(
    spark: SparkSession, source: Source, cap: int = TERM_BATCH_ROWS
) -> DataFrame:
    """Batch each run's term route, closing a batch before it would exceed ``cap`` term rows."""
    ids = _stage_route_rows(spark, source, "terms", "weight")
    return _get_batch_slots(batching.pack_up_to(ids, ["run_date"], "person_id", cap))


def batch_weight_threshold(
    spark: SparkSession, source: Source, threshold: int = TERM_BATCH_ROWS
) -> DataFrame:
    """Batch each run's term route, closing a batch as soon as it reaches ``threshold`` rows."""
    ids = _stage_route_rows(spark, source, "terms", "weight")
    return _get_batch_slots(
        batching.pack_until(ids, ["run_date"], "person_id", threshold)
    )


def build_id_payloads(spark: SparkSession, source: Source) -> DataFrame:
    """Build the person API payload for each batch on the ID-only route."""
    return payloads.id_payloads(
        _stage_route_rows(spark, source, "ids", "route")
    ).selectExpr(
        "run_date", "batch_no", "bigint(size(person_ids)) AS id_count", "payload"
    )


def build_term_payloads(spark: SparkSession, source: Source) -> DataFrame:
    """Build the person API payload, including term entries, for each batch on the term route."""
    bundles = lookups.aggregate_lookups_with_entries(
        classify_population(spark, source), _responses(spark, source)
    )
    return payloads.term_payloads(stage(bundles.filter("route = 'terms'")))


def build_legacy_payloads(spark: SparkSession, source: Source) -> DataFrame:
    """Build legacy payloads of student rows and placeholders, with a 1,000-row batch threshold."""
    job = LegacyPersonJob(open_inputs(spark, source))
    bundles = job.bundles(*job.gate(job.inputs.run_dates(job.responses)))
    return job.requests(bundles).drop("route")


def request_reliability(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize request retries, failures and their causes per upstream service and run."""
    inputs = open_inputs(spark, source)

    def summarize_service(service: str) -> DataFrame:
        table = f"{service}_responses"
        counts = summarize_attempts(inputs.read(table), ENDPOINTS[table].identity)
        return counts.select(F.lit(service).alias("service"), "*")

    return union_all(map(summarize_service, ("term", "course", "id", "lookup")))

"""Test every catalog query against the brute-force reference model and any equivalent SQL."""

from concurrent.futures import ThreadPoolExecutor

import duckdb
import pytest

from quadlake.plans import (
    catalog,
    history_sql,
    population_sql,
    publishing_sql,
    relations_sql,
    requests_sql,
    terms_sql,
)
from quadlake.sources.tables import SCHEMAS
from tests.helpers import assert_expected_schema, assert_matches_model, assert_same_rows

QUERIES = catalog()
SQL_QUERIES = {
    "shred_term_rows": terms_sql.TERM_ROWS,
    "check_term_constraints": terms_sql.TERM_VIOLATIONS,
    "select_active_periods": terms_sql.ACTIVE_PERIODS,
    "replace_term_slices": terms_sql.PUBLISHED_TERM_SLICES,
    "read_source_ids": population_sql.SOURCE_IDS,
    "source_health_gate": population_sql.SOURCE_HEALTH,
    "classify_population": population_sql.POPULATION_ROLES,
    "population_union": population_sql.IDS_OF_ALL_SOURCES,
    "population_intersect": population_sql.IDS_IN_BOTH_ROLES,
    "population_except": population_sql.IDS_IN_NEITHER_ROLE,
    "population_overlap": population_sql.POPULATION_COUNTS,
    "population_churn": population_sql.POPULATION_CHURN,
    "vanished_persons": population_sql.VANISHED_PERSONS,
    "lookup_per_key": requests_sql.LOOKUP_OUTCOMES,
    "lookup_stats": requests_sql.LOOKUP_COUNTS,
    "route_by_lookup": requests_sql.ROUTES,
    "lookup_with_placeholder": requests_sql.TERM_ROWS_OR_PLACEHOLDERS,
    "batch_fixed_size": requests_sql.FIXED_SIZE_BATCHES,
    "batch_even_split": requests_sql.EVEN_BATCHES,
    "upsert_service_policy": publishing_sql.REGISTERED_POLICIES,
    "effective_policy_paths": publishing_sql.EFFECTIVE_PATHS,
    "latest_per_key": history_sql.LATEST_VERSIONS,
    "history_validity_intervals": history_sql.VALIDITY_INTERVALS,
    "snapshots_as_of": history_sql.QUARTERLY_SNAPSHOTS,
    "dangling_references": relations_sql.DANGLING_REFERENCES,
    "supervisor_chains": relations_sql.SUPERVISOR_CHAINS,
    "roster_changes": relations_sql.ROSTER_CHANGES,
    "roster_as_of_join": relations_sql.MEMBERS_AS_OF,
}


@pytest.fixture(scope="module")
def settings(spark, strained, sample_dir, odd_dir, empty_dir):
    return {
        "sample": (spark, sample_dir),
        "odd": (strained, odd_dir),
        "empty": (spark, empty_dir),
    }


@pytest.fixture(scope="module")
def results(request, settings):
    """Yield futures for the selected queries, run concurrently as tiny tables leave cores idle."""

    def run_query(name, setting):
        result_df = QUERIES[name](*settings[setting])
        assert_expected_schema(name, result_df)
        return result_df.collect()

    selected_cases = dict.fromkeys(
        (item.callspec.params["name"], item.callspec.params["setting"])
        for item in request.session.items
        if item.module is request.module
    )
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(run_query, *case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("setting", ["sample", "odd", "empty"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_model(results, settings, name, setting):
    _, input_dir = settings[setting]
    assert_matches_model(name, results[name, setting].result(), input_dir)


@pytest.mark.parametrize("setting", ["sample", "empty"])
@pytest.mark.parametrize("name", SQL_QUERIES)
def test_query_matches_reference_sql(results, settings, name, setting):
    _, input_dir = settings[setting]
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            conn.execute(f"CREATE VIEW {table} AS FROM '{input_dir}/{table}.parquet'")
        expected = conn.sql(SQL_QUERIES[name])
        rows = results[name, setting].result()
        assert all(list(row.asDict()) == expected.columns for row in rows)
        assert_same_rows(rows, expected.fetchall())

"""Build each run's population: the person IDs listed by the ID sources, and their roles."""

from collections.abc import Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadlake.actions import collect_bounded, create_small_df
from quadlake.functions.json_values import Fields
from quadlake.functions.variants import elements, keys_in_paths, non_empty_strings
from quadlake.sources.responses import (
    envelope_rows_sql,
    first_usable_value,
    with_content,
)

RUN_PERSON_KEY = ["run_date", "person_id"]
ROLES = ("student", "faculty", "other")

# The HR status of an active employee, and a regex for a directory query's affiliation filter.
ACTIVE_STATUS = "3 - Active"
AFFILIATION_PATTERN = r"PersonPrimaryAffiliation=([\p{L}\p{N}_]+)"

_ROLE_SQL = f"""CASE
    WHEN source_kind = 'records' THEN 'student'
    WHEN source_kind = 'directory'
     AND regexp_extract(params, r'{AFFILIATION_PATTERN}') = 'faculty' THEN 'faculty'
    ELSE 'other' END"""

# IDs are read as binary because only JSON strings can be cast to it.
_RECORDS_SQL = envelope_rows_sql("struct<CAMPUS_ID: binary>")

_EMPLOYEES_SQL = f"""filter(
    {elements("content", "ET_EMP_LIST", of="struct<PERSON_ID: binary, EMP_STATUS: string>")},
    employee -> employee.EMP_STATUS = '{ACTIVE_STATUS}')"""

_RESOURCE_SCHEMA = "struct<attributes: struct<PersonId: binary>>"
_DIRECTORY_ENTRIES_SQL = f"""flatten(transform(
    coalesce({elements("content")}, array(content)),
    part -> coalesce({elements("part", "entity", "resources", of=_RESOURCE_SCHEMA)}, array())))"""

_LISTED_IDS_SQL = non_empty_strings(f"""CASE source_kind
    WHEN 'records' THEN {_RECORDS_SQL}.CAMPUS_ID
    WHEN 'hr' THEN {_EMPLOYEES_SQL}.PERSON_ID
    WHEN 'directory' THEN {_DIRECTORY_ENTRIES_SQL}.attributes.PersonId END""")

_ID_FIELDS = Fields(
    keys_in_paths("/CAMPUS_ID", "/ET_EMP_LIST/PERSON_ID", "/ET_EMP_LIST/EMP_STATUS")
    | keys_in_paths("/entity/resources/attributes/PersonId")
)


def parse_id_pages(sources: DataFrame, responses: DataFrame) -> DataFrame:
    """Return one row per requested page with its source's ``role``, ``answered`` flag and ``ids``.

    Pages from unconfigured sources are kept, with no role and no IDs.
    """
    source_roles = sources.selectExpr(
        "source_name", "source_kind", f"{_ROLE_SQL} AS role"
    )
    return (
        with_content(responses.join(source_roles, "source_name", "left"), _ID_FIELDS)
        .withColumn("ids", F.expr(_LISTED_IDS_SQL))
        .groupBy("run_date", "source_name", "role", "page_id")
        .agg(
            F.expr("bool_or(usable) AS answered"),
            first_usable_value("ids").alias("ids"),
        )
    )


def explode_listed_ids(pages: DataFrame) -> DataFrame:
    """Return one row per occurrence of an ID in a source's pages."""
    return pages.selectExpr(
        "run_date", "source_name", "role", "explode(ids) AS person_id"
    )


def summarize_source_health(sources: DataFrame, responses: DataFrame) -> DataFrame:
    """Return page counts, distinct ID count and ``status`` per run and configured source.

    ``status`` is 'ok', 'empty' or 'failed'.
    """
    is_first_in_page = "coalesce(place, 0) = 0"
    source_stats = (
        parse_id_pages(sources, responses)
        .selectExpr("*", "posexplode_outer(ids) AS (place, person_id)")
        .groupBy("run_date", "source_name")
        .agg(
            F.expr(f"count_if({is_first_in_page}) AS pages"),
            F.expr("count_if(NOT answered) AS failed_pages"),
            F.expr("count(DISTINCT person_id) AS ids"),
        )
    )
    run_dates = responses.agg(F.collect_set("run_date")).scalar()
    expected = sources.select("source_name", run_dates.alias("run_dates")).selectExpr(
        "explode(run_dates) AS run_date", "source_name"
    )
    status_sql = "CASE WHEN failed_pages > 0 THEN 'failed' WHEN ids = 0 THEN 'empty' ELSE 'ok' END"
    return (
        expected.join(source_stats, ["run_date", "source_name"], "left")
        .fillna(0)
        .selectExpr("*", f"{status_sql} AS status")
        .selectExpr(
            "*", "bool_or(status != 'ok') OVER (PARTITION BY run_date) AS run_aborted"
        )
    )


def healthy_dates(
    sources: DataFrame, pages: DataFrame, allow_empty: bool = False
) -> list[date]:
    """Return the sorted run dates with no failed sources and, unless allowed, no empty sources.

    Processing a partial population would make it look as if many people had left.
    """
    run_stats = pages.groupBy("run_date").agg(
        F.expr("count_if(role IS NOT NULL AND NOT answered) AS failed_pages"),
        F.expr(
            "size(collect_set(if(size(ids) > 0, source_name, NULL))) AS sources_with_ids"
        ),
    )
    healthy = run_stats.filter("failed_pages = 0")
    if not allow_empty:
        healthy = healthy.filter(
            F.col("sources_with_ids") == sources.agg(F.count("*")).scalar()
        )
    return sorted(run.run_date for run in collect_bounded(healthy, "run dates"))


def classify(pages: DataFrame) -> DataFrame:
    """Return one row per run and ID, with a flag per role and the expected number of lookups."""
    return (
        explode_listed_ids(pages)
        .groupBy(*RUN_PERSON_KEY)
        .agg(*(F.expr(f"bool_or(role = '{role}') AS is_{role}") for role in ROLES))
        .selectExpr("*", "int(is_student) + int(is_faculty) AS expected_lookups")
    )


def compute_churn(population: DataFrame, run_dates: Sequence[date]) -> DataFrame:
    """Return the persons who joined, left or changed roles between consecutive ``run_dates``."""
    comparison_rows = [
        (listed_on, previous_date, run_date)
        for previous_date, run_date in pairwise(run_dates)
        for listed_on in (previous_date, run_date)
    ]
    comparisons = create_small_df(
        population.sparkSession,
        comparison_rows,
        "listed_on date, previous_date date, run_date date",
    )
    roles_sql = ", ".join(f"if(is_{role}, '{role}', NULL)" for role in ROLES)
    movement_sql = """CASE WHEN roles_before IS NULL THEN 'joined'
                       WHEN roles_after IS NULL THEN 'left'
                       ELSE 'role_changed' END"""
    return (
        population.selectExpr(*RUN_PERSON_KEY, f"concat_ws(',', {roles_sql}) AS roles")
        .withColumnRenamed("run_date", "listed_on")
        .join(comparisons, "listed_on")
        .groupBy(*RUN_PERSON_KEY, "previous_date")
        .agg(
            F.expr("max(if(listed_on = previous_date, roles, NULL)) AS roles_before"),
            F.expr("max(if(listed_on = run_date, roles, NULL)) AS roles_after"),
        )
        .filter("NOT roles_before <=> roles_after")
        .selectExpr(
            *RUN_PERSON_KEY,
            "previous_date",
            f"{movement_sql} AS movement",
            "roles_before",
            "roles_after",
        )
    )


def find_unlisted_persons(
    history: DataFrame, pages: DataFrame, last_run: date | None
) -> DataFrame:
    """Return stored persons missing from ``pages`` on ``last_run``, with their last listed date."""
    stored = history.groupBy("person_id").agg(
        F.expr("max(inserted_at) AS modified_at"), F.expr("count(*) AS versions")
    )
    listed = (
        explode_listed_ids(pages)
        .groupBy("person_id")
        .agg(F.expr("max(run_date) AS last_listed"))
    )
    return (
        stored.join(listed, "person_id", "left")
        .filter(
            F.lit(last_run is not None) & ~F.col("last_listed").eqNullSafe(last_run)
        )
        .select("person_id", "last_listed", "modified_at", "versions")
    )

"""Term lookups: terms are requested for each student and faculty ID, once per role."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadlake.functions.json_values import Fields, as_text, render
from quadlake.operators.population import RUN_PERSON_KEY
from quadlake.sources.responses import (
    envelope_rows_sql,
    extract_from_body,
    first_usable_value,
    get_envelope_rows,
    with_content,
    with_extracted_content,
)

LOOKUP_ROLES = ("student", "faculty")
LOOKUP_KEY = [*RUN_PERSON_KEY, "lookup_role"]
ROW_COUNT_SQL = f"bigint(size({envelope_rows_sql('boolean')}))"
_CONTENT_SIZE_SQL = "bigint(array_size(content))"


def route_sql(weight_col: str) -> str:
    """Return SQL for an ID's route: 'terms' if it has any term rows, otherwise 'ids'."""
    return f"if({weight_col} > 0, 'terms', 'ids')"


def aggregate_lookup_responses(parsed: DataFrame, answer_sql: str) -> DataFrame:
    """Return each request's distinct ``responses`` count and its ``answer``, null on failure."""
    return (
        parsed.withColumn("answer", F.expr(answer_sql))
        .groupBy(*LOOKUP_KEY)
        .agg(
            first_usable_value("answer").alias("answer"),
            F.expr("count(DISTINCT response_id) responses"),
        )
    )


def expected_lookups(population: DataFrame) -> DataFrame:
    """Return one row per ID and role that requires a lookup."""
    roles_sql = ", ".join(f"if(is_{role}, '{role}', NULL)" for role in LOOKUP_ROLES)
    return population.selectExpr(
        *RUN_PERSON_KEY, f"explode(array_compact(array({roles_sql}))) lookup_role"
    )


def classify_lookup_outcomes(population: DataFrame, responses: DataFrame) -> DataFrame:
    """Return every expected lookup with its ``outcome``: 'missing', 'failed', 'empty' or 'rows'."""
    outcome_sql = """CASE WHEN responses IS NULL THEN 'missing'
                      WHEN answer IS NULL THEN 'failed'
                      WHEN answer = 0 THEN 'empty'
                      ELSE 'rows' END"""
    return (
        expected_lookups(population)
        .join(
            aggregate_lookup_responses(with_content(responses), ROW_COUNT_SQL),
            LOOKUP_KEY,
            "left",
        )
        .selectExpr(
            *LOOKUP_KEY,
            f"{outcome_sql} AS outcome",
            "coalesce(answer, 0) AS term_rows",
            "coalesce(responses, 0) AS responses",
        )
    )


def _aggregate_lookups_by_id(
    population: DataFrame, parsed: DataFrame, size_sql: str, **array_sql: str
) -> DataFrame:
    """Aggregate lookup results to one row per ID; see `aggregate_lookups`.

    ``size_sql`` counts a response's term rows. Each ``array_sql`` expression is returned as a
    ``<role>_<name>`` column.
    """
    agg_exprs = []
    array_exprs = []
    weight_exprs = []
    failure_exprs = []
    for role in LOOKUP_ROLES:
        role_filter = f"lookup_role = '{role}'"
        for name in ("size", *array_sql):
            agg_exprs.append(
                first_usable_value(name, role_filter).alias(f"{role}_{name}")
            )
        agg_exprs.append(F.expr(f"bool_or({role_filter}) AS {role}_asked"))
        for name in (f"{role}_{name}" for name in array_sql):
            array_exprs.append(
                f"if(is_{role} AND {role}_size > 0, {name}, array()) AS {name}"
            )
        weight_exprs.append(f"if(is_{role}, coalesce({role}_size, 0), 0)")
        failure_exprs.append(
            f"if(is_{role} AND {role}_asked AND {role}_size IS NULL, 1, 0)"
        )
    columns = {
        name: F.expr(sql) for name, sql in (array_sql | {"size": size_sql}).items()
    }
    lookup_results = (
        parsed.withColumns(columns).groupBy(*RUN_PERSON_KEY).agg(*agg_exprs)
    )
    return population.join(lookup_results, RUN_PERSON_KEY, "left").selectExpr(
        *RUN_PERSON_KEY,
        *array_exprs,
        f"{' + '.join(weight_exprs)} AS weight",
        f"{route_sql('weight')} AS route",
        f"{' + '.join(failure_exprs)} AS failed_lookups",
    )


def aggregate_lookups(population: DataFrame, responses: DataFrame) -> DataFrame:
    """Aggregate the results of the expected lookups to one row per ID.

    ``weight`` is the total number of term rows and determines the ``route``. ``failed_lookups``
    counts lookups that received only unusable responses.
    """
    return _aggregate_lookups_by_id(population, with_content(responses), ROW_COUNT_SQL)


def aggregate_lookups_with_terms(
    population: DataFrame, responses: DataFrame
) -> DataFrame:
    """Aggregate lookups per ID, with each role's term codes in ``<role>_terms`` (empty if none)."""

    def extract_term_codes(content) -> list[str]:
        return [as_text(row.get("STRM")) or "" for row in _extract_term_rows(content)]

    parsed = with_extracted_content(
        responses, extract_from_body(extract_term_codes, "array<string>")
    )
    return _aggregate_lookups_by_id(
        population, parsed, _CONTENT_SIZE_SQL, terms="content"
    ).drop("failed_lookups")


def aggregate_lookups_with_entries(
    population: DataFrame, responses: DataFrame, keep_case: bool = False
) -> DataFrame:
    """Aggregate lookups per ID, with each role's request entries in ``<role>_entries``.

    See `extract_request_entries` for the entry format.
    """
    parsed = _with_request_entries(responses, keep_case)
    return _aggregate_lookups_by_id(
        population, parsed, _CONTENT_SIZE_SQL, entries="content"
    )


def get_term_rows_or_placeholder(ids: DataFrame, responses: DataFrame) -> DataFrame:
    """Return each ID's student term rows, or an ID-only placeholder with ``row_no`` 0.

    IDs whose lookup failed are excluded.
    """
    terms_sql = envelope_rows_sql(
        "struct<CAMPUS_ID: string, ACAD_CAREER: string, STRM: string>"
    )
    fields = Fields(texts={"CAMPUS_ID", "ACAD_CAREER", "STRM"})
    results = aggregate_lookup_responses(
        with_content(responses.filter("lookup_role = 'student'"), fields), terms_sql
    )
    return (
        ids.join(results, RUN_PERSON_KEY, "left")
        .filter("lookup_role IS NULL OR answer IS NOT NULL")
        .selectExpr(*RUN_PERSON_KEY, "posexplode_outer(answer) AS (place, term)")
        .selectExpr(
            *RUN_PERSON_KEY,
            "coalesce(place + 1, 0) AS row_no",
            "if(place IS NULL, person_id, term.CAMPUS_ID) AS campus_id",
            "term.ACAD_CAREER AS acad_career",
            "term.STRM AS strm",
        )
    )


def _extract_term_rows(content: dict | list) -> list[dict]:
    """Return the envelope rows of a parsed body, replacing non-object rows with empty dicts."""
    return [row if isinstance(row, dict) else {} for row in get_envelope_rows(content)]


def _with_request_entries(responses: DataFrame, keep_case: bool = False) -> DataFrame:
    """Set ``content`` to each response's request entries, handling both roles in one pass.

    Spark's built-in map functions would be slower because they are interpreted, and VARIANT does
    not preserve the key order needed to resolve key collisions.
    """
    normalize_key = str if keep_case else str.lower

    def build_entry(row: dict, role: str, person_id: str) -> dict:
        if role == "student":
            fields = (
                (key, value) for key, value in row.items() if key != "attr:rownumber"
            )
            return {
                normalize_key("UID" if key == "CAMPUS_ID" else key): value
                for key, value in fields
            }
        emplid = as_text(row.get("EMPLID"))
        strm = as_text(row.get("STRM"))
        return {"emplid": person_id if emplid is None else emplid, "strm": strm or ""}

    def serialize_entries(content, *request_args: str) -> list[str]:
        return [
            render(build_entry(row, *request_args))
            for row in _extract_term_rows(content)
        ]

    lookups = responses.filter(F.col("lookup_role").isin(*LOOKUP_ROLES))
    return with_extracted_content(
        lookups,
        extract_from_body(
            serialize_entries, "array<string>", "lookup_role", "person_id"
        ),
    )


def extract_request_entries(responses: DataFrame) -> DataFrame:
    """Convert each term row of the student and faculty lookup results to a request ``entry``.

    Student entries drop the row number, store the ID under ``uid`` and lowercase the other keys.
    Faculty entries contain exactly two strings, ``emplid`` and ``strm``.
    """
    return (
        aggregate_lookup_responses(_with_request_entries(responses), "content")
        .selectExpr(*LOOKUP_KEY, "posexplode(answer) AS (place, entry)")
        .selectExpr(*LOOKUP_KEY, "place + 1 AS row_no", "entry")
    )


def find_ids_to_refetch(lookup_results: DataFrame, records: DataFrame) -> DataFrame:
    """Return IDs with a failed lookup or missing document, and their next successful run date."""
    received_ids = (
        records.select(*RUN_PERSON_KEY).distinct().selectExpr("*", "true AS arrived")
    )
    # Each person has one row per run, so the window size is bounded by the number of run dates.
    later_runs_window = (
        "PARTITION BY person_id ORDER BY run_date DESC ROWS UNBOUNDED PRECEDING"
    )
    failure_flags = (
        "failed_lookups > 0 AS lookup_failed",
        "arrived IS NULL AS no_document",
    )
    needs_refetch = "lookup_failed OR no_document"
    return (
        lookup_results.join(received_ids, RUN_PERSON_KEY, "left")
        .selectExpr(*RUN_PERSON_KEY, *failure_flags)
        .selectExpr(
            "*",
            f"min(if({needs_refetch}, NULL, run_date)) OVER ({later_runs_window}) AS recovered_on",
        )
        .filter(needs_refetch)
    )

"""Parse nested course page responses into keyed documents."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadlake.actions import collect_bounded, create_small_df, union_all
from quadlake.entities import COURSE
from quadlake.functions import json_values
from quadlake.functions.variants import parse_int
from quadlake.operators.changes import IS_CHANGE, mark_changes
from quadlake.operators.ordering import SkewAwareWindow
from quadlake.sources.responses import (
    extract_from_body,
    first_usable_value,
    with_extracted_content,
)

PAGE_KEY = ("run_date", "strm", "page_id")
COURSE_POSITION = ("response_id", "group_no", "course_no")
COURSE_ORDER = ("run_date", "received_at", *COURSE_POSITION)

# Maximum lengths of the two string fields in the course key.
CAREER_WIDTH = 4
SESSION_WIDTH = 3

_KEY_FIELDS = tuple(name.split(".") for name in COURSE.identity)
_KEY_PART = "struct<text: string, is_string: boolean>"
_COURSE_ROW_SCHEMA = f"""struct<
    group_no: int, course_no: int,
    given: struct<{", ".join(f"{key}: {_KEY_PART}" for key in COURSE.keys)}>,
    course_data: string, fingerprint: string>"""


def _extract_key_part(course: dict, path: list[str]) -> tuple[str | None, bool]:
    parent = json_values.holder(course, path)
    value = parent[path[-1]] if parent else ""
    return json_values.as_text(value), isinstance(value, str)


def _enumerate_objects(value) -> list[tuple[int, dict]]:
    items = value if isinstance(value, list) else []
    return [
        (index, item) for index, item in enumerate(items, 1) if isinstance(item, dict)
    ]


def _extract_courses(fingerprinted: bool) -> Column:
    """Extract a page's courses and their raw keys, merging in each group's termDetails."""

    def list_courses(content):
        rows = []
        for group_no, group in _enumerate_objects(content):
            for course_no, raw_course in _enumerate_objects(group.get("courses")):
                course = raw_course | {"termDetails": group.get("termDetails", {})}
                raw_key = tuple(_extract_key_part(course, path) for path in _KEY_FIELDS)
                fingerprint = json_values.fingerprint(course) if fingerprinted else None
                rows.append(
                    (
                        group_no,
                        course_no,
                        raw_key,
                        json_values.render(course),
                        fingerprint,
                    )
                )
        return rows

    return extract_from_body(list_courses, f"array<{_COURSE_ROW_SCHEMA}>")


def _select_page_responses(responses: DataFrame) -> DataFrame:
    """Select each page's first usable raw response, or nulls if there is none.

    Other attempts and duplicates are only validated.
    """
    first_usable = first_usable_value(
        "struct(response_id, received_at, http_status, body)"
    ).alias("answer")
    validated = with_extracted_content(responses, extract_from_body(bool, "boolean"))
    return validated.groupBy(*PAGE_KEY).agg(first_usable).select(*PAGE_KEY, "answer.*")


def _pages(responses: DataFrame, fingerprinted: bool) -> DataFrame:
    """Return one row per requested page with its ``courses``; ``response_id`` is null on failure."""
    parsed = with_extracted_content(
        _select_page_responses(responses), _extract_courses(fingerprinted)
    )
    return parsed.selectExpr(
        *PAGE_KEY, "response_id", "received_at", "content AS courses"
    )


def flatten_pages(responses: DataFrame) -> DataFrame:
    """Flatten each page's selected response into one row per course, with its raw key in ``given``."""
    pages = _pages(responses, fingerprinted=False)
    return pages.selectExpr("*", "inline(courses)").drop("courses", "fingerprint")


def raw_key_exprs(prefix: str = "") -> list[str]:
    """Return SQL expressions that select the four raw key fields of flattened courses."""
    return [f"given.{key}.text AS {prefix}{key}" for key in COURSE.keys]


def cast_keys(courses: DataFrame) -> DataFrame:
    """Add the typed key columns and a ``reject_reason`` naming the first invalid one."""

    def cast_to_int(key: str) -> str:
        # JSON numbers are truncated, whereas strings must already represent an integer.
        text_col = f"given.{key}.text"
        return parse_int(rf"""CASE
            WHEN given.{key}.is_string THEN {text_col}
            WHEN {text_col} RLIKE r'\A[-.0-9]+e-' THEN '0'
            ELSE regexp_replace({text_col}, r'\.[0-9]+\z', '') END""")

    reason_expr = f"""CASE
        WHEN term_code IS NULL THEN 'term_code'
        WHEN course_id IS NULL THEN 'course_id'
        WHEN (length(academic_career) <= {CAREER_WIDTH}) IS NOT TRUE THEN 'academic_career'
        WHEN (length(session_code) <= {SESSION_WIDTH}) IS NOT TRUE THEN 'session_code' END"""
    typed = courses.selectExpr(
        "*",
        "given.academic_career.text AS academic_career",
        f"{cast_to_int('term_code')} AS term_code",
        f"bigint({cast_to_int('course_id')}) AS course_id",
        "given.session_code.text AS session_code",
    )
    return typed.selectExpr("*", f"{reason_expr} AS reject_reason")


def parse_course_pages(responses: DataFrame) -> DataFrame:
    """Parse responses into course rows with the typed keys and fingerprints needed for a load.

    A page with no courses produces one row with a null ``course_no`` so it can still be reported.
    """
    pages = _pages(responses, fingerprinted=True)
    rows = pages.selectExpr("*", "posexplode_outer(courses) AS (place, course)").drop(
        "courses"
    )
    is_first_in_page = "coalesce(place, 0) = 0 AS opens_page"
    return cast_keys(
        rows.selectExpr("*", is_first_in_page, "course.*").drop("place", "course")
    )


def failed_pages(parsed_courses: DataFrame) -> DataFrame:
    """Return the keys of pages from `parse_course_pages` that have no usable response."""
    return parsed_courses.filter("response_id IS NULL").select(*PAGE_KEY)


def filter_accepted_courses(courses: DataFrame) -> DataFrame:
    """Return the courses from `cast_keys` that have a valid key."""
    return courses.filter("reject_reason IS NULL").drop(
        "given", "reject_reason", "opens_page"
    )


def filter_rejected_courses(courses: DataFrame) -> DataFrame:
    """Return the courses with an invalid key, including their document, reject reason and raw key."""
    rejected = courses.filter("reject_reason IS NOT NULL AND course_no IS NOT NULL")
    return rejected.selectExpr("*", *raw_key_exprs("given_")).drop(
        "given", "fingerprint", "opens_page"
    )


def detect_changed_courses(
    courses: DataFrame, stored_fingerprints: DataFrame
) -> DataFrame:
    """Return the staged ``courses`` that are accepted and new or changed, with ``change_kind``."""
    accepted = filter_accepted_courses(courses)
    window = SkewAwareWindow(accepted, COURSE.keys, COURSE_ORDER)
    return mark_changes(accepted, stored_fingerprints, window).filter(IS_CHANGE)


def get_active_terms(term_windows: DataFrame, run_dates: Sequence[date]) -> DataFrame:
    """Return (run_date, strm) for the terms active on each run date, at most four per date.

    Active terms come from the latest term window published on or before that date.
    """
    published_terms = collect_bounded(
        term_windows.select("published_on", "strm"), "published terms"
    )
    terms_by_date: dict[date, list[str]] = {}
    for term in published_terms:
        terms_by_date.setdefault(term.published_on, []).append(term.strm)
    active_terms = []
    for run_date in run_dates:
        if eligible_dates := [day for day in terms_by_date if day <= run_date]:
            active_terms += [
                (run_date, strm) for strm in terms_by_date[max(eligible_dates)]
            ]
    return create_small_df(
        term_windows.sparkSession, active_terms, "run_date date, strm string"
    )


def filter_to_active_terms(responses: DataFrame, active_terms: DataFrame) -> DataFrame:
    """Return the responses whose term was active on their run date, without reading the rest."""
    term_codes = sorted(
        {term.strm for term in collect_bounded(active_terms, "active terms")}
    )
    prefiltered = responses.filter(F.col("strm").isin(term_codes))
    return prefiltered.join(active_terms, ["run_date", "strm"], "left_semi")


def summarize_runs(
    run_dates: Sequence[date],
    active_terms: DataFrame,
    parsed_courses: DataFrame,
    inserted_courses: DataFrame,
) -> DataFrame:
    """Return each run's status, fetch counts, and inserted, unchanged and rejected course counts."""
    outcome_expr = (
        "if(course_no IS NULL, NULL, if(reject_reason IS NULL, 'accepted', 'rejected'))"
    )
    facts = union_all(
        [
            create_small_df(
                parsed_courses.sparkSession, zip(run_dates), "run_date date"
            ),
            active_terms.selectExpr("run_date", "'term' AS fact"),
            parsed_courses.selectExpr(
                "run_date", f"{outcome_expr} AS fact", "opens_page", "response_id"
            ),
            inserted_courses.selectExpr("run_date", "'stored' AS fact"),
        ]
    )
    failed_page_count = "count_if(opens_page AND response_id IS NULL)"
    return facts.groupBy("run_date").agg(
        F.expr(f"if({failed_page_count} > 0, 'partial_success', 'success') AS status"),
        F.expr("count_if(fact = 'term') AS active_terms"),
        F.expr("count_if(opens_page) AS pages"),
        F.expr(f"{failed_page_count} AS failed_pages"),
        F.expr("count_if(fact IN ('accepted', 'rejected')) AS received"),
        F.expr("count_if(fact = 'stored') AS inserted"),
        F.expr("count_if(fact = 'accepted') - count_if(fact = 'stored') AS unchanged"),
        F.expr("count_if(fact = 'rejected') AS rejected"),
    )

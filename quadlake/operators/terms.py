"""Parse and validate the term calendar and select its window of active terms.

A run's whole calendar is one response, so a group within a run is never larger than one input row.
A single shuffle by run date is therefore enough for every window function in this module.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadlake.actions import collect_bounded
from quadlake.functions.json_values import as_text, render
from quadlake.functions.variants import parse_int
from quadlake.sources.responses import (
    extract_from_body,
    first_usable_value,
    get_envelope_rows,
    with_extracted_content,
)

ACTIVE_TERMS_SERVICE = "active_terms"
UNDERGRADUATE = "UGRD"

# Maximum length of each string column. The source field is the column name in upper case.
TERM_COLUMN_MAX_LENGTHS = {
    "acad_career": 4,
    "strm": 4,
    "descr": 20,
    "term_begin_dt": 8,
    "term_end_dt": 8,
    "current_ind": 1,
    "cur_future_term": 1,
    "future_term_1": 4,
    "past_term_1": 4,
    "old_term": 5,
    "acad_year": 4,
}
TERM_KEY = ("acad_career", "strm", "rownumber")
TERM_COLUMNS = (*TERM_COLUMN_MAX_LENGTHS, "rownumber")
SLICE_KEY = ("service", "acad_career")

_CAREER_WINDOW_SQL = "OVER (PARTITION BY run_date, acad_career)"
_KEY_NOT_NULL_SQL = " AND ".join(f"{name} IS NOT NULL" for name in TERM_KEY)


def _extract_term_rows(content: dict | list) -> list[tuple]:
    """Return each row's fields as strings, followed by the whole row as JSON.

    A missing ``acad_career`` or ``strm`` defaults to an empty string.
    """
    defaults = {
        name.upper(): "" if name in TERM_KEY else None
        for name in TERM_COLUMN_MAX_LENGTHS
    }
    defaults["attr:rownumber"] = None
    terms = []
    for row in get_envelope_rows(content):
        fields = row if isinstance(row, dict) else {}
        terms.append(
            (*(as_text(fields.get(*entry)) for entry in defaults.items()), render(row))
        )
    return terms


def _parse_term_responses(responses: DataFrame) -> DataFrame:
    """Parse responses into typed rows. A run with no terms keeps one row with a null ``row_no``."""
    fields_ddl = ", ".join(f"{name}: string" for name in (*TERM_COLUMNS, "term_data"))
    return (
        with_extracted_content(
            responses,
            extract_from_body(_extract_term_rows, f"array<struct<{fields_ddl}>>"),
        )
        .groupBy("run_date")
        .agg(
            first_usable_value("content").alias("content"),
            first_usable_value("received_at").alias("modified_at"),
            F.expr("NOT bool_or(usable) AS failed"),
        )
        .selectExpr("*", "posexplode_outer(content) AS (place, term)")
        .selectExpr(
            "run_date", "place + 1 AS row_no", "term.*", "modified_at", "failed"
        )
        .withColumn("rownumber", F.expr(parse_int("rownumber")))
    )


def shred_terms(responses: DataFrame) -> DataFrame:
    """Return one typed row per term in each run's response, without trimming or truncation."""
    terms = _parse_term_responses(responses).filter("row_no IS NOT NULL")
    return terms.drop("term_data", "modified_at", "failed")


def with_violations(terms: DataFrame) -> DataFrame:
    """Add ``violations``: each 'not_null', 'too_long' or 'duplicate_key' failure and its column.

    Parquet enforces no constraints, so a run is validated before anything is written.
    """
    key_count_sql = f"count(*) OVER (PARTITION BY run_date, {', '.join(TERM_KEY)})"
    checks = [
        *(
            (f"row_no IS NOT NULL AND {name} IS NULL", "not_null", name)
            for name in TERM_KEY
        ),
        *(
            (f"length({name}) > {max_length}", "too_long", name)
            for name, max_length in TERM_COLUMN_MAX_LENGTHS.items()
        ),
        (f"{_KEY_NOT_NULL_SQL} AND {key_count_sql} > 1", "duplicate_key", "key"),
    ]
    violations_sql = ", ".join(
        f"if({condition}, struct('{violation}' AS violation, '{name}' AS column_name), NULL)"
        for condition, violation, name in checks
    )
    return terms.selectExpr(
        "*", f"array_compact(array({violations_sql})) AS violations"
    )


def with_active_window(terms: DataFrame) -> DataFrame:
    """Add ``is_active`` for the current term, adjacent terms and usually a fourth term.

    Terms are evaluated per run and career. Row numbers run from newest to oldest, and gaps in them
    are not skipped over. Terms other than the current one qualify only if they have no null term
    columns. There is no fourth term when the current term is summer. Otherwise the window extends
    one term further ahead if the next term is summer, or one further back if it is not.
    """
    is_complete_sql = " AND ".join(f"{name} IS NOT NULL" for name in TERM_COLUMNS)
    attributes_sql = f"struct(strm, {is_complete_sql} AS complete, descr ILIKE '%summer%' AS summer) AS traits"
    anchor_row_sql = f"min(if({_KEY_NOT_NULL_SQL} AND current_ind = 'Y', rownumber, NULL)) {_CAREER_WINDOW_SQL}"
    offset_sql = f"if({_KEY_NOT_NULL_SQL}, bigint(rownumber) - {anchor_row_sql}, NULL) AS anchor_offset"
    offset_conditions = {
        "next_but_one": "anchor_offset = -2",
        "next": "anchor_offset = -1",
        "anchor": "anchor_offset = 0 AND current_ind = 'Y'",
        "last": "anchor_offset = 1",
        "last_but_one": "anchor_offset = 2",
    }
    neighbor_exprs = [
        f"min_by(traits, if({condition}, row_no, NULL)) {_CAREER_WINDOW_SQL} AS {name}"
        for name, condition in offset_conditions.items()
    ]

    def strm_if_complete(name: str) -> str:
        return f"if({name}.complete, {name}.strm, NULL)"

    fourth_term_sql = f"""CASE
        WHEN anchor.summer IS NOT FALSE THEN NULL
        WHEN next.complete AND next.summer THEN {strm_if_complete("next_but_one")}
        WHEN last IS NOT NULL THEN {strm_if_complete("last_but_one")} END"""
    in_window_sql = f"strm IN (anchor.strm, {strm_if_complete('next')}, {strm_if_complete('last')}, {fourth_term_sql})"
    is_active_sql = f"({_KEY_NOT_NULL_SQL} AND {in_window_sql}) IS TRUE AS is_active"
    return (
        terms.selectExpr("*", attributes_sql, offset_sql)
        .selectExpr("*", *neighbor_exprs)
        .selectExpr(*terms.columns, "anchor_offset", is_active_sql)
    )


def validate_term_calendars(responses: DataFrame) -> DataFrame:
    """Return each run's terms with ``is_active``, ``run_is_valid`` and ``window_is_valid``."""
    active_terms_sql = f"collect_set(if(is_active, strm, NULL)) {_CAREER_WINDOW_SQL}"
    return (
        with_active_window(with_violations(_parse_term_responses(responses)))
        .selectExpr(
            "*",
            "bool_and(size(violations) = 0) OVER (PARTITION BY run_date) AS run_is_valid",
            f"count_if(is_active) {_CAREER_WINDOW_SQL} = size({active_terms_sql}) AS window_is_valid",
        )
        .drop("violations")
    )


def filter_publishable_windows(validated: DataFrame) -> DataFrame:
    """Return active terms where the run has no violations and the window has no duplicates."""
    return validated.filter(
        "is_active AND run_is_valid AND window_is_valid"
    ).selectExpr(
        f"'{ACTIVE_TERMS_SERVICE}' AS service",
        *TERM_COLUMNS,
        "modified_at",
        "run_date AS published_on",
    )


def get_latest_windows(windows: DataFrame) -> DataFrame:
    """Return the most recently published window for each service and career."""
    latest_date_sql = f"max(published_on) OVER (PARTITION BY {', '.join(SLICE_KEY)})"
    flagged = windows.selectExpr("*", f"published_on = {latest_date_sql} AS is_newest")
    return flagged.filter("is_newest").drop("is_newest")


@dataclass(frozen=True)
class TermRun:
    """A run's status, with the snapshot row count and active terms after the run."""

    run_date: date | None = None
    status: str | None = None
    snapshot_rows: int = 0
    active_terms: tuple[str, ...] = ()

    @property
    def replaces_snapshot(self) -> bool:
        return self.status in ("published", "no_anchor")


def evaluate_term_runs(
    validated: DataFrame, career: str, initial_state: TermRun
) -> list[TermRun]:
    """Classify each run, in date order, as 'failed', 'rejected', 'no_anchor' or 'published'."""
    status_sql = """CASE WHEN bool_or(failed) THEN 'failed'
                     WHEN NOT bool_and(run_is_valid) THEN 'rejected'
                     WHEN count_if(in_window) = 0 THEN 'no_anchor'
                     WHEN count_if(in_window AND NOT window_is_valid) > 0 THEN 'rejected'
                     ELSE 'published' END"""
    run_summaries = (
        validated.withColumn(
            "in_window", F.col("is_active") & (F.col("acad_career") == career)
        )
        .groupBy("run_date")
        .agg(
            F.expr(f"{status_sql} AS status"),
            F.expr("count(row_no) AS snapshot_rows"),
            F.expr(
                "sort_array(collect_set(if(in_window, strm, NULL))) AS active_terms"
            ),
        )
    )
    runs = [initial_state]
    for summary in sorted(collect_bounded(run_summaries, "run dates")):
        current, previous = TermRun(*summary), runs[-1]
        snapshot = current if current.replaces_snapshot else previous
        published = current if current.status == "published" else previous
        active_terms = tuple(published.active_terms)
        runs.append(
            TermRun(
                current.run_date, current.status, snapshot.snapshot_rows, active_terms
            )
        )
    return runs[1:]

"""Build person API request payloads as JSON with sorted keys."""

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadlake.actions import union_all
from quadlake.functions.variants import to_canonical_json
from quadlake.operators.batching import (
    BATCH_WEIGHT_SQL,
    assign_fixed_size_batches,
    pack_until,
)
from quadlake.operators.population import RUN_PERSON_KEY

ID_BATCH_SIZE = 100
TERM_BATCH_ROWS = 600
LEGACY_BATCH_ROWS = 1000

# The person objects and response format specified in every request.
REQUESTED_OBJECTS = ("student", "affiliate", "faculty", "employee")
RESPONSE_FORMAT = "ndjson"

_OBJECTS_JSON = f'"objects":{json.dumps(REQUESTED_OBJECTS, separators=(",", ":"))}'
_FORMAT_JSON = f'"response_format":"{RESPONSE_FORMAT}"'


def _json_object_sql(*member_exprs: str) -> str:
    """Return SQL for a JSON object from member expressions given in key order, omitting nulls."""
    return f"concat('{{', concat_ws(',', {', '.join(member_exprs)}), '}}')"


def build_id_batches(
    lookup_results: DataFrame, batch_size: int = ID_BATCH_SIZE
) -> DataFrame:
    """Split each run's ID-only route into fixed-size batches, ordered by ID."""
    ids = lookup_results.filter("route = 'ids'").select(*RUN_PERSON_KEY)
    return assign_fixed_size_batches(ids, ["run_date"], ["person_id"], batch_size)


def id_payloads(
    lookup_results: DataFrame, batch_size: int = ID_BATCH_SIZE
) -> DataFrame:
    """Build one request payload per batch of the ID-only route."""
    payload_sql = _json_object_sql(
        f"""concat('"ids":', {to_canonical_json("person_ids")})""",
        f"'{_OBJECTS_JSON}'",
        f"""'"options":{{{_FORMAT_JSON}}}'""",
    )
    return (
        build_id_batches(lookup_results, batch_size)
        .groupBy("run_date", "batch_no")
        .agg(F.expr("sort_array(collect_list(person_id)) AS person_ids"))
        .selectExpr("*", f"{payload_sql} AS payload")
    )


def _build_packed_payloads(entries: DataFrame, threshold: int) -> DataFrame:
    def build_section_sql(role: str, list_name: str) -> str:
        entries_sql = f"nullif(array_join(flatten(members.{role}_entries), ','), '')"
        return f"""concat('"{role}":{{"{list_name}":[', {entries_sql}, ']}}')"""

    payload_sql = _json_object_sql(
        build_section_sql("faculty", "emplid_term"),
        f"'{_OBJECTS_JSON}'",
        f"""concat('"options":{{"batch_size":', {BATCH_WEIGHT_SQL} + 1, ',{_FORMAT_JSON}}}')""",
        build_section_sql("student", "uid_car_term"),
    )
    return pack_until(entries, ["run_date"], "person_id", threshold).selectExpr(
        "run_date",
        "batch_no",
        "members.person_id AS person_ids",
        f"{payload_sql} AS payload",
    )


def term_payloads(
    lookup_results: DataFrame, threshold: int = TERM_BATCH_ROWS
) -> DataFrame:
    """Build one request payload per batch of the term route, with all entries for its IDs.

    ``lookup_results`` is the output of `aggregate_lookups_with_entries`.
    """
    entries = lookup_results.filter("route = 'terms'")
    return _build_packed_payloads(
        entries.select(*RUN_PERSON_KEY, "weight", "student_entries", "faculty_entries"),
        threshold,
    )


def build_request_batches(
    lookup_results: DataFrame,
    id_batch_size: int = ID_BATCH_SIZE,
    term_batch_rows: int = TERM_BATCH_ROWS,
) -> DataFrame:
    """Build the requests for both routes; each ID appears in exactly one request per run."""
    return union_all(
        [
            id_payloads(lookup_results, id_batch_size).selectExpr(
                "'ids' AS route", "*"
            ),
            term_payloads(lookup_results, term_batch_rows).selectExpr(
                "'terms' AS route", "*"
            ),
        ]
    )


def build_legacy_request_batches(
    lookup_results: DataFrame, threshold: int = LEGACY_BATCH_ROWS
) -> DataFrame:
    """Build the requests for the legacy job's single route.

    Student entries keep their original key casing; IDs without any get a placeholder entry.
    """
    placeholder_sql = f"array({to_canonical_json('struct(person_id AS UID)')})"
    entries = lookup_results.selectExpr(
        *RUN_PERSON_KEY,
        "greatest(weight, 1) AS weight",
        f"if(size(student_entries) = 0, {placeholder_sql}, student_entries) AS student_entries",
        "faculty_entries",
    )
    return _build_packed_payloads(entries, threshold).selectExpr(
        "'terms' AS route", "*"
    )

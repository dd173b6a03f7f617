"""Shared DuckDB SQL fragments for querying landed responses.

Each ``*_sql`` module defines the expected results of its sibling module's queries, as SQL that can
run on a sample without Spark. For duplicate JSON keys, DuckDB uses the first value, not the last.
"""

IS_USABLE = """coalesce(http_status BETWEEN 200 AND 299
    AND json_type(try_cast(body AS JSON)) IN ('OBJECT', 'ARRAY'), false)"""

# Aggregate that selects a request's first usable response, or null if the request failed.
FIRST_USABLE_RESPONSE = (
    f"(first(body ORDER BY attempt, response_id) FILTER ({IS_USABLE}))::JSON AS answer"
)

ENVELOPE_ROWS = (
    "json_extract(answer, '$.data[*]') || json_extract(answer, '$.data.query.rows[*]')"
)

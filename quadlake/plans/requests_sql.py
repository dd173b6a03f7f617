"""DuckDB SQL equivalents of the lookup and batch queries."""

from quadlake.plans.population_sql import POPULATION_ROLES
from quadlake.plans.responses_sql import FIRST_USABLE_RESPONSE, ENVELOPE_ROWS

_LOOKUP_RESPONSES = f"""
SELECT *, {ENVELOPE_ROWS} AS terms FROM (
    SELECT run_date, person_id, lookup_role, count(DISTINCT response_id) AS tries, {FIRST_USABLE_RESPONSE}
    FROM lookup_responses GROUP BY ALL)
"""

_FROM_EXPECTED_LOOKUPS = f"""
FROM (SELECT run_date, person_id,
          unnest(list_where(['student', 'faculty'], [is_student, is_faculty])) AS lookup_role
      FROM ({POPULATION_ROLES}))
LEFT JOIN ({_LOOKUP_RESPONSES}) USING (run_date, person_id, lookup_role)
"""

LOOKUP_OUTCOMES = f"""
SELECT run_date, person_id, lookup_role,
    CASE WHEN tries IS NULL THEN 'missing' WHEN answer IS NULL THEN 'failed'
         WHEN len(terms) = 0 THEN 'empty' ELSE 'rows' END AS outcome,
    coalesce(len(terms), 0) AS term_rows, coalesce(tries, 0) AS responses
{_FROM_EXPECTED_LOOKUPS}
"""

LOOKUP_COUNTS = f"""
SELECT run_date, lookup_role, count(*) AS queried,
    count(*) FILTER (outcome = 'rows') AS with_rows,
    count(*) FILTER (outcome != 'rows') AS empty,
    count(*) FILTER (outcome = 'failed') AS failed,
    count(*) FILTER (outcome = 'missing') AS missing,
    sum(term_rows)::BIGINT AS term_rows
FROM ({LOOKUP_OUTCOMES}) GROUP BY ALL
"""

ROUTES = f"""
WITH found AS (SELECT *, [coalesce(term->>'STRM', '') FOR term IN terms] AS codes {_FROM_EXPECTED_LOOKUPS})
SELECT run_date, person_id,
    coalesce(first(codes) FILTER (lookup_role = 'student'), []) AS student_terms,
    coalesce(first(codes) FILTER (lookup_role = 'faculty'), []) AS faculty_terms,
    len(student_terms) + len(faculty_terms) AS weight, if(weight > 0, 'terms', 'ids') AS route
FROM ({POPULATION_ROLES}) LEFT JOIN found USING (run_date, person_id) GROUP BY run_date, person_id
"""

TERM_ROWS_OR_PLACEHOLDERS = f"""
WITH answers AS (FROM ({_LOOKUP_RESPONSES}) WHERE lookup_role = 'student'),
numbered AS (FROM answers, unnest(terms) WITH ORDINALITY AS listed(term, place))
SELECT run_date, person_id, coalesce(place, 0)::INT AS row_no,
    if(place IS NULL, person_id, term->>'CAMPUS_ID') AS campus_id,
    term->>'ACAD_CAREER' AS acad_career, term->>'STRM' AS strm
FROM ({POPULATION_ROLES})
ANTI JOIN (FROM answers WHERE answer IS NULL) USING (run_date, person_id)
LEFT JOIN numbered USING (run_date, person_id)
"""

FIXED_SIZE_BATCHES = f"""
SELECT run_date, person_id, (row_number() OVER run - 1) // 100 + 1 AS batch_no,
    ((row_number() OVER run - 1) % 100 + 1)::INT AS slot
FROM ({ROUTES}) WHERE route = 'ids' WINDOW run AS (PARTITION BY run_date ORDER BY person_id)
"""

EVEN_BATCHES = f"""
SELECT *, count(*) OVER (PARTITION BY run_date, batch_no) AS batch_size FROM (
    SELECT run_date, person_id, ntile(5) OVER (PARTITION BY run_date ORDER BY person_id) AS batch_no
    FROM ({POPULATION_ROLES}))
"""

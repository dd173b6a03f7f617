"""DuckDB SQL equivalents of the population queries."""

from quadlake.plans.responses_sql import FIRST_USABLE_RESPONSE, ENVELOPE_ROWS

_PAGES = f"SELECT run_date, source_name, page_id, {FIRST_USABLE_RESPONSE} FROM id_responses GROUP BY ALL"

SOURCE_IDS = f"""
WITH listed AS (
    SELECT run_date, source_name, unnest(CASE source_kind
        WHEN 'records' THEN [entry->'CAMPUS_ID' FOR entry IN {ENVELOPE_ROWS}]
        WHEN 'hr' THEN [entry->'PERSON_ID' FOR entry IN json_extract(answer, '$.ET_EMP_LIST[*]')
                        IF (entry->>'EMP_STATUS') = '3 - Active']
        WHEN 'directory' THEN json_extract(answer, '$.entity.resources[*].attributes.PersonId')
            || json_extract(answer, '$[*].entity.resources[*].attributes.PersonId') END) AS id
    FROM ({_PAGES}) JOIN id_sources USING (source_name))
SELECT run_date, source_name, id->>'$' AS person_id, count(*) AS mentions
FROM listed WHERE json_type(id) = 'VARCHAR' AND person_id != '' GROUP BY ALL
"""

SOURCE_HEALTH = f"""
WITH asked AS (
    SELECT run_date, source_name, count(*) AS sent, count(*) - count(answer) AS lost
    FROM ({_PAGES}) GROUP BY ALL),
found AS (SELECT run_date, source_name, count(*) AS listed FROM ({SOURCE_IDS}) GROUP BY ALL),
sources AS (
    SELECT run_date, source_name, coalesce(sent, 0) AS pages, coalesce(lost, 0) AS failed_pages,
        coalesce(listed, 0) AS ids, if(lost > 0, 'failed', if(ids = 0, 'empty', 'ok')) AS status
    FROM (SELECT unnest((SELECT list(DISTINCT run_date) FROM id_responses)) AS run_date, source_name
          FROM id_sources)
    LEFT JOIN asked USING (run_date, source_name) LEFT JOIN found USING (run_date, source_name))
SELECT *, bool_or(status != 'ok') OVER (PARTITION BY run_date) AS run_aborted FROM sources
"""

_HEALTHY_RUNS = f"SELECT DISTINCT run_date FROM ({SOURCE_HEALTH}) WHERE NOT run_aborted"

POPULATION_ROLES = rf"""
WITH roles AS (
    SELECT source_name, source_kind = 'records' AS student,
        (source_kind = 'directory'
         AND regexp_extract(params, 'PersonPrimaryAffiliation=([\pL\pN_]+)', 1) = 'faculty')
        IS TRUE AS faculty
    FROM id_sources)
SELECT run_date, person_id, bool_or(student) AS is_student, bool_or(faculty) AS is_faculty,
    bool_or(NOT student AND NOT faculty) AS is_other,
    is_student::INT + is_faculty::INT AS expected_lookups
FROM ({SOURCE_IDS}) JOIN roles USING (source_name) GROUP BY run_date, person_id
"""

IDS_OF_ALL_SOURCES = f"""
SELECT run_date, person_id, list_sort(list(source_name)) AS sources FROM ({SOURCE_IDS}) GROUP BY ALL
"""

IDS_IN_BOTH_ROLES = f"""
SELECT run_date, person_id FROM ({POPULATION_ROLES}) WHERE is_student AND is_faculty
"""

IDS_IN_NEITHER_ROLE = f"""
SELECT run_date, person_id FROM ({POPULATION_ROLES}) WHERE NOT is_student AND NOT is_faculty
"""

POPULATION_COUNTS = f"""
SELECT run_date, count(person_id) AS all_ids,
    count(*) FILTER (is_student) AS students,
    count(*) FILTER (is_faculty) AS faculty,
    count(*) FILTER (is_student AND is_faculty) AS both_roles,
    count(*) FILTER (NOT is_student AND NOT is_faculty) AS neither_role
FROM (SELECT DISTINCT run_date FROM id_responses) LEFT JOIN ({POPULATION_ROLES}) USING (run_date)
GROUP BY run_date
"""

POPULATION_CHURN = f"""
WITH steps AS (
    SELECT run_date, lag(run_date) OVER (ORDER BY run_date) AS previous_date
    FROM ({_HEALTHY_RUNS}) QUALIFY previous_date IS NOT NULL),
listed AS (
    SELECT run_date AS listed_on, person_id,
        concat_ws(',', if(is_student, 'student', NULL), if(is_faculty, 'faculty', NULL),
                  if(is_other, 'other', NULL)) AS roles
    FROM ({POPULATION_ROLES}))
SELECT run_date, person_id, previous_date,
    if(earlier.roles IS NULL, 'joined', if(later.roles IS NULL, 'left', 'role_changed')) movement,
    earlier.roles AS roles_before, later.roles AS roles_after
FROM (FROM steps JOIN listed ON listed_on = previous_date) AS earlier
FULL JOIN (FROM steps JOIN listed ON listed_on = run_date) AS later
USING (run_date, previous_date, person_id)
WHERE earlier.roles IS DISTINCT FROM later.roles
"""

VANISHED_PERSONS = f"""
WITH healthy AS ({_HEALTHY_RUNS}),
listed AS (
    SELECT person_id, max(run_date) AS last_listed
    FROM ({SOURCE_IDS}) SEMI JOIN healthy USING (run_date) GROUP BY person_id)
SELECT person_id, last_listed, max(inserted_at) AS modified_at, count(*) AS versions
FROM person_history LEFT JOIN listed USING (person_id)
WHERE last_listed IS DISTINCT FROM (SELECT max(run_date) FROM healthy) GROUP BY ALL
"""

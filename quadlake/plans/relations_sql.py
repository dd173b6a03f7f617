"""DuckDB SQL equivalents of the reference and roster queries."""

from quadlake.plans.history_sql import LATEST_VERSIONS

# Expressions over a json_tree row: its path without array indices, and a non-empty string check.
_NORMALIZED_PATH = r"regexp_replace(fullkey, '\[[0-9]+\]', '', 'g')"
_IS_ID = "type = 'VARCHAR' AND (value->>'$') != ''"

_PERSON_REFERENCES = f"""
SELECT person_id, id AS place, value->>'$' AS named_id, CASE {_NORMALIZED_PATH}
    WHEN '$.employeeInfo.positions.positionInfo.supervisor.id' THEN 'supervisor'
    WHEN '$.studentInfo.advisor.id' THEN 'advisor'
    WHEN '$.affiliateInfo.sponsorID' THEN 'sponsor'
    WHEN '$.studentInfo.studentSemester.studentSemesterInfo.studentClass.details.instructor.id'
    THEN 'instructor' END AS relation
FROM ({LATEST_VERSIONS}), json_tree(person_data) WHERE relation IS NOT NULL AND {_IS_ID}
"""

_ROSTER_MEMBERS = f"""
SELECT DISTINCT version_id, inserted_at, value->>'$' AS person_id
FROM course_history, json_tree(course_data) WHERE {_NORMALIZED_PATH} = '$.sections.v2.roster.id' AND {_IS_ID}
"""

DANGLING_REFERENCES = f"""
SELECT person_id, relation, named_id AS missing_id, count(*) AS mentions FROM ({_PERSON_REFERENCES})
WHERE named_id NOT IN (SELECT person_id FROM person_history) GROUP BY ALL
"""

SUPERVISOR_CHAINS = f"""
WITH RECURSIVE links AS (
    SELECT person_id, arg_min(named_id, place) AS supervisor_id
    FROM ({_PERSON_REFERENCES}) WHERE relation = 'supervisor' GROUP BY person_id),
below AS (
    SELECT person_id, supervisor_id AS top_id, 1 AS depth
    FROM links WHERE supervisor_id NOT IN (SELECT person_id FROM links)
    UNION ALL
    SELECT links.person_id, top_id, depth + 1
    FROM links JOIN below ON supervisor_id = below.person_id)
SELECT *, CASE WHEN top_id IS NULL THEN 'cycle'
               WHEN top_id IN (SELECT person_id FROM person_history) THEN 'complete'
               ELSE 'dangling' END AS status
FROM links LEFT JOIN below USING (person_id)
"""

ROSTER_CHANGES = f"""
WITH members AS ({_ROSTER_MEMBERS}),
course_keys AS (SELECT * EXCLUDE (course_data) FROM course_history),
steps AS (
    SELECT version_id, lead(version_id) OVER (
        PARTITION BY academic_career, term_code, course_id, session_code
        ORDER BY inserted_at, version_id) AS next_id
    FROM course_keys),
inherited AS (SELECT next_id AS version_id, person_id FROM members JOIN steps USING (version_id)),
movements AS (
    SELECT version_id, person_id, 'added' AS movement
    FROM members ANTI JOIN inherited USING (version_id, person_id)
    UNION ALL
    SELECT version_id, person_id, 'dropped'
    FROM inherited ANTI JOIN members USING (version_id, person_id))
SELECT version_id, person_id, course_keys.* EXCLUDE (version_id), movement
FROM movements JOIN course_keys USING (version_id)
"""

MEMBERS_AS_OF = f"""
SELECT member.version_id AS course_version_id, member.person_id,
    person.version_id AS person_version_id, person.inserted_at AS person_modified_at
FROM ({_ROSTER_MEMBERS}) AS member
ASOF LEFT JOIN (
    SELECT person_id, inserted_at, max(version_id) AS version_id FROM person_history GROUP BY ALL
) AS person ON member.person_id = person.person_id AND member.inserted_at >= person.inserted_at
"""

"""Relationships between documents: person references, rosters, shared emails and sections."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadlake.actions import union_all
from quadlake.entities import COURSE, PERSON, VERSION_ORDER, Entity
from quadlake.functions.json_values import Fields
from quadlake.functions.variants import (
    as_number,
    as_text,
    get_field,
    keys_in_paths,
    leaves_at,
    objects_at,
    strings_at,
    with_parsed_json,
)
from quadlake.operators.graphs import find_connected_components, resolve_ancestor_roots
from quadlake.operators.history import version_window
from quadlake.operators.joins import as_of_join, lookup_join
from quadlake.operators.ordering import lag_value
from quadlake.storage.scratch import stage

SEMESTERS_PATH = "/studentInfo/studentSemester/studentSemesterInfo"
ROSTER_IDS_PATH = "/v2/roster/id"

# Paths in a person document that reference other person IDs.
REFERENCE_PATHS = {
    "supervisor": "/employeeInfo/positions/positionInfo/supervisor/id",
    "advisor": "/studentInfo/advisor/id",
    "sponsor": "/affiliateInfo/sponsorID",
    "instructor": f"{SEMESTERS_PATH}/studentClass/details/instructor/id",
}

# An address shared by more persons than this is a placeholder (e.g. an office inbox) and is ignored.
MAX_ADDRESS_HOLDERS = 10

_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_MEMBERS_SQL = f"array_distinct({strings_at('root', '/sections' + ROSTER_IDS_PATH)})"
_ROSTER_KEYS = keys_in_paths("/sections", ROSTER_IDS_PATH)


def _parsed(
    df: DataFrame, entity: Entity, keys: set[str], **text_fields: set[str]
) -> DataFrame:
    """Replace the JSON document column with a parsed ``root`` column holding the given `Fields`."""
    parsed = with_parsed_json(df, entity.document, "root", Fields(keys, **text_fields))
    return parsed.drop(entity.document)


def extract_student_semesters(persons: DataFrame) -> DataFrame:
    """Return one typed row per person and semester, numbered in document order."""
    semesters_sql = (
        f"posexplode({objects_at('root', SEMESTERS_PATH)}) AS (place, semester)"
    )
    keys = keys_in_paths(SEMESTERS_PATH) | {
        "currentGpa",
        "unitsTermTotal",
        "studentClass",
    }
    text_fields = {"academicTerm", "academicCareer", "registrationStatus"}
    return (
        _parsed(persons, PERSON, keys, texts=text_fields)
        .selectExpr("person_id", semesters_sql)
        .selectExpr(
            "person_id",
            "place + 1 AS semester_no",
            f"{as_text(get_field('semester', 'academicTerm'))} AS academic_term",
            f"{as_text(get_field('semester', 'academicCareer'))} AS academic_career",
            f"{as_text(get_field('semester', 'registrationStatus'))} AS registration_status",
            f"{as_number(get_field('semester', 'currentGpa'))} AS gpa",
            f"{as_number(get_field('semester', 'unitsTermTotal'))} AS units",
            f"size({objects_at('semester', '/studentClass')}) AS classes",
        )
    )


def extract_course_sections(courses: DataFrame) -> DataFrame:
    """Return one typed row per course section, with its count of distinct roster members."""
    sections_sql = f"posexplode({objects_at('root', '/sections')}) AS (place, found)"
    keys = _ROSTER_KEYS | {"credits", "enrollmentCap"}
    return (
        _parsed(courses, COURSE, keys, texts={"section", "classNumber"})
        .selectExpr(*COURSE.keys, sections_sql)
        .selectExpr(
            *COURSE.keys,
            "place + 1 AS section_no",
            f"{as_text(get_field('found', 'section'))} AS section",
            f"{as_text(get_field('found', 'classNumber'))} AS class_number",
            f"{as_number(get_field('found', 'credits'))} AS credits",
            f"{as_number(get_field('found', 'enrollmentCap'))} AS enrollment_cap",
            f"size(array_distinct({strings_at('found', ROSTER_IDS_PATH)})) AS members",
        )
    )


def find_missing_references(persons: DataFrame) -> DataFrame:
    """Return references to IDs missing from ``persons``, with their count in ``mentions``."""
    references_sql = ", ".join(
        f"transform({strings_at('root', path)}, id -> struct('{relation}' relation, id missing_id))"
        for relation, path in REFERENCE_PATHS.items()
    )
    parsed = _parsed(persons, PERSON, keys_in_paths(*REFERENCE_PATHS.values()))
    references = parsed.selectExpr("person_id", f"inline(concat({references_sql}))")
    mentions = references.groupBy(*references.columns).agg(
        F.expr("count(*) AS mentions")
    )
    known_ids = persons.selectExpr("person_id AS missing_id")
    return lookup_join(mentions, known_ids, "missing_id", "left_anti").select(
        *mentions.columns
    )


def resolve_supervisor_chains(persons: DataFrame) -> DataFrame:
    """Resolve each supervisor chain's root, depth and status: 'complete', 'dangling' or 'cycle'."""
    supervisor_sql = (
        f"get({strings_at('root', REFERENCE_PATHS['supervisor'])}, 0) AS parent"
    )
    parsed = _parsed(persons, PERSON, keys_in_paths(REFERENCE_PATHS["supervisor"]))
    nodes = stage(parsed.selectExpr("person_id AS node", supervisor_sql))
    edges = nodes.filter("parent IS NOT NULL")
    known_ids = nodes.selectExpr("node AS top", "true AS is_known")
    status_sql = "CASE WHEN top IS NULL THEN 'cycle' WHEN is_known THEN 'complete' ELSE 'dangling' END"
    chains = edges.join(resolve_ancestor_roots(edges), "node")
    return lookup_join(chains, known_ids, "top", "left").selectExpr(
        "node AS person_id",
        "parent AS supervisor_id",
        "top AS top_id",
        "int(depth) AS depth",
        f"{status_sql} AS status",
    )


def group_by_shared_email(
    persons: DataFrame, max_holders: int = MAX_ADDRESS_HOLDERS
) -> DataFrame:
    """Return persons linked by shared emails, with their connected component's ID and size."""
    normalized_sql = (
        f"translate(trim(address), '{_UPPER_CASE}', '{_UPPER_CASE.lower()}')"
    )
    addresses_sql = f"transform({strings_at('root', '/email/address')}, address -> {normalized_sql})"
    person_emails = stage(
        _parsed(persons, PERSON, keys_in_paths("/email/address"))
        .selectExpr("person_id", f"explode(array_distinct({addresses_sql})) AS address")
        .filter("address != ''")
    )
    shared_emails = (
        person_emails.groupBy("address")
        .agg(F.expr("min(person_id) AS first_holder"), F.expr("count(*) AS holders"))
        .filter(f"holders BETWEEN 2 AND {max_holders}")
    )
    # Linking each holder to the first gives the same connected components as linking all pairs.
    edges = lookup_join(person_emails, shared_emails, "address").select(
        "person_id", "first_holder"
    )
    members = find_connected_components(edges).toDF("person_id", "group_id")
    sizes = members.groupBy("group_id").agg(F.expr("count(*) AS group_size"))
    return lookup_join(members, sizes, "group_id").select(
        "person_id", "group_id", "group_size"
    )


def explode_sections(courses: DataFrame) -> DataFrame:
    """Return each section that has a class number, with its ``roster`` and ``combined`` sections."""
    return (
        _parsed(
            courses,
            COURSE,
            _ROSTER_KEYS,
            texts={"classNumber"},
            leaves={"combinedSection"},
        )
        .selectExpr(f"explode({objects_at('root', '/sections')}) AS section")
        .selectExpr(
            f"{as_text(get_field('section', 'classNumber'))} AS class_number",
            f"{strings_at('section', ROSTER_IDS_PATH)} AS roster",
            f"{leaves_at('section', '/combinedSection')} AS combined",
        )
        .filter("class_number IS NOT NULL")
    )


def group_combined_sections(courses: DataFrame) -> DataFrame:
    """Return each section's combined group, with the group's size and distinct member count."""
    sections = stage(explode_sections(courses))
    class_numbers = sections.select("class_number").distinct()
    references = sections.selectExpr("class_number", "explode(combined) AS partner")
    edges = lookup_join(
        references, class_numbers.toDF("partner"), "partner", "left_semi"
    )
    components = find_connected_components(edges).toDF("class_number", "group_id")
    groups = stage(
        class_numbers.join(components, "class_number", "left").selectExpr(
            "class_number", "coalesce(group_id, class_number) AS group_id"
        )
    )
    enrollments = sections.selectExpr("class_number", "explode(roster) AS person_id")
    group_members = lookup_join(enrollments, groups, "class_number").select(
        "group_id", "person_id"
    )
    totals = (
        union_all([groups, group_members])
        .groupBy("group_id")
        .agg(
            F.expr("count(class_number) group_size"),
            F.expr("count(DISTINCT person_id) members"),
        )
    )
    return lookup_join(groups, totals, "group_id").select(
        "class_number", *totals.columns
    )


def find_roster_mismatches(persons: DataFrame, courses: DataFrame) -> DataFrame:
    """Return the (person, class) pairs whose counts differ between person documents and rosters."""
    classes_sql = leaves_at("root", f"{SEMESTERS_PATH}/studentClass/classNumber")
    parsed = _parsed(
        persons,
        PERSON,
        keys_in_paths(SEMESTERS_PATH, "/studentClass"),
        leaves={"classNumber"},
    )
    person_enrollments = parsed.selectExpr(
        "person_id", f"explode({classes_sql}) AS class_number", "true AS by_person"
    )
    roster_enrollments = explode_sections(courses).selectExpr(
        "explode_outer(roster) AS person_id", "class_number", "false AS by_person"
    )
    finding_sql = """CASE WHEN roster_mentions = 0 THEN 'not_on_roster'
                      WHEN person_mentions = 0 THEN 'not_in_person'
                      ELSE 'count_differs' END"""
    return (
        union_all(
            [person_enrollments, roster_enrollments.filter("person_id IS NOT NULL")]
        )
        .groupBy("person_id", "class_number")
        .agg(
            F.expr("count_if(by_person) AS person_mentions"),
            F.expr("count_if(NOT by_person) AS roster_mentions"),
        )
        .filter("person_mentions != roster_mentions")
        .selectExpr("*", f"{finding_sql} AS finding")
    )


def compute_roster_changes(course_history: DataFrame) -> DataFrame:
    """Return the roster members 'added' or 'dropped' in each course version."""
    version_cols = ("version_id", *COURSE.keys, "inserted_at")
    parsed = _parsed(course_history, COURSE, _ROSTER_KEYS)
    rosters = parsed.selectExpr(*version_cols, f"{_MEMBERS_SQL} AS members")
    window = version_window(course_history, COURSE)

    def events_sql(change_type: str, present_in: str, absent_from: str) -> str:
        return f"""transform(array_except({present_in}, {absent_from}),
                             id -> struct(id AS person_id, '{change_type}' AS movement))"""

    previous_sql = "coalesce(members_before, array())"
    added_sql = events_sql("added", "members", previous_sql)
    dropped_sql = events_sql("dropped", previous_sql, "members")
    with_previous = window.annotate(rosters, members_before=lag_value("members"))
    return with_previous.selectExpr(
        *version_cols, f"inline(concat({added_sql}, {dropped_sql}))"
    )


def join_members_as_of(
    course_history: DataFrame, person_history: DataFrame
) -> DataFrame:
    """As-of join each course version's members to the person versions current at that time."""
    members = stage(
        _parsed(course_history, COURSE, _ROSTER_KEYS).selectExpr(
            "version_id AS course_version_id",
            "inserted_at",
            f"explode({_MEMBERS_SQL}) AS person_id",
        )
    )
    versions = person_history.select("person_id", *VERSION_ORDER)
    return as_of_join(
        members, versions, PERSON.keys, "inserted_at", VERSION_ORDER
    ).selectExpr(
        "course_version_id",
        "person_id",
        "version.version_id AS person_version_id",
        "version.inserted_at AS person_modified_at",
    )

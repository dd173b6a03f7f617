"""Cross-document queries for references, rosters and groups of linked records."""

from pyspark.sql import DataFrame, SparkSession

from quadlake.entities import COURSE, PERSON, Entity
from quadlake.operators import relations
from quadlake.operators.changes import get_latest_versions
from quadlake.sources.tables import Source, open_inputs


def _read_latest_versions(
    spark: SparkSession, source: Source, entity: Entity
) -> DataFrame:
    return get_latest_versions(open_inputs(spark, source).history(entity), entity)


def dangling_references(spark: SparkSession, source: Source) -> DataFrame:
    """Find references to supervisors, advisors, sponsors and instructors missing from the lake."""
    return relations.find_missing_references(
        _read_latest_versions(spark, source, PERSON)
    )


def supervisor_chains(spark: SparkSession, source: Source) -> DataFrame:
    """Traverse each employee's supervisor chain to its root, a dangling reference or a cycle."""
    return relations.resolve_supervisor_chains(
        _read_latest_versions(spark, source, PERSON)
    )


def linked_person_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group IDs connected by shared email addresses to find potential duplicate persons."""
    return relations.group_by_shared_email(_read_latest_versions(spark, source, PERSON))


def combined_section_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group cross-listed sections that are taught together and report each group's head count."""
    return relations.group_combined_sections(
        _read_latest_versions(spark, source, COURSE)
    )


def roster_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Find mismatches between the classes in person documents and current course rosters."""
    persons, courses = (
        _read_latest_versions(spark, source, entity) for entity in (PERSON, COURSE)
    )
    return relations.find_roster_mismatches(persons, courses)


def roster_changes(spark: SparkSession, source: Source) -> DataFrame:
    """Derive add and drop events from successive versions of each course."""
    events = relations.compute_roster_changes(
        open_inputs(spark, source).history(COURSE)
    )
    return events.select(
        "version_id", "person_id", *COURSE.keys, "inserted_at", "movement"
    )


def roster_as_of_join(spark: SparkSession, source: Source) -> DataFrame:
    """Join roster members to their person version as of each course version's timestamp."""
    inputs = open_inputs(spark, source)
    return relations.join_members_as_of(inputs.history(COURSE), inputs.history(PERSON))

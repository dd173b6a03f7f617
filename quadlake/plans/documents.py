"""Queries that compare, project, merge and flatten stored person documents."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from quadlake.entities import PERSON
from quadlake.functions import documents
from quadlake.operators import patches, profiling, relations
from quadlake.plans.history import latest_per_key
from quadlake.sources.tables import Source, open_inputs

# Person fields shown in a campus directory.
DIRECTORY_PATHS = (
    "/personid",
    "/personBasic/names/last",
    "/personBasic/pronouns",
    "/personDetails/emergencyContact",
    "/email/address",
    "/phone/number",
    "/employeeInfo/positions",
    "/studentInfo/studentSemester/studentSemesterInfo/studentClass/details/instructor/lastName",
)


def _read_person_versions(spark: SparkSession, source: Source) -> DataFrame:
    return open_inputs(spark, source).history(PERSON).drop("inserted_at")


def fingerprint_documents(spark: SparkSession, source: Source) -> DataFrame:
    """Fingerprint each version and find the first version with the same content.

    Fingerprints ignore ordering and JSON formatting.
    """
    return profiling.find_duplicate_documents(
        _read_person_versions(spark, source), PERSON
    )


def project_paths(
    spark: SparkSession, source: Source, paths: Sequence[str] = DIRECTORY_PATHS
) -> DataFrame:
    """Project every version to an allowlist of paths, regardless of document structure."""
    projection = documents.project("person_data", paths)
    return _read_person_versions(spark, source).withColumn("person_data", projection)


def filter_meaningful(spark: SparkSession, source: Source) -> DataFrame:
    """Return the versions that contain data beyond the person's ID."""
    return _read_person_versions(spark, source).filter(
        documents.is_meaningful("person_data", PERSON.identity)
    )


def merge_documents(spark: SparkSession, source: Source) -> DataFrame:
    """Apply all submitted patches to the current documents, in order."""
    person_patches = open_inputs(spark, source).read("person_patches")
    return patches.apply_patches(latest_per_key(spark, source), person_patches, PERSON)


def shred_student_semesters(spark: SparkSession, source: Source) -> DataFrame:
    """Flatten the nested semesters of current documents into typed rows."""
    return relations.extract_student_semesters(latest_per_key(spark, source))

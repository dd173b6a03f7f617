"""Definitions of the entity types stored in the lake.

A dotted path such as ``v2.courseId`` starts at the root and traverses objects only, not arrays.
"""

from dataclasses import dataclass


@dataclass(frozen=True)
class Entity:
    """Metadata that the generic operators need to process one document type.

    Attributes:
        name: the entity's name in policies and lake directories.
        keys: the key columns that identify a document.
        document: the column that holds the JSON text.
        identity: dotted paths that duplicate the key; a view containing only these is dropped.
        sensitive: dotted paths that are redacted before a document is stored.
        full_view_needs: top-level keys required for the full document to be published.
    """

    name: str
    keys: tuple[str, ...]
    document: str
    identity: tuple[str, ...]
    sensitive: tuple[str, ...] = ()
    full_view_needs: tuple[str, ...] = ()


PERSON = Entity(
    name="person",
    keys=("person_id",),
    document="person_data",
    identity=("personid",),
    sensitive=(
        "personBasic.ssn",
        "personBasic.socialSecurityNumber",
        "personBasic.sexualOrientation",
        "studentInfo.finAid",
        "studentInfo.finAidReceived",
    ),
    full_view_needs=("personid",),
)

COURSE = Entity(
    name="course",
    keys=("academic_career", "term_code", "course_id", "session_code"),
    document="course_data",
    identity=(
        "termDetails.academicCareer",
        "termDetails.term.code",
        "v2.courseId",
        "v2.sessionCode",
    ),
)

# Timestamps can tie and version IDs are not chronological, so versions are ordered by both.
VERSION_ORDER = ("inserted_at", "version_id")

"""Service access policies: the paths that each consuming service is allowed to read."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from quadlake.actions import collect_bounded
from quadlake.entities import Entity
from quadlake.operators.ordering import latest_per_key

FULL_SERVICE = "full"
POLICY_KEYS = ("entity", "service")
REGISTRATION_ORDER = ("registered_at", "registration_id")

# Normalize paths to one leading slash, drop null and empty ones, and deduplicate.
_NORMALIZED_PATHS_SQL = """array_distinct(filter(
    transform(paths, path -> concat('/', trim(LEADING '/' FROM path))), path -> path != '/'))"""

# A list of only empty paths would grant full access, which no service may register for.
_REJECT_REASON_SQL = f"""CASE
    WHEN paths IS NULL THEN 'no_list'
    WHEN service = '{FULL_SERVICE}' THEN 'reserved_name'
    WHEN size(paths) > 0 AND size({_NORMALIZED_PATHS_SQL}) = 0 THEN 'only_empty_paths' END"""


class Policies(dict):
    """Mapping of service to allowed paths; ``version`` is the number of registrations applied."""

    def __init__(self, paths: Mapping[str, list[str]], version: int = 0):
        super().__init__(paths)
        self.version = version


def ancestor_paths_sql(path_col: str) -> str:
    """Return SQL for the ancestors of a path: '/a/b/c' gives '', '/a' and '/a/b'."""
    depths_sql = f"sequence(1, regexp_count({path_col}, '/'))"
    return f"transform({depths_sql}, depth -> substring_index({path_col}, '/', depth))"


def validate_registrations(policy_log: DataFrame) -> DataFrame:
    """Add ``reject_reason``, which is null for accepted registrations."""
    return policy_log.withColumn("reject_reason", F.expr(_REJECT_REASON_SQL))


def _filter_accepted(policy_log: DataFrame) -> DataFrame:
    return validate_registrations(policy_log).filter("reject_reason IS NULL")


def get_latest_policies(policy_log: DataFrame) -> DataFrame:
    """Return each service's latest accepted paths, unnormalized, and its ``revisions`` count."""
    latest = latest_per_key(
        _filter_accepted(policy_log),
        POLICY_KEYS,
        REGISTRATION_ORDER,
        count_as="revisions",
    )
    return latest.select(*POLICY_KEYS, "paths", "registered_at", "revisions")


def _drop_ancestor_paths(policies: DataFrame) -> DataFrame:
    ancestors_sql = f"flatten(transform(paths, path -> {ancestor_paths_sql('path')}))"
    normalized = policies.withColumn("paths", F.expr(_NORMALIZED_PATHS_SQL))
    return normalized.withColumn(
        "paths", F.expr(f"array_except(paths, {ancestors_sql})")
    )


def get_effective_paths(policy_log: DataFrame) -> DataFrame:
    """Return one row per service and effective path; '/a/b' overrides its ancestor '/a'."""
    return (
        _drop_ancestor_paths(get_latest_policies(policy_log))
        .selectExpr(*POLICY_KEYS, "explode(paths) AS path")
        .selectExpr("*", "regexp_count(path, '/') AS depth")
    )


def collect_accepted_registrations(policy_log: DataFrame, entity: Entity) -> list[Row]:
    """Collect an entity's accepted registrations in order, each with its effective ``paths``."""
    accepted = _drop_ancestor_paths(
        _filter_accepted(policy_log.filter(F.col("entity") == entity.name))
    )
    registrations = collect_bounded(accepted, "policy registrations")
    return sorted(
        registrations, key=lambda row: [row[name] for name in REGISTRATION_ORDER]
    )


def apply_registrations(registrations: Sequence[Row]) -> Policies:
    """Build policies by applying registrations in order; an empty path list removes the service."""
    latest = {
        registration.service: registration.paths for registration in registrations
    }
    active = {service: paths for service, paths in sorted(latest.items()) if paths}
    return Policies(active, version=len(registrations))


def get_current_policies(policy_log: DataFrame, entity: Entity) -> Policies:
    """Return the currently allowed paths for each of an entity's services."""
    return apply_registrations(collect_accepted_registrations(policy_log, entity))


def policies_in_table(registered: DataFrame, entity: Entity) -> Policies:
    """Return an entity's allowed paths per service from a `get_latest_policies` table."""
    rows = collect_bounded(
        _drop_ancestor_paths(registered.filter(F.col("entity") == entity.name)),
        "policies",
    )
    return Policies(
        apply_registrations(rows), version=sum(policy.revisions for policy in rows)
    )

"""Reference model for queries over stored documents, implemented as full scans."""

from collections import Counter, defaultdict
from datetime import datetime
from decimal import Decimal
from functools import cache
from itertools import groupby, pairwise

from tests.model import values
from tests.model.base import sort_rows, pick
from tests.model.loads import LoadsModel
from tests.model.values import (
    at,
    dump,
    get,
    identity,
    is_id,
    is_leaf,
    leaves,
    format_path,
    text,
)

SEMESTERS_PATH = "/studentInfo/studentSemester/studentSemesterInfo"
REFERENCE_PATHS = {
    "supervisor": "/employeeInfo/positions/positionInfo/supervisor/id",
    "advisor": "/studentInfo/advisor/id",
    "sponsor": "/affiliateInfo/sponsorID",
    "instructor": f"{SEMESTERS_PATH}/studentClass/details/instructor/id",
}
DIRECTORY_PATHS = [
    "/personid",
    "/personBasic/names/last",
    "/personBasic/pronouns",
    "/personDetails/emergencyContact",
    "/email/address",
    "/phone/number",
    "/employeeInfo/positions",
    f"{SEMESTERS_PATH}/studentClass/details/instructor/lastName",
]


def get_ids_at_path(value, path):
    return list(filter(is_id, at(value, path)))


def roster(course):
    return set(get_ids_at_path(course.document, "/sections/v2/roster/id"))


def get_typed_paths(document):
    return [
        (format_path(keys), values.get_json_type(item))
        for keys, item in values.members(document)
    ]


def connected_components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        smaller, larger = sorted((component_by_node[a], component_by_node[b]), key=len)
        larger |= smaller
        component_by_node.update(dict.fromkeys(smaller, larger))
    return component_by_node


class StoredDataModel(LoadsModel):
    def persons(self):
        return self.versions("person").values()

    def latest_per_key(self):
        columns = ("person_id", "version_id", "person_data", "time")
        return [(*pick(rows[-1], *columns), len(rows)) for rows in self.persons()]

    def project_paths(self):
        paths = [path.split("/")[1:] for path in DIRECTORY_PATHS]
        rows = self.all_versions("person")
        return [
            (r.version_id, r.person_id, dump(values.cut(r.document, paths)))
            for r in rows
        ]

    def filter_meaningful(self):
        meaningful_rows = [
            r
            for r in self.all_versions("person")
            if values.person_says_something(r.document)
        ]
        return [
            pick(row, "version_id", "person_id", "person_data")
            for row in meaningful_rows
        ]

    def merge_documents(self):
        merged = {row.person_id: row.document for row in self.current("person")}
        patch_counts = Counter()
        for row in sort_rows(self.table("person_patches"), "submitted_at", "patch_id"):
            if row.person_id is not None and isinstance(
                patch := values.load(row.patch), dict
            ):
                merged[row.person_id] = values.merge(
                    merged.get(row.person_id, {}), patch
                )
                patch_counts[row.person_id] += 1
        return [
            (person_id, dump(document), patch_counts[person_id])
            for person_id, document in merged.items()
        ]

    def shred_student_semesters(self):
        def get_objects_at_path(value, path):
            return [item for item in at(value, path) if isinstance(item, dict)]

        def extract_columns(semester):
            for name in ("academicTerm", "academicCareer", "registrationStatus"):
                yield text(get(semester, name))
            for number in (
                get(semester, "currentGpa"),
                get(semester, "unitsTermTotal"),
            ):
                yield float(number) if isinstance(number, Decimal) else None
            yield len(get_objects_at_path(semester, "/studentClass"))

        return [
            (row.person_id, semester_no, *extract_columns(semester))
            for row in self.current("person")
            for semester_no, semester in enumerate(
                get_objects_at_path(row.document, SEMESTERS_PATH), 1
            )
        ]

    def fan_out_services(self):
        return self.curated("person", self.versions("person"))

    def scan_service(self):
        return [row[1:] for row in self.fan_out_services() if row[0] == "storm_alerts"]

    def policy_backfill(self):
        rows = []
        for row in self.current("person"):
            old_views, new_views = (
                self.views("person", row.document, as_of) for as_of in (row.time, None)
            )
            for service in old_views.keys() | new_views.keys():
                before = text(old_views.get(service))
                after = text(new_views.get(service))
                if before != after:
                    action = (
                        "replaced"
                        if before and after
                        else "deleted" if before else "inserted"
                    )
                    rows.append((service, row.person_id, action, before, after))
        return rows

    def history_validity_intervals(self):
        return [
            (
                row.version_id,
                row.person_id,
                version_no,
                row.time,
                next_row and next_row.time,
                next_row is None,
            )
            for rows in self.persons()
            for version_no, (row, next_row) in enumerate(pairwise([*rows, None]), 1)
        ]

    def snapshots_as_of(self):
        times = sorted(row.time for row in self.all_versions("person"))
        snapshots = []
        years = range(times[0].year, times[-1].year + 1) if times else ()
        quarter_starts = [
            datetime(year, month, 1) for year in years for month in (1, 4, 7, 10)
        ]
        columns = ("person_id", "version_id", "person_data", "time")
        for as_of in (
            start for start in quarter_starts if times[0] <= start <= times[-1]
        ):
            for rows in self.persons():
                latest = [row for row in rows if row.time <= as_of][-1:]
                snapshots += [(as_of.date(), *pick(row, *columns)) for row in latest]
        return snapshots

    @cache
    def streaks(self):
        """Group each person's versions into runs of consecutive equivalent documents."""
        return [
            [list(run) for _, run in groupby(rows, lambda row: identity(row.document))]
            for rows in self.persons()
        ]

    def compact_history(self):
        columns = ("version_id", "person_id", "person_data", "time")
        runs = (run for person_runs in self.streaks() for run in person_runs)
        return [(*pick(run[0], *columns), len(run) - 1) for run in runs]

    def reverted_changes(self):
        reverts = []
        for runs in self.streaks():
            last_seen = {}
            for run_index, (row, *_) in enumerate(runs):
                if previous := last_seen.get(identity(row.document)):
                    version = pick(row, "version_id", "person_id", "time")
                    reverts.append((*version, previous[0], run_index - previous[1]))
                last_seen[identity(row.document)] = (row.version_id, run_index)
        return reverts

    def redact_history(self):
        redacted_rows = []
        for rows in self.persons():
            for previous_row, row in pairwise([None, *rows]):
                document, removed_count = values.redact(row.document)
                if removed_count:
                    previous_canonical = (
                        [identity(values.redact(previous_row.document)[0])]
                        if previous_row
                        else []
                    )
                    is_duplicate = identity(document) in previous_canonical
                    redacted_rows.append(
                        (
                            row.version_id,
                            row.person_id,
                            removed_count,
                            dump(document),
                            is_duplicate,
                        )
                    )
        return redacted_rows

    @cache
    def differences(self, entity):
        diffs = []
        for rows in self.versions(entity).values():
            leaf_counts = [
                Counter((p, dump(leaf)) for p, leaf in leaves(row.document))
                for row in rows
            ]
            for row, (old, new) in zip(rows[1:], pairwise(leaf_counts)):
                diffs += [
                    (row, *k, new[k] - old[k]) for k in old | new if new[k] != old[k]
                ]
        return diffs

    def version_diff(self, entity="person"):
        return [
            (row.version_id, path, leaf, *row.key, delta)
            for row, path, leaf, delta in self.differences(entity)
        ]

    def change_hotspots(self):
        paths_by_version = defaultdict(set)
        groups = defaultdict(dict)
        for row, path, *_ in self.differences("person"):
            paths_by_version[row.version_id].add(path)
            groups[row.time.date().replace(day=1), path][row.version_id] = row.person_id
        return [
            (
                *key,
                len(versions),
                len(set(versions.values())),
                sum(len(paths_by_version[version_id]) == 1 for version_id in versions),
                1
                + sum(
                    k[0] == key[0] and len(v) > len(versions) for k, v in groups.items()
                ),
            )
            for key, versions in groups.items()
        ]

    def service_change_feed(self, entity="person"):
        events = []
        for rows in self.versions(entity).values():
            views = [{}, *(self.views(entity, row.document) for row in rows)]
            for row, (old_views, new_views) in zip(rows, pairwise(views)):
                for service in old_views.keys() | new_views.keys():
                    before = old_views.get(service)
                    after = new_views.get(service)
                    if identity(before) != identity(after):
                        action = (
                            "inserted"
                            if not before
                            else "updated" if after else "deleted"
                        )
                        version = (row.version_id, *row.key, row.time)
                        events.append((service, *version, action, text(after)))
        return events

    def course_version_diff(self):
        return self.version_diff("course")

    def course_change_feed(self):
        return self.service_change_feed("course")

    def shred_course_sections(self):
        def extract_columns(section):
            numbers = [get(section, name) for name in ("credits", "enrollmentCap")]
            return (
                *(text(get(section, name)) for name in ("section", "classNumber")),
                *(
                    float(number) if isinstance(number, Decimal) else None
                    for number in numbers
                ),
                len(set(get_ids_at_path(section, "/v2/roster/id"))),
            )

        return [
            (*row.key, section_no, *extract_columns(section))
            for row in self.current("course")
            for section_no, section in enumerate(
                (
                    item
                    for item in at(row.document, "/sections")
                    if isinstance(item, dict)
                ),
                1,
            )
        ]

    def roster_changes(self):
        return [
            (
                row.version_id,
                person_id,
                *row.key,
                row.time,
                "added" if person_id in new_ids else "dropped",
            )
            for rows in self.versions("course").values()
            for row, (old_ids, new_ids) in zip(
                rows, pairwise([set(), *map(roster, rows)])
            )
            for person_id in old_ids ^ new_ids
        ]

    def roster_as_of_join(self):
        joined_rows = []
        for course in self.all_versions("course"):
            for person_id in roster(course):
                versions = reversed(self.versions("person").get((person_id,), []))
                candidates = (
                    (r.version_id, r.time) for r in versions if r.time <= course.time
                )
                joined_rows.append(
                    (course.version_id, person_id, *next(candidates, (None, None)))
                )
        return joined_rows

    @cache
    def schema_profile(self):
        occurrences = defaultdict(list)
        for entity in ("person", "course"):
            for row in self.all_versions(entity):
                for typed_path in get_typed_paths(row.document):
                    occurrences[entity, *typed_path].append((row.time, row.version_id))
        return [
            (*key, len(rows), len(set(rows)), min(rows)[0], max(rows)[0])
            for key, rows in occurrences.items()
        ]

    def drift(self, entity, records):
        known_schema = {row[1:3] for row in self.schema_profile() if row[0] == entity}
        known_paths = {path for path, _ in known_schema}
        occurrences = defaultdict(list)
        for row in records:
            for typed_path in set(get_typed_paths(row.document)) - known_schema:
                occurrences[typed_path].append(row)
        return [
            (
                *typed_path,
                "new_type" if typed_path[0] in known_paths else "new_path",
                min(row.run_date for row in rows),
                len(rows),
                len({row.key for row in rows}),
            )
            for typed_path, rows in occurrences.items()
        ]

    def schema_drift(self):
        return self.drift("person", self.records())

    def policy_path_usage(self):
        usage_rows = []
        for entity, service, path, _ in self.effective_policy_paths():
            if entity in ("person", "course"):
                current_rows = self.current(entity)
                match_count = sum(
                    values.has_leaf(at(row.document, path)) for row in current_rows
                )
                usage_rows.append(
                    (
                        entity,
                        service,
                        path,
                        len(current_rows),
                        match_count,
                        match_count == 0,
                    )
                )
        return usage_rows

    def shapes(self):
        return {
            row.person_id: set(dict(leaves(row.document)))
            for row in self.current("person")
        }

    def path_exposure(self):
        grants = [
            row[1:3] for row in self.effective_policy_paths() if row[0] == "person"
        ]
        person_counts = Counter(
            path for paths in self.shapes().values() for path in paths
        )
        return [
            (
                path,
                count,
                sorted(
                    {
                        service
                        for service, prefix in grants
                        if f"{path}/".startswith(f"{prefix}/")
                    }
                ),
            )
            for path, count in person_counts.items()
        ]

    def sensitive_field_scan(self):
        sensitive_names = {name.encode().lower() for _, name in values.SENSITIVE_PATHS}
        findings = []
        for rows in self.persons():
            rows_by_path = defaultdict(list)
            for row in rows:
                key_paths = [keys for keys, _ in values.members(row.document)]
                for path in {
                    format_path(keys)
                    for keys in key_paths
                    if keys[-1].encode().lower() in sensitive_names
                }:
                    rows_by_path[path].append(row)
            for path, matches in rows_by_path.items():
                in_current = matches[-1] is rows[-1]
                findings.append(
                    (rows[0].person_id, path, len(matches), matches[0].time, in_current)
                )
        return findings

    def dangling_references(self):
        reference_counts = Counter(
            (row.person_id, relation, referenced_id)
            for row in self.current("person")
            for relation, path in REFERENCE_PATHS.items()
            for referenced_id in get_ids_at_path(row.document, path)
            if (referenced_id,) not in self.versions("person")
        )
        return [(*key, count) for key, count in reference_counts.items()]

    def sections(self):
        sections = (
            section
            for row in self.current("course")
            for section in at(row.document, "/sections")
        )
        keyed_sections = (
            (text(get(section, "classNumber")), section) for section in sections
        )
        return [
            (class_number, section)
            for class_number, section in keyed_sections
            if class_number is not None
        ]

    def roster_reconciliation(self):
        person_counts = Counter(
            (row.person_id, text(class_number))
            for row in self.current("person")
            for class_number in filter(
                is_leaf, at(row.document, f"{SEMESTERS_PATH}/studentClass/classNumber")
            )
        )
        roster_counts = Counter(
            (person_id, class_number)
            for class_number, section in self.sections()
            for person_id in get_ids_at_path(section, "/v2/roster/id")
        )
        mismatch_types = {
            (True, False): "not_on_roster",
            (False, True): "not_in_person",
        }
        return [
            (
                *k,
                person_counts[k],
                roster_counts[k],
                mismatch_types.get(
                    (k in person_counts, k in roster_counts), "count_differs"
                ),
            )
            for k in person_counts | roster_counts
            if person_counts[k] != roster_counts[k]
        ]

    def supervisor_chains(self):
        path = REFERENCE_PATHS["supervisor"]
        current_rows = self.current("person")
        supervisors = {
            row.person_id: supervisor_id
            for row in current_rows
            for supervisor_id in get_ids_at_path(row.document, path)[:1]
        }
        chains = []
        for person_id, supervisor_id in supervisors.items():
            node, visited = person_id, set()
            while node in supervisors and node not in visited:
                visited.add(node)
                node = supervisors[node]
            status = "complete" if (node,) in self.versions("person") else "dangling"
            outcome = (
                (None, None, "cycle")
                if node in supervisors
                else (node, len(visited), status)
            )
            chains.append((person_id, supervisor_id, *outcome))
        return chains

    def linked_person_groups(self):
        ids_by_email = defaultdict(set)
        for row in self.current("person"):
            for address in get_ids_at_path(row.document, "/email/address"):
                ids_by_email[address.strip(" ").encode().lower()].add(row.person_id)
        linked_id_sets = [
            ids for address, ids in ids_by_email.items() if address and len(ids) <= 10
        ]
        edges = [(a, b) for ids in linked_id_sets for a in ids for b in ids if a < b]
        groups = connected_components({node for edge in edges for node in edge}, edges)
        return [
            (person_id, min(group), len(group)) for person_id, group in groups.items()
        ]

    def combined_section_groups(self):
        rosters, edges = defaultdict(set), []
        for class_number, section in self.sections():
            rosters[class_number] |= set(get_ids_at_path(section, "/v2/roster/id"))
            edges += [
                (class_number, text(v))
                for v in filter(is_leaf, at(section, "/combinedSection"))
            ]
        groups = connected_components(
            rosters, [edge for edge in edges if edge[1] in rosters]
        )
        return [
            (
                class_number,
                min(group),
                len(group),
                len(set().union(*(rosters[member] for member in group))),
            )
            for class_number, group in groups.items()
        ]

"""Reference model for populations, lookups and requests, using Python sets and dictionaries."""

import re
from collections import Counter, defaultdict
from functools import cache
from itertools import pairwise

from tests.model.base import BaseTableModel, parse_response_body, group_rows, sort_rows
from tests.model.values import array, dump, envelope_rows, get, is_id, text

ROLES = ("student", "faculty", "other")
LOOKUP_KEY = ("run_date", "person_id", "lookup_role")
PAGE_KEY = ("run_date", "source_name", "page_id")
OBJECTS = ["student", "affiliate", "faculty", "employee"]


def extract_listed_ids(source_kind, content):
    if source_kind == "records":
        return [get(row, "CAMPUS_ID") for row in envelope_rows(content)]
    if source_kind == "hr":
        staff = array(get(content, "ET_EMP_LIST"))
        return [
            get(row, "PERSON_ID")
            for row in staff
            if get(row, "EMP_STATUS") == "3 - Active"
        ]
    if source_kind == "directory":
        parts = content if isinstance(content, list) else [content]
        entries = [
            entry for part in parts for entry in array(get(part, "entity", "resources"))
        ]
        return [get(entry, "attributes", "PersonId") for entry in entries]
    return []


def get_source_role(source):
    affiliation_match = re.search(
        r"PersonPrimaryAffiliation=(\w+)", source.params or ""
    )
    if (
        source.source_kind == "directory"
        and affiliation_match
        and affiliation_match[1] == "faculty"
    ):
        return "faculty"
    return "student" if source.source_kind == "records" else "other"


def build_term_entry(row, person_id, role):
    if role == "faculty":
        return {
            "emplid": text(get(row, "EMPLID"), person_id, person_id),
            "strm": text(get(row, "STRM"), "", ""),
        }
    fields = row.items() if isinstance(row, dict) else ()
    return {
        "uid" if k == "CAMPUS_ID" else k.lower(): v
        for k, v in fields
        if k != "attr:rownumber"
    }


class PeopleModel(BaseTableModel):
    def sources(self):
        return {source.source_name: source for source in self.table("id_sources")}

    @cache
    def read_source_ids(self):
        sources = self.sources()
        id_counts = Counter(
            (run_date, name, person_id)
            for (run_date, name, _), response in self.answers(
                "id_responses", *PAGE_KEY
            ).items()
            if response and name in sources
            for person_id in filter(
                is_id, extract_listed_ids(sources[name].source_kind, response.content)
            )
        )
        return [(*key, count) for key, count in id_counts.items()]

    @cache
    def source_health_gate(self):
        rows = []
        id_counts = Counter(row[:2] for row in self.read_source_ids())
        for run_date in self.dates("id_responses"):
            run_rows = []
            for name in self.sources():
                responses = self.answers("id_responses", *PAGE_KEY).items()
                pages = [
                    response
                    for key, response in responses
                    if key[:2] == (run_date, name)
                ]
                status = (
                    "failed"
                    if None in pages
                    else "ok" if id_counts[run_date, name] else "empty"
                )
                run_rows.append(
                    (
                        run_date,
                        name,
                        len(pages),
                        pages.count(None),
                        id_counts[run_date, name],
                        status,
                    )
                )
            rows += [
                (*row, any(other[-1] != "ok" for other in run_rows)) for row in run_rows
            ]
        return rows

    @cache
    def healthy(self):
        aborted_dates = {row[0] for row in self.source_health_gate() if row[-1]}
        return [
            run_date
            for run_date in self.dates("id_responses")
            if run_date not in aborted_dates
        ]

    @cache
    def listed_by(self):
        source_names = defaultdict(set)
        for run_date, name, person_id, _ in self.read_source_ids():
            source_names[run_date, person_id].add(name)
        return dict(source_names)

    @cache
    def roles(self):
        role_by_source = {
            name: get_source_role(source) for name, source in self.sources().items()
        }
        return {
            key: {role_by_source[name] for name in names}
            for key, names in self.listed_by().items()
        }

    def classify_population(self):
        return [
            (*key, *(role in roles for role in ROLES), len(roles - {"other"}))
            for key, roles in self.roles().items()
        ]

    def population_union(self):
        return [
            (*key, sorted(source_names))
            for key, source_names in self.listed_by().items()
        ]

    def population_intersect(self):
        return [
            key
            for key, roles in self.roles().items()
            if {"student", "faculty"} <= roles
        ]

    def population_except(self):
        return [key for key, roles in self.roles().items() if roles == {"other"}]

    def population_overlap(self):
        rows = []
        for run_date in self.dates("id_responses"):
            keys = {key for key in self.roles() if key[0] == run_date}
            students, faculty = (
                {k for k in keys if role in self.roles()[k]} for role in ROLES[:2]
            )
            populations = (
                keys,
                students,
                faculty,
                students & faculty,
                keys - students - faculty,
            )
            rows.append((run_date, *map(len, populations)))
        return rows

    def population_churn(self):
        def format_roles(run_date, person_id):
            return (
                ",".join(
                    r for r in ROLES if r in self.roles().get((run_date, person_id), ())
                )
                or None
            )

        rows = []
        for previous_date, run_date in pairwise(self.healthy()):
            for person_id in {key[1] for key in self.roles()}:
                before = format_roles(previous_date, person_id)
                after = format_roles(run_date, person_id)
                if before != after:
                    change_type = (
                        ("role_changed" if after else "left") if before else "joined"
                    )
                    rows.append(
                        (run_date, person_id, previous_date, change_type, before, after)
                    )
        return rows

    def vanished_persons(self):
        rows = []
        for (person_id,), versions in self.versions("person").items():
            listed_dates = [
                run_date
                for run_date in self.healthy()
                if (run_date, person_id) in self.roles()
            ]
            if listed_dates[-1:] != self.healthy()[-1:]:
                last_listed = max(listed_dates, default=None)
                rows.append((person_id, last_listed, versions[-1].time, len(versions)))
        return rows

    def lookups(self):
        return self.answers("lookup_responses", *LOOKUP_KEY)

    def term_rows(self, run_date, person_id, role):
        """Return a lookup's rows, or an empty list if it is unexpected or has no valid response."""
        response = self.lookups().get((run_date, person_id, role))
        is_expected = role in self.roles()[run_date, person_id]
        return envelope_rows(response.content) if response and is_expected else []

    @cache
    def lookup_per_key(self):
        rows = []
        attempts_by_key = group_rows(self.table("lookup_responses"), *LOOKUP_KEY)
        for key, roles in self.roles().items():
            for lookup_key in ((*key, role) for role in roles - {"other"}):
                row_count = len(self.term_rows(*lookup_key))
                outcome = (
                    "rows"
                    if row_count
                    else "empty" if self.lookups().get(lookup_key) else "failed"
                )
                outcome = outcome if attempts_by_key[lookup_key] else "missing"
                rows.append(
                    (*lookup_key, outcome, row_count, len(attempts_by_key[lookup_key]))
                )
        return rows

    def lookup_stats(self):
        groups = defaultdict(list)
        for run_date, _, role, outcome, row_count, _ in self.lookup_per_key():
            groups[run_date, role].append((outcome, row_count))
        rows = []
        for key, results in groups.items():
            counts = Counter(outcome for outcome, _ in results)
            row_count = sum(n for _, n in results)
            empty_count = len(results) - counts["rows"]
            rows.append(
                (
                    *key,
                    len(results),
                    counts["rows"],
                    empty_count,
                    counts["failed"],
                    counts["missing"],
                    row_count,
                )
            )
        return rows

    def normalize_lookup_rows(self):
        return [
            (
                run_date,
                person_id,
                role,
                row_no,
                dump(build_term_entry(row, person_id, role)),
            )
            for (run_date, person_id, role), response in self.lookups().items()
            if response and role in ROLES[:2]
            for row_no, row in enumerate(envelope_rows(response.content), 1)
        ]

    @cache
    def route_by_lookup(self):
        rows = []
        for key in sorted(self.roles()):
            rows_per_role = [self.term_rows(*key, role) for role in ROLES[:2]]
            terms = [
                [text(get(row, "STRM"), "", "") for row in role_rows]
                for role_rows in rows_per_role
            ]
            term_count = sum(map(len, terms))
            rows.append((*key, *terms, term_count, "terms" if term_count else "ids"))
        return rows

    def lookup_with_placeholder(self):
        rows = []
        for key in self.roles():
            response = self.lookups().get((*key, "student"), False)
            terms = envelope_rows(response.content) if response else []
            for row_no, term in enumerate(terms, 1):
                fields = (
                    text(get(term, name))
                    for name in ("CAMPUS_ID", "ACAD_CAREER", "STRM")
                )
                rows.append((*key, row_no, *fields))
            if response is not None and not terms:
                rows.append((*key, 0, key[1], None, None))
        return rows

    def batch_fixed_size(self):
        rows, offsets = [], Counter()
        for run_date, person_id, *_, route in self.route_by_lookup():
            if route == "ids":
                rows.append(
                    (
                        run_date,
                        person_id,
                        offsets[run_date] // 100 + 1,
                        offsets[run_date] % 100 + 1,
                    )
                )
                offsets[run_date] += 1
        return rows

    def batch_even_split(self):
        rows = []
        for run_date in self.dates("id_responses"):
            keys = sorted(key for key in self.roles() if key[0] == run_date)
            batch_numbers = sorted(index % 5 + 1 for index in range(len(keys)))
            batch_sizes = Counter(batch_numbers)
            rows += [
                (*key, batch_no, batch_sizes[batch_no])
                for key, batch_no in zip(keys, batch_numbers)
            ]
        return rows

    def build_id_payloads(self):
        batches = defaultdict(list)
        for run_date, person_id, batch_no, _ in self.batch_fixed_size():
            batches[run_date, batch_no].append(person_id)
        common_fields = {"objects": OBJECTS, "options": {"response_format": "ndjson"}}
        return [
            (*key, len(ids), dump({"ids": ids} | common_fields))
            for key, ids in batches.items()
        ]

    @cache
    def stream_lookup_bundles(self):
        responses = sort_rows(
            self.table("lookup_responses"), "received_at", "response_id"
        )
        terminal_responses = [
            row
            for row in responses
            if parse_response_body(row) is not None or row.attempt >= 5
        ]
        terminal_by_key = group_rows(terminal_responses, *LOOKUP_KEY)
        rows = []
        for key, roles in self.roles().items():
            terminal_by_role = {
                role: terminal_by_key[(*key, role)] for role in roles - {"other"}
            }
            if terminal_by_role and all(terminal_by_role.values()):
                row_counts = {
                    role: len(envelope_rows(parse_response_body(group[0])))
                    for role, group in terminal_by_role.items()
                }
                counts = [row_counts.get(role, 0) for role in ROLES[:2]]
                completed_at = max(
                    group[0].received_at for group in terminal_by_role.values()
                )
                rows.append(
                    (*key, *counts, "terms" if any(counts) else "ids", completed_at)
                )
        return rows

    def replay(self, table_name, key_columns, max_attempts):
        rows = []
        for key, responses in group_rows(
            sort_rows(self.table(table_name), "response_id"), *key_columns
        ).items():
            for attempt in range(1, max_attempts + 1):
                response = next(
                    (row for row in responses if row.attempt == attempt), None
                )
                if response and parse_response_body(response) is not None:
                    rows.append(
                        (*key, "ok", attempt, response.http_status, response.body)
                    )
                    break
            else:
                rows.append(
                    (
                        *key,
                        "failed",
                        max_attempts,
                        response and response.http_status,
                        None,
                    )
                )
        return rows

    def fetch_requests(self):
        return self.replay("id_responses", PAGE_KEY, 3)

    def fetch_term_lookups(self):
        results = {
            row[:3]: row for row in self.replay("lookup_responses", LOOKUP_KEY, 5)
        }
        expected_keys = (row[:3] for row in self.lookup_per_key())
        return [
            results.get(key, (*key, "failed", 5, None, None)) for key in expected_keys
        ]

    def request_reliability(self):
        key_columns_by_service = {
            "term": (),
            "course": ("strm", "page_id"),
            "id": ("source_name", "page_id"),
            "lookup": ("person_id", "lookup_role"),
        }
        rows = []
        for service, key_columns in key_columns_by_service.items():
            responses = sort_rows(
                self.table(f"{service}_responses"), "attempt", "response_id"
            )
            for (run_date,), attempts in group_rows(responses, "run_date").items():
                success_flags = [
                    [parse_response_body(row) is not None for row in group]
                    for group in group_rows(attempts, *key_columns).values()
                ]
                recovered = sum(any(group) and not group[0] for group in success_flags)
                failed = sum(not any(group) for group in success_flags)
                failure_statuses = [
                    row.http_status
                    for row in attempts
                    if parse_response_body(row) is None
                ]
                timeouts = failure_statuses.count(None)
                invalid_bodies = sum(
                    status in range(200, 300) for status in failure_statuses
                )
                error_counts = (
                    timeouts,
                    len(failure_statuses) - timeouts - invalid_bodies,
                    invalid_bodies,
                )
                rows.append(
                    (
                        service,
                        run_date,
                        len(success_flags),
                        recovered,
                        failed,
                        len(attempts),
                        *error_counts,
                    )
                )
        return rows

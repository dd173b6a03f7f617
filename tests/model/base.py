"""Input tables loaded as Python objects, and logic shared across the reference model."""

import re
from collections import defaultdict
from functools import cache
from types import SimpleNamespace as Record

import pyarrow.parquet as pq

from tests.model import values

COURSE_KEY = ("academic_career", "term_code", "course_id", "session_code")


def pick(row, *columns):
    return tuple(getattr(row, column) for column in columns)


def group_rows(rows, *columns):
    groups = defaultdict(list)
    for row in rows:
        groups[pick(row, *columns)].append(row)
    return groups


def sort_rows(rows, *columns):
    return sorted(rows, key=lambda row: pick(row, *columns))


def with_fields(row, **fields):
    return Record(**(vars(row) | fields))


def parse_int32(text):
    is_integer = re.fullmatch(r" *[+-]?[0-9]+ *", text or "")
    return int(text) if is_integer and -(2**31) <= int(text) < 2**31 else None


def parse_response_body(response):
    """Return the parsed body of a 2xx response if it is a JSON object or array, otherwise None."""
    content = values.load(response.body)
    is_valid = 200 <= (response.http_status or 0) <= 299 and isinstance(
        content, (dict, list)
    )
    return content if is_valid else None


def store(history, incoming_rows):
    """Append new or changed documents in order; return the updated history and inserted rows."""
    history, inserted_rows = {key: list(rows) for key, rows in history.items()}, []
    for row in incoming_rows:
        versions = history.setdefault(row.key, [])
        if not versions or values.identity(versions[-1].document) != values.identity(
            row.document
        ):
            change_kind = "changed" if versions else "new"
            versions.append(
                with_fields(row, change_kind=change_kind, version_no=len(versions) + 1)
            )
            inserted_rows.append(versions[-1])
    return history, inserted_rows


def build_current_table(history):
    return [
        (*key, values.dump(rows[-1].document), rows[-1].time, len(rows))
        for key, rows in history.items()
    ]


class BaseTableModel:
    def __init__(self, folder):
        self.folder = folder

    @cache
    def table(self, name):
        """Read a table's rows, deduplicated on the first column."""
        rows = pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()
        return list({next(iter(row.values())): Record(**row) for row in rows}.values())

    def dates(self, table_name):
        return sorted({row.run_date for row in self.table(table_name)})

    @cache
    def answers(self, table_name, *key_columns):
        """Map each request to its first valid response, with ``content``, or None if it failed."""
        responses = {}
        for key, attempts in group_rows(self.table(table_name), *key_columns).items():
            attempts = sort_rows(attempts, "attempt", "response_id")
            parsed = (
                with_fields(row, content=parse_response_body(row)) for row in attempts
            )
            responses[key] = next(
                (row for row in parsed if row.content is not None), None
            )
        return responses

    @cache
    def versions(self, entity):
        """Return each key's history in version order, adding ``key``, ``document`` and ``time``."""
        key_columns = ("person_id",) if entity == "person" else COURSE_KEY
        rows = [
            with_fields(
                row,
                key=pick(row, *key_columns),
                document=values.load(getattr(row, f"{entity}_data")),
                time=row.inserted_at,
                run_date=None,
            )
            for row in self.table(f"{entity}_history")
        ]
        return dict(group_rows(sort_rows(rows, "time", "version_id"), *key_columns))

    def all_versions(self, entity):
        return [row for rows in self.versions(entity).values() for row in rows]

    def current(self, entity):
        return [rows[-1] for rows in self.versions(entity).values()]

    def policy_version(self, entity, as_of=None):
        return sum(
            len(rows)
            for key, rows in self.registered(as_of).items()
            if key[0] == entity
        )

    def registered(self, as_of=None):
        policies = defaultdict(list)
        for row in sort_rows(
            self.table("service_policies"), "registered_at", "registration_id"
        ):
            if (
                row.paths is None
                or row.service == "full"
                or (as_of and row.registered_at > as_of)
            ):
                continue
            if not row.paths or any((path or "").strip("/") for path in row.paths):
                policies[row.entity, row.service].append(row)
        return policies

    @cache
    def allowed(self, as_of=None):
        """Return the effective allowed paths per (entity, service), each as a list of keys."""
        allowed_paths = {}
        for key, rows in self.registered(as_of).items():
            path_strings = {
                path.lstrip("/") for path in rows[-1].paths if path is not None
            } - {""}
            paths = [path.split("/") for path in path_strings]
            allowed_paths[key] = [
                p for p in paths if not any(q != p and q[: len(p)] == p for q in paths)
            ]
        return allowed_paths

    def views(self, entity, document, as_of=None):
        views = {
            service: values.cut(document, paths)
            for (policy_entity, service), paths in self.allowed(as_of).items()
            if policy_entity == entity and paths
        }
        if entity == "course" or "personid" in document:
            views["full"] = document
        has_content = (
            values.person_says_something
            if entity == "person"
            else values.course_says_something
        )
        return {service: view for service, view in views.items() if has_content(view)}

    def curated(self, entity, history):
        return [
            (service, *key, values.dump(view), rows[-1].time)
            for key, rows in history.items()
            for service, view in self.views(entity, rows[-1].document).items()
        ]

    def upsert_service_policy(self):
        return [
            (*key, rows[-1].paths, rows[-1].registered_at, len(rows))
            for key, rows in self.registered().items()
        ]

    def effective_policy_paths(self):
        return [
            (*key, values.format_path(path), len(path))
            for key, paths in self.allowed().items()
            for path in paths
        ]

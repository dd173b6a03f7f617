"""Reference model for the person feed and daily loads, evaluated line by line."""

import json
from collections import Counter
from datetime import datetime, timedelta
from decimal import Decimal
from functools import cache

from tests.model.base import (
    build_current_table,
    with_fields,
    group_rows,
    sort_rows,
    pick,
    store,
)
from tests.model.catalog import CatalogModel
from tests.model.people import PeopleModel
from tests.model.values import dump, get, is_id, load, redact

LINE_COLUMNS = ("line_id", "run_date", "received_at", "person_id")

# Typed person schema: dicts are structs, lists are arrays of one element type, and leaves are scalar types.
CLASSES_SCHEMA = [{"course": str, "section": str}]
SEMESTER_SCHEMA = {
    "academicTerm": str,
    "currentGpa": Decimal,
    "studentClass": CLASSES_SCHEMA,
}
PERSON_SCHEMA = {
    "personid": str,
    "personBasic": {
        "names": [{"first": str, "last": str}],
        "pronouns": str,
        "ssn": str,
    },
    "email": [{"type": str, "address": str, "isPreferred": bool}],
    "phone": [{"type": str, "number": str}],
    "personDetails": {"group": [{"code": str}]},
    "affiliateInfo": {"sponsorID": str},
    "employeeInfo": {"positions": [{"positionInfo": {"supervisor": {"id": str}}}]},
    "studentInfo": {
        "finAid": {"amount": Decimal},
        "address": [{"line1": str, "city": str}],
        "studentSemester": [{"studentSemesterInfo": SEMESTER_SCHEMA}],
    },
}


def project_to_schema(value, schema):
    """Project a value onto the schema as a typed column would, dropping null fields."""
    if not isinstance(value, schema if isinstance(schema, type) else type(schema)):
        return None
    if isinstance(value, dict):
        fields = {
            key: project_to_schema(value.get(key), field_schema)
            for key, field_schema in schema.items()
        }
        return {key: item for key, item in fields.items() if item is not None}
    if isinstance(value, list):
        return [project_to_schema(item, *schema) for item in value]
    return Decimal(repr(float(value))) if schema is Decimal else value


def record_key(key):
    return (
        json.dumps(key, ensure_ascii=False, separators=(",", ":"))
        if key[1:]
        else key[0]
    )


def parse_line(row):
    line = load(row.line_text)
    if not (row.line_text or "").strip(" \t\r\n"):
        return with_fields(row, kind="blank")
    if not isinstance(line, dict):
        return with_fields(row, kind="malformed")
    if line.get("type") != "record":
        return with_fields(row, kind="control")
    person_id = get(line, "data", "personid")
    if not is_id(person_id):
        return with_fields(row, kind="no_key")
    document, removed = redact(line["data"])
    record = with_fields(
        row, kind="record", person_id=person_id, key=(person_id,), removed=removed
    )
    return with_fields(
        record, time=row.received_at, given=line["data"], document=document
    )


class LoadsModel(PeopleModel, CatalogModel):
    @cache
    def lines(self):
        lines = sort_rows(
            self.table("person_lines"), "run_date", "received_at", "line_id"
        )
        return [parse_line(row) for row in lines]

    @cache
    def failed_batches(self):
        return {
            (row.run_date, row.batch_id)
            for row in self.lines()
            if row.kind == "malformed"
        }

    def all_records(self):
        return [row for row in self.lines() if row.kind == "record"]

    def records(self):
        failed = self.failed_batches()
        return [
            row
            for row in self.all_records()
            if (row.run_date, row.batch_id) not in failed
        ]

    def read_ndjson_records(self):
        columns = ("line_id", "run_date", "batch_id", "received_at", "person_id")
        return [(*pick(row, *columns), dump(row.given)) for row in self.records()]

    def redact_paths(self):
        return [
            (*pick(row, *LINE_COLUMNS), dump(row.document), row.removed)
            for row in self.records()
        ]

    def ingest_ndjson_files(self):
        return [
            (row.run_date, row.person_id, dump(row.document))
            for row in self.all_records()
        ]

    def quarantine_feed_lines(self):
        quarantined = []
        for row in self.lines():
            position = pick(row, "line_id", "run_date", "batch_id")
            if row.kind in ("malformed", "no_key"):
                quarantined.append((*position, row.kind, None))
            elif row.kind == "record" and position[1:] in self.failed_batches():
                quarantined.append((*position, "failed_batch", row.person_id))
        return quarantined

    @cache
    def changes(self):
        return store(self.versions("person"), self.records())

    def detect_changes(self):
        changed_rows = self.changes()[1]
        return [
            (*pick(row, *LINE_COLUMNS, "change_kind"), dump(row.document))
            for row in changed_rows
        ]

    def upsert_current(self):
        rows = []
        for key, versions in self.changes()[0].items():
            prior_count = len(self.versions("person").get(key, []))
            action = (
                "inserted"
                if not prior_count
                else "updated" if len(versions) > prior_count else "kept"
            )
            rows.append((*key, action, dump(versions[-1].document), versions[-1].time))
        return rows

    def replace_by_key(self):
        rows = []
        for key, latest in {row.key: row for row in self.changes()[1]}.items():
            versions = self.versions("person").get(key)
            old_views = self.views("person", versions[-1].document) if versions else {}
            new_views = self.views("person", latest.document)
            rows += [
                (service, *key, "deleted", None, None)
                for service in old_views.keys() - new_views.keys()
            ]
            for service, view in new_views.items():
                action = "replaced" if service in old_views else "inserted"
                rows.append((service, *key, action, dump(view), latest.time))
        return rows

    def load_audit(self):
        changed_line_ids = {row.line_id for row in self.changes()[1]}
        rows = []
        records = group_rows(self.records(), "run_date", "batch_id")
        quarantined = Counter(row[1:3] for row in self.quarantine_feed_lines())
        for batch in group_rows(self.lines(), "run_date", "batch_id"):
            stored = [
                row.person_id
                for row in records[batch]
                if row.line_id in changed_line_ids
            ]
            unchanged = [
                row.person_id
                for row in records[batch]
                if row.line_id not in changed_line_ids
            ]
            counts = (len(stored), len(unchanged), quarantined[batch])
            failed = batch in self.failed_batches()
            rows.append(
                (
                    *batch,
                    failed,
                    sum(counts),
                    *counts,
                    sorted({*stored}),
                    sorted({*unchanged}),
                )
            )
        return rows

    def reprocess_queue(self):
        failed = {row[:2] for row in self.lookup_per_key() if row[3] == "failed"}
        received = {(row.run_date, row.person_id) for row in self.records()}
        requested = {key for key in self.roles() if key[0] in self.healthy()}
        succeeded = (requested & received) - failed
        rows = []
        for key in requested - succeeded:
            recovery_dates = [
                day
                for day in self.healthy()
                if day > key[0] and (day, key[1]) in succeeded
            ]
            rows.append(
                (
                    *key,
                    key in failed,
                    key not in received,
                    min(recovery_dates, default=None),
                )
            )
        return rows

    def asked_records(self):
        requested = {key for key in self.roles() if key[0] in self.healthy()}
        return [
            row for row in self.records() if (row.run_date, row.person_id) in requested
        ]

    @cache
    def loaded(self):
        return store(self.versions("person"), self.asked_records())

    def person_load(self):
        return self.curated("person", self.loaded()[0])

    def person_load_resume(self):
        return [
            (*key, version_no, row.time, dump(row.document), version_no == len(rows))
            for key, rows in self.loaded()[0].items()
            for version_no, row in enumerate(rows, 1)
        ]

    def scrub_lake(self):
        raw_versions = self.all_versions("person")
        redacted_history, _ = store(
            {},
            [
                with_fields(row, document=redact(row.document)[0])
                for row in raw_versions
            ],
        )
        rows = []
        for key, versions in store(redacted_history, self.asked_records())[0].items():
            for version_no, row in enumerate(versions, 1):
                rows.append(
                    ("history", "", *key, version_no, dump(row.document), row.time)
                )
            rows.append(("current", "", *key, version_no, dump(row.document), row.time))
            for service, view in self.views("person", row.document).items():
                rows.append(
                    ("curated", service, *key, version_no, dump(view), row.time)
                )
        return rows

    def load_with_policy_changes(self):
        raw_versions = self.all_versions("person")
        persons = [
            with_fields(row, document=redact(row.document)[0]) for row in raw_versions
        ]
        return [
            (entity, service, record_key(key), dump(view), latest.time)
            for entity, incoming in (
                ("person", persons),
                ("course", self.all_versions("course")),
            )
            for key, (*_, latest) in store({}, incoming)[0].items()
            for service, view in self.views(
                entity, latest.document, latest.time
            ).items()
        ]

    def publish_to_database(self):
        courses = self.store_courses(self.active_courses())
        rows = []
        for entity, (history, _) in (("person", self.loaded()), ("course", courses)):
            for key, (*_, latest) in history.items():
                key_str = record_key(key)
                rows.append(
                    (entity, "current", "", key_str, dump(latest.document), latest.time)
                )
                for service, view in self.views(entity, latest.document).items():
                    rows.append(
                        (entity, "curated", service, key_str, dump(view), latest.time)
                    )
        return rows

    def state_of(self, entity, version):
        """Return (layer, service, document, time) for a version's current row and curated views."""
        entries = [("current", "", version.document)]
        entries += [
            ("curated", *view) for view in self.views(entity, version.document).items()
        ]
        return [
            (layer, service, dump(view), version.time)
            for layer, service, view in entries
        ]

    def import_from_database(self):
        rows = []
        for entity in ("person", "course"):
            for key, versions in self.versions(entity).items():
                key_str = record_key(key)
                for version_no, row in enumerate(versions, 1):
                    rows.append(
                        (
                            entity,
                            "history",
                            "",
                            key_str,
                            version_no,
                            dump(row.document),
                            row.time,
                        )
                    )
                state = self.state_of(entity, row)
                rows += [
                    (entity, *entry[:2], key_str, version_no, *entry[2:])
                    for entry in state
                ]
        return rows

    def read_by_key(self):
        latest_dates = self.dates("course_responses")[-1:]
        requested = {
            ("person", (row.person_id,)) for row in self.table("person_patches")
        }
        valid_courses = [row for row in self.courses() if not row.reason]
        requested |= {
            ("course", row.key) for row in valid_courses if row.run_date in latest_dates
        }
        rows = []
        for entity, key in requested - {("person", (None,))}:
            versions = self.versions(entity).get(key)
            state = (
                self.state_of(entity, versions[-1])
                if versions
                else [("missing", "", None, None)]
            )
            rows += [(entity, record_key(key), *entry) for entry in state]
        return rows

    def person_live_update(self):
        history, rows = self.versions("person"), []
        responses = {(row.run_date, row.person_id): row for row in self.all_records()}
        for day in sorted(self.healthy()):
            history, _ = store(
                history, [r for r in self.asked_records() if r.run_date == day]
            )
            queued = [row[:2] for row in self.reprocess_queue() if row[0] == day]
            history, changed_rows = store(
                history, [responses[key] for key in queued if key in responses]
            )
            outcomes = {row.person_id: row.change_kind for row in changed_rows}
            for key in queued:
                outcome = outcomes.get(
                    key[1], "unchanged" if key in responses else "no_document"
                )
                versions = history.get(key[1:], [])
                document = dump(versions[-1].document) if versions else None
                services = (
                    sorted(self.views("person", versions[-1].document))
                    if versions
                    else []
                )
                rows.append((*key, outcome, document, len(versions), services))
        return rows

    def publish_typed_documents(self):
        latest_by_key = {
            row.key: [
                with_fields(
                    row, document=redact(project_to_schema(row.given, PERSON_SCHEMA))[0]
                )
            ]
            for row in self.records()
        }
        return self.curated("person", latest_by_key)

    def stream_with_live_policies(self):
        start = datetime(2025, 7, 1) - timedelta(microseconds=1)
        rows = []
        for entity, table, incoming in (
            ("person", "person_lines", self.all_records()),
            (
                "course",
                "course_responses",
                [row for row in self.courses() if not row.reason],
            ),
        ):
            policy_times = {
                r.registered_at
                for r in self.table("service_policies")
                if r.entity == entity
            }
            cutoffs = [start, *sorted(time for time in policy_times if time > start)]
            for key, (*_, latest) in store(self.versions(entity), incoming)[0].items():
                completed_runs = (
                    self.dates(table).index(latest.run_date) if latest.run_date else 0
                )
                as_of = cutoffs[: completed_runs + 1][-1]
                version = self.policy_version(entity, as_of)
                for service, view in self.views(entity, latest.document, as_of).items():
                    rows.append(
                        (
                            entity,
                            service,
                            record_key(key),
                            dump(view),
                            latest.time,
                            version,
                        )
                    )
        return rows

    def ingest_array_replies(self):
        rows = [(*batch, 0, "failed", None, None) for batch in self.failed_batches()]
        elements = [row for row in self.lines() if row.kind in ("record", "no_key")]
        for batch, lines in group_rows(elements, "run_date", "batch_id").items():
            for element_no, row in enumerate(
                () if batch in self.failed_batches() else lines, 1
            ):
                if row.kind == "record":
                    rows.append(
                        (
                            *batch,
                            element_no,
                            "loaded",
                            row.person_id,
                            dump(row.document),
                        )
                    )
                else:
                    rows.append((*batch, element_no, "no_key", None, None))
        return rows

    def legacy_population(self):
        legacy_sources = {
            name
            for name, source in self.sources().items()
            if source.source_kind in ("records", "hr")
        }
        skipped_dates = {
            row[0]
            for row in self.source_health_gate()
            if row[1] in legacy_sources and row[3]
        }
        return {
            key
            for key, source_names in self.listed_by().items()
            if source_names & legacy_sources and key[0] not in skipped_dates
            if self.lookups().get((*key, "student"), "never asked")
        }

    def person_load_legacy(self):
        requested = self.legacy_population()
        records = [
            row for row in self.records() if (row.run_date, row.person_id) in requested
        ]
        return build_current_table(store(self.versions("person"), records)[0])

    def person_run_summary(self):
        runs = []
        for day in self.dates("id_responses"):
            records = [row for row in self.records() if row.run_date == day]
            unrequested = sum(
                (day, row.person_id) not in self.roles() for row in records
            )
            stored = sum(row.run_date == day for row in self.loaded()[1])
            lookup_errors = sum(
                r[0] == day and r[3] == "failed" for r in self.lookup_per_key()
            )
            batch_errors = sum(batch[0] == day for batch in self.failed_batches())
            counts = [
                sum(key[0] == day for key in self.roles()),
                lookup_errors,
                len({row.batch_id for row in self.lines() if row.run_date == day}),
                batch_errors,
                *(
                    len(records),
                    stored,
                    len(records) - stored - unrequested,
                    unrequested,
                ),
            ]
            status = "partial_success" if lookup_errors or batch_errors else "success"
            is_healthy = day in self.healthy()
            runs.append(
                (day, status, *counts) if is_healthy else (day, "aborted", *[0] * 8)
            )
        return runs

    def nightly_load(self):
        runs = [
            (day, "term", status, n, n, len(terms))
            for day, status, n, terms in self.term_load()
        ]
        for entity, log, (history, _) in (
            (
                "course",
                self.course_run_summary(),
                self.store_courses(self.active_courses()),
            ),
            ("person", self.person_run_summary(), self.loaded()),
        ):
            for day, status, *_ in log:
                snapshot = {
                    key: versions
                    for key, rows in history.items()
                    if (
                        versions := [
                            row for row in rows if (row.run_date or day) <= day
                        ]
                    )
                }
                row_counts = (
                    sum(map(len, snapshot.values())),
                    len(snapshot),
                    len(self.curated(entity, snapshot)),
                )
                runs.append((day, entity, status, *row_counts))
        return runs

    def stream_layered_load(self):
        return self.curated(
            "person", store(self.versions("person"), self.all_records())[0]
        )

    def stream_detect_changes(self):
        columns = ("line_id", "person_id", "received_at", "version_no")
        return [
            (*pick(r, *columns), dump(r.document))
            for r in store({}, self.all_records())[1]
        ]

    def stream_load_progress(self):
        def get_window_start(timestamp):
            return timestamp.replace(second=timestamp.second // 15 * 15, microsecond=0)

        lines = [
            with_fields(row, start=get_window_start(row.received_at))
            for row in self.lines()
        ]
        return [
            (
                *key,
                len(rows),
                *(sum(r.kind == k for r in rows) for k in ("record", "malformed")),
            )
            for key, rows in group_rows(lines, "run_date", "start").items()
        ]

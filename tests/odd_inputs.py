"""Small input tables in which nearly every row covers an edge case.

All data is synthetic, including the identity numbers and the malformed responses.
"""

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import count


class RawJson(str):
    """Pre-serialized JSON that is written verbatim."""


RUN_DATES = [date(2026, 1, day) for day in range(1, 7)]
HOT_PERSON = "P0"
PERSONS = [f"P{number}" for number in range(22)] + [
    "p1",
    " P1",
    'Q"\\\x1f',
    "é",
    "～",
    "😀",
]
TERMS = ["2268", "2265", "2261", "2258", "2255", "2251", "2248"]
NUMBERS = [
    "0",
    "-0.0",
    "1",
    "100",
    "3.50",
    "-7",
    "0.00000012",
    "12345.678",
    "1e21",
    "2258",
]
SCALARS = [
    None,
    True,
    False,
    "",
    "1",
    "a b",
    'q"\\\n',
    "né😀",
    "{}",
    *map(Decimal, NUMBERS),
]
KEYS = [
    "a",
    "A",
    "b",
    "",
    "a/b",
    "x.y",
    "é",
    "ssn",
    "SSN",
    "personid",
    "v2",
    "courseId",
    "～",
]
INVALID_JSON = [
    None,
    "",
    " ",
    "<html>",
    '{"data":[',
    '{"data":[]} junk',
    '{"data":[]}]',
    '{"a":NaN}',
]
INVALID_JSON += [
    '{"data":[]}{"b":1}',
    "{'a':1}",
    '{"a":01}',
    "﻿{}",
    '{"a":"\t"}',
    "[1],[2]",
]
NON_CONTAINER_JSON = ['"text"', "7", "null"]

# Valid JSON at and beyond common parser limits, and values that are easy to serialize incorrectly.
EXTREME_NUMBERS = [
    *map(Decimal, (10**39 + 1, 10**39 + 2, "1e40", "7.5e5000", "-1.5e-5000")),
    *map(Decimal, ("9" * 1200, "9" * 4400)),
    {"😀": "\x1f", "～": None},
    {"k" * 60_000: True},
    RawJson('{"a":' * 1100 + "1" + "}" * 1100),
]

SOURCES = [
    ("enrolled", "records", None),
    ("payroll", "hr", "PersonPrimaryAffiliation=faculty"),
    ("teaching", "directory", "f=(PersonPrimaryAffiliation=faculty)"),
    (
        "retired",
        "directory",
        "PersonPrimaryAffiliation=facultyé&PersonPrimaryAffiliation=faculty",
    ),
]
SEMESTERS_PATH = "/studentInfo/studentSemester/studentSemesterInfo"
POLICIES = [
    ("person", "storm_alerts", ["/personid", "/email"], 1),
    (
        "person",
        "storm_alerts",
        ["personid", "//email/address", "/email", "/phone", None, ""],
        6,
    ),
    ("person", "storm_alerts", None, 7),
    (
        "person",
        "grades",
        [f"{SEMESTERS_PATH}/currentGpa", f"{SEMESTERS_PATH}/currentGpa"],
        3,
    ),
    ("person", "grades", [SEMESTERS_PATH], 3),
    ("person", "", ["/extra/a", "/extra/a/b", "/extra/x.y", "/extra/", "/extra/ab"], 1),
    ("person", "007", ["/personid", "/personBasic"], 9),
    ("person", "café/100% a=b", ["/extra", "/Email"], 2),
    ("person", "ended", ["/email"], 1),
    ("person", "ended", [], 8),
    ("person", "everything", ["/", "", None, "//"], 1),
    ("person", "full", ["/email"], 1),
    ("course", "rosters", ["/v2", "/termDetails/term/code", "/sections/v2"], 1),
    ("course", "labels", ["/termDetails"], 1),
    ("course", "old_shape", ["/courses/title"], 1),
    ("building", "maps", ["/rooms"], 1),
]


class EdgeCaseInputs:
    def __init__(self, seed):
        self.random = random.Random(seed)
        self.ids = count(1)

    def pick(self, *options):
        return self.random.choice(options)

    def chance(self, probability):
        return self.random.random() < probability

    def some(self, factory, max_count=3):
        return [factory() for _ in range(self.random.randint(0, max_count))]

    def next_id(self):
        """Return a unique, non-monotonic ID."""
        return self.random.randrange(1000) * 10**10 + next(self.ids)

    def anything(self, depth=2):
        if not depth or self.chance(0.5):
            return self.pick(*SCALARS)
        if self.chance(0.4):
            return self.some(lambda: self.anything(depth - 1))
        return dict(self.some(lambda: (self.pick(*KEYS), self.anything(depth - 1))))

    def bend(self, value, rate=0.04):
        """Randomly mutate a value by dropping keys, swapping objects and arrays, or replacing values."""
        if isinstance(value, dict):
            value = {
                k: self.bend(v, rate) for k, v in value.items() if not self.chance(rate)
            }
        elif isinstance(value, list):
            value = [self.bend(item, rate) for item in value]
            value = value[0] if value and self.chance(rate) else value
        if self.chance(rate):
            return self.pick([value], [[[value]], None, 1], self.anything(1))
        return value

    def spell(self, value, reorder=False):
        """Serialize to JSON with arbitrary key order, spacing, escapes, number format and duplicate keys."""
        if isinstance(value, RawJson):
            return value
        if isinstance(value, Decimal):
            return self.pick(f"{value:f}", f"{value:e}", f"{value:.12f}")
        if isinstance(value, list):
            items = self.random.sample(value, len(value)) if reorder else value
            return "[" + ", ".join(self.spell(item, reorder) for item in items) + "]"
        if not isinstance(value, dict):
            return json.dumps(value, ensure_ascii=self.chance(0.5))
        members = self.random.sample(list(value.items()), len(value))
        members = [
            (key, "overruled") for key, _ in members if self.chance(0.03)
        ] + members
        serialized = [
            f"{self.spell(key)}:{self.spell(item, reorder)}" for key, item in members
        ]
        return (
            "{"
            + ",".join(serialized).replace('"SSN"', self.pick('"SSN"', '"\\u0053SN"'))
            + "}"
        )

    def somebody(self):
        return self.pick(*PERSONS, *[HOT_PERSON] * 10, "", "nobody")

    def class_number(self):
        number = self.random.randrange(40)
        return self.pick(Decimal(number), Decimal(number), str(number))

    def semester(self):
        def make_enrolment():
            details = [{"instructor": [{"id": self.somebody(), "lastName": "Doe"}]}]
            return {"classNumber": self.class_number(), "details": details}

        return {
            "studentSemesterInfo": {
                "academicTerm": self.pick("2258", Decimal(2261)),
                "academicCareer": "UGRD",
                "currentGpa": self.pick(Decimal("3.5"), Decimal(4), "3.5", True),
                "unitsTermTotal": Decimal("12.25"),
                "studentClass": self.some(make_enrolment, 2),
            }
        }

    def person(self, person_id):
        def make_address():
            personal_email = f"{self.pick('m', 'M', ' m', 'É', 'é')}{self.random.randrange(16)}@example.org"
            return {
                "address": self.pick(
                    personal_email, personal_email, "office@example.org", " "
                )
            }

        sections = {
            "personBasic": {
                "names": [{"last": "Roe"}],
                "pronouns": None,
                "ssn": self.anything(0),
            },
            "email": self.some(make_address),
            "studentInfo": {
                "finAid": self.anything(1),
                "advisor": [{"id": self.somebody()}],
                "studentSemester": self.some(self.semester, 2),
            },
            "employeeInfo": {
                "positions": [{"positionInfo": {"supervisor": {"id": self.somebody()}}}]
            },
            "affiliateInfo": {"sponsorID": self.somebody()},
            "extra": self.anything(3),
            "card": Decimal(
                self.pick("70000000000000000001", "70000000000000000002.5")
            ),
        }
        fraction = self.pick(0, 0.3, 0.8, 0.8)
        sampled = {
            name: self.bend(value)
            for name, value in sections.items()
            if self.chance(fraction)
        }
        return {"personid": person_id, **sampled}

    def course(self):
        def make_section():
            roster = self.some(lambda: {"id": self.somebody()}, 5)
            return {
                "classNumber": self.class_number(),
                "combinedSection": self.some(self.class_number, 1),
                "v2": {"roster": roster} | self.pick({}, {"courseId": None}),
            }

        course_id = Decimal(self.pick(1, 1, 1, 2, 3, 4))
        extra_fields = self.pick(
            {}, {"title": self.pick("A", "B")}, {"sections": self.some(make_section)}
        )
        return {
            "v2": {"courseId": course_id, "sessionCode": self.pick("1", "1", "")}
        } | extra_fields

    def moment(self):
        day = datetime(2025, self.random.randint(1, 12), self.pick(1, 1, 9))
        return day + timedelta(microseconds=self.pick(0, 0, 1, 9_000_000_001))

    def arrival(self, run_date):
        start = datetime.combine(run_date, datetime.min.time())
        return start + timedelta(seconds=self.pick(0, 14.999999, 15, 44, 61, 100_000))

    def responses(self, body, failure_rate=0.0, **request):
        """Return one row per attempt of a request; only the final attempts can be valid."""
        invalid_bodies = (*INVALID_JSON, *NON_CONTAINER_JSON)
        attempts = self.some(
            lambda: self.pick(
                (200, self.pick(*invalid_bodies)), (503, "[]"), (None, "{}")
            ),
            self.pick(0, 0, 2, 5),
        )
        if self.chance(failure_rate):
            attempts.append((300, self.spell(body)))
        else:
            body = body if isinstance(body, (dict, list)) else [body]
            attempts.append((self.pick(200, 299), f"\n {self.spell(body)}\t"))
            attempts += self.some(
                lambda: (200, '{"data":[{"CAMPUS_ID":"late"}]}'), self.pick(0, 0, 1)
            )
        return [
            {
                "response_id": self.next_id(),
                "received_at": self.arrival(request["run_date"]),
            }
            | {"attempt": attempt, "http_status": status, "body": text}
            | request
            for attempt, (status, text) in enumerate(attempts, 1)
        ]

    def envelope(self, rows):
        return self.pick({"data": rows}, {"data": {"query": {"rows": rows}}})

    def id_page(self, source_kind, page_size):
        ids = [
            self.pick(self.somebody(), self.pick(*PERSONS)) for _ in range(page_size)
        ]
        if source_kind == "hr":
            statuses = ("3 - Active", "3 - Active", "3 - active", "3 - Active ")
            staff = [
                {"PERSON_ID": person_id, "EMP_STATUS": self.pick(*statuses)}
                for person_id in ids
            ]
            return {"ET_EMP_LIST": list(map(self.bend, staff))}
        if source_kind == "directory":
            entries = [
                self.bend({"attributes": {"PersonId": person_id}}) for person_id in ids
            ]
            payload = {"entity": {"resources": entries}}
            return self.pick(payload, [None, payload, [payload], {}])
        return self.envelope([self.bend({"CAMPUS_ID": person_id}) for person_id in ids])

    def id_responses(self):
        for run_date in RUN_DATES:
            for name, kind, _ in [*SOURCES, ("unknown", "records", None)]:
                day_and_source = (run_date.day, name)
                should_fail = name == "unknown" or day_and_source == (3, "payroll")
                for page_id in (1, 2):
                    body = self.id_page(
                        kind, 0 if day_and_source == (5, "retired") else 12
                    )
                    request = {
                        "run_date": run_date,
                        "source_name": name,
                        "page_id": page_id,
                    }
                    yield from self.responses(
                        body, should_fail and page_id == 2, **request
                    )

    def lookup_responses(self):
        def make_term_row():
            fields = {
                "attr:rownumber": Decimal(1),
                "CAMPUS_ID": "P1",
                "EMPLID": "P2",
                "Uid": None,
            }
            return self.bend(
                fields | {"STRM": self.pick(*TERMS, Decimal(2250), None)}, 0.15
            )

        for run_date in RUN_DATES:
            for person_id in PERSONS:
                for role in self.random.sample(
                    ["student", "faculty", "alumni"], self.pick(2, 3)
                ):
                    body = self.envelope(
                        self.some(make_term_row, 700 if self.chance(0.03) else 3)
                    )
                    request = {
                        "run_date": run_date,
                        "person_id": person_id,
                        "lookup_role": role,
                    }
                    elapsed_ms = self.pick(None, 5, 80, 900)
                    yield from self.responses(
                        body, 0.15, elapsed_ms=elapsed_ms, **request
                    )

    def calendar(self, mutation_rate):
        rows, row_numbers = [], count(1)
        for career in ("GRAD", "UGRD", "", "a/é"):
            current_terms = self.random.sample(TERMS, self.pick(0, 1, 1, 1, 2))
            for strm in TERMS:
                season = {
                    "8": "Fall",
                    "5": self.pick("Summer", "SUMMER"),
                    "1": "Spring",
                }[strm[-1]]
                row_number = next(row_numbers)
                row = {
                    "attr:rownumber": self.pick(
                        Decimal(row_number), f" +0{row_number} "
                    ),
                    "ACAD_CAREER": career,
                    "STRM": TERMS[2] if self.chance(0.03) else strm,
                    "DESCR": None if self.chance(0.1) else season,
                    "CURRENT_IND": (
                        "Y" if strm in current_terms else self.pick("N", "y")
                    ),
                    "TERM_BEGIN_DT": "20250101",
                    "TERM_END_DT": Decimal(20250501),
                    "CUR_FUTURE_TERM": "😀",
                    **dict.fromkeys(
                        ("FUTURE_TERM_1", "PAST_TERM_1", "OLD_TERM", "ACAD_YEAR"), "1"
                    ),
                }
                num_copies = self.pick(0, *[1] * 15) + self.chance(mutation_rate)
                rows += [self.bend(row, mutation_rate)] * num_copies
        return self.envelope(rows)

    def term_responses(self):
        for day in range(14):
            run_date = RUN_DATES[1] + timedelta(day)
            body = {} if day == 6 else self.calendar(self.pick(0, 0, 0, 0.05))
            yield from self.responses(body, day == 2, run_date=run_date)

    def course_responses(self):
        edge_case_ids = [
            " 1 ",
            "001",
            "1.9",
            Decimal("1.9"),
            Decimal("-0.5"),
            Decimal(2**31),
            "1\n",
            "١",
        ]

        def make_course():
            course = self.course() | self.pick({}, {}, {"termDetails": "own"})
            course["v2"] |= self.pick({}, {}, {"courseId": self.pick(*edge_case_ids)})
            course["v2"] |= {"sessionCode": "long"} if self.chance(0.05) else {}
            return course

        def make_course_group(strm):
            career = self.pick(*["UGRD"] * 8, "UGRAD", None)
            details = {"academicCareer": career, "term": {"code": strm}}
            return {"termDetails": details, "courses": self.some(make_course, 5)}

        for run_date in RUN_DATES:
            for strm in TERMS:
                body = self.bend(
                    [make_course_group(strm), make_course_group(strm)], 0.02
                )
                yield from self.responses(
                    body, 0.1, run_date=run_date, strm=strm, page_id=1
                )

    def course_history(self):
        for _ in range(90):
            strm, course = self.pick(*TERMS[1:4]), self.course()
            key = (
                "UGRD",
                int(strm),
                int(course["v2"]["courseId"]),
                course["v2"]["sessionCode"],
            )
            course["termDetails"] = {"academicCareer": "UGRD", "term": {"code": strm}}
            document = {name: self.bend(value, 0.02) for name, value in course.items()}
            yield dict(
                zip(("academic_career", "term_code", "course_id", "session_code"), key)
            ) | {
                "version_id": self.next_id(),
                "course_data": self.spell(document),
                "inserted_at": self.moment(),
            }

    def landed(self, rows):
        """Return the rows in random order, with some duplicated."""
        rows = [row for row in rows for _ in range(self.pick(*[1] * 12, 2, 4))]
        return self.random.sample(rows, len(rows))

    def rows_holding(self, index, value):
        """Yield (table, row) for each document type, with ``value`` in fields that queries read."""
        person_id = f"X{index}"
        run_date = RUN_DATES[1]
        strm = TERMS[2]
        enrolment = {"academicTerm": value, "currentGpa": value}
        enrolment["studentClass"] = {"classNumber": value}
        person = {
            "personid": person_id,
            "email": {"address": f"x{index // 2}@example.org"},
        }
        person["studentInfo"] = {"studentSemester": {"studentSemesterInfo": enrolment}}
        section = {"classNumber": value, "combinedSection": [value, Decimal(index)]}
        course = {
            "v2": {"courseId": value},
            "sections": section | {"v2": {"roster": {"id": "X0"}}},
        }
        key = {
            "academic_career": "X",
            "term_code": 1,
            "course_id": index,
            "session_code": "",
        }
        for table, row in (
            (
                "person_history",
                {"person_id": person_id, "person_data": self.spell(person)},
            ),
            ("course_history", key | {"course_data": self.spell(course)}),
        ):
            yield table, row | {
                "version_id": self.next_id(),
                "inserted_at": self.moment(),
            }
        text = self.spell({"type": "record", "data": person | {"extra": value}})
        line = {
            "line_id": self.next_id(),
            "run_date": run_date,
            "batch_id": 99,
            "line_text": text,
        }
        yield "person_lines", line | {"received_at": self.arrival(run_date)}
        query_body = self.envelope(
            [{"CAMPUS_ID": person_id, "EMPLID": value, "STRM": value}]
        )
        directory_body = {
            "entity": {"resources": [{"attributes": {"PersonId": person_id}}]},
            "x": value,
        }
        course_group = {"termDetails": {"term": {"code": strm}}, "courses": [course]}
        for table, body, request in (
            ("id_responses", query_body, {"source_name": "enrolled"}),
            ("id_responses", directory_body, {"source_name": "teaching"}),
            (
                "lookup_responses",
                query_body,
                {"person_id": person_id, "lookup_role": "student"},
            ),
            (
                "lookup_responses",
                query_body,
                {"person_id": person_id, "lookup_role": "faculty"},
            ),
            ("course_responses", [course_group], {"strm": strm}),
            ("term_responses", query_body, {"run_date": date(2026, 2, 1 + index)}),
        ):
            request = {"run_date": run_date, "page_id": 10 + index} | request
            yield from ((table, row) for row in self.responses(body, **request))

    def tables(self):
        tables = self.bent_tables()
        for index, value in enumerate(EXTREME_NUMBERS):
            for table, row in self.rows_holding(index, value):
                tables[table].append(row)
        return tables

    def bent_tables(self):
        variants = {
            pid: [self.person(pid) for _ in range(3)]
            for pid in [*PERSONS, "", "nobody"]
        }

        def make_version():
            person_id = self.pick(*PERSONS[:-3], *[HOT_PERSON] * 12, "")
            document = self.pick(
                *variants[person_id] * 5, {}, {"email": {"address": "x"}}
            )
            text = self.spell(document, reorder=self.chance(0.5))
            row = {"version_id": self.next_id(), "inserted_at": self.moment()}
            return row | {"person_id": person_id, "person_data": text}

        def make_line():
            run_date = self.pick(*RUN_DATES)
            document = self.pick(*variants[self.somebody()])
            record = {
                "type": self.pick(*["record"] * 20, "Record", ["record"]),
                "data": document,
            }
            text = self.spell(self.bend(record, 0.004), reorder=self.chance(0.5))
            text = (
                self.pick(*INVALID_JSON, "\f", "[]", "\r\n")
                if self.chance(0.04)
                else text
            )
            row = {"line_id": self.next_id(), "run_date": run_date, "line_text": text}
            batch_id = self.random.randrange(9)
            return row | {"batch_id": batch_id, "received_at": self.arrival(run_date)}

        def make_patch():
            change = {"extra": self.pick({"a": self.anything()}, self.anything(3))}
            text = (
                self.pick(*INVALID_JSON, "[]", "{}")
                if self.chance(0.15)
                else self.spell(change)
            )
            row = {
                "patch_id": self.next_id(),
                "submitted_at": self.moment(),
                "patch": text,
            }
            return row | {
                "person_id": self.pick(self.somebody(), self.somebody(), None)
            }

        return {
            "person_history": [make_version() for _ in range(200)],
            "person_lines": self.landed(make_line() for _ in range(320)),
            "person_patches": self.landed(make_patch() for _ in range(200)),
            "course_history": list(self.course_history()),
            "id_sources": [
                dict(zip(("source_name", "source_kind", "params"), s)) for s in SOURCES
            ],
            "id_responses": self.landed(self.id_responses()),
            "lookup_responses": self.landed(self.lookup_responses()),
            "course_responses": self.landed(self.course_responses()),
            "term_responses": self.landed(self.term_responses()),
            "service_policies": [
                {
                    "registration_id": index,
                    "entity": entity,
                    "service": service,
                    "paths": paths,
                }
                | {"registered_at": datetime(2025, month, 1)}
                for index, (entity, service, paths, month) in enumerate(POLICIES)
            ],
        }

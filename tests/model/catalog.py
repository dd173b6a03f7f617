"""Reference model for term and course loads, evaluated run by run and row by row."""

from collections import Counter
from decimal import Decimal
from functools import cache

from tests.model.base import (
    COURSE_KEY,
    Record,
    BaseTableModel,
    build_current_table,
    with_fields,
    group_rows,
    sort_rows,
    pick,
    store,
    parse_int32,
)
from tests.model.values import (
    ABSENT,
    array,
    course_says_something,
    dump,
    envelope_rows,
    get,
    text,
)

TERM_COLUMN_MAX_LENGTHS = {
    "acad_career": 4,
    "strm": 4,
    "descr": 20,
    "term_begin_dt": 8,
    "term_end_dt": 8,
    "current_ind": 1,
    "cur_future_term": 1,
    "future_term_1": 4,
    "past_term_1": 4,
    "old_term": 5,
    "acad_year": 4,
}
TERM_KEY = ("acad_career", "strm", "rownumber")
POSITION_COLUMNS = ("response_id", "group_no", "course_no")


def select_active_window(rows):
    rows = sort_rows(rows, "rownumber", "row_no")
    anchor = next((row for row in rows if row.current_ind == "Y"), None)
    if anchor is None:
        return []

    def get_term_at(offset):
        return next(
            (row for row in rows if row.rownumber == anchor.rownumber + offset), None
        )

    def is_complete(row):
        return row is not None and None not in vars(row).values()

    neighbors = [get_term_at(-1), get_term_at(1)]
    if anchor.descr is not None and "summer" not in anchor.descr.lower():
        if is_complete(get_term_at(-1)) and "summer" in get_term_at(-1).descr.lower():
            neighbors.append(get_term_at(-2))
        elif get_term_at(1):
            neighbors.append(get_term_at(2))
    term_codes = {anchor.strm} | {row.strm for row in neighbors if is_complete(row)}
    return [
        with_fields(r, offset=r.rownumber - anchor.rownumber)
        for r in rows
        if r.strm in term_codes
    ]


def has_duplicate_term(window):
    return len({row.strm for row in window}) < len(window)


def parse_int_key(value):
    if isinstance(value, Decimal):
        return int(value) if -(2**31) <= int(value) < 2**31 else None
    return parse_int32(value) if isinstance(value, str) else None


def parse_course(response, group, course, **position):
    details = get(group, "termDetails")
    document = course | {"termDetails": {} if details is ABSENT else details}
    raw_key = [get(details, "academicCareer"), get(details, "term", "code")]
    raw_key += [get(course, "v2", "courseId"), get(course, "v2", "sessionCode")]
    career, _, _, session = key_strings = [text(part, absent="") for part in raw_key]
    key = (career, parse_int_key(raw_key[1]), parse_int_key(raw_key[2]), session)
    violations = {
        "term_code": key[1] is None,
        "course_id": key[2] is None,
        "academic_career": career is None or len(career) > 4,
        "session_code": session is None or len(session) > 3,
    }
    reason = next((name for name, is_invalid in violations.items() if is_invalid), None)
    fields = {
        "document": document,
        "spelled": key_strings,
        "key": key,
        "reason": reason,
    }
    return with_fields(response, time=response.received_at, **fields, **position)


class CatalogModel(BaseTableModel):
    @cache
    def terms(self):
        return [
            Record(
                run_date=run_date,
                row_no=row_no,
                **{
                    name: text(
                        get(row, name.upper()), absent="" if name in TERM_KEY else None
                    )
                    for name in TERM_COLUMN_MAX_LENGTHS
                },
                rownumber=parse_int32(text(get(row, "attr:rownumber"))),
            )
            for (run_date,), response in self.answers(
                "term_responses", "run_date"
            ).items()
            if response
            for row_no, row in enumerate(envelope_rows(response.content), 1)
        ]

    def shred_term_rows(self):
        return [tuple(vars(row).values()) for row in self.terms()]

    def check_term_constraints(self):
        violations = []
        key_counts = Counter(pick(row, "run_date", *TERM_KEY) for row in self.terms())
        for row in self.terms():
            position, key = (row.run_date, row.row_no), pick(row, "run_date", *TERM_KEY)
            violations += [
                (*position, "not_null", name)
                for name in TERM_KEY
                if vars(row)[name] is None
            ]
            too_long = [
                name
                for name, limit in TERM_COLUMN_MAX_LENGTHS.items()
                if len(vars(row)[name] or "") > limit
            ]
            violations += [(*position, "too_long", name) for name in too_long]
            if None not in key and key_counts[key] > 1:
                violations.append((*position, "duplicate_key", "key"))
        return violations

    @cache
    def windows(self):
        keyed_rows = [row for row in self.terms() if None not in pick(row, *TERM_KEY)]
        careers = group_rows(keyed_rows, "run_date", "acad_career")
        return {key: select_active_window(careers[key]) for key in sorted(careers)}

    def select_active_periods(self):
        columns = (
            "run_date",
            "row_no",
            "acad_career",
            "strm",
            "descr",
            "rownumber",
            "offset",
        )
        return [
            pick(row, *columns) for window in self.windows().values() for row in window
        ]

    def replace_term_slices(self):
        invalid_dates = {row[0] for row in self.check_term_constraints()}
        slices = {}
        for (run_date, career), window in self.windows().items():
            if (
                run_date not in invalid_dates
                and window
                and not has_duplicate_term(window)
            ):
                slices[career] = window
        columns = ("acad_career", "strm", "descr", "rownumber", "run_date")
        return [
            ("active_terms", *pick(row, *columns))
            for rows in slices.values()
            for row in rows
        ]

    @cache
    def term_load(self):
        invalid_dates = {row[0] for row in self.check_term_constraints()}
        log = []
        row_count = 0
        active = []
        for run_date in self.dates("term_responses"):
            window = self.windows().get((run_date, "UGRD"), [])
            if not self.answers("term_responses", "run_date")[run_date,]:
                status = "failed"
            elif run_date in invalid_dates or has_duplicate_term(window):
                status = "rejected"
            else:
                status = "published" if window else "no_anchor"
                row_count = sum(row.run_date == run_date for row in self.terms())
                active = sorted(row.strm for row in window) or active
            log.append((run_date, status, row_count, active))
        return log

    def publish_terms_to_database(self):
        value_columns, rows, snapshot, curated = (
            list(TERM_COLUMN_MAX_LENGTHS)[2:],
            [],
            [],
            [],
        )
        for run_date, status, *_ in self.term_load():
            response = self.answers("term_responses", "run_date")[run_date,]
            if status in ("published", "no_anchor"):
                terms = [row for row in self.terms() if row.run_date == run_date]
                typed_rows = {
                    r.row_no: (*pick(r, *TERM_KEY, *value_columns), None) for r in terms
                }
                snapshot = [
                    ("current", "", *row, response.received_at)
                    for row in typed_rows.values()
                ]
                snapshot += [
                    (
                        "raw",
                        "",
                        *pick(row, *TERM_KEY),
                        *[None] * 9,
                        dump(raw_row),
                        response.received_at,
                    )
                    for row, raw_row in zip(terms, envelope_rows(response.content))
                ]
            if status == "published":
                active_rows = [
                    typed_rows[row.row_no] for row in self.windows()[run_date, "UGRD"]
                ]
                curated = [
                    ("curated", "active_terms", *row, response.received_at)
                    for row in active_rows
                ]
            rows += [(run_date, *row) for row in snapshot + curated]
        return rows

    def active_terms(self, run_date):
        return next(
            (run[3] for run in self.term_load()[::-1] if run[0] <= run_date), []
        )

    def pages(self):
        return self.answers("course_responses", "run_date", "strm", "page_id")

    @cache
    def courses(self):
        courses = [
            parse_course(
                response, group, course, group_no=group_no, course_no=course_no
            )
            for response in self.pages().values()
            if response
            for group_no, group in enumerate(array(response.content), 1)
            for course_no, course in enumerate(array(get(group, "courses")), 1)
            if isinstance(course, dict)
        ]
        return sort_rows(courses, "run_date", "received_at", *POSITION_COLUMNS)

    def flatten_courses(self):
        columns = (*POSITION_COLUMNS, "run_date", "strm", "received_at")
        return [
            (*pick(row, *columns), *row.spelled, dump(row.document))
            for row in self.courses()
        ]

    def cast_or_quarantine(self):
        return [
            (*pick(row, *POSITION_COLUMNS), *row.key, row.reason)
            for row in self.courses()
        ]

    def store_courses(self, courses):
        return store(
            self.versions("course"), [row for row in courses if not row.reason]
        )

    def course_detect_changes(self):
        return [
            (
                *pick(row, *POSITION_COLUMNS, "run_date"),
                *row.key,
                row.change_kind,
                dump(row.document),
            )
            for row in self.store_courses(self.courses())[1]
        ]

    def stream_course_load(self):
        return build_current_table(self.store_courses(self.courses())[0])

    def active_courses(self):
        return [
            row for row in self.courses() if row.strm in self.active_terms(row.run_date)
        ]

    def course_load(self):
        return self.curated("course", self.store_courses(self.active_courses())[0])

    def course_run_summary(self):
        runs, courses = [], self.active_courses()
        stored_counts = Counter(row.run_date for row in self.store_courses(courses)[1])
        for day in self.dates("course_responses"):
            term_codes = self.active_terms(day)
            pages = [
                page
                for key, page in self.pages().items()
                if key[0] == day and key[1] in term_codes
            ]
            failed, received = pages.count(None), [
                row for row in courses if row.run_date == day
            ]
            rejected = sum(bool(row.reason) for row in received)
            counts = (
                len(received),
                stored_counts[day],
                len(received) - stored_counts[day] - rejected,
                rejected,
            )
            status = "partial_success" if failed else "success"
            runs.append((day, status, len(term_codes), len(pages), failed, *counts))
        return runs

    def course_service_views(self):
        return self.curated("course", self.versions("course"))

    def filter_meaningful_nested(self):
        meaningful_rows = [
            row
            for row in self.all_versions("course")
            if course_says_something(row.document)
        ]
        return [
            pick(row, "version_id", *COURSE_KEY, "course_data")
            for row in meaningful_rows
        ]

    def export_courses_to_database(self):
        columns = ("version_id", *COURSE_KEY, "course_data", "inserted_at")
        return [pick(row, *columns) for row in self.table("course_history")]

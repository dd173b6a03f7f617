"""Fakes for the five upstream services. All response data is synthetic."""

import json

from quadlake.operators.terms import TERM_COLUMN_MAX_LENGTHS

SOURCES = [
    {"source_name": "enrolled", "source_kind": "records"},
    {"source_name": "payroll", "source_kind": "hr"},
]
FAKE_SSN = "000-00-0000"


def make_campus_services(staff=("E1",), person_api_is_up=True):
    """Build fake services with three students (one with terms), the given staff and one course.

    Students are returned one per page, with a blank page and a duplicate page between them.
    """

    def fetch_calendar(request, attempt):
        term = dict.fromkeys(map(str.upper, TERM_COLUMN_MAX_LENGTHS), "Y")
        term |= {"ACAD_CAREER": "UGRD", "STRM": "2261", "attr:rownumber": 1}
        return 200, json.dumps({"data": [term]})

    def fetch_courses(request, attempt):
        details = {"academicCareer": "UGRD", "term": {"code": request["strm"]}}
        course = {"v2": {"courseId": "007", "sessionCode": "1"}, "title": "Optics"}
        return 200, json.dumps([{"termDetails": details, "courses": [course]}]), None

    def fetch_ids(request, attempt):
        if request["source_kind"] == "records":
            page = ["S1", "", "S3", "S3", "S2"][request["page_id"] - 1 :][:1]
            return 200, json.dumps(
                {"data": [{"CAMPUS_ID": person_id} for person_id in page]}
            )
        active_staff = [
            {"PERSON_ID": person_id, "EMP_STATUS": "3 - Active"} for person_id in staff
        ]
        return 200, json.dumps({"ET_EMP_LIST": active_staff}), None

    def fetch_person_terms(request, attempt):
        terms = (
            [{"CAMPUS_ID": "S1", "STRM": "2261"}]
            if request["person_id"] == "S1"
            else []
        )
        return 200, json.dumps({"data": terms})

    def fetch_persons(request, attempt):
        payload = json.loads(request["payload"])
        requested_ids = payload.get("ids") or [
            term["uid"] for term in payload["student"]["uid_car_term"]
        ]
        basic_info = {"ssn": FAKE_SSN, "route": request["route"]}
        documents = [
            {"personid": person_id, "personBasic": basic_info}
            for person_id in requested_ids
        ]
        lines = [{"type": "record", "data": document} for document in documents]
        return 200 if person_api_is_up else 503, "\n".join(map(json.dumps, lines))

    return {
        "term_responses": fetch_calendar,
        "course_responses": fetch_courses,
        "id_responses": fetch_ids,
        "lookup_responses": fetch_person_terms,
        "person_lines": fetch_persons,
    }


SERVICES = make_campus_services()

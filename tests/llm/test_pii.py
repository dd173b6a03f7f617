"""All addresses and numbers in this file are synthetic test data."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quadlake.llm.pii import (
    build_automaton,
    find_pii_spans,
    redact_personal_data,
    with_personal_data,
)
from tests.helpers import assert_same_rows, get_physical_plan
from tests.llm.texts import (
    make_edge_case_rows,
    input_columns_preserved,
    table,
    with_clashing_columns,
)

AUTOMATON = build_automaton()
TEST_CARD_NUMBER = "4111 1111 1111 1111"
FRAGMENTS = [
    *"@.+- ()a_0é٣\n",
    "1",
    "25",
    "256",
    "007",
    ".1",
    "1.2.3",
    "x.y",
    "555-0100",
    TEST_CARD_NUMBER,
]


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def luhn(text):
    doubled = [
        2 * d - 9 * (d > 4) if i % 2 else d
        for i, d in enumerate(extract_digits(text)[::-1])
    ]
    return 13 <= len(doubled) <= 19 and sum(doubled) % 10 == 0


BASE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", luhn),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=5, max_size=30).map("".join))
def test_parsers_match_reference_regexes(text):
    assert [
        span for span in find_pii_spans(text, AUTOMATON) if span[0] in BASE_PATTERNS
    ] == [
        (kind, *match.span())
        for kind, (pattern, is_valid) in BASE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@pytest.mark.parametrize(
    "text, expected",
    [
        (f"room 12 {TEST_CARD_NUMBER}", [("embedded_card", TEST_CARD_NUMBER)]),
        (
            "+1 202 555-0100 192.0.2.1",
            [("ip", "192.0.2.1"), ("embedded_phone", "+1 202 555-0100")],
        ),
        ("write to ann [at] example.org", [("masked_email", "ann [at] example.org")]),
        ("from 2001:db8::17.", [("ipv6", "2001:db8::17")]),
        ("at 10:30:15 call std::add or a::b", []),
        ("ftp://ann:abc@host/", [("url_login", "ann:abc")]),
        ("Tel.: (030) 555 0100.", [("local_phone", "(030) 555 0100")]),
        ("hotel 5550100", []),
        (
            "IBAN: GB82 WEST 1234 5698 7654 32 IS MINE",
            [("iban", "GB82 WEST 1234 5698 7654 32")],
        ),
        ("IBAN: GB83 WEST 1234 5698 7654 32", []),
        ("my SSN is 123-45-6789", [("ssn", "123-45-6789")]),
        ("SSN 000-45-6789", []),
        ("Account no. 12345678", [("account", "12345678")]),
        ("taking into account 12 cases", []),
        ("at 12 Old Mill Road, then", [("street", "12 Old Mill Road")]),
        ("the Silk Road and 12 Mill Roadworks", []),
    ],
)
def test_context_cues_and_schemes_yield_validated_spans(text, expected):
    assert [
        (kind, text[start:end]) for kind, start, end in find_pii_spans(text, AUTOMATON)
    ] == expected


@pytest.mark.parametrize(
    "unit", ["1", "a@", "+1 ", ":", "IBAN", "IBAN ", "://a", "tel ", "Road "]
)
def test_handles_long_runs_of_repeated_anchors(unit):
    assert find_pii_spans(unit * 50_000, AUTOMATON) == []


def test_pii_spans_handle_edge_case_rows(spark):
    text = "😀 ann@example.org"
    rows = make_edge_case_rows(text, "nothing here " * 100_000)
    docs_df = with_clashing_columns(table(spark, rows), "personal_data")
    result_df = with_personal_data(docs_df).filter("size(personal_data) >= 0")
    assert get_physical_plan(result_df).count("ArrowEvalPython") == 1
    expected = [(row[0], [("email", 2, 17)] if row[1] == text else []) for row in rows]
    assert_same_rows(result_df.select("doc_id", "personal_data"), expected)
    assert input_columns_preserved(result_df.collect())
    assert with_personal_data(table(spark, [])).collect() == []


def test_redaction_replaces_only_pii_spans(spark):
    cases = {
        None: None,
        "": "",
        f"é {TEST_CARD_NUMBER}, 192.0.2.1@example.org!": "é <CARD>, <EMAIL>!",
        "call +1 (202) 555-0100.": "call <PHONE>.",
    }
    redacted_df = redact_personal_data(table(spark, enumerate(cases)))
    assert_same_rows(redacted_df, enumerate(cases.values()))

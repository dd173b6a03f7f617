"""All keys, passwords, users and hosts in this file are fake test data."""

import random
import re
from itertools import product

import pytest

from quadlake.llm import credentials
from quadlake.llm.credentials import with_secrets
from tests.helpers import assert_same_rows, get_physical_plan
from tests.llm.texts import (
    make_edge_case_rows,
    input_columns_preserved,
    table,
    with_clashing_columns,
)

FAKE_ACCESS_KEY_ID = "AKIA" + "MADEUP00" * 2
FAKE_SECRET_KEY = "madeUp0Key" * 4
BASE_PATTERNS = {
    "assign": r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)""",
    "access": "AKIA[A-Z0-9]+",
    "hex": "[0-9a-f]+",
}
MIN_MATCH_LENGTHS = {"assign": (2, 6), "access": (0, 20), "hex": (0, 24)}
FRAGMENTS = [
    "token",
    "PassWord",
    "api_key",
    "APIKEY",
    "ſecret",
    "=",
    ":",
    " ",
    '"',
    "'",
    "\n",
    "😀",
]
FRAGMENTS += [
    "AKIA",
    "MADEUP00",
    "0123456789ab",
    "abc",
    "x",
    "-",
    "token=",
    FAKE_ACCESS_KEY_ID,
]


def find_base_spans(text):
    spans = [
        (match.start(), rank, kind, match.end())
        for rank, (kind, pattern) in enumerate(BASE_PATTERNS.items())
        for match in re.finditer(pattern, text or "")
        if len(match[MIN_MATCH_LENGTHS[kind][0]]) >= MIN_MATCH_LENGTHS[kind][1]
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(spans)]


def test_base_pattern_spans_match_reference_regexes(strained):
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=30)) for _ in range(300)]
    texts += ["é😀 token=abcdef " * 5000, "a" * 300_000, "token=token:abcdefgh"]
    rows = [
        *enumerate(texts),
        *make_edge_case_rows(FAKE_ACCESS_KEY_ID, "secret: 'made-up'"),
    ]
    result = with_secrets(
        with_clashing_columns(table(strained, rows), "secrets", "rank")
    ).collect()
    assert_same_rows(
        [
            (row.doc_id, [span for span in row.secrets if span.kind in BASE_PATTERNS])
            for row in result
        ],
        [(doc_id, find_base_spans(text)) for doc_id, text in rows],
    )
    assert input_columns_preserved(result)


def test_weak_matches_require_nearby_complementary_match_in_same_scope(spark):
    cases = {
        FAKE_SECRET_KEY: [],
        f"{FAKE_SECRET_KEY} {FAKE_SECRET_KEY}": [],
        f"{FAKE_ACCESS_KEY_ID}\n{FAKE_SECRET_KEY}": [FAKE_SECRET_KEY],
        f"{FAKE_SECRET_KEY}{' ' * 200}{FAKE_ACCESS_KEY_ID}": [FAKE_SECRET_KEY],
        f"{FAKE_SECRET_KEY}{' ' * 201}{FAKE_ACCESS_KEY_ID}": [],
        f"{FAKE_ACCESS_KEY_ID}\n \n{FAKE_SECRET_KEY}": [],
        f"{FAKE_ACCESS_KEY_ID}\n[other]\n{FAKE_SECRET_KEY}": [],
        "user=ann at https://db.example.org": [],
        "user=ann pwd=abc": ["user=ann", "pwd=abc"],
        "host: db.example.org\ntoken=made-up": ["host: db.example.org"],
        "see pg://ann:abc@db.example.org/x": [
            "pg://ann:abc@db.example.org",
            "://ann:abc@",
        ],
    }
    result = with_secrets(table(spark, enumerate(cases))).collect()
    for row in result:
        linked = [
            row.text[start:end]
            for kind, start, end in row.secrets
            if kind not in BASE_PATTERNS
        ]
        assert linked == cases.pop(row.text)
    assert not cases


def linked_by_brute_force(text, max_distance):
    """Return the spans of weak matches that have a complementary match, comparing all pairs.

    A complementary pair is one secret and one non-secret match in the same scope, at most
    `max_distance` characters apart.
    """
    scope_ends = [
        end.start() for end in re.finditer(r"\n(?=[ \t\r]*\n|\[[^\]\n]+\])", text)
    ]
    matches = [
        (spec, *match.span(), sum(end < match.start() for end in scope_ends))
        for spec in credentials.CREDENTIAL_PATTERNS
        for match in re.finditer(spec.pattern, text, re.ASCII)
        if re.search(spec.valid, match[0])
    ]
    return {
        (spec.kind, start, end)
        for (spec, start, end, scope), (
            other_spec,
            other_start,
            other_end,
            other_scope,
        ) in product(matches, matches)
        if spec.weak
        and scope == other_scope
        and max(other_start - end, start - other_end) <= max_distance
        if (spec.role == "secret") != (other_spec.role == "secret")
    }


def test_linked_spans_match_brute_force(spark):
    fragments = [
        FAKE_SECRET_KEY,
        FAKE_ACCESS_KEY_ID,
        "user=ann",
        "pwd=abc",
        "token=made-up",
        "host: db.example.org",
        "\n",
    ]
    fragments += [
        "pg://ann:abc@db.example.org",
        "\n\n",
        "\n[other]",
        *("é" * n for n in (9, 40, 68)),
    ]
    rng, max_distance = random.Random(1), 70
    texts = [" ".join(rng.choices(fragments, k=rng.randrange(15))) for _ in range(400)]
    result = with_secrets(table(spark, enumerate(texts)), max_distance).collect()
    linked = {
        row.text: {span for span in row.secrets if span.kind not in BASE_PATTERNS}
        for row in result
    }
    assert linked == {text: linked_by_brute_force(text, max_distance) for text in texts}
    assert sum(map(len, linked.values())) > 500


@pytest.mark.parametrize("rows", [[], [(1, "plain")]])
def test_handles_no_secrets_and_avoids_python_udfs_and_cross_joins(
    spark, monkeypatch, rows
):
    monkeypatch.setattr(credentials, "stage", lambda df: df)
    result = with_secrets(table(spark, rows))
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", get_physical_plan(result)
    )
    assert_same_rows(result, [(*row, []) for row in rows])

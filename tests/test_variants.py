"""JSON parsing in the JVM must match the Python helpers, since jobs use both."""

from quadlake.actions import create_small_df
from quadlake.functions import documents, variants
from quadlake.sources.ndjson import classify_lines, line_fingerprints
from tests.helpers import assert_same_rows
from tests.model import values
from tests.odd_inputs import (
    EXTREME_NUMBERS,
    NON_CONTAINER_JSON,
    INVALID_JSON,
    EdgeCaseInputs,
)

# Synthetic malformed inputs that a lenient parser or a naive parser wrapper would accept.
MALFORMED_JSON = [
    *INVALID_JSON,
    "{},",
    "{},{}",
    '{}],"a":[{}',
    "[1,]",
    '{"a":+1}',
    '{"a":"\\x"}',
    "{}//",
]


def evaluate(spark, sql, texts):
    df = create_small_df(spark, enumerate(texts), "number int, text string")
    return [row[1] for row in df.selectExpr("number", sql).orderBy("number").collect()]


def test_strict_parsing_requires_exactly_one_json_value(spark):
    valid_json = [*NON_CONTAINER_JSON, " {} ", '[{"a":1,"a":2}]\n']
    parsed = evaluate(
        spark,
        f"to_json({variants.parse_json_strict('text')})",
        MALFORMED_JSON + valid_json,
    )
    assert parsed[: len(MALFORMED_JSON)] == [None] * len(MALFORMED_JSON)
    assert parsed[len(MALFORMED_JSON) :] == [*NON_CONTAINER_JSON, "{}", '[{"a":2}]']


def test_path_traverses_arrays_at_any_depth(spark):
    expected_by_json = {
        '{"a":{"b":"x"}}': ["x"],
        '{"a":[{"b":"x"},7,null,{"b":["y",[["z"]]]},[[{"b":"w"}]]]}': [
            "x",
            "y",
            "z",
            "w",
        ],
        '{"a":{"b":["",1,{"c":"x"}]},"b":"y"}': [],
        '{"a":"{\\"b\\":\\"x\\"}","A":{"b":"x"}}': [],
    }
    actual = evaluate(
        spark, variants.strings_at("parse_json(text)", "/a/b"), expected_by_json
    )
    assert actual == list(expected_by_json.values())


def test_jvm_and_python_parsers_classify_lines_identically(spark):
    keys = ['"U1"', '""', "0", "7", "null", "false", '["U1"]']
    texts = [f'{{"type":"record","data":{{"personid":{key}}}}}' for key in keys]
    texts += [
        f'{{"data":{data},"type":"record"}}' for data in ("[]", '""', "7", '{"a":tru}')
    ]
    texts += [
        '{"data":7,"type":"record","data":{"personid":"U1"}}',
        '{"type":["record"]}',
    ]
    texts += [*MALFORMED_JSON, *NON_CONTAINER_JSON, "[]", "[{}]", "\r\n\t", "\f"]
    records = [
        {"type": "record", "data": {"personid": "U1", "x": value}}
        for value in EXTREME_NUMBERS
    ]
    texts += map(EdgeCaseInputs(0).spell, records)
    lines = create_small_df(spark, enumerate(texts), "line_id int, line_text string")
    assert_same_rows(
        classify_lines(lines), line_fingerprints(lines).drop("fingerprint")
    )


def test_deep_nesting_and_unpaired_surrogate_do_not_fail_task(spark):
    texts = ['{"a":[' * 15_000 + "1" + "]}" * 15_000, '{"a":"\\ud83d"}']
    df = create_small_df(spark, zip(texts), "text string")
    assert_same_rows(df.select(documents.canonical_json("text")), zip(texts))
    assert df.select(documents.fingerprint("text")).distinct().count() == 2
    assert df.filter(documents.is_meaningful("text", [])).count() == 2

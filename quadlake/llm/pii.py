"""Detect and redact personally identifiable information (PII) by anchor expansion.

A single Aho-Corasick pass finds all anchors in a text: at-signs, digits, URL schemes and keywords.
The `pii_parsers` run only at those matches, so ordinary prose costs one automaton step per
character. No shuffle is required.
"""

from collections import defaultdict
from collections.abc import Callable
from string import digits
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from quadlake.llm import pii_parsers as parsers
from quadlake.llm.corpus import apply_session_defaults, valid_text, with_struct_fields


class Detector(NamedTuple):
    """A PII kind, its anchor strings and the parser that validates each candidate match."""

    kind: str
    anchors: tuple[str, ...]
    parse: Callable[[str, int, int, int], parsers.ParseResult]


def _expand_keyword_variants(*keywords: str) -> tuple[str, ...]:
    case_fns = (str.lower, str.upper, str.title, str.capitalize)
    return tuple(
        sorted({case_fn(keyword) for keyword in keywords for case_fn in case_fns})
    )


_COUNTRY_CODES = tuple(f"+{digit}" for digit in digits)

BASE_DETECTORS = (
    Detector("email", ("@",), parsers.email),
    Detector("ip", tuple(digits), parsers.ipv4),
    Detector("card", tuple(digits), parsers.card),
    Detector("phone", _COUNTRY_CODES, parsers.phone),
)

DETECTORS = (
    *BASE_DETECTORS,
    Detector("embedded_card", tuple(digits), parsers.embedded_card),
    Detector("embedded_phone", _COUNTRY_CODES, parsers.embedded_phone),
    Detector(
        "masked_email",
        _expand_keyword_variants("[at]", "(at)", " [at] ", " (at) "),
        parsers.email,
    ),
    Detector("ipv6", (":",), parsers.ipv6),
    Detector("url_login", ("://",), parsers.url_login),
    Detector(
        "local_phone",
        _expand_keyword_variants("tel", "telephone", "phone", "fax"),
        parsers.local_phone,
    ),
    Detector("iban", _expand_keyword_variants("iban"), parsers.iban),
    Detector(
        "ssn",
        _expand_keyword_variants("ssn", "social security"),
        parsers.social_security,
    ),
    Detector(
        "account",
        _expand_keyword_variants("account", "acct", "konto", "compte", "cuenta"),
        parsers.account,
    ),
    Detector(
        "street",
        ("Street", "Avenue", "Road", "Boulevard", "Lane", "Drive"),
        parsers.street,
    ),
)

_SPAN_TYPE = pa.struct(
    [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]
)


def build_automaton() -> ahocorasick.Automaton:
    """Build an automaton that maps each anchor to its length and its indices in `DETECTORS`."""
    detectors_by_anchor = defaultdict(list)
    for idx, detector in enumerate(DETECTORS):
        for anchor in detector.anchors:
            detectors_by_anchor[anchor].append(idx)
    automaton = ahocorasick.Automaton()
    for anchor, detector_indices in detectors_by_anchor.items():
        automaton.add_word(anchor, (len(anchor), detector_indices))
    automaton.make_automaton()
    return automaton


def find_pii_spans(
    text: str, automaton: ahocorasick.Automaton
) -> list[tuple[str, int, int]]:
    """Return a text's PII spans as (kind, start, end), sorted by `DETECTORS` order, then start."""
    floors, matches = [0] * len(DETECTORS), []
    for last_pos, (length, detector_indices) in automaton.iter(text):
        for idx in detector_indices:
            if last_pos >= floors[idx]:
                anchor_span = last_pos + 1 - length, last_pos + 1
                start, end, valid = DETECTORS[idx].parse(
                    text, *anchor_span, floors[idx]
                )
                # A longer anchor may end later and start earlier, so a bare anchor is not consumed.
                if valid or end > last_pos + 1:
                    floors[idx] = end
                if valid:
                    matches.append((idx, start, end))
    return [(DETECTORS[idx].kind, start, end) for idx, start, end in sorted(matches)]


def with_personal_data(docs: DataFrame) -> DataFrame:
    """Add a ``personal_data`` column with the `find_pii_spans` result for ``text``.

    Offsets are in code points with exclusive ends, and spans of different kinds may overlap. Each
    row is processed independently, regardless of its other columns. Null or empty text yields an
    empty list. Long texts are not truncated.
    """

    def detect_pii(texts: pa.Array) -> pa.Array:
        automaton = build_automaton()
        spans = [find_pii_spans(text, automaton) for text in texts.to_pylist()]
        return pa.array(spans, pa.list_(_SPAN_TYPE))

    detect_udf = F.arrow_udf(detect_pii, from_arrow_type(pa.list_(_SPAN_TYPE)))
    return with_struct_fields(
        apply_session_defaults(docs),
        F.struct(detect_udf(valid_text()).alias("personal_data")),
    )


def _redact_spans(text: str, spans: list[tuple[str, int, int]]) -> str:
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= cursor:
            parts += [text[cursor:start], f"<{kind.upper()}>"]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]


def redact_personal_data(docs: DataFrame) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder for its kind, such as ``<EMAIL>``.

    Overlapping spans share one placeholder. Null texts, texts without PII and all other columns
    are left unchanged.
    """

    def redact(texts: pa.Array) -> pa.Array:
        automaton = build_automaton()
        texts_with_spans = (
            (text, find_pii_spans(text, automaton)) for text in texts.to_pylist()
        )
        return pa.array(
            [_redact_spans(*pair) if pair[1] else None for pair in texts_with_spans],
            pa.string(),
        )

    redacted_text = F.arrow_udf(redact, "string")(valid_text())
    return apply_session_defaults(docs).withColumn(
        "text", F.coalesce(redacted_text, "text")
    )

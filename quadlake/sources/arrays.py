"""Parse legacy person API responses, each of which is a JSON array of documents.

Elements are numbered from 1 and assigned an ``outcome``:

* ``loaded``: a document whose ``personid`` is a non-empty string;
* ``no_key``: any other element;
* ``failed``: the body is not a single JSON array; reported as element 0.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadlake.entities import PERSON
from quadlake.functions import json_values
from quadlake.functions.arrow import make_arrow_udf
from quadlake.sources.ndjson import get_person_id

_ELEMENT_SCHEMA = (
    "struct<element_no: int, outcome: string, person_id: string, person_data: string>"
)


def _parse_element(element) -> tuple[str, str | None, str | None]:
    if not (person_id := get_person_id(element)):
        return "no_key", None, None
    json_values.remove(element, PERSON.sensitive)
    return "loaded", person_id, json_values.render(element)


def read_reply(body: str | None) -> list[tuple]:
    """Return (element_no, outcome, person_id, redacted document) for each response element."""
    elements = json_values.try_parse(body)
    if not isinstance(elements, list):
        return [(0, "failed", None, None)]
    return [
        (element_no, *_parse_element(element))
        for element_no, element in enumerate(elements, 1)
    ]


def explode_response_elements(responses_df: DataFrame) -> DataFrame:
    """Explode ``body`` into one row per element, redacting during parsing. Does not shuffle."""
    parse_udf = make_arrow_udf(read_reply, f"array<{_ELEMENT_SCHEMA}>")
    return responses_df.select("*", F.inline(parse_udf("body"))).drop("body")

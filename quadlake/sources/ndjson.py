"""Parse NDJSON responses from the person API.

Each line is assigned a ``kind``:

* ``blank``: null or whitespace only;
* ``malformed``: anything else that is not exactly one JSON object;
* ``control``: an object whose ``type`` is not ``record``;
* ``no_key``: a record whose ``data.personid`` is not a non-empty string;
* ``record``: a person document.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quadlake.entities import PERSON
from quadlake.functions import documents, json_values, variants
from quadlake.functions.arrow import make_arrow_udf, expand_struct
from quadlake.session import configure


def classify_lines(lines: DataFrame) -> DataFrame:
    """Replace ``line_text`` with ``kind`` and, for records, ``person_id``."""
    line_schema = "struct<type: string, data: struct<personid: variant>>"
    fields = json_values.Fields(keys={"type", "data", "personid"})
    key_sql = variants.as_string("line.data.personid")
    kind_sql = rf"""CASE
        WHEN line.type = 'record' THEN if({key_sql} != '', 'record', 'no_key')
        WHEN line IS NOT NULL THEN 'control'
        WHEN line_text RLIKE r'[^ \t\r\n]' THEN 'malformed'
        ELSE 'blank' END"""
    return (
        variants.with_parsed_json(lines, "line_text", "parsed", fields)
        .selectExpr("*", f"explode(array(try_cast(parsed AS {line_schema}))) AS line")
        .selectExpr(
            "*",
            f"{kind_sql} AS kind",
            f"if(kind = 'record', {key_sql}, NULL) AS person_id",
        )
        .drop("line_text", "parsed", "line")
    )


def get_person_id(document) -> str | None:
    """Return a parsed document's ``personid`` if it is a non-empty string, otherwise None."""
    person_id = document.get("personid") if isinstance(document, dict) else None
    return person_id if isinstance(person_id, str) and person_id else None


def read_line(text: str | None) -> tuple[str, dict | None]:
    """Parse a line and return its kind and, for records, its document."""
    line = json_values.try_parse(text)
    if not isinstance(line, dict):
        return ("malformed" if text and text.strip(" \t\r\n") else "blank"), None
    if line.get("type") != "record":
        return "control", None
    return (
        ("record", line["data"])
        if get_person_id(line.get("data"))
        else ("no_key", None)
    )


def _parse_lines(
    lines: DataFrame,
    column_ddl: str,
    transform: Callable,
    redacted: Sequence[str] = PERSON.sensitive,
) -> DataFrame:
    def parse_line(text):
        kind, document = read_line(text)
        if document is None:
            return kind, None, None, None
        removed_count = json_values.remove(document, redacted)
        return kind, document["personid"], transform(document), removed_count

    parse_udf = make_arrow_udf(
        parse_line, f"kind string, person_id string, {column_ddl}, removed int"
    )
    return lines.select("*", expand_struct(parse_udf("line_text"))).drop("line_text")


def line_documents(
    lines: DataFrame, redacted: Sequence[str] = PERSON.sensitive
) -> DataFrame:
    """Like `classify_lines`, plus each record's redacted ``person_data`` and ``removed`` count."""
    return _parse_lines(lines, "person_data string", json_values.render, redacted)


def line_fingerprints(lines: DataFrame) -> DataFrame:
    """Like `classify_lines`, plus the ``fingerprint`` of each record's redacted document."""
    return _parse_lines(lines, "fingerprint string", json_values.fingerprint).drop(
        "removed"
    )


def line_hash() -> Column:
    """Return a 128-bit digest of ``line_text`` and the redaction rules, computed in the JVM."""
    hash_input = F.concat(F.lit(f"{PERSON.sensitive}"), "line_text")
    return F.unhex(F.substring(F.sha2(hash_input, 256), 1, 32))


def hashed_fingerprints(lines: DataFrame) -> DataFrame:
    """Like `line_fingerprints`, plus `line_hash` for records that needed no redaction.

    Given the hash and the rest of the line, a short redacted value could be brute-forced.
    """
    hashed_df = lines.withColumn("line_hash", line_hash())
    parsed_df = _parse_lines(hashed_df, "fingerprint string", json_values.fingerprint)
    safe_hash = F.when(F.col("removed") == 0, F.col("line_hash"))
    return parsed_df.withColumn("line_hash", safe_hash).drop("removed")


def extract_line_paths(lines: DataFrame) -> DataFrame:
    """Like `classify_lines`, but a redacted record has one row per ``path`` and ``json_type``."""
    parsed_df = _parse_lines(
        lines, f"keys {documents.KEY_COUNTS_SCHEMA}", documents.count_keys
    )
    return parsed_df.selectExpr("*", "inline_outer(keys)").drop("keys", "removed")


def read_ndjson_folders(spark: SparkSession, folder: str) -> DataFrame:
    """Read lines and their ``run_date`` from the text files in ``<folder>/run_date=YYYY-MM-DD/``."""
    lines = configure(spark).read.text(folder)
    if "run_date" not in lines.columns:
        if not lines.isEmpty():
            raise ValueError(
                f"The files in {folder} must lie in run_date=YYYY-MM-DD folders"
            )
        lines = lines.withColumn("run_date", F.lit(None))
    return lines.selectExpr("cast(run_date AS date)", "value AS line_text")

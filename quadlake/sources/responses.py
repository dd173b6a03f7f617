"""Raw API responses: one row per request attempt, possibly with duplicates.

A response is *usable* if its status is 2xx and its body is a JSON object or array. Each request
resolves to its first usable response; a request with only unusable responses has *failed*.
"""

from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadlake.functions.arrow import make_arrow_udf
from quadlake.functions.json_values import CONTAINERS, Fields, holder, try_parse
from quadlake.functions.variants import elements, with_parsed_json

ACCEPTED_BODY = "if(http_status BETWEEN 200 AND 299, body, NULL)"

# Paths to the row array in the current envelope and in the more deeply nested legacy one.
_ENVELOPE_PATHS = (("data",), ("data", "query", "rows"))


def envelope_rows_sql(row_type: str = "variant") -> str:
    """Build a SQL expression that extracts the row array from the envelope in ``content``."""
    candidates = ", ".join(
        elements("content", *path, of=row_type) for path in _ENVELOPE_PATHS
    )
    return f"coalesce({candidates}, array())"


def get_envelope_rows(content: Any) -> list:
    """Return the row array from a parsed response envelope."""
    for path in _ENVELOPE_PATHS:
        if (parent := holder(content, path)) and isinstance(parent[path[-1]], list):
            return parent[path[-1]]
    return []


def with_content(responses_df: DataFrame, fields: Fields = Fields()) -> DataFrame:
    """Add a ``usable`` flag and parse usable responses' envelope and ``fields`` into ``content``."""
    all_fields = fields._replace(keys={*fields.keys, *_ENVELOPE_PATHS[-1]})
    parsed_df = with_parsed_json(responses_df, ACCEPTED_BODY, "content", all_fields)
    return parsed_df.selectExpr("*", "content IS NOT NULL AS usable")


def extract_from_body(
    extractor: Callable[..., Any], return_type: str, *columns: str
) -> Column:
    """Apply ``extractor`` to the full parsed body and ``columns``; null for unusable responses."""

    def parse_body(text, *values):
        content = try_parse(text)
        return extractor(content, *values) if type(content) in CONTAINERS else None

    return make_arrow_udf(parse_body, return_type)(F.expr(ACCEPTED_BODY), *columns)


def with_extracted_content(responses_df: DataFrame, content_col: Column) -> DataFrame:
    """Like `with_content`, but use an `extract_from_body` column as ``content``."""
    parsed_df = responses_df.select(
        "*", F.explode(F.array(content_col)).alias("_extracted")
    )
    parsed_df = parsed_df.drop("content", "usable").withColumnRenamed(
        "_extracted", "content"
    )
    return parsed_df.selectExpr("*", "content IS NOT NULL AS usable")


def first_usable_value(value: str, condition: str = "true") -> Column:
    """Aggregate `with_content` rows to the first usable response's ``value``, or null if none.

    Partial aggregation runs before the shuffle, so duplicates and excessive retries cause no skew.
    """
    sort_key = f"if(usable AND ({condition}), struct(attempt, response_id), NULL)"
    return F.expr(f"min_by({value}, {sort_key})")


def summarize_attempts(responses_df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Count total, recovered and failed requests per run, and their attempts by error type."""
    error_type_sql = """CASE WHEN usable THEN NULL
                    WHEN http_status IS NULL THEN 'timeouts'
                    WHEN http_status BETWEEN 200 AND 299 THEN 'bad_bodies'
                    ELSE 'bad_statuses' END"""
    error_types = ("timeouts", "bad_statuses", "bad_bodies")
    requests_df = (
        with_content(responses_df)
        .selectExpr(*key_cols, "response_id", "attempt", f"{error_type_sql} AS fault")
        .distinct()
        .groupBy(*key_cols)
        .agg(
            F.expr("bool_or(fault IS NULL) AS answered"),
            F.expr(
                "min_by(fault IS NOT NULL, struct(attempt, response_id)) AS stumbled"
            ),
            F.expr("count(*) AS tries"),
            *(F.expr(f"count_if(fault = '{name}') AS {name}") for name in error_types),
        )
    )
    return requests_df.groupBy("run_date").agg(
        F.expr("count(*) AS requests"),
        F.expr("count_if(answered AND stumbled) AS recovered"),
        F.expr("count_if(NOT answered) AS failed"),
        *(F.sum(name).alias(name) for name in ("tries", *error_types)),
    )

"""Test that the feed avoids unnecessary parsing, serialization and shuffles. All data is synthetic."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quadlake.functions.arrow import make_arrow_udf
from quadlake.operators import feed
from quadlake.operators.bloom import (
    IDS_PER_FILTER,
    apply_to_candidates,
    split_by_bloom_filter,
)
from quadlake.session import configure
from quadlake.storage.scratch import stage
from tests.campus_services import FAKE_SSN
from tests.helpers import assert_same_rows, sum_plan_metric

NUM_LINES = 5000


@pytest.fixture(scope="module")
def lines(strained):
    """Return feed lines in which every hundredth line contains a sensitive field."""
    ssn_expr = f"""if(id % 100 = 1, ',"personBasic":{{"ssn":"{FAKE_SSN}"}}', '')"""
    line_expr = f"""'{{"type":"record","data":{{"personid":"' || id || '"' || {ssn_expr} || '}}}}'"""
    return stage(
        strained.range(NUM_LINES).selectExpr(
            "id AS line_id", f"{line_expr} AS line_text"
        )
    )


@pytest.mark.parametrize("ids_per_filter", [10**6, 3000])
def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    strained, ids_per_filter
):
    boundary_df = strained.range(1).selectExpr(
        f"explode(array({-(2**63)}L, {2**63 - 1}L)) AS id"
    )
    df = strained.range(-50_000, 50_000).union(boundary_df)
    keys_df = stage(df.filter("id % 10 = 0").union(boundary_df))
    candidates = apply_to_candidates(
        lambda x: x, df, keys_df, "id", ids_per_filter
    ).collect()
    assert (
        set(keys_df.collect()) <= set(candidates)
        and len(set(candidates)) == len(candidates) < 10_002 + 300
    )


@pytest.mark.parametrize(
    "ids_per_filter, most_passing", [(IDS_PER_FILTER, 2100), (1, 20_000)]
)
def test_bloom_split_preserves_rows_and_has_no_false_negatives(
    strained, ids_per_filter, most_passing
):
    df = strained.range(20_000).selectExpr(
        "int(nullif(id, 1)) AS id", "0 AS block", "1 AS word0"
    )
    candidates_df, unmatched_df = split_by_bloom_filter(
        df, strained.range(0, 20_000, 10), "id", ids_per_filter
    )
    assert_same_rows(candidates_df.union(unmatched_df), df)
    assert unmatched_df.filter("id % 10 = 0").isEmpty()
    assert 2000 <= candidates_df.count() <= most_passing


def test_unchanged_documents_skip_serialization_and_shuffle_without_broadcast(lines):
    compared_df = lines.selectExpr(
        "line_id", "if(line_id % 10 = 0, 'new', 'unchanged') change_kind"
    )
    changed_df = feed.load_changed_documents(lines, compared_df)
    assert (
        sum_plan_metric(changed_df, "ArrowEvalPython", "pythonNumRowsReceived")
        < 1.05 * NUM_LINES / 10
    )
    assert changed_df.count() == NUM_LINES / 10


def test_previously_seen_lines_skip_parsing_and_produce_same_index(lines):
    seen_df = stage(feed.seen_lines(feed.index_with_hashes(lines, None)))
    assert (
        seen_df.count() == 0.99 * NUM_LINES
        and seen_df.filter("person_id % 100 = 1").isEmpty()
    )

    modified_text_expr = "CASE line_id % 50 WHEN 0 THEN ' ' || line_text WHEN 2 THEN NULL ELSE line_text END"
    next_run_df = lines.union(lines).withColumn("line_text", F.expr(modified_text_expr))
    assert_same_rows(
        feed.index_with_hashes(next_run_df, seen_df),
        feed.index_with_hashes(next_run_df, None),
    )
    marked_df = feed.index_with_hashes(
        next_run_df, seen_df.withColumn("fingerprint", F.lit("not parsed"))
    )
    assert marked_df.filter("fingerprint = 'not parsed'").count() == 0.95 * NUM_LINES
    assert marked_df.count() < 1.01 * NUM_LINES


def test_arrow_batch_size_is_bounded_for_large_responses(spark):
    def get_batch_bytes(bodies: pa.Array) -> pa.Array:
        return pa.repeat(bodies.nbytes, len(bodies))

    responses_df = configure(spark.newSession()).range(300, numPartitions=1)
    batch_bytes = F.arrow_udf(get_batch_bytes, "long")(
        F.expr("rpad(string(id), 100000, ' ')")
    )
    assert responses_df.select(F.max(batch_bytes)).first()[0] < 5_000_000


def test_arrow_udf_buffers_results_for_one_batch_slice_at_a_time(spark):
    class TrackedStr(str):
        alive = 0

        def __del__(self):
            type(self).alive -= 1

    def echo(text):
        TrackedStr.alive += 1
        return TrackedStr(text), TrackedStr.alive

    # The long lines are contiguous, so slicing by row count alone would not bound memory use.
    lines_df = spark.range(3000, numPartitions=1).selectExpr(
        "rpad(id, if(id < 300, 10000, 5)) text"
    )
    echoed_df = lines_df.withColumn(
        "r", make_arrow_udf(echo, "text string, alive int")("text")
    )
    results = echoed_df.selectExpr(
        "r.alive * length(text) AS held", "text = r.text AS same"
    ).collect()
    assert [row.same for row in results] == [True] * 3000
    assert max(row.held for row in results) < 300_000

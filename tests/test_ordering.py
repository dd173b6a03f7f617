"""Tests for windows and joins on skewed data, where one hot key holds a third of the rows."""

import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from quadlake.actions import create_small_df
from quadlake.operators import ordering
from quadlake.operators.changes import mark_changes
from quadlake.operators.joins import as_of_join, lookup_join
from quadlake.operators.ordering import SkewAwareWindow
from tests.helpers import assert_same_rows, get_physical_plan


def make_skewed_rows(count):
    """Generate skewed (key, time, tie, value) rows with many tied times and null values."""
    choice = random.Random(0).choice
    keys = [*["hot"] * 10, *["é'\\"] * 5, *"abcdefghijklmno"]
    return [
        (choice(keys), choice(range(20)), i, choice([None, None, 1, 5]))
        for i in range(count)
    ]


@pytest.mark.parametrize("session", ["spark", "strained"])
def test_window_functions_are_exact_with_and_without_hot_key_slicing(request, session):
    rows, expected = make_skewed_rows(600), []
    for key in {row[0] for row in rows}:
        key_rows = sorted(row for row in rows if row[0] == key)
        values = [row[3] for row in key_rows]
        results = zip(
            range(1, len(key_rows) + 1),
            [None, *values],
            [*values[1:], None],
            accumulate(values, lambda acc, value: acc if value is None else value),
            accumulate(row[2] for row in key_rows),
            accumulate((row[2] for row in key_rows), max),
        )
        expected += [
            (*row, len(key_rows), *result) for row, result in zip(key_rows, results)
        ]

    schema = "key string, time int, tie int, value int"
    df = create_small_df(request.getfixturevalue(session), rows, schema)
    annotated_df = SkewAwareWindow(df, ["key"], ["time", "tie"]).annotate(
        df,
        size=ordering.key_row_count(),
        place=ordering.position(),
        before=ordering.lag_value("value"),
        after=ordering.lead_value("value"),
        known=ordering.last_non_null("value"),
        total=ordering.running_total("tie"),
        record=ordering.running_maximum("tie"),
    )
    assert ("_slice" in get_physical_plan(annotated_df)) == (session == "strained")
    assert_same_rows(annotated_df, expected)


@pytest.mark.parametrize("kind", ["TIMESTAMP_NTZ", "TIMESTAMP"])
def test_hot_key_is_split_across_tasks_despite_identical_timestamps(spark, kind):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "64")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    time_expr = f"{kind} '2026-01-12 03:00:00.123456' AS at"
    df = session.range(600_000).selectExpr(
        "if(id % 3 = 0, -1, id DIV 5) AS key", time_expr, "id"
    )
    numbered_df = SkewAwareWindow(df, ["key"], ["at", "id"]).annotate(
        df, place=ordering.position()
    )
    by_task = (
        numbered_df.withColumn("task", F.spark_partition_id())
        .filter("key = -1")
        .groupBy("task")
    )
    stats_df = by_task.agg(
        F.count("*").alias("rows"), F.expr("every(place = id / 3 + 1) AS is_right")
    )
    assert all(task.rows < 25_000 and task.is_right for task in stats_df.collect())


def test_lookup_join_on_aggregated_table_splits_skewed_partition(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "64")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    df = session.range(30_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, -1, id) AS key", "id"
    )
    joined_df = lookup_join(df, df.groupBy("key").count(), "key")
    assert len(joined_df.collect()) == 30_000
    assert "skew=true" in get_physical_plan(joined_df)


def test_reverting_to_earlier_document_counts_as_change(spark):
    rows = [
        (key, step, digest)
        for key in ("known", "other")
        for step, digest in enumerate("AABA")
    ]
    incoming_df = create_small_df(
        spark, rows, "key string, step int, fingerprint string"
    )
    existing_df = create_small_df(
        spark, [("known", "A"), ("absent", "B")], "key string, fingerprint string"
    )
    changes_df = mark_changes(
        incoming_df, existing_df, SkewAwareWindow(incoming_df, ["key"], ["step"])
    )
    assert [row.change_kind for row in changes_df.orderBy("key", "step").collect()] == [
        *("unchanged", "unchanged", "changed", "changed"),
        *("new", "unchanged", "changed", "changed"),
    ]


def test_as_of_join_selects_latest_version_at_or_before_each_event(strained):
    versions = [row[:3] for row in make_skewed_rows(300)]
    events = [
        (key, time) for key in ("hot", "a", "unknown") for time in range(-1, 22)
    ] * 3
    joined_df = as_of_join(
        create_small_df(strained, events, "key string, at int"),
        create_small_df(strained, versions, "key string, time int, tie int"),
        ["key"],
        "at",
        ["time", "tie"],
    )
    expected = [
        (
            key,
            time,
            max(
                (v[1:] for v in versions if v[0] == key and v[1] <= time), default=None
            ),
        )
        for key, time in events
    ]
    assert_same_rows(joined_df, expected)

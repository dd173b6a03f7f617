"""Tests that typed documents follow the same rules as JSON documents. All data is synthetic."""

import json
import random
import re
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

from quadlake.actions import create_small_df
from quadlake.entities import PERSON, Entity
from quadlake.functions import documents
from quadlake.functions.variants import with_typed_column
from quadlake.jobs.typed import publish_typed, build_typed_view, read_typed_views
from quadlake.operators.policies import Policies
from quadlake.operators.views import service_views
from quadlake.storage.scratch import stage
from quadlake.storage.store import Store
from tests.helpers import assert_same_rows, get_physical_plan

TEST_ENTITY = Entity(
    name="thing",
    keys=("id",),
    document="doc",
    identity=("name", "v2.code"),
    sensitive=(
        "secret",
        "private.pin",
        "tags.pin",
        "by_year.2020.pin",
        "grid.pin",
        "ref.Name",
    ),
    full_view_needs=("name",),
)
DOCUMENT_SCHEMA = """
    name string, secret string, private struct<pin string>, v2 struct<code string, room string>,
    words array<string>, grid array<array<struct<x string, pin string>>>, `a.b` string,
    ref struct<name string, v2 struct<code string, room string>>,
    tags map<string, string>, by_year map<string, struct<pin string, x string>>"""
POLICIES = Policies(
    {
        "keys only": ["/name", "/v2/code"],
        "Deep/er": ["/words/x", "/grid/x", "/name/x", "/v2/absent"],
        "whole": ["/words", "/grid", "/private", "/secret", "/a.b", "/Name"],
        "references": ["/ref/v2"],
        "rooms": ["/ref/v2/room"],
        "maps": ["/tags/2020", "/tags/pin", "/by_year/2020/pin", "/by_year/pin"],
    }
)


def random_value(rng, data_type):
    if isinstance(data_type, StructType):
        return {
            f.name: random_value(rng, f.dataType)
            for f in data_type
            if rng.random() < 0.5
        }
    if isinstance(data_type, MapType):
        keys = rng.sample(["pin", "2020", "name"], rng.randrange(4))
        return {key: random_value(rng, data_type.valueType) for key in keys}
    if isinstance(data_type, ArrayType):
        items = [
            random_value(rng, data_type.elementType) for _ in range(rng.randrange(3))
        ]
        return [None if rng.random() < 0.2 else item for item in items]
    return rng.choice(["", "é", "leaf"])


@pytest.fixture(scope="module")
def texts(spark):
    rng = random.Random(0)
    schema = StructType.fromDDL(DOCUMENT_SCHEMA)
    rows = [
        (i, json.dumps(random_value(rng, schema)), datetime(2026, 1, 1))
        for i in range(600)
    ]
    return create_small_df(spark, rows, "id int, doc string, modified_at timestamp_ntz")


@pytest.fixture(scope="module")
def typed(texts):
    return stage(texts.withColumn("doc", F.from_json("doc", DOCUMENT_SCHEMA)))


def test_typed_views_match_json_views(spark, texts, typed):
    store = Store(spark)
    stale_df = typed.selectExpr("599 - id AS id", "doc", "modified_at - INTERVAL 1 DAY")
    publish_typed(store, typed.union(stale_df), TEST_ENTITY, POLICIES)
    redacted_df = texts.withColumn(
        "doc",
        documents.canonicalize_and_fingerprint("doc", "doc", TEST_ENTITY.sensitive).doc,
    )
    expected = service_views(redacted_df, TEST_ENTITY, POLICIES).collect()
    assert {row.service for row in expected} == {*POLICIES, "full"} - {"keys only"}
    for service, view in read_typed_views(store).items():
        json_rows = view.select("id", F.to_json("doc")).collect()
        actual = {doc_id: json.loads(text) for doc_id, text in json_rows}
        assert actual == {
            row.id: json.loads(row.doc) for row in expected if row.service == service
        }

    schemas = {
        service: dict(view.dtypes)["doc"]
        for service, view in read_typed_views(store).items()
    }
    assert schemas["rooms"] == "struct<ref:struct<v2:struct<room:string>>>"
    assert not re.search(
        "secret|private:struct<pin", schemas["full"] + schemas["whole"]
    )

    publish_typed(store, typed.filter("false"), TEST_ENTITY, Policies({}, version=9))
    assert (
        store.notes == {"services": ["full"], "policy_version": 9}
        and len(store.tables) == 2
    )


def test_typed_view_prunes_nested_fields_without_python_udfs_or_shuffle(typed):
    plan = get_physical_plan(
        build_typed_view(typed.select("doc"), TEST_ENTITY, ["/v2/room"])
    )
    assert "ReadSchema: struct<doc:struct<v2:struct<room:string>>>" in plan
    assert "Python" not in plan and "Exchange" not in plan


def test_rejects_variant_that_may_contain_a_sensitive_field(spark):
    variant_expr = "struct(parse_json('{}') AS personBasic) AS person_data"
    df = spark.range(1).selectExpr(
        "'P' AS person_id", variant_expr, "id AS modified_at"
    )
    with pytest.raises(ValueError, match="may hide"):
        publish_typed(Store(spark), df, PERSON, POLICIES)


def test_only_values_with_mismatched_types_become_null(spark):
    schema = StructType.fromDDL(
        "a array<struct<s string, n double, b boolean>>, o struct<s string>"
    )
    text = '{"a":[{"s":"x","n":1,"b":true},7,{"s":1,"n":"1","b":"true","S":"y"},[{}]],"o":[]}'
    typed_df = with_typed_column(
        create_small_df(spark, [[text]], "doc string"), "doc", schema
    ).select("doc.*")
    assert_same_rows(
        typed_df, [([("x", 1.0, True), None, (None, None, None), None], None)]
    )

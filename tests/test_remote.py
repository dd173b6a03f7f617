"""Tests for remote calls to fake services. All responses, including the SSN, are synthetic."""

import json
import time
from collections import Counter
from dataclasses import replace
from datetime import date

import pytest
from pyspark import TaskContext

from quadlake.actions import create_small_df
from quadlake.jobs import fetching
from quadlake.sources.remote import MAX_REPEATED_PAGES, Endpoint, Retry, fetch
from quadlake.storage.store import Load, Store
from tests.helpers import assert_same_rows, get_physical_plan, dump_parquet_contents
from tests.model.base import group_rows


def test_lookup_retry_delay_triples_after_each_failure(monkeypatch):
    delays = []
    monkeypatch.setattr(time, "sleep", delays.append)
    assert list(fetching.TERM_LOOKUPS.retry) == [1, 2, 3, 4, 5]
    assert delays == [10, 30, 90, 270]


def test_only_failed_requests_are_retried(spark, tmp_path):
    call_log = tmp_path / "calls"

    def send(request, attempt):
        with call_log.open("a") as log:
            log.write(request["name"] + "\n")
        responses = {
            "fine": (200, "[]"),
            "down": (503, "[]"),
            "cut": (200, '{"data":['),
        }
        if attempt == 3:
            responses["slow"] = 200, "{}"
        return responses[request["name"]]

    names = ("fine", "slow", "down", "cut", "silent")
    requests = create_small_df(spark, zip(names), "name string")
    endpoint = Endpoint(["name"], Retry(3), in_flight=2)
    for _ in range(2):
        stored_df = fetching.fetch_and_store(
            Store(spark, f"{tmp_path}/landed"), requests, endpoint, send
        )
        assert_same_rows(
            stored_df.drop("received_at", "elapsed_ms", "retried"),
            [
                ("fine", "ok", 1, 200, None, "[]"),
                ("slow", "ok", 3, 200, None, "{}"),
                ("down", "failed", 3, 503, "bad_status", None),
                ("cut", "failed", 3, 200, "bad_body", None),
                ("silent", "failed", 3, None, "KeyError", None),
            ],
        )
    assert Counter(call_log.read_text().split()) == dict(zip(names, (1, 3, 6, 6, 6)))


def test_interrupted_fetch_resumes_with_only_pending_requests(
    spark, tmp_path, monkeypatch
):
    call_log = tmp_path / "calls"
    original_publish = Load.publish

    def send(request, attempt):
        with call_log.open("a") as log:
            log.write(f"{request['id']}\n")
        return 200, "[]"

    def publish_then_fail(load):
        original_publish(load)
        raise OSError("The application is gone")

    endpoint = Endpoint(["id"], Retry(1), in_flight=2, wave=20)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Load, "publish", publish_then_fail)
        fetching.fetch_and_store(
            Store(spark, f"{tmp_path}/landed"), spark.range(50), endpoint, send
        )
    assert 0 < len(call_log.read_text().split()) < 30
    stored_df = fetching.fetch_and_store(
        Store(spark, f"{tmp_path}/landed"), spark.range(50), endpoint, send
    )
    assert sorted(map(int, call_log.read_text().split())) == list(range(50))
    assert stored_df.count() == 50


PAGED_ENDPOINT = Endpoint(
    ["source", "page_id"], Retry(1), in_flight=2, row_keys=["ids"]
)


def test_pagination_stops_at_last_page_or_on_failure(spark):
    def send(request, attempt):
        final_responses = {
            "empty": (200, '{"ids":[]}'),
            "missing": (404, ""),
            "down": (503, ""),
        }
        if request["source"] == "unpaged":
            return 200, '{"ids":[1]}', None
        if request["page_id"] <= 3:
            return 200, json.dumps({"ids": [request["page_id"]]})
        return final_responses[request["source"]]

    sources = create_small_df(
        spark, zip(["empty", "missing", "down", "unpaged"]), "source string"
    )
    expected = [
        (name, page, "ok")
        for name in ("empty", "missing", "down")
        for page in (1, 2, 3)
    ]
    assert_same_rows(
        fetch(sources, PAGED_ENDPOINT, send).select("source", "page_id", "outcome"),
        [*expected, ("down", 4, "failed"), ("unpaged", 1, "ok")],
    )


def fetch_all_pages(send):
    """Return (error, body) for each page of a single paginated request."""
    return [
        (result[3], result[-1])
        for _, result in PAGED_ENDPOINT.calls(send, {"source": "any"})
    ]


def test_pagination_continues_past_blank_and_duplicate_pages():
    pages = [
        '{"ids":["a"]}',
        '{"ids":[null,""]}',
        '{"ids":["a"]}',
        '{"note":1}',
        '{"ids":["b"]}',
    ]
    responses = [*((200, page) for page in pages), (200, "[]")]
    actual = fetch_all_pages(lambda request, _: responses[request["page_id"] - 1])
    assert actual == [(None, page) for page in pages]


def test_cursor_pagination_continues_past_empty_and_failed_pages():
    responses = {
        None: (200, '{"ids":[]}', "x"),
        "x": (503, "", 0),
        0: (200, '{"ids":[1]}', None),
    }
    actual = fetch_all_pages(lambda request, _: responses[request["cursor"]])
    assert actual == [(None, '{"ids":[]}'), ("bad_status", None), (None, '{"ids":[1]}')]
    responses["x"] = 404, ""
    assert (
        fetch_all_pages(lambda request, _: responses[request["cursor"]]) == actual[:2]
    )


@pytest.mark.parametrize("reply", [(200, '{"ids":[1]}'), (200, '{"ids":[1]}', "same")])
def test_infinite_pagination_fails_after_max_repeated_pages(reply):
    *pages, last = fetch_all_pages(lambda request, _: reply)
    assert len(pages) == MAX_REPEATED_PAGES and last == ("endless", None)


@pytest.mark.parametrize("session", ["spark", "strained"])
def test_partition_sizes_differ_by_at_most_one_request(request, session):
    requests = request.getfixturevalue(session).range(43, numPartitions=7)
    results = fetch(
        requests, Endpoint(["id"], Retry(1), in_flight=5), lambda *_: (200, "[]")
    )
    partition_ids = results.selectExpr("spark_partition_id() AS lane").collect()
    assert sorted(Counter(partition_ids).values()) == [8, 8, 9, 9, 9]


def test_slow_request_does_not_block_other_requests(spark, tmp_path):
    def send(request, attempt):
        start = time.monotonic()
        timeout = 20 if request["id"] == 0 else 0
        while len([*tmp_path.iterdir()]) < 29 and time.monotonic() < start + timeout:
            time.sleep(0.01)
        time.sleep(0.01)
        (tmp_path / str(request["id"])).touch()
        return 200, json.dumps([start, time.monotonic()])

    endpoint = Endpoint(["id"], Retry(1), in_flight=3, senders=8)
    results = sorted(fetch(spark.range(30), endpoint, send).collect())
    spans = [json.loads(row.body) for row in results]
    assert len(spans) == 30 and all(start < spans[0][1] for start, _ in spans)
    assert max(sum(start <= ts < end for start, end in spans) for ts, _ in spans) == 3


def test_legacy_person_array_response_is_parsed_and_redacted():
    response = (
        '[{"personid":"U1","personBasic":{"ssn":"000-00-0000"}},{"personid":""},7]'
    )
    assert fetching.redacted_array(response) == [
        ("U1", '{"personBasic":{},"personid":"U1"}')
    ]
    assert fetching.redacted_array(response[:-1]) is None


def test_concurrency_limit_is_enforced_per_source(spark):
    def send(request, attempt):
        start = time.monotonic()
        time.sleep(0.03)
        return 200, json.dumps([start, time.monotonic()])

    requests = spark.range(120, numPartitions=8).selectExpr(
        "id % 3 = 0 AS source", "id"
    )
    endpoint = Endpoint(["source", "id"], Retry(1), in_flight=2, per="source")
    results = fetch(requests, endpoint, send).collect()
    assert len(results) == 120
    for source_rows in group_rows(results, "source").values():
        spans = [json.loads(row.body) for row in source_rows]
        assert (
            max(sum(start <= ts < end for start, end in spans) for ts, _ in spans) <= 2
        )


def test_person_responses_are_redacted_before_being_stored(spark, tmp_path):
    record = (
        '{"type":"record","data":{"personid":"U1","personBasic":{"ssn":"000-00-0000"}}}'
    )

    def send(request, attempt):
        return 200, (
            f'{record}\r\n\n{{"type":"end"}}'
            if request["batch_no"] == 1
            else record[:-1]
        )

    batches = [(date(2026, 1, 1), "ids", batch_no) for batch_no in (1, 2)]
    requests = create_small_df(
        spark, batches, "run_date date, route string, batch_no bigint"
    )
    endpoint = replace(fetching.PERSON_DOCUMENTS, retry=Retry(2))
    stored_df = fetching.fetch_and_store(
        Store(spark, str(tmp_path)), requests, endpoint, send
    )
    assert_same_rows(
        stored_df.select("batch_no", "outcome", "records"),
        [
            (1, "ok", [("U1", '{"personBasic":{},"personid":"U1"}')]),
            (2, "failed", None),
        ],
    )
    assert "000-00-0000" not in dump_parquet_contents(tmp_path)


def test_fast_service_gets_larger_waves_and_one_task_per_sender(spark):
    def send(request, attempt):
        return 200, f"[{TaskContext.get().partitionId()}]"

    endpoint = Endpoint(
        ["id"], Retry(1), in_flight=5, wave=2, senders=8, wave_seconds=3600
    )
    waves = fetching.fetch_in_waves(Store(spark), spark.range(100), endpoint, send)
    rows_by_wave = [sorted(wave.select("id", "body").collect()) for wave in waves]
    assert [row.id for wave in rows_by_wave for row in wave] == list(range(100))
    assert list(map(len, rows_by_wave)) == [2, 32, 66]
    assert [len({row.body for row in wave}) for wave in rows_by_wave] == [1, 5, 5]


@pytest.mark.parametrize(
    "size, seconds, after", [(40, 900, 40), (40, 30, 80), (6000, 120, 3000)]
)
def test_wave_size_adapts_to_service_throughput(size, seconds, after):
    assert fetching.next_wave_size(fetching.PERSON_DOCUMENTS, size, seconds) == after


def test_append_only_results_are_read_without_a_join(spark):
    store = Store(spark)
    endpoint = Endpoint(["id"], Retry(1), in_flight=2, wave=4)
    for ids in (spark.range(6), spark.range(6, 9)):
        stored_df = fetching.fetch_and_store(
            store, ids, endpoint, lambda *_: (200, "[]")
        )
    assert "Join" not in get_physical_plan(stored_df)
    assert_same_rows(stored_df.select("id"), zip(range(9)))

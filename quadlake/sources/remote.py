"""Call remote services from Spark tasks, with retries and a concurrency limit.

The caller supplies ``send(request, attempt)``, which takes a request row as a dict and returns
``(http_status, body)``. Exceptions are treated as timeouts. Spark reruns tasks after executor loss,
so requests must be idempotent. Disable speculative execution to enforce the limit strictly.

For paginated endpoints, ``send`` may return a third value: the next page's cursor, or None on the
last page. The cursor is passed back as ``cursor`` in the next request.
"""

import math
import time
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import FIRST_COMPLETED, ThreadPoolExecutor, as_completed, wait
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import accumulate, batched, count
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from quadlake.actions import collect_bounded
from quadlake.functions.arrow import to_arrow
from quadlake.functions.json_values import (
    CONTAINERS,
    fingerprint,
    members,
    parse,
    try_parse,
)
from quadlake.operators.ordering import SkewAwareWindow, position

SendFunction = Callable[[dict[str, Any], int], tuple]

# A result describes the final attempt; ``retried`` holds the same fields for earlier attempts.
_ATTEMPT_SCHEMA = "attempts int, http_status int, error string, received_at timestamp_ntz, elapsed_ms int"
RESULT_SCHEMA = (
    f"outcome string, {_ATTEMPT_SCHEMA}, retried array<struct<{_ATTEMPT_SCHEMA}>>"
)

PAGE_ID = "page_id"
_HTTP_NOT_FOUND = 404
# Fail after this many consecutive duplicate pages: the service must be ignoring pagination.
MAX_REPEATED_PAGES = 20

# Responses can be large, so tasks emit them in small batches.
RESPONSES_PER_BATCH = 64


@dataclass(frozen=True)
class Retry:
    """Retry settings: maximum attempts, initial delay in seconds and backoff multiplier."""

    attempts: int
    delay: float = 0
    backoff: float = 1

    def __post_init__(self):
        if self.attempts < 1:
            raise ValueError("At least one attempt is needed")

    def __iter__(self) -> Iterator[int]:
        for attempt in range(1, self.attempts + 1):
            if attempt > 1:
                time.sleep(self.delay * self.backoff ** (attempt - 2))
            yield attempt


def json_body(body: str) -> str | None:
    """Return the body unchanged if it is a JSON object or array, otherwise None."""
    return body if type(try_parse(body)) in CONTAINERS else None


@dataclass(frozen=True)
class Endpoint:
    """Configuration for calling a remote service.

    Attributes:
        identity: the key columns that identify a request.
        retry: the retry policy for failed attempts.
        in_flight: the maximum number of concurrent requests.
        per: if set, the concurrency limit applies separately to each value of this column.
        accept: maps a 2xx body to the payload to store, or None if the response is unusable.
        kept: the column name and type of the payload returned by ``accept``.
        wave: the initial batch size: how many requests are sent before results are published.
        row_keys: for paginated services, the JSON keys of the arrays that hold a page's rows.
        senders: the maximum threads per task. They share a queue so that a slow request does not
            block the others. If greater than one, ``send`` must be thread-safe.
        wave_seconds: batches grow until they take about this long; 0 keeps the size fixed.
    """

    identity: Sequence[str]
    retry: Retry
    in_flight: int
    per: str | None = None
    accept: Callable[[str], Any] = json_body
    kept: str = "body string"
    wave: int = 10_000
    row_keys: Sequence[str] = ()
    senders: int = 1
    wave_seconds: float = 60

    @property
    def lanes(self) -> int:
        """The number of parallel tasks that share one concurrency limit."""
        return math.ceil(self.in_flight / self.senders)

    def _try(self, send: SendFunction, request: dict[str, Any], attempt: int) -> tuple:
        """Make one attempt and return (http_status, error, payload), plus the cursor if any."""
        try:
            status, body, *cursor = send(request, attempt)
        except Exception as exc:
            # Omit the exception message, which may contain unredacted response data.
            return None, type(exc).__name__, None
        if status is None or not 200 <= status <= 299:
            return status, "timeout" if status is None else "bad_status", None, *cursor
        payload = None if body is None else self.accept(body)
        return status, "bad_body" if payload is None else None, payload, *cursor

    def call(self, send: SendFunction, request: dict[str, Any]) -> tuple[tuple, list]:
        """Send with retries; return the `RESULT_SCHEMA` row with payload, and any cursor in a list."""
        attempts = []
        for attempt in self.retry:
            start = time.monotonic()
            status, error, payload, *cursor = self._try(send, request, attempt)
            elapsed_ms = round(1000 * (time.monotonic() - start))
            received_at = datetime.now(UTC).replace(tzinfo=None)
            attempts.append((attempt, status, error, received_at, elapsed_ms))
            if error is None:
                break
        return ("failed" if error else "ok", *attempts.pop(), attempts, payload), cursor

    def _row_arrays(self, body: str) -> list[list]:
        """Return a page's row arrays. An empty JSON body is treated as a page with no rows."""
        if not (content := parse(body)):
            return [[]]
        entries = members(content)
        return [
            item
            for _, key, item in entries
            if key in self.row_keys and isinstance(item, list)
        ]

    def _pages(
        self, send: SendFunction, request: dict[str, Any]
    ) -> Iterator[tuple[dict, tuple]]:
        """Yield (page request, result) pairs, starting at the request's ``first_page`` (default 1).

        Cursor pagination ends when the service returns a None cursor. Page-number pagination ends
        before the first page that returns 404 or only empty row arrays, or after a failed page. Row
        contents never mark the end, so a blank or duplicate page midway causes no data loss.
        """
        first_page = request.get("first_page", 1)
        seen_digests = set()
        repeat_count = 0
        for page_number in count(first_page):
            page_request = {"cursor": None} | request | {PAGE_ID: page_number}
            result, cursor = self.call(send, page_request)
            _, attempts, status, _, *metadata, body = result
            if cursor:
                request = request | {"cursor": cursor[0]}
                page_key = cursor
                is_last = cursor == [None]
            else:
                page_key = self._row_arrays(body) if body else []
                is_beyond_end = (
                    status == _HTTP_NOT_FOUND or bool(page_key) and not any(page_key)
                )
                if (
                    is_beyond_end
                    and page_number > first_page
                    and page_request["cursor"] is None
                ):
                    return
                is_last = is_beyond_end or not body
            digest = fingerprint(page_key)
            repeat_count = repeat_count + 1 if digest in seen_digests else 0
            if repeat_count == MAX_REPEATED_PAGES:
                result = ("failed", attempts, status, "endless", *metadata, None)
                is_last = True
            yield page_request, result
            if is_last:
                return
            seen_digests.add(digest)

    def calls(
        self, send: SendFunction, request: dict[str, Any]
    ) -> Iterator[tuple[dict, tuple]]:
        """Yield one (request, result) pair, or one per page if a paginated request has no page ID."""
        if PAGE_ID in request or PAGE_ID not in self.identity:
            yield request, self.call(send, request)[0]
        else:
            yield from self._pages(send, request)

    def named_by(self, requests: DataFrame) -> list[str]:
        """Return the request key columns, omitting the page ID if ``requests`` does not have it."""
        return [
            name
            for name in self.identity
            if name != PAGE_ID or name in requests.columns
        ]


def _global_row_index(df: DataFrame) -> Column:
    """Index a materialized DataFrame's rows using its partition sizes, without shuffling them."""
    partition_ids_df = df.select(F.spark_partition_id().alias("number"))
    sizes = dict(
        collect_bounded(partition_ids_df.groupBy("number").count(), "partitions")
    )
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=0
    )
    offset_sql = f"get(array({', '.join(map(str, offsets))}), spark_partition_id())"
    # The low 33 bits of this ID are the row index within the partition.
    return F.expr(
        f"coalesce({offset_sql}, 0) + monotonically_increasing_id() % {2**33}"
    )


def _partition_round_robin(requests: DataFrame, endpoint: Endpoint) -> DataFrame:
    """Partition requests round-robin per concurrency limit, so counts differ by at most one."""
    tasks_per_bucket, num_buckets = endpoint.lanes, 1
    if endpoint.per is None:
        indexed_df = requests.withColumns(
            {"_block": F.lit(0), "_place": _global_row_index(requests)}
        )
    else:
        num_buckets = (
            requests.sparkSession.sparkContext.defaultParallelism // tasks_per_bucket
            + 1
        )
        bucketed_df = requests.withColumn(
            "_block", F.pmod(F.hash(endpoint.per), F.lit(num_buckets))
        )
        order_cols = dict.fromkeys([endpoint.per, *endpoint.named_by(requests)])
        indexed_df = SkewAwareWindow(bucketed_df, ["_block"], order_cols).annotate(
            bucketed_df, _place=position()
        )
    partition_id = F.expr(
        f"int(_block * {tasks_per_bucket} + _place % {tasks_per_bucket})"
    )
    return indexed_df.repartitionById(
        num_buckets * tasks_per_bucket, partition_id
    ).drop("_block", "_place")


def _run_concurrently(
    calls: Iterable[Iterator], max_workers: int
) -> Iterator[Iterable]:
    """Run up to ``max_workers`` calls concurrently, starting the next as soon as one completes."""
    if max_workers == 1:
        yield from calls
        return
    with ThreadPoolExecutor(max_workers) as pool:
        pending = set()
        for call in calls:
            pending.add(pool.submit(list, call))
            if len(pending) > max_workers:
                done, pending = wait(pending, return_when=FIRST_COMPLETED)
                yield from (future.result() for future in done)
        yield from (future.result() for future in as_completed(pending))


def fetch(requests: DataFrame, endpoint: Endpoint, send: SendFunction) -> DataFrame:
    """Return a result or error row for each materialized request or page.

    Every evaluation of the result sends the requests, so write it only once.
    """
    key_cols = list(endpoint.identity)
    response_schema = StructType.fromDDL(f"{RESULT_SCHEMA}, {endpoint.kept}")
    paged_df = requests.withColumn(PAGE_ID, F.lit(1).cast("long"))
    schema = StructType([*paged_df.select(*key_cols).schema, *response_schema])
    arrow_type = to_arrow_type(schema)

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        calls = (
            endpoint.calls(send, row) for batch in batches for row in batch.to_pylist()
        )
        results = (
            (*(request[name] for name in key_cols), *result)
            for call in _run_concurrently(calls, endpoint.in_flight // endpoint.lanes)
            for request, result in call
        )
        for result_batch in batched(results, RESPONSES_PER_BATCH):
            yield pa.RecordBatch.from_struct_array(
                to_arrow(list(result_batch), arrow_type)
            )

    return _partition_round_robin(requests, endpoint).mapInArrow(
        fetch_partition, schema
    )

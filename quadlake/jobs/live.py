"""Nightly run against the live services: fetch each job's inputs, then load them."""

from collections.abc import Mapping, Sequence
from copy import copy
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadlake.actions import collect_bounded, create_small_df
from quadlake.jobs.course import CourseJob
from quadlake.jobs.daily import DailyJob
from quadlake.jobs.fetching import (
    ENDPOINTS,
    PERSON_DOCUMENTS,
    TERM_LOOKUPS,
    fetch_and_store,
)
from quadlake.jobs.nightly import run_nightly
from quadlake.jobs.person import PersonJob
from quadlake.operators import lookups, payloads
from quadlake.operators.ordering import latest_per_key
from quadlake.operators.population import RUN_PERSON_KEY
from quadlake.sources.remote import Endpoint, SendFunction
from quadlake.sources.tables import SCHEMAS, Inputs, filter_by_run_dates
from quadlake.storage.scratch import scratch_scope
from quadlake.storage.store import Store

# A line ID packs the run date, batch and line position into one number, within these limits.
# Reading a response that exceeds them fails, so IDs never collide.
BATCHES_PER_DAY = 2**26
LINES_PER_BATCH = 2**20

_LEDGER_SCHEMA = (
    "run_date date, person_id string, route string, batch_no bigint, records bigint,"
    " stored bigint, person_data string"
)


def _to_responses(results: DataFrame, endpoint: Endpoint) -> DataFrame:
    """Explode each result into one row per attempt. Only the last attempt can have a body."""
    last_attempt = "struct(attempts, http_status, error, received_at, elapsed_ms)"
    all_attempts = f"inline(array_append(retried, {last_attempt}))"
    attempts = results.selectExpr(*endpoint.identity, "body", all_attempts)
    response_id = f"xxhash64({', '.join(endpoint.identity)}, attempts) AS response_id"
    responses = attempts.selectExpr("*", response_id, "attempts AS attempt")
    return responses.withColumn("body", F.expr("if(error IS NULL, body, NULL)"))


def _to_lines(results: DataFrame) -> DataFrame:
    """Convert the redacted records to NDJSON lines.

    A failed batch becomes a single line containing its error, which is parsed as malformed.
    """
    lines = """transform(records.person_data, data -> '{"type":"record","data":' || data || '}')"""
    global_batch_id = f"unix_date(run_date) * {BATCHES_PER_DAY}L + batch_id"
    line_id = f"""if(batch_id < {BATCHES_PER_DAY} AND place < {LINES_PER_BATCH},
                     ({global_batch_id}) * {LINES_PER_BATCH} + place,
                     raise_error('A run has too many batches or a reply too many lines'))"""
    return results.selectExpr(
        "run_date",
        "received_at",
        "2 * batch_no + if(route = 'terms', 1, 0) AS batch_id",
        f"posexplode(coalesce({lines}, array(error))) AS (place, line_text)",
    ).selectExpr("*", f"{line_id} AS line_id")


class LiveInputs(Inputs):
    """Inputs whose responses are fetched from live services and stored in ``<lake>/landing``.

    ``folder`` only needs to contain the ID sources, the policies and the initial history tables.
    ``services`` maps each table in ``endpoints`` to a ``send`` function. Tables omitted from
    ``endpoints`` are read from ``folder`` instead of being fetched.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        lake: str,
        services: Mapping[str, SendFunction],
        endpoints: Mapping[str, Endpoint] = ENDPOINTS,
    ):
        super().__init__(spark, folder)
        self.lake = lake
        self.services = services
        self.endpoints = endpoints

    def limited_to(self, **in_flight: int | None) -> "LiveInputs":
        """Return a copy with the concurrent request limits of the named tables overridden."""
        limited = copy(self)
        limited.endpoints = {
            name: replace(endpoint, in_flight=in_flight.get(name) or endpoint.in_flight)
            for name, endpoint in self.endpoints.items()
        }
        return limited

    def landing(self, name: str) -> Store:
        """Return the landing store that holds the ``results`` of one table's requests."""
        return Store(self.spark, f"{self.lake}/landing/{name}")

    def _table(self, name: str) -> DataFrame:
        if name not in self.endpoints:
            return super()._table(name)
        landing = self.landing(name)
        empty_df = create_small_df(self.spark, [], SCHEMAS[name])
        if "results" not in landing:
            return empty_df
        if name == "person_lines":
            return _to_lines(landing.read("results")).select(*empty_df.columns)
        return _to_responses(landing.read("results"), self.endpoints[name]).select(
            *empty_df.columns
        )

    def complete_requests(self, name: str, requests: DataFrame) -> DataFrame:
        """Return the requests to send. Without a ``page_id``, all pages are fetched sequentially.

        Override this for a list that can be fetched in parallel: return one row per ``page_id``, or
        one per starting ``cursor`` with its page number in ``first_page``.
        """
        return requests

    def _ask(self, name: str, requests: DataFrame, afresh: bool = False) -> None:
        if name not in self.endpoints:
            return
        with scratch_scope():
            prepared = self.complete_requests(name, requests)
            fetch_and_store(
                self.landing(name),
                prepared,
                self.endpoints[name],
                self.services[name],
                afresh,
            )

    def _begun_dates(self, job: PersonJob, run_dates: list[date]) -> set[date]:
        """Return the run dates that already have person responses.

        These runs must resume with the same batch sizes for the stored responses to match.
        """
        landing = self.landing("person_lines")
        started_dates = set()
        if "results" in landing:
            dates_df = (
                filter_by_run_dates(landing.read("results"), run_dates)
                .select("run_date")
                .distinct()
            )
            started_dates = {
                row.run_date for row in collect_bounded(dates_df, "run dates")
            }
        sizes = [job.id_batch_size, job.term_batch_rows]
        previous_sizes = landing.notes.get("batch_sizes")
        if sizes != previous_sizes:
            if started_dates and previous_sizes:
                raise ValueError(
                    f"The run of {min(started_dates)} must go on with batch sizes {previous_sizes}"
                )
            landing.begin().publish(batch_sizes=sizes)
        return started_dates

    def _ask_for_persons(self, job: PersonJob, run_dates: list[date]) -> None:
        # Batches are derived from the lookups, so lookups are frozen once documents are fetched.
        new_dates = sorted(set(run_dates) - self._begun_dates(job, run_dates))
        date_literals = ", ".join(f"DATE '{day}'" for day in new_dates)
        run_date_expr = (
            f"explode(cast(array({date_literals}) AS array<date>)) AS run_date"
        )
        self._ask(
            "id_responses",
            self.read("id_sources").selectExpr("*", run_date_expr),
            afresh=True,
        )
        healthy_dates, people = job.gate(run_dates)
        self._ask(
            "lookup_responses",
            lookups.expected_lookups(filter_by_run_dates(people, new_dates)),
        )
        self._ask("person_lines", job.plan(run_dates, healthy_dates, people).requests)

    def fetch_for(
        self, run_dates: Sequence[date], job: DailyJob, last: date = date.max
    ) -> None:
        """Fetch and store the inputs for the unfinished runs of ``job`` up to ``last``.

        After a restart, only the calendar and the ID lists are refetched in full, since their
        responses can block a run. A person job retains its staged requests for its next run, so
        wrap the fetch and the run in one `scratch_scope` to release them.
        """
        pending_dates = sorted(
            {day for day in run_dates if day <= last} - set(job.finished_dates)
        )
        if not pending_dates:
            return
        if isinstance(job, PersonJob):
            self._ask_for_persons(job, pending_dates)
        elif isinstance(job, CourseJob):
            self._ask(job.responses, job.active_terms(pending_dates))
        else:
            dates_df = create_small_df(self.spark, zip(pending_dates), "run_date date")
            self._ask(job.responses, dates_df, afresh=True)


def run_live(inputs: LiveInputs, run_dates: Sequence[date], **options) -> DataFrame:
    """Fetch and load terms, courses and persons, usually for today only, and return the run log."""
    first = min(run_dates, default=date.min)
    last = max(run_dates, default=date.min)
    fetch = partial(inputs.fetch_for, run_dates)
    return run_nightly(inputs, inputs.lake, first, last, fetch, **options)


def run_live_persons(
    inputs: LiveInputs,
    run_dates: Sequence[date],
    lookups_in_flight: int = TERM_LOOKUPS.in_flight,
    persons_in_flight: int = PERSON_DOCUMENTS.in_flight,
    id_batch_size: int = payloads.ID_BATCH_SIZE,
    term_batch_rows: int = payloads.TERM_BATCH_ROWS,
) -> DataFrame:
    """Fetch and load only persons, and return that job's run log with its failed request counts.

    Call it again to resume an interrupted run: only requests without a stored response are sent,
    and no response is loaded twice. Batch sizes must match those of the interrupted run.
    """
    inputs = inputs.limited_to(
        lookup_responses=lookups_in_flight, person_lines=persons_in_flight
    )
    job = PersonJob(inputs, inputs.lake, id_batch_size, term_batch_rows)
    with scratch_scope():
        inputs.fetch_for(run_dates, job)
        return job.run(run_dates)


def build_person_ledger(inputs: LiveInputs) -> DataFrame:
    """Reconcile every ID of every loaded run across the stored requests, responses and history.

    Each row has the request that included the ID, the number of ``records`` received, the number
    ``stored`` as versions, and the last record received, if any.
    """
    store = Store(inputs.spark, f"{inputs.lake}/{PersonJob.name}")
    empty_df = create_small_df(inputs.spark, [], _LEDGER_SCHEMA)
    if "requests" not in store:
        return empty_df
    request_key = PERSON_DOCUMENTS.identity
    responses = inputs.landing("person_lines").read("results")
    requested = store.read("requests").selectExpr(
        *request_key, "explode(person_ids) AS person_id"
    )
    exploded = responses.selectExpr(
        *request_key, "posexplode(records) AS (place, record)"
    )
    records = exploded.select(*request_key, "place", "record.*")
    received = latest_per_key(records, requested.columns, ["place"], count_as="records")
    stored_counts = (
        store.read("history").groupBy(*RUN_PERSON_KEY).agg(F.expr("count(*) AS stored"))
    )
    # Join the documents last, on their grouping key, so they are shuffled only once.
    ledger = requested.join(stored_counts, RUN_PERSON_KEY, "left").join(
        received, requested.columns, "left"
    )
    return ledger.fillna(0, ["records", "stored"]).select(*empty_df.columns)

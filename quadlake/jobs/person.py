"""The daily person job and its legacy variant."""

from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadlake.actions import create_small_df, run_concurrently, union_all
from quadlake.entities import PERSON
from quadlake.jobs.daily import DailyJob
from quadlake.jobs.ingest import index_feed
from quadlake.jobs.layers import Layers, versions_from_changes
from quadlake.operators import feed, payloads, population
from quadlake.operators.lookups import (
    aggregate_lookups_with_entries,
    find_ids_to_refetch,
)
from quadlake.operators.population import RUN_PERSON_KEY
from quadlake.sources.tables import Inputs, filter_by_run_dates
from quadlake.storage.scratch import stage
from quadlake.storage.store import Load


@dataclass(frozen=True)
class RequestPlan:
    """The staged ``bundles`` and ``requests`` for the healthy runs among ``run_dates``."""

    run_dates: list[date]
    healthy_dates: list[date]
    bundles: DataFrame
    requests: DataFrame

    def fits(self, run_dates: list[date]) -> bool:
        """Return whether the plan covers all of ``run_dates`` and has no rows for other dates."""
        return set(self.healthy_dates) <= set(run_dates) <= set(self.run_dates)


@dataclass(frozen=True)
class IngestBatch:
    """The requests and responses of a set of person runs, before anything is stored.

    Attributes:
        run_dates: all run dates in the batch.
        healthy_dates: the dates that passed the health check; the tables below cover only these.
        bundles: the population with its lookup results.
        lines: the response lines as landed.
        index: one row per distinct line. Records that cannot be stored have the kind
            'failed_batch' or, if the person was not requested, 'unasked'.
        requests: the request batches, if they were built in advance.
    """

    run_dates: list[date]
    healthy_dates: list[date]
    bundles: DataFrame
    lines: DataFrame
    index: DataFrame
    requests: DataFrame | None = None

    def compare_with(self, existing: DataFrame) -> DataFrame:
        return feed.compare_records(self.index, self.index, existing)

    def queue(self) -> DataFrame:
        """Return the IDs to refetch because their lookup failed or no document was received."""
        records = self.index.filter("kind = 'record'")
        return find_ids_to_refetch(self.bundles, records).drop("recovered_on")

    def summarize(self, stored: DataFrame) -> DataFrame:
        """Return each run's status, population size, errors by stage and records by outcome."""
        abort_markers = [
            (day, None if day in self.healthy_dates else "abort")
            for day in self.run_dates
        ]
        events = union_all(
            [
                create_small_df(
                    stored.sparkSession, abort_markers, "run_date date, kind string"
                ),
                self.bundles.selectExpr(
                    "run_date", "'person' AS kind", "failed_lookups"
                ),
                self.index.select("run_date", "kind", "batch_id"),
                stored.selectExpr("run_date", "'stored' AS kind"),
            ]
        )
        batch_counts = events.groupBy("run_date", "batch_id").agg(
            F.expr("sum(failed_lookups) AS failed_lookups"),
            *(
                F.expr(f"count_if(kind = '{kind}') AS {kind}")
                for kind in (
                    "abort",
                    "person",
                    "malformed",
                    "record",
                    "unasked",
                    "stored",
                )
            ),
        )
        status = """CASE WHEN sum(abort) > 0 THEN 'aborted'
                         WHEN sum(failed_lookups) > 0 OR sum(malformed) > 0 THEN 'partial_success'
                         ELSE 'success' END"""
        return batch_counts.groupBy("run_date").agg(
            F.expr(f"{status} AS status"),
            F.expr("sum(person) AS population"),
            F.expr("coalesce(sum(failed_lookups), 0) AS lookup_errors"),
            F.expr("count(batch_id) AS batches"),
            F.expr("count_if(malformed > 0) AS batch_errors"),
            F.expr("sum(record + unasked) AS received"),
            F.expr("sum(stored) AS inserted"),
            F.expr("sum(record - stored) AS unchanged"),
            F.expr("sum(unasked) AS unasked"),
        )


class PersonJob(DailyJob):
    """Builds the population, writes its requests and stores the redacted documents that changed.

    A run in which any ID source failed or was empty is logged as aborted and changes nothing.
    Besides the three layers, the job stores the ``requests``, a ``quarantine`` of rejected lines,
    each run's ``queue`` of IDs to refetch, and the ``seen_lines`` the next load need not parse.
    """

    name = "person"
    responses = "id_responses"
    allows_empty_sources = False
    keeps_key_case = False

    def __init__(
        self,
        inputs: Inputs,
        lake: str | None = None,
        id_batch_size: int = payloads.ID_BATCH_SIZE,
        term_batch_rows: int = payloads.TERM_BATCH_ROWS,
    ):
        super().__init__(inputs, lake)
        self.id_batch_size = id_batch_size
        self.term_batch_rows = term_batch_rows
        self._plan: RequestPlan | None = None

    @cached_property
    def layers(self) -> Layers:
        return Layers.set_up(self.store, PERSON, self.inputs, self.lake)

    def _sources(self) -> DataFrame:
        return self.inputs.read("id_sources")

    def _population(self, pages: DataFrame) -> DataFrame:
        return population.classify(pages)

    def _asked(self, bundles: DataFrame) -> DataFrame:
        return bundles

    def _lines(self, run_dates: list[date]) -> DataFrame:
        return self.inputs.read_to_parse("person_lines", run_dates)

    def requests(self, bundles: DataFrame) -> DataFrame:
        """Build the person API request batches for the staged ``bundles``."""
        return payloads.build_request_batches(
            bundles, self.id_batch_size, self.term_batch_rows
        )

    def gate(self, run_dates: list[date]) -> tuple[list[date], DataFrame]:
        """Check the ID sources and return the healthy run dates and their classified population."""
        sources = self._sources()
        pages = stage(
            population.parse_id_pages(
                sources, self.inputs.read(self.responses, run_dates)
            )
        )
        healthy_dates = population.healthy_dates(
            sources, pages, self.allows_empty_sources
        )
        return healthy_dates, self._population(
            filter_by_run_dates(pages, healthy_dates)
        )

    def gate_last(self, run_dates: list[date]) -> tuple[list[date], DataFrame]:
        """Like `gate`, but return only the latest healthy run. Earlier runs are not read."""
        for day in sorted(run_dates, reverse=True):
            healthy_dates, people = self.gate([day])
            if healthy_dates:
                return healthy_dates, people
        return self.gate([])

    def bundles(self, healthy_dates: list[date], people: DataFrame) -> DataFrame:
        """Stage the population returned by `gate`, enriched with its lookup entries."""
        responses = self.inputs.read_to_parse("lookup_responses", healthy_dates)
        return stage(
            aggregate_lookups_with_entries(people, responses, self.keeps_key_case)
        )

    def plan(
        self, run_dates: list[date], healthy_dates: list[date], people: DataFrame
    ) -> RequestPlan:
        """Build the request plan for runs checked by `gate` whose lookups have all landed.

        The next load of these runs reuses the plan instead of rereading ID pages and lookups, so
        run it in the same scratch scope.
        """
        bundles = self.bundles(healthy_dates, people)
        self._plan = RequestPlan(
            run_dates, healthy_dates, bundles, stage(self.requests(bundles))
        )
        return self._plan

    def take_in(self, run_dates: list[date]) -> IngestBatch:
        """Check the ID sources, then read the lookups and responses of the healthy runs."""
        plan, self._plan = self._plan, None
        if plan and plan.fits(run_dates):
            healthy_dates, bundles, requests = (
                plan.healthy_dates,
                plan.bundles,
                plan.requests,
            )
            lines = self._lines(healthy_dates)
            index = index_feed(self.store, lines)
        else:
            (healthy_dates, people), requests = self.gate(run_dates), None
            lines = self._lines(healthy_dates)
            bundles, index = run_concurrently(
                self.spark,
                lambda: self.bundles(healthy_dates, people),
                lambda: index_feed(self.store, lines),
            )
        requested = self._asked(bundles).selectExpr(*RUN_PERSON_KEY, "true AS asked")
        flagged_index = (
            feed.mark_failed_batches(index)
            .join(requested, RUN_PERSON_KEY, "left")
            .withColumn(
                "kind", F.expr("if(kind = 'record' AND asked IS NULL, 'unasked', kind)")
            )
        )
        return IngestBatch(
            run_dates,
            healthy_dates,
            bundles,
            lines,
            stage(flagged_index.drop("asked")),
            requests,
        )

    def begin(self, run_dates: list[date]) -> tuple[Load, IngestBatch]:
        """Read the ingest batch and begin a load. The first load sets up the layers in parallel."""
        _, batch = run_concurrently(
            self.spark, lambda: self.layers, lambda: self.take_in(run_dates)
        )
        return self.store.begin(), batch

    def append_history(self, load: Load, batch: IngestBatch) -> DataFrame:
        """Append the redacted documents that changed, and return them as written."""
        # Nearly every person arrives each night, so filtering by their keys first would not help.
        compared = batch.compare_with(
            self.layers.store.read("current", near=batch.index)
        )
        changes = feed.load_changed_documents(batch.lines, compared)
        return self.layers.append_history(
            load, versions_from_changes(changes, PERSON, ["line_id"])
        )

    def write(self, run_dates: list[date]) -> Load:
        load, batch = self.begin(run_dates)
        if not batch.healthy_dates:
            load.append(
                "runs",
                batch.summarize(create_small_df(self.spark, [], "run_date date")),
            )
            return load

        def store_responses() -> None:
            stored = self.append_history(load, batch)
            run_concurrently(
                self.spark,
                lambda: self.layers.refresh(load, stored),
                lambda: load.append("runs", batch.summarize(stored)),
            )

        run_concurrently(
            self.spark,
            store_responses,
            lambda: load.append(
                "requests", batch.requests or self.requests(batch.bundles)
            ),
            lambda: load.append("quarantine", feed.get_rejected_lines(batch.index)),
            lambda: load.append("queue", batch.queue(), partition_by=["run_date"]),
            lambda: load.replace("seen_lines", feed.seen_lines(batch.index)),
        )
        return load

    def sizes_after(
        self, run_dates: list[date], previous_sizes: tuple | None = None
    ) -> DataFrame:
        return self.layers.sizes_after(run_dates, previous_sizes)


class LegacyPersonJob(PersonJob):
    """Legacy person job: ignores directory sources, allows empty sources, uses one request route.

    Every person is looked up as a student, and an ID whose lookup fails is excluded from the run.
    If ``replies`` is given, its JSON arrays (see `feed.array_responses_to_lines`) are read instead
    of NDJSON lines.
    """

    allows_empty_sources = True
    keeps_key_case = True

    def __init__(
        self,
        inputs: Inputs,
        lake: str | None = None,
        batch_rows: int = payloads.LEGACY_BATCH_ROWS,
        replies: DataFrame | None = None,
    ):
        super().__init__(inputs, lake, term_batch_rows=batch_rows)
        self.replies = replies

    def _lines(self, run_dates: list[date]) -> DataFrame:
        if self.replies is None:
            return super()._lines(run_dates)
        return feed.array_responses_to_lines(
            filter_by_run_dates(self.replies, run_dates)
        )

    def _sources(self) -> DataFrame:
        return super()._sources().filter("source_kind IN ('records', 'hr')")

    def _population(self, pages: DataFrame) -> DataFrame:
        roles = {"is_student": F.lit(True), "is_faculty": F.lit(False)}
        return super()._population(pages).withColumns(roles)

    def _asked(self, bundles: DataFrame) -> DataFrame:
        return bundles.filter("failed_lookups = 0")

    def requests(self, bundles: DataFrame) -> DataFrame:
        return payloads.build_legacy_request_batches(
            self._asked(bundles), self.term_batch_rows
        )

"""The daily term job."""

from dataclasses import astuple
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadlake.actions import create_small_df, run_concurrently
from quadlake.jobs.daily import DailyJob
from quadlake.operators import terms
from quadlake.sources.tables import Inputs, filter_by_run_dates
from quadlake.storage.scratch import stage
from quadlake.storage.store import Load

RUN_LOG_SCHEMA = (
    "run_date date, status string, snapshot_rows bigint, active_terms array<string>"
)


def replace_slices(load: Load, windows: DataFrame) -> None:
    """Overwrite each curated partition present in ``windows`` with its latest window."""
    load.upsert(
        "curated",
        terms.get_latest_windows(windows),
        terms.SLICE_KEY,
        partition_by=terms.SLICE_KEY,
    )


class TermJob(DailyJob):
    """Replaces the term calendar and publishes one career's window of active terms.

    Tables: ``raw`` and ``current`` hold the latest valid calendar as JSON and as typed columns.
    ``curated`` holds the active terms. ``windows`` holds every published window, for late course
    runs.
    """

    name = "term"
    responses = "term_responses"

    def __init__(
        self, inputs: Inputs, lake: str | None = None, career: str = terms.UNDERGRADUATE
    ):
        super().__init__(inputs, lake)
        self.career = career

    def _last_run(self) -> terms.TermRun:
        if not self.finished_dates:
            return terms.TermRun()
        return terms.TermRun(
            *filter_by_run_dates(
                self.store.read("runs"), self.finished_dates[-1:]
            ).first()
        )

    def write(self, run_dates: list[date]) -> Load:
        calendars = stage(
            terms.validate_term_calendars(self.inputs.read(self.responses, run_dates))
        )
        runs = terms.evaluate_term_runs(calendars, self.career, self._last_run())
        run_log = create_small_df(
            self.spark, map(astuple, runs), RUN_LOG_SCHEMA
        ).coalesce(1)
        windows = terms.filter_publishable_windows(calendars).filter(
            F.col("acad_career") == self.career
        )
        load = self.store.begin()
        writes = [
            lambda: load.append("runs", run_log),
            lambda: load.append("windows", windows),
            lambda: replace_slices(load, windows),
        ]
        valid_dates = [run.run_date for run in runs if run.replaces_snapshot]
        if valid_dates or "raw" not in self.store:
            snapshot = filter_by_run_dates(calendars, valid_dates[-1:]).filter(
                "row_no IS NOT NULL"
            )
            raw = snapshot.select(
                *terms.TERM_KEY, "term_data", "modified_at", "run_date"
            )
            typed = snapshot.select(*terms.TERM_COLUMNS, "modified_at", "run_date")
            writes += [
                lambda: load.replace("raw", raw),
                lambda: load.replace("current", typed),
            ]
        run_concurrently(self.spark, *writes)
        return load

    def published_windows(self) -> DataFrame:
        """Return the (published_on, strm) rows of every window published so far."""
        if "windows" not in self.store:
            return create_small_df(self.spark, [], "published_on date, strm string")
        return self.store.read("windows").filter(F.col("acad_career") == self.career)

    def sizes_after(
        self, run_dates: list[date], previous_sizes: tuple | None = None
    ) -> DataFrame:
        return filter_by_run_dates(self.store.read("runs"), run_dates).selectExpr(
            "run_date",
            "snapshot_rows AS raw_rows",
            "snapshot_rows AS current_rows",
            "bigint(size(active_terms)) AS curated_rows",
        )

"""The daily course job."""

from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame

from quadlake.actions import run_concurrently
from quadlake.entities import COURSE
from quadlake.jobs.daily import DailyJob
from quadlake.jobs.layers import Layers, versions_from_changes
from quadlake.jobs.term import TermJob
from quadlake.operators import courses
from quadlake.storage.scratch import stage
from quadlake.storage.store import Load


def store_courses(load: Load, layers: Layers, parsed_df: DataFrame) -> DataFrame:
    """Append the changed courses from staged pages to the history and return them.

    Rejected courses are written to ``quarantine`` and failed pages to ``failed_pages``.
    """

    def append_changes() -> DataFrame:
        changes_df = courses.detect_changed_courses(
            parsed_df, layers.fingerprints(parsed_df)
        )
        versions_df = versions_from_changes(changes_df, COURSE, courses.COURSE_POSITION)
        return layers.append_history(load, versions_df)

    appended_df, *_ = run_concurrently(
        layers.store.spark,
        append_changes,
        lambda: load.append("quarantine", courses.filter_rejected_courses(parsed_df)),
        lambda: load.append("failed_pages", courses.failed_pages(parsed_df)),
    )
    return appended_df


class CourseJob(DailyJob):
    """Loads courses for the terms published by the term job as of each run date.

    In addition to the three layers, it maintains ``quarantine`` for courses with invalid keys and
    ``failed_pages``. A failed page is skipped and marks the run as a partial success.
    """

    name = "course"
    responses = "course_responses"

    @cached_property
    def layers(self) -> Layers:
        return Layers.set_up(self.store, COURSE, self.inputs, self.lake)

    def active_terms(self, run_dates: list[date]) -> DataFrame:
        """Return (run_date, strm) for each term whose courses a run loads."""
        windows_df = TermJob(self.inputs, self.lake).published_windows()
        return courses.get_active_terms(windows_df, run_dates)

    def _receive(self, run_dates: list[date]) -> tuple[DataFrame, DataFrame]:
        terms_df = self.active_terms(run_dates)
        responses_df = courses.filter_to_active_terms(
            self.inputs.read(self.responses, run_dates), terms_df
        )
        return terms_df, stage(courses.parse_course_pages(responses_df))

    def write(self, run_dates: list[date]) -> Load:
        layers, (terms_df, parsed_df) = run_concurrently(
            self.spark, lambda: self.layers, lambda: self._receive(run_dates)
        )
        load = self.store.begin()
        appended_df = store_courses(load, layers, parsed_df)
        summary_df = courses.summarize_runs(run_dates, terms_df, parsed_df, appended_df)
        run_concurrently(
            self.spark,
            lambda: layers.refresh(load, appended_df),
            lambda: load.append("runs", summary_df),
        )
        return load

    def sizes_after(
        self, run_dates: list[date], previous_counts: tuple | None = None
    ) -> DataFrame:
        return self.layers.sizes_after(run_dates, previous_counts)

"""Base class for the daily term, course and person jobs."""

import logging
from abc import ABC, abstractmethod
from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadlake.sources.tables import Inputs, filter_by_run_dates
from quadlake.storage.scratch import create_scratch_folder, scratch_scope
from quadlake.storage.store import Load, Store

log = logging.getLogger(__name__)

# Statuses of runs that did not modify any layer.
UNSUCCESSFUL_STATUSES = ("aborted", "failed", "rejected")


class DailyJob(ABC):
    """Loads run dates into ``<lake>/<name>``, each exactly once and in order.

    All pending dates are loaded in one pass and published together, with the same result as one
    run per date. Catching up after an outage therefore costs one scan, not one per missed day.
    """

    name: str
    responses: str

    def __init__(self, inputs: Inputs, lake: str | None = None):
        self.spark, self.inputs = inputs.spark, inputs
        self.lake = lake or create_scratch_folder(self.spark)
        self.store = Store(self.spark, f"{self.lake}/{self.name}")

    @property
    def finished_dates(self) -> list[date]:
        return [
            date.fromisoformat(iso_date)
            for iso_date in self.store.notes.get("run_dates", [])
        ]

    def _waiting_dates(
        self, run_dates: Iterable[date] | None, first: date, last: date
    ) -> list[date]:
        finished_dates = self.finished_dates
        unprocessed_dates = set(self.inputs.run_dates(self.responses, run_dates)) - set(
            finished_dates
        )
        pending_dates = sorted(day for day in unprocessed_dates if first <= day <= last)
        if pending_dates and finished_dates and pending_dates[0] < finished_dates[-1]:
            raise ValueError(
                f"The {self.name} run of {pending_dates[0]} would overwrite the newer one of"
                f" {finished_dates[-1]}; name only later dates"
            )
        return pending_dates

    def run(
        self,
        run_dates: Iterable[date] | None = None,
        first: date = date.min,
        last: date = date.max,
    ) -> DataFrame:
        """Load unprocessed dates that have responses and return the full run log.

        ``run_dates``, ``first`` and ``last`` restrict which dates are considered.
        """
        pending_dates = self._waiting_dates(run_dates, first, last)
        if pending_dates or "runs" not in self.store:
            log.info(
                "Loading %s runs: %s", self.name, ", ".join(map(str, pending_dates))
            )
            with scratch_scope():
                load = self.write(pending_dates)
            self._publish(load, self.finished_dates + pending_dates)
        return self.store.read("runs")

    def reopen(self) -> list[date]:
        """Reset trailing unsuccessful runs so they can be retried, and return their dates."""
        finished_dates = self.finished_dates
        runs_df = self.store.read("runs")
        successful_df = runs_df.filter(~F.col("status").isin(*UNSUCCESSFUL_STATUSES))
        last_success_date = successful_df.agg(F.max("run_date")).first()[0] or date.min
        if reopened_dates := [day for day in finished_dates if day > last_success_date]:
            load = self.store.begin()
            load.replace(
                "runs",
                filter_by_run_dates(runs_df, finished_dates[: -len(reopened_dates)]),
            )
            self._publish(load, finished_dates[: -len(reopened_dates)])
        return reopened_dates

    @staticmethod
    def _publish(load: Load, finished_dates: list[date]) -> None:
        load.publish(run_dates=[day.isoformat() for day in finished_dates])

    @abstractmethod
    def write(self, run_dates: list[date]) -> Load:
        """Write the output tables and ``runs`` rows for these dates without publishing them."""

    @abstractmethod
    def sizes_after(
        self, run_dates: list[date], previous_counts: tuple | None = None
    ) -> DataFrame:
        """Return ``raw_rows``, ``current_rows`` and ``curated_rows`` after each given finished run.

        ``previous_counts`` holds the three row counts before the last load. Pass it only if that
        load processed exactly these runs.
        """

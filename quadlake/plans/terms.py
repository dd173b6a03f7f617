"""Queries over the term calendar."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadlake.jobs.term import replace_slices
from quadlake.operators import terms
from quadlake.sources.tables import Source, open_inputs
from quadlake.storage.scratch import stage
from quadlake.storage.store import Store


def shred_term_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Parse each run's term calendar into rows with typed columns."""
    return terms.shred_terms(open_inputs(spark, source).read("term_responses"))


def check_term_constraints(spark: SparkSession, source: Source) -> DataFrame:
    """Return the not-null, length and unique-key violations that make the term job reject a run."""
    validated = terms.with_violations(shred_term_rows(spark, source))
    return validated.selectExpr("run_date", "row_no", "inline(violations)")


def select_active_periods(spark: SparkSession, source: Source) -> DataFrame:
    """Select the window of up to four terms around the current term for each run and career."""
    active = terms.with_active_window(shred_term_rows(spark, source)).filter(
        "is_active"
    )
    return active.select(
        "run_date",
        "row_no",
        "acad_career",
        "strm",
        "descr",
        "rownumber",
        "anchor_offset",
    )


def replace_term_slices(
    spark: SparkSession, source: Source, lake: str | None = None
) -> DataFrame:
    """Publish each career's active terms, keeping the existing ones if a run cannot recompute them.

    Earlier runs are backfilled in one load, and the latest run then overwrites its slices.
    """
    validated = terms.validate_term_calendars(
        open_inputs(spark, source).read("term_responses")
    )
    store = Store(spark, lake)
    windows = stage(terms.filter_publishable_windows(validated))
    is_latest = F.col("published_on") == windows.agg(F.max("published_on")).first()[0]
    for batch in (windows.filter(~is_latest), windows.filter(is_latest)):
        load = store.begin()
        replace_slices(load, batch)
        load.publish()
    return store.read("curated").select(
        *terms.SLICE_KEY, "strm", "descr", "rownumber", "published_on"
    )

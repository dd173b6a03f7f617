"""Schemas and readers for the landing tables."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadlake.actions import collect_bounded, rebalance_scan
from quadlake.entities import Entity
from quadlake.session import configure

_RESPONSE_SCHEMA = (
    "response_id bigint, run_date date, attempt int, http_status int,"
    " received_at timestamp_ntz, body string"
)

SCHEMAS = {
    "person_history": (
        "version_id bigint, person_id string, person_data string, inserted_at timestamp_ntz"
    ),
    "person_lines": (
        "line_id bigint, run_date date, batch_id bigint, received_at timestamp_ntz,"
        " line_text string"
    ),
    "person_patches": "patch_id bigint, person_id string, patch string, submitted_at timestamp_ntz",
    "course_history": (
        "version_id bigint, academic_career string, term_code int, course_id bigint,"
        " session_code string, course_data string, inserted_at timestamp_ntz"
    ),
    "id_sources": "source_name string, source_kind string, params string",
    "service_policies": (
        "registration_id bigint, entity string, service string, paths array<string>,"
        " registered_at timestamp_ntz"
    ),
    "id_responses": f"{_RESPONSE_SCHEMA}, source_name string, page_id bigint",
    "lookup_responses": f"{_RESPONSE_SCHEMA}, person_id string, lookup_role string, elapsed_ms int",
    "course_responses": f"{_RESPONSE_SCHEMA}, strm string, page_id bigint",
    "term_responses": _RESPONSE_SCHEMA,
}


def filter_by_run_dates(df: DataFrame, run_dates: Iterable[date]) -> DataFrame:
    """Filter to the given run dates. The predicate is pushed down to the Parquet scan."""
    return df.filter(F.col("run_date").isin(list(run_dates)))


class Inputs:
    """Reads landing tables from a folder of Parquet files or folders named ``<name>.parquet``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = configure(spark)
        self.folder = folder

    def _table(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def read(self, name: str, run_dates: Iterable[date] | None = None) -> DataFrame:
        """Read a table, optionally filtered to the given run dates."""
        return (
            self._table(name)
            if run_dates is None
            else filter_by_run_dates(self._table(name), run_dates)
        )

    def read_to_parse(self, name: str, run_dates: Iterable[date]) -> DataFrame:
        """Like `read`, but rebalance across all cores even if the runs span only a few files."""
        df = self.read(name, run_dates)
        return rebalance_scan(df, df.columns[0])

    def history(self, entity: Entity) -> DataFrame:
        """Read an entity's version history."""
        return self.read(f"{entity.name}_history")

    def run_dates(
        self, name: str, candidate_dates: Iterable[date] | None = None
    ) -> list[date]:
        """Return a table's distinct run dates in ascending order."""
        dates_df = self.read(name, candidate_dates).select("run_date").distinct()
        return sorted(row.run_date for row in collect_bounded(dates_df, "run dates"))


# The source of a built-in query: an input folder path or an `Inputs`, such as one backed by a lake.
Source = str | Inputs


def open_inputs(spark: SparkSession, source: Source) -> Inputs:
    """Resolve a `Source` to an `Inputs` instance."""
    return source if isinstance(source, Inputs) else Inputs(spark, source)


def read_stream(
    spark: SparkSession, name: str, input_path: str, files_per_piece: int | None = None
) -> DataFrame:
    """Stream the Parquet files of table ``name`` as they arrive anywhere under ``input_path``."""
    reader = (
        configure(spark)
        .readStream.schema(SCHEMAS[name])
        .option("recursiveFileLookup", True)
    )
    if files_per_piece:
        reader = reader.option("maxFilesPerTrigger", files_per_piece)
    return reader.parquet(input_path)

"""Term lookup streams: emit IDs as their lookups complete, and group them into request batches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quadlake.actions import run_concurrently
from quadlake.jobs.fetching import TERM_LOOKUPS
from quadlake.operators.batching import (
    BATCH_WEIGHT_SQL,
    explode_batch_members,
    pack_until,
)
from quadlake.operators.joins import semi_join_on_keys
from quadlake.operators.lookups import LOOKUP_ROLES, ROW_COUNT_SQL, route_sql
from quadlake.operators.payloads import ID_BATCH_SIZE, TERM_BATCH_ROWS
from quadlake.operators.population import RUN_PERSON_KEY
from quadlake.sources.responses import with_content
from quadlake.sources.tables import filter_by_run_dates
from quadlake.storage.scratch import scratch_scope, stage
from quadlake.storage.store import Load, Store
from quadlake.streaming.sink import get_run_dates, start_exactly_once_stream


def _log_terminal_responses(batch_df: DataFrame, load: Load) -> tuple[DataFrame, list]:
    """Log the micro-batch's terminal responses: those that are usable or were the final attempt.

    Returns the earliest terminal response so far per role for each affected ID, and the run dates.
    """
    response_sql = f"struct(received_at, response_id, {ROW_COUNT_SQL} AS rows)"
    terminal_responses = with_content(batch_df).filter(
        f"usable OR attempt >= {TERM_LOOKUPS.retry.attempts}"
    )
    role_exprs = [
        f"if(lookup_role = '{role}', {response_sql}, NULL) AS {role}"
        for role in LOOKUP_ROLES
    ]

    def get_earliest_per_role(df: DataFrame) -> DataFrame:
        return df.groupBy(*RUN_PERSON_KEY).agg(
            *(F.min(role).alias(role) for role in LOOKUP_ROLES)
        )

    appended = load.append(
        "endings",
        get_earliest_per_role(
            terminal_responses.selectExpr(*RUN_PERSON_KEY, *role_exprs)
        ),
        ["run_date"],
    )
    run_dates = get_run_dates(appended)
    if "endings" not in load.store:
        return appended, run_dates
    existing = semi_join_on_keys(
        filter_by_run_dates(load.store.read("endings"), run_dates),
        appended,
        RUN_PERSON_KEY,
    )
    return stage(get_earliest_per_role(appended.unionByName(existing))), run_dates


def _emit_completed_bundles(
    batch_df: DataFrame, population: DataFrame, load: Load
) -> DataFrame:
    """Append the IDs whose lookups complete in this micro-batch to ``bundles``, and return them."""
    store, (terminal_responses, run_dates) = load.store, _log_terminal_responses(
        batch_df, load
    )
    is_complete_sql = " AND ".join(
        f"({role} IS NOT NULL OR NOT is_{role})" for role in LOOKUP_ROLES
    )
    timestamps_sql = ", ".join(
        f"if(is_{role}, {role}.received_at, NULL)" for role in LOOKUP_ROLES
    )
    row_count_exprs = {
        f"{role}_rows": f"if(is_{role}, {role}.rows, 0)" for role in LOOKUP_ROLES
    }
    completed = (
        terminal_responses.join(
            filter_by_run_dates(population, run_dates).filter("expected_lookups > 0"),
            RUN_PERSON_KEY,
        )
        .filter(is_complete_sql)
        .selectExpr(
            *RUN_PERSON_KEY,
            *(f"{expr} AS {name}" for name, expr in row_count_exprs.items()),
            f"{route_sql(' + '.join(row_count_exprs.values()))} AS route",
            f"greatest({timestamps_sql}) AS completed_at",
        )
    )
    if "bundles" in store:
        already_emitted = semi_join_on_keys(
            filter_by_run_dates(store.read("bundles"), run_dates),
            terminal_responses,
            RUN_PERSON_KEY,
        )
        completed = completed.join(already_emitted, RUN_PERSON_KEY, "left_anti")
    return load.append("bundles", completed, partition_by=["run_date"])


def start_bundle_stream(
    responses: DataFrame, population: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Append each ID in ``population`` to ``bundles`` once, when its last lookup completes.

    Micro-batches must be in arrival order. ``population`` is read per micro-batch, so pass a table.
    """

    def write_batch(batch_df: DataFrame, load: Load) -> None:
        _emit_completed_bundles(batch_df, population, load)

    return start_exactly_once_stream(responses, store, write_batch, every)


class RequestBatcher:
    """Builds request batches per run and route while lookups are still arriving.

    Full batches are appended to ``batches`` by the micro-batch that fills them. Members of partial
    batches are buffered in ``open``, even across restarts, until more IDs arrive or `flush` runs.
    """

    def __init__(
        self,
        store: Store,
        id_batch_size: int = ID_BATCH_SIZE,
        term_batch_rows: int = TERM_BATCH_ROWS,
    ):
        self.store = store
        self._limit = f"if(route = 'terms', {term_batch_rows:d}, {id_batch_size:d})"

    def _pack(self, pending: DataFrame, load: Load) -> DataFrame:
        batches = pack_until(
            pending, ["run_date", "route"], "person_id", self._limit
        ).selectExpr(
            "run_date",
            "route",
            f"concat_ws('/', run_date, route, {load.number}, batch_no) AS batch_key",
            f"{BATCH_WEIGHT_SQL} >= {self._limit} AS is_full",
            "members",
        )
        return explode_batch_members(batches).select(
            *pending.columns, "batch_key", "slot", "is_full"
        )

    def start(
        self, responses: DataFrame, population: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Start a stream that batches the IDs that `start_bundle_stream` would emit."""

        def write_batch(batch_df: DataFrame, load: Load) -> None:
            pending = _emit_completed_bundles(batch_df, population, load).selectExpr(
                *RUN_PERSON_KEY,
                "route",
                "greatest(student_rows + faculty_rows, 1) AS weight",
            )
            if "open" in self.store:
                pending = pending.unionByName(self.store.read("open"))
            packed = stage(self._pack(pending, load))
            run_concurrently(
                self.store.spark,
                lambda: load.append(
                    "batches", packed.filter("is_full").drop("is_full")
                ),
                lambda: load.replace(
                    "open", packed.filter("NOT is_full").select(*pending.columns)
                ),
            )

        return start_exactly_once_stream(responses, self.store, write_batch, every)

    def flush(self) -> None:
        """Emit the remaining partial batches. Call only after the stream has permanently stopped."""
        if "open" not in self.store:
            return
        pending = self.store.read("open")
        load = self.store.begin()
        with scratch_scope():
            load.append("batches", self._pack(pending, load).drop("is_full"))
        load.replace("open", pending.filter("false"))
        load.publish()

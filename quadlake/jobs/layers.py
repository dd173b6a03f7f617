"""The three storage layers of an entity.

* ``history``: every version that differs from the previous one, partitioned by run date;
* ``current``: the latest version per key as canonical JSON, with its fingerprint;
* ``curated``: each service's view of each current document, partitioned by service and tagged with
  the policy version that produced it.

A load compares incoming documents with the stored fingerprints and writes only the changes.
The last two tables are bucketed by key, so a load touches only the buckets of incoming keys.
"""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadlake.actions import (
    collect_bounded,
    create_small_df,
    run_concurrently,
    union_all,
)
from quadlake.entities import Entity
from quadlake.functions import documents
from quadlake.functions.arrow import expand_struct
from quadlake.operators.changes import IS_CHANGE, mark_changes
from quadlake.operators.history import scrub
from quadlake.operators.joins import semi_join_on_keys
from quadlake.operators.ordering import (
    SkewAwareWindow,
    last_non_null,
    latest_per_key,
    position,
    lag_value,
    running_total,
)
from quadlake.operators.policies import (
    FULL_SERVICE,
    Policies,
    get_current_policies,
    policies_in_table,
)
from quadlake.operators.views import compare_views, service_views, view_count
from quadlake.sources.tables import Inputs, filter_by_run_dates
from quadlake.storage.scratch import stage
from quadlake.storage.store import Load, Store

LAYERS = ("history", "current", "curated")

# Sort order of stored versions. Imported versions have a null run date, so they sort first.
ARRIVAL_ORDER = ("run_date", "inserted_at", "ordinal")


def versions_from_history(history_df: DataFrame, entity: Entity) -> DataFrame:
    """Convert an existing history table to the stored version schema without parsing its JSON."""
    return history_df.selectExpr(
        *entity.keys,
        entity.document,
        "cast(NULL AS string) AS fingerprint",
        "inserted_at",
        "array(version_id) AS ordinal",
        "cast(NULL AS date) AS run_date",
    )


def versions_from_changes(
    changes_df: DataFrame, entity: Entity, tie_breakers: Sequence[str]
) -> DataFrame:
    """Convert a feed's changed documents to the stored version schema."""
    return changes_df.selectExpr(
        *entity.keys,
        entity.document,
        "fingerprint",
        "received_at AS inserted_at",
        f"cast(array({', '.join(tie_breakers)}) AS array<bigint>) AS ordinal",
        "run_date",
    )


def get_latest_versions(versions_df: DataFrame, entity: Entity) -> DataFrame:
    """Return the latest version per key. ``modified_at`` means last changed, not last seen."""
    latest_df = latest_per_key(versions_df, entity.keys, ARRIVAL_ORDER)
    return latest_df.withColumnRenamed("inserted_at", "modified_at")


def current_from_history(history_df: DataFrame, entity: Entity) -> DataFrame:
    """Derive the current table from an existing history table."""
    latest_df = get_latest_versions(versions_from_history(history_df, entity), entity)
    canonical_cols = expand_struct(
        documents.canonicalize_and_fingerprint(entity.document, entity.document)
    )
    return latest_df.select(
        *entity.keys, canonical_cols, "modified_at", "ordinal", "run_date"
    )


def upsert_current(load: Load, entity: Entity, changed_df: DataFrame) -> DataFrame:
    """Insert new keys and replace the whole document for existing keys. Never deletes rows."""
    return load.upsert("current", changed_df, entity.keys, bucket_by=entity.keys)


def _tag_policy_version(
    load: Load, views_df: DataFrame, policies: Policies
) -> DataFrame:
    """Add a ``policy_version`` column to the views and record it in the load's metadata."""
    load.notes["policy_version"] = policies.version
    return views_df.withColumn("policy_version", F.lit(policies.version).cast("long"))


def replace_views(
    load: Load, entity: Entity, changed_df: DataFrame, policies: Policies
) -> None:
    """Replace all curated rows for the changed documents, removing any stale views."""
    views_df = _tag_policy_version(
        load, service_views(changed_df, entity, policies), policies
    )
    load.upsert("curated", views_df, entity.keys, changed_df, ["service"], entity.keys)


def _write_all_views(
    load: Load,
    entity: Entity,
    current_df: DataFrame,
    policies: Policies,
    expected_keys: int = 0,
) -> None:
    views_df = _tag_policy_version(
        load, service_views(current_df, entity, policies), policies
    )
    load.replace("curated", views_df, ["service"], entity.keys, expected_keys)


def rebuild_views(
    store: Store, entity: Entity, current_df: DataFrame, policies: Policies
) -> None:
    """Rebuild and publish the curated table from all current documents."""
    load = store.begin()
    _write_all_views(load, entity, current_df, policies)
    load.publish()


def read_published_views(store: Store) -> DataFrame:
    """Read the curated table without the internal ``policy_version`` column."""
    return store.read("curated").drop("policy_version")


def read_service(store: Store, service: str) -> DataFrame:
    """Read one service's curated rows. Partition pruning skips the other services' files."""
    return (
        read_published_views(store).filter(F.col("service") == service).drop("service")
    )


def backfill_views(
    store: Store, entity: Entity, current_df: DataFrame, policies: Policies
) -> DataFrame:
    """Reconcile the curated table with ``policies`` and return the views that differed.

    Loads rebuild views only for changed documents, so a new policy needs a backfill to apply to
    the unchanged ones.
    """
    is_named_service = F.col("service") != FULL_SERVICE
    existing_df = store.read("curated")
    expected_df = service_views(current_df, entity, policies)
    compared_df = compare_views(
        existing_df.filter(is_named_service),
        expected_df.filter(is_named_service),
        entity,
    )
    diff_df = stage(compared_df.filter("NOT old_data <=> new_data"))
    views_df = diff_df.filter("action != 'deleted'").withColumnRenamed(
        "new_data", entity.document
    )
    load = store.begin()
    views_df = _tag_policy_version(load, views_df, policies).select(
        *existing_df.columns
    )
    load.upsert("curated", views_df, ["service", *entity.keys], diff_df)
    load.publish()
    return diff_df.drop("modified_at")


def get_policy_store(spark: SparkSession, lake: str) -> Store:
    """Return the store for policies registered directly with the lake."""
    return Store(spark, f"{lake}/policies")


def registered_with(spark: SparkSession, lake: str, entity: Entity) -> Policies:
    """Return the entity's current policies from the lake's own policy table."""
    return policies_in_table(get_policy_store(spark, lake).read("policies"), entity)


def read_policy_log(inputs: Inputs, lake: str | None) -> DataFrame:
    """Return the union of the policy registrations in the input table and in the lake."""
    log_df = inputs.read("service_policies")
    if lake and "registrations" in (store := get_policy_store(inputs.spark, lake)):
        return log_df.union(
            store.read("registrations").select(*log_df.columns)
        ).distinct()
    return log_df


class Layers:
    """The history, current and curated tables of one entity in one store.

    Views are built using the ``policies`` most recently returned by ``read_policies``.
    """

    def __init__(
        self, store: Store, entity: Entity, read_policies: Callable[[], Policies]
    ):
        self.store = store
        self.entity = entity
        self.read_policies = read_policies
        self.policies = read_policies()

    @classmethod
    def set_up(
        cls, store: Store, entity: Entity, inputs: Inputs, lake: str | None = None
    ) -> "Layers":
        """Open the layers with current policies, bootstrapping from the input history if needed."""
        layers = cls(
            store,
            entity,
            lambda: get_current_policies(read_policy_log(inputs, lake), entity),
        )
        if "history" not in store:
            layers.start_from(inputs.history(entity))
        return layers

    def update_policies(self) -> None:
        """Reload the policies. Long-running writers need this to see new or revoked ones."""
        self.policies = self.read_policies()

    def start_from(self, history_df: DataFrame, **metadata) -> None:
        """Bootstrap and publish all three tables from an existing history."""
        load, entity = self.store.begin(), self.entity

        def write_current_and_curated() -> None:
            num_keys = history_df.agg(
                F.approx_count_distinct(F.xxhash64(*entity.keys))
            ).first()[0]
            latest_df = current_from_history(history_df, entity)
            current_df = load.replace("current", latest_df, (), entity.keys, num_keys)
            if (
                len(current_df.inputFiles())
                < self.store.spark.sparkContext.defaultParallelism
            ):
                current_df = current_df.hint("rebalance")
            _write_all_views(load, entity, current_df, self.policies, num_keys)

        run_concurrently(
            self.store.spark,
            lambda: self.append_history(
                load, versions_from_history(history_df, entity)
            ),
            write_current_and_curated,
        )
        load.publish(**metadata)

    def fingerprints(self, incoming_df: DataFrame) -> DataFrame:
        """Return the current fingerprints for the keys in the materialized ``incoming_df``."""
        return self.store.read_keys("current", incoming_df).select(
            *self.entity.keys, "fingerprint"
        )

    def append_history(self, load: Load, versions_df: DataFrame) -> DataFrame:
        """Append versions to the history table and return the written rows."""
        return load.append("history", versions_df, partition_by=["run_date"])

    def refresh(self, load: Load, versions_df: DataFrame) -> None:
        """Update the current and curated rows for the keys in ``versions_df``."""
        # Reading these rows back gives one file per bucket, too little parallelism to build views.
        latest_df = get_latest_versions(versions_df, self.entity)
        run_concurrently(
            self.store.spark,
            lambda: upsert_current(load, self.entity, latest_df),
            lambda: replace_views(load, self.entity, latest_df, self.policies),
        )

    def offer_versions(
        self,
        load: Load,
        incoming_df: DataFrame,
        fingerprints_df: DataFrame | None = None,
    ) -> DataFrame:
        """Store and return the incoming versions that differ from their key's previous version.

        ``incoming_df`` must be staged and redacted. Pass ``fingerprints_df`` if the `fingerprints`
        for its keys have already been read.
        """
        window = SkewAwareWindow(incoming_df, self.entity.keys, ARRIVAL_ORDER)
        compared_df = mark_changes(
            incoming_df, fingerprints_df or self.fingerprints(incoming_df), window
        )
        appended_df = self.append_history(
            load, compared_df.filter(IS_CHANGE).drop("change_kind")
        )
        self.refresh(load, appended_df)
        return appended_df

    def _scrubbed(self, table: str) -> DataFrame:
        """Return a table without sensitive fields, recomputing stale or missing fingerprints."""
        scrubbed_df = scrub(self.store.read(table), self.entity)
        document_to_hash = F.when(
            F.expr("removed > 0 OR fingerprint IS NULL"), F.col(self.entity.document)
        )
        fingerprint = F.coalesce(documents.fingerprint(document_to_hash), "fingerprint")
        return scrubbed_df.withColumn("fingerprint", fingerprint).drop("removed")

    def _without_repeats(self, versions_df: DataFrame) -> DataFrame:
        window = SkewAwareWindow(versions_df, self.entity.keys, ARRIVAL_ORDER)
        compared_df = window.annotate(versions_df, before=lag_value("fingerprint"))
        return compared_df.filter("NOT before <=> fingerprint").drop("before")

    def _views_after(self, load: Load, current_df: DataFrame) -> DataFrame:
        """Return the curated table for ``current_df``, reusing the views of unchanged keys."""
        keys = list(self.entity.keys)
        state = F.struct(
            *keys, "fingerprint", "run_date", "modified_at", "ordinal"
        ).alias("state")
        previous_df = self.store.read("current").select(state)
        changed_df = stage(
            current_df.select("*", state)
            .join(previous_df, "state", "left_anti")
            .drop("state")
        )
        unchanged_df = self.store.read("curated").join(changed_df, keys, "left_anti")
        views_df = service_views(changed_df, self.entity, self.policies)
        return _tag_policy_version(load, views_df, self.policies).unionByName(
            unchanged_df
        )

    def scrub(self, drop_repeats: bool = False) -> list[str]:
        """Rewrite all three tables without sensitive fields and publish them atomically.

        With ``drop_repeats``, consecutive versions that are identical after scrubbing are
        deduplicated. Current and curated rows then revert to each key's latest remaining version
        and its timestamp.

        Returns the unused folders, which may still contain sensitive fields until deleted.
        """
        load = self.store.begin()
        document_col = self.entity.document

        def rewrite(table: str, df: DataFrame) -> DataFrame:
            return load.rewrite(table, df.select(*self.store.read(table).columns))

        if drop_repeats:
            deduplicated_df = rewrite(
                "history", self._without_repeats(stage(self._scrubbed("history")))
            )
            latest_df = get_latest_versions(deduplicated_df, self.entity)
            current_df = latest_df.withColumn(
                document_col, documents.canonical_json(document_col)
            )
        else:
            rewrite("history", self._scrubbed("history"))
            current_df = self._scrubbed("current")
        rewrite("curated", self._views_after(load, rewrite("current", current_df)))
        load.publish()
        return self.store.unused_folders()

    def all_rows(self) -> DataFrame:
        """Union all three tables, tagged by ``layer``, with canonical JSON and a ``version_no``.

        Current and curated rows get their key's highest version number. Only curated rows have a
        service.
        """
        history_df = self.store.read("history")
        keys = self.entity.keys
        document_col = self.entity.document
        numbered_df = SkewAwareWindow(history_df, keys, ARRIVAL_ORDER).annotate(
            history_df, version_no=position()
        )
        versions_df = numbered_df.withColumn(
            document_col, documents.canonical_json(document_col)
        ).selectExpr("*", "'history' AS layer", "inserted_at AS stored_at")
        state_df = union_all(
            self.store.read(layer).selectExpr(
                "*", f"'{layer}' AS layer", "modified_at stored_at"
            )
            for layer in ("current", "curated")
        )
        max_version_df = history_df.groupBy(*keys).agg(F.expr("count(*) AS version_no"))
        return union_all(
            [versions_df, state_df.join(max_version_df, list(keys))]
        ).selectExpr(
            "layer",
            "coalesce(service, '') AS service",
            *keys,
            "version_no",
            document_col,
            "stored_at",
        )

    def current_with_versions(self) -> DataFrame:
        """Return the current documents with each key's version count in ``versions``."""
        keys = list(self.entity.keys)
        counts_df = (
            self.store.read("history")
            .groupBy(*keys)
            .agg(F.expr("count(*) AS versions"))
        )
        current_df = self.store.read("current").select(
            *keys, self.entity.document, "modified_at"
        )
        return current_df.join(counts_df, keys)

    def numbered_history(self) -> DataFrame:
        """Return every stored version with its ``version_no`` and an ``is_current`` flag."""
        history_df = self.store.read("history")
        keys = self.entity.keys
        origin_expr = "struct(run_date, ordinal)"
        # Current rows sort first in each key's window, which avoids shuffling the documents twice.
        current_df = (
            self.store.read("current")
            .dropna(subset=keys)
            .selectExpr(*keys, f"{origin_expr} origin")
        )
        numbered_df = SkewAwareWindow(history_df, keys, ARRIVAL_ORDER).annotate(
            union_all([history_df.selectExpr("*", "1L AS step"), current_df]),
            version_no=running_total("step"),
            held=last_non_null("origin"),
        )
        return numbered_df.filter("step = 1").selectExpr(
            *history_df.columns, "version_no", f"held <=> {origin_expr} AS is_current"
        )

    def _growth_after(self, first_date: date) -> list:
        """Return the row count delta of each table for every run after ``first_date``."""
        history_df = self.store.read("history")
        keys = list(self.entity.keys)
        later_df = history_df.filter(F.col("run_date") > first_date)
        if later_df.isEmpty():
            return []
        clamped_df = history_df.withColumn(
            "step", F.greatest("run_date", F.lit(first_date))
        )
        # Reduce to at most one row per key and run, however many versions the key has.
        latest_df = latest_per_key(
            clamped_df, [*keys, "step"], ARRIVAL_ORDER, count_as="versions"
        )
        lag_expr = f"lag(views) OVER (PARTITION BY {', '.join(keys)} ORDER BY step)"
        deltas_df = (
            semi_join_on_keys(latest_df, later_df, keys)
            .withColumn("views", view_count(self.entity, self.policies))
            .selectExpr("step", "versions", "views", f"{lag_expr} AS views_before")
            .groupBy("step")
            .agg(
                F.expr("sum(versions) AS history"),
                F.expr("count_if(views_before IS NULL) AS current"),
                F.expr("sum(views - coalesce(views_before, 0)) AS curated"),
            )
        )
        return collect_bounded(deltas_df, "run dates")

    def _added_by_last_load(self, run_dates: Sequence[date]) -> list[int]:
        """Return each table's row count delta for these runs, counting only their changed keys."""
        appended_df = filter_by_run_dates(self.store.read("history"), run_dates)
        previous_snapshot = Store(
            self.store.spark, self.store.folder, self.store.number - 1
        )
        delta_dfs = [appended_df.selectExpr("1 AS history")]
        for table in LAYERS[1:]:
            new_df, old_df = self.store.last_written(table), previous_snapshot.read(
                table, near=appended_df
            )
            delta_dfs += [
                semi_join_on_keys(df, appended_df, self.entity.keys).selectExpr(
                    f"{sign} AS {table}"
                )
                for df, sign in ((new_df, 1), (old_df, -1))
            ]
        return [
            delta or 0 for delta in union_all(delta_dfs).groupBy().sum(*LAYERS).first()
        ]

    def sizes_after(
        self, run_dates: Sequence[date], previous_counts: tuple | None = None
    ) -> DataFrame:
        """Return each table's row count after each run: its current count minus later deltas.

        If the last load processed exactly these runs, pass the row counts from before that load as
        ``previous_counts`` to avoid recounting the tables.
        """
        spark = self.store.spark

        def get_current_counts() -> list[int]:
            if previous_counts is None:
                return run_concurrently(
                    spark, *(self.store.read(table).count for table in LAYERS)
                )
            return list(
                map(sum, zip(previous_counts, self._added_by_last_load(run_dates)))
            )

        first_date = min(run_dates, default=date.max)
        deltas, counts = run_concurrently(
            spark, lambda: self._growth_after(first_date), get_current_counts
        )

        def get_count_as_of(table: str, current_count: int, run_date: date) -> int:
            return current_count - sum(
                delta[table] for delta in deltas if delta.step > run_date
            )

        return create_small_df(
            spark,
            [
                (day, *(get_count_as_of(*pair, day) for pair in zip(LAYERS, counts)))
                for day in run_dates
            ],
            "run_date date, raw_rows bigint, current_rows bigint, curated_rows bigint",
        )

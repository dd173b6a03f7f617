"""Joins optimized for skewed keys and inputs of very different sizes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from quadlake.actions import union_all
from quadlake.operators.ordering import SkewAwareWindow, last_non_null


def lookup_join(
    rows: DataFrame,
    lookup_table: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``rows``, whose join keys may be skewed, to a ``lookup_table`` with one row per key.

    Adaptive query execution splits a skewed partition only if both sides come directly from the
    join's own shuffle. An aggregated table skips that shuffle because it is already partitioned by
    the key, so a rebalance hint restores it. A small lookup table is still broadcast as usual.
    """
    return rows.join(
        lookup_table.hint("rebalance"), on if isinstance(on, str) else list(on), how
    )


def semi_join_on_keys(
    existing: DataFrame, incoming: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the ``existing`` rows whose key appears in ``incoming``.

    If ``incoming`` is small, Spark broadcasts its keys and scans the large table without a shuffle.
    """
    return existing.join(incoming.select(*keys).distinct(), list(keys), "left_semi")


def as_of_join(
    events: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    event_time: str,
    order_by: Sequence[str],
) -> DataFrame:
    """Add ``version``: the latest version of each event's key at or before ``event_time``, or null.

    The first ``order_by`` column is the version's start time. Both inputs are unioned and windowed
    by key, so cost scales with the sum of their sizes rather than the product, as in a range join.
    """
    version_fields = ", ".join(name for name in versions.columns if name not in keys)
    version_rows = versions.selectExpr(
        *keys,
        f"{order_by[0]} AS _time",
        "false AS _is_event",
        f"struct({', '.join(order_by)}) AS _version_order",
        f"struct({version_fields}) AS _version",
    )
    # Salt with a row hash so events with the same key and time can be spread across window slices.
    event_rows = events.selectExpr(
        "*", f"{event_time} AS _time", "true AS _is_event", "xxhash64(*) AS _spread"
    )
    combined = union_all([version_rows, event_rows])
    window = SkewAwareWindow(
        combined, keys, ["_time", "_is_event", "_version_order", "_spread"]
    )
    forward_filled = window.annotate(combined, version=last_non_null("_version"))
    return forward_filled.filter("_is_event").select(*events.columns, "version")

"""Per-key ordering and window functions that tolerate heavily skewed keys."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadlake.storage.scratch import stage

SLICE_ROWS_SETTING = "spark.quadlake.sliceRows"
DEFAULT_SLICE_ROWS = 5_000
MIN_SLICES = 8
MAX_SLICES = 16_384
SAMPLES_PER_SLICE = 32

# JSON timestamps default to millisecond precision, which would shift the slice boundaries.
_MICROSECOND_TIMESTAMP_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
}


def latest_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """Return the latest row for each key, optionally with the key's row count.

    Partial aggregation runs before the shuffle, so a hot key shuffles one row per input partition.
    """
    value_cols = [name for name in rows.columns if name not in keys]
    agg_exprs = [
        F.expr(
            f"max_by(struct({', '.join(value_cols)}), struct({', '.join(order)})) AS _last"
        )
    ]
    count_cols = [count_as] if count_as else []
    agg_exprs += [F.count("*").alias(name) for name in count_cols]
    return rows.groupBy(*keys).agg(*agg_exprs).select(*keys, "_last.*", *count_cols)


@dataclass(frozen=True)
class WindowMeasure:
    """SQL templates for a window measure that can be computed from consecutive slices of a key.

    Attributes:
        summary: the aggregate computed for each slice.
        carry: the state passed to a slice, derived from the ``{summary}`` of the key's other slices.
        value: the result, computed from a window over one slice and its nullable ``{carry}``.
    """

    summary: str
    carry: str
    value: str


_RUNNING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


def running_total(column: str) -> WindowMeasure:
    """Return a measure for the sum of ``column`` up to and including the current row."""
    return WindowMeasure(
        f"sum({column})",
        f"sum({{summary}}) OVER ({{window}} {_PRECEDING_FRAME})",
        f"sum({column}) OVER ({{window}} {_RUNNING_FRAME}) + coalesce({{carry}}, 0)",
    )


def running_maximum(column: str) -> WindowMeasure:
    """Return a measure for the maximum of ``column`` up to and including the current row."""
    return WindowMeasure(
        f"max({column})",
        f"max({{summary}}) OVER ({{window}} {_PRECEDING_FRAME})",
        f"greatest(max({column}) OVER ({{window}} {_RUNNING_FRAME}), {{carry}})",
    )


def position() -> WindowMeasure:
    """Return a measure for the 1-based row number within each key."""
    return running_total("1L")


def key_row_count() -> WindowMeasure:
    """Return a measure for the total row count of each key."""
    return WindowMeasure(
        "count(*)",
        f"sum({{summary}}) OVER ({{window}} {_UNBOUNDED_FRAME})",
        f"coalesce({{carry}}, count(*) OVER ({{window}} {_UNBOUNDED_FRAME}))",
    )


def lag_value(column: str) -> WindowMeasure:
    """Return a measure for ``column`` in the previous row, null for a key's first row."""
    return WindowMeasure(
        f"max_by({column}, struct({{order}}))",
        "lag({summary}) OVER ({window})",
        f"lag({column}, 1, {{carry}}) OVER ({{window}})",
    )


def lead_value(column: str) -> WindowMeasure:
    """Return a measure for ``column`` in the next row, null for a key's last row."""
    return WindowMeasure(
        f"min_by({column}, struct({{order}}))",
        "lead({summary}) OVER ({window})",
        f"lead({column}, 1, {{carry}}) OVER ({{window}})",
    )


def last_non_null(column: str) -> WindowMeasure:
    """Return a measure that forward-fills ``column`` with its last non-null value."""
    return WindowMeasure(
        f"max_by({column}, if({column} IS NULL, NULL, struct({{order}})))",
        f"last({{summary}}, true) OVER ({{window}} {_PRECEDING_FRAME})",
        f"coalesce(last({column}, true) OVER ({{window}} {_RUNNING_FRAME}), {{carry}})",
    )


class SkewAwareWindow:
    """Compute per-key window measures without sending a hot key to a single task.

    A small sample is used to detect hot keys and range-partition each into slices. Windows run per
    slice, and a table of one summary row per slice carries values across slice boundaries. Results
    are exact for any choice of boundaries; without hot keys the plan is a single regular window.

    ``order`` must be unique within each key. The constructor scans the key and order columns of
    ``rows``, so pass a materialized table rather than an expensive plan. The instance can then be
    reused for any DataFrame with those columns, such as ``rows`` filtered or with added columns.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str], order: Sequence[str]):
        self.keys, self.order = list(keys), list(order)
        self._slice = self._find_slices(rows.select(*self.keys, *self.order))

    def _find_slices(self, df: DataFrame) -> Column | None:
        """Return a slice number column (-1 for non-hot keys), or None if there are no hot keys."""
        row_count = df.count()
        target_rows = int(
            df.sparkSession.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS))
        )
        slice_rows = max(target_rows, row_count // MAX_SLICES)
        if row_count < MIN_SLICES * slice_rows:
            return None
        keys = ", ".join(self.keys)
        order = ", ".join(self.order)
        sort_key = f"struct({keys}, {order})"
        step = min(SAMPLES_PER_SLICE, slice_rows)
        # Every step-th sampled row of a key is a boundary, giving at most about MAX_SLICES of them.
        sampled = (
            df.dropna(subset=self.keys)
            .sample(step / slice_rows, seed=0)
            .selectExpr(
                "*",
                f"row_number() OVER (PARTITION BY {keys} ORDER BY {order}) AS _rank",
            )
            .filter(f"_rank % {step} = 0")
            .selectExpr(
                f"collect_list({sort_key}) AS cuts",
                f"collect_set(xxhash64({keys})) AS hot",
            )
        )
        bounds_json = F.to_json("cuts", _MICROSECOND_TIMESTAMP_OPTIONS).alias("cuts")
        stats = sampled.select(bounds_json, F.size("cuts").alias("size"), "hot").first()
        if not stats.size:
            return None
        bounds_type = sampled.schema["cuts"].dataType
        bounds = F.sort_array(
            F.from_json(F.lit(stats.cuts), bounds_type, _MICROSECOND_TIMESTAMP_OPTIONS)
        )
        strides = [2**power for power in reversed(range(stats.size.bit_length()))]
        binary_search = F.aggregate(
            F.lit(strides),
            F.lit(0),
            lambda index, stride: F.when(
                F.try_element_at(bounds, index + stride) <= F.expr(sort_key),
                index + stride,
            ).otherwise(index),
        )
        is_hot = F.expr(
            f"xxhash64({keys}) IN ({', '.join(f'{key_hash}L' for key_hash in stats.hot)})"
        )
        return F.when(is_hot, binary_search).otherwise(-1)

    def annotate(
        self, rows: DataFrame, *, within: Sequence[str] = (), **measures: WindowMeasure
    ) -> DataFrame:
        """Add one column per measure. ``within`` lists additional window partition columns."""
        partition_cols = [*self.keys, *within]
        keys = ", ".join(partition_cols)
        order = ", ".join(self.order)

        def build_value_exprs(partition_sql: str, carry_sql: str) -> list[str]:
            window = f"PARTITION BY {partition_sql} ORDER BY {order}"
            return [
                f"{measure.value.format(window=window, carry=carry_sql.format(name))} AS {name}"
                for name, measure in measures.items()
            ]

        if self._slice is None:
            return rows.selectExpr("*", *build_value_exprs(keys, "NULL"))
        summary_exprs, carry_exprs = [], []
        cross_slice_window = f"PARTITION BY {keys} ORDER BY _slice"
        for name, measure in measures.items():
            summary_exprs.append(
                F.expr(f"{measure.summary.format(order=order)} AS _summary_{name}")
            )
            carry_sql = measure.carry.format(
                summary=f"_summary_{name}", window=cross_slice_window
            )
            carry_exprs.append(f"{carry_sql} AS _carry_{name}")
        sliced = rows.withColumn("_slice", self._slice)
        carry_values = (
            sliced.filter("_slice >= 0")
            .groupBy(*partition_cols, "_slice")
            .agg(*summary_exprs)
            .selectExpr(*partition_cols, "_slice", *carry_exprs)
        )
        joined = sliced.join(carry_values, [*partition_cols, "_slice"], "left")
        return joined.selectExpr(
            *rows.columns, *build_value_exprs(f"{keys}, _slice", "_carry_{}")
        )

    def settle(self, rows: DataFrame) -> DataFrame:
        """Materialize an expensive input if hot keys would make `annotate` compute it twice."""
        return rows if self._slice is None else stage(rows)

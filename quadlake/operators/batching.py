"""Assign rows to batches without collecting an entire group in a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadlake.operators.ordering import SkewAwareWindow, key_row_count, position
from quadlake.storage.scratch import stage

# Bin packing is sequential, so each group is split into shards of about this many batches by weight.
# The last batch of each shard may be underfilled, which affects at most one batch in 32.
BATCHES_PER_SHARD = 64


def _require_positive(name: str, value: int | str) -> None:
    if isinstance(value, int) and value < 1:
        raise ValueError(f"{name} must be at least 1, not {value}")


def assign_fixed_size_batches(
    rows: DataFrame, groups: Sequence[str], order_by: Sequence[str], batch_size: int
) -> DataFrame:
    """Add ``batch_no`` and ``slot`` by splitting each group into consecutive batches.

    Every batch has ``batch_size`` rows, except that a group's last batch may be smaller.
    """
    _require_positive("The batch size", batch_size)
    numbered = SkewAwareWindow(rows, groups, order_by).annotate(
        rows, _position=position()
    )
    return numbered.selectExpr(
        *rows.columns,
        f"(_position - 1) DIV {batch_size} + 1 AS batch_no",
        f"int((_position - 1) % {batch_size} + 1) AS slot",
    )


def assign_even_batches(
    rows: DataFrame, groups: Sequence[str], order_by: Sequence[str], num_batches: int
) -> DataFrame:
    """Add ``batch_no`` and ``batch_size`` by splitting each group as evenly as possible.

    Each group gets up to ``num_batches`` consecutive batches, with the larger batches first.
    """
    _require_positive("The number of parts", num_batches)
    numbered = SkewAwareWindow(rows, groups, order_by).annotate(
        rows, _position=position(), _size=key_row_count()
    )
    base_size = f"(_size DIV {num_batches})"
    num_large_batches = f"(_size % {num_batches})"
    in_large_batch = f"_position <= {num_large_batches} * ({base_size} + 1)"
    batch_size = f"{base_size} + if({in_large_batch}, 1, 0)"
    return numbered.selectExpr(
        *rows.columns,
        f"(_position - 1 - if({in_large_batch}, 0, {num_large_batches})) DIV ({batch_size}) + 1 AS batch_no",
        f"{batch_size} AS batch_size",
    )


def _with_shard(
    rows: DataFrame, groups: list[str], item: str, weight_limit: int | str
) -> DataFrame:
    """Add ``_shard`` based on the item's hash and its group's weight, independent of row order."""
    # Clamp weights: an oversized item fills only one batch, and a zero-weight item still uses memory.
    total_weight = f"sum(least(greatest(weight, 1), {weight_limit}))"
    shard_counts = rows.groupBy(*groups).agg(
        F.expr(
            f"greatest(1, {total_weight} DIV ({weight_limit} * {BATCHES_PER_SHARD}L)) AS _shards"
        )
    )
    shard_expr = f"pmod(xxhash64({item}), _shards) AS _shard"
    return rows.join(stage(shard_counts), groups).selectExpr(*rows.columns, shard_expr)


def _pack(
    rows: DataFrame,
    groups: Sequence[str],
    item: str,
    weight_limit: int | str,
    is_full_expr: str,
) -> DataFrame:
    _require_positive("The limit", weight_limit)
    sharded = _with_shard(rows, list(groups), item, weight_limit)
    shard_keys = [*groups, "_shard"]
    # Compute each batch's start index in a single pass over the shard's weights.
    starts_expr = f"""aggregate(
        members.weight,
        named_struct('seen', 0, 'load', 0L, 'starts', array(1)),
        (open, weight) -> if(open.seen > 0 AND {is_full_expr},
            named_struct('seen', open.seen + 1, 'load', bigint(weight),
                         'starts', concat(open.starts, array(open.seen + 1))),
            named_struct('seen', open.seen + 1, 'load', open.load + weight, 'starts', open.starts)),
        open -> open.starts)"""

    def pack_shards(*fields: str) -> DataFrame:
        members_expr = (
            f"sort_array(collect_list(struct({item}, {', '.join(fields)}))) AS members"
        )
        return (
            sharded.groupBy(*shard_keys)
            .agg(F.expr(members_expr))
            .selectExpr("*", f"{starts_expr} AS _starts")
        )

    offset_expr = f"sum(_batches) OVER (PARTITION BY {', '.join(groups)} ORDER BY _shard) - _batches"
    offsets = (
        pack_shards("weight")
        .selectExpr(*shard_keys, "size(_starts) AS _batches")
        .selectExpr(*shard_keys, f"{offset_expr} AS _offset")
    )
    batches_expr = """transform(_starts, (start, n) ->
        slice(members, start, coalesce(get(_starts, n + 1), size(members) + 1) - start))"""
    return (
        pack_shards(*(name for name in rows.columns if name not in (*groups, item)))
        .join(offsets, shard_keys)
        .selectExpr(
            *groups, "_offset", f"posexplode({batches_expr}) AS (_place, members)"
        )
        .selectExpr(*groups, "_offset + _place + 1 AS batch_no", "members")
    )


def pack_up_to(
    rows: DataFrame, groups: Sequence[str], item: str, cap: int | str
) -> DataFrame:
    """Pack whole items into batches, closing each before its ``weight`` would exceed ``cap``.

    Returns one row per batch with ``batch_no`` and ``members``. ``item`` names a column that is
    unique within a group, and ``cap`` is a number or a SQL expression over the group columns. The
    result does not depend on input order. ``rows`` is read twice, so stage expensive plans first.
    """
    return _pack(rows, groups, item, cap, f"open.load + weight > {cap}")


def pack_until(
    rows: DataFrame, groups: Sequence[str], item: str, threshold: int | str
) -> DataFrame:
    """Like `pack_up_to`, but close a batch as soon as its ``weight`` reaches ``threshold``."""
    return _pack(rows, groups, item, threshold, f"open.load >= {threshold}")


BATCH_WEIGHT_SQL = "aggregate(members.weight, 0L, (total, weight) -> total + weight)"


def explode_batch_members(batches: DataFrame) -> DataFrame:
    """Explode packed batches into one row per member, with its 1-based position as ``slot``."""
    batch_cols = [name for name in batches.columns if name != "members"]
    return batches.selectExpr(
        *batch_cols, "posexplode(members) AS (_place, _member)"
    ).selectExpr(*batch_cols, "_member.*", "_place + 1 AS slot")

"""Filter rows by an arbitrarily large set of IDs without shuffling the rows.

A semi join shuffles the wide rows once the ID set is too large to broadcast. A Bloom filter uses
three bytes per ID, has no false negatives and has a false positive rate of about 0.1%. This module
stores a blocked Bloom filter (Putze, Sanders and Singler, 2007) as a table: each ID sets one bit in
each of its block's eight words, so an aggregation builds the filter and a broadcast join applies it.
"""

import math
from collections.abc import Callable
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadlake.actions import union_all
from quadlake.storage.scratch import stage

# Limits each broadcast filter to about 50 MB.
IDS_PER_FILTER = 16_000_000

_WORDS, _IDS_PER_BLOCK = 8, 32


def _build_bloom_filter(
    target_ids: DataFrame, id_col: str, num_ids: int
) -> tuple[DataFrame, Column]:
    """Return the blocks of a filter sized for ``num_ids`` and the join condition that probes it."""
    block_index = F.expr(f"pmod(xxhash64({id_col}), {num_ids // _IDS_PER_BLOCK + 1})")
    hash_expr = f"xxhash64({id_col}, 'bits')"
    bit_masks = {
        f"word{word}": F.expr(
            f"shiftleft(1L, int(shiftright({hash_expr}, {6 * word}) & 63))"
        )
        for word in range(_WORDS)
    }
    word_aggs = (F.bit_or(mask).alias(word) for word, mask in bit_masks.items())
    blocks = target_ids.groupBy(block_index.alias("block")).agg(*word_aggs)
    might_contain = blocks["block"] == block_index
    for word, mask in bit_masks.items():
        might_contain &= blocks[word].bitwiseAND(mask) != 0
    return F.broadcast(blocks), might_contain


def apply_bloom_filter(
    rows: DataFrame, target_ids: DataFrame, id_col: str, num_ids: int
) -> DataFrame:
    """Return the ``rows`` whose ``id_col`` is in ``target_ids``, plus any false positives.

    ``num_ids`` is the approximate number of target IDs and determines the filter size.
    """
    return rows.join(*_build_bloom_filter(target_ids, id_col, num_ids), "left_semi")


class BloomSplit(NamedTuple):
    """A table split into possible matches (``candidates``) and definite non-matches (``others``)."""

    candidates: DataFrame
    others: DataFrame


def split_by_bloom_filter(
    rows: DataFrame,
    target_ids: DataFrame,
    id_col: str,
    ids_per_filter: int = IDS_PER_FILTER,
) -> BloomSplit:
    """Split ``rows`` by whether their integer ID might be in the materialized ``target_ids``.

    Only the candidates need to be shuffled in a subsequent join. The filter is sized for at most
    ``ids_per_filter`` IDs; beyond that, false positives increase until every row is a candidate.
    """
    ids = target_ids.select(id_col).dropna()
    bloom_filter = _build_bloom_filter(
        ids, f"bigint({id_col})", min(ids.count(), ids_per_filter)
    )
    return BloomSplit(
        rows.join(*bloom_filter, "left_semi"), rows.join(*bloom_filter, "left_anti")
    )


def apply_to_candidates(
    transform: Callable[[DataFrame], DataFrame],
    rows: DataFrame,
    target_ids: DataFrame,
    id_col: str,
    ids_per_filter: int = IDS_PER_FILTER,
) -> DataFrame:
    """Apply an expensive ``transform`` to rows whose integer ID is in the materialized ``target_ids``.

    A few false positives may also be transformed. If there are too many IDs for one filter, they are
    processed sequentially in ranges. When files are clustered by ID, each range reads only its files.
    """
    ids = target_ids.select(id_col)
    num_ids = ids.count()
    sql_conf = ids.sparkSession._jsparkSession.sessionState().conf()
    if 8 * num_ids <= sql_conf.autoBroadcastJoinThreshold():
        return transform(rows.join(F.broadcast(ids), id_col, "left_semi"))
    if num_ids <= ids_per_filter:
        return transform(apply_bloom_filter(rows, ids, id_col, num_ids))
    num_ranges = math.ceil(num_ids / ids_per_filter)
    results = []
    quantiles = [i / num_ranges for i in range(1, num_ranges)]
    boundaries = ids.agg(
        F.percentile_approx(id_col, quantiles, 100 * num_ranges)
    ).first()[0]
    for low, high in pairwise(sorted({-(2**63), *boundaries, 2**63})):
        in_range = F.col(id_col).between(low, high - 1)
        candidates = apply_bloom_filter(
            rows.filter(in_range), ids.filter(in_range), id_col, num_ids // num_ranges
        )
        results.append(stage(transform(candidates)))
    return union_all(results)

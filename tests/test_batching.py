import random

import pytest

from quadlake.actions import create_small_df
from quadlake.operators import batching
from tests.helpers import assert_same_rows
from tests.model import laws
from tests.model.base import group_rows


def items(spark, weights):
    rows = [("run", item, weight) for item, weight in enumerate(weights)]
    return create_small_df(spark, rows, "run string, item int, weight bigint")


def collect_batch_numbers(batched_df):
    return [row.batch_no for row in batched_df.orderBy("item").collect()]


def test_assigns_fixed_size_batches(spark):
    batched_df = batching.assign_fixed_size_batches(
        items(spark, [1] * 7), ["run"], ["item"], 3
    )
    assert collect_batch_numbers(batched_df) == [1, 1, 1, 2, 2, 2, 3]


@pytest.mark.parametrize(
    "parts, expected", [(3, [1, 1, 1, 2, 2, 3, 3]), (5, [1, 2]), (1, [1, 1])]
)
def test_assigns_even_batches(spark, parts, expected):
    df = items(spark, [1] * len(expected))
    assert (
        collect_batch_numbers(
            batching.assign_even_batches(df, ["run"], ["item"], parts)
        )
        == expected
    )


@pytest.mark.parametrize(
    "pack, expected",
    [(batching.pack_up_to, [1, 1, 2, 3, 4]), (batching.pack_until, [1, 1, 1, 2, 3])],
)
def test_items_are_not_split_across_batches(spark, pack, expected):
    batches_df = pack(items(spark, [4, 4, 4, 11, 1]), ["run"], "item", 10)
    assert collect_batch_numbers(batching.explode_batch_members(batches_df)) == expected


@pytest.mark.parametrize(
    "pack, check",
    [
        (batching.pack_up_to, laws.assert_capped),
        (batching.pack_until, laws.assert_filled),
    ],
)
def test_multi_shard_packing_is_valid_and_independent_of_row_order(spark, pack, check):
    choice = random.Random(0).choice
    rows = [(choice("aaab"), item, choice([0, 1, 2, 3, 7, 40])) for item in range(8000)]

    def pack_and_collect(input_rows):
        df = create_small_df(spark, input_rows, "run string, item int, weight bigint")
        members_df = batching.explode_batch_members(pack(df, ["run"], "item", 20))
        return members_df.select(*df.columns, "batch_no", "slot").collect()

    members = pack_and_collect(rows)
    assert_same_rows([row[:3] for row in members], rows)
    for run_rows in group_rows(members, "run").values():
        batches = laws.batch_weights(run_rows)
        assert len(batches) > 4 * batching.BATCHES_PER_SHARD
        check(batches, 20)
    assert_same_rows(pack_and_collect(rows[::-1]), members)


def test_rejects_zero_batch_size(spark):
    with pytest.raises(ValueError, match="at least 1"):
        batching.assign_fixed_size_batches(items(spark, [1]), ["run"], ["item"], 0)

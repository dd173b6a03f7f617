"""Run a small Python helper over columns, one Arrow batch at a time."""

import functools
import sys
from collections.abc import Callable, Iterator, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# As many frames as a worker has memory for; a level of nesting takes one or two.
RECURSION_LIMIT = 2_000_000
# As Python objects, arguments and results take many times their bytes, so only a slice is unpacked.
SLICE_BYTES = 256 << 10


def _escape_surrogates(value: Any) -> Any:
    if isinstance(value, str):
        return value.encode("utf-8", "backslashreplace").decode("utf-8")
    if isinstance(value, (list, tuple)):
        return type(value)(map(_escape_surrogates, value))
    return value


def to_arrow(values: list, arrow_type: pa.DataType) -> pa.Array:
    """Build an array; half a surrogate pair, which UTF-8 cannot hold, keeps its JSON escape."""
    try:
        return pa.array(values, arrow_type)
    except UnicodeEncodeError:
        return pa.array(_escape_surrogates(values), arrow_type)


def _iter_slices(columns: Sequence[pa.Array]) -> Iterator[Sequence[pa.Array]]:
    """Consecutive rows of at most `SLICE_BYTES`. A longer row is a slice of its own."""
    half = len(columns[0]) // 2
    if half and sum(column.nbytes for column in columns) > SLICE_BYTES:
        yield from _iter_slices([column[:half] for column in columns])
        yield from _iter_slices([column[half:] for column in columns])
    else:
        yield columns


def make_arrow_udf(helper: Callable, return_type: str) -> Callable[..., Column]:
    """Turn a helper into an Arrow UDF that runs once per distinct input of a slice."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply_to_slice(columns: Sequence[pa.Array]) -> pa.Array:
        arguments = (column.to_pylist() for column in columns)
        return to_arrow(list(map(functools.cache(helper), *arguments)), arrow_type)

    def apply(*columns: pa.Array) -> pa.Array:
        sys.setrecursionlimit(max(sys.getrecursionlimit(), RECURSION_LIMIT))
        return pa.concat_arrays(list(map(apply_to_slice, _iter_slices(columns))))

    apply.__name__ = helper.__name__.lstrip("_")
    return F.arrow_udf(apply, spark_type)


def expand_struct(struct: Column) -> Column:
    """Select a struct's fields as columns, computing it exactly once.

    Catalyst copies an expression into every filter that it pushes past a projection, which would
    parse each document again. Filters on a generator's output stay where they are.
    """
    return F.inline(F.array(struct))

"""Shared assertions and builders."""

from collections import Counter
from pathlib import Path
from urllib.parse import urlparse
from urllib.request import url2pathname

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quadlake.sources.tables import SCHEMAS
from tests.model import laws, get_reference_model


def to_multiset(rows):
    """Convert the rows of a DataFrame or list to a multiset of tuples."""
    rows = rows.collect() if hasattr(rows, "collect") else rows
    return Counter(
        tuple(tuple(v) if isinstance(v, list) else v for v in row) for row in rows
    )


def assert_same_rows(actual, expected):
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    extra = list(actual - expected)
    missing = list(expected - actual)
    assert not extra and not missing, (
        f"{len(extra)} unexpected rows, such as {sorted(extra, key=repr)[:2]}, and"
        f" {len(missing)} missing rows, such as {sorted(missing, key=repr)[:2]}"
    )


def assert_matches_model(name, rows, folder):
    """Compare a query's collected rows with the brute-force reference, or check its invariants."""
    model = get_reference_model(folder)
    if hasattr(model, name):
        assert_same_rows(rows, getattr(model, name)())
    else:
        getattr(laws, name)(model, rows)


def assert_expected_schema(name, result):
    """Consumers rely on a query's column names and types, which result_columns.txt lists."""
    schema_lines = (
        Path(__file__).with_name("result_columns.txt").read_text().splitlines()
    )
    expected_schema = dict(line.split(": ") for line in schema_lines)[name]
    assert ", ".join(map(" ".join, result.dtypes)) == expected_schema


def write_rows(path, table, rows):
    """Write dict rows of an input table as one Parquet file; missing columns are null."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path, row_group_size=50)


def write_inputs(folder, **tables):
    """Write all input tables to a folder; tables that are not given are empty."""
    for name in SCHEMAS:
        write_rows(f"{folder}/{name}.parquet", name, tables.get(name, ()))
    return str(folder)


def get_physical_plan(rows):
    """Return the physical plan as text. It is the final plan if the DataFrame was collected."""
    return rows._jdf.queryExecution().executedPlan().toString()


def list_files(folder):
    return sorted(path for path in Path(folder).rglob("*") if path.is_file())


def dump_parquet_contents(folder):
    """Return every column of every Parquet file under a folder as text."""
    tables = (pq.ParquetFile(path).read() for path in Path(folder).rglob("*.parquet"))
    return "\n".join(
        str(column.to_pylist()) for table in tables for column in table.columns
    )


def sum_plan_metric(rows, node_prefix, name):
    """Execute a DataFrame and sum a metric over plan nodes whose names start with the prefix."""

    def sum_subtree(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_subtree(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_subtree(node.plan())
        node_value = (
            node.metrics().apply(name).value()
            if node.nodeName().startswith(node_prefix)
            else 0
        )
        return node_value + sum(
            sum_subtree(node.children().apply(i)) for i in range(node.children().size())
        )

    rows.collect()
    return sum_subtree(rows._jdf.queryExecution().executedPlan())


def count_input_file_rows(rows):
    """Return the total number of rows in a DataFrame's input files."""
    return sum(
        pq.read_metadata(url2pathname(urlparse(f).path)).num_rows
        for f in rows.inputFiles()
    )

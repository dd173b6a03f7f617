"""Redact, project and check documents stored as nested typed columns.

Implements the rules of `json_values` as native Spark expressions generated from a column's schema.
No document is parsed or leaves the JVM, and Parquet scans read only the retained fields. Structs
and string-keyed maps are treated as objects, and null fields as missing. Names must match exactly.
"""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructType,
    VariantType,
)

# Parquet does not support empty structs, so an object with no fields left gets this null field.
PLACEHOLDER_FIELD = "_empty"


def _is_string_keyed_map(dtype: DataType) -> bool:
    return isinstance(dtype, MapType) and isinstance(dtype.keyType, StringType)


def _is_container(dtype: DataType) -> bool:
    return isinstance(dtype, (StructType, ArrayType)) or _is_string_keyed_map(dtype)


def _get_fields(
    value: Column, dtype: DataType, names: Iterable[str]
) -> dict[str, tuple]:
    """Map each of the ``names`` that can exist in ``dtype`` to its (column, data type)."""
    if isinstance(dtype, StructType):
        return {
            f.name: (value.getField(f.name), f.dataType)
            for f in dtype
            if f.name in names
        }
    return {
        name: (value[name], dtype.valueType)
        for name in names
        if _is_string_keyed_map(dtype)
    }


def _nullable_struct(source: Column, fields: dict[str, Column]) -> Column:
    fields = fields or {PLACEHOLDER_FIELD: F.lit(None).cast("boolean")}
    return F.when(
        source.isNotNull(),
        F.struct(*(item.alias(name) for name, item in fields.items())),
    )


def _any(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, F.lit(False))


def redact(
    value: Column, dtype: DataType, denylist: dict, keeps_type: bool = False
) -> Column:
    """Remove the fields at the leaves of the ``denylist`` key tree, traversing objects only.

    Map values share one type, so struct fields nested in a map are set to null instead of dropped.
    """
    if isinstance(dtype, VariantType):
        raise ValueError(
            f"A VARIANT may hide {sorted(denylist)}; give that field a type"
        )
    if isinstance(dtype, StructType):
        fields = {}
        for name, (item, item_type) in _get_fields(value, dtype, dtype.names).items():
            if name not in denylist:
                fields[name] = item
            elif denylist[name]:
                fields[name] = redact(item, item_type, denylist[name], keeps_type)
            elif keeps_type:
                fields[name] = F.lit(None).cast(item_type)
        return _nullable_struct(value, fields)
    if not _is_string_keyed_map(dtype):
        return value

    def redact_entry(key: Column, item: Column) -> Column:
        result = item
        for name in filter(denylist.get, denylist):
            redacted = redact(item, dtype.valueType, denylist[name], keeps_type=True)
            result = F.when(key == name, redacted).otherwise(result)
        return result

    drop_keys = [name for name, subtree in denylist.items() if not subtree]
    return F.transform_values(
        F.map_filter(value, lambda key, _: ~key.isin(drop_keys)), redact_entry
    )


def project(value: Column, dtype: DataType, allowlist: dict) -> Column:
    """Prune the value and its schema to the leaves of the ``allowlist`` tree, traversing arrays.

    A scalar is dropped if the tree expects fields below it. Containers left empty are kept.
    """
    if not allowlist:
        return value
    if not isinstance(dtype, ArrayType):
        projected_fields = {
            name: project(item, item_type, allowlist[name])
            for name, (item, item_type) in _get_fields(value, dtype, allowlist).items()
            if not allowlist[name] or _is_container(item_type)
        }
        return _nullable_struct(value, projected_fields)
    if not _is_container(dtype.elementType):
        return F.slice(value, 1, 0)
    non_null_items = F.array_compact(value)
    return F.transform(
        non_null_items, lambda item: project(item, dtype.elementType, allowlist)
    )


def has_any_path(value: Column, dtype: DataType, tree: dict) -> Column:
    """Return whether any field at the leaves of a key tree is non-null, traversing objects only."""
    return _any(
        has_any_path(item, item_type, tree[name]) if tree[name] else item.isNotNull()
        for name, (item, item_type) in _get_fields(value, dtype, tree).items()
    )


def is_meaningful(
    value: Column, dtype: DataType, identity: dict, excluded: dict | None = None
) -> Column:
    """Return whether any leaf is outside the ``identity`` key tree and nested references by it."""
    if not _is_container(dtype):
        return value.isNotNull()
    if isinstance(dtype, ArrayType):
        any_match = F.exists(
            value, lambda item: is_meaningful(item, dtype.elementType, identity, {})
        )
        return F.coalesce(any_match, F.lit(False))
    excluded = identity if excluded is None else excluded
    conditions = []
    names = dtype.names if isinstance(dtype, StructType) else [*(excluded | identity)]
    for name, (item, item_type) in _get_fields(value, dtype, names).items():
        has_data = is_meaningful(item, item_type, identity, excluded.get(name, {}))
        if name not in excluded and identity.get(name):
            conditions.append(has_data & ~has_any_path(item, item_type, identity[name]))
        elif excluded.get(name, True):
            conditions.append(has_data)
    if isinstance(dtype, MapType):
        other_values = F.map_values(
            F.map_filter(value, lambda key, _: ~key.isin(names))
        )
        conditions.append(
            is_meaningful(other_values, ArrayType(dtype.valueType), identity)
        )
    return _any(conditions)

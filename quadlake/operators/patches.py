"""Deep-merge a table of patches into a table of documents.

Patches must be applied in order, and a key may have any number of them. Each patch is therefore
split into leaf patches that set one path each. Only the latest leaf patch of each kind (empty object
or other value) at a path can affect the result, and Spark selects those with partial aggregation
before the shuffle. The merge work per key is then bounded by the number of paths in the document
rather than the number of patches.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadlake.entities import Entity
from quadlake.functions.arrow import make_arrow_udf
from quadlake.functions.json_values import parse, render, try_parse

PATCH_ORDER = ("submitted_at", "patch_id")


def _iter_leaf_patches(
    value, prefix: tuple[str, ...]
) -> Iterator[tuple[tuple[str, ...], bool, object]]:
    """Yield each leaf's path, whether it is an empty object, and a patch that sets only that leaf."""
    if not isinstance(value, dict) or not value:
        yield prefix, isinstance(value, dict), value
        return
    for key, child in value.items():
        for path, is_object, leaf_patch in _iter_leaf_patches(child, (*prefix, key)):
            yield path, is_object, {key: leaf_patch}


def _split_patch(text: str | None) -> list[tuple[str, bool, str]]:
    patch = try_parse(text)
    leaf_patches = _iter_leaf_patches(patch, ()) if isinstance(patch, dict) else ()
    return [
        (render(path), is_object, render(leaf_patch))
        for path, is_object, leaf_patch in leaf_patches
    ]


def _deep_merge(target: dict, patch: dict) -> None:
    for key, value in patch.items():
        if isinstance(value, dict) and isinstance(target.get(key), dict):
            _deep_merge(target[key], value)
        else:
            target[key] = value


def _apply_pieces(text: str | None, pieces: str | None) -> str:
    document = parse(text or "{}")
    for leaf_patch in parse(f"[{pieces or ''}]"):
        _deep_merge(document, leaf_patch)
    return render(document)


def apply_patches(current: DataFrame, patches: DataFrame, entity: Entity) -> DataFrame:
    """Return every document with its patches merged in and the number of ``patches`` applied.

    Objects are merged recursively; any other patch value, including null, overwrites the existing
    one. A key without a document starts from an empty one. Patches that have a null key or are not
    JSON objects are ignored.
    """
    keys = list(entity.keys)
    order = ", ".join(PATCH_ORDER)
    leaf_schema = "struct<path: string, is_object: boolean, piece: string>"
    leaf_patches = make_arrow_udf(_split_patch, f"array<{leaf_schema}>")("patch")
    compacted_patches = (
        patches.dropna(subset=keys)
        .dropDuplicates(["patch_id"])
        .select(*keys, *PATCH_ORDER, F.posexplode(leaf_patches).alias("place", "part"))
        .groupBy(*keys, "part.path", "part.is_object")
        .agg(
            F.expr(f"max(struct({order}, part.piece AS piece)) AS last"),
            F.expr("count_if(place = 0) AS patches"),
        )
        .groupBy(*keys)
        .agg(
            F.expr("array_join(sort_array(collect_list(last)).piece, ',') AS pieces"),
            F.expr("sum(patches) AS patches"),
        )
    )
    merged = make_arrow_udf(_apply_pieces, "string")(entity.document, "pieces")
    return (
        current.select(*keys, entity.document)
        .join(compacted_patches, keys, "full")
        .select(
            *keys,
            merged.alias(entity.document),
            F.expr("coalesce(patches, 0) AS patches"),
        )
    )

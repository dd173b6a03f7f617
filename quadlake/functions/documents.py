"""Column functions that operate on whole JSON objects of any schema."""

from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import Column

from quadlake.functions import json_values
from quadlake.functions.arrow import make_arrow_udf
from quadlake.functions.json_values import key_tree, leaves, members, parse, render

KEY_COUNTS_SCHEMA = (
    "array<struct<path: string, json_type: string, occurrences: bigint>>"
)
_JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    bool: "boolean",
    type(None): "null",
}


def build_allowlist_tree(paths: Iterable[str]) -> dict:
    """The key tree of paths such as ``/email/address``; a longer path narrows its prefix."""
    return key_tree(path.lstrip("/").split("/") for path in paths)


def build_key_tree(dotted_paths: Iterable[str]) -> dict:
    """Build a key tree from dotted paths such as ``v2.courseId``."""
    return key_tree(path.split(".") for path in dotted_paths)


def _may_have_key(text: str, keys: Iterable[str]) -> bool:
    """Prefilter to skip parsing: a key can only be present literally or via an escape sequence."""
    return "\\" in text or any(f'"{key}"' in text for key in keys)


def canonical_json(document: Column | str) -> Column:
    """Return the document as canonical JSON."""

    def canonicalize(text):
        return render(parse(text))

    return make_arrow_udf(canonicalize, "string")(document)


def fingerprint(document: Column | str) -> Column:
    """Return a content hash of the document that ignores ordering and formatting."""

    def compute_fingerprint(text):
        return None if text is None else json_values.fingerprint(parse(text))

    return make_arrow_udf(compute_fingerprint, "string")(document)


def canonicalize_and_fingerprint(
    document: Column | str, field_name: str, redacted_paths: Sequence[str] = ()
) -> Column:
    """Return a struct of the canonical JSON, as ``field_name``, and the fingerprint in one parse.

    The fields at the dotted ``redacted_paths`` are removed first.
    """

    def canonicalize_and_hash(text):
        value = parse(text)
        json_values.remove(value, redacted_paths)
        return render(value), json_values.fingerprint(value)

    return make_arrow_udf(
        canonicalize_and_hash, f"{field_name} string, fingerprint string"
    )(document)


def project(document: Column | str, paths: Iterable[str]) -> Column:
    """Project the document onto an allowlist of paths and return it as canonical JSON."""
    allowlist = build_allowlist_tree(paths)

    def apply_allowlist(text):
        return render(json_values.project(parse(text), allowlist))

    return make_arrow_udf(apply_allowlist, "string")(document)


def redact(document: Column | str, dotted_paths: Iterable[str]) -> Column:
    """Return a struct of ``removed`` (field count) and ``scrubbed`` (JSON, null if unchanged)."""
    paths = tuple(dotted_paths)
    leaf_keys = [path.rpartition(".")[2] for path in paths]

    def redact_fields(text):
        value = parse(text) if _may_have_key(text, leaf_keys) else None
        num_removed = json_values.remove(value, paths)
        return num_removed, render(value) if num_removed else None

    return make_arrow_udf(redact_fields, "removed int, scrubbed string")(document)


def is_meaningful(document: Column | str, identity_paths: Iterable[str]) -> Column:
    """Return whether the document contains any data besides its identity fields."""
    identity_tree = build_key_tree(identity_paths)

    def has_non_identity_data(text):
        return json_values.is_meaningful(parse(text), identity_tree)

    return make_arrow_udf(has_non_identity_data, "boolean")(document)


def count_keys(document: dict) -> list[tuple[str, str, int]]:
    """Count the keys of one parsed document, returning entries that match `KEY_COUNTS_SCHEMA`."""
    path_types = [
        (path, _JSON_TYPES.get(type(item), "number"))
        for path, _, item in members(document)
    ]
    return [
        (path, json_type, count)
        for (path, json_type), count in Counter(path_types).items()
    ]


def key_counts(document: Column | str) -> Column:
    """Count the occurrences of object keys by (path, json_type)."""

    def parse_and_count_keys(text):
        return count_keys(parse(text))

    return make_arrow_udf(parse_and_count_keys, KEY_COUNTS_SCHEMA)(document)


def find_key_paths(document: Column | str, names: Iterable[str]) -> Column:
    """Return the distinct paths at any depth whose last key is in ``names``, ignoring ASCII case."""
    target_keys = {name.lower() for name in names}

    def find_keys(text):
        entries = (
            members(parse(text)) if _may_have_key(text.lower(), target_keys) else ()
        )
        return sorted(
            {
                path
                for path, key, _ in entries
                if key.isascii() and key.lower() in target_keys
            }
        )

    return make_arrow_udf(find_keys, "array<string>")(document)


def leaf_paths(document: Column | str) -> Column:
    """Return the sorted, distinct paths that hold a string, number or boolean."""

    def list_leaf_paths(text):
        return sorted({path for path, _ in leaves(parse(text))})

    return make_arrow_udf(list_leaf_paths, "array<string>")(document)


def populated_paths(document: Column | str) -> Column:
    """Return the paths that a policy can reference and that have a leaf at or below them."""

    def collect_paths(value, path, paths):
        if isinstance(value, dict):
            # A policy cannot reference a key that contains a slash, or any of its descendants.
            has_leaf = [
                collect_paths(item, f"{path}/{key}", set() if "/" in key else paths)
                for key, item in value.items()
            ]
        elif isinstance(value, list):
            has_leaf = [collect_paths(item, path, paths) for item in value]
        else:
            has_leaf = [value is not None]
        if True in has_leaf:
            paths.add(path)
        return True in has_leaf

    def list_populated_paths(text):
        paths = set()
        collect_paths(parse(text), "", paths)
        return sorted(paths - {""})

    return make_arrow_udf(list_populated_paths, "array<string>")(document)


def leaf_values(document: Column | str) -> Column:
    """Return every leaf as (path, leaf_value), with the value as canonical JSON."""

    def list_leaves(text):
        return [(path, render(value)) for path, value in leaves(parse(text))]

    return make_arrow_udf(
        list_leaves, "array<struct<path: string, leaf_value: string>>"
    )(document)


class VersionPairParser:
    """Parses (old, new) document pairs, caching the new one in case it is the next pair's old."""

    def __init__(self):
        self._text = self._document = None

    def __call__(self, old_text: str, new_text: str) -> tuple[dict, dict]:
        old = self._document if old_text == self._text else parse(old_text)
        self._text, self._document = new_text, parse(new_text)
        return old, self._document


def diff_leaves(before: Column | str, after: Column | str) -> Column:
    """Return each (path, leaf_value) whose count differs between two documents, with the delta."""
    parse_pair = VersionPairParser()

    def compare_leaves(old_text, new_text):
        old, new = json_values.differing_parts(*parse_pair(old_text, new_text))
        deltas = Counter([(path, render(value)) for path, value in leaves(new)])
        deltas.subtract([(path, render(value)) for path, value in leaves(old)])
        return [
            (path, value, delta) for (path, value), delta in deltas.items() if delta
        ]

    entry_schema = "struct<path: string, leaf_value: string, delta: bigint>"
    return make_arrow_udf(compare_leaves, f"array<{entry_schema}>")(before, after)

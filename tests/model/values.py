"""Simple reference implementations of the JSON operations, sharing no code with the library."""

import json
import sys
from collections import Counter
from decimal import Decimal

# Some edge-case documents are nested beyond Python's default recursion limit.
sys.setrecursionlimit(50_000)

ABSENT = object()
INVALID = object()


def load(json_text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(
            json_text,
            parse_int=Decimal,
            parse_float=Decimal,
            parse_constant=reject_constant,
        )
    except (TypeError, ValueError):
        return INVALID


def dump(value):
    match value:
        case dict():
            return (
                "{"
                + ",".join(f"{dump(k)}:{dump(value[k])}" for k in sorted(value))
                + "}"
            )
        case list():
            return "[" + ",".join(map(dump, value)) + "]"
        case Decimal():
            whole, _, fraction = f"{value:f}".partition(".")
            return (
                "0"
                if value == 0
                else f"{whole}.{fraction.rstrip('0')}".removesuffix(".")
            )
    return json.dumps(value, ensure_ascii=False)


def get(value, *keys):
    for key in keys:
        if not isinstance(value, dict) or key not in value:
            return ABSENT
        value = value[key]
    return value


def text(value, absent=None, null=None):
    if value is ABSENT:
        return absent
    if value is None:
        return null
    return value if isinstance(value, str) else dump(value)


def array(value):
    return value if isinstance(value, list) else []


def is_id(value):
    return isinstance(value, str) and value != ""


def is_leaf(value):
    return isinstance(value, (str, bool, Decimal))


def identity(value):
    """Return a hashable canonical form that is equal if and only if documents are equivalent."""
    if value is None or value in ({}, []):
        return None
    if isinstance(value, dict):
        return "object", frozenset((key, identity(item)) for key, item in value.items())
    if isinstance(value, list):
        return "array", frozenset(Counter(map(identity, value)).items())
    return type(value).__name__, value


def at(value, path):
    """Return all values at a path, flattening arrays at every level."""
    keys = path.split("/")[1:] if isinstance(path, str) else path
    if isinstance(value, list):
        return [result for item in value for result in at(item, keys)]
    if not keys:
        return [value]
    child = get(value, keys[0])
    return [] if child is ABSENT else at(child, keys[1:])


def members(value, keys=()):
    """Recursively yield (key path, value) for every object member."""
    if isinstance(value, list):
        for item in value:
            yield from members(item, keys)
    elif isinstance(value, dict):
        for key, item in value.items():
            yield (*keys, key), item
            yield from members(item, (*keys, key))


def format_path(keys):
    return "".join(f"/{key}" for key in keys)


def leaves(value):
    return [
        (format_path(keys), leaf)
        for keys, item in members(value)
        for leaf in at(item, [])
        if is_leaf(leaf)
    ]


def has_leaf(value):
    return bool(leaves({"": value}))


def get_json_type(value):
    type_names = {
        dict: "object",
        list: "array",
        str: "string",
        Decimal: "number",
        bool: "boolean",
    }
    return type_names.get(type(value), "null")


def cut(value, paths):
    """Project a value onto the given paths, each a list of keys."""
    if isinstance(value, list):
        return [cut(item, paths) for item in value if isinstance(item, (dict, list))]
    projected = {}
    for key, item in value.items():
        subpaths = [path[1:] for path in paths if path[0] == key]
        if [] in subpaths and item is not None:
            projected[key] = item
        elif subpaths and [] not in subpaths and isinstance(item, (dict, list)):
            projected[key] = cut(item, subpaths)
    return projected


def merge(left, right):
    if not (isinstance(left, dict) and isinstance(right, dict)):
        return right
    return left | {key: merge(left.get(key), item) for key, item in right.items()}


def without(value, *keys):
    if not isinstance(value, dict) or keys[0] not in value:
        return value
    if len(keys) == 1:
        return {key: item for key, item in value.items() if key != keys[0]}
    return value | {keys[0]: without(value[keys[0]], *keys[1:])}


SENSITIVE_PATHS = [
    ("personBasic", "ssn"),
    ("personBasic", "socialSecurityNumber"),
    ("personBasic", "sexualOrientation"),
    ("studentInfo", "finAid"),
    ("studentInfo", "finAidReceived"),
]
COURSE_IDENTITY_PATHS = [
    ("termDetails", "academicCareer"),
    ("termDetails", "term", "code"),
    ("v2", "courseId"),
    ("v2", "sessionCode"),
]


def redact(document):
    matched_paths = [
        keys for keys in SENSITIVE_PATHS if get(document, *keys) is not ABSENT
    ]
    for keys in matched_paths:
        document = without(document, *keys)
    return document, len(matched_paths)


def person_says_something(document):
    return has_leaf(without(document, "personid"))


def course_says_something(document):
    def has_content(value):
        if isinstance(value, list):
            return any(map(has_content, value))
        if isinstance(value, dict):
            ignored_keys = {
                keys[0]
                for keys in COURSE_IDENTITY_PATHS
                if get(value, *keys) is not ABSENT
            }
            return any(
                has_content(item)
                for key, item in value.items()
                if key not in ignored_keys
            )
        return value is not None

    for keys in COURSE_IDENTITY_PATHS:
        document = without(document, *keys)
    return has_content(document)


def envelope_rows(content):
    data = get(content, "data")
    return data if isinstance(data, list) else array(get(data, "query", "rows"))

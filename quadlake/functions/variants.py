"""Extract fields at known paths from semi-structured JSON in the JVM.

Parse with `with_parsed_json` first. The expression builders take and return Spark SQL strings for
``selectExpr``, ``where`` or ``F.expr``. Arguments must be trusted expressions, never input data.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from quadlake.functions.arrow import make_arrow_udf
from quadlake.functions.json_values import (
    CONTAINERS,
    Fields,
    outline,
    render,
    try_parse,
)

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)

# Input that VARIANT serializes differently from canonical JSON: exponents and long numbers
# (rounded), control characters (escaped in uppercase), and characters with a different sort order.
_NON_CANONICAL_PATTERN = r"r'[0-9](?:[eE][-+]?[0-9]+\b|[0-9.]{37})|\\u(?:00[01]|[d-fD-F])|[\x{E000}-\x{FFFF}]'"


def bind(value: str, name: str, body: str) -> str:
    """Evaluate ``value`` once and bind it to ``name`` within ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def parse_json_strict(text: str) -> str:
    """Parse ``text`` into a VARIANT, returning null unless it is exactly one JSON value.

    Spark's parsers ignore trailing content after the first value. To detect it, the text is parsed
    as the first element of an array whose second element must be a sentinel: the text's own hash.
    """
    sentinel = "cast(xxhash64(json) AS string)"
    pair = f"""from_json(concat('[', json, ',"', {sentinel}, '"]'), 'array<variant>', {_STRICT_JSON_OPTIONS})"""
    validated = f"if({as_text('get(pair, 1)')} = {sentinel}, pair[0], NULL)"
    return bind(text, "json", bind(pair, "pair", validated))


def with_parsed_json(
    df: DataFrame, text: str, output_col: str, fields: Fields
) -> DataFrame:
    """Add a VARIANT column with the ``fields`` of a JSON object or array; null for any other text.

    The JVM parser limits nesting depth and the length of keys and numbers, and cannot distinguish
    input over those limits from malformed JSON. The few texts that it rejects or would serialize
    non-canonically fall back to the exact Python parser, which returns their `outline`.
    """

    def parse_outline(source):
        value = try_parse(source)
        return render(outline(value, fields)) if type(value) in CONTAINERS else None

    use_fast_path = r"source RLIKE r'\A\s*[\[{]'"
    if fields.texts or fields.leaves:
        use_fast_path += f" AND NOT source RLIKE {_NON_CANONICAL_PATTERN}"
    fast_path = bind(
        text, "source", f"if({use_fast_path}, {parse_json_strict('source')}, NULL)"
    )
    fallback = make_arrow_udf(parse_outline, "string")(
        F.expr(f"if(_quick IS NULL, {text}, NULL)")
    )
    # Use a generator so each text is parsed once, no matter how many filters reference it.
    return (
        df.selectExpr("*", f"explode(array({fast_path})) AS _quick")
        .select(
            "*",
            F.explode(F.array(F.coalesce("_quick", F.parse_json(fallback)))).alias(
                output_col
            ),
        )
        .drop("_quick")
    )


def keys_in_paths(*paths: str) -> set[str]:
    """The keys that paths such as ``/email/address`` name."""
    return {key for path in paths for key in path.removeprefix("/").split("/")}


def _json_path(keys: tuple[str, ...]) -> str:
    return "'$" + "".join(f'["{key}"]' for key in keys) + "'"


def get_field(value: str, *keys: str) -> str:
    """Get the value at ``keys``, traversing objects only: SQL null if missing, JSON null if null."""
    return f"variant_get({value}, {_json_path(keys)})"


def elements(value: str, *keys: str, of: str = "variant") -> str:
    """Return the elements of the array at ``keys``, or null if there is no array.

    VARIANT elements are deep copies, so a narrower type ``of`` is cheaper. Failed casts give null.
    """
    return f"try_variant_get({value}, {_json_path(keys)}, 'array<{of}>')"


def is_object(value: str) -> str:
    """Return whether the value is a JSON object; only objects can be cast to a struct."""
    return f"(try_variant_get({value}, '$', 'struct<_: variant>') IS NOT NULL)"


def as_string(value: str) -> str:
    """Return the content of a JSON string, else null; only strings can be cast to binary."""
    return f"cast(try_cast({value} AS binary) AS string)"


def as_text(value: str) -> str:
    """Cast to text: strings unquoted, numbers as plain digits, others as JSON; null stays null."""
    return f"cast({value} AS string)"


def as_number(value: str) -> str:
    """Cast a JSON number to a double; return null for anything else, including numeric strings."""
    is_numeric = f"schema_of_variant({value}) RLIKE '^(BIGINT|DECIMAL|DOUBLE)'"
    return f"if({is_numeric}, cast({value} AS double), NULL)"


def _variant_leaf_schema(dtype: DataType) -> str:
    if isinstance(dtype, StructType):
        fields = (
            f"`{field.name}`: {_variant_leaf_schema(field.dataType)}" for field in dtype
        )
        return f"struct<{', '.join(fields)}>"
    if isinstance(dtype, ArrayType):
        return f"array<{_variant_leaf_schema(dtype.elementType)}>"
    return "variant"


def _cast_leaves(value: str, dtype: DataType) -> str:
    if isinstance(dtype, StructType):
        fields = (
            f"'{field.name}', {_cast_leaves(f'{value}.`{field.name}`', field.dataType)}"
            for field in dtype
        )
        return f"if({value} IS NULL, NULL, named_struct({', '.join(fields)}))"
    if isinstance(dtype, ArrayType):
        return f"transform({value}, item -> {_cast_leaves('item', dtype.elementType)})"
    boolean_cast = (
        f"if(schema_of_variant({value}) = 'BOOLEAN', cast({value} AS boolean), NULL)"
    )
    casts = {
        "string": as_string(value),
        "double": as_number(value),
        "boolean": boolean_cast,
    }
    return casts[dtype.simpleString()]


def _field_names(dtype: DataType) -> set[str]:
    if isinstance(dtype, StructType):
        return set(dtype.names).union(
            *(_field_names(field.dataType) for field in dtype)
        )
    return _field_names(dtype.elementType) if isinstance(dtype, ArrayType) else set()


def with_typed_column(df: DataFrame, column: str, schema: StructType) -> DataFrame:
    """Parse a column of JSON objects into structs and arrays of strings, doubles and booleans.

    Unlike ``from_json``, this does no type coercion, and a type mismatch nulls only the affected
    field or element, not its siblings. Field names must match exactly.
    """
    parsed_df = with_parsed_json(
        df, column, "_parsed", Fields(keys=_field_names(schema))
    )
    struct_expr = f"try_cast(_parsed AS {_variant_leaf_schema(schema)})"
    typed_expr = bind(struct_expr, "shaped", _cast_leaves("shaped", schema))
    return parsed_df.withColumn(column, F.expr(typed_expr)).drop("_parsed")


def parse_int(text: str) -> str:
    """Parse ASCII digits, with optional sign and surrounding spaces, as a 32-bit int; else null."""
    return rf"if({text} RLIKE r'\A *[+-]?[0-9]+ *\z', try_cast({text} AS int), NULL)"


def _flatten_array(value: str) -> str:
    """Flatten nested arrays of any depth; wrap a non-array ``value`` in a one-element array."""
    flatten_once = (
        f"flatten(transform(nodes, node -> coalesce({elements('node')}, array(node))))"
    )
    max_depth = rf"regexp_count(to_json({value}), r'(?<!:)\[')"
    flattened = f"aggregate(sequence(1, {max_depth}), array({value}), (nodes, _) -> {flatten_once})"
    return f"if({elements(value)} IS NULL, array({value}), {flattened})"


def values_at(value: str, path: str) -> str:
    """The values at a path such as ``/email/address``, in document order; null where it ends early.

    Any step, the last included, may be an array in one document and an object in the next.
    """
    values = f"array({value})"
    for key in path.removeprefix("/").split("/"):
        children = (
            f"coalesce({elements('parent', key)}, array({get_field('parent', key)}))"
        )
        values = f"flatten(transform({values}, parent -> {children}))"
        values = f"flatten(transform({values}, child -> {_flatten_array('child')}))"
    return values


def objects_at(value: str, path: str) -> str:
    """Filter `values_at` to JSON objects."""
    return f"filter({values_at(value, path)}, found -> {is_object('found')})"


def leaves_at(value: str, path: str) -> str:
    """Filter `values_at` to strings, numbers and booleans, cast to text."""
    text = f"if({is_object('found')}, NULL, {as_text('found')})"
    return f"filter(transform({values_at(value, path)}, found -> {text}), leaf -> leaf IS NOT NULL)"


def non_empty_strings(values: str) -> str:
    """Return the content of the non-empty JSON strings in ``values``."""
    return f"filter(transform({values}, found -> {as_string('found')}), content -> content != '')"


def strings_at(value: str, path: str) -> str:
    """Filter `values_at` to non-empty strings."""
    return non_empty_strings(values_at(value, path))


def to_canonical_json(value: str) -> str:
    """Serialize with ``to_json``, lowercasing hexadecimal escapes to match canonical JSON."""
    tokens = r"regexp_extract_all(spelled, r'\\u....|\\.|[^\\]+', 0)"
    lowercased = rf"transform({tokens}, piece -> if(startswith(piece, '\\'), lower(piece), piece))"
    normalized = rf"if(contains(spelled, '\\'), array_join({lowercased}, ''), spelled)"
    return bind(f"to_json({value})", "spelled", normalized)

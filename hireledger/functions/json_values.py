"""Strict, coercion-free access to JSON through the variant type.

`from_json` cannot distinguish a missing key from a null value and coerces `1` to `"1"`; a variant preserves both.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# JSON path of the parsed value in the result of `parse_strict`.
ROOT_PATH = "$[0]"

_EMPTY_VALUES = ("null", "false", "0", "0.0", "-0.0", '""', "[]", "{}")
_JSON_TYPES = {
    "STRING": "string",
    "BIGINT": "integer",
    "BOOLEAN": "boolean",
    "VOID": "null",
    "ARRAY": "array",
    "OBJECT": "object",
}
_HIGH_SURROGATE = r"\\u(?i:d[89ab][\da-f]{2})"
_LOW_SURROGATE = r"\\u(?i:d[c-f][\da-f]{2})"
# A variant holds up to 38 digits exactly. A longer number, or one with an exponent, becomes a double.
_INEXACT_NUMBER_PATTERN = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++|-?[\d.]{1,38}+(?![\d.eE]))*+)(-?\d[-+.\deE]*+)'


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Accept duplicate keys, as JSON clients do. Spark exposes this only as a session setting."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_strict(text: Column) -> Column:
    """Parse `text` into a variant with the value at `ROOT_PATH`. Validate the result with `is_single_json_value`.

    Spark's parser stops after the first value and ignores trailing content. Parsing `[<text>,<its hash>]` forces it
    to consume the whole input: the hash is the second element only if the text was exactly one value.
    """
    hash_suffix = F.concat(F.lit(","), F.xxhash64(text).cast("string"), F.lit("]"))
    return F.try_parse_json(
        F.concat(F.lit("["), _replace_lone_surrogates(text), hash_suffix)
    )


def is_single_json_value(parsed: Column, text: Column) -> Column:
    """Check whether the `text` passed to `parse_strict` was exactly one JSON value."""
    return F.try_variant_get(parsed, "$[1]", "long").eqNullSafe(F.xxhash64(text))


def extract_lossless_elements(text: Column, path: str) -> Column:
    """Extract the array elements at `path` as JSON strings if `text` may contain a number a variant would round.

    Returns null otherwise. Such numbers are parsed as marked strings and then unquoted to preserve their original text.
    """
    marker = F.md5(text)
    marked_text = F.regexp_replace(
        text,
        F.lit(_INEXACT_NUMBER_PATTERN),
        F.concat(F.lit('$1"'), marker, F.lit('$2"')),
    )
    elements = F.try_variant_get(parse_strict(marked_text), path, "array<variant>")
    json_lines = F.array_join(
        F.transform(elements, lambda element: F.to_json(element)), "\n"
    )
    restored_lines = F.regexp_replace(
        json_lines, F.concat(F.lit('"'), marker, F.lit('([^"]*)"')), F.lit("$1")
    )
    return F.when(
        text.rlike(r"\d(?:[eE][-+\d]|[\d.]{38})"), F.split(restored_lines, "\n")
    )


def is_empty(value: Column) -> Column:
    """Check whether a value is missing, null, false, zero, or an empty string, array or object."""
    return value.isNull() | F.to_json(value).isin(*_EMPTY_VALUES)


def object_fields(value: Column) -> Column:
    """Return an object's top-level fields as a map of variants, or null for any other type."""
    return F.try_variant_get(value, "$", "map<string, variant>")


def as_string(value: Column) -> Column:
    """Return the decoded value of a JSON string, or null for any other type."""
    return F.when(_variant_type(value) == "STRING", value.try_cast("string"))


def as_integer(value: Column) -> Column:
    """Return a 64-bit integer written without a fraction or exponent, else null (e.g. for `"1"`, `1.0`, `true`)."""
    return F.when(_variant_type(value) == "BIGINT", value.try_cast("long"))


def json_type(value: Column) -> Column:
    """Return the JSON type name: string, integer, number, boolean, null, array or object."""
    type_names = F.create_map(
        *[F.lit(name) for pair in _JSON_TYPES.items() for name in pair]
    )
    return F.coalesce(
        F.try_element_at(type_names, _variant_type(value)), F.lit("number")
    )


def _replace_lone_surrogates(text: Column) -> Column:
    """Replace escaped lone surrogates with U+FFFD. Spark fails the job if two keys differ only in those."""
    surrogate_pattern = f"(?:{_HIGH_SURROGATE}|{_LOW_SURROGATE})"
    valid_pattern = (
        rf"[^\\]++|{_HIGH_SURROGATE}{_LOW_SURROGATE}|(?!{surrogate_pattern})\\."
    )
    sanitised = F.regexp_replace(
        text, rf"\G((?:{valid_pattern})*+){surrogate_pattern}", "$1\ufffd"
    )
    return F.when(text.contains(r"\ud") | text.contains(r"\uD"), sanitised).otherwise(
        text
    )


def _variant_type(value: Column) -> Column:
    """Return the top-level variant type. `schema_of_variant` would overflow the stack on deeply nested containers."""
    return (
        F.when(object_fields(value).isNotNull(), "OBJECT")
        .when(F.try_variant_get(value, "$", "array<variant>").isNotNull(), "ARRAY")
        .otherwise(F.schema_of_variant(value))
    )

"""Expressions over JSON objects whose schema isn't known in advance."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    concat,
    concat_ws,
    from_json,
    get,
    lit,
    map_entries,
    map_from_entries,
    md5,
    nullif,
    regexp_extract,
    regexp_replace,
    reverse,
    rint,
    size,
    substr,
    transform,
    transform_keys,
    transform_values,
    when,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Matches a JSON string literal. Group 1 captures everything after the opening quote.
_JSON_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+")'


def parse_object_members(doc: Column) -> Column:
    """Parse a JSON object into (key, value) entries in document order; null for any other input.

    Values are text: strings are unescaped, nested values stay JSON, and JSON null becomes null.
    Spark's parser ignores trailing content after the first value. To detect it, the object is
    wrapped in an array and followed by a checksum sentinel that the input cannot forge.
    """
    checksum = md5(doc)
    wrapped_json = concat(lit("["), doc, lit(',{"seal":"'), checksum, lit('"}]'))
    parsed = from_json(wrapped_json, "array<map<string, string>>", _STRICT_JSON_OPTIONS)
    return _bind_once(
        parsed,
        lambda pair: when(get(pair, 1)["seal"] == checksum, map_entries(get(pair, 0))),
    )


def attributes(doc: Column) -> Column:
    """Parse a JSON object into a map of strings, keeping the last value for duplicate keys."""
    return _bind_once(
        parse_object_members(doc),
        lambda members: map_from_entries(_keep_last_per_key(members)),
    )


def extract_json_records(body: Column) -> Column:
    """Return the JSON text of each record in `body`, which is a single record or an array."""
    records = array_compact(from_json(body, "array<string>", {"mode": "FAILFAST"}))
    return when(body.rlike(r"\A\s*\["), records).otherwise(array(body))


def merge_json_objects(*docs: Column) -> Column:
    """Concatenate the members of JSON objects into one object. Later keys take precedence."""
    members = [regexp_extract(doc, r"(?s)\{\s*+(.*)\}", 1) for doc in docs]
    joined_members = concat_ws(",", *[nullif(text, lit("")) for text in members])
    return concat(lit("{"), joined_members, lit("}"))


def attribute_kinds(doc: Column) -> Column:
    """Map each attribute of a JSON object to `null`, `boolean`, `integer`, `double` or `string`.

    Nested values are classified as `string`.
    """
    return _classify_attributes(doc, _infer_column_type)


def infer_json_types(doc: Column) -> Column:
    """Map each attribute to `null`, `boolean`, `number`, `string`, `array` or `object`."""
    return _classify_attributes(doc, _infer_json_type)


def _classify_attributes(doc: Column, infer_type: Callable[[Column], Column]) -> Column:
    """Infer attribute types. Strings get an `s` prefix so `7` and `"7"` differ after parsing."""
    tagged = attributes(regexp_replace(doc, _JSON_STRING_PATTERN, '"s$1'))
    inferred_types = transform_values(tagged, lambda _, text: infer_type(text))
    return transform_keys(inferred_types, lambda key, _: substr(key, lit(2)))


def _infer_json_type(text: Column) -> Column:
    return (
        when(text.isNull(), "null")
        .when(text.isin("true", "false"), "boolean")
        .when(text.startswith("s"), "string")
        .when(text.startswith("["), "array")
        .when(text.startswith("{"), "object")
        .otherwise("number")
    )


def _infer_column_type(text: Column) -> Column:
    number = text.try_cast("double")
    return (
        when(text.isNull(), "null")
        .when(text.isin("true", "false"), "boolean")
        .when(text.rlike(r"\A[s\[{]"), "string")
        .when(rint(number) != number, "double")
        .otherwise("integer")
    )


def _keep_last_per_key(members: Column) -> Column:
    return _bind_once(
        reverse(members["key"]),
        lambda reversed_keys: F.filter(
            members,
            lambda member, index: array_position(reversed_keys, member["key"]) + index
            == size(members),
        ),
    )


def _bind_once(value: Column, func) -> Column:
    """Apply `func` to `value`, evaluating `value` only once however often it is referenced."""
    return get(transform(array(value), func), 0)

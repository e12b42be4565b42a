"""Explicit schemas for JSON payloads that may contain malformed or mistyped fields.

A record is first parsed with each field's expected type. If that fails, it is parsed again with
permissive types and coerced field by field. An invalid value becomes null without affecting other
fields, and valid records avoid the cost of the fallback.
"""

import re
from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    explode,
    from_json,
    get,
    json_object_keys,
    lit,
    regexp_replace,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from tapewright.functions.numbers import finite, to_double, to_whole

_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "trouble",
}

_JSON_NUMBER = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?"
# Prefixes that indicate the parser may have reformatted a number read into a string field.
_REFORMATTED_NUMBER = r'\A(?:-?[0-9]+\.[0-9]|0\z|"-?Infinity)'

Conversion = Callable[[Column], Column]


def _identity(value: Column) -> Column:
    return value


class FieldType(NamedTuple):
    """Parsing and conversion rules for a JSON value.

    `repair` coerces a `loose_type` value to `usual_type`, and `convert` turns that into the output
    column. The loose type 'string' treats 12.5 and "12.5" as equal; 'variant' distinguishes them.
    """

    usual_type: str
    convert: Conversion = _identity
    loose_type: str = "string"
    repair: Conversion = _identity


class Field(NamedTuple):
    """Mapping from a JSON field (case-sensitive `key`) to an output column."""

    key: str
    column: str
    kind: FieldType


def _parse_boolean(value: Column) -> Column:
    return when(to_json(value).isin("true", "false"), value.cast("boolean"))


def _parse_int_array(value: Column) -> Column:
    return transform(
        value.try_cast("array<string>"), lambda text: to_whole(text, "int")
    )


def _null_if_any_null(items: Column) -> Column:
    """Return the array, or null if it contains a null. Relies on nulls sorting first."""
    return when((size(items) == 0) | get(sort_array(items), 0).isNotNull(), items)


TEXT = FieldType("string")
NUMBER = FieldType("double", finite, repair=to_double)
INTEGER = FieldType("bigint", repair=to_whole)
# These accept the same values as NUMBER and INTEGER, but are cheaper when values are often quoted.
NUMBER_TEXT = FieldType("string", to_double)
INTEGER_TEXT = FieldType("string", to_whole)
UNQUOTED_NUMBER = FieldType(
    "double", finite, "variant", lambda value: to_double(to_json(value))
)
UNQUOTED_INT = FieldType(
    "int", _identity, "variant", lambda value: to_whole(to_json(value), "int")
)
BOOLEAN = FieldType("boolean", _identity, "variant", _parse_boolean)
INT_ARRAY = FieldType("array<int>", _null_if_any_null, "variant", _parse_int_array)


def record_type(fields: Iterable[Field], loose: bool = False) -> str:
    """Return the DDL struct type used to parse a record with these fields."""
    types = {
        key: field_type.loose_type if loose else field_type.usual_type
        for key, _, field_type in fields
    }
    struct_fields = (f"`{key}`: {data_type}" for key, data_type in types.items())
    return f"struct<{', '.join(struct_fields)}>"


def typed_columns(record: Column, fields: Iterable[Field]) -> list[Column]:
    """Return one converted, aliased column per field of a parsed record."""
    return [
        field_type.convert(record[key]).alias(column)
        for key, column, field_type in fields
    ]


def parse_json(text: Column, data_type: str) -> Column:
    """Parse `text` as exactly one well-formed JSON value of `data_type`, or return null.

    `from_json` ignores trailing content and silently nulls mistyped fields. Wrapping the input in
    an envelope that must be parsed to the end detects both. Input that closes the envelope's array
    early is also rejected, since it either displaces the null sentinel or changes the envelope's
    keys.
    """
    envelope_json = concat(lit('{"items":['), text, lit(',null],"closed":true}'))
    may_spoof_sentinel = text.contains("null") & text.rlike(r"null\s*\]")
    hash_key = xxhash64(text).cast("string")
    key_check_json = concat(lit('{"items":['), text, lit('],"'), hash_key, lit('":0}'))
    has_expected_keys = json_object_keys(key_check_json) == array(
        lit("items"), hash_key
    )
    passes_key_check = when(may_spoof_sentinel, has_expected_keys).otherwise(True)

    def unwrap_envelope(envelope: Column) -> Column:
        items = envelope["items"]
        is_well_formed = envelope["closed"] & envelope["trouble"].isNull()
        has_sentinel = (size(items) == 2) & get(items, 1).isNull()
        return when(is_well_formed & has_sentinel & passes_key_check, get(items, 0))

    schema = f"items array<{data_type}>, closed boolean, trouble string"
    return _bind_once(from_json(envelope_json, schema, _OPTIONS), unwrap_envelope)


def parse_record(text: Column, fields: Sequence[Field]) -> Column:
    """Parse a JSON object into a `record_type` struct; return null for any other input.

    Numbers in `TEXT` fields keep their original formatting.
    """
    text_keys = [key for key, _, field_type in fields if field_type == TEXT]
    quoted_text = text
    if text_keys:
        key_pattern = "|".join(map(re.escape, text_keys))
        quoted_text = regexp_replace(
            text, rf'("(?:{key_pattern})"\s*:\s*)({_JSON_NUMBER})', '$1"$2"'
        )

    def null_if_reformatted(record: Column) -> Column:
        maybe_reformatted = lit(False)
        for key in text_keys:
            maybe_reformatted |= record[key].rlike(_REFORMATTED_NUMBER)
        return when(maybe_reformatted, None).otherwise(record)

    def get_loose_value(string_record: Column, field: Field) -> Column:
        """Parse each variant field separately, since variant rejects some well-formed values."""
        if field.kind.loose_type == "string":
            return string_record[field.key]
        return from_json(text, record_type([field], loose=True), _OPTIONS)[field.key]

    def repair_record(string_record: Column) -> Column:
        columns = (
            field.kind.repair(get_loose_value(string_record, field)).alias(field.key)
            for field in fields
        )
        return when(string_record.isNotNull(), struct(*columns))

    string_schema = record_type(field._replace(kind=TEXT) for field in fields)
    fallback = _bind_once(parse_json(quoted_text, string_schema), repair_record)
    return coalesce(
        _bind_once(parse_json(text, record_type(fields)), null_if_reformatted), fallback
    )


def parse_records(text: Column, item_type: str) -> Column:
    """Parse a JSON array of records, or a single record, into an array; otherwise return null.

    Non-object elements become nulls and keep their positions. Most large arrays contain an invalid
    value, so `item_type` should have only string fields.
    """
    strict_array = parse_json(text, f"array<{item_type}>")
    fallback_array = transform(
        parse_json(text, "array<variant>"),
        lambda item: parse_json(to_json(item), item_type),
    )
    singleton_array = _bind_once(
        parse_json(text, item_type), lambda item: when(item.isNotNull(), array(item))
    )
    return when(
        text.rlike(r"\A\s*\["), coalesce(strict_array, fallback_array)
    ).otherwise(singleton_array)


def evaluate_once(value: Column) -> Column:
    """Wrap an expensive expression so that it is evaluated only once when selected.

    Predicate pushdown inlines a column's expression into every downstream filter on it, which
    would parse a payload once per condition. The optimizer does not inline through a generator.
    """
    return explode(array(value))


def _bind_once(value: Column, func: Conversion) -> Column:
    """Return `func(value)`, evaluating `value` once however often `func` references it."""
    return get(transform(array(value), func), 0)

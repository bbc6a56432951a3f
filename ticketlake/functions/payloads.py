"""Parsing for potentially malformed JSON payloads. These functions never raise on bad input."""

from __future__ import annotations

import operator
from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    from_json,
    get,
    is_valid_utf8,
    lit,
    regexp_replace,
    replace,
    struct,
    to_json,
    transform,
    translate,
    try_parse_json,
    when,
    xxhash64,
)

from ticketlake.plans.layers import to_ddl

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Populated by `from_json` when it hits a parse error anywhere in a record.
_CORRUPT_RECORD_COLUMN = "_faulty"

_FLOAT_PATTERN = r"-?\d++(?:\.\d++(?:[eE][+-]?\d++)?|[eE][+-]?\d++)"
# Group 1 is everything up to the next float field value, skipping over quoted strings. Group 2 is the float.
_UP_TO_FLOAT_PATTERN = rf"""\G((?:[^"':]++|"(?:[^"\\]++|\\.)*+"|'(?:[^'\\]++|\\.)*+'|:(?!\s*+{_FLOAT_PATTERN}))*+:\s*+)({_FLOAT_PATTERN})"""


def is_standard_json(raw: Column) -> Column:
    """Check whether bytes are valid UTF-8 containing exactly one standard JSON value. Never returns null.

    `from_json` ignores content after the first value, so the text is wrapped in an array with its own
    hash as a sentinel. The sentinel parses as the second element only after exactly one complete value.
    """
    text = raw.cast("string")
    sentinel = xxhash64(raw).cast("string")
    wrapped = concat(lit("["), text, lit(","), sentinel, lit("]"))
    elements = from_json(wrapped, "array<string>", _STRICT_JSON_OPTIONS)
    return coalesce(is_valid_utf8(text) & (get(elements, 1) == sentinel), lit(False))


def parse_json_map(text: Column) -> Column:
    """Parse a JSON object's top-level fields into a string map, keeping duplicate keys; null for other input."""
    return from_json(text, "map<string,string>")


def normalize_json(text: Column) -> Column:
    """Normalize standard JSON to a single line, deduplicating keys and decoding Unicode escapes."""
    return coalesce(to_json(try_parse_json(text)), translate(text, "\r\n", "  "))


def parse_typed_fields(text: Column, field_types: Mapping[str, str]) -> Column:
    """Parse the "string" and "int" fields of a JSON object into a struct; null for non-objects.

    Missing or mistyped fields are null, and duplicate keys resolve to the last value. `from_json`
    continues after an error and may return part of a malformed object or an earlier value of a
    duplicate key. It also rounds floats read into string fields. The few records affected by either
    issue are reparsed with stricter validation; all others are parsed only once.
    """
    fast_parse = from_json(
        text,
        to_ddl({**field_types, _CORRUPT_RECORD_COLUMN: "string"}),
        {"columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN},
    )

    def reparse_if_needed(parsed: Column) -> Column:
        has_non_null_field = reduce(
            operator.or_, (parsed[name].isNotNull() for name in field_types)
        )
        float_checks = (
            _is_double_literal(parsed[name])
            for name, field_type in field_types.items()
            if field_type == "string"
        )
        needs_reparse = reduce(
            operator.or_,
            float_checks,
            parsed[_CORRUPT_RECORD_COLUMN].isNotNull() & has_non_null_field,
        )
        return when(
            needs_reparse, _parse_and_validate_fields(text, field_types)
        ).otherwise(parsed)

    return _evaluate_once(fast_parse, reparse_if_needed)


def _is_double_literal(value: Column) -> Column:
    """Check whether a string is a Java-formatted double. The `contains` check skips the regex for most values."""
    return value.contains(".") & value.rlike(rf"\A{_FLOAT_PATTERN}\z")


def _parse_and_validate_fields(text: Column, field_types: Mapping[str, str]) -> Column:
    """Parse fields as strings before checking types, so none fails and duplicate keys keep their last value."""
    string_schema = to_ddl(dict.fromkeys(field_types, "string"))
    parse_variants = struct(
        from_json(text, string_schema).alias("plain"),
        from_json(
            mark_strings(text), to_ddl({f" {name}": "string" for name in field_types})
        ).alias("marked"),
        from_json(
            regexp_replace(text, _UP_TO_FLOAT_PATTERN, '$1"$2"'), string_schema
        ).alias("as_written"),
    )

    def extract_field(variants: Column, name: str) -> Column:
        marked = variants["marked"][f" {name}"]
        if field_types[name] == "int":
            return when(marked.rlike(r"\A-?\d++\z"), marked.try_cast("int"))
        return when(
            marked_type(marked) == "number", variants["as_written"][name]
        ).otherwise(variants["plain"][name])

    def build_struct(variants: Column) -> Column:
        return struct(
            *(extract_field(variants, name).alias(name) for name in field_types),
            text.alias(_CORRUPT_RECORD_COLUMN),
        )

    return when(
        parse_json_map(text).isNotNull(), _evaluate_once(parse_variants, build_struct)
    )


def _evaluate_once(value: Column, expression: Callable[[Column], Column]) -> Column:
    """Apply `expression` to `value`, evaluating `value` only once however often it is referenced."""
    return transform(array(value), expression)[0]


def mark_strings(text: Column) -> Column:
    """Insert a space after every quote in JSON text, for use with :func:`marked_type`.

    The space is ignored after a closing quote and becomes the first character after an opening one,
    which distinguishes "2" from 2 once both have been parsed as strings.
    """
    return replace(replace(text, lit('"'), lit('" ')), lit("'"), lit("' "))


def marked_type(value: Column) -> Column:
    """Infer the JSON type of a value that :func:`parse_json_map` parsed from :func:`mark_strings` output."""
    return (
        when(value.isNull(), "null")
        .when(value.startswith(" "), "string")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .otherwise("number")
    )

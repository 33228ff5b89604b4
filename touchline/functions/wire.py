"""JSON serialization and deserialization of events and insights.

Producers use inconsistent types: they quote numbers, leave ids unquoted and send a single subtype as
an object instead of an array. A plain typed ``from_json`` would turn these into nulls and drop goals.
This module coerces such records to the expected types, and only those records are parsed twice.

A decoded value is a struct with a ``status``: ``ok``, ``null`` for null input or a JSON null, and
``corrupt`` for input that is not a JSON object or has a type mismatch in a known field.

The decoders take and return SQL expression strings. Building their hundreds of nodes as Columns would take seconds.
"""

import sys
from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    concat,
    flatten,
    format_string,
    lit,
    printf,
    regexp_replace,
    sequence,
    to_json,
    transform,
    when,
)

from touchline.schemas import EVENT_JSON_KEYS, INSIGHT_JSON_KEYS, ITEM_TYPE

OK, NULL, CORRUPT = "ok", "null", "corrupt"

_CORRUPT_RECORD_COLUMN = "_unreadable"
_READ_OPTIONS = {
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
    "allowSingleQuotes": "false",
    "maxStringLen": 2**31 - 1,
}
_WRITE_OPTIONS = {"ignoreNullFields": "false"}

_INTEGER_FIELDS = ("index", "period")
_ITEM_FIELDS = ("team", "type", "from", "to")
_ITEM_SUBFIELDS = ("id", "name")
_LOCATION_FIELDS = ("start", "end")
_COORDINATE_FIELDS = ("time", "x", "y")

# Accepted formats for quoted numbers: decimal notation, or a non-finite literal supported by Spark's JSON reader.
_DECIMAL_PATTERN = r"\A\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*\z"
_NON_FINITE = ("NaN", "Infinity", "+Infinity", "-Infinity", "+INF", "-INF")


def decode_event(text: str) -> str:
    """Decode to a struct of ``status``, the typed ``event`` and ``subtypes_shape`` (``list``, ``object`` or ``none``)."""
    subtypes_array = "try_variant_get(parsed.subtypes, '$', 'array<variant>')"
    has_subtypes = (
        "(parsed.subtypes IS NOT NULL AND NOT is_variant_null(parsed.subtypes))"
    )
    tags = (
        f"if({has_subtypes}, coalesce({subtypes_array}, array(parsed.subtypes)), NULL)"
    )
    # Variants lose the original formatting of fractional numbers, so reparse those subtypes like the other items.
    subtypes = f"""if(
        {has_subtypes} AND schema_of_variant(parsed.subtypes) RLIKE 'DECIMAL|DOUBLE|VARIANT',
        from_json({parse(text, "subtypes string")}.subtypes, 'array<{ITEM_TYPE}>'),
        transform({tags}, tag -> try_variant_get(tag, '$', '{ITEM_TYPE}'))
    )"""
    fields = {key: _field_ref("parsed", key) for key in EVENT_JSON_KEYS.values()}
    fields |= {"subtypes": subtypes} | {
        key: f"coalesce({fields[key]}, 0)" for key in _INTEGER_FIELDS
    }
    event = _named_struct({name: fields[key] for name, key in EVENT_JSON_KEYS.items()})
    shape = f"CASE WHEN NOT {has_subtypes} THEN 'none' WHEN {subtypes_array} IS NULL THEN 'object' ELSE 'list' END"

    leaf_paths = [
        f"{item}.{subfield}" for item in _ITEM_FIELDS for subfield in _ITEM_SUBFIELDS
    ]
    has_type_mismatch = f"{_has_container(f'try_parse_json({text})', 'parsed', leaf_paths)} OR exists({tags}, {_is_invalid_item()})"
    strict_parse = parse(text, _event_schema("int", "double"))
    lenient_parse = _cast_numeric_fields(parse(text, _event_schema("string", "string")))
    return _build_parse_result(
        text,
        f"coalesce({strict_parse}, {lenient_parse})",
        has_type_mismatch,
        event=event,
        subtypes_shape=shape,
    )


def decode_insight(text: str) -> str:
    """Decode to a struct of ``status`` and ``insight``, coercing numbers and booleans to strings."""
    parsed = parse(
        text, ", ".join(f"{key} string" for key in INSIGHT_JSON_KEYS.values())
    )
    has_type_mismatch = _has_container(
        f"try_parse_json({text})", "parsed", INSIGHT_JSON_KEYS.values()
    )
    insight = _named_struct(
        {name: _field_ref("parsed", key) for name, key in INSIGHT_JSON_KEYS.items()}
    )
    return _build_parse_result(text, parsed, has_type_mismatch, insight=insight)


def parse(text: str, schema: str) -> str:
    """Parse the JSON object in ``text``. The result is null if any part of it does not match ``schema``."""
    options = ", ".join(f"'{name}', '{value}'" for name, value in _READ_OPTIONS.items())
    parsed = f"from_json({text}, '{schema}, {_CORRUPT_RECORD_COLUMN} string', map({options}))"
    return let(
        "object", parsed, f"if(object.{_CORRUPT_RECORD_COLUMN} IS NULL, object, NULL)"
    )


def let(name: str, value: str, body: str) -> str:
    """Bind ``name`` to ``value`` in the SQL expression ``body``, so that ``value`` is evaluated only once.

    Aggregating an empty array passes ``value`` straight to the finish function; ``transform`` would copy the result.
    """
    return f"aggregate(array(), {value}, (kept, unused) -> kept, {name} -> {body})"


def event_json() -> Column:
    """Serialize the event columns to compact JSON, with explicit nulls and doubles in shortest round-trip form."""
    text = _to_json(EVENT_JSON_KEYS)
    doubles = [
        col(f"{location}_loc.{field}")
        for location in _LOCATION_FIELDS
        for field in _COORDINATE_FIELDS
    ]
    shortened = aggregate(
        F.filter(array(*doubles), _may_have_excess_digits), text, _shorten_double
    )
    return when(_any_of(map(_may_have_excess_digits, doubles)), shortened).otherwise(
        text
    )


def insight_json() -> Column:
    """Serialize the insight columns to compact JSON, with explicit nulls."""
    return _to_json(INSIGHT_JSON_KEYS)


def may_contain(text: Column, word: str) -> Column:
    """Return a cheap prefilter that is false only if no string in the JSON ``text`` can equal ``word``.

    ``word`` must be uppercase letters, which JSON encodes either literally or as the Unicode escapes checked here.
    """
    has_escape = text.contains("\\") & _any_of(
        text.contains(prefix) for prefix in ("\\u004", "\\u005")
    )
    return text.contains(word) | has_escape


def is_plain_event(text: Column) -> Column:
    """Return a cheap regex check that matches only valid events, including nearly all :func:`event_json` output."""

    def object_pattern(fields: dict[str, str]) -> str:
        return (
            r"\{"
            + ",".join(f'"{key}":(?:{pattern}|null)' for key, pattern in fields.items())
            + r"\}"
        )

    integer = r"-?(?:0|[1-9]\d{0,8})"
    item = object_pattern(dict.fromkeys(_ITEM_SUBFIELDS, r'"[^"\\\x00-\x1f]{0,999}+"'))
    location = object_pattern(
        {"frame": integer} | dict.fromkeys(_COORDINATE_FIELDS, integer + r"\.\d{1,20}")
    )
    patterns = (
        dict.fromkeys(_INTEGER_FIELDS, integer)
        | dict.fromkeys(_ITEM_FIELDS, item)
        | dict.fromkeys(_LOCATION_FIELDS, location)
    )
    patterns["subtypes"] = rf"\[(?:{item}(?:,{item}){{0,9}})?\]"
    return text.rlike(
        r"\A"
        + object_pattern({key: patterns[key] for key in EVENT_JSON_KEYS.values()})
        + r"\z"
    )


def _event_schema(integer_type: str, double_type: str) -> str:
    location_type = f"struct<frame: {integer_type}, time: {double_type}, x: {double_type}, y: {double_type}>"
    field_types = (
        dict.fromkeys(_INTEGER_FIELDS, integer_type)
        | dict.fromkeys(_LOCATION_FIELDS, location_type)
        | dict.fromkeys(_ITEM_FIELDS, ITEM_TYPE)
    )
    return ", ".join(
        f"`{key}` {data_type}"
        for key, data_type in (field_types | {"subtypes": "variant"}).items()
    )


def _cast_numeric_fields(raw_event: str) -> str:
    """Cast an event's numeric fields from strings. The result is null if any of them is not a valid number."""
    field_types = {
        **dict.fromkeys(_INTEGER_FIELDS, "int"),
        **{f"{location}.frame": "int" for location in _LOCATION_FIELDS},
        **{
            f"{location}.{field}": "double"
            for location in _LOCATION_FIELDS
            for field in _COORDINATE_FIELDS
        },
    }
    casts = {
        path: _parse_number(_field_ref("loose", path), data_type)
        for path, data_type in field_types.items()
    }

    def location_struct(location: str) -> str:
        fields = _named_struct(
            {
                field: casts[f"{location}.{field}"]
                for field in ("frame", *_COORDINATE_FIELDS)
            }
        )
        return f"if({_field_ref('loose', location)} IS NULL, NULL, {fields})"

    typed_fields = {
        **{key: casts[key] for key in _INTEGER_FIELDS},
        **{location: location_struct(location) for location in _LOCATION_FIELDS},
        **{
            key: _field_ref("loose", key)
            for key in (*_ITEM_FIELDS, "subtypes", _CORRUPT_RECORD_COLUMN)
        },
    }
    has_type_mismatch = " OR ".join(
        f"{_field_ref('loose', path)} IS NOT NULL AND {casts[path]} IS NULL"
        for path in field_types
    )
    return let(
        "loose",
        raw_event,
        f"if(loose IS NULL OR {has_type_mismatch}, NULL, {_named_struct(typed_fields)})",
    )


def _parse_number(text: str, data_type: str) -> str:
    """Validate and cast a numeric string. A cast alone would also accept ``inf``, ``1d`` and ``0x1p-1``."""
    is_number = f"{text} RLIKE r'{_DECIMAL_PATTERN}' OR {text} IN {_NON_FINITE}"
    return f"if({is_number}, try_cast(try_cast({text} AS double) AS {data_type}), NULL)"


def _has_container(variant: str, struct: str, paths: Iterable[str]) -> str:
    """Check whether any field of ``variant`` that was parsed into ``struct`` as a string is an object or array.

    ``variant`` is evaluated only for strings that start with a bracket or brace, since no others can qualify.
    """

    def is_container(path: str) -> str:
        has_bracket = " OR ".join(
            f"startswith({_field_ref(struct, path)}, '{bracket}')" for bracket in "{["
        )
        return f"CASE WHEN {has_bracket} THEN schema_of_variant(try_variant_get({variant}, '$.{path}')) <> 'STRING' END"

    return " OR ".join(map(is_container, paths))


def _is_invalid_item() -> str:
    has_type_mismatch = f"item IS NULL AND NOT is_variant_null(tag) OR {_has_container('tag', 'item', _ITEM_SUBFIELDS)}"
    return "tag -> " + let(
        "item", f"try_variant_get(tag, '$', '{ITEM_TYPE}')", has_type_mismatch
    )


def _build_parse_result(
    text: str, parsed: str, has_type_mismatch: str, **fields: str
) -> str:
    """Build a struct of ``status`` and ``fields``. Fields may reference ``parsed`` and are null unless it is ``ok``."""
    is_null = rf"{text} IS NULL OR {text} RLIKE r'\A[ \t\r\n]*null[ \t\r\n]*\z'"
    failure = _named_struct(
        {"status": f"if({is_null}, '{NULL}', '{CORRUPT}')"}
        | dict.fromkeys(fields, "NULL")
    )
    success = _named_struct({"status": f"'{OK}'"} | fields)
    return let(
        "parsed",
        parsed,
        f"if(parsed IS NULL OR {has_type_mismatch}, {failure}, {success})",
    )


def _field_ref(struct: str, path: str) -> str:
    return struct + "".join(f".`{name}`" for name in path.split("."))


def _named_struct(fields: dict[str, str]) -> str:
    return (
        "named_struct("
        + ", ".join(f"'{name}', {value}" for name, value in fields.items())
        + ")"
    )


def _to_json(json_keys: dict[str, str]) -> Column:
    return to_json(
        F.struct(*(col(name).alias(key) for name, key in json_keys.items())),
        _WRITE_OPTIONS,
    )


def _may_have_excess_digits(number: Column) -> Column:
    """Return whether Java versions before 19 may format the double with more digits than necessary."""
    return F.abs(number).between(1e15, sys.float_info.max) | F.abs(number).between(
        sys.float_info.min, 1e-4
    )


def _shorten_double(text: Column, number: Column) -> Column:
    """Rewrite coordinates equal to ``number`` in the JSON ``text`` in their shortest round-trip form."""

    def round_and_truncate(precision: Column) -> Column:
        rounded = printf(format_string("%%.%dE", precision), number)
        truncated = regexp_replace(
            format_string("%.16E", number),
            format_string(r"(?<=\.\d{%d})\d+", precision),
            "",
        )
        return array(rounded, truncated)

    candidates = flatten(transform(sequence(lit(1), lit(16)), round_and_truncate))
    shortest = F.filter(
        candidates, lambda candidate: candidate.cast("double") == number
    )[0]
    pattern = concat(
        lit('(?<="(?:time|x|y)":)\\Q'), number.cast("string"), lit("\\E(?=[,}])")
    )
    return regexp_replace(text, pattern, regexp_replace(shortest, r"E\+?(-?)0*", "E$1"))


def _any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions)

"""Validation profiles for log lines, and full parsing and validation against them."""

import operator
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from hitledger.functions.json_objects import (
    bind_once,
    is_strict_object,
    get_member,
    parse_members,
    extract_number_literal,
)
from hitledger.schemas import COORDINATES, LOG_FIELDS, LOG_TYPES

_JSON_NUMBER = r"\A-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?\z"
_BLANK = r"\A[ \t]*\z"
_NON_COORDINATE_FIELDS = tuple(name for name in LOG_FIELDS if name not in COORDINATES)


@dataclass(frozen=True)
class LineForm:
    """Validation rules and tolerances for a log line. For duplicate keys, the last value is used."""

    required_keys: tuple[str, ...] = ()
    required_values: tuple[str, ...] = ()
    allow_relaxed_syntax: bool = False
    allow_unknown_keys: bool = False
    allow_quoted_numbers: bool = False
    allow_whole_decimals: bool = False


# Strict JSON with no unknown keys. Any field may be missing or null, and "12" is coerced to 12.
OPEN = LineForm(allow_quoted_numbers=True)
# OPEN plus the fields the small-response load requires: a size to filter on and a user agent to drop.
OPEN_SIZED = replace(
    OPEN, required_keys=("num_bytes", "user_agent"), required_values=("num_bytes",)
)
# Strict JSON with exactly the nine keys, each of the expected type. Only the coordinates may be null.
EXACT = LineForm(required_keys=LOG_FIELDS, required_values=_NON_COORDINATE_FIELDS)
# Accepts single quotes, unquoted keys, unknown keys, "12" and 12.0. Only the coordinates may be missing.
LENIENT = LineForm(
    required_keys=_NON_COORDINATE_FIELDS,
    required_values=_NON_COORDINATE_FIELDS,
    allow_relaxed_syntax=True,
    allow_unknown_keys=True,
    allow_quoted_numbers=True,
    allow_whole_decimals=True,
)


def _any(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, F.lit(False))


def _significant_digits(number: Column) -> Column:
    return F.btrim(F.regexp_replace(number, r"\.|[eE].*", ""), F.lit("-0"))


def _parse_exact_bigint(spelled: Column) -> Column:
    """Parse a literal such as 12.0 or 1e2 as a bigint, or return null if that would lose precision."""
    rounded = F.when(spelled.try_cast("double") == 0, 0).otherwise(
        spelled.try_cast("decimal(20)").try_cast("bigint")
    )
    return F.when(
        _significant_digits(rounded.cast("string")) == _significant_digits(spelled),
        rounded,
    )


def _parse_field(line: Column, members: Column, name: str) -> Column:
    """Return a field's `json_type`, `text` and typed `value` under the most lenient coercion, or null if missing."""

    def add_typed_value(member: Column) -> Column:
        value = member["text"]
        if LOG_TYPES[name] == "double":
            # The parser returns a number that overflows a double as "Infinity", including the quotes.
            value = F.btrim(value, F.lit('"')).try_cast("double")
        elif LOG_TYPES[name] == "bigint":
            exact_bigint = F.when(
                value.try_cast("double") % 1 == 0,
                bind_once(extract_number_literal(line, name), _parse_exact_bigint),
            )
            value = F.coalesce(value.try_cast("bigint"), exact_bigint)
        return member.withField("value", value)

    return bind_once(get_member(members, name), add_typed_value)


def _has_type(field: Column, sql_type: str, profile: LineForm) -> Column:
    """Return whether a present, non-null field matches `sql_type` or can be coerced to it under `profile`."""
    if sql_type == "string":
        return field["json_type"] == "string"
    is_number = field["json_type"] == "number"
    if profile.allow_quoted_numbers:
        is_number |= field["text"].rlike(_JSON_NUMBER)
    if sql_type == "bigint" and not profile.allow_whole_decimals:
        is_number &= field["text"].try_cast("bigint").isNotNull()
    return is_number & field["value"].isNotNull()


def _rejection_reason(
    profile: LineForm, line: Column, is_object: Column, members: Column, fields: Column
) -> Column:
    """Return the first rule in `profile` that the line violates, or null if the line is valid."""
    unknown_keys = F.array_except(members["key"], F.lit(list(LOG_FIELDS)))
    is_null = {name: fields[name]["text"].isNull() for name in LOG_FIELDS}
    type_errors = (
        ~is_null[name] & ~_has_type(fields[name], sql_type, profile)
        for name, sql_type in LOG_TYPES.items()
    )
    return (
        F.when(
            ~is_object, F.when(line.rlike(_BLANK), "blank").otherwise("not_json_object")
        )
        .when(
            F.lit(not profile.allow_unknown_keys) & (F.size(unknown_keys) > 0),
            "unknown_key",
        )
        .when(
            _any(fields[name].isNull() for name in profile.required_keys), "missing_key"
        )
        .when(_any(type_errors), "wrong_type")
        .when(_any(is_null[name] for name in profile.required_values), "null_value")
    )


def parse_and_validate(line: Column, profiles: Mapping[str, LineForm]) -> Column:
    """Parse a line into a struct of the nine log fields plus a rejection reason under each profile's name."""
    relaxed = any(profile.allow_relaxed_syntax for profile in profiles.values())

    def validate_fields(members: Column, fields: Column) -> Column:
        columns = [fields[name]["value"].alias(name) for name in LOG_FIELDS]
        for name, profile in profiles.items():
            is_object = (
                members.isNotNull()
                if profile.allow_relaxed_syntax == relaxed
                else is_strict_object(line)
            )
            columns.append(
                _rejection_reason(profile, line, is_object, members, fields).alias(name)
            )
        return F.struct(*columns)

    def build_record(members: Column) -> Column:
        fields = F.struct(
            *(_parse_field(line, members, name).alias(name) for name in LOG_FIELDS)
        )
        return bind_once(
            fields, lambda bound_fields: validate_fields(members, bound_fields)
        )

    return bind_once(parse_members(line, relaxed), build_record)

"""Parse a JSON line into its top-level keys and values without a fixed schema.

A typed `from_json` cannot distinguish a missing key from a null, skips unknown keys, ignores trailing
text and reads `12` and `"12"` as the same string. Each line is therefore parsed into a map twice:
unchanged to get the values, and padded with a space after every quote to get their types. Padding
preserves the structure but makes every string start with a space, which no other value type does.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# The JSON type of a padded value, keyed by its first character. Any other value is a number.
_JSON_TYPE_BY_FIRST_CHAR = {
    " ": "string",
    "t": "boolean",
    "f": "boolean",
    "{": "object",
    "[": "array",
}

_STRING = r""""(?:[^"\\]|\\.)*+"|'(?:[^'\\]|\\.)*+'"""
_UP_TO_NEXT_NUMBER = rf"\G((?:{_STRING}|[^:]|:(?!\s*[-\d]))*+:\s*)([-+.\deE]+)"


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once no matter how often `func` references it."""
    return F.transform(F.array(value), lambda bound_value: func(bound_value))[0]


def _parse_json(text: Column, schema: str, relaxed: bool) -> Column:
    options = {
        "allowSingleQuotes": relaxed,
        "allowUnquotedFieldNames": relaxed,
        "allowNonNumericNumbers": False,
    }
    return F.from_json(text, schema, {**options, "columnNameOfCorruptRecord": "broken"})


def _parse_padded_values(line: Column, relaxed: bool) -> Column:
    """Return the values of the padded line, or null unless the line is exactly one JSON object.

    The line is parsed as the first of two array elements. The second is a sentinel with an empty key,
    which padded text cannot produce, so it only appears at index 1 if the object has no trailing text.
    """

    def extract_values_if_valid(parsed: Column) -> Column:
        has_sentinel = F.map_contains_key(F.get(parsed["items"], 1), "")
        return F.when(
            has_sentinel & parsed["broken"].isNull(), F.map_values(parsed["items"][0])
        )

    for quote in "\"'":
        line = F.replace(line, F.lit(quote), F.lit(f"{quote} "))
    wrapped = F.concat(F.lit('{"items":['), line, F.lit(',{"":0}]}'))
    return bind_once(
        _parse_json(
            wrapped, "items array<map<string, string>>, broken string", relaxed
        ),
        extract_values_if_valid,
    )


def _build_member_struct(spaced_value: Column, entry: Column) -> Column:
    json_type = F.when(spaced_value.isNull(), "null")
    for first_char, type_name in _JSON_TYPE_BY_FIRST_CHAR.items():
        json_type = json_type.when(spaced_value.startswith(first_char), type_name)
    return F.struct(
        entry["key"].alias("key"),
        json_type.otherwise("number").alias("json_type"),
        entry["value"].alias("text"),
    )


def is_strict_object(line: Column) -> Column:
    """Return whether the line is exactly one JSON object, with no single-quoted strings or unquoted keys."""
    return _parse_padded_values(line, relaxed=False).isNotNull()


def parse_members(line: Column, relaxed: bool = False) -> Column:
    """Return the `key`, `json_type` and decoded `text` of each top-level member, in reverse order.

    Returns null unless the line is exactly one JSON object. `relaxed` allows single quotes and unquoted keys.
    """
    entries = F.map_entries(_parse_json(line, "map<string, string>", relaxed))
    return F.reverse(
        F.zip_with(_parse_padded_values(line, relaxed), entries, _build_member_struct)
    )


def get_member(members: Column, key: Column | str) -> Column:
    """Return the member for `key`, or null if missing. Duplicate keys resolve to the last one in the line."""
    return F.get(members, F.array_position(members["key"], key).cast("int") - 1)


def extract_number_literal(line: Column, key: str) -> Column:
    """Return the original numeric literal for `key`. `parse_members` rounds decimals to double precision."""
    with_numbers_quoted = F.regexp_replace(line, _UP_TO_NEXT_NUMBER, '$1"$2"')
    return _parse_json(with_numbers_quoted, f"{key} string", relaxed=True)[key]

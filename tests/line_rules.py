"""Pure Python reference parser for the three line formats, kept independent of the Spark code it verifies."""

import json
import re
from decimal import Decimal

from hitledger.schemas import COORDINATES, LOG_TYPES

_NUMBER = re.compile(r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?")
_TOKEN = re.compile(r"""(["'])((?:\\.|(?!\1)[^\\])*)\1|([\w$@#*+-]+)(?=[ \t]*:)""")
_ESCAPE_OR_QUOTE = re.compile(r'\\.|"')


def _reject_json_constant(constant: str):
    raise ValueError(constant)


def _normalize_quotes(token: re.Match) -> str:
    replacements = {"\\'": "'", '"': '\\"'}
    content = token[3] or _ESCAPE_OR_QUOTE.sub(
        lambda match: replacements.get(match[0], match[0]), token[2]
    )
    return f'"{content}"'


def parse_json_object(text: str, relaxed: bool = False) -> dict | None:
    """Parse a JSON object without losing numeric precision. Return None if the text is not a JSON object."""
    strict_text = _TOKEN.sub(_normalize_quotes, text) if relaxed else text
    try:
        parsed = json.loads(
            strict_text, parse_float=Decimal, parse_constant=_reject_json_constant
        )
    except ValueError:
        return None
    return parsed if isinstance(parsed, dict) else None


def _cast_value(value, sql_type: str, line_format: str):
    if (
        sql_type != "string"
        and line_format != "exact"
        and isinstance(value, str)
        and _NUMBER.fullmatch(value)
    ):
        value = json.loads(value, parse_float=Decimal)
    is_number = type(value) in (int, Decimal)
    if value is None or sql_type == "string" and isinstance(value, str):
        return value
    if sql_type == "double" and is_number:
        return float(Decimal(value))
    if sql_type == "bigint" and is_number and -(2**63) <= value < 2**63:
        if type(value) is int or line_format == "lenient" and value == int(value):
            return int(value)
    raise TypeError(value)


def parse_line(text: str, line_format: str) -> tuple | str:
    """Parse a line in the `open`, `exact` or `lenient` format. Return its nine fields or the rejection reason."""
    record = parse_json_object(text, relaxed=line_format == "lenient")
    if record is None:
        return "not_json_object" if text.strip(" \t") else "blank"
    required_fields = (
        set() if line_format == "open" else set(LOG_TYPES) - set(COORDINATES)
    )
    if line_format != "lenient" and set(record) - set(LOG_TYPES):
        return "unknown_key"
    if (set(LOG_TYPES) if line_format == "exact" else required_fields) - set(record):
        return "missing_key"
    try:
        fields = tuple(
            _cast_value(record.get(name), sql_type, line_format)
            for name, sql_type in LOG_TYPES.items()
        )
    except TypeError:
        return "wrong_type"
    return (
        "null_value"
        if any(record[name] is None for name in required_fields)
        else fields
    )

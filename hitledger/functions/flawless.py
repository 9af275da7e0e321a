"""A regex fast path that bypasses the JSON parser for schema-conforming log lines, the vast majority.

A conforming line has exactly the nine log fields, in any order and each of the expected type, and only
its coordinates may be null. A single regex validates the line and captures its values in one pass.
"""

import re
from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

from hitledger.schemas import COORDINATES, LOG_FIELDS, LOG_TYPES

# Java matches an enumerated character class with one lookup, twice as fast as a negated class.
_ASCII_RUN = (
    "["
    + "".join(re.escape(chr(code)) for code in range(32, 127) if chr(code) not in '"\\')
    + "]*"
)
# A non-ASCII character or an escape sequence. Escaped surrogates and exponents fall back to the JSON parser.
_NON_ASCII_OR_ESCAPE = r"""(?:\P{ASCII}|\\["\\/bfnrt]|\\u(?![dD])\p{XDigit}{4})"""
_DECIMAL = r"-?(?:[1-9]\d*|0)(?:\.\d+)?"
_VALUE_PATTERNS = {
    # Most strings are a single ASCII run, so the empty alternative is tried first.
    "string": f'"({_ASCII_RUN}(?:|(?:{_NON_ASCII_OR_ESCAPE}{_ASCII_RUN})++))"',
    "double": f"({_DECIMAL})",
    "bigint": r"(-?[1-9]\d{0,17}|0)",
}
_FIELD_SEPARATOR = r'(?:, *(?=")|(?!"))'


def _build_line_pattern(nullable: Collection[str]) -> str:
    """Build the line regex with two capture groups per field: its value and an empty presence marker."""
    fields_pattern = ""
    for name, sql_type in LOG_TYPES.items():
        value_pattern = (
            f"({_DECIMAL}|null)" if name in nullable else _VALUE_PATTERNS[sql_type]
        )
        fields_pattern += f'(?:"{name}": *{value_pattern}{_FIELD_SEPARATOR}())?+'
    # A backreference to an unmatched group fails. Fields in schema order match in a single iteration.
    presence_checks = "".join(f"\\{2 * index + 2}" for index in range(len(LOG_FIELDS)))
    return rf'\A[ \t]*\{{(?:(?="){fields_pattern})++\}}[ \t]*\z{presence_checks}'


def fast_parse_values(line: Column, nullable: Collection[str] = COORDINATES) -> Column:
    """Return the nine values of a conforming line, packed for `extract_packed_field`, or null for other lines.

    Only the coordinates listed in `nullable` may be null.
    """
    # Matched values never contain a raw newline, so it is a safe delimiter.
    replacement = "\n".join(f"${2 * index + 1}" for index in range(len(LOG_FIELDS)))
    return F.nullif(
        F.regexp_replace(line, _build_line_pattern(nullable), replacement), line
    )


def extract_packed_field(packed_values: Column, name: str) -> Column:
    """Extract one log field from `packed_values` and convert it to its schema type."""
    raw_value = F.get(F.split(packed_values, "\n"), LOG_FIELDS.index(name))
    if LOG_TYPES[name] != "string":
        # Skip null literals: failed casts are slow, and coordinates are often null.
        return F.when(raw_value != "null", raw_value.try_cast(LOG_TYPES[name]))
    unescaped = F.get_json_object(F.concat(F.lit('"'), raw_value, F.lit('"')), "$")
    return F.when(raw_value.contains("\\"), unescaped).otherwise(raw_value)

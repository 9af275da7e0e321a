"""Tests for log line validation under each profile. Malformed lines are corrupted on purpose."""

import json
import re

import pytest
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from hitledger.functions.line_forms import EXACT, LENIENT, OPEN, OPEN_SIZED, LineForm
from hitledger.operators.validation import (
    get_accepted_records,
    validate_lines,
    fail_on_rejects,
    validate_against_profiles,
)
from hitledger.schemas import LOG_FIELDS, LOG_TYPES
from tests.support import sort_rows, make_line, make_record, rows

VALID_LINE = make_line()
JUNK = "not_json_object"
UNKNOWN = "unknown_key"
MISSING = "missing_key"
TYPE = "wrong_type"
NULL = "null_value"


def make_line_with_members(members: str) -> str:
    return f"{VALID_LINE[:-1]},{members}}}"


def sized(number: str) -> str:
    return VALID_LINE.replace('"num_bytes":100', f'"num_bytes":{number}')


def without(key: str) -> str:
    return json.dumps(
        {name: value for name, value in make_record().items() if name != key}
    )


def make_lines_df(spark, texts):
    return spark.createDataFrame([(line,) for line in texts], "value string")


# Each case is a line and its expected rejection reasons under OPEN, EXACT and LENIENT (None if accepted).
VALIDATION_CASES = [
    (VALID_LINE, None, None, None),
    (f" \t{VALID_LINE} ", None, None, None),
    (make_line(lat=None, lng=7), None, None, None),
    (VALID_LINE.replace('"ip"', r'"\u0069p"'), None, None, None),
    ('{"num_bytes":"x",' + VALID_LINE[1:], None, None, None),
    (sized("-9223372036854775808"), None, None, None),
    (without("lat"), None, MISSING, None),
    (without("user_agent"), None, MISSING, MISSING),
    ("{}", None, MISSING, MISSING),
    (sized("null"), None, NULL, NULL),
    (make_line_with_members('"ip":null'), None, NULL, NULL),
    (make_line_with_members('"User_ID":"x"'), UNKNOWN, UNKNOWN, None),
    (make_line_with_members('"via":{"ip":1,"ip":[{}]}'), UNKNOWN, UNKNOWN, None),
    (sized('"12"'), None, TYPE, None),
    (make_line(lat="1e1"), None, TYPE, None),
    (sized("12.0"), TYPE, TYPE, None),
    (sized("1e2"), TYPE, TYPE, None),
    (sized('"12.0"'), TYPE, TYPE, None),
    *(
        (sized(invalid), TYPE, TYPE, TYPE)
        for invalid in ("1.5", '"1.5"', '" 12"', '"+1"', '"01"', '""', "true", "[1]")
    ),
    (sized("9223372036854775808"), TYPE, TYPE, TYPE),
    (sized("9007199254740993.5"), TYPE, TYPE, TYPE),
    (make_line(lat="NaN"), TYPE, TYPE, TYPE),
    (make_line(user_id=7), TYPE, TYPE, TYPE),
    (VALID_LINE.replace('"', "'"), JUNK, JUNK, None),
    (VALID_LINE.replace('"ip"', "ip"), JUNK, JUNK, None),
    *(
        (VALID_LINE + suffix, JUNK, JUNK, JUNK)
        for suffix in (" x", "]", ",", "}", VALID_LINE, ",{}", ',{"0":0}]', "//")
    ),
    *((sized(invalid), JUNK, JUNK, JUNK) for invalid in ("NaN", "01", "+1", "1.", "")),
    *(
        (invalid, JUNK, JUNK, JUNK)
        for invalid in (
            VALID_LINE[:-1],
            f"[{VALID_LINE}]",
            "null",
            '"x"',
            make_line_with_members(""),
            "notice",
        )
    ),
    (VALID_LINE.replace("agent/1", "a\tb"), JUNK, JUNK, JUNK),
    *(
        (VALID_LINE.replace('192.0.2.1"', unterminated), JUNK, JUNK, JUNK)
        for unterminated in ("a\t", r"a\q")
    ),
    *(
        (VALID_LINE + suffix, JUNK, JUNK, JUNK)
        for suffix in (',{"":0}]}', ",{'':0}]}", "]}")
    ),
    (VALID_LINE.replace('"lat"', '"lng"'), None, MISSING, None),
    (VALID_LINE.replace('"ip"', '"user_id"'), None, MISSING, MISSING),
    ('{"ip":[{"a":1,"a":2}],' + VALID_LINE[1:], None, None, None),
    (make_line_with_members('"lat":1e999'), None, None, None),
    (make_line(lat='"1"'), TYPE, TYPE, TYPE),
    (sized("1e-30"), TYPE, TYPE, TYPE),
    (sized("12.00000000000000000001"), TYPE, TYPE, TYPE),
    ("", "blank", "blank", "blank"),
    (" \t", "blank", "blank", "blank"),
]


def test_each_profile_reports_first_applicable_rejection_reason(spark):
    validated_df = validate_against_profiles(
        make_lines_df(spark, [case[0] for case in VALIDATION_CASES]),
        o=OPEN,
        e=EXACT,
        l=LENIENT,
    )
    assert set(rows(validated_df, "value", "o", "e", "l")) == set(VALIDATION_CASES)


def test_numbers_are_converted_without_precision_loss(spark):
    cases = {
        '"12"': 12,
        "120.00": 120,
        '"-3.0"': -3,
        "2E3": 2000,
        "9223372036854775807.0": 2**63 - 1,
    }
    validated_df = validate_lines(make_lines_df(spark, map(sized, cases)), LENIENT)
    assert sorted(
        num_bytes
        for (num_bytes,) in rows(get_accepted_records(validated_df), "num_bytes")
    ) == sorted(cases.values())


def test_json_like_strings_are_decoded_without_reparsing(spark):
    user_agents = [
        '","ip":"x',
        "\\",
        'ip":',
        "null",
        "",
        " a,b} ",
        "it's",
        "\U0001f600/\xe9\n",
    ]
    lines = [
        json.dumps(make_record(user_agent=user_agent), indent=indent)
        for user_agent in user_agents
        for indent in (None, 1)
    ]
    accepted_df = get_accepted_records(
        validate_lines(make_lines_df(spark, lines), EXACT)
    )
    assert rows(accepted_df, "ip", "user_agent") == sort_rows(
        ("192.0.2.1", user_agent) for user_agent in user_agents * 2
    )


def test_long_lines_are_parsed_without_truncation(spark):
    user_agent = "a\xe9\n\U0001f600" * 50_000
    lines = [
        make_line(user_agent=user_agent),
        make_line(user_agent=user_agent, num_bytes=100.0),
        make_line(user_agent=user_agent)[:-2],
    ]
    assert (
        rows(
            get_accepted_records(validate_lines(make_lines_df(spark, lines), LENIENT)),
            "user_agent",
            "num_bytes",
        )
        == [(user_agent, 100)] * 2
    )


def test_open_sized_profile_requires_num_bytes_value_and_user_agent_key(spark):
    cases = {
        make_line(user_agent=None): None,
        without("ip"): None,
        without("user_agent"): MISSING,
        sized("null"): NULL,
    }
    assert (
        dict(
            rows(
                validate_lines(make_lines_df(spark, cases), OPEN_SIZED),
                "value",
                "reason",
            )
        )
        == cases
    )


def test_custom_profile_can_require_coordinates(spark):
    cases = {make_line(): None, make_line(lat=None): NULL}
    validated_df = validate_lines(
        make_lines_df(spark, cases), LineForm(required_values=("lat",))
    )
    assert dict(rows(validated_df, "value", "reason")) == cases


@pytest.mark.parametrize("condition", ["true", "num_bytes < 120"])
def test_fail_on_rejects_is_not_optimized_away(spark, condition):
    accepted_df = get_accepted_records(
        fail_on_rejects(
            validate_lines(make_lines_df(spark, [VALID_LINE, sized("null")]), EXACT)
        )
    )
    with pytest.raises(PySparkException, match=r"Rejected log line \(null_value\)"):
        accepted_df.filter(condition).count()


def parse_open_form(line: str) -> tuple | None:
    """Parse a line under the OPEN profile using Python's JSON parser. Return None if it is rejected."""

    def reject_constant(constant):
        raise ValueError(constant)

    try:
        record = json.loads(line, parse_constant=reject_constant)
    except ValueError:
        return None
    if not isinstance(record, dict) or set(record) - set(LOG_FIELDS):
        return None
    fields = []
    for name, sql_type in LOG_TYPES.items():
        value = record.get(name)
        if sql_type != "string" and isinstance(value, str):
            if re.fullmatch(r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?", value):
                value = json.loads(value)
        if sql_type == "double" and type(value) is int:
            value = float(value)
        if (
            value is not None
            and type(value)
            is not {"string": str, "double": float, "bigint": int}[sql_type]
        ):
            return None
        if type(value) is int and not -(2**63) <= value < 2**63:
            return None
        fields.append(value)
    return tuple(fields)


@st.composite
def mutated_lines(draw) -> str:
    value_strategy = (
        st.none()
        | st.integers()
        | st.floats()
        | st.text(max_size=5)
        | st.integers().map(str)
    )
    record = make_record() | draw(
        st.dictionaries(st.sampled_from(LOG_FIELDS), value_strategy, max_size=1)
    )
    record = dict(draw(st.permutations(list(record.items()))))
    separators = draw(st.sampled_from([(",", ":"), (", ", ": ")]))
    line = json.dumps(record, separators=separators, ensure_ascii=draw(st.booleans()))
    for _ in range(draw(st.integers(0, 2))):
        offset = draw(st.integers(0, len(line)))
        inserted = draw(st.text("{}[]\",:\\' \t01.-eE\xe9", max_size=2))
        line = line[:offset] + inserted + line[offset + draw(st.integers(0, 1)) :]
    return line


@settings(
    max_examples=8,
    deadline=None,
    database=None,
    phases=[Phase.generate],
    suppress_health_check=HealthCheck,
)
@given(texts=st.lists(mutated_lines(), min_size=150, max_size=150))
def test_open_profile_matches_python_json_parser(spark, texts):
    for line, reason, *fields in rows(
        validate_lines(make_lines_df(spark, texts), OPEN),
        "value",
        "reason",
        *LOG_FIELDS,
    ):
        assert (None if reason else tuple(fields)) == parse_open_form(line), line

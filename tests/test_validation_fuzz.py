"""Fuzz three validation profiles against a Python reference parser using synthetic, deliberately corrupted lines."""

import json
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from hitledger.functions.line_forms import EXACT, LENIENT, OPEN
from hitledger.operators.validation import validate_lines
from hitledger.schemas import LOG_FIELDS
from tests.line_rules import parse_line
from tests.support import make_record, rows

FORMS = {"open": OPEN, "exact": EXACT, "lenient": LENIENT}
NUMBER_LITERALS = "0 -0 -0.0 -1 12.0 1.5 1e2 1E+2 120e-1 1.25e1 1.20e1 0e0 1e30 1e999 1e-999 0.1234567890123456789".split()
NUMBER_LITERALS += [
    f"{boundary}{fraction}"
    for boundary in (2**53 + 1, 2**63 - 1, 2**63, -(2**63))
    for fraction in ("", ".0", ".5")
]
FIELD_VALUES = [
    *NUMBER_LITERALS,
    *(f'"{number}"' for number in NUMBER_LITERALS),
    "null",
    "true",
    '"null"',
    '""',
    "'12'",
    '"1 "',
    '"1d"',
]
FIELD_VALUES += [
    "[]",
    '{"ip":1,"ip":[{}]}',
    r'"1"',
    r'"a\/\\"',
    r'"\"\n\u0000"',
    r"'it\'s \"'",
    '"\x7f "',
]


def generate_corrupted_line(rng: random.Random) -> str:
    members = [
        [json.dumps(name), json.dumps(value)] for name, value in make_record().items()
    ]
    if rng.random() < 0.3:
        members.append(
            [
                json.dumps(rng.choice([*LOG_FIELDS, "", "IP", "broken"])),
                rng.choice(FIELD_VALUES),
            ]
        )
    if rng.random() < 0.6:
        rng.choice(members)[1] = rng.choice(FIELD_VALUES)
    if rng.random() < 0.1:
        member = rng.choice(members)
        member[0] = member[0].replace('"', rng.choice(["", "'"]))
    if rng.random() < 0.4:
        members = rng.sample(members, len(members) - rng.choice([0, 0, 1]))
    comma, colon = rng.choice([(",", ":"), (", ", ": "), (" ,\t", " : ")])
    line = "{" + comma.join(colon.join(member) for member in members) + "}"
    for _ in range(rng.choice([0, 0, 1, 2])):
        offset = rng.randint(0, len(line))
        inserted = "".join(rng.choices("{}[]\",:\\' \t01.-\xe9", k=rng.randint(0, 2)))
        line = line[:offset] + inserted + line[offset + rng.randint(0, 1) :]
    return line


def find_parser_mismatches(spark, lines: list[str], profile_name: str) -> list[tuple]:
    validated_df = validate_lines(
        spark.createDataFrame(pa.table({"value": lines})).repartition(4),
        FORMS[profile_name],
    )
    results = [
        (line, reason or tuple(fields)) for line, reason, *fields in rows(validated_df)
    ]
    return [
        (line, result)
        for line, result in results
        if result != parse_line(line, profile_name)
    ]


@pytest.mark.parametrize("form", FORMS)
def test_profile_matches_reference_parser_on_sample_and_corrupted_lines(
    spark, sample_dir, form
):
    rng = random.Random(form)
    sample_lines = pq.read_table(f"{sample_dir}/log_lines.parquet")["value"].to_pylist()
    assert (
        find_parser_mismatches(
            spark,
            sample_lines + [generate_corrupted_line(rng) for _ in range(15_000)],
            form,
        )
        == []
    )

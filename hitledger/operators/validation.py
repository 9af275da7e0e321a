"""Parse raw JSON lines into typed log records, with a rejection reason for each invalid line.

A `LineForm` defines which defects a job tolerates. Well-formed lines take a fast path; the rest
are fully parsed and validated field by field. Only column expressions are used, so the same code works
for batch and streaming input.
"""

from collections.abc import Sequence
from functools import lru_cache

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitledger.functions.flawless import extract_packed_field, fast_parse_values
from hitledger.functions.line_forms import LENIENT, LineForm, parse_and_validate
from hitledger.functions.times import iso_time
from hitledger.operators.derived import with_columns_computed_once
from hitledger.schemas import COORDINATES, LOG_FIELDS


@lru_cache(maxsize=32)
def _build_validation_expressions(
    _jvm_owner: SparkContext, **forms: LineForm
) -> tuple[Column, Column, list[Column]]:
    """Build the `_flawless`, `_parsed` and output column expressions. Cached because this takes about a second."""
    line = F.col("value")
    fast_parsed = F.col("_flawless")
    parsed = F.col("_parsed")
    nullable = set(COORDINATES).difference(
        *(profile.required_values for profile in forms.values())
    )
    reasons = [parsed[name].alias(name) for name in forms]
    fields = [
        F.coalesce(extract_packed_field(fast_parsed, name), parsed[name]).alias(name)
        for name in LOG_FIELDS
    ]
    return (
        fast_parse_values(line, nullable),
        F.when(fast_parsed.isNull(), parse_and_validate(line, forms)),
        reasons + fields,
    )


def validate_against_profiles(lines: DataFrame, **forms: LineForm) -> DataFrame:
    """Validate each line's `value` against multiple profiles in one pass.

    Adds the nine log fields and one column per keyword argument, holding that profile's rejection
    reason or null if it accepts the line. The fields are only meaningful if at least one profile accepts it.
    """
    fast_parsed, parsed, output_columns = _build_validation_expressions(
        lines.sparkSession.sparkContext, **forms
    )
    return with_columns_computed_once(
        lines.withColumn("_flawless", fast_parsed), _parsed=parsed
    ).select(*lines.columns, *output_columns)


def validate_lines(lines: DataFrame, profile: LineForm) -> DataFrame:
    """Add the nine log fields and `reason`, which is null for lines that `profile` accepts.

    The reasons, in order of precedence, are `blank`, `not_json_object`, `unknown_key`, `missing_key`,
    `wrong_type` and `null_value`. Batch and streaming input are handled identically.
    """
    return validate_against_profiles(lines, reason=profile)


def with_required_columns(validated: DataFrame, **columns: Column) -> DataFrame:
    """Add required columns, rejecting a record with reason `no_<column>` if one of them is null."""
    null_reasons = [F.when(F.col(name).isNull(), f"no_{name}") for name in columns]
    return with_columns_computed_once(validated, **columns).withColumn(
        "reason", F.coalesce("reason", *null_reasons)
    )


def validate_lines_with_event_time(lines: DataFrame) -> DataFrame:
    """Validate lines with the lenient profile and require an `event_time`, as most time-based jobs do."""
    return with_required_columns(
        validate_lines(lines, LENIENT), event_time=iso_time(F.col("timestamp"))
    )


def fail_on_rejects(validated: DataFrame) -> DataFrame:
    """Make any action fail on a rejected line, regardless of downstream filters or column pruning."""
    location = F.to_json(
        F.struct(
            *(
                name
                for name in get_reject_columns(validated)
                if name not in ("value", "reason")
            )
        )
    )
    message = F.format_string(
        "Rejected log line (%s) at %s: %s", "reason", location, "value"
    )
    row = F.when(F.col("reason").isNull(), F.struct(*validated.columns)).otherwise(
        F.raise_error(message)
    )
    return validated.select(F.inline(F.array(row)))


def get_accepted_records(validated: DataFrame) -> DataFrame:
    """Return the parsed records of accepted lines, without the raw text."""
    return validated.filter("reason IS NULL").drop("reason", "value")


def get_reject_columns(validated: DataFrame) -> list[str]:
    """Return the column names to keep for rejected lines: the input columns and `reason`."""
    return validated.columns[: validated.columns.index("reason") + 1]


def get_rejected_lines(validated: DataFrame) -> DataFrame:
    """Return the rejected lines with their input columns and rejection reason."""
    return validated.filter("reason IS NOT NULL").select(get_reject_columns(validated))


def prune_columns(validated: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Select only `fields` and the data needed to write rejected lines, to reduce the cached size."""
    reject_exprs = [
        name if name in fields else f"IF(reason IS NULL, NULL, {name}) AS {name}"
        for name in get_reject_columns(validated)
    ]
    return validated.selectExpr(
        *reject_exprs, *(name for name in fields if name not in reject_exprs)
    )

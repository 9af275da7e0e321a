"""Quarantine lines that fail the exact validation profile, and replay those that are recoverable.

`lines` must contain the raw text in `value` and its source location in `file_name` and `line_no`, as
returned by `read_numbered_lines`.
"""

from pyspark.sql import DataFrame

from hitledger.functions.line_forms import EXACT, LENIENT, LineForm
from hitledger.operators.validation import (
    validate_against_profiles,
    validate_lines,
    get_rejected_lines,
)
from hitledger.schemas import LOG_FIELDS
from hitledger.sources.merges import insert_new_keys
from hitledger.sources.tables import open_for_update
from hitledger.sources.versions import replace_table

_LINE_KEY = ("file_name", "line_no")


def quarantine_bad_lines(lines: DataFrame, table: str, form: LineForm = EXACT) -> None:
    """Overwrite `table` with the lines that fail the `form` profile, with their location and rejection reason."""
    replace_table(
        get_rejected_lines(validate_lines(lines, form)).select(
            *_LINE_KEY, "reason", "value"
        ),
        table,
    )


def replay_rejects(lines: DataFrame, table: str) -> None:
    """Append records that pass the lenient profile but fail the exact one, inserting each line only once."""
    validated_df = validate_against_profiles(
        lines, not_exact=EXACT, not_lenient=LENIENT
    )
    recovered_df = validated_df.filter(
        "not_exact IS NOT NULL AND not_lenient IS NULL"
    ).select(*_LINE_KEY, *LOG_FIELDS)
    insert_new_keys(recovered_df, open_for_update(lines.sparkSession, table), _LINE_KEY)

"""Batch jobs that load log files into tables.

Each job takes a file, directory or glob `pattern` and overwrites its tables, creating them if needed.
Lines that fail validation are written to `<table>_rejects` with their source file and rejection reason.
With `strict`, an invalid line fails the run instead. A failed run leaves existing tables unchanged.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hitledger.functions.line_forms import EXACT, LENIENT, OPEN, OPEN_SIZED
from hitledger.functions.times import cut_time
from hitledger.operators import validation
from hitledger.operators.custom import run_sql
from hitledger.operators.derived import with_event_date
from hitledger.operators.validation import (
    validate_lines,
    validate_lines_with_event_time,
)
from hitledger.reports import traffic
from hitledger.schemas import LOG_FIELDS, SMALL_RESPONSE_BYTES, SQL_LOG_FIELDS
from hitledger.sources.catalog import Table
from hitledger.sources.scratch import cached
from hitledger.sources.tables import rejects_table_name
from hitledger.sources.text import archive_lines, read_lines
from hitledger.sources.versions import (
    OutputSpec,
    StagedWrite,
    publish,
    stage,
    stage_outputs,
)

_PLACEHOLDER_EVENT_TIME = {"event_time": "timestamp_seconds(0)"}


def _stage_records_and_rejects(
    validated_df: DataFrame,
    table: str,
    fields: Sequence[str],
    strict: bool,
    keep: Column | None = None,
) -> list[StagedWrite]:
    """Stage valid records and rejects in a single scan of the files."""
    if strict:
        validated_df = validation.fail_on_rejects(validated_df)
    is_valid = F.col("reason").isNull()
    outputs = [
        OutputSpec(table, is_valid if keep is None else is_valid & keep, fields),
        OutputSpec(
            rejects_table_name(table),
            ~is_valid,
            validation.get_reject_columns(validated_df),
        ),
    ]
    return stage_outputs(
        validated_df, outputs, "event_date" if "event_date" in fields else None
    )


def _write_report_and_rejects(
    validated_df: DataFrame,
    table: str,
    strict: bool,
    report: Callable[..., DataFrame],
    placeholders: Mapping[str, str],
) -> None:
    """Write an aggregate report and the rejects from a single parse, without caching the valid lines.

    Each rejected line passes through the aggregation as its own group, using the SQL expressions in
    `placeholders` for the fields that the report requires.
    """
    if strict:
        validated_df = validation.fail_on_rejects(validated_df)
    spark = validated_df.sparkSession
    reject_cols = validation.get_reject_columns(validated_df)
    reject = F.when(
        F.col("reason").isNotNull(),
        F.struct(F.monotonically_increasing_id().alias("_row"), *reject_cols),
    )
    filled_cols = {
        name: F.expr(f"IF(reason IS NULL, {name}, {value})")
        for name, value in placeholders.items()
    }
    with cached(
        report(
            validated_df.withColumns({"reject": reject, **filled_cols}), by=["reject"]
        )
    ) as aggregated_df:
        report_df = aggregated_df.filter("reject IS NULL").drop("reject")
        rejects_df = (
            aggregated_df.filter("reject IS NOT NULL")
            .select("reject.*")
            .select(reject_cols)
        )
        publish(
            stage(report_df, Table(spark, table)),
            stage(rejects_df, Table(spark, rejects_table_name(table))),
        )


def load_logs(
    spark: SparkSession,
    pattern: str,
    table: str,
    *,
    by_day: bool = False,
    strict: bool = False,
) -> None:
    """Load lines that pass the open validation profile into a table of the nine log fields.

    With `by_day`, the table is partitioned by an extra `event_date` column, which retention and compaction require.
    """
    validated_df = validate_lines(read_lines(spark, pattern), OPEN)
    if by_day:
        publish(
            *_stage_records_and_rejects(
                with_event_date(validated_df),
                table,
                [*LOG_FIELDS, "event_date"],
                strict,
            )
        )
    else:
        publish(*_stage_records_and_rejects(validated_df, table, LOG_FIELDS, strict))


def load_logs_leniently(
    spark: SparkSession, pattern: str, table: str, *, strict: bool = False
) -> None:
    """Load lines that pass the lenient validation profile into a table, using the SQL jobs' column order."""
    publish(
        *_stage_records_and_rejects(
            validate_lines(read_lines(spark, pattern), LENIENT),
            table,
            SQL_LOG_FIELDS,
            strict,
        )
    )


def archive_logs(
    spark: SparkSession, pattern: str, archive: str, *, delivery: str | None = None
) -> str:
    """Copy all raw lines to an archive subdirectory and return its path. Idempotent for a named `delivery`."""
    return archive_lines(read_lines(spark, pattern), archive, delivery)


def archive_and_load_small_responses(
    spark: SparkSession,
    pattern: str,
    archive: str,
    table: str,
    *,
    below: int = SMALL_RESPONSE_BYTES,
    drop: str = "user_agent",
    delivery: str | None = None,
    strict: bool = False,
) -> str:
    """Archive all lines, then load responses smaller than `below` bytes, omitting the `drop` column.

    Archiving runs first, so the archive is complete even if the load fails. Pass a `delivery` name to
    avoid archiving the same lines again on retry. Returns the path of the archive subdirectory.
    """
    lines = read_lines(spark, pattern)
    archive_dir = archive_lines(lines, archive, delivery)
    profile = replace(OPEN_SIZED, required_keys=("num_bytes", drop))
    fields = [name for name in LOG_FIELDS if name != drop]
    publish(
        *_stage_records_and_rejects(
            validate_lines(lines, profile),
            table,
            fields,
            strict,
            keep=F.col("num_bytes") < below,
        )
    )
    return archive_dir


def report_user_traffic(
    spark: SparkSession,
    pattern: str,
    table: str,
    *,
    key: str = "user_id",
    strict: bool = False,
) -> None:
    """Write page views and response sizes per user, or per another `key`, using the exact validation profile."""
    validated_df = validate_lines(read_lines(spark, pattern), EXACT)
    _write_report_and_rejects(
        validated_df,
        table,
        strict,
        partial(traffic.user_traffic, key=key),
        {key: "'0'"},
    )


def report_minute_traffic(
    spark: SparkSession,
    pattern: str,
    table: str,
    *,
    width: str = "1 minute",
    strict: bool = False,
) -> None:
    """Write page views per minute from lines that pass the exact profile and have a `.ffffffZ`-style timestamp."""
    validated_df = validate_lines(read_lines(spark, pattern), EXACT)
    timestamped_df = validation.with_required_columns(
        validated_df, event_time=cut_time(F.col("timestamp"))
    )
    _write_report_and_rejects(
        timestamped_df,
        table,
        strict,
        partial(traffic.window_traffic, width=width),
        _PLACEHOLDER_EVENT_TIME,
    )


def report_user_traffic_in_sql(
    spark: SparkSession,
    pattern: str,
    table: str,
    parsed_table: str,
    *,
    strict: bool = False,
) -> None:
    """Write the leniently parsed records to `parsed_table` and their per-user SQL report to `table`."""
    staged_records, staged_rejects = _stage_records_and_rejects(
        validate_lines(read_lines(spark, pattern), LENIENT),
        parsed_table,
        SQL_LOG_FIELDS,
        strict,
    )
    publish(
        stage(traffic.pageviews_per_user(staged_records.rows()), Table(spark, table)),
        staged_records,
        staged_rejects,
    )


def report_minute_traffic_in_sql(
    spark: SparkSession,
    pattern: str,
    table: str,
    *,
    until: datetime | None = None,
    strict: bool = False,
) -> None:
    """Write the per-minute SQL report from lines that pass the lenient profile and have an event time.

    With `until`, events at or after that time are excluded so a streaming job can continue the table from there.
    """
    validated_df = validate_lines_with_event_time(read_lines(spark, pattern))
    if until:
        validated_df = validated_df.filter(
            F.col("reason").isNotNull() | (F.col("event_time") < until)
        )
    _write_report_and_rejects(
        validated_df,
        table,
        strict,
        traffic.pageviews_per_minute,
        _PLACEHOLDER_EVENT_TIME,
    )


def report_sql(
    spark: SparkSession, pattern: str, table: str, sql: str, *, strict: bool = False
) -> None:
    """Run `sql` against `logs` (the leniently parsed records plus `event_time`) and write the result."""
    validated_df = validate_lines_with_event_time(read_lines(spark, pattern))
    staged_records, staged_rejects = _stage_records_and_rejects(
        validated_df, table, [*SQL_LOG_FIELDS, "event_time"], strict
    )
    try:
        publish(
            stage(run_sql(staged_records.rows(), sql), staged_records.table),
            staged_rejects,
        )
    finally:
        staged_records.discard()

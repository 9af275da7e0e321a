"""Streaming ingestion into tables. None of these jobs drops late data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitledger.functions.line_forms import OPEN, OPEN_SIZED
from hitledger.functions.times import HOUR_MS, attribute_time, period_number
from hitledger.operators.derived import with_event_date
from hitledger.operators.validation import (
    get_accepted_records,
    validate_lines,
    prune_columns,
    get_rejected_lines,
)
from hitledger.schemas import LOG_FIELDS, SMALL_RESPONSE_BYTES, SMALL_RESPONSE_FIELDS
from hitledger.sources.catalog import Receipt, Table
from hitledger.sources.merges import insert_new_keys
from hitledger.sources.scratch import cached
from hitledger.sources.tables import append_rows, align_rejects_schema
from hitledger.streaming.job import StreamJob


def _load_batches(
    job: StreamJob,
    validated_df: DataFrame,
    fields: list[str],
    table: str,
    partition_column: str | None = None,
) -> None:
    def load_batch(batch_df: DataFrame, target: Table, receipt: Receipt) -> None:
        with cached(batch_df):
            append_rows(
                *align_rejects_schema(get_rejected_lines(batch_df), table),
                receipt=receipt,
            )
            append_rows(
                get_accepted_records(batch_df).select(fields),
                target,
                partition_column,
                receipt,
            )

    job.each_batch(prune_columns(validated_df, fields), table, load_batch)


def stamp_messages(
    messages: DataFrame, table: str, checkpoint: str, *, every: str | None = None
) -> StreamJob:
    """Append every delivered message with its parsed `timestamp` attribute, or null if it cannot be parsed."""
    timestamped_df = messages.select(
        "message_id", attribute_time(F.col("attributes")).alias("message_time"), "value"
    )
    return StreamJob(checkpoint, every).append(timestamped_df, table)


def load_new_lines(
    lines: DataFrame, table: str, checkpoint: str, *, every: str | None = None
) -> StreamJob:
    """Append lines in the `OPEN` format to a table partitioned by `event_date`; the rest go to `<table>_rejects`.

    Columns of `lines` other than `value`, such as the file name, are passed through with each record.
    """
    fields = [
        *(name for name in lines.columns if name != "value"),
        *LOG_FIELDS,
        "event_date",
    ]
    job = StreamJob(checkpoint, every)
    _load_batches(
        job, with_event_date(validate_lines(lines, OPEN)), fields, table, "event_date"
    )
    return job


def archive_and_load_small_responses(
    messages: DataFrame,
    archive_table: str,
    table: str,
    checkpoint: str,
    *,
    below: int = SMALL_RESPONSE_BYTES,
    every: str | None = None,
) -> StreamJob:
    """Archive every delivered message, load responses under `below` bytes, and quarantine rejected payloads.

    Archiving runs as a separate query with no parsing, so a malformed payload cannot block it.
    """
    job = StreamJob(checkpoint, every)
    small_or_rejected_df = validate_lines(messages, OPEN_SIZED).filter(
        F.col("reason").isNotNull() | (F.col("num_bytes") < below)
    )
    _load_batches(
        job, small_or_rejected_df, ["message_id", *SMALL_RESPONSE_FIELDS], table
    )
    return job.append(messages, archive_table)


def dedupe_messages(
    messages: DataFrame, table: str, checkpoint: str, *, every: str | None = None
) -> StreamJob:
    """Append messages deduplicated by `message_id`, no matter how late a redelivery arrives.

    Keeping every ID in streaming state would be unbounded, so IDs are checked against the target table.
    A redelivery has the same `publish_time`, so each batch is compared only with its own hourly partitions.
    The table is partitioned by `publish_hour`, the number of hours since the Unix epoch.
    """

    def insert_new_messages(batch_df: DataFrame, target: Table, _: Receipt) -> None:
        with cached(batch_df):
            insert_new_keys(batch_df, target, ["message_id"], "publish_hour")

    publish_hour = period_number("publish_time", HOUR_MS).alias("publish_hour")
    messages_with_hour = messages.select(
        "message_id", "publish_time", "value", publish_hour
    )
    return StreamJob(checkpoint, every).each_batch(
        messages_with_hour, table, insert_new_messages
    )

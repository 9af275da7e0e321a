"""Match server errors in a stream with their successful retries.

A stream-stream join would pair every error from a high-volume client with every one of its successes.
Instead, each micro-batch is unioned with the few minutes of messages that are still pending,
and a backward scan finds each error's next success.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitledger.functions.requests import is_server_error
from hitledger.functions.times import MINUTE_MS, SECOND_MS
from hitledger.operators.validation import (
    get_accepted_records,
    validate_lines_with_event_time,
)
from hitledger.reports.errors import error_recoveries
from hitledger.sources.catalog import Receipt, Table
from hitledger.sources.scratch import cached
from hitledger.sources.tables import (
    append_rows,
    replace_partitions,
    read_existing_rows,
    open_for_update,
)
from hitledger.streaming.job import StreamJob


def _get_max_event_times(
    pending_df: DataFrame, batch_df: DataFrame
) -> tuple[int | None, int | None]:
    """Return the max event time in milliseconds before and after a batch. The latest message is always pending."""
    event_times = pending_df.selectExpr("event_time", "true AS earlier").union(
        batch_df.selectExpr("event_time", "false")
    )
    max_time_expr = "max(unix_millis(event_time))"
    return tuple(
        event_times.selectExpr(
            f"{max_time_expr} FILTER (WHERE earlier)", max_time_expr
        ).first()
    )


def match_recoveries(
    messages: DataFrame,
    table: str,
    checkpoint: str,
    *,
    minutes: int = 5,
    delay_seconds: int = 60,
    every: str | None = None,
) -> StreamJob:
    """Append each server error once, with the time of the same user's next success for the same request.

    `recovered_at` is null if there is no success within `minutes`. An error is finalized when the max
    event time is more than `minutes` plus `delay_seconds` past it; until then messages are buffered in
    `<table>_pending`. As with a watermark, messages for a time that earlier batches have finalized
    are dropped, which also handles late redeliveries.
    """
    deadline_ms = (
        F.unix_millis("event_time") + minutes * MINUTE_MS + delay_seconds * SECOND_MS
    )

    def process_batch(batch_df: DataFrame, target: Table, receipt: Receipt) -> None:
        # Alternate between two partitions per checkpoint, so a replayed batch can still read the previous batch's state.
        current_partition, previous_partition = (
            F.lit(f"{receipt.source}-{(receipt.number + offset) % 2}")
            for offset in (0, 1)
        )
        pending_table = open_for_update(batch_df.sparkSession, f"{table}_pending")
        pending_df = (
            read_existing_rows(
                pending_table, batch_df.withColumn("turn", current_partition)
            )
            .filter(F.col("turn") == previous_partition)
            .drop("turn")
        )
        with cached(batch_df):
            previous_max_ms, current_max_ms = _get_max_event_times(pending_df, batch_df)
            combined_df = pending_df.union(
                batch_df
                if previous_max_ms is None
                else batch_df.filter(deadline_ms >= previous_max_ms)
            )
            is_finalized = deadline_ms < F.lit(current_max_ms)
            candidates_df = combined_df.filter(
                is_finalized | ~is_server_error(F.col("http_response"))
            )
            replace_partitions(
                combined_df.filter(~is_finalized).withColumn("turn", current_partition),
                pending_table,
                "turn",
            )
            pending_table.free_superseded()
            append_rows(
                error_recoveries(candidates_df, minutes), target, receipt=receipt
            )

    logs = get_accepted_records(validate_lines_with_event_time(messages)).select(
        "message_id", "user_id", "http_request", "http_response", "event_time"
    )
    return StreamJob(checkpoint, every).each_batch(logs, table, process_batch)

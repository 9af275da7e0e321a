"""Windowed streaming aggregations of traffic.

Payloads must be in the `LENIENT` format and have an event time. A window closes, and is appended once,
when the latest timestamp seen is `delay` past its end; messages for a closed window are dropped.
`reports.delivery.message_lateness` shows how many a given delay would drop.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitledger.functions.requests import is_server_error
from hitledger.functions.times import MINUTE_MS, attribute_time, period_start, utc_date
from hitledger.operators.custom import run_sql
from hitledger.operators.derived import with_path
from hitledger.operators.validation import (
    get_accepted_records,
    validate_lines_with_event_time,
    with_required_columns,
)
from hitledger.operators.windows import top_n_per_group
from hitledger.reports.traffic import pageviews_per_minute
from hitledger.schemas import SQL_LOG_FIELDS
from hitledger.sources.catalog import Receipt, Table
from hitledger.sources.merges import merge_counts
from hitledger.sources.scratch import cached
from hitledger.sources.tables import append_rows, open_for_update
from hitledger.sources.versions import replace_table
from hitledger.streaming.clock import (
    restore_event_time,
    with_shifted_watermark,
    with_shifted_watermark_by,
)
from hitledger.streaming.job import (
    SMALL_STATE_PARTITIONS,
    StreamJob,
    large_state_settings,
    small_state_settings,
)


def _count_closed_minutes(watermarked_logs: DataFrame) -> DataFrame:
    return pageviews_per_minute(watermarked_logs).withColumn(
        "minute", restore_event_time("minute")
    )


def count_minutes(
    messages: DataFrame,
    table: str,
    checkpoint: str,
    *,
    delay: str = "1 minute",
    since: datetime | None = None,
    strict: bool = False,
    state_partitions: int = SMALL_STATE_PARTITIONS,
    every: str | None = None,
) -> StreamJob:
    """Append each minute's page views once the watermark on the payload event time has passed it.

    Use `since` to exclude earlier minutes that a batch job has already written to the table.
    """
    job = StreamJob(checkpoint, every, small_state_settings(state_partitions))
    logs = job.accept(
        validate_lines_with_event_time(messages), ["event_time"], table, strict
    )
    minute_counts = _count_closed_minutes(with_shifted_watermark(logs, delay))
    return job.append(
        minute_counts.filter(F.col("minute") >= since) if since else minute_counts,
        table,
    )


def count_minutes_by_attribute_clock(
    messages: DataFrame,
    table: str,
    checkpoint: str,
    *,
    delay: str = "0 seconds",
    strict: bool = False,
    state_partitions: int = SMALL_STATE_PARTITIONS,
    every: str | None = None,
) -> StreamJob:
    """Append page views per event-time minute, using the `timestamp` attribute to advance the watermark."""
    job = StreamJob(checkpoint, every, small_state_settings(state_partitions))
    validated_df = with_required_columns(
        validate_lines_with_event_time(messages),
        message_time=attribute_time(F.col("attributes")),
    )
    logs = job.accept(validated_df, ["event_time", "message_time"], table, strict)
    return job.append(
        _count_closed_minutes(with_shifted_watermark_by(logs, "message_time", delay)),
        table,
    )


def count_minutes_with_corrections(
    messages: DataFrame,
    table: str,
    checkpoint: str,
    *,
    grace_minutes: int = 10,
    every: str | None = None,
) -> StreamJob:
    """Upsert each minute's counts starting with its first message, updating them as late messages arrive.

    Lateness is based on `publish_time`, so the result does not depend on how the stream is read.
    Messages published `grace_minutes` or more after their minute ended go to `<table>_too_late`.
    No watermark could determine when to evict a minute's state, so the counts are kept in the table itself.
    """

    def upsert_counts(batch_df: DataFrame, target: Table, receipt: Receipt) -> None:
        with cached(batch_df):
            too_late_df = batch_df.filter("too_late IS NOT NULL").select("too_late.*")
            append_rows(
                too_late_df,
                open_for_update(batch_df.sparkSession, f"{table}_too_late"),
                receipt=receipt,
            )
            within_grace_df = batch_df.filter("too_late IS NULL")
            counts = within_grace_df.groupBy(
                "minute", utc_date("minute").alias("event_date")
            ).agg(
                F.expr("count_if(overdue_ms < 0) AS on_time"),
                F.expr("count_if(overdue_ms >= 0) AS late"),
                F.expr("count(*) AS pageviews"),
            )
            merge_counts(counts, target, "minute", "event_date", receipt)

    too_late_message = F.when(
        F.col("overdue_ms") >= grace_minutes * MINUTE_MS,
        F.struct(*messages.columns, "minute"),
    )
    lateness_df = (
        validate_lines_with_event_time(messages)
        .filter("reason IS NULL")
        .withColumn("minute", period_start("event_time", MINUTE_MS))
        .withColumn(
            "overdue_ms",
            F.unix_millis("publish_time") - F.unix_millis("minute") - MINUTE_MS,
        )
        .select("minute", "overdue_ms", too_late_message.alias("too_late"))
    )
    return StreamJob(checkpoint, every).each_batch(lateness_df, table, upsert_counts)


def alert_on_errors(
    messages: DataFrame,
    table: str,
    checkpoint: str,
    *,
    min_requests: int = 5,
    min_rate: float = 0.2,
    delay: str = "1 minute",
    state_partitions: int = SMALL_STATE_PARTITIONS,
    every: str | None = None,
) -> StreamJob:
    """Append an alert for each five-minute window, sliding by one minute, with a high server error rate."""
    logs = get_accepted_records(validate_lines_with_event_time(messages)).select(
        "event_time", "http_response"
    )
    alerts = (
        with_shifted_watermark(logs, delay)
        .groupBy(F.window("event_time", "5 minutes", "1 minute"))
        .agg(
            F.count("*").alias("requests"),
            F.count_if(is_server_error(F.col("http_response"))).alias("server_errors"),
        )
        .select(
            restore_event_time("window.start").alias("window_start"),
            restore_event_time("window.end").alias("window_end"),
            "requests",
            "server_errors",
            F.expr("server_errors / requests AS error_rate"),
        )
        .filter((F.col("requests") >= min_requests) & (F.col("error_rate") >= min_rate))
    )
    return StreamJob(checkpoint, every, small_state_settings(state_partitions)).append(
        alerts, table
    )


def publish_top_pages(
    messages: DataFrame,
    table: str,
    checkpoint: str,
    *,
    count: int = 5,
    delay: str = "1 minute",
    every: str | None = None,
) -> StreamJob:
    """Append the most viewed paths of each hourly window when it closes. Ties are broken by ascending path."""
    views = (
        with_path(get_accepted_records(validate_lines_with_event_time(messages)))
        .filter("path IS NOT NULL")
        .select("event_time", "path")
    )
    hourly_counts = (
        with_shifted_watermark(views, delay)
        .groupBy(F.window("event_time", "1 hour"), "path")
        .agg(F.count("*").alias("pageviews"))
        .select(
            restore_event_time("window.start").alias("hour_start"), "path", "pageviews"
        )
    )

    def append_top_pages(batch_df: DataFrame, target: Table, receipt: Receipt) -> None:
        # All paths in a window are emitted together, so a batch never contains a partial hour.
        top_pages = top_n_per_group(
            batch_df, count, keys=["hour_start"], order=[F.desc("pageviews"), "path"]
        )
        append_rows(
            top_pages.select("hour_start", "place", "path", "pageviews"),
            target,
            receipt=receipt,
        )

    return StreamJob(
        checkpoint, every, large_state_settings(messages.sparkSession)
    ).each_batch(hourly_counts, table, append_top_pages)


def report_sql(
    messages: DataFrame,
    table: str,
    checkpoint: str,
    sql: str,
    *,
    delay: str | None = "1 minute",
    strict: bool = False,
    every: str | None = None,
) -> StreamJob:
    """Maintain a table with the result of `sql` over `logs`: the accepted records and their `event_time`.

    With a `delay`, rows and closed windows are appended. The query sees unshifted timestamps, and Spark's
    watermark starts at the Unix epoch, so pre-1970 records are rejected. With `delay=None` the query
    must be an aggregation; no data is dropped as late, and the complete result overwrites the table
    after each batch.
    """
    job = StreamJob(checkpoint, every, large_state_settings(messages.sparkSession))
    validated_df = validate_lines_with_event_time(messages)
    if delay:
        pre_epoch_reason = F.when(F.unix_millis("event_time") < 0, "before_1970")
        validated_df = validated_df.withColumn(
            "reason", F.coalesce("reason", pre_epoch_reason)
        )
    logs = job.accept(validated_df, [*SQL_LOG_FIELDS, "event_time"], table, strict)

    def overwrite_result(result_df: DataFrame, _: Table, receipt: Receipt) -> None:
        replace_table(result_df, table, receipt=receipt)

    with job.stopping_on_error():
        if delay:
            return job.append(
                run_sql(logs.withWatermark("event_time", delay), sql), table
            )
        return job.each_batch(run_sql(logs, sql), table, overwrite_result, "complete")

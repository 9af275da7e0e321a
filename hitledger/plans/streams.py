"""Streaming jobs that run until the dataset's messages are consumed. Each returns its output table.

All messages are available at startup and are processed in one micro-batch, so there is no late data
and no watermark delay is needed. Windows that end after the latest message stay open and emit no row.
"""

from collections.abc import Callable
from datetime import datetime, timezone
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from hitledger.jobs import files
from hitledger.plans.dataset import (
    Workspace,
    access_logs,
    get_log_files_glob,
    log_messages,
    read_message_stream,
    split_at_timestamp,
)
from hitledger.plans.sql_terms import (
    ATTRIBUTE_TIME_EXPR,
    LINES_CTE,
    MESSAGES_CTE,
    SMALL_FIELDS,
    SQL_TRAFFIC_AGGREGATES,
    to_utc,
)
from hitledger.sources.messages import stream_message_files
from hitledger.sources.tables import read_table
from hitledger.streaming import loading, recovery, traffic, users
from hitledger.streaming.job import StreamJob

NO_DELAY = "0 seconds"
CUTOVER = datetime(2025, 3, 5, tzinfo=timezone.utc)
RESTART_AT = datetime(2025, 3, 7, 19, 4, 30, tzinfo=timezone.utc)

_ACCEPTED_CTE = f"""{MESSAGES_CTE}, accepted AS (
    SELECT *, date_trunc('minute', event_time) AS minute, minute + INTERVAL 1 MINUTE AS minute_end,
        max(event_time) OVER () AS clock
    FROM messages WHERE is_lenient AND ms IS NOT NULL
)"""


def _run_stream_job(
    spark: SparkSession,
    data_dir: str,
    start_job: Callable[..., StreamJob],
    **options: Any,
) -> DataFrame:
    workspace = Workspace(spark)
    table = workspace.table("result")
    start_job(
        read_message_stream(spark, data_dir),
        table=table,
        checkpoint=workspace.folder("checkpoint"),
        **options,
    ).wait()
    return read_table(spark, table)


def stream_minute_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count page views per minute, appending each window once it closes."""
    return _run_stream_job(spark, data_dir, traffic.count_minutes, delay=NO_DELAY)


CLOSED_MINUTES_SQL = f"""
    WITH {_ACCEPTED_CTE} SELECT count(*) AS pageviews, minute FROM accepted WHERE minute_end <= clock GROUP BY minute
"""


def stream_minute_traffic_two_clocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count page views per minute of payload event time, closing windows based on the timestamp attribute."""
    return _run_stream_job(spark, data_dir, traffic.count_minutes_by_attribute_clock)


ATTRIBUTE_CLOSED_MINUTES_SQL = f"""
    WITH {_ACCEPTED_CTE}, stamped AS (SELECT *, {ATTRIBUTE_TIME_EXPR} AS stamp FROM accepted WHERE stamp IS NOT NULL)
    SELECT count(*) AS pageviews, minute FROM stamped
    WHERE minute_end <= (SELECT max(stamp) FROM stamped) GROUP BY minute
"""


def stream_minute_traffic_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count page views per minute across a checkpoint restart: open windows keep state and closed ones stay final."""
    workspace = Workspace(spark)
    table = workspace.table("minute_traffic")
    input_dir = workspace.folder("inbox")
    for batch_df in split_at_timestamp(
        log_messages(spark, data_dir), "publish_time", RESTART_AT
    ):
        batch_df.write.mode("append").parquet(input_dir)
        messages_df = stream_message_files(spark, input_dir)
        traffic.count_minutes(
            messages_df, table, workspace.folder("checkpoint"), delay=NO_DELAY
        ).wait()
    return read_table(spark, table)


RESUMED_MINUTES_SQL = f"""
    WITH {_ACCEPTED_CTE}, runs AS (SELECT *, publish_time < TIMESTAMPTZ '{RESTART_AT}' AS in_first FROM accepted)
    SELECT count(*) AS pageviews, minute FROM runs
    WHERE minute_end <= clock
        AND (in_first OR (minute_end <= (SELECT max(event_time) FROM runs WHERE in_first)) IS NOT TRUE)
    GROUP BY minute
"""


def backfill_then_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a per-minute table from files up to the cutover, then stream into it across two deployments."""
    workspace = Workspace(spark)
    table = workspace.table("minute_traffic")
    files.report_minute_traffic_in_sql(
        spark, get_log_files_glob(spark, data_dir), table, until=CUTOVER
    )
    for deployment_index, messages_df in enumerate(
        split_at_timestamp(
            read_message_stream(spark, data_dir), "publish_time", RESTART_AT
        )
    ):
        checkpoint = workspace.folder(f"deployment-{deployment_index}")
        traffic.count_minutes(
            messages_df, table, checkpoint, since=CUTOVER, delay=NO_DELAY
        ).wait()
    return read_table(spark, table)


BACKFILLED_AND_STREAMED_MINUTES_SQL = f"""
    WITH {LINES_CTE}, {_ACCEPTED_CTE}, deployed AS (
        SELECT minute, publish_time < TIMESTAMPTZ '{RESTART_AT}' AS in_first FROM accepted
        QUALIFY minute_end <= max(event_time) OVER (PARTITION BY in_first)
    )
    SELECT count(*) AS pageviews, date_trunc('minute', event_time) AS minute
    FROM lines WHERE is_lenient AND event_time < DATE '{CUTOVER.date()}' GROUP BY ALL
    UNION ALL
    SELECT count(*), minute FROM deployed WHERE minute >= DATE '{CUTOVER.date()}' GROUP BY minute, in_first
"""


def stream_minute_traffic_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish per-minute counts immediately and update them for messages up to ten minutes late."""
    return _run_stream_job(
        spark, data_dir, traffic.count_minutes_with_corrections
    ).drop("event_date")


CORRECTED_MINUTES_SQL = f"""
    WITH {_ACCEPTED_CTE}
    SELECT minute, count(*) FILTER ({to_utc("publish_time")} < minute_end) AS on_time,
        count(*) - on_time AS late, count(*) AS pageviews
    FROM accepted WHERE {to_utc("publish_time")} < minute_end + INTERVAL 10 MINUTE GROUP BY minute
"""


def stream_sliding_error_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on sliding five-minute windows with at least five requests and a server error rate of 20% or more."""
    return _run_stream_job(spark, data_dir, traffic.alert_on_errors, delay=NO_DELAY)


ERROR_ALERTS_SQL = f"""
    WITH {_ACCEPTED_CTE}
    SELECT minute - to_minutes(back) AS window_start, minute + to_minutes(5 - back) AS window_end,
        count(*) AS requests, count(*) FILTER (http_response // 100 = 5) AS server_errors,
        server_errors / requests AS error_rate
    FROM (SELECT *, unnest(range(5)) AS back FROM accepted) WHERE window_end <= clock
    GROUP BY 1, 2 HAVING requests >= 5 AND server_errors * 5 >= requests
"""


def stream_top_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most viewed pages in each closed hourly window."""
    return _run_stream_job(spark, data_dir, traffic.publish_top_pages, delay=NO_DELAY)


HOURLY_TOP_PAGES_SQL = f"""
    WITH {_ACCEPTED_CTE}, counts AS (
        SELECT date_trunc('hour', event_time) AS hour_start, path, count(*) AS pageviews
        FROM accepted WHERE path IS NOT NULL GROUP BY ALL
    )
    SELECT hour_start, row_number() OVER (PARTITION BY hour_start ORDER BY pageviews DESC, path)::INT AS place,
        path, pageviews
    FROM counts QUALIFY place <= 5 AND hour_start < max(hour_start) OVER ()
"""


def stream_message_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every delivered message with a `message_time` parsed from its timestamp attribute."""
    return _run_stream_job(spark, data_dir, loading.stamp_messages)


STAMPED_MESSAGES_SQL = (
    f"SELECT message_id, {ATTRIBUTE_TIME_EXPR} AS message_time, value FROM log_messages"
)


def stream_dedupe_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate an at-least-once stream into a table with one row per message."""
    return _run_stream_job(spark, data_dir, loading.dedupe_messages).drop(
        "publish_hour"
    )


DISTINCT_MESSAGES_SQL = f"""
    SELECT DISTINCT message_id, {to_utc("publish_time")} AS publish_time, value FROM log_messages
"""


def stream_archive_and_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every delivered message and return the small responses loaded from the stream."""
    workspace = Workspace(spark)
    archive_table = workspace.table("archive")
    table = workspace.table("small_responses")
    messages_df = read_message_stream(spark, data_dir)
    loading.archive_and_load_small_responses(
        messages_df, archive_table, table, workspace.folder("checkpoint")
    ).wait()
    return read_table(spark, table)


STREAMED_SMALL_RESPONSES_SQL = f"""
    WITH {MESSAGES_CTE}
    SELECT message_id, {SMALL_FIELDS} FROM messages WHERE is_open AND has_agent_key AND num_bytes < 120
"""


def stream_user_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running traffic totals per user."""
    return _run_stream_job(spark, data_dir, users.total_user_traffic)


STREAMED_USER_TRAFFIC_SQL = f"""
    WITH {MESSAGES_CTE} SELECT user_id, {SQL_TRAFFIC_AGGREGATES} FROM messages WHERE is_lenient GROUP BY user_id
"""


def stream_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each user session after 30 minutes of inactivity."""
    return _run_stream_job(spark, data_dir, users.emit_sessions, delay=NO_DELAY)


CLOSED_SESSIONS_SQL = f"""
    WITH {_ACCEPTED_CTE}
    SELECT user_id, min(event_time) AS session_start, max(event_time) AS session_end,
        count(*) AS pageviews, sum(num_bytes)::BIGINT AS total_bytes
    FROM (SELECT *, count(*) FILTER (pause > 1800000) OVER (PARTITION BY user_id ORDER BY ms) AS visit_no
          FROM (SELECT *, ms - lag(ms) OVER (PARTITION BY user_id ORDER BY ms) AS pause FROM accepted))
    GROUP BY user_id, visit_no, clock HAVING session_end + INTERVAL 30 MINUTE <= clock
"""


def stream_new_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first streamed request of each user who is absent from the historical access logs."""
    return _run_stream_job(
        spark, data_dir, users.spot_new_users, history=access_logs(spark, data_dir)
    ).drop("message_id")


NEW_USERS_SQL = f"""
    WITH {_ACCEPTED_CTE}
    SELECT user_id, event_time AS first_seen, ip, http_request FROM accepted ANTI JOIN access_logs USING (user_id)
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY ms, message_id) = 1
"""


def stream_error_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each server error to the same user's first successful retry within five minutes, if any."""
    return _run_stream_job(spark, data_dir, recovery.match_recoveries, delay_seconds=0)


ERROR_RECOVERIES_SQL = f"""
    WITH {_ACCEPTED_CTE}, successes AS (FROM accepted WHERE http_response BETWEEN 200 AND 399)
    SELECT e.message_id, e.user_id, e.http_request, e.event_time AS error_time, min(s.event_time) AS recovered_at
    FROM accepted e LEFT JOIN successes s
        ON s.user_id = e.user_id AND s.http_request = e.http_request AND s.ms - e.ms BETWEEN 1 AND 300000
    WHERE e.http_response // 100 = 5 AND e.event_time + INTERVAL 5 MINUTE < e.clock GROUP BY ALL
"""

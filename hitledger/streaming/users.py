"""Per-user streaming aggregations. Payloads that are not in the `LENIENT` format are ignored."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitledger.functions.line_forms import LENIENT
from hitledger.operators.custom import run_sql
from hitledger.operators.validation import (
    get_accepted_records,
    validate_lines,
    validate_lines_with_event_time,
)
from hitledger.reports.traffic import pageviews_per_user
from hitledger.reports.visits import IDLE_MINUTES
from hitledger.session import get_shuffle_partitions
from hitledger.sources.catalog import Receipt, Table
from hitledger.sources.merges import append_partial_aggregates
from hitledger.sources.scratch import cached
from hitledger.sources.storage import generate_unique_id
from hitledger.streaming.clock import restore_event_time, with_shifted_watermark
from hitledger.streaming.job import StreamJob, large_state_settings

# Merge sessions within each partition before the shuffle, so a high-volume user shuffles few rows.
_LOCAL_SESSION_MERGE_SETTINGS = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
}

_MERGE_TOTALS_QUERY = """
    SELECT user_id, sum(pageviews) AS pageviews, sum(total_bytes) AS total_bytes,
           max(max_num_bytes) AS max_num_bytes, min(min_num_bytes) AS min_num_bytes
    FROM stored
    GROUP BY user_id
"""

_FIRST_REQUESTS_QUERY = """
    SELECT user_id, earliest.*
    FROM (SELECT user_id, min(struct(first_seen, message_id, ip, http_request)) AS earliest FROM {} GROUP BY user_id)
"""


def total_user_traffic(
    messages: DataFrame, table: str, checkpoint: str, *, every: str | None = None
) -> StreamJob:
    """Maintain running aggregates of page views and response sizes per user. Users never expire.

    Each batch appends only its partial aggregates, so the query is stateless and does not read the table.
    """

    def append_totals(batch_df: DataFrame, target: Table, receipt: Receipt) -> None:
        append_partial_aggregates(
            pageviews_per_user(batch_df), target, _MERGE_TOTALS_QUERY, receipt
        )

    logs = get_accepted_records(validate_lines(messages, LENIENT)).select(
        "user_id", "num_bytes"
    )
    return StreamJob(checkpoint, every).each_batch(logs, table, append_totals)


def emit_sessions(
    messages: DataFrame,
    table: str,
    checkpoint: str,
    *,
    idle_minutes: int = IDLE_MINUTES,
    delay: str = "1 minute",
    every: str | None = None,
) -> StreamJob:
    """Append each session once the watermark (max event time minus `delay`) has passed its inactivity gap."""
    logs = get_accepted_records(validate_lines_with_event_time(messages)).select(
        "user_id", "event_time", "num_bytes"
    )
    sessions = (
        with_shifted_watermark(logs, delay)
        .groupBy("user_id", F.session_window("event_time", f"{idle_minutes} minutes"))
        .agg(
            restore_event_time(F.min("event_time")).alias("session_start"),
            restore_event_time(F.max("event_time")).alias("session_end"),
            F.count("*").alias("pageviews"),
            F.sum("num_bytes").alias("total_bytes"),
        )
        .drop("session_window")
    )
    settings = (
        large_state_settings(messages.sparkSession) | _LOCAL_SESSION_MERGE_SETTINGS
    )
    return StreamJob(checkpoint, every, settings).append(sessions, table)


def spot_new_users(
    messages: DataFrame,
    history: DataFrame,
    table: str,
    checkpoint: str,
    *,
    every: str | None = None,
) -> StreamJob:
    """Maintain a table of users not found in `history`, each with their earliest request so far.

    Each batch appends only its earliest request per user, and the table returns the earliest across batches.
    On every start, the users in `history` are written to the bucketed table `<table>_known`. A batch reads
    only the buckets for its own users and does not shuffle them.
    """
    spark = history.sparkSession
    known_table = f"{table}_known"
    num_buckets = get_shuffle_partitions(spark)
    # Matches Spark's bucket ID expression, so each bucket gets its own partition directory.
    bucket_id = F.pmod(F.hash("user_id"), F.lit(num_buckets)).alias("bucket")
    known_users = history.select("user_id").distinct().select("user_id", bucket_id)
    bucketed_writer = known_users.write.partitionBy("bucket").bucketBy(
        num_buckets, "user_id"
    )
    bucketed_writer.saveAsTable(
        known_table,
        "parquet",
        "overwrite",
        path=f"{checkpoint}/{known_table}-{generate_unique_id()}",
    )

    def append_new_users(batch_df: DataFrame, target: Table, receipt: Receipt) -> None:
        with cached(
            run_sql(batch_df, _FIRST_REQUESTS_QUERY.format("logs"))
        ) as first_requests:
            batch_buckets = [
                row.bucket
                for row in first_requests.select(bucket_id).distinct().collect()
            ]
            pruned_known_users = batch_df.sparkSession.table(known_table).filter(
                F.col("bucket").isin(batch_buckets)
            )
            # Use an outer join: an anti join would be pushed below the aggregation that reduces skew from high-volume users.
            new_users = first_requests.join(
                pruned_known_users, "user_id", "left"
            ).filter("bucket IS NULL")
            append_partial_aggregates(
                new_users.drop("bucket"),
                target,
                _FIRST_REQUESTS_QUERY.format("stored"),
                receipt,
            )

    requests = get_accepted_records(
        validate_lines_with_event_time(messages)
    ).selectExpr(
        "user_id", "event_time AS first_seen", "message_id", "ip", "http_request"
    )
    return StreamJob(checkpoint, every).each_batch(requests, table, append_new_users)

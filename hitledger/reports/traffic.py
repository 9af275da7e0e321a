"""Traffic per user and over time."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hitledger.functions.requests import is_client_error, is_server_error
from hitledger.functions.times import (
    DAY_MS,
    HOUR_MS,
    MINUTE_MS,
    MINUTES_PER_DAY,
    period_number,
    period_start,
    format_utc,
)
from hitledger.operators.custom import run_sql
from hitledger.operators.derived import filter_valid_event_time
from hitledger.operators.totals import merge_aggregates, traffic_aggregates
from hitledger.operators.windows import with_running_max, with_trailing_sum
from hitledger.schemas import SMALL_RESPONSE_BYTES
from hitledger.sources.scratch import materialize

PAGEVIEWS_PER_USER_QUERY = """
    SELECT user_id, count(*) AS pageviews, sum(num_bytes) AS total_bytes,
           max(num_bytes) AS max_num_bytes, min(num_bytes) AS min_num_bytes
    FROM logs
    GROUP BY user_id
"""

PAGEVIEWS_PER_MINUTE_QUERY = """
    SELECT count(*) AS pageviews, window.start AS minute{by}
    FROM logs
    GROUP BY window(event_time, '1 minute'){by}
"""


def user_traffic(
    logs: DataFrame, key: str = "user_id", by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate page views and total, maximum and minimum response size per user, or per another `key`.

    As in the time-windowed reports, `by` adds grouping columns.
    """
    return (
        logs.filter(F.col(key).isNotNull()).groupBy(key, *by).agg(*traffic_aggregates())
    )


def lifetime_traffic(logs: DataFrame, expired_totals: DataFrame) -> DataFrame:
    """Return each user's page views from retained logs and from expired totals, with response sizes across both."""
    retained_totals = (
        logs.groupBy("user_id")
        .agg(*traffic_aggregates())
        .withColumn("expired", F.lit(False))
    )
    combined = retained_totals.unionByName(
        expired_totals.drop("event_date").withColumn("expired", F.lit(True))
    )
    _, *size_aggregates = merge_aggregates()
    return combined.groupBy("user_id").agg(
        F.expr("sum(IF(expired, 0, page_views)) AS detail_views"),
        F.expr("sum(IF(expired, page_views, 0)) AS expired_views"),
        *size_aggregates,
    )


def window_traffic(
    timed_logs: DataFrame, width: str = "1 minute", by: Sequence[str] = ()
) -> DataFrame:
    """Count page views per tumbling window of `event_time`, labelled with the window start as a UTC string."""
    counts = timed_logs.groupBy(F.window("event_time", width), *by).agg(
        F.count("*").alias("page_views")
    )
    return counts.select(
        "page_views", format_utc("window.start").alias("timestamp"), *by
    )


def pageviews_per_user(logs: DataFrame) -> DataFrame:
    """Run the per-user SQL report, which uses the column names that downstream consumers expect."""
    return run_sql(logs, PAGEVIEWS_PER_USER_QUERY)


def pageviews_per_minute(timed_logs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Run the per-minute SQL report. Batch and streaming jobs share the same query."""
    return run_sql(
        timed_logs,
        PAGEVIEWS_PER_MINUTE_QUERY.format(by="".join(f", {name}" for name in by)),
    )


def traffic_rollup(logs: DataFrame) -> DataFrame:
    """Roll up page views, exact distinct users and bytes per UTC minute, hour and day in a single scan.

    Each user is counted only in their first active minute of a period. This makes distinct user
    counts additive, so hours and days can be aggregated from one row per minute.
    """
    minute = period_start("event_time", MINUTE_MS).alias("minute")
    user_day_window = Window.partitionBy(
        "user_id", period_number("minute", DAY_MS)
    ).orderBy("minute")
    new_user_counts, periods = [], []
    for grain, width_ms in {
        "minute": MINUTE_MS,
        "hour": HOUR_MS,
        "day": DAY_MS,
    }.items():
        start = period_start("minute", width_ms)
        is_first = F.col("previous").isNull() | (F.col("previous") < start)
        new_user_counts.append(
            F.count(F.when(is_first, F.col("user_id"))).alias(f"new_in_{grain}")
        )
        users = F.col(f"new_in_{grain}").alias("users")
        periods.append(
            F.struct(F.lit(grain).alias("grain"), start.alias("period_start"), users)
        )
    page_views, *size_aggregates = merge_aggregates()
    return (
        filter_valid_event_time(logs)
        .groupBy(minute, "user_id")
        .agg(*traffic_aggregates())
        .withColumn("previous", F.lag("minute").over(user_day_window))
        .groupBy("minute")
        .agg(page_views, *size_aggregates, *new_user_counts)
        .select("*", F.inline(F.array(*periods)))
        .groupBy("grain", "period_start")
        .agg(page_views, F.sum("users").alias("users"), *size_aggregates)
    )


def hourly_status_mix(
    logs: DataFrame, small_response_bytes: int = SMALL_RESPONSE_BYTES
) -> DataFrame:
    """Return response counts by status class, the small response count and the server error rate per UTC hour."""
    status = F.col("http_response")
    return (
        filter_valid_event_time(logs)
        .groupBy(period_start("event_time", HOUR_MS).alias("hour_start"))
        .agg(
            F.count("*").alias("requests"),
            F.count_if(status.between(200, 299)).alias("successes"),
            F.count_if(status.between(300, 399)).alias("redirects"),
            F.count_if(is_client_error(status)).alias("client_errors"),
            F.count_if(is_server_error(status)).alias("server_errors"),
            F.count_if(status.isNull() | ~status.between(200, 599)).alias("others"),
            F.count_if(F.col("num_bytes") < small_response_bytes).alias(
                "small_responses"
            ),
        )
        .withColumn("error_rate", F.expr("server_errors / requests"))
    )


def _minute_counts(logs: DataFrame) -> DataFrame:
    minute_no = period_number("event_time", MINUTE_MS).alias("minute_no")
    return (
        filter_valid_event_time(logs)
        .groupBy(minute_no)
        .agg(F.count("*").alias("page_views"))
    )


def traffic_gaps(logs: DataFrame, min_minutes: int = 5) -> DataFrame:
    """Find gaps of at least `min_minutes` UTC minutes with no requests between two active minutes."""
    active_minutes = materialize(
        _minute_counts(logs).selectExpr("minute_no", "minute_no + 1 AS quiet_from")
    )
    return (
        with_running_max(
            active_minutes,
            "quiet_from",
            keys=[],
            position="minute_no",
            chunk_width=MINUTES_PER_DAY,
            strictly_before=True,
        )
        .selectExpr(
            "timestamp_seconds(quiet_from_so_far * 60) AS gap_start",
            "timestamp_seconds(minute_no * 60) AS gap_end",
            "minute_no - quiet_from_so_far AS empty_minutes",
        )
        .filter(F.col("empty_minutes") >= min_minutes)
    )


def traffic_spikes(
    logs: DataFrame, factor: float = 3, min_views: int = 10, lookback: int = 60
) -> DataFrame:
    """Find minutes whose views exceed `factor` times the average of the preceding `lookback` clock minutes."""
    rolling_counts = with_trailing_sum(
        _minute_counts(logs),
        "page_views",
        keys=[],
        position="minute_no",
        back=(lookback, 1),
        chunk_width=MINUTES_PER_DAY,
    )
    views = F.col("page_views")
    trailing_views = F.col("page_views_trailing")
    return rolling_counts.filter(
        (views >= min_views) & (views * lookback > trailing_views * factor)
    ).select(
        F.expr("timestamp_seconds(minute_no * 60) AS minute"),
        views,
        (trailing_views / lookback).alias("baseline"),
    )

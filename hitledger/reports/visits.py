"""Sessionization: group each user's requests into visits separated by an inactivity timeout."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hitledger.functions.times import MINUTE_MS, period_number
from hitledger.operators.derived import get_user_requests, with_path

# Inactivity timeout: a longer gap between requests ends a visit.
IDLE_MINUTES = 30


def _aggregate_partial_visits(
    requests: DataFrame, idle_minutes: int, *aggregates: Column
) -> DataFrame:
    """Aggregate requests per user and time bucket of `idle_minutes`, adding a `starts_visit` flag.

    No gap within a bucket can exceed the timeout, so requests are aggregated before sorting. The
    window function then processes one row per bucket, regardless of the user's request volume.
    """
    idle_ms = idle_minutes * MINUTE_MS
    partial_visits = requests.groupBy(
        "user_id", period_number("event_time", idle_ms).alias("period")
    ).agg(
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
        *aggregates,
    )
    previous_time = F.lag("last_time").over(
        Window.partitionBy("user_id").orderBy("period")
    )
    return partial_visits.withColumn("previous_time", previous_time).selectExpr(
        "*",
        f"coalesce(unix_millis(first_time) - unix_millis(previous_time) > {idle_ms}, true) AS starts_visit",
    )


def user_sessions(logs: DataFrame, idle_minutes: int = IDLE_MINUTES) -> DataFrame:
    """Return one row per visit with its start and end times, page views, bytes, and entry and exit pages."""
    page_view = F.expr("IF(path IS NULL, NULL, struct(event_time, path))")
    partial_visits = _aggregate_partial_visits(
        with_path(get_user_requests(logs)),
        idle_minutes,
        F.expr("count(*) AS page_views"),
        F.expr("sum(coalesce(num_bytes, 0)) AS total_bytes"),
        F.min(page_view).alias("first_view"),
        F.max(page_view).alias("last_view"),
    )
    cumulative_window = (
        Window.partitionBy("user_id")
        .orderBy("period")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partial_visits.withColumn(
            "visit_no", F.count_if("starts_visit").over(cumulative_window)
        )
        .groupBy("user_id", "visit_no")
        .agg(
            F.expr("min(first_time) AS session_start"),
            F.expr("max(last_time) AS session_end"),
            F.expr("sum(page_views) AS page_views"),
            F.expr("sum(total_bytes) AS total_bytes"),
            F.expr("min(first_view).path AS entry_path"),
            F.expr("max(last_view).path AS exit_path"),
        )
        .drop("visit_no")
    )


def concurrent_sessions(logs: DataFrame, idle_minutes: int = IDLE_MINUTES) -> DataFrame:
    """Count active and newly started visits for each UTC minute covered by at least one visit."""
    minute_after_previous = period_number("previous_time", MINUTE_MS) + 1
    from_minute = F.when(
        F.col("starts_visit"), period_number("first_time", MINUTE_MS)
    ).otherwise(minute_after_previous)
    to_minute = period_number("last_time", MINUTE_MS)
    return (
        _aggregate_partial_visits(get_user_requests(logs), idle_minutes)
        .groupBy(from_minute.alias("from_minute"), to_minute.alias("to_minute"))
        .agg(F.expr("count(*) AS visits"), F.expr("count_if(starts_visit) AS starts"))
        .selectExpr("*", "explode(sequence(from_minute, to_minute)) AS minute_no")
        .groupBy(F.expr("timestamp_seconds(minute_no * 60) AS minute"))
        .agg(
            F.expr("sum(visits) AS active_sessions"),
            F.expr("sum(IF(minute_no = from_minute, starts, 0)) AS started_sessions"),
        )
    )


def landing_pages(logs: DataFrame, idle_minutes: int = IDLE_MINUTES) -> DataFrame:
    """Return visits, bounces (single-request visits), bounce rate, and mean views and duration per entry page."""
    return (
        user_sessions(logs, idle_minutes)
        .filter("entry_path IS NOT NULL")
        .groupBy("entry_path")
        .agg(
            F.expr("count(*) AS visits"),
            F.expr("count_if(page_views = 1) AS bounces"),
            F.expr("avg(page_views) AS mean_page_views"),
            F.expr(
                "avg(unix_millis(session_end) - unix_millis(session_start)) / 1000 AS mean_seconds"
            ),
        )
        .withColumn("bounce_rate", F.expr("bounces / visits"))
    )

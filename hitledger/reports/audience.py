"""Audience reports: top users, user agents, geography, activity and retention."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hitledger.functions.places import has_valid_coordinates, floor_degrees
from hitledger.functions.requests import agent_family
from hitledger.functions.times import utc_date
from hitledger.operators.derived import filter_valid_event_time, get_user_requests
from hitledger.operators.windows import (
    with_running_sums,
    salt_bucket,
    top_n_per_group,
    with_group_aggregates,
)
from hitledger.sources.scratch import materialize

_BYTES_PER_CHUNK = 1 << 20


def _traffic_aggregates() -> list[Column]:
    return [
        F.expr("count(*) AS page_views"),
        F.expr("count(DISTINCT user_id) AS users"),
        F.expr("sum(coalesce(num_bytes, 0)) AS total_bytes"),
    ]


def top_users_per_day(logs: DataFrame, count: int = 10) -> DataFrame:
    """Return the top `count` users by bytes served per UTC day, breaking ties by ascending user ID."""
    daily_totals = (
        get_user_requests(logs)
        .groupBy(utc_date("event_time").alias("event_date"), "user_id")
        .agg(
            F.expr("count(*) AS page_views"),
            F.expr("sum(coalesce(num_bytes, 0)) AS total_bytes"),
        )
    )
    top_users = top_n_per_group(
        daily_totals,
        count,
        keys=["event_date"],
        order=[F.desc("total_bytes"), "user_id"],
    )
    return top_users.select(
        "event_date", "place", "user_id", "page_views", "total_bytes"
    )


def user_bandwidth_share(logs: DataFrame) -> DataFrame:
    """Rank users by bytes served, with their individual and cumulative shares of all bytes.

    Ranks are computed over the distinct byte totals, which are far fewer than the users. The join
    back to users is salted by user ID to avoid skew, since many users may have the same total.
    """
    user_totals = materialize(
        logs.filter("user_id IS NOT NULL")
        .groupBy("user_id")
        .agg(F.expr("sum(greatest(num_bytes, 0)) AS total_bytes"))
        .withColumn("salt", salt_bucket("user_id"))
    )
    histogram = (
        user_totals.groupBy("total_bytes")
        .agg(F.expr("count(*) AS users"), F.expr("collect_set(salt) AS salts"))
        .selectExpr("*", "users * total_bytes AS bytes", "-total_bytes AS position")
    )
    ranked = with_running_sums(
        histogram,
        ["users", "bytes"],
        keys=[],
        position="position",
        chunk_width=_BYTES_PER_CHUNK,
    )
    return user_totals.join(
        ranked.withColumn("salt", F.explode("salts")), ["total_bytes", "salt"]
    ).selectExpr(
        "user_id",
        "total_bytes",
        "users_so_far - users + 1 AS place",
        "try_divide(total_bytes, bytes_overall) AS share",
        "try_divide(bytes_so_far, bytes_overall) AS cumulative_share",
    )


def agent_traffic(logs: DataFrame) -> DataFrame:
    """Aggregate traffic by UTC day and browser or bot family, with each family's share of daily views."""
    family_totals = (
        filter_valid_event_time(logs)
        .groupBy(
            utc_date("event_time").alias("event_date"),
            agent_family(F.col("user_agent")).alias("family"),
        )
        .agg(*_traffic_aggregates())
    )
    with_daily_totals = with_group_aggregates(
        materialize(family_totals),
        keys=["event_date"],
        salt_from=["family"],
        day_views=(F.sum, "page_views"),
    )
    return with_daily_totals.selectExpr(
        *family_totals.columns, "page_views / day_views AS day_share"
    )


def geo_grid_traffic(logs: DataFrame) -> DataFrame:
    """Aggregate traffic by one-degree grid cell for records with valid coordinates."""
    lat, lng = F.col("lat"), F.col("lng")
    return (
        logs.filter(has_valid_coordinates(lat, lng))
        .groupBy(
            floor_degrees(lat).alias("lat_cell"), floor_degrees(lng).alias("lng_cell")
        )
        .agg(*_traffic_aggregates())
    )


def _distinct_user_days(logs: DataFrame) -> DataFrame:
    """Return one row per user and UTC day, which bounds per-user window partitions by the number of days."""
    return (
        get_user_requests(logs)
        .select("user_id", utc_date("event_time").alias("day"))
        .distinct()
    )


def active_users(logs: DataFrame, trailing_days: int = 7) -> DataFrame:
    """Return exact counts of daily active, rolling active and new users for each UTC day with activity.

    Each active day starts a span that lasts until the user's next active day, capped at `trailing_days`.
    A user's spans never overlap, so the rolling count is a simple sum and needs no distinct count.
    """
    user_window = Window.partitionBy("user_id").orderBy("day")
    spans = _distinct_user_days(logs).select(
        "day",
        F.lag("day").over(user_window).isNull().alias("is_first"),
        F.least(
            F.datediff(F.lead("day").over(user_window), "day"), F.lit(trailing_days)
        ).alias("span"),
    )
    return (
        spans.groupBy("day", "is_first", "span")
        .agg(F.count("*").alias("users"))
        .selectExpr("*", "explode(sequence(0, span - 1)) AS days_on")
        .groupBy(F.date_add("day", "days_on").alias("event_date"))
        .agg(
            F.expr("sum(IF(days_on = 0, users, 0)) AS day_users"),
            F.expr("sum(users) AS week_users"),
            F.expr("sum(IF(days_on = 0 AND is_first, users, 0)) AS new_users"),
        )
        .filter("day_users > 0")
    )


def retention_cohorts(logs: DataFrame) -> DataFrame:
    """Compute day-N retention for user cohorts defined by first active UTC day."""
    return (
        _distinct_user_days(logs)
        .withColumn("cohort_date", F.min("day").over(Window.partitionBy("user_id")))
        .groupBy("cohort_date", F.datediff("day", "cohort_date").alias("days_later"))
        .agg(F.count("*").alias("returning_users"))
        .withColumn(
            "cohort_users",
            F.max("returning_users").over(Window.partitionBy("cohort_date")),
        )
        .withColumn("retention", F.expr("returning_users / cohort_users"))
    )

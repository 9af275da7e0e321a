"""Abuse detection: request bursts, brute-force logins, shared accounts and linked user IDs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitledger.functions.places import distance_km, has_valid_coordinates
from hitledger.functions.times import HOUR_MS, MINUTE_MS, SECOND_MS
from hitledger.operators.derived import (
    filter_by_paths,
    filter_valid_event_time,
    get_user_requests,
)
from hitledger.operators.graphs import connected_components
from hitledger.operators.ties import has_timestamp_skew
from hitledger.operators.windows import (
    with_trailing_sum,
    with_group_aggregates,
    with_previous_row,
)


def ip_peak_rate(logs: DataFrame, seconds: int = 60, limit: int = 30) -> DataFrame:
    """Return each IP's peak load, when it was first reached, and the count of requests with load above `limit`.

    A request's load is the number of requests from its IP in the trailing window of `seconds` ending at it.
    """
    request_counts = filter_valid_event_time(logs.filter("ip IS NOT NULL")).select(
        "ip", F.unix_millis("event_time").alias("ms")
    )
    if has_timestamp_skew(logs, "ip"):
        request_counts = request_counts.groupBy("ip", "ms").agg(
            F.count("*").alias("requests")
        )
    else:
        request_counts = request_counts.withColumn("requests", F.lit(1))
    lookback_range = (seconds * SECOND_MS - 1, 0)
    window_args = {"keys": ["ip"], "position": "ms", "chunk_width": HOUR_MS}
    return (
        with_trailing_sum(
            request_counts,
            "requests",
            back=lookback_range,
            all_partitions=True,
            **window_args,
        )
        .groupBy("ip")
        .agg(
            F.expr("sum(requests) AS requests"),
            F.expr("max(requests_trailing) AS peak_load"),
            F.expr(
                "timestamp_millis(max_by(ms, struct(requests_trailing, -ms))) AS peak_time"
            ),
            F.expr(f"sum(IF(requests_trailing > {limit}, requests, 0)) AS over_limit"),
        )
    )


def logins_after_failures(
    logs: DataFrame,
    login_path: str = "/login",
    min_failures: int = 3,
    minutes: int = 10,
) -> DataFrame:
    """Find successful logins (200) after at least `min_failures` failures (401) from the same IP within `minutes`."""
    attempts = filter_by_paths(
        logs.filter("ip IS NOT NULL AND http_response IN (200, 401)"), [login_path]
    )
    attempt_counts = (
        filter_valid_event_time(attempts)
        .groupBy("ip", F.unix_millis("event_time").alias("ms"))
        .agg(
            F.expr("min(user_id) FILTER (WHERE http_response = 200) AS user_id"),
            F.expr("count_if(http_response = 200) AS successes"),
            F.expr("count_if(http_response = 401) AS refused"),
        )
    )
    lookback_range = (minutes * MINUTE_MS, 1)
    return (
        with_trailing_sum(
            attempt_counts,
            "refused",
            keys=["ip"],
            position="ms",
            back=lookback_range,
            chunk_width=HOUR_MS,
        )
        .filter(f"successes > 0 AND refused_trailing >= {min_failures}")
        .selectExpr(
            "ip",
            "timestamp_millis(ms) AS login_time",
            "user_id",
            "successes",
            "refused_trailing AS failures",
        )
    )


def impossible_travel(
    logs: DataFrame, min_km: float = 500, km_per_hour: float = 1000
) -> DataFrame:
    """Find consecutive user locations that are over `min_km` apart and imply a speed above `km_per_hour`."""
    order_columns = ["event_time", "lat", "lng"]
    geolocated_logs = logs.filter(has_valid_coordinates(F.col("lat"), F.col("lng")))
    user_locations = (
        get_user_requests(geolocated_logs).select("user_id", *order_columns).distinct()
    )
    location_pairs = with_previous_row(
        user_locations, keys=["user_id"], order=order_columns
    ).selectExpr(
        "user_id",
        "previous.event_time AS from_time",
        "previous.lat AS from_lat",
        "previous.lng AS from_lng",
        "event_time AS to_time",
        "lat AS to_lat",
        "lng AS to_lng",
    )
    distance = distance_km(
        F.col("from_lat"), F.col("from_lng"), F.col("to_lat"), F.col("to_lng")
    )
    max_travel_km = (
        (F.unix_millis("to_time") - F.unix_millis("from_time")) / HOUR_MS * km_per_hour
    )
    return location_pairs.withColumn("distance_km", distance).filter(
        F.col("distance_km") > F.greatest(F.lit(min_km), max_travel_km)
    )


def linked_users(logs: DataFrame) -> DataFrame:
    """Group users into connected components, linked directly or transitively by shared IPs."""
    # Users and IPs are nodes in one graph, distinguished by a prefix. A self-loop retains users with no IP.
    edges = (
        logs.filter("user_id IS NOT NULL")
        .select("user_id", "ip")
        .distinct()
        .selectExpr(
            "concat('u', user_id) AS source",
            "coalesce(concat('a', ip), source) AS target",
        )
    )
    users = (
        connected_components(edges)
        .filter("node LIKE 'u%'")
        .selectExpr("substr(node, 2) AS user_id", "component")
    )
    return with_group_aggregates(
        users,
        keys=["component"],
        salt_from=["user_id"],
        group_id=(F.min, "user_id"),
        group_users=(F.sum, F.lit(1)),
    ).drop("component")

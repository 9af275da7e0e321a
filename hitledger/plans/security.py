"""Abuse detection reports on the dataset's access logs."""

from pyspark.sql import DataFrame, SparkSession

from hitledger.plans.dataset import access_logs
from hitledger.plans.sql_terms import REQUESTS_CTE
from hitledger.reports import security


def ip_peak_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each IP's peak request rate over a sliding 60-second window and count requests above 30 per minute."""
    return security.ip_peak_rate(access_logs(spark, data_dir))


PEAK_RATES_SQL = f"""
    WITH {REQUESTS_CTE}
    SELECT ip, count(*) AS requests, max(n) AS peak_load, first(event_time ORDER BY n DESC, ms) AS peak_time,
        count(*) FILTER (n > 30) AS over_limit
    FROM (SELECT *, count(*) OVER (PARTITION BY ip ORDER BY ms RANGE 59999 PRECEDING) AS n FROM timed)
    WHERE ip IS NOT NULL GROUP BY ip
"""


def logins_after_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find successful logins preceded by three or more failures from the same IP within ten minutes."""
    return security.logins_after_failures(access_logs(spark, data_dir))


LOGINS_AFTER_FAILURES_SQL = f"""
    WITH {REQUESTS_CTE}, attempts AS (
        SELECT *, count(*) FILTER (http_response = 401) OVER (
            PARTITION BY ip ORDER BY ms RANGE BETWEEN 600000 PRECEDING AND 1 PRECEDING) AS failures
        FROM timed WHERE path = '/login' AND ip IS NOT NULL
    )
    SELECT ip, event_time AS login_time, min(user_id) AS user_id, count(*) AS successes, failures
    FROM attempts WHERE http_response = 200 AND failures >= 3 GROUP BY ALL
"""


def impossible_travel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find consecutive requests by the same user from locations too far apart for the elapsed time."""
    return security.impossible_travel(access_logs(spark, data_dir))


IMPOSSIBLE_TRAVEL_SQL = f"""
    WITH {REQUESTS_CTE}, legs AS (
        SELECT user_id, lag(event_time) OVER own AS from_time, lag(lat) OVER own AS from_lat,
            lag(lng) OVER own AS from_lng, event_time AS to_time, lat AS to_lat, lng AS to_lng
        FROM (SELECT DISTINCT user_id, event_time, lat, lng FROM timed WHERE located AND user_id IS NOT NULL)
        WINDOW own AS (PARTITION BY user_id ORDER BY event_time, lat, lng) QUALIFY from_time IS NOT NULL
    )
    SELECT *, 6371 * acos(greatest(-1, least(1, sin(radians(from_lat)) * sin(radians(to_lat))
        + cos(radians(from_lat)) * cos(radians(to_lat)) * cos(radians(to_lng - from_lng))))) AS distance_km
    FROM legs WHERE distance_km > 500 AND distance_km > (epoch_ms(to_time) - epoch_ms(from_time)) / 3600
"""


def linked_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group user IDs into connected components, linked directly or transitively by shared IPs."""
    return security.linked_users(access_logs(spark, data_dir))


LINKED_USERS_SQL = """
    WITH RECURSIVE uses AS (SELECT DISTINCT user_id, ip FROM access_logs WHERE user_id IS NOT NULL),
    links AS MATERIALIZED (SELECT DISTINCT a.user_id, b.user_id AS other FROM uses a JOIN uses b USING (ip)),
    labels(user_id, group_id) USING KEY (user_id) AS (
        SELECT DISTINCT user_id, user_id FROM uses
        UNION ALL
        SELECT other, min(changed.group_id)
        FROM labels changed JOIN links USING (user_id) JOIN recurring.labels held ON held.user_id = other
        WHERE changed.group_id < held.group_id GROUP BY other
    )
    SELECT *, count(*) OVER (PARTITION BY group_id) AS group_users FROM labels
"""

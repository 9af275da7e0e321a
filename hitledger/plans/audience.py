"""User and session reports over the dataset."""

from pyspark.sql import DataFrame, SparkSession

from hitledger.plans.dataset import access_logs
from hitledger.plans.sql_terms import REQUESTS_CTE
from hitledger.reports import audience, visits

_TOTAL_BYTES_EXPR = "coalesce(sum(num_bytes), 0)::BIGINT AS total_bytes"

_SESSIONS_CTE = f"""{REQUESTS_CTE}, sessions AS (
    SELECT user_id, min(event_time) AS session_start, max(event_time) AS session_end,
        count(*) AS page_views, {_TOTAL_BYTES_EXPR},
        first(path ORDER BY ms, path) FILTER (path IS NOT NULL) AS entry_path,
        last(path ORDER BY ms, path) FILTER (path IS NOT NULL) AS exit_path
    FROM (SELECT *, count(*) FILTER (pause > 1800000) OVER (PARTITION BY user_id ORDER BY ms) AS visit_no
          FROM (SELECT *, ms - lag(ms) OVER (PARTITION BY user_id ORDER BY ms) AS pause
                FROM timed WHERE user_id IS NOT NULL))
    GROUP BY user_id, visit_no
)"""


def top_users_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten users by bytes served for each day."""
    return audience.top_users_per_day(access_logs(spark, data_dir))


TOP_USERS_SQL = f"""
    WITH {REQUESTS_CTE}
    SELECT event_date,
        row_number() OVER (PARTITION BY event_date ORDER BY total_bytes DESC, user_id)::INT AS place,
        user_id, page_views, total_bytes
    FROM (SELECT event_time::DATE AS event_date, user_id, count(*) AS page_views, {_TOTAL_BYTES_EXPR}
          FROM timed WHERE user_id IS NOT NULL GROUP BY ALL)
    QUALIFY place <= 10
"""


def user_bandwidth_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all users by bytes served, with their individual and cumulative share of bandwidth."""
    return audience.user_bandwidth_share(access_logs(spark, data_dir))


BANDWIDTH_SHARE_SQL = """
    SELECT *, rank() OVER ranked AS place, total_bytes / nullif(sum(total_bytes) OVER (), 0) AS share,
        sum(total_bytes) OVER ranked / nullif(sum(total_bytes) OVER (), 0) AS cumulative_share
    FROM (SELECT user_id, sum(IF(num_bytes > 0, num_bytes, 0))::BIGINT AS total_bytes
          FROM access_logs WHERE user_id IS NOT NULL GROUP BY user_id)
    WINDOW ranked AS (ORDER BY total_bytes DESC)
"""


def agent_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily traffic by user agent family (browser or bot)."""
    return audience.agent_traffic(access_logs(spark, data_dir))


AGENT_TRAFFIC_SQL = f"""
    WITH {REQUESTS_CTE}, families AS (
        SELECT event_time::DATE AS event_date,
            IF(product NOT IN ('', '-'),
               translate(product, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), 'unknown') AS family,
            count(*) AS page_views, count(DISTINCT user_id) AS users, {_TOTAL_BYTES_EXPR}
        FROM (SELECT *, regexp_extract(user_agent, '^ *([^/ ]*)', 1) AS product FROM timed) GROUP BY ALL
    )
    SELECT *, page_views / sum(page_views) OVER (PARTITION BY event_date) AS day_share FROM families
"""


def geo_grid_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic on a one-degree latitude/longitude grid."""
    return audience.geo_grid_traffic(access_logs(spark, data_dir))


GEO_GRID_SQL = f"""
    WITH {REQUESTS_CTE}
    SELECT floor(lat)::INT AS lat_cell, floor(lng)::INT AS lng_cell, count(*) AS page_views,
        count(DISTINCT user_id) AS users, {_TOTAL_BYTES_EXPR}
    FROM requests WHERE located GROUP BY ALL
"""


def active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact counts of daily active, trailing seven-day active and new users."""
    return audience.active_users(access_logs(spark, data_dir))


_USER_DAYS_CTE = f"""{REQUESTS_CTE}, user_days AS (
    SELECT *, min(day) OVER (PARTITION BY user_id) AS first_day
    FROM (SELECT DISTINCT user_id, event_time::DATE AS day FROM timed WHERE user_id IS NOT NULL)
)"""

ACTIVE_USERS_SQL = f"""
    WITH {_USER_DAYS_CTE}
    SELECT day AS event_date, count(*) AS day_users,
        (SELECT count(DISTINCT user_id) FROM user_days w WHERE w.day BETWEEN d.day - 6 AND d.day) AS week_users,
        count(*) FILTER (day = first_day) AS new_users
    FROM user_days d GROUP BY day
"""


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily retention for cohorts of users grouped by first-seen date."""
    return audience.retention_cohorts(access_logs(spark, data_dir))


RETENTION_SQL = f"""
    WITH {_USER_DAYS_CTE}, cohorts AS (SELECT first_day, count(DISTINCT user_id) AS size FROM user_days GROUP BY 1)
    SELECT first_day AS cohort_date, (day - first_day)::INT AS days_later, count(*) AS returning_users,
        size AS cohort_users, count(*) / size AS retention
    FROM user_days JOIN cohorts USING (first_day) GROUP BY first_day, day, size
"""


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sessions with their traffic totals, entry page and exit page, using a 30-minute inactivity timeout."""
    return visits.user_sessions(access_logs(spark, data_dir))


SESSIONS_SQL = f"WITH {_SESSIONS_CTE} SELECT * FROM sessions"


def concurrent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active sessions per minute, for capacity planning."""
    return visits.concurrent_sessions(access_logs(spark, data_dir))


CONCURRENT_SESSIONS_SQL = f"""
    WITH {_SESSIONS_CTE}
    SELECT minute, count(*) AS active_sessions, count(*) FILTER (minute = first_minute) AS started_sessions
    FROM (SELECT date_trunc('minute', session_start) AS first_minute,
              unnest(generate_series(first_minute, session_end, INTERVAL 1 MINUTE)) AS minute
          FROM sessions)
    GROUP BY minute
"""


def landing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute session metrics and the bounce rate for each landing page."""
    return visits.landing_pages(access_logs(spark, data_dir))


LANDING_PAGES_SQL = f"""
    WITH {_SESSIONS_CTE}
    SELECT entry_path, count(*) AS visits, count(*) FILTER (page_views = 1) AS bounces,
        avg(page_views) AS mean_page_views,
        avg(epoch_ms(session_end) - epoch_ms(session_start)) / 1000 AS mean_seconds,
        bounces / visits AS bounce_rate
    FROM sessions WHERE entry_path IS NOT NULL GROUP BY entry_path
"""

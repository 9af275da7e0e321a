"""Traffic volume and site health reports for the dataset."""

from pyspark.sql import DataFrame, SparkSession

from hitledger.plans.dataset import access_logs
from hitledger.plans.sql_terms import REQUESTS_CTE, SMALL_FIELDS
from hitledger.reports import errors, records, traffic

_MINUTE_COUNTS_CTE = f"""{REQUESTS_CTE},
    minutes AS (SELECT date_trunc('minute', event_time) AS minute, count(*) AS page_views FROM timed GROUP BY 1)"""


def small_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records with responses under 120 bytes, excluding the user agent column."""
    return records.small_responses(access_logs(spark, data_dir))


SMALL_RESPONSES_SQL = f"SELECT {SMALL_FIELDS} FROM access_logs WHERE num_bytes < 120"


def traffic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up page views, distinct users and bytes at minute, hour and day grain in one table."""
    return traffic.traffic_rollup(access_logs(spark, data_dir))


TRAFFIC_ROLLUP_SQL = f"""
    WITH {REQUESTS_CTE}
    SELECT grain, date_trunc(grain, event_time) AS period_start, count(*) AS page_views,
        count(DISTINCT user_id) AS users, sum(num_bytes)::BIGINT AS total_bytes,
        max(num_bytes) AS max_bytes, min(num_bytes) AS min_bytes
    FROM (SELECT *, unnest(['minute', 'hour', 'day']) AS grain FROM timed) GROUP BY ALL
"""


def hourly_status_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly site health: counts by HTTP status class, server error rate and small response count."""
    return traffic.hourly_status_mix(access_logs(spark, data_dir))


HOURLY_STATUS_MIX_SQL = f"""
    WITH {REQUESTS_CTE}
    SELECT date_trunc('hour', event_time) AS hour_start, count(*) AS requests,
        count(*) FILTER (http_response // 100 = 2) AS successes,
        count(*) FILTER (http_response // 100 = 3) AS redirects,
        count(*) FILTER (http_response // 100 = 4) AS client_errors,
        count(*) FILTER (http_response // 100 = 5) AS server_errors,
        count(*) - successes - redirects - client_errors - server_errors AS "others",
        count(*) FILTER (num_bytes < 120) AS small_responses, server_errors / count(*) AS error_rate
    FROM timed GROUP BY 1
"""


def traffic_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of five or more minutes with no requests, which suggest an outage or missing logs."""
    return traffic.traffic_gaps(access_logs(spark, data_dir))


TRAFFIC_GAPS_SQL = f"""
    WITH {_MINUTE_COUNTS_CTE}
    SELECT *, date_diff('minute', gap_start, gap_end) AS empty_minutes
    FROM (SELECT minute + INTERVAL 1 MINUTE AS gap_start, lead(minute) OVER (ORDER BY minute) AS gap_end
          FROM minutes)
    WHERE empty_minutes >= 5
"""


def traffic_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find minutes with at least ten page views and more than three times the trailing one-hour average."""
    return traffic.traffic_spikes(access_logs(spark, data_dir))


TRAFFIC_SPIKES_SQL = f"""
    WITH {_MINUTE_COUNTS_CTE}
    SELECT minute, page_views, earlier / 60 AS baseline
    FROM (SELECT *, sum(page_views) OVER (ORDER BY minute RANGE INTERVAL 1 HOUR PRECEDING) - page_views AS earlier
          FROM minutes)
    WHERE page_views >= 10 AND page_views * 20 > earlier
"""


def error_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect periods of elevated server error rate and count the users affected by each incident."""
    return errors.error_incidents(access_logs(spark, data_dir))


ERROR_INCIDENTS_SQL = f"""
    WITH {REQUESTS_CTE}, failing AS (
        SELECT user_id, date_trunc('minute', event_time) AS minute, http_response // 100 = 5 AS failed FROM timed
        QUALIFY 5 * count(*) FILTER (failed) OVER (PARTITION BY minute) >= count(*) OVER (PARTITION BY minute)
    ), numbered AS (
        SELECT *, count(*) FILTER (step > 6) OVER (ORDER BY minute) AS incident_no
        FROM (SELECT *, date_diff('minute', lag(minute) OVER (ORDER BY minute), minute) AS step FROM failing)
    ), spans AS (
        SELECT min(minute) AS incident_start, max(minute) + INTERVAL 1 MINUTE AS incident_end
        FROM numbered GROUP BY incident_no
    )
    SELECT incident_start, incident_end, count(*) AS requests,
        count(*) FILTER (http_response // 100 = 5) AS server_errors,
        count(DISTINCT user_id) FILTER (http_response // 100 = 5) AS users_affected
    FROM spans JOIN timed ON event_time >= incident_start AND event_time < incident_end
    GROUP BY ALL HAVING server_errors >= 3
"""

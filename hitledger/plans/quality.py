"""Data quality checks on the dataset's lines, messages and records, plus record-level cleaning."""

from pyspark.sql import DataFrame, SparkSession

from hitledger.operators.derived import with_event_time
from hitledger.plans.dataset import access_logs, log_lines, log_messages
from hitledger.plans.sql_terms import (
    ATTRIBUTE_TIME_EXPR,
    TRUNCATED_TIME_EXPR,
    FIELDS,
    LINES_CTE,
    MESSAGES_CTE,
    REQUESTS_CTE,
    SQL_FIELDS,
    to_utc,
)
from hitledger.reports import delivery, quality, records
from hitledger.schemas import LOG_TYPES, SQL_LOG_FIELDS


def event_time_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records with a parsed `event_time` column, null where the timestamp is not valid ISO 8601."""
    return with_event_time(access_logs(spark, data_dir).select(*SQL_LOG_FIELDS))


EVENT_TIMES_SQL = f"WITH {REQUESTS_CTE} SELECT {SQL_FIELDS}, event_time FROM requests"


def timestamp_reading_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit which timestamp formats the two per-minute reports fail to parse or assign to different minutes."""
    return quality.timestamp_parsing_audit(access_logs(spark, data_dir))


TIMESTAMP_SHAPES_SQL = f"""
    WITH {REQUESTS_CTE}
    SELECT regexp_replace(timestamp, '[0-9]', '9', 'g') AS shape, count(*) AS records,
        count(cut) AS cut_readable, count(ms) AS iso_readable,
        count(*) FILTER (date_trunc('minute', cut) != date_trunc('minute', event_time)) AS minute_differs
    FROM (SELECT *, {TRUNCATED_TIME_EXPR} AS cut FROM requests) WHERE timestamp IS NOT NULL GROUP BY ALL
"""


def file_ingest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines in each file that pass open, exact and lenient validation, as a pre-load check."""
    return quality.file_ingest_audit(log_lines(spark, data_dir))


FILE_AUDIT_SQL = f"""
    WITH {LINES_CTE}
    SELECT file_name, {to_utc("min(received_at)")} AS received_at, count(*) AS line_count,
        count(*) FILTER (is_open) AS open_lines, count(*) FILTER (is_exact) AS exact_lines,
        count(*) FILTER (is_lenient) AS lenient_lines,
        count(*) FILTER (NOT (is_open OR is_exact OR is_lenient)) AS unusable_lines
    FROM lines GROUP BY file_name
"""


def log_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report observed JSON keys and value types against the declared log schema."""
    return quality.schema_drift(log_lines(spark, data_dir))


SCHEMA_DRIFT_SQL = f"""
    WITH {LINES_CTE}
    SELECT key AS field,
        CASE WHEN is_text THEN 'string' WHEN kind IN ('NULL', 'BOOLEAN', 'OBJECT', 'ARRAY') THEN lower(kind)
            ELSE 'number' END AS json_type,
        declared IS NOT NULL AS declared, count(*) AS line_count, count(DISTINCT file_name) AS file_count,
        {to_utc("min(received_at)")} AS first_received, {to_utc("max(received_at)")} AS last_received
    FROM log_lines JOIN lines_members USING (value) WHERE is_strict GROUP BY 1, 2, 3
"""


def log_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of the log table: null count, distinct count and range."""
    return quality.field_profile(access_logs(spark, data_dir))


FIELD_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS field, count(*) AS row_count, count(*) - count(v) AS null_count,
            count(DISTINCT v) AS distinct_count,
            min(x) FILTER (NOT isnan(x)) AS low, max(x) FILTER (NOT isnan(x)) AS high
        FROM (SELECT {name} AS v, {"length(v)" if sql_type == "string" else "v"}::DOUBLE AS x FROM access_logs)"""
    for name, sql_type in LOG_TYPES.items()
)


def find_resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate files that were redelivered under another name and would be double-counted."""
    return delivery.resent_files(log_lines(spark, data_dir))


RESENT_FILES_SQL = """
    SELECT file_name, first(file_name) OVER (PARTITION BY content ORDER BY arrival, file_name) AS original_file,
        len(content) AS line_count
    FROM (SELECT file_name, min(received_at) AS arrival, list(value ORDER BY line_no) AS content
          FROM log_lines GROUP BY file_name)
    QUALIFY original_file != file_name
"""


def republished_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payloads republished under a new message ID, which deduplicating by ID does not catch."""
    return delivery.find_republished_messages(log_messages(spark, data_dir))


REPUBLISHED_MESSAGES_SQL = """
    SELECT message_id, first(message_id) OVER same AS original_id,
        (published - first(published) OVER same) / 1e6 AS seconds_later
    FROM (SELECT DISTINCT message_id, epoch_us(publish_time) AS published, value FROM log_messages)
    WINDOW same AS (PARTITION BY value ORDER BY published, message_id) QUALIFY original_id != message_id
"""


def day_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure log completeness by hours since the end of each day, to show when its reports are final."""
    return delivery.day_completeness(log_lines(spark, data_dir))


DAY_COMPLETENESS_SQL = f"""
    WITH {LINES_CTE}, arrivals AS (
        SELECT event_date,
            greatest(ceil((epoch_ms(received_at) - epoch_ms(event_date + 1)) / 3600000), 0)::BIGINT AS hours_after,
            count(*) AS lines
        FROM (SELECT *, event_time::DATE AS event_date FROM lines) WHERE is_lenient AND ms IS NOT NULL GROUP BY ALL
    )
    SELECT *, sum(lines) OVER (PARTITION BY event_date ORDER BY hours_after)
        / sum(lines) OVER (PARTITION BY event_date) AS arrived_share
    FROM arrivals
"""


def sender_clock_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure clock skew between the timestamp attribute and the payload event time, per server and day."""
    return delivery.sender_clock_skew(log_messages(spark, data_dir))


CLOCK_SKEW_SQL = f"""
    WITH {MESSAGES_CTE}
    SELECT attributes['server'] AS server, {to_utc("publish_time")}::DATE AS publish_date, count(*) AS deliveries,
        count(*) - count(stamp) AS unstamped, count(stamp) - count(skew) AS outliers,
        count(*) FILTER (date_trunc('minute', stamp) != date_trunc('minute', event_time)) AS in_other_minute,
        list(skew ORDER BY skew NULLS LAST)[(count(skew) * 5 + 99) // 100] AS p05_skew_ms,
        list(skew ORDER BY skew NULLS LAST)[(count(skew) + 1) // 2] AS median_skew_ms,
        list(skew ORDER BY skew NULLS LAST)[(count(skew) * 95 + 99) // 100] AS p95_skew_ms
    FROM (SELECT *, {ATTRIBUTE_TIME_EXPR} AS stamp, epoch_ms(stamp) - ms AS ahead,
              CASE WHEN abs(ahead) <= 3600000 THEN ahead END AS skew FROM messages)
    WHERE is_lenient AND ms IS NOT NULL GROUP BY ALL
"""


def message_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages that would arrive after their one-minute window closes, for each of six watermark delays."""
    return delivery.message_lateness(log_messages(spark, data_dir))


MESSAGE_LATENESS_SQL = f"""
    WITH {MESSAGES_CTE}, clocked AS (
        SELECT epoch_ms(date_trunc('minute', event_time)) + 60000 AS minute_end,
            max(ms) OVER (ORDER BY published RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS clock
        FROM (SELECT DISTINCT message_id, epoch_us(publish_time) AS published, event_time, ms
              FROM messages WHERE is_lenient AND ms IS NOT NULL)
    )
    SELECT delay_seconds, (SELECT count(*) FROM clocked) AS messages, count(minute_end) AS late_messages,
        count(DISTINCT minute_end) AS minutes_affected
    FROM (SELECT unnest([0, 10, 60, 600, 3600, 86400]) AS delay_seconds)
    LEFT JOIN clocked ON minute_end <= clock - delay_seconds * 1000 GROUP BY delay_seconds
"""


def batch_stream_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile file and stream records per minute, counting those missing from either source."""
    return delivery.reconcile_files_and_stream(
        log_lines(spark, data_dir), log_messages(spark, data_dir)
    )


RECONCILIATION_SQL = f"""
    WITH {LINES_CTE}, {MESSAGES_CTE}, records AS (
        SELECT {FIELDS}, event_time, count(*) FILTER (filed) AS f, count(*) FILTER (NOT filed) AS s
        FROM (SELECT *, true AS filed FROM lines UNION ALL BY NAME SELECT *, false AS filed FROM messages)
        WHERE is_lenient AND ms IS NOT NULL GROUP BY ALL
    )
    SELECT date_trunc('minute', event_time) AS minute, sum(f)::BIGINT AS file_views,
        sum(s)::BIGINT AS stream_views, sum(f - least(f, s))::BIGINT AS only_in_files,
        sum(s - least(f, s))::BIGINT AS only_in_stream
    FROM records GROUP BY ALL
"""


def fill_missing_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill missing or invalid coordinates from the IP's latest location in the preceding 24 hours."""
    return records.fill_missing_coordinates(access_logs(spark, data_dir))


FILLED_COORDINATES_SQL = f"""
    WITH {REQUESTS_CTE}, donors AS (SELECT ip, ms, max([lat, lng]) AS place FROM timed WHERE located GROUP BY ALL)
    SELECT ip, user_id, timestamp, place[1] AS lat, place[2] AS lng,
        CASE WHEN located THEN 'own' WHEN place IS NULL THEN 'none' ELSE 'filled' END AS origin
    FROM (SELECT r.ip, user_id, timestamp, located,
              CASE WHEN located THEN [lat, lng] WHEN r.ms - d.ms <= 86400000 THEN d.place END AS place
          FROM requests r ASOF LEFT JOIN donors d ON r.ip = d.ip AND r.ms >= d.ms)
"""

"""Table maintenance and publishing jobs. Each returns the contents of its output table or folder."""

from datetime import date, datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitledger.jobs import files, publishing, repairs, upkeep
from hitledger.plans.dataset import (
    Workspace,
    access_logs,
    as_text_files,
    log_lines,
    split_at_timestamp,
    user_labels,
)
from hitledger.plans.sql_terms import (
    FIELDS,
    LINES_CTE,
    REQUESTS_CTE,
    TRAFFIC_AGGREGATES,
)
from hitledger.reports.traffic import lifetime_traffic
from hitledger.schemas import LINE_SCHEMA, LOG_FIELDS
from hitledger.sources.catalog import open_storage
from hitledger.sources.scratch import new_folder
from hitledger.sources.tables import read_table
from hitledger.sources.text import read_lines
from hitledger.sources.versions import replace_table
from hitledger.streaming.loading import load_new_lines

SECOND_BATCH_START = datetime(2025, 3, 7, tzinfo=timezone.utc)
DETAIL_RETENTION_CUTOFF = date(2025, 2, 17)
LINE_RETENTION_CUTOFF = date(2025, 3, 5)
EXAMPLE_SALT = "export-1:"


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine lines that would fail exact ingestion, with their location and rejection reason."""
    table = Workspace(spark).table("quarantine")
    repairs.quarantine_bad_lines(log_lines(spark, data_dir), table)
    return read_table(spark, table)


QUARANTINED_LINES_SQL = f"""
    WITH {LINES_CTE} SELECT file_name, line_no, exact_reason AS reason, value FROM lines WHERE NOT is_exact
"""


def replay_archive_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover records rejected by exact ingestion by replaying the raw lines with lenient parsing."""
    table = Workspace(spark).table("recovered")
    repairs.replay_rejects(log_lines(spark, data_dir), table)
    return read_table(spark, table)


RECOVERED_RECORDS_SQL = f"""
    WITH {LINES_CTE} SELECT file_name, line_no, {FIELDS} FROM lines WHERE is_lenient AND NOT is_exact
"""


def incremental_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load two batches into a date-partitioned table, restarting the stream between them."""
    workspace = Workspace(spark)
    table = workspace.table("logs")
    landing_dir = workspace.folder("inbox")
    for batch in split_at_timestamp(
        log_lines(spark, data_dir), "received_at", SECOND_BATCH_START
    ):
        batch.write.mode("append").parquet(landing_dir)
        line_stream = (
            spark.readStream.schema(LINE_SCHEMA)
            .parquet(landing_dir)
            .drop("received_at")
        )
        load_new_lines(line_stream, table, workspace.folder("checkpoint")).wait()
    return read_table(spark, table).select(
        "file_name", "line_no", "event_date", *LOG_FIELDS
    )


DATED_LINES_SQL = f"""
    WITH {LINES_CTE} SELECT file_name, line_no, event_time::DATE AS event_date, {FIELDS} FROM lines WHERE is_open
"""


def merge_new_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge raw lines into the log table, inserting only records that are not already present."""
    table = Workspace(spark).table("logs")
    upkeep.append_logs(access_logs(spark, data_dir), table)
    upkeep.merge_new_logs(log_lines(spark, data_dir), table)
    return read_table(spark, table).select(*LOG_FIELDS)


MERGED_LOGS_SQL = f"""
    WITH {LINES_CTE}
    SELECT {FIELDS} FROM access_logs
    UNION ALL (SELECT {FIELDS} FROM lines WHERE is_open EXCEPT SELECT {FIELDS} FROM access_logs)
"""


def user_traffic_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the per-user traffic table from the typed logs, then upsert two batches of raw lines."""
    table = Workspace(spark).table("user_traffic")
    upkeep.add_user_traffic(access_logs(spark, data_dir), table, "history")
    first_batch, second_batch = split_at_timestamp(
        log_lines(spark, data_dir), "received_at", SECOND_BATCH_START
    )
    upkeep.upsert_user_traffic(first_batch, table, "first")
    upkeep.upsert_user_traffic(second_batch, table, "second")
    return read_table(spark, table)


UPSERTED_USER_TRAFFIC_SQL = f"""
    WITH {LINES_CTE}
    SELECT user_id, {TRAFFIC_AGGREGATES}
    FROM (SELECT user_id, num_bytes FROM access_logs WHERE user_id IS NOT NULL
          UNION ALL SELECT user_id, num_bytes FROM lines WHERE is_exact)
    GROUP BY user_id
"""


def minute_traffic_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the per-minute traffic table from the typed logs, then backfill new and late-arriving lines."""
    table = Workspace(spark).table("minute_traffic")
    upkeep.build_minute_traffic(access_logs(spark, data_dir), table)
    upkeep.backfill_minute_traffic(log_lines(spark, data_dir), table, "raw lines")
    return read_table(spark, table).select("minute", "pageviews", "earlier_pageviews")


BACKFILLED_MINUTES_SQL = f"""
    WITH {REQUESTS_CTE}, {LINES_CTE}
    SELECT date_trunc('minute', event_time) AS minute, count(*) AS pageviews,
        count(*) FILTER (earlier) AS earlier_pageviews
    FROM (SELECT event_time, true AS earlier FROM timed
          UNION ALL SELECT event_time, false FROM lines WHERE is_lenient AND ms IS NOT NULL)
    GROUP BY ALL
"""


def expire_old_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expire detail rows older than the retention cutoff and return their totals per day and user."""
    workspace = Workspace(spark)
    detail_table = workspace.table("logs")
    summary_table = workspace.table("expired_totals")
    upkeep.append_logs(access_logs(spark, data_dir), detail_table)
    upkeep.expire_old_logs(spark, detail_table, summary_table, DETAIL_RETENTION_CUTOFF)
    return read_table(spark, summary_table)


EXPIRED_TOTALS_SQL = f"""
    WITH {REQUESTS_CTE}
    SELECT event_time::DATE AS event_date, user_id, {TRAFFIC_AGGREGATES}
    FROM timed WHERE event_time < DATE '{DETAIL_RETENTION_CUTOFF}' GROUP BY ALL
"""


def erase_labelled_robots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete users labelled as bots from the log table, simulating a data deletion request."""
    table = Workspace(spark).table("logs")
    upkeep.append_logs(access_logs(spark, data_dir), table)
    upkeep.erase_users(user_labels(spark, data_dir).filter("is_bot"), table)
    return read_table(spark, table).select(*LOG_FIELDS)


LOGS_WITHOUT_ROBOTS_SQL = f"SELECT {FIELDS} FROM access_logs ANTI JOIN (FROM user_labels WHERE is_bot) USING (user_id)"


def log_table_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return traffic per user after load, merge, erasure and expiry jobs that share only a storage folder."""
    database = open_storage(spark, new_folder(spark, "storage"))
    logs_table, summary_table, report_table = (
        f"{database}.{name}" for name in ("logs", "expired_totals", "user_traffic")
    )
    load_path, merge_path = map(
        as_text_files,
        split_at_timestamp(
            log_lines(spark, data_dir), "received_at", SECOND_BATCH_START
        ),
    )
    files.load_logs(spark, load_path, logs_table, by_day=True)
    upkeep.merge_new_logs(read_lines(spark, merge_path), logs_table)
    upkeep.erase_users(user_labels(spark, data_dir).filter("is_bot"), logs_table)
    upkeep.expire_old_logs(spark, logs_table, summary_table, LINE_RETENTION_CUTOFF)
    replace_table(
        lifetime_traffic(
            read_table(spark, logs_table), read_table(spark, summary_table)
        ),
        report_table,
    )
    return read_table(spark, report_table)


LIFETIME_TRAFFIC_SQL = f"""
    WITH {LINES_CTE}, loaded AS (
        SELECT {FIELDS}, event_time FROM lines WHERE is_open AND received_at < TIMESTAMPTZ '{SECOND_BATCH_START}'
    ), stored AS (
        FROM loaded UNION ALL (SELECT {FIELDS}, event_time FROM lines WHERE is_open EXCEPT FROM loaded)
    )
    SELECT user_id, count(*) FILTER ((event_time < DATE '{LINE_RETENTION_CUTOFF}') IS NOT TRUE) AS detail_views,
        count(*) - detail_views AS expired_views, sum(num_bytes)::BIGINT AS total_bytes,
        max(num_bytes) AS max_bytes, min(num_bytes) AS min_bytes
    FROM stored ANTI JOIN (FROM user_labels WHERE is_bot) USING (user_id) GROUP BY user_id
"""


def user_address_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each user's IP address history (SCD Type 2) from the typed logs, then update it from the raw lines."""
    table = Workspace(spark).table("addresses")
    upkeep.build_address_history(access_logs(spark, data_dir), table)
    upkeep.update_address_history(log_lines(spark, data_dir), table)
    return read_table(spark, table)


ADDRESS_PERIODS_SQL = f"""
    WITH {REQUESTS_CTE}, {LINES_CTE}, sightings AS (
        SELECT user_id, event_time, min(ip) AS ip
        FROM (SELECT user_id, ip, event_time FROM timed
              UNION ALL SELECT user_id, ip, event_time FROM lines WHERE is_lenient AND ms IS NOT NULL)
        WHERE user_id IS NOT NULL AND ip IS NOT NULL GROUP BY ALL
    ), starts AS (
        FROM sightings QUALIFY ip IS DISTINCT FROM lag(ip) OVER (PARTITION BY user_id ORDER BY event_time)
    )
    SELECT user_id, ip, event_time AS valid_from,
        lead(event_time) OVER (PARTITION BY user_id ORDER BY event_time) AS valid_to
    FROM starts
"""


def dedupe_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a deduplicated log table with the occurrence count of each record."""
    table = Workspace(spark).table("distinct_logs")
    publishing.dedupe_logs(access_logs(spark, data_dir), table)
    return read_table(spark, table)


DISTINCT_RECORDS_SQL = (
    f"SELECT {FIELDS}, count(*) AS copies FROM access_logs GROUP BY ALL"
)


def route_logs_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route logs to four tables by HTTP status and return their union, with each row's `route`."""
    tables = publishing.route_by_status(
        access_logs(spark, data_dir), Workspace(spark).table("logs")
    )
    routed_dfs = [
        read_table(spark, table).select(F.lit(route).alias("route"), "*")
        for route, table in tables.items()
    ]
    return reduce(DataFrame.union, routed_dfs)


ROUTED_LOGS_SQL = f"""
    SELECT CASE WHEN http_response BETWEEN 100 AND 399 THEN 'ok'
                WHEN http_response BETWEEN 400 AND 499 THEN 'client_error'
                WHEN http_response BETWEEN 500 AND 599 THEN 'server_error' ELSE 'other' END AS route, {FIELDS}
    FROM access_logs
"""


def masked_log_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export logs for sharing: pseudonymize user IDs, generalize IPs and coordinates, and drop user agents."""
    export_dir = Workspace(spark).folder("export")
    return spark.read.parquet(
        publishing.export_masked_logs(
            access_logs(spark, data_dir), export_dir, EXAMPLE_SALT
        )
    )


MASKED_LOGS_SQL = rf"""
    WITH {REQUESTS_CTE}
    SELECT sha256('{EXAMPLE_SALT}' || user_id) AS user_token,
        CASE WHEN ip SIMILAR TO '(\d\d?\d?\.){{3}}\d\d?\d?' THEN regexp_replace(ip, '\d+$', '0') END AS network,
        CASE WHEN located THEN floor(lat)::INT END AS lat_degree,
        CASE WHEN located THEN floor(lng)::INT END AS lng_degree,
        timestamp, path, http_response, num_bytes
    FROM requests
"""

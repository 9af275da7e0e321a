"""File jobs run on the dataset's raw lines. Each returns the contents of the table or directory it wrote."""

from pyspark.sql import DataFrame, SparkSession

from hitledger.jobs import files
from hitledger.plans.dataset import Workspace, get_log_files_glob
from hitledger.plans.sql_terms import (
    TRUNCATED_TIME_EXPR,
    FIELDS,
    LINES_CTE,
    SMALL_FIELDS,
    SQL_FIELDS,
    SQL_TRAFFIC_AGGREGATES,
    TRAFFIC_AGGREGATES,
)
from hitledger.sources.tables import read_table
from hitledger.sources.text import read_lines


def load_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load JSON log files into a typed table of the nine log fields."""
    table = Workspace(spark).table("logs")
    files.load_logs(spark, get_log_files_glob(spark, data_dir), table)
    return read_table(spark, table)


LOADED_LOGS_SQL = f"WITH {LINES_CTE} SELECT {FIELDS} FROM lines WHERE is_open"


def raw_logs_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all records that pass lenient validation."""
    table = Workspace(spark).table("parsed_logs")
    files.load_logs_leniently(spark, get_log_files_glob(spark, data_dir), table)
    return read_table(spark, table)


LENIENT_LOGS_SQL = f"WITH {LINES_CTE} SELECT {SQL_FIELDS} FROM lines WHERE is_lenient"


def raw_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every line as raw text for later replay."""
    archive_dir = files.archive_logs(
        spark, get_log_files_glob(spark, data_dir), Workspace(spark).folder("archive")
    )
    return read_lines(spark, archive_dir).select("value")


ARCHIVED_LINES_SQL = "SELECT value FROM log_lines"


def archive_and_load_small_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every line, and load responses under 120 bytes without the user agent column."""
    workspace = Workspace(spark)
    table = workspace.table("small_responses")
    files.archive_and_load_small_responses(
        spark, get_log_files_glob(spark, data_dir), workspace.folder("archive"), table
    )
    return read_table(spark, table)


LOADED_SMALL_RESPONSES_SQL = f"""
    WITH {LINES_CTE} SELECT {SMALL_FIELDS} FROM lines WHERE is_open AND has_agent_key AND num_bytes < 120
"""


def user_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute page views and total, maximum and minimum response size per user from strictly validated lines."""
    table = Workspace(spark).table("user_traffic")
    files.report_user_traffic(spark, get_log_files_glob(spark, data_dir), table)
    return read_table(spark, table)


USER_TRAFFIC_SQL = f"WITH {LINES_CTE} SELECT user_id, {TRAFFIC_AGGREGATES} FROM lines WHERE is_exact GROUP BY user_id"


def minute_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count page views per minute from strictly validated lines, with the window start formatted as a string."""
    table = Workspace(spark).table("minute_traffic")
    files.report_minute_traffic(spark, get_log_files_glob(spark, data_dir), table)
    return read_table(spark, table)


MINUTE_TRAFFIC_SQL = f"""
    WITH {LINES_CTE}
    SELECT count(*) AS page_views, strftime(time, '%Y-%m-%dT%H:%M:00') AS timestamp
    FROM (SELECT {TRUNCATED_TIME_EXPR} AS time FROM lines WHERE is_exact) WHERE time IS NOT NULL GROUP BY ALL
"""


def user_traffic_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the SQL version of the per-user report, which also writes the leniently parsed records to a table."""
    workspace = Workspace(spark)
    table = workspace.table("user_traffic")
    files.report_user_traffic_in_sql(
        spark,
        get_log_files_glob(spark, data_dir),
        table,
        workspace.table("parsed_logs"),
    )
    return read_table(spark, table)


LENIENT_USER_TRAFFIC_SQL = f"WITH {LINES_CTE} SELECT user_id, {SQL_TRAFFIC_AGGREGATES} FROM lines WHERE is_lenient GROUP BY ALL"


def minute_traffic_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the SQL version of the per-minute report, using the full ISO timestamp of leniently parsed records."""
    table = Workspace(spark).table("minute_traffic")
    files.report_minute_traffic_in_sql(
        spark, get_log_files_glob(spark, data_dir), table
    )
    return read_table(spark, table)


LENIENT_MINUTE_TRAFFIC_SQL = f"""
    WITH {LINES_CTE}
    SELECT count(*) AS pageviews, date_trunc('minute', event_time) AS minute
    FROM lines WHERE is_lenient AND ms IS NOT NULL GROUP BY ALL
"""

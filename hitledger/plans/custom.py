"""Examples of running user-supplied SQL and Python functions over the dataset."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitledger.jobs import files
from hitledger.operators.custom import (
    Combiner,
    Record,
    apply_steps,
    combine_records,
    flat_map_step,
    filter_step,
    map_step,
)
from hitledger.operators.derived import filter_valid_event_time, with_path
from hitledger.plans.dataset import (
    Workspace,
    access_logs,
    get_log_files_glob,
    read_message_stream,
)
from hitledger.plans.sql_terms import LINES_CTE, MESSAGES_CTE, REQUESTS_CTE
from hitledger.sources.tables import read_table
from hitledger.streaming import traffic

STATUS_PER_HOUR_QUERY = """
    SELECT window.start AS hour_start, http_response, count(*) AS responses, sum(num_bytes) AS total_bytes
    FROM logs
    GROUP BY window(event_time, '1 hour'), http_response
"""


def caller_sql_over_logs(
    spark: SparkSession, data_dir: str, sql: str = STATUS_PER_HOUR_QUERY
) -> DataFrame:
    """Run an aggregate query on both the files and the stream, and union the results with a `source` column.

    The streaming query only appends closed windows, so it emits no rows for the last window.
    """
    workspace = Workspace(spark)
    batch_table = workspace.table("from_files")
    stream_table = workspace.table("from_stream")
    messages = read_message_stream(spark, data_dir)
    job = traffic.report_sql(
        messages, stream_table, workspace.folder("checkpoint"), sql, delay="0 seconds"
    )
    with job.stopping_on_error():
        files.report_sql(spark, get_log_files_glob(spark, data_dir), batch_table, sql)
    job.wait()
    batch_results = read_table(spark, batch_table).select(
        F.lit("files").alias("source"), "*"
    )
    return batch_results.union(
        read_table(spark, stream_table).select(F.lit("stream"), "*")
    )


STATUS_PER_HOUR_AND_SOURCE_SQL = f"""
    WITH {LINES_CTE}, {MESSAGES_CTE}
    SELECT source, date_trunc('hour', event_time) AS hour_start, http_response, count(*) AS responses,
        sum(num_bytes)::BIGINT AS total_bytes
    FROM (SELECT *, 'files' AS source FROM lines UNION ALL BY NAME SELECT *, 'stream' AS source FROM messages)
    WHERE is_lenient AND ms IS NOT NULL AND (source = 'files' OR ms >= 0) GROUP BY 1, 2, 3
    QUALIFY source = 'files' OR hour_start < max(hour_start) OVER (PARTITION BY source)
"""


def caller_functions_over_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate successful requests and bytes per day under each site folder, using four Python functions."""

    def is_successful_request(record: Record) -> bool:
        return record["path"] is not None and record["http_response"] in range(200, 400)

    def with_size(record: Record) -> Record:
        return record | {"size": max(record["num_bytes"] or 0, 0)}

    def explode_parent_folders(record: Record) -> Iterator[Record]:
        path, end = record["path"], 0
        while end := path.find("/", end) + 1:
            yield record | {"folder": path[:end]}

    logs = with_path(filter_valid_event_time(access_logs(spark, data_dir)))
    folder_requests = apply_steps(
        logs.selectExpr(
            "unix_millis(event_time) AS ms", "path", "http_response", "num_bytes"
        ),
        filter_step(is_successful_request),
        map_step(with_size),
        flat_map_step(explode_parent_folders),
        schema="ms bigint, folder string, size bigint",
    )
    return combine_records(
        folder_requests.withColumn("event_time", F.timestamp_millis("ms")),
        keys=["folder"],
        window="1 day",
        requests=Combiner("size", len, sum),
        total_bytes=Combiner("size", sum, sum),
        max_bytes=Combiner("size", max, max),
    )


FOLDER_TRAFFIC_SQL = f"""
    WITH {REQUESTS_CTE}, served AS (
        SELECT event_time, greatest(num_bytes, 0) AS size, split(path, '/') AS parts
        FROM timed WHERE http_response BETWEEN 200 AND 399
    )
    SELECT array_to_string(parts[:depth], '/') || '/' AS folder, date_trunc('day', event_time) AS window_start,
        count(*) AS requests, sum(size)::BIGINT AS total_bytes, max(size) AS max_bytes
    FROM (SELECT *, unnest(range(1, len(parts))) AS depth FROM served) GROUP BY ALL
"""

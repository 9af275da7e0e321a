"""Verify that streaming jobs produce the same table from several micro-batches as from a single batch."""

import math
import os
import shutil

import pyarrow.parquet as pq
import pytest

from hitledger.plans import streams
from hitledger.plans.dataset import access_logs
from hitledger.plans.sql_terms import MESSAGES_CTE
from hitledger.sources.messages import stream_message_files
from hitledger.sources.tables import read_table
from hitledger.streaming import loading, recovery, traffic, users
from tests.support import assert_same_table, run_duckdb

BATCHES = 3
NO_DELAY = {"delay": "0 seconds"}
# Jobs that finalize windows need batches in event-time order. The others must handle out-of-order input.
BY_TIME = "ms"
SCRAMBLED = "hash(row_number() OVER (ORDER BY message_id))"
CASES = {
    traffic.count_minutes: (BY_TIME, NO_DELAY, streams.CLOSED_MINUTES_SQL),
    traffic.alert_on_errors: (BY_TIME, NO_DELAY, streams.ERROR_ALERTS_SQL),
    traffic.publish_top_pages: (BY_TIME, NO_DELAY, streams.HOURLY_TOP_PAGES_SQL),
    users.emit_sessions: (BY_TIME, NO_DELAY, streams.CLOSED_SESSIONS_SQL),
    recovery.match_recoveries: (
        BY_TIME,
        {"delay_seconds": 0},
        streams.ERROR_RECOVERIES_SQL,
    ),
    traffic.count_minutes_with_corrections: (
        SCRAMBLED,
        {},
        streams.CORRECTED_MINUTES_SQL,
    ),
    loading.dedupe_messages: (SCRAMBLED, {}, streams.DISTINCT_MESSAGES_SQL),
    users.total_user_traffic: (SCRAMBLED, {}, streams.STREAMED_USER_TRAFFIC_SQL),
    users.spot_new_users: (SCRAMBLED, {}, streams.NEW_USERS_SQL),
}


def write_input_batches(input_dir, data_dir, order_by):
    columns = "message_id, publish_time, value, attributes"
    messages = run_duckdb(
        data_dir,
        f"WITH {MESSAGES_CTE} SELECT {columns} FROM messages ORDER BY {order_by}",
    )
    batch_size = math.ceil(messages.num_rows / BATCHES)
    input_dir.mkdir()
    for batch_id in range(BATCHES):
        path = input_dir / f"{batch_id}.parquet"
        pq.write_table(messages.slice(batch_id * batch_size, batch_size), path)
        os.utime(path, (batch_id + 1, batch_id + 1))


@pytest.mark.parametrize("start", CASES, ids=lambda start: start.__name__)
def test_micro_batching_does_not_change_output(
    spark, sample_dir, tmp_path, table, start
):
    order_by, options, reference_sql = CASES[start]
    if start is users.spot_new_users:
        options = {"history": access_logs(spark, sample_dir)}
    write_input_batches(tmp_path / "inbox", sample_dir, order_by)
    messages = stream_message_files(
        spark, str(tmp_path / "inbox"), maxFilesPerTrigger="1"
    )
    job = start(
        messages, table=table, checkpoint=str(tmp_path / "checkpoint"), **options
    )
    job.wait()
    assert job.queries[0].lastProgress.batchId >= BATCHES - 1
    expected = run_duckdb(sample_dir, reference_sql)
    assert_same_table(read_table(spark, table).select(expected.column_names), expected)


def test_minute_count_state_persists_across_batches(spark, sample_dir, tmp_path, table):
    # When catching up, the job aggregates all validated messages at once, so run it separately for each batch.
    write_input_batches(tmp_path / "waiting", sample_dir, BY_TIME)
    (input_dir := tmp_path / "inbox").mkdir()
    for batch_id in range(BATCHES):
        shutil.copy(tmp_path / "waiting" / f"{batch_id}.parquet", input_dir)
        job = traffic.count_minutes(
            stream_message_files(spark, str(input_dir)),
            table,
            f"{tmp_path}/progress",
            **NO_DELAY,
        )
        job.wait()
    assert job.queries[-1].lastProgress.batchId >= BATCHES - 1
    assert_same_table(
        read_table(spark, table), run_duckdb(sample_dir, streams.CLOSED_MINUTES_SQL)
    )

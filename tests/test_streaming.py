"""Tests for the streaming jobs, with a restart between input batches."""

import json
from contextlib import contextmanager
from pathlib import Path
from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from hitledger.jobs import files
from hitledger.jobs.upkeep import erase_users
from hitledger.session import session_settings
from hitledger.sources.messages import from_kafka_records, stream_message_files
from hitledger.sources.tables import read_table
from hitledger.sources.text import stream_lines
from hitledger.streaming import loading, recovery, traffic, users
from tests.support import (
    DAY,
    HOUR,
    START,
    add_parquet_file,
    sort_rows,
    make_df,
    time_at,
    make_line,
    make_message,
    make_record,
    rows,
    write_text_file,
)

NO_DELAY = {"delay": "0 seconds"}


class FakeTopic:
    """A file-backed message topic that runs a streaming job to completion after each delivery."""

    def __init__(self, spark, folder: Path, table: str):
        self.spark, self.table = spark, table
        self.inbox = folder / "inbox"
        self.checkpoint = folder / "checkpoint"
        self.inbox.mkdir()

    def start(self, job, **options):
        messages = stream_message_files(self.spark, str(self.inbox))
        return job(
            messages, table=self.table, checkpoint=str(self.checkpoint), **options
        )

    def deliver(self, job, messages, **options):
        if messages:
            add_parquet_file(self.inbox, messages, "log_messages")
        self.start(job, **options).wait()

    def forget_last_commit(self):
        """Delete each query's latest checkpoint commit to simulate a crash just after writing its last batch."""
        for commits_dir in self.checkpoint.glob("*/commits"):
            last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
            for path in [
                commits_dir / str(last_batch_id),
                commits_dir / f".{last_batch_id}.crc",
            ]:
                path.unlink(missing_ok=True)

    @contextmanager
    def unreadable_table(self):
        """Corrupt the table's data files so that reads fail, then assert they still exist and restore them."""
        paths = [
            Path(unquote(urlparse(uri).path))
            for uri in read_table(self.spark, self.table).inputFiles()
        ]
        original_contents = {path: path.read_bytes() for path in paths}
        for path in paths:
            path.write_bytes(b"spoilt on purpose")
        yield
        assert paths and all(path.exists() for path in paths)
        for path, content in original_contents.items():
            path.write_bytes(content)

    def rows(self, *columns, suffix=""):
        return rows(read_table(self.spark, self.table + suffix), *columns)


@pytest.fixture
def topic(spark, tmp_path, table):
    return FakeTopic(spark, tmp_path, table)


def make_messages_at(*seconds, **fields):
    return [make_message(round(second * 1000), second, **fields) for second in seconds]


def test_minute_windows_are_emitted_once_and_late_messages_are_dropped(topic):
    closed_windows = []
    for seconds, newly_closed in [
        ((10, 50, 90), [(2, time_at(0))]),
        ((20, 65), []),
        ((30, 120), [(2, time_at(60))]),
        ((600,), [(1, time_at(120))]),
        ((), []),
    ]:
        topic.deliver(traffic.count_minutes, make_messages_at(*seconds), **NO_DELAY)
        closed_windows += newly_closed
        assert topic.rows() == sort_rows(closed_windows)


def test_watermark_delay_keeps_windows_open_and_rejects_are_quarantined(topic):
    topic.deliver(
        traffic.count_minutes,
        [*make_messages_at(10, 119), make_message(1, 999, value="junk")],
    )
    topic.deliver(traffic.count_minutes, make_messages_at(20, 120))
    assert topic.rows() == [(2, time_at(0))]
    assert topic.rows("value", "reason", suffix="_rejects") == [
        ("junk", "not_json_object")
    ]


def test_stream_preserves_rows_from_batch_job_and_previous_deployment(
    topic, spark, tmp_path
):
    files.report_minute_traffic_in_sql(
        spark, write_text_file(tmp_path, [make_line(-60), "bad line"]), topic.table
    )
    topic.deliver(
        traffic.count_minutes,
        [*make_messages_at(0, 60), make_message(1, 0, value="bad message")],
        **NO_DELAY,
    )
    topic.checkpoint = tmp_path / "redeployed"
    topic.deliver(traffic.count_minutes, [], **NO_DELAY)
    topic.forget_last_commit()
    topic.deliver(traffic.count_minutes, [], **NO_DELAY)
    assert topic.rows() == sort_rows(
        [(1, time_at(-60)), (1, time_at(0)), (1, time_at(0))]
    )
    assert topic.rows("value", "message_id", suffix="_rejects") == [
        ("bad line", None),
        *[("bad message", 1)] * 2,
    ]


def test_only_one_query_validates_messages(topic, capsys):
    add_parquet_file(topic.inbox, make_messages_at(0, 60), "log_messages")
    job = topic.start(traffic.count_minutes)
    job.wait()
    sources = [query.lastProgress.sources[0].description for query in job.queries]
    assert [str(topic.inbox) in source for source in sources] == [True, False, False]
    for query in job.queries:
        query.explain()
    assert capsys.readouterr().out.count('"user_agent": *') == 1


def test_small_batch_does_not_read_or_rewrite_existing_users(topic, spark, tmp_path):
    history_path = write_text_file(
        tmp_path, [make_line(user_id=f"u{i}") for i in range(500)]
    )
    files.report_user_traffic_in_sql(
        spark, history_path, topic.table, f"{topic.table}_parsed"
    )
    with topic.unreadable_table():
        topic.deliver(users.total_user_traffic, make_messages_at(0))
    assert len(topic.rows()) == 500 and ("u1", 2, 200, 100, 100) in topic.rows()


def test_deduplication_does_not_read_messages_from_other_hours(topic):
    topic.deliver(loading.dedupe_messages, make_messages_at(0, HOUR - 0.001, 2 * HOUR))
    with topic.unreadable_table():
        topic.deliver(loading.dedupe_messages, make_messages_at(HOUR))
    assert len(topic.rows()) == 4


def test_strict_stream_fails_on_a_rejected_message(topic, spark):
    with pytest.raises(StreamingQueryException, match="Rejected log line"):
        topic.deliver(
            traffic.count_minutes, make_messages_at(0, timestamp="junk"), strict=True
        )
    assert not spark.streams.active


def test_state_partitions_option_overrides_shuffle_partitions(topic, spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "5000"}):
        topic.deliver(
            traffic.count_minutes,
            make_messages_at(0, 60),
            state_partitions=5,
            **NO_DELAY,
        )
    assert topic.rows() == [(1, time_at(0))]
    assert (
        len(list((topic.checkpoint / topic.table / "state" / "0").glob("[0-9]*"))) == 5
    )


def test_job_with_trigger_interval_keeps_running(topic):
    job = topic.start(traffic.count_minutes, every="100 milliseconds", **NO_DELAY)
    try:
        for seconds in (0, 60):
            add_parquet_file(topic.inbox, make_messages_at(seconds), "log_messages")
            for query in job.queries:
                query.processAllAvailable()
    finally:
        job.stop()
    assert topic.rows() == [(1, time_at(0))]


def test_attribute_time_closes_windows_keyed_by_payload_time(topic):
    job = traffic.count_minutes_by_attribute_clock
    topic.deliver(
        job, [make_message(1, 10, stamp=0), make_message(2, 500, stamp=59.999)]
    )
    assert topic.rows() == []
    topic.deliver(job, [make_message(3, 20, stamp=60)])
    assert topic.rows() == [(2, time_at(0))]
    topic.deliver(job, [make_message(4, 30, stamp=540), make_message(5, 510, stamp=0)])
    assert topic.rows() == sort_rows([(2, time_at(0)), (2, time_at(480))])


def test_late_messages_update_minute_counts_in_place(topic):
    job = traffic.count_minutes_with_corrections
    topic.deliver(job, [make_message(1, 10), make_message(2, 70), make_message(3, DAY)])
    topic.deliver(
        job,
        [
            make_message(4, 10, published=60),
            make_message(5, 10, published=659.9999),
            make_message(6, 10, 660),
        ],
    )
    topic.forget_last_commit()
    topic.deliver(job, [])
    expected_counts = [(time_at(0), 1, 2), (time_at(60), 1, 0), (time_at(DAY), 1, 0)]
    assert topic.rows("minute", "on_time", "late") == sort_rows(expected_counts)
    assert topic.rows("message_id", suffix="_too_late") == [(6,)]


def test_alert_is_raised_once_from_counts_that_span_a_restart(topic):
    topic.deliver(
        traffic.alert_on_errors,
        make_messages_at(0, http_response=500) + make_messages_at(1, 2, 3),
        **NO_DELAY,
    )
    for messages in (make_messages_at(299, 300), []):
        topic.deliver(traffic.alert_on_errors, messages, **NO_DELAY)
        assert topic.rows() == [(time_at(0), time_at(300), 5, 1, 0.2)]


def test_hourly_top_pages_are_published_once(topic):
    topic.deliver(
        traffic.publish_top_pages,
        make_messages_at(0, path="/c") + make_messages_at(1, path="/b"),
        count=2,
        **NO_DELAY,
    )
    topic.deliver(
        traffic.publish_top_pages,
        make_messages_at(2, path="/c") + make_messages_at(3, HOUR, path="/a"),
        count=2,
        **NO_DELAY,
    )
    topic.forget_last_commit()
    topic.deliver(traffic.publish_top_pages, [], count=2, **NO_DELAY)
    assert topic.rows("place", "path", "pageviews") == [(1, "/c", 2), (2, "/a", 1)]


def test_custom_sql_appends_closed_windows(topic):
    sql = "SELECT window.end AS until, sum(num_bytes) AS bytes FROM logs GROUP BY window(event_time, '10 seconds')"
    topic.deliver(
        traffic.report_sql,
        make_messages_at(1, 2, 11)
        + make_messages_at(3, timestamp="1969-12-31T23:00:00Z"),
        sql=sql,
        **NO_DELAY,
    )
    assert topic.rows() == [(time_at(10), 200)]
    assert topic.rows("reason", suffix="_rejects") == [("before_1970",)]


def test_custom_sql_without_watermark_outputs_complete_aggregate(topic):
    for messages in (make_messages_at(DAY), make_messages_at(0)):
        topic.deliver(
            traffic.report_sql,
            messages,
            sql="SELECT count(*) AS views FROM logs",
            delay=None,
            strict=True,
        )
    assert topic.rows() == [(2,)]


def test_user_totals_do_not_double_count_replayed_batch(topic):
    topic.deliver(
        users.total_user_traffic,
        make_messages_at(0) + make_messages_at(1, user_id="u2"),
    )
    topic.deliver(
        users.total_user_traffic,
        make_messages_at(2, num_bytes=-1) + make_messages_at(3, user_id="u3"),
    )
    topic.forget_last_commit()
    topic.deliver(users.total_user_traffic, [])
    assert topic.rows() == [
        ("u1", 2, 99, 100, -1),
        ("u2", 1, 100, 100, 100),
        ("u3", 1, 100, 100, 100),
    ]


def test_open_sessions_are_restored_from_rocksdb_state_after_restart(topic, spark):
    topic.deliver(users.emit_sessions, make_messages_at(0, 1800), **NO_DELAY)
    assert topic.rows() == []
    topic.deliver(
        users.emit_sessions,
        make_messages_at(3600) + make_messages_at(5400, user_id="u2"),
        **NO_DELAY,
    )
    assert topic.rows() == [("u1", time_at(0), time_at(3600), 3, 300)]

    provider_key = "spark.sql.streaming.stateStore.providerClass"
    offset_log = (
        (topic.checkpoint / topic.table / "offsets" / "0").read_text().splitlines()
    )
    assert "RocksDB" in json.loads(offset_log[1])["conf"][provider_key]
    assert spark.conf.get(provider_key, None) is None


def test_late_message_updates_new_user_first_seen(topic, spark):
    history = make_df(spark, [make_record(user_id="known"), make_record(user_id=None)])
    topic.deliver(
        users.spot_new_users,
        make_messages_at(50)
        + make_messages_at(5, user_id="known")
        + make_messages_at(60, user_id="u2"),
        history=history,
    )
    topic.deliver(
        users.spot_new_users,
        [make_message(9, 10, ip="b"), make_message(8, 10, ip="a")],
        history=history,
    )
    topic.forget_last_commit()
    topic.deliver(
        users.spot_new_users, make_messages_at(70, user_id="u2"), history=history
    )
    assert topic.rows("user_id", "first_seen", "ip") == [
        ("u1", time_at(10), "a"),
        ("u2", time_at(60), "192.0.2.1"),
    ]


def test_batch_reads_only_history_buckets_for_its_users(topic, spark, monkeypatch):
    corrupted, original_job_cls = [], users.StreamJob

    def corrupt_other_buckets(*args):
        for path in topic.checkpoint.glob("*_known-*/*/*.parquet"):
            if "u1" not in pq.ParquetFile(path).read()["user_id"].to_pylist():
                corrupted.append(path.write_bytes(b"spoilt on purpose"))
        return original_job_cls(*args)

    monkeypatch.setattr(users, "StreamJob", corrupt_other_buckets)
    history = make_df(spark, [make_record(user_id=f"u{i}") for i in range(30)])
    topic.deliver(
        users.spot_new_users, make_messages_at(5, user_id="u1"), history=history
    )
    assert corrupted and topic.rows() == []


def test_errors_stay_pending_until_recovery_window_closes(topic):
    job = recovery.match_recoveries
    columns = ("error_time", "recovered_at")
    errors = make_messages_at(0, 100, http_response=503)
    topic.deliver(
        job,
        errors + make_messages_at(0) + make_messages_at(300, path="/other"),
        delay_seconds=0,
    )
    assert topic.rows(*columns) == []
    topic.deliver(
        job,
        make_messages_at(50) + make_messages_at(300.001, http_response=404),
        delay_seconds=0,
    )
    topic.forget_last_commit()
    topic.deliver(job, [], delay_seconds=0)
    assert topic.rows(*columns) == [(time_at(0), time_at(50))]
    topic.deliver(job, errors + make_messages_at(400.001), delay_seconds=0)
    assert topic.rows(*columns) == sort_rows(
        [(time_at(0), time_at(50)), (time_at(100), None)]
    )


def test_redelivered_messages_are_deduplicated_across_restarts(topic):
    topic.deliver(
        loading.dedupe_messages,
        [make_message(1, 0), make_message(1, 0), make_message(2, 400 * DAY)],
    )
    topic.deliver(loading.dedupe_messages, [make_message(1, 0), make_message(3, -DAY)])
    topic.forget_last_commit()
    topic.deliver(loading.dedupe_messages, [])
    assert topic.rows("message_id") == [(1,), (2,), (3,)]


def test_stamp_messages_writes_each_delivery_exactly_once(topic):
    topic.deliver(loading.stamp_messages, [make_message(1, 0, stamp=5)] * 2)
    topic.forget_last_commit()
    topic.deliver(loading.stamp_messages, [make_message(2, 0) | {"attributes": None}])
    assert topic.rows("message_id", "message_time") == [
        (1, time_at(5)),
        (1, time_at(5)),
        (2, None),
    ]


def test_every_delivery_is_archived_and_loaded_or_rejected_at_most_once(topic):
    job = loading.archive_and_load_small_responses
    options = {"archive_table": f"{topic.table}_archive"}
    topic.deliver(
        job, [make_message(1, 0), make_message(2, 0, num_bytes=120)], **options
    )
    topic.deliver(job, [make_message(1, 0), make_message(3, 0, value="")], **options)
    topic.forget_last_commit()
    topic.deliver(job, [], **options)
    assert topic.rows("message_id", suffix="_archive") == [(1,), (1,), (2,), (3,)]
    assert topic.rows("message_id") == [(1,), (1,)]
    assert topic.rows("message_id", "reason", suffix="_rejects") == [(3, "blank")]


def test_text_files_are_loaded_exactly_once_into_date_partitions(topic, spark):
    def run_load():
        loading.load_new_lines(
            stream_lines(spark, str(topic.inbox)), topic.table, str(topic.checkpoint)
        ).wait()

    write_text_file(topic.inbox, [make_line(0), make_line(DAY), "junk"])
    run_load()
    write_text_file(topic.inbox, [make_line(0), "{}"])
    run_load()
    topic.forget_last_commit()
    run_load()
    run_load()
    assert topic.rows("event_date") == sort_rows(
        zip([START.date(), START.date(), time_at(DAY).date(), None])
    )
    assert topic.rows("value", suffix="_rejects") == [("junk",)]


def test_table_supports_multiple_sources_and_user_erasure(topic, spark):
    for user in ("kept", "gone"):
        (topic.inbox / user).mkdir()
        write_text_file(topic.inbox / user, [make_line(user_id=user)])
        lines = stream_lines(spark, str(topic.inbox / user))
        loading.load_new_lines(lines, topic.table, str(topic.checkpoint / user)).wait()
    assert topic.rows("user_id") == [("gone",), ("kept",)]
    erase_users(make_df(spark, [{"user_id": "gone"}]), topic.table)
    assert topic.rows("user_id") == [("kept",)]


def test_kafka_records_are_converted_to_messages(spark):
    schema = "partition int, offset long, timestamp timestamp, value binary, "
    schema += "headers array<struct<key: string, value: binary>>"
    headers = [("timestamp", b"1"), ("server", None), ("timestamp", b"2")]
    records = spark.createDataFrame(
        [(0, 5, START, b"{}", headers), (1, 5, START, None, None)], schema
    )
    assert sorted(rows(from_kafka_records(records))) == [
        (5, START, "{}", [("timestamp", "2"), ("server", None)]),
        (2**48 + 5, START, "", None),
    ]

from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from hitledger.jobs import files, publishing, repairs, upkeep
from hitledger.sources import tables
from tests.support import (
    DAY,
    START,
    sort_rows,
    make_df,
    time_at,
    make_line,
    make_record,
    rows,
    write_text_file,
)


def make_lines_df(spark, *texts):
    records = [
        {"file_name": "f", "line_no": n, "received_at": START, "value": text}
        for n, text in enumerate(texts)
    ]
    return make_df(spark, records, "log_lines")


def make_unreadable_lines_df(spark, tmp_path):
    """Return a DataFrame of lines from two files that raises an error while reading the second."""
    good_path = write_text_file(tmp_path, [make_line(7, user_id="new")])
    bad_path = write_text_file(tmp_path, ["stop"])
    value = F.when(F.col("value") == "stop", F.raise_error("disk failed")).otherwise(
        F.col("value")
    )
    return spark.read.text([good_path, bad_path]).select(value.alias("value"))


def list_partition_files(spark, table, event_date):
    return {
        path
        for path in tables.read_table(spark, table).inputFiles()
        if f"event_date={event_date}" in path
    }


def test_merge_inserts_only_new_records(spark, tmp_path, table):
    upkeep.append_logs(
        make_df(
            spark,
            [
                make_record(lat=None),
                make_record(lat=None),
                make_record(timestamp=None, lat=0.0),
            ],
        ),
        table,
    )
    lines = make_lines_df(
        spark,
        make_line(lat=None),
        make_line(timestamp=None, lat=-0.0),
        make_line(DAY),
        make_line(DAY),
        "{}",
        "junk",
    )
    for _ in range(2):
        upkeep.merge_new_logs(lines, table)
        expected_dates = [START.date(), START.date(), None, time_at(DAY).date(), None]
        assert rows(spark.table(table), "event_date") == sort_rows(zip(expected_dates))
        assert rows(spark.table(f"{table}_rejects"), "value") == [("junk",)]


def test_failed_merge_leaves_table_unchanged(spark, tmp_path, table):
    upkeep.append_logs(make_df(spark, [make_record()]), table)
    with pytest.raises(PySparkException, match="disk failed"):
        upkeep.merge_new_logs(make_unreadable_lines_df(spark, tmp_path), table)
    assert spark.table(table).count() == 1


def test_user_traffic_upsert_applies_each_batch_exactly_once(spark, tmp_path, table):
    upkeep.add_user_traffic(
        make_df(spark, [make_record(num_bytes=None), make_record(user_id="kept")]),
        table,
        "history",
    )
    first_batch = make_lines_df(spark, make_line(num_bytes=5))
    second_batch = make_lines_df(
        spark, make_line(num_bytes=7), make_line(user_id="new")
    )
    upkeep.upsert_user_traffic(first_batch, table, "first")
    with pytest.raises(PySparkException, match="disk failed"):
        upkeep.upsert_user_traffic(
            make_unreadable_lines_df(spark, tmp_path), table, "second"
        )
    assert rows(spark.table(table)) == [("kept", 1, 100, 100, 100), ("u1", 2, 5, 5, 5)]

    upkeep.upsert_user_traffic(second_batch, table, "second")
    upkeep.upsert_user_traffic(first_batch, table, "first")
    assert rows(spark.table(table)) == [
        ("kept", 1, 100, 100, 100),
        ("new", 1, 100, 100, 100),
        ("u1", 3, 12, 7, 5),
    ]


def test_upsert_updates_table_created_by_file_job(spark, tmp_path, table):
    files.report_user_traffic(spark, write_text_file(tmp_path, [make_line()]), table)
    upkeep.upsert_user_traffic(make_lines_df(spark, make_line()), table, "next")
    assert rows(spark.table(table)) == [("u1", 2, 200, 100, 100)]


def test_backfill_is_idempotent_and_rewrites_only_affected_partitions(
    spark, tmp_path, table
):
    upkeep.build_minute_traffic(
        make_df(spark, [make_record(0), make_record(DAY), make_record(DAY + 60)]), table
    )
    unaffected_files = list_partition_files(spark, table, START.date())
    with pytest.raises(PySparkException, match="disk failed"):
        upkeep.backfill_minute_traffic(
            make_unreadable_lines_df(spark, tmp_path), table, "late"
        )
    for _ in range(2):
        upkeep.backfill_minute_traffic(
            make_lines_df(spark, make_line(DAY), make_line(2 * DAY)), table, "late"
        )
        assert rows(
            spark.table(table), "minute", "pageviews", "earlier_pageviews"
        ) == sort_rows(
            [
                (time_at(0), 1, 1),
                (time_at(DAY), 2, 1),
                (time_at(DAY + 60), 1, 1),
                (time_at(2 * DAY), 1, 0),
            ]
        )
    assert (
        unaffected_files
        and list_partition_files(spark, table, START.date()) == unaffected_files
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 1000], ids=["salted", "broadcast"])
def test_erase_users_rewrites_or_drops_only_affected_partitions(
    spark, table, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(upkeep, "_MAX_BROADCAST_BYTES", broadcast_bytes)
    records_to_erase = [
        make_record(0, user_id="gone"),
        make_record(DAY, user_id="gone"),
        make_record(user_id="gone", timestamp=None),
    ]
    upkeep.append_logs(
        make_df(
            spark,
            [
                *records_to_erase,
                make_record(0, user_id=None),
                make_record(2 * DAY, user_id="Gone"),
            ],
        ),
        table,
    )
    unaffected_files = list_partition_files(spark, table, time_at(2 * DAY).date())
    for _ in range(2):
        upkeep.erase_users(
            make_df(spark, [*records_to_erase, {"user_id": None}]), table
        )
        assert rows(spark.table(table), "user_id") == sort_rows([(None,), ("Gone",)])
    assert (
        unaffected_files
        and list_partition_files(spark, table, time_at(2 * DAY).date())
        == unaffected_files
    )


@pytest.mark.parametrize("by_day", [False, True])
def test_merge_and_erasure_work_on_table_created_by_load_logs(
    spark, tmp_path, table, by_day
):
    files.load_logs(
        spark,
        write_text_file(tmp_path, [make_line(0), make_line(0, user_id="gone"), "junk"]),
        table,
        by_day=by_day,
    )
    upkeep.merge_new_logs(
        make_lines_df(spark, make_line(0), make_line(DAY), "more junk").select(
            "file_name", "value"
        ),
        table,
    )
    assert upkeep.erase_users(make_df(spark, [{"user_id": "gone"}]), table) == []
    assert rows(spark.table(table), "timestamp") == sort_rows(
        (make_record(seconds)["timestamp"],) for seconds in (0, DAY)
    )
    assert rows(spark.table(f"{table}_rejects"), "value") == [("junk",), ("more junk",)]


def test_late_records_split_address_history_periods_idempotently(
    spark, tmp_path, table
):
    history = [
        make_record(0, ip="a"),
        make_record(20, ip="a"),
        make_record(DAY, ip="c"),
    ]
    history += [make_record(0, ip="z", user_id="u2"), make_record(ip=None)]
    upkeep.build_address_history(make_df(spark, history), table)
    with pytest.raises(PySparkException, match="disk failed"):
        upkeep.update_address_history(make_unreadable_lines_df(spark, tmp_path), table)
    assert spark.table(table).count() == 3
    periods = [
        ("a", 0, time_at(10)),
        ("b", 10, time_at(20)),
        ("a", 20, time_at(DAY)),
        ("b", DAY, None),
    ]
    for _ in range(2):
        upkeep.update_address_history(
            make_lines_df(spark, make_line(10, ip="b"), make_line(DAY, ip="b")), table
        )
        expected = [("u1", ip, time_at(start), end) for ip, start, end in periods] + [
            ("u2", "z", START, None)
        ]
        assert rows(spark.table(table)) == sort_rows(expected)


def test_replay_rejects_is_idempotent(spark, table):
    lines = make_lines_df(
        spark, make_line(), make_line(num_bytes="12"), make_line(num_bytes="12"), "junk"
    )
    for _ in range(2):
        repairs.replay_rejects(lines, table)
        assert rows(spark.table(table), "line_no", "num_bytes") == [(1, 12), (2, 12)]


def test_rerouting_truncates_tables_with_no_matching_rows(spark, table):
    for statuses, expected_counts in [
        ([100, 399, 400, 599, 600, None], [2, 1, 1, 2]),
        ([404], [0, 1, 0, 0]),
    ] * 2:
        routes = publishing.route_by_status(
            make_df(spark, [make_record(http_response=s) for s in statuses]), table
        )
        assert [
            spark.table(name).count() for name in routes.values()
        ] == expected_counts
    routes = publishing.route_by_status(make_df(spark, []), table)
    assert [spark.table(name).count() for name in routes.values()] == [0, 0, 0, 0]


def test_export_overwrites_previous_export_and_does_not_leak_salt(spark, tmp_path):
    # The salt is a dummy value used only in this test.
    salt = "pepper-and-salt"
    unrelated_file = write_text_file(tmp_path, ["not part of the export"])
    for num_rows in (3, 1):
        export_path = publishing.export_masked_logs(
            make_df(spark, [make_record()] * num_rows), str(tmp_path), salt
        )
    with pytest.raises(PySparkException, match="disk failed"):
        failing_df = make_df(spark, [make_record()]).withColumn(
            "num_bytes", F.raise_error("disk failed").cast("long")
        )
        publishing.export_masked_logs(failing_df, str(tmp_path), salt)
    assert spark.read.parquet(export_path).count() == 1
    assert not any(
        salt.encode() in path.read_bytes() for path in Path(export_path).iterdir()
    )
    assert Path(unrelated_file).exists()
    with pytest.raises(ValueError):
        publishing.export_masked_logs(make_df(spark, []), str(tmp_path), "")

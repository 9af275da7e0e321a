"""End-to-end CLI tests, from file ingestion to reporting."""

import os
import subprocess
import sys

import pytest

from hitledger import cli
from hitledger.jobs import files
from hitledger.sources.tables import read_table
from tests.support import (
    DAY,
    START,
    add_parquet_file,
    time_at,
    make_line,
    make_message,
    rows,
    write_text_file,
)


@pytest.mark.parametrize(
    "group", ["files", "upkeep", "repair", "publish", "stream", "report", "model"]
)
def test_command_group_help_lists_jobs(group, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([group, "--help"])
    assert exc_info.value.code == 0 and "JOB" in capsys.readouterr().out


def test_logs_are_merged_reported_on_and_expired(spark, tmp_path, table):
    cli.main(
        [
            "upkeep",
            "merge-new-logs",
            write_text_file(
                tmp_path, [make_line(0, "/a"), make_line(1, "/b"), make_line(DAY, "/b")]
            ),
            table,
        ]
    )
    cli.main(["report", "page-funnel", table, "/a", "/b", f"{table}_funnel"])
    assert rows(spark.table(f"{table}_funnel")) == [(START.date(), 1, 1)]
    cli.main(
        [
            "model",
            "hourly-forecast",
            table,
            "2025-02-11",
            f"{table}_forecast",
            "--hours",
            "1",
        ]
    )
    assert rows(spark.table(f"{table}_forecast"), "hour_start", "actual_views") == [
        (time_at(DAY), 1)
    ]
    cli.main(["upkeep", "expire-old-logs", table, f"{table}_summary", "2025-02-11"])
    assert rows(spark.table(f"{table}_summary"), "page_views") == [(2,)]


def test_quarantine_records_source_file_and_line_number(spark, tmp_path, table):
    path = write_text_file(tmp_path, [make_line(), make_line(num_bytes="12"), "junk"])
    cli.main(["repair", "quarantine-bad-lines", path, table, "--form", "lenient"])
    assert rows(spark.table(table)) == [(f"file:{path}", 3, "not_json_object", "junk")]


def test_stream_stops_after_processing_available_data(spark, tmp_path, table):
    add_parquet_file(
        tmp_path / "inbox", [make_message(1, 0), make_message(2, 60)], "log_messages"
    )
    cli.main(
        [
            "stream",
            "count-minutes",
            f"{tmp_path}/inbox",
            table,
            f"{tmp_path}/progress",
            "--delay",
            "0 seconds",
        ]
    )
    assert rows(read_table(spark, table)) == [(1, time_at(0))]

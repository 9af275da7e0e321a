import gzip

import pytest
from pyspark.errors import PySparkException

from hitledger import cli
from hitledger.jobs import files
from hitledger.schemas import SMALL_RESPONSE_FIELDS
from hitledger.sources.text import read_lines
from tests.support import (
    sort_rows,
    time_at,
    make_line,
    make_record,
    rows,
    write_text_file,
)

# Covers the 119/120 byte boundary, both minute boundaries, an empty minute, null coordinates and a duplicate.
RECORDS = [
    make_record(0),
    make_record(59.999999, num_bytes=119),
    make_record(60, user_id="u2", lat=None, lng=None, num_bytes=120),
    make_record(90.5, user_id="u2", num_bytes=500),
    make_record(190, user_id="u3", lat=None, lng=None, num_bytes=0),
    make_record(59.999999, num_bytes=119),
]
LINES = [make_line(**record) for record in RECORDS]
EXPECTED_USER_TRAFFIC = [
    ("u1", 3, 338, 119, 100),
    ("u2", 2, 620, 500, 120),
    ("u3", 1, 0, 0, 0),
]
# A synthetic truncated JSON line.
MALFORMED_LINE = '{"ip":"192.0'

TABLE_JOBS = {
    files.load_logs: [tuple(record.values()) for record in RECORDS],
    files.report_user_traffic: EXPECTED_USER_TRAFFIC,
    files.report_minute_traffic: [
        (3, "2025-02-10T00:00:00"),
        (2, "2025-02-10T00:01:00"),
        (1, "2025-02-10T00:03:00"),
    ],
    files.report_minute_traffic_in_sql: [
        (3, time_at(0)),
        (2, time_at(60)),
        (1, time_at(180)),
    ],
}


@pytest.mark.parametrize("job", TABLE_JOBS, ids=lambda job: job.__name__)
def test_job_overwrites_table_only_on_success(spark, tmp_path, table, job):
    expected = sort_rows(TABLE_JOBS[job])
    job(
        spark,
        write_text_file(tmp_path, [make_line(999, user_id="earlier")]),
        table,
        strict=True,
    )

    path = write_text_file(tmp_path, [*LINES, MALFORMED_LINE, ""])
    job(spark, path, table)
    assert rows(spark.table(table)) == expected
    assert rows(spark.table(f"{table}_rejects")) == sort_rows(
        [
            (f"file:{path}", MALFORMED_LINE, "not_json_object"),
            (f"file:{path}", "", "blank"),
        ]
    )

    malformed_path = write_text_file(tmp_path, [make_line(), MALFORMED_LINE])
    with pytest.raises(PySparkException, match=f"Rejected log line .*{malformed_path}"):
        job(spark, malformed_path, table, strict=True)
    assert rows(spark.table(table)) == expected

    job(spark, write_text_file(tmp_path, []), table)
    assert rows(spark.table(table)) == rows(spark.table(f"{table}_rejects")) == []


def test_loads_small_responses_and_archives_all_lines(spark, tmp_path, table):
    lines = [*LINES, MALFORMED_LINE, "", "  padded  ", make_line(num_bytes=None)]
    delivery_dir = files.archive_and_load_small_responses(
        spark, write_text_file(tmp_path, lines), str(tmp_path / "a"), table
    )
    assert rows(read_lines(spark, delivery_dir), "value") == sort_rows(
        (line,) for line in lines
    )
    assert tuple(spark.table(table).columns) == SMALL_RESPONSE_FIELDS
    assert rows(spark.table(table), "num_bytes") == sort_rows(
        [(100,), (119,), (0,), (119,)]
    )
    assert spark.table(f"{table}_rejects").count() == 4


def test_threshold_dropped_column_and_grouping_key_are_configurable(
    spark, tmp_path, table
):
    path = write_text_file(tmp_path, LINES)
    files.archive_and_load_small_responses(
        spark, path, str(tmp_path / "a"), table, below=100, drop="ip"
    )
    assert rows(spark.table(table)) == [tuple(RECORDS[4].values())[1:]]
    files.report_user_traffic(spark, path, table, key="ip")
    assert rows(spark.table(table)) == [("192.0.2.1", 6, 958, 500, 0)]


def test_archive_retains_current_and_previous_runs_when_load_fails(
    spark, tmp_path, table
):
    archive_dir = str(tmp_path / "archive")
    files.archive_logs(spark, write_text_file(tmp_path, ["first"]), archive_dir)
    with pytest.raises(PySparkException, match="Rejected log line"):
        files.archive_and_load_small_responses(
            spark,
            write_text_file(tmp_path, [MALFORMED_LINE]),
            archive_dir,
            table,
            strict=True,
        )
    assert rows(read_lines(spark, archive_dir), "value") == sort_rows(
        [("first",), (MALFORMED_LINE,)]
    )
    assert not spark.catalog.tableExists(table)


def test_archiving_named_delivery_is_idempotent(spark, tmp_path, table):
    path = write_text_file(tmp_path, [make_line(), MALFORMED_LINE])
    archive_dir = str(tmp_path / "archive")
    with pytest.raises(PySparkException, match="Rejected log line"):
        files.archive_and_load_small_responses(
            spark, path, archive_dir, table, delivery="web/1 06:00", strict=True
        )
    delivery_dir = files.archive_and_load_small_responses(
        spark, path, archive_dir, table, delivery="web/1 06:00"
    )
    assert (
        read_lines(spark, archive_dir).count()
        == read_lines(spark, delivery_dir).count()
        == 2
    )


def test_report_caches_only_aggregates_and_rejects(spark, tmp_path, table, monkeypatch):
    cached_row_counts = []
    original_cached = files.cached
    monkeypatch.setattr(
        files,
        "cached",
        lambda df: cached_row_counts.append(df.count()) or original_cached(df),
    )
    files.report_user_traffic(
        spark, write_text_file(tmp_path, LINES * 50 + [MALFORMED_LINE] * 2), table
    )
    assert cached_row_counts == [len(EXPECTED_USER_TRAFFIC) + 2]


def test_sql_job_writes_both_tables_or_neither(spark, tmp_path, table):
    parsed_table = f"{table}_parsed"
    files.report_user_traffic_in_sql(
        spark, write_text_file(tmp_path, LINES), table, parsed_table
    )
    with pytest.raises(PySparkException, match="Rejected log line"):
        files.report_user_traffic_in_sql(
            spark,
            write_text_file(tmp_path, [make_line(), MALFORMED_LINE]),
            table,
            parsed_table,
            strict=True,
        )
    overflow_path = write_text_file(
        tmp_path, [make_line(), make_line(num_bytes=2**63 - 1), ""]
    )
    with pytest.raises(PySparkException, match="ARITHMETIC_OVERFLOW"):
        files.report_user_traffic_in_sql(spark, overflow_path, table, parsed_table)
    assert rows(spark.table(f"{parsed_table}_rejects")) == []
    assert rows(spark.table(table)) == EXPECTED_USER_TRAFFIC
    assert spark.table(parsed_table).count() == len(LINES)


def test_rejects_unparseable_timestamp(spark, tmp_path, table):
    files.report_minute_traffic(
        spark,
        write_text_file(tmp_path, [make_line(timestamp="2025-02-10T00:00:59Z")]),
        table,
    )
    assert rows(spark.table(f"{table}_rejects"), "reason") == [("no_event_time",)]


def test_custom_sql_determines_output_schema(spark, tmp_path, table):
    path = write_text_file(tmp_path, LINES)
    files.report_sql(
        spark,
        path,
        table,
        "SELECT count(*) AS n FROM logs WHERE user_id RLIKE 'u[12]{1}';",
    )
    assert rows(spark.table(table)) == [(5,)]
    files.report_sql(
        spark,
        path,
        table,
        "WITH t AS (TABLE logs) SELECT max(event_time) AS last FROM t -- latest",
    )
    assert rows(spark.table(table), "last") == [(time_at(190),)]


def test_cli_reads_glob_of_plain_and_compressed_files(spark, tmp_path, table):
    write_text_file(tmp_path, LINES[:3])
    (tmp_path / "rest.json.gz").write_bytes(
        gzip.compress("\r\n".join(LINES[3:]).encode())
    )
    cli.main(
        [
            "files",
            "report-minute-traffic",
            f"{tmp_path}/*.json*",
            table,
            "--width",
            "2 minutes",
            "--strict",
        ]
    )
    assert rows(spark.table(table)) == sort_rows(
        [(5, "2025-02-10T00:00:00"), (1, "2025-02-10T00:02:00")]
    )

"""Text files, table versions and the shared folder."""

import gzip
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import unquote

import pytest

from hitledger.session import session_settings
from hitledger.sources import tables
from hitledger.sources.scratch import materialize, get_shared_folder
from hitledger.sources.text import read_numbered_lines
from hitledger.sources.versions import replace_table
from tests.support import sort_rows, rows, write_text_file


@pytest.fixture
def database(spark, table):
    spark.sql(f"CREATE DATABASE {table}")
    return table


def test_lines_are_numbered_across_splits_and_files(spark, tmp_path):
    lines = ["" if line_no % 7 == 0 else f"line {line_no}" for line_no in range(1, 301)]
    gzip_path = tmp_path / "packed.gz"
    gzip_path.write_bytes(gzip.compress("\n".join(lines).encode()))
    lines_by_path = {
        write_text_file(tmp_path, lines): lines,
        write_text_file(tmp_path, lines[:2]): lines[:2],
        str(gzip_path): lines,
    }
    small_split_conf = {
        "spark.sql.files.maxPartitionBytes": "500",
        "spark.sql.files.openCostInBytes": "1",
    }
    with session_settings(spark, small_split_conf):
        result = rows(
            read_numbered_lines(spark, str(tmp_path)),
            "file_name",
            "line_no",
            "value",
            "received_at",
        )
    assert [row[:3] for row in result] == sort_rows(
        (f"file:{path}", line_no, line)
        for path in lines_by_path
        for line_no, line in enumerate(lines_by_path[path], 1)
    )
    mtime_by_file = {
        name: received_at.timestamp() for name, _, _, received_at in result
    }
    assert mtime_by_file[f"file:{gzip_path}"] == pytest.approx(
        gzip_path.stat().st_mtime, abs=0.01
    )


def test_replace_table_preserves_renamed_previous_version(spark, table):
    replace_table(spark.range(1), table)
    spark.sql(f"ALTER TABLE {table} RENAME TO {table}_backup")
    for num_rows in (2, 3, 4):
        replace_table(spark.range(num_rows), table)
    assert (spark.table(table).count(), spark.table(f"{table}_backup").count()) == (
        4,
        1,
    )


def test_replace_table_handles_existing_table_in_another_format(spark, table):
    spark.range(5).write.saveAsTable(table, format="orc")
    replace_table(spark.table(table).filter("id < 2"), table)
    assert rows(spark.table(table)) == [(0,), (1,)]
    assert spark.table(f"{table}_replaced_1").count() == 5


def make_daily_df(spark, num_rows, value):
    return spark.range(num_rows).selectExpr(
        f"'{value}' AS value", "date_from_unix_date(int(nullif(id, 1))) AS day"
    )


def test_conflicting_write_fails_without_overwriting_first_commit(spark, table):
    first_writer = tables.open_for_update(spark, table)
    second_writer = tables.open_for_update(spark, table)
    tables.append_rows(spark.range(1), first_writer)
    with pytest.raises(OSError):
        tables.append_rows(spark.range(5), second_writer)
    assert rows(tables.read_table(spark, table)) == [(0,)]


def test_concurrent_jobs_preserve_unaffected_partitions_and_session_conf(spark, table):
    def run_job(table_name):
        replace_table(make_daily_df(spark, 5, "old"), table_name, "day")
        tables.replace_partitions(
            make_daily_df(spark, 1, "new"),
            tables.open_for_update(spark, table_name),
            "day",
        )
        return rows(spark.table(table_name).groupBy("value").count())

    original_conf = spark.conf.getAll
    with ThreadPoolExecutor() as pool:
        assert (
            list(pool.map(run_job, [table, f"{table}_other"]))
            == [[("new", 1), ("old", 4)]] * 2
        )
    assert spark.conf.getAll == original_conf


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    [file_uri] = materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert Path(spark.conf.get("spark.checkpoint.dir")).as_posix() in unquote(file_uri)


def test_cluster_session_does_not_fall_back_to_local_dir():
    # Stub a cluster session with no checkpoint directory configured.
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))

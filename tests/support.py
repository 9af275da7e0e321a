"""Builders for test input and helpers for comparing results. All records are synthetic."""

import json
import math
import uuid
from collections.abc import Iterable
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

START = datetime(2025, 2, 10, tzinfo=timezone.utc)
MINUTE, HOUR, DAY = 60, 3600, 86400

_TEXT = pa.string()
_WHOLE = pa.int64()
_REAL = pa.float64()
_INSTANT = pa.timestamp("us", "UTC")
SCHEMAS = {
    "access_logs": pa.schema(
        {
            "ip": _TEXT,
            "user_id": _TEXT,
            "lat": _REAL,
            "lng": _REAL,
            "timestamp": _TEXT,
            "http_request": _TEXT,
            "http_response": _WHOLE,
            "num_bytes": _WHOLE,
            "user_agent": _TEXT,
        }
    ),
    "log_lines": pa.schema(
        {"file_name": _TEXT, "line_no": _WHOLE, "received_at": _INSTANT, "value": _TEXT}
    ),
    "log_messages": pa.schema(
        {
            "message_id": _WHOLE,
            "publish_time": _INSTANT,
            "value": _TEXT,
            "attributes": pa.map_(_TEXT, _TEXT),
        }
    ),
    "user_labels": pa.schema(
        {"user_id": _TEXT, "is_bot": pa.bool_(), "reviewed_at": _INSTANT}
    ),
}


def time_at(seconds: float) -> datetime:
    """Return `START` offset by the given number of seconds."""
    return START + timedelta(seconds=seconds)


def make_record(offset: float = 0, path: str = "/", **overrides) -> dict:
    """Build a valid log record `offset` seconds after `START`, then apply any field overrides."""
    return {
        "ip": "192.0.2.1",
        "user_id": "u1",
        "lat": 35.5,
        "lng": 139.75,
        "timestamp": time_at(offset).strftime("%Y-%m-%dT%H:%M:%S.%fZ"),
        "http_request": f"GET {path} HTTP/1.1",
        "http_response": 200,
        "num_bytes": 100,
        "user_agent": "agent/1",
    } | overrides


def make_line(offset: float = 0, path: str = "/", **overrides) -> str:
    """Build a record with `make_record` and serialize it as a JSON line."""
    return json.dumps(
        make_record(offset, path, **overrides),
        separators=(",", ":"),
        ensure_ascii=False,
    )


def make_message(
    message_id: int,
    offset: float,
    published: float | None = None,
    stamp: float | None = None,
    **overrides,
) -> dict:
    """Build a message whose payload comes from `make_line`, unless `value` is given.

    `published` (the publish time) and `stamp` (the timestamp attribute) are in seconds
    after `START`. Both default to `offset`.
    """
    timestamp_ms = round(time_at(offset if stamp is None else stamp).timestamp() * 1000)
    return {
        "message_id": message_id,
        "publish_time": time_at(offset if published is None else published),
        "value": (
            overrides["value"]
            if "value" in overrides
            else make_line(offset, **overrides)
        ),
        "attributes": {"timestamp": str(timestamp_ms)},
    }


def make_df(
    spark: SparkSession, records: Iterable[dict], table_name: str = "access_logs"
) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), SCHEMAS[table_name])
    )


def add_parquet_file(folder: Path, records: Iterable[dict], table_name: str) -> None:
    """Write a Parquet file under a hidden name, then rename it so streams never read a partial file."""
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(records), SCHEMAS[table_name]), folder / "_unfinished"
    )
    (folder / "_unfinished").rename(folder / f"{uuid.uuid4().hex}.parquet")


def write_dataset(folder: Path, **tables: list[dict]) -> str:
    """Write each table as two Parquet files and return the dataset path. Omitted tables are empty."""
    for table_name in SCHEMAS:
        for file_index in range(2):
            add_parquet_file(
                folder / f"{table_name}.parquet",
                tables.get(table_name, [])[file_index::2],
                table_name,
            )
    return str(folder)


def write_text_file(folder: Path, lines: Iterable[str]) -> str:
    path = folder / f"{uuid.uuid4().hex}.json"
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def run_duckdb(data_dir: str | Path, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            path = Path(data_dir) / f"{table_name}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table_name)
        return connection.sql(sql).to_arrow_table()


def _sort_key(row: tuple) -> tuple:
    non_float_key = [
        (value is None, value) for value in row if not isinstance(value, float)
    ]
    return repr(non_float_key), [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def sort_rows(records: Iterable[tuple]) -> list[tuple]:
    """Sort tuples by content for order-independent comparison."""
    return sorted(records, key=_sort_key)


def rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect a result as tuples ordered by `sort_rows`, with timestamps in UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sort_rows(
        zip(*(table[name].to_pylist() for name in columns or table.column_names))
    )


def _normalize_table(table: pa.Table) -> tuple[list[tuple[str, str]], list[tuple]]:
    schema, columns = [], []
    for name, column in zip(table.column_names, table.columns):
        schema.append((name, str(column.type).partition("[")[0]))
        if pa.types.is_temporal(column.type):
            column = column.cast(
                pa.int64() if pa.types.is_timestamp(column.type) else pa.int32()
            )
        columns.append(column.to_pylist())
    return schema, sort_rows(zip(*columns))


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return (
            math.isclose(left, right, rel_tol=1e-9)
            or math.isnan(left)
            and math.isnan(right)
        )
    return left == right


def assert_same_table(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order."""
    actual_schema, actual_rows = _normalize_table(actual.toArrow())
    expected_schema, expected_rows = _normalize_table(expected)
    assert actual_schema == expected_schema
    assert len(actual_rows) == len(expected_rows), (
        len(actual_rows),
        len(expected_rows),
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"

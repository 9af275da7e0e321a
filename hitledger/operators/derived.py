"""Helpers that add expensive derived columns, such as event time and path, and evaluate each only once."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitledger.functions.requests import request_path
from hitledger.functions.times import iso_time, utc_date


def with_pushdown_barrier(rows: DataFrame, *column_names: str) -> DataFrame:
    """Block predicate pushdown on the named columns so filters do not recompute them. The columns move to the end.

    Spark pushes a filter below a projection by inlining the projected expression, which doubles
    the parsing cost. It cannot do that through a generator, so a single-row one acts as the barrier.
    """
    columns_sql = ", ".join(column_names)
    return rows.selectExpr(
        f"* EXCEPT ({columns_sql})", f"inline(array(struct({columns_sql})))"
    )


def with_columns_computed_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns like `withColumns`, but evaluate expensive expressions only once. See `with_pushdown_barrier`."""
    return with_pushdown_barrier(rows.withColumns(columns), *columns)


def with_event_time(logs: DataFrame) -> DataFrame:
    """Add `event_time`, which is null where `timestamp` is not an ISO instant."""
    return with_columns_computed_once(logs, event_time=iso_time(F.col("timestamp")))


def with_event_date(logs: DataFrame) -> DataFrame:
    """Add `event_date`, the UTC date of the event time, which is used to partition log tables."""
    return with_columns_computed_once(
        logs, event_date=utc_date(iso_time(F.col("timestamp")))
    )


def filter_valid_event_time(logs: DataFrame) -> DataFrame:
    """Add `event_time` and drop the records where it is null."""
    return with_event_time(logs).filter("event_time IS NOT NULL")


def with_path(logs: DataFrame) -> DataFrame:
    """Add `path`, which is null where `http_request` is malformed."""
    return with_columns_computed_once(logs, path=request_path(F.col("http_request")))


def get_user_requests(logs: DataFrame) -> DataFrame:
    """Return the records with a non-null `user_id` and `event_time`."""
    return filter_valid_event_time(logs.filter("user_id IS NOT NULL"))


def filter_by_paths(logs: DataFrame, paths: Sequence[str]) -> DataFrame:
    """Add `path` and keep the records matching `paths`. A cheaper substring prefilter is pushed down to the scan."""
    prefilter = reduce(
        operator.or_, (F.col("http_request").contains(f" {path}") for path in paths)
    )
    return with_path(logs.filter(prefilter)).filter(F.col("path").isin(*paths))


def page_views(logs: DataFrame, only: Sequence[str] | None = None) -> DataFrame:
    """Return `user_id`, `event_time` and `path` where all are non-null, optionally limited to the paths in `only`."""
    requests = (
        filter_by_paths(logs, only)
        if only
        else with_path(logs).filter("path IS NOT NULL")
    )
    return get_user_requests(requests).select("user_id", "event_time", "path")

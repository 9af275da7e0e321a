"""Approximate reports. Each needs one scan and shuffles only sketches of bounded size."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitledger.functions.times import (
    DAY_MS,
    HOUR_MS,
    period_start,
    utc_date,
    week_start,
)
from hitledger.operators.derived import (
    filter_valid_event_time,
    get_user_requests,
    with_path,
)

_SKETCH_BUCKETS = 256


def hourly_user_sketches(logs: DataFrame, precision: int = 14) -> DataFrame:
    """Count page views by identified users and build a HyperLogLog `sketch` of their IDs per UTC hour.

    A sketch has 2^`precision` registers; the default uses at most 16 KB with about 0.8% relative error.
    """
    # Hash the IDs first because the sketch ignores empty strings, and "" is a valid user ID.
    sketch = F.hll_sketch_agg(F.xxhash64("user_id"), precision)
    return (
        get_user_requests(logs)
        .groupBy(period_start("event_time", HOUR_MS).alias("hour_start"))
        .agg(F.count("*").alias("page_views"), sketch.alias("sketch"))
    )


def distinct_users_from_sketches(sketches: DataFrame) -> DataFrame:
    """Roll up `hourly_user_sketches` output into page views and estimated distinct users per hour, day and week."""
    period_starts = {
        "hour": F.col("hour_start"),
        "day": period_start("hour_start", DAY_MS),
        "week": week_start("hour_start"),
    }
    periods = [
        F.struct(
            F.lit(grain).alias("grain"), period_starts[grain].alias("period_start")
        )
        for grain in period_starts
    ]
    return (
        sketches.select("page_views", "sketch", F.inline(F.array(*periods)))
        .groupBy("grain", "period_start")
        .agg(
            F.sum("page_views").alias("page_views"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch", True)).alias(
                "approx_users"
            ),
        )
    )


def size_quantiles(logs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate p50, p90 and p99 response sizes per UTC day, with relative rank error at most 1 / `accuracy`."""
    return (
        filter_valid_event_time(logs.filter("num_bytes IS NOT NULL"))
        .groupBy(utc_date("event_time").alias("event_date"))
        .agg(
            F.count("*").alias("responses"),
            F.percentile_approx("num_bytes", [0.5, 0.9, 0.99], accuracy).alias("sizes"),
        )
        .selectExpr(
            "event_date",
            "responses",
            "sizes[0] AS p50_bytes",
            "sizes[1] AS p90_bytes",
            "sizes[2] AS p99_bytes",
        )
    )


def heavy_hitters(logs: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find IPs, users and paths with at least `min_share` of requests, using a frequent-items sketch.

    The count error, as a share of requests, is below `min_share` / 20. Every item at or above
    `min_share` is reported, and none below 85% of it. Per-task sketches are merged in buckets first,
    so that no single task has to merge a sketch from every input partition.
    """
    threshold = 0.9 * min_share
    top_k = math.ceil(1 / threshold)
    max_items_tracked = math.ceil(80 / min_share)
    return (
        with_path(logs)
        .selectExpr(
            "stack(3, 'ip', ip, 'user_id', user_id, 'path', path) AS (dimension, item)"
        )
        .filter("item IS NOT NULL")
        .groupBy("dimension", (F.spark_partition_id() % _SKETCH_BUCKETS).alias("lot"))
        .agg(
            F.expr("count(*) AS total"),
            F.expr(f"approx_top_k_accumulate(item, {max_items_tracked}) AS sketch"),
        )
        .groupBy("dimension")
        .agg(
            F.expr("sum(total) AS total"),
            F.expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
        )
        .withColumn("top", F.expr(f"approx_top_k_estimate(sketch, {top_k})"))
        .selectExpr("dimension", "total", "inline(top) AS (item, approx_requests)")
        .filter(F.col("approx_requests") >= F.col("total") * threshold)
        .drop("total")
    )

"""Skew detection for deciding whether to pre-aggregate records with the same timestamp before sorting."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitledger.session import get_shuffle_partitions

# Unaggregated rows have no count columns, so a task can sort slightly more of them in the same memory.
_MAX_RECORDS_PER_INSTANT = 1.2


def _hash_key_and_time(key: str, time_format: str) -> Column:
    return F.xxhash64(key, F.substring("timestamp", 1, len(time_format)))


def has_timestamp_skew(logs: DataFrame, key: str) -> bool:
    """Return whether pre-aggregating by key and millisecond would significantly shrink the largest partition.

    Pre-aggregation costs an extra shuffle, which only pays off after a burst of duplicates or with a
    stuck or low-resolution clock. One scan of two columns estimates the record count and distinct
    (key, timestamp) count in each partition of a shuffle by key and hour. Timestamps are compared as
    strings, which is accurate enough to choose a plan.
    """
    partition_id = F.pmod(
        _hash_key_and_time(key, "yyyy-MM-ddTHH"),
        F.lit(get_shuffle_partitions(logs.sparkSession)),
    )
    key_time_hash = _hash_key_and_time(key, "yyyy-MM-ddTHH:mm:ss.SSS")
    partition_stats = (
        logs.filter(
            F.col(key).isNotNull()
            & (F.substring("timestamp", len("yyyy-MM-ddT"), 1) == "T")
        )
        .groupBy(partition_id)
        .agg(
            F.count("*").alias("records"),
            F.approx_count_distinct(key_time_hash).alias("instants"),
        )
    )
    return bool(
        partition_stats.select(
            F.max("records") > _MAX_RECORDS_PER_INSTANT * F.max("instants")
        ).first()[0]
    )

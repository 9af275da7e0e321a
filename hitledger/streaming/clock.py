"""Event-time and watermark helpers for stateful queries.

Spark's watermark starts at the Unix epoch, so records from a clock that was reset to just before
1970 would be dropped as late, even in the first batch. Timestamps are therefore shifted forward
before a stateful query and restored afterwards.
"""

from pyspark.sql import Column, DataFrame

from hitledger.functions.times import DAY_MS, add_milliseconds

# Large enough to shift year 0 past the epoch, and a multiple of 1 to 16 days so that windows stay aligned.
_EVENT_TIME_OFFSET_MS = 720_720 * DAY_MS


def with_shifted_watermark(logs: DataFrame, delay: str) -> DataFrame:
    """Shift `event_time` forward and watermark it. Apply `restore_event_time` to the resulting timestamps."""
    return logs.withColumn(
        "event_time", add_milliseconds("event_time", _EVENT_TIME_OFFSET_MS)
    ).withWatermark("event_time", delay)


def with_shifted_watermark_by(
    logs: DataFrame, watermark_column: str, delay: str
) -> DataFrame:
    """Like `with_shifted_watermark`, but `watermark_column` determines when `event_time` windows close.

    Spark computes the watermark from the column passed to `withWatermark`, but closes windows on the
    column that carries the watermark metadata. Moving that metadata separates the two roles.
    """
    shifted_df = logs.withColumns(
        {
            name: add_milliseconds(name, _EVENT_TIME_OFFSET_MS)
            for name in ("event_time", watermark_column)
        }
    )
    watermarked_df = shifted_df.withWatermark(watermark_column, delay)
    return watermarked_df.withMetadata(
        "event_time", watermarked_df.schema[watermark_column].metadata
    ).drop(watermark_column)


def restore_event_time(shifted_time: Column | str) -> Column:
    """Remove the offset from a timestamp derived from a shifted `event_time`."""
    return add_milliseconds(shifted_time, -_EVENT_TIME_OFFSET_MS)

"""Log delivery checks: duplicate files, late messages and file-to-stream reconciliation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hitledger.functions.times import (
    DAY_MS,
    HOUR_MS,
    MINUTE_MS,
    SECOND_MS,
    attribute_time,
    period_number,
    period_start,
    utc_date,
)
from hitledger.operators.validation import (
    get_accepted_records,
    validate_lines_with_event_time,
)
from hitledger.operators.windows import (
    with_running_max,
    with_running_sums,
    with_group_aggregates,
)
from hitledger.schemas import LOG_FIELDS
from hitledger.sources.scratch import materialize

CANDIDATE_DELAY_SECONDS = (0, 10, 60, 600, 3600, 86400)

_LINES_PER_CHUNK = 1 << 18
_PUBLISH_MICROS_PER_CHUNK = 10_000_000


def _find_duplicate_candidates(lines: DataFrame) -> DataFrame:
    """Return files whose line count and order-independent checksum match those of another file."""
    file_stats = materialize(
        lines.groupBy("file_name").agg(
            F.expr("min(received_at) AS arrival"),
            F.expr("count(*) AS line_count"),
            F.expr("bit_xor(xxhash64(value)) AS checksum"),
        )
    )
    with_match_counts = with_group_aggregates(
        file_stats,
        keys=["line_count", "checksum"],
        salt_from=["file_name"],
        files=(F.sum, F.lit(1)),
    )
    return with_match_counts.filter("files > 1").select(
        "file_name", "arrival", "line_count"
    )


def _compute_file_fingerprints(lines: DataFrame) -> DataFrame:
    """Compute a 192-bit `fingerprint` per file from the content and relative order of its lines."""
    digests = lines.selectExpr(
        "file_name", "line_no", "unhex(sha2(value, 256)) AS digest", "1 AS lines"
    )
    numbered = with_running_sums(
        digests,
        ["lines"],
        keys=["file_name"],
        position="line_no",
        chunk_width=_LINES_PER_CHUNK,
    )
    hash_exprs = ", ".join(
        f"bit_xor(xxhash64({seed}, lines_so_far, digest))" for seed in range(3)
    )
    return numbered.groupBy("file_name").agg(
        F.expr(f"array({hash_exprs}) AS fingerprint")
    )


def resent_files(lines: DataFrame) -> DataFrame:
    """Return duplicate files (same lines in the same order), each with the earliest-arriving original.

    A first pass rules out most files without shuffling lines; only the remaining candidates are sorted.
    """
    candidates = materialize(_find_duplicate_candidates(lines))
    fingerprints = materialize(
        _compute_file_fingerprints(lines.join(candidates, "file_name", "semi")).join(
            candidates, "file_name"
        )
    )
    earliest = (F.min, F.struct("arrival", "file_name"))
    return (
        with_group_aggregates(
            fingerprints,
            keys=["line_count", "fingerprint"],
            salt_from=["file_name"],
            first=earliest,
        )
        .selectExpr("file_name", "first.file_name AS original_file", "line_count")
        .filter("file_name != original_file")
    )


def find_republished_messages(messages: DataFrame) -> DataFrame:
    """Return messages whose payload, parsable or not, was already published under another ID, with the original ID.

    Deduplicating by message ID does not catch these, so they are double-counted.
    """
    payloads = materialize(
        messages.selectExpr(
            "message_id", "publish_time", "unhex(sha2(value, 256)) AS digest"
        )
    )
    earliest = (F.min, F.struct("publish_time", "message_id"))
    return (
        with_group_aggregates(
            payloads.distinct(),
            keys=["digest"],
            salt_from=["message_id"],
            first=earliest,
        )
        .filter("message_id != first.message_id")
        .selectExpr(
            "message_id",
            "first.message_id AS original_id",
            "(unix_micros(publish_time) - unix_micros(first.publish_time)) / 1e6 AS seconds_later",
        )
    )


def day_completeness(lines: DataFrame) -> DataFrame:
    """Compute the cumulative share of each UTC day's lines received, by whole hours after the day ended.

    This shows how long to wait before a day's reports are final, or how far back a backfill must reach.
    """
    day_end = (period_number("event_time", DAY_MS) + 1) * DAY_MS
    hours_after = F.greatest(
        F.ceil((F.unix_millis("received_at") - day_end) / HOUR_MS), F.lit(0)
    )
    day_window = Window.partitionBy("event_date")
    return (
        get_accepted_records(validate_lines_with_event_time(lines))
        .groupBy(
            utc_date("event_time").alias("event_date"), hours_after.alias("hours_after")
        )
        .agg(F.count("*").alias("lines"))
        .withColumn(
            "arrived_share",
            F.sum("lines").over(day_window.orderBy("hours_after"))
            / F.sum("lines").over(day_window),
        )
    )


def sender_clock_skew(messages: DataFrame, outlier_minutes: int = 60) -> DataFrame:
    """Summarize clock skew (`timestamp` attribute minus payload time) per server and UTC publish date.

    A stream that closes one-minute windows using the attribute drops messages when a server's clock
    runs ahead. Skews beyond `outlier_minutes` in either direction, e.g. after a clock reset, are counted
    but excluded from the percentiles. Percentiles are exact and come from a histogram whose size is
    bounded by that threshold.
    """
    records = get_accepted_records(validate_lines_with_event_time(messages)).withColumn(
        "stamp", attribute_time(F.col("attributes"))
    )
    minute_mismatch = period_number("stamp", MINUTE_MS) != period_number(
        "event_time", MINUTE_MS
    )
    skew = F.unix_millis("stamp") - F.unix_millis("event_time")
    is_outlier = F.abs(skew) > outlier_minutes * MINUTE_MS
    count_conditions = {
        "deliveries": F.lit(True),
        "unstamped": skew.isNull(),
        "outliers": is_outlier,
        "in_other_minute": minute_mismatch,
    }
    histogram = records.groupBy(
        F.col("attributes")["server"].alias("server"),
        utc_date("publish_time").alias("publish_date"),
        F.when(~is_outlier, skew).alias("skew"),
    ).agg(
        *(
            F.count_if(condition).alias(name)
            for name, condition in count_conditions.items()
        )
    )

    sender_window = Window.partitionBy("server", "publish_date")
    sample_count = F.sum(F.when(F.col("skew").isNotNull(), F.col("deliveries")))
    percentiles = [
        F.expr(
            f"min(skew) FILTER (WHERE so_far * 100 >= overall * {percent}) AS {name}_skew_ms"
        )
        for name, percent in (("p05", 5), ("median", 50), ("p95", 95))
    ]
    return (
        histogram.withColumns(
            {
                "so_far": sample_count.over(sender_window.orderBy("skew")),
                "overall": sample_count.over(sender_window),
            }
        )
        .groupBy("server", "publish_date")
        .agg(*(F.sum(name).alias(name) for name in count_conditions), *percentiles)
    )


def message_lateness(
    messages: DataFrame, delays: Sequence[int] = CANDIDATE_DELAY_SECONDS
) -> DataFrame:
    """For each watermark delay in seconds, count messages that would arrive after their one-minute window closed.

    A message's watermark is the maximum event time of messages published strictly before it, minus the delay.
    """
    valid_messages = (
        get_accepted_records(validate_lines_with_event_time(messages))
        .select("message_id", "publish_time", "event_time")
        .distinct()
    )
    minute_end = (period_number("event_time", MINUTE_MS) + 1) * MINUTE_MS
    arrivals = valid_messages.groupBy(
        F.unix_micros("publish_time").alias("published"), minute_end.alias("minute_end")
    ).agg(
        F.expr("count(*) AS messages"), F.expr("max(unix_millis(event_time)) AS clock")
    )
    with_max_event_time = with_running_max(
        materialize(arrivals),
        "clock",
        keys=[],
        position="published",
        chunk_width=_PUBLISH_MICROS_PER_CHUNK,
        strictly_before=True,
    )
    late_counts = [
        F.expr(
            f"sum(messages) FILTER (WHERE minute_end <= clock_so_far - {delay * SECOND_MS}) AS late_{delay}"
        )
        for delay in delays
    ]
    delay_structs = [
        f"""struct({delay} AS delay_seconds, zeroifnull(sum(messages)) AS messages,
                   zeroifnull(sum(late_{delay})) AS late_messages, count(late_{delay}) AS minutes_affected)"""
        for delay in delays
    ]
    return (
        with_max_event_time.groupBy("minute_end")
        .agg(F.sum("messages").alias("messages"), *late_counts)
        .selectExpr(f"array({', '.join(delay_structs)}) AS delays")
        .selectExpr("inline(delays)")
    )


def reconcile_files_and_stream(lines: DataFrame, messages: DataFrame) -> DataFrame:
    """Compare file and stream record counts per UTC minute, including unmatched records on each side."""
    combined = lines.selectExpr("value", "true AS from_file").union(
        messages.selectExpr("value", "false")
    )
    return (
        get_accepted_records(validate_lines_with_event_time(combined))
        .groupBy(period_start("event_time", MINUTE_MS).alias("minute"), *LOG_FIELDS)
        .agg(
            F.expr("count_if(from_file) AS filed"),
            F.expr("count_if(NOT from_file) AS streamed"),
        )
        .groupBy("minute")
        .agg(
            F.expr("sum(filed) AS file_views"),
            F.expr("sum(streamed) AS stream_views"),
            F.expr("sum(greatest(filed - streamed, 0)) AS only_in_files"),
            F.expr("sum(greatest(streamed - filed, 0)) AS only_in_stream"),
        )
    )

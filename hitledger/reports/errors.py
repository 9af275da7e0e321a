"""Server error reports: incident detection and recovery of failed requests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitledger.functions.requests import is_server_error
from hitledger.functions.times import HOUR_MS, MINUTE_MS, MINUTES_PER_DAY, period_number
from hitledger.operators.derived import filter_valid_event_time
from hitledger.operators.windows import with_running_max
from hitledger.sources.scratch import materialize


def _assign_incidents(failing_minutes: DataFrame, max_gap_minutes: int) -> DataFrame:
    """Map every `minute_no` in an incident, including gaps, to that incident's `first_minute`."""
    window_args = {"keys": [], "position": "minute_no", "chunk_width": MINUTES_PER_DAY}
    incident_start = F.expr(
        f"IF(minute_no - minute_no_so_far - 1 <= {max_gap_minutes}, NULL, minute_no)"
    )
    with_starts = with_running_max(
        failing_minutes, "minute_no", strictly_before=True, **window_args
    ).withColumn("opening", incident_start)
    return with_running_max(with_starts, "opening", **window_args).selectExpr(
        "explode(sequence(coalesce(opening, minute_no_so_far + 1), minute_no)) AS minute_no",
        "opening_so_far AS first_minute",
    )


def error_incidents(
    logs: DataFrame,
    min_rate: float = 0.2,
    max_gap_minutes: int = 5,
    min_errors: int = 3,
) -> DataFrame:
    """Group failing minutes into incidents and count their requests, server errors and affected users.

    A minute is failing if its server error rate is at least `min_rate`. An incident ends when followed
    by more than `max_gap_minutes` consecutive non-failing minutes, and is reported if it has at least
    `min_errors` errors. Its totals cover every minute from start to end, including gaps.
    """
    is_error = is_server_error(F.col("http_response"))
    counts = materialize(
        filter_valid_event_time(logs)
        .withColumns(
            {
                "minute_no": period_number("event_time", MINUTE_MS),
                "victim": F.when(is_error, F.col("user_id")),
            }
        )
        .groupBy("minute_no", "victim")
        .agg(
            F.count("*").alias("requests"), F.count_if(is_error).alias("server_errors")
        )
    )
    error_rates = counts.groupBy("minute_no").agg(
        F.expr("sum(server_errors) / sum(requests) AS rate")
    )
    failing_minutes = materialize(
        error_rates.filter(F.col("rate") >= min_rate).select("minute_no")
    )
    return (
        counts.join(_assign_incidents(failing_minutes, max_gap_minutes), "minute_no")
        .groupBy(F.expr("timestamp_seconds(first_minute * 60) AS incident_start"))
        .agg(
            F.expr("timestamp_seconds((max(minute_no) + 1) * 60) AS incident_end"),
            F.expr("sum(requests) AS requests"),
            F.expr("sum(server_errors) AS server_errors"),
            F.expr("count(DISTINCT victim) AS users_affected"),
        )
        .filter(F.col("server_errors") >= min_errors)
    )


def error_recoveries(requests: DataFrame, minutes: int = 5) -> DataFrame:
    """Return each distinct server error with `recovered_at`, the user's next success for the same request.

    `requests` must have `message_id` and `event_time` columns. The success must occur strictly
    after the error and at most `minutes` later; otherwise `recovered_at` is null.
    """
    keys = ["user_id", "http_request"]
    status = F.col("http_response")
    is_success = status.between(200, 399)
    # Negate the timestamps so that a running maximum finds the next success.
    reversed_requests = requests.withColumn("back", -F.unix_millis("event_time"))
    outcomes = (
        reversed_requests.filter(is_success | is_server_error(status))
        .groupBy(*keys, "back")
        .agg(
            F.max(F.when(is_success, F.col("back"))).alias("success"),
            F.max(is_server_error(status)).alias("failed"),
        )
    )
    recoveries = (
        with_running_max(
            outcomes,
            "success",
            keys=keys,
            position="back",
            chunk_width=HOUR_MS,
            strictly_before=True,
            wanted="failed",
        )
        .filter(f"back - success_so_far <= {minutes * MINUTE_MS}")
        .selectExpr(*keys, "back", "timestamp_millis(-success_so_far) AS recovered_at")
    )
    errors = (
        reversed_requests.filter(is_server_error(status))
        .select("message_id", *keys, "back")
        .distinct()
    )
    return errors.join(recoveries, [*keys, "back"], "left").selectExpr(
        "message_id", *keys, "timestamp_millis(-back) AS error_time", "recovered_at"
    )

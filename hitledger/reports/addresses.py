"""IP address history per user."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitledger.operators.windows import with_previous_row
from hitledger.sources.scratch import materialize


def get_ip_observations(timestamped_logs: DataFrame) -> DataFrame:
    """Return one `ip` per `user_id` and `event_time`, taking the minimum if there are several."""
    valid_logs = timestamped_logs.filter("user_id IS NOT NULL AND ip IS NOT NULL")
    return valid_logs.groupBy("user_id", "event_time").agg(F.min("ip").alias("ip"))


def address_periods(observations: DataFrame) -> DataFrame:
    """Collapse each user's consecutive observations of the same IP into validity intervals.

    `observations` comes from `get_ip_observations`. Each interval ends when the next one starts;
    the latest has a null `valid_to`.
    """
    changes = with_previous_row(
        observations, keys=["user_id"], order=["event_time", "ip"]
    ).filter("NOT ip <=> previous.ip")
    period_starts = materialize(
        changes.selectExpr("user_id", "ip", "event_time AS valid_from")
    )
    # Emulate lead() by reversing the time order, so the previous row is the next interval.
    reversed_starts = period_starts.withColumn(
        "back", F.expr("timestamp_millis(-unix_millis(valid_from))")
    )
    return with_previous_row(
        reversed_starts, keys=["user_id"], order=["back", "valid_from"]
    ).selectExpr("user_id", "ip", "valid_from", "previous.valid_from AS valid_to")

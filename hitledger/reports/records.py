"""Record-level log transformations: filtering, deduplication, sampling, masking and imputation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitledger.functions.places import (
    ipv4_network,
    has_valid_coordinates,
    floor_degrees,
)
from hitledger.functions.requests import request_path
from hitledger.functions.times import HOUR_MS
from hitledger.operators.derived import with_event_time
from hitledger.operators.ties import has_timestamp_skew
from hitledger.operators.windows import (
    group_by_chunks,
    replicate_rows,
    with_running_max,
)
from hitledger.schemas import LOG_FIELDS, SMALL_RESPONSE_BYTES, SMALL_RESPONSE_FIELDS

_SAMPLE_BUCKETS = 1 << 32


def small_responses(logs: DataFrame, below: int = SMALL_RESPONSE_BYTES) -> DataFrame:
    """Return the records with a response size under `below` bytes, without the user agent."""
    return logs.filter(F.col("num_bytes") < below).select(*SMALL_RESPONSE_FIELDS)


def deduplicate_records(logs: DataFrame) -> DataFrame:
    """Deduplicate records, adding each record's occurrence count as `copies`."""
    return logs.groupBy(*LOG_FIELDS).agg(F.count("*").alias("copies"))


def sample_users(logs: DataFrame, fraction: float = 0.1, seed: int = 0) -> DataFrame:
    """Return all records for a deterministic sample of users, based on a hash of the user ID and seed."""
    bucket = F.pmod(F.xxhash64(F.lit(seed), "user_id"), F.lit(_SAMPLE_BUCKETS))
    return logs.filter(
        F.col("user_id").isNotNull() & (bucket < fraction * _SAMPLE_BUCKETS)
    )


def mask_records(logs: DataFrame, salt: str) -> DataFrame:
    """Pseudonymize user IDs, generalize IPs and coordinates, and drop the user agent and query string."""
    has_location = has_valid_coordinates(F.col("lat"), F.col("lng"))
    return logs.select(
        F.sha2(F.concat(F.lit(salt), "user_id"), 256).alias("user_token"),
        ipv4_network(F.col("ip")).alias("network"),
        F.when(has_location, floor_degrees(F.col("lat"))).alias("lat_degree"),
        F.when(has_location, floor_degrees(F.col("lng"))).alias("lng_degree"),
        "timestamp",
        request_path(F.col("http_request")).alias("path"),
        "http_response",
        "num_bytes",
    )


def fill_missing_coordinates(logs: DataFrame, max_age_hours: int = 24) -> DataFrame:
    """Forward-fill missing or invalid coordinates from the IP's latest location within `max_age_hours`.

    `origin` marks coordinates as original (`own`), imputed (`filled`) or missing (`none`). Records to
    fill are pre-aggregated and sorted with the known locations, which avoids join fan-out on duplicates.
    """
    records = with_event_time(logs).withColumns(
        {
            "located": has_valid_coordinates(F.col("lat"), F.col("lng")),
            "ms": F.unix_millis("event_time"),
        }
    )
    can_match = F.expr("ip IS NOT NULL AND ms IS NOT NULL")
    needs_fill = can_match & ~F.col("located")
    passthrough_columns = ["ip", "user_id", "timestamp"]
    window_args = {"keys": ["ip"], "position": "ms", "chunk_width": HOUR_MS}
    matchable = records.filter(can_match).selectExpr(
        "ip",
        "ms",
        "lat",
        "lng",
        "IF(located, NULL, struct(user_id, timestamp)) AS taker",
    )
    if has_timestamp_skew(logs, "ip"):
        grouped = matchable.groupBy("ip", "ms", "taker")
    else:
        grouped = group_by_chunks(matchable, "taker", **window_args)
    aggregated = grouped.agg(
        F.expr("max(IF(taker IS NULL, struct(ms, lat, lng), NULL)) AS fix"),
        F.expr("count(taker) AS copies"),
    )
    rows_to_fill = with_running_max(
        aggregated, "fix", wanted="copies > 0", **window_args
    )
    filled = (
        replicate_rows(rows_to_fill, "copies")
        .withColumn(
            "donor",
            F.expr(
                f"IF(ms - fix_so_far.ms <= {max_age_hours * HOUR_MS}, fix_so_far, NULL)"
            ),
        )
        .selectExpr(
            "ip",
            "taker.*",
            "donor.lat",
            "donor.lng",
            "IF(donor IS NULL, 'none', 'filled') AS origin",
        )
    )
    passthrough_rows = records.filter(~needs_fill).selectExpr(
        *passthrough_columns,
        "IF(located, lat, NULL) AS lat",
        "IF(located, lng, NULL) AS lng",
        "IF(located, 'own', 'none') AS origin",
    )
    return passthrough_rows.unionByName(filled)

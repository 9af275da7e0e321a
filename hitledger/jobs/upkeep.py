"""Maintenance jobs that update persistent tables as deliveries arrive and old partitions expire.

All jobs except `append_logs` are idempotent: rerunning one, after a failure or by mistake, does not double count.
`lines` is a DataFrame with the raw text in `value`, such as the result of `read_lines`.

Expiry, erasure and compaction supersede data files. They delete the files written by the current process,
and return the directories of the remaining ones for the caller to clean up.
"""

import math
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitledger.functions.line_forms import EXACT, OPEN
from hitledger.functions.times import utc_date
from hitledger.operators.derived import filter_valid_event_time, with_event_date
from hitledger.operators.totals import build_merge_query, traffic_aggregates
from hitledger.operators.validation import (
    get_accepted_records,
    validate_lines,
    validate_lines_with_event_time,
    prune_columns,
    get_rejected_lines,
)
from hitledger.operators.windows import repartition_for_explode
from hitledger.reports.addresses import address_periods, get_ip_observations
from hitledger.reports.traffic import pageviews_per_minute, user_traffic
from hitledger.schemas import LOG_FIELDS
from hitledger.sources import tables
from hitledger.sources.catalog import Receipt, Table
from hitledger.sources.merges import (
    merge_counts,
    append_partial_aggregates,
    insert_new_records,
)
from hitledger.sources.scratch import cached, materialize
from hitledger.sources.storage import generate_unique_id
from hitledger.sources.versions import publish, replace_table, stage

_MAX_BROADCAST_BYTES = 32 << 20
_BYTES_PER_LISTED_USER = 48
_ERASURE_SALT_BUCKETS = 64


def _get_date_partitioned_table(spark: SparkSession, name: str) -> Table:
    table = tables.open_for_update(spark, name)
    if not table.state or table.state.partition_column != "event_date":
        raise ValueError(
            f"{name} is not a table laid out by event_date, as a load with by_day makes it."
        )
    return table


def append_logs(logs: DataFrame, table: str) -> None:
    """Append typed records to a log table partitioned by `event_date`, as expiry and compaction require."""
    target = tables.open_for_update(logs.sparkSession, table)
    tables.append_rows(with_event_date(logs.select(*LOG_FIELDS)), target, "event_date")


def merge_new_logs(lines: DataFrame, table: str) -> None:
    """Parse lines in the `OPEN` format and insert the records that are not already in the log table.

    If the table is partitioned by date, as it is when this job creates it, only the matching partitions are read.
    """
    target = tables.open_for_update(lines.sparkSession, table)
    fields = (
        [*LOG_FIELDS]
        if target.state and not target.state.partition_column
        else [*LOG_FIELDS, "event_date"]
    )
    with cached(
        prune_columns(with_event_date(validate_lines(lines, OPEN)), fields)
    ) as validated:
        insert_new_records(
            *tables.align_rejects_schema(get_rejected_lines(validated), table)
        )
        insert_new_records(
            get_accepted_records(validated).select(fields), target, "event_date"
        )


def add_user_traffic(logs: DataFrame, table: str, delivery: str) -> None:
    """Aggregate typed records into the per-user table, unless the named delivery was already applied."""
    target = tables.open_for_update(logs.sparkSession, table)
    append_partial_aggregates(
        user_traffic(logs), target, build_merge_query("user_id"), Receipt(delivery)
    )


def upsert_user_traffic(lines: DataFrame, table: str, delivery: str) -> None:
    """Upsert a named delivery of `EXACT`-format lines into the per-user table, without reading earlier logs."""
    add_user_traffic(
        get_accepted_records(validate_lines(lines, EXACT)), table, delivery
    )


def build_minute_traffic(logs: DataFrame, table: str) -> None:
    """Rebuild the per-minute table, partitioned by date. `earlier_pageviews` preserves this count across backfills."""
    counts = pageviews_per_minute(filter_valid_event_time(logs)).selectExpr(
        "minute", "pageviews", "pageviews AS earlier_pageviews"
    )
    replace_table(
        counts.withColumn("event_date", utc_date("minute")), table, "event_date"
    )


def backfill_minute_traffic(lines: DataFrame, table: str, delivery: str) -> None:
    """Merge a named delivery of lenient-format lines into the per-minute table, rewriting only affected partitions."""
    counts = pageviews_per_minute(
        get_accepted_records(validate_lines_with_event_time(lines))
    ).select(
        "minute",
        "pageviews",
        F.expr("0L AS earlier_pageviews"),
        utc_date("minute").alias("event_date"),
    )
    merge_counts(
        counts,
        tables.open_for_update(lines.sparkSession, table),
        "minute",
        "event_date",
        Receipt(delivery),
    )


def _observations_with_date(timestamped_logs: DataFrame) -> DataFrame:
    return get_ip_observations(timestamped_logs).withColumn(
        "event_date", utc_date("event_time")
    )


def build_address_history(logs: DataFrame, table: str) -> None:
    """Build the IP address history: the periods during which each user had the same address.

    A late-arriving record may split a period, so the underlying observations are stored in `<table>_sightings`.
    """
    spark = logs.sparkSession
    observations = _observations_with_date(filter_valid_event_time(logs)).hint(
        "rebalance", "event_date"
    )
    staged_observations = stage(
        observations, Table(spark, f"{table}_sightings"), "event_date"
    )
    publish(
        staged_observations,
        stage(address_periods(staged_observations.rows()), Table(spark, table)),
    )


def update_address_history(lines: DataFrame, table: str) -> None:
    """Update the address history from lenient-format lines, however late, recomputing only the affected users."""
    spark = lines.sparkSession
    history = Table(spark, table)
    observations = tables.open_for_update(spark, f"{table}_sightings")
    incoming = materialize(
        _observations_with_date(
            get_accepted_records(validate_lines_with_event_time(lines))
        )
    )
    users = materialize(incoming.select("user_id").distinct())
    affected = get_ip_observations(
        _join_users(observations.rows(), users, "semi").unionByName(incoming)
    )
    staged_history = stage(
        _join_users(history.rows(), users, "anti").unionByName(
            address_periods(affected)
        ),
        history,
    )
    insert_new_records(incoming, observations)
    publish(staged_history)


def expire_old_logs(
    spark: SparkSession, log_table: str, summary_table: str, keep_from: date
) -> list[str]:
    """Roll up the partitions before `keep_from` into daily per-user totals, and drop them from the log table.

    The log table first records a pending drop, which takes effect when the summary commits the totals.
    The two tables therefore change atomically, regardless of where the run stops or which job runs next.
    """
    logs = _get_date_partitioned_table(spark, log_table)
    summary = tables.open_for_update(spark, summary_table)
    expired = logs.rows().filter(
        F.col("event_date") < F.lit(keep_from.isoformat()).cast("date")
    )
    days = tables.list_partitions(expired, "event_date")
    if not days and summary.exists():
        return []
    keys = ["event_date", "user_id"]
    receipt = Receipt(f"expiry {generate_unique_id()}")
    logs.commit(
        replace(
            logs.state,
            handover={
                "partitions": days,
                "home": summary.home,
                "receipt": receipt.source,
            },
        )
    )
    append_partial_aggregates(
        expired.groupBy(keys).agg(*traffic_aggregates()),
        summary,
        build_merge_query(*keys),
        receipt,
    )
    logs.commit(logs.state.without(days))
    return logs.free_superseded()


def _join_users(rows: DataFrame, users: DataFrame, how: str) -> DataFrame:
    """Semi or anti join `rows` with a materialized user list, using a broadcast or salting to avoid skew."""
    estimated_bytes = (
        users.agg(F.sum(F.octet_length("user_id") + _BYTES_PER_LISTED_USER)).first()[0]
        or 0
    )
    if estimated_bytes <= _MAX_BROADCAST_BYTES:
        return rows.join(F.broadcast(users), "user_id", how).select(rows.columns)
    # Even identical rows get different salts. Users are replicated for every salt, so the result is unaffected.
    salted_rows = rows.withColumn(
        "_salt", F.monotonically_increasing_id() % _ERASURE_SALT_BUCKETS
    )
    replicated_users = users.withColumn(
        "_salt", F.expr(f"explode(sequence(0L, {_ERASURE_SALT_BUCKETS - 1}))")
    )
    return salted_rows.join(replicated_users, ["user_id", "_salt"], how).select(
        rows.columns
    )


def erase_users(users: DataFrame, table: str) -> list[str]:
    """Delete all rows for the given users from a log, summary or any other table with a `user_id` column.

    For a partitioned table, only the partitions with matching rows are rewritten, and finding them
    scans just the user column.
    """
    target = tables.open_for_update(users.sparkSession, table)
    rows = target.rows()
    user_ids = materialize(users.select("user_id").distinct())
    if partition_col := target.state.partition_column:
        affected = tables.list_partitions(
            _join_users(rows.select(partition_col, "user_id"), user_ids, "semi"),
            partition_col,
        )
        retained_rows = _join_users(
            rows.filter(tables.partition_name(partition_col).isin(affected)),
            user_ids,
            "anti",
        )
        tables.commit_staged_partitions(
            tables.stage_for_append(retained_rows, target), emptied=affected
        )
    else:
        staged_state = tables.stage_for_append(
            _join_users(rows, user_ids, "anti"), target
        ).state
        target.commit(replace(staged_state, receipts=target.state.receipts))
    return target.free_superseded()


def compact_logs(
    spark: SparkSession, log_table: str, file_rows: int = 2_000_000
) -> list[str]:
    """Compact the date partitions that have a file over `file_rows` rows, or files under half full on average."""
    table = _get_date_partitioned_table(spark, log_table)
    rows = table.rows()
    day = tables.partition_name("event_date")
    partition_stats = (
        rows.groupBy(day.alias("day"), "_metadata.file_path")
        .count()
        .groupBy("day")
        .agg(
            F.sum("count").alias("rows"),
            F.max("count").alias("largest"),
            F.count("*").alias("files"),
        )
    )
    to_compact = partition_stats.filter(
        f"largest > {file_rows} OR files > ceil(2 * rows / {file_rows})"
    ).collect()
    if not to_compact:
        return []
    # A partition that needs k files is hashed into k buckets. Each writes at most one partial file, so under 2k in all.
    bucket_counts = F.map_from_arrays(
        F.lit([p.day for p in to_compact]),
        F.lit([math.ceil(p.rows / file_rows) for p in to_compact]),
    )
    bucket = F.pmod(
        F.xxhash64("_metadata.file_path", "_metadata.row_index"), bucket_counts[day]
    )
    repartitioned = repartition_for_explode(
        rows.filter(day.isin([p.day for p in to_compact])).withColumn("_lot", bucket),
        "event_date",
        "_lot",
    )
    tables.commit_staged_partitions(
        stage(
            repartitioned.drop("_lot"), table, "event_date", maxRecordsPerFile=file_rows
        )
    )
    return table.free_superseded()

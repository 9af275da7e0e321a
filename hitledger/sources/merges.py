"""Idempotent merges of new rows into an existing table."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitledger.sources import tables
from hitledger.sources.catalog import VERSIONS, Receipt, Table
from hitledger.sources.scratch import cached
from hitledger.sources.storage import StoredPath
from hitledger.sources.versions import stage

_MIN_APPENDS_PER_COMPACTION = 16
_MAX_APPENDS_PER_COMPACTION = 1000


def _read_candidate_matches(df: DataFrame, table: Table) -> DataFrame:
    """Read the existing rows that could match `df`, pruning to its partitions if the table is partitioned."""
    existing_rows = tables.read_existing_rows(table, df)
    if table.state and (column := table.state.partition_column):
        return existing_rows.filter(
            tables.partition_name(column).isin(tables.list_partitions(df, column))
        )
    return existing_rows


def insert_new_records(
    df: DataFrame, table: Table, partition_column: str | None = None
) -> None:
    """Append distinct rows not already in the table, using null-safe equality on all columns.

    A single aggregation replaces a distinct and an anti join, and handles any number of duplicates.
    """
    combined = df.withColumn("_held", F.lit(False)).union(
        _read_candidate_matches(df, table).withColumn("_held", F.lit(True))
    )
    new_rows = (
        combined.groupBy(df.columns)
        .agg(F.max("_held").alias("_held"))
        .filter("NOT _held")
        .drop("_held")
    )
    tables.append_rows(new_rows, table, partition_column)


def insert_new_keys(
    df: DataFrame,
    table: Table,
    keys: Sequence[str],
    partition_column: str | None = None,
) -> None:
    """Append one row per key not already in the table. A key must always map to the same partition."""
    new_rows = df.dropDuplicates(list(keys)).join(
        _read_candidate_matches(df, table), list(keys), "anti"
    )
    tables.append_rows(new_rows, table, partition_column)


def merge_counts(
    counts: DataFrame, table: Table, key: str, day_column: str, receipt: Receipt
) -> None:
    """Add counts, one row per `key`, to a table partitioned by day, rewriting only the affected partitions."""
    if table.has_taken(receipt):
        return
    sums = [
        F.sum(name).alias(name)
        for name in counts.columns
        if name not in (key, day_column)
    ]
    table.free_superseded()
    with cached(counts):
        totals = (
            _read_candidate_matches(counts, table)
            .union(counts)
            .groupBy(key, day_column)
            .agg(*sums)
        )
        tables.replace_partitions(totals, table, day_column, receipt)


def _compact_table(table: Table, merge_query: str) -> None:
    compacted_state = stage(table.rows(), table).state
    size_bytes = StoredPath(table.spark, compacted_state.folder).size()
    table.commit(
        replace(
            compacted_state,
            fold=merge_query,
            folded_bytes=size_bytes,
            receipts=table.state.receipts,
        )
    )


def append_partial_aggregates(
    partial_aggregates: DataFrame, table: Table, merge_query: str, receipt: Receipt
) -> None:
    """Append partial aggregates, such as one batch's per-user totals, at a cost proportional to their size.

    The table is a merge-on-read view: `merge_query` combines the `stored` partial aggregates into
    rows with the same columns. Compaction runs once the appended data is as large as the compacted
    data, or after many appends, which limits write amplification.
    """
    if table.has_taken(receipt):
        return
    if table.state and (
        table.state.partition_column or VERSIONS not in table.state.folder
    ):
        _compact_table(table, merge_query)
    table.free_superseded()
    staged = tables.stage_for_append(partial_aggregates, table)
    old_state = table.state
    staged_bytes = StoredPath(table.spark, staged.state.folder).size()
    if old_state:
        compacted_bytes = (
            old_state.folded_bytes or StoredPath(table.spark, old_state.folder).size()
        )
        stats = {
            "folded_bytes": compacted_bytes,
            "added_bytes": old_state.added_bytes + staged_bytes,
            "additions": old_state.additions + 1,
        }
    else:
        stats = {"folded_bytes": staged_bytes}
    tables.append_staged(staged, receipt, {"fold": merge_query, **stats})
    size_threshold_reached = table.state.added_bytes >= table.state.folded_bytes
    if table.state.additions >= (
        _MIN_APPENDS_PER_COMPACTION
        if size_threshold_reached
        else _MAX_APPENDS_PER_COMPACTION
    ):
        _compact_table(table, merge_query)

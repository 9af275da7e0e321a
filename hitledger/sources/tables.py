"""Read and write Parquet tables.

Every write is atomic and creates the table if it is missing. A `receipt` is an idempotency token: a
write whose receipt is already committed is a no-op. A table should have one writer at a time.
"""

from collections.abc import Iterable, Mapping
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hitledger.sources.catalog import NULL_PARTITION, Receipt, Table
from hitledger.sources.versions import (
    StagedWrite,
    empty_dataframe,
    rebalance_for_write,
    stage,
)


def rejects_table_name(table: str) -> str:
    """Return the name of the table that quarantines rejected input for `table`."""
    return f"{table}_rejects"


def read_table(spark: SparkSession, table: str) -> DataFrame:
    """Read the latest table state, including writes from streams, other sessions and earlier processes."""
    return Table(spark, table).rows()


def read_existing_rows(table: Table, reference_df: DataFrame) -> DataFrame:
    """Read the columns of `reference_df` from the table, or return an empty DataFrame if the table is missing."""
    return (
        table.rows().select(reference_df.columns)
        if table.exists()
        else empty_dataframe(table.spark, reference_df.schema)
    )


def open_for_update(spark: SparkSession, table: str) -> Table:
    """Open a table for an update that preserves some of its existing rows."""
    return Table(spark, table).adopted()


def align_rejects_schema(rejects: DataFrame, table: str) -> tuple[DataFrame, Table]:
    """Merge the schemas of `rejects` and the rejects table for `table`, returning both with missing columns added.

    Batch and streaming jobs may write to the same table, and they use different source metadata columns.
    """
    spark = rejects.sparkSession
    target = open_for_update(spark, rejects_table_name(table))
    if target.state:
        rejects = empty_dataframe(spark, target.state.columns).unionByName(
            rejects, allowMissingColumns=True
        )
        if (schema_ddl := rejects.schema.toNullable().toDDL()) != target.state.columns:
            target.commit(replace(target.state, columns=schema_ddl))
    return rejects, target


def stage_for_append(
    df: DataFrame, table: Table, partition_column: str | None = None
) -> StagedWrite:
    """Stage rows using the table's schema and partitioning. `partition_column` applies only to new tables."""
    if table.state:
        schema = StructType.fromDDL(table.state.columns)
        partition_column = table.state.partition_column
        if sorted(schema.names) != sorted(df.columns):
            raise ValueError(
                f"{table.name} has the columns {schema.names}, not {df.columns}."
            )
        df = df.to(schema)
    return stage(rebalance_for_write(df, partition_column), table, partition_column)


def append_staged(
    staged: StagedWrite,
    receipt: Receipt | None = None,
    state_updates: Mapping | None = None,
) -> None:
    """Append staged rows to their table, applying any `state_updates` in the same commit."""
    table, staged_state = staged
    old_state = table.state
    if old_state is None:
        new_state = staged_state
    elif old_state.partition_column:
        moves = {
            folder: old_state.partitions[name]
            for name, folder in staged_state.partitions.items()
            if name in old_state.partitions
        }
        new_state = replace(
            old_state,
            partitions=staged_state.partitions | old_state.partitions,
            moves=moves,
        )
    else:
        new_state = replace(old_state, moves={staged_state.folder: old_state.folder})
    table.commit(replace(new_state, **state_updates or {}), receipt)
    if old_state and not staged_state.folders & new_state.folders:
        staged.discard()


def append_rows(
    df: DataFrame,
    table: Table,
    partition_column: str | None = None,
    receipt: Receipt | None = None,
) -> None:
    """Append rows, preserving existing data. `partition_column` applies only to new tables."""
    if not table.has_taken(receipt):
        append_staged(stage_for_append(df, table, partition_column), receipt)


def commit_staged_partitions(
    staged: StagedWrite, emptied: Iterable[str] = (), receipt: Receipt | None = None
) -> None:
    """Overwrite partitions with their staged versions, drop other `emptied` partitions and keep the rest."""
    table, staged_state = staged
    if not staged_state.partition_column:
        raise ValueError(f"{table.name} is not partitioned.")
    base_state = table.state.without(emptied) if table.state else staged_state
    table.commit(
        replace(base_state, partitions=base_state.partitions | staged_state.partitions),
        receipt,
    )


def replace_partitions(
    df: DataFrame, table: Table, partition_column: str, receipt: Receipt | None = None
) -> None:
    """Overwrite only the partitions present in `df` (dynamic partition overwrite)."""
    if not table.has_taken(receipt):
        commit_staged_partitions(
            stage_for_append(df, table, partition_column), receipt=receipt
        )


def partition_name(column: str) -> Column:
    """Return each row's partition as `column=value` for a date or numeric column. Filters on it prune partitions."""
    return F.concat(
        F.lit(f"{column}="),
        F.coalesce(F.col(column).cast("string"), F.lit(NULL_PARTITION)),
    )


def list_partitions(df: DataFrame, column: str) -> list[str]:
    """Collect the distinct partition names in `df`. Partitions are daily or hourly, so the result stays small."""
    return [
        row[0]
        for row in df.select(column).distinct().select(partition_name(column)).collect()
    ]


def with_file_numbers(table: Table) -> DataFrame:
    """Read a partitioned table, adding `stored_file`, the 1-based index of each row's file within its partition."""
    partition_column = table.state.partition_column
    df = table.rows().select("*", F.col("_metadata.file_path").alias("_file"))
    file_number = F.row_number().over(
        Window.partitionBy(partition_column).orderBy("_file")
    )
    files = (
        df.select(partition_column, "_file")
        .distinct()
        .select("_file", file_number.alias("stored_file"))
    )
    return df.join(files, "_file").drop("_file")

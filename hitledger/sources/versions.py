"""Atomic table overwrites.

A plain overwrite truncates a table before the first new row is computed, so a failed job would
lose its data. Here rows are first staged in a new directory, and a job publishes its tables only when
all of them are staged. The previous version is retained for in-flight queries and for rollback;
`find_unused_versions` lists the versions that can be cleaned up.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hitledger.sources.catalog import (
    NULL_PARTITION,
    VERSIONS,
    Receipt,
    Table,
    TableState,
    database_folder,
)
from hitledger.sources.storage import StoredPath


class OutputSpec(NamedTuple):
    """One output of a fan-out write: the target table, its row filter and the columns to select."""

    table: str
    condition: Column
    columns: Sequence[str]


class StagedWrite(NamedTuple):
    """Data that has been written for a table but not yet committed."""

    table: Table
    state: TableState

    def rows(self) -> DataFrame:
        """Read the staged rows."""
        return self.table.spark.read.schema(self.state.columns).parquet(
            self.state.folder
        )

    def discard(self) -> None:
        """Delete the staged data without publishing it."""
        StoredPath(self.table.spark, self.state.folder).discard()


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as an empty relation."""
    return spark.createDataFrame([], schema).limit(0)


def _build_staged_write(
    table: Table, schema: StructType, staging_dir: str, partition_column: str | None
) -> StagedWrite:
    partition_names = (
        StoredPath(table.spark, staging_dir).names() if partition_column else []
    )
    partitions = {name: f"{staging_dir}/{name}" for name in partition_names}
    return StagedWrite(
        table,
        TableState(
            schema.toNullable().toDDL(), staging_dir, partition_column, partitions
        ),
    )


def stage(
    df: DataFrame, table: Table, partition_column: str | None = None, **options: int
) -> StagedWrite:
    """Stage `df` for a table without committing it. `options` are passed to the Parquet writer."""
    staging_dir = table.new_folder()
    df.write.options(**options).parquet(staging_dir, partitionBy=partition_column)
    return _build_staged_write(table, df.schema, staging_dir, partition_column)


def stage_outputs(
    df: DataFrame, outputs: Sequence[OutputSpec], partition_column: str | None = None
) -> list[StagedWrite]:
    """Stage several tables in a single pass over `df`, without caching or shuffling.

    Each row is routed to the first output whose condition matches, or dropped if none does. Outputs
    that include `partition_column` are partitioned by it.
    """
    spark = df.sparkSession
    tables = [Table(spark, output.table) for output in outputs]
    root = tables[0].new_folder()
    output_index = F.coalesce(
        *(F.when(output.condition, index) for index, output in enumerate(outputs))
    )
    outputs_by_column: dict[str, list[int]] = {}
    for index, output in enumerate(outputs):
        for name in output.columns:
            outputs_by_column.setdefault(name, []).append(index)
    output_col = F.col("_output")
    routed_df = (
        df.withColumn("_output", output_index)
        .filter(output_col.isNotNull())
        .select(
            output_col,
            *(
                F.when(output_col.isin(outputs_by_column[name]), F.col(name)).alias(
                    name
                )
                for name in outputs_by_column
            ),
        )
    )
    routed_df.write.parquet(
        root,
        partitionBy=["_output", partition_column] if partition_column else "_output",
    )

    staged_writes = []
    for index, (table, output) in enumerate(zip(tables, outputs)):
        schema = StructType([df.schema[name] for name in output.columns])
        staging_dir = f"{root}/_output={index}"
        if partition_column in output.columns:
            staged_writes.append(
                _build_staged_write(table, schema, staging_dir, partition_column)
            )
            continue
        if partition_column:
            staging_dir = f"{staging_dir}/{partition_column}={NULL_PARTITION}"
        if not StoredPath(spark, staging_dir).exists():
            empty_dataframe(spark, schema).write.parquet(staging_dir)
        staged_writes.append(_build_staged_write(table, schema, staging_dir, None))
    return staged_writes


def publish(*staged_writes: StagedWrite) -> None:
    """Commit staged writes, overwriting each table or creating it if needed."""
    for table, state in staged_writes:
        table.commit(state)


def rebalance_for_write(df: DataFrame, partition_column: str | None) -> DataFrame:
    """Rebalance `df` so that small partitions get one file each while large ones are still written in parallel."""
    return df.hint("rebalance", partition_column) if partition_column else df


def replace_table(
    df: DataFrame,
    table: str,
    partition_column: str | None = None,
    *,
    receipt: Receipt | None = None,
) -> None:
    """Overwrite the table with `df`, creating it if needed. `df` may be derived from the table itself.

    Streaming writes, which pass a `receipt` with each batch, retain only their last two versions.
    """
    target = Table(df.sparkSession, table)
    if receipt:
        target.free_superseded()
    target.commit(
        stage(
            rebalance_for_write(df, partition_column), target, partition_column
        ).state,
        receipt,
    )


def replace_tables(df: DataFrame, outputs: Sequence[OutputSpec]) -> None:
    """Overwrite the output tables, routing rows with `stage_outputs`. Tables that receive no rows are emptied."""
    publish(*stage_outputs(df, outputs))


def find_unused_versions(spark: SparkSession, database: str) -> DataFrame:
    """List the version directories that no table in the database references, with size and last write time."""
    database_dir = StoredPath(spark, database_folder(spark, database))
    versioned_tables = [
        name.removesuffix(VERSIONS)
        for name in database_dir.names()
        if name.endswith(VERSIONS)
    ]
    if not versioned_tables:
        return empty_dataframe(
            spark, "folder string, bytes bigint, written_at timestamp"
        )
    catalog_tables = (
        table.name
        for table in spark.catalog.listTables(database)
        if not table.isTemporary
    )
    active_dirs = {
        path
        for name in {*versioned_tables, *catalog_tables}
        for path in Table(spark, f"{database}.{name}").folders_in_use()
    }
    files = spark.read.format("binaryFile").load(
        f"{database_dir}/*{VERSIONS}", recursiveFileLookup=True
    )
    version_path = F.regexp_extract("path", rf".*(/[^/]+\Q{VERSIONS}\E/.+)/", 1)
    return (
        files.groupBy(F.concat(F.lit(str(database_dir)), version_path).alias("folder"))
        .agg(
            F.sum("length").alias("bytes"),
            F.max("modificationTime").alias("written_at"),
        )
        .filter(
            ~F.substring_index("folder", VERSIONS, -1).isin(
                [path.rpartition(VERSIONS)[2] for path in active_dirs]
            )
        )
    )

"""Readers for the tables in a dataset directory, and a workspace for the outputs of a run.

* `access_logs`: typed records with the nine log fields.
* `log_lines`: raw log files, one row per line, with its location and its file's arrival time.
* `log_messages`: messages delivered from a topic; a redelivery appears as a duplicate row.
* `user_labels`: whether a user was labelled as a bot, and when.
"""

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitledger.operators.windows import repartition_for_explode
from hitledger.schemas import LABEL_SCHEMA, LINE_SCHEMA, LOG_SCHEMA, MESSAGE_SCHEMA
from hitledger.sources.messages import stream_message_files
from hitledger.sources.scratch import new_folder
from hitledger.sources.text import write_lines

_LINES_PER_CHUNK = 1 << 16


class Workspace:
    """A new database and folder under the shared folder. `DROP DATABASE ... CASCADE` clears both."""

    def __init__(self, spark: SparkSession):
        self.database = f"hitledger_{uuid.uuid4().hex}"
        self._root = new_folder(spark, "run")
        spark.sql(
            "CREATE DATABASE IDENTIFIER(:name) LOCATION :root",
            {"name": self.database, "root": self._root},
        )

    def table(self, name: str) -> str:
        """Return the qualified name of a table in the workspace."""
        return f"{self.database}.{name}"

    def folder(self, name: str) -> str:
        """Return the path of a directory in the workspace."""
        return f"{self._root}/folders/{name}"


def _read_parquet(
    spark: SparkSession, data_dir: str, table_name: str, schema: str
) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{data_dir}/{table_name}.parquet")


def access_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed log records."""
    return _read_parquet(spark, data_dir, "access_logs", LOG_SCHEMA)


def user_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the bot/human user labels."""
    return _read_parquet(spark, data_dir, "user_labels", LABEL_SCHEMA)


def log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw log lines."""
    return _read_parquet(spark, data_dir, "log_lines", LINE_SCHEMA)


def as_text_files(lines: DataFrame) -> str:
    """Write raw lines to text files as input for the file jobs, and return a path pattern for them."""
    output_dir = new_folder(lines.sparkSession, "log-files")
    chunked = lines.withColumn("piece", F.expr(f"line_no div {_LINES_PER_CHUNK}"))
    write_lines(repartition_for_explode(chunked, "file_name", "piece"), output_dir)
    return output_dir


def get_log_files_glob(spark: SparkSession, data_dir: str) -> str:
    """Write all of the dataset's raw lines to text files and return a path pattern for them."""
    return as_text_files(log_lines(spark, data_dir))


def log_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the log messages as a batch DataFrame."""
    return _read_parquet(spark, data_dir, "log_messages", MESSAGE_SCHEMA)


def read_message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the log messages as a stream, with all messages available from the start."""
    # The braces make the path a glob, which the file source requires if the table is a single file.
    return stream_message_files(spark, f"{data_dir}/{{log_messages.parquet}}")


def split_at_timestamp(
    df: DataFrame, column: str, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    """Split a table into two batches: rows with `column` before `cutoff`, and rows at or after it."""
    is_before_cutoff = F.col(column) < F.lit(cutoff)
    return df.filter(is_before_cutoff), df.filter(~is_before_cutoff)

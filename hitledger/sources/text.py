"""Read and write log files: UTF-8 text with one record per line."""

from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hitledger.sources.storage import StoredPath, generate_unique_id

_BYTE_ORDER_MARK = "\ufeff"
# `monotonically_increasing_id` numbers the rows of a partition in its low 33 bits.
_ROWS_PER_PARTITION = 1 << 33


def read_lines(spark: SparkSession, pattern: str) -> DataFrame:
    """Read each line of a file, directory or glob as `file_name` and `value`, decompressing if needed."""
    return spark.read.text(pattern).selectExpr(
        "_metadata.file_path AS file_name", "value"
    )


def read_numbered_lines(spark: SparkSession, pattern: str) -> DataFrame:
    """Read lines like `read_lines`, adding a 1-based `line_no` and the file modification time as `received_at`.

    Audits and repairs need these columns. Large files are still read in parallel: a first pass counts
    the lines in each split, and the second uses those counts to offset each split's line numbers.
    """
    lines = spark.read.text(pattern).selectExpr(
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start AS split",
        "_metadata.file_modification_time AS received_at",
        "monotonically_increasing_id() AS row_id",
        "value",
    )
    cumulative_window = Window.partitionBy("file_name").orderBy("split")
    offsets = (
        lines.groupBy("file_name", "split")
        .agg(F.count("*").alias("lines"), F.max("row_id").alias("last_id"))
        .select(
            "file_name",
            "split",
            (F.sum("lines").over(cumulative_window) - F.col("last_id")).alias("offset"),
        )
    )
    return lines.join(offsets, ["file_name", "split"]).selectExpr(
        "file_name", "row_id + offset AS line_no", "received_at", "value"
    )


def stream_lines(spark: SparkSession, pattern: str) -> DataFrame:
    """Stream lines with the same schema as `read_lines`, processing each new file once."""
    return spark.readStream.text(pattern).selectExpr(
        "_metadata.file_path AS file_name", "value"
    )


def write_lines(lines: DataFrame, output_dir: str) -> None:
    """Write `value` to text files in a new directory so that it round-trips exactly."""
    # Readers strip a file's leading byte order mark (BOM), so add an extra one if the first line starts with it.
    is_first_line = F.monotonically_increasing_id() % _ROWS_PER_PARTITION == 0
    extra_bom = F.when(
        is_first_line & F.col("value").startswith(_BYTE_ORDER_MARK), _BYTE_ORDER_MARK
    ).otherwise("")
    lines.select(F.concat(extra_bom, "value")).write.option(
        "maxRecordsPerFile", 0
    ).text(output_dir)


def archive_lines(
    lines: DataFrame, archive_dir: str, delivery_id: str | None = None
) -> str:
    """Append raw lines to an archive and return the directory that contains them.

    Each call writes its own subdirectory, so the archive is never overwritten. If given, `delivery_id`
    names that subdirectory, which makes retries idempotent. Reading `archive_dir` returns all lines.
    """
    root = StoredPath(lines.sparkSession, archive_dir)
    run_dir = root / f"run={quote(delivery_id or generate_unique_id(), safe='')}"
    if not run_dir.exists():
        staging_dir = root / f"_{generate_unique_id()}"
        write_lines(lines, str(staging_dir))
        staging_dir.move(run_dir)
    return str(run_dir)

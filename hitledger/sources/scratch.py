"""Storage for intermediate results that tolerates executor loss."""

import json
import tempfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hitledger.sources.storage import StoredPath, generate_unique_id


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that the cluster names in `spark.checkpoint.dir`.

    Only a local session that names none falls back to a temporary folder of its own.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="hitledger-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{generate_unique_id()}"


def materialize(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Write rows to a new folder, by default under the shared checkpoint folder, and read them back.

    This truncates the lineage and gives the optimizer accurate size statistics, so it broadcasts the
    result only if it is small and can otherwise apply skew join optimization.
    """
    spark = rows.sparkSession
    folder = folder or new_folder(spark, "step")
    rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def materialize_with_metric(
    rows: DataFrame, metric: Column, folder: str | None = None
) -> tuple[DataFrame, Any]:
    """Materialize rows and return them with an aggregate metric observed during the write."""
    observation = Observation()
    materialized = materialize(
        rows.observe(observation, metric.alias("measure")), folder
    )
    return materialized, observation.get["measure"]


def materialize_with_count(
    rows: DataFrame, folder: str | None = None
) -> tuple[DataFrame, int]:
    """Materialize rows and return them with the row count."""
    return materialize_with_metric(rows, F.count("*"), folder)


def materialize_once(
    spark: SparkSession, folder: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Return the result committed under `folder` by any run, materializing `compute()` if there is none.

    Each attempt writes to its own subfolder. The `finished.json` manifest, written last, records the
    committed attempt and its row count. Output from failed attempts is neither read nor deleted.
    """
    manifest_path = StoredPath(spark, folder) / "finished.json"
    if not manifest_path.exists():
        attempt_id = generate_unique_id()
        materialized, row_count = materialize_with_count(
            compute(), f"{folder}/{attempt_id}"
        )
        manifest_path.create(
            json.dumps(
                {
                    "attempt": attempt_id,
                    "rows": row_count,
                    "schema": materialized.schema.jsonValue(),
                }
            ).encode()
        )
    manifest = json.loads(manifest_path.read())
    return spark.read.schema(StructType.fromJson(manifest["schema"])).parquet(
        f"{folder}/{manifest['attempt']}"
    )


def fingerprint_files(spark: SparkSession, paths: Sequence[str]) -> str:
    """Hash file metadata to detect files added, removed or rewritten in or under `paths`, without opening them."""
    files = spark.read.load(list(paths), "binaryFile", recursiveFileLookup=True)
    return files.selectExpr(
        "hex(coalesce(bit_xor(xxhash64(path, length, modificationTime)), 0))"
    ).first()[0]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache rows for reuse across actions in a `with` block. Lost partitions are recomputed from the lineage."""
    rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield rows
    finally:
        rows.unpersist()

"""Start, await and stop the streaming queries of a job."""

import json
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from hitledger.operators import validation
from hitledger.session import session_settings
from hitledger.sources.catalog import Receipt, Table
from hitledger.sources.storage import StoredPath
from hitledger.sources.tables import (
    append_rows,
    align_rejects_schema,
    rejects_table_name,
    open_for_update,
)

# Enough state stores for one counter per open window.
SMALL_STATE_PARTITIONS = 4

_OFF_HEAP_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def small_state_settings(num_partitions: int) -> dict[str, str]:
    """Return settings that limit shuffle partitions for small state, since each partition needs a state store.

    Reading and partial aggregation still use every core: each task shuffles only one row per window.
    """
    return {"spark.sql.shuffle.partitions": str(num_partitions)}


def large_state_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings for state that grows with users or pages: off-heap RocksDB, unless the session overrides it."""
    return {
        key: spark.conf.get(key, value)
        for key, value in _OFF_HEAP_STATE_SETTINGS.items()
    }


class StreamJob:
    """Manages the streaming queries that write a job's tables. Each has its own checkpoint subdirectory."""

    def __init__(
        self,
        checkpoint: str,
        every: str | None = None,
        settings: Mapping[str, str] | None = None,
    ):
        """Create a job. `settings` apply only to its queries, not to the rest of the session."""
        self.queries: list[StreamingQuery] = []
        self._checkpoint = checkpoint.rstrip("/")
        self._every = every
        self._settings = settings or {}

    def _start(
        self,
        df: DataFrame,
        name: str,
        configure_sink: Callable[[DataStreamWriter], DataStreamWriter],
    ) -> None:
        trigger = (
            {"processingTime": self._every} if self._every else {"availableNow": True}
        )
        writer = configure_sink(
            df.writeStream.trigger(**trigger).option(
                "checkpointLocation", f"{self._checkpoint}/{name}"
            )
        )
        # A query copies the session's settings at startup; there is no other way to pass them in.
        with self.stopping_on_error(), session_settings(
            df.sparkSession, self._settings
        ):
            self.queries.append(writer.start())

    @contextmanager
    def stopping_on_error(self) -> Iterator[None]:
        """Stop all queries if the block raises, so a partially started job is not left running."""
        try:
            yield
        except Exception:
            self.stop()
            raise

    def each_batch(
        self,
        df: DataFrame,
        table: str,
        write_batch: Callable[[DataFrame, Table, Receipt], None],
        mode: str = "append",
    ) -> "StreamJob":
        """Call `write_batch` with each micro-batch, the table and a receipt identifying the checkpoint and batch.

        A batch may be replayed after a failure. It is skipped if its receipt is already committed to the
        table, so `write_batch` should update that table last.
        """

        @cache
        def get_query_id() -> str:
            return json.loads(
                StoredPath(
                    df.sparkSession, f"{self._checkpoint}/{table}/metadata"
                ).read()
            )["id"]

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            target = open_for_update(batch_df.sparkSession, table)
            receipt = Receipt(get_query_id(), batch_id)
            if target.has_taken(receipt):
                # A stateful query commits its state only if the batch is fully consumed.
                batch_df.write.format("noop").mode("append").save()
            else:
                write_batch(batch_df, target, receipt)

        self._start(
            df,
            table,
            lambda writer: writer.outputMode(mode).foreachBatch(process_batch),
        )
        return self

    def append(self, df: DataFrame, table: str) -> "StreamJob":
        """Append a stream to a table with exactly-once semantics, preserving existing rows."""
        return self.each_batch(
            df,
            table,
            lambda batch_df, target, receipt: append_rows(
                batch_df, target, receipt=receipt
            ),
        )

    def accept(
        self, validated_df: DataFrame, fields: Sequence[str], table: str, strict: bool
    ) -> DataFrame:
        """Return `fields` of the accepted records. Rejects go to `<table>_rejects`, or fail the job if `strict`.

        Validation is the main cost, so it runs once, in a query that stages only those fields and the
        rejects under the checkpoint directory. An `availableNow` job blocks here until that query finishes.
        """
        if strict:
            return validation.get_accepted_records(
                validation.fail_on_rejects(validated_df)
            ).select(*fields)
        pruned_df = validation.prune_columns(validated_df, fields)
        staging_dir = f"{self._checkpoint}/{table}_checked_rows"
        self._start(
            pruned_df,
            f"{table}_checked",
            lambda writer: writer.format("parquet").option("path", staging_dir),
        )
        if not self._every:
            self.wait()
        staged_df = validated_df.sparkSession.readStream.schema(
            pruned_df.schema
        ).parquet(staging_dir)

        def write_rejects(rejects: DataFrame, _: Table, receipt: Receipt) -> None:
            append_rows(*align_rejects_schema(rejects, table), receipt=receipt)

        self.each_batch(
            validation.get_rejected_lines(staged_df),
            rejects_table_name(table),
            write_rejects,
        )
        return validation.get_accepted_records(staged_df).select(*fields)

    def wait(self) -> None:
        """Block until all queries terminate. If one fails, stop the others and raise its error."""
        try:
            active_queries = self.queries
            while active_queries:
                active_queries = [
                    query for query in active_queries if not query.awaitTermination(1)
                ]
        finally:
            self.stop()

    def stop(self) -> None:
        """Stop all queries. Their progress is preserved in the checkpoint."""
        for query in self.queries:
            query.stop()

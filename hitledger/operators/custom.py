"""Operators for running user-defined SQL and Python over log records.

Prefer column expressions where possible. The Python steps are for logic they cannot express: steps
transfer data in Arrow batches, call the function on one record at a time as a dict, and never
collect a whole group. Select only the columns that the functions need first.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import chain, islice, pairwise
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, StructType

from hitledger.operators.windows import NUM_SALT_BUCKETS

Record = dict[str, Any]
Step = Callable[[Iterator[Record]], Iterator[Record]]

_RECORDS_PER_BATCH = 10_000


class Combiner(NamedTuple):
    """A user-defined aggregate over one column.

    `summarize` reduces a list of column values, including nulls, to a partial aggregate of `result_type`.
    `merge` combines a list of partial aggregates into one. For example, a count is `summarize=len, merge=sum`.
    """

    column: str
    summarize: Callable[[list], Any]
    merge: Callable[[list], Any]
    result_type: str = "bigint"


def run_sql(logs: DataFrame, sql: str) -> DataFrame:
    """Run a Spark SQL query against a batch or streaming DataFrame, exposed as the table `logs`."""
    query = sql.strip().rstrip(";").replace("{", "{{").replace("}", "}}")
    return logs.sparkSession.sql(
        f"WITH logs AS (TABLE {{source}}) SELECT * FROM ({query}\n)", source=logs
    )


def map_step(func: Callable[[Record], Record]) -> Step:
    """Return a step that maps each record to `func(record)`."""
    return partial(map, func)


def filter_step(predicate: Callable[[Record], bool]) -> Step:
    """Return a step that keeps the records matching `predicate`."""
    return partial(filter, predicate)


def flat_map_step(func: Callable[[Record], Iterable[Record]]) -> Step:
    """Return a step that maps each record to zero or more records."""
    return lambda records: chain.from_iterable(map(func, records))


def apply_steps(df: DataFrame, *steps: Step, schema: str | None = None) -> DataFrame:
    """Apply all steps to a batch or streaming DataFrame in a single round trip to the Python worker.

    `schema` is the output schema of the last step and defaults to the input schema.
    """
    result_schema = StructType.fromDDL(schema) if schema else df.schema.toNullable()
    arrow_schema = to_arrow_schema(result_schema)

    def run_steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = chain.from_iterable(batch.to_pylist() for batch in batches)
        for step in steps:
            records = step(records)
        while results := list(islice(records, _RECORDS_PER_BATCH)):
            yield pa.RecordBatch.from_struct_array(
                pa.array(results, pa.struct(arrow_schema))
            )

    return df.mapInArrow(run_steps, result_schema)


def _aggregate_batches(
    df: DataFrame, keys: Sequence[str], combiners: dict[str, Combiner]
) -> DataFrame:
    """Return one row of partial aggregates per Arrow batch and key, with a `_salt` derived from the partition id."""
    schema = StructType([df.schema[key] for key in keys]).add("_salt", "long")
    for name, combiner in combiners.items():
        schema.add(name, DataType.fromDDL(combiner.result_type))
    arrow_schema = to_arrow_schema(schema)
    aggregators = {
        name: (combiner.column, combiner.summarize)
        for name, combiner in combiners.items()
    }
    columns = {combiner.column for combiner in combiners.values()}

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        salt = TaskContext.get().partitionId() % NUM_SALT_BUCKETS
        for batch in batches:
            key_columns = {key: batch[key] for key in keys} | {
                "_salt": pa.repeat(salt, len(batch))
            }
            indexed = pa.table(key_columns | {"_row": np.arange(len(batch))})
            groups = indexed.group_by(list(key_columns), use_threads=False).aggregate(
                [("_row", "list")]
            )
            row_indices = groups["_row_list"].combine_chunks()
            bounds = list(pairwise(row_indices.offsets.to_pylist()))
            values = {
                column: batch[column].take(row_indices.values).to_pylist()
                for column in columns
            }
            results = {key: groups[key] for key in key_columns}
            for name, (column, summarize) in aggregators.items():
                results[name] = [
                    summarize(values[column][start:end]) for start, end in bounds
                ]
            yield from pa.table(results, arrow_schema).to_batches()

    return df.select(*keys, *columns.difference(keys)).mapInArrow(
        aggregate_partition, schema
    )


def _merge_partial_aggregates(
    partials: DataFrame, keys: Sequence[str], combiners: dict[str, Combiner]
) -> DataFrame:
    grouped = partials.groupBy(*keys).agg(
        *(F.collect_list(name).alias(name) for name in combiners)
    )
    merged_columns = {}
    for name, combiner in combiners.items():
        merge = _merge_or_none(combiner.merge)
        merged_columns[name] = F.udf(merge, combiner.result_type, useArrow=True)(name)
    return grouped.withColumns(merged_columns)


def _merge_or_none(merge: Callable[[list], Any]) -> Callable[[list], Any]:
    return lambda partials: merge(partials) if len(partials) else None


def combine_records(
    df: DataFrame,
    keys: Sequence[str] = (),
    window: str | None = None,
    **combiners: Combiner,
) -> DataFrame:
    """Aggregate by the scalar `keys`, with one column per combiner. Null partial aggregates are not merged.

    With a `window` such as "1 minute", records are also grouped by the `window_start` of their
    `event_time`. Partial aggregates are computed before the shuffle and merged in a two-stage
    salted aggregation, so a hot key costs no more than any other.
    """
    if window:
        df = df.withColumn("window_start", F.window("event_time", window).start)
        keys = [*keys, "window_start"]
    partials = _aggregate_batches(df, keys, combiners)
    return _merge_partial_aggregates(
        _merge_partial_aggregates(partials, [*keys, "_salt"], combiners),
        keys,
        combiners,
    )

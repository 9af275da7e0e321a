"""Skew-resistant window operations that never send a whole group to one task.

`Window.partitionBy(key)` sorts all rows of a key in one task, which stalls a job when one user or IP
address accounts for a third of the log. These operators split each group into chunks along its sort
order, process the chunks in parallel, and pass only one or two rows per chunk through a per-key step.

`position` is an integer column, such as epoch milliseconds, and a chunk covers `chunk_width`
positions. Callers pass about one row per key and position, which bounds the chunk size; use
`ties.has_timestamp_skew` to check whether a log needs pre-aggregating first. Keys and positions
must not be null.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window, WindowSpec
from pyspark.sql import functions as F

from hitledger.functions.times import MINUTE_MS, period_number
from hitledger.session import get_shuffle_partitions
from hitledger.sources.scratch import materialize

NUM_SALT_BUCKETS = 256
_NEIGHBOUR_CHUNK_MS = 5 * MINUTE_MS
_MAX_COPIES_PER_ARRAY = 1 << 16


def _chunk_id(position: Column, width: int) -> Column:
    # Keep this non-nullable: otherwise a join adds a null filter to one side only, preventing exchange reuse.
    return F.coalesce(F.floor(position / width), F.lit(0))


def _repartition_by_chunk(
    rows: DataFrame, keys: Sequence[str], chunk_id: Column
) -> DataFrame:
    # Without an explicit count, AQE coalesces partitions by compressed size, putting too many narrow rows in one sort.
    return rows.repartition(
        get_shuffle_partitions(rows.sparkSession), *keys, chunk_id
    ).withColumn("_chunk", chunk_id)


def _cumulative_window(keys: Sequence[str], position: str, offset: int) -> WindowSpec:
    """Return a window over a chunk's rows up to and including the current position plus `offset`."""
    chunk_window = Window.partitionBy(*keys, "_chunk").orderBy(position)
    return chunk_window.rangeBetween(Window.unboundedPreceding, offset)


def _preceding_chunks_window(keys: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy("_chunk")
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _sum_over(column: str, window: WindowSpec) -> Column:
    return F.coalesce(F.sum(column).over(window), F.lit(0))


def group_by_chunks(
    rows: DataFrame, *columns: str, keys: Sequence[str], position: str, chunk_width: int
) -> GroupedData:
    """Group by keys, position and `columns`, using a shuffle that a subsequent `with_running_max` reuses.

    There is no map-side aggregation, so this is best suited to data with few rows per group.
    """
    return _repartition_by_chunk(
        rows, keys, _chunk_id(F.col(position), chunk_width)
    ).groupBy(*keys, "_chunk", position, *columns)


def with_running_sums(
    rows: DataFrame,
    columns: Sequence[str],
    *,
    keys: Sequence[str],
    position: str,
    chunk_width: int,
) -> DataFrame:
    """Add the per-key running sum `<column>_so_far`, including the current position, and total `<column>_overall`."""
    chunked = rows.withColumn("_chunk", _chunk_id(F.col(position), chunk_width))
    chunk_offsets = (
        chunked.groupBy(*keys, "_chunk")
        .agg(*(F.sum(name).alias(name) for name in columns))
        .select(
            *keys,
            "_chunk",
            *(
                _sum_over(name, _preceding_chunks_window(keys)).alias(f"{name}_so_far")
                for name in columns
            ),
            *(
                _sum_over(name, Window.partitionBy(*keys)).alias(f"{name}_overall")
                for name in columns
            ),
        )
    )
    window = _cumulative_window(keys, position, 0)
    running_sums = {
        f"{name}_so_far": F.col(f"{name}_so_far") + _sum_over(name, window)
        for name in columns
    }
    return (
        chunked.join(chunk_offsets, [*keys, "_chunk"])
        .withColumns(running_sums)
        .drop("_chunk")
    )


def with_running_max(
    rows: DataFrame,
    column: str,
    *,
    keys: Sequence[str],
    position: str,
    chunk_width: int,
    strictly_before: bool = False,
    wanted: str = "true",
) -> DataFrame:
    """Add `<column>_so_far`, the per-key maximum non-null value at or before the current position.

    If `column` is a struct whose first field is the position, this acts as an as-of join. Only rows
    matching the SQL predicate `wanted` are returned, and chunks with no matches skip the window.
    Rows from `group_by_chunks` keep their existing chunks, preserving their partitioning and order.
    """
    output_column = f"{column}_so_far"
    chunked = (
        rows
        if "_chunk" in rows.columns
        else rows.withColumn("_chunk", _chunk_id(F.col(position), chunk_width))
    )
    preceding_max = (
        chunked.groupBy(*keys, "_chunk")
        .agg(F.max(column).alias(column), F.expr(f"any({wanted}) AS _wanted"))
        .withColumn(output_column, F.max(column).over(_preceding_chunks_window(keys)))
        .filter("_wanted")
        .select(*keys, "_chunk", output_column)
    )
    chunk_running_max = F.max(column).over(
        _cumulative_window(keys, position, -1 if strictly_before else 0)
    )
    joined = chunked.join(preceding_max, [*keys, "_chunk"])
    return (
        joined.withColumn(output_column, F.greatest(output_column, chunk_running_max))
        .filter(wanted)
        .drop("_chunk")
    )


def with_trailing_sum(
    rows: DataFrame,
    column: str,
    *,
    keys: Sequence[str],
    position: str,
    back: tuple[int, int],
    chunk_width: int,
    all_partitions: bool = False,
) -> DataFrame:
    """Add `<column>_trailing`, the per-key sum from `back[0]` to `back[1]` positions earlier, inclusive.

    Rows near the end of a chunk are replicated into the next one, so chunks are processed independently.
    The sum is the difference of two cumulative frames, because Spark recomputes a sliding frame for each row.
    `all_partitions` prevents Spark from coalescing small partitions, for inputs with very many narrow rows.
    """
    max_lookback, min_lookback = back
    source_chunk = _chunk_id(F.col(position), chunk_width)
    target_chunks = F.sequence(
        source_chunk, _chunk_id(F.col(position) + max_lookback, chunk_width)
    )
    sum_through_end = _sum_over(
        column, _cumulative_window(keys, position, -min_lookback)
    )
    sum_before_start = _sum_over(
        column, _cumulative_window(keys, position, -max_lookback - 1)
    )
    chunked = rows.withColumn("_chunk", F.explode(target_chunks))
    if all_partitions:
        chunked = _repartition_by_chunk(chunked, keys, F.col("_chunk"))
    summed = chunked.withColumn(
        f"{column}_trailing", sum_through_end - sum_before_start
    )
    return summed.filter(F.col("_chunk") == source_chunk).drop("_chunk")


def with_previous_row(
    rows: DataFrame, *, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add `previous`, a struct of the `order` columns of the key's preceding row, or null for its first row.

    `order` must start with a timestamp column. Rows with equal `keys` and `order` values must be exact duplicates.
    Only the first row of each chunk goes through the per-key window, carrying the chunk's last values.
    """
    chunk_window = Window.partitionBy(*keys, "_chunk").orderBy(*order)
    full_chunk_window = chunk_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    chunked = _repartition_by_chunk(
        rows, keys, period_number(order[0], _NEIGHBOUR_CHUNK_MS)
    ).withColumns(
        {
            "previous": F.struct(
                *(F.lag(name).over(chunk_window).alias(name) for name in order)
            ),
            "_last": F.struct(
                *(F.last(name).over(full_chunk_window).alias(name) for name in order)
            ),
            "_place": F.row_number().over(chunk_window),
        }
    )
    previous_chunk_last = F.lag("_last").over(
        Window.partitionBy(*keys).orderBy(order[0])
    )
    first_rows = chunked.filter("_place = 1").withColumn(
        "previous", previous_chunk_last
    )
    return (
        chunked.filter("_place > 1")
        .unionByName(first_rows)
        .drop("_chunk", "_last", "_place")
    )


def repartition_for_explode(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition rows before an explode, so Spark does not coalesce the small input into too few tasks."""
    return rows.repartition(get_shuffle_partitions(rows.sparkSession), *keys)


def replicate_rows(rows: DataFrame, count_column: str) -> DataFrame:
    """Repeat each row `count_column` times, exploding in batches to bound array size. Counts must be at least 1."""
    batches = rows.withColumn(
        "_done",
        F.expr(f"explode(sequence(0, {count_column} - 1, {_MAX_COPIES_PER_ARRAY}))"),
    )
    copy_index = F.expr(
        f"explode(sequence(1, least({count_column} - _done, {_MAX_COPIES_PER_ARRAY})))"
    )
    return batches.withColumn("_copy", copy_index).drop(count_column, "_done", "_copy")


def salt_bucket(*columns: str) -> Column:
    """Return a deterministic salt in [0, `NUM_SALT_BUCKETS`), hashed from columns that vary within a group."""
    return F.pmod(F.xxhash64(*columns), F.lit(NUM_SALT_BUCKETS))


def with_group_aggregates(
    rows: DataFrame,
    *,
    keys: Sequence[str],
    salt_from: Sequence[str],
    **aggregates: tuple[Callable[[Column | str], Column], Column | str],
) -> DataFrame:
    """Add aggregates over the row's whole group, each given as `name=(F.sum | F.min | F.max, value)`.

    Groups are salted with a hash of the `salt_from` columns, which should vary within a group.
    """
    salted = rows.withColumn("_salt", salt_bucket(*salt_from))
    group_window = Window.partitionBy(*keys)
    group_aggregates = (
        salted.groupBy(*keys, "_salt")
        .agg(
            *(
                agg_func(value).alias(name)
                for name, (agg_func, value) in aggregates.items()
            )
        )
        .withColumns(
            {
                name: agg_func(name).over(group_window)
                for name, (agg_func, _) in aggregates.items()
            }
        )
    )
    return salted.join(group_aggregates, [*keys, "_salt"]).drop("_salt")


def top_n_per_group(
    rows: DataFrame, n: int, *, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the top `n` rows per key with their 1-based rank, `place`. Spark applies a partial limit pre-shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("place", row_number).filter(F.col("place") <= n)


def with_global_row_number(rows: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Add `number`, a 0-based global row number, using a distributed sort."""
    id_columns = {
        "_chunk": F.spark_partition_id(),
        "_id": F.monotonically_increasing_id(),
    }
    sorted_rows = materialize(rows.orderBy(*order).withColumns(id_columns))
    offsets = (
        sorted_rows.groupBy("_chunk")
        .agg(F.count("*").alias("_rows"), F.min("_id").alias("_first"))
        .select(
            "_chunk",
            (_sum_over("_rows", _preceding_chunks_window([])) - F.col("_first")).alias(
                "_offset"
            ),
        )
    )
    return sorted_rows.join(offsets, "_chunk").selectExpr(
        *rows.columns, "_id + _offset AS number"
    )

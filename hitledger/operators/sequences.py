"""Frequent subsequence mining with PrefixSpan (Pei et al., ICDE 2001), implemented with joins.

For each frequent prefix, a short sequence is represented by its suffix after the earliest match. Identical
suffixes are aggregated into one row, so iterations get cheaper and never rescan the events.

Long sequences are never collected into a single row, so a sequence with a large share of all events is safe.
Instead, one row per sequence and frequent prefix tracks the end position of the earliest match.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hitledger.sources.scratch import materialize, materialize_with_count

_POSITIONS_PER_CHUNK = 1 << 18
_EVENTS_PER_SHORT_SEQUENCE = 64


def _split_by_sequence_length(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split events into those of short and long sequences, adding the chunk ID as `stretch`."""
    materialized = materialize(events.select("sequence", "position", "item").dropna())
    events = materialized.withColumn(
        "stretch", F.floor(F.col("position") / _POSITIONS_PER_CHUNK)
    )
    # Joining on the sequence alone would send all events of a long sequence to one task.
    join_keys = ["sequence", "stretch"]
    long_sequence_keys = materialize(
        events.groupBy(*join_keys)
        .count()
        .withColumn("length", F.sum("count").over(Window.partitionBy("sequence")))
        .filter(F.col("length") > _EVENTS_PER_SHORT_SEQUENCE)
        .select(*join_keys)
    )
    return events.join(long_sequence_keys, join_keys, "anti"), events.join(
        long_sequence_keys, join_keys, "semi"
    )


def _build_initial_suffixes(events: DataFrame) -> DataFrame:
    """Return one row per sequence, with an empty `prefix` and all of its items as the suffix `rest`."""
    # Repartition first: a map-side collect_list would sort and spill each task's entire input.
    return (
        events.repartition("sequence")
        .groupBy("sequence")
        .agg(F.expr("sort_array(collect_list(struct(position, item))).item AS rest"))
        .selectExpr("slice(rest, 1, 0) AS prefix", "rest", "1L AS sequences")
    )


def _project_suffixes(extendable_suffixes: DataFrame) -> DataFrame:
    """Extend each prefix by each of its frequent `followers`, and count `sequences` per new prefix and suffix.

    Items that are infrequent after a prefix cannot be frequent after its extensions, so they are pruned.
    """
    return (
        extendable_suffixes.selectExpr(
            "prefix",
            "filter(rest, item -> array_contains(followers, item)) AS rest",
            "sequences",
        )
        .withColumn("item", F.explode(F.array_distinct("rest")))
        .withColumn("at", F.expr("int(array_position(rest, item))"))
        .filter("at < size(rest)")
        .selectExpr(
            "array_append(prefix, item) AS prefix",
            "slice(rest, at + 1, size(rest)) AS rest",
            "sequences",
        )
        .groupBy("prefix", "rest")
        .agg(F.sum("sequences").alias("sequences"))
    )


def _build_position_chunks(events: DataFrame) -> DataFrame:
    """Collect `positions` per sequence and item into bounded chunks, each covering the range (`after`, `last`]."""
    return (
        events.groupBy("sequence", "item", "stretch")
        .agg(
            F.collect_list("position").alias("positions"),
            F.max("position").alias("last"),
        )
        .withColumn(
            "after",
            F.lag("last").over(
                Window.partitionBy("sequence", "item").orderBy("stretch")
            ),
        )
        .drop("stretch")
    )


def _find_frequent_extensions(
    suffixes: DataFrame, candidates: DataFrame, min_support: int
) -> DataFrame:
    """Return the (`prefix`, `item`) pairs whose support, `sequences`, is at least `min_support`.

    `candidates` has one row per pair for each long sequence that contains it.
    """
    return (
        suffixes.selectExpr(
            "prefix", "explode(array_distinct(rest)) AS item", "sequences"
        )
        .union(candidates.selectExpr("prefix", "item", "1L AS sequences"))
        .groupBy("prefix", "item")
        .agg(F.sum("sequences").alias("sequences"))
        .filter(F.col("sequences") >= min_support)
    )


def find_frequent_subsequences(events: DataFrame, min_support: int) -> DataFrame:
    """Return each ordered `pattern` of two or more items whose support, `sequences`, is at least `min_support`.

    `events` has distinct rows of `sequence`, an integer `position` and `item`. Events at the same
    position are ordered by item. Patterns may skip events and have no maximum length.
    """
    short_events, long_events = _split_by_sequence_length(events)
    suffixes = materialize(_build_initial_suffixes(short_events))
    position_chunks = materialize(_build_position_chunks(long_events))
    initial_candidates = position_chunks.filter("after IS NULL").withColumn(
        "prefix", F.array()
    )
    frequent_items = materialize(
        _find_frequent_extensions(suffixes, initial_candidates, min_support)
    )
    position_chunks = position_chunks.join(frequent_items, "item", "semi")
    # Each collected list is bounded: at most one entry per frequent item.
    last_positions = materialize(
        position_chunks.groupBy("sequence", "item")
        .agg(F.max("last").alias("last"))
        .groupBy("sequence")
        .agg(F.collect_list(F.struct("item", "last")).alias("reach"))
    )

    matches = position_chunks.filter("after IS NULL").selectExpr(
        "sequence", "array(item) AS prefix", "array_min(positions) AS end"
    )
    followers_agg = F.collect_list("item").alias("followers")
    # Use a cross join: every prefix is still empty, so joining on it would have a single join key.
    extendable_suffixes = suffixes.crossJoin(frequent_items.agg(followers_agg))
    pattern_dfs = []
    while True:
        suffixes = materialize(_project_suffixes(extendable_suffixes))
        candidates = (
            matches.join(last_positions, "sequence")
            .selectExpr("sequence", "prefix", "end", "inline(reach)")
            .withColumn(
                "earliest", F.expr("IF(item > element_at(prefix, -1), end, end + 1)")
            )
            .filter("last >= earliest")
            .select("sequence", "prefix", "item", "earliest")
        )
        extensions, num_extensions = materialize_with_count(
            _find_frequent_extensions(suffixes, candidates, min_support)
        )
        pattern_dfs.append(
            extensions.selectExpr("array_append(prefix, item) AS pattern", "sequences")
        )
        if not num_extensions:
            return reduce(DataFrame.union, pattern_dfs)
        extendable_suffixes = suffixes.join(
            extensions.groupBy("prefix").agg(followers_agg), "prefix"
        )
        matches = materialize(
            candidates.join(extensions, ["prefix", "item"], "semi")
            .join(position_chunks, ["sequence", "item"])
            .filter("last >= earliest AND (after IS NULL OR after < earliest)")
            .withColumn(
                "end", F.expr("array_min(filter(positions, at -> at >= earliest))")
            )
            .selectExpr("sequence", "array_append(prefix, item) AS prefix", "end")
        )

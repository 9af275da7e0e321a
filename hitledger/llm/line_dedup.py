"""Deduplicate lines shared by many documents, such as menus and footers, using only SQL functions.

Line hashes are range-partitioned and sorted by document and position, and the first document for each
hash keeps the line. The result is a compressed bitmap per document, computed without shuffling any text.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hitledger.llm.keys import (
    ROW_KEY,
    ascii_lower,
    document_columns,
    text_hash,
    hash128,
    with_decisions,
)
from hitledger.session import get_shuffle_partitions
from hitledger.sources.scratch import materialize

_ASCII_WHITESPACE = " \t\n\x0b\x0c\r"
_SALTED_HASH_KEY = ("high", "low", "slice")


def _split_lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _hash_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """Return each line's `position` and hash. The hash is null if the normalized line is shorter than `min_chars`."""
    lines = docs.select(
        "doc_id", text_hash(), _split_lines(ascii_lower(F.col("text"))).alias("lines")
    )
    keys = F.transform("lines", lambda line: F.btrim(line, F.lit(_ASCII_WHITESPACE)))
    hashes = F.transform(
        keys, lambda key: F.when(F.length(key) >= min_chars, hash128(key))
    )
    hashed_docs = materialize(lines.select(*ROW_KEY, hashes.alias("hashes")))
    return hashed_docs.select(
        *ROW_KEY,
        F.size("hashes").alias("n_lines"),
        F.posexplode("hashes").alias("position", "hash"),
    ).select(*ROW_KEY, "n_lines", "position", "hash.*")


def _rank_lines(lines: DataFrame) -> DataFrame:
    """Add the dense `rank` of each line's document within its line hash and salt bucket (`slice`)."""
    doc_order = [F.desc("doc_id"), F.desc("text_hash")]
    sorted_lines = lines.repartitionByRange(*_SALTED_HASH_KEY).sortWithinPartitions(
        *_SALTED_HASH_KEY, *doc_order, "position"
    )
    return sorted_lines.withColumn(
        "rank",
        F.dense_rank().over(Window.partitionBy(*_SALTED_HASH_KEY).orderBy(*doc_order)),
    )


def _find_lines_to_drop(lines: DataFrame, min_docs: int) -> DataFrame:
    """Find the duplicate lines to drop, using two-stage ranking to avoid skew.

    Each hash is salted into as many buckets as there are shuffle partitions, so very common lines
    are spread evenly across tasks. Only the top `min_docs` documents per bucket are then ranked
    globally, in bucket -1. The rest are already known to be duplicates and stay in their buckets.
    """
    num_buckets = get_shuffle_partitions(lines.sparkSession)
    local_ranks = _rank_lines(
        lines.withColumn("slice", F.pmod(F.xxhash64(*ROW_KEY), F.lit(num_buckets)))
    )
    global_ranks = _rank_lines(
        local_ranks.withColumn(
            "slice", F.expr(f"IF(rank <= {min_docs}, -1, slice)")
        ).drop("rank")
    )
    with_doc_counts = global_ranks.withColumn(
        "documents", F.max("rank").over(Window.partitionBy(*_SALTED_HASH_KEY))
    )
    return with_doc_counts.filter(
        f"slice >= 0 OR (rank > 1 AND documents >= {min_docs})"
    )


def build_keep_bitmaps(
    docs: DataFrame, min_chars: int = 20, min_docs: int = 3
) -> DataFrame:
    """Return `doc_id`, `text_hash`, `n_lines`, `n_dropped` and a `keep` bitmap for each document.

    Lines are normalized by trimming ASCII whitespace and lowercasing A-Z. A normalized line of at least
    `min_chars` code points that appears in at least `min_docs` documents is kept only in the one with the
    largest id, which retains every occurrence. Line `i` is kept if bit `i % 64` of `keep[i // 64]` is set.
    Entries are sorted and words with all bits set are omitted, so an unchanged document has an empty map.

    A null or empty text counts as one empty line, and long texts are not truncated. Rows with the same
    id and text count as one document. Ties on id are broken by text hash, and a null id sorts
    lowest. Other columns are ignored. Empty input returns no rows.
    """
    if min_docs < 1:
        raise ValueError("min_docs must be at least 1.")
    lines = _hash_lines(docs, min_chars)
    dropped_lines = _find_lines_to_drop(
        lines.filter("high IS NOT NULL").drop("n_lines"), min_docs
    )
    drop_bits = dropped_lines.selectExpr(
        *ROW_KEY, "int(position div 64) AS word", "shiftleft(1L, position % 64) AS bit"
    )
    line_counts = lines.filter("position = 0").select(*ROW_KEY, "n_lines")
    bitmap_words = (
        drop_bits.unionByName(line_counts, allowMissingColumns=True)
        .repartition(*ROW_KEY)
        .groupBy(*ROW_KEY, "word")
        .agg(F.bit_or("bit").alias("dropped"), F.max("n_lines").alias("n_lines"))
    )
    entry = F.when(
        F.col("word").isNotNull(), F.struct("word", F.bitwise_not("dropped"))
    )
    return bitmap_words.groupBy(*ROW_KEY).agg(
        F.max("n_lines").cast("long").alias("n_lines"),
        F.coalesce(F.sum(F.bit_count("dropped")), F.lit(0)).alias("n_dropped"),
        F.map_from_entries(F.sort_array(F.collect_list(entry))).alias("keep"),
    )


def _expand_bitmap(bitmap: Column) -> Column:
    """Expand a sparse bitmap into a dense array up to its last entry, filling gaps with all-ones words."""

    def fill_gap(word: Column, entry_index: Column) -> Column:
        key = F.get(F.map_keys(bitmap), entry_index)
        prev_key = F.get(F.map_keys(bitmap), entry_index - 1)
        return F.array_append(
            F.array_repeat(F.lit(-1).cast("long"), F.coalesce(key - prev_key - 1, key)),
            word,
        )

    return F.flatten(F.transform(F.map_values(bitmap), fill_gap))


def apply_keep_bitmap(text: Column, bitmap: Column) -> Column:
    """Keep only the lines of `text` whose bit is set. Null texts and texts with no dropped lines are unchanged."""

    def filter_lines(words: Column) -> Column:
        def should_keep(_: Column, position: Column) -> Column:
            return (
                F.getbit(
                    F.coalesce(F.get(words, F.shiftright(position, 6)), F.lit(-1)),
                    position % 64,
                )
                == 1
            )

        return F.array_join(F.filter(_split_lines(text), should_keep), "\n")

    # Spark map lookups are linear scans, so use an array. Passing it as a lambda argument builds it once for all lines.
    return F.when(
        F.size(bitmap) > 0,
        F.transform(F.array(_expand_bitmap(bitmap)), filter_lines)[0],
    ).otherwise(text)


def drop_repeated_lines(
    docs: DataFrame, min_chars: int = 20, min_docs: int = 3
) -> DataFrame:
    """Deduplicate lines in `text` using `build_keep_bitmaps`, keeping all rows and columns. Texts may become empty."""
    bitmaps = build_keep_bitmaps(docs, min_chars, min_docs).filter("n_dropped > 0")
    deduplicated_text = apply_keep_bitmap(F.col("doc.text"), F.col("decision.keep"))
    return with_decisions(docs, bitmaps).select(
        document_columns(docs, {"text": deduplicated_text})
    )

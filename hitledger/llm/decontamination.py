"""Detect benchmark contamination in a corpus with a prefix-filtered set join, using only SQL functions.

Each window of a benchmark item is a set of `m` positional shingles. A document span that contains
`needed` of them must contain at least one of any `m - needed + 1`, so the join uses only that many,
choosing the rarest in the corpus. The corpus is scanned once, and full texts are never shuffled.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hitledger.llm.keys import (
    ROW_KEY,
    ascii_lower,
    explode_salts,
    salt,
    salt_bitmap,
    text_hash,
    without,
)
from hitledger.operators.windows import replicate_rows
from hitledger.sources.scratch import materialize

# Matches any ASCII character except digits and lowercase letters.
_SEPARATOR = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]"
# Caps the Bloom filter at this many (slot, bits) rows, regardless of benchmark size.
_BLOOM_SLOTS = 1 << 20


def _split_words() -> Column:
    tokens = F.split(ascii_lower(F.coalesce("text", F.lit(""))), _SEPARATOR)
    return F.filter(tokens, lambda token: token != "").alias("words")


def _shingle_hash(words_col: str, start_col: str, max_width: int) -> Column:
    """Hash `width` words starting at `start_col`. Null padding up to `max_width` does not affect the hash."""
    return F.xxhash64(
        *(
            F.expr(f"IF({i} < width, get({words_col}, {start_col} + {i}), NULL)")
            for i in range(max_width)
        )
    )


def _bloom_slot() -> Column:
    return F.col("shingle").bitwiseAND(_BLOOM_SLOTS - 1)


def _bloom_mask() -> Column:
    return F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(shingle, {shift}) & 63))"
            for shift in (40, 46, 52)
        )
    )


def _build_window_shingles(
    benchmark: DataFrame, window_words: int, shingle_words: int
) -> DataFrame:
    """Return one row per `shingle` and `offset` for each distinct window (`passage`) of each benchmark item."""
    starts_sql = f"sequence(1, greatest(size(words) - {window_words} + 1, 1))"
    passages = F.expr(
        f"transform({starts_sql}, start -> slice(words, start, {window_words}))"
    )
    return (
        benchmark.select("item_id", _split_words())
        .select("item_id", F.explode(passages).alias("passage"))
        .filter(F.size("passage") > 0)
        .distinct()
        .withColumn("width", F.least(F.size("passage"), F.lit(shingle_words)))
        .withColumn("n_shingles", F.size("passage") - F.col("width") + 1)
        .withColumn("offset", F.expr("explode(sequence(0, n_shingles - 1))"))
        .withColumn("shingle", _shingle_hash("passage", "offset", shingle_words))
    )


def _find_candidate_shingles(
    docs: DataFrame, shingles: DataFrame, window_words: int, shingle_words: int
) -> DataFrame:
    """Return document shingles that pass the Bloom filter, with the surrounding `context` needed to verify a match.

    One row per document is flagged as `opening` and is retained even if it has no context.
    """
    widths = sorted(
        {
            shingle_words,
            *(row.width for row in shingles.select("width").distinct().collect()),
        }
    )
    bloom_filter = shingles.groupBy(_bloom_slot().alias("slot")).agg(
        F.bit_or(_bloom_mask()).alias("bits")
    )
    is_candidate = F.col("bits").bitwiseAND(_bloom_mask()) == _bloom_mask()
    is_first_shingle = F.expr(f"coalesce(position, 0) = 0 AND width = {shingle_words}")
    lookback = F.least("position", F.lit(window_words - shingle_words))
    return (
        docs.select("doc_id", text_hash(), _split_words())
        .select("*", F.posexplode_outer("words").alias("position", "word"))
        .withColumn("width", F.explode(F.lit(widths)))
        .withColumn("shingle", _shingle_hash("words", "position", shingle_words))
        .join(F.broadcast(bloom_filter), _bloom_slot() == F.col("slot"), "left")
        .filter(is_candidate | is_first_shingle)
        .select(
            *ROW_KEY,
            F.size("words").alias("n_words"),
            is_first_shingle.alias("opening"),
            "position",
            "shingle",
            lookback.alias("lead"),
            F.when(
                is_candidate,
                F.slice(
                    "words", F.col("position") - lookback + 1, lookback + window_words
                ),
            ).alias("context"),
        )
    )


def _build_prefix_index(
    shingles: DataFrame, occurrences: DataFrame, min_containment: float
) -> DataFrame:
    """Return each window's rarest shingles, replicated per salt. Every match must contain at least one of them."""
    frequencies = occurrences.groupBy("shingle").agg(
        F.count("*").alias("frequency"), salt_bitmap()
    )
    by_rarity = Window.partitionBy("item_id", "passage").orderBy(
        F.asc_nulls_first("frequency"), "shingle", "offset"
    )
    ranked = shingles.join(frequencies, "shingle", "left").withColumns(
        {
            "needed": F.ceil(F.col("n_shingles") * min_containment - 1e-9),
            "rarity": F.row_number().over(by_rarity),
        }
    )
    return explode_salts(
        ranked.filter("rarity <= n_shingles - needed + 1 AND frequency > 0")
    )


def _verify_matches(occurrences: DataFrame, prefix_index: DataFrame) -> DataFrame:
    """Return the word `span` and `item_id` of each candidate match that meets the containment threshold."""
    candidates = occurrences.join(prefix_index, ["shingle", "salt"])
    has_enough_words = F.expr("n_words >= size(passage)")
    is_in_bounds = F.expr(
        "position >= offset AND n_words - position >= size(passage) - offset"
    )
    shingle_match_sql = (
        "i -> slice(context, lead - offset + i, width) = slice(passage, i, width)"
    )
    meets_threshold = F.expr(
        f"size(filter(sequence(1, n_shingles), {shingle_match_sql})) >= needed"
    )
    return candidates.filter(
        F.when(has_enough_words & is_in_bounds, meets_threshold)
    ).selectExpr(
        *ROW_KEY,
        "item_id",
        "struct(position - offset AS start, position - offset + size(passage) AS end) AS span",
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shingle_words: int = 5,
    min_containment: float = 1.0,
) -> DataFrame:
    """Return `doc_id`, `text_hash`, `n_words`, `n_hit`, `item_ids` and matched word `spans` for each row of `docs`.

    Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. A window is
    `window_words` consecutive words of a benchmark item (`item_id`, `text`), or the whole item if it
    is shorter. It matches a span of equal length that has at least `min_containment` of its shingles
    at the same offsets; 1 requires an exact match. `n_hit` counts the words covered by any match.

    Null and empty texts have no words, and long texts are not truncated. Duplicate documents each
    produce a row, even with a null id. Duplicate items count once. An item with a null id can match
    but is omitted from `item_ids`. Other columns are ignored. An empty benchmark matches nothing,
    and an empty corpus returns no rows.
    """
    if not 1 <= shingle_words <= window_words or not 0 < min_containment <= 1:
        raise ValueError(
            "Expected 1 <= shingle_words <= window_words and 0 < min_containment <= 1."
        )
    shingles = materialize(
        _build_window_shingles(benchmark, window_words, shingle_words)
    )
    candidates = materialize(
        _find_candidate_shingles(docs, shingles, window_words, shingle_words)
    )
    occurrences = candidates.filter("context IS NOT NULL").withColumn(
        "salt", salt(*ROW_KEY, "position")
    )
    matches = _verify_matches(
        occurrences, _build_prefix_index(shingles, occurrences, min_containment)
    )

    word_counts = candidates.filter("opening").select(*ROW_KEY, "n_words")
    doc_matches = (
        word_counts.unionByName(matches, allowMissingColumns=True)
        .groupBy(*ROW_KEY)
        .agg(
            F.count("n_words").alias("copies"),
            F.max("n_words").cast("long").alias("n_words"),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
            F.sort_array(F.collect_set("span")).alias("spans"),
        )
    )
    hit_positions = F.expr(
        "array_distinct(flatten(transform(spans, span -> sequence(span.start, span.end - 1))))"
    )
    return replicate_rows(doc_matches, "copies").select(
        *ROW_KEY,
        "n_words",
        F.size(hit_positions).cast("long").alias("n_hit"),
        "item_ids",
        "spans",
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Return the rows of `docs` with no benchmark match, unchanged. `options` are passed to `find_contamination`."""
    contaminated = find_contamination(docs, benchmark, **options).filter(
        F.size("spans") > 0
    )
    return without(docs, materialize(contaminated.select(*ROW_KEY)))

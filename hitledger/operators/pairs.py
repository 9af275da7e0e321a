"""Frequent pair mining: exact co-occurrence counts for items that share several baskets.

Pairs in small baskets are enumerated directly. Doing that for a crawler's baskets would dominate the
job's cost, so each item instead has a posting list of its large baskets, sorted by ascending size:

* Items below the minimum support are pruned before any pairs are generated.
* For a candidate pair from small baskets, the size of the intersection of its posting lists is added to its count.
* Pairs that reach the minimum support on large baskets alone are found with a tiled self-join. Baskets are
  grouped into lanes of 64, with one bitmask per item, so a single test covers all baskets in a lane. A task
  emits a pair only if it is frequent, and only from the lane of its first shared basket.
* Prefix filtering (Chaudhuri, Ganti and Kaushik, ICDE 2006): the first of `n` shared baskets cannot be
  among the `n - 1` largest of either item, so an item is excluded from lanes where it has only those.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitledger.operators.windows import repartition_for_explode
from hitledger.sources.scratch import materialize

_BASKETS_PER_LANE = 64
_TILE_SIZE_IN_BLOCKS = 4


def _index_frequent_keys(
    basket_items: DataFrame, key: str, count_col: str, min_count: int
) -> DataFrame:
    """Return `key` values with at least `min_count` rows, their count in `count_col`, and a `<key>_id` in count order."""
    counts = (
        basket_items.groupBy(key)
        .agg(F.count("*").alias(count_col))
        .filter(F.col(count_col) >= min_count)
    )
    return materialize(
        counts.orderBy(count_col, key).withColumn(
            f"{key}_id", F.monotonically_increasing_id()
        )
    )


def _count_small_basket_pairs(
    basket_items: DataFrame, postings: DataFrame, min_support: int
) -> DataFrame:
    """Return the frequent pairs `a` < `b` that share a small basket, with their total support as `baskets`."""
    pairs = (
        repartition_for_explode(basket_items, "basket")
        .groupBy("basket")
        .agg(F.collect_list("item").alias("items"))
        .selectExpr("items", "explode(items) AS a")
        .selectExpr("a", "explode(items) AS b")
        .filter("a < b")
        .groupBy("a", "b")
        .count()
    )
    for side in "ab":
        pairs = pairs.join(postings.toDF(side, f"{side}_large"), side, "left")
    totals = pairs.selectExpr(
        "a",
        "b",
        "count + zeroifnull(array_size(array_intersect(a_large, b_large))) AS baskets",
    )
    return totals.filter(F.col("baskets") >= min_support)


def count_large_basket_pairs(
    postings: DataFrame, min_support: int, tile_side: int
) -> DataFrame:
    """Count shared `baskets` for frequent pairs `a` < `b` from each `item`'s sorted `large` list. No pair is shuffled."""
    masks = (
        postings.selectExpr(
            "item", "size(large) AS baskets", "posexplode(large) AS (place, basket)"
        )
        .withColumn("bit", F.expr(f"shiftleft(1L, int(basket % {_BASKETS_PER_LANE}))"))
        .groupBy("item", F.expr(f"basket div {_BASKETS_PER_LANE} AS lane"))
        .agg(
            F.expr("bit_or(bit) AS mask"),
            F.expr(f"bit_or(IF(place + {min_support} <= baskets, bit, 0)) AS prefix"),
        )
        .filter("prefix != 0")
    )
    blocks_per_lane = masks.groupBy("lane").agg(
        F.ceil(F.count("*") / tile_side).alias("blocks")
    )
    replicated_blocks = (
        masks.join(postings, "item")
        .join(blocks_per_lane, "lane")
        .groupBy("lane", "blocks", F.expr("pmod(xxhash64(item), blocks) AS block"))
        .agg(F.collect_list(F.struct("item", "mask", "prefix", "large")).alias("items"))
        .selectExpr("*", "explode(sequence(0L, blocks - 1)) AS other")
        .withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
    )
    tile_keys = ["lane", "low", "high"]
    max_support_outside_lane = (
        "least(size(x.large) - bit_count(x.mask), size(y.large) - bit_count(y.mask))"
    )
    can_reach_support = (
        f"bit_count(x.mask & y.mask) + {max_support_outside_lane} >= {min_support}"
    )
    return (
        repartition_for_explode(replicated_blocks, *tile_keys)
        .groupBy(*tile_keys)
        .agg(F.collect_list("items").alias("sides"))
        .selectExpr("lane", "low = high AS diagonal", "sides", "explode(sides[0]) AS x")
        .selectExpr(
            "lane", "diagonal", "x", "explode(get(sides, IF(diagonal, 0, 1))) AS y"
        )
        .filter(
            f"(x.prefix & y.prefix) != 0 AND (NOT diagonal OR x.item < y.item) AND {can_reach_support}"
        )
        .withColumn("shared", F.array_intersect("x.large", "y.large"))
        .filter(
            f"size(shared) >= {min_support} AND get(shared, 0) div {_BASKETS_PER_LANE} = lane"
        )
        .selectExpr(
            "least(x.item, y.item) AS a",
            "greatest(x.item, y.item) AS b",
            "bigint(size(shared)) AS baskets",
        )
    )


def find_frequent_pairs(
    basket_items: DataFrame, min_support: int, block_size: int = 256
) -> DataFrame:
    """Find item pairs that share at least `min_support` baskets, given distinct (`basket`, `item`) rows.

    Returns `a` < `b`, the pair's support as `baskets`, and each item's support as `a_baskets` and `b_baskets`.
    Baskets with more than `block_size` items are treated as large. `basket_items` is read more than once,
    so materialize it first if it is expensive to compute.
    """
    items = _index_frequent_keys(basket_items, "item", "item_baskets", min_support)
    baskets = _index_frequent_keys(basket_items, "basket", "basket_size", 2)
    joined = basket_items.join(items, "item").join(baskets, "basket")
    indexed = materialize(
        joined.selectExpr("basket_id AS basket", "basket_size", "item_id AS item")
    )

    is_large = F.col("basket_size") > block_size
    postings = materialize(
        indexed.filter(is_large)
        .groupBy("item")
        .agg(F.expr("sort_array(collect_list(basket)) AS large"))
    )
    pairs = (
        _count_small_basket_pairs(indexed.filter(~is_large), postings, min_support)
        .union(
            count_large_basket_pairs(
                postings, min_support, _TILE_SIZE_IN_BLOCKS * block_size
            )
        )
        .groupBy("a", "b")
        .agg(F.max("baskets").alias("baskets"))
    )
    for side, alias in (("a", "x"), ("b", "y")):
        pairs = pairs.join(
            items.selectExpr(
                f"item_id AS {side}", f"struct(item, item_baskets) AS {alias}"
            ),
            side,
        )
    return pairs.selectExpr(
        "baskets", "least(x, y) AS low", "greatest(x, y) AS high"
    ).selectExpr(
        "low.item AS a",
        "high.item AS b",
        "baskets",
        "low.item_baskets AS a_baskets",
        "high.item_baskets AS b_baskets",
    )

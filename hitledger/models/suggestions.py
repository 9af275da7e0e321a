"""Recommendations of pages that a user has not viewed yet.

A page's score is its distinct viewer count, boosted by the user's affinity for its section (the
first path segment) relative to the site average. The ranking within a section is therefore the
same for all users, so each user's exact top N comes from the first entries of a few shared ranked
lists. The cost scales with the number of views rather than with users times pages.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitledger.operators.derived import page_views
from hitledger.operators.windows import (
    with_global_row_number,
    repartition_for_explode,
    top_n_per_group,
)
from hitledger.sources.scratch import materialize

# Key of the list that ranks all pages. It cannot collide with a section name because paths contain no spaces.
_SITE_WIDE_KEY = " "
_ENTRIES_PER_SLICE = 10_000


def _explode_list_keys(rows: DataFrame) -> DataFrame:
    """Emit each row twice, with `list` set to its path's section and to the site-wide key."""
    return rows.withColumn(
        "list",
        F.explode(F.array(F.substring_index("path", "/", 2), F.lit(_SITE_WIDE_KEY))),
    )


def _generate_candidates(
    views: DataFrame, list_stats: DataFrame, count: int, prior_views: float
) -> DataFrame:
    """Return the row `number` and list `boost` of every entry that could rank in a user's top `count`."""
    candidate_ranges = (
        _explode_list_keys(views)
        .groupBy("user_id", "list")
        .agg(F.count("*").alias("seen"))
        .join(list_stats, "list")
        .selectExpr(
            "user_id",
            f"IF(list = '{_SITE_WIDE_KEY}', 1, 1 + seen / ({prior_views} * usual_share)) AS boost",
            "head",
            # This range contains at least `count` unseen pages, unless the list is too short.
            f"least(tail, head + seen + {count - 1}) AS last",
        )
    )
    # A crawler's range covers most of a list, so slice it across tasks to avoid skew.
    slices = candidate_ranges.selectExpr(
        "* EXCEPT (head)",
        f"explode(sequence(head, last, {_ENTRIES_PER_SLICE})) AS first",
    )
    return repartition_for_explode(slices, "user_id", "first").selectExpr(
        "user_id",
        "boost",
        f"explode(sequence(first, least(last, first + {_ENTRIES_PER_SLICE - 1}))) AS number",
    )


def recommend_pages(
    logs: DataFrame, train_before: datetime, count: int = 10, prior_views: float = 20
) -> DataFrame:
    """For each user active before `train_before`, return the top `count` paths they had not viewed by then.

    `prior_views` is the number of distinct pages a user must have viewed for their own section
    affinity to carry the same weight as the site average.
    """
    views = materialize(
        page_views(logs)
        .filter(F.col("event_time") < F.lit(train_before))
        .select("user_id", "path")
        .distinct()
    )
    viewer_counts = _explode_list_keys(
        views.groupBy("path").agg(F.count("*").alias("viewers"))
    )
    ranked_pages = materialize(
        with_global_row_number(viewer_counts, ["list", F.desc("viewers"), "path"])
    )
    list_stats = materialize(
        ranked_pages.groupBy("list").agg(
            F.expr("min(number) AS head"),
            F.expr("max(number) AS tail"),
            F.expr(f"sum(viewers) / {views.count()} AS usual_share"),
        )
    )
    scored_candidates = (
        _generate_candidates(views, list_stats, count, prior_views)
        .join(ranked_pages, "number")
        .groupBy("user_id", "path")
        .agg(F.expr("max(viewers * boost) AS score"))
        .join(views, ["user_id", "path"], "anti")
    )
    recommendations = top_n_per_group(
        scored_candidates, count, keys=["user_id"], order=[F.desc("score"), "path"]
    )
    return recommendations.select("user_id", "place", "path")

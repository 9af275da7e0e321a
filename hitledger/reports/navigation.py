"""Clickstream reports on how visitors navigate the site."""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitledger.functions.requests import is_asset
from hitledger.functions.times import HOUR_MS, MINUTE_MS, period_number, utc_date
from hitledger.operators import graphs
from hitledger.operators.derived import page_views, get_user_requests, with_path
from hitledger.operators.pairs import find_frequent_pairs
from hitledger.operators.sequences import find_frequent_subsequences
from hitledger.operators.ties import has_timestamp_skew
from hitledger.operators.windows import (
    with_running_max,
    with_group_aggregates,
    with_previous_row,
)
from hitledger.reports.visits import IDLE_MINUTES
from hitledger.sources.scratch import materialize


def _same_visit_condition(idle_minutes: int) -> str:
    return f"unix_millis(event_time) - unix_millis(previous.event_time) <= {idle_minutes * MINUTE_MS}"


def _count_transitions(
    logs: DataFrame, idle_minutes: int, *, every_path: bool = False
) -> DataFrame:
    """Count page transitions within visits, returning edges with `source`, `target` and `weight`.

    Views with the same timestamp are ordered by path. With `every_path`, each viewed path gets a
    self-loop, with weight 0 if it was never viewed twice in a row.
    """
    views = page_views(logs)
    if has_timestamp_skew(logs, "user_id"):
        views = views.groupBy("user_id", "event_time", "path").agg(
            F.count("*").alias("copies")
        )
    else:
        views = views.withColumn("copies", F.lit(1).cast("long"))
    return (
        with_previous_row(views, keys=["user_id"], order=["event_time", "path"])
        .selectExpr(
            "path AS target",
            f"stack(2, IF({_same_visit_condition(idle_minutes)}, previous.path, NULL), 1L, path, copies - 1) AS (source, weight)",
        )
        .filter(
            "source IS NOT NULL" if every_path else "source IS NOT NULL AND weight > 0"
        )
        .groupBy("source", "target")
        .agg(F.sum("weight").alias("weight"))
    )


def page_transitions(logs: DataFrame, idle_minutes: int = IDLE_MINUTES) -> DataFrame:
    """Count transitions between paths, with each pair's share of the source path's outgoing transitions."""
    transitions = materialize(_count_transitions(logs, idle_minutes))
    with_totals = with_group_aggregates(
        transitions, keys=["source"], salt_from=["target"], leaving=(F.sum, "weight")
    )
    return with_totals.selectExpr(
        "source AS from_path",
        "target AS to_path",
        "weight AS moves",
        "weight / leaving AS share",
    )


def broken_links(logs: DataFrame, idle_minutes: int = IDLE_MINUTES) -> DataFrame:
    """Count transitions and distinct users for each link from a page to a missing path.

    A path is missing if it returned a 404 and never succeeded, so transient 404s are ignored. The
    referrer is assumed to be the last page successfully served to the user, excluding static assets.
    """
    status = F.col("http_response")
    success_or_404 = logs.filter(status.between(200, 399) | (status == 404))
    requests = get_user_requests(with_path(success_or_404).filter("path IS NOT NULL"))
    columns = (
        "user_id",
        "unix_millis(event_time) AS ms",
        "path",
        "http_response = 404 AS not_found",
    )
    views = materialize(requests.selectExpr(*columns).distinct())
    with_page = views.withColumn(
        "page",
        F.when(~F.col("not_found") & ~is_asset(F.col("path")), F.struct("ms", "path")),
    )
    window_args = {"keys": ["user_id"], "position": "ms", "chunk_width": HOUR_MS}
    links = (
        with_running_max(
            with_page, "page", strictly_before=True, wanted="not_found", **window_args
        )
        .filter(f"ms - page_so_far.ms <= {idle_minutes * MINUTE_MS}")
        .groupBy(
            F.col("page_so_far.path").alias("from_path"),
            F.col("path").alias("missing_path"),
        )
        .agg(
            F.count("*").alias("moves"),
            F.count_distinct("user_id").alias("users"),
            F.timestamp_millis(F.max("ms")).alias("last_seen"),
        )
    )
    # Use an outer join: an anti join would be pushed below the aggregation that reduces skew from hot paths.
    served_paths = (
        with_path(logs.filter(status.between(200, 399)))
        .select(F.col("path").alias("served"))
        .distinct()
    )
    return (
        links.join(served_paths, F.col("missing_path") == F.col("served"), "left")
        .filter("served IS NULL")
        .drop("served")
    )


def page_rank(
    logs: DataFrame, damping: float = 0.85, idle_minutes: int = IDLE_MINUTES
) -> DataFrame:
    """Compute the PageRank `score` of each path in the transition graph, excluding self-loops."""
    edges = _count_transitions(logs, idle_minutes).filter("source != target")
    return graphs.page_rank(edges, damping).withColumnRenamed("node", "path")


def page_click_depth(
    logs: DataFrame, home: str = "/", idle_minutes: int = IDLE_MINUTES
) -> DataFrame:
    """Compute the minimum hop count from `home` to each viewed path in the transition graph; null if unreachable."""
    edges = materialize(
        _count_transitions(logs, idle_minutes, every_path=True).drop("weight")
    )
    pages = edges.filter("source = target").selectExpr("source AS node")
    depths = graphs.hop_distances(edges, start=pages.filter(F.col("node") == home))
    return pages.join(depths, "node", "left").withColumnRenamed("node", "path")


def page_funnel(logs: DataFrame, steps: Sequence[str]) -> DataFrame:
    """Count users reaching each funnel step per UTC day, viewing the paths in `steps` at strictly increasing times.

    Views are reduced per user and minute to a small state transition table that maps the number of steps
    completed before that minute to the number completed after it. Each day composes at most 1,440 such
    tables, so there is one scan, no join, and no task that holds all views of a high-volume user.
    """
    transition_table_sql = f"""
        transform(sequence(0, {len(steps)}), before -> aggregate(
            views,
            struct(before AS done, CAST(NULL AS TIMESTAMP) AS since),
            (so_far, view) -> IF(
                view.path = get(steps, so_far.done) AND NOT view.event_time <=> so_far.since,
                struct(so_far.done + 1 AS done, view.event_time AS since),
                so_far),
            so_far -> so_far.done))"""
    event_date = utc_date("event_time").alias("event_date")
    step_counts = [
        F.expr(f"count_if(done >= {step}) AS step{step}_users")
        for step in range(1, len(steps) + 1)
    ]
    return (
        page_views(logs, only=steps)
        .groupBy(
            "user_id",
            event_date,
            period_number("event_time", MINUTE_MS).alias("minute_no"),
        )
        .agg(F.expr("sort_array(collect_set(struct(event_time, path))) AS views"))
        .withColumn("steps", F.lit(list(steps)))
        .selectExpr(
            "user_id", "event_date", "minute_no", f"{transition_table_sql} AS after"
        )
        .groupBy("user_id", "event_date")
        .agg(F.expr("sort_array(collect_list(struct(minute_no, after))) AS minutes"))
        .selectExpr(
            "event_date",
            "aggregate(minutes, 0, (done, minute) -> minute.after[done]) AS done",
        )
        .groupBy("event_date")
        .agg(*step_counts)
        .filter("step1_users > 0")
    )


def pages_viewed_together(logs: DataFrame, min_baskets: int = 3) -> DataFrame:
    """Find path pairs that co-occur in at least `min_baskets` baskets and compute their lift.

    A basket is the set of paths that one user viewed on one UTC day.
    """
    basket = F.struct("user_id", utc_date("event_time").alias("day")).alias("basket")
    basket_items = materialize(
        page_views(logs).select(basket, F.col("path").alias("item")).distinct()
    )
    total_baskets = basket_items.select(F.count_distinct("basket")).scalar()
    return (
        find_frequent_pairs(basket_items, min_baskets)
        .withColumn("lift", F.expr("baskets / a_baskets / b_baskets") * total_baskets)
        .selectExpr("a AS path_a", "b AS path_b", "baskets", "lift")
    )


def frequent_journeys(
    logs: DataFrame,
    min_visits: int = 10,
    min_share: float = 0.005,
    idle_minutes: int = IDLE_MINUTES,
) -> DataFrame:
    """Find sequences of two or more paths that occur in at least `min_visits` visits and `min_share` of all visits.

    A journey's pages must appear in order but need not be consecutive. Page reloads are ignored.
    """
    views = with_previous_row(
        page_views(logs).distinct(), keys=["user_id"], order=["event_time", "path"]
    )
    visit_start_sql = f"IF({_same_visit_condition(idle_minutes)}, NULL, unix_millis(event_time)) AS opening"
    steps = materialize(
        views.selectExpr(
            "user_id",
            "unix_millis(event_time) AS ms",
            "path",
            "previous.path AS from_path",
            visit_start_sql,
        )
        .filter("opening IS NOT NULL OR path != from_path")
        .drop("from_path")
    )
    visit_count = steps.filter("opening IS NOT NULL").count()
    events = with_running_max(
        steps, "opening", keys=["user_id"], position="ms", chunk_width=HOUR_MS
    ).selectExpr(
        "concat(opening_so_far, ' ', user_id) AS sequence",
        "ms AS position",
        "path AS item",
    )
    return find_frequent_subsequences(
        events, max(min_visits, math.ceil(visit_count * Fraction(str(min_share))))
    ).selectExpr(
        "array_join(pattern, ' ') AS journey",
        "size(pattern) AS page_count",
        "sequences AS visits",
    )

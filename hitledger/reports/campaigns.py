"""Attribution of conversions to marketing campaigns."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hitledger.functions.requests import query_params
from hitledger.functions.times import HOUR_MS
from hitledger.operators.derived import get_user_requests, with_path
from hitledger.operators.windows import with_running_sums
from hitledger.sources.scratch import materialize

_TOUCHES_PER_CHUNK = 1 << 18


def _extract_attribution_events(
    logs: DataFrame, goal: str, campaign_param: str
) -> DataFrame:
    """Return distinct touches (non-null `campaign`) and conversions (null `campaign`) by `user_id` and `ms`."""
    prefix = f"{campaign_param}="
    request = F.col("http_request")
    tags = F.filter(query_params(request), lambda param: param.startswith(prefix))
    campaign = F.nullif(F.substr(F.get(tags, 0), F.lit(len(prefix) + 1)), F.lit(""))
    is_conversion = (F.col("path") == goal) & F.col("http_response").between(200, 399)
    return (
        get_user_requests(
            with_path(logs.filter(request.contains(prefix) | request.contains(goal)))
        )
        .select(
            "user_id",
            F.unix_millis("event_time").alias("ms"),
            campaign.alias("tag"),
            is_conversion.alias("bought"),
        )
        .selectExpr(
            "user_id",
            "ms",
            "stack(2, tag, tag IS NOT NULL, NULL, bought) AS (campaign, happened)",
        )
        .filter("happened")
        .drop("happened")
        .distinct()
    )


def _with_running_touch_counts(events: DataFrame, hours: int) -> DataFrame:
    """Add the user's running touch count, `touches_so_far`, to each event.

    Each conversion gets an extra row with the count just before its lookback window starts.
    """
    count_points = events.selectExpr(
        "*",
        "bigint(campaign IS NOT NULL) AS touches",
        f"explode(IF(campaign IS NULL, array(ms, ms - {hours * HOUR_MS} - 1), array(ms))) AS until",
    )
    return with_running_sums(
        materialize(count_points),
        ["touches"],
        keys=["user_id"],
        position="until",
        chunk_width=HOUR_MS,
    )


def campaign_attribution(
    logs: DataFrame,
    goal: str = "/thanks",
    campaign_param: str = "ref",
    hours: int = 168,
) -> DataFrame:
    """Compute first-touch, last-touch and linear attribution per campaign.

    A touch is a request whose query string names a campaign in `campaign_param`; a conversion is a
    successful request for `goal`. Each conversion is credited to the user's touches in the preceding
    `hours`, or to the null campaign if there are none. These form a contiguous range of the user's
    numbered touches, so only the range boundaries are marked, avoiding a conversion-to-touch join.
    """
    running_counts = materialize(
        _with_running_touch_counts(
            _extract_attribution_events(logs, goal, campaign_param), hours
        )
    )
    tie_offset = (
        F.row_number().over(
            Window.partitionBy("user_id", "ms").orderBy(F.desc("campaign"))
        )
        - 1
    )
    touches = running_counts.filter("campaign IS NOT NULL").select(
        "user_id", (F.col("touches_so_far") - tie_offset).alias("number"), "campaign"
    )
    touch_ranges = (
        running_counts.filter("campaign IS NULL")
        .groupBy("user_id", "ms")
        .agg(
            F.min("touches_so_far").alias("before"),
            F.max("touches_so_far").alias("last"),
        )
    )
    boundaries = touch_ranges.filter("last > before").selectExpr(
        "user_id",
        """stack(2, before + 1, 1L, 0L, 1 / (last - before), 0D,
                    last, 0L, 1L, 0D, 1 / (last - before)) AS (number, firsts, lasts, opened, closed)""",
    )
    sum_exprs = [
        F.zeroifnull(F.sum(name)).alias(name)
        for name in ("firsts", "lasts", "opened", "closed")
    ]
    deltas = (
        touches.unionByName(boundaries, allowMissingColumns=True)
        .groupBy("user_id", "number")
        .agg(F.max("campaign").alias("campaign"), *sum_exprs)
        .withColumns(
            {"runs": F.expr("firsts - lasts"), "share": F.expr("opened - closed")}
        )
    )
    attributed_touches = (
        with_running_sums(
            deltas,
            ["runs", "share"],
            keys=["user_id"],
            position="number",
            chunk_width=_TOUCHES_PER_CHUNK,
        )
        .filter("runs_so_far + lasts > 0")
        .selectExpr("campaign", "firsts", "lasts", "share_so_far + closed AS credit")
    )
    return (
        attributed_touches.union(
            touch_ranges.filter("last = before").selectExpr("NULL", "1L", "1L", "1D")
        )
        .groupBy("campaign")
        .agg(
            F.sum("firsts").alias("first_touch"),
            F.sum("lasts").alias("last_touch"),
            F.sum("credit").alias("shared_credit"),
        )
    )

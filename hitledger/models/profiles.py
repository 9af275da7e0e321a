"""Per-user behavioural features shared by the bot and outlier detection models."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitledger.functions.requests import request_path
from hitledger.functions.times import DAY_MS, HOUR_MS, MINUTE_MS, iso_time
from hitledger.operators.derived import with_columns_computed_once


def _ratio_sql(condition: str) -> str:
    return f"count_if({condition}) / count(*)"


def _approx_distinct_sql(expr: str) -> str:
    """Return SQL for an approximate distinct count. A small sketch keeps all features in one aggregation at any volume."""
    return f"greatest(approx_count_distinct({expr}, 0.1), 1)"


_TIME_OF_DAY_ANGLE_SQL = f"pmod(ms, {DAY_MS}) * {2 * math.pi / DAY_MS}D"

# Maps each feature name to a SQL aggregate over a user's records. Features are never null and do not use the user id.
FEATURES = {
    "requests": "ln(count(*))",
    "addresses": f"ln({_approx_distinct_sql('ip')})",
    "active_days": f"ln({_approx_distinct_sql(f'ms div {DAY_MS}')})",
    "requests_per_hour": f"ln(count(*) / {_approx_distinct_sql(f'ms div {HOUR_MS}')})",
    "requests_per_minute": f"ln(count(*) / {_approx_distinct_sql(f'ms div {MINUTE_MS}')})",
    "requests_per_path": f"ln(count(*) / {_approx_distinct_sql('path')})",
    "time_of_day_focus": f"hypot(zeroifnull(avg(sin({_TIME_OF_DAY_ANGLE_SQL}))), zeroifnull(avg(cos({_TIME_OF_DAY_ANGLE_SQL}))))",
    "response_size": "avg(log1p(greatest(num_bytes, 0)))",
    "not_found_share": _ratio_sql("http_response = 404"),
    "refused_share": _ratio_sql("http_response IN (401, 403, 429)"),
    "cached_share": _ratio_sql("http_response = 304"),
    "post_share": _ratio_sql("startswith(http_request, 'POST ')"),
    "query_share": _ratio_sql("contains(http_request, '?')"),
    "home_share": _ratio_sql("path = '/'"),
    "asset_share": _ratio_sql(
        "substring_index(path, '.', -1) IN ('css', 'js', 'png', 'jpg', 'svg', 'ico')"
    ),
    "declared_robot_share": _ratio_sql(
        "contains(agent, 'bot') OR contains(agent, 'crawl') OR contains(agent, 'spider')"
    ),
}


def build_user_profiles(logs: DataFrame) -> DataFrame:
    """Return `user_id` and one double column per entry in `FEATURES`. Counts and rates are log-scaled."""
    requests = with_columns_computed_once(
        logs.filter("user_id IS NOT NULL"),
        ms=F.unix_millis(iso_time(F.col("timestamp"))),
        path=request_path(F.col("http_request")),
        agent=F.lower("user_agent"),
    )
    # Round to nine decimals so that floating-point summation order does not change results between runs.
    features = [
        F.expr(f"round({agg_sql}, 9) AS {name}") for name, agg_sql in FEATURES.items()
    ]
    return requests.groupBy("user_id").agg(*features)

"""Page traffic and navigation reports for the dataset."""

from pyspark.sql import DataFrame, SparkSession

from hitledger.plans.dataset import access_logs
from hitledger.plans.sql_terms import REQUESTS_CTE
from hitledger.reports import campaigns, navigation, pages

PURCHASE_STEPS = ("/cart", "/checkout", "/thanks")

_TRANSITIONS_CTE = f"""{REQUESTS_CTE}, moves AS (
    SELECT lag(path) OVER own AS from_path, path AS to_path FROM views
    WINDOW own AS (PARTITION BY user_id ORDER BY ms, path) QUALIFY ms - lag(ms) OVER own <= 1800000
)"""


def page_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate views, distinct users, errors and response size statistics per page."""
    return pages.page_traffic(access_logs(spark, data_dir))


PAGE_TRAFFIC_SQL = f"""
    WITH {REQUESTS_CTE}
    SELECT path, count(*) AS page_views, count(DISTINCT user_id) AS users,
        count(*) FILTER (http_response = 404) AS not_found,
        count(*) FILTER (http_response // 100 = 5) AS server_errors, sum(num_bytes)::BIGINT AS total_bytes,
        list(num_bytes ORDER BY num_bytes NULLS LAST)[(count(num_bytes) + 1) // 2] AS median_bytes,
        list(num_bytes ORDER BY num_bytes NULLS LAST)[(count(num_bytes) * 95 + 99) // 100] AS p95_bytes
    FROM requests WHERE path IS NOT NULL GROUP BY path
"""


def request_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each query parameter and value, such as search terms and campaign tags."""
    return pages.request_parameters(access_logs(spark, data_dir))


REQUEST_PARAMETERS_SQL = f"""
    WITH {REQUESTS_CTE}
    SELECT split_part(item, '=', 1) AS param_name, regexp_extract(item, '(?s)=(.*)', 1) AS param_value,
        count(*) AS occurrences, count(DISTINCT user_id) AS users
    FROM (SELECT user_id,
              unnest(split(regexp_extract(split_part(http_request, ' ', 2), '(?s)[?](.*)', 1), '&')) AS item
          FROM requests WHERE path IS NOT NULL)
    WHERE item != '' GROUP BY ALL
"""


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute page-to-page transition counts and probabilities."""
    return navigation.page_transitions(access_logs(spark, data_dir))


PAGE_TRANSITIONS_SQL = f"""
    WITH {_TRANSITIONS_CTE}
    SELECT from_path, to_path, count(*) AS moves, count(*) / sum(count(*)) OVER (PARTITION BY from_path) AS share
    FROM moves GROUP BY from_path, to_path
"""


def broken_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pages that lead users to a nonexistent page, so the broken links can be fixed."""
    return navigation.broken_links(access_logs(spark, data_dir))


BROKEN_LINKS_SQL = f"""
    WITH {REQUESTS_CTE}, pages AS (
        SELECT user_id, ms, max(path) AS from_path FROM views
        WHERE http_response BETWEEN 200 AND 399
            AND NOT regexp_matches(path, '(?i)[.](css|js|map|gif|ico|jpe?g|png|svg|webp|ttf|woff2?)$')
        GROUP BY ALL
    ), misses AS (
        SELECT DISTINCT user_id, ms, event_time, path
        FROM views ANTI JOIN (FROM requests WHERE http_response BETWEEN 200 AND 399) USING (path)
        WHERE http_response = 404
    )
    SELECT from_path, path AS missing_path, count(*) AS moves, count(DISTINCT m.user_id) AS users,
        max(event_time) AS last_seen
    FROM misses m ASOF JOIN pages p ON m.user_id = p.user_id AND m.ms > p.ms
    WHERE m.ms - p.ms <= 1800000 GROUP BY ALL
"""


def page_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily users at each step of the purchase funnel: cart, checkout and thank-you page."""
    return navigation.page_funnel(access_logs(spark, data_dir), PURCHASE_STEPS)


PURCHASE_FUNNEL_SQL = f"""
    WITH {REQUESTS_CTE}, days AS (SELECT user_id, event_time::DATE AS event_date, path, ms FROM views),
    one AS (SELECT user_id, event_date, min(ms) AS t1 FROM days WHERE path = '/cart' GROUP BY ALL),
    two AS (SELECT user_id, event_date, min(ms) AS t2 FROM days NATURAL JOIN one
            WHERE path = '/checkout' AND ms > t1 GROUP BY ALL),
    three AS (SELECT user_id, event_date, min(ms) AS t3 FROM days NATURAL JOIN two
              WHERE path = '/thanks' AND ms > t2 GROUP BY ALL)
    SELECT event_date, count(t1) AS step1_users, count(t2) AS step2_users, count(t3) AS step3_users
    FROM one NATURAL LEFT JOIN two NATURAL LEFT JOIN three GROUP BY event_date
"""


def pages_viewed_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute co-occurrence counts and lift for page pairs viewed by the same user on the same day."""
    return navigation.pages_viewed_together(access_logs(spark, data_dir))


PAGE_PAIRS_SQL = f"""
    WITH {REQUESTS_CTE}, members AS (
        SELECT *, count(*) OVER (PARTITION BY path) AS holders
        FROM (SELECT DISTINCT user_id, event_time::DATE AS day, path FROM views)
    )
    SELECT a.path AS path_a, b.path AS path_b, count(*) AS baskets,
        count(*) * (SELECT count(DISTINCT (user_id, day)) FROM members) / (a.holders * b.holders) AS lift
    FROM members a JOIN members b USING (user_id, day) WHERE a.path < b.path
    GROUP BY a.path, b.path, a.holders, b.holders HAVING count(*) >= 3
"""


def page_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank over the graph of observed page transitions."""
    return navigation.page_rank(access_logs(spark, data_dir))


def page_click_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's minimum click depth from the home page, using observed transitions."""
    return navigation.page_click_depth(access_logs(spark, data_dir))


CLICK_DEPTH_SQL = f"""
    WITH RECURSIVE {_TRANSITIONS_CTE}, links AS MATERIALIZED (SELECT DISTINCT * FROM moves),
    reached(path, depth) USING KEY (path) AS (
        SELECT '/', 0
        UNION ALL
        SELECT DISTINCT to_path, depth + 1 FROM reached JOIN links ON path = from_path
        WHERE to_path NOT IN (SELECT path FROM recurring.reached)
    )
    SELECT path, depth FROM (SELECT DISTINCT path FROM views) LEFT JOIN reached USING (path)
"""


def frequent_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine sessions for frequent page sequences of any length, without a predefined funnel."""
    return navigation.frequent_journeys(access_logs(spark, data_dir))


def campaign_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute purchases to campaigns using first-touch, last-touch and linear models with a 7-day lookback."""
    return campaigns.campaign_attribution(
        access_logs(spark, data_dir), goal=PURCHASE_STEPS[-1]
    )


CAMPAIGN_CREDITS_SQL = f"""
    WITH {REQUESTS_CTE}, touches AS (
        SELECT DISTINCT user_id, ms,
            regexp_extract(split_part(http_request, ' ', 2), '(?s)^[^?]*[?](?:[^&]*&)*?ref=([^&]*)', 1) AS campaign
        FROM views WHERE campaign != ''
    ), purchases AS (
        SELECT DISTINCT user_id, ms FROM views WHERE path = '/thanks' AND http_response BETWEEN 200 AND 399
    ), paired AS (
        SELECT campaign, count(*) OVER (PARTITION BY p.user_id, p.ms) AS touches,
            row_number() OVER (PARTITION BY p.user_id, p.ms ORDER BY t.ms, campaign) AS place
        FROM purchases p LEFT JOIN touches t ON p.user_id = t.user_id AND t.ms BETWEEN p.ms - 604800000 AND p.ms
    )
    SELECT campaign, count(*) FILTER (place = 1) AS first_touch, count(*) FILTER (place = touches) AS last_touch,
        sum(1 / touches) AS shared_credit
    FROM paired GROUP BY campaign
"""

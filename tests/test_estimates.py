"""Test sketches and sampling against exact counts."""

import bisect
import math

import pytest

from hitledger.plans import estimates
from hitledger.plans.dataset import access_logs
from hitledger.plans.sql_terms import REQUESTS_CTE
from hitledger.reports.estimates import heavy_hitters
from hitledger.reports.records import sample_users
from tests.support import rows, run_duckdb


@pytest.fixture(params=["large_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def run_reference_query(data_dir, sql):
    return rows(run_duckdb(data_dir, f"WITH {REQUESTS_CTE} {sql}"))


def test_distinct_users_are_within_five_percent(spark, data_dir):
    expected = run_reference_query(
        data_dir,
        """SELECT grain, epoch(date_trunc(grain, event_time)), count(*), count(DISTINCT user_id)
           FROM (SELECT *, unnest(['hour', 'day', 'week']) AS grain FROM timed WHERE user_id IS NOT NULL)
           GROUP BY ALL""",
    )
    result = rows(estimates.approx_distinct_users(spark, data_dir))
    estimated = {
        (grain, start.timestamp(), views): users
        for grain, start, views, users in result
    }
    assert estimated == pytest.approx({row[:3]: row[3] for row in expected}, rel=0.05)


def test_size_quantiles_are_within_rank_error_bound(spark, data_dir):
    sql = "SELECT event_time::DATE, list(num_bytes ORDER BY num_bytes) FROM timed WHERE num_bytes NOTNULL GROUP BY 1"
    sizes_by_day = dict(run_reference_query(data_dir, sql))
    result = rows(estimates.approx_size_quantiles(spark, data_dir))
    assert {day: count for day, count, *_ in result} == {
        day: len(sizes_by_day[day]) for day in sizes_by_day
    }
    for day, count, *quantiles in result:
        for probability, size in zip([0.5, 0.9, 0.99], quantiles):
            min_rank = bisect.bisect_left(sizes_by_day[day], size) + 1
            max_rank = bisect.bisect_right(sizes_by_day[day], size)
            tolerance = 0.001 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * count <= max_rank + tolerance
            )


def test_heavy_hitters_are_all_found(spark, data_dir):
    result = rows(estimates.approx_heavy_hitters(spark, data_dir))
    for dimension in ("ip", "user_id", "path"):
        counts = dict(
            run_reference_query(
                data_dir,
                f"SELECT {dimension} AS v, count(*) FROM requests WHERE v NOTNULL GROUP BY 1",
            )
        )
        total = sum(counts.values())
        estimated_counts = {
            item: estimate for name, item, estimate in result if name == dimension
        }
        assert {item for item in counts if counts[item] >= 0.005 * total} <= set(
            estimated_counts
        )
        for item, estimate in estimated_counts.items():
            assert (
                counts[item] >= 0.004 * total
                and abs(estimate - counts[item]) <= 0.001 * total
            )


def test_heavy_hitters_stay_accurate_when_sketch_exceeds_capacity(spark):
    logs_df = spark.range(400_000, numPartitions=4).selectExpr(
        "CASE WHEN id % 1000 < 5 THEN 'heavy' WHEN id % 1000 < 8 THEN 'light' ELSE string(id) END AS ip",
        "string(NULL) AS user_id",
        "string(NULL) AS http_request",
    )
    assert rows(heavy_hitters(logs_df)) == [
        ("ip", "heavy", pytest.approx(2000, abs=400))
    ]


def test_sample_keeps_all_rows_for_ten_percent_of_users(spark, data_dir):
    counts = dict(
        run_reference_query(
            data_dir,
            "SELECT user_id, count(*) FROM requests WHERE user_id NOTNULL GROUP BY 1",
        )
    )
    sampled_counts = dict(
        rows(estimates.sample_users(spark, data_dir).groupBy("user_id").count())
    )
    assert sampled_counts == {user: counts[user] for user in sampled_counts}
    assert abs(len(sampled_counts) - len(counts) / 10) <= 1 + 1.2 * math.sqrt(
        len(counts)
    )

    distinct_users_df = access_logs(spark, data_dir).select("user_id").distinct()
    assert {user for (user,) in rows(sample_users(distinct_users_df))} == set(
        sampled_counts
    )

"""Tests for model accuracy on holdout data and for invariants that hold on any input."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from hitledger.models.forecast import hourly_forecast
from hitledger.models.outliers import score_user_outliers
from hitledger.models.robots import score_robots
from hitledger.models.segments import segment_users
from hitledger.plans import estimates
from hitledger.plans.dataset import access_logs, user_labels
from hitledger.plans.estimates import LABEL_HOLDOUT_START, TRAFFIC_HOLDOUT_START
from hitledger.plans.sql_terms import REQUESTS_CTE
from tests.support import (
    DAY,
    HOUR,
    START,
    make_df,
    time_at,
    make_record,
    rows,
    run_duckdb,
)

HOLDOUT_CUTOFF = f"TIMESTAMP '{TRAFFIC_HOLDOUT_START:%Y-%m-%d}'"


def run_reference_query(data_dir, sql):
    return rows(run_duckdb(data_dir, f"WITH {REQUESTS_CTE} {sql}"))


def area_under_curve(scores: dict, is_bot: dict) -> float:
    bot_scores = np.array(
        [score for user, score in scores.items() if is_bot.get(user) is True]
    )
    human_scores = np.array(
        [score for user, score in scores.items() if is_bot.get(user) is False]
    )
    return (1 + np.sign(bot_scores[:, None] - human_scores).mean()) / 2


@pytest.mark.parametrize("dataset", ["sample_dir", "large_dir"])
def test_bot_classifier_meets_auc_threshold_on_holdout(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    holdout_df = estimates.bot_classifier(spark, data_dir).filter("label_use = 'test'")
    is_bot = dict(
        run_reference_query(data_dir, "SELECT user_id, is_bot FROM user_labels")
    )
    assert (
        area_under_curve(dict(rows(holdout_df, "user_id", "bot_score")), is_bot) >= 0.8
    )


def test_bot_scores_cover_edge_case_users_and_ignore_holdout_labels(spark, awkward_dir):
    logs = access_logs(spark, awkward_dir)
    labels = user_labels(spark, awkward_dir)
    flipped_labels = labels.withColumn(
        "is_bot", F.col("is_bot") != (F.col("reviewed_at") >= LABEL_HOLDOUT_START)
    )
    scores = rows(score_robots(logs, labels, LABEL_HOLDOUT_START))
    assert scores == rows(score_robots(logs, flipped_labels, LABEL_HOLDOUT_START))
    all_users = run_reference_query(
        awkward_dir, "SELECT DISTINCT user_id FROM requests WHERE user_id NOTNULL"
    )
    assert [row[:1] for row in scores] == all_users
    assert {split for _, split, _ in scores} == {"train", "test", "none"}
    assert all(0 <= score <= 1 for _, _, score in scores)


def test_bot_scores_are_neutral_with_single_training_class(spark):
    labels = make_df(
        spark, [{"user_id": "u1", "is_bot": True, "reviewed_at": START}], "user_labels"
    )
    logs = make_df(spark, [make_record(), {"user_id": "bare"}])
    assert rows(score_robots(logs, labels, time_at(1))) == [
        ("bare", "none", 0.5),
        ("u1", "train", 0.5),
    ]


def test_outlier_scores_rank_labelled_bots_higher(spark, large_dir):
    scores = dict(rows(estimates.unusual_users(spark, large_dir), "user_id", "score"))
    assert (
        area_under_curve(
            scores,
            dict(
                run_reference_query(
                    large_dir, "SELECT user_id, is_bot FROM user_labels"
                )
            ),
        )
        >= 0.8
    )


def test_synthetic_scanner_has_highest_outlier_score(spark):
    baseline = [
        make_record(n * HOUR, f"/{n}", user_id=f"u{user}")
        for user in range(30)
        for n in range(10 + user)
    ]
    scanner = [
        make_record(n * HOUR, f"/{n}", user_id="scanner", http_response=404)
        for n in range(25)
    ]
    scores = rows(
        score_user_outliers(make_df(spark, [*baseline, *scanner, {"user_id": "bare"}])),
        "score",
        "user_id",
        "feature",
    )
    assert max(scores)[1:] == ("scanner", "not_found_share")
    assert len(scores) == 32 and all(math.isfinite(row[0]) for row in scores)


def test_forecast_beats_mean_baseline_on_holdout_week(spark, large_dir):
    hourly_sql = f"SELECT date_diff('hour', {HOLDOUT_CUTOFF}, event_time), count(*) FROM timed GROUP BY 1"
    counts = Counter(dict(run_reference_query(large_dir, hourly_sql)))
    baseline = np.mean([counts[hour] for hour in range(-504, 0)])
    _, actual, forecast = zip(
        *sorted(rows(estimates.hourly_traffic_forecast(spark, large_dir)))
    )
    assert list(actual) == [counts[hour] for hour in range(168)]
    assert (
        np.abs(np.subtract(actual, forecast)).mean()
        <= 0.75 * np.abs(np.subtract(actual, baseline)).mean()
    )


def test_forecast_is_robust_to_spikes_and_does_not_leak_future_data(spark):
    history = (
        [make_record(-hour * HOUR) for hour in range(1, 505)] * 2
        + [make_record(-DAY)] * 500
        + [{}]
    )
    result = rows(
        hourly_forecast(make_df(spark, history + [make_record(HOUR)] * 99), START),
        "actual_views",
        "forecast_views",
    )
    assert Counter(result) == {(0, 2.0): 167, (99, 2.0): 1}


@pytest.mark.parametrize("dataset", ["sample_dir", "large_dir", "awkward_dir"])
def test_segmentation_converges_to_compact_clusters(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    result = rows(estimates.user_segments(spark, data_dir))
    assert [row[:5] for row in result] == run_reference_query(
        data_dir,
        """SELECT user_id, count(*), count(DISTINCT path), count(*) FILTER (http_response // 200 = 2) / count(*),
               count(*) FILTER (num_bytes < 120) / count(*)
           FROM requests WHERE user_id NOTNULL GROUP BY 1""",
    )
    features = np.array(
        [(math.log1p(row[1]), math.log1p(row[2]), *row[3:5]) for row in result]
    )
    features = (features - features.mean(0)) / features.std(0)
    segments = np.array([row[5] for row in result])
    distances = np.stack(
        [((features - features[segments == n].mean(0)) ** 2).sum(1) for n in range(5)],
        axis=1,
    )
    assigned_distances = distances[np.arange(len(features)), segments]
    assert (assigned_distances <= distances.min(1)).mean() >= 0.95
    assert assigned_distances.sum() <= 0.5 * (features**2).sum()


def test_identical_users_share_a_segment(spark):
    logs = make_df(spark, [make_record(user_id=user) for user in "abc"])
    assert len(set(rows(segment_users(logs), "segment"))) == 1


def get_viewed_pages(data_dir, condition):
    pages_by_user = defaultdict(set)
    for user, path in run_reference_query(
        data_dir, f"SELECT DISTINCT user_id, path FROM views WHERE {condition}"
    ):
        pages_by_user[user].add(path)
    return pages_by_user


def get_recommended_pages(spark, data_dir):
    recommendations = defaultdict(list)
    for user, rank, path in sorted(
        rows(estimates.page_recommendations(spark, data_dir))
    ):
        recommendations[user].append(path)
        assert rank == len(recommendations[user])
    return recommendations


def test_recommendations_beat_popularity_baseline_on_holdout_week(spark, sample_dir):
    train, holdout = (
        get_viewed_pages(sample_dir, f"event_time {op} {HOLDOUT_CUTOFF}")
        for op in ("<", ">=")
    )
    viewer_counts = Counter(path for paths in train.values() for path in paths)
    popular_pages = sorted(viewer_counts, key=lambda path: (-viewer_counts[path], path))
    candidates = {
        user: [path for path in popular_pages if path not in train[user]]
        for user in train
    }
    baseline_hits = sum(
        len(holdout[user].intersection(candidates[user][:10])) for user in train
    )
    recommendations = get_recommended_pages(spark, sample_dir)
    assert (
        sum(
            len(holdout[user].intersection(paths))
            for user, paths in recommendations.items()
        )
        > baseline_hits
    )


def test_recommendations_match_brute_force_scoring(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr("hitledger.models.suggestions._ENTRIES_PER_SLICE", 7)
    train = get_viewed_pages(awkward_dir, f"event_time < {HOLDOUT_CUTOFF}")
    viewer_counts = Counter(path for paths in train.values() for path in paths)
    sections = {path: tuple(path.split("/")[:2]) for path in viewer_counts}
    global_counts = Counter(sections[path] for path in viewer_counts.elements())
    recommendations = get_recommended_pages(spark, awkward_dir)
    for user, paths in train.items():
        user_counts = Counter(sections[path] for path in paths)
        boost = {
            section: 1
            + user_counts[section]
            / (20 * (global_counts[section] / viewer_counts.total()))
            for section in global_counts
        }
        candidates = sorted(
            set(viewer_counts) - paths,
            key=lambda path: (-viewer_counts[path] * boost[sections[path]], path),
        )
        assert recommendations[user] == candidates[:10]


@pytest.mark.parametrize(
    "plan",
    [
        estimates.bot_classifier,
        estimates.user_segments,
        estimates.page_recommendations,
        estimates.unusual_users,
    ],
    ids=lambda plan: plan.__name__,
)
def test_empty_input_returns_no_rows(spark, empty_dir, plan):
    assert rows(plan(spark, empty_dir)) == []

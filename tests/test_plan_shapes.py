"""Tests for the reports' physical plans: scan counts, pushdown, column pruning and shuffles."""

import re

import pytest

from hitledger.operators.validation import (
    get_accepted_records,
    validate_lines_with_event_time,
)
from hitledger.plans.dataset import access_logs
from hitledger.reports import (
    audience,
    estimates,
    navigation,
    pages,
    quality,
    records,
    security,
    traffic,
    visits,
)
from hitledger.sources.text import read_lines
from tests.support import MINUTE, make_line, make_record, write_text_file, write_dataset

EXPECTED_SCAN_COUNTS = {
    traffic.user_traffic: 1,
    traffic.traffic_rollup: 1,
    traffic.traffic_spikes: 1,
    audience.active_users: 1,
    audience.retention_cohorts: 1,
    visits.user_sessions: 1,
    visits.concurrent_sessions: 1,
    security.ip_peak_rate: 1,
    security.impossible_travel: 1,
    navigation.broken_links: 1,
    quality.field_profile: 1,
    estimates.heavy_hitters: 1,
    pages.page_traffic: 2,
    records.fill_missing_coordinates: 2,
}
STEADY_TRAFFIC_RECORDS = [
    make_record(n * MINUTE, f"/{n % 7}", lat=35.5 if n % 10 else None)
    for n in range(300)
]


@pytest.fixture
def steady_dir(tmp_path) -> str:
    return write_dataset(tmp_path / "steady", access_logs=STEADY_TRAFFIC_RECORDS)


@pytest.fixture
def flooded_dir(tmp_path) -> str:
    return write_dataset(
        tmp_path / "flooded", access_logs=STEADY_TRAFFIC_RECORDS + [make_record()] * 300
    )


@pytest.fixture
def executed_plan(capsys):
    def get_final_plan(df) -> str:
        df.collect()
        df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return get_final_plan


def count_shuffles_by(key: str, plan: str) -> int:
    """Count the shuffle writes that hash-partition on `key` followed by at least one other key."""
    return len(re.findall(rf"- Exchange hashpartitioning\({key}#\d+, \D", plan))


@pytest.mark.parametrize(
    "report", EXPECTED_SCAN_COUNTS, ids=lambda report: report.__name__
)
def test_report_has_expected_scan_count_and_no_expensive_operators(
    spark, awkward_dir, executed_plan, report
):
    plan = executed_plan(report(access_logs(spark, awkward_dir)))
    log_scans = re.findall(
        r"FileScan parquet \[[^]]*(?:timestamp|http_request|num_bytes)#", plan
    )
    assert len(log_scans) == EXPECTED_SCAN_COUNTS[report]
    assert not re.search("Python|InArrow|Cartesian|NestedLoop|SinglePartition", plan)


def test_lines_are_parsed_once_and_partially_aggregated_before_single_shuffle(
    spark, tmp_path, executed_plan
):
    logs = get_accepted_records(
        validate_lines_with_event_time(
            read_lines(spark, write_text_file(tmp_path, [make_line()]))
        )
    )
    plan = executed_plan(traffic.pageviews_per_minute(logs.filter("num_bytes < 120")))
    assert plan.count('"user_agent": *') == 1
    assert (
        plan.count("Exchange") == 1 and "partial_count" in plan and "Python" not in plan
    )


def test_small_responses_pushes_down_filter_and_prunes_columns(
    spark, awkward_dir, executed_plan
):
    plan = executed_plan(records.small_responses(access_logs(spark, awkward_dir)))
    assert "LessThan(num_bytes,120)" in plan and "user_agent" not in plan


def test_top_users_applies_window_group_limit_before_shuffle(
    spark, awkward_dir, executed_plan
):
    plan = executed_plan(audience.top_users_per_day(access_logs(spark, awkward_dir)))
    assert re.search("WindowGroupLimit .* Partial", plan)


def test_transitions_shuffle_views_once_unless_duplicates_cause_skew(
    spark, steady_dir, flooded_dir, executed_plan
):
    def get_plan(data_dir):
        return executed_plan(
            navigation._count_transitions(
                access_logs(spark, data_dir), visits.IDLE_MINUTES
            )
        )

    assert count_shuffles_by("user_id", get_plan(steady_dir)) == 1
    assert re.search(
        r"Exchange hashpartitioning\(user_id#\d+, event_time#\d+, path#",
        get_plan(flooded_dir),
    )


def test_coordinate_fill_shuffles_records_once_unless_duplicates_cause_skew(
    spark, steady_dir, flooded_dir, executed_plan
):
    steady_plan = executed_plan(
        records.fill_missing_coordinates(access_logs(spark, steady_dir))
    )
    assert (
        steady_plan.count("FileScan") == 2 and count_shuffles_by("ip", steady_plan) <= 2
    )  # One shuffles the records, the other one row per chunk.
    skewed_plan = executed_plan(
        records.fill_missing_coordinates(access_logs(spark, flooded_dir))
    )
    assert re.search(r"Exchange hashpartitioning\(ip#\d+, ms#", skewed_plan)


def test_peak_rate_shuffles_requests_once_unless_duplicates_cause_skew(
    spark, steady_dir, flooded_dir, executed_plan
):
    assert (
        count_shuffles_by(
            "ip", executed_plan(security.ip_peak_rate(access_logs(spark, steady_dir)))
        )
        == 1
    )
    skewed_plan = executed_plan(security.ip_peak_rate(access_logs(spark, flooded_dir)))
    assert re.search(r"Exchange hashpartitioning\(ip#\d+, ms#", skewed_plan)

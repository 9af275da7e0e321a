"""Each plan against its DuckDB statement, on sample data, on awkward data and on empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from hitledger.plans import (
    audience,
    custom,
    files,
    pages,
    quality,
    security,
    streams,
    traffic,
    upkeep,
)
from tests.support import assert_same_table, run_duckdb

REFERENCE_QUERIES = {
    files.load_logs: files.LOADED_LOGS_SQL,
    files.raw_logs_table: files.LENIENT_LOGS_SQL,
    files.raw_archive: files.ARCHIVED_LINES_SQL,
    files.archive_and_load_small_responses: files.LOADED_SMALL_RESPONSES_SQL,
    files.user_traffic: files.USER_TRAFFIC_SQL,
    files.minute_traffic: files.MINUTE_TRAFFIC_SQL,
    files.user_traffic_sql: files.LENIENT_USER_TRAFFIC_SQL,
    files.minute_traffic_sql: files.LENIENT_MINUTE_TRAFFIC_SQL,
    streams.stream_minute_traffic: streams.CLOSED_MINUTES_SQL,
    streams.stream_minute_traffic_two_clocks: streams.ATTRIBUTE_CLOSED_MINUTES_SQL,
    streams.stream_minute_traffic_restart: streams.RESUMED_MINUTES_SQL,
    streams.backfill_then_stream: streams.BACKFILLED_AND_STREAMED_MINUTES_SQL,
    streams.stream_minute_traffic_corrected: streams.CORRECTED_MINUTES_SQL,
    streams.stream_sliding_error_alerts: streams.ERROR_ALERTS_SQL,
    streams.stream_top_pages: streams.HOURLY_TOP_PAGES_SQL,
    streams.stream_message_time: streams.STAMPED_MESSAGES_SQL,
    streams.stream_dedupe_messages: streams.DISTINCT_MESSAGES_SQL,
    streams.stream_archive_and_load: streams.STREAMED_SMALL_RESPONSES_SQL,
    streams.stream_user_traffic: streams.STREAMED_USER_TRAFFIC_SQL,
    streams.stream_user_sessions: streams.CLOSED_SESSIONS_SQL,
    streams.stream_new_users: streams.NEW_USERS_SQL,
    streams.stream_error_recovery: streams.ERROR_RECOVERIES_SQL,
    upkeep.quarantine_bad_lines: upkeep.QUARANTINED_LINES_SQL,
    upkeep.replay_archive_rejects: upkeep.RECOVERED_RECORDS_SQL,
    upkeep.incremental_file_load: upkeep.DATED_LINES_SQL,
    upkeep.merge_new_logs: upkeep.MERGED_LOGS_SQL,
    upkeep.user_traffic_upsert: upkeep.UPSERTED_USER_TRAFFIC_SQL,
    upkeep.minute_traffic_backfill: upkeep.BACKFILLED_MINUTES_SQL,
    upkeep.expire_old_logs: upkeep.EXPIRED_TOTALS_SQL,
    upkeep.erase_labelled_robots: upkeep.LOGS_WITHOUT_ROBOTS_SQL,
    upkeep.log_table_lifecycle: upkeep.LIFETIME_TRAFFIC_SQL,
    upkeep.user_address_history: upkeep.ADDRESS_PERIODS_SQL,
    upkeep.dedupe_logs: upkeep.DISTINCT_RECORDS_SQL,
    upkeep.route_logs_by_status: upkeep.ROUTED_LOGS_SQL,
    upkeep.masked_log_export: upkeep.MASKED_LOGS_SQL,
    quality.event_time_column: quality.EVENT_TIMES_SQL,
    quality.timestamp_reading_audit: quality.TIMESTAMP_SHAPES_SQL,
    quality.file_ingest_audit: quality.FILE_AUDIT_SQL,
    quality.log_schema_drift: quality.SCHEMA_DRIFT_SQL,
    quality.log_field_profile: quality.FIELD_PROFILE_SQL,
    quality.find_resent_files: quality.RESENT_FILES_SQL,
    quality.republished_messages: quality.REPUBLISHED_MESSAGES_SQL,
    quality.day_completeness: quality.DAY_COMPLETENESS_SQL,
    quality.sender_clock_skew: quality.CLOCK_SKEW_SQL,
    quality.message_lateness: quality.MESSAGE_LATENESS_SQL,
    quality.batch_stream_reconciliation: quality.RECONCILIATION_SQL,
    quality.fill_missing_coordinates: quality.FILLED_COORDINATES_SQL,
    custom.caller_sql_over_logs: custom.STATUS_PER_HOUR_AND_SOURCE_SQL,
    custom.caller_functions_over_logs: custom.FOLDER_TRAFFIC_SQL,
    traffic.small_responses: traffic.SMALL_RESPONSES_SQL,
    traffic.traffic_rollup: traffic.TRAFFIC_ROLLUP_SQL,
    traffic.hourly_status_mix: traffic.HOURLY_STATUS_MIX_SQL,
    traffic.traffic_gaps: traffic.TRAFFIC_GAPS_SQL,
    traffic.traffic_spikes: traffic.TRAFFIC_SPIKES_SQL,
    traffic.error_incidents: traffic.ERROR_INCIDENTS_SQL,
    audience.top_users_per_day: audience.TOP_USERS_SQL,
    audience.user_bandwidth_share: audience.BANDWIDTH_SHARE_SQL,
    audience.agent_traffic: audience.AGENT_TRAFFIC_SQL,
    audience.geo_grid_traffic: audience.GEO_GRID_SQL,
    audience.active_users: audience.ACTIVE_USERS_SQL,
    audience.retention_cohorts: audience.RETENTION_SQL,
    audience.user_sessions: audience.SESSIONS_SQL,
    audience.concurrent_sessions: audience.CONCURRENT_SESSIONS_SQL,
    audience.landing_pages: audience.LANDING_PAGES_SQL,
    pages.page_traffic: pages.PAGE_TRAFFIC_SQL,
    pages.request_parameters: pages.REQUEST_PARAMETERS_SQL,
    pages.page_transitions: pages.PAGE_TRANSITIONS_SQL,
    pages.broken_links: pages.BROKEN_LINKS_SQL,
    pages.page_funnel: pages.PURCHASE_FUNNEL_SQL,
    pages.pages_viewed_together: pages.PAGE_PAIRS_SQL,
    pages.page_click_depth: pages.CLICK_DEPTH_SQL,
    pages.campaign_attribution: pages.CAMPAIGN_CREDITS_SQL,
    security.ip_peak_rate: security.PEAK_RATES_SQL,
    security.logins_after_failures: security.LOGINS_AFTER_FAILURES_SQL,
    security.impossible_travel: security.IMPOSSIBLE_TRAVEL_SQL,
    security.linked_users: security.LINKED_USERS_SQL,
}


@pytest.mark.parametrize("plan", REFERENCE_QUERIES, ids=lambda plan: plan.__name__)
def test_plan_matches_its_statement(spark, plan, sample_dir, awkward_dir, empty_dir):
    def check(data_dir):
        expected = run_duckdb(data_dir, REFERENCE_QUERIES[plan])
        assert expected.num_rows or data_dir == empty_dir
        assert_same_table(plan(spark.newSession(), data_dir), expected)

    with ThreadPoolExecutor() as pool:
        list(pool.map(check, [sample_dir, awkward_dir, empty_dir]))

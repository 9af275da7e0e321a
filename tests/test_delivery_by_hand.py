"""Test file and message checks against hand-computed results. The malformed lines are synthetic."""

from hitledger.reports import delivery, quality
from tests.support import (
    DAY,
    HOUR,
    START,
    sort_rows,
    make_df,
    time_at,
    make_line,
    make_message,
    rows,
)


def log_lines(spark, **files):
    """Build a `log_lines` DataFrame from `file_name=(arrival_seconds, *lines)` arguments."""
    records = [
        {
            "file_name": file_name,
            "line_no": position * len(file_name),
            "received_at": time_at(arrival_seconds),
            "value": line,
        }
        for file_name, (arrival_seconds, *lines) in files.items()
        for position, line in enumerate(lines, 1)
    ]
    return make_df(spark, records, "log_lines")


def make_messages_df(spark, *messages):
    return make_df(spark, messages, "log_messages")


def test_clock_skew_is_robust_to_single_epoch_zero_timestamp(spark):
    valid_messages = [
        make_message(1, 10, stamp=9.9),
        make_message(2, 10),
        make_message(3, 59.9, stamp=60.1),
    ]
    invalid_messages = [
        make_message(4, 10) | {"attributes": {"timestamp": "0"}},
        make_message(5, 10) | {"attributes": None},
    ]
    skew_df = delivery.sender_clock_skew(
        make_messages_df(spark, *valid_messages, *invalid_messages)
    )
    assert rows(skew_df) == [(None, START.date(), 5, 1, 1, 2, -100, 0, 200)]


def test_republished_messages_include_malformed_payloads_and_exclude_redeliveries(
    spark,
):
    malformed = [
        make_message(message_id, offset, value="junk")
        for message_id, offset in [(5, 0), (4, 0), (3, 2.5)]
    ]
    republished_df = delivery.find_republished_messages(
        make_messages_df(
            spark, *malformed, malformed[2], make_message(1, 0), make_message(1, 0)
        )
    )
    assert rows(republished_df) == [(3, 4, 2.5), (5, 4, 0.0)]


def test_lateness_counts_window_ending_exactly_at_watermark(spark):
    messages = [
        make_message(1, 70, published=0),
        make_message(2, 0, published=0),
        *[make_message(3, 59.999, published=1)] * 2,
    ]
    assert rows(
        delivery.message_lateness(make_messages_df(spark, *messages), [10, 11])
    ) == [(10, 3, 1, 1), (11, 3, 0, 0)]


def test_reconciliation(spark):
    lines_df = log_lines(
        spark,
        a=(0, make_line(0, lat=None), make_line(0, lat=None), make_line(60), "junk"),
    )
    messages_df = make_messages_df(
        spark, make_message(1, 0, lat=None, num_bytes="100"), make_message(2, 59.999)
    )
    assert rows(
        delivery.reconcile_files_and_stream(lines_df, messages_df)
    ) == sort_rows([(START, 2, 2, 1, 1), (time_at(60), 1, 0, 1, 0)])


def test_day_completeness(spark):
    lines_df = log_lines(
        spark,
        a=(5, make_line(), "junk"),
        b=(DAY, make_line()),
        c=(DAY + HOUR, make_line()),
        d=(DAY + HOUR + 1, make_line()),
    )
    assert rows(delivery.day_completeness(lines_df).drop("event_date")) == [
        (0, 2, 0.5),
        (1, 1, 0.75),
        (2, 1, 1.0),
    ]


def test_resent_files_require_identical_lines_in_same_order(spark):
    duplicate_files = {"a": (9, "x", ""), "bb": (5, "x", ""), "c": (5, "x", "")}
    lines_df = log_lines(
        spark, **duplicate_files, swapped=(0, "", "x"), longer=(0, "x", "", "")
    )
    assert rows(delivery.resent_files(lines_df)) == [("a", "bb", 2), ("c", "bb", 2)]


def test_ingest_audit(spark):
    lines_df = log_lines(
        spark,
        a=(
            0,
            make_line(),
            make_line(num_bytes="12"),
            make_line(extra=1),
            "{}",
            "",
            "[]",
        ),
    )
    assert rows(quality.file_ingest_audit(lines_df)) == [("a", START, 6, 3, 1, 3, 2)]


def test_schema_drift(spark):
    lines_df = log_lines(
        spark,
        a=(0, '{"ip": 1, "ip": "1"}', "{'ip': 1}"),
        b=(7, '{"\\u0069p": "", "IP": {"lat": null}}'),
    )
    expected = [
        ("IP", "object", False, 1, 1, time_at(7), time_at(7)),
        ("ip", "string", True, 2, 2, START, time_at(7)),
    ]
    assert rows(quality.schema_drift(lines_df)) == expected

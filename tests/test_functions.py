from datetime import date, datetime

from pyspark.sql import functions as F

from hitledger.functions import places, requests, times
from tests.support import rows


def apply_to_cases(spark, column_fn, cases):
    input_df = spark.createDataFrame([(text,) for text in cases], "text string")
    return dict(rows(input_df.select("text", column_fn(F.col("text")).alias("result"))))


def parse_utc(text):
    return datetime.fromisoformat(f"{text}+00:00")


def test_iso_time(spark):
    valid_cases = {
        "2024-01-01T00:00:59.999999Z": parse_utc("2024-01-01T00:00:59.999"),
        "2024-01-01T00:00:59": parse_utc("2024-01-01T00:00:59"),
        "2024-01-01T09:00:59.123456789+09:00": parse_utc("2024-01-01T00:00:59.123"),
        "2024-02-29T00:00:00.5-18:00": parse_utc("2024-02-29T18:00:00.500"),
        "1969-12-31T23:59:59.9999Z": parse_utc("1969-12-31T23:59:59.999"),
    }
    invalid_inputs = [
        None,
        "",
        "2024-01-01",
        "1704067200",
        "2024-01-01 00:00:59",
        "2024-01-01t00:00:59z",
    ]
    invalid_inputs += [
        "2023-02-29T00:00:00",
        "2024-01-01T24:00:00",
        "2024-01-01T00:00:60",
        " 2024-01-01T00:00:00",
    ]
    invalid_inputs += [
        "2024-01-01T00:00:00+18:01",
        "2024-01-01T00:00:00.1234567890",
        "2024-01-01T00:00:00Z\n",
    ]
    cases = valid_cases | dict.fromkeys(invalid_inputs)
    assert apply_to_cases(spark, times.iso_time, cases) == cases


def test_cut_time_always_drops_last_eight_characters(spark):
    cases = {
        "2024-01-01T00:00:59.999999Z": parse_utc("2024-01-01T00:00:59"),
        "2024-01-01T00:00:59.1+02:00": parse_utc("2024-01-01T00:00:59"),
        "2024-01-01T00:00:59" + "\U0001f600" * 8: parse_utc("2024-01-01T00:00:59"),
    } | dict.fromkeys(
        ["2024-01-01T00:00:59Z", "2024-01-01T00:00:59.123Z", "short", None]
    )
    assert apply_to_cases(spark, times.cut_time, cases) == cases


def test_attribute_time(spark):
    cases = {
        "1704067200123": parse_utc("2024-01-01T00:00:00.123"),
        "1704067200": parse_utc("1970-01-20T17:21:07.200"),
        "-1": parse_utc("1969-12-31T23:59:59.999"),
        "2024-01-01T01:00:00.1239+01:00": parse_utc("2024-01-01T00:00:00.123"),
    } | dict.fromkeys(["2024-01-01T00:00:00", "1" * 14, " 1", "+1", "", None])
    assert (
        apply_to_cases(
            spark,
            lambda text: times.attribute_time(F.create_map(F.lit("timestamp"), text)),
            cases,
        )
        == cases
    )


def test_periods_and_labels_are_utc(spark):
    def build_periods(text):
        timestamp = times.iso_time(text)
        hour_start = times.period_start(timestamp, times.HOUR_MS)
        return F.struct(
            times.format_utc(hour_start),
            times.utc_date(timestamp),
            times.week_start(timestamp),
        )

    results = apply_to_cases(
        spark, build_periods, ["1969-12-31T23:59:30Z", "2025-03-09T02:30:00Z"]
    )
    assert [tuple(result.values()) for result in results.values()] == [
        ("1969-12-31T23:00:00", date(1969, 12, 31), parse_utc("1969-12-29T00:00:00")),
        ("2025-03-09T02:00:00", date(2025, 3, 9), parse_utc("2025-03-03T00:00:00")),
    ]


def test_request_path(spark):
    cases = {"GET /A%20b?x?y HTTP/1.1": "/A%20b", "GET ?x H": ""}
    cases |= dict.fromkeys(["GET /", "GET  H", " / H", "GET / H ", "GET\t/\tH", None])
    assert apply_to_cases(spark, requests.request_path, cases) == cases


def test_agent_family(spark):
    cases = {"  \xc9Bot/1 x": "\xc9bot", "A b/1": "a"} | dict.fromkeys(
        ["-", "/1", " ", None], "unknown"
    )
    assert apply_to_cases(spark, requests.agent_family, cases) == cases


def test_ipv4_network(spark):
    cases = {"192.000.2.77": "192.000.2.0"} | dict.fromkeys(
        ["192.0.2.1:80", "192.0.2", "2001:db8::1", None]
    )
    assert apply_to_cases(spark, places.ipv4_network, cases) == cases

"""A small synthetic test dataset with many ties, boundary values and malformed records."""

import json
import math
import random
from datetime import datetime, timedelta, timezone

from tests.support import make_record

# Events cluster around the plans' cutoff times, a week boundary, and the Unix epoch (a reset clock).
_BASE_TIMES = [
    datetime(1970, 1, 1, tzinfo=timezone.utc),
    datetime(2025, 2, 11, tzinfo=timezone.utc),
    datetime(2025, 2, 17, tzinfo=timezone.utc),
    datetime(2025, 2, 24, tzinfo=timezone.utc),
    datetime(2025, 3, 7, tzinfo=timezone.utc),
    datetime(2025, 3, 7, 19, 4, 30, tzinfo=timezone.utc),
]
_STEP_SECONDS = [0, 0, 0, 30, 60, 60, 300, 600, 1800, 3600, 86400]
_INVALID_TIMESTAMPS = [
    None,
    "",
    "2025-02-30T00:00:00.000000Z",
    "2025-02-11T24:00:00.000000Z",
    "2025-02-11T00:00:60.000000Z",
    "2025-02-11 00:00:00",
    "2025-02-11T00:00:00+18:01",
    "2025-02-11T00:00:00Z\n",
    "2025-02-11T00:00:00 cut off",
]
_FIELD_CHOICES = {
    "ip": ["192.0.2.1"] * 6
    + ["192.0.2.2", "192.0.2.2 ", "2001:db8::1", "999.00.2.1", "192.0.2.1\n", "", None],
    "user_id": ["u1"] * 6
    + [
        "u2",
        "u2",
        "U2",
        "u2 ",
        "",
        "-",
        "\uff5e",
        "\U0001f600",
        "e\u0301",
        "\xe9",
        None,
    ],
    "lat": [35.5, 35.5, 35.5, -0.5, 0.0, -0.0, 90.0, -90.0, 90.5, 12, None, None],
    "lng": [139.75, 139.75, 139.75, -0.5, 180.0, -180.0, -180.5, 1e-7, None],
    "http_response": [
        200,
        200,
        200,
        200,
        401,
        401,
        401,
        500,
        500,
        599,
        100,
        304,
        399,
        404,
        0,
        600,
        None,
    ],
    "num_bytes": [
        -1,
        0,
        100,
        100,
        119,
        120,
        121,
        2**20,
        2**20 + 1,
        6_000_000_000,
        None,
    ],
    "user_agent": [
        "Agent/1",
        "agent/2",
        "  \xc9BOT x/1",
        "-",
        "/1",
        "",
        'it\'s "x"',
        None,
    ],
    "http_request": [
        f"GET {path} HTTP/1.1"
        for path in ("/", "/login", "/cart", "/checkout", "/thanks")
    ]
    * 3
    + [
        "POST /login?a=1&&a=1&b HTTP/1.1",
        "GET /a/b?q=x=y?z&=\n HTTP/1.1",
        "GET ?a=1 HTTP/1.1",
        "GET /\uff5e H",
    ]
    + [
        "GET /\U0001f600 H",
        "GET  /",
        "GET / HTTP/1.1 ",
        "GET /Login HTTP/1.1",
        "",
        None,
    ],
}
_CORRUPTIONS = [
    lambda text: text[:50],
    lambda text: text + "]",
    lambda text: text + text,
    lambda text: f"[{text}]",
    lambda text: f"\t {text} ",
    lambda text: "\ufeff" + text,
    lambda text: text.replace('"ip"', "ip"),
    lambda text: text.replace('"lat"', "'lat'"),
    lambda text: text.replace('"lng"', '"LNG"'),
    lambda text: text.replace('"user_agent"', '"ip"'),
    lambda text: text[:-1] + ',"num_bytes":"12"}',
    lambda text: text[:-1] + ',"num_bytes":12.0}',
    lambda text: text[:-1] + ',"num_bytes":1.5}',
    lambda text: text[:-1] + ',"num_bytes":9223372036854775808}',
    lambda text: text[:-1] + ',"extra":{"ip":1,"ip":[2]},"":[],"on":true}',
    lambda text: '{"ip":{"a":1},' + text[1:],
    lambda text: "{}",
    lambda text: "null",
    lambda text: " \t",
    lambda text: "",
]


def _jitter_time(rng: random.Random, time: datetime) -> datetime:
    seconds = rng.choice([-1, 1]) * rng.choice(_STEP_SECONDS)
    return time + timedelta(
        seconds=seconds, microseconds=rng.choice([0, 0, 0, 0, -1, 999, 1000])
    )


def _format_random_timestamp(rng: random.Random, time: datetime) -> str:
    utc_iso = time.strftime("%Y-%m-%dT%H:%M:%S.%fZ")
    offset_iso = time.astimezone(timezone(-timedelta(hours=3, minutes=30))).isoformat(
        timespec="microseconds"
    )
    return rng.choice(
        [utc_iso] * 6
        + [
            utc_iso[:-1],
            utc_iso[:-1] + "999Z",
            offset_iso,
            offset_iso[:21] + offset_iso[-6:],
        ]
    )


def _generate_record(rng: random.Random) -> tuple[datetime, dict]:
    event_time = _jitter_time(rng, _jitter_time(rng, rng.choice(_BASE_TIMES)))
    fields = {name: rng.choice(values) for name, values in _FIELD_CHOICES.items()}
    if rng.random() < 0.15:
        fields |= {
            "user_id": f"rare{rng.randrange(400)}",
            "ip": f"198.51.100.{rng.randrange(200)}",
        }
        fields |= {"http_request": f"GET /rare/{rng.randrange(60)} HTTP/1.1"}
    timestamp = (
        rng.choice(_INVALID_TIMESTAMPS)
        if rng.random() < 0.05
        else _format_random_timestamp(rng, event_time)
    )
    return event_time, make_record(timestamp=timestamp, **fields)


def _generate_login_bursts(rng: random.Random) -> list[dict]:
    """Generate failed and successful logins, dense enough for three failures to occur within ten minutes."""
    return [
        make_record(
            path="/login",
            timestamp=_format_random_timestamp(rng, _jitter_time(rng, base_time)),
            user_id=rng.choice(_FIELD_CHOICES["user_id"]),
            http_response=rng.choice([200, 401]),
        )
        for base_time in _BASE_TIMES[:2]
        for _ in range(40)
    ]


def _text(rng: random.Random, fields: dict) -> str:
    separators = rng.choice([(",", ":"), (", ", ": ")])
    text = json.dumps(
        fields,
        separators=separators,
        sort_keys=rng.random() < 0.2,
        ensure_ascii=rng.random() < 0.3,
    )
    return rng.choice(_CORRUPTIONS)(text) if rng.random() < 0.2 else text


def _generate_log_lines(
    rng: random.Random, records: list[tuple[datetime, dict]]
) -> list[dict]:
    lines = [_text(rng, fields) for _, fields in records]
    lines_by_file = {
        "b": lines[:200],
        "a": lines[:200],
        "c": lines[:200],
        "reversed": lines[199::-1],
        "d": lines[200:],
    }
    arrival_offsets = {"b": -1, "a": 0, "c": -1, "reversed": 5, "d": 0}
    return [
        {
            "file_name": file_name,
            "line_no": 1 + index * (9_000 if file_name == "a" else 1),
            "received_at": _BASE_TIMES[4]
            + timedelta(seconds=arrival_offsets[file_name] + index % 2),
            "value": line,
        }
        for file_name, file_lines in lines_by_file.items()
        for index, line in enumerate(file_lines)
    ]


def _generate_log_messages(
    rng: random.Random, records: list[tuple[datetime, dict]]
) -> list[dict]:
    messages = []
    for message_id, (event_time, fields) in enumerate(records):
        message_time = min(_jitter_time(rng, event_time), _BASE_TIMES[-1])
        timestamp_choices = [str(int(message_time.timestamp() * 1000))] * 4 + [
            _format_random_timestamp(rng, message_time),
            None,
            " 1",
            "1" * 14,
        ]
        attributes = {
            "timestamp": rng.choice(timestamp_choices),
            "server": [None, "a", "A"][message_id % 3],
        }
        messages.append(
            {
                "message_id": message_id,
                "publish_time": _jitter_time(rng, event_time),
                "value": _text(rng, fields),
                "attributes": rng.choice([attributes] * 8 + [None, {"Timestamp": "1"}]),
            }
        )
    for original in rng.choices(messages[:30], k=60):
        republish_overrides = {
            "message_id": -len(messages),
            "publish_time": _jitter_time(rng, original["publish_time"]),
        }
        messages.append(original | republish_overrides)
    return messages + rng.choices(messages, k=len(messages) // 10)


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate the four dataset tables, with overlapping records, duplicate rows and deliberately corrupted lines."""
    rng = random.Random(seed)
    records = [_generate_record(rng) for _ in range(2400)]
    logs = [fields for _, fields in records[:1500]] + _generate_login_bursts(rng)
    user_ids = sorted({fields["user_id"] for fields in logs} - {None})
    dead_link_records = [
        make_record(0, "/old"),
        make_record(1, "/old.css"),
        make_record(2, "/never-there", http_response=404),
    ]
    return {
        "access_logs": logs
        + rng.choices(logs, k=150)
        + dead_link_records
        + [make_record(lat=math.nan), make_record(lng=math.inf), {}],
        "log_lines": _generate_log_lines(rng, records[1300:2200]),
        "log_messages": _generate_log_messages(rng, records[1400:]),
        "user_labels": [
            {
                "user_id": user_id,
                "is_bot": rng.random() < 0.3,
                "reviewed_at": _jitter_time(rng, _BASE_TIMES[4]),
            }
            for user_id in user_ids[::2] + ["never seen"]
        ],
    }

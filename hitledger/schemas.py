"""Explicit input schemas. Schema inference is never used."""

# The nine log record fields and their SQL types, in the column order of the loaded log table.
LOG_TYPES = {
    "ip": "string",
    "user_id": "string",
    "lat": "double",
    "lng": "double",
    "timestamp": "string",
    "http_request": "string",
    "http_response": "bigint",
    "num_bytes": "bigint",
    "user_agent": "string",
}
LOG_FIELDS = tuple(LOG_TYPES)
COORDINATES = ("lat", "lng")

# The same fields in the order that the SQL jobs expose.
SQL_LOG_FIELDS = (
    "user_id",
    "ip",
    "lat",
    "lng",
    "timestamp",
    "http_request",
    "user_agent",
    "http_response",
    "num_bytes",
)

# A response is small if it has fewer bytes than this; tables of small responses omit the user agent.
SMALL_RESPONSE_BYTES = 120
SMALL_RESPONSE_FIELDS = tuple(name for name in LOG_FIELDS if name != "user_agent")

LOG_SCHEMA = ", ".join(f"{name} {sql_type}" for name, sql_type in LOG_TYPES.items())
LINE_SCHEMA = "file_name string, line_no bigint, received_at timestamp, value string"
MESSAGE_SCHEMA = "message_id bigint, publish_time timestamp, value string, attributes map<string, string>"
LABEL_SCHEMA = "user_id string, is_bot boolean, reviewed_at timestamp"

"""Common table expressions (CTEs) and SQL fragments shared by the DuckDB queries.

* `REQUESTS_CTE` defines `requests` (`access_logs` plus `ms`, `event_time`, `path` and `located`),
  `timed` (requests with a valid event time) and `views` (`timed` rows with a user ID and a path).
* `LINES_CTE` and `MESSAGES_CTE` define `lines` and `messages`: the raw tables plus the nine log fields,
  the same derived columns, `is_open`, `is_exact`, `is_lenient` and `exact_reason`. They also define
  `lines_members` and `messages_members`, with one row per distinct payload and top-level JSON key.
"""

from hitledger.schemas import (
    LOG_FIELDS,
    LOG_TYPES,
    SMALL_RESPONSE_FIELDS,
    SQL_LOG_FIELDS,
)

FIELDS = ", ".join(LOG_FIELDS)
SQL_FIELDS = ", ".join(SQL_LOG_FIELDS)
SMALL_FIELDS = ", ".join(SMALL_RESPONSE_FIELDS)

TRAFFIC_AGGREGATES = """count(*) AS page_views, sum(num_bytes)::BIGINT AS total_bytes,
    max(num_bytes) AS max_bytes, min(num_bytes) AS min_bytes"""
SQL_TRAFFIC_AGGREGATES = """count(*) AS pageviews, sum(num_bytes)::BIGINT AS total_bytes,
    max(num_bytes) AS max_num_bytes, min(num_bytes) AS min_num_bytes"""

_ISO_SECONDS_PATTERN = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_ISO_TIMESTAMP_PATTERN = (
    _ISO_SECONDS_PATTERN + r"(\.\d{1,9})?(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))"
)

TRUNCATED_TIME_EXPR = f"""CASE WHEN regexp_full_match(timestamp, '(?s){_ISO_SECONDS_PATTERN}.{{8}}')
    THEN try_cast(timestamp[:19] AS TIMESTAMP) END"""


def _iso_to_epoch_ms(expr: str, zone_required: bool = False) -> str:
    """Build SQL that parses the ISO 8601 string in `expr` to epoch milliseconds, or null if invalid."""
    return rf"""CASE WHEN regexp_full_match({expr}, '{_ISO_TIMESTAMP_PATTERN}{"" if zone_required else "?"}') THEN
        epoch_ms(try_cast({expr}[:19] AS TIMESTAMP))
        + rpad(regexp_extract({expr}, '\.(\d+)', 1), 3, '0')::INT
        - CASE WHEN {expr}[-6] IN ('+', '-') THEN
            ({expr}[-6] || '60000')::INT * ({expr}[-5:-4]::INT * 60 + {expr}[-2:]::INT) ELSE 0 END
    END"""


def to_utc(expr: str) -> str:
    """Build SQL that converts the timezone-aware timestamp in `expr` to a naive UTC timestamp."""
    return f"make_timestamp(epoch_us({expr}))"


_TIMESTAMP_ATTRIBUTE = "attributes['timestamp']"
ATTRIBUTE_TIME_EXPR = rf"""make_timestamp(1000 * CASE WHEN {_TIMESTAMP_ATTRIBUTE} SIMILAR TO '-?\d{{1,13}}' THEN {_TIMESTAMP_ATTRIBUTE}::BIGINT
    ELSE {_iso_to_epoch_ms(_TIMESTAMP_ATTRIBUTE, zone_required=True)} END)"""

_DERIVED_COLUMNS = f"""{_iso_to_epoch_ms("timestamp")} AS ms,
    make_timestamp(ms * 1000) AS event_time,
    CASE WHEN regexp_full_match(http_request, '[^ ]+ [^ ]+ [^ ]+')
        THEN split_part(split_part(http_request, ' ', 2), '?', 1) END AS path,
    coalesce(abs(lat) <= 90 AND abs(lng) <= 180, false) AS located"""

REQUESTS_CTE = f"""requests AS (SELECT *, {_DERIVED_COLUMNS} FROM access_logs),
    timed AS (FROM requests WHERE ms IS NOT NULL),
    views AS (FROM timed WHERE user_id IS NOT NULL AND path IS NOT NULL)"""


def _build_validation_cte(name: str, source: str) -> str:
    string_pattern = r'"(?:[^"\\]|\\.)*"'
    type_entries = ", ".join(
        f"'{field}': '{sql_type}'" for field, sql_type in LOG_TYPES.items()
    )
    field_exprs = ", ".join(
        f"max(as_{sql_type}) FILTER (key = '{field}') AS {field}"
        for field, sql_type in LOG_TYPES.items()
    )
    return rf"""{name}_requoted AS (
        SELECT value, array_to_string(list_transform(
            regexp_extract_all(value, '(?s){string_pattern}|''(?:[^''\\]|\\.)*''|[\w$]+\s*:|.'),
            lambda token: CASE
                WHEN token LIKE '''%''' THEN
                    '"' || regexp_replace(replace(token[2:-2], '\''', ''''), '\\?"', '\\"', 'g') || '"'
                WHEN token LIKE '_%:' THEN regexp_replace(token, '[\w$]+', '"\0"')
                ELSE token END), '') AS doc
        FROM (SELECT DISTINCT value FROM {source})
    ), {name}_objects AS MATERIALIZED (
        SELECT value, doc, doc = value AS is_strict FROM {name}_requoted
        WHERE regexp_matches(doc, '^\s*[{{]') AND json_valid(doc)
            AND NOT regexp_matches(regexp_replace(doc, '{string_pattern}', '""', 'g'), '(?i)nan|inf|,\s*[\]}}]')
    ), {name}_members AS (
        SELECT o.value, is_strict, m.key, m.type AS kind, m.value ->> '$' AS as_string,
            MAP {{{type_entries}}}[m.key] AS declared,
            kind = 'NULL' AS is_null,
            kind = 'VARCHAR' AS is_text,
            CASE WHEN regexp_full_match(as_string, '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?')
                THEN try_cast(as_string AS DOUBLE) END AS as_double,
            CASE WHEN as_double = floor(as_double) THEN try_cast(as_string AS BIGINT) END AS as_bigint,
            is_null OR CASE declared WHEN 'string' THEN is_text WHEN 'double' THEN as_double IS NOT NULL
                WHEN 'bigint' THEN as_bigint IS NOT NULL ELSE true END AS fits_lenient,
            fits_lenient AND (is_null OR declared != 'bigint' OR as_string SIMILAR TO '-?\d+') AS fits_open,
            fits_open AND (declared = 'string' OR NOT is_text) AS fits_exact
        FROM {name}_objects o, json_each(o.doc) m
        QUALIFY m.id = max(m.id) OVER (PARTITION BY o.value, m.key)
    ), {name}_facts AS (
        SELECT value, {field_exprs}, count(*) AS keys, count(declared) AS known_keys,
            count(declared) FILTER (NOT is_null AND declared != 'double') = 7 AS filled,
            bool_or(key = 'user_agent') AS has_agent_key, bool_and(fits_open) AS fits_open,
            bool_and(fits_exact) AS fits_exact, bool_and(fits_lenient) AS fits_lenient
        FROM {name}_members GROUP BY value
    ), {name} AS (
        SELECT {source}.*, {FIELDS}, has_agent_key, {_DERIVED_COLUMNS},
            coalesce(is_strict AND (keys IS NULL OR keys = known_keys AND fits_open), false) AS is_open,
            coalesce(filled AND fits_lenient, false) AS is_lenient,
            CASE WHEN value SIMILAR TO '[ \t]*' THEN 'blank'
                WHEN is_strict IS NOT TRUE THEN 'not_json_object'
                WHEN keys > known_keys THEN 'unknown_key'
                WHEN keys IS DISTINCT FROM 9 THEN 'missing_key'
                WHEN NOT fits_exact THEN 'wrong_type'
                WHEN NOT filled THEN 'null_value' END AS exact_reason,
            exact_reason IS NULL AS is_exact
        FROM {source} LEFT JOIN {name}_objects USING (value) LEFT JOIN {name}_facts USING (value)
    )"""


LINES_CTE = _build_validation_cte("lines", "log_lines")
MESSAGES_CTE = _build_validation_cte("messages", "log_messages")

"""Common table expressions (CTEs) shared by the queries' DuckDB SQL statements. Timestamps are in UTC."""

_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)"


def _if_valid_timestamp_sql(column: str, value_expr: str) -> str:
    return f"CASE WHEN regexp_full_match({column}, '{_TIMESTAMP_PATTERN}') AND {column} >= '0001' THEN {value_expr} END"


def _date_sql(column: str) -> str:
    return _if_valid_timestamp_sql(column, f"try_cast(left({column}, 10) AS DATE)")


def _timestamp_sql(column: str) -> str:
    return _if_valid_timestamp_sql(
        column, f"make_timestamp(epoch_us(try_cast({column} AS TIMESTAMPTZ)))"
    )


def _responses_sql(table: str, json_type: str) -> str:
    return f"""
    SELECT * REPLACE (make_timestamp(epoch_us(run_at)) AS run_at),
           CASE WHEN status = 200 AND json_type(try_cast(body AS JSON)) = '{json_type}' THEN body END AS payload
    FROM {table}"""


def _detail_field_sql(key: str) -> str:
    return f"CASE WHEN json_exists(d.payload, '$.{key}') THEN json_extract_string(d.payload, '$.{key}') ELSE '' END"


def _stats_field_sql(key: str, sql_type: str) -> str:
    value_expr = f"try_cast(json_extract_string(s.payload, '$.{key}') AS {sql_type})"
    return f"CASE WHEN json_exists(s.payload, '$.{key}') THEN {value_expr} ELSE 0 END AS {key}"


# CTEs derived from raw events. The "known" CTEs exclude rows with a null visitor or event date.
EVENTS = f"""
timed AS (SELECT *, {_date_sql("received_at")} AS date, {_timestamp_sql("received_at")} AS instant FROM raw_events),
tracked AS (SELECT * FROM timed JOIN media_registry USING (media_id)),
known AS (SELECT * FROM tracked WHERE visitor_key IS NOT NULL AND date IS NOT NULL),
fact AS (
    SELECT media_id, visitor_key AS visitor_id, date, max(percent_viewed) AS watched_percent
    FROM tracked GROUP BY ALL),
known_fact AS (
    SELECT *, date_trunc('week', date)::DATE AS week
    FROM fact JOIN media_registry USING (media_id) WHERE visitor_id IS NOT NULL AND date IS NOT NULL),
latest_visitors AS (
    SELECT visitor_key AS visitor_id, ip AS ip_address, country FROM tracked
    QUALIFY row_number() OVER (PARTITION BY visitor_key ORDER BY instant DESC, ip DESC, country DESC) = 1)"""

SNAPSHOTS = """
snapshots AS (SELECT * FROM media_snapshots SEMI JOIN media_registry USING (media_id)),
latest_media AS (
    SELECT * EXCLUDE (ingest_date) FROM snapshots
    QUALIFY row_number() OVER (PARTITION BY media_id ORDER BY ingest_date DESC) = 1)"""

CURSORS = f"""
cursors AS (
    SELECT media_id, {_timestamp_sql("last_run")} AS since FROM media_registry LEFT JOIN ingest_cursors USING (media_id))"""

PAGES = f"""
requests AS ({_responses_sql("event_pages", "ARRAY")}),
answers AS (
    SELECT *, json_array_length(payload) AS size FROM requests WHERE payload IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY media_id, run_at, page_no ORDER BY attempt) = 1),
walked_pages AS (
    SELECT media_id, run_at, unnest(range(1, max(page_no) + 2))::INT AS page_no
    FROM requests GROUP BY media_id, run_at),
stops AS (
    SELECT media_id, run_at, arg_min(size IS NOT NULL, page_no) AS complete, min(page_no) AS stop_page
    FROM walked_pages LEFT JOIN answers USING (media_id, run_at, page_no) WHERE coalesce(size, 0) = 0 GROUP BY ALL),
elements AS (
    SELECT request_id, media_id, run_at, page_no, unnest(json_extract(payload, '$[*]')) AS element,
           unnest(range(1, json_array_length(payload)::INT + 1))::INT AS record_no
    FROM requests),
page_records AS (
    SELECT *, run_at::DATE AS ingest_date,
           element ->> 'visitor_key' AS visitor_key, element ->> 'ip' AS ip, element ->> 'country' AS country,
           element ->> 'received_at' AS received_at, {_date_sql("received_at")} AS date,
           CASE WHEN json_type(element, '$.percent_viewed') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                THEN try_cast(element ->> 'percent_viewed' AS DOUBLE) END AS percent_viewed
    FROM elements),
landed AS (
    SELECT * FROM page_records JOIN stops USING (media_id, run_at) SEMI JOIN media_registry USING (media_id)
    WHERE complete AND page_no < stop_page AND request_id IN (SELECT request_id FROM answers))"""

LOOKUPS = f"""
usable_stats AS (SELECT * FROM ({_responses_sql("stats_responses", "OBJECT")}) WHERE len(json_keys(payload)) > 0),
usable_details AS (SELECT * FROM ({_responses_sql("details_responses", "OBJECT")}) WHERE len(json_keys(payload)) > 0),
runs AS (
    SELECT media_id, run_at, channel,
           {_detail_field_sql("name")} AS title,
           {_detail_field_sql("url")} AS url,
           {_detail_field_sql("created")} AS created_at,
           {_detail_field_sql("hashed_id")} AS hashed_id,
           {_stats_field_sql("play_count", "BIGINT")},
           {_stats_field_sql("play_rate", "DOUBLE")},
           {_stats_field_sql("hours_watched", "DOUBLE")},
           {_stats_field_sql("engagement", "DOUBLE")},
           {_stats_field_sql("visitors", "BIGINT")}
    FROM usable_stats s JOIN media_registry USING (media_id) LEFT JOIN usable_details d USING (media_id, run_at)),
fetched_snapshots AS (
    SELECT media_id, run_at::DATE AS ingest_date, * EXCLUDE (media_id, run_at) FROM runs
    QUALIFY row_number() OVER (PARTITION BY media_id, run_at::DATE ORDER BY run_at DESC) = 1)"""

"""Data quality checks, failure diagnostics and ingestion monitoring for the star schema."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from viewmart.operators import fetches, lookups, monitoring, validation
from viewmart.operators.quality import check_star
from viewmart.operators.star import tracked
from viewmart.plans import publish
from viewmart.queries.shared_sql import EVENTS, LOOKUPS, PAGES, SNAPSHOTS
from viewmart.sources.tables import STORED_STAR_NAMES, Tables
from viewmart.workspace import materialize, new_scratch_path


def quality_report(
    spark: SparkSession, data_dir: str, today: date = date(2025, 4, 1)
) -> DataFrame:
    """Run the 24 standard checks on the stored star schema, log a pass/fail summary and return one row per check."""
    report = materialize(
        check_star(
            Tables(spark, data_dir).stored_star_as_written(), today, STORED_STAR_NAMES
        )
    )
    publish.evaluate_report(report)
    return report


QUALITY_REPORT_SQL = """
WITH required(table_name, names, present) AS (
    SELECT 'stored_media', ['media_id', 'channel', 'title', 'play_count', 'play_rate'], list(column_name)
    FROM (DESCRIBE stored_media)
    UNION ALL SELECT 'stored_visitors', ['visitor_id', 'ip_address', 'country'], list(column_name)
    FROM (DESCRIBE stored_visitors)
    UNION ALL SELECT 'stored_engagement', ['media_id', 'visitor_id', 'date', 'watched_percent'], list(column_name)
    FROM (DESCRIBE stored_engagement)),
checks(table_name, check_name, target, observed, threshold) AS (
    SELECT table_name, 'has_column', name, list_contains(present, name)::BIGINT, 1::BIGINT
    FROM (SELECT *, unnest(names) AS name FROM required)
    UNION ALL SELECT 'stored_media', 'not_null', 'media_id', count(*) - count(media_id), 0 FROM stored_media
    UNION ALL SELECT 'stored_media', 'unique', 'media_id', count(*) - count(DISTINCT [media_id]), 0 FROM stored_media
    UNION ALL SELECT 'stored_media', 'min_rows', '*', count(*), 2 FROM stored_media
    UNION ALL SELECT 'stored_visitors', 'not_null', 'visitor_id', count(*) - count(visitor_id), 0 FROM stored_visitors
    UNION ALL SELECT 'stored_visitors', 'unique', 'visitor_id', count(*) - count(DISTINCT [visitor_id]), 0
              FROM stored_visitors
    UNION ALL SELECT 'stored_visitors', 'min_rows', '*', count(*), 1 FROM stored_visitors
    UNION ALL SELECT 'stored_engagement', 'not_null', 'media_id', count(*) - count(media_id), 0 FROM stored_engagement
    UNION ALL SELECT 'stored_engagement', 'not_null', 'visitor_id', count(*) - count(visitor_id), 0
              FROM stored_engagement
    UNION ALL SELECT 'stored_engagement', 'not_null', 'date', count(*) - count(date), 0 FROM stored_engagement
    UNION ALL SELECT 'stored_engagement', 'unique', 'media_id,visitor_id,date',
                     count(*) - count(DISTINCT [media_id, visitor_id, date::TEXT]), 0 FROM stored_engagement
    UNION ALL SELECT 'stored_engagement', 'min_rows', '*', count(*), 1 FROM stored_engagement
    UNION ALL SELECT 'stored_engagement', 'fresh', 'date', DATE '2025-04-01' - max(date), 30 FROM stored_engagement)
SELECT *, coalesce(if(check_name IN ('has_column', 'min_rows'), observed >= threshold, observed <= threshold), false)
          AS passed
FROM checks"""


def quarantine_bad_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split raw events into clean and quarantine tables and return the quarantined rows with rejection reasons."""
    tables = Tables(spark, data_dir)
    root = new_scratch_path(spark, "validated")
    return publish.quarantine(tables["raw_events"], tables.registry, root).drop("extra")


QUARANTINE_BAD_EVENTS_SQL = f"""
WITH {EVENTS}
SELECT media_id, ingest_date, visitor_key, ip, country, received_at, percent_viewed,
       concat_ws(',', if(channel IS NULL, 'untracked_media', NULL), if(visitor_key IS NULL, 'no_visitor', NULL),
                 if(date IS NULL, 'bad_time', NULL), if(percent_viewed NOT BETWEEN 0 AND 1, 'bad_percent', NULL))
           AS reasons
FROM timed LEFT JOIN media_registry USING (media_id) WHERE reasons <> ''"""


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate keys in the stored star schema, distinguishing exact duplicates from conflicting rows."""
    return validation.find_duplicate_keys(
        Tables(spark, data_dir).stored_star(), STORED_STAR_NAMES
    )


DUPLICATE_KEY_REPORT_SQL = """
SELECT 'stored_engagement' AS table_name, media_id, visitor_id, date, count(*) AS copies, count(DISTINCT t) AS variants
FROM stored_engagement t GROUP BY ALL HAVING copies > 1
UNION ALL BY NAME
SELECT 'stored_media' AS table_name, media_id, count(*) AS copies, count(DISTINCT t) AS variants
FROM stored_media t GROUP BY ALL HAVING copies > 1
UNION ALL BY NAME
SELECT 'stored_visitors' AS table_name, visitor_id, count(*) AS copies, count(DISTINCT t) AS variants
FROM stored_visitors t GROUP BY ALL HAVING copies > 1"""


def orphan_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orphaned foreign keys and unreferenced dimension keys in the stored star schema."""
    return validation.find_orphan_keys(Tables(spark, data_dir).stored_star())


ORPHAN_KEY_REPORT_SQL = """
WITH in_fact(dimension, id) AS (
    SELECT 'media', media_id FROM stored_engagement UNION ALL SELECT 'visitor', visitor_id FROM stored_engagement),
in_dimension(dimension, id) AS (
    SELECT 'media', media_id FROM stored_media UNION ALL SELECT 'visitor', visitor_id FROM stored_visitors),
orphans AS (
    SELECT *, 'missing_in_dimension' AS problem FROM in_fact ANTI JOIN in_dimension USING (dimension, id)
    UNION ALL SELECT *, 'unused' FROM in_dimension ANTI JOIN in_fact USING (dimension, id))
SELECT dimension, id, problem, count(*) AS row_count FROM orphans WHERE id IS NOT NULL GROUP BY ALL"""


def star_rebuild_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the keys per stored table that a rebuild from raw history would add, remove, change or leave unchanged."""
    tables = Tables(spark, data_dir)
    rebuilt_star = tables.whole_star()
    return validation.diff_stars(tables.stored_star(), rebuilt_star)


STAR_REBUILD_DIFF_SQL = f"""
WITH {EVENTS}, {SNAPSHOTS},
sides(table_name, is_new, key, content) AS (
    SELECT 'dim_media', false, [media_id], to_json(t) FROM stored_media t
    UNION SELECT 'dim_media', true, [media_id], to_json(t) FROM latest_media t
    UNION SELECT 'dim_visitor', false, [visitor_id], to_json(t) FROM stored_visitors t
    UNION SELECT 'dim_visitor', true, [visitor_id], to_json(t) FROM latest_visitors t
    UNION SELECT 'fact_media_engagement', false, [media_id, visitor_id, date::TEXT], to_json(t) FROM stored_engagement t
    UNION SELECT 'fact_media_engagement', true, [media_id, visitor_id, date::TEXT], to_json(t) FROM fact t),
contents AS (
    SELECT table_name, list(content ORDER BY content) FILTER (NOT is_new) AS was,
           list(content ORDER BY content) FILTER (is_new) AS stays
    FROM sides GROUP BY table_name, key)
SELECT table_name, count(stays) FILTER (was IS NULL) AS added, count(was) FILTER (stays IS NULL) AS removed,
       count(*) FILTER (was <> stays) AS changed, count(*) FILTER (was = stays) AS unchanged
FROM (VALUES ('dim_media'), ('dim_visitor'), ('fact_media_engagement')) names(table_name)
LEFT JOIN contents USING (table_name) GROUP BY table_name"""


def media_freshness(
    spark: SparkSession, data_dir: str, today: date = date(2025, 4, 29)
) -> DataFrame:
    """Run the 30-day freshness check per tracked video, so that one active video cannot mask stale ones."""
    tables = Tables(spark, data_dir)
    return monitoring.media_freshness(
        tables["raw_events"], tables["media_snapshots"], tables.registry, today
    )


MEDIA_FRESHNESS_SQL = f"""
WITH {EVENTS},
latest AS (
    SELECT media_id,
           (SELECT max(date) FROM timed WHERE media_id = r.media_id AND date <= '2025-04-29') AS last_event_date,
           (SELECT count(*) FROM timed WHERE media_id = r.media_id AND date > '2025-04-29') AS future_events,
           (SELECT max(ingest_date) FROM media_snapshots WHERE media_id = r.media_id) AS last_snapshot_date
    FROM media_registry r)
SELECT *, (DATE '2025-04-29' - last_event_date)::INT AS days_old, coalesce(days_old <= 30, false) AS fresh
FROM latest"""


def fetch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each fetch's failures, rate limits and backoff time, plus the page to resume from if incomplete."""
    return fetches.summarize_fetches(
        fetches.with_pagination_status(
            materialize(fetches.summarize_pages(Tables(spark, data_dir)["event_pages"]))
        )
    )


FETCH_AUDIT_SQL = f"""
WITH {PAGES}
SELECT media_id, run_at, count(*) AS requests, count(*) FILTER (status = 429) AS rate_limited,
       count(*) FILTER (payload IS NULL AND status IS DISTINCT FROM 429) AS other_failures,
       sum(CASE WHEN payload IS NOT NULL THEN 0 WHEN status = 429 THEN 60 ELSE 1 << ((attempt - 1) % 3) END)::BIGINT
           AS wait_seconds,
       complete, stop_page, coalesce(sum(size) FILTER (page_no < stop_page), 0)::BIGINT AS records
FROM requests JOIN stops USING (media_id, run_at) LEFT JOIN (SELECT request_id, size FROM answers) USING (request_id)
GROUP BY media_id, run_at, complete, stop_page"""


def failed_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """List unusable stats and details responses with failure reasons, to diagnose missing or blank snapshots."""
    tables = Tables(spark, data_dir)
    return lookups.failed_lookups(
        tables["stats_responses"], tables["details_responses"]
    )


FAILED_LOOKUPS_SQL = f"""
WITH {LOOKUPS},
failed AS (
    SELECT 'stats' AS lookup, * FROM stats_responses ANTI JOIN usable_stats USING (request_id)
    UNION ALL SELECT 'details', * FROM details_responses ANTI JOIN usable_details USING (request_id))
SELECT lookup, media_id, make_timestamp(epoch_us(run_at)) AS run_at, status,
       CASE WHEN status IS NULL THEN 'no_response' WHEN status <> 200 THEN 'http_error'
            WHEN json_type(try_cast(body AS JSON)) = 'OBJECT' THEN 'empty_body' ELSE 'malformed_body' END AS problem
FROM failed"""


def payload_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile event fields and their JSON types per ingest date to detect upstream schema drift."""
    return monitoring.field_drift(
        fetches.extract_records(Tables(spark, data_dir)["event_pages"])
    )


PAYLOAD_FIELD_DRIFT_SQL = f"""
WITH {PAGES},
fields AS (
    SELECT ingest_date, entry.key AS field,
           CASE WHEN entry.type IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN 'number'
                WHEN entry.type = 'VARCHAR' THEN 'string' ELSE lower(entry.type) END AS json_type
    FROM page_records, json_each(element) entry)
SELECT ingest_date, field, json_type, count(*) AS records, count(*) / any_value(total) AS share,
       min(ingest_date) OVER (PARTITION BY field, json_type) AS first_seen
FROM fields JOIN (SELECT ingest_date, count(*) AS total FROM page_records GROUP BY ALL) USING (ingest_date)
GROUP BY ingest_date, field, json_type"""


def snapshot_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date ranges with missing snapshots for each tracked video."""
    tables = Tables(spark, data_dir)
    return monitoring.snapshot_gaps(tables["media_snapshots"], tables.registry)


SNAPSHOT_GAPS_SQL = f"""
WITH {SNAPSHOTS},
spans AS (
    SELECT media_id, min(ingest_date) AS first_day, (SELECT max(ingest_date) FROM media_snapshots) AS last_day
    FROM snapshots GROUP BY media_id),
expected AS (SELECT *, unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS ingest_date FROM spans),
missing AS (
    SELECT *, ingest_date - row_number() OVER (PARTITION BY media_id ORDER BY ingest_date)::INT AS stretch
    FROM expected ANTI JOIN snapshots USING (media_id, ingest_date))
SELECT media_id, min(ingest_date) AS gap_start, max(ingest_date) AS gap_end, count(*)::INT AS days,
       bool_or(ingest_date = last_day) AS ongoing
FROM missing GROUP BY media_id, stretch"""


def late_data_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how late-arriving events changed each day's metrics after they were first reported."""
    tables = Tables(spark, data_dir)
    return tracked(monitoring.restatements(tables["raw_events"]), tables.registry)


LATE_DATA_RESTATEMENT_SQL = f"""
WITH {EVENTS},
arrivals AS (
    SELECT media_id, date, min(ingest_date - date) AS arrival_lag, max(percent_viewed) AS deepest,
           coalesce(max(percent_viewed) FILTER (ingest_date - date <= 1), '-inf') AS deepest_on_time
    FROM known GROUP BY media_id, visitor_key, date)
SELECT media_id, date, count(*) AS final_rows, count(*) FILTER (arrival_lag <= 1) AS on_time_rows,
       count(*) FILTER (arrival_lag <= 1 AND deepest > deepest_on_time) AS raised_rows,
       max(arrival_lag)::INT AS max_arrival_lag
FROM arrivals GROUP BY ALL"""


def look_back_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of views that incremental loads capture per lookback window, to help size the window."""
    tables = Tables(spark, data_dir)
    return monitoring.look_back_coverage(tables["raw_events"], tables.registry)


LOOK_BACK_COVERAGE_SQL = f"""
WITH {EVENTS},
arrivals AS (
    SELECT media_id, instant, min(ingest_date) AS arrived
    FROM tracked WHERE instant IS NOT NULL GROUP BY media_id, visitor_key, instant),
compared AS (
    SELECT *, max(instant) FILTER (instant::DATE <= arrived)
              OVER (PARTITION BY media_id ORDER BY arrived RANGE UNBOUNDED PRECEDING EXCLUDE GROUP) AS since
    FROM arrivals)
SELECT greatest(0, ceil((epoch_us(since) - epoch_us(instant)) / 3600e6))::BIGINT AS look_back_hours, count(*) AS views,
       sum(count(*)) OVER (ORDER BY look_back_hours) / sum(count(*)) OVER () AS coverage
FROM compared GROUP BY look_back_hours"""


def stats_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the play counts reported by the service against ingested views for each tracked video."""
    tables = Tables(spark, data_dir)
    return monitoring.reconcile_plays(
        tables["raw_events"], tables.tracked("media_snapshots")
    )


STATS_RECONCILIATION_SQL = f"""
WITH {SNAPSHOTS},
reported AS (
    SELECT media_id, min(ingest_date) AS from_date, max(ingest_date) AS to_date,
           arg_max(play_count, ingest_date) - arg_min(play_count, ingest_date) AS reported_plays
    FROM snapshots WHERE play_count > 0 GROUP BY media_id HAVING count(*) >= 2),
arrivals AS (SELECT media_id, min(ingest_date) AS arrived FROM raw_events GROUP BY media_id, visitor_key, received_at)
SELECT media_id, from_date, to_date, reported_plays,
       count(*) FILTER (arrived > from_date AND arrived <= to_date) AS landed_views,
       reported_plays - landed_views AS difference,
       if(reported_plays > 0, landed_views / reported_plays, NULL) AS coverage
FROM reported LEFT JOIN arrivals USING (media_id) GROUP BY media_id, from_date, to_date, reported_plays"""


def daily_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each tracked video's daily engagement against a trailing 14-day baseline to detect spikes and outages."""
    tables = Tables(spark, data_dir)
    return monitoring.volume_anomalies(
        tables.known_fact(), tables.registry, tables["raw_events"].select("ingest_date")
    )


DAILY_VOLUME_ANOMALIES_SQL = f"""
WITH {EVENTS},
calendar AS (
    SELECT unnest(generate_series(min(ingest_date), max(ingest_date), INTERVAL 1 DAY))::DATE AS date FROM raw_events),
series AS (
    SELECT media_id, date, count(visitor_id) AS events
    FROM (SELECT media_id, date FROM media_registry, calendar) LEFT JOIN known_fact USING (media_id, date) GROUP BY ALL)
SELECT *, avg(events) OVER w AS baseline, stddev_pop(events) OVER w AS spread,
       (events - baseline) / greatest(spread, 1) AS score
FROM series WINDOW w AS (PARTITION BY media_id ORDER BY date ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER w = 14"""

"""Ingest API responses and files into the raw zone, and track progress with cursors."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, lit

from viewmart.operators import cursors, fetches
from viewmart.operators.history import delivery_history
from viewmart.operators.keyed import union_by_name
from viewmart.operators.star import to_engagement
from viewmart.plans import daily, ingest, rebuild
from viewmart.queries.shared_sql import CURSORS, EVENTS, LOOKUPS, PAGES
from viewmart.schemas import EVENT_RECORD
from viewmart.session import run_concurrently
from viewmart.sources import json_files
from viewmart.sources.lake import Lake, Target
from viewmart.sources.parquet_table import ParquetTable
from viewmart.sources.service import Responses
from viewmart.sources.tables import Tables
from viewmart.workspace import materialize, new_scratch_path


def ingest_media_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine each tracked video's stats and details into one snapshot per day, land them and read them back."""
    tables = Tables(spark, data_dir)
    lake = Lake(spark, new_scratch_path(spark, "lake"))
    ingest.ingest_metadata(
        lake, tables.registry, tables["stats_responses"], tables["details_responses"]
    )
    return lake.raw.snapshots().drop("run_at")


INGEST_MEDIA_METADATA_SQL = f"WITH {LOOKUPS} SELECT * FROM fetched_snapshots"


def ingest_visitor_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land events from complete fetches of tracked videos, save the cursors, and read the events back."""
    tables = Tables(spark, data_dir)
    lake = Lake(spark, new_scratch_path(spark, "lake"))
    ingest.ingest_events(lake, tables.registry, tables["event_pages"])
    return lake.raw.events()


INGEST_VISITOR_EVENTS_SQL = f"""
WITH {PAGES}
SELECT media_id, run_at, page_no, record_no, ingest_date, visitor_key, ip, country, received_at, percent_viewed
FROM landed"""


def scan_event_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive each page body as a file, partitioned by video and day, then read them back, flagging corrupt files."""
    archive_path = new_scratch_path(spark, "archive")
    json_files.write_event_files(Tables(spark, data_dir)["event_pages"], archive_path)
    return json_files.read_event_files(spark, archive_path).drop("record", "origin")


SCAN_EVENT_FILES_SQL = f"""
WITH {PAGES}
SELECT media_id, ingest_date, visitor_key, ip, country, received_at, percent_viewed, false AS corrupt
FROM page_records
UNION ALL BY NAME
SELECT media_id, run_at::DATE AS ingest_date, true AS corrupt
FROM requests WHERE status = 200 AND body IS NOT NULL AND payload IS NULL"""


def scan_snapshot_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the snapshot history as JSON Lines, then read every line back, flagging corrupt records."""
    lake = Lake(spark, new_scratch_path(spark, "lake"))
    lake.raw.append_snapshots(Tables(spark, data_dir)["media_snapshots"])
    return lake.raw.scan_snapshots()


SCAN_SNAPSHOT_FILES_SQL = """
SELECT media_id, ingest_date, channel, title, url, created_at, hashed_id, play_count, play_rate, hours_watched,
       engagement, visitors, false AS corrupt
FROM media_snapshots"""


def union_event_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union engagement from the raw zone, recorded pages and stored fact table without deduplicating."""
    tables = Tables(spark, data_dir)
    page_events = fetches.with_event_fields(
        fetches.extract_records(tables["event_pages"])
    )
    sources = {
        "raw": to_engagement(tables["raw_events"], "ip", "country", "ingest_date"),
        "pages": to_engagement(page_events, "ip", "country", "run_at"),
        "stored": tables["stored_engagement"],
    }
    return union_by_name(
        df.select(lit(name).alias("source"), "*") for name, df in sources.items()
    )


UNION_EVENT_SOURCES_SQL = f"""
WITH {EVENTS}, {PAGES}
SELECT 'raw' AS source, media_id, visitor_key AS visitor_id, date, percent_viewed AS watched_percent, ip, country,
       ingest_date, NULL::TIMESTAMP AS run_at
FROM timed
UNION ALL SELECT 'pages', media_id, visitor_key, date, percent_viewed, ip, country, NULL, run_at FROM page_records
UNION ALL SELECT 'stored', media_id, visitor_id, date, watched_percent, NULL, NULL, NULL, NULL FROM stored_engagement"""


def incremental_event_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events since each tracked video's cursor, falling back to a full load if it is missing or invalid."""
    tables = Tables(spark, data_dir)
    source_events = tables["raw_events"].select("media_id", *EVENT_RECORD.names)
    return cursors.new_events(source_events, tables.registry, tables["ingest_cursors"])


INCREMENTAL_EVENT_LOAD_SQL = f"""
WITH {EVENTS}, {CURSORS}
SELECT media_id, visitor_key, ip, country, received_at, percent_viewed, since IS NULL AS full_load
FROM timed JOIN cursors USING (media_id) WHERE since IS NULL OR instant IS NULL OR instant >= since"""


def cursor_advance(
    spark: SparkSession,
    data_dir: str,
    now: datetime = datetime(2025, 4, 29, tzinfo=UTC),
) -> DataFrame:
    """Advance each tracked video's cursor to its latest landed event and save it, restoring any missing cursors."""
    tables = Tables(spark, data_dir)
    lake = Lake(spark, new_scratch_path(spark, "lake"))
    updates = materialize(
        cursors.advance(
            tables.registry, tables["ingest_cursors"], tables["raw_events"], now
        )
    )
    lake.cursors.replace(cursors.as_saved(updates, "new_cursor"))
    saved_cursors = cursors.start_points(tables.registry, lake.cursors.read())
    return updates.join(saved_cursors, "media_id").select(
        "media_id", "old_cursor", col("since").alias("new_cursor"), "advanced"
    )


CURSOR_ADVANCE_SQL = f"""
WITH {EVENTS}, {CURSORS}
SELECT media_id, since AS old_cursor,
       greatest(since, max(instant) FILTER (instant <= TIMESTAMP '2025-04-29')) AS new_cursor,
       new_cursor IS DISTINCT FROM since AS advanced
FROM cursors LEFT JOIN timed USING (media_id) GROUP BY media_id, since"""


def compact_raw_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a deduplicated copy of the raw events with their delivery history, and read it back."""
    events = delivery_history(Tables(spark, data_dir)["raw_events"])
    compacted_table = ParquetTable(
        spark, new_scratch_path(spark, "compact"), events.schema
    )
    compacted_table.replace(events)
    return compacted_table.read()


COMPACT_RAW_ZONE_SQL = """
SELECT media_id, visitor_key, ip, country, received_at, percent_viewed, extra,
       min(ingest_date) AS first_ingest_date, max(ingest_date) AS last_ingest_date, count(*) AS deliveries
FROM raw_events GROUP BY ALL"""


def daily_run(
    spark: SparkSession, data_dir: str, today: date = date(2025, 5, 3)
) -> DataFrame:
    """Ingest historical data and recorded responses, rebuild the star schema, and publish it if validation passes."""
    tables = Tables(spark, data_dir)
    lake = Lake(spark, new_scratch_path(spark, "lake"))
    ingest.import_history(lake, tables["raw_events"], tables["media_snapshots"])
    responses = Responses(
        tables["event_pages"], tables["stats_responses"], tables["details_responses"]
    )
    return daily.run(
        lake,
        Target(spark, new_scratch_path(spark, "target")),
        tables.registry,
        responses,
        today,
    ).summary


DAILY_RUN_SQL = f"""
WITH {EVENTS}, {PAGES}, {LOOKUPS},
fact_keys AS (SELECT media_id, visitor_key, date FROM tracked UNION SELECT media_id, visitor_key, date FROM landed),
summary AS (
    SELECT media_id,
           (SELECT count(*) FROM fetched_snapshots WHERE media_id = r.media_id) AS snapshots_landed,
           (SELECT count(*) FROM landed WHERE media_id = r.media_id) AS events_landed,
           (SELECT count(*) FROM fact_keys WHERE media_id = r.media_id) AS fact_rows,
           (SELECT count(*) FROM fact_keys WHERE media_id = r.media_id AND (visitor_key IS NULL OR date IS NULL))
               AS null_key_rows,
           media_id IN (SELECT media_id FROM media_snapshots UNION SELECT media_id FROM runs) AS in_dim_media
    FROM media_registry r)
SELECT *, (SELECT sum(null_key_rows) = 0 AND count_if(in_dim_media) >= 2 FROM summary)
          AND EXISTS (FROM fact_keys WHERE date >= DATE '2025-05-03' - 30) AS published
FROM summary"""


def _union_raw_and_fact(lake: Lake) -> DataFrame:
    """Union raw records (``raw`` true) and fact rows (``raw`` false). Only fact rows have a watch depth."""
    raw_records = to_engagement(lake.raw.events()).select(
        "media_id", "date", lit(True).alias("raw")
    )
    return union_by_name(
        [raw_records, lake.star.fact.read().withColumn("raw", lit(False))]
    )


def daily_run_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a failure on the load's second day, after landing events but before saving progress, then restart.

    Returns raw record and fact row counts per video and day, which match those of an uninterrupted load.
    """
    tables = Tables(spark, data_dir)
    lake_path = new_scratch_path(spark, "lake")
    registry = tables.registry
    requests = tables["event_pages"]

    interrupted_lake = Lake(spark, lake_path)
    pending_days = iter(daily.get_pending_days(interrupted_lake, requests))
    if first_day := next(pending_days, None):
        daily.load_day(interrupted_lake, registry, requests, first_day)
    if second_day := next(pending_days, None):
        ingest.land_events(
            interrupted_lake,
            registry,
            daily.filter_requests_by_day(requests, second_day),
        )

    restarted_lake = Lake(spark, lake_path)
    daily.load_pending_days(restarted_lake, registry, requests)
    return (
        _union_raw_and_fact(restarted_lake)
        .groupBy("media_id", "date")
        .agg(
            count_if("raw").alias("raw_records"),
            count_if(~col("raw")).alias("fact_rows"),
            F.max("watched_percent").alias("best_percent"),
        )
    )


DAILY_RUN_RESTART_SQL = f"""
WITH {PAGES}
SELECT media_id, date, count(*) AS raw_records, count(DISTINCT [visitor_key]) AS fact_rows,
       max(percent_viewed) AS best_percent
FROM landed GROUP BY ALL"""


def full_reload_backfill(
    spark: SparkSession,
    data_dir: str,
    now: datetime = datetime(2025, 4, 29, 8, tzinfo=UTC),
) -> DataFrame:
    """Reload all events into a lake that already contains them, and rebuild its stale fact table.

    Returns raw record count, fact row count and mean watch depth per date. The reload affects only the raw count.
    """
    tables = Tables(spark, data_dir)
    lake = Lake(spark, new_scratch_path(spark, "lake"))
    run_concurrently(
        spark,
        lambda: lake.raw.append_events(tables.tracked("raw_events")),
        lambda: lake.star.fact.replace(tables["stored_engagement"]),
    )
    rebuild.backfill(lake, tables.registry, tables["raw_events"], now)
    return (
        _union_raw_and_fact(lake)
        .groupBy("date")
        .agg(
            count_if("raw").alias("raw_records"),
            count_if(~col("raw")).alias("fact_rows"),
            avg("watched_percent").alias("mean_watched"),
        )
    )


FULL_RELOAD_BACKFILL_SQL = f"""
WITH {EVENTS},
counted AS (
    SELECT date, count(*) AS records, max(percent_viewed) AS deepest FROM tracked GROUP BY media_id, visitor_key, date)
SELECT date, 2 * sum(records)::BIGINT AS raw_records, count(*) AS fact_rows, avg(deepest) AS mean_watched
FROM counted GROUP BY date"""

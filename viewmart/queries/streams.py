"""Queries that replay historical data through the streaming jobs.

Each input table is split into batches (deliveries). The job stops after each batch and restarts from its checkpoint
for the next. The query returns the job's final stored output.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from viewmart.queries.shared_sql import EVENTS, LOOKUPS, PAGES
from viewmart.schemas import FETCH_KEY, MEDIA_KEY, PAGE_KEY, VISITOR_KEY
from viewmart.sources.lake import Lake
from viewmart.sources.parquet_table import KeyedTable, ParquetTable
from viewmart.sources.raw_zone import RawZone
from viewmart.sources.tables import Tables
from viewmart.streaming import landing, monitors, star
from viewmart.streaming.batches import BatchLog
from viewmart.streaming.replay import (
    NUM_DELIVERIES,
    Replay,
    assign_by_ingest_date,
    run_replays,
    assign_by_hash,
)
from viewmart.workspace import new_scratch_path


def _replay_events(tables: Tables) -> Replay:
    events = tables["raw_events"].drop("extra")
    return Replay(events, assign_by_ingest_date(events))


def stream_star_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the star schema as raw files arrive and return the fact table, which matches a full rebuild."""
    tables = Tables(spark, data_dir)
    root = new_scratch_path(spark, "stream")
    lake = Lake(spark, f"{root}/lake")
    events = tables["raw_events"]
    lake.raw.append_snapshots(tables["media_snapshots"])
    delivery_col = assign_by_ingest_date(events)
    for delivery_index in range(NUM_DELIVERIES):
        lake.raw.append_events(events.filter(delivery_col == delivery_index))
        star.refresh_star(lake, tables.registry, f"{root}/state").awaitTermination()
    return lake.star.fact.read()


STREAM_STAR_REFRESH_SQL = f"WITH {EVENTS} SELECT * FROM fact"


def stream_page_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write out-of-order pages to the raw zone once their fetch is complete and return ingested counts per fetch."""
    tables = Tables(spark, data_dir)
    root = new_scratch_path(spark, "stream")
    raw_zone = RawZone(spark, f"{root}/raw")
    job = partial(
        landing.land_pages,
        registry=tables.registry,
        raw=raw_zone,
        state=f"{root}/state",
    )
    run_replays(job, Replay(tables["event_pages"], assign_by_hash(PAGE_KEY)))
    return (
        raw_zone.events()
        .groupBy(*FETCH_KEY, "ingest_date")
        .agg(
            F.max("page_no").alias("pages"),
            count("*").alias("records"),
            count_distinct("visitor_key").alias("visitors"),
        )
    )


STREAM_PAGE_LANDING_SQL = f"""
WITH {PAGES}
SELECT media_id, run_at, ingest_date, stop_page - 1 AS pages, count(*) AS records,
       count(DISTINCT visitor_key) AS visitors
FROM landed GROUP BY ALL"""


def stream_media_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join out-of-order stats and details responses and return the media dimension with each video's latest run."""
    tables = Tables(spark, data_dir)
    root = new_scratch_path(spark, "stream")
    dimension = KeyedTable(spark, f"{root}/dim_media", star.LIVE_MEDIA, MEDIA_KEY)
    job = partial(
        star.refresh_media_dimension,
        registry=tables.registry,
        dimension=dimension,
        state=f"{root}/state",
    )
    delivery_col = assign_by_hash(["request_id", "body"])
    run_replays(
        job,
        Replay(tables["stats_responses"], delivery_col),
        Replay(tables["details_responses"], delivery_col),
    )
    return dimension.read()


STREAM_MEDIA_DIMENSION_SQL = f"""
WITH {LOOKUPS} SELECT * FROM runs QUALIFY row_number() OVER (PARTITION BY media_id ORDER BY run_at DESC) = 1"""


def stream_visitor_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update visitor profiles from the event stream and return the latest profile emitted for each visitor."""
    tables = Tables(spark, data_dir)
    root = new_scratch_path(spark, "stream")
    changelog = BatchLog(
        spark, f"{root}/profiles", monitors.VISITOR_PROFILES, VISITOR_KEY
    )
    job = partial(
        monitors.track_visitors,
        registry=tables.registry,
        changes=changelog,
        state=f"{root}/state",
    )
    run_replays(job, _replay_events(tables))
    return changelog.latest()


STREAM_VISITOR_STATE_SQL = f"""
WITH {EVENTS}
SELECT visitor_key AS visitor_id, min(instant) AS first_seen, max(instant) AS last_seen,
       first(ip ORDER BY instant DESC, ip DESC, k.country DESC) AS ip_address,
       first(k.country ORDER BY instant DESC, ip DESC, k.country DESC) AS country,
       count(DISTINCT media_id) AS media, max(percent_viewed) AS best_percent
FROM known k GROUP BY visitor_key"""


def stream_channel_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain and return each channel's daily engagement count, unique visitors and mean percent watched."""
    tables = Tables(spark, data_dir)
    root = new_scratch_path(spark, "stream")
    metrics_table = ParquetTable(spark, f"{root}/channel_days", star.CHANNEL_DAYS)
    job = partial(
        star.refresh_channel_days,
        registry=tables.registry,
        result=metrics_table,
        state=f"{root}/state",
    )
    run_replays(job, _replay_events(tables))
    return metrics_table.read()


STREAM_CHANNEL_DASHBOARD_SQL = f"""
WITH {EVENTS}
SELECT date, channel, count(*) AS events, count(DISTINCT visitor_id) AS visitors, avg(watched_percent) AS mean_watched
FROM known_fact GROUP BY ALL"""


def stream_hourly_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deduplicated views per video and UTC hour and return the latest total emitted for each."""
    tables = Tables(spark, data_dir)
    root = new_scratch_path(spark, "stream")
    changelog = BatchLog(
        spark, f"{root}/hours", monitors.HOURLY_VIEWS, ["media_id", "hour_start"]
    )
    job = partial(
        monitors.count_hourly_views,
        registry=tables.registry,
        changes=changelog,
        state=f"{root}/state",
    )
    run_replays(job, _replay_events(tables))
    return changelog.latest()


STREAM_HOURLY_VIEWS_SQL = f"""
WITH {EVENTS}
SELECT media_id, date_trunc('hour', instant) AS hour_start, count(*) AS views
FROM (SELECT DISTINCT media_id, visitor_key, instant FROM tracked WHERE instant IS NOT NULL) GROUP BY ALL"""


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor incoming events for quality gate violations and return a report per video and ingest date."""
    root = new_scratch_path(spark, "stream")
    report = ParquetTable(
        spark, f"{root}/report", monitors.DELIVERY_REPORT, partition_by="ingest_date"
    )
    job = partial(monitors.watch_deliveries, report=report, state=f"{root}/state")
    run_replays(job, _replay_events(Tables(spark, data_dir)))
    return report.read()


STREAM_QUALITY_MONITOR_SQL = f"""
WITH {EVENTS}
SELECT media_id, ingest_date, count(*) AS records, count(*) - count(visitor_key) AS null_visitors,
       count(*) - count(date) AS bad_times, max(date) AS latest_date,
       null_visitors = 0 AND bad_times = 0 AND ingest_date - latest_date <= 30 AS passed
FROM timed GROUP BY media_id, ingest_date"""

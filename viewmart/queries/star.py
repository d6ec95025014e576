"""Queries that build the star schema, upsert into it and track dimension history."""

from pyspark.sql import DataFrame, SparkSession

from viewmart.operators import history, star
from viewmart.operators.keyed import max_row_per_key, label_changes
from viewmart.plans import ingest, rebuild
from viewmart.queries.shared_sql import EVENTS, SNAPSHOTS
from viewmart.schemas import FACT_KEY, VISITOR_KEY
from viewmart.sources.lake import Lake
from viewmart.sources.star_store import StarStore
from viewmart.sources.tables import Tables
from viewmart.workspace import materialize, new_scratch_path


def fact_media_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and read back the fact table: the maximum percent watched per tracked video, visitor and date."""
    table = StarStore(spark, new_scratch_path(spark, "star")).fact
    table.replace(Tables(spark, data_dir).fact())
    return table.read()


FACT_MEDIA_ENGAGEMENT_SQL = f"WITH {EVENTS} SELECT * FROM fact"


def dim_media(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and read back the media dimension: the latest snapshot of each tracked video."""
    table = StarStore(spark, new_scratch_path(spark, "star")).dim_media
    table.replace(Tables(spark, data_dir).dim_media())
    return table.read()


DIM_MEDIA_SQL = f"WITH {SNAPSHOTS} SELECT * FROM latest_media"


def dim_visitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and read back the visitor dimension: each visitor's latest IP address and country."""
    table = StarStore(spark, new_scratch_path(spark, "star")).dim_visitor
    table.replace(Tables(spark, data_dir).dim_visitor())
    return table.read()


DIM_VISITOR_SQL = f"WITH {EVENTS} SELECT * FROM latest_visitors"


def build_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import history into a raw zone, rebuild the star schema and return the fact table joined to its dimensions."""
    tables = Tables(spark, data_dir)
    lake = Lake(spark, new_scratch_path(spark, "lake"))
    ingest.import_history(lake, tables["raw_events"], tables["media_snapshots"])
    rebuild.rebuild_star(lake, tables.registry)
    return star.flatten(lake.star.read())


BUILD_STAR_SCHEMA_SQL = f"""
WITH {EVENTS}, {SNAPSHOTS}
SELECT f.*, channel, title, play_count, ip_address, country
FROM fact f LEFT JOIN latest_media USING (media_id)
LEFT JOIN latest_visitors v ON f.visitor_id IS NOT DISTINCT FROM v.visitor_id"""


def best_view_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source event for each fact row, for row-level lineage."""
    tables = Tables(spark, data_dir)
    return star.tracked(
        star.get_fact_source_events(tables["raw_events"]), tables.registry
    )


BEST_VIEW_PER_DAY_SQL = f"""
WITH {EVENTS}
SELECT media_id, visitor_key, date, percent_viewed,
       count(*) OVER (PARTITION BY media_id, visitor_key, date) AS candidates, ingest_date, received_at, ip, country
FROM tracked
QUALIFY 1 = row_number() OVER (
    PARTITION BY media_id, visitor_key, date
    ORDER BY percent_viewed DESC, ingest_date DESC, received_at DESC, ip DESC, country DESC)"""


def fact_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert ingested events into a scratch copy of the stored fact table and label each row with its merge action."""
    tables = Tables(spark, data_dir)
    target = StarStore(spark, new_scratch_path(spark, "star")).fact
    existing_facts = star.aggregate_max_watched(tables["stored_engagement"])
    target.replace(existing_facts)
    target.merge(tables.fact(), star.merge_facts)
    return label_changes(existing_facts, target.read(), FACT_KEY)


FACT_UPSERT_SQL = f"""
WITH {EVENTS},
sides AS (SELECT *, true AS in_target FROM stored_engagement UNION ALL BY NAME SELECT *, false AS in_target FROM fact)
SELECT media_id, visitor_id, date, max(s.watched_percent) AS watched_percent,
       CASE WHEN NOT bool_or(in_target) THEN 'inserted'
            WHEN max(s.watched_percent) IS DISTINCT FROM max(s.watched_percent) FILTER (in_target) THEN 'updated'
            ELSE 'unchanged' END AS action
FROM sides s GROUP BY media_id, visitor_id, date"""


def dim_visitor_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert ingested visitors into a scratch copy of the stored dimension and label each row with its merge action."""
    tables = Tables(spark, data_dir)
    target = StarStore(spark, new_scratch_path(spark, "star")).dim_visitor
    existing_visitors = max_row_per_key(
        tables["stored_visitors"], VISITOR_KEY, ["ip_address", "country"]
    )
    target.replace(existing_visitors)
    target.upsert(tables.dim_visitor())
    return label_changes(existing_visitors, target.read(), VISITOR_KEY)


DIM_VISITOR_UPSERT_SQL = f"""
WITH {EVENTS},
target AS (
    SELECT *, true AS present FROM stored_visitors
    QUALIFY row_number() OVER (PARTITION BY visitor_id ORDER BY ip_address DESC, country DESC) = 1)
SELECT s.*, CASE WHEN present IS NULL THEN 'inserted'
                 WHEN s.ip_address IS DISTINCT FROM t.ip_address OR s.country IS DISTINCT FROM t.country THEN 'updated'
                 ELSE 'unchanged' END AS action
FROM latest_visitors s LEFT JOIN target t ON s.visitor_id IS NOT DISTINCT FROM t.visitor_id
UNION ALL
SELECT visitor_id, ip_address, country, 'unchanged'
FROM target t ANTI JOIN latest_visitors s ON s.visitor_id IS NOT DISTINCT FROM t.visitor_id"""


def dim_media_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each tracked video's channel, title and URL."""
    return history.media_versions(Tables(spark, data_dir).tracked("media_snapshots"))


DIM_MEDIA_HISTORY_SQL = f"""
WITH {SNAPSHOTS},
compared AS (
    SELECT *, [channel, title, url] IS DISTINCT FROM
              lag([channel, title, url]) OVER (PARTITION BY media_id ORDER BY ingest_date) AS changed
    FROM snapshots),
numbered AS (
    SELECT *, sum(changed::INT) OVER (PARTITION BY media_id ORDER BY ingest_date)::INT AS version FROM compared)
SELECT media_id, version, channel, title, url, min(ingest_date) AS valid_from,
       lead(min(ingest_date)) OVER (PARTITION BY media_id ORDER BY version) AS valid_to, count(*) AS snapshots
FROM numbered GROUP BY media_id, version, channel, title, url"""


def dim_visitor_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each visitor's country."""
    return history.visitor_country_versions(
        Tables(spark, data_dir).tracked("raw_events")
    )


DIM_VISITOR_HISTORY_SQL = f"""
WITH {EVENTS},
sightings AS (
    SELECT visitor_key AS visitor_id, instant, max(country) AS country
    FROM known WHERE country IS NOT NULL GROUP BY ALL),
changes AS (
    SELECT * FROM sightings
    QUALIFY country IS DISTINCT FROM lag(country) OVER (PARTITION BY visitor_id ORDER BY instant))
SELECT visitor_id, (row_number() OVER w)::INT AS version, country, instant AS valid_from,
       lead(instant) OVER w AS valid_to
FROM changes WINDOW w AS (PARTITION BY visitor_id ORDER BY instant)"""


def fact_with_media_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each fact row to its video's channel and metrics as of the fact date."""
    tables = Tables(spark, data_dir)
    return history.with_media_as_of(
        materialize(tables.known_fact()), tables["media_snapshots"]
    )


FACT_WITH_MEDIA_AS_OF_SQL = f"""
WITH {EVENTS}
SELECT f.media_id, visitor_id, date, watched_percent, ingest_date AS snapshot_date, s.channel, play_count, play_rate
FROM known_fact f ASOF LEFT JOIN media_snapshots s ON f.media_id = s.media_id AND date >= ingest_date"""


def daily_play_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in play count between consecutive snapshots of each tracked video."""
    return history.play_growth(Tables(spark, data_dir).tracked("media_snapshots"))


DAILY_PLAY_GROWTH_SQL = f"""
WITH {SNAPSHOTS}
SELECT media_id, ingest_date, play_count, (ingest_date - lag(ingest_date) OVER w)::INT AS days_since,
       play_count - lag(play_count) OVER w AS plays_gained, plays_gained / days_since AS plays_per_day
FROM snapshots WHERE play_count > 0 WINDOW w AS (PARTITION BY media_id ORDER BY ingest_date)"""

"""Dashboard metrics computed from the raw tables or a stored star schema."""

from pyspark.sql import DataFrame, SparkSession

from viewmart.operators import dashboard
from viewmart.plans.publish import export_dashboard
from viewmart.queries.shared_sql import EVENTS, SNAPSHOTS
from viewmart.sources.tables import Tables
from viewmart.workspace import new_scratch_path


def daily_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count engaged visitors per video and day, including each video's channel."""
    tables = Tables(spark, data_dir)
    return dashboard.daily_trend(tables.fact(), tables.dim_media())


DAILY_ENGAGEMENT_SQL = f"""
WITH {EVENTS}, {SNAPSHOTS}
SELECT date, media_id, count(*) AS events, channel
FROM fact LEFT JOIN latest_media USING (media_id) WHERE date IS NOT NULL GROUP BY ALL ORDER BY date, media_id"""


def channel_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare channels by plays, play rate and share of hours watched."""
    return dashboard.channel_performance(Tables(spark, data_dir).dim_media())


CHANNEL_PERFORMANCE_SQL = f"""
WITH {SNAPSHOTS},
channels AS (
    SELECT channel, count(*) AS media, coalesce(sum(play_count), 0)::BIGINT AS play_count,
           avg(play_rate) AS play_rate, coalesce(sum(hours_watched), 0) AS hours_watched
    FROM latest_media GROUP BY channel)
SELECT *, hours_watched / nullif(sum(hours_watched) OVER (), 0) AS hours_share FROM channels"""


def top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten countries by visitor count."""
    return dashboard.top_countries(Tables(spark, data_dir).dim_visitor())


TOP_COUNTRIES_SQL = f"""
WITH {EVENTS}
SELECT row_number() OVER (ORDER BY count(*) DESC, country)::INT AS place, country, count(*) AS visitors
FROM latest_visitors WHERE country IS NOT NULL GROUP BY country QUALIFY place <= 10"""


def watch_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a watch depth histogram for each video, with 20 bins from 0 to 1."""
    return dashboard.watch_histogram(Tables(spark, data_dir).fact(), bounds=(0, 1))


WATCH_HISTOGRAM_SQL = f"""
WITH {EVENTS},
binned AS (
    SELECT media_id, least(19, floor(watched_percent * 20))::INT AS bin FROM fact WHERE watched_percent BETWEEN 0 AND 1)
SELECT media_id, bin, bin / 20 AS bin_lo, (bin + 1) / 20 AS bin_hi, count(*) AS n FROM binned GROUP BY ALL"""


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five dashboard KPIs."""
    return dashboard.compute_kpis(Tables(spark, data_dir).whole_star())


KPI_SUMMARY_SQL = f"""
WITH {EVENTS}, {SNAPSHOTS}
SELECT (SELECT coalesce(sum(play_count), 0)::BIGINT FROM latest_media) AS total_plays,
       (SELECT count(*) FROM latest_visitors) AS unique_visitors,
       (SELECT trunc(coalesce(sum(hours_watched), 0))::BIGINT FROM latest_media) AS hours_watched,
       (SELECT count(*) FROM fact) AS engagement_events,
       (SELECT count(DISTINCT country) FROM latest_visitors) AS countries_reached"""


def dashboard_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the six chart datasets and five KPIs from the stored star schema, and read the export back."""
    return export_dashboard(
        Tables(spark, data_dir).stored_star(), new_scratch_path(spark, "dashboard")
    )


DASHBOARD_EXPORT_SQL = """
WITH channels AS (
    SELECT channel, coalesce(sum(play_count), 0) AS plays, avg(play_rate) AS rate,
           coalesce(sum(hours_watched), 0) AS hours_watched
    FROM stored_media WHERE channel IS NOT NULL GROUP BY channel),
span AS (SELECT min(watched_percent) AS lo, max(watched_percent) AS hi FROM stored_engagement),
figures(dataset, label, channel, date, bin, value) AS (
    SELECT 'plays', channel, NULL::TEXT, NULL::DATE, NULL::INT, plays::DOUBLE FROM channels
    UNION ALL SELECT 'play_rate', channel, NULL, NULL, NULL, rate FROM channels
    UNION ALL SELECT 'hours_share', channel, NULL, NULL, NULL, hours_watched / nullif(sum(hours_watched) OVER (), 0)
              FROM channels
    UNION ALL (SELECT 'top_countries', country, NULL, NULL, NULL, count(*) FROM stored_visitors
               WHERE country IS NOT NULL GROUP BY country ORDER BY count(*) DESC, country LIMIT 10)
    UNION ALL SELECT 'daily', media_id, channel, date, NULL, count(*)
              FROM stored_engagement LEFT JOIN (SELECT DISTINCT media_id, channel FROM stored_media) USING (media_id)
              WHERE date IS NOT NULL GROUP BY media_id, channel, date
    UNION ALL SELECT 'histogram', media_id, NULL, NULL,
                     if(lo = hi, 0, least(19, floor((watched_percent - lo) / (hi - lo) * 20)))::INT AS bin, count(*)
              FROM stored_engagement, span WHERE watched_percent IS NOT NULL GROUP BY media_id, bin
    UNION ALL SELECT 'kpi', 'total_plays', NULL, NULL, NULL, coalesce(sum(play_count), 0) FROM stored_media
    UNION ALL SELECT 'kpi', 'hours_watched', NULL, NULL, NULL, trunc(coalesce(sum(hours_watched), 0)) FROM stored_media
    UNION ALL SELECT 'kpi', 'unique_visitors', NULL, NULL, NULL, count(*) FROM stored_visitors
    UNION ALL SELECT 'kpi', 'countries_reached', NULL, NULL, NULL, count(DISTINCT country) FROM stored_visitors
    UNION ALL SELECT 'kpi', 'engagement_events', NULL, NULL, NULL, count(*) FROM stored_engagement)
SELECT * FROM figures WHERE label IS NOT NULL"""

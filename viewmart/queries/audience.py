"""Audience reports: engagement, retention, overlap and viewing activity."""

from pyspark.sql import DataFrame, SparkSession

from viewmart.operators import activity, affinity, audience, engagement
from viewmart.operators.star import (
    build_daily_views,
    filter_non_null_keys,
    deduplicate_observations,
    tracked,
)
from viewmart.queries.shared_sql import EVENTS
from viewmart.sources.tables import Tables
from viewmart.workspace import materialize


def _audiences(spark: SparkSession, data_dir: str, *carried: str) -> DataFrame:
    """Return distinct combinations of video, visitor and the ``carried`` columns for registered videos."""
    tables = Tables(spark, data_dir)
    return tracked(
        tables["raw_events"].select("media_id", "visitor_key", *carried).distinct(),
        tables.registry,
    )


def reprocess_by_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate engagement by channel and platform, using raw events because the star schema omits platform."""
    tables = Tables(spark, data_dir)
    return engagement.engagement_by_payload_field(
        tables["raw_events"], tables.registry, "platform"
    )


REPROCESS_BY_PLATFORM_SQL = f"""
WITH {EVENTS},
by_platform AS (
    SELECT channel, extra ->> 'platform' AS platform, media_id, visitor_key, date, max(percent_viewed) AS deepest
    FROM known GROUP BY ALL)
SELECT channel, platform, count(*) AS fact_rows, count(DISTINCT visitor_key) AS visitors, avg(deepest) AS mean_watched
FROM by_platform GROUP BY ALL"""


def engagement_by_embed_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate visitor counts and mean watch depth by embed site."""
    tables = Tables(spark, data_dir)
    return engagement.by_embed_site(tables["raw_events"], tables.registry)


ENGAGEMENT_BY_EMBED_SITE_SQL = f"""
WITH {EVENTS},
by_site AS (
    SELECT nullif(lower(regexp_extract(extra ->> 'embed_url', '^[[:word:]]+://([^/?#]*@)?([^/?#:]+)', 2)), '') AS site,
           media_id, visitor_key, date, max(percent_viewed) AS deepest
    FROM known GROUP BY ALL)
SELECT site, count(*) AS fact_rows, count(DISTINCT visitor_key) AS visitors, avg(deepest) AS mean_watched
FROM by_site GROUP BY site"""


def engagement_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an engagement cube over channel, country and week, with all subtotals for drill-down."""
    tables = Tables(spark, data_dir)
    views = materialize(
        tracked(
            filter_non_null_keys(build_daily_views(tables["raw_events"])),
            tables.registry,
        )
    )
    return engagement.cube(views, deduplicate_observations(views), tables.registry)


ENGAGEMENT_CUBE_SQL = f"""
WITH {EVENTS},
homes AS (
    SELECT visitor_key AS visitor_id, country FROM known
    QUALIFY row_number() OVER (PARTITION BY visitor_key ORDER BY instant DESC, ip DESC, country DESC) = 1)
SELECT grouping(channel, country, week)::INT AS level, channel, country, week, count(*) AS fact_rows,
       count(DISTINCT visitor_id) AS visitors, avg(watched_percent) AS mean_watched
FROM known_fact JOIN homes USING (visitor_id) GROUP BY CUBE (channel, country, week) HAVING count(*) > 0"""


def top_media_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three videos by visitor count in each country."""
    return engagement.top_media_per_country(_audiences(spark, data_dir, "country"))


TOP_MEDIA_PER_COUNTRY_SQL = f"""
WITH {EVENTS},
seen AS (SELECT DISTINCT country, media_id, visitor_key FROM tracked WHERE visitor_key IS NOT NULL),
totals AS (SELECT country, count(DISTINCT visitor_key) AS total FROM seen GROUP BY country)
SELECT country, row_number() OVER (PARTITION BY country ORDER BY count(*) DESC, media_id)::INT AS place, media_id,
       count(*) AS visitors, count(*) / total AS share
FROM seen JOIN totals USING (country) GROUP BY country, media_id, total QUALIFY place <= 3"""


def watch_depth_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each video's drop-off curve: the share of daily viewers reaching each 5% watch depth threshold."""
    return engagement.depth_curve(Tables(spark, data_dir).known_fact())


WATCH_DEPTH_CURVE_SQL = f"""
WITH {EVENTS}
SELECT media_id, mark::INT AS mark, count(*) FILTER (watched_percent >= marks.mark / 100) AS reached,
       reached / count(*) AS share
FROM known_fact, generate_series(5, 100, 5) marks(mark) WHERE watched_percent IS NOT NULL GROUP BY media_id, mark"""


def trending_media(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five videos by week-over-week visitor growth for each channel and week."""
    tables = Tables(spark, data_dir)
    return engagement.trending(tables.known_fact_of_all_videos(), tables.registry)


TRENDING_MEDIA_SQL = f"""
WITH {EVENTS},
weekly AS (SELECT channel, week, media_id, count(DISTINCT visitor_id) AS visitors FROM known_fact GROUP BY ALL),
gains AS (
    SELECT w.*, coalesce(p.visitors, 0) AS previous_visitors, w.visitors - previous_visitors AS gain
    FROM weekly w LEFT JOIN weekly p ON p.media_id = w.media_id AND p.week = w.week - 7)
SELECT channel, week, row_number() OVER (PARTITION BY channel, week ORDER BY gain DESC, media_id)::INT AS place,
       media_id, visitors, previous_visitors, gain
FROM gains WHERE gain > 0 QUALIFY place <= 5"""


def new_and_returning_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new and returning visitors per channel and day."""
    tables = Tables(spark, data_dir)
    return audience.new_and_returning(
        tables.known_fact_of_all_videos(), tables.registry
    )


NEW_AND_RETURNING_VISITORS_SQL = f"""
WITH {EVENTS}
SELECT date, channel, count(DISTINCT visitor_id) AS visitors,
       count(DISTINCT visitor_id) FILTER (date = first_day) AS new_visitors,
       count(DISTINCT visitor_id) FILTER (date > first_day) AS returning_visitors
FROM (SELECT *, min(date) OVER (PARTITION BY visitor_id) AS first_day FROM known_fact) GROUP BY ALL"""


def weekly_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly cohort retention by acquisition channel."""
    tables = Tables(spark, data_dir)
    return audience.cohort_retention(tables.known_fact_of_all_videos(), tables.registry)


WEEKLY_COHORT_RETENTION_SQL = f"""
WITH {EVENTS},
arrivals AS (
    SELECT visitor_id, channel AS first_channel, week AS cohort_week FROM known_fact
    QUALIFY row_number() OVER (PARTITION BY visitor_id ORDER BY date, channel) = 1),
members AS (SELECT *, count(*) OVER (PARTITION BY first_channel, cohort_week) AS cohort_size FROM arrivals)
SELECT first_channel, cohort_week, ((week - cohort_week) // 7)::INT AS weeks_since,
       count(DISTINCT visitor_id) AS active, cohort_size, active / cohort_size AS retention
FROM known_fact JOIN members USING (visitor_id) GROUP BY first_channel, cohort_week, week, cohort_size"""


def rolling_active_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct visitors per channel over rolling 1-, 7- and 28-day windows, for each day with visitors."""
    tables = Tables(spark, data_dir)
    return audience.rolling_active(tables.known_fact_of_all_videos(), tables.registry)


ROLLING_ACTIVE_VISITORS_SQL = f"""
WITH {EVENTS}
SELECT d.channel, d.date, count(DISTINCT visitor_id) FILTER (f.date = d.date) AS visitors_1d,
       count(DISTINCT visitor_id) FILTER (f.date > d.date - 7) AS visitors_7d,
       count(DISTINCT visitor_id) AS visitors_28d, visitors_1d / visitors_28d AS stickiness
FROM (SELECT DISTINCT channel, date FROM known_fact) d
JOIN known_fact f ON f.channel = d.channel AND f.date BETWEEN d.date - 27 AND d.date GROUP BY d.channel, d.date"""


def channel_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute audience overlap and Jaccard similarity for each pair of channels."""
    tables = Tables(spark, data_dir)
    return audience.channel_overlap(tables["raw_events"], tables.registry)


CHANNEL_AUDIENCE_OVERLAP_SQL = """
WITH audiences AS (
    SELECT channel, list_distinct(list(visitor_key)) AS members
    FROM media_registry LEFT JOIN raw_events USING (media_id) GROUP BY channel)
SELECT a.channel AS channel_a, b.channel AS channel_b,
       len(a.members) + len(b.members) - len(list_distinct(a.members || b.members)) AS shared,
       len(a.members) - shared AS only_a, len(b.members) - shared AS only_b,
       shared / nullif(shared + only_a + only_b, 0) AS jaccard
FROM audiences a JOIN audiences b ON a.channel < b.channel"""


def co_viewed_media(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each video's top five co-viewed videos by shared visitor count."""
    return affinity.top_co_viewed(_audiences(spark, data_dir))


_OVERLAPS = """
members AS (
    SELECT *, count(*) OVER (PARTITION BY media_id) AS size
    FROM (SELECT DISTINCT media_id, visitor_key FROM tracked WHERE visitor_key IS NOT NULL)),
pairs AS (
    SELECT a.media_id, b.media_id AS other_media_id, count(*) AS shared, shared / (a.size + b.size - shared) AS jaccard
    FROM members a JOIN members b ON a.visitor_key = b.visitor_key AND a.media_id <> b.media_id
    GROUP BY a.media_id, b.media_id, a.size, b.size)"""

CO_VIEWED_MEDIA_SQL = f"""
WITH {EVENTS}, {_OVERLAPS}
SELECT media_id, row_number() OVER (PARTITION BY media_id ORDER BY shared DESC, other_media_id)::INT AS place,
       other_media_id, shared, jaccard
FROM pairs QUALIFY place <= 5"""


def approx_similar_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find video pairs with an audience Jaccard similarity of at least 0.1, avoiding an all-pairs comparison."""
    return affinity.find_similar_audiences(_audiences(spark, data_dir))


APPROX_SIMILAR_AUDIENCES_SQL = f"""
WITH {EVENTS}, {_OVERLAPS}
SELECT media_id AS media_a, other_media_id AS media_b, jaccard AS similarity
FROM pairs WHERE media_id < other_media_id AND jaccard >= 0.1"""


def viewing_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each visitor's views, starting a new session after more than 30 minutes of inactivity."""
    return activity.sessionize(Tables(spark, data_dir).tracked("raw_events"))


VIEWING_SESSIONS_SQL = f"""
WITH {EVENTS},
seen AS (SELECT visitor_key AS visitor_id, media_id, instant, max(percent_viewed) AS deepest FROM known GROUP BY ALL),
gaps AS (
    SELECT *, epoch_us(instant) - lag(epoch_us(instant)) OVER (PARTITION BY visitor_id ORDER BY instant) AS gap
    FROM seen),
numbered AS (
    SELECT *, count(*) FILTER (gap > 1800e6) OVER (PARTITION BY visitor_id ORDER BY instant) AS sitting FROM gaps)
SELECT visitor_id, min(instant) AS started_at, max(instant) AS ended_at, count(*) AS views,
       count(DISTINCT media_id) AS media, first(media_id ORDER BY instant, media_id) AS entry_media_id,
       max(deepest) AS best_percent
FROM numbered GROUP BY visitor_id, sitting"""


def address_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect IP addresses with at least ten views within an hour, such as kiosks and bots."""
    return activity.detect_ip_bursts(Tables(spark, data_dir)["raw_events"])


ADDRESS_BURSTS_SQL = f"""
WITH {EVENTS},
loads AS (
    SELECT *, count(*) OVER (PARTITION BY ip ORDER BY epoch_us(instant) RANGE 3599999999 PRECEDING) AS in_hour
    FROM (SELECT DISTINCT ip, visitor_key, media_id, instant FROM timed WHERE ip <> '' AND instant IS NOT NULL))
SELECT ip, max(in_hour) AS peak_views, first(instant ORDER BY in_hour DESC, instant) AS peak_at, count(*) AS views,
       count(DISTINCT visitor_key) AS visitors
FROM loads GROUP BY ip HAVING peak_views >= 10"""

"""Time-based activity analysis: sessionization, video-to-video transitions and IP burst detection."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    inline,
    lag,
    lit,
    min_by,
    struct,
    when,
)

from viewmart.functions.dates import add_seconds, time_bucket_start
from viewmart.operators.keyed import aggregate_by_key, look_up
from viewmart.operators.star import filter_attributable_events, filter_valid_timestamps
from viewmart.operators.timeline import with_adjacent_value, with_running_total
from viewmart.workspace import materialize

SESSION_GAP_SECONDS = 1800
HOT_VISITOR_VIEWS = 10_000
BURST_SECONDS = 3600
BURST_VIEWS = 10


def deduplicate_views(events: DataFrame) -> DataFrame:
    """Return one row per visitor, video and timestamp (``at``), regardless of redelivery or timestamp format."""
    return (
        filter_attributable_events(events)
        .groupBy(col("visitor_key").alias("visitor_id"), "media_id", "at")
        .agg(F.max("percent_viewed").alias("percent_viewed"))
    )


def _with_session_start(
    intervals: DataFrame, start_col: str, end_col: str, gap_seconds: int
) -> DataFrame:
    """Add the session start time to each of a visitor's intervals, given by ``start_col`` and ``end_col``."""
    visitor_window = Window.partitionBy("visitor_id").orderBy(start_col)
    same_session = col(start_col) <= add_seconds(
        lag(end_col).over(visitor_window), gap_seconds
    )
    marked = intervals.withColumn(
        "started_at", when(same_session, None).otherwise(col(start_col))
    )
    return marked.withColumn("started_at", F.max("started_at").over(visitor_window))


def _summarize_sessions(views: DataFrame) -> DataFrame:
    session_key = ["visitor_id", "started_at"]
    per_media = aggregate_by_key(
        views,
        [*session_key, "media_id"],
        first_at="min(at)",
        last_at="max(at)",
        n="count(*)",
        best="max(percent_viewed)",
    )
    return aggregate_by_key(
        per_media,
        session_key,
        ended_at="max(last_at)",
        views="sum(n)",
        media="count(*)",
        entry_media_id="min(media_id) FILTER (WHERE first_at = started_at)",
        best_percent="max(best)",
    )


def sessionize(
    events: DataFrame,
    gap_seconds: int = SESSION_GAP_SECONDS,
    busy_views: int = HOT_VISITOR_VIEWS,
) -> DataFrame:
    """Group each visitor's views into sessions, with at most ``gap_seconds`` between consecutive views.

    A visitor with up to ``busy_views`` views is processed in one task after a single shuffle. To avoid skew, a hot
    visitor's views are instead split into time buckets as long as the gap. Views in one bucket always share a session,
    so sessions are computed over the buckets, whose count is bounded by the time range, and joined back to the views.
    Both paths give the same result.
    """
    views = materialize(deduplicate_views(events))
    hot_keys = materialize(
        views.groupBy("visitor_id").count().filter(col("count") > busy_views)
    )
    regular_views = _with_session_start(
        look_up(views, hot_keys, "visitor_id", "left_anti"), "at", "at", gap_seconds
    )

    bucket_key = ["visitor_id", "slice"]
    bucketed = look_up(views, hot_keys, "visitor_id", "left_semi").withColumn(
        "slice", time_bucket_start("at", gap_seconds)
    )
    buckets = aggregate_by_key(bucketed, bucket_key, opens="min(at)", closes="max(at)")
    hot_views = look_up(
        bucketed,
        _with_session_start(buckets, "opens", "closes", gap_seconds),
        bucket_key,
    )
    return _summarize_sessions(regular_views).unionByName(
        _summarize_sessions(hot_views)
    )


def extract_transitions(events: DataFrame) -> DataFrame:
    """Return one row each time a visitor views video ``source`` and then a different video, ``target``, next."""
    views = deduplicate_views(events).selectExpr(
        "visitor_id", "at", "media_id AS target"
    )
    transitions = with_adjacent_value(
        views, "visitor_id", ["at", "target"], "target", "source", step=-1
    )
    return transitions.filter("source <> target").select(
        "visitor_id", "source", "target"
    )


def count_transitions(events: DataFrame) -> DataFrame:
    """Count the transitions from video ``source`` to video ``target`` as ``weight``."""
    return aggregate_by_key(
        extract_transitions(events), ["source", "target"], weight="count(*)"
    )


def detect_ip_bursts(
    events: DataFrame, min_views: int = BURST_VIEWS, window_seconds: int = BURST_SECONDS
) -> DataFrame:
    """Return the IPs with at least ``min_views`` views in a sliding window, and the first peak of each.

    Each view emits +1 at its timestamp and -1 ``window_seconds`` later. The running total of these deltas is the
    count within the window, which avoids a self-join.
    """
    ip_events = events.filter(col("ip") != "")
    # Prefilter: most IPs have too few rows in total to reach the threshold in any window.
    candidate_ips = materialize(
        ip_events.groupBy("ip").count().filter(col("count") >= min_views)
    )
    views = materialize(
        filter_valid_timestamps(look_up(ip_events, candidate_ips, "ip", "left_semi"))
        .select("ip", "visitor_key", "media_id", "at")
        .distinct()
    )
    totals = views.groupBy("ip").agg(
        count("*").alias("views"), count_distinct("visitor_key").alias("visitors")
    )
    increment = struct(col("at"), lit(1).alias("change"))
    decrement = struct(
        add_seconds("at", window_seconds).alias("at"), lit(-1).alias("change")
    )
    deltas = (
        views.select("ip", inline(array(increment, decrement)))
        .groupBy("ip", "at")
        .agg(F.sum("change").alias("change"))
    )
    peaks = (
        with_running_total(deltas, "ip", "at", "change", "load")
        .filter(col("load") >= min_views)
        .groupBy("ip")
        .agg(
            F.max("load").alias("peak_views"),
            min_by("at", struct(-col("load"), "at")).alias("peak_at"),
        )
    )
    return peaks.join(totals, "ip")

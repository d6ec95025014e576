"""Feed health reports: freshness, snapshot gaps, late-arriving data, schema drift and volume anomalies."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    coalesce,
    col,
    concat,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    greatest,
    inline,
    isnull,
    lead,
    lit,
    max_by,
    min_by,
    sequence,
    stddev_pop,
    struct,
    unix_micros,
    when,
)

from viewmart.functions.dates import MICROS_PER_SECOND, utc_day
from viewmart.functions.json_text import field_types
from viewmart.operators.history import play_totals
from viewmart.operators.keyed import look_up
from viewmart.operators.quality import MAX_AGE_DAYS
from viewmart.operators.star import (
    to_engagement,
    filter_non_null_keys,
    filter_valid_timestamps,
    tracked,
)
from viewmart.schemas import FACT_KEY
from viewmart.workspace import materialize

BASELINE_DAYS = 14
ON_TIME_LAG_DAYS = 1


def media_freshness(
    events: DataFrame,
    snapshots: DataFrame,
    registry: DataFrame,
    today: date,
    max_age_days: int = MAX_AGE_DAYS,
) -> DataFrame:
    """Report freshness per registered video. Events dated after ``today`` are counted but do not affect freshness."""
    event_date = col("date")
    latest_events = (
        to_engagement(events)
        .groupBy("media_id")
        .agg(
            F.max(when(event_date <= today, event_date)).alias("last_event_date"),
            count_if(event_date > today).alias("future_events"),
        )
    )
    latest_snapshots = snapshots.groupBy("media_id").agg(
        F.max("ingest_date").alias("last_snapshot_date")
    )
    days_old = datediff(lit(today), "last_event_date")
    return (
        registry.join(latest_events, "media_id", "left")
        .join(latest_snapshots, "media_id", "left")
        .select(
            "media_id",
            "last_event_date",
            coalesce("future_events", lit(0)).alias("future_events"),
            "last_snapshot_date",
            days_old.alias("days_old"),
            coalesce(days_old <= max_age_days, lit(False)).alias("fresh"),
        )
    )


def snapshot_gaps(snapshots: DataFrame, registry: DataFrame) -> DataFrame:
    """Find missing date ranges between each registered video's first snapshot and the latest snapshot of any video."""
    max_ingest_date = snapshots.agg(F.max("ingest_date")).scalar()
    with_next_date = tracked(
        snapshots.select("media_id", "ingest_date"), registry
    ).withColumn(
        "resumed",
        lead("ingest_date").over(Window.partitionBy("media_id").orderBy("ingest_date")),
    )
    gaps = with_next_date.withColumn(
        "gap_end", coalesce(date_sub("resumed", 1), max_ingest_date)
    )
    return gaps.filter(col("gap_end") > col("ingest_date")).select(
        "media_id",
        date_add("ingest_date", 1).alias("gap_start"),
        "gap_end",
        datediff("gap_end", "ingest_date").alias("days"),
        isnull("resumed").alias("ongoing"),
    )


def field_drift(records: DataFrame) -> DataFrame:
    """Count records per ingest date, top-level field and JSON type, with each field/type pair's first-seen date."""
    # Each record also emits a sentinel row with a null field, so daily totals are computed in the same pass.
    null_string = lit(None).cast("string")
    sentinel = array(struct(null_string.alias("field"), null_string.alias("json_type")))
    entries = records.select(
        "ingest_date",
        inline(coalesce(concat(sentinel, field_types("record")), sentinel)),
    )
    counts = materialize(
        entries.groupBy("ingest_date", "field", "json_type").agg(
            count("*").alias("records")
        )
    )
    totals = counts.filter(isnull("field")).select(
        "ingest_date", col("records").alias("total")
    )
    return (
        counts.filter(col("field").isNotNull())
        .transform(look_up, totals, "ingest_date")
        .select(
            *counts.columns,
            (col("records") / col("total")).alias("share"),
            F.min("ingest_date")
            .over(Window.partitionBy("field", "json_type"))
            .alias("first_seen"),
        )
    )


def restatements(
    events: DataFrame, on_time_lag_days: int = ON_TIME_LAG_DAYS
) -> DataFrame:
    """Compare the initially reported fact rows with the final rows including late-arriving data, per video and day."""
    lag_days = datediff("ingest_date", "date")
    fact = (
        filter_non_null_keys(to_engagement(events, "ingest_date"))
        .groupBy(*FACT_KEY)
        .agg(
            F.min(lag_days).alias("arrival_lag"),
            F.max("watched_percent").alias("final"),
            F.max(when(lag_days <= on_time_lag_days, col("watched_percent"))).alias(
                "first_reported"
            ),
        )
    )
    is_on_time = col("arrival_lag") <= on_time_lag_days
    return fact.groupBy("media_id", "date").agg(
        count("*").alias("final_rows"),
        count_if(is_on_time).alias("on_time_rows"),
        count_if(is_on_time & ~col("final").eqNullSafe(col("first_reported"))).alias(
            "raised_rows"
        ),
        F.max("arrival_lag").alias("max_arrival_lag"),
    )


def look_back_coverage(events: DataFrame, registry: DataFrame) -> DataFrame:
    """Count ``views`` by required lookback in whole hours, with the cumulative ``coverage`` of each lookback.

    When a view first arrives, its video's cursor is the latest view timestamp from earlier ingest dates. A view older
    than the cursor is fetched only if the lookback covers the difference. Views dated after their ingest date do not
    advance the cursor. Only registered videos are included.
    """
    event_time = col("at")
    deduplicated = (
        filter_valid_timestamps(events)
        .groupBy("media_id", "visitor_key", "at")
        .agg(F.min("ingest_date").alias("arrived"))
    )
    views = materialize(tracked(deduplicated, registry))
    prior_days_window = (
        Window.partitionBy("media_id")
        .orderBy("arrived")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    cursors = (
        views.groupBy("media_id", "arrived")
        .agg(F.max(when(utc_day("at") <= col("arrived"), event_time)).alias("newest"))
        .select(
            "media_id",
            "arrived",
            F.max("newest").over(prior_days_window).alias("cursor"),
        )
    )
    lag_hours = ceil(
        (unix_micros("cursor") - unix_micros(event_time)) / (3600 * MICROS_PER_SECOND)
    )
    # The running total sees one row per distinct hour, so the data's time span bounds the unpartitioned window.
    lookback_counts = (
        look_up(views, cursors, ["media_id", "arrived"])
        .groupBy(greatest(lag_hours, lit(0)).alias("look_back_hours"))
        .agg(count("*").alias("views"))
    )
    cumulative_views = F.sum("views").over(Window.orderBy("look_back_hours"))
    return lookback_counts.withColumn(
        "coverage", cumulative_views / F.sum("views").over(Window.partitionBy())
    )


def reconcile_plays(events: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Reconcile API-reported plays against ingested views between each video's first and last valid play totals.

    Views delivered more than once are deduplicated and counted on their first ingest date.
    """
    reported = (
        play_totals(snapshots)
        .groupBy("media_id")
        .agg(
            F.min("ingest_date").alias("from_date"),
            F.max("ingest_date").alias("to_date"),
            (
                max_by("play_count", "ingest_date")
                - min_by("play_count", "ingest_date")
            ).alias("reported_plays"),
        )
        .filter(col("from_date") < col("to_date"))
    )
    daily_views = (
        events.groupBy("media_id", "visitor_key", "received_at")
        .agg(F.min("ingest_date").alias("arrived"))
        .groupBy("media_id", "arrived")
        .agg(count("*").alias("views"))
    )
    in_date_range = (col("arrived") > col("from_date")) & (
        col("arrived") <= col("to_date")
    )
    plays = col("reported_plays")
    views = col("landed_views")
    return (
        reported.join(daily_views, "media_id", "left")
        .groupBy(*reported.columns)
        .agg(
            F.sum(when(in_date_range, col("views")).otherwise(0)).alias("landed_views")
        )
        .withColumns(
            {"difference": plays - views, "coverage": when(plays > 0, views / plays)}
        )
    )


def volume_anomalies(
    fact: DataFrame,
    registry: DataFrame,
    observed_days: DataFrame,
    baseline_days: int = BASELINE_DAYS,
) -> DataFrame:
    """Compute z-scores for each registered video's daily fact row count against the preceding ``baseline_days``.

    The calendar spans the dates in the single column of ``observed_days``; days without rows count as zero. The
    standard deviation used in the score is at least 1, so a single view in a flat series does not trigger an alert.
    """
    [date_col] = observed_days.columns
    calendar = observed_days.agg(sequence(F.min(date_col), F.max(date_col))).scalar()
    counts = fact.groupBy("media_id", "date").agg(count("*").alias("events"))
    daily_series = (
        registry.select("media_id", calendar.alias("calendar"))
        .select("media_id", explode("calendar").alias("date"))
        .join(counts, ["media_id", "date"], "left")
        .fillna({"events": 0})
    )
    baseline_window = (
        Window.partitionBy("media_id").orderBy("date").rowsBetween(-baseline_days, -1)
    )
    with_baseline = daily_series.withColumns(
        {
            "known_days": count("*").over(baseline_window),
            "baseline": avg("events").over(baseline_window),
            "spread": stddev_pop("events").over(baseline_window),
        }
    )
    z_score = (col("events") - col("baseline")) / greatest("spread", lit(1.0))
    return (
        with_baseline.filter(col("known_days") == baseline_days)
        .drop("known_days")
        .withColumn("score", z_score)
    )

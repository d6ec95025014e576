"""The star schema: a media dimension, a visitor dimension and a daily engagement fact table.

Every table is a max aggregation of its input, so duplicate or reordered raw records never change it, and merging two
partial results gives the same result as aggregating their combined input.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct

from viewmart.functions.barrier import pushdown_barrier
from viewmart.functions.time_text import instant, written_day
from viewmart.operators.keyed import max_row_per_key, look_up
from viewmart.schemas import (
    DIM_VISITOR,
    FACT,
    FACT_KEY,
    MEDIA_ATTRIBUTES,
    MEDIA_KEY,
    VISITOR_OBSERVATIONS,
    VISITOR_KEY,
)


class Star(NamedTuple):
    dim_media: DataFrame
    dim_visitor: DataFrame
    fact: DataFrame


TABLE_NAMES = ("dim_media", "dim_visitor", "fact_media_engagement")
TABLE_KEYS = (MEDIA_KEY, VISITOR_KEY, FACT_KEY)

_RECENCY_ORDER = ("seen_at", "ip_address", "country")


def tracked(df: DataFrame, registry: DataFrame) -> DataFrame:
    """Return the rows whose ``media_id`` is in the registry.

    This shuffles if the registry is too large to broadcast, so first aggregate events as far as possible while keeping
    ``media_id``. Spark pushes the join below that aggregate automatically if it can broadcast.
    """
    return look_up(df, registry, "media_id", "left_semi")


def with_channel(df: DataFrame, registry: DataFrame) -> DataFrame:
    """Filter to registered videos and add ``channel`` from the registry."""
    return look_up(df, registry.select("media_id", "channel"), "media_id")


def filter_valid_timestamps(events: DataFrame) -> DataFrame:
    """Parse ``received_at`` into the timestamp column ``at`` and drop events where it is invalid."""
    return events.withColumn("at", pushdown_barrier(instant("received_at"))).filter(
        "at IS NOT NULL"
    )


def filter_attributable_events(events: DataFrame) -> DataFrame:
    """Apply :func:`filter_valid_timestamps` to the events with a non-null ``visitor_key``."""
    return filter_valid_timestamps(events.filter("visitor_key IS NOT NULL"))


def to_engagement(events: DataFrame, *extra_columns: str) -> DataFrame:
    """Project each event to the fact schema plus ``extra_columns``. A malformed timestamp gives a null date."""
    dated = events.withColumn("date", pushdown_barrier(written_day("received_at")))
    renamed = dated.withColumnsRenamed(
        {"visitor_key": "visitor_id", "percent_viewed": "watched_percent"}
    )
    return renamed.select(*FACT.names, *extra_columns)


def filter_non_null_keys(engagement: DataFrame) -> DataFrame:
    """Return the engagement or fact rows with a non-null ``visitor_id`` and ``date``."""
    return engagement.filter("visitor_id IS NOT NULL AND date IS NOT NULL")


def aggregate_max_watched(engagement: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the maximum ``watched_percent`` grouped by video, visitor, date and any ``extra_keys``."""
    return engagement.groupBy(*FACT_KEY, *extra_keys).agg(
        F.max("watched_percent").alias("watched_percent")
    )


def build_fact(events: DataFrame) -> DataFrame:
    """Build the fact: maximum watched percent per video, visitor and day. Null keys are kept for the quality checks."""
    return aggregate_max_watched(to_engagement(events))


def merge_facts(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge two fact tables. The result is range-partitioned by date, so writing it needs no second shuffle."""
    return aggregate_max_watched(
        current.unionByName(incoming).repartitionByRange(
            "date", "media_id", "visitor_id"
        )
    )


def build_dim_media(snapshots: DataFrame) -> DataFrame:
    """Build the media dimension from each video's latest snapshot. Nulls are not filled from older snapshots."""
    # Aggregate each column separately rather than as a struct, so the scan can prune columns a report does not use.
    latest_exprs = (
        f"max_by({name}, ingest_date) AS {name}" for name in MEDIA_ATTRIBUTES.names
    )
    return snapshots.groupBy(*MEDIA_KEY).agg(*map(expr, latest_exprs))


def _with_observation_columns(events: DataFrame) -> DataFrame:
    return events.withColumns(
        {"seen_at": instant("received_at"), "ip_address": col("ip")}
    )


def deduplicate_observations(observations: DataFrame, *extra_keys: str) -> DataFrame:
    """Keep the latest observation per visitor and any ``extra_keys``.

    Valid timestamps take precedence over malformed ones. Ties are broken by the greatest IP address, then country.
    """
    return max_row_per_key(
        observations.select(*VISITOR_OBSERVATIONS.names, *extra_keys),
        [*VISITOR_KEY, *extra_keys],
        _RECENCY_ORDER,
    )


def get_latest_observations(events: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the IP address, country and time (``seen_at``) of the latest event per visitor and any ``extra_keys``."""
    return deduplicate_observations(
        _with_observation_columns(events).withColumnRenamed(
            "visitor_key", "visitor_id"
        ),
        *extra_keys,
    )


def build_daily_views(events: DataFrame) -> DataFrame:
    """Build the fact rows with the latest observation of each, as shared input for the fact and visitor dimension."""
    grouped = to_engagement(_with_observation_columns(events), *_RECENCY_ORDER).groupBy(
        *FACT_KEY
    )
    views = grouped.agg(
        F.max("watched_percent").alias("watched_percent"),
        F.max(struct(*_RECENCY_ORDER)).alias("latest"),
    )
    return views.select(*FACT.names, "latest.*")


def build_star_from_views(views: DataFrame, dim_media: DataFrame) -> Star:
    """Build the star schema from the output of :func:`build_daily_views` and a media dimension."""
    return Star(
        dim_media,
        deduplicate_observations(views).select(*DIM_VISITOR.names),
        views.select(*FACT.names),
    )


def build_dim_visitor(events: DataFrame) -> DataFrame:
    """Build the visitor dimension: one row per visitor across all videos, with the latest IP address and country."""
    return get_latest_observations(events).select(*DIM_VISITOR.names)


def build_star(events: DataFrame, snapshots: DataFrame) -> Star:
    """Build all three star schema tables from raw history."""
    return Star(
        build_dim_media(snapshots), build_dim_visitor(events), build_fact(events)
    )


def flatten(star: Star) -> DataFrame:
    """Denormalize the fact with each video's channel, title and play count and each visitor's IP and country."""
    media = star.dim_media.select("media_id", "channel", "title", "play_count")
    fact_with_visitors = look_up(star.fact, star.dim_visitor, VISITOR_KEY, "left")
    return look_up(fact_with_visitors, media, "media_id", "left").select(
        *star.fact.columns, "channel", "title", "play_count", "ip_address", "country"
    )


def get_fact_source_events(events: DataFrame) -> DataFrame:
    """Return the source event of each fact row and the number of ``candidates`` it was selected from."""
    key = ["media_id", "visitor_key", "date"]
    lineage_columns = ["ingest_date", "received_at", "ip", "country"]
    dated = events.withColumn("date", written_day("received_at")).select(
        *key, "percent_viewed", *lineage_columns
    )
    source_events = max_row_per_key(
        dated, key, ["percent_viewed"], candidates=count("*")
    )
    return source_events.select(*key, "percent_viewed", "candidates", *lineage_columns)

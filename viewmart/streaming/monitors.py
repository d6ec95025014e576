"""Streaming aggregations backed by Spark's state store: visitor profiles, hourly views and delivery errors.

Each state entry has a fixed size. Distinct values, such as a visitor's videos, are stored as separate entries rather
than as a set in one entry, so a high-volume visitor such as a kiosk does not skew the state.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType

from viewmart.functions.dates import time_bucket_start
from viewmart.operators.keyed import replace_by_key, union_by_name
from viewmart.operators.star import filter_attributable_events, filter_valid_timestamps
from viewmart.operators.validation import summarize_delivery_errors
from viewmart.schemas import (
    DATE,
    DELIVERY,
    DELIVERY_KEY,
    DOUBLE,
    LONG,
    TEXT,
    TIMESTAMP,
    schema,
)
from viewmart.sources.parquet_table import ParquetTable
from viewmart.streaming.batches import (
    BatchLog,
    deduplicate_stream,
    start,
    filter_registered_events,
)

VISITOR_PROFILES = schema(
    visitor_id=TEXT,
    first_seen=TIMESTAMP,
    last_seen=TIMESTAMP,
    ip_address=TEXT,
    country=TEXT,
    media=LONG,
    best_percent=DOUBLE,
)
HOURLY_VIEWS = schema(media_id=TEXT, hour_start=TIMESTAMP, views=LONG)
DELIVERY_REPORT = schema(
    DELIVERY,
    records=LONG,
    null_visitors=LONG,
    bad_times=LONG,
    latest_date=DATE,
    passed=BooleanType(),
)

_HOUR_SECONDS = 3600


def track_visitors(
    events: DataFrame,
    registry: DataFrame,
    changes: BatchLog,
    state: str,
    every: str | None = None,
) -> StreamingQuery:
    """Write the profiles (``VISITOR_PROFILES``) of the visitors in each micro-batch to ``changes``."""
    views_df = filter_attributable_events(
        filter_registered_events(events, registry)
    ).withColumnRenamed("visitor_key", "visitor_id")
    observations_df = views_df.select(
        "visitor_id", "at", "ip", "country", "percent_viewed"
    )
    distinct_media_df = deduplicate_stream(views_df.select("visitor_id", "media_id"))
    profiles_df = (
        union_by_name([observations_df, distinct_media_df])
        .groupBy("visitor_id")
        .agg(
            F.min("at").alias("first_seen"),
            F.max(
                struct(
                    col("at").alias("last_seen"),
                    col("ip").alias("ip_address"),
                    "country",
                )
            ).alias("latest"),
            count("media_id").alias("media"),
            F.max("percent_viewed").alias("best_percent"),
        )
    )
    return start(
        profiles_df.select("*", "latest.*"), changes.write, state, every, mode="update"
    )


def count_hourly_views(
    events: DataFrame,
    registry: DataFrame,
    changes: BatchLog,
    state: str,
    every: str | None = None,
) -> StreamingQuery:
    """Count views per video and UTC hour, writing each micro-batch's updated totals (``HOURLY_VIEWS``) to ``changes``.

    Views are deduplicated by video, visitor and timestamp, so redelivered events do not affect the counts.
    """
    views_df = deduplicate_stream(
        filter_valid_timestamps(filter_registered_events(events, registry)).select(
            "media_id", "visitor_key", "at"
        )
    )
    hourly_groups = views_df.groupBy(
        "media_id", time_bucket_start("at", _HOUR_SECONDS).alias("hour_start")
    )
    return start(
        hourly_groups.agg(count("*").alias("views")),
        changes.write,
        state,
        every,
        mode="update",
    )


def watch_deliveries(
    events: DataFrame, report: ParquetTable, state: str, every: str | None = None
) -> StreamingQuery:
    """Maintain error counts per delivery in ``report`` (``DELIVERY_REPORT``). Failed deliveries are only reported.

    Counts accumulate in the state store and are upserted as totals, so a retried batch is not double-counted.
    """

    def process_batch(totals_df: DataFrame, _batch_id: int) -> None:
        report.merge(totals_df, partial(replace_by_key, key=DELIVERY_KEY))

    return start(
        summarize_delivery_errors(events), process_batch, state, every, mode="update"
    )

"""Streaming jobs that incrementally update the star schema and the channel metrics derived from it."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, inline, isnull, lit, struct, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType

from viewmart.operators import lookups
from viewmart.operators.engagement import summarize_engagement
from viewmart.operators.keyed import look_up, replace_by_key, union_by_name
from viewmart.operators.star import (
    build_dim_media,
    build_fact,
    build_daily_views,
    filter_non_null_keys,
    deduplicate_observations,
    merge_facts,
    tracked,
    with_channel,
)
from viewmart.schemas import (
    DATE,
    DETAILS_BODY,
    DOUBLE,
    EVENT_RECORD,
    FACT,
    LONG,
    MEDIA_ATTRIBUTES,
    STATS_BODY,
    TEXT,
    TIMESTAMP,
    VISITOR_KEY,
    schema,
)
from viewmart.session import run_concurrently
from viewmart.sources.lake import Lake
from viewmart.sources.parquet_table import KeyedTable, ParquetTable
from viewmart.streaming.batches import start
from viewmart.workspace import materialize

LIVE_MEDIA = schema(schema(media_id=TEXT, run_at=TIMESTAMP), MEDIA_ATTRIBUTES)
CHANNEL_DAYS = schema(
    date=DATE, channel=TEXT, events=LONG, visitors=LONG, mean_watched=DOUBLE
)

_RUN = schema(run_at=TIMESTAMP, stats=STATS_BODY, details=DETAILS_BODY)
_OPEN_RUNS = schema(media_id=TEXT, runs=ArrayType(_RUN))


def refresh_star(
    lake: Lake, registry: DataFrame, state: str, every: str | None = None
) -> StreamingQuery:
    """Stream raw zone events and snapshots into the lake's working star schema, matching a full rebuild.

    Each micro-batch rewrites the affected date partitions of the fact table and upserts only its own videos and
    visitors. Each visitor's latest event time is stored in the lake, where rebuilds also maintain it, so that a late
    event does not overwrite a newer one. Registry changes need a rebuild or ``plans.rebuild.apply_registry_change``.
    """

    def upsert_visitors(views_df: DataFrame) -> None:
        existing_df = look_up(
            lake.sightings.read(),
            views_df.select(*VISITOR_KEY).distinct(),
            VISITOR_KEY,
            "left_semi",
        )
        latest_df = materialize(
            deduplicate_observations(union_by_name([existing_df, views_df]))
        )
        run_concurrently(
            lake.spark,
            *(
                partial(table.upsert, latest_df)
                for table in (lake.sightings, lake.star.dim_visitor)
            ),
        )

    def upsert_media(snapshots_df: DataFrame) -> None:
        # A video's latest snapshot cannot be older than the incoming one, so earlier partitions can be pruned.
        if min_date := snapshots_df.agg(F.min("ingest_date")).first()[0]:
            recent_df = lake.raw.snapshots().filter(col("ingest_date") >= min_date)
            lake.star.dim_media.upsert(
                tracked(build_dim_media(recent_df), tracked(snapshots_df, registry))
            )

    def process_events(events_df: DataFrame) -> None:
        views_df = materialize(tracked(build_daily_views(events_df), registry))
        merge_fact = partial(
            lake.star.fact.merge, views_df.select(*FACT.names), merge_facts
        )
        run_concurrently(lake.spark, merge_fact, partial(upsert_visitors, views_df))

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        events_df = batch_df.filter("is_event")
        snapshots_df = batch_df.filter("NOT is_event")
        run_concurrently(
            lake.spark,
            partial(process_events, events_df),
            partial(upsert_media, snapshots_df),
        )

    source_streams = [
        lake.raw.event_stream().select(
            "media_id", *EVENT_RECORD.names, lit(True).alias("is_event")
        ),
        lake.raw.snapshot_stream().withColumn("is_event", lit(False)),
    ]
    return start(union_by_name(source_streams), process_batch, state, every)


def refresh_channel_days(
    events: DataFrame,
    registry: DataFrame,
    result: ParquetTable,
    state: str,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain daily fact row count, distinct visitors and mean watch depth per channel in ``result`` (``CHANNEL_DAYS``).

    A view with greater watch depth replaces an earlier one, which a running sum cannot express. The job therefore
    maintains its own fact table and recomputes the metrics for the dates affected by each micro-batch.
    """
    fact_table = ParquetTable(
        events.sparkSession, f"{state}/fact", FACT, partition_by="date"
    )

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        if affected_days := fact_table.merge(
            tracked(filter_non_null_keys(build_fact(batch_df)), registry), merge_facts
        ):
            metrics_df = summarize_engagement(
                with_channel(fact_table.read_partitions(affected_days), registry),
                "date",
                "channel",
            )
            result.merge(
                metrics_df.withColumnRenamed("fact_rows", "events"),
                partial(replace_by_key, key=["date"]),
            )

    return start(
        events.select("media_id", "visitor_key", "received_at", "percent_viewed"),
        process_batch,
        state,
        every,
    )


def _filter_latest_and_pending_runs(
    existing_df: DataFrame, incoming_df: DataFrame
) -> DataFrame:
    """Return each video's latest run with stats, plus any later runs that have details but no stats yet."""
    runs_df = lookups.pair_runs(existing_df, incoming_df)
    latest_df = runs_df.groupBy("media_id").agg(
        F.max(when(col("stats").isNotNull(), col("run_at"))).alias("latest")
    )
    return runs_df.join(latest_df, "media_id").filter(
        isnull("latest") | (col("run_at") >= col("latest"))
    )


def refresh_media_dimension(
    stats: DataFrame,
    details: DataFrame,
    registry: DataFrame,
    dimension: KeyedTable,
    state: str,
    every: str | None = None,
) -> StreamingQuery:
    """Match stats and details responses by run and upsert each video's latest run into ``dimension`` (``LIVE_MEDIA``).

    A run's stats and details may arrive in either order, with unbounded delay. A stream-stream join would have to
    retain every response; here a run is evicted from state as soon as a newer one has stats.
    """
    runs_table = KeyedTable(
        stats.sparkSession, f"{state}/runs", _OPEN_RUNS, ["media_id"]
    )

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        incoming_df = materialize(batch_df)
        existing_df = tracked(
            runs_table.read(), incoming_df.select("media_id").distinct()
        ).select("media_id", inline("runs"))
        updated_df = materialize(
            _filter_latest_and_pending_runs(existing_df, incoming_df)
        )
        runs_table.upsert(
            updated_df.groupBy("media_id").agg(
                collect_list(struct(*_RUN.names)).alias("runs")
            )
        )
        dimension.upsert(lookups.describe_runs(updated_df, registry))

    return start(
        union_by_name([lookups.usable_stats(stats), lookups.usable_details(details)]),
        process_batch,
        state,
        every,
    )

"""Test streaming jobs with out-of-order data and micro-batches that fail after writing their output."""

from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests import samples
from tests.samples import EVENTS, bag
from tests.sql_check import assert_matches_sql
from viewmart.plans.rebuild import rebuild_star
from viewmart.queries import ingestion, streams
from viewmart.schemas import PAGE_KEY
from viewmart.sources.parquet_table import KeyedTable, ParquetTable
from viewmart.sources.tables import Tables
from viewmart.streaming import batches, landing, monitors, star
from viewmart.streaming.replay import Replay, assign_by_hash


@pytest.fixture
def tables(spark, awkward_dir):
    return Tables(spark, awkward_dir)


@pytest.fixture
def shuffled_events(tables):
    return Replay(tables["raw_events"], assign_by_hash(tables["raw_events"].columns, 2))


@pytest.fixture
def twice(monkeypatch):
    """Return a runner that fails a job's next micro-batch after all its output is written, then restarts the job."""
    pending_errors = []

    def start(stream, batch_handler, *args, **options):
        def process_batch_and_fail(batch_df, batch_id):
            batch_handler(batch_df, batch_id)
            if pending_errors:
                raise OSError(pending_errors.pop())

        return batches.start(stream, process_batch_and_fail, *args, **options)

    def run(job):
        pending_errors.append("lost before the commit")
        with pytest.raises(StreamingQueryException, match="lost before the commit"):
            job().awaitTermination()
        job().awaitTermination()

    for module in (landing, monitors, star):
        monkeypatch.setattr(module, "start", start)
    return run


@pytest.fixture
def replay_twice(twice, tmp_path):
    def run(job, replays, *args):
        while sum(replay.deliver_next() for replay in replays):
            twice(
                partial(
                    job,
                    *(replay.stream for replay in replays),
                    *args,
                    f"{tmp_path}/state",
                )
            )

    return run


def test_refresh_star_matches_rebuild_with_late_events(spark, lake, twice, tmp_path):
    input_batches = [
        (EVENTS[2::2], samples.SNAPSHOTS[1:2]),
        (EVENTS[1::2] + EVENTS[:1], samples.SNAPSHOTS[::2]),
    ]
    for events, snapshots in input_batches:
        lake.raw.append_events(samples.events(spark, events))
        lake.raw.append_snapshots(samples.snapshots(spark, snapshots))
        twice(
            partial(
                star.refresh_star, lake, samples.registry(spark), f"{tmp_path}/state"
            )
        )
    assert list(map(bag, lake.star.read())) == list(map(bag, samples.star(spark)))


def test_refresh_star_handles_rebuild_and_snapshot_only_batches(spark, lake, tmp_path):
    def refresh(registry):
        star.refresh_star(
            lake, samples.registry(spark, registry), f"{tmp_path}/state"
        ).awaitTermination()

    def list_scratch_dirs():
        return set(Path(spark.conf.get("spark.checkpoint.dir")).glob("*/step-*"))

    initial_scratch_dirs = list_scratch_dirs()
    lake.raw.append_events(samples.events(spark, EVENTS[1:]))
    refresh(samples.REGISTRY[:2])
    rebuild_star(lake, samples.registry(spark))
    lake.raw.append_events(samples.events(spark, EVENTS[:1]))
    lake.raw.append_snapshots(samples.snapshots(spark, samples.SNAPSHOTS[:1]))
    refresh(samples.REGISTRY)
    lake.raw.append_snapshots(samples.snapshots(spark, samples.SNAPSHOTS[1:]))
    refresh(samples.REGISTRY)
    assert list(map(bag, lake.star.read())) == list(map(bag, samples.star(spark)))
    assert list_scratch_dirs() == initial_scratch_dirs


def test_land_pages_ingests_each_fetch_exactly_once(tables, lake, replay_twice):
    replay_twice(
        landing.land_pages,
        [Replay(tables["event_pages"], assign_by_hash(PAGE_KEY, 2))],
        tables.registry,
        lake.raw,
    )
    assert_matches_sql(
        lake.raw.events(), tables.folder, ingestion.INGEST_VISITOR_EVENTS_SQL
    )


def test_media_dimension_handles_details_arriving_before_stats(
    spark, tables, replay_twice, tmp_path
):
    dimension = KeyedTable(spark, tmp_path / "media", star.LIVE_MEDIA, ["media_id"])
    batch_index = assign_by_hash(["media_id", "run_at"], 2)
    replays = [
        Replay(tables["stats_responses"], batch_index),
        Replay(tables["details_responses"], 1 - batch_index),
    ]
    replay_twice(star.refresh_media_dimension, replays, tables.registry, dimension)
    assert_matches_sql(
        dimension.read(), tables.folder, streams.STREAM_MEDIA_DIMENSION_SQL
    )


def test_daily_channel_metrics_match_reference_sql(
    spark, tables, shuffled_events, replay_twice, tmp_path
):
    output_table = ParquetTable(spark, tmp_path / "days", star.CHANNEL_DAYS)
    replay_twice(
        star.refresh_channel_days, [shuffled_events], tables.registry, output_table
    )
    assert_matches_sql(
        output_table.read(), tables.folder, streams.STREAM_CHANNEL_DASHBOARD_SQL
    )


def test_visitor_profiles_match_reference_sql(
    spark, tables, shuffled_events, replay_twice, tmp_path
):
    changelog = batches.BatchLog(
        spark, tmp_path / "profiles", monitors.VISITOR_PROFILES, ["visitor_id"]
    )
    replay_twice(monitors.track_visitors, [shuffled_events], tables.registry, changelog)
    assert_matches_sql(
        changelog.latest(), tables.folder, streams.STREAM_VISITOR_STATE_SQL
    )


def test_hourly_views_are_emitted_only_when_they_change(
    spark, tables, shuffled_events, replay_twice, tmp_path
):
    changelog = batches.BatchLog(
        spark, tmp_path / "hours", monitors.HOURLY_VIEWS, ["media_id", "hour_start"]
    )
    replay_twice(
        monitors.count_hourly_views, [shuffled_events], tables.registry, changelog
    )
    assert_matches_sql(
        changelog.latest(), tables.folder, streams.STREAM_HOURLY_VIEWS_SQL
    )
    emission_counts = changelog.read().groupBy(*monitors.HOURLY_VIEWS.names).count()
    assert emission_counts.select("count").distinct().collect() == [(1,)]


def test_deliveries_that_span_batches_are_counted_once(
    spark, tables, shuffled_events, replay_twice, tmp_path
):
    report = ParquetTable(
        spark, tmp_path / "report", monitors.DELIVERY_REPORT, partition_by="ingest_date"
    )
    replay_twice(monitors.watch_deliveries, [shuffled_events], report)
    assert_matches_sql(report.read(), tables.folder, streams.STREAM_QUALITY_MONITOR_SQL)


def test_registry_too_large_to_broadcast_uses_salted_join(tables):
    filtered_df = batches.filter_registered_events(
        tables["raw_events"], tables.registry, max_broadcast_bytes=0
    )
    assert bag(filtered_df) == bag(tables.tracked("raw_events"))

from datetime import timedelta

import pytest

from tests import samples
from tests.samples import EVENTS, MARCH_18, RUN_AT, bag, make_page_body
from viewmart.operators.star import build_star
from viewmart.plans import daily, publish, rebuild
from viewmart.sources.lake import Lake
from viewmart.sources.parquet_table import ParquetTable


def fail(*_args, **_options):
    raise OSError("store unreachable")


def test_incremental_load_reads_only_events_at_or_after_cursor(spark, lake):
    for _ in range(2):
        rebuild.load_events(
            lake, samples.registry(spark), samples.events(spark), RUN_AT
        )
    events_at_cursor = [EVENTS[4], EVENTS[5], EVENTS[6], EVENTS[9]]
    assert bag(
        lake.raw.events().drop("run_at", "page_no", "record_no", "ingest_date")
    ) == bag(EVENTS + events_at_cursor)


def test_upserts_are_idempotent(spark, lake):
    lake.star.replace(
        build_star(samples.events(spark, EVENTS[:2]), samples.snapshots(spark))
    )
    new_events_df = samples.events(spark, EVENTS[2:])
    for _ in range(2):
        rebuild.upsert_fact(lake.star.fact, new_events_df)
        rebuild.upsert_visitors(lake.star.dim_visitor, new_events_df)
        assert list(map(bag, lake.star.read())) == list(map(bag, samples.star(spark)))


def test_failed_publish_raises_and_keeps_current_release(spark, target, monkeypatch):
    star = samples.star(spark)
    filtered_star = star._replace(fact=star.fact.filter("media_id = 'm1'"))
    assert publish.publish_if_valid(star, target.star, MARCH_18).verdict.passed

    def replace_fact_only(table, df, replace=ParquetTable.replace):
        return replace(table, df) if table.partition_by else fail()

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(ParquetTable, "replace", replace_fact_only)
        publish.publish_if_valid(filtered_star, target.star, MARCH_18)
    assert target.star.read().fact.count() == 7

    publish.publish_if_valid(filtered_star, target.star, MARCH_18)
    assert target.star.read().fact.count() == 4


def test_publish_rejects_star_with_missing_column(spark, target):
    star = samples.star(spark)
    assert not publish.publish_if_valid(
        star._replace(fact=star.fact.drop("date")), target.star, MARCH_18
    ).verdict.passed
    assert target.star.current() is None


def test_quarantine_splits_input_into_clean_and_quarantined_rows(spark, tmp_path):
    events = samples.events(
        spark, [*EVENTS, *[("m9", None, None, None, "junk", 1.5)] * 2]
    )
    quarantined_df = publish.quarantine(events, samples.registry(spark), tmp_path)
    assert bag(quarantined_df.select("reasons")) == bag(
        [("untracked_media,no_visitor,bad_time,bad_percent",)] * 2
    )
    assert bag(quarantined_df.drop("reasons")) + bag(
        spark.read.parquet(f"{tmp_path}/clean")
    ) == bag(events)


def test_load_pending_days_skips_completed_days_and_retries_interrupted_day(
    spark, lake, monkeypatch
):
    def make_requests(offset_hours, event):
        return samples.requests(
            spark,
            {"m1": [make_page_body(event), "[]"]},
            RUN_AT + timedelta(hours=offset_hours),
        )

    registry = samples.registry(spark)
    next_day = MARCH_18 + timedelta(days=1)
    request_log = make_requests(0, EVENTS[0])
    assert daily.load_pending_days(lake, registry, request_log) == [MARCH_18]

    request_log = request_log.union(make_requests(24, EVENTS[1]))
    monkeypatch.setattr(lake.progress, "merge", fail)
    with pytest.raises(OSError):
        daily.load_pending_days(lake, registry, request_log)

    restarted_lake = Lake(spark, lake.root)
    assert daily.load_pending_days(restarted_lake, registry, request_log) == [next_day]
    assert restarted_lake.raw.events().count() == 2
    assert [
        row.watched_percent for row in restarted_lake.star.fact.read().collect()
    ] == [0.8]
    assert daily.get_pending_days(restarted_lake, request_log) == []
    assert daily.get_pending_days(
        restarted_lake, request_log.union(make_requests(6, EVENTS[2]))
    ) == [MARCH_18]

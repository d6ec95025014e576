from tests import samples
from tests.samples import MARCH_18
from tests.volume.meters import (
    NUM_VIEWS,
    measure_shuffle_bytes,
    read_text_and_compression_ratio,
)
from viewmart.plans import upkeep


def test_date_ordered_events_load_without_shuffle_and_stay_compressed_after_compaction(
    spark, lake, events
):
    assert (
        measure_shuffle_bytes(
            spark, lambda: lake.raw.append_events(events, load_per_day=True)
        )
        < NUM_VIEWS
    )
    daily_text, daily_ratio = read_text_and_compression_ratio(lake.raw.event_folder)
    upkeep.compact_history(lake, MARCH_18)
    weekly_text, weekly_ratio = read_text_and_compression_ratio(lake.raw.event_folder)
    assert (
        sorted(weekly_text.splitlines()) == sorted(daily_text.splitlines())
        and weekly_text.count("kept") == NUM_VIEWS
    )
    assert (
        max(daily_ratio, weekly_ratio) < 0.2
        and len(lake.raw.event_folder.children()) == 1
    )


def test_unclustered_load_writes_one_gzip_per_bucket_and_reads_with_uncompressed_files(
    spark, lake, events
):
    lake.raw.append_events(events.repartition(12))
    assert len(lake.raw.event_folder.glob("*/*/*/part-*.gz")) == len(
        lake.raw.event_folder.glob("*/*/media_bucket=*")
    )
    lake.raw.append_events(samples.events(spark))
    assert lake.raw.events().filter(
        "visitor_key IS NOT NULL"
    ).count() == NUM_VIEWS + len(samples.EVENTS)

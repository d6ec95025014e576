from tests import samples
from tests.volume.meters import NUM_VIEWS, read_text_and_compression_ratio
from viewmart.plans import rebuild


def test_backfill_appends_compressed_copy_of_every_raw_record(spark, lake, events):
    lake.raw.append_events(events)
    rebuild.backfill(lake, samples.registry(spark), events, samples.RUN_AT)
    text, ratio = read_text_and_compression_ratio(lake.raw.event_folder)
    assert (
        text.count("kept") == 2 * NUM_VIEWS
        and ratio < 0.2
        and lake.star.fact.read().count() == NUM_VIEWS
    )

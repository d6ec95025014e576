from tests.samples import bag
from tests.volume.meters import (
    NUM_VIEWS,
    measure_shuffle_bytes,
    read_text_and_compression_ratio,
)
from viewmart.operators.star import build_fact


def test_published_copy_is_compressed_and_avoids_shuffle(spark, lake, target, events):
    lake.raw.append_events(events)
    lake.star.fact.replace(build_fact(events))
    lake.raw.copy_to(target.raw)
    assert (
        measure_shuffle_bytes(spark, lambda: target.star.publish(lake.star.read()))
        < NUM_VIEWS
    )
    assert read_text_and_compression_ratio(target.raw.event_folder)[1] < 0.2
    assert bag(target.raw.records()) == bag(lake.raw.records())
    assert bag(target.star.read().fact) == bag(build_fact(events))

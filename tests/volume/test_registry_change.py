from tests.samples import bag
from tests.volume.meters import NUM_VIEWS, measure_shuffle_bytes
from viewmart.operators.star import build_fact


def test_removing_video_does_not_shuffle_remaining_facts(spark, lake, events):
    fact = lake.star.fact
    retain_predicate = "media_id <> 'm1'"
    fact.replace(build_fact(events))
    assert (
        measure_shuffle_bytes(
            spark, lambda: fact.rewrite(lambda df: df.filter(retain_predicate))
        )
        < NUM_VIEWS
    )
    assert bag(fact.read()) == bag(build_fact(events.filter(retain_predicate)))

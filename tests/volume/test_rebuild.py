from pathlib import Path

from tests import samples
from tests.volume.meters import NUM_VIEWS
from viewmart.plans import rebuild


def test_compressed_fact_row_is_smaller_than_raw_visitor_key(spark, lake, events):
    lake.raw.append_events(events)
    assert (
        rebuild.rebuild_star(lake, samples.registry(spark))["fact_media_engagement"]
        == NUM_VIEWS
    )
    assert (
        sum(
            path.stat().st_size
            for path in Path(lake.star.fact.folder.path).rglob("part-*")
        )
        < 14 * NUM_VIEWS
    )

from tests.samples import bag, make_df
from tests.test_scale import settings
from tests.volume.meters import (
    NUM_VIEWS,
    measure_shuffle_bytes,
    read_text_and_compression_ratio,
)
from viewmart.operators.star import build_dim_visitor, build_fact
from viewmart.plans import upkeep

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def make_erasure_requests(spark, visitor_keys):
    return make_df(
        spark, list(enumerate(visitor_keys)), "request_id long, visitor_key string"
    )


def test_erasure_from_compressed_loads_avoids_shuffle(spark, lake, events):
    lake.raw.append_events(events)
    erased_key = events.first().visitor_key
    assert (
        measure_shuffle_bytes(
            spark,
            lambda: lake.raw.erase(
                make_df(spark, [(erased_key,)], "visitor_key string")
            ),
        )
        < NUM_VIEWS
    )
    text, ratio = read_text_and_compression_ratio(lake.raw.event_folder)
    assert (
        erased_key not in text and text.count("kept") == NUM_VIEWS - 1 and ratio < 0.2
    )


def test_erasure_without_broadcast_does_not_shuffle_unaffected_visitors(
    spark, lake, events
):
    lake.raw.append_events(events)
    erased_keys = [row.visitor_key for row in events.take(5)]
    with settings(spark, NO_BROADCASTS):
        assert (
            measure_shuffle_bytes(
                spark,
                lambda: upkeep.erase_visitors(
                    lake, make_erasure_requests(spark, erased_keys)
                ),
            )
            < 2 * NUM_VIEWS
        )
    text, _ = read_text_and_compression_ratio(lake.raw.event_folder)
    assert text.count("kept") == NUM_VIEWS - 5 and not any(
        key in text for key in erased_keys
    )


def test_bloom_filter_false_positives_are_not_erased(spark, lake, events, monkeypatch):
    # Hashing twenty keys into a single filter word gives a false positive rate of about 25%.
    monkeypatch.setattr("viewmart.operators.screening._WORD", "(_hash & 0)")
    lake.raw.append_events(events.union(events))
    lake.star.dim_visitor.replace(build_dim_visitor(events))
    lake.star.fact.replace(build_fact(events))
    erased_keys = [row.visitor_key for row in events.take(20)]
    expected_records = [
        row
        for row in lake.raw.records().collect()
        if not any(key in row.record for key in erased_keys)
    ]
    with settings(spark, NO_BROADCASTS):
        audit_df = upkeep.erase_visitors(
            lake, make_erasure_requests(spark, erased_keys)
        )

    retained_df = events.filter(~events.visitor_key.isin(erased_keys))
    assert bag(lake.raw.records()) == bag(expected_records)
    assert list(map(bag, lake.star.read()[1:])) == [
        bag(build_dim_visitor(retained_df)),
        bag(build_fact(retained_df)),
    ]
    assert bag(audit_df) == bag(
        (table_name, request_id, copies * before, copies * after)
        for table_name, copies in zip(upkeep.ERASURE_TABLES, (2, 1, 1), strict=True)
        for request_id, before, after in [
            *((i, 1, 0) for i in range(20)),
            (None, NUM_VIEWS - 20, NUM_VIEWS - 20),
        ]
    )

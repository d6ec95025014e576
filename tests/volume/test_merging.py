from pyspark.sql.functions import spark_partition_id

from tests import samples
from tests.samples import bag
from tests.test_scale import settings
from viewmart.operators.star import build_fact, merge_facts
from viewmart.streaming.star import refresh_star


def test_merged_fact_partitions_are_ordered_by_date(spark, events):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        merged_df = merge_facts(build_fact(events), build_fact(events)).withColumn(
            "task", spark_partition_id()
        )
        dates = [
            row.date
            for row in sorted(merged_df.collect(), key=lambda row: (row.task, row.date))
        ]
    assert dates == sorted(dates)


def test_refresh_star_merges_compressed_loads(spark, lake, events, tmp_path):
    for predicate in ("percent_viewed < 0.7", "percent_viewed > 0.3"):
        lake.raw.append_events(events.filter(predicate))
        refresh_star(
            lake, samples.registry(spark), str(tmp_path / "state")
        ).awaitTermination()
    assert lake.raw.event_folder.glob("*/*/*/part-*.gz")
    assert bag(lake.star.fact.read()) == bag(build_fact(events))

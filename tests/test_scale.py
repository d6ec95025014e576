"""Test query plan properties that matter on a cluster by lowering Spark's thresholds to suit small datasets."""

import contextlib
import io
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from tests import samples
from tests.samples import bag
from viewmart import workspace
from viewmart.operators.keyed import look_up, top_per_group
from viewmart.queries import audience, dashboard, ingestion, quality
from viewmart.session import DEFAULT_SETTINGS, configure, get_environment_defaults
from viewmart.sources.tables import Tables

NUM_ROWS = 60_000


def explain_plan(df) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


@contextlib.contextmanager
def settings(spark, values):
    original_values = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


@pytest.fixture
def skewed(spark):
    """Yield a DataFrame in which a third of the rows share one key, with automatic broadcast joins disabled."""
    cluster_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "20",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    }
    with settings(spark, cluster_conf):
        yield spark.range(0, NUM_ROWS, 1, 10).selectExpr(
            "if(id % 3 = 0, 0, id) AS key", "sha1(string(id)) AS payload"
        )


def test_skewed_key_is_split_when_joined_with_own_aggregate(skewed):
    joined_df = look_up(skewed, skewed.groupBy("key").count(), "key")
    partition_stats = joined_df.groupBy(spark_partition_id()).agg(
        count("*").alias("rows"), F.max("payload"), F.max("count")
    )
    row_counts = [partition.rows for partition in partition_stats.collect()]
    assert sum(row_counts) == NUM_ROWS
    assert max(row_counts) < NUM_ROWS / 8


def test_top_per_group_applies_partial_limit_before_shuffle(skewed):
    assert "Partial" in explain_plan(top_per_group(skewed, ["key"], ["payload"], 3))


def test_daily_engagement_prunes_columns_and_parses_timestamps_once(spark, small_dir):
    plan = explain_plan(dashboard.daily_engagement(spark, small_dir))
    assert (
        "ReadSchema: struct<media_id:string,visitor_key:string,received_at:string>"
        in plan
    )
    assert "ReadSchema: struct<media_id:string,ingest_date:date,channel:string>" in plan
    assert plan.count("RLIKE") == 1


@pytest.mark.parametrize(
    "query",
    [
        lambda spark, data_dir: Tables(spark, data_dir).fact(),
        dashboard.top_countries,
        audience.new_and_returning_visitors,
        audience.weekly_cohort_retention,
        audience.rolling_active_visitors,
        audience.engagement_by_embed_site,
        quality.late_data_restatement,
    ],
)
def test_events_are_aggregated_before_single_join_with_large_registry(
    spark, skewed, small_dir, query
):
    _, join_subtree = (
        explain_plan(query(spark, small_dir)).split("\n\n")[0].split("Join")
    )
    assert "Aggregate" in join_subtree.partition("Scan")[0]


@pytest.mark.parametrize("query", [dashboard.kpi_summary, audience.engagement_cube])
def test_fact_and_visitors_share_one_materialized_aggregate(spark, small_dir, query):
    input_dirs = {
        Path(file).parent.name
        for file in query(spark, small_dir).inputFiles()
        if "media_" not in file
    }
    assert len(input_dirs) == 1 and input_dirs.pop().startswith("step-")


def test_incremental_load_broadcasts_cursors_not_events(spark, medium_dir):
    plan = explain_plan(ingestion.incremental_event_load(spark, medium_dir))
    assert "BuildRight" in plan and "BuildLeft" not in plan


@pytest.mark.parametrize(
    "query",
    [
        dashboard.kpi_summary,
        dashboard.channel_performance,
        quality.daily_volume_anomalies,
        quality.snapshot_gaps,
        audience.channel_audience_overlap,
        audience.rolling_active_visitors,
    ],
)
def test_totals_and_calendars_avoid_cross_joins_and_python_udfs(
    spark, small_dir, query
):
    plan = explain_plan(query(spark, small_dir))
    assert not any(
        operator in plan
        for operator in ("CartesianProduct", "NestedLoop", "EvalPython")
    )


def test_task_retries_do_not_write_duplicates(spark, lake):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    events = samples.events(spark)
    lake.raw.append_events(events.mapInArrow(fail_first_attempt, events.schema))
    assert bag(
        lake.raw.events().drop("run_at", "page_no", "record_no", "ingest_date")
    ) == bag(samples.EVENTS)

    materialized_df, metrics = workspace.materialize_with_metrics(
        events.mapInArrow(fail_first_attempt, events.schema), rows=count("*")
    )
    assert materialized_df.count() == metrics["rows"] == len(samples.EVENTS)


def test_scratch_data_uses_checkpoint_dir_and_release_keeps_unrelated_files(
    spark, tmp_path
):
    (tmp_path / "someone-elses").touch()
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            [path] = workspace.materialize(spark.range(0, 1, 1, 1)).inputFiles()
            assert tmp_path in Path(path.removeprefix("file://")).parents
            workspace.release(spark)
    assert [path.name for path in tmp_path.iterdir()] == ["someone-elses"]


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.new_scratch_path(
            SimpleNamespace(sparkContext=context, conf={}), "step"
        )


def test_user_settings_override_defaults(spark):
    key = next(key for key, value in DEFAULT_SETTINGS.items() if value == "false")
    with settings(spark, {key: "true"}):
        assert configure(spark).conf.get(key) == "true"


def test_cluster_defaults_scale_shuffle_partitions_and_omit_local_settings():
    assert get_environment_defaults("yarn", 4000) == {
        "spark.sql.shuffle.partitions": "16000"
    }

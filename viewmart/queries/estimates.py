"""Approximate queries based on sketches and samples."""

from pyspark.sql import DataFrame, SparkSession

from viewmart.operators import sketches
from viewmart.sources.parquet_table import ParquetTable
from viewmart.sources.tables import Tables
from viewmart.workspace import new_scratch_path


def approx_reach_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a compact sketch per channel and day, then merge the sketches to estimate visitors by channel and week."""
    tables = Tables(spark, data_dir)
    daily_sketches = sketches.build_reach_sketches(tables.known_fact(), tables.registry)
    sketch_table = ParquetTable(
        spark, new_scratch_path(spark, "reach"), daily_sketches.schema
    )
    sketch_table.replace(daily_sketches)
    return sketches.reach_rollup(sketch_table.read())


def approx_watch_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and 90th percentile of watch depth, per video and overall."""
    return sketches.watch_quantiles(Tables(spark, data_dir).known_fact())


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which videos, visitors and IP addresses account for at least 0.2% of raw events."""
    return sketches.heavy_hitters(
        Tables(spark, data_dir)["raw_events"], ["media_id", "visitor_key", "ip"]
    )


APPROX_HEAVY_HITTERS_SQL = """
SELECT field, value, count(*) AS estimated_rows
FROM (UNPIVOT (SELECT media_id, visitor_key, ip FROM raw_events) ON COLUMNS(*) INTO NAME field VALUE value)
GROUP BY ALL HAVING count(*) * 500 >= (SELECT count(*) FROM raw_events)"""


def visitor_panel_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full engagement history for a deterministic 10% sample of visitors."""
    return sketches.sample_by_visitor(
        Tables(spark, data_dir).known_fact(), "visitor_id"
    )

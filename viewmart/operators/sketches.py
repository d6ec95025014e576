"""Approximate aggregations using bounded-size sketches, and deterministic visitor sampling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    pmod,
    when,
    xxhash64,
)

from viewmart.functions.dates import week_start
from viewmart.operators.keyed import union_by_name
from viewmart.operators.star import with_channel

# 2^14 registers: at most 16 KiB per sketch, for a standard error of 0.8%.
SKETCH_PRECISION = 14
QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9}
QUANTILE_ACCURACY = 2000
HEAVY_HITTER_SHARE = 0.002
SAMPLE_FRACTION = 0.1

_SAMPLE_BUCKETS = 1_000_000


def build_reach_sketches(
    fact: DataFrame, registry: DataFrame, precision: int = SKETCH_PRECISION
) -> DataFrame:
    """Compute the fact row count and a HyperLogLog ``sketch`` of visitors per channel and day."""
    # Hash the ID first: the sketch ignores empty strings, which are valid visitor keys.
    sketch = hll_sketch_agg(xxhash64("visitor_id"), precision)
    return (
        with_channel(fact, registry)
        .groupBy("channel", "date")
        .agg(count("*").alias("fact_rows"), sketch.alias("sketch"))
    )


def reach_rollup(sketches: DataFrame) -> DataFrame:
    """Roll up sketches into fact row counts and estimated distinct visitors by channel and week. Null marks a total."""
    measures = [
        coalesce(F.sum("fact_rows"), lit(0)).alias("fact_rows"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("visitors"),
    ]
    weekly = sketches.withColumn("week", week_start("date"))
    subtotals = weekly.groupingSets(
        [["channel", "week"], ["channel"], ["week"]], "channel", "week"
    ).agg(*measures)
    return union_by_name([subtotals, sketches.agg(*measures)])


def watch_quantiles(fact: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Estimate watch depth quantiles per video and overall (null ``media_id``), within 1/``accuracy`` rank error."""
    estimates = percentile_approx("watched_percent", list(QUANTILES.values()), accuracy)
    # A rollup of empty input has no grand total, so add an all-null row. It does not affect counts or quantiles.
    null_row = fact.sparkSession.range(0, 1, numPartitions=1).select()
    return (
        union_by_name([fact, null_row])
        .rollup("media_id")
        .agg(
            count("watched_percent").alias("n"),
            estimates.alias("estimates"),
            grouping_id().alias("is_total"),
        )
        .filter((col("n") > 0) | (col("is_total") == 1))
        .select(
            "media_id",
            "n",
            *(
                col("estimates")[index].alias(name)
                for index, name in enumerate(QUANTILES)
            ),
        )
    )


def heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Find non-null values that occur in at least ``min_share`` of all rows, for each of the string ``columns``.

    The first pass keeps 2/``min_share`` counters per column, which guarantees no false negatives. The second pass
    counts only those candidates, so neither pass shuffles more than a few thousand keys per task.
    """
    frequent_items = (
        df.stat.freqItems(list(columns), min_share / 2)
        .toDF(*columns)
        .unpivot([], list(columns), "field", "values")
    )
    candidates = frequent_items.select(
        "field", explode("values").alias("value"), lit(True).alias("candidate")
    )
    # The counter limit bounds the broadcast size. Other values are grouped under null, so each field's counts sum to the row count.
    counts = (
        df.unpivot([], list(columns), "field", "value")
        .join(broadcast(candidates), ["field", "value"], "left")
        .groupBy("field", when(col("candidate"), col("value")).alias("value"))
        .agg(count("*").alias("rows"))
    )
    return (
        counts.withColumn("total", F.sum("rows").over(Window.partitionBy("field")))
        .filter(col("value").isNotNull() & (col("rows") / col("total") >= min_share))
        .select("field", "value", col("rows").alias("estimated_rows"))
    )


def sample_by_visitor(
    df: DataFrame, visitor_col: str, fraction: float = SAMPLE_FRACTION
) -> DataFrame:
    """Return all rows for approximately ``fraction`` of visitors, chosen deterministically by hashing ``visitor_col``."""
    return df.filter(
        pmod(xxhash64(visitor_col), lit(_SAMPLE_BUCKETS)) < fraction * _SAMPLE_BUCKETS
    )

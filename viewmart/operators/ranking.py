"""Global row numbering without shuffling all rows into a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, row_number, spark_partition_id

from viewmart.workspace import materialize


def with_rank(
    df: DataFrame,
    order_by: Sequence[Column | str],
    rank_col: str,
    ranges: int | None = None,
) -> DataFrame:
    """Add a 1-based global row number as ``rank_col``. ``order_by`` must not produce ties.

    Rows are range-partitioned into ``ranges`` partitions (chosen by Spark by default) and numbered within each. Only
    the partition counts go to a single task. Range boundaries are sampled, so partitions are materialized before use.
    """
    partitioned = (
        df.repartitionByRange(ranges, *order_by)
        if ranges
        else df.repartitionByRange(*order_by)
    )
    with_range_id = materialize(partitioned.withColumn("_range", spark_partition_id()))
    offset_window = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        with_range_id.groupBy("_range")
        .count()
        .select("_range", F.sum("count").over(offset_window).alias("_offset"))
    )
    rank = coalesce("_offset", lit(0)) + row_number().over(
        Window.partitionBy("_range").orderBy(*order_by)
    )
    return materialize(
        with_range_id.join(offsets, "_range").select(*df.columns, rank.alias(rank_col))
    )

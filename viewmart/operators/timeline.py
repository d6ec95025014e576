"""Skew-resistant window operations over each key's time-ordered rows.

A plain window over a hot key, such as a kiosk visitor or a gateway IP address, sorts all its rows in a single task.
These operators process short time buckets independently and combine only one or two rows per bucket for each key,
so the size of that step is bounded by the time range regardless of how many rows the key has.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lead, lit, when

from viewmart.functions.dates import time_bucket_start

SLICE_SECONDS = 600


def with_adjacent_value(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    value_col: str,
    output_col: str,
    step: int,
) -> DataFrame:
    """Add ``output_col`` with ``value_col`` from the key's previous (``step`` -1) or next (1) row, or null if none.

    ``order_by`` must start with a timestamp column and uniquely order the rows within a key.
    """
    if step not in (-1, 1):
        raise ValueError("step must be -1 or 1")
    bucket_window = Window.partitionBy(key, "_slice").orderBy(*order_by)
    has_neighbor = {
        offset: lead(lit(True), offset, False).over(bucket_window) for offset in (-1, 1)
    }
    bucketed = df.withColumn(
        "_slice", time_bucket_start(order_by[0], SLICE_SECONDS)
    ).withColumns(
        {
            output_col: lead(value_col, step).over(bucket_window),
            "_settled": has_neighbor[step],
            "_interior": has_neighbor[-1] & has_neighbor[1],
        }
    )
    # The first and last rows of all of a key's buckets share one partition; interior rows stay partitioned by bucket.
    boundary_window = Window.partitionBy(
        key, when(col("_interior"), col("_slice"))
    ).orderBy(*order_by)
    neighbor = when(col("_settled"), col(output_col)).otherwise(
        lead(value_col, step).over(boundary_window)
    )
    return bucketed.select(*df.columns, neighbor.alias(output_col))


def with_running_total(
    df: DataFrame, key: str, time_col: str, value_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col`` with the cumulative sum of ``value_col`` per key, ordered by ``time_col`` and including ties.

    Keys must not be null. ``df`` is read twice, so it should be cheap to compute or materialized.
    """
    bucketed = df.withColumn("_slice", time_bucket_start(time_col, SLICE_SECONDS))
    preceding_buckets = (
        Window.partitionBy(key)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        bucketed.groupBy(key, "_slice")
        .agg(F.sum(value_col).alias(value_col))
        .select(
            key,
            "_slice",
            coalesce(F.sum(value_col).over(preceding_buckets), lit(0)).alias(
                "_carried"
            ),
        )
    )
    local_sum = F.sum(value_col).over(
        Window.partitionBy(key, "_slice").orderBy(time_col)
    )
    return bucketed.join(offsets, [key, "_slice"]).select(
        *df.columns, (col("_carried") + local_sum).alias(output_col)
    )

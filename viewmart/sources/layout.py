"""Helpers for rebalancing data before partitioned writes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, spark_partition_id

_CHEAP_SHUFFLE_BYTES = 8 << 20
_MIN_FILE_ROWS = 4000


def estimate_size_bytes(rows: DataFrame) -> int:
    """Estimate the total source size of ``rows`` from plan statistics. Spark reports unknown sizes as very large."""
    leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))


def rebalance_for_write(
    rows: DataFrame, *partition_cols: str, stored: bool = False
) -> DataFrame:
    """Rebalance ``rows`` so that each task writes a few large files when partitioning by ``partition_cols``.

    Rebalancing produces one file for a small partition and splits a large one across tasks. Set ``stored`` if the
    input is materialized and therefore cheap to scan twice: large inputs are then counted first, and the shuffle is
    skipped if they are already clustered by the partition columns.
    """
    if stored and estimate_size_bytes(rows) > _CHEAP_SHUFFLE_BYTES:
        rows_per_file_df = (
            rows.select(*partition_cols)
            .groupBy(spark_partition_id(), *partition_cols)
            .count()
        )
        if (rows_per_file_df.agg(avg("count")).first()[0] or 0) >= _MIN_FILE_ROWS:
            return rows
    return rows.hint("rebalance", *partition_cols)

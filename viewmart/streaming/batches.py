"""Shared streaming helpers: starting queries, logging batches, and handling skew without adaptive query execution."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from viewmart.schemas import LONG, schema
from viewmart.sources.parquet_table import KeyedTable, ParquetTable
from viewmart.workspace import temporary_steps

MAX_BROADCAST_BYTES = 64 << 20

_BYTES_PER_ENTRY = 48
_REGISTRY_COPIES = 64
_SALT_BUCKETS = 64


def start(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    state: str,
    every: str | None,
    mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` with each micro-batch and its ID, checkpointing under ``state``.

    Intermediate results materialized during a batch are discarded when it ends.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream_df.writeStream.outputMode(mode).option(
        "checkpointLocation", f"{state}/checkpoint"
    )
    return (
        writer.foreachBatch(temporary_steps()(process_batch)).trigger(**trigger).start()
    )


class BatchLog:
    """A changelog partitioned by batch, plus a table with the latest row per ``key``.

    Rewriting a batch overwrites it. Nothing here depends on old batches, so their partitions may expire at any time.
    """

    def __init__(
        self, spark: SparkSession, path: str, row_schema: StructType, key: Sequence[str]
    ):
        self.columns = row_schema
        self._batches = ParquetTable(
            spark, f"{path}/batches", schema(row_schema, batch=LONG)
        )
        self._latest = KeyedTable(spark, f"{path}/latest", row_schema, key)

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_table = ParquetTable(
            self._latest.spark,
            f"{self._batches.folder.path}/batch={batch_id}",
            self.columns,
        )
        batch_table.replace(batch_df)
        self._latest.upsert(batch_table.read())

    def read(self) -> DataFrame:
        """Return all logged rows, with the batch ID in the ``batch`` column."""
        return self._batches.read()

    def latest(self) -> DataFrame:
        """Return the most recently written row for each key."""
        return self._latest.read()


def filter_registered_events(
    events_df: DataFrame,
    registry: DataFrame,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Filter an event stream to registered videos, for stateful queries, where Spark does not split skewed joins.

    The registered IDs are broadcast if their measured size is at most ``max_broadcast_bytes``. Otherwise the join is
    salted to spread hot keys across tasks.
    """
    ids_df = registry.select("media_id")
    size_bytes = (
        ids_df.agg(F.sum(octet_length("media_id") + _BYTES_PER_ENTRY)).first()[0] or 0
    )
    if size_bytes <= max_broadcast_bytes:
        return events_df.join(broadcast(ids_df), "media_id", "left_semi")
    replicated_ids_df = ids_df.withColumn(
        "salt", explode(sequence(lit(0), lit(_REGISTRY_COPIES - 1)))
    )
    salted_df = events_df.withColumn(
        "salt", pmod(F.hash("visitor_key", "received_at"), lit(_REGISTRY_COPIES))
    )
    return salted_df.join(
        replicated_ids_df.hint("merge"), ["media_id", "salt"], "left_semi"
    ).drop("salt")


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Drop duplicate rows from a stream, regardless of how far apart they arrive.

    Spark's streaming deduplication sends all duplicates of a row to one task. To avoid skew, a salted first pass
    spreads them across many tasks, each of which emits a single row to the second pass.
    """
    salted_df = stream_df.withColumn("salt", spark_partition_id() % _SALT_BUCKETS)
    return salted_df.dropDuplicates().drop("salt").dropDuplicates()

"""Replay a stored table as a stream, to backfill or test a streaming job."""

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import datediff, floor, lit, pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery

from viewmart.sources.filesystem import Folder
from viewmart.workspace import new_scratch_path

NUM_DELIVERIES = 3


def assign_by_hash(
    columns: Sequence[str], num_deliveries: int = NUM_DELIVERIES
) -> Column:
    """Assign rows to deliveries by hash, ignoring time order. Rows with equal ``columns`` share a delivery."""
    return pmod(xxhash64(*columns), lit(num_deliveries))


def assign_by_ingest_date(
    rows: DataFrame, num_deliveries: int = NUM_DELIVERIES
) -> Column:
    """Assign rows to deliveries that cover consecutive ``ingest_date`` ranges."""
    min_date, max_date = rows.agg(F.min("ingest_date"), F.max("ingest_date")).first()
    if min_date is None:
        return lit(0)
    num_days = (max_date - min_date + timedelta(days=1)).days
    return floor(datediff("ingest_date", lit(min_date)) * num_deliveries / num_days)


class Replay:
    """A file stream that replays ``rows`` unchanged, in ``delivery_index`` order."""

    def __init__(self, rows: DataFrame, delivery_index: Column):
        spark = rows.sparkSession
        root = Folder(spark, new_scratch_path(spark, "replay"))
        self._waiting = root / "waiting"
        self._inbox = root / "inbox"
        rows.withColumn("delivery", delivery_index).write.partitionBy(
            "delivery"
        ).parquet(self._waiting.path)
        self._inbox.create()
        self.stream = (
            spark.readStream.schema(rows.schema)
            .option("recursiveFileLookup", True)
            .parquet(self._inbox.path)
        )

    def deliver_next(self) -> bool:
        """Move the next delivery into the stream's source directory. Return False if there was none left."""
        pending_partitions = self._waiting.children()
        if pending_partitions:
            next_partition = min(
                pending_partitions, key=lambda name: int(name.partition("=")[2])
            )
            (self._waiting / next_partition).move_to(self._inbox / next_partition)
        return bool(pending_partitions)


def run_replays(start_job: Callable[..., StreamingQuery], *replays: Replay) -> None:
    """Run the job to completion on the replay streams after each delivery, resuming from its checkpoint each time."""
    while sum(replay.deliver_next() for replay in replays):
        start_job(*(replay.stream for replay in replays)).awaitTermination()

"""Parquet tables with overwrite and merge operations that can recover from a job failing mid-write."""

from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from viewmart.operators.keyed import max_row_per_key, replace_by_key, union_by_name
from viewmart.sources.filesystem import Folder
from viewmart.sources.layout import rebalance_for_write

MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]

_PENDING_MARKER = "_PENDING"
_COMMITTED_MARKER = "_SETTLED"
_FULL_TABLE_MARKER = "_WHOLE"
_UPSERTS = "UPSERTS"
_GENERATIONS = 3


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer recognizes as empty."""
    return (
        spark.range(1)
        .select(lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )


class ParquetTable:
    """A single-writer table with an explicit schema, optionally partitioned by a low-cardinality column.

    Set ``is_copy`` if the input is read directly from files, which may already be clustered by partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: str | None = None,
        is_copy: bool = False,
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = schema
        self.partition_by = partition_by
        self.is_copy = is_copy
        self._staging = Folder(spark, f"{self.folder.path}.merge")

    def exists(self) -> bool:
        return self.folder.has_data()

    def read(self) -> DataFrame:
        """Read the table with its declared schema and column order, or return an empty DataFrame if it is missing."""
        if not self.exists():
            return empty_dataframe(self.spark, self.schema)
        return (
            self.spark.read.schema(self.schema)
            .parquet(self.folder.path)
            .select(*self.schema.names)
        )

    def read_as_written(self) -> DataFrame:
        """Read the table with its file schema. Using the declared schema would fill missing columns with nulls."""
        if not self.exists():
            return self.read()
        df = self.spark.read.parquet(self.folder.path)
        if self.partition_by in df.columns:
            declared_type = self.schema[self.partition_by].dataType
            return df.withColumn(
                self.partition_by, col(self.partition_by).try_cast(declared_type)
            )
        return df

    def read_partitions(self, partition_values: Sequence[Any]) -> DataFrame:
        """Read only the given partitions. ``None`` selects the null partition."""
        # Compare as strings: date literals pass through the JVM's legacy calendar, which shifts some early dates.
        partition_col = col(self.partition_by).cast("string")
        predicate = partition_col.isin(
            [str(value) for value in partition_values if value is not None]
        )
        return self.read().filter(
            predicate | partition_col.isNull()
            if None in partition_values
            else predicate
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``, regardless of the session's partition overwrite mode."""
        self._replace(df, stored=self.is_copy)

    def _replace(self, df: DataFrame, stored: bool) -> None:
        self._writer(df, stored).option("partitionOverwriteMode", "static").parquet(
            self.folder.path
        )
        if self._merge_is_pending():
            self._settle_merge()

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df``."""
        self._writer(df, stored=True).option(
            "partitionOverwriteMode", "dynamic"
        ).parquet(self.folder.path)

    def merge(self, incoming_df: DataFrame, merge_fn: MergeFunction) -> list[Any]:
        """Write ``merge_fn(current_df, incoming_df)``, reading and rewriting only the partitions in ``incoming_df``.

        Plain Parquet cannot swap files atomically, so the full result is first written to a staging directory. If
        the job fails while applying it, the next merge reapplies it before doing anything else. As long as
        ``merge_fn`` is idempotent, retrying an interrupted merge neither loses nor duplicates rows.

        Returns the affected partition values.
        """
        self._apply_staged()
        incoming_df = incoming_df.persist()
        try:
            if self.partition_by is None:
                self._merge_into(self.read(), incoming_df, merge_fn)
                return []
            partition_values = [
                row[0]
                for row in incoming_df.select(self.partition_by).distinct().collect()
            ]
            if partition_values:
                self._merge_into(
                    self.read_partitions(partition_values), incoming_df, merge_fn
                )
            return partition_values
        finally:
            incoming_df.unpersist()

    def rewrite(self, transform: Callable[[DataFrame], DataFrame]) -> None:
        """Overwrite the table with ``transform(current_df)``, with the same recovery guarantees as :meth:`merge`.

        No file retains rows from before the rewrite.
        """
        self._apply_staged()
        transform(self.read()).select(*self.schema.names).write.mode(
            "overwrite"
        ).parquet(self._staging.path)
        self._staging.mark(_FULL_TABLE_MARKER)
        self._staging.mark(_PENDING_MARKER)
        self._apply_staged()

    def _merge_into(
        self, current_df: DataFrame, incoming_df: DataFrame, merge_fn: MergeFunction
    ) -> None:
        merged_df = merge_fn(current_df, incoming_df).select(*self.schema.names)
        if self.exists():
            merged_df.write.mode("overwrite").parquet(self._staging.path)
            self._staging.mark(_PENDING_MARKER)
            self._apply_staged()
        else:
            self.replace(merged_df)

    def _merge_is_pending(self) -> bool:
        return self._staging.is_marked(_PENDING_MARKER)

    def _settle_merge(self) -> None:
        (self._staging / _PENDING_MARKER).move_to(self._staging / _COMMITTED_MARKER)

    def _apply_staged(self) -> None:
        if not self._merge_is_pending():
            return
        staged_df = self.spark.read.schema(self.schema).parquet(self._staging.path)
        if self._staging.is_marked(_FULL_TABLE_MARKER):
            self._replace(staged_df, stored=True)
        else:
            self.replace_partitions(staged_df)
            self._settle_merge()

    def _writer(self, df: DataFrame, stored: bool) -> DataFrameWriter:
        df = df.select(*self.schema.names)
        if self.partition_by is None:
            return df.write.mode("overwrite")
        # The writer sorts by the partition column anyway; also sorting by the first column enables row group skipping.
        rebalanced_df = rebalance_for_write(df, self.partition_by, stored=stored)
        sorted_df = rebalanced_df.sortWithinPartitions(self.partition_by, df.columns[0])
        return sorted_df.write.mode("overwrite").partitionBy(self.partition_by)


class KeyedTable(ParquetTable):
    """A merge-on-read table that supports upserts without rewriting the base data.

    Changes are stored in LSM-style levels next to the base table. Levels map to the bits of the upsert counter: level
    ``i`` either holds the changes from ``2 ** i`` upserts or is free, and each upsert compacts the lower levels into
    the first free one. After ``n`` upserts there are about ``log n`` levels, and each row has been written at most
    that many times. The counter is stored in the base table's directory and updated last, so upserts are atomic and
    overwriting the table invalidates all changes.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, key: Sequence[str]
    ):
        super().__init__(spark, path, schema)
        self.key = key

    def read(self) -> DataFrame:
        return self._with_changes(super().read())

    def read_as_written(self) -> DataFrame:
        return (
            self.read() if self.folder.counter(_UPSERTS) else super().read_as_written()
        )

    def upsert(self, df: DataFrame) -> None:
        """Insert or replace rows by key. Keys must be unique within ``df``."""
        self._apply_staged()
        upsert_count = self.folder.counter(_UPSERTS) + 1
        target_level = (upsert_count & -upsert_count).bit_length() - 1
        lower_level_dfs = (self._level(level).read() for level in range(target_level))
        self._level(target_level).replace(
            self._newest([df.select(*self.schema.names), *lower_level_dfs])
        )
        self.folder.set_counter(_UPSERTS, upsert_count)

    def rewrite(self, transform: Callable[[DataFrame], DataFrame]) -> None:
        super().rewrite(transform)
        for level in Folder(self.spark, f"{self.folder.path}.changes").children():
            self._level(int(level)).replace(empty_dataframe(self.spark, self.schema))

    def _level(self, level: int) -> ParquetTable:
        return ParquetTable(
            self.spark, f"{self.folder.path}.changes/{level}", self.schema
        )

    def _newest(self, dfs_newest_first: Sequence[DataFrame]) -> DataFrame:
        if len(dfs_newest_first) == 1:
            return dfs_newest_first[0]
        ranked_dfs = (
            df.withColumn("_recency", lit(-i)) for i, df in enumerate(dfs_newest_first)
        )
        return max_row_per_key(union_by_name(ranked_dfs), self.key, ["_recency"]).drop(
            "_recency"
        )

    def _with_changes(self, base_df: DataFrame) -> DataFrame:
        upsert_count = self.folder.counter(_UPSERTS)
        level_dfs = [
            self._level(i).read()
            for i in range(upsert_count.bit_length())
            if upsert_count >> i & 1
        ]
        return (
            replace_by_key(base_df, self._newest(level_dfs), self.key)
            if level_dfs
            else base_df
        )


class StateTable:
    """A job's internal state table, replaced atomically in one write by data that may derive from the table itself.

    Writes are double-buffered: each goes to the inactive directory and is committed with a marker file. The marker
    records the generation modulo three, which is enough to identify the newer of two committed directories.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.schema = schema
        self._slots = [
            ParquetTable(spark, f"{path}/{name}", schema) for name in ("a", "b")
        ]

    def read(self) -> DataFrame:
        """Read the current state. The result remains valid until the second subsequent :meth:`replace`."""
        slot, _ = self._current()
        return slot.read() if slot else empty_dataframe(self.spark, self.schema)

    def replace(self, df: DataFrame) -> None:
        active_slot, generation = self._current()
        inactive_slot = next(slot for slot in self._slots if slot is not active_slot)
        inactive_slot.replace(df)
        inactive_slot.folder.mark(f"_GENERATION_{(generation + 1) % _GENERATIONS}")

    def merge(self, incoming_df: DataFrame, merge_fn: MergeFunction) -> None:
        """Replace the state with ``merge_fn(current_df, incoming_df)``."""
        self.replace(merge_fn(self.read(), incoming_df))

    def _current(self) -> tuple[ParquetTable | None, int]:
        committed_slots = {
            generation: slot
            for slot in self._slots
            for generation in range(_GENERATIONS)
            if slot.folder.is_marked(f"_GENERATION_{generation}")
        }
        for generation, slot in committed_slots.items():
            if (generation + 1) % _GENERATIONS not in committed_slots:
                return slot, generation
        return None, 0

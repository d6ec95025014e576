"""Parquet storage for the star schema: a working copy and the published releases that consumers read."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from viewmart.operators.star import TABLE_NAMES, Star
from viewmart.schemas import (
    DIM_MEDIA,
    DIM_VISITOR,
    FACT,
    MEDIA_KEY,
    QUARANTINE,
    VISITOR_KEY,
)
from viewmart.session import run_concurrently
from viewmart.sources.filesystem import Folder
from viewmart.sources.parquet_table import KeyedTable, ParquetTable, empty_dataframe

RETAINED_RELEASES = 3

_RELEASE_PREFIX = "release-"
_PUBLISHED_MARKER = "_PUBLISHED"


class StarStore:
    """The three star schema tables under ``root``. The fact table is partitioned by date.

    ``quarantine`` holds any events excluded from these tables. ``is_copy`` indicates that the store is populated
    from the files of another star schema.
    """

    def __init__(self, spark: SparkSession, root: str, is_copy: bool = False):
        self.spark = spark
        self.root = str(root)
        media_path, visitor_path, fact_path = (f"{root}/{name}" for name in TABLE_NAMES)
        self.dim_media = KeyedTable(spark, media_path, DIM_MEDIA, MEDIA_KEY)
        self.dim_visitor = KeyedTable(spark, visitor_path, DIM_VISITOR, VISITOR_KEY)
        self.fact = ParquetTable(
            spark, fact_path, FACT, partition_by="date", is_copy=is_copy
        )
        self.tables = (self.dim_media, self.dim_visitor, self.fact)
        self.quarantine = ParquetTable(spark, f"{root}/quarantine", QUARANTINE)

    def read(self) -> Star:
        return Star(*(table.read() for table in self.tables))

    def read_as_written(self) -> Star:
        return Star(*(table.read_as_written() for table in self.tables))

    def replace(self, star: Star) -> None:
        """Overwrite each table in full."""
        run_concurrently(
            self.spark,
            *(
                partial(table.replace, df)
                for table, df in zip(self.tables, star, strict=True)
            ),
        )

    def row_counts(self) -> dict[str, int]:
        """Return row counts by table name, computed from the stored files."""
        counts = run_concurrently(
            self.spark, *(partial(DataFrame.count, df) for df in self.read())
        )
        return dict(zip(TABLE_NAMES, counts, strict=True))


class ReleaseStore:
    """Published releases of the star schema under ``root``. Consumers read the latest one.

    Three tables cannot be overwritten atomically, so each release gets its own directory and becomes visible only
    through a commit marker that is written last. Readers see either the old release or the new one, never a mix, and
    a failed copy has no effect. Superseded releases are left to the store's retention policy.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.folder = Folder(spark, root)

    def current(self) -> StarStore | None:
        """Return the latest published release, or None if there is none."""
        for name in reversed(self._names()):
            release = self.folder / name
            if release.is_marked(_PUBLISHED_MARKER):
                return StarStore(self.spark, release.path)
        return None

    def read(self) -> Star:
        """Read the current release, or empty tables if there is none. Later releases do not affect the result."""
        if release := self.current():
            return release.read()
        return Star(
            *(
                empty_dataframe(self.spark, table_schema)
                for table_schema in (DIM_MEDIA, DIM_VISITOR, FACT)
            )
        )

    def publish(self, star: Star, quarantine_df: DataFrame | None = None) -> StarStore:
        """Publish ``star`` and any quarantined events as the current release."""
        version = (
            max(
                (int(name.removeprefix(_RELEASE_PREFIX)) for name in self._names()),
                default=0,
            )
            + 1
        )
        release = self.folder / f"{_RELEASE_PREFIX}{version:08d}"
        store = StarStore(self.spark, release.path, is_copy=True)
        store.replace(star)
        if quarantine_df is not None:
            store.quarantine.replace(quarantine_df)
        release.mark(_PUBLISHED_MARKER)
        return store

    def expired(self, num_retained: int = RETAINED_RELEASES) -> list[str]:
        """List deletable directories: those older than the last ``num_retained`` releases, including failed copies."""
        published = [
            name
            for name in self._names()
            if (self.folder / name).is_marked(_PUBLISHED_MARKER)
        ]
        oldest_retained = min(published[-num_retained:], default="")
        return [
            (self.folder / name).path
            for name in self._names()
            if name < oldest_retained
        ]

    def _names(self) -> list[str]:
        return [
            name for name in self.folder.children() if name.startswith(_RELEASE_PREFIX)
        ]

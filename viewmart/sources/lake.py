"""Job output locations: the working data lake and the publish target."""

import json
import logging
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from viewmart.schemas import (
    CURSORS,
    DATE,
    EVENT_PAGES,
    VISITOR_OBSERVATIONS,
    TEXT,
    TIMESTAMP,
    VISITOR_KEY,
    schema,
)
from viewmart.session import LAKE_SETTINGS, configure
from viewmart.sources.filesystem import Folder
from viewmart.sources.parquet_table import KeyedTable, ParquetTable, StateTable
from viewmart.sources.raw_zone import RawZone
from viewmart.sources.star_store import ReleaseStore, StarStore
from viewmart.workspace import new_scratch_path

log = logging.getLogger(__name__)

PROGRESS = schema(ingest_date=DATE, last_run_at=TIMESTAMP)


def save_metrics(
    spark: SparkSession, output_dir: str | None, name: str, metrics: Any
) -> None:
    """Write metrics to ``<name>.json`` in ``output_dir`` (a scratch directory if unset) and log them."""
    payload = json.dumps(metrics)
    file = Folder(spark, output_dir or new_scratch_path(spark, "reports")).write_file(
        f"{name}.json", payload.encode()
    )
    log.info("%s: %s", file.path, payload)


class Lake:
    """Data persisted between runs: the raw zone, working star schema, cursors, progress and latest reports.

    ``sightings`` is the visitor dimension with an observation timestamp per row. ``built_for`` lists the videos in
    the last rebuild. ``open_fetches`` holds the pages received for each incomplete fetch, plus a placeholder row
    without a request for the next expected page.
    """

    def __init__(
        self, spark: SparkSession, root: str, media_buckets: int | None = None
    ):
        self.spark = configure(spark, LAKE_SETTINGS)
        self.root = str(root)
        self.reports = f"{root}/reports"
        self.raw = RawZone(spark, f"{root}/raw", media_buckets)
        self.star = StarStore(spark, f"{root}/star")
        self.sightings = KeyedTable(
            spark, f"{root}/sightings", VISITOR_OBSERVATIONS, VISITOR_KEY
        )
        self.built_for = StateTable(spark, f"{root}/built_for", schema(media_id=TEXT))
        self.open_fetches = StateTable(spark, f"{root}/open_fetches", EVENT_PAGES)
        self.cursors = StateTable(spark, f"{root}/cursors", CURSORS)
        self.progress = StateTable(spark, f"{root}/progress", PROGRESS)

    def keep_report(self, name: str, report: DataFrame) -> DataFrame:
        """Overwrite the named report and return a DataFrame that reads the saved copy."""
        table = ParquetTable(self.spark, self._report_path(name), report.schema)
        table.replace(report)
        return table.read()

    def report(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self._report_path(name))

    def _report_path(self, name: str) -> str:
        return f"{self.reports}/{name}"


class Target:
    """The shared store read by downstream consumers. Only data that passes the quality checks is published here."""

    def __init__(
        self, spark: SparkSession, root: str, media_buckets: int | None = None
    ):
        self.raw = RawZone(spark, f"{root}/raw", media_buckets)
        self.star = ReleaseStore(spark, f"{root}/star")

"""Jobs that validate and publish data: the quality gate, the quarantine and the dashboard export."""

import logging
from collections.abc import Sequence
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from viewmart.operators import dashboard, validation
from viewmart.operators.keyed import union_by_name
from viewmart.operators.quality import Verdict, check_star
from viewmart.operators.star import TABLE_NAMES, Star
from viewmart.session import run_concurrently
from viewmart.sources.lake import Lake, Target, save_metrics
from viewmart.sources.parquet_table import ParquetTable
from viewmart.sources.star_store import ReleaseStore
from viewmart.workspace import materialize

log = logging.getLogger(__name__)


class PublishResult(NamedTuple):
    """The quality gate result and per-table counts of candidate rows, failed checks and current target rows."""

    verdict: Verdict
    summary: DataFrame


def evaluate_report(report: DataFrame) -> Verdict:
    """Evaluate a quality report and log its check counts and failures."""
    verdict = Verdict.of(report)
    log.log(logging.INFO if verdict.passed else logging.WARNING, "quality: %s", verdict)
    return verdict


def publish_if_valid(
    candidate: Star,
    releases: ReleaseStore,
    today: date,
    table_names: Sequence[str] = TABLE_NAMES,
) -> PublishResult:
    """Publish a star schema if it passes every standard check; otherwise leave the current release unchanged.

    The candidate is staged first, so the files that were checked are the ones that get copied.
    """
    staged = Star(
        *run_concurrently(
            releases.spark, *(partial(materialize, table) for table in candidate)
        )
    )
    report = materialize(check_star(staged, today, table_names))
    verdict = evaluate_report(report)
    if verdict.passed:
        log.info("published %s", releases.publish(staged).root)

    target_counts = [
        df.agg(lit(name).alias("table_name"), count("*").alias("target_rows"))
        for name, df in zip(table_names, releases.read(), strict=True)
    ]
    summary = (
        union_by_name([report, *target_counts])
        .groupBy("table_name")
        .agg(
            F.max(when(col("check_name") == "min_rows", col("observed"))).alias(
                "candidate_rows"
            ),
            count_if(~col("passed")).cast("int").alias("checks_failed"),
            lit(verdict.passed).alias("published"),
            F.max("target_rows").alias("target_rows"),
        )
    )
    return PublishResult(verdict, summary)


def check_lake(lake: Lake, today: date) -> Verdict:
    """Run the standard checks on the working star schema and save the ``quality`` report."""
    return evaluate_report(
        lake.keep_report("quality", check_star(lake.star.read_as_written(), today))
    )


def publish_lake(lake: Lake, target: Target, today: date) -> Verdict:
    """Validate the working star schema and, only if it passes, copy it and any new raw loads to the target.

    The quarantine table is published with it. The ``publication`` report lists target directories that are obsolete.
    """
    verdict = check_lake(lake, today)
    if verdict.passed:
        copied_loads = lake.raw.copy_to(target.raw)
        quarantined = (
            lake.star.quarantine.read() if lake.star.quarantine.exists() else None
        )
        release = target.star.publish(lake.star.read(), quarantined)
        obsolete_paths = target.star.expired() + target.raw.clear_superseded()
        metrics = {
            "release": release.root,
            "raw_loads_copied": copied_loads,
            "may_be_deleted": obsolete_paths,
        }
        save_metrics(lake.spark, lake.reports, "publication", metrics)
    return verdict


def quarantine(events: DataFrame, registry: DataFrame, root: str) -> DataFrame:
    """Write valid events to ``<root>/clean`` and full invalid events with their reasons to ``<root>/quarantine``.

    Returns the quarantine table read back from storage.
    """
    spark = events.sparkSession
    valid_events, invalid_events = validation.split_valid_invalid(events, registry)
    clean_table = ParquetTable(spark, f"{root}/clean", valid_events.schema)
    quarantine_table = ParquetTable(spark, f"{root}/quarantine", invalid_events.schema)
    run_concurrently(
        spark,
        partial(clean_table.replace, valid_events),
        partial(quarantine_table.replace, invalid_events),
    )
    return quarantine_table.read()


def export_dashboard(star: Star, root: str) -> DataFrame:
    """Overwrite the dashboard datasets under ``<root>/figures`` and return them read back from storage."""
    export = ParquetTable(
        star.fact.sparkSession,
        f"{root}/figures",
        dashboard.EXPORT_SCHEMA,
        partition_by="dataset",
    )
    export.replace(dashboard.build_export(star))
    return export.read()

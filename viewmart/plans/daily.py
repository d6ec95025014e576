"""The daily pipeline and a resumable multi-day catch-up load."""

import logging
import time
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, date, datetime, timedelta
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, isnull, lit

from viewmart.functions.dates import utc_day
from viewmart.operators.keyed import replace_by_key, union_by_name
from viewmart.operators.quality import Verdict
from viewmart.plans.ingest import (
    ingest_events,
    ingest_metadata,
    land_events,
    save_cursors,
)
from viewmart.plans.publish import publish_lake
from viewmart.plans.rebuild import rebuild_star, upsert_fact
from viewmart.plans.resume import fetch_events
from viewmart.session import run_concurrently
from viewmart.sources.lake import Lake, Target
from viewmart.sources.service import (
    DETAILS_PATH,
    STATS_PATH,
    Responses,
    Service,
    fetch_lookups,
)

log = logging.getLogger(__name__)


class RunResult(NamedTuple):
    """The quality gate result and one summary row per registered video."""

    verdict: Verdict
    summary: DataFrame


@contextmanager
def _timed_stage(name: str) -> Iterator[None]:
    start_time = time.monotonic()
    try:
        yield
    except Exception:
        log.error("stage '%s' failed; the run stops here", name)
        raise
    log.info("stage '%s' finished in %.1f s", name, time.monotonic() - start_time)


def _rebuild_and_publish(
    lake: Lake, target: Target, registry: DataFrame, today: date, quarantine: bool
) -> Verdict:
    with _timed_stage("rebuild star"):
        rebuild_star(lake, registry, quarantine)
    with _timed_stage("check and publish"):
        return publish_lake(lake, target, today)


def run_live(
    lake: Lake,
    target: Target,
    registry: DataFrame,
    service: Service,
    today: date,
    lookback: timedelta = timedelta(),
    quarantine: bool = False,
) -> Verdict:
    """Run the :func:`run` pipeline against the live service. Raises without publishing if a fetch is incomplete."""
    run_at = datetime.now(UTC)
    with _timed_stage("ingest metadata"):
        lookups = (
            fetch_lookups(service, registry, path, run_at)
            for path in (STATS_PATH, DETAILS_PATH)
        )
        ingest_metadata(lake, registry, *lookups)
    with _timed_stage("ingest events"):
        fetch_events(lake, service, registry, run_at, lookback)
    return _rebuild_and_publish(lake, target, registry, today, quarantine)


def run(
    lake: Lake,
    target: Target,
    registry: DataFrame,
    responses: Responses,
    today: date,
    quarantine: bool = False,
) -> RunResult:
    """Ingest metadata and events, rebuild the star schema, and publish it if the quality checks pass.

    An exception in any stage aborts the run. A failed check is returned, not raised, and leaves the target unchanged.
    With ``quarantine``, invalid events are stored separately so that a few cannot block publishing indefinitely.
    """
    with _timed_stage("ingest metadata"):
        snapshots = ingest_metadata(lake, registry, responses.stats, responses.details)
    with _timed_stage("ingest events"):
        events = ingest_events(lake, registry, responses.pages)
    verdict = _rebuild_and_publish(lake, target, registry, today, quarantine)

    star = lake.star.read()
    count_columns = ["snapshots_landed", "events_landed", "fact_rows", "null_key_rows"]
    summary_parts = [
        registry.select("media_id"),
        snapshots.per_media.withColumnRenamed("landed", "snapshots_landed"),
        events.per_media.withColumnRenamed("landed", "events_landed"),
        star.fact.groupBy("media_id").agg(
            count("*").alias("fact_rows"),
            count_if(isnull("visitor_id") | isnull("date")).alias("null_key_rows"),
        ),
        star.dim_media.select("media_id", lit(True).alias("in_dim_media")),
    ]
    summary = (
        union_by_name(summary_parts)
        .groupBy("media_id")
        .agg(
            *(coalesce(F.sum(name), lit(0)).alias(name) for name in count_columns),
            (count("in_dim_media") > 0).alias("in_dim_media"),
            lit(verdict.passed).alias("published"),
        )
    )
    return RunResult(verdict, summary)


def _latest_runs(requests: DataFrame) -> DataFrame:
    return requests.groupBy(utc_day("run_at").alias("ingest_date")).agg(
        F.max("run_at").alias("last_run_at")
    )


def filter_requests_by_day(requests: DataFrame, day: date) -> DataFrame:
    """Return requests from runs that started on the given UTC day, using a range filter to allow scan pruning."""
    start = datetime(day.year, day.month, day.day, tzinfo=UTC)
    return requests.filter(
        (col("run_at") >= start) & (col("run_at") < start + timedelta(days=1))
    )


def get_pending_days(lake: Lake, requests: DataFrame) -> list[date]:
    """Return the days that are not fully loaded or have had another run since loading, oldest first."""
    pending = _latest_runs(requests).join(
        lake.progress.read(), ["ingest_date", "last_run_at"], "left_anti"
    )
    return sorted(row.ingest_date for row in pending.select("ingest_date").collect())


def load_day(lake: Lake, registry: DataFrame, requests: DataFrame, day: date) -> None:
    """Ingest one day's fetches, update the fact table and cursors, and only then mark the day as complete.

    Every step is idempotent, so a load interrupted at any point can be rerun.
    """
    day_requests = filter_requests_by_day(requests, day)
    if land_events(lake, registry, day_requests).days:
        raw_events = lake.raw.events([day])
        run_concurrently(
            lake.spark,
            partial(upsert_fact, lake.star.fact, raw_events),
            partial(save_cursors, lake, raw_events, now="run_at"),
        )
    lake.progress.merge(
        _latest_runs(day_requests), partial(replace_by_key, key=["ingest_date"])
    )


def load_pending_days(
    lake: Lake, registry: DataFrame, requests: DataFrame
) -> list[date]:
    """Load every pending day in order, using only the progress persisted in the lake. Returns the days loaded."""
    days = get_pending_days(lake, requests)
    for day in days:
        with _timed_stage(f"load {day}"):
            load_day(lake, registry, requests, day)
    return days

"""Jobs that build the star schema from the raw zone by full rebuild or incremental merge."""

import logging
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from viewmart.functions.barrier import pushdown_barrier
from viewmart.operators import cursors
from viewmart.operators.fetches import with_event_fields
from viewmart.operators.keyed import look_up
from viewmart.operators.star import (
    build_dim_media,
    build_dim_visitor,
    build_fact,
    build_daily_views,
    deduplicate_observations,
    get_latest_observations,
    merge_facts,
    tracked,
)
from viewmart.operators.validation import rejection_reasons
from viewmart.plans.ingest import save_cursors
from viewmart.schemas import CURSORS, QUARANTINE, VISITOR_KEY
from viewmart.session import run_concurrently
from viewmart.sources.lake import Lake, save_metrics
from viewmart.sources.parquet_table import KeyedTable, ParquetTable, empty_dataframe
from viewmart.workspace import (
    delete_materialized,
    materialize,
    materialize_with_metrics,
    temporary_steps,
)

log = logging.getLogger(__name__)


def rebuild_star(
    lake: Lake, registry: DataFrame, quarantine: bool = False
) -> dict[str, int]:
    """Rebuild the working star schema from all raw history. Reports and returns the row count per table.

    With ``quarantine``, invalid events are excluded and stored in full, with their reasons, in the quarantine table.
    """
    star, events = lake.star, lake.raw.events()

    def write_visitors(views: DataFrame) -> None:
        lake.sightings.replace(deduplicate_observations(views))
        star.dim_visitor.replace(lake.sightings.read())

    def write_fact_and_visitors() -> None:
        # Both tables need the events, and JSON parsing is the largest cost, so they share one aggregation.
        accepted = events.filter(rejection_reasons() == "") if quarantine else events
        views = materialize(tracked(build_daily_views(accepted), registry))
        run_concurrently(
            lake.spark,
            partial(star.fact.replace, views),
            partial(write_visitors, views),
        )

    def write_media_and_auxiliary_tables() -> None:
        star.dim_media.replace(tracked(build_dim_media(lake.raw.snapshots()), registry))
        if quarantine:
            validated = with_event_fields(lake.raw.records()).withColumn(
                "reasons", pushdown_barrier(rejection_reasons())
            )
            star.quarantine.replace(
                tracked(validated.filter("reasons <> ''"), registry)
            )
        elif star.quarantine.exists():
            star.quarantine.replace(empty_dataframe(lake.spark, QUARANTINE))
        lake.built_for.replace(registry)

    with temporary_steps():
        run_concurrently(
            lake.spark, write_fact_and_visitors, write_media_and_auxiliary_tables
        )
    counts = star.row_counts()
    save_metrics(lake.spark, lake.reports, "star", counts)
    return counts


def apply_registry_change(lake: Lake, registry: DataFrame) -> DataFrame:
    """Update the last rebuilt star schema to match a new ``registry``. Returns the affected ``visitor_id`` values.

    Only rows for added or removed videos and their visitors are replaced. The new registry is saved last, so an
    interrupted update can be rerun, and rerunning a completed one is a no-op.
    """
    old_ids = lake.built_for.read()
    new_ids = registry.select("media_id")
    changed_ids, metrics = materialize_with_metrics(
        old_ids.subtract(new_ids).union(new_ids.subtract(old_ids)), videos=count("*")
    )
    events = lake.raw.events()
    if lake.star.quarantine.exists() and not lake.star.quarantine.read().isEmpty():
        events = events.filter(rejection_reasons() == "")
    facts = materialize(tracked(build_fact(events), changed_ids))
    affected_visitors = materialize(facts.select(*VISITOR_KEY).distinct())
    if not metrics["videos"]:
        return affected_visitors

    def replace_rows(table: ParquetTable, keys: DataFrame, df: DataFrame) -> None:
        new_rows = df.select(*table.schema.names)
        table.rewrite(
            lambda existing: look_up(
                existing, keys, keys.columns, "left_anti"
            ).unionByName(new_rows)
        )

    with temporary_steps():
        latest = get_latest_observations(tracked(events, registry))
        observations = materialize(
            look_up(latest, affected_visitors, VISITOR_KEY, "left_semi")
        )
        added_media = build_dim_media(
            tracked(lake.raw.snapshots(), tracked(changed_ids, registry))
        )
        run_concurrently(
            lake.spark,
            partial(replace_rows, lake.star.dim_media, changed_ids, added_media),
            partial(
                replace_rows, lake.star.fact, changed_ids, tracked(facts, registry)
            ),
            partial(
                replace_rows, lake.star.dim_visitor, affected_visitors, observations
            ),
            partial(replace_rows, lake.sightings, affected_visitors, observations),
        )
    delete_materialized(facts)
    lake.built_for.replace(new_ids)
    log.info("registry: %d videos added or dropped", metrics["videos"])
    return affected_visitors


def rebuild_fact(lake: Lake, registry: DataFrame) -> None:
    """Rebuild only the fact table from all raw history, replacing every existing date partition."""
    lake.star.fact.replace(tracked(build_fact(lake.raw.events()), registry))


def upsert_fact(fact: ParquetTable, events: DataFrame) -> list:
    """Upsert events into the fact table, keeping the maximum watched percent per key. Returns the rewritten dates."""
    return fact.merge(build_fact(events), merge_facts)


def upsert_visitors(dim_visitor: KeyedTable, events: DataFrame) -> None:
    """Upsert visitors into the dimension. Matching rows are overwritten, so ``events`` must be newer than the table."""
    dim_visitor.upsert(build_dim_visitor(events))


def load_events(
    lake: Lake, registry: DataFrame, source: DataFrame, now: datetime
) -> None:
    """Append the ``source`` rows since each video's cursor to the raw zone, then save the cursors."""
    new_events = cursors.new_events(source, registry, lake.cursors.read()).drop(
        "full_load"
    )
    ingest_date = now.astimezone(UTC).date()
    lake.raw.append_events(new_events.withColumn("ingest_date", lit(ingest_date)))
    save_cursors(lake, lake.raw.events([ingest_date]), now)


def reset_cursors(lake: Lake) -> None:
    """Clear all cursors so that the next load is a full load."""
    lake.cursors.replace(empty_dataframe(lake.spark, CURSORS))


def backfill(lake: Lake, registry: DataFrame, source: DataFrame, now: datetime) -> None:
    """Reload all of ``source``, appending to the existing raw data, and rebuild the fact table."""
    reset_cursors(lake)
    load_events(lake, registry, source, now)
    rebuild_fact(lake, registry)

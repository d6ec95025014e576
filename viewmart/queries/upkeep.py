"""Lake maintenance: publishing with quarantine, fetch recovery, visitor erasure, compaction and registry changes."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from viewmart.operators import fetches
from viewmart.operators.keyed import aggregate_by_key, union_by_name
from viewmart.operators.star import tracked
from viewmart.plans import daily, ingest, rebuild, resume, upkeep
from viewmart.queries.shared_sql import EVENTS, LOOKUPS, PAGES, SNAPSHOTS
from viewmart.schemas import FETCH_KEY, PAGE_KEY, VISITOR_KEY
from viewmart.session import run_concurrently
from viewmart.sources.lake import Lake, Target
from viewmart.sources.service import Responses
from viewmart.sources.tables import Tables
from viewmart.workspace import materialize, new_scratch_path


def clean_daily_run(
    spark: SparkSession, data_dir: str, today: date = date(2025, 5, 3)
) -> DataFrame:
    """Run the daily pipeline with invalid events quarantined and summarize the publish target per tracked video."""
    tables = Tables(spark, data_dir)
    lake = Lake(spark, new_scratch_path(spark, "lake"))
    target = Target(spark, new_scratch_path(spark, "target"))
    ingest.import_history(lake, tables["raw_events"], tables["media_snapshots"])
    responses = Responses(
        tables["event_pages"], tables["stats_responses"], tables["details_responses"]
    )
    daily.run(lake, target, tables.registry, responses, today, quarantine=True)

    release = target.star.current()
    quarantine_dfs = {"quarantined": release.quarantine.read()} if release else {}
    dfs_by_kind = quarantine_dfs | {
        "raw_records": target.raw.events(),
        "snapshots": target.raw.snapshots(),
    }
    dfs = [
        df.select("media_id", lit(kind).alias("kind"))
        for kind, df in dfs_by_kind.items()
    ]
    dfs += [
        target.star.read().fact.withColumn("kind", lit("fact_rows")),
        tables.registry,
    ]
    counts = {
        kind: f"count_if(kind = '{kind}')"
        for kind in ("raw_records", "quarantined", "snapshots", "fact_rows")
    }
    summary = aggregate_by_key(
        union_by_name(dfs), ["media_id"], **counts, mean_watched="avg(watched_percent)"
    )
    return tracked(summary, tables.registry).withColumn(
        "published", lit(release is not None)
    )


CLEAN_DAILY_RUN_SQL = f"""
WITH {EVENTS}, {PAGES}, {LOOKUPS},
records AS (
    SELECT *, visitor_key IS NULL OR date IS NULL OR coalesce(percent_viewed NOT BETWEEN 0 AND 1, false) AS bad
    FROM (SELECT media_id, visitor_key, date, percent_viewed FROM tracked
          UNION ALL SELECT media_id, visitor_key, date, percent_viewed FROM landed)),
clean_fact AS (
    SELECT media_id, date, max(percent_viewed) AS deepest FROM records WHERE NOT bad
    GROUP BY media_id, visitor_key, date),
days AS (
    SELECT media_id, ingest_date FROM media_snapshots SEMI JOIN media_registry USING (media_id)
    UNION SELECT media_id, ingest_date FROM fetched_snapshots),
gate AS (
    SELECT count(DISTINCT media_id) >= 2 AND EXISTS (FROM clean_fact WHERE date >= DATE '2025-04-03') AS published
    FROM days)
SELECT media_id,
       published::INT * (SELECT count(*) FROM records WHERE media_id = r.media_id) AS raw_records,
       published::INT * (SELECT count(*) FROM records WHERE media_id = r.media_id AND bad) AS quarantined,
       published::INT * (SELECT count(*) FROM days WHERE media_id = r.media_id) AS snapshots,
       published::INT * (SELECT count(*) FROM clean_fact WHERE media_id = r.media_id) AS fact_rows,
       if(published, (SELECT avg(deepest) FROM clean_fact WHERE media_id = r.media_id), NULL) AS mean_watched, published
FROM media_registry r, gate"""


def resume_broken_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay logged fetches up to their first failure, then resume from the lake's persisted state with retries.

    Return every page up to each fetch's last, with its ``state``: 'landed' (written to the raw zone), 'held' (staged
    for an incomplete fetch), 'end' (the empty final page) or 'due' (the next page to request).
    """
    tables = Tables(spark, data_dir)
    root = new_scratch_path(spark, "lake")
    requests = tables["event_pages"]
    registry = tables.registry

    start_pages = materialize(
        tracked(aggregate_by_key(requests, FETCH_KEY, page_no="1"), registry)
    )
    first_pass = resume.ingest_fetch_pass(
        Lake(spark, root),
        registry,
        start_pages,
        resume.replay_logged_requests(requests, start_pages, retry=False),
    )
    lake = Lake(spark, root)
    resume_pages = resume.get_resume_pages(lake)
    second_pass = resume.ingest_fetch_pass(
        lake,
        registry,
        resume_pages,
        resume.replay_logged_requests(requests, resume_pages),
    )

    page_dfs = [
        first_pass.withColumn("pass_no", lit(1)).drop("records"),
        second_pass.withColumn("pass_no", lit(2)).drop("records"),
        lake.raw.events().selectExpr(*PAGE_KEY, "'landed' AS state", "1 AS records"),
        fetches.with_record_counts(resume.get_staged_pages(lake)).selectExpr(
            *PAGE_KEY, "'held' AS state", "records"
        ),
        lake.keep_report(
            "unfinished_fetches", resume.get_resume_pages(lake)
        ).selectExpr(*PAGE_KEY, "'due' AS state"),
    ]
    return aggregate_by_key(
        union_by_name(page_dfs),
        PAGE_KEY,
        state="coalesce(max(state), 'end')",
        request_id="max(request_id)",
        pass_no="max(pass_no)",
        records="coalesce(sum(records), 0)",
    )


RESUME_BROKEN_FETCHES_SQL = f"""
WITH {PAGES},
first_attempts AS (SELECT media_id, run_at, page_no, min(attempt) AS first_attempt FROM requests GROUP BY ALL)
SELECT media_id, run_at, page_no,
       if(page_no < stop_page, if(complete, 'landed', 'held'), if(complete, 'end', 'due')) AS state, request_id,
       CASE WHEN request_id IS NOT NULL THEN
            max(if(attempt = first_attempt, 1, 2)) OVER (PARTITION BY media_id, run_at ORDER BY page_no) END AS pass_no,
       coalesce(size, 0)::BIGINT AS records
FROM walked_pages JOIN stops USING (media_id, run_at) SEMI JOIN media_registry USING (media_id)
LEFT JOIN answers USING (media_id, run_at, page_no) LEFT JOIN first_attempts USING (media_id, run_at, page_no)
WHERE page_no <= stop_page"""


def visitor_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply visitor erasure requests to scratch copies of the raw events and star schema and return an audit report."""
    tables = Tables(spark, data_dir)
    lake = Lake(spark, new_scratch_path(spark, "lake"))
    table_names = ("raw_events", "stored_visitors", "stored_engagement")
    writers = (
        lake.raw.append_events,
        lake.star.dim_visitor.replace,
        lake.star.fact.replace,
    )
    run_concurrently(
        spark,
        *(
            partial(write, tables[name])
            for write, name in zip(writers, table_names, strict=True)
        ),
    )
    return upkeep.erase_visitors(lake, tables["erasure_requests"], table_names)


VISITOR_ERASURE_SQL = """
WITH keys(table_name, visitor) AS (
    SELECT 'raw_events', visitor_key FROM raw_events
    UNION ALL SELECT 'stored_visitors', visitor_id FROM stored_visitors
    UNION ALL SELECT 'stored_engagement', visitor_id FROM stored_engagement),
names(table_name) AS (VALUES ('raw_events'), ('stored_visitors'), ('stored_engagement'))
SELECT table_name, request_id,
       (SELECT count(*) FROM keys WHERE table_name = n.table_name AND visitor = visitor_key) AS rows_before,
       0::BIGINT AS rows_after
FROM names n, erasure_requests
UNION ALL
SELECT n.table_name, NULL, count(k.table_name), count(k.table_name)
FROM names n LEFT JOIN (FROM keys ANTI JOIN erasure_requests ON visitor = visitor_key) k ON k.table_name = n.table_name
GROUP BY n.table_name"""


def raw_zone_retention(
    spark: SparkSession, data_dir: str, before: date = date(2025, 3, 31)
) -> DataFrame:
    """Write history as daily loads, compact those older than ``before`` into weekly loads and summarize per video."""
    tables = Tables(spark, data_dir)
    lake = Lake(spark, new_scratch_path(spark, "lake"))
    run_concurrently(
        spark,
        partial(lake.raw.append_events, tables["raw_events"], load_per_day=True),
        partial(
            lake.raw.append_snapshots, tables["media_snapshots"], load_per_day=True
        ),
    )
    upkeep.compact_history(lake, before)
    rebuild.rebuild_star(lake, tables.registry)
    star = lake.star.read()
    fact = star.fact.selectExpr("media_id", "watched_percent", "true AS in_fact")
    return aggregate_by_key(
        union_by_name(
            [
                lake.raw.inventory(),
                fact,
                star.dim_media.select("media_id", "play_count"),
            ]
        ),
        ["media_id"],
        events="count_if(is_event)",
        event_loads="bigint(size(collect_set(if(is_event, load, NULL))))",
        event_days="bigint(size(collect_set(if(is_event, ingest_date, NULL))))",
        snapshots="count_if(NOT is_event)",
        snapshot_loads="bigint(size(collect_set(if(NOT is_event, load, NULL))))",
        fact_rows="count(in_fact)",
        mean_watched="avg(watched_percent)",
        play_count="max(play_count)",
    )


_LOAD = "if(ingest_date < DATE '2025-03-31', date_trunc('week', ingest_date)::DATE, ingest_date)"

RAW_ZONE_RETENTION_SQL = f"""
WITH {EVENTS}, {SNAPSHOTS}
SELECT media_id,
       (SELECT count(*) FROM raw_events WHERE media_id = m.media_id) AS events,
       (SELECT count(DISTINCT {_LOAD}) FROM raw_events WHERE media_id = m.media_id) AS event_loads,
       (SELECT count(DISTINCT ingest_date) FROM raw_events WHERE media_id = m.media_id) AS event_days,
       (SELECT count(*) FROM media_snapshots WHERE media_id = m.media_id) AS snapshots,
       (SELECT count(DISTINCT {_LOAD}) FROM media_snapshots WHERE media_id = m.media_id) AS snapshot_loads,
       (SELECT count(*) FROM fact WHERE media_id = m.media_id) AS fact_rows,
       (SELECT avg(watched_percent) FROM fact WHERE media_id = m.media_id) AS mean_watched,
       (SELECT play_count FROM latest_media WHERE media_id = m.media_id) AS play_count
FROM (SELECT media_id FROM raw_events UNION SELECT media_id FROM media_snapshots) m"""


def apply_registry_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema for the stored videos, sync it to the registry and report changes per affected visitor."""
    tables = Tables(spark, data_dir)
    lake = Lake(spark, new_scratch_path(spark, "lake"))
    ingest.import_history(lake, tables["raw_events"], tables["media_snapshots"])
    rebuild.rebuild_star(
        lake, tables["stored_media"].select("media_id").dropna().distinct()
    )

    def read_visitor_state(label: str) -> DataFrame:
        star = lake.star.read()
        locations = star.dim_visitor.selectExpr(
            "visitor_id", f"struct(ip_address, country) AS {label}"
        )
        return union_by_name(
            [locations, star.fact.selectExpr("visitor_id", f"true AS fact_{label}")]
        )

    state_before = materialize(read_visitor_state("before"))
    affected_visitors = rebuild.apply_registry_change(lake, tables.registry).withColumn(
        "affected", lit(True)
    )
    comparison = aggregate_by_key(
        union_by_name([state_before, affected_visitors, read_visitor_state("after")]),
        VISITOR_KEY,
        **{column: f"max({column})" for column in ("affected", "before", "after")},
        facts_before="count(fact_before)",
        facts_after="count(fact_after)",
    )
    return comparison.filter("affected").selectExpr(
        "visitor_id",
        """CASE WHEN before IS NULL THEN 'inserted' WHEN after IS NULL THEN 'deleted'
                WHEN before = after THEN 'unchanged' ELSE 'updated' END AS action""",
        "after.*",
        "facts_before",
        "facts_after",
    )


APPLY_REGISTRY_CHANGE_SQL = f"""
WITH {EVENTS},
listed AS (
    SELECT *, [ip, country] AS place, EXISTS (FROM stored_media WHERE media_id = t.media_id) AS was,
           EXISTS (FROM media_registry WHERE media_id = t.media_id) AS stays
    FROM timed t),
compared AS (
    SELECT visitor_key AS visitor_id,
           first(place ORDER BY instant DESC, ip DESC, country DESC) FILTER (was) AS old_place,
           first(place ORDER BY instant DESC, ip DESC, country DESC) FILTER (stays) AS new_place,
           count(DISTINCT (media_id, date)) FILTER (was) AS facts_before,
           count(DISTINCT (media_id, date)) FILTER (stays) AS facts_after
    FROM listed GROUP BY visitor_key HAVING bool_or(was <> stays))
SELECT visitor_id,
       CASE WHEN facts_before = 0 THEN 'inserted' WHEN facts_after = 0 THEN 'deleted'
            WHEN old_place IS DISTINCT FROM new_place THEN 'updated' ELSE 'unchanged' END AS action,
       new_place[1] AS ip_address, new_place[2] AS country, facts_before, facts_after
FROM compared"""

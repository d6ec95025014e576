"""Lake maintenance jobs: compacting old raw loads and processing visitor erasure requests."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, lit

from viewmart.operators.keyed import aggregate_by_key, look_up, union_by_name
from viewmart.operators.screening import KeyBloomFilter
from viewmart.operators.star import TABLE_NAMES, Star, build_star
from viewmart.operators.validation import diff_stars
from viewmart.session import run_concurrently
from viewmart.sources.lake import Lake, save_metrics
from viewmart.sources.parquet_table import ParquetTable
from viewmart.workspace import materialize

ERASURE_TABLES = ("raw_events", *TABLE_NAMES[1:])


def compact_history(lake: Lake, cutoff_date: date) -> None:
    """Compact the daily raw loads before ``cutoff_date`` into weekly loads and save the ``retention`` report.

    Each weekly load supersedes its daily loads atomically, so compaction can be interrupted at any point and rerun.
    The daily loads are cleared only if all three star schema tables, built for all videos, are unchanged.
    """

    def build_star_from_raw() -> Star:
        return build_star(lake.raw.events(), lake.raw.snapshots())

    # The baseline keeps reading the daily loads. Building both versions in one job avoids an extra shuffle in the diff.
    baseline = build_star_from_raw()
    weekly_loads = lake.raw.fold(cutoff_date)
    if (
        diffs := diff_stars(baseline, build_star_from_raw())
        .filter("added + removed + changed > 0")
        .collect()
    ):
        raise RuntimeError(
            f"folding changed the star, so the daily loads are still there: {diffs}"
        )
    metrics = {
        "weekly_loads": weekly_loads,
        "may_be_deleted": lake.raw.clear_superseded(),
    }
    save_metrics(lake.spark, lake.reports, "retention", metrics)


def erase_visitors(
    lake: Lake, requests: DataFrame, table_names: tuple[str, str, str] = ERASURE_TABLES
) -> DataFrame:
    """Delete the requested visitors from the raw zone and the working star schema, and save the ``erasure`` report.

    The report contains no visitor keys. It gives the matching ``rows_before`` and ``rows_after`` per table and
    ``request_id``, with unmatched rows counted under a null ID. Keys must match exactly, and null keys never match.

    Raises if any matching row remains or superseded raw loads from earlier runs still await deletion. Published
    releases and staged pages of incomplete fetches are not modified: republish, and rerun once those are ingested.
    """
    keys = materialize(requests.select("visitor_key").dropna().distinct())
    star = lake.star
    bloom_filter = KeyBloomFilter(keys)

    def count_rows(output_col: str) -> DataFrame:
        tables = lake.raw.events(), *(
            table.read() for table in (star.dim_visitor, star.fact)
        )
        visitor_rows = union_by_name(
            table.withColumnRenamed("visitor_id", "visitor_key").select(
                lit(name).alias("table_name"), "visitor_key"
            )
            for name, table in zip(table_names, tables, strict=True)
        )
        # Group visitors ruled out by the Bloom filter under a single null key to avoid shuffling their keys.
        flagged = bloom_filter.flagged(visitor_rows, ["visitor_key"])
        masked = flagged.withColumn(
            "visitor_key", expr("if(suspect, visitor_key, NULL)")
        )
        counts = aggregate_by_key(
            masked, ["table_name", "visitor_key"], found="count(*)"
        )
        matched = look_up(
            counts, keys.withColumn("asked", col("visitor_key")), "visitor_key", "left"
        )
        return materialize(
            aggregate_by_key(
                matched, ["table_name", "asked"], **{output_col: "sum(found)"}
            )
        )

    def erase_from(table: ParquetTable, key_col: str = "visitor_id") -> None:
        def drop_requested_visitors(df: DataFrame) -> DataFrame:
            false_positives = look_up(
                bloom_filter.suspects(df, [key_col]),
                keys.toDF(key_col),
                key_col,
                "left_anti",
            )
            return bloom_filter.cleared(df, [key_col]).unionByName(false_positives)

        if table.folder.exists():
            table.rewrite(drop_requested_visitors)

    counts_before = count_rows("rows_before")
    run_concurrently(
        lake.spark,
        partial(lake.raw.erase, keys),
        partial(erase_from, star.quarantine, "visitor_key"),
        *(
            partial(erase_from, table)
            for table in (star.dim_visitor, star.fact, lake.sightings)
        ),
    )
    counts = look_up(
        counts_before, count_rows("rows_after"), ["table_name", "asked"], "left"
    )

    agg_exprs = {
        name: f"coalesce(sum({name}), 0)" for name in ("rows_before", "rows_after")
    }
    request_ids = requests.select("request_id").union(
        lake.spark.sql("SELECT CAST(NULL AS long)")
    )
    parts = [
        request_ids.withColumn("table_name", explode(lit(list(table_names)))),
        requests.join(counts, col("visitor_key") == col("asked")),
        counts.filter("asked IS NULL"),
    ]
    report = lake.keep_report(
        "erasure",
        aggregate_by_key(
            union_by_name(parts), ["table_name", "request_id"], **agg_exprs
        ),
    )
    if failure_count := report.filter(
        "request_id IS NOT NULL AND rows_after > 0"
    ).count():
        raise RuntimeError(
            f"{failure_count} lines of the erasure receipt show rows that are left"
        )
    if superseded := lake.raw.clear_superseded():
        raise RuntimeError(
            f"the erasure is complete only once these superseded loads are deleted: {superseded}"
        )
    return report

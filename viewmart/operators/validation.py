"""Operators to diagnose failed quality checks, quarantine invalid rows and preview the changes from a rebuild."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    concat_ws,
    count,
    count_if,
    datediff,
    greatest,
    isnull,
    least,
    lit,
    when,
)

from viewmart.functions.barrier import pushdown_barrier
from viewmart.functions.time_text import written_day
from viewmart.operators.keyed import look_up, union_by_name
from viewmart.operators.quality import MAX_AGE_DAYS
from viewmart.operators.star import TABLE_KEYS, TABLE_NAMES, Star
from viewmart.schemas import DELIVERY_KEY, FACT_KEY


def rejection_reasons(**extra_rules: Column) -> Column:
    """Return the comma-separated names of the rejection rules an event matches, or an empty string if it is valid."""
    rules = extra_rules | {
        "no_visitor": isnull("visitor_key"),
        "bad_time": written_day("received_at").isNull(),
        "bad_percent": ~col("percent_viewed").between(0, 1),
    }
    return concat_ws(",", *(when(condition, name) for name, condition in rules.items()))


def split_valid_invalid(
    events: DataFrame, registry: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split events into valid rows and invalid rows with comma-separated ``reasons``. No rows are dropped."""
    reasons = rejection_reasons(untracked_media=isnull("registered"))
    joined = look_up(
        events,
        registry.select("media_id", lit(True).alias("registered")),
        "media_id",
        "left",
    )
    validated = joined.select(
        *events.columns, pushdown_barrier(reasons).alias("reasons")
    )
    is_valid = col("reasons") == ""
    return validated.filter(is_valid).drop("reasons"), validated.filter(~is_valid)


def summarize_delivery_errors(
    events: DataFrame, max_age_days: int = MAX_AGE_DAYS
) -> DataFrame:
    """Summarize errors that would fail the quality gate per video and ingest date. ``events`` may be a stream."""
    deliveries = (
        events.withColumn("date", written_day("received_at"))
        .groupBy(*DELIVERY_KEY)
        .agg(
            count("*").alias("records"),
            count_if(isnull("visitor_key")).alias("null_visitors"),
            count_if(isnull("date")).alias("bad_times"),
            F.max("date").alias("latest_date"),
        )
    )
    is_fresh = datediff("ingest_date", "latest_date") <= max_age_days
    return deliveries.withColumn(
        "passed", (col("null_visitors") == 0) & (col("bad_times") == 0) & is_fresh
    )


def find_duplicate_keys(
    star: Star, table_names: Sequence[str] = TABLE_NAMES
) -> DataFrame:
    """Return duplicate keys with total (``copies``) and distinct (``variants``, 1 for exact duplicates) row counts."""

    def find_table_duplicates(
        table: DataFrame, name: str, key: Sequence[str]
    ) -> DataFrame:
        variants = table.groupBy(*table.columns).agg(count("*").alias("copies"))
        key_counts = variants.groupBy(*key).agg(
            F.sum("copies").alias("copies"), count("*").alias("variants")
        )
        return key_counts.filter(col("copies") > 1).withColumn("table_name", lit(name))

    report = union_by_name(map(find_table_duplicates, star, table_names, TABLE_KEYS))
    return report.select("table_name", *FACT_KEY, "copies", "variants")


def diff_stars(before: Star, after: Star) -> DataFrame:
    """Count the ``added``, ``removed``, ``changed`` and ``unchanged`` keys per table between two star schemas.

    A key is unchanged if it has the same distinct rows on both sides, so the tables need not have unique keys.
    """

    def diff_table(
        old: DataFrame, new: DataFrame, name: str, key: Sequence[str]
    ) -> DataFrame:
        combined = union_by_name(
            [old.withColumn("is_new", lit(False)), new.withColumn("is_new", lit(True))]
        )
        in_old, in_new = col("was"), col("stays")
        key_status = (
            combined.groupBy(
                *(column for column in combined.columns if column != "is_new")
            )
            .agg(bool_or(~col("is_new")).alias("was"), bool_or("is_new").alias("stays"))
            .groupBy(*key)
            .agg(
                bool_or(in_old).alias("was"),
                bool_or(in_new).alias("stays"),
                bool_and(in_old & in_new).alias("same"),
            )
        )
        return key_status.agg(
            lit(name).alias("table_name"),
            count_if(~in_old).alias("added"),
            count_if(~in_new).alias("removed"),
            count_if(in_old & in_new & ~col("same")).alias("changed"),
            count_if("same").alias("unchanged"),
        )

    return union_by_name(map(diff_table, before, after, TABLE_NAMES, TABLE_KEYS))


def find_orphan_keys(star: Star) -> DataFrame:
    """Return IDs found only in the fact table ('missing_in_dimension') or only in their dimension ('unused')."""

    def select_ids(table: DataFrame, dimension: str, flag_col: str) -> DataFrame:
        return table.select(
            lit(dimension).alias("dimension"),
            col(f"{dimension}_id").alias("id"),
            lit(True).alias(flag_col),
        )

    ids = union_by_name(
        [
            select_ids(star.fact, "media", "in_fact"),
            select_ids(star.fact, "visitor", "in_fact"),
            select_ids(star.dim_media, "media", "in_dimension"),
            select_ids(star.dim_visitor, "visitor", "in_dimension"),
        ]
    )
    counts = (
        ids.filter(col("id").isNotNull())
        .groupBy("dimension", "id")
        .agg(
            count("in_fact").alias("in_fact"),
            count("in_dimension").alias("in_dimension"),
        )
    )
    return counts.filter(least("in_fact", "in_dimension") == 0).select(
        "dimension",
        "id",
        when(col("in_fact") == 0, "unused")
        .otherwise("missing_in_dimension")
        .alias("problem"),
        greatest("in_fact", "in_dimension").alias("row_count"),
    )

"""Generic key-based DataFrame operations. All key comparisons are null-safe."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, struct, when


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def aggregate_by_key(
    rows: DataFrame, key: Sequence[str], /, **measures: str
) -> DataFrame:
    """Group by ``key`` and compute the named aggregates, given as SQL expressions."""
    return rows.groupBy(*key).agg(
        *(F.expr(f"{sql} AS `{name}`") for name, sql in measures.items())
    )


def look_up(
    rows: DataFrame, table: DataFrame, key: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed ``rows`` to a lookup ``table`` with few rows per key, using null-safe equality.

    Spark broadcasts the table if its measured size is small. Otherwise, AQE splits skewed partitions of ``rows``
    across tasks, but only if both sides come directly from a shuffle and no downstream operator relies on their
    partitioning. A regular join with a per-key aggregate, or followed by one, breaks that condition and sends a hot
    key to a single task. A null-safe join has its own partitioning expressions, so it always qualifies.
    """
    aliases = {
        name: f"_table_{name}" for name in ([key] if isinstance(key, str) else key)
    }
    join_condition = F.expr(
        " AND ".join(f"`{name}` <=> `{alias}`" for name, alias in aliases.items())
    )
    return rows.join(table.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def max_row_per_key(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the full row with the highest ``order_by`` values for each key, plus any per-key ``aggregates``.

    Nulls sort lowest and the remaining columns break ties, so the result is deterministic. Using an aggregation
    instead of a ranking window means each task shuffles only one row per key.
    """
    other_cols = [name for name in rows.columns if name not in (*key, *order_by)]
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    max_rows = rows.groupBy(*key).agg(
        F.max(struct(*order_by, *other_cols)).alias("_best"), *agg_exprs
    )
    return max_rows.select(*key, "_best.*", *aggregates).select(
        *rows.columns, *aggregates
    )


def top_per_group(
    rows: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows per group, with a 1-based rank in ``place``.

    Spark also applies the limit before the shuffle, so a large group does not overload a single task.
    """
    rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return rows.withColumn("place", rank).filter(col("place") <= k)


def replace_by_key(
    current: DataFrame, incoming: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Upsert ``incoming`` into ``current``, replacing all rows with a matching key."""
    return look_up(current, incoming, key, "left_anti").unionByName(incoming)


def label_changes(before: DataFrame, after: DataFrame, key: Sequence[str]) -> DataFrame:
    """Compare each row of ``after`` with ``before`` and add an ``action``: 'inserted', 'updated' or 'unchanged'."""
    values = struct(*(name for name in after.columns if name not in key))
    old_values = col("_earlier")
    action = (
        when(old_values.isNull(), "inserted")
        .when(old_values == values, "unchanged")
        .otherwise("updated")
    )
    joined = look_up(after, before.select(*key, values.alias("_earlier")), key, "left")
    return joined.select(*after.columns, action.alias("action"))

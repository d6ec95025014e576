"""Declarative data-quality checks, and the standard suite that guards publication of the star.

All checks of one table are evaluated in a single aggregation, and every check yields a report row whatever else
fails, even if its column is missing.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    expr,
    inline,
    isnan,
    isnull,
    lit,
    struct,
)
from pyspark.sql.types import DoubleType, FloatType

from viewmart.operators.keyed import union_by_name
from viewmart.operators.star import TABLE_KEYS, TABLE_NAMES, Star

# The standard suite, per star table: the columns it must have and the rows it must hold at least.
REQUIRED_COLUMNS = (
    ("media_id", "channel", "title", "play_count", "play_rate"),
    ("visitor_id", "ip_address", "country"),
    ("media_id", "visitor_id", "date", "watched_percent"),
)
REQUIRED_ROWS = (2, 1, 1)
MAX_AGE_DAYS = 30

_CHECK_RESULT_TYPE = "struct<check_name: string, target: string, observed: long, threshold: long, at_least: boolean>"


@dataclass(frozen=True)
class Check:
    """An aggregate over a table that must not exceed ``threshold`` or, with ``at_least``, not fall below it."""

    name: str
    columns: tuple[str, ...]
    measure: Callable[[DataFrame], Column]
    threshold: int
    at_least: bool = False
    if_column_missing: int | None = None

    def observation(self, table: DataFrame) -> Column:
        """An aggregate struct of the check's name, target, observed value, threshold and direction."""
        measurable = set(self.columns) <= set(table.columns)
        observed = self.measure(table) if measurable else lit(self.if_column_missing)
        target = ",".join(self.columns) or "*"
        return struct(
            *map(lit, (self.name, target, observed, self.threshold, self.at_least))
        ).cast(_CHECK_RESULT_TYPE)


def not_null(column: str) -> Check:
    """No value is missing. In a floating-point column NaN counts as missing too."""

    def missing(table: DataFrame) -> Column:
        floating = isinstance(table.schema[column].dataType, FloatType | DoubleType)
        return count_if(isnull(column) | isnan(column) if floating else isnull(column))

    return Check("not_null", (column,), missing, 0)


def uniqueness_check(*columns: str) -> Check:
    """No key has rows beyond its first. The struct makes null keys count, and equal each other."""
    return Check(
        "unique", columns, lambda _: count("*") - count_distinct(struct(*columns)), 0
    )


def has_column(column: str) -> Check:
    """The table has the column, of whatever type."""
    return Check(
        "has_column", (column,), lambda _: lit(1), 1, at_least=True, if_column_missing=0
    )


def min_rows(rows: int) -> Check:
    """The table holds at least ``rows`` rows."""
    return Check("min_rows", (), lambda _: count("*"), rows, at_least=True)


def freshness_check(
    column: str, today: date, max_age_days: int = MAX_AGE_DAYS
) -> Check:
    """The latest date is at most ``max_age_days`` before ``today``. Future dates pass; no date at all fails."""
    return Check(
        "fresh",
        (column,),
        lambda _: datediff(lit(today), F.max(col(column).try_cast("date"))),
        max_age_days,
    )


def run_checks(table: DataFrame, table_name: str, checks: Sequence[Check]) -> DataFrame:
    """One row per check: ``table_name``, ``check_name``, ``target``, ``observed``, ``threshold`` and ``passed``.

    A check that observes null fails.
    """
    observations = table.agg(
        array(*(check.observation(table) for check in checks)).alias("observations")
    )
    passed = expr(
        "coalesce(if(at_least, observed >= threshold, observed <= threshold), false)"
    )
    report = observations.select(
        lit(table_name).alias("table_name"), inline("observations")
    )
    return report.withColumn("passed", passed).drop("at_least")


def standard_checks(today: date) -> list[list[Check]]:
    """The 24 standard checks, as one list per star table."""
    media, visitors, fact = (
        [
            *map(not_null, key),
            uniqueness_check(*key),
            *map(has_column, columns),
            min_rows(rows),
        ]
        for key, columns, rows in zip(
            TABLE_KEYS, REQUIRED_COLUMNS, REQUIRED_ROWS, strict=True
        )
    )
    return [media, visitors, [*fact, freshness_check("date", today)]]


def check_star(
    star: Star, today: date, table_names: Sequence[str] = TABLE_NAMES
) -> DataFrame:
    """The report of the standard checks on a star."""
    return union_by_name(map(run_checks, star, table_names, standard_checks(today)))


@dataclass(frozen=True)
class Verdict:
    """The evaluated rows of a report, of which there is one per check."""

    outcomes: tuple[Row, ...]

    @classmethod
    def of(cls, report: DataFrame) -> "Verdict":
        return cls(tuple(report.collect()))

    @property
    def failures(self) -> list[Row]:
        return [outcome for outcome in self.outcomes if not outcome.passed]

    @property
    def passed(self) -> bool:
        return not self.failures

    def __str__(self) -> str:
        failures = self.failures
        tally = f"{len(self.outcomes) - len(failures)} checks passed, {len(failures)} failed"
        reasons = [
            f"{row.table_name} {row.check_name}({row.target}) observed {row.observed}"
            for row in failures
        ]
        return "; ".join([f"{'PASS' if self.passed else 'FAIL'}: {tally}", *reasons])

"""Each data quality check must fail on the defect it targets, and on nothing else."""

from datetime import date

import pytest

from tests import samples
from tests.samples import MARCH_17, MARCH_18, make_df
from viewmart.operators import quality
from viewmart.operators.star import build_star
from viewmart.schemas import FACT


@pytest.fixture(scope="module")
def star(spark):
    return samples.star(spark)


def failures(star, today=MARCH_18):
    verdict = quality.Verdict.of(
        quality.check_star(star, today, ["media", "visitors", "fact"])
    )
    assert len(verdict.outcomes) == 24
    assert verdict.passed == (not verdict.failures)
    return {
        (row.table_name, row.check_name, row.target, row.observed)
        for row in verdict.failures
    }


def test_valid_star_passes_all_checks(star):
    assert failures(star) == set()


def test_null_keys_fail_not_null_checks(spark):
    invalid_events = [
        samples.view("m1", None, 1),
        samples.view("m1", None, 2),
        ("m2", "v2", None, None, "junk", 0.1),
    ]
    star = build_star(
        samples.events(spark, samples.EVENTS + invalid_events), samples.snapshots(spark)
    )
    assert failures(star) == {
        ("visitors", "not_null", "visitor_id", 1),
        ("fact", "not_null", "visitor_id", 1),
        ("fact", "not_null", "date", 1),
    }


def test_unique_check_counts_extra_rows_per_key_including_null_keys(spark, star):
    duplicate_df = star.dim_visitor.filter("visitor_id = 'v1'")
    fact = make_df(
        spark, [("m1", None, MARCH_17, 0.1), ("m1", None, MARCH_17, 0.2)], FACT
    )
    assert failures(
        star._replace(
            dim_visitor=star.dim_visitor.union(duplicate_df).union(duplicate_df),
            fact=fact,
        )
    ) == {
        ("visitors", "unique", "visitor_id", 2),
        ("fact", "unique", "media_id,visitor_id,date", 1),
        ("fact", "not_null", "visitor_id", 2),
    }


def test_missing_column_fails_checks_without_raising(star):
    assert failures(
        star._replace(
            dim_media=star.dim_media.drop("title"), fact=star.fact.drop("date")
        )
    ) == {
        ("media", "has_column", "title", 0),
        ("fact", "has_column", "date", 0),
        ("fact", "not_null", "date", None),
        ("fact", "unique", "media_id,visitor_id,date", None),
        ("fact", "fresh", "date", None),
    }


def test_low_row_count_fails_min_rows_check(star):
    assert failures(
        star._replace(dim_media=star.dim_media.limit(1), fact=star.fact.limit(0))
    ) == {
        ("media", "min_rows", "*", 1),
        ("fact", "min_rows", "*", 0),
        ("fact", "fresh", "date", None),
    }


def test_freshness_allows_thirty_days_and_future_dates(star):
    checks = [
        quality.freshness_check("date", today)
        for today in (date(2026, 4, 16), date(2026, 4, 17), date(2026, 3, 1))
    ]
    report = quality.run_checks(star.fact, "fact", checks).select("observed", "passed")
    assert report.collect() == [(30, True), (31, False), (-16, True)]


def test_not_null_check_counts_nan_as_missing(spark):
    df = make_df(spark, [(float("nan"),), (None,), (1.0,)], "depth double")
    assert (
        quality.run_checks(df, "depths", [quality.not_null("depth")]).first().observed
        == 2
    )

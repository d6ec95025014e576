from datetime import date, datetime

from pyspark.sql.functions import map_from_entries

from tests.awkward_tables import MALFORMED_TIMES
from tests.samples import make_df
from viewmart.functions import dates, json_text, time_text


def apply_transforms(spark, texts, *transforms):
    """Load ``texts`` into a ``value`` column, apply each transform in order and collect the results."""
    df = make_df(spark, [(text,) for text in texts], "value string")
    for transform in transforms:
        df = df.select(transform("value").alias("value"))
    return [row.value for row in df.collect()]


def test_written_day_ignores_utc_offset_and_instant_applies_it(spark):
    texts = [
        "2026-03-01T23:30:00-05:00",
        "2024-02-29T00:00:00.5+23:59",
        "1969-12-31T23:59:59.999999Z",
    ]
    assert apply_transforms(spark, texts, time_text.written_day) == [
        date(2026, 3, 1),
        date(2024, 2, 29),
        date(1969, 12, 31),
    ]
    assert apply_transforms(spark, texts, time_text.instant) == [
        datetime(2026, 3, 2, 4, 30),
        datetime(2024, 2, 28, 0, 1, 0, 500000),
        datetime(1969, 12, 31, 23, 59, 59, 999999),
    ]


def test_malformed_timestamps_parse_to_null(spark):
    texts = [
        *MALFORMED_TIMES,
        "2025-04-01T10:00:00+24:00",
        "2025-04-01T10:00:00z",
        "２０２５-04-01T10:00:00Z",
    ]
    assert set(apply_transforms(spark, texts, time_text.written_day)) == {None}
    assert set(apply_transforms(spark, texts, time_text.instant)) == {None}


def test_timestamps_round_trip_even_in_session_timezone_dst_gap(spark):
    texts = [
        "2025-03-09T02:30:00.000001+00:00",
        "2026-03-25T15:40:26.012966+00:00",
        None,
    ]
    assert (
        apply_transforms(spark, texts, time_text.instant, time_text.as_time_text)
        == texts
    )


def test_dates_and_time_buckets_use_utc(spark):
    texts = ["2026-03-02T00:00:00Z", "1969-12-31T23:59:59.999999Z"]
    assert apply_transforms(spark, texts, time_text.instant, dates.utc_day) == [
        date(2026, 3, 2),
        date(1969, 12, 31),
    ]
    hours = apply_transforms(
        spark,
        texts,
        time_text.instant,
        lambda column: dates.time_bucket_start(column, 3600),
    )
    assert hours == [datetime(2026, 3, 2), datetime(1969, 12, 31, 23)]


def test_array_elements_requires_valid_json_array(spark):
    assert apply_transforms(
        spark, [" [ ] ", '[\n {"a": [1]},\n {}\n]'], json_text.array_elements
    ) == [[], ['{"a":[1]}', "{}"]]
    # Synthetic response bodies that are not valid JSON arrays.
    invalid_bodies = [
        None,
        "",
        "null",
        "{}",
        "[{}",
        "[{}]]",
        "[{}] x",
        "[{}],[]",
        "[{'a': 1}]",
        '[{"a": NaN}]',
        "[{},]",
    ]
    assert set(apply_transforms(spark, invalid_bodies, json_text.array_elements)) == {
        None
    }


def test_object_keys_requires_valid_json_object(spark):
    assert apply_transforms(
        spark, ["{}", '{"a": null, "b": {"c": 1}}'], json_text.object_keys
    ) == [[], ["a", "b"]]
    assert set(
        apply_transforms(
            spark,
            ["", "null", '[{"a": 1}]', '{"a": 1', '{"a": 1} x'],
            json_text.object_keys,
        )
    ) == {None}


def test_field_types_treats_quoted_literals_as_strings(spark):
    record = '{"a": "1", "b": -1.5, "c": "null", "d": null, "e": false, "f": {"x": 1, "x": 2}, "g": [], "a": "2"}'
    [actual] = apply_transforms(
        spark, [record], json_text.field_types, map_from_entries
    )
    expected_types = [
        "string",
        "number",
        "string",
        "null",
        "boolean",
        "object",
        "array",
    ]
    assert actual == dict(zip("abcdefg", expected_types, strict=True))

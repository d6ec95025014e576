import json
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from tests import samples
from tests.samples import MARCH_16, MARCH_17, MARCH_18, RUN_AT, bag, make_df
from viewmart.operators import fetches
from viewmart.operators.star import merge_facts
from viewmart.schemas import CURSORS, FACT
from viewmart.sources import json_files
from viewmart.sources.parquet_table import KeyedTable, ParquetTable, StateTable
from viewmart.sources.raw_zone import RawZone

TWO_DAY_ROWS = [
    ("007", "v1", MARCH_16, 0.5),
    ("007", "v1", MARCH_17, 0.5),
    ("007", "v1", None, 0.5),
]


def list_part_files(directory) -> set[Path]:
    return set(Path(directory).rglob("part-*"))


@pytest.fixture
def fact(spark, tmp_path):
    table = ParquetTable(spark, tmp_path / "fact", FACT, partition_by="date")
    table.replace(make_df(spark, TWO_DAY_ROWS, FACT))
    return table


def test_replace_drops_stale_partitions(spark, fact):
    fact.replace(make_df(spark, TWO_DAY_ROWS[:1], FACT))
    assert bag(fact.read()) == bag(TWO_DAY_ROWS[:1])


def test_merge_rewrites_only_affected_partitions(spark, fact):
    unaffected_files = list_part_files(f"{fact.folder.path}/date={MARCH_16}")
    incoming = [("007", "v1", MARCH_17, 0.9), ("007", "v2", None, 0.1)]
    assert set(fact.merge(make_df(spark, incoming, FACT), merge_facts)) == {
        MARCH_17,
        None,
    }
    assert bag(fact.read()) == bag([TWO_DAY_ROWS[0], TWO_DAY_ROWS[2], *incoming])
    assert unaffected_files and unaffected_files <= list_part_files(fact.folder.path)


def test_merge_recovers_partition_deleted_by_interrupted_merge(
    spark, fact, monkeypatch
):
    def delete_partition_and_fail(_df):
        for path in list_part_files(f"{fact.folder.path}/date={MARCH_17}"):
            path.unlink()
        raise OSError("power cut")

    incoming = [("007", "v2", MARCH_17, 0.9)]
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(fact, "replace_partitions", delete_partition_and_fail)
        fact.merge(make_df(spark, incoming, FACT), merge_facts)
    fact.merge(make_df(spark, incoming, FACT), merge_facts)
    assert bag(fact.read()) == bag(TWO_DAY_ROWS + incoming)


def test_replace_discards_interrupted_merge(spark, fact, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(fact, "replace_partitions", lambda _df: 1 / 0)
        fact.merge(make_df(spark, TWO_DAY_ROWS[1:2], FACT), merge_facts)
    fact.replace(make_df(spark, TWO_DAY_ROWS[:1], FACT))
    fact.merge(make_df(spark, TWO_DAY_ROWS[2:], FACT), merge_facts)
    assert bag(fact.read()) == bag(TWO_DAY_ROWS[::2])


def test_state_survives_failed_write_in_every_generation(spark, tmp_path):
    expected = []
    for generation in range(4):
        state = StateTable(spark, tmp_path / "state", CURSORS)
        expected.append((f"m{generation}", "x"))
        state.merge(
            make_df(spark, expected[-1:], CURSORS),
            lambda current, incoming: current.union(incoming),
        )
        with pytest.raises(PySparkException):
            state.replace(
                state.read().withColumn(
                    "last_run", raise_error("disk full").cast("string")
                )
            )
        assert bag(state.read()) == bag(expected)


def test_raw_zone_preserves_full_records_and_string_ids(spark, lake):
    record = {
        "visitor_key": "v\n1",
        "percent_viewed": "45%",
        "media_id": "x",
        "deep": {"é": [1]},
    }
    body = json.dumps([record, 7], indent=2)
    lake.raw.append_records(
        fetches.extract_records(
            samples.requests(spark, {"0012345678": [body], "other": ["[{}]"]})
        )
    )
    first, second = (
        lake.raw.records([MARCH_18], "0012345678").orderBy("record_no").collect()
    )
    assert [json.loads(first.record), json.loads(second.record)] == json.loads(body)
    assert (first.media_id, first.run_at) == ("0012345678", RUN_AT.replace(tzinfo=None))
    assert bag(lake.raw.events().select("visitor_key", "percent_viewed")) == bag(
        [("v\n1", None), *[(None, None)] * 2]
    )
    assert lake.raw.events([MARCH_17]).isEmpty()


def test_land_records_completes_partial_load_without_duplicates(spark, lake):
    records = fetches.extract_records(
        samples.requests(spark, {"m1": [samples.make_page_body(*samples.EVENTS)]})
    )
    lake.raw.append_records(records.filter("record_no <= 4"))
    for _ in range(2):
        lake.raw.land_records(records, [MARCH_18])
    assert bag(lake.raw.events().select("record_no")) == bag(
        (record_no,) for record_no in range(1, 11)
    )


def test_archive_preserves_response_bodies(spark, tmp_path):
    # Synthetic data; the second body is intentionally truncated.
    bodies = ['[\n  {"ip": "é"}\n]', '[{"ip": "a"}, {"ip"', "[]"]
    root = tmp_path / "an archive"
    assert (
        json_files.write_event_files(samples.requests(spark, {"007": bodies}), root)
        == 2
    )
    assert {
        path.read_text("utf-8")
        for path in (root / "007" / f"date={MARCH_18}").iterdir()
    } == set(bodies[:2])
    archived_df = json_files.read_event_files(spark, root).select(
        "media_id", "ingest_date", "ip", "corrupt"
    )
    assert bag(archived_df) == bag(
        [("007", MARCH_18, "é", False), ("007", MARCH_18, None, True)]
    )


def test_small_upserts_into_large_table_have_low_write_amplification(spark, tmp_path):
    table = KeyedTable(spark, tmp_path / "table", CURSORS, ["media_id"])
    table.replace(
        spark.range(100_000).selectExpr(
            "string(id) AS media_id", "sha1(string(id)) AS last_run"
        )
    )
    table_bytes = sum(path.stat().st_size for path in list_part_files(tmp_path))
    for i in range(10):
        existing_files = list_part_files(tmp_path)
        table.upsert(make_df(spark, [(str(i), "new"), (None, str(9 - i))], CURSORS))
        assert (
            sum(
                path.stat().st_size
                for path in list_part_files(tmp_path) - existing_files
            )
            < table_bytes / 500
        )
    assert (
        len({path.parent for path in list_part_files(tmp_path)}) <= 5
        and table.read().count() == 100_001
    )
    assert bag(table.read().filter("length(last_run) < 9")) == bag(
        [*((str(n), "new") for n in range(10)), (None, "0")]
    )
    table.replace(make_df(spark, [("0", "only")], CURSORS))
    assert table.read().collect() == [("0", "only")]


def test_raw_zone_persists_bucket_count(spark, tmp_path):
    RawZone(spark, tmp_path, media_buckets=7).append_events(samples.events(spark))
    assert RawZone(spark, tmp_path).events(media_id="m1").count() == 5
    with pytest.raises(ValueError, match="7 media buckets"):
        RawZone(spark, tmp_path, media_buckets=4).events(media_id="m1")

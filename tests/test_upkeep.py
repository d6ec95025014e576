"""Test data lake maintenance on synthetic data against hand-computed results."""

import json
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests import samples
from tests.samples import EVENTS, bag, make_df, view
from viewmart.operators.star import tracked
from viewmart.plans import rebuild, upkeep
from viewmart.sources import raw_zone
from viewmart.sources.filesystem import Folder

REQUESTS_SCHEMA = "request_id long, visitor_key string"


def test_interrupted_compaction_does_not_lose_or_duplicate_records(
    spark, lake, monkeypatch
):
    # Two days of one week, Monday and Sunday of the next, and two days on or after the cutoff.
    days = [date(2026, 3, day) for day in (7, 8, 9, 15, 16, 17)]
    events = make_df(
        spark,
        [("m1", day, "kept") for day in 2 * days],
        "media_id string, ingest_date date, unknown string",
    )
    lake.raw.append_events(events, load_per_day=True)
    expected = bag(lake.raw.records())
    allowed_moves = iter([True])
    original_move = Folder.move_to
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(
            Folder,
            "move_to",
            lambda *paths: (
                original_move(*paths) if next(allowed_moves, False) else 1 / 0
            ),
        )
        lake.raw.fold(days[4])
    assert bag(lake.raw.records()) == expected

    upkeep.compact_history(lake, days[4])
    assert (
        bag(lake.raw.records()) == expected and lake.raw.records(days[:1]).count() == 2
    )
    assert len(lake.raw.event_folder.children()) == 4 and lake.raw.fold(days[4]) == 0


def test_erasure_removes_visitor_from_all_files(spark, lake):
    extra_events = [
        view("m1", "gone"),
        view("m2", "gone", -9e5),
        view("m1", "GONE"),
        view("m1", None),
    ]
    events = samples.events(spark, EVENTS + extra_events)
    lake.raw.append_events(events)
    rebuild.rebuild_star(lake, samples.registry(spark))
    rebuild.upsert_fact(lake.star.fact, events)
    rebuild.upsert_visitors(lake.star.dim_visitor, events)
    audit_df = upkeep.erase_visitors(
        lake,
        make_df(
            spark, [(1, "gone"), (2, "gone"), (3, None), (4, "never")], REQUESTS_SCHEMA
        ),
    )

    expected_counts = {
        "raw_events": (2, 12),
        "dim_visitor": (1, 7),
        "fact_media_engagement": (2, 9),
    }
    assert bag(audit_df) == bag(
        (table_name, *row)
        for table_name, (erased, retained) in expected_counts.items()
        for row in [
            (1, erased, 0),
            (2, erased, 0),
            (3, 0, 0),
            (4, 0, 0),
            (None, retained, retained),
        ]
    )
    for path in Path(lake.root).rglob("part-*"):
        content = (
            pq.ParquetFile(path).read().to_pylist()
            if path.suffix == ".parquet"
            else path.read_text()
        )
        assert "gone" not in str(content)


def test_superseded_loads_from_earlier_runs_are_reported_not_deleted(
    spark, lake, monkeypatch
):
    lake.raw.append_events(samples.events(spark))
    monkeypatch.setattr(raw_zone, "_own_loads", set())
    with pytest.raises(RuntimeError, match="superseded loads"):
        upkeep.erase_visitors(lake, make_df(spark, [(1, "v1")], REQUESTS_SCHEMA))
    (superseded_path,) = lake.raw.clear_superseded()
    assert Path(superseded_path).exists() and lake.raw.events().count() == 6

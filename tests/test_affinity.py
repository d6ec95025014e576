"""Test audience overlap against brute force, with data skewed by kiosks that viewed much of the catalog."""

import random
from collections import defaultdict
from itertools import combinations

import pytest

from tests import samples
from tests.samples import bag
from viewmart.operators import affinity


def random_audiences(seed):
    rng = random.Random(seed)
    media_ids = [f"m{i:02}" for i in range(45)]
    videos_per_visitor = [
        45,
        36,
        36,
        25,
        14,
        12,
        9,
        9,
        8,
        7,
        7,
        *(rng.randint(1, 5) for _ in range(40 * seed)),
    ]
    audiences = defaultdict(set, lonely={"hermit"})
    for i, num_videos in enumerate(videos_per_visitor):
        for media_id in rng.sample(media_ids, num_videos):
            audiences[media_id].add(f"v{i}" if i else "")
    return audiences


def audiences_to_events(spark, audiences):
    views = [
        samples.view(media_id, visitor)
        for media_id in audiences
        for visitor in [*audiences[media_id], None]
    ]
    return samples.events(spark, views + views[::3])


def kiosk_audiences(videos, kiosks):
    """Build audiences where each kiosk views a quarter of the videos and each video has ``kiosks`` exclusive visitors."""
    rng = random.Random(kiosks)
    media_ids = [f"m{i:04}" for i in range(videos)]
    audiences = {
        media_id: {f"{media_id}-{i}" for i in range(kiosks)} for media_id in media_ids
    }
    for i in range(kiosks):
        for media_id in rng.sample(media_ids, videos // 4):
            audiences[media_id].add(f"kiosk{i}")
    return audiences


def brute_force_top_neighbors(audiences, k):
    for media_id, audience in audiences.items():
        ranked = sorted(
            (-len(audience & other_audience), other_id)
            for other_id, other_audience in audiences.items()
            if other_id != media_id
        )
        for rank, (neg_overlap, other_id) in enumerate(ranked[:k], 1):
            if neg_overlap:
                yield media_id, rank, other_id, -neg_overlap, -neg_overlap / len(
                    audience | audiences[other_id]
                )


def similar_pairs(audiences, threshold):
    pairs = [
        (a, b, len(audiences[a] & audiences[b]) / len(audiences[a] | audiences[b]))
        for a, b in combinations(sorted(audiences), 2)
    ]
    return [pair for pair in pairs if pair[2] >= threshold]


@pytest.mark.parametrize(
    ("seed", "k", "head_size"), [(0, 5, 6), (1, 2, 3), (3, 5, 8), (3, 5, 64)]
)
def test_top_co_viewed_is_exact_for_any_head_size(
    spark, monkeypatch, seed, k, head_size
):
    monkeypatch.setattr(affinity, "_BLOCK_SIZE", 10)
    audiences = random_audiences(seed)
    assert bag(
        affinity.top_co_viewed(audiences_to_events(spark, audiences), k, head_size)
    ) == bag(brute_force_top_neighbors(audiences, k))


@pytest.mark.parametrize(
    ("seed", "threshold"), [(0, 0.5), (2, 0.3), (5, 0.1), (9, 0.1), (0, 1.0)]
)
def test_similar_audiences_finds_all_pairs_at_or_above_threshold(
    spark, monkeypatch, seed, threshold
):
    monkeypatch.setattr(affinity, "_BLOCK_SIZE", 10)
    audiences = random_audiences(seed)
    expected = similar_pairs(audiences, threshold)
    assert expected
    assert bag(
        affinity.find_similar_audiences(
            audiences_to_events(spark, audiences), threshold
        )
    ) == bag(expected)


def test_kiosk_count_exceeds_bitmask_width(spark):
    audiences = kiosk_audiences(videos=200, kiosks=70)
    events = audiences_to_events(spark, audiences)
    expected_pairs = similar_pairs(audiences, 0.06)
    assert expected_pairs
    assert bag(affinity.top_co_viewed(events, k=5, head_size=8)) == bag(
        brute_force_top_neighbors(audiences, 5)
    )
    assert bag(affinity.find_similar_audiences(events, 0.06)) == bag(expected_pairs)

import random
from collections import Counter, defaultdict

from tests import samples
from tests.samples import bag, view
from viewmart.models import recommendations
from viewmart.operators.keyed import look_up


def test_candidate_pruning_limits_scoring_and_keeps_recommendations_exact(
    spark, monkeypatch
):
    rng = random.Random(3)
    media_ids = [f"m{i}" for i in range(150)]
    watch_histories = {
        f"v{n}": rng.choices(media_ids, [1 / rank for rank in range(1, 151)], k=4)
        for n in range(1500)
    }
    watch_histories["loner"] = ["unlinked"]
    views = [
        view(video, visitor, seconds)
        for visitor, videos in watch_histories.items()
        for seconds, video in enumerate(videos)
    ]
    recommender = recommendations.Recommender(samples.events(spark, views))
    join_row_counts = []

    def look_up_spy(df, lookup_df, *args):
        joined_df = look_up(df, lookup_df, *args)
        join_row_counts.append(
            joined_df.count() if lookup_df is recommender.links else 0
        )
        return joined_df

    videos_by_popularity = [
        row.media_id for row in recommender.ranking.orderBy("rank").collect()
    ]
    neighbor_scores = defaultdict(Counter)
    expected = []
    for row in recommender.links.collect():
        neighbor_scores[row.media_id][videos_by_popularity[row.rank - 1]] = row.score
    for visitor, videos in watch_histories.items():
        scores = sum((neighbor_scores[video] for video in set(videos)), Counter())
        ranked_candidates = sorted(
            (video for video in videos_by_popularity if video not in videos),
            key=lambda video: -scores[video],
        )
        expected += [
            (visitor, rank, video)
            for rank, video in enumerate(ranked_candidates[:5], 1)
        ]

    monkeypatch.setattr(recommendations, "look_up", look_up_spy)
    assert bag(recommender.offers()) == bag(expected)
    assert sum(join_row_counts) < 40 * len(watch_histories)

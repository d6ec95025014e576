from tests.samples import MARCH_16, make_df
from tests.test_graph import assert_matches_ridge_solution
from viewmart.models import effects
from viewmart.operators.keyed import look_up
from viewmart.schemas import FACT


def test_iteration_joins_only_numeric_columns_for_multi_video_visitors(
    spark, monkeypatch
):
    multi_video_rows = [
        (f"m{(n + offset) % 3}", f"v{n}", MARCH_16, n / 20 + offset / 4)
        for n in range(10)
        for offset in (0, 1)
    ]
    fact_rows = multi_video_rows + [
        (f"m{n % 4}", f"once{n}", MARCH_16, n % 4 / 4) for n in range(100)
    ]
    join_inputs = []
    monkeypatch.setattr(
        effects,
        "look_up",
        lambda df, *args: join_inputs.append(df) or look_up(df, *args),
    )
    assert_matches_ridge_solution(
        effects.adjusted_depth(make_df(spark, fact_rows, FACT)), fact_rows
    )
    assert (
        join_inputs[-1].count() == len(multi_video_rows)
        and "string" not in dict(join_inputs[-1].dtypes).values()
    )

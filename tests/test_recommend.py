"""Recommendations against a ranking of all pairs."""

import numpy as np
import pytest

from tablewright.models.recommend import recommend_unseen
from tablewright.plans.ratings import film_recommendations


@pytest.mark.parametrize("block_rows", [4096, 30])
def test_best_unseen_equal_all_pairs(spark, block_rows):
    rng = np.random.default_rng(6)
    users, items = rng.integers(0, 4, (70, 3)).astype(float), rng.integers(0, 4, (100, 3)).astype(float)  # many ties
    seen = {(int(u), int(i) * 3) for u, i in zip(rng.integers(0, 70, 900), rng.integers(0, 100, 900), strict=True)}
    seen |= {(5, i * 3) for i in range(96)} | {(6, i * 3) for i in range(100)}
    table = lambda rows, step: spark.createDataFrame([(i * step, r.tolist()) for i, r in enumerate(rows)], "id int, features array<float>")
    got = recommend_unseen(table(users, 1), table(items, 3), spark.createDataFrame([*seen, *seen], "user int, item int"), 10, block_rows).collect()
    want = []
    for u in range(70):
        left = sorted((-float(users[u] @ items[i]), i * 3) for i in range(100) if (u, i * 3) not in seen)
        want += [(u, rank + 1, i, -s) for rank, (s, i) in enumerate(left[:10])]
    assert sorted(map(tuple, got)) == want


def test_every_user_gets_unrated_films(spark, sf001):
    ratings = spark.read.parquet(f"{sf001}/film_ratings.parquet").select("user_id", "movie_id").distinct()
    got = film_recommendations(spark, sf001).persist()
    assert got.select("user_id").distinct().count() == ratings.select("user_id").distinct().count()
    assert got.join(ratings, ["user_id", "movie_id"]).count() == 0
    for _, own in got.toPandas().sort_values("rank").groupby("user_id"):
        assert list(own["rank"]) == list(range(1, len(own) + 1)) and own["movie_id"].is_unique
        assert own["prediction"].is_monotonic_decreasing and own["prediction"].min() >= 0

"""Fair scores against a plain version, and what they do to careless raters."""

from __future__ import annotations

import numpy as np
import pytest

from tallyframe.plans.fair_scores import fair_scores, store_fair_scores
from tallyframe.sources.store import FolderStore
from tests.oracle import duck

CURRENT = """
SELECT DISTINCT ON (userid, movieid) userid, movieid, rating FROM ratings WHERE movieid IN (SELECT mid FROM movies)
ORDER BY userid, movieid, timestamp DESC, rating DESC
"""


def plain_scores(users: np.ndarray, titles: np.ndarray, ratings: np.ndarray) -> np.ndarray:
    weights = np.ones(users.max() + 1)
    scores = np.zeros(titles.max() + 1)
    moved = 1.0
    while moved > 1e-6:
        before = scores
        scores = np.bincount(titles, weights[users] * ratings) / np.bincount(titles, weights[users])
        weights = 1 / (0.5 + np.bincount(users, (ratings - scores[titles]) ** 2) / np.bincount(users))
        moved = abs(scores - before).max()
    return scores


@pytest.mark.parametrize("folder", ["sf0001", "odd_dir"])
def test_scores_equal_the_plain_version(spark, folder, request, scratch):
    tables = request.getfixturevalue(folder)
    votes = duck(tables).execute(CURRENT).df()
    ids, titles = np.unique(votes.movieid, return_inverse=True)
    voters, users = np.unique(votes.userid, return_inverse=True)
    want = dict(zip(ids, plain_scores(users, titles, votes.rating.to_numpy())))
    sink = FolderStore(scratch)
    found = store_fair_scores(spark, FolderStore(tables, ".parquet"), sink).collect()
    assert {r.movieid: r.score for r in found} == pytest.approx(want, abs=1e-5) and len(found) == len(want)
    by_title = votes.groupby("movieid").rating.agg(["size", "mean", "min", "max"])
    for r in found:
        votes_cast, mean, low, high = by_title.loc[r.movieid]
        assert r.votes == votes_cast and r.avg_rating == pytest.approx(mean) and low <= r.score <= high
    assert sink.read(spark, "userWeights").count() == len(voters)


def test_random_raters_weigh_least(spark):
    # Made-up votes: 60 users agree on every title but for half a star, 10 rate at random.
    pick = np.random.default_rng(3)
    quality = pick.integers(2, 10, 80) / 2
    rows = [
        (u, m, float(pick.integers(1, 11) / 2 if u < 10 else np.clip(quality[m] + pick.choice([-0.5, 0, 0.5]), 0.5, 5)), 1)
        for u in range(70) for m in range(80) if pick.random() < 0.5
    ]
    rows.append((11, 1_000, 4.5, 1))
    movies = spark.createDataFrame([(m, f"t{m}", None) for m in [*range(80), 1_000, 1_001]] * 2, "mid bigint, movie string, type string")
    scores, weights = fair_scores(spark.createDataFrame(rows, "userid bigint, movieid bigint, rating double, timestamp bigint"), movies)
    assert {r.userid for r in weights.orderBy("weight").limit(10).collect()} == set(range(10))
    found = {r.movieid: r for r in scores.collect()}
    assert found[1_000].score == 4.5 and found[1_000].movie == "t1000" and 1_001 not in found
    off = [[abs(r[c] - quality[m]) for m, r in found.items() if m < 80] for c in ("score", "avg_rating")]
    assert sum(off[0]) < 0.7 * sum(off[1])


def test_no_votes(spark, sf0001):
    ratings, movies = (spark.read.parquet(f"{sf0001}/{t}.parquet") for t in ("ratings", "movies"))
    assert [df.count() for df in fair_scores(ratings.limit(0), movies)] == [0, 0]

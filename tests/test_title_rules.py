"""Rules between titles against DuckDB."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from tallyframe.plans import title_rules
from tallyframe.plans.title_rules import TITLE_RULES_SQL, ratings_title_rules
from tests.oracle import assert_same


@pytest.mark.parametrize("folder,support", [("sf0001", "0.05"), ("sf001", "0.1"), ("odd_dir", "0.2")])
def test_rules_match_duckdb(spark, folder, support, request):
    tables = request.getfixturevalue(folder)
    ratings, movies = (spark.read.parquet(f"{tables}/{t}.parquet") for t in ("ratings", "movies"))
    found = title_rules.title_rules(ratings, movies, float(support))
    assert found.columns == ["if_liked", "then_liked", "users", "confidence", "lift"]
    assert_same(found, tables, TITLE_RULES_SQL.replace("0.05", support))


def test_blocks_add_up():
    """Counting in blocks of three fans gives what all fans at once give."""
    pick = np.random.default_rng(5)
    titles = np.array([3, 8, 20, 21, 90])
    fans = [np.sort(pick.choice(titles, pick.integers(2, 6), replace=False)) for _ in range(40)]
    batches = [pd.DataFrame({"liked": fans[:7]}), pd.DataFrame({"liked": fans[7:]})]
    blocks = list(title_rules.blocks_of(iter(batches), 3))
    assert [len(b) for b in blocks] == [3] * 13 + [1]
    rows = sum(title_rules.likes_by_title(b, titles).sum(1) for b in blocks)
    assert rows.tolist() == [sum(t in f for f in fans) for t in titles]
    triples = pd.concat(title_rules.triple_counter(titles, np.triu(np.ones((5, 5), bool), 1))(iter(batches)))
    for a, b, c, users in triples.itertuples(index=False):
        assert a < b < c and users == sum({a, b, c} <= set(f) for f in fans)
    assert len(triples) == 10


def test_few_or_no_fans(spark, sf0001):
    votes, titles = "userid bigint, movieid bigint, rating double, timestamp bigint", "mid bigint, movie string, type string"
    movies = spark.createDataFrame([(1, "a", None), (2, "b", None), (2, "b", None)], titles)
    # Made-up votes: user 8 likes both titles, user 9 changed their mind about the second.
    rows = [(8, 1, 4.0, 1), (8, 2, 5.0, 1), (9, 1, 4.5, 1), (9, 2, 5.0, 1), (9, 2, 1.0, 2), (7, 5, 5.0, 1)]
    found = title_rules.title_rules(spark.createDataFrame(rows, votes), movies).collect()
    assert sorted(map(tuple, found)) == [([1], 2, 1, 0.5, 1.0), ([2], 1, 1, 1.0, 1.0)]
    assert title_rules.title_rules(spark.createDataFrame([], votes), movies).count() == 0
    assert ratings_title_rules(spark, sf0001).count() > 0

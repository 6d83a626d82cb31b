"""Coordinated accounts against comparing all accounts in DuckDB."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tallyframe.plans.coordinated_voters import COORDINATED_VOTERS_SQL, coordinated_voters
from tests.oracle import duck

VOTES = "userid bigint, movieid bigint, rating double, timestamp bigint"


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_pairs_equal_all_pairs(spark, folder, request):
    """With accounts made up for the test that repeat shares of other users' votes."""
    tables = request.getfixturevalue(folder)
    ratings = spark.read.parquet(f"{tables}/ratings.parquet")
    copies = [
        ratings.where(F.pmod(F.hash("movieid", "userid"), F.lit(10)) < tenths).withColumn("userid", -10 * F.col("userid") - tenths)
        for tenths in (5, 7, 10)
    ]
    votes = copies[0].union(copies[1]).union(copies[2]).union(ratings)
    db = duck(tables)
    db.execute("DROP VIEW ratings")
    db.register("ratings", votes.toArrow())
    want = {(a, b): (shared, pytest.approx(alike)) for a, b, shared, alike in db.execute(COORDINATED_VOTERS_SQL).fetchall()}
    rows = coordinated_voters(votes).collect()
    found = {(r.userid, r.other_userid): (r.shared, r.similarity) for r in rows}
    assert len(found) == len(rows) and len(want) > 500
    assert all(want[pair] == figures for pair, figures in found.items())
    assert len(found) >= 0.97 * len(want)


def test_limits_and_a_title_that_everyone_votes_on(spark):
    # Made-up votes: users 1 and 2 share 10 acts of 20, users 3 and 4 only 9 acts in all.
    rows = [(1, m, 3.0, 0) for m in range(15)] + [(2, m, 4.0, 86_399) for m in range(5, 20)]
    rows += [(u, m, 3.0, 0) for u in (3, 4) for m in range(100, 109)]
    rows += [(5, m, 3.0, 86_400) for m in range(15)]  # The titles of user 1, a day later.
    crowd = spark.range(10, 5_000).select("id", F.explode(F.array(F.lit(0), *(F.col("id") * 100 + i for i in range(9)))), F.lit(1.0), F.lit(0))
    votes = spark.createDataFrame(rows * 2, VOTES).union(crowd)
    assert [tuple(r) for r in coordinated_voters(votes).collect()] == [(1, 2, 10, 0.5)]
    assert coordinated_voters(votes.limit(0)).count() == 0

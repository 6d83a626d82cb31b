"""Jobs that publish tables: changes between exports, the anonymous release and the vote warehouse."""

from __future__ import annotations

from collections import Counter

import pytest

from tallyframe.operators.changes import replace_and_compare
from tallyframe.operators.merge import read_keyed_table
from tallyframe.plans.anonymous_release import ANONYMOUS_RELEASE_SQL, anonymous_release, citizens_anonymous_release
from tallyframe.plans.vote_warehouse import TITLE_TABLE_SQL, clean_titles, load_warehouse, ratings_title_table
from tallyframe.sources.store import FolderStore
from tests.oracle import assert_same, duck

NAN = float("nan")


def test_changes_between_exports(spark, scratch):
    columns = "id string, delay double, `a.b` string"
    first = [("same", NAN, None), ("gone", 1.0, "x"), ("delay", None, "x"), ("both", 1.0, None), ("both", 1.0, None)]
    second = [("same", NAN, None), ("delay", NAN, "x"), ("both", 2.0, ""), ("new", None, None), ("new", None, None)]
    before, after = (spark.createDataFrame(rows, columns) for rows in (first, second))
    stored = f"{scratch}/stored"
    assert {(r.id, r.change) for r in replace_and_compare(before, stored, "id").collect()} == {(row[0], "added") for row in first}
    changes = replace_and_compare(after, stored, "id")
    assert sorted(map(tuple, changes.collect())) == [
        ("both", "changed", ["delay", "a.b"]), ("delay", "changed", ["delay"]), ("gone", "removed", []), ("new", "added", []),
    ]
    assert replace_and_compare(after, stored, "id").count() == 0
    assert sorted(r.id for r in read_keyed_table(spark, stored, ["id"]).collect()) == ["both", "delay", "new", "same"]
    assert {r.change for r in replace_and_compare(after.limit(0), stored, "id").collect()} == {"removed"}


@pytest.mark.parametrize("folder", ["sf0001", "sf001", "odd_dir"])
def test_tables_match_duckdb(spark, folder, request):
    tables = request.getfixturevalue(folder)
    assert_same(citizens_anonymous_release(spark, tables), tables, ANONYMOUS_RELEASE_SQL)
    assert_same(ratings_title_table(spark, tables), tables, TITLE_TABLE_SQL)


def test_release_by_levels(spark):
    # People made up for the test: 3 in a group of their own, 2 and 1 that only meet at later levels.
    people = [("A", "x", "1980-01-01")] * 3 + [("A", "y", "1989-12-31")] * 2 + [("A", None, "1981-05-05")] + [("A", "y", None)] * 2
    people += [("A", "x", "1990-01-01"), (None, None, None), (None, None, None), (None, None, None), ("B", "x", "1980-01-01")]
    citizens = spark.createDataFrame(people, "country string, city string, day string").selectExpr("country", "city", "date(day) AS birth_date")
    got = sorted(map(tuple, anonymous_release(citizens, smallest=3).collect()), key=str)
    want = [(1, "A", "x", 1980, 3), (1, None, None, None, 3), (2, "A", None, 1980, 3), (3, "A", None, None, 3)]
    assert got == sorted(want, key=str)
    assert anonymous_release(citizens.limit(0)).count() == 0


def test_titles_are_taken_apart(spark):
    rows = [
        (1, " Kalomi (2) (1987)  ", "Action||Comedy|"), (2, "No year", None), (3, "(1999)", "(no genres listed)"), (4, "Late (1987) x", ""),
        (5, "Short (198)", "Drama"), (5, "Short (198)", "Drama"),
    ]
    movies = spark.createDataFrame(rows, "mid bigint, movie string, type string")
    assert [tuple(r) for r in clean_titles(movies).orderBy("movieid").collect()] == [
        (1, "Kalomi (2)", 1987, ["Action", "Comedy"]), (2, "No year", None, []), (3, "", 1999, []), (4, "Late (1987) x", None, []),
        (5, "Short (198)", None, ["Drama"]),
    ]


def test_warehouse_tables_hold_every_current_vote(spark, odd_dir, scratch):
    current = "SELECT DISTINCT ON (userid, movieid) * FROM ratings ORDER BY userid, movieid, timestamp DESC, rating DESC"
    votes = duck(odd_dir).execute(f"SELECT userid, movieid, rating, timestamp, movieid IN (SELECT mid FROM movies) FROM ({current})").fetchall()
    sink = FolderStore(scratch)
    for _ in range(2):  # A rerun gives the same tables.
        load_warehouse(spark, FolderStore(odd_dir, ".parquet"), sink)
        for name, known in (("votes", True), ("rejectedVotes", False)):
            want = Counter(row[:4] for row in votes if row[4] == known)
            assert want and Counter(map(tuple, sink.read(spark, name).collect())) == want

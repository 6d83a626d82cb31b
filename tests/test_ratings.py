"""Movie-rating analyses against DuckDB, plus hand-made catalogues for the join's multiplicity,
the genre substring test, year bounds, time zones and approximate answers."""

from __future__ import annotations

import datetime as dt

import pytest

from tallyframe.plans import ratings as R
from tests.oracle import assert_same, duck

EXACT = [
    (R.ratings_enriched, R.RATINGS_ENRICHED_SQL),
    (R.ratings_histogram, R.RATINGS_HISTOGRAM_SQL),
    (R.ratings_by_genres, R.RATINGS_BY_GENRES_SQL),
    (R.ratings_genre_by_year, R.RATINGS_GENRE_BY_YEAR_SQL),
    (R.ratings_genre_average, R.RATINGS_GENRE_AVERAGE_SQL),
    (R.ratings_orphan_votes, R.RATINGS_ORPHAN_VOTES_SQL),
    (R.ratings_by_single_genre, R.RATINGS_BY_SINGLE_GENRE_SQL),
    (R.ratings_user_genre_affinity, R.RATINGS_USER_GENRE_AFFINITY_SQL),
    (R.ratings_genre_trend, R.RATINGS_GENRE_TREND_SQL),
    (R.movies_duplicate_ids, R.MOVIES_DUPLICATE_IDS_SQL),
    (R.ratings_per_movie, R.RATINGS_PER_MOVIE_SQL),
    (R.ratings_top_movies, R.RATINGS_TOP_MOVIES_SQL),
    (R.ratings_votes_by_year, R.RATINGS_VOTES_BY_YEAR_SQL),
    (R.ratings_user_activity, R.RATINGS_USER_ACTIVITY_SQL),
    (R.ratings_monthly_activity, R.RATINGS_MONTHLY_ACTIVITY_SQL),
    (R.ratings_genre_votes_since, R.RATINGS_GENRE_VOTES_SINCE_SQL),
    (R.ratings_vote_times_text, R.RATINGS_VOTE_TIMES_TEXT_SQL),
    (R.ratings_vote_times_parsed, R.RATINGS_VOTE_TIMES_PARSED_SQL),
    (R.ratings_votes_by_user_bucket, R.RATINGS_VOTES_BY_USER_BUCKET_SQL),
    (R.ratings_store_scan, R.RATINGS_SCAN_SQL),
    (R.ratings_store_range_scan, R.RATINGS_SCAN_SQL),
    (R.movies_bucketed_scan, R.MOVIES_BUCKETED_SQL),
]


@pytest.mark.parametrize("job,sql", EXACT, ids=[j.__name__ for j, _ in EXACT])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_duckdb(spark, request, which, job, sql):
    tables = request.getfixturevalue(which)
    assert_same(job(spark, tables), tables, sql)


def _frames(spark, ratings, movies):
    r = spark.createDataFrame(ratings, "userid bigint, movieid bigint, rating double, timestamp bigint")
    m = spark.createDataFrame(movies, "mid bigint, movie string, type string")
    return r, m


def _epoch(y, mo=6, d=1):
    return int(dt.datetime(y, mo, d, tzinfo=dt.timezone.utc).timestamp())


def test_duplicate_title_doubles_and_unknown_title_drops(spark):
    r, m = _frames(
        spark,
        [(1, 10, 4.0, _epoch(2015)), (2, 10, 2.0, _epoch(2015)), (3, 99, 5.0, _epoch(2015))],
        [(10, "Twice (1990)", "Drama"), (10, "Twice (1990)", "Drama")],
    )
    assert R.votes(r, m).count() == 4
    assert [tuple(x) for x in R.rating_histogram(r, m).collect()] == [(4.0, 2), (2.0, 2)]
    per = R.ratings_by_title(r, m).first()
    assert (per.votes, per.avg_rating) == (4, 3.0)
    orphan = R.orphan_votes(r, m).collect()
    assert [(x.movieid, x.votes, x.users) for x in orphan] == [(99, 1, 1)]


def test_genre_substring_year_bounds(spark):
    r, m = _frames(
        spark,
        [
            (1, 1, 4.0, _epoch(2010)), (1, 1, 3.0, _epoch(2011)), (1, 1, 5.0, _epoch(2020)),
            (2, 2, 2.0, _epoch(2012)), (3, 3, 1.0, _epoch(2012)), (4, 4, 1.0, _epoch(2012)),
        ],
        [(1, "A", "Comedy"), (2, "B", "Action|Comedy"), (3, "C", "Tragicomedy"), (4, "D", None)],
    )
    by_year = {(x.type, x.year): x.numberofratings for x in R.genre_by_year(r, m, k=None).collect()}
    assert by_year == {("Comedy", 2011): 1, ("Comedy", 2020): 1, ("Action|Comedy", 2012): 1}
    avg = R.genre_average(r, m).first()
    assert (avg.avg_rating, avg.numberofratings) == (2.5, 2)


def test_genre_average_of_nothing_is_null_and_zero(spark):
    r, m = _frames(spark, [(1, 1, 4.0, _epoch(2000))], [(1, "A", "Comedy")])
    avg = R.genre_average(r, m).first()
    assert (avg.avg_rating, avg.numberofratings) == (None, 0)


def test_vote_time_ignores_session_time_zone(spark):
    r, m = _frames(spark, [(1, 1, 4.0, 1541320200), (1, 1, 4.0, 1541323800)], [(1, "A", "Comedy")])
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        times = sorted(x.time for x in R.votes(r, m).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert times == [dt.datetime(2018, 11, 4, 8, 30), dt.datetime(2018, 11, 4, 9, 30)]


def test_top_titles_need_min_votes(spark):
    rows = [(u, 1, 5.0, _epoch(2015)) for u in range(3)] + [(u, 2, 4.0, _epoch(2015)) for u in range(5)]
    r, m = _frames(spark, rows, [(1, "A", "X"), (2, "B", "Y")])
    got = [x.movieid for x in R.top_titles(r, m, min_votes=4).collect()]
    assert got == [2]


def test_approx_users_by_year_within_five_percent(spark, sf001):
    got = {x.year: x.users for x in R.ratings_approx_distinct_users_by_year(spark, sf001).collect()}
    con = duck(sf001)
    exact = dict(con.execute(
        "SELECT CAST(year(make_timestamp(timestamp * 1000000)) AS INT), count(DISTINCT userid) FROM ratings GROUP BY 1"
    ).fetchall())
    assert set(got) == set(exact)
    assert sum(abs(got[y] - exact[y]) <= 0.05 * exact[y] for y in exact) >= 0.95 * len(exact)


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_median_by_genres_within_rank_band(spark, request, which):
    tables = request.getfixturevalue(which)
    got = R.ratings_median_by_genres(spark, tables).collect()
    con = duck(tables)
    truth = {
        t: sorted(v)
        for t, v in con.execute(f"SELECT type, list(rating) FROM ({R.VOTES_SQL}) v GROUP BY 1").fetchall()
    }
    assert len(got) == len(truth)
    for row in got:
        vals = truth[row.type]
        n = len(vals)
        assert row.votes == n
        target = -(-n // 2)
        lo = sum(v < row.median_rating for v in vals) + 1
        hi = sum(v <= row.median_rating for v in vals)
        assert lo - 0.01 * n <= target <= hi + 0.01 * n


LARGE_CATALOGUE = [
    (R.ratings_histogram, R.RATINGS_HISTOGRAM_SQL),
    (R.ratings_by_genres, R.RATINGS_BY_GENRES_SQL),
    (R.ratings_genre_by_year, R.RATINGS_GENRE_BY_YEAR_SQL),
    (R.ratings_genre_average, R.RATINGS_GENRE_AVERAGE_SQL),
    (R.ratings_by_single_genre, R.RATINGS_BY_SINGLE_GENRE_SQL),
    (R.ratings_user_genre_affinity, R.RATINGS_USER_GENRE_AFFINITY_SQL),
    (R.ratings_genre_trend, R.RATINGS_GENRE_TREND_SQL),
    (R.ratings_enriched, R.RATINGS_ENRICHED_SQL),
    (R.ratings_orphan_votes, R.RATINGS_ORPHAN_VOTES_SQL),
]


@pytest.mark.parametrize("job,sql", LARGE_CATALOGUE, ids=[j.__name__ for j, _ in LARGE_CATALOGUE])
def test_same_answers_when_catalogue_is_too_large_to_broadcast(spark, odd_dir, monkeypatch, job, sql):
    import tallyframe.operators.joins as joins

    monkeypatch.setattr(joins, "BROADCAST_MAX_ROWS", 0)
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = job(spark, odd_dir)
        assert "BroadcastExchange" not in df._jdf.queryExecution().executedPlan().toString()
        assert_same(df, odd_dir, sql)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


def test_parse_timestamp_keeps_wall_clock_and_tolerates_junk(spark):
    import datetime as dt

    from tallyframe.functions import parse_timestamp

    # Made-up text values: a daylight-saving gap time in Los Angeles, junk and an impossible day.
    df = spark.createDataFrame([("2018-03-11 02:30:00",), ("junk",), ("2018-02-30 00:00:00",), (None,)], "t string")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        got = [r.x for r in df.select(parse_timestamp("t").alias("x")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == [dt.datetime(2018, 3, 11, 2, 30), None, None, None]


def test_tie_at_the_cut_keeps_the_smaller_key(spark):
    rows = [(u, m, 3.0, _epoch(2015)) for m, n in [(1, 3), (2, 2), (3, 2)] for u in range(n)]
    r, m = _frames(spark, rows, [(1, "A", "Drama"), (2, "B", "Comedy"), (3, "C", "Action")])
    got = [tuple(x) for x in R.votes_by_genres(r, m, k=2).collect()]
    assert got == [("Drama", 3), ("Action", 2)]


def test_empty_inputs(spark):
    r, m = _frames(spark, [], [])
    assert R.rating_histogram(r, m).count() == 0
    assert R.votes_by_genres(r, m).count() == 0
    avg = R.genre_average(r, m).first()
    assert (avg.avg_rating, avg.numberofratings) == (None, 0)

"""Movie-rating analyses: one row of ``ratings`` is one vote; ``movies`` is the title catalogue.

A *vote* pairs a ratings row with every movies row of equal id: a title listed twice counts
each vote twice and a vote for an unknown title is lost.  Vote times are epoch seconds read in
UTC, whatever the session time zone.

Scale.  Ratings are the largest table and their title ids are heavily skewed (one title holds
about a tenth of all votes).  Summaries by title attributes go through :func:`weighted_votes`:
when the per-title side is checked small it is broadcast, single votes meet it inside the scan
tasks, and each task reduces to its final groups before anything is shuffled; otherwise votes
are first reduced to one row per title (the partial aggregate absorbs the hot title) and that
table takes a shuffle join.  Counts are weighted by the number of catalogue rows per title,
which keeps the join's multiplicity exact.  The per-vote outputs (the enriched votes, the
per-genre median, the orphan votes) join through
:func:`~tallyframe.operators.joins.join_dimension`, which broadcasts the catalogue only after
checking its size and otherwise splits hot keys off the shuffle join.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.functions.dates import parse_timestamp
from tallyframe.functions.epoch import epoch_seconds_to_utc, utc_epoch_seconds
from tallyframe.operators.joins import has_at_most, join_dimension
from tallyframe.operators.layout import partition_count, partition_profile, report_partition_profile
from tallyframe.operators.merge import pick_per_key
from tallyframe.operators.ranking import top_k
from tallyframe.sources.store import FolderStore, Store
from tallyframe.sources.tables import read_table

DEFAULT_GENRE = "Comedy"
# Votes that make up a title's early reception.
EARLY_VOTES = 100
DEFAULT_SINCE = 2011
DEFAULT_UNTIL = 2019
DISTINCT_RSD = 0.01


def vote_year(ts: str = "timestamp"):
    """UTC calendar year of an epoch-seconds column."""
    return F.year(epoch_seconds_to_utc(ts)).cast("int")


def from_year(first_year: int, ts: str = "timestamp"):
    """Votes from 1 January of ``first_year`` (UTC) on, as a range on the stored epoch column
    so Parquet row groups outside it are skipped."""
    return F.col(ts) >= F.lit(utc_epoch_seconds(first_year))


def years_between(first_year: int, last_year: int, ts: str = "timestamp"):
    """Votes in the closed range of UTC calendar years, as a range on the epoch column."""
    return from_year(first_year, ts) & (F.col(ts) < F.lit(utc_epoch_seconds(last_year + 1)))


def titles(movies: DataFrame) -> DataFrame:
    """One row per distinct catalogue row: ``mid, movie, type, copies``."""
    return movies.groupBy("mid", "movie", "type").agg(F.count(F.lit(1)).alias("copies"))


def title_copies(movies: DataFrame) -> DataFrame:
    """Catalogue rows per title id: ``mid, copies``."""
    return movies.groupBy("mid").agg(F.count(F.lit(1)).alias("copies"))


def votes(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Every vote with its title, genres and UTC time (one row per matching catalogue row)."""
    catalogue = movies.select("mid", "movie", "type")
    joined = join_dimension(ratings, catalogue, F.col("movieid") == F.col("mid"))
    return joined.select(
        "userid", "movieid", "movie", "type", "rating",
        epoch_seconds_to_utc("timestamp").alias("time"),
    )


def weighted_votes(
    ratings: DataFrame,
    title_side: DataFrame,
    keys: list[Column] | None = None,
    catalogue: DataFrame | None = None,
) -> DataFrame:
    """Votes joined to per-title attributes, as rows that can be summed in any grouping.

    ``title_side`` has ``mid``, any title attributes and ``copies`` (catalogue rows per title).
    The result holds the title attributes, ``keys`` (expressions over the ratings columns) and
    two weights: ``w_n``, votes counted once per catalogue row, and ``w_s``, their ratings
    summed likewise.  Summing both over any grouping of those columns gives exact vote counts
    and rating sums of the join.

    When ``title_side`` is checked small, single votes meet a broadcast of it inside the scan
    tasks, and the caller's aggregate reduces each task to its final groups before anything is
    shuffled.  Otherwise votes are first reduced to one row per (title, keys), whose partial
    aggregate also absorbs hot titles, and that smaller table takes a shuffle join.

    ``catalogue``, when given, is a table with at least as many rows as ``title_side`` (the
    catalogue it was reduced from); counting it needs no shuffle, so it is the cheaper proof.
    """
    keys = keys or []
    attrs = [c for c in title_side.columns if c not in ("mid", "copies")]
    if has_at_most(title_side if catalogue is None else catalogue):
        per_vote = ratings.select("movieid", "rating", *keys)
        key_cols = [c for c in per_vote.columns if c not in ("movieid", "rating")]
        joined = per_vote.join(F.broadcast(title_side), F.col("movieid") == F.col("mid"))
        return joined.select(
            *attrs, *key_cols,
            F.col("copies").cast("bigint").alias("w_n"),
            (F.col("rating") * F.col("copies")).alias("w_s"),
        )
    per_title = ratings.groupBy("movieid", *keys).agg(
        F.count(F.lit(1)).alias("_n"), F.sum("rating").alias("_s")
    )
    key_cols = [c for c in per_title.columns if c not in ("movieid", "_n", "_s")]
    joined = per_title.join(title_side, F.col("movieid") == F.col("mid"))
    return joined.select(
        *attrs, *key_cols,
        (F.col("_n") * F.col("copies")).alias("w_n"),
        (F.col("_s") * F.col("copies")).alias("w_s"),
    )


def rating_histogram(ratings: DataFrame, movies: DataFrame, k: int | None = 20) -> DataFrame:
    """Votes per rating value, highest rating first; the first ``k`` rows (``None``: all)."""
    weighted = weighted_votes(ratings, title_copies(movies), [F.col("rating").alias("value")], movies)
    counted = weighted.groupBy(F.col("value").alias("rating")).agg(F.sum("w_n").alias("count"))
    return top_k(counted, [F.desc_nulls_last("rating")], k)


def votes_by_genres(ratings: DataFrame, movies: DataFrame, k: int | None = 10) -> DataFrame:
    """Votes per whole genre string (not split), most first; the first ``k`` rows."""
    genres = titles(movies).select("mid", "type", "copies")
    counted = weighted_votes(ratings, genres, catalogue=movies).groupBy("type").agg(F.sum("w_n").alias("count"))
    return top_k(counted, [F.desc("count"), F.asc_nulls_first("type")], k)


def _genre_titles(movies: DataFrame, genre: str) -> DataFrame:
    # Literal, case-sensitive substring; a NULL genre list never matches.
    return titles(movies).where(F.col("type").contains(genre)).select("mid", "type", "copies")


def genre_by_year(
    ratings: DataFrame,
    movies: DataFrame,
    genre: str = DEFAULT_GENRE,
    since: int = DEFAULT_SINCE,
    k: int | None = 10,
) -> DataFrame:
    """Mean rating and votes per genre string containing ``genre`` and vote year from ``since``.

    Latest year first, then best mean, then genre string; the first ``k`` rows.
    """
    recent = ratings.where(from_year(since))
    weighted = weighted_votes(recent, _genre_titles(movies, genre), [vote_year().alias("year")], movies)
    summary = weighted.groupBy("type", "year").agg(
        F.sum("w_s").alias("_s"), F.sum("w_n").alias("numberofratings")
    )
    summary = summary.select(
        "type", "year", (F.col("_s") / F.col("numberofratings")).alias("avg_rating"), "numberofratings"
    )
    order = [F.desc("year"), F.desc_nulls_last("avg_rating"), F.asc_nulls_first("type")]
    return top_k(summary, order, k)


def genre_average(
    ratings: DataFrame,
    movies: DataFrame,
    genre: str = DEFAULT_GENRE,
    since: int = DEFAULT_SINCE,
    until: int = DEFAULT_UNTIL,
) -> DataFrame:
    """One row: mean rating and vote count of ``genre`` titles over closed years
    [``since``, ``until``]; ``(NULL, 0)`` when no vote qualifies."""
    weighted = weighted_votes(
        ratings.where(years_between(since, until)), _genre_titles(movies, genre), catalogue=movies
    )
    total = weighted.agg(F.sum("w_s").alias("_s"), F.sum("w_n").alias("_n"))
    return total.select(
        F.try_divide(F.col("_s"), F.col("_n")).alias("avg_rating"),
        F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("numberofratings"),
    )


def votes_by_single_genre(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Votes and mean rating per single genre: a title's genre list is split on ``|`` and its
    votes count once for each genre it lists.  Titles with no genre list give no genre.

    Only the catalogue is split (one row per title and genre); votes are weighted onto it.
    """
    per_genre = titles(movies).select(
        "mid", F.explode(F.split(F.col("type"), r"\|")).alias("genre"), "copies"
    )
    summary = weighted_votes(ratings, per_genre).groupBy("genre").agg(
        F.sum("w_s").alias("_s"), F.sum("w_n").alias("votes")
    )
    return summary.select("genre", "votes", (F.col("_s") / F.col("votes")).alias("avg_rating")).orderBy(
        F.desc("votes"), F.asc("genre")
    )


def genre_trend(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per single genre and UTC vote year: votes, mean rating and ``share``, those votes over
    all of that year's votes for catalogue titles (a title with several genres counts toward
    each), to see genres rise and fall."""
    per_genre = titles(movies).select(
        "mid", F.explode(F.split(F.col("type"), r"\|")).alias("genre"), "copies"
    )
    year = [vote_year().alias("year")]
    by_genre = weighted_votes(ratings, per_genre, year).groupBy("genre", "year").agg(
        F.sum("w_n").alias("votes"), F.sum("w_s").alias("_s")
    )
    totals = weighted_votes(ratings, title_copies(movies), year, movies).groupBy("year").agg(
        F.sum("w_n").alias("_total")
    )
    joined = by_genre.join(totals, "year")
    return joined.select(
        "genre", "year", "votes",
        (F.col("_s") / F.col("votes")).alias("avg_rating"),
        (F.col("votes") / F.col("_total")).alias("share"),
    )


def user_genre_affinity(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per user and single genre: the user's votes for titles listing the genre, the mean rating
    they give it, and ``share``, those votes over all of the user's votes for catalogue titles
    (a title with several genres counts toward each, so shares can sum past 1).

    Both sides are reduced per user first (per user and genre, and per user), so even a user
    with a large share of all votes meets the join as one row per genre.
    """
    per_genre = titles(movies).select(
        "mid", F.explode(F.split(F.col("type"), r"\|")).alias("genre"), "copies"
    )
    by_genre = weighted_votes(ratings, per_genre, [F.col("userid")]).groupBy("userid", "genre").agg(
        F.sum("w_n").alias("votes"), F.sum("w_s").alias("_s")
    )
    totals = weighted_votes(ratings, title_copies(movies), [F.col("userid")], movies).groupBy("userid").agg(
        F.sum("w_n").alias("_total")
    )
    joined = by_genre.join(totals, "userid")
    return joined.select(
        "userid", "genre", "votes",
        (F.col("_s") / F.col("votes")).alias("avg_rating"),
        (F.col("votes") / F.col("_total")).alias("share"),
    )


def orphan_votes(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per title id absent from the catalogue: its votes and distinct voters.

    The anti-join runs first, against the catalogue's distinct ids (broadcast when their count
    is checked small, so known votes are dropped inside the scan tasks); only the few lost
    votes are then aggregated.
    """
    known = movies.select(F.col("mid").alias("movieid")).distinct()
    lost = join_dimension(ratings.select("movieid", "userid"), known, "movieid", "left_anti", bound=movies)
    return lost.groupBy("movieid").agg(
        F.count(F.lit(1)).alias("votes"), F.countDistinct("userid").alias("users")
    )


def duplicate_ids(movies: DataFrame) -> DataFrame:
    """Title ids listed more than once, with their number of rows."""
    counted = movies.groupBy("mid").agg(F.count(F.lit(1)).alias("copies"))
    return counted.where(F.col("copies") >= 2)


def ratings_by_title(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Votes and mean rating per catalogue row (``movieid, movie, type``); titles without
    votes give no row.  A title listed twice shows doubled votes and the same mean."""
    per_title = ratings.groupBy("movieid").agg(
        F.sum("rating").alias("s"), F.count(F.lit(1)).alias("n")
    )
    joined = per_title.join(titles(movies), F.col("movieid") == F.col("mid"))
    return joined.select(
        "movieid", "movie", "type",
        (F.col("n") * F.col("copies")).alias("votes"),
        (F.col("s") / F.col("n")).alias("avg_rating"),
    )


def top_titles(
    ratings: DataFrame, movies: DataFrame, min_votes: int = 100, k: int | None = 10
) -> DataFrame:
    """The best-rated titles with at least ``min_votes`` votes; the first ``k``."""
    qualified = ratings_by_title(ratings, movies).where(F.col("votes") >= min_votes)
    order = [F.desc("avg_rating"), F.desc("votes"), F.asc("movieid"), F.asc_nulls_first("movie")]
    return top_k(qualified, order, k)


def votes_by_year(ratings: DataFrame) -> DataFrame:
    """Per UTC vote year: votes, distinct voters, mean rating; year ascending.  No join, so
    votes for unknown titles count."""
    summary = ratings.groupBy(vote_year().alias("year")).agg(
        F.count(F.lit(1)).alias("votes"),
        F.countDistinct("userid").alias("users"),
        F.avg("rating").alias("avg_rating"),
    )
    return summary.orderBy("year")


def monthly_activity(ratings: DataFrame) -> DataFrame:
    """Per UTC calendar month of voting: votes, distinct voters and mean rating, in month order.
    No join, so votes for unknown titles count."""
    month = F.date_trunc("month", epoch_seconds_to_utc("timestamp")).cast("date").alias("month")
    summary = ratings.groupBy(month).agg(
        F.count(F.lit(1)).alias("votes"),
        F.countDistinct("userid").alias("users"),
        F.avg("rating").alias("avg_rating"),
    )
    return summary.orderBy("month")


def user_activity(ratings: DataFrame) -> DataFrame:
    """Per user: votes, distinct titles, mean rating, first and last vote time (UTC)."""
    summary = ratings.groupBy("userid").agg(
        F.count(F.lit(1)).alias("votes"),
        F.countDistinct("movieid").alias("titles"),
        F.avg("rating").alias("avg_rating"),
        F.min("timestamp").alias("_first"),
        F.max("timestamp").alias("_last"),
    )
    return summary.select(
        "userid", "votes", "titles", "avg_rating",
        epoch_seconds_to_utc("_first").alias("first_vote"),
        epoch_seconds_to_utc("_last").alias("last_vote"),
    )


def current_votes(ratings: DataFrame) -> DataFrame:
    """Each user's current vote per title: the latest one; among votes at the same time, the
    highest rating.  Equal to what merging every vote into a keyed table leaves behind."""
    return pick_per_key(ratings, ["userid", "movieid"], F.struct(-F.col("timestamp"), -F.col("rating")))


def rating_drift(ratings: DataFrame, first: int = EARLY_VOTES) -> DataFrame:
    """Per title the mean rating of its ``first`` votes, that of all later ones, and the drift
    from one to the other (NULL without later votes).

    Only the first votes are put in order: every task trims its share of a title's votes before
    they are shuffled, and the later votes are what the title's totals leave over.
    """
    in_order = Window.partitionBy("movieid").orderBy("timestamp", "userid", "rating")
    early = ratings.withColumn("_place", F.row_number().over(in_order)).where(F.col("_place") <= first)
    early = early.groupBy("movieid").agg(F.count("*").alias("early_votes"), F.sum("rating").alias("_early"))
    totals = ratings.groupBy("movieid").agg(F.count("*").alias("_votes"), F.sum("rating").alias("_sum"))
    later_votes = F.col("_votes") - F.col("early_votes")
    early_avg = F.col("_early") / F.col("early_votes")
    later_avg = F.try_divide(F.col("_sum") - F.col("_early"), later_votes)
    return totals.join(early, "movieid").select(
        "movieid", "early_votes", later_votes.alias("later_votes"), early_avg.alias("early_avg"), later_avg.alias("later_avg"),
        (later_avg - early_avg).alias("drift"),
    )


def approx_distinct_users_by_year(ratings: DataFrame) -> DataFrame:
    """Estimated distinct voters per UTC vote year (HyperLogLog++)."""
    return ratings.groupBy(vote_year().alias("year")).agg(
        F.approx_count_distinct("userid", rsd=DISTINCT_RSD).alias("users")
    )


def median_by_genres(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per whole genre string: vote count and median rating (the lower one of an even count).

    Votes are first counted per genre string and rating value; the median is then read off
    that small table, so it is exact and no genre's votes gather in one task.
    """
    titles = movies.groupBy("mid", "type").agg(F.count(F.lit(1)).alias("copies"))
    weighted = weighted_votes(ratings, titles, [F.col("rating").alias("value")], catalogue=movies)
    counts = weighted.groupBy("type", "value").agg(F.sum("w_n").alias("n"))
    of_type = Window.partitionBy("type")
    ranked = counts.select(
        "type", "value",
        F.sum("n").over(of_type.orderBy("value")).alias("up_to"),
        F.sum("n").over(of_type).alias("votes"),
    )
    return ranked.where(F.col("up_to") * 2 >= F.col("votes")).groupBy("type").agg(
        F.max("votes").alias("votes"), F.min("value").alias("median_rating")
    )


# ---------------------------------------------------------------------------------------------
# The ratings job: read from a store, profile, write summary tables
# ---------------------------------------------------------------------------------------------


def report_partitions(label: str, df: DataFrame, report: Callable[[str], None] = print) -> None:
    """Report how ``df`` is spread over partitions."""
    report_partition_profile(df, label, report)


def write_rating_counts(
    spark: SparkSession, source: Store, sink: Store, report: Callable[[str], None] = print
) -> DataFrame:
    """Read ratings and movies from ``source``, report their partitions, and replace table
    ``countRatings`` in ``sink`` with votes per rating value (every value).  Returns the table
    as written."""
    ratings, movies = source.read(spark, "ratings"), source.read(spark, "movies")
    report_partitions("ratings", ratings, report)
    report_partitions("movies", movies, report)
    sink.replace(rating_histogram(ratings, movies, k=None), "countRatings")
    return sink.read(spark, "countRatings")


def write_genre_counts(spark: SparkSession, source: Store, sink: Store) -> DataFrame:
    """Replace table ``countType`` in ``sink`` with votes per whole genre string (every group).
    Returns the table as written."""
    ratings, movies = source.read(spark, "ratings"), source.read(spark, "movies")
    sink.replace(votes_by_genres(ratings, movies, k=None), "countType")
    return sink.read(spark, "countType")


# ---------------------------------------------------------------------------------------------
# Jobs over a folder of tables
# ---------------------------------------------------------------------------------------------


def _tables(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "ratings"), read_table(spark, tables_dir, "movies")


def ratings_rating_drift(spark: SparkSession, tables_dir: str, first: int = EARLY_VOTES) -> DataFrame:
    """Per title, the mean rating of its first hundred votes against that of its later votes."""
    return rating_drift(read_table(spark, tables_dir, "ratings"), first)


def ratings_enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vote with its title, genres and UTC time (one row per matching catalogue row)."""
    return votes(*_tables(spark, tables_dir))


def ratings_histogram(spark: SparkSession, tables_dir: str, k: int | None = 20) -> DataFrame:
    """Votes per rating value, highest rating first; the first ``k`` rows (``None``: all)."""
    return rating_histogram(*_tables(spark, tables_dir), k=k)


def ratings_by_genres(spark: SparkSession, tables_dir: str, k: int | None = 10) -> DataFrame:
    """Votes per whole genre string (not split), most first; the first ``k`` rows."""
    return votes_by_genres(*_tables(spark, tables_dir), k=k)


def ratings_genre_by_year(
    spark: SparkSession, tables_dir: str, genre: str = DEFAULT_GENRE, since: int = DEFAULT_SINCE,
    k: int | None = 10,
) -> DataFrame:
    """Mean rating and votes per genre string containing ``genre`` and vote year from ``since``."""
    return genre_by_year(*_tables(spark, tables_dir), genre=genre, since=since, k=k)


def ratings_genre_average(
    spark: SparkSession, tables_dir: str, genre: str = DEFAULT_GENRE, since: int = DEFAULT_SINCE,
    until: int = DEFAULT_UNTIL,
) -> DataFrame:
    """One row: mean rating and vote count of ``genre`` titles over closed years [``since``,
    ``until``]; ``(NULL, 0)`` when no vote qualifies."""
    return genre_average(*_tables(spark, tables_dir), genre=genre, since=since, until=until)


def genre_votes_since(
    ratings: DataFrame, movies: DataFrame, genre: str = DEFAULT_GENRE, since: int = DEFAULT_SINCE
) -> DataFrame:
    """Single votes from ``since`` on for titles whose genre list contains ``genre``: a test on
    the votes (time, pushed to the scan) and one on the catalogue (genre), joined."""
    joined = votes(ratings.where(from_year(since)), movies)
    return joined.where(F.col("type").contains(genre))


def vote_times_as_text(ratings: DataFrame, fmt: str = "yyyy-MM-dd HH:mm:ss") -> DataFrame:
    """Each vote with its time written as UTC text."""
    return ratings.select(
        "userid", "movieid", "rating", F.date_format(epoch_seconds_to_utc("timestamp"), fmt).alias("time_text")
    )


def vote_times_parsed(ratings: DataFrame) -> DataFrame:
    """Each vote with its time written as UTC text and parsed back: the round trip of epoch
    seconds through text, which gives exactly the UTC wall-clock time."""
    as_text = vote_times_as_text(ratings)
    return as_text.select("userid", "movieid", "rating", parse_timestamp("time_text").alias("time"))


def votes_by_user_bucket(ratings: DataFrame, n: int = 16) -> DataFrame:
    """Votes per bucket ``abs(userid) % n``: how evenly a modulo split of users spreads votes."""
    bucket = (F.abs(F.col("userid")) % F.lit(n)).cast("int").alias("bucket")
    return ratings.groupBy(bucket).agg(F.count(F.lit(1)).alias("votes")).orderBy("bucket")


def ratings_genre_votes_since(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Single votes from ``since`` on for titles whose genre list contains ``genre``: a test on the
    votes (time, pushed to the scan) and one on the catalogue (genre), joined."""
    return genre_votes_since(*_tables(spark, tables_dir))


def ratings_vote_times_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vote with its time written as UTC text."""
    return vote_times_as_text(read_table(spark, tables_dir, "ratings"))


def ratings_vote_times_parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vote with its time written as UTC text and parsed back: the round trip of epoch seconds
    through text, which gives exactly the UTC wall-clock time."""
    return vote_times_parsed(read_table(spark, tables_dir, "ratings"))


def ratings_votes_by_user_bucket(spark: SparkSession, tables_dir: str, n: int = 16) -> DataFrame:
    """Votes per bucket ``abs(userid) % n``: how evenly a modulo split of users spreads votes."""
    return votes_by_user_bucket(read_table(spark, tables_dir, "ratings"), n)


def ratings_by_single_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Votes and mean rating per single genre: a title's genre list is split on ``|`` and its votes
    count once for each genre it lists. Titles with no genre list give no genre."""
    return votes_by_single_genre(*_tables(spark, tables_dir))


def ratings_genre_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per single genre and UTC year: votes, mean rating and share of the year's votes."""
    return genre_trend(*_tables(spark, tables_dir))


def ratings_user_genre_affinity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user and single genre: votes, mean rating and share of the user's votes."""
    return user_genre_affinity(*_tables(spark, tables_dir))


def ratings_orphan_votes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per title id absent from the catalogue: its votes and distinct voters."""
    return orphan_votes(*_tables(spark, tables_dir))


def movies_duplicate_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Title ids listed more than once, with their number of rows."""
    return duplicate_ids(read_table(spark, tables_dir, "movies"))


def ratings_per_movie(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Votes and mean rating per catalogue row (``movieid, movie, type``); titles without votes
    give no row. A title listed twice shows doubled votes and the same mean."""
    return ratings_by_title(*_tables(spark, tables_dir))


def ratings_top_movies(
    spark: SparkSession, tables_dir: str, min_votes: int = 100, k: int | None = 10
) -> DataFrame:
    """The best-rated titles with at least ``min_votes`` votes; the first ``k``."""
    return top_titles(*_tables(spark, tables_dir), min_votes=min_votes, k=k)


def ratings_votes_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC vote year: votes, distinct voters, mean rating; year ascending. No join, so votes
    for unknown titles count."""
    return votes_by_year(read_table(spark, tables_dir, "ratings"))


def ratings_monthly_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC calendar month of voting: votes, distinct voters and mean rating, in month order. No
    join, so votes for unknown titles count."""
    return monthly_activity(read_table(spark, tables_dir, "ratings"))


def ratings_user_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user: votes, distinct titles, mean rating, first and last vote time (UTC)."""
    return user_activity(read_table(spark, tables_dir, "ratings"))


def ratings_approx_distinct_users_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct voters per UTC vote year (HyperLogLog++)."""
    return approx_distinct_users_by_year(read_table(spark, tables_dir, "ratings"))


def ratings_median_by_genres(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per whole genre string: exact vote count and approximate median rating."""
    return median_by_genres(*_tables(spark, tables_dir))


def ratings_partition_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per non-empty partition of the loaded ratings; reports the partition count."""
    loaded = read_table(spark, tables_dir, "ratings")
    print(f"ratings: {partition_count(loaded)} partitions")
    return partition_profile(loaded)


def _folder_store(tables_dir: str) -> FolderStore:
    return FolderStore(tables_dir, ".parquet")


def ratings_store_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole ratings table read through the store interface."""
    return _folder_store(tables_dir).read(spark, "ratings")


def ratings_store_range_scan(
    spark: SparkSession, tables_dir: str, column: str = "userid", lower: int = 0,
    upper: int = 1000, n: int = 16,
) -> DataFrame:
    """The ratings table read as ``n`` ranges of ``column``; the bounds never filter."""
    return _folder_store(tables_dir).read_ranges(spark, "ratings", column, lower, upper, n)


def movies_bucketed_scan(spark: SparkSession, tables_dir: str, n: int = 16) -> DataFrame:
    """The movies table plus ``bucket``: rows numbered by ``mid``, modulo ``n``."""
    return _folder_store(tables_dir).read_bucketed(spark, "movies", "mid", n)


# ---------------------------------------------------------------------------------------------
# The same answers in DuckDB SQL over the raw ``ratings`` and ``movies`` tables
# ---------------------------------------------------------------------------------------------

VOTES_SQL = (
    "SELECT userid, movieid, movie, type, rating, make_timestamp(r.timestamp * 1000000) AS time "
    "FROM ratings AS r JOIN movies AS m ON r.movieid = m.mid"
)
RATINGS_ENRICHED_SQL = VOTES_SQL
RATINGS_HISTOGRAM_SQL = (
    f"SELECT rating, count(*) AS count FROM ({VOTES_SQL}) AS v GROUP BY 1 "
    "ORDER BY 1 DESC NULLS LAST LIMIT 20"
)
RATINGS_BY_GENRES_SQL = (
    f"SELECT type, count(*) AS count FROM ({VOTES_SQL}) AS v GROUP BY 1 "
    "ORDER BY 2 DESC, 1 NULLS FIRST LIMIT 10"
)
RATINGS_GENRE_BY_YEAR_SQL = (
    "SELECT type, CAST(year(time) AS INT) AS year, avg(rating) AS avg_rating, "
    f"count(*) AS numberofratings FROM ({VOTES_SQL}) AS v "
    "WHERE year(time) >= 2011 AND contains(type, 'Comedy') GROUP BY 1, 2 "
    "ORDER BY 2 DESC, 3 DESC NULLS LAST, 1 LIMIT 10"
)
RATINGS_GENRE_AVERAGE_SQL = (
    f"SELECT avg(rating) AS avg_rating, count(*) AS numberofratings FROM ({VOTES_SQL}) AS v "
    "WHERE year(time) BETWEEN 2011 AND 2019 AND contains(type, 'Comedy')"
)
RATINGS_GENRE_VOTES_SINCE_SQL = (
    f"SELECT * FROM ({VOTES_SQL}) AS v WHERE year(time) >= 2011 AND contains(type, 'Comedy')"
)
RATINGS_VOTE_TIMES_TEXT_SQL = (
    "SELECT userid, movieid, rating, strftime(make_timestamp(timestamp * 1000000), '%Y-%m-%d %H:%M:%S') "
    "AS time_text FROM ratings"
)
RATINGS_VOTE_TIMES_PARSED_SQL = (
    "SELECT userid, movieid, rating, make_timestamp(timestamp * 1000000) AS time FROM ratings"
)
RATINGS_VOTES_BY_USER_BUCKET_SQL = (
    "SELECT CAST(abs(userid) % 16 AS INT) AS bucket, count(*) AS votes FROM ratings GROUP BY 1"
)
RATINGS_BY_SINGLE_GENRE_SQL = (
    f"SELECT g AS genre, count(*) AS votes, avg(rating) AS avg_rating FROM ({VOTES_SQL}) AS v, "
    "unnest(string_split(type, '|')) AS u(g) GROUP BY 1"
)
RATINGS_GENRE_TREND_SQL = (
    f"WITH v AS ({VOTES_SQL}), "
    "g AS (SELECT u.g AS genre, CAST(year(time) AS INT) AS year, count(*) AS votes, "
    "avg(rating) AS avg_rating FROM v, unnest(string_split(type, '|')) AS u(g) GROUP BY 1, 2), "
    "t AS (SELECT CAST(year(time) AS INT) AS year, count(*) AS total FROM v GROUP BY 1) "
    "SELECT genre, g.year, votes, avg_rating, votes / total AS share FROM g JOIN t ON g.year = t.year"
)
RATINGS_USER_GENRE_AFFINITY_SQL = (
    f"WITH v AS ({VOTES_SQL}), "
    "g AS (SELECT userid, u.g AS genre, count(*) AS votes, avg(rating) AS avg_rating "
    "FROM v, unnest(string_split(type, '|')) AS u(g) GROUP BY 1, 2), "
    "t AS (SELECT userid, count(*) AS total FROM v GROUP BY 1) "
    "SELECT g.userid, genre, votes, avg_rating, votes / total AS share FROM g JOIN t ON g.userid = t.userid"
)
RATINGS_ORPHAN_VOTES_SQL = (
    "SELECT movieid, count(*) AS votes, count(DISTINCT userid) AS users FROM ratings "
    "WHERE movieid NOT IN (SELECT mid FROM movies) GROUP BY 1"
)
MOVIES_DUPLICATE_IDS_SQL = (
    "SELECT mid, count(*) AS copies FROM movies GROUP BY 1 HAVING count(*) >= 2"
)
RATINGS_PER_MOVIE_SQL = (
    f"SELECT movieid, movie, type, count(*) AS votes, avg(rating) AS avg_rating "
    f"FROM ({VOTES_SQL}) AS v GROUP BY 1, 2, 3"
)
RATINGS_TOP_MOVIES_SQL = (
    f"SELECT * FROM ({RATINGS_PER_MOVIE_SQL}) AS t WHERE votes >= 100 "
    "ORDER BY avg_rating DESC, votes DESC, movieid, movie LIMIT 10"
)
RATINGS_VOTES_BY_YEAR_SQL = (
    "SELECT CAST(year(make_timestamp(timestamp * 1000000)) AS INT) AS year, count(*) AS votes, "
    "count(DISTINCT userid) AS users, avg(rating) AS avg_rating FROM ratings GROUP BY 1"
)
RATINGS_SCAN_SQL = "SELECT * FROM ratings"
MOVIES_BUCKETED_SQL = (
    "SELECT mid, movie, type, CAST(row_number() OVER (ORDER BY mid) % 16 AS INT) AS bucket FROM movies"
)
RATINGS_LATEST_VOTE_UPSERT_SQL = (
    "SELECT userid, movieid, rating, timestamp FROM (SELECT *, row_number() OVER ("
    "PARTITION BY userid, movieid ORDER BY timestamp DESC, rating DESC) AS place FROM ratings) AS r "
    "WHERE place = 1"
)
RATINGS_MONTHLY_ACTIVITY_SQL = (
    "SELECT CAST(date_trunc('month', make_timestamp(timestamp * 1000000)) AS DATE) AS month, "
    "count(*) AS votes, count(DISTINCT userid) AS users, avg(rating) AS avg_rating FROM ratings GROUP BY 1"
)
RATINGS_USER_ACTIVITY_SQL = (
    "SELECT userid, count(*) AS votes, count(DISTINCT movieid) AS titles, "
    "avg(rating) AS avg_rating, make_timestamp(min(timestamp) * 1000000) AS first_vote, "
    "make_timestamp(max(timestamp) * 1000000) AS last_vote FROM ratings GROUP BY 1"
)
RATINGS_RATING_DRIFT_SQL = """
SELECT movieid, count(*) FILTER (place <= 100) AS early_votes, count(*) FILTER (place > 100) AS later_votes,
  avg(rating) FILTER (place <= 100) AS early_avg, avg(rating) FILTER (place > 100) AS later_avg,
  avg(rating) FILTER (place > 100) - avg(rating) FILTER (place <= 100) AS drift
FROM (SELECT *, row_number() OVER (PARTITION BY movieid ORDER BY timestamp, userid, rating) AS place FROM ratings) AS r GROUP BY 1
"""

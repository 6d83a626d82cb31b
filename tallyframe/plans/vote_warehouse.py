"""Loading raw votes and the title catalogue into clean tables for later reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.operators.joins import join_dimension
from tallyframe.operators.lineage import cut_lineage
from tallyframe.plans.ratings import current_votes
from tallyframe.sources.store import Store
from tallyframe.sources.tables import read_table

# A title's text may end in its release year.
YEAR_AT_END = r"\((\d{4})\)\z"
NO_GENRES = "(no genres listed)"


def genre_list(genres: str) -> Column:
    """The genres between ``|`` signs, in order; none for NULL or ``(no genres listed)``."""
    parts = F.filter(F.split(genres, r"\|"), lambda part: part != "")
    return F.when(F.col(genres) == NO_GENRES, F.array().cast("array<string>")).otherwise(F.coalesce(parts, F.array().cast("array<string>")))


def clean_titles(movies: DataFrame) -> DataFrame:
    """``movieid, title, release_year, genres``, one row per title id."""
    once = movies.groupBy("mid").agg(F.min(F.struct("movie", "type")).alias("row"))
    text = once.select("mid", F.trim("row.movie").alias("text"), F.col("row.type").alias("type"))
    year = F.regexp_extract("text", YEAR_AT_END, 1)
    return text.select(
        F.col("mid").alias("movieid"), F.trim(F.regexp_replace("text", YEAR_AT_END, "")).alias("title"),
        F.when(year != "", year).cast("int").alias("release_year"), genre_list("type").alias("genres"),
    )


def clean_tables(ratings: DataFrame, movies: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Titles with the number and mean of their votes, current votes on them, and current votes
    on titles that ``movies`` lacks.

    A user's latest vote on a title is current; at equal times, the highest.
    """
    titles = cut_lineage(clean_titles(movies))
    ids = titles.select("movieid")
    votes = cut_lineage(current_votes(ratings.select("userid", "movieid", "rating", "timestamp")))
    known, unknown = (join_dimension(votes, ids, "movieid", how, bound=titles).select(*votes.columns) for how in ("left_semi", "left_anti"))
    totals = known.groupBy("movieid").agg(F.count("*").alias("votes"), F.avg("rating").alias("avg_rating"))
    summed = titles.join(totals, "movieid", "left").withColumn("votes", F.coalesce("votes", F.lit(0).cast("bigint")))
    return summed, known, unknown


def load_warehouse(spark: SparkSession, source: Store, sink: Store) -> DataFrame:
    """Replace tables ``titles``, ``votes`` and ``rejectedVotes``, and return the titles."""
    tables = clean_tables(source.read(spark, "ratings"), source.read(spark, "movies"))
    for name, table in zip(("titles", "votes", "rejectedVotes"), tables):
        sink.replace(table, name)
    return sink.read(spark, "titles")


def ratings_title_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every title with its release year, genres, current votes and their mean."""
    return clean_tables(read_table(spark, tables_dir, "ratings"), read_table(spark, tables_dir, "movies"))[0]


TITLE_TABLE_SQL = r"""
WITH current AS (
  SELECT DISTINCT ON (userid, movieid) * FROM ratings ORDER BY userid, movieid, timestamp DESC, rating DESC
), totals AS (SELECT movieid, count(*) AS votes, avg(rating) AS avg_rating FROM current GROUP BY 1),
titles AS (SELECT DISTINCT mid, trim(movie, ' ') AS text, type FROM movies)
SELECT mid AS movieid, trim(regexp_replace(text, '\(\d{4}\)$', ''), ' ') AS title,
  TRY_CAST(regexp_extract(text, '\((\d{4})\)$', 1) AS INT) AS release_year,
  CASE WHEN type IS NULL OR type = '(no genres listed)' THEN [] ELSE list_filter(string_split(type, '|'), lambda g: g != '') END AS genres,
  coalesce(votes, 0) AS votes, avg_rating
FROM titles LEFT JOIN totals ON movieid = mid
"""

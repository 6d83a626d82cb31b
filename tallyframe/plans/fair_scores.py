"""Title scores in which careless raters count less.

A title's score is the mean of its ratings, weighted by user.  A user's weight falls with the
mean squared difference between the user's ratings and the scores.  Each follows from the other,
so they are computed in turn until the scores settle.  Every pass lowers the sum over all users
of their votes times ``log(0.5 + difference)``, which is why the passes can't go in circles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.operators.joins import join_dimension
from tallyframe.operators.lineage import cut_lineage
from tallyframe.plans.similar_titles import catalogue_votes
from tallyframe.sources.store import Store
from tallyframe.sources.tables import read_table

# Added to every user's difference, so that nobody's weight grows without bound.
LEAST_DIFFERENCE = 0.5
TOLERANCE = 1e-6


def user_weights(votes: DataFrame, titles: DataFrame) -> DataFrame:
    """``userid, votes, weight`` from how far each user's ratings are from the titles' scores."""
    off = F.col("rating") - F.col("score")
    rated = join_dimension(votes, titles.select("movieid", "score"), "movieid")
    users = rated.groupBy("userid").agg(F.count("*").alias("votes"), F.avg(off * off).alias("difference"))
    return users.select("userid", "votes", (1 / (LEAST_DIFFERENCE + F.col("difference"))).alias("weight"))


def settled_scores(votes: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """``movieid, votes, avg_rating, low, high, score`` once no score moves by more than
    ``tolerance``.  ``votes`` holds one ``rating`` per ``userid`` and ``movieid``.

    A pass reads the votes twice and shuffles only partial sums per user and title while both
    are few enough to broadcast.
    """
    users = cut_lineage(votes.select("userid").distinct())
    plain = votes.groupBy("movieid").agg(
        F.count("*").alias("votes"), F.avg("rating").alias("avg_rating"), F.min("rating").alias("low"), F.max("rating").alias("high")
    )
    titles = cut_lineage(plain.withColumn("score", F.col("avg_rating")))
    moved = float("inf")
    while moved > tolerance:
        weights = user_weights(votes, titles).select("userid", "weight")
        weighted = join_dimension(votes, weights, "userid", bound=users)
        sums = weighted.groupBy("movieid").agg((F.sum(F.col("weight") * F.col("rating")) / F.sum("weight")).alias("mean"))
        # Rounding must not carry a mean past the ratings it is made of.
        score = F.least("high", F.greatest("low", "mean"))
        scored = join_dimension(titles, sums, "movieid", bound=titles)
        step = cut_lineage(scored.select(*titles.columns[:-1], score.alias("score"), F.abs(score - F.col("score")).alias("moved")))
        moved = step.agg(F.max("moved")).first()[0] or 0.0
        titles = step.drop("moved")
    return titles


def fair_scores(ratings: DataFrame, movies: DataFrame, tolerance: float = TOLERANCE) -> tuple[DataFrame, DataFrame]:
    """Per title with votes ``movieid, movie, votes, avg_rating, score``, and per user
    ``userid, votes, weight``.

    A user's latest vote on a title counts; votes on titles that ``movies`` lacks don't.
    """
    votes = cut_lineage(catalogue_votes(ratings, movies))
    titles = settled_scores(votes, tolerance)
    names = movies.groupBy(F.col("mid").alias("movieid")).agg(F.min("movie").alias("movie"))
    named = join_dimension(titles, names, "movieid", bound=movies)
    return named.select("movieid", "movie", "votes", "avg_rating", "score"), user_weights(votes, titles)


def store_fair_scores(spark: SparkSession, source: Store, sink: Store) -> DataFrame:
    """Score the titles of ``source`` and write every user's weight to table ``userWeights``."""
    scores, weights = fair_scores(source.read(spark, "ratings"), source.read(spark, "movies"))
    sink.replace(weights, "userWeights")
    return scores


def ratings_fair_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every title so that careless raters count less."""
    return fair_scores(read_table(spark, tables_dir, "ratings"), read_table(spark, tables_dir, "movies"))[0]

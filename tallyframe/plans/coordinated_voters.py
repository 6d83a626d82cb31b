"""Accounts that vote on largely the same titles on the same days.

Comparing all accounts would need every pair of them, and a popular title would bring most of
these together.  Instead every account gets a signature: the smallest of its acts under many
hash functions.  Two accounts agree on one of these values as often as their acts overlap, so
similar accounts very likely agree on a whole band of values.  Only accounts that share a band
are compared, and those comparisons are exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.operators.lineage import cut_lineage
from tallyframe.sources.tables import read_table

LEAST_ACTS = 10
LEAST_SIMILARITY = 0.5
# Two accounts with half of their acts in common share a band with a chance of 98.6%, and with
# three fifths of them 99.96%.  Accounts with a twentieth in common do so with a chance of 0.4%.
BANDS = 32
BAND_VALUES = 3
SECONDS_PER_DAY = 86_400


def voting_acts(ratings: DataFrame) -> DataFrame:
    """``userid, movieid, day``: the titles that a user voted on per UTC day, each once."""
    day = F.floor(F.col("timestamp") / SECONDS_PER_DAY)
    return ratings.select("userid", "movieid", day.alias("day")).distinct()


def banded_users(acts: DataFrame, least_acts: int) -> DataFrame:
    """``userid, acts, band`` per band of every user with enough acts.

    Smallest values merge from partial ones, so a user with very many acts is spread over tasks.
    """
    values = [F.min(F.xxhash64("movieid", "day", F.lit(i))).alias(f"value{i}") for i in range(BANDS * BAND_VALUES)]
    users = acts.groupBy("userid").agg(F.count("*").alias("acts"), *values).where(F.col("acts") >= least_acts)
    bands = [F.xxhash64(F.lit(b), *(f"value{b * BAND_VALUES + i}" for i in range(BAND_VALUES))) for b in range(BANDS)]
    return users.select("userid", "acts", F.explode(F.array(*bands)).alias("band"))


def coordinated_voters(ratings: DataFrame, least_acts: int = LEAST_ACTS, least_similarity: float = LEAST_SIMILARITY) -> DataFrame:
    """Pairs of users whose acts overlap by at least ``least_similarity``:
    ``userid, other_userid, shared, similarity``.

    Similarity is the number of acts shared divided by the number that either has.  Both figures
    are exact; a pair near the limit can be missed (see ``BANDS``).
    """
    acts = cut_lineage(voting_acts(ratings))
    users = cut_lineage(banded_users(acts, least_acts))
    others = users.select(F.col("userid").alias("other_userid"), F.col("acts").alias("other_acts"), "band")
    # The smaller of two sets must fill the required share of the larger one on its own.
    alike_in_size = F.least("acts", "other_acts") >= least_similarity * F.greatest("acts", "other_acts")
    met = users.join(others, "band").where((F.col("userid") < F.col("other_userid")) & alike_in_size)
    candidates = cut_lineage(met.select("userid", "other_userid", "acts", "other_acts").distinct())
    second = acts.withColumnRenamed("userid", "other_userid")
    both = candidates.join(acts, "userid").join(second, ["other_userid", "movieid", "day"])
    counted = both.groupBy("userid", "other_userid", "acts", "other_acts").agg(F.count("*").alias("shared"))
    similarity = F.col("shared") / (F.col("acts") + F.col("other_acts") - F.col("shared"))
    scored = counted.select("userid", "other_userid", "shared", similarity.alias("similarity"))
    return scored.where(F.col("similarity") >= least_similarity)


def ratings_coordinated_voters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of accounts that vote on largely the same titles on the same days."""
    return coordinated_voters(read_table(spark, tables_dir, "ratings"))


# Every such pair, by comparing all users that share an act.
COORDINATED_VOTERS_SQL = """
WITH acts AS (SELECT DISTINCT userid, movieid, timestamp // 86400 AS day FROM ratings),
users AS (SELECT userid, count(*) AS n FROM acts GROUP BY 1 HAVING n >= 10),
pairs AS (
  SELECT a.userid, b.userid AS other_userid, count(*) AS shared FROM acts AS a JOIN acts AS b USING (movieid, day)
  WHERE a.userid < b.userid GROUP BY 1, 2
)
SELECT p.*, shared / (a.n + b.n - shared) AS similarity
FROM pairs AS p JOIN users AS a ON a.userid = p.userid JOIN users AS b ON b.userid = other_userid
WHERE shared / (a.n + b.n - shared) >= 0.5
"""

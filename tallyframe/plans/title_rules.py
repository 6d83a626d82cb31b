"""Rules of the form "who liked these titles also liked that one".

Only titles liked by a set share of all fans can be part of a rule.  There are few of those,
whatever the number of fans: at most the titles that a fan likes on average, divided by that
share.  What grows is the number of fans, and an eager fan is part of very many combinations.
So no combination is listed per fan.  Tasks take their fans in blocks, keep per title the row of
fans who like it, and multiply these rows to count all combinations of a block at once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.operators.joins import join_dimension
from tallyframe.operators.lineage import cut_lineage
from tallyframe.plans.similar_titles import catalogue_votes
from tallyframe.sources.tables import read_table

LIKED = 4.0
LEAST_SUPPORT = 0.05
LEAST_CONFIDENCE = 0.3
# Fans counted at once.  With 1,000 titles, a block of them takes 64 MB.
BLOCK_FANS = 16_384


def blocks_of(batches: Iterator[pd.DataFrame], size: int = BLOCK_FANS) -> Iterator[list[np.ndarray]]:
    """The fans' lists of liked titles, ``size`` fans at a time."""
    block: list[np.ndarray] = []
    for batch in batches:
        for liked in batch["liked"]:
            block.append(liked)
            if len(block) == size:
                yield block
                block = []
    if block:
        yield block


def likes_by_title(block: list[np.ndarray], titles: np.ndarray) -> np.ndarray:
    """One row per title and one column per fan: 1 where the fan likes the title.  Products of
    such rows stay exact, as a block has far fewer fans than a 32-bit float can count."""
    likes = np.zeros((len(titles), len(block)), np.float32)
    fans = np.repeat(np.arange(len(block)), [len(liked) for liked in block])
    likes[np.searchsorted(titles, np.concatenate(block)), fans] = 1
    return likes


def pair_counter(titles: np.ndarray) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block in blocks_of(batches):
            likes = likes_by_title(block, titles)
            both = np.triu(likes @ likes.T, 1)
            a, b = both.nonzero()
            yield pd.DataFrame({"a": titles[a], "b": titles[b], "users": both[a, b].astype(np.int64)})

    return count


def triple_counter(titles: np.ndarray, frequent: np.ndarray) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Counts of three titles of which any two are ``frequent`` (a matrix, true above its
    diagonal); no others can be frequent."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block in blocks_of(batches):
            likes = likes_by_title(block, titles)
            for a in range(len(titles)):
                partners = frequent[a].nonzero()[0]
                with_a = likes[partners] * likes[a]
                all_three = (with_a @ with_a.T) * frequent[np.ix_(partners, partners)]
                b, c = all_three.nonzero()
                if len(b):
                    yield pd.DataFrame({"a": titles[a], "b": titles[partners[b]], "c": titles[partners[c]], "users": all_three[b, c].astype(np.int64)})

    return count


def liked_sets(likes: DataFrame, least_support: float) -> tuple[DataFrame, int]:
    """``titles, users`` for each set of up to three titles liked by at least ``least_support``
    of all fans, and the number of fans.  ``likes`` has each ``userid`` and ``movieid`` once."""
    fans = likes.select("userid").distinct().count()
    enough = F.col("users") / F.lit(max(fans, 1)) >= least_support
    singles = cut_lineage(likes.groupBy("movieid").agg(F.count("*").alias("users")).where(enough))
    titles = np.sort(np.array([r.movieid for r in singles.select("movieid").collect()], np.int64))
    found = singles.select(F.array("movieid").alias("titles"), "users")
    if len(titles) < 2:
        return found, fans
    useful = join_dimension(likes, singles.select("movieid"), "movieid", "left_semi")
    baskets = cut_lineage(useful.groupBy("userid").agg(F.collect_list("movieid").alias("liked")).where(F.size("liked") > 1).select("liked"))
    counted = baskets.mapInPandas(pair_counter(titles), "a bigint, b bigint, users bigint")
    pairs = cut_lineage(counted.groupBy("a", "b").agg(F.sum("users").alias("users")).where(enough))
    frequent = np.zeros((len(titles), len(titles)), bool)
    listed = pairs.select("a", "b").toPandas()
    frequent[np.searchsorted(titles, listed["a"]), np.searchsorted(titles, listed["b"])] = True
    counted = baskets.mapInPandas(triple_counter(titles, frequent), "a bigint, b bigint, c bigint, users bigint")
    triples = counted.groupBy("a", "b", "c").agg(F.sum("users").alias("users")).where(enough)
    found = found.union(pairs.select(F.array("a", "b"), "users")).union(triples.select(F.array("a", "b", "c"), "users"))
    return cut_lineage(found), fans


def title_rules(
    ratings: DataFrame, movies: DataFrame, least_support: float = LEAST_SUPPORT, least_confidence: float = LEAST_CONFIDENCE
) -> DataFrame:
    """``if_liked, then_liked, users, confidence, lift`` per rule with one or two titles on its
    left that holds for enough of all fans, and for enough of those who like its left side.

    A user likes a title with a current vote of 4 or more, and a fan likes at least one title.
    """
    likes = cut_lineage(catalogue_votes(ratings, movies).where(F.col("rating") >= LIKED).select("userid", "movieid"))
    sets, fans = liked_sets(likes, least_support)
    rules = sets.where(F.size("titles") > 1).select("titles", "users", F.explode("titles").alias("then_liked"))
    rules = rules.withColumn("if_liked", F.array_remove("titles", F.col("then_liked")))
    left = sets.where(F.size("titles") < 3).select(F.col("titles").alias("if_liked"), F.col("users").alias("left_users"))
    right = sets.where(F.size("titles") == 1).select(F.col("titles")[0].alias("then_liked"), F.col("users").alias("right_users"))
    confidence = F.col("users") / F.col("left_users")
    scored = join_dimension(join_dimension(rules, left, "if_liked"), right, "then_liked").select(
        "if_liked", "then_liked", "users", confidence.alias("confidence"), (confidence / (F.col("right_users") / F.lit(max(fans, 1)))).alias("lift")
    )
    return scored.where(F.col("confidence") >= least_confidence)


def ratings_title_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rules of the form "who liked these titles also liked that one"."""
    return title_rules(read_table(spark, tables_dir, "ratings"), read_table(spark, tables_dir, "movies"))


TITLE_RULES_SQL = """
WITH votes AS (
  SELECT DISTINCT ON (userid, movieid) userid, movieid, rating FROM ratings WHERE movieid IN (SELECT mid FROM movies)
  ORDER BY userid, movieid, timestamp DESC, rating DESC
), likes AS (SELECT userid, movieid AS m FROM votes WHERE rating >= 4),
fans AS (SELECT count(DISTINCT userid) AS n FROM likes),
singles AS (SELECT m, count(*) AS users FROM likes GROUP BY 1 HAVING count(*) / (SELECT n FROM fans) >= 0.05),
useful AS (SELECT * FROM likes WHERE m IN (SELECT m FROM singles)),
pairs AS (
  SELECT a.m AS a, b.m AS b, count(*) AS users FROM useful AS a JOIN useful AS b ON a.userid = b.userid AND a.m < b.m
  GROUP BY 1, 2 HAVING count(*) / (SELECT n FROM fans) >= 0.05
), triples AS (
  SELECT a, b, c.m AS c, count(*) AS users FROM pairs JOIN useful AS x ON x.m = a JOIN useful AS y ON y.m = b AND y.userid = x.userid
  JOIN useful AS c ON c.userid = x.userid AND c.m > b GROUP BY 1, 2, 3 HAVING count(*) / (SELECT n FROM fans) >= 0.05
), sets AS (
  SELECT [m] AS s, users FROM singles UNION ALL SELECT [a, b], users FROM pairs UNION ALL SELECT [a, b, c], users FROM triples
), rules AS (SELECT list_filter(s, lambda m: m != t) AS if_liked, t AS then_liked, users FROM (SELECT *, unnest(s) AS t FROM sets WHERE len(s) > 1))
SELECT if_liked, then_liked, r.users, r.users / l.users AS confidence, r.users / l.users / (t.users / (SELECT n FROM fans)) AS lift
FROM rules AS r JOIN sets AS l ON l.s = if_liked JOIN singles AS t ON t.m = then_liked WHERE r.users / l.users >= 0.3
"""

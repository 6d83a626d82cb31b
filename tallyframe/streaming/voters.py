"""Returning voters, kept current while votes arrive.

Each batch of votes is reduced to a theta sketch of every month's voters.  Sketches add up, so
new votes are stored as a part beside the older ones, which are not read again, and a batch that
is stored twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions.epoch import epoch_seconds_to_utc
from tallyframe.operators.lineage import cut_lineage
from tallyframe.operators.merge import PARTS_TO_MERGE
from tallyframe.operators.versions import finished_versions, publish
from tallyframe.streaming.common import run_to_completion
from tallyframe.streaming.ratings import _votes_stream

# A sketch holds two to this power of a month's voters.  Below that it counts exactly; above, it
# is off by about one percent.
SKETCH_BITS = 13


def read_sketches(spark: SparkSession, path: str) -> DataFrame:
    """``month, sketch``: one sketch of all voters of each month."""
    parts = [spark.read.parquet(v.folder) for v in finished_versions(spark, path.rstrip("/"))]
    stored = parts[0]
    for part in parts[1:]:
        stored = stored.unionByName(part)
    return stored.groupBy("month").agg(F.theta_union_agg("sketch", SKETCH_BITS).alias("sketch"))


def add_votes(votes: DataFrame, path: str) -> None:
    """Store the voters of each month in ``votes`` as a new part of the sketches at ``path``."""
    month = F.trunc(epoch_seconds_to_utc("timestamp").cast("date"), "month").alias("month")
    publish(votes.groupBy(month).agg(F.theta_sketch_agg("userid", SKETCH_BITS).alias("sketch")), path, complete=False)
    if len(finished_versions(votes.sparkSession, path.rstrip("/"))) >= PARTS_TO_MERGE:
        publish(read_sketches(votes.sparkSession, path), path)


def returning_voters(sketches: DataFrame) -> DataFrame:
    """For every two months, the first before the second: ``month, later_month, voters,
    later_voters, returning``, the last being those who voted in both.

    There is one sketch per calendar month, so the pairs stay few however many votes there are.
    """
    sketches = cut_lineage(sketches.withColumn("voters", F.theta_sketch_estimate("sketch")))
    later = sketches.select(F.col("month").alias("later_month"), F.col("sketch").alias("later_sketch"), F.col("voters").alias("later_voters"))
    pairs = sketches.repartition("month").join(F.broadcast(later), F.col("month") < F.col("later_month"))
    both = F.theta_sketch_estimate(F.theta_intersection("sketch", "later_sketch"))
    return pairs.select("month", "later_month", "voters", "later_voters", both.alias("returning"))


def stream_returning_voters(
    spark: SparkSession, input_dir: str, checkpoint_dir: str, target_path: str, files_per_batch: int | None = None, once: bool = True
) -> DataFrame:
    """Add arriving votes to the sketches at ``target_path`` and compare all months."""
    votes = _votes_stream(spark, input_dir, files_per_batch)
    run_to_completion(votes.writeStream.foreachBatch(lambda batch, _: add_votes(batch, target_path)), checkpoint_dir, once)
    return returning_voters(read_sketches(spark, target_path))

"""Rating analyses over votes arriving as files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyframe.operators.joins import join_dimension
from tallyframe.operators.lineage import cut_lineage
from tallyframe.operators.merge import merge_into, merge_parts
from tallyframe.plans.ratings import title_copies
from tallyframe.streaming.common import latest_snapshot, limit_files, publish_snapshot, run_to_completion

RATINGS_SCHEMA = T.StructType(
    [
        T.StructField("userid", T.LongType()),
        T.StructField("movieid", T.LongType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("timestamp", T.LongType()),
    ]
)


def _votes_stream(spark: SparkSession, input_dir: str, files_per_batch: int | None) -> DataFrame:
    return limit_files(spark.readStream, files_per_batch).schema(RATINGS_SCHEMA).parquet(input_dir)


def stream_rating_histogram(
    spark: SparkSession,
    input_dir: str,
    movies: DataFrame,
    checkpoint_dir: str,
    output_path: str,
    files_per_batch: int | None = None,
    once: bool = True,
) -> DataFrame:
    """Votes per rating value while ratings arrive, joined to the fixed title catalogue.

    The catalogue is reduced once to ``mid, copies`` and checkpointed, so micro-batches do not
    re-read it; each arriving vote counts ``copies`` times and votes for unknown titles drop.
    The state is one row per rating value; the full table is published after every batch.
    """
    copies = cut_lineage(title_copies(movies))
    votes = _votes_stream(spark, input_dir, files_per_batch)
    joined = join_dimension(votes, copies, F.col("movieid") == F.col("mid"))
    counts = joined.groupBy("rating").agg(F.sum("copies").alias("count"))
    writer = counts.writeStream.outputMode("complete").foreachBatch(publish_snapshot(output_path))
    run_to_completion(writer, checkpoint_dir, once)
    return latest_snapshot(spark, output_path)


def latest_vote_preference():
    """The newest vote first; among votes at the same time, the highest rating."""
    return [-F.col("timestamp"), -F.col("rating")]


def stream_latest_votes(
    spark: SparkSession,
    input_dir: str,
    checkpoint_dir: str,
    target_path: str,
    files_per_batch: int | None = None,
    once: bool = True,
) -> DataFrame:
    """Keep each user's current vote per title in a table keyed by (userid, movieid): a
    re-vote replaces an older one, repeats collapse, and the result does not depend on arrival
    order.  Returns the target table."""
    votes = _votes_stream(spark, input_dir, files_per_batch)

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_into(batch, target_path, ["userid", "movieid"], latest_vote_preference())

    run_to_completion(votes.writeStream.foreachBatch(merge), checkpoint_dir, once)
    return merge_parts(spark, target_path, ["userid", "movieid"], latest_vote_preference())

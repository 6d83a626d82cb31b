"""Running a Structured Streaming query over arriving files and publishing its state.

Progress lives in the query's checkpoint folder, so a restart after a stop resumes with the
next unprocessed file: no file is lost and none is counted twice.  Aggregations run in
``complete`` mode and publish the full current table after every micro-batch; readers take the
newest snapshot whose write has finished.  Re-running a batch after a failure publishes the same
rows again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tallyframe.operators.versions import finished_versions, publish


def publish_snapshot(output_path: str):
    """A ``foreachBatch`` function publishing each batch's full table as the newest snapshot."""
    return lambda df, batch_id: publish(df, output_path)


def latest_snapshot(spark: SparkSession, output_path: str) -> DataFrame:
    """The newest published snapshot."""
    return spark.read.parquet(finished_versions(spark, output_path.rstrip("/"))[-1].folder)


def limit_files(reader, files_per_batch: int | None):
    """Cap the files taken per micro-batch when asked; by default each batch takes every file
    that has arrived, which keeps batches few and large."""
    return reader.option("maxFilesPerTrigger", str(files_per_batch)) if files_per_batch else reader


def run_to_completion(writer: DataStreamWriter, checkpoint_dir: str, once: bool = True) -> None:
    """Start the query with its checkpoint and, with ``once``, process every file available now
    (in as many micro-batches as the source options allow) and stop."""
    writer = writer.option("checkpointLocation", checkpoint_dir)
    if once:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if once:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()


"""Sensor analyses over documents arriving as files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyframe.functions.epoch import epoch_millis_to_utc
from tallyframe.operators.merge import merge_into, merge_parts
from tallyframe.plans.sensors import HOT_ABOVE, LATEST_COLUMNS
from tallyframe.streaming.common import latest_snapshot, limit_files, publish_snapshot, run_to_completion

WINDOW = "10 minutes"
LATENESS = "30 minutes"


def _documents(spark: SparkSession, input_dir: str, schema: T.StructType, files_per_batch: int | None) -> DataFrame:
    return limit_files(spark.readStream, files_per_batch).schema(schema).parquet(input_dir)


def stream_hot_countries(
    spark: SparkSession,
    input_dir: str,
    schema: T.StructType,
    checkpoint_dir: str,
    output_path: str,
    above: int = HOT_ABOVE,
    files_per_batch: int | None = None,
    once: bool = True,
) -> DataFrame:
    """Per country, the mean temperature and battery level of hot readings, kept up to date.

    Late documents count like any other (there is no watermark: the state is one row per
    country).  The full table is published after every batch; returns the newest one.
    """
    docs = _documents(spark, input_dir, schema, files_per_batch)
    means = (
        docs.where(F.col("temp") > above)
        .groupBy(F.col("cn").alias("country"))
        .agg(
            F.avg(F.col("temp").cast("double")).alias("avg_temp"),
            F.avg(F.col("battery_level").cast("double")).alias("avg_battery_level"),
        )
    )
    writer = means.writeStream.outputMode("complete").foreachBatch(publish_snapshot(output_path))
    run_to_completion(writer, checkpoint_dir, once)
    return latest_snapshot(spark, output_path)


def stream_windowed_temperature(
    spark: SparkSession,
    input_dir: str,
    schema: T.StructType,
    checkpoint_dir: str,
    output_path: str,
    window: str = WINDOW,
    lateness: str = LATENESS,
    files_per_batch: int | None = None,
    once: bool = True,
) -> DataFrame:
    """Mean temperature and readings per country and event-time window.

    A window is final once the watermark (the latest reading time seen, minus ``lateness``)
    passes its end; it is then appended to the Parquet output and its state dropped.  Readings
    older than the watermark are dropped; Spark compares arriving rows with the watermark of
    the previous micro-batch, so a reading is dropped from the batch after the one that moved
    the watermark past it.  Returns the closed windows written.
    """
    docs = _documents(spark, input_dir, schema, files_per_batch)
    timed = docs.withColumn("event_time", F.timestamp_millis("timestamp"))
    windows = (
        timed.withWatermark("event_time", lateness)
        .groupBy(F.window("event_time", window).alias("w"), F.col("cn"))
        .agg(F.count(F.lit(1)).alias("readings"), F.avg(F.col("temp").cast("double")).alias("avg_temp"))
        .select(
            "cn",
            epoch_millis_to_utc(F.unix_millis(F.col("w.start"))).alias("window_start"),
            epoch_millis_to_utc(F.unix_millis(F.col("w.end"))).alias("window_end"),
            "readings",
            "avg_temp",
        )
    )
    writer = windows.writeStream.outputMode("append").format("parquet").option("path", output_path)
    run_to_completion(writer, checkpoint_dir, once)
    return spark.read.parquet(output_path)


def stream_latest_per_device(
    spark: SparkSession,
    input_dir: str,
    schema: T.StructType,
    checkpoint_dir: str,
    target_path: str,
    files_per_batch: int | None = None,
    once: bool = True,
) -> DataFrame:
    """Keep each device's most recent reading in a table keyed by ``device_id``.

    A late document with an older time never replaces a newer reading; among equal times the
    smallest ``_id`` wins, so the table does not depend on arrival order and replays change
    nothing.  Returns the target table.
    """
    docs = _documents(spark, input_dir, schema, files_per_batch)

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_into(batch.select(*LATEST_COLUMNS), target_path, ["device_id"], [-F.col("timestamp"), F.col("_id")])

    run_to_completion(docs.writeStream.foreachBatch(merge), checkpoint_dir, once)
    return merge_parts(spark, target_path, ["device_id"], [-F.col("timestamp"), F.col("_id")]).select(*LATEST_COLUMNS)

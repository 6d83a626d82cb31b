"""Stretches of time in which a sensor stayed online, kept current while readings arrive.

Readings may come late and more than once, so their times are stored: per device and slot, a
slot being as long as the longest pause within a session.  Readings of one slot always belong to
the same session, and a batch touches only the slots that it has readings for.  Sessions follow
from the first and last reading and the count of each slot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyframe.functions.epoch import epoch_millis_to_utc
from tallyframe.operators.lineage import cut_lineage
from tallyframe.operators.merge import merge_into, read_keyed_table
from tallyframe.streaming.common import latest_snapshot, limit_files, publish_snapshot, run_to_completion

LONGEST_PAUSE_HOURS = 24
SLOT = ["device_id", "slot"]


def store_readings(batch: DataFrame, path: str, pause_ms: int) -> None:
    """Add the reading times of a batch to the slots at ``path``.  Storing a batch again changes
    nothing, so one that was stopped can be repeated."""
    slot = F.floor(F.col("timestamp") / pause_ms).alias("slot")
    times = batch.groupBy("device_id", slot).agg(F.collect_set("timestamp").alias("times"))
    stored = read_keyed_table(batch.sparkSession, f"{path}/times", SLOT)
    if stored is not None:
        known = times.join(stored.withColumnRenamed("times", "known"), SLOT, "left")
        times = known.select(*SLOT, F.array_union("times", F.coalesce("known", F.array().cast("array<bigint>"))).alias("times"))
    times = cut_lineage(times)
    merge_into(times, f"{path}/times", SLOT)
    spans = times.select(*SLOT, F.array_min("times").alias("first"), F.array_max("times").alias("last"), F.size("times").cast("bigint").alias("readings"))
    merge_into(spans, f"{path}/spans", SLOT)


def sessions(spans: DataFrame, pause_ms: int) -> DataFrame:
    """``device_id, started_at, ended_at, readings`` from the spans of all slots."""
    by_device = Window.partitionBy("device_id").orderBy("slot")
    new = F.coalesce(F.col("first") - F.lag("last").over(by_device) > pause_ms, F.lit(True))
    numbered = spans.withColumn("new", new).withColumn("session", F.sum(F.col("new").cast("int")).over(by_device))
    joined = numbered.groupBy("device_id", "session").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("readings").alias("readings"))
    return joined.select("device_id", epoch_millis_to_utc("first").alias("started_at"), epoch_millis_to_utc("last").alias("ended_at"), "readings")


def stream_sessions(
    spark: SparkSession, input_dir: str, schema: T.StructType, checkpoint_dir: str, target_path: str,
    pause_hours: int = LONGEST_PAUSE_HOURS, files_per_batch: int | None = None, once: bool = True,
) -> DataFrame:
    """Keep a table of sessions: runs of a device's readings, each at most ``pause_hours`` after
    the one before.  Readings of a device at the same time are one.  Returns the newest table."""
    pause_ms = pause_hours * 3_600_000
    readings = limit_files(spark.readStream, files_per_batch).schema(schema).parquet(input_dir).select("device_id", "timestamp")

    def update(batch: DataFrame, batch_id: int) -> None:
        store_readings(batch, f"{target_path}/slots", pause_ms)
        spans = read_keyed_table(spark, f"{target_path}/slots/spans", SLOT)
        publish_snapshot(f"{target_path}/sessions")(sessions(spans, pause_ms), batch_id)

    run_to_completion(readings.writeStream.foreachBatch(update), checkpoint_dir, once)
    return latest_snapshot(spark, f"{target_path}/sessions")

"""Sensors over time: uptime, stretches of bad air, and a cleaned collection of readings.

Documents equal in device and reading time are one reading that was sent more than once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.functions.epoch import epoch_millis_to_utc
from tallyframe.operators.joins import join_dimension
from tallyframe.operators.layout import ordered_running_sum
from tallyframe.operators.lineage import cut_lineage
from tallyframe.sources.documents import DocumentExports, DocumentStore
from tallyframe.sources.tables import read_table

DAY_MILLIS, HOUR_MILLIS = 86_400_000, 3_600_000
ALARM = "red"
# Fields that describe the device, and fields that it measures.
DEVICE_FACTS = ["device_name", "ip", "cca2", "cca3", "cn", "latitude", "longitude", "scale"]
MEASURES = ["temp", "humidity", "battery_level", "c02_level", "lcd"]
READING_SCHEMA = (
    "_id string, device_id bigint, device_name string, ip string, cca2 string, cca3 string, cn string, latitude double, "
    "longitude double, scale string, temp int, humidity int, battery_level int, c02_level int, lcd string, timestamp bigint"
)


def device_uptime(iot: DataFrame) -> DataFrame:
    """Per device and UTC day, the ``hours`` with at least one reading and their share of 24.

    Every day counts from the device's first reading to the last reading of the whole
    collection, so a device that fell silent keeps its rows.
    """
    day = F.floor(F.col("timestamp") / DAY_MILLIS)
    hour = F.floor(F.pmod("timestamp", F.lit(DAY_MILLIS)) / HOUR_MILLIS).cast("int")
    # One bit for each hour, so a device's day is one small row before anything is shuffled.
    days = iot.groupBy("device_id", day.alias("_day")).agg(F.bit_count(F.bit_or(F.call_function("shiftleft", F.lit(1), hour))).alias("_hours"))
    end = iot.agg(F.max(day)).scalar()
    following = F.lead("_day").over(Window.partitionBy("device_id").orderBy("_day"))
    until = days.withColumn("_until", F.coalesce(following - 1, end))
    filled = until.withColumn("_each", F.explode(F.sequence("_day", "_until")))
    hours = F.when(F.col("_each") == F.col("_day"), F.col("_hours")).otherwise(0).cast("bigint")
    return filled.select("device_id", F.date_from_unix_date(F.col("_each").cast("int")).alias("day"), hours.alias("hours"), (hours / 24).alias("uptime"))


def alarm_episodes(iot: DataFrame, alarm: str = ALARM) -> DataFrame:
    """Each longest run of a device's readings that show ``alarm``: when it began and ended (UTC),
    its ``readings`` and its highest CO2 level.

    A reading shows the alarm if any of its documents does; one without a colour neither ends a
    run nor counts in it.  All devices are put in order together, so one that sends far more
    than others is still spread out.
    """
    readings = iot.groupBy("device_id", "timestamp").agg(F.max(F.col("lcd") == alarm).alias("_alarm"), F.max("c02_level").alias("_c02"))
    calm = F.when(F.col("_alarm"), 0).otherwise(1)
    placed = ordered_running_sum(readings.where("_alarm IS NOT NULL"), ["device_id", "timestamp"], calm, "_episode")
    episodes = placed.where("_alarm").groupBy("device_id", "_episode").agg(
        F.min("timestamp").alias("_start"), F.max("timestamp").alias("_end"), F.count("*").alias("readings"), F.max("_c02").alias("peak_c02")
    )
    return episodes.select(
        "device_id", epoch_millis_to_utc("_start").alias("started_at"), epoch_millis_to_utc("_end").alias("ended_at"), "readings", "peak_c02"
    )


def usual_facts(iot: DataFrame) -> DataFrame:
    """Per device, the commonest value of each of ``DEVICE_FACTS``; of equally common ones the
    smallest."""

    def value(name: str) -> Column:
        number = F.col(name) if name in ("latitude", "longitude") else F.lit(None)
        text = F.lit(None) if name in ("latitude", "longitude") else F.col(name)
        return F.struct(F.lit(name).alias("fact"), text.cast("string").alias("text"), number.cast("double").alias("number"))

    facts = iot.select("device_id", F.explode(F.array(*map(value, DEVICE_FACTS))).alias("_f")).select("device_id", "_f.*")
    counted = facts.where("text IS NOT NULL OR number IS NOT NULL").groupBy("device_id", "fact", "text", "number").count()
    order = F.struct(-F.col("count"), "text", "number")
    usual = [
        F.min_by("number" if name in ("latitude", "longitude") else "text", F.when(F.col("fact") == name, order)).alias(f"_usual_{name}")
        for name in DEVICE_FACTS
    ]
    return counted.groupBy("device_id").agg(*usual)


def clean_readings(iot: DataFrame) -> DataFrame:
    """One row per reading, its fields restored from the documents that have them.

    A field comes from the reading's document with the smallest ``_id`` that has it.  A device
    fact that none has is the device's usual one; a measure that none has stays NULL.  Cleaning
    a clean collection changes nothing.
    """
    first = [F.min_by(c, F.when(F.col(c).isNotNull(), F.col("_id"))).alias(c) for c in DEVICE_FACTS + MEASURES]
    readings = iot.groupBy("device_id", "timestamp").agg(F.min("_id").alias("_id"), *first)
    restored = join_dimension(readings, cut_lineage(usual_facts(iot)), "device_id", "left")
    return restored.select(
        "_id", "device_id", *[F.coalesce(c, f"_usual_{c}").alias(c) for c in DEVICE_FACTS], *MEASURES, "timestamp"
    )


def store_clean_readings(
    spark: SparkSession, source: DocumentExports | DocumentStore, sink: DocumentExports | DocumentStore,
    collection: str = "iot", output: str = "iot_clean",
) -> DataFrame:
    """The cleaning job: load the collection, clean it and replace the output collection.
    Returns what was written."""
    # Written aside first, so that a collection can be replaced by its own clean form.
    sink.replace(cut_lineage(clean_readings(source.read(spark, collection, READING_SCHEMA))), output)
    return sink.read(spark, output, READING_SCHEMA)


def iot_device_uptime(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per device and UTC day, the share of hours with at least one reading."""
    return device_uptime(read_table(spark, tables_dir, "iot"))


def iot_alarm_episodes(spark: SparkSession, tables_dir: str, alarm: str = ALARM) -> DataFrame:
    """Per device, each unbroken stretch of red readings with its start, end and CO2 peak."""
    return alarm_episodes(read_table(spark, tables_dir, "iot"), alarm)


# The same answers in DuckDB SQL over the raw ``iot`` table.
IOT_DEVICE_UPTIME_SQL = """
WITH hours AS (SELECT DISTINCT device_id, timestamp // 3600000 AS hour FROM iot),
  spans AS (SELECT device_id, min(hour) // 24 AS first, (SELECT max(hour) // 24 FROM hours) AS last FROM hours GROUP BY 1),
  days AS (SELECT device_id, unnest(range(first, last + 1)) AS day FROM spans)
SELECT days.device_id, DATE '1970-01-01' + CAST(day AS INT) AS day, count(hour) AS hours, count(hour) / 24 AS uptime
FROM days LEFT JOIN hours ON hours.device_id = days.device_id AND hour // 24 = day GROUP BY 1, 2
"""
IOT_ALARM_EPISODES_SQL = """
WITH readings AS (SELECT device_id, timestamp, bool_or(lcd = 'red') AS red, max(c02_level) AS c02 FROM iot GROUP BY 1, 2),
  placed AS (SELECT *, count(*) FILTER (NOT red) OVER (PARTITION BY device_id ORDER BY timestamp) AS episode
    FROM readings WHERE red IS NOT NULL)
SELECT device_id, make_timestamp(min(timestamp) * 1000) AS started_at, make_timestamp(max(timestamp) * 1000) AS ended_at,
  count(*) AS readings, max(c02) AS peak_c02 FROM placed WHERE red GROUP BY device_id, episode
"""
IOT_CLEAN_SQL = "WITH " + ", ".join(
    f"usual_{c} AS (SELECT device_id, first({c} ORDER BY n DESC, {c}) AS {c} FROM "
    f"(SELECT device_id, {c}, count(*) AS n FROM iot WHERE {c} IS NOT NULL GROUP BY 1, 2) AS counted GROUP BY 1)"
    for c in DEVICE_FACTS
) + ", readings AS (SELECT min(_id) AS _id, device_id, timestamp, " + ", ".join(
    f"first({c} ORDER BY _id) FILTER ({c} IS NOT NULL) AS {c}" for c in DEVICE_FACTS + MEASURES
) + " FROM iot GROUP BY device_id, timestamp) SELECT _id, r.device_id, " + ", ".join(
    [f"coalesce(r.{c}, usual_{c}.{c}) AS {c}" for c in DEVICE_FACTS] + [f"r.{c}" for c in MEASURES]
) + ", timestamp FROM readings AS r " + " ".join(f"LEFT JOIN usual_{c} ON usual_{c}.device_id = r.device_id" for c in DEVICE_FACTS)

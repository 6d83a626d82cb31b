"""Sensor analyses: one document of the ``iot`` collection is one reading.

A field missing from a document reads as NULL.  Re-sent readings (same device and reading
time under a new ``_id``) count every time unless a question removes them.  Reading times are
epoch milliseconds.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions.epoch import utc_hour_start_from_millis
from tallyframe.operators import layout
from tallyframe.operators.merge import pick_per_key
from tallyframe.operators.ranking import top_k
from tallyframe.sources.documents import DocumentExports, DocumentStore
from tallyframe.sources.tables import read_table

HOT_ABOVE = 25
QUANTILE_ACCURACY = 10_000
# Size unit of the store's paging splitter: 4 MB chunks.
DEFAULT_CHUNK_BYTES = 4 * 1024 * 1024
DEFAULT_SAMPLE_CHUNKS = 8

# Fields of a reading, as stored.
TEXT_FIELDS = ["_id", "device_name", "ip", "cca2", "cca3", "cn", "scale", "lcd"]
NUMERIC_FIELDS = [
    "device_id", "latitude", "longitude", "temp", "humidity", "battery_level", "c02_level", "timestamp",
]


def hot_countries(iot: DataFrame, above: int = HOT_ABOVE, k: int | None = 20) -> DataFrame:
    """Per country, mean temperature and battery level of readings hotter than ``above``.

    The filter comes before the means: this is the mean of hot readings, not the countries
    whose mean is hot.  Hottest first, then country (NULL first); the first ``k`` rows.
    """
    means = (
        iot.where(F.col("temp") > above)
        .groupBy(F.col("cn").alias("country"))
        .agg(
            F.avg(F.col("temp").cast("double")).alias("avg_temp"),
            F.avg(F.col("battery_level").cast("double")).alias("avg_battery_level"),
        )
    )
    return top_k(means, [F.desc_nulls_last("avg_temp"), F.asc_nulls_first("country")], k)


def hourly_country_stats(iot: DataFrame) -> DataFrame:
    """Readings, mean and highest temperature per country and UTC hour of reading time."""
    return iot.groupBy("cn", utc_hour_start_from_millis("timestamp").alias("window_start")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg(F.col("temp").cast("double")).alias("avg_temp"),
        F.max("temp").alias("max_temp"),
    )


def drop_resent_readings(iot: DataFrame) -> DataFrame:
    """One document per (device, reading time): the one with the smallest ``_id``."""
    return pick_per_key(iot, ["device_id", "timestamp"], F.col("_id"))


LATEST_COLUMNS = ["device_id", "_id", "timestamp", "cn", "temp", "battery_level", "c02_level"]


def latest_preference() -> Column:
    """Newest reading first; among equal times, the smallest ``_id``."""
    return F.struct(-F.col("timestamp"), F.col("_id"))


def latest_per_device(iot: DataFrame) -> DataFrame:
    """Each device's most recent reading (``LATEST_COLUMNS``)."""
    return pick_per_key(iot.select(*LATEST_COLUMNS), ["device_id"], latest_preference())


def low_battery_devices(iot: DataFrame, at_most: int = 1) -> DataFrame:
    """Devices whose most recent reading reports a battery level of at most ``at_most``, with
    that reading (a reading without a battery level does not count as low)."""
    return latest_per_device(iot).where(F.col("battery_level") <= at_most)


GAP_MILLIS = 3_600_000


def reading_gaps(iot: DataFrame, longer_than_ms: int = GAP_MILLIS) -> DataFrame:
    """Per device, the gaps longer than ``longer_than_ms`` between consecutive readings (in
    reading-time order, ties by ``_id``): ``device_id, _id, timestamp, previous_timestamp,
    gap_ms``.  Found without gathering a device's readings in one task, so a device that sends
    far more than others is still spread out."""
    readings = iot.select("device_id", "_id", "timestamp")
    paired = layout.previous_in_order(readings, ["device_id", "timestamp", "_id"], ["device_id", "timestamp"])
    same_device = F.col("prev_device_id") == F.col("device_id")
    gap = F.col("timestamp") - F.col("prev_timestamp")
    return paired.where(same_device & (gap > longer_than_ms)).select(
        "device_id", "_id", "timestamp", F.col("prev_timestamp").alias("previous_timestamp"), gap.alias("gap_ms")
    )


def temp_quantiles_by_country(iot: DataFrame) -> DataFrame:
    """Per country: non-NULL temperature readings, approximate median and 95th percentile."""
    q = F.percentile_approx("temp", [0.5, 0.95], QUANTILE_ACCURACY)
    return (
        iot.where(F.col("temp").isNotNull())
        .groupBy(F.col("cn").alias("country"))
        .agg(F.count(F.lit(1)).alias("readings"), q.alias("_q"))
        .select(
            "country", "readings",
            F.col("_q")[0].cast("int").alias("p50_temp"),
            F.col("_q")[1].cast("int").alias("p95_temp"),
        )
    )


def document_size(df: DataFrame) -> Column:
    """Approximate stored size of a document: UTF-8 bytes of its non-NULL text fields plus
    8 bytes per non-NULL numeric field."""
    text = [F.coalesce(F.octet_length(c), F.lit(0)) for c in TEXT_FIELDS if c in df.columns]
    nums = [F.when(F.col(c).isNotNull(), F.lit(8)).otherwise(F.lit(0)) for c in NUMERIC_FIELDS if c in df.columns]
    total = F.lit(0)
    for part in text + nums:
        total = total + part
    return total.cast("bigint")


def split_collection_by_size(iot: DataFrame, target_bytes: int = DEFAULT_CHUNK_BYTES) -> DataFrame:
    """``_id, chunk``: contiguous ``_id`` ranges of about ``target_bytes`` each."""
    sized = iot.select("_id", document_size(iot).alias("_size"))
    return layout.split_by_size(sized, "_id", F.col("_size"), target_bytes).select("_id", "chunk")


def split_collection_by_sample(iot: DataFrame, n: int = DEFAULT_SAMPLE_CHUNKS) -> DataFrame:
    """``_id, chunk``: ``n`` balanced ``_id`` ranges with sampled boundaries."""
    return layout.split_by_sample(iot.select("_id"), "_id", n).select("_id", "chunk")


def profile_partitions(df: DataFrame, report: Callable[[str], None] = print) -> DataFrame:
    """Rows per non-empty partition; reports the total partition count, empty ones included."""
    report(f"partitions: {layout.partition_count(df)}")
    return layout.partition_profile(df)


def store_hot_countries(
    spark: SparkSession,
    source: DocumentExports | DocumentStore,
    sink: DocumentExports | DocumentStore,
    collection: str = "iot",
    output: str = "hightemp_countries",
    above: int = HOT_ABOVE,
    report: Callable[[str], None] = print,
) -> DataFrame:
    """The sensor job: load the collection, report its partitions, compute the hot-reading means
    for every country and replace the output collection with them.  Returns what was written."""
    documents = source.read(spark, collection)
    layout.report_partition_profile(documents, "documents", report)
    sink.replace(hot_countries(documents, above, k=None), output)
    return sink.read(spark, output)


# ---------------------------------------------------------------------------------------------
# Jobs over a folder of tables
# ---------------------------------------------------------------------------------------------


def _iot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "iot")


def iot_hot_readings(spark: SparkSession, tables_dir: str, above: int = HOT_ABOVE) -> DataFrame:
    """Readings strictly hotter than ``above`` (NULL temperatures drop)."""
    return _iot(spark, tables_dir).where(F.col("temp") > above).select("_id", "cn", "temp", "battery_level")


def iot_readings_by_country_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings with the country column under its reporting name, ``country``."""
    return _iot(spark, tables_dir).select("_id", "cn", "temp", "battery_level").withColumnsRenamed({"cn": "country"})


def iot_hot_countries(spark: SparkSession, tables_dir: str, above: int = HOT_ABOVE, k: int | None = 20) -> DataFrame:
    """Per country, mean temperature and battery level of readings hotter than ``above``."""
    return hot_countries(_iot(spark, tables_dir), above, k)


def iot_hourly_country_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings, mean and highest temperature per country and UTC hour of reading time."""
    return hourly_country_stats(_iot(spark, tables_dir))


def iot_resent_readings_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One document per (device, reading time): the one with the smallest ``_id``."""
    return drop_resent_readings(_iot(spark, tables_dir))


def iot_low_battery_devices(spark: SparkSession, tables_dir: str, at_most: int = 1) -> DataFrame:
    """Devices whose most recent reading reports a battery level of at most ``at_most``, with that
    reading (a reading without a battery level does not count as low)."""
    return low_battery_devices(_iot(spark, tables_dir), at_most)


def iot_reading_gaps(spark: SparkSession, tables_dir: str, longer_than_ms: int = GAP_MILLIS) -> DataFrame:
    """Per device, the gaps of more than an hour between consecutive readings."""
    return reading_gaps(_iot(spark, tables_dir), longer_than_ms)


def iot_temp_quantiles_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per country: non-NULL temperature readings, approximate median and 95th percentile."""
    return temp_quantiles_by_country(_iot(spark, tables_dir))


def iot_partition_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per non-empty partition; reports the total partition count, empty ones included."""
    return profile_partitions(_iot(spark, tables_dir))


def iot_split_by_size(spark: SparkSession, tables_dir: str, target_bytes: int = DEFAULT_CHUNK_BYTES) -> DataFrame:
    """``_id, chunk``: contiguous ``_id`` ranges of about ``target_bytes`` each."""
    return split_collection_by_size(_iot(spark, tables_dir), target_bytes)


def iot_split_by_sample(spark: SparkSession, tables_dir: str, n: int = DEFAULT_SAMPLE_CHUNKS) -> DataFrame:
    """``_id, chunk``: ``n`` balanced ``_id`` ranges with sampled boundaries."""
    return split_collection_by_sample(_iot(spark, tables_dir), n)


# ---------------------------------------------------------------------------------------------
# The same answers in DuckDB SQL over the raw ``iot`` table
# ---------------------------------------------------------------------------------------------

IOT_HOT_COUNTRIES_SQL = (
    "SELECT cn AS country, avg(CAST(temp AS DOUBLE)) AS avg_temp, "
    "avg(CAST(battery_level AS DOUBLE)) AS avg_battery_level FROM iot WHERE temp > 25 "
    "GROUP BY 1 ORDER BY 2 DESC, 1 NULLS FIRST LIMIT 20"
)
IOT_HOT_READINGS_SQL = "SELECT _id, cn, temp, battery_level FROM iot WHERE temp > 25"
IOT_READINGS_BY_COUNTRY_NAME_SQL = "SELECT _id, cn AS country, temp, battery_level FROM iot"
IOT_HOURLY_COUNTRY_STATS_SQL = (
    "SELECT cn, make_timestamp((timestamp // 3600000) * 3600000000) AS window_start, "
    "count(*) AS readings, avg(CAST(temp AS DOUBLE)) AS avg_temp, max(temp) AS max_temp "
    "FROM iot GROUP BY 1, 2"
)
IOT_RESENT_READINGS_DEDUP_SQL = (
    "SELECT * EXCLUDE (place) FROM (SELECT *, row_number() OVER "
    "(PARTITION BY device_id, timestamp ORDER BY _id) AS place FROM iot) AS r WHERE place = 1"
)
IOT_LATEST_PER_DEVICE_SQL = (
    "SELECT device_id, _id, timestamp, cn, temp, battery_level, c02_level FROM ("
    "SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY timestamp DESC, _id) AS place "
    "FROM iot) AS r WHERE place = 1"
)
IOT_LOW_BATTERY_DEVICES_SQL = (
    "SELECT device_id, _id, timestamp, cn, temp, battery_level, c02_level FROM ("
    "SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY timestamp DESC, _id) AS place "
    "FROM iot) AS r WHERE place = 1 AND battery_level <= 1"
)
IOT_READING_GAPS_SQL = (
    "SELECT device_id, _id, timestamp, previous_timestamp, timestamp - previous_timestamp AS gap_ms "
    "FROM (SELECT device_id, _id, timestamp, lag(timestamp) OVER (PARTITION BY device_id "
    "ORDER BY timestamp, _id) AS previous_timestamp FROM iot) AS r "
    "WHERE timestamp - previous_timestamp > 3600000"
)
IOT_SPLIT_BY_SIZE_SQL = (
    "SELECT _id, CAST(floor(coalesce(sum(size) OVER (ORDER BY _id ROWS BETWEEN UNBOUNDED "
    "PRECEDING AND 1 PRECEDING), 0) / 4194304) AS BIGINT) AS chunk FROM ("
    "SELECT _id, coalesce(strlen(_id), 0) + coalesce(strlen(device_name), 0) "
    "+ coalesce(strlen(ip), 0) + coalesce(strlen(cca2), 0) "
    "+ coalesce(strlen(cca3), 0) + coalesce(strlen(cn), 0) "
    "+ coalesce(strlen(scale), 0) + coalesce(strlen(lcd), 0) "
    "+ 8 * ((device_id IS NOT NULL)::INT + (latitude IS NOT NULL)::INT "
    "+ (longitude IS NOT NULL)::INT + (temp IS NOT NULL)::INT + (humidity IS NOT NULL)::INT "
    "+ (battery_level IS NOT NULL)::INT + (c02_level IS NOT NULL)::INT "
    "+ (timestamp IS NOT NULL)::INT) AS size FROM iot) AS s"
)

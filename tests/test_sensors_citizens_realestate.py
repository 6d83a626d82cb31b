"""Sensor, registry and house-sale analyses against DuckDB, plus the laws of the layout
operators (numbering, size and sample splits, partition profiles) on test-built tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tallyframe.operators import layout
from tallyframe.plans import citizens as C
from tallyframe.plans import realestate as RE
from tallyframe.plans import sensors as S
from tests.oracle import assert_same, duck

EXACT = [
    (S.iot_hot_countries, S.IOT_HOT_COUNTRIES_SQL),
    (S.iot_hourly_country_stats, S.IOT_HOURLY_COUNTRY_STATS_SQL),
    (S.iot_resent_readings_dedup, S.IOT_RESENT_READINGS_DEDUP_SQL),
    (S.iot_split_by_size, S.IOT_SPLIT_BY_SIZE_SQL),
    (S.iot_hot_readings, S.IOT_HOT_READINGS_SQL),
    (S.iot_low_battery_devices, S.IOT_LOW_BATTERY_DEVICES_SQL),
    (S.iot_reading_gaps, S.IOT_READING_GAPS_SQL),
    (S.iot_readings_by_country_name, S.IOT_READINGS_BY_COUNTRY_NAME_SQL),
    (RE.realestate_preview, RE.REALESTATE_PREVIEW_SQL),
    (C.citizens_by_country, C.CITIZENS_BY_COUNTRY_SQL),
    (C.citizens_count, C.CITIZENS_COUNT_SQL),
    (C.citizens_by_normalized_country, C.CITIZENS_BY_NORMALIZED_COUNTRY_SQL),
    (C.citizens_row_number_buckets, C.CITIZENS_ROW_NUMBER_BUCKETS_SQL),
    (RE.realestate_price_by_stores, RE.REALESTATE_PRICE_BY_STORES_SQL),
]


@pytest.mark.parametrize("job,sql", EXACT, ids=[j.__name__ for j, _ in EXACT])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_duckdb(spark, request, which, job, sql):
    tables = request.getfixturevalue(which)
    assert_same(job(spark, tables), tables, sql)


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_latest_per_device(spark, request, which):
    tables = request.getfixturevalue(which)
    iot = spark.read.parquet(f"{tables}/iot.parquet")
    assert_same(S.latest_per_device(iot), tables, S.IOT_LATEST_PER_DEVICE_SQL)


def test_hot_mean_is_over_hot_readings(spark):
    iot = spark.createDataFrame([("a", "X", 10, 1), ("b", "X", 25, 2), ("c", "X", 30, None)],
                                "_id string, cn string, temp int, battery_level int")
    row = S.hot_countries(iot).first()
    assert (row.country, row.avg_temp, row.avg_battery_level) == ("X", 30.0, None)


def test_temp_quantiles_within_rank_band(spark, sf001):
    got = S.iot_temp_quantiles_by_country(spark, sf001).collect()
    con = duck(sf001)
    truth = {k: sorted(v) for k, v in con.execute(
        "SELECT cn, list(temp) FROM iot WHERE temp IS NOT NULL GROUP BY 1").fetchall()}
    assert len(got) == len(truth)
    for r in got:
        vals = truth[r.country]
        n = len(vals)
        assert r.readings == n
        for q, v in [(0.5, r.p50_temp), (0.95, r.p95_temp)]:
            target = -(-q * n // 1)
            lo = sum(x < v for x in vals) + 1
            hi = sum(x <= v for x in vals)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_partition_profile_sums_to_rows(spark, sf001):
    reports = []
    iot = spark.read.parquet(f"{sf001}/iot.parquet").repartition(5)
    prof = S.profile_partitions(iot, report=reports.append).collect()
    assert sum(r["count"] for r in prof) == iot.count()
    assert all(0 <= r.partition_id < 5 and r["count"] > 0 for r in prof)
    assert reports == ["partitions: 5"]


def test_row_number_buckets_do_not_depend_on_layout(spark):
    ids = spark.range(0, 10).select((F.col("id") * 7 + 3).alias("id"))
    first = {tuple(r) for r in layout.row_number_buckets(ids.repartition(1), "id", 3).collect()}
    second = {tuple(r) for r in layout.row_number_buckets(ids.repartition(4).orderBy(F.rand(1)), "id", 3).collect()}
    assert first == second
    sizes = {}
    for _, b in first:
        sizes[b] = sizes.get(b, 0) + 1
    assert sorted(sizes.values()) == [3, 3, 4]
    assert dict(sorted(first))[3] == 1


def test_running_sum_across_many_ranges(spark):
    df = spark.range(0, 500).select(F.col("id"), (F.col("id") % 7).alias("v"))
    got = sorted(tuple(r) for r in layout.ordered_running_sum(df, "id", "v", "s", ranges=13).collect())
    running = 0
    for i, v, s in got:
        running += v
        assert s == running


def test_split_by_sample_laws(spark, sf001):
    iot = spark.read.parquet(f"{sf001}/iot.parquet")
    got = S.split_collection_by_sample(iot, 8).collect()
    assert len(got) == iot.count() and len({r._id for r in got}) == len(got)
    ordered = sorted(got, key=lambda r: r._id)
    chunks = [r.chunk for r in ordered]
    assert chunks == sorted(chunks)
    sizes = {}
    for c in chunks:
        sizes[c] = sizes.get(c, 0) + 1
    expected = len(got) / 8
    assert len(sizes) == 8 and all(0.5 * expected <= s <= 1.5 * expected for s in sizes.values())


def test_price_regression_beats_mean(spark, data_root):
    tables = f"{data_root}/sf0.1"
    got = RE.realestate_price_regression(spark, tables).collect()
    sales = spark.read.parquet(f"{tables}/realestate.parquet")
    train_mean = sales.where(F.col("No") % 5 != 0).agg(F.avg("PriceOfUnitArea")).first()[0]
    assert len(got) == sales.where(F.col("No") % 5 == 0).count()
    mae = sum(abs(r.prediction - r.price) for r in got) / len(got)
    base = sum(abs(train_mean - r.price) for r in got) / len(got)
    assert mae <= 0.7 * base

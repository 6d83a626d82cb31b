"""Sensor histories, incidents, station sites, rating drift and column profiles."""

from __future__ import annotations

import math
import random

import pytest

from tallyframe.plans import incidents, profile, ratings, sensor_history
from tallyframe.sources.documents import DocumentExports
from tallyframe.sources.store import FolderStore
from tests.oracle import assert_same, duck, spark_rows

EXACT = [
    (sensor_history.iot_device_uptime, sensor_history.IOT_DEVICE_UPTIME_SQL),
    (sensor_history.iot_alarm_episodes, sensor_history.IOT_ALARM_EPISODES_SQL),
    (ratings.ratings_rating_drift, ratings.RATINGS_RATING_DRIFT_SQL),
]


@pytest.mark.parametrize("job,sql", EXACT, ids=[j.__name__ for j, _ in EXACT])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_duckdb(spark, request, which, job, sql):
    tables = request.getfixturevalue(which)
    assert_same(job(spark, tables), tables, sql)


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_clean_readings(spark, request, scratch, which):
    tables = request.getfixturevalue(which)
    store = DocumentExports(scratch)
    store.replace(spark.read.parquet(f"{tables}/iot.parquet"), "iot")
    clean = sensor_history.store_clean_readings(spark, store, store)
    assert_same(clean, tables, sensor_history.IOT_CLEAN_SQL)
    again = sensor_history.clean_readings(clean)
    assert again.dtypes == clean.dtypes and spark_rows(again) == spark_rows(clean)


def test_alarm_episodes_skip_readings_without_colour(spark):
    rows = [("a", 1, 0, "red", 9), ("b", 1, 1, None, 99), ("c", 1, 2, "red", None), ("d", 1, 3, "green", 1), ("e", 1, 3, "red", 7),
            ("f", 1, 4, "green", 5), ("g", 1, 5, "red", None), ("h", 2, 6, "red", 3)]
    iot = spark.createDataFrame(rows, "_id string, device_id bigint, timestamp bigint, lcd string, c02_level int")
    got = sensor_history.alarm_episodes(iot).select("device_id", "readings", "peak_c02").collect()
    assert sorted(map(tuple, got), key=str) == sorted([(1, 3, 9), (1, 1, None), (2, 1, 3)], key=str)


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_incidents(spark, request, scratch, which):
    tables = request.getfixturevalue(which)
    sink = FolderStore(scratch)
    written = incidents.store_incidents(spark, FolderStore(tables, ".parquet"), sink)
    assert_same(written, tables, incidents.FIRE_INCIDENTS_SQL)
    assert_same(sink.read(spark, "incidents_rejected"), tables, "SELECT * FROM fire_calls WHERE IncidentNumber IS NULL")


def test_sites_settle_on_clusters(spark):
    # Positions made up for the test: twelve calls around each of ten far-apart points.
    pick = random.Random(3)
    middles = [(10.0 * i - 45, 30.0 * i - 140) for i in range(10)]
    rows = [(f"{i}-{j}", f"({a + pick.uniform(-0.01, 0.01)}, {b + pick.uniform(-0.01, 0.01)})") for i, (a, b) in enumerate(middles) for j in range(12)]
    rows += [("copy", "(1.0, 200)"), ("none", None), ("text", "(north, 3)"), rows[0]]
    sites = incidents.station_sites(spark.createDataFrame(rows, "RowID string, Location string")).collect()
    assert sorted(s.site for s in sites) == list(range(10))
    assert [s.responses for s in sites] == [12] * 10
    assert all(min(math.dist((s.latitude, s.longitude), m) for m in middles) < 0.02 and s.mean_distance_m < 2_000 for s in sites)


def test_sites_of_few_and_no_positions(spark):
    rows = [("a", "(1.5, 2)"), ("b", "(1.5, 2)"), ("c", "(-3, 4.25)")]
    calls = spark.createDataFrame(rows, "RowID string, Location string")
    got = incidents.station_sites(calls).select("latitude", "longitude", "responses", "mean_distance_m").collect()
    assert sorted(map(tuple, got)) == [(-3.0, 4.25, 1, 0.0), (1.5, 2.0, 2, 0.0)]
    assert incidents.station_sites(calls.where("RowID = 'z'")).count() == 0


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_column_profiles(spark, request, which):
    tables = request.getfixturevalue(which)
    got = {(r.table_name, r.column_name): r for r in profile.sources_quality_profile(spark, tables).collect()}
    con, near, total = duck(tables), 0, 0
    for table in profile.SOURCES:
        for column, kind, *_ in con.execute(f"DESCRIBE {table}").fetchall():
            blanks = f"count(*) FILTER (trim(\"{column}\", ' ') = '')" if kind == "VARCHAR" else "0"
            *exact, distinct = con.execute(profile.COLUMN_PROFILE_SQL.format(table=table, column=column, blanks=blanks)).fetchone()
            row = got.pop((table, column))
            assert list(row)[:5] == exact
            near, total = near + (abs(row.distinct_values - distinct) <= 0.05 * distinct), total + 1
    assert not got and near >= 0.95 * total


def test_profile_of_an_empty_table(spark):
    rows = profile.profile_columns(spark.createDataFrame([], "a string, b int"), "nothing").collect()
    assert [tuple(r) for r in rows] == [("nothing", "a", 0, 0, 0, 0), ("nothing", "b", 0, 0, 0, 0)]

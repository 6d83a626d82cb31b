"""Returning voters and sensor sessions over arriving files, against plain counts of all rows."""

from __future__ import annotations

import datetime as dt
from itertools import combinations

import pytest

from tallyframe.streaming.sessions import stream_sessions
from tallyframe.streaming.voters import add_votes, read_sketches, returning_voters, stream_returning_voters

HOUR = 3_600_000


def voters_by_month(ratings):
    months: dict = {}
    for r in ratings.select("userid", "timestamp").collect():
        day = dt.datetime.fromtimestamp(r.timestamp, dt.timezone.utc).date()
        months.setdefault(day.replace(day=1), set()).add(r.userid)
    return months


def test_returning_voters_while_votes_arrive(spark, sf001, scratch):
    ratings = spark.read.parquet(f"{sf001}/ratings.parquet")
    months = voters_by_month(ratings)
    want = {(a, b): (len(months[a]), len(months[b]), len(months[a] & months[b])) for a, b in combinations(sorted(months), 2)}
    for part in range(3):
        ratings.where(f"userid % 3 = {part}").coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        found = stream_returning_voters(spark, f"{scratch}/in", f"{scratch}/progress", f"{scratch}/sketches")
    add_votes(ratings.where("userid % 3 = 1"), f"{scratch}/sketches")  # As if a batch were repeated.
    for table in (found, returning_voters(read_sketches(spark, f"{scratch}/sketches"))):
        rows = table.collect()
        assert {(r.month, r.later_month): tuple(r)[2:] for r in rows} == want and len(rows) == len(want)


def test_large_months_are_off_by_little(spark, scratch):
    # Made-up votes: 200,000 users in January, half of whom return in February, and some in March.
    rows = spark.range(400_000).selectExpr("id % 200000 userid", "1L movieid", "3.0D rating", "if(id < 200000, 0, 2678400) timestamp").where("userid < 100000 OR timestamp = 0")
    add_votes(rows.union(spark.range(30).selectExpr("id", "1L", "3.0D", "5097600")), f"{scratch}/sketches")
    found = {(r.month.month, r.later_month.month): tuple(r)[2:] for r in returning_voters(read_sketches(spark, f"{scratch}/sketches")).collect()}
    for pair, numbers in {(1, 2): (200_000, 100_000, 100_000), (1, 3): (200_000, 30, 30), (2, 3): (100_000, 30, 30)}.items():
        assert found[pair] == pytest.approx(numbers, abs=0.03 * max(numbers))


def plain_sessions(times, pause):
    found = []
    for device, time in sorted(set(times)):
        if found and found[-1][0] == device and time - found[-1][2] <= pause:
            found[-1][2:] = [time, found[-1][3] + 1]
        else:
            found.append([device, time, time, 1])
    return [tuple(s) for s in found]


def test_sessions_join_when_late_readings_arrive(spark, scratch):
    # Made-up readings of two devices, in hours; each list is a file. Later files join earlier sessions.
    files = [[(1, 0), (1, 50), (1, 100), (2, 5)], [(1, 75), (1, 50), (2, 29)], [(1, 24), (2, 54), (2, 5), (1, -30)], [(2, 53)]]
    seen = []
    for number, readings in enumerate(files):
        seen += [(d, t * HOUR) for d, t in readings]
        rows = spark.createDataFrame([(d, t * HOUR, "x") for d, t in readings], "device_id bigint, timestamp bigint, lcd string")
        rows.coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        found = stream_sessions(spark, f"{scratch}/in", rows.schema, f"{scratch}/progress", f"{scratch}/table")
        got = sorted((r.device_id, r.started_at, r.ended_at, r.readings) for r in found.collect())
        start = dt.datetime(1970, 1, 1)
        want = [(d, start + dt.timedelta(milliseconds=a), start + dt.timedelta(milliseconds=b), n) for d, a, b, n in plain_sessions(seen, 24 * HOUR)]
        assert got == want, number


def test_a_repeated_batch_changes_no_session(spark, sf001, scratch):
    iot = spark.read.parquet(f"{sf001}/iot.parquet").select("device_id", "timestamp")
    iot.repartition(3).write.parquet(f"{scratch}/in")
    want = [(d, n) for d, _, _, n in plain_sessions([tuple(r) for r in iot.collect()], 6 * HOUR)]
    for progress in ("first", "again"):  # A lost progress folder makes the stream read everything again.
        found = stream_sessions(spark, f"{scratch}/in", iot.schema, f"{scratch}/{progress}", f"{scratch}/table", pause_hours=6, files_per_batch=1)
        assert [(r.device_id, r.readings) for r in found.orderBy("device_id", "started_at").collect()] == want

"""Call hotspots and lasting shifts of response delays, against plain versions."""

from __future__ import annotations

import math
import re
from collections import Counter
from functools import cache

import numpy as np
import pytest

from tallyframe.plans.delay_shifts import delay_shifts, steady_periods, weekly_delays
from tallyframe.plans.hotspots import call_hotspots


def plain_cells(points, limit, level=0, south=-90.0, west=-180.0):
    """Split a cell again and again: ``(level, south, west): responses``."""
    if len(points) <= limit or level == 20:
        return {(level, south, west): len(points)} if points else {}
    height, width = 90 / 2**level, 180 / 2**level
    cells = {}
    for north in (False, True):
        for east in (False, True):
            inside = [p for p in points if (p[0] >= south + height) == north and (p[1] >= west + width) == east]
            cells |= plain_cells(inside, limit, level + 1, south + north * height, west + east * width)
    return cells


@pytest.mark.parametrize("limit", [100, 3])
def test_cells_equal_repeated_splitting(spark, odd_dir, limit):
    # Made-up calls on dividing lines, at the ends of the map, in one place, and nowhere.
    places = ["(0.0, 0.0)", "(90.0, 180.0)", "(-90, -180)", "(45.0, 90.0)", "(44.99999999999999, 90.0)", "(91, 0)", "somewhere", None] + ["(12.5, 7.25)"] * 130
    calls = spark.read.parquet(f"{odd_dir}/fire_calls.parquet").select("RowID", "Location")
    calls = calls.union(spark.createDataFrame([(f"new-{i}", p) for i, p in enumerate(places)], calls.schema))
    points = []
    for _, place in {(r.RowID, r.Location) for r in calls.collect()}:
        if match := re.fullmatch(r"\(([-0-9.]+), ([-0-9.]+)\)", place or ""):
            lat, lon = map(float, match.groups())
            points += [(lat, lon)] * (abs(lat) <= 90 and abs(lon) <= 180)
    cells = call_hotspots(calls.union(calls), limit).collect()
    want = plain_cells(points, limit)
    assert {(r.level, r.south, r.west): r.responses for r in cells} == want and len(cells) == len(want)
    for r in cells:
        height = math.sin(math.radians(r.south + 180 / 2**r.level)) - math.sin(math.radians(r.south))
        assert r.responses_per_km2 == pytest.approx(r.responses / (6371**2 * math.radians(360 / 2**r.level) * height))


def plain_total(values, starts):
    penalty = 2 * np.var(values) * math.log(len(values))
    return sum(np.sum((p - p.mean()) ** 2) + penalty for p in np.split(values, starts[1:]))


def test_periods_cost_least_of_all_divisions():
    rng = np.random.default_rng(2)
    for n in (5, 7, 9, 12, 14):
        values = rng.normal(size=n) + 4 * (np.arange(n) >= n // 2)

        @cache
        def divisions(start):
            return [[start]] + [[start, *rest] for end in range(start + 3, n - 2) for rest in divisions(end)]

        found = steady_periods(values, 3)
        assert all(b - a >= 3 for a, b in zip(found, [*found[1:], n])) or found == [0]
        options = divisions(0) if n >= 6 else [[0]]
        assert plain_total(values, found) == pytest.approx(min(plain_total(values, d) for d in options))


def test_planted_shifts_are_found(spark):
    # Made-up series: one neighborhood changes after 20 weeks, one never, one is too short.
    rng = np.random.default_rng(3)
    rows = []
    for name, weeks in (("shifts", 45), (None, 40), ("short", 9)):
        for week in range(weeks):
            day = np.datetime64("2018-01-03") + 7 * week
            delay = 5 + 3 * (name == "shifts" and week >= 20) + rng.normal() / 10
            rows += [(f"{name}{week}", name, f"{str(day)[5:7]}/{str(day)[8:]}/{str(day)[:4]}", float(delay))] * 2
    rows += [("x", "shifts", "junk", 900.0), ("y", "shifts", "01/03/2018", None), ("z", "short", "01/03/2018", float("nan")), ("v", "short", "01/03/2018", float("inf"))]
    found = delay_shifts(spark.createDataFrame(rows, "RowID string, Neighborhood string, CallDate string, Delay float")).collect()
    got = Counter((r.Neighborhood, str(r.from_week), r.weeks) for r in found)
    assert got == Counter([("shifts", "2018-01-01", 20), ("shifts", "2018-05-21", 25), (None, "2018-01-01", 40), ("short", "2018-01-01", 9)])


def test_periods_cover_every_week(spark, sf001):
    calls = spark.read.parquet(f"{sf001}/fire_calls.parquet")
    assert delay_shifts(calls).agg({"weeks": "sum"}).first()[0] == weekly_delays(calls).count()
    assert delay_shifts(calls.limit(0)).count() == call_hotspots(calls.limit(0)).count() == 0

"""Lasting changes of a neighborhood's response delay.

Calls are reduced to one mean per neighborhood and week.  What is left is short, a few hundred
weeks at most, and is divided into steady periods in one task per neighborhood.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions.dates import parse_call_date
from tallyframe.sources.tables import read_table

LEAST_WEEKS = 8


def weekly_delays(calls: DataFrame) -> DataFrame:
    """``Neighborhood, week, delay``: the mean delay of all responses in a week, which starts on
    Monday.  Each ``RowID`` counts once; unreadable dates and delays are left out."""
    delay, week = F.col("Delay").cast("double"), F.date_trunc("week", parse_call_date("CallDate")).cast("date")
    rows = calls.select("RowID", "Neighborhood", week.alias("week"), delay.alias("delay"))
    finite = rows.where(F.col("week").isNotNull() & (F.abs("delay") < float("inf"))).distinct()
    return finite.groupBy("Neighborhood", "week").agg(F.avg("delay").alias("delay"))


def steady_periods(values: np.ndarray, least: int = LEAST_WEEKS) -> list[int]:
    """Where the periods of a series start: the division with the smallest sum of squared
    distances from each period's mean, plus a penalty for every period.

    Prefix sums give the cost of any period at once, so the best division up to each place
    follows from those up to all earlier ones.
    """
    n, variance = len(values), float(values.var())
    if n < 2 * least or variance == 0:
        return [0]
    penalty = 2 * variance * math.log(n)
    centred = values - values.mean()
    sums, squares = np.append(0, np.cumsum(centred)), np.append(0, np.cumsum(centred**2))
    best, start = np.full(n + 1, np.inf), np.zeros(n + 1, int)
    best[0] = 0
    for end in range(least, n + 1):
        first = np.arange(end - least + 1)
        cost = squares[end] - squares[first] - (sums[end] - sums[first]) ** 2 / (end - first)
        total = best[first] + cost + penalty
        start[end] = total.argmin()
        best[end] = total[start[end]]
    starts, end = [], n
    while end:
        end = int(start[end])
        starts.append(end)
    return starts[::-1]


def delay_shifts(calls: DataFrame, least: int = LEAST_WEEKS) -> DataFrame:
    """The steady periods of each neighborhood, of at least ``least`` weeks with responses:
    ``Neighborhood, from_week, weeks, avg_delay``."""

    def divide(table: pa.Table) -> pa.Table:
        table = table.sort_by("week")
        values = table.column("delay").to_numpy()
        starts = steady_periods(values, least)
        weeks = np.diff([*starts, len(values)])
        first = table.take(pa.array(starts))
        means = np.add.reduceat(values, starts) / weeks
        return pa.table({"Neighborhood": first.column("Neighborhood"), "from_week": first.column("week"), "weeks": pa.array(weeks, pa.int64()), "avg_delay": means})

    return weekly_delays(calls).groupBy("Neighborhood").applyInArrow(divide, "Neighborhood string, from_week date, weeks bigint, avg_delay double")


def fire_delay_shifts(spark: SparkSession, tables_dir: str, least: int = LEAST_WEEKS) -> DataFrame:
    """Weeks in which a neighborhood's mean response delay changed lastingly."""
    return delay_shifts(read_table(spark, tables_dir, "fire_calls"), least)

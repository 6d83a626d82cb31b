"""Where fire units are called most: the map in cells that get smaller where calls are dense."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.operators.lineage import cut_lineage
from tallyframe.plans.incidents import EARTH_RADIUS_M, located_responses
from tallyframe.sources.tables import read_table

CELL_RESPONSES = 100
DEEPEST_LEVEL = 20


def edge(place: Column, span: int, level: Column | int) -> Column:
    """The lower edge, in degrees, of a cell of a level; exact, because it divides by a power of two."""
    return place * float(span) / F.pow(F.lit(2.0), level if isinstance(level, Column) else F.lit(level)) - span / 2


def deepest_place(degrees: str, span: int) -> Column:
    """The cell of the deepest level that holds a position, along one axis of ``span`` degrees.

    A position on an edge belongs to the upper cell, and the last edge to the last cell.
    """
    cells = 1 << DEEPEST_LEVEL
    near = F.floor((F.col(degrees) + span / 2) * (cells / span))  # off by one at most, from rounding
    exact = near + F.when(F.col(degrees) < edge(near, span, DEEPEST_LEVEL), -1).when(F.col(degrees) >= edge(near + 1, span, DEEPEST_LEVEL), 1).otherwise(0)
    return F.least(exact, F.lit(cells - 1))


def call_hotspots(calls: DataFrame, limit: int = CELL_RESPONSES) -> DataFrame:
    """Cells that cover all located responses once: ``level, south, west, responses,
    responses_per_km2``.

    The whole map is one cell.  A cell with more than ``limit`` responses is split into four,
    down to ``DEEPEST_LEVEL``.  Responses are counted per cell of the deepest level first; those
    counts, not the calls, are added up for the levels above.
    """
    places = located_responses(calls).groupBy(deepest_place("latitude", 180).alias("row"), deepest_place("longitude", 360).alias("column"))
    deepest = places.agg(F.sum("responses").alias("responses"))
    level = F.explode(F.sequence(F.lit(0), F.lit(DEEPEST_LEVEL))).alias("level")
    up = F.pow(F.lit(2), DEEPEST_LEVEL - F.col("level")).cast("bigint")
    levels = deepest.select(level, "row", "column", "responses").withColumn("row", F.floor(F.col("row") / up)).withColumn("column", F.floor(F.col("column") / up))
    cells = cut_lineage(levels.groupBy("level", "row", "column").agg(F.sum("responses").alias("responses")))
    split = cells.where((F.col("responses") > limit) & (F.col("level") < DEEPEST_LEVEL))
    parents = split.select((F.col("level") + 1).alias("level"), F.col("row").alias("parent_row"), F.col("column").alias("parent_column"))
    below = cells.withColumn("parent_row", F.floor(F.col("row") / 2)).withColumn("parent_column", F.floor(F.col("column") / 2))
    covering = below.join(parents, ["level", "parent_row", "parent_column"], "left_semi").unionByName(below.where("level = 0"))
    whole = covering.where((F.col("responses") <= limit) | (F.col("level") == DEEPEST_LEVEL))
    south, north = (edge(F.col("row") + i, 180, F.col("level")) for i in (0, 1))
    width = F.lit(2 * math.pi) / F.pow(F.lit(2.0), F.col("level"))
    km2 = (EARTH_RADIUS_M / 1000) ** 2 * width * (F.sin(F.radians(north)) - F.sin(F.radians(south)))
    return whole.select(
        "level", south.alias("south"), edge(F.col("column"), 360, F.col("level")).alias("west"), "responses", (F.col("responses") / km2).alias("responses_per_km2")
    )


def fire_call_hotspots(spark: SparkSession, tables_dir: str, limit: int = CELL_RESPONSES) -> DataFrame:
    """Small areas with unusually many responses, in cells of at most ``limit``."""
    return call_hotspots(read_table(spark, tables_dir, "fire_calls"), limit)

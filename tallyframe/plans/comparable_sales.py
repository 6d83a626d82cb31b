"""Appraising houses by the sales nearest to them.

Every sale is compared with the ``k`` nearest others.  Positions are points on a sphere in space,
cut into cubes: everything within a cube's edge of a point lies in its own cube or one that
touches it, also across the date line and at the poles.  The first edge is chosen so that cubes
hold few positions; positions whose neighbours may lie farther away try again with longer edges.

Sales at one position have the same neighbours but for themselves, so the search runs once per
position, and a position offers only its ``k + 1`` lowest sale numbers.  A tower block with many
sales is therefore no heavier than a cottage.
"""

from __future__ import annotations

from itertools import product
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.operators.joins import join_dimension
from tallyframe.operators.lineage import cut_lineage
from tallyframe.operators.ranking import top_per_group
from tallyframe.sources.tables import read_table

COMPARABLES = 5
EARTH_RADIUS_M = 6_371_000
# Cube edges in metres; the last is longer than the Earth's diameter.
EDGES = tuple(4**i for i in range(1, 13))
# Positions that share a cube with a position, on average, at the first edge.
MOST_SHARING = 16
# Positions, on average, whose surroundings one task searches.  Each meets a few hundred sales.
POSITIONS_PER_TASK = 4_000
POSITION = ["Latitude", "Longitude"]


def metres_between(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Great-circle distance of two positions in degrees, to the nearest metre."""
    north, east = F.sin(F.radians(lat_b - lat_a) / 2), F.sin(F.radians(lon_b - lon_a) / 2)
    half_chord = F.sqrt(north * north + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * east * east)
    return F.round(2 * EARTH_RADIUS_M * F.asin(F.least(half_chord, F.lit(1.0)))).cast("bigint")


def cube(edge: int) -> list[Column]:
    """The cube of a position, as three whole numbers."""
    lat, lon = F.radians("Latitude"), F.radians("Longitude")
    axes = F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)
    return [F.floor(axis * EARTH_RADIUS_M / edge).alias(name) for axis, name in zip(axes, "xyz")]


def first_edge(positions: DataFrame) -> int:
    """The longest edge at which a position shares its cube with few others."""
    cubes = positions.select(F.explode(F.array(*[F.struct(F.lit(edge).alias("edge"), *cube(edge)) for edge in EDGES])).alias("c"))
    held = cubes.groupBy("c").count().groupBy("c.edge").agg((F.sum(F.col("count") * F.col("count")) / F.sum("count")).alias("sharing"))
    return held.where(F.col("sharing") <= MOST_SHARING).agg(F.max("edge")).first()[0] or EDGES[0]


def nearest_sales(sales: DataFrame, k: int) -> DataFrame:
    """Per position its ``k`` nearest sales, those at the position included: ``Latitude,
    Longitude, near``, an array of ``metres, No, price`` in order."""
    offers = cut_lineage(top_per_group(sales.select(*POSITION, "No", F.col("PriceOfUnitArea").alias("price")), POSITION, [F.asc("No")], k=k))
    waiting = cut_lineage(offers.select(*POSITION).distinct())
    edge, found = first_edge(waiting), []
    touching = F.explode(F.array(*[F.array(*map(F.lit, step)) for step in product((-1, 0, 1), repeat=3)]))
    while positions := waiting.count():
        # A search reads little and meets much, so its tasks are sized by what they meet.
        tasks = ceil(positions / POSITIONS_PER_TASK)
        around = waiting.select(F.struct(*POSITION).alias("at"), *cube(edge), touching.alias("step"))
        around = around.select("at", *[(F.col(axis) + F.col("step")[i]).alias(axis) for i, axis in enumerate("xyz")])
        held = offers.select("*", *cube(edge))
        if tasks > 1:
            around, held = (side.repartition(tasks, "x", "y", "z") for side in (around, held))
        met = around.join(held, ["x", "y", "z"])
        metres = metres_between(F.col("at.Latitude"), F.col("at.Longitude"), F.col("Latitude"), F.col("Longitude"))
        best = top_per_group(met.select("at", metres.alias("metres"), "No", "price"), ["at"], [F.asc("metres"), F.asc("No")], k=k)
        near = best.groupBy("at").agg(F.sort_array(F.collect_list(F.struct("metres", "No", "price"))).alias("near"))
        # Sales that did not meet the position are farther away than the edge.
        sure = F.lit(edge == EDGES[-1]) | (F.size("near") == k) & (F.element_at("near", -1)["metres"] < edge)
        judged = cut_lineage(near.select("at.*", "near", sure.alias("sure")))
        found.append(judged.where("sure").drop("sure"))
        waiting, edge = judged.where("NOT sure").select(*POSITION), edge * 4
    nearest = found[0] if found else offers.select(*POSITION, F.array(F.struct(F.lit(0).cast("bigint").alias("metres"), "No", "price")).alias("near"))
    for more in found[1:]:
        nearest = nearest.unionByName(more)
    return nearest


def appraise_sales(sales: DataFrame, k: int = COMPARABLES) -> DataFrame:
    """Per sale: ``No``, its ``price``, the ``estimate`` (mean price of the ``k`` nearest other
    sales, the lower number first at equal distance) and ``farthest_m``, the largest distance
    among these.

    With fewer than ``k`` other sales all count; with none, and for a sale without a position,
    both are NULL.
    """
    placed = sales.where(F.col("Latitude").isNotNull() & F.col("Longitude").isNotNull())
    joined = join_dimension(sales, cut_lineage(nearest_sales(placed, k + 1)), POSITION, "left")
    others = F.slice(F.filter("near", lambda s: s["No"] != F.col("No")), 1, k)
    total = F.aggregate("others", F.lit(0.0), lambda t, s: t + s["price"])
    compared = joined.select("No", F.col("PriceOfUnitArea").alias("price"), others.alias("others"))
    return compared.select(
        "No", "price", F.try_divide(total, F.size("others")).alias("estimate"), F.try_element_at("others", F.lit(-1))["metres"].alias("farthest_m")
    )


def realestate_comparable_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every house sale beside the mean price of the five nearest others."""
    return appraise_sales(read_table(spark, tables_dir, "realestate"))


REALESTATE_COMPARABLE_SALES_SQL = """
WITH pairs AS (
    SELECT a.No, a.PriceOfUnitArea AS price, b.No AS other, b.PriceOfUnitArea AS other_price,
        CAST(round(2 * 6371000 * asin(least(1, sqrt(
            pow(sin(radians(b.Latitude - a.Latitude) / 2), 2)
            + cos(radians(a.Latitude)) * cos(radians(b.Latitude)) * pow(sin(radians(b.Longitude - a.Longitude) / 2), 2)
        )))) AS BIGINT) AS metres
    FROM realestate a LEFT JOIN realestate b ON a.No <> b.No
), placed AS (SELECT *, row_number() OVER (PARTITION BY No ORDER BY metres, other) AS place FROM pairs)
SELECT No, any_value(price) AS price, avg(other_price) AS estimate, max(metres) AS farthest_m
FROM placed WHERE place <= 5 GROUP BY No
"""

"""Fire incidents and the places they call for: one incident spans several calls and units."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions.dates import parse_call_date
from tallyframe.operators.lineage import cut_lineage
from tallyframe.sources.store import Store
from tallyframe.sources.tables import read_table

EARTH_RADIUS_M = 6_371_000
STATIONS = 10
# Runs of the search for sites, each from other starts; the best one counts.
SITE_RUNS = 5
DECIMAL = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)"
POSITION = rf"^\(\s*({DECIMAL})\s*,\s*({DECIMAL})\s*\)$"


def incidents(calls: DataFrame) -> DataFrame:
    """One row per incident number, rolled up from the unit responses of all its calls.

    The type and neighborhood are those of the lead response: the first call's first unit.
    Repeated rows don't matter, because nothing here counts a ``RowID`` twice.
    """
    lead = F.struct("CallNumber", F.col("UnitSequenceInCallDispatch").isNull(), "UnitSequenceInCallDispatch", "RowID")
    grouped = calls.where("IncidentNumber IS NOT NULL").groupBy("IncidentNumber").agg(
        F.min(parse_call_date("CallDate")).alias("call_date"),
        F.min_by(F.struct("CallType", "Neighborhood"), lead).alias("_lead"),
        F.count_distinct("CallNumber").alias("calls"),
        F.count_distinct("RowID").alias("responses"),
        F.max("NumAlarms").alias("num_alarms"),
        F.min("Delay").alias("first_delay"),
    )
    return grouped.select("IncidentNumber", "call_date", "_lead.*", "calls", "responses", "num_alarms", "first_delay")


def store_incidents(
    spark: SparkSession, source: Store, sink: Store, table: str = "fire_calls", output: str = "incidents", rejected: str = "incidents_rejected"
) -> DataFrame:
    """The roll-up job: replace the incident table, and the table of responses that have no
    incident number.  Returns the incidents written."""
    calls = source.read(spark, table)
    sink.replace(calls.where("IncidentNumber IS NULL"), rejected)
    sink.replace(incidents(calls), output)
    return sink.read(spark, output)


def located_responses(calls: DataFrame) -> DataFrame:
    """``latitude, longitude, responses`` per position; each ``RowID`` counts once, and those
    whose ``Location`` is not a position on earth are left out."""
    latitude, longitude = (F.regexp_extract("Location", POSITION, i).try_cast("double") for i in (1, 2))
    placed = calls.select("RowID", latitude.alias("latitude"), longitude.alias("longitude"))
    placed = placed.where("latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180").distinct()
    return placed.groupBy("latitude", "longitude").agg(F.count("*").alias("responses"))


def distance_m(latitude: Column, longitude: Column, other_latitude: Column, other_longitude: Column) -> Column:
    """Great-circle distance in metres between two positions in degrees."""
    a, b = F.radians(latitude), F.radians(other_latitude)
    across = F.radians(other_longitude - longitude)
    half = F.pow(F.sin((b - a) / 2), 2) + F.cos(a) * F.cos(b) * F.pow(F.sin(across / 2), 2)
    return 2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.least(F.lit(1.0), half)))


def station_sites(calls: DataFrame, k: int = STATIONS) -> DataFrame:
    """``k`` sites near the responses, with each site's ``responses`` and their mean distance.

    Sites come from k-means over positions as points in space, weighted by their responses.
    With fewer than ``k`` positions there is one site at each.
    """
    positions = cut_lineage(located_responses(calls))
    places = positions.select("latitude", "longitude").limit(k + 1).collect()
    if len(places) > k:
        lat, lon = F.radians("latitude"), F.radians("longitude")
        point = array_to_vector(F.array(F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)))
        points = positions.select(point.alias("features"), F.col("responses").cast("double").alias("weight"))
        models = [KMeans(k=k, seed=seed, weightCol="weight", maxIter=20, tol=1e-6).fit(points) for seed in range(SITE_RUNS)]
        best = min(models, key=lambda model: model.summary.trainingCost)
        centers = [tuple(map(float, center)) for center in best.clusterCenters()]
        axes = positions.sparkSession.createDataFrame([(i, *c) for i, c in enumerate(centers)], "site int, x double, y double, z double")
        sites = axes.select("site", F.degrees(F.atan2("z", F.hypot("x", "y"))).alias("latitude"), F.degrees(F.atan2("y", "x")).alias("longitude"))
    else:
        sites = positions.sparkSession.createDataFrame([(i, *p) for i, p in enumerate(places)], "site int, latitude double, longitude double")
    chosen = [tuple(row) for row in sites.collect()]  # at most k
    apart = [
        F.struct(distance_m(F.col("latitude"), F.col("longitude"), F.lit(lat), F.lit(lon)).alias("metres"), F.lit(site).alias("site"))
        for site, lat, lon in chosen
    ]
    nearest = positions.select("responses", F.array_min(F.array(*apart)).alias("_near")) if apart else positions.select("responses", F.lit(None).cast("struct<metres:double,site:int>").alias("_near"))
    work = nearest.groupBy("_near.site").agg(
        F.sum("responses").alias("responses"), (F.sum(F.col("responses") * F.col("_near.metres")) / F.sum("responses")).alias("mean_distance_m")
    )
    return sites.join(work, "site", "left").select(
        "site", "latitude", "longitude", F.coalesce("responses", F.lit(0)).cast("bigint").alias("responses"), "mean_distance_m"
    )


def fire_station_sites(spark: SparkSession, tables_dir: str, k: int = STATIONS) -> DataFrame:
    """Ten station sites as near as possible to where units are called, with their workload."""
    return station_sites(read_table(spark, tables_dir, "fire_calls"), k)


# The incidents in DuckDB SQL over the raw ``fire_calls`` table.
FIRE_INCIDENTS_SQL = """
SELECT IncidentNumber,
  min(CASE WHEN regexp_full_match(CallDate, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(CallDate, '%m/%d/%Y') AS DATE) END) AS call_date,
  (arg_min({'t': CallType, 'n': Neighborhood}, lead)).t AS CallType, (arg_min({'t': CallType, 'n': Neighborhood}, lead)).n AS Neighborhood,
  count(DISTINCT CallNumber) AS calls, count(DISTINCT RowID) AS responses, max(NumAlarms) AS num_alarms, min(Delay) AS first_delay
FROM (SELECT *, row_number() OVER (ORDER BY CallNumber, UnitSequenceInCallDispatch NULLS LAST, RowID) AS lead FROM fire_calls) AS ordered
WHERE IncidentNumber IS NOT NULL GROUP BY 1
"""

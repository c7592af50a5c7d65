"""The nearest fast charger of every station that has none.

Points lie on the unit sphere in three dimensions, where neither the poles nor the 180th meridian
is special. Space is cut into cubes, coarse ones first. A cube with slow stations keeps those cubes with
fast ones that can still hold the nearest, and only these are cut further. In the end each slow
station meets the fast ones of a few small cubes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbside.plans.registry import latest_stations
from kerbside.plans.similarity import haversine_m
from kerbside.session import checkpointed
from kerbside.tables import read_table

# Cubes of the finest cut have a side of 1/2^12 of the earth's radius, about 1.6 km; each cut is four times as fine.
FINEST, CUT = 16, 2
AXES = ["x", "y", "z"]
STATION_COLUMNS = ["fuel_type_code", "status_code", "access_code", "latitude", "longitude", "ev_dc_fast_num"]


def on_sphere(points: DataFrame) -> DataFrame:
    """Distinct positions with their least id and the finest cube (``x``, ``y``, ``z``) each is in."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    place = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    cubes = {axis: F.floor((value + 1) * (1 << FINEST)).cast("long") for axis, value in place.items()}
    return points.groupBy("latitude", "longitude").agg(F.min("id").alias("least")).withColumns(cubes)


def cube(cuts: int) -> Column:
    """The cube around a position that lies ``cuts`` cuts above the finest one."""
    return F.struct(*[F.shiftright(axis, CUT * cuts).alias(axis) for axis in AXES])


def near_cubes(slow: DataFrame, fast: DataFrame) -> DataFrame:
    """(slow, fast): for every finest cube with slow positions, the cubes with fast ones that can hold the
    nearest of any of its positions."""
    top = FINEST // CUT + 1
    pairs = None
    for cuts in range(top - 1, -1, -1):
        inner = [
            points.select(cube(cuts + 1).alias(side), cube(cuts).alias(f"{side}_in")).distinct()
            for side, points in (("slow", slow), ("fast", fast))
        ]
        # All positions lie in one cube of the topmost cut. The slow side is joined last and by a shuffle, so that
        # all pairs of a slow cube are made in the task that then compares them, and none is moved.
        if pairs is None:
            pairs = inner[0].join(inner[1], F.col("slow") == F.col("fast"))
        else:
            pairs = pairs.join(inner[1], "fast").join(inner[0].hint("merge"), "slow")
        apart = [F.abs(F.col(f"slow_in.{axis}") - F.col(f"fast_in.{axis}")) for axis in AXES]
        least = sum(F.greatest(a - 1, F.lit(0)) * F.greatest(a - 1, F.lit(0)) for a in apart)
        most = sum((a + 1) * (a + 1) for a in apart)
        reach = F.min(most).over(Window.partitionBy("slow", "slow_in"))
        pairs = pairs.withColumns({"least": least, "reach": reach}).filter("least <= reach")
        pairs = pairs.select(F.col("slow_in").alias("slow"), F.col("fast_in").alias("fast"))
    return pairs


def nearest_fast_charger(registry: DataFrame) -> DataFrame:
    """(id, nearest_id, distance_km) for every operating public electric station without fast ports.

    The nearest fast one counts however far away it is; of several at one distance, that with the
    least id. Both columns are null only if there is none. Stations without a valid position are
    left out on both sides.
    """
    open_ = registry.filter("fuel_type_code = 'ELEC' AND status_code = 'E' AND access_code = 'public'")
    placed = open_.filter(F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180))
    is_fast = F.coalesce(F.col("ev_dc_fast_num") > 0, F.lit(False))
    placed = checkpointed(placed.select("id", "latitude", "longitude", is_fast.alias("is_fast")))
    stations = placed.filter("not is_fast")
    slow, fast = checkpointed(on_sphere(stations)), checkpointed(on_sphere(placed.filter("is_fast")))
    here = slow.select(cube(0).alias("slow"), "latitude", "longitude")
    there = fast.select(cube(0).alias("fast"), "least", F.col("latitude").alias("to_latitude"), F.col("longitude").alias("to_longitude"))
    met = near_cubes(slow, fast).join(here, "slow").join(there, "fast")
    meters = haversine_m(*(F.col(c) for c in ("latitude", "longitude", "to_latitude", "to_longitude")))
    nearest = met.groupBy("latitude", "longitude").agg(F.min(F.struct(meters.alias("meters"), "least")).alias("found"))
    return stations.join(nearest, ["latitude", "longitude"], "left").select(
        "id", F.col("found.least").alias("nearest_id"), (F.col("found.meters") / 1000).alias("distance_km")
    )


def run_nearest_fast_charger(spark: SparkSession, tables_dir: str) -> DataFrame:
    feed = read_table(spark, tables_dir, "station_feed")
    return nearest_fast_charger(latest_stations(feed, STATION_COLUMNS))

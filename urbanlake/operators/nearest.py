"""The nearest of many places, whatever the distance, without comparing all pairs.

Places become points on the unit sphere, where the straight distance grows with the great-circle
distance. They are grouped into cubes of several sizes, each inside a larger one. From the largest
down, a searching point opens only the cubes that can hold its nearest place: those no farther away
than the farthest corner of the best one. Every step is a join by cube.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from urbanlake import config

#: Cube sizes as halvings of the sphere's diameter; the smallest has an edge of about 800 metres.
_HALVINGS = (2, 5, 8, 11, 14)
_AXES = ("_x", "_y", "_z")
#: Six millimetres on Earth, far above rounding errors.
_TOLERANCE = 1e-9


def great_circle(lat1: Column, lon1: Column, lat2: Column, lon2: Column, radius: float = config.EARTH_RADIUS_M) -> Column:
    """Distance in metres of two places given in degrees."""
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), F.lit(2.0))
    h = half(lat1, lat2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half(lon1, lon2)
    return F.asin(F.least(F.lit(1.0), F.sqrt(h))) * (2 * radius)


def _on_sphere(df: DataFrame) -> DataFrame:
    lat, lon = F.radians("latitude"), F.radians("longitude")
    return df.withColumns({"_x": F.cos(lat) * F.cos(lon), "_y": F.cos(lat) * F.sin(lon), "_z": F.sin(lat)})


def _cube(halvings: int) -> Column:
    return F.struct(*[F.floor((F.col(a) + 1) * 2.0 ** (halvings - 1)).alias(a) for a in _AXES])


def _distance(gaps: list[Column]) -> Column:
    return F.sqrt(reduce(lambda a, b: a + b, [g * g for g in gaps]))


def nearest_place(points: DataFrame, places: DataFrame, rank: list[str], keep: list[str]) -> DataFrame:
    """For each ``id`` of ``points`` the nearest of ``places``: its columns ``keep`` and ``distance_m``.

    Both have ``latitude`` and ``longitude``. Of places at the same coordinates the lowest by the
    columns ``rank`` counts. Points without coordinates, or without any place, get nulls.
    """
    kept = list(dict.fromkeys([*rank, *keep]))
    located = places.where("latitude is not null and longitude is not null")
    spots = _on_sphere(located.groupBy("latitude", "longitude").agg(F.min(F.struct(*kept)).alias("_place")))
    spots = spots.withColumns({f"_cube{h}": _cube(h) for h in _HALVINGS})
    search = _on_sphere(points.where("latitude is not null and longitude is not null").select("id", "latitude", "longitude"))
    own = search.columns
    outer = None
    for h in _HALVINGS:
        cube = f"_cube{h}"
        up = F.lit(0).alias("_in") if outer is None else F.col(outer).alias("_in")
        bounds = [f(a).alias(f"{a}_{n}") for a in _AXES for f, n in ((F.min, "low"), (F.max, "high"))]
        cubes = spots.groupBy(up, cube).agg(*bounds)
        search = (search.withColumn("_in", F.lit(0)) if outer is None else search.withColumnRenamed(outer, "_in")).join(cubes, "_in")
        low = {a: F.col(f"{a}_low") - F.col(a) for a in _AXES}
        high = {a: F.col(a) - F.col(f"{a}_high") for a in _AXES}
        least = _distance([F.greatest(low[a], high[a], F.lit(0.0)) for a in _AXES])
        most = _distance([F.greatest(-low[a], -high[a]) for a in _AXES])
        best = F.min("_most").over(Window.partitionBy("id"))
        search = search.select(*own, cube, least.alias("_least"), most.alias("_most")).withColumn("_best", best)
        search = search.where(F.col("_least") <= F.col("_best") + _TOLERANCE).select(*own, cube)
        outer = cube
    found = search.join(spots.select(outer, "_place", F.col("latitude").alias("_lat"), F.col("longitude").alias("_lon")), outer)
    distance = great_circle(F.col("latitude"), F.col("longitude"), F.col("_lat"), F.col("_lon"))
    nearest = found.groupBy("id").agg(F.min(F.struct(distance.alias("distance_m"), "_place")).alias("_near"))
    return points.select("id").join(nearest, "id", "left").select("id", *[F.col(f"_near._place.{c}").alias(c) for c in keep], F.col("_near.distance_m").alias("distance_m"))

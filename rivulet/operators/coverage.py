"""Choose places, one by one, that reach the most demand not yet reached."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.session import checkpoint_root

EARTH_RADIUS = 6_371_000.0


def great_circle(lat: Column, lon: Column, other_lat: Column, other_lon: Column) -> Column:
    """Distance in metres between two positions in degrees."""
    def half_sine(a: Column, b: Column) -> Column:
        return F.pow(F.sin(F.radians(a - b) / 2), F.lit(2))

    chord = half_sine(lat, other_lat) + F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * half_sine(lon, other_lon)
    return 2 * EARTH_RADIUS * F.asin(F.sqrt(F.least(chord, F.lit(1.0))))


def _cell(lat: Column, lon: Column, side: float) -> list[Column]:
    """Place in a cubic grid through the globe, which has no seams at the poles or the date line."""
    flat = F.cos(F.radians(lat))
    axes = flat * F.cos(F.radians(lon)), flat * F.sin(F.radians(lon)), F.sin(F.radians(lat))
    return [F.floor(axis * EARTH_RADIUS / side) for axis in axes]


def choose_sites(places: DataFrame, most: int = 20, reach: float = 300.0) -> DataFrame:
    """Up to ``most`` rows of ``places`` as sites: (rank, id, lat, lon, served).

    ``places`` has ``id``, ``lat``, ``lon`` and a whole number ``demand``. A site serves all demand at most
    ``reach`` metres away. Each choice takes the place that serves the most demand not served before, the
    smallest id among equals, and the choices end when no demand is left. Rows without a position are left out.

    Places at one position count as one. Only positions in neighbouring grid cells meet, so the pairs grow with
    the places that lie within reach. They are stored once; a choice is one sum over them, and only the chosen
    row comes to the driver.
    """
    checkpoint_root(places.sparkSession)
    spots = (places.filter("lat IS NOT NULL AND lon IS NOT NULL").groupBy("lat", "lon")
             .agg(F.min("id").alias("id"), F.sum("demand").alias("demand")))
    axes = ("x", "y", "z")
    placed = spots.select("*", *[c.alias(a) for c, a in zip(_cell(F.col("lat"), F.col("lon"), reach), axes, strict=True)]).checkpoint()
    near = placed.filter("demand > 0").select(F.col("lat").alias("at_lat"), F.col("lon").alias("at_lon"), "demand", *axes)
    for axis in axes:
        near = near.withColumn(axis, F.explode(F.sequence(F.col(axis) - 1, F.col(axis) + 1)))
    left = (placed.drop("demand").join(near, list(axes))
            .filter(great_circle(F.col("lat"), F.col("lon"), F.col("at_lat"), F.col("at_lon")) <= reach).drop(*axes).checkpoint())
    band = math.degrees(reach / EARTH_RADIUS) * 1.01  # most rows are too far north or south, which is quick to see
    chosen: list[tuple] = []
    while len(chosen) < most:
        best = (left.groupBy("id", "lat", "lon").agg(F.sum("demand").alias("served"))
                .orderBy(F.desc("served"), "id").first())
        if best is None:
            break
        chosen.append((len(chosen) + 1, *best))
        away = great_circle(F.lit(best["lat"]), F.lit(best["lon"]), F.col("at_lat"), F.col("at_lon")) > reach
        left = left.filter((F.abs(F.col("at_lat") - best["lat"]) > band) | away)
    return places.sparkSession.createDataFrame(chosen, "rank int, id string, lat double, lon double, served long")

"""Reader of fetched map-feature documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT = """layer string, collection string, features array<struct<
    id: string, geometry: struct<type: string, coordinates: string>, properties: map<string, string>>>"""


def read_feature_collections(spark: SparkSession, path: str) -> DataFrame:
    """One row per feature of the GeoJSON FeatureCollection documents in the files at ``path``.

    Each line is one document, with members ``layer`` and ``collection`` beside the standard
    ones. ``position`` is the feature's place in its document; coordinates stay JSON text, so
    every depth is read. Documents without a list of features give no rows.
    """
    feature = F.posexplode("features").alias("position", "feature")
    return spark.read.schema(DOCUMENT).json(path).select("layer", "collection", feature).select(
        "layer",
        "collection",
        "position",
        F.col("feature.id").alias("feature_id"),
        F.col("feature.geometry.type").alias("geometry_type"),
        F.col("feature.geometry.coordinates").alias("coordinates"),
        F.col("feature.properties").alias("properties"),
    )

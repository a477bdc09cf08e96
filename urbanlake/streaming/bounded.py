"""The hourly mart with a bound on lateness, kept in the state of the stream.

``ObservationStream`` never drops a late row and looks replaced readings up in silver. Where only
the recent hours matter, this form needs no silver table: an hour is published once, when no
reading of it can arrive in time any more, and its state is forgotten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from urbanlake import config
from urbanlake.operators import lakehouse as LH


def bounded_hourly(bronze: DataFrame, lateness: str, source: str = config.BIKE_SOURCE) -> DataFrame:
    """Rows of the hourly mart from a stream of bronze rows, each hour once it is closed.

    Readings that come more than ``lateness`` after the newest one are dropped. Of several versions
    of a reading the latest counts; one that a correction moves to another hour counts in both.
    """
    typed = LH.type_observations(bronze).where(F.col("source") == source)
    staged = LH.stage_observations(LH.bike_observations(typed, source)).withWatermark("observed_at", lateness)
    version = F.max(F.struct("ingested_at", "received_at", "observed_at", "available_bikes", "source_latency_seconds")).alias("r")
    readings = staged.groupBy(F.window("observed_at", "1 hour").alias("hour"), "datastream_id", "observation_id").agg(version)
    readings = readings.select("hour", "datastream_id", "r.available_bikes", "r.source_latency_seconds")
    hours = readings.groupBy(F.window("hour", "1 hour").alias("hour"), "datastream_id").agg(*LH.hourly_figures())
    return hours.select(F.col("hour.start").alias("observed_hour"), *[c for c in hours.columns if c != "hour"])


def append_hours(hours: DataFrame, path: str, checkpoint: str) -> StreamingQuery:
    """Append closed hours to the Parquet table at ``path`` until the available input is consumed."""
    return hours.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()

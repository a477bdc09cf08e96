"""A model of bike availability, trained on all stations' hourly history and kept as a file."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from urbanlake import config

_INPUTS = ["last", "before_last", "recent", "usual", "usual_hour"]


def with_history(series: DataFrame, window: int = config.FORECAST_WINDOW) -> DataFrame:
    """``series`` (``datastream_id``, ``hour``, ``value``) with what was known before each hour.

    ``baseline`` is the mean of the ``window`` values before, null if there are fewer.
    """
    station = Window.partitionBy("datastream_id").orderBy("hour")
    same_hour = Window.partitionBy("datastream_id", F.hour("hour")).orderBy("hour")
    newest, earlier = station.rowsBetween(-window, -1), (Window.unboundedPreceding, -1)
    return series.select(
        "*",
        F.lag("value").over(station).alias("last"),
        F.lag("value", 2).over(station).alias("before_last"),
        F.avg("value").over(newest).alias("recent"),
        F.avg("value").over(station.rowsBetween(*earlier)).alias("usual"),
        F.avg("value").over(same_hour.rowsBetween(*earlier)).alias("usual_hour"),
        F.when(F.count("value").over(newest) == window, F.avg("value").over(newest)).alias("baseline"),
    )


def train(known: DataFrame, split: datetime, path: str) -> bool:
    """Fit the model on the rows of ``with_history`` before ``split`` and save it at ``path``; False if there are none.

    What a new station has no history for is taken from its other inputs, or else the mean of all stations.
    """
    past = known.where((F.col("hour") < F.lit(split)) & F.col("value").isNotNull())
    mean = past.agg(F.avg("value")).first()[0]
    if mean is None:
        return False
    filled = ", ".join(f"coalesce({c}, usual, {mean!r}D) AS _{c}" for c in _INPUTS)
    stages = [
        SQLTransformer(statement=f"SELECT *, {filled} FROM __THIS__"),
        VectorAssembler(inputCols=[f"_{c}" for c in _INPUTS], outputCol="_inputs"),
        LinearRegression(featuresCol="_inputs", labelCol="value", predictionCol="_forecast", regParam=0.001),
        SQLTransformer(statement="SELECT *, greatest(0D, _forecast) AS predicted FROM __THIS__"),
    ]
    Pipeline(stages=stages).fit(past).write().overwrite().save(path)
    return True


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Mean absolute errors of model and baseline over the hours that have a baseline."""
    error = lambda c: F.avg(F.abs(F.col("actual") - F.col(c)))
    compared = forecasts.where("baseline is not null")
    return compared.agg(F.count(F.lit(1)).alias("hours"), error("predicted").alias("model_mae"), error("baseline").alias("baseline_mae"))


def forecast_availability(series: DataFrame, split: datetime, folder: str) -> DataFrame:
    """Train on the hours before ``split``, save the model, and forecast every later hour with the saved one.

    A forecast uses only earlier hours of its station. Writes ``model``, ``forecasts`` and
    ``errors`` below ``folder`` and returns the forecasts.
    """
    spark = series.sparkSession
    known = with_history(series)
    later = known.where(F.col("hour") >= F.lit(split))
    trained = train(known, split, f"{folder}/model")
    scored = PipelineModel.load(f"{folder}/model").transform(later) if trained else later.withColumn("predicted", F.lit(None).cast("double"))
    scored.select("datastream_id", "hour", F.col("value").alias("actual"), "baseline", "predicted").write.parquet(f"{folder}/forecasts")
    forecasts = spark.read.parquet(f"{folder}/forecasts")
    forecast_errors(forecasts).write.parquet(f"{folder}/errors")
    return forecasts

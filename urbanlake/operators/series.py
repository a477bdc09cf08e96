"""Hourly histories, recent readings and baseline forecasts, per series key.

A series is one value per hour of a key (a channel, or the whole network with no key).
Per-key windows run over hourly aggregates, whose length is bounded by the number of hours,
never over raw observations; raw top-n uses a group limit applied before the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from urbanlake import config
from urbanlake.functions import exprs as X


def _newest_days(df: DataFrame, keys: list[str], n: int, time_col: str) -> DataFrame:
    """The rows of each key's newest days that together hold at least ``n`` rows, if it has so many."""
    named = [F.col(k).alias(f"_key{i}") for i, k in enumerate(keys)]
    days = df.groupBy(*named, F.to_date(time_col).alias("_day")).agg(F.count(F.lit(1)).alias("_rows"))
    newer = Window.partitionBy(*[f"_key{i}" for i in range(len(keys))]).orderBy(F.desc_nulls_last("_day")).rowsBetween(Window.unboundedPreceding, -1)
    wanted = days.withColumn("_newer", F.coalesce(F.sum("_rows").over(newer), F.lit(0))).where(F.col("_newer") < n)
    same = F.to_date(df[time_col]).eqNullSafe(wanted["_day"])
    for i, k in enumerate(keys):
        same = same & df[k].eqNullSafe(wanted[f"_key{i}"])
    return df.join(wanted, same, "left_semi")


def newest_per_key(df: DataFrame, keys: list[str], n: int, time_col: str, tie_col: str) -> DataFrame:
    """Rows ranked 1..n per key, newest first, with a ``rank`` column; null keys are keys too.

    Order is ``time_col`` then ``tie_col``, both descending with nulls last. Up to its group-limit
    threshold Spark turns the rank filter into a limit ahead of the shuffle. For more rows, counts
    per day tell first which days can hold them, so no task ranks the whole history of a key.
    """
    threshold = int(df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold"))
    if n > threshold:
        df = _newest_days(df, keys, n, time_col)
    order = [F.col(time_col).desc_nulls_last(), F.col(tie_col).desc_nulls_last()]
    ranked = df.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))
    return ranked.where(F.col("rank") <= n)


def recent_observations(silver: DataFrame, n: int = 288) -> DataFrame:
    """The newest ``n`` silver rows of each (source, channel), rank 1 = newest."""
    ranked = newest_per_key(silver, ["source", "datastream_id"], n, "observed_at", "observation_id")
    return ranked.select("source", "datastream_id", "observation_id", "observed_at", "numeric_result", F.col("rank").cast("int"))


def candidate_history(candidates: DataFrame, silver: DataFrame, n: int = 288) -> DataFrame:
    """The newest ``n`` readings of each candidate station (``id``); only these channels are ranked."""
    # The candidate list is a short top list, so broadcasting it is bounded.
    ids = F.broadcast(candidates.select(F.col("id").alias("datastream_id")))
    recent = recent_observations(silver.join(ids, "datastream_id", "left_semi"), n)
    return recent.select("datastream_id", "rank", "observation_id", "observed_at", "numeric_result")


def hourly_means(readings: DataFrame, keys: list[str] | tuple = ()) -> DataFrame:
    """Hourly mean (halves to even) and count of readings with a time and a value; gaps not filled."""
    rows = readings.where(F.col("observed_at").isNotNull() & F.col("numeric_result").isNotNull())
    return rows.groupBy(*keys, F.date_trunc("hour", "observed_at").alias("hour")).agg(
        X.half_even(F.avg("numeric_result")).cast("bigint").alias("available_bikes"),
        F.count(F.lit(1)).alias("observations"),
    )


def hourly_history(readings: DataFrame, keys: list[str] | tuple = (), hours: int = 24) -> DataFrame:
    """The ``hourly_means`` of only the latest ``hours`` non-empty hours per key."""
    hourly = hourly_means(readings, keys)
    if not keys:
        return hourly.orderBy(F.col("hour").desc()).limit(hours)
    w = Window.partitionBy(*keys).orderBy(F.col("hour").desc())
    return hourly.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= hours).drop("_r")


def hourly_history_live(readings: DataFrame, keys: list[str] | tuple = ()) -> DataFrame:
    """Live form: null readings count as 0, mean rounded half up, every hour kept."""
    rows = readings.where(F.col("observed_at").isNotNull())
    return rows.groupBy(*keys, F.date_trunc("hour", "observed_at").alias("hour")).agg(
        X.half_up(F.avg(F.coalesce("numeric_result", F.lit(0.0)))).cast("bigint").alias("available_bikes"),
        F.count(F.lit(1)).alias("observations"),
    )


def history_tail(history: DataFrame, n: int = 12) -> DataFrame:
    """The last ``n`` hourly rows, ascending, with the chart maximum (at least 1)."""
    if n not in (6, 12, 24):
        raise ValueError("n must be 6, 12 or 24")
    tail = history.orderBy(F.col("hour").desc()).limit(n)
    return tail.select(
        "hour",
        "available_bikes",
        F.greatest(F.lit(1), F.max("available_bikes").over(Window.partitionBy())).cast("bigint").alias("chart_max"),
    )


def _series(mart: DataFrame) -> DataFrame:
    return mart.where(F.col("observed_hour").isNotNull()).select(
        "datastream_id", F.col("observed_hour").alias("hour"), F.col("avg_available_bikes").alias("value")
    )


def forecast_backtest(
    series: DataFrame, keys: list[str], window: int = config.FORECAST_WINDOW, rounding: Callable[[Column], Column] = X.half_even
) -> DataFrame:
    """Rolling-origin back-test of the ``window``-point moving average per key.

    ``series`` has ``keys``, ``hour`` and ``value``. Points with a full preceding window are
    predicted; mae is their mean absolute error (0 without points); confidence is
    ``clamp(rounding(100 - mae / max(m, 1) * 100), 72, 98)``.
    """
    w = Window.partitionBy(*keys).orderBy("hour")
    frame = w.rowsBetween(-window, -1)
    pred = series.select(
        *keys,
        "value",
        F.avg("value").over(frame).alias("pred"),
        F.count("value").over(frame).alias("k"),
    )
    full = F.col("k") == window
    agg = pred.groupBy(*keys).agg(
        F.count_if(full).alias("backtest_points"),
        F.avg(F.when(full, F.abs(F.col("value") - F.col("pred")))).alias("_mae"),
        F.avg(F.when(full, F.col("value"))).alias("_m_points"),
        F.avg("value").alias("_m_all"),
    )
    mae = F.coalesce(F.col("_mae"), F.lit(0.0))
    m = F.when(F.col("backtest_points") > 0, F.col("_m_points")).otherwise(F.col("_m_all"))
    conf = F.least(F.lit(98.0), F.greatest(F.lit(72.0), rounding(F.lit(100.0) - mae / F.greatest(m, F.lit(1.0)) * 100)))
    return agg.select(*keys, "backtest_points", mae.alias("mae"), conf.cast("int").alias("confidence"))


def _last_values(series: DataFrame, keys: list[str], n: int) -> DataFrame:
    """Per key: the last ``n`` values oldest first, the series length and the last hour."""
    w = Window.partitionBy(*keys).orderBy(F.col("hour").desc())
    lastn = series.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= n)
    return lastn.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct(F.col("hour"), F.col("value")))).alias("_pts"),
        F.max("hour").alias("last_hour"),
    )


def moving_average_forecast(
    series: DataFrame, keys: list[str], horizon: int = config.FORECAST_HORIZON, window: int = config.FORECAST_WINDOW
) -> DataFrame:
    """Recursive forecast: each step is max(0, mean of the last ``window`` values), fed back
    unrounded; output rounded to 2 places. Keys with fewer than ``window`` values give no rows."""
    if horizon < 1 or window < 1:
        raise ValueError("horizon and window must be at least 1")
    last = _last_values(series, keys, window).where(F.size("_pts") >= window)
    vals = F.transform("_pts", lambda p: p["value"])

    def step(acc, _i):
        mean = F.aggregate(acc["vals"], F.lit(0.0), lambda a, x: a + x) / F.lit(float(window))
        nxt = F.greatest(F.lit(0.0), mean)
        return F.struct(
            F.concat(F.slice(acc["vals"], 2, window), F.array(nxt)).alias("vals"),
            F.concat(acc["out"], F.array(nxt)).alias("out"),
        )

    seed = F.struct(vals.alias("vals"), F.array().cast("array<double>").alias("out"))
    steps = F.aggregate(F.sequence(F.lit(1), F.lit(horizon)), seed, step)["out"]
    label = f"rolling mean ({window} observations)"
    return last.select(*keys, F.posexplode(steps).alias("_p", "_v")).select(
        *keys,
        (F.col("_p") + 1).cast("int").alias("step"),
        X.round_n("_v", 2).alias("value"),
        F.lit(label).alias("method"),
    )


def drift_forecast(
    series: DataFrame,
    keys: list[str] | tuple = (),
    horizon: int = config.FORECAST_HORIZON,
    damping: float = config.DRIFT_DAMPING,
) -> DataFrame:
    """Damped-drift forecast: baseline = mean of the last 3 values (fewer if fewer); drift =
    (last - sixth from last) / 5 * damping with 6+ values, else 0; step k at last hour + k hours
    is max(0, floor(baseline + drift * k + 0.5))."""
    keys = list(keys)
    last = _last_values(series, keys, 6)
    v = F.transform("_pts", lambda p: p["value"])
    n = F.size("_pts")
    tail3 = F.slice(v, F.greatest(n - 2, F.lit(1)), 3)
    baseline = F.aggregate(tail3, F.lit(0.0), lambda a, x: a + x) / F.size(tail3)
    drift = F.when(n >= 6, (F.element_at(v, -1) - F.element_at(v, 1)) / F.lit(5.0) * F.lit(damping)).otherwise(F.lit(0.0))
    base = last.select(*keys, "last_hour", baseline.alias("_b"), drift.alias("_d"))
    k = F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step")
    out = base.select(*keys, "last_hour", "_b", "_d", k)
    value = F.greatest(F.lit(0), F.floor(F.col("_b") + F.col("_d") * F.col("step") + F.lit(0.5))).cast("bigint")
    return out.select(
        *keys,
        F.col("step").cast("int"),
        F.timestamp_add("HOUR", F.col("step"), F.col("last_hour")).alias("hour"),
        value.alias("value"),
    )


def channel_series(mart: DataFrame) -> DataFrame:
    """Each channel's hourly series from the mart: (datastream_id, hour, value)."""
    return _series(mart)


def station_forecasts(stations: DataFrame, readings: DataFrame, as_of: datetime, horizon: int = config.FORECAST_HORIZON) -> DataFrame:
    """Drift forecast and back-test of every station (``id``) from its own complete hourly history.

    One row per station and step. A station without readings is forecast empty from ``as_of`` on.
    """
    key = ["datastream_id"]
    series = hourly_means(readings, key).select("datastream_id", "hour", F.col("available_bikes").cast("double").alias("value"))
    tested = forecast_backtest(series, key, rounding=X.half_up)
    steps = stations.select(F.col("id").alias("datastream_id"), F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"))
    return steps.join(drift_forecast(series, key, horizon), [*key, "step"], "left").join(tested, key, "left").select(
        "datastream_id",
        "step",
        F.coalesce("hour", F.timestamp_add("HOUR", F.col("step"), F.lit(as_of))).alias("hour"),
        F.coalesce("value", F.lit(0)).cast("bigint").alias("value"),
        F.coalesce("mae", F.lit(0.0)).alias("mae"),
        F.coalesce("backtest_points", F.lit(0)).cast("bigint").alias("backtest_points"),
        F.coalesce("confidence", F.lit(98)).cast("int").alias("confidence"),
    )

"""Bike stations: latest state from the channel catalog, status, region, rankings and metrics.

Two station forms exist on purpose. The snapshot form checks coordinates strictly, truncates
and clamps the count, and measures staleness against the newest coverage end. The live form
is looser, keeps the count as a number, and measures against a given clock.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from urbanlake import config
from urbanlake.functions import exprs as X
from urbanlake.operators.catalog import stream_coverage, tag_streams

STATION_COLUMNS = ["id", "name", "latitude", "longitude", "available_bikes", "observed_at", "status", "region"]


def station_status(age_micros: Column, bikes: Column, stale_minutes: int = config.STALE_MINUTES, low: int = config.LOW_BIKES) -> Column:
    """First match wins: older than ``stale_minutes`` (fraction kept) stale, 0 empty, at most ``low`` low."""
    return (
        F.when(age_micros > F.lit(stale_minutes * 60_000_000), "stale")
        .when(bikes == 0, "empty")
        .when(bikes <= low, "low")
        .otherwise("healthy")
    )


def station_region(lat: Column, lon: Column) -> Column:
    """First match wins: south, north, west, east, else central (also for missing coordinates)."""
    return (
        F.when(lat < config.REGION_SOUTH_LAT, "south")
        .when(lat > config.REGION_NORTH_LAT, "north")
        .when(lon < config.REGION_WEST_LON, "west")
        .when(lon > config.REGION_EAST_LON, "east")
        .otherwise("central")
    )


def bike_streams(streams: DataFrame, sources: DataFrame, source: str = config.BIKE_SOURCE) -> DataFrame:
    return tag_streams(streams, sources).where(F.col("source") == source)


def station_snapshot(streams: DataFrame, sources: DataFrame, source: str = config.BIKE_SOURCE) -> DataFrame:
    """Latest state of each bike station from the channel catalog (strict form)."""
    bikes_streams = bike_streams(streams, sources, source)
    newest = (
        stream_coverage(streams, sources)
        .where(F.col("source") == source)
        .agg(F.max("coverage_end").alias("_newest"))
    )
    loc = F.get(F.col("thing.locations"), 0)
    first = F.get(F.col("latest"), 0)
    observed_at = X.parse_instant(first["phenomenon_time"])
    raw = first["result"]
    number = X.json_number(raw)
    is_null = raw.isNull() | (raw == "null")
    candidates = bikes_streams.select(
        F.col("datastream_id").alias("id"),
        F.col("thing.description").alias("_desc"),
        loc.alias("_loc"),
        observed_at.alias("observed_at"),
        F.when(is_null, F.lit(0.0)).otherwise(number).alias("_number"),
    ).where(
        F.col("_loc").isNotNull()
        & (F.size("_loc") == 2)
        & F.col("observed_at").isNotNull()
        & F.col("_number").isNotNull()
    )
    name = F.when(
        F.col("_desc").isNull() | (F.col("_desc") == ""), F.concat(F.lit("Station "), F.col("id").cast("string"))
    ).otherwise(F.col("_desc"))
    prefix = config.STATION_PREFIX
    name = F.when(name.startswith(prefix), name.substr(F.lit(len(prefix) + 1), F.length(name))).otherwise(name)
    whole = F.col("_number").try_cast("int")
    bikes = F.when(whole.isNotNull(), F.greatest(F.lit(0), whole))
    out = candidates.crossJoin(F.broadcast(newest)).select(
        "id",
        name.alias("name"),
        F.col("_loc")[1].alias("latitude"),
        F.col("_loc")[0].alias("longitude"),
        bikes.alias("available_bikes"),
        "observed_at",
        (X.epoch_micros("_newest") - X.epoch_micros("observed_at")).alias("_age"),
    )
    return out.select(
        *STATION_COLUMNS[:6],
        station_status(F.col("_age"), F.col("available_bikes")).alias("status"),
        station_region(F.col("latitude"), F.col("longitude")).alias("region"),
    )


def live_stations(streams: DataFrame, sources: DataFrame, as_of: datetime, source: str = config.BIKE_SOURCE) -> DataFrame:
    """Live station list (loose form): bikes as a number, status against ``as_of``."""
    loc = F.get(F.col("thing.locations"), 0)
    first = F.get(F.col("latest"), 0)
    text = first["phenomenon_time"]
    observed_at = F.when(text != "", X.parse_instant(text))
    raw = first["result"]
    bikes = F.when(raw.isNull() | (raw == "null"), F.lit(0.0)).otherwise(X.json_number(raw))
    desc = F.col("thing.description")
    name = F.coalesce(desc, F.concat(F.lit("Station "), F.col("datastream_id").cast("string")))
    name = F.regexp_replace(name, r"^(?i)" + config.STATION_PREFIX.strip() + r"\s*", "")
    out = bike_streams(streams, sources, source).where(loc.isNotNull()).select(
        F.col("datastream_id").alias("id"),
        name.alias("name"),
        F.get(loc, 1).alias("latitude"),
        F.get(loc, 0).alias("longitude"),
        bikes.alias("available_bikes"),
        observed_at.alias("observed_at"),
    ).where(F.col("observed_at").isNotNull())
    age = X.epoch_micros(F.lit(as_of)) - X.epoch_micros("observed_at")
    return out.select(
        *STATION_COLUMNS[:6],
        station_status(age, F.col("available_bikes")).alias("status"),
        station_region(F.col("latitude"), F.col("longitude")).alias("region"),
    )


def station_anomalies(stations: DataFrame) -> DataFrame:
    """Empty or stale stations as alerts: id, kind, name, bikes (null as 0), observed time."""
    return stations.where(F.col("status").isin("empty", "stale")).select(
        "id",
        F.col("status").alias("kind"),
        "name",
        F.coalesce("available_bikes", F.lit(0)).alias("available_bikes"),
        "observed_at",
    )


def _ranked_top(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """First ``k`` rows by ``order`` with rank 1..k. ``orderBy().limit()`` plans as a
    per-partition top-k merged once, so only k rows per partition move."""
    top = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.withColumn("rank", F.row_number().over(w))


def top_stations(stations: DataFrame, k: int = 5) -> DataFrame:
    order = [F.col("available_bikes").desc(), F.col("id").asc()]
    return _ranked_top(stations, order, k).select("rank", "id", "name", "available_bikes", "status")


def history_candidates(stations: DataFrame, k: int = 64) -> DataFrame:
    """Fresh before stale, then most bikes, then id: the first ``k`` stations."""
    stale_last = F.when(F.col("status") == "stale", 1).otherwise(0)
    order = [stale_last.asc(), F.col("available_bikes").desc(), F.col("id").asc()]
    return _ranked_top(stations, order, k).select("rank", "id", "available_bikes", "status")


def latest_observation(bike_channels: DataFrame, silver: DataFrame, as_of: datetime, source: str = config.BIKE_SOURCE) -> DataFrame:
    """Each bike channel with its first location and newest silver observation at ``as_of``.

    The newest observation is an aggregation (max of (time, id, ...)), partial on the map
    side, so a channel with a huge history never lands whole in one task.
    """
    obs = silver.where((F.col("source") == source) & (F.col("observed_at") <= F.lit(as_of)))
    newest = obs.groupBy("datastream_id").agg(
        F.max(F.struct("observed_at", "observation_id", "result", "numeric_result")).alias("o")
    )
    loc = F.get(F.col("thing.locations"), 0)
    chans = bike_channels.select("datastream_id", F.get(loc, 1).alias("latitude"), F.get(loc, 0).alias("longitude"))
    return chans.join(newest, "datastream_id", "left").select(
        "datastream_id",
        "latitude",
        "longitude",
        F.col("o.observation_id").alias("observation_id"),
        F.col("o.observed_at").alias("observed_at"),
        F.col("o.result").alias("result"),
        F.col("o.numeric_result").alias("numeric_result"),
    )


def network_metrics(stations: DataFrame, history_rows: DataFrame) -> DataFrame:
    """Network totals: stations, bikes and active stations (stale included), fresh share, rows."""
    agg = stations.agg(
        F.count(F.lit(1)).alias("stations"),
        F.coalesce(F.sum("available_bikes"), F.lit(0)).cast("bigint").alias("available_bikes"),
        F.count_if(F.col("available_bikes") > 0).alias("active_stations"),
        F.count_if(F.col("status") != "stale").alias("_fresh"),
    )
    hist = history_rows.agg(F.count(F.lit(1)).alias("_history"))
    fresh = F.when(F.col("stations") > 0, X.round_n(F.col("_fresh") / F.col("stations") * 100, 1))
    return agg.crossJoin(hist).select(
        "stations",
        "available_bikes",
        "active_stations",
        fresh.alias("fresh_percent"),
        (F.col("stations") + F.col("_history")).alias("snapshot_rows"),
    )


def co2_scenario(stations: DataFrame, trip_km: float = config.TRIP_KM, kg_per_km: float = config.KG_CO2_PER_KM) -> DataFrame:
    """Avoided car emissions if every available bike made one trip."""
    total = stations.agg(F.coalesce(F.sum("available_bikes"), F.lit(0)).cast("bigint").alias("total_bikes"))
    avoided = F.col("total_bikes") * F.lit(trip_km) * F.lit(kg_per_km)
    return total.select(
        "total_bikes",
        F.lit(trip_km).alias("trip_km"),
        F.lit(kg_per_km).alias("kg_per_km"),
        avoided.alias("avoided_kg"),
        X.half_up(avoided).cast("bigint").alias("avoided_kg_shown"),
    )


def station_status_summary(stations: DataFrame) -> DataFrame:
    return stations.groupBy("region", "status").agg(
        F.count(F.lit(1)).alias("stations"),
        F.coalesce(F.sum("available_bikes"), F.lit(0)).cast("bigint").alias("available_bikes"),
    )


def live_overlay(live: DataFrame, snapshot: DataFrame, fallback_metrics: DataFrame) -> DataFrame:
    """Metrics of the live station list, or the snapshot's when no live station exists."""
    lv = live.agg(
        F.count(F.lit(1)).alias("n"),
        F.coalesce(F.sum(F.coalesce("available_bikes", F.lit(0.0))), F.lit(0.0)).alias("l_bikes"),
        F.count_if(F.col("available_bikes") > 0).alias("l_active"),
        F.count_if(F.col("status") != "stale").alias("l_fresh"),
        F.max("observed_at").alias("l_last"),
    )
    fb = fallback_metrics.crossJoin(snapshot.agg(F.max("observed_at").alias("f_last")))
    both = lv.crossJoin(fb)
    is_live = F.col("n") > 0
    return both.select(
        F.when(is_live, "live").otherwise("fallback").alias("origin"),
        F.when(is_live, F.col("n")).otherwise(F.col("stations")).alias("stations"),
        F.when(is_live, F.col("l_bikes")).otherwise(F.col("available_bikes").cast("double")).alias("available_bikes"),
        F.when(is_live, F.col("l_active")).otherwise(F.col("active_stations")).alias("active_stations"),
        F.when(is_live, X.half_up(F.col("l_fresh") / F.col("n") * 1000) / 10)
        .otherwise(F.col("fresh_percent"))
        .alias("fresh_percent"),
        F.when(is_live, F.col("n")).otherwise(F.col("snapshot_rows")).alias("snapshot_rows"),
        F.when(is_live, F.col("l_last")).otherwise(F.col("f_last")).alias("last_observation"),
    )


def region_hourly_availability(mart: DataFrame, stations: DataFrame) -> DataFrame:
    """Hourly availability per region: reading-weighted mean of the channel means.

    The station side is one row per station; adaptive execution measures it at run time and
    broadcasts it only when it is small enough, else keeps a shuffle join.
    """
    m = mart.where(F.col("observed_hour").isNotNull())
    s = stations.select(F.col("id").alias("datastream_id"), "region")
    joined = m.join(s, "datastream_id")
    out = joined.groupBy("observed_hour", "region").agg(
        F.count_distinct("datastream_id").alias("stations"),
        F.sum("observation_count").cast("bigint").alias("observation_count"),
        (F.sum(F.col("avg_available_bikes") * F.col("observation_count")) / F.sum("observation_count")).alias("_avg"),
    )
    return out.select("observed_hour", "region", "stations", "observation_count", X.round_n("_avg", 2).alias("avg_available_bikes"))

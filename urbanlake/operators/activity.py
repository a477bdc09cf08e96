"""What sensors did between their readings: time in each status, counted traffic, bikes moved.

A reading's neighbour is found within its day; only the first or last reading of a day looks at the
channel's other days, through a table of one row per channel and day. So a channel that holds a
large share of all readings is spread over many tasks.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from urbanlake import config
from urbanlake.functions import exprs as X

_OUTER_SPACE = r"(?U)^\s+|\s+$"


def _whole_days() -> WindowSpec:
    return Window.partitionBy("datastream_id").orderBy("_day")


def _join_days(readings: DataFrame, days: DataFrame) -> DataFrame:
    named = days.withColumnsRenamed({"datastream_id": "_channel", "_day": "_date"})
    same = F.col("datastream_id").eqNullSafe(F.col("_channel")) & (F.col("_day") == F.col("_date"))
    return readings.join(named, same).drop("_channel", "_date")


def status_durations(silver: DataFrame, source: str = config.CHARGING_SOURCE) -> DataFrame:
    """Seconds and share of each UTC day that a channel of ``source`` spent in each status.

    A status holds until the channel's next reading. Of readings at the same instant the one with
    the highest id counts; statuses are compared in lower case without outer white space.
    """
    status = F.nullif(F.lower(F.regexp_replace("result", _OUTER_SPACE, "")), F.lit(""))
    readings = (
        silver.where((F.col("source") == source) & F.col("observed_at").isNotNull())
        .groupBy("datastream_id", "observed_at")
        .agg(F.max(F.struct("observation_id", F.coalesce(status, F.lit("unknown")).alias("status"))).alias("_last"))
        .select("datastream_id", "observed_at", "_last.status", F.to_date("observed_at").alias("_day"))
    )
    firsts = readings.groupBy("datastream_id", "_day").agg(F.min("observed_at").alias("_first"))
    later = firsts.select("datastream_id", "_day", F.lead("_first").over(_whole_days()).alias("_later"))
    within = Window.partitionBy("datastream_id", "_day").orderBy("observed_at")
    until = F.coalesce(F.lead("observed_at").over(within), "_later")
    held = _join_days(readings, later).withColumn("_until", until).where("_until is not null")
    by_day = held.withColumn("day", F.explode(F.sequence("_day", F.to_date("_until"))))
    begin = F.greatest("observed_at", F.col("day").cast("timestamp"))
    end = F.least("_until", F.date_add("day", 1).cast("timestamp"))
    spent = by_day.groupBy("datastream_id", "day", "status").agg(F.sum(X.epoch_micros(end) - X.epoch_micros(begin)).alias("_micros")).where("_micros > 0")
    whole = F.sum("_micros").over(Window.partitionBy("datastream_id", "day"))
    return spent.select("datastream_id", "day", "status", (F.col("_micros") / 1e6).alias("seconds"), (F.col("_micros") / whole).alias("share"))


def counted_volumes(silver: DataFrame, sources: DataFrame, counters: tuple[str, ...] = config.COUNTER_SOURCES) -> DataFrame:
    """Hourly sums of the ``counters``' readings, each interval once, in its latest received version."""
    kept = F.col("source").isin(*counters) & F.col("observed_at").isNotNull() & F.col("numeric_result").isNotNull()
    intervals = silver.where(kept).groupBy("source", "datastream_id", "observed_at").agg(
        F.max(F.struct("received_at", "observation_id", "numeric_result")).alias("_last")
    )
    hours = intervals.groupBy("source", "datastream_id", F.date_trunc("hour", "observed_at").alias("hour")).agg(
        F.sum("_last.numeric_result").alias("volume"), F.count(F.lit(1)).alias("intervals")
    )
    # One row per feed, so broadcasting the cadences is bounded.
    cadence = F.broadcast(sources.select(F.col("source_id").alias("source"), (F.lit(60.0) / F.nullif("cadence_minutes", F.lit(0))).alias("expected_intervals")))
    return hours.join(cadence, "source", "left").select("source", "datastream_id", "hour", "volume", "intervals", "expected_intervals")


def station_turnover(staged: DataFrame) -> DataFrame:
    """Bikes taken from and returned to each station per hour, from one reading to the next."""
    readings = staged.where("observed_at is not null").select(
        "datastream_id", "observed_hour", "available_bikes", F.struct("observed_at", "observation_id").alias("_at"), F.to_date("observed_at").alias("_day")
    )
    lasts = readings.groupBy("datastream_id", "_day").agg(F.max(F.struct("_at", "available_bikes")).alias("_last"))
    earlier = lasts.select("datastream_id", "_day", F.lag("_last.available_bikes").over(_whole_days()).alias("_earlier"))
    within = Window.partitionBy("datastream_id", "_day").orderBy("_at")
    before = F.coalesce(F.lag("available_bikes").over(within), "_earlier", "available_bikes")
    changes = _join_days(readings, earlier).withColumn("_change", F.col("available_bikes").cast("bigint") - before)
    return (
        changes.groupBy("datastream_id", F.col("observed_hour").alias("hour"))
        .agg(
            F.sum(F.greatest(-F.col("_change"), F.lit(0))).alias("taken"),
            F.sum(F.greatest("_change", F.lit(0))).alias("returned"),
            F.count(F.lit(1)).alias("readings"),
            F.max(F.struct("_at", "available_bikes")).alias("_last"),
        )
        .select("datastream_id", "hour", "taken", "returned", "readings", F.col("_last.available_bikes").alias("closing_bikes"))
    )


def feed_outages(silver: DataFrame, sources: DataFrame, as_of: datetime, stale_minutes: float = config.STALE_MINUTES) -> DataFrame:
    """Stretches of over ``stale_minutes`` without a reading, up to ``as_of``, of each channel whose feed has a cadence.

    ``outage_end`` is null where the channel is still silent. ``due_readings`` is what the cadence
    promised in the meantime. Any reading with a time is a sign of life. Stretches within a day come
    from that day's readings, longer ones from a table of one row per channel and day.
    """
    # One row per feed, so broadcasting the cadences is bounded.
    cadence = F.broadcast(sources.where("cadence_minutes is not null").select(F.col("source_id").alias("source"), "cadence_minutes"))
    readings = silver.where(F.col("observed_at") < F.lit(as_of)).join(cadence, "source").select("source", "datastream_id", "cadence_minutes", "observed_at", F.to_date("observed_at").alias("_day"))
    channel = ["source", "datastream_id", "cadence_minutes"]
    within = Window.partitionBy(*channel, "_day").orderBy("observed_at")
    same_day = readings.select(*channel, F.col("observed_at").alias("outage_start"), F.lead("observed_at").over(within).alias("outage_end")).where("outage_end is not null")
    days = readings.groupBy(*channel, "_day").agg(F.min("observed_at").alias("_first"), F.max("observed_at").alias("outage_start"))
    next_day = days.select(*channel, "outage_start", F.lead("_first").over(Window.partitionBy(*channel).orderBy("_day")).alias("outage_end"))
    silent = X.epoch_micros(F.coalesce("outage_end", F.lit(as_of))) - X.epoch_micros(F.col("outage_start"))
    outages = same_day.unionByName(next_day).withColumn("minutes", silent / 6e7).where(F.col("minutes") > stale_minutes)
    due = F.floor(F.col("minutes") / F.nullif("cadence_minutes", F.lit(0))).cast("bigint")
    return outages.select("source", "datastream_id", "outage_start", "outage_end", "minutes", due.alias("due_readings"))


def usual_volumes(counted: DataFrame, zone: str = config.CITY_TIMEZONE) -> DataFrame:
    """Each counted hour beside the median of its counter at the same weekday and hour of local time.

    ``flow`` is the volume per interval, so that missing intervals don't lower it. A group holds one
    hour a week (two when clocks are set back), so it stays small however long the history is.
    """
    local = F.from_utc_timestamp("hour", zone)
    hours = counted.select(
        "source", "datastream_id", "hour", (F.weekday(local) + 1).alias("weekday"), F.hour(local).alias("local_hour"), (F.col("volume") / F.col("intervals")).alias("flow")
    )
    alike = Window.partitionBy("source", "datastream_id", "weekday", "local_hour")
    usual = hours.withColumn("usual_flow", F.median("flow").over(alike)).withColumn("hours", F.count(F.lit(1)).over(alike))
    return usual.withColumn("ratio", F.col("flow") / F.nullif("usual_flow", F.lit(0.0)))

"""Named queries over a lakehouse root: each takes ``(spark, root)`` and returns a DataFrame.

``root`` holds the tables as ``<name>.parquet``. Parameters the queries fix (an ``as_of``
instant, a time range, forecast horizons) are module constants here and keyword arguments
of the underlying operators.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanlake import config, schemas
from urbanlake.functions import exprs as X
from urbanlake.operators import activity as A
from urbanlake.operators import catalog as C
from urbanlake.operators import geo as G
from urbanlake.operators import lakehouse as LH
from urbanlake.operators import nearest as NP
from urbanlake.operators import quality as Q
from urbanlake.operators import sampling as SM
from urbanlake.operators import series as SE
from urbanlake.operators import stations as ST
from urbanlake.plans import refresh as R
from urbanlake.plans import sample as SMJ
from urbanlake.plans import serving as SV
from urbanlake.plans.availability import forecast_availability
from urbanlake.plans.page_ingest import PageIngest
from urbanlake.session import run_folder, work_root
from urbanlake.sources.writers import table_write
from urbanlake.sources.bronze import from_landed
from urbanlake.sources.pages import follow_pages
from urbanlake.sources.tables import Tables, read_table_stream

AS_OF = datetime(2026, 8, 1, tzinfo=timezone.utc)
RANGE_START = datetime(2026, 6, 1, tzinfo=timezone.utc)
RANGE_END = datetime(2026, 7, 1, tzinfo=timezone.utc)
LAST_WEEK = datetime(2026, 7, 25, tzinfo=timezone.utc)
ANNUAL_YEARS = range(2018, 2027)


# ---- building blocks -----------------------------------------------------------------------


def bronze(spark: SparkSession, root: str) -> DataFrame:
    return from_landed(Tables(spark, root).landed_observations)


def silver(spark: SparkSession, root: str) -> DataFrame:
    return LH.compact(bronze(spark, root))


def staged(spark: SparkSession, root: str) -> DataFrame:
    return LH.stage_observations(LH.bike_observations(silver(spark, root)))


def mart(spark: SparkSession, root: str) -> DataFrame:
    return LH.hourly_availability(staged(spark, root))


def stations(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return ST.station_snapshot(t.datastreams, t.sources)


def counts(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return C.stream_counts(t.datastreams, t.sources)


def coverage(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return C.stream_coverage(t.datastreams, t.sources)


def catalog(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return C.source_catalog(t.sources, counts(spark, root), C.coverage_estimate(coverage(spark, root)), AS_OF)


def layers(spark: SparkSession, root: str) -> DataFrame:
    return G.urban_layers(Tables(spark, root).features)


def candidates_history(spark: SparkSession, root: str) -> DataFrame:
    bikes = silver(spark, root).where(F.col("source") == config.BIKE_SOURCE)
    return SE.candidate_history(ST.history_candidates(stations(spark, root)), bikes)


# ---- lakehouse ------------------------------------------------------------------------------


def bronze_scan(spark, root):
    return bronze(spark, root)


def typed_observations(spark, root):
    return LH.type_observations(bronze(spark, root))


def dedup_observations(spark, root):
    return LH.dedup_observations(bronze(spark, root))


def bike_observations(spark, root):
    return LH.bike_observations(silver(spark, root))


def staged_bike_observations(spark, root):
    return staged(spark, root)


def quality_by_source_month(spark, root):
    return Q.quality_by_source_month(silver(spark, root))


def superseded_versions(spark, root):
    t = Tables(spark, root)
    return Q.superseded_versions(bronze(spark, root), silver(spark, root), landed=t.landed_observations)


def latency_quantiles(spark, root):
    return Q.latency_quantiles(silver(spark, root))


def approx_active_channels(spark, root):
    return Q.approx_active_channels(silver(spark, root))


def source_volume_daily(spark, root):
    return Q.source_volume_daily(silver(spark, root))


def stream_completeness(spark, root):
    return Q.stream_completeness(silver(spark, root), Tables(spark, root).sources)


def freshness_age(spark, root):
    return Q.freshness_age(silver(spark, root), AS_OF)


def recent_observations(spark, root):
    return SE.recent_observations(silver(spark, root), 288)


# ---- catalog --------------------------------------------------------------------------------


def stream_catalog_scan(spark, root):
    t = Tables(spark, root)
    return C.stream_catalog_scan(t.datastreams, t.sources)


def stream_counts(spark, root):
    return counts(spark, root)


def first_streams(spark, root):
    t = Tables(spark, root)
    return C.first_streams(t.datastreams, t.sources, 5).select("source", "datastream_id", F.col("rank").cast("int"))


def stream_coverage(spark, root):
    return coverage(spark, root)


def coverage_estimate(spark, root):
    return C.coverage_estimate(coverage(spark, root))


def cadence_estimate(spark, root):
    return C.cadence_estimate(counts(spark, root), Tables(spark, root).sources, AS_OF)


def source_catalog(spark, root):
    return catalog(spark, root)


def annual_capacity(spark, root):
    return C.annual_capacity(catalog(spark, root), ANNUAL_YEARS)


# ---- stations -------------------------------------------------------------------------------


def station_snapshot(spark, root):
    return stations(spark, root)


def live_stations(spark, root):
    t = Tables(spark, root)
    return ST.live_stations(t.datastreams, t.sources, AS_OF)


def station_anomalies(spark, root):
    return ST.station_anomalies(stations(spark, root))


def top_stations(spark, root):
    return ST.top_stations(stations(spark, root), 5)


def history_candidates(spark, root):
    return ST.history_candidates(stations(spark, root), 64)


def candidate_history(spark, root):
    return candidates_history(spark, root)


def latest_observation(spark, root):
    t = Tables(spark, root)
    return ST.latest_observation(ST.bike_streams(t.datastreams, t.sources), silver(spark, root), AS_OF)


def network_metrics(spark, root):
    return ST.network_metrics(stations(spark, root), candidates_history(spark, root))


def co2_scenario(spark, root):
    return ST.co2_scenario(stations(spark, root))


def station_status_summary(spark, root):
    return ST.station_status_summary(stations(spark, root))


def live_overlay(spark, root):
    snap = stations(spark, root)
    return ST.live_overlay(live_stations(spark, root), snap, network_metrics(spark, root))


def region_hourly_availability(spark, root):
    return ST.region_hourly_availability(mart(spark, root), stations(spark, root))


# ---- series and forecasts -------------------------------------------------------------------


def snapshot_history(spark, root):
    return SE.hourly_history(candidates_history(spark, root), (), 24)


def hourly_history_live(spark, root):
    bikes = silver(spark, root).where(F.col("source") == config.BIKE_SOURCE)
    return SE.hourly_history_live(bikes)


def history_tail(spark, root):
    return SE.history_tail(hourly_history_live(spark, root), 12)


def forecast_backtest(spark, root):
    return SE.forecast_backtest(SE.channel_series(mart(spark, root)), ["datastream_id"])


def moving_average_forecast(spark, root):
    return SE.moving_average_forecast(SE.channel_series(mart(spark, root)), ["datastream_id"])


def drift_forecast(spark, root):
    hist = snapshot_history(spark, root).select("hour", F.col("available_bikes").cast("double").alias("value"))
    return SE.drift_forecast(hist, ())


def station_drift_forecasts(spark, root):
    return SE.drift_forecast(SE.channel_series(mart(spark, root)), ["datastream_id"])


# ---- activity -------------------------------------------------------------------------------


def availability_model(spark, root):
    """Hourly forecasts of the last week by a model trained on the weeks before."""
    return forecast_availability(SE.channel_series(mart(spark, root)), LAST_WEEK, run_folder(spark, "availability_model"))


def charge_point_utilisation(spark, root):
    return A.status_durations(silver(spark, root))


def counter_hourly_volume(spark, root):
    return A.counted_volumes(silver(spark, root), Tables(spark, root).sources)


def station_turnover(spark, root):
    return A.station_turnover(staged(spark, root))


def feed_outages(spark, root):
    """Silent stretches of every scheduled channel, with the readings due in them."""
    return A.feed_outages(silver(spark, root), Tables(spark, root).sources, AS_OF)


def counter_usual_volume(spark, root):
    """Every counted hour beside its counter's usual traffic at that weekday and hour."""
    return A.usual_volumes(counter_hourly_volume(spark, root))


def station_history_forecasts(spark, root):
    """Back-test and twelve-hour drift forecast of every bike station."""
    bikes = silver(spark, root).where(F.col("source") == config.BIKE_SOURCE)
    return SE.station_forecasts(stations(spark, root), bikes, AS_OF)


# ---- map layers -----------------------------------------------------------------------------


def feature_centroids(spark, root):
    return G.feature_centroids(Tables(spark, root).features)


def traffic_events(spark, root):
    return G.traffic_events(Tables(spark, root).features)


def transit_stops(spark, root):
    return G.transit_stops(Tables(spark, root).features)


def urban_layers(spark, root):
    return layers(spark, root)


def viewport_counts(spark, root):
    return G.viewport_counts(stations(spark, root))


def nearest_transit_stop(spark, root):
    """The nearest public-transport stop of every bike station and its distance."""
    stops = layers(spark, root).where("layer = 'transit'").withColumnRenamed("title", "stop_name")
    return NP.nearest_place(stations(spark, root), stops, ["collection", "position"], ["collection", "position", "stop_name"])


def point_clusters(spark, root):
    return G.point_clusters(stations(spark, root))


def cluster_expansion_zoom(spark, root):
    return G.cluster_expansion_zoom(stations(spark, root))


def map_points(spark, root):
    return G.map_points(stations(spark, root), layers(spark, root), layer="all", status="empty")


def operational_alerts(spark, root):
    fresh = G.newest_collections(Tables(spark, root).features)
    return G.operational_alerts(G.traffic_events(fresh), stations(spark, root))


# ---- jobs that write tables -----------------------------------------------------------------


def compact_silver(spark, root):
    """Rebuild silver into a fresh folder under the work root and return the written table."""
    paths = R.RefreshPaths(run_folder(spark, "compact_silver"))
    written, _ = R.compact_silver(spark, bronze(spark, root), paths.silver)
    return written


def quality_check(spark, root):
    paths = R.RefreshPaths(run_folder(spark, "quality_check"))
    written, _ = R.compact_silver(spark, bronze(spark, root), paths.silver)
    return R.quality_check(written, paths.report)


def hourly_station_availability(spark, root):
    paths = R.RefreshPaths(run_folder(spark, "hourly_station_availability"))
    _, written = R.publish_mart(spark, silver(spark, root), paths.mart)
    return written


def model_tests(spark, root):
    """Staging is written once; the mart and all tests start from the table."""
    path = run_folder(spark, "model_tests")
    table_write(staged(spark, root), path)
    written = spark.read.parquet(path)
    return Q.model_tests(written, LH.hourly_availability(written))


def gated_refresh(spark, root):
    return R.gated_refresh(spark, bronze(spark, root), R.RefreshPaths(run_folder(spark, "gated_refresh")))


def time_range_filter(spark, root):
    """Silver written partitioned, then read back with the range: only the year/month folders
    the range can touch are listed and scanned."""
    paths = R.RefreshPaths(run_folder(spark, "time_range_filter"))
    written, _ = R.compact_silver(spark, bronze(spark, root), paths.silver)
    return LH.time_range(written, RANGE_START, RANGE_END)


# ---- backfill planning ----------------------------------------------------------------------

GAP_MONTHS = ["2026-05", "2026-06", "2026-07"]


# ---- sampling -------------------------------------------------------------------------------


def recorded_page_read(spark, root):
    """Every recorded API page with its channel window and place, and windows that end too early."""
    return follow_pages(Tables(spark, root).recorded_pages)


def recorded_page_ingest(spark, root):
    """Bronze rows loaded from recorded API pages, completely read windows only."""
    job = PageIngest(spark, run_folder(spark, "recorded_page_ingest"))
    job.load(Tables(spark, root).recorded_pages, "first", "2026-08-01T02:15:00Z")
    return job.bronze()


def _sample(spark, root, name):
    t = Tables(spark, root)
    paths = SMJ.SamplePaths(run_folder(spark, name))
    records = LH.dedup_observations(bronze(spark, root))
    written, doc = SMJ.run_sample(spark, records, t.datastreams, t.sources, paths, generated_at=AS_OF)
    return paths, written, doc


def multimodal_sample(spark, root):
    """Draw, export and describe the sample; returns the rows as written to the export."""
    _, written, _ = _sample(spark, root, "multimodal_sample")
    return written


def sample_manifest(spark, root):
    t = Tables(spark, root)
    _, written, _ = _sample(spark, root, "sample_manifest")
    channels = SM.sample_channels(t.datastreams, t.sources)
    return SM.sample_manifest(written, channels, t.sources)


def verify_manifest(spark, root):
    paths, _, _ = _sample(spark, root, "verify_manifest")
    return SMJ.verify_manifest(spark, paths, min_rows=1)


def universe_summary(spark, root):
    _, written, _ = _sample(spark, root, "universe_summary")
    rows = written.agg(F.count(F.lit(1)).alias("sample_rows"))
    return C.universe_summary(catalog(spark, root), rows, AS_OF)


# ---- streaming ------------------------------------------------------------------------------

CUTOFF = datetime(2026, 7, 1, tzinfo=timezone.utc)


# ---- documents ------------------------------------------------------------------------------

PROVENANCE = "city open-data map services"
EMISSIONS_MODEL = {"tripKm": config.TRIP_KM, "kgPerKm": config.KG_CO2_PER_KM}


def _snapshot(spark, root, history, sample_rows):
    """The snapshot document with the given readings of the candidate stations."""
    station_list = stations(spark, root)
    return SV.snapshot_document(
        station_list,
        ST.network_metrics(station_list, history),
        catalog(spark, root),
        C.universe_summary(catalog(spark, root), sample_rows, AS_OF),
        SE.hourly_history(history, (), 24),
        C.coverage_estimate(coverage(spark, root)),
        AS_OF,
    )


def _dashboard_folder(spark):
    """Where all runs publish the dashboard's snapshot, each as a new version."""
    return f"{work_root(spark)}/urbanlake/dashboard"


def dashboard_snapshot(spark, root):
    """Assemble the snapshot document and publish it as JSON; returns the published row."""
    _, written, _ = _sample(spark, root, "universe_summary")
    sample_rows = written.agg(F.count(F.lit(1)).alias("sample_rows"))
    return SV.publish(_snapshot(spark, root, candidates_history(spark, root), sample_rows), _dashboard_folder(spark), spark)


def live_station_refresh(spark, root):
    """Publish the last snapshot with the live stations and metrics overlaid; returns the live rows.

    Where no snapshot is published yet, it starts from one of the channel catalog, without history.
    """
    live = live_stations(spark, root)
    first = _snapshot(spark, root, spark.createDataFrame([], schemas.SILVER), None)
    SV.refresh_stations(spark, first, live, stations(spark, root), _dashboard_folder(spark), AS_OF)
    return live


def urban_layers_refresh(spark, root):
    """Publish both map layers of the newest collections, with what the last version says about
    their origin; returns the layer rows."""
    return SV.refresh_layers(spark, Tables(spark, root).features, f"{work_root(spark)}/urbanlake/map", PROVENANCE, EMISSIONS_MODEL)


def geojson_export(spark, root):
    """Every map point as a GeoJSON feature, written one feature per line as text."""
    out = G.geojson_features(stations(spark, root), layers(spark, root))
    path = f"{run_folder(spark, 'geojson_export')}/features"
    out.select("feature").write.mode("overwrite").text(path)
    return out

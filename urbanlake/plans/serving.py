"""Documents for the dashboard and the map: the snapshot, its live refresh, the layers
document and the GeoJSON export.

Documents are one-row DataFrames assembled from small component tables (stations, catalog,
history), which are the scalable output; no observation row is collected into a document.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from urbanlake.operators import geo as G
from urbanlake.operators import stations as ST
from urbanlake.sources.writers import complete_folders, document_write, table_write


def _iso(c):
    return F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")


def snapshot_document(
    stations: DataFrame,
    metrics: DataFrame,
    catalog: DataFrame,
    universe: DataFrame,
    history: DataFrame,
    coverage: DataFrame,
    generated_at: datetime,
) -> DataFrame:
    """One nested row: generatedAt, coverage, metrics, universe, catalog, stations, history."""
    st = stations.agg(
        F.sort_array(
            F.collect_list(
                F.struct(
                    F.col("id"), F.col("name"), F.col("latitude"), F.col("longitude"),
                    F.col("available_bikes").alias("availableBikes"), _iso("observed_at").alias("observedAt"),
                    F.col("status"), F.col("region"),
                )
            )
        ).alias("stations"),
        F.max("observed_at").alias("_last"),
    )
    hist = history.agg(
        F.sort_array(
            F.collect_list(F.struct(_iso("hour").alias("hour"), F.col("available_bikes").alias("availableBikes"), F.col("observations")))
        ).alias("history")
    )
    cat = catalog.agg(
        F.sort_array(
            F.collect_list(
                F.struct(
                    F.col("position"), F.col("source").alias("id"), F.col("stream_count").alias("streamCount"),
                    F.col("count_status").alias("countStatus"), F.col("cadence_minutes").alias("cadenceMinutes"),
                    _iso("coverage_start").alias("coverageStart"), F.col("estimated_rows").alias("estimatedRows"),
                )
            )
        ).alias("catalog")
    )
    m = metrics.select(
        F.struct(
            F.col("stations"), F.col("available_bikes").alias("availableBikes"),
            F.col("active_stations").alias("activeStations"), F.col("fresh_percent").alias("freshPercent"),
            F.col("snapshot_rows").alias("snapshotRows"),
        ).alias("metrics")
    )
    u = universe.select(
        F.struct(
            F.col("sources"), F.col("streams"), F.col("estimated_rows").alias("estimatedRows"),
            F.col("sample_rows").alias("sampleRows"), _iso("earliest_coverage").alias("earliestCoverage"),
            F.col("coverage_years").alias("coverageYears"),
        ).alias("universe")
    )
    cov = coverage.select(
        F.struct(
            _iso("first_observation").alias("firstObservation"),
            _iso("newest_observation").alias("newestObservation"),
            F.col("estimated_rows").alias("estimatedRows"),
        ).alias("coverage")
    )
    doc = st.crossJoin(hist).crossJoin(cat).crossJoin(m).crossJoin(u).crossJoin(cov)
    return doc.select(
        F.lit(generated_at.strftime("%Y-%m-%dT%H:%M:%SZ")).alias("generatedAt"),
        "coverage",
        "metrics",
        "universe",
        "catalog",
        "stations",
        "history",
        _iso("_last").alias("lastObservation"),
    )


def live_refresh(snapshot: DataFrame, live: DataFrame, overlay: DataFrame, generated_at: datetime) -> DataFrame:
    """The snapshot with stations, metrics, generation time and last observation replaced by
    the live list; unchanged when no live station exists."""
    st = live.agg(
        F.sort_array(
            F.collect_list(
                F.struct(
                    F.col("id"), F.col("name"), F.col("latitude"), F.col("longitude"),
                    F.col("available_bikes").alias("availableBikes"), _iso("observed_at").alias("observedAt"),
                    F.col("status"), F.col("region"),
                )
            )
        ).alias("_stations"),
        F.count(F.lit(1)).alias("_n"),
    )
    ov = overlay.select(
        F.struct(
            F.col("stations"), F.col("available_bikes").alias("availableBikes"),
            F.col("active_stations").alias("activeStations"), F.col("fresh_percent").alias("freshPercent"),
            F.col("snapshot_rows").alias("snapshotRows"),
        ).alias("_metrics"),
        _iso("last_observation").alias("_last"),
    )
    both = snapshot.crossJoin(st).crossJoin(ov)
    is_live = F.col("_n") > 0
    return both.select(
        F.when(is_live, F.lit(generated_at.strftime("%Y-%m-%dT%H:%M:%SZ"))).otherwise(F.col("generatedAt")).alias("generatedAt"),
        "coverage",
        F.when(is_live, F.col("_metrics")).otherwise(
            F.struct(
                F.col("metrics.stations"), F.col("metrics.availableBikes").cast("double").alias("availableBikes"),
                F.col("metrics.activeStations"), F.col("metrics.freshPercent"), F.col("metrics.snapshotRows"),
            )
        ).alias("metrics"),
        "universe",
        "catalog",
        F.when(is_live, F.col("_stations")).otherwise(
            F.transform("stations", lambda s: s.withField("availableBikes", s["availableBikes"].cast("double")))
        ).alias("stations"),
        "history",
        F.when(is_live, F.col("_last")).otherwise(F.col("lastObservation")).alias("lastObservation"),
    )


def layers_document(layers: DataFrame, previous: DataFrame | None, provenance_default: str, emissions_default: dict) -> DataFrame:
    """Replace both feature lists; carry provenance and the emissions model over from the
    previous document, with defaults; add per-layer feature counts."""
    traffic = layers.where(F.col("layer") == "traffic").agg(
        F.sort_array(F.collect_list(F.struct("collection", "position", "id", "title", "kind", "latitude", "longitude"))).alias("traffic")
    )
    transit = layers.where(F.col("layer") == "transit").agg(
        F.sort_array(F.collect_list(F.struct("collection", "position", "id", "title", "kind", "latitude", "longitude"))).alias("transit")
    )
    doc = traffic.crossJoin(transit)
    emissions = F.struct(*[F.lit(v).alias(k) for k, v in emissions_default.items()])
    if previous is not None:
        doc = doc.join(previous.limit(1).select(F.col("provenance").alias("_p"), F.col("emissionsModel").alias("_e")), F.lit(True), "left")
        prov, emis = F.coalesce("_p", F.lit(provenance_default)), F.coalesce("_e", emissions)
    else:
        prov, emis = F.lit(provenance_default), emissions
    return doc.select(
        "traffic",
        "transit",
        F.struct(F.size("traffic").alias("traffic"), F.size("transit").alias("transit")).alias("counts"),
        prov.alias("provenance"),
        emis.alias("emissionsModel"),
    )


def publish(doc: DataFrame, folder: str, spark: SparkSession) -> DataFrame:
    """Write ``doc`` as the next version in ``folder`` and read it back; earlier versions stay."""
    versions = [int(name) for name in complete_folders(spark, folder)]
    path = f"{folder}/{max(versions, default=0) + 1}"
    document_write(doc, path)
    return spark.read.schema(doc.schema).json(path)


def last_published(spark: SparkSession, folder: str, schema: T.StructType | str) -> DataFrame | None:
    """The newest version in ``folder``, if there is any."""
    versions = complete_folders(spark, folder)
    return spark.read.schema(schema).json(f"{folder}/{max(versions, key=int)}") if versions else None


def refresh_layers(spark: SparkSession, features: DataFrame, folder: str, provenance: str, emissions: dict) -> DataFrame:
    """Publish both map layers of the newest collections below ``folder`` and return their rows.

    Provenance and emissions model come from the version published last; ``provenance`` and
    ``emissions`` are for the first one. Features without coordinates go to a log of their own.
    """
    rows = G.urban_layers(features)
    kept = f"provenance string, emissionsModel struct<{', '.join(f'{k}: double' for k in emissions)}>"
    publish(layers_document(rows, last_published(spark, f"{folder}/layers", kept), provenance, emissions), f"{folder}/layers", spark)
    table_write(G.rejected_features(features), f"{folder}/rejected_features")
    return rows


def refresh_stations(spark: SparkSession, first: DataFrame, live: DataFrame, stations: DataFrame, folder: str, as_of: datetime) -> DataFrame:
    """Overlay the ``live`` stations on the snapshot published last in ``folder`` and publish the result.

    ``first`` is the snapshot to start from where none is published yet; ``stations`` are those
    of the snapshot, whose metrics stay if no station is live.
    """

    def refreshed(snapshot: DataFrame) -> DataFrame:
        m = F.col("metrics")
        metrics = snapshot.select(
            m["stations"].alias("stations"), m["availableBikes"].alias("available_bikes"), m["activeStations"].alias("active_stations"),
            m["freshPercent"].alias("fresh_percent"), m["snapshotRows"].alias("snapshot_rows"),
        )
        return live_refresh(snapshot, live, ST.live_overlay(live, stations, metrics), as_of)

    last = last_published(spark, folder, refreshed(first).schema)
    return publish(refreshed(first if last is None else last), folder, spark)

"""Hand-worked values of operators and jobs that write, on small made-up tables."""

import json
import math
from datetime import date, datetime, timezone

from pyspark.sql import functions as F

from urbanlake import schemas
from urbanlake.operators import catalog as C
from urbanlake.operators import geo as G
from urbanlake.operators import sampling as SM
from urbanlake.operators import series as SE
from urbanlake.operators import stations as ST
from urbanlake.plans import refresh as R
from urbanlake.plans import sample as SMJ
from urbanlake.plans import serving as SV
from urbanlake.sources.bronze import bronze_scan, bronze_write
from urbanlake.sources.tables import TASK_BYTES, Tables

UTC = timezone.utc
SOURCES = [
    ("bike-share", 5, "svc_bike", None, datetime(2024, 1, 1, tzinfo=UTC), 60, 2, None, 3),
    ("motor-traffic", 3, "svc_road", None, datetime(2025, 7, 1, tzinfo=UTC), 15, 1, None, 0),
]
STATION = "id long, name string, latitude double, longitude double, available_bikes int, observed_at timestamp, status string, region string"


def sources(spark):
    return spark.createDataFrame(SOURCES, schemas.SOURCES)


def channel(i, service="svc_bike", lon=10.0):
    return (i, f"c{i}", None, service, None, (None, [[lon, 53.5]]), [])


def reading(i, channel, value, at, source="bike-share", ingested="2026-06-09T00:00:00Z"):
    return (i, source, channel, value, at, at, None, ingested, 2026, 6)


def values(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


def test_both_bronze_layouts_are_read_with_source_and_window_from_the_path(spark, scratch):
    rows = [reading(1, 7, '"closed"', "2026-06-01T00:00:00Z"), reading(2, 7, None, None), reading(3, 8, "4.5", "x", "motor-traffic")]
    df = spark.createDataFrame(rows, schemas.BRONZE)
    assert bronze_write(df, scratch) == 3
    assert bronze_write(df.where("observation_id = 1"), scratch, by_stream=True) == 1
    got = bronze_scan(spark, scratch)
    assert values(got, *df.columns) == sorted([*rows, rows[0]], key=str)
    names = {f.split(scratch)[1].rsplit("/", 1)[0] for f in got.inputFiles()}
    assert names == {f"/source={s}/year=2026/month=06" for s in ("bike-share", "motor-traffic")} | {"/source=bike-share/year=2026/month=06/stream_id=7"}


def test_a_task_reads_a_bounded_part_of_large_tables(spark, scratch):
    name, records = "spark.sql.files.maxPartitionBytes", [(i, "bike-share", 7) for i in range(9)]
    table = spark.createDataFrame(records, "observation_id long, source string, datastream_id long")
    table.write.parquet(f"{scratch}/landed_observations.parquet")
    before = spark.conf.get(name)
    try:
        for given, kept in (("128m", str(TASK_BYTES)), ("16m", "16m")):
            spark.conf.set(name, given)
            assert Tables(spark, scratch).landed_observations.count() == 9
            assert spark.conf.get(name).removesuffix("b") == kept
    finally:
        spark.conf.set(name, before)


def test_shuffled_parts_stay_small_as_tables_grow(spark, scratch, monkeypatch):
    size, number = "spark.sql.adaptive.advisoryPartitionSizeInBytes", "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    spark.range(9).selectExpr("id AS observation_id").write.parquet(f"{scratch}/landed_observations.parquet")
    before = spark.conf.get(size)
    try:
        spark.conf.set(size, "64m")
        monkeypatch.setattr("urbanlake.sources.tables.SHUFFLE_SHARE", 1)
        assert Tables(spark, scratch).landed_observations.count() == 9
        assert spark.conf.get(size).removesuffix("b") == str(TASK_BYTES)
        raised = int(spark.conf.get(number))
        assert raised > int(spark.conf.get("spark.sql.shuffle.partitions"))
        monkeypatch.undo()
        assert Tables(spark, scratch).landed_observations.count() == 9
        assert int(spark.conf.get(number)) == raised
    finally:
        spark.conf.set(size, before)
        spark.conf.unset(number)


def test_refresh_publishes_only_when_the_contract_holds(spark, scratch):
    good = [reading(1, 7, "4", "2026-06-01T08:10:00Z"), reading(2, 7, "7", "2026-06-01T08:20:00Z"), reading(3, 7, "1", "2026-06-01T09:00:00Z")]
    paths = R.RefreshPaths(f"{scratch}/good")
    checks = R.gated_refresh(spark, spark.createDataFrame(good, schemas.BRONZE), paths).collect()
    assert [c.stage for c in checks].count("contract") == 4 and [c.stage for c in checks].count("model") == 7
    assert all(c.passed and c.failures == 0 for c in checks)
    mart = spark.read.parquet(paths.mart)
    assert values(mart, "observed_hour", "observation_count", "avg_available_bikes", "min_available_bikes") == [
        (datetime(2026, 6, 1, 8), 2, 5.5, 4), (datetime(2026, 6, 1, 9), 1, 1.0, 1)
    ]
    paths = R.RefreshPaths(f"{scratch}/bad")
    checks = R.gated_refresh(spark, spark.createDataFrame([*good, reading(4, 7, "-1", "2026-06-01T09:00:00Z")], schemas.BRONZE), paths).collect()
    assert {c.check: c.failures for c in checks if not c.passed} == {"negative_values": 1} and len(checks) == 4


def test_sample_its_manifest_and_its_audit(spark, scratch):
    streams = spark.createDataFrame([channel(7), channel(8), channel(9, "svc_road")], schemas.DATASTREAMS)
    rows = [reading(i, 7, str(i), f"2026-06-0{i}T00:00:00Z") for i in (1, 2, 3)] + [reading(i, 8, str(i), f"2026-06-0{i}T00:00:00Z") for i in (4, 5, 6)]
    rows += [reading(7, 9, "1", "2026-06-01T00:00:00Z", "motor-traffic")]
    paths = SMJ.SamplePaths(scratch)
    written, doc = SMJ.run_sample(spark, spark.createDataFrame(rows, schemas.BRONZE), streams, sources(spark), paths, generated_at=datetime(2026, 8, 1, tzinfo=UTC))
    # Three rows from two channels: two of each qualify, the second of the higher channel is cut.
    assert values(written, "datastream_id", "observation_id") == [(7, 2), (7, 3), (8, 6)]
    m = SM.sample_manifest(written, SM.sample_channels(streams, sources(spark)), sources(spark)).first()
    assert (m.row_count, m.source_rows, m.sampled_streams) == (3, {"bike-share": 3, "motor-traffic": 0}, {"bike-share": 2, "motor-traffic": 0})
    assert (m.first_observation, m.last_observation) == ("2026-06-02T00:00:00Z", "2026-06-06T00:00:00Z")
    assert (doc.first().rowCount, doc.first().generatedAt) == (3, "2026-08-01T00:00:00Z")
    failed = lambda least: {r.check for r in SMJ.verify_manifest(spark, paths, least).collect() if not r.passed}
    assert failed(3) == {"no_empty_source"} and failed(4) == {"no_empty_source", "enough_rows"}
    written.limit(1).write.mode("append").json(paths.data)
    assert failed(3) == {"no_empty_source", "digests_match", "line_count_matches"}


def test_newest_rows_of_long_histories(spark):
    rows = [(k, datetime(2026, 6, 1 + i // 300, i % 24), i) for k in (1, None) for i in range(2400)] + [(1, None, 9999)]
    df = spark.createDataFrame(rows, "k long, at timestamp, id long")
    for n in (1100, 5000):
        got = SE.newest_per_key(df, ["k"], n, "at", "id").collect()
        for k in (1, None):
            best = sorted((r for r in rows if r[0] == k), key=lambda r: (r[1] is not None, r[1] or datetime.min, r[2]), reverse=True)[:n]
            assert [r.id for r in sorted((r for r in got if r.k == k), key=lambda r: r.rank)] == [r[2] for r in best]


def test_latest_and_candidate_readings(spark):
    rows = [(i, "bike-share", d, str(i), float(i), at, at, at, at, 2026, 6) for i, d, at in [
        (1, 7, datetime(2026, 6, 1)), (2, 7, datetime(2026, 6, 3)), (3, 7, datetime(2026, 6, 3)), (4, 7, datetime(2026, 9, 1)), (5, 8, datetime(2026, 6, 2)),
    ]]
    silver = spark.createDataFrame(rows, schemas.SILVER)
    channels = spark.createDataFrame([channel(7, lon=9.5), channel(6)], schemas.DATASTREAMS)
    latest = ST.latest_observation(channels, silver, datetime(2026, 8, 1, tzinfo=UTC))
    assert values(latest, "datastream_id", "longitude", "observation_id", "numeric_result") == [(6, 10.0, None, None), (7, 9.5, 3, 3.0)]
    history = SE.candidate_history(spark.createDataFrame([(7,)], "id long"), silver, 2)
    assert values(history, "datastream_id", "rank", "observation_id") == [(7, 1, 4), (7, 2, 3)]


def stations(spark, *rows):
    return spark.createDataFrame([(i, f"n{i}", 53.5, 10.0, bikes, datetime(2026, 6, i), status, "central") for i, bikes, status in rows], STATION)


def live_form(station_list):
    """The live list keeps the count as it is read, as a number."""
    return station_list.withColumn("available_bikes", F.col("available_bikes").cast("double"))


def test_live_metrics_replace_those_of_the_snapshot(spark):
    old = stations(spark, (1, 5, "healthy"))
    metrics = ST.network_metrics(old, spark.range(9))
    live = live_form(stations(spark, (2, 0, "stale"), (3, 4, "healthy"), (4, 2, "low")))
    columns = ("origin", "stations", "available_bikes", "active_stations", "fresh_percent", "snapshot_rows", "last_observation")
    assert values(ST.live_overlay(live, old, metrics), *columns) == [("live", 3, 6.0, 2, 66.7, 3, datetime(2026, 6, 4))]
    assert values(ST.live_overlay(live.limit(0), old, metrics), *columns) == [("fallback", 1, 5.0, 1, 100.0, 10, datetime(2026, 6, 1))]


def snapshot(spark, station_list):
    counts = spark.createDataFrame([("bike-share", 2), ("motor-traffic", 1)], "source string, streams long")
    estimate = spark.createDataFrame([(77, datetime(2024, 1, 1), datetime(2026, 8, 1))], "estimated_rows long, first_observation timestamp, newest_observation timestamp")
    as_of = datetime(2026, 8, 1, tzinfo=UTC)
    catalog = C.source_catalog(sources(spark), counts, estimate, as_of)
    universe = C.universe_summary(catalog, spark.createDataFrame([(12,)], "sample_rows long"), as_of)
    u = universe.first()
    # Motor traffic: one channel, every 15 minutes, 396 days.
    assert (u.sources, u.streams, u.estimated_rows, u.sample_rows, u.coverage_years) == (2, 3, 77 + 396 * 96, 12, 2)
    history = spark.createDataFrame([(datetime(2026, 7, 31, 9), 4, 2)], "hour timestamp, available_bikes long, observations long")
    return SV.snapshot_document(station_list, ST.network_metrics(station_list, spark.range(9)), catalog, universe, history, estimate, as_of)


def test_live_stations_go_into_the_snapshot_published_last(spark, scratch):
    old = stations(spark, (1, 5, "healthy"))
    doc = SV.publish(snapshot(spark, old), scratch, spark).first()
    assert doc.generatedAt == "2026-08-01T00:00:00Z" and doc.lastObservation == "2026-06-01T00:00:00.000Z"
    assert [(s.id, s.availableBikes, s.observedAt) for s in doc.stations] == [(1, 5, "2026-06-01T00:00:00.000Z")]
    assert [(c.position, c.id, c.streamCount) for c in doc.catalog] == [(3, "motor-traffic", 1), (5, "bike-share", 2)]
    assert (doc.metrics.snapshotRows, doc.universe.sampleRows, doc.history[0].hour, doc.coverage.estimatedRows) == (10, 12, "2026-07-31T09:00:00.000Z", 77)
    live = live_form(stations(spark, (2, 0, "empty"), (3, 4, "healthy")))
    new = SV.refresh_stations(spark, snapshot(spark, stations(spark, (9, 9, "healthy"))), live, old, scratch, datetime(2026, 8, 2, tzinfo=UTC)).first()
    assert ([s.id for s in new.stations], new.metrics.availableBikes, new.generatedAt, new.lastObservation) == ([2, 3], 4.0, "2026-08-02T00:00:00Z", "2026-06-03T00:00:00.000Z")
    assert new.universe == doc.universe and new.history == doc.history
    # Without live stations the last version stays as it is.
    same = SV.refresh_stations(spark, snapshot(spark, old), live.limit(0), old, scratch, datetime(2026, 8, 3, tzinfo=UTC)).first()
    assert same == new


def test_layers_keep_what_the_last_version_says_of_their_origin(spark, scratch):
    feature = ("traffic", "traffic/2026-06-01/page-1", 0, "a", "Point", "[10, 53]", {"art": "Stau"})
    features = spark.createDataFrame([feature, (*feature[:2], 1, "b", "Point", "[]", {})], schemas.FEATURES)
    rows = SV.refresh_layers(spark, features, scratch, "first", {"tripKm": 2.0})
    assert values(rows, "id", "kind", "longitude") == [("a", "congestion", 10.0)]
    SV.refresh_layers(spark, features, scratch, "second", {"tripKm": 3.0})
    last = json.loads(spark.read.text(f"{scratch}/layers/2").first()[0])
    assert (last["provenance"], last["emissionsModel"], last["counts"]) == ("first", {"tripKm": 2.0}, {"traffic": 1, "transit": 0})
    assert values(spark.read.parquet(f"{scratch}/rejected_features"), "feature_id", "reason") == [("b", "no coordinates")]


def test_map_points_and_their_geojson(spark):
    bikes = stations(spark, (1, 5, "healthy"), (2, 0, "empty"))
    layers = spark.createDataFrame(
        [("traffic", "t", 0, "x", "Road", "closure", 53.0, 9.9), ("transit", "s", 1, "y", "Pier", "ferry", 53.1, 9.8)],
        "layer string, collection string, position int, id string, title string, kind string, latitude double, longitude double",
    )
    assert values(G.map_points(bikes, layers, status="empty"), "layer", "id", "name") == [("bikes", "2", "n2"), ("traffic", "x", "Road"), ("transit", "y", "Pier")]
    assert values(G.map_points(bikes, layers, layer="bikes"), "id", "status") == [("1", "healthy"), ("2", "empty")]
    assert values(G.map_points(bikes, layers, layer="transit", status="empty"), "id", "longitude") == [("y", 9.8)]
    got = {r.id: json.loads(r.feature) for r in G.geojson_features(bikes, layers).collect()}
    assert got["x"] == {"type": "Feature", "geometry": {"type": "Point", "coordinates": [9.9, 53.0]}, "properties": {"id": "x", "status": "closure", "title": "Road"}}
    assert got["y"]["properties"] == {"id": "y", "name": "Pier", "mode": "ferry"}
    assert got["1"]["properties"] == {"id": 1, "name": "n1", "availableBikes": 5, "status": "healthy", "observedAt": "2026-06-01T00:00:00.000Z"}


def test_clusters_split_where_their_cells_first_differ(spark):
    places = {1: (10.0, 53.55), 2: (10.004, 53.5501), 3: (10.0, 53.55)}
    points = spark.createDataFrame([(i, *p) for i, p in places.items()], "id long, longitude double, latitude double")

    def cells(zoom, ids):
        y = lambda lat: (1 - math.asinh(math.tan(math.radians(lat))) / math.pi) / 2
        return {tuple(math.floor(v * 512 * 2**zoom / 44) for v in ((places[i][0] + 180) / 360, y(places[i][1]))) for i in ids}

    together = max(z for z in range(9, 14) if len(cells(z, (1, 2))) == 1)
    assert 9 < together < 13
    got = {r.zoom: (r.point_count, r.expansion_zoom) for r in G.cluster_expansion_zoom(points).collect()}
    assert got == {z: (3, together + 1) if z <= together else (2, 14) for z in range(9, 14)}

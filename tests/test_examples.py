"""Worked examples and edge cases of the operators, on small tables built here.

All sensor rows, station names and feature properties below are made up for the tests.
"""

from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from urbanlake import schemas
from urbanlake.operators import activity as A
from urbanlake.operators import catalog as C
from urbanlake.operators import geo as G
from urbanlake.operators import lakehouse as LH
from urbanlake.operators import quality as Q
from urbanlake.operators import series as SE
from urbanlake.operators import stations as ST
from urbanlake.plans import serving as SV

UTC = timezone.utc
BIKE_SOURCES = [
    ("bike-share", 5, "svc_bike", "layer_bikes", datetime(2019, 1, 1, tzinfo=UTC), 5, 360, None, 10),
    ("motor-traffic", 3, "svc_road", "layer_road", datetime(2026, 7, 25, 22, 15, tzinfo=UTC), 15, 829, 100, 10),
]


def sources_df(spark, rows=BIKE_SOURCES):
    return spark.createDataFrame(rows, schemas.SOURCES)


def bronze_df(spark, rows):
    cols = ["observation_id", "source", "datastream_id", "result", "phenomenon_time", "result_time", "parameters",
            "ingested_at", "window_year", "window_month"]
    full = [tuple(r) + (None,) * (len(cols) - len(r)) for r in rows]
    return spark.createDataFrame(full, schemas.BRONZE).select(*cols)


def stream_row(i, desc, loc, result, ptime, coverage="2025-01-01T00:00:00Z/2026-08-09T10:00:00Z"):
    return (i, f"s{i}", coverage, "svc_bike", "layer_bikes", (desc, [loc] if loc is not None else []),
            [(result, ptime)] if ptime is not None else [])


# ---- month windows (F1) --------------------------------------------------------------------


# ---- typing and deduplication ---------------------------------------------------------------


def test_typing_of_results_and_times(spark):
    rows = [
        (1, "bike-share", 7, "11", "2025-08-01T10:00:00Z", "2025-08-01T10:00:01.000Z", None, "2025-08-02T00:00:00Z"),
        (2, "bike-share", 7, '"closed"', "2021-05-30T22:20:00Z/2021-05-30T22:24:59Z", None, None, "2025-08-02T00:00:00Z"),
        (3, "bike-share", 7, "true", "bad", None, None, "2025-08-02T00:00:00Z"),
        (4, "bike-share", 7, '"4"', "2026-06-31", None, None, "2025-08-02T00:00:00Z"),
        (5, "bike-share", 7, "1e3", "2026-13-40T25:00:00Z", None, None, "2025-08-02T00:00:00Z"),
    ]
    t = {r.observation_id: r for r in LH.type_observations(bronze_df(spark, rows)).collect()}
    assert t[1].result == "11" and t[1].numeric_result == 11.0
    assert t[1].observed_at == t[1].observed_until == datetime(2025, 8, 1, 10)
    assert (t[1].year, t[1].month) == (2025, 8)
    assert t[2].result == "closed" and t[2].numeric_result is None
    assert t[2].observed_until == datetime(2021, 5, 30, 22, 24, 59)
    assert t[3].numeric_result is None and t[3].observed_at is None and t[3].year is None
    assert t[4].numeric_result == 4.0 and t[4].observed_at is None
    assert t[5].numeric_result == 1000.0 and t[5].observed_at is None


def test_dedup_keeps_latest_per_source_and_key(spark):
    rows = [
        (1, "bike-share", 7, "1", "2025-08-01T10:00:00Z", None, None, "2025-08-01T00:00:00Z"),
        (1, "bike-share", 7, "2", "2025-08-01T10:00:00Z", None, None, "2025-08-03T00:00:00Z"),
        (1, "motor-traffic", 8, "3", "2025-08-01T10:00:00Z", None, None, "2025-08-01T00:00:00Z"),
        (None, "bike-share", 7, "4", "2025-08-01T10:00:00Z", None, None, "2025-08-01T00:00:00Z"),
        (None, "bike-share", 7, "5", "2025-08-01T10:00:00Z", None, None, "2025-08-02T00:00:00Z"),
        (None, "bike-share", 7, "6", "2025-08-01T10:00:00Z", None, None, "2025-07-02T00:00:00Z"),
    ]
    b = bronze_df(spark, rows)
    got = sorted(((r.source, r.observation_id, r.result) for r in LH.compact(b).collect()), key=str)
    assert got == sorted([("bike-share", None, "5"), ("bike-share", 1, "2"), ("motor-traffic", 1, "3")], key=str)
    # Idempotent and independent of input order.
    once = LH.dedup_observations(b)
    twice = LH.dedup_observations(
        once.withColumn("window_year", F.lit(None).cast("int")).withColumn("window_month", F.lit(None).cast("int"))
    )
    shuffled = LH.dedup_observations(b.orderBy(F.rand(7)))
    rows_of = lambda df: sorted(map(tuple, df.collect()), key=str)
    assert rows_of(once) == rows_of(twice) == rows_of(shuffled)


def test_rounding_staging_and_latency(spark):
    rows = [
        (i, "bike-share", 9, v, "2025-08-01T08:05:00.900Z", "2025-08-01T08:05:01.100Z", None, "2025-08-02T00:00:00Z")
        for i, v in enumerate(["2.5", "2.7", "-0.5", "-0.6", '"closed"'])
    ]
    silver = LH.compact(bronze_df(spark, rows))
    bikes = {r.observation_id: r.available_bikes for r in LH.bike_observations(silver).collect()}
    assert bikes == {0: 2, 1: 3, 2: 0, 3: -1, 4: None}
    staged = LH.stage_observations(LH.bike_observations(silver)).collect()
    assert sorted(r.observation_id for r in staged) == [0, 1, 2]
    assert {r.source_latency_seconds for r in staged} == {1}
    mart = LH.hourly_availability(LH.stage_observations(LH.bike_observations(silver))).collect()
    assert mart[0].observation_count == 3 and mart[0].avg_available_bikes == 1.67


def test_quality_report_edges(spark):
    rows = [
        (1, "bike-share", 7, "3", "2025-08-01T10:00:00Z", None, None, "2025-08-02T00:00:00Z"),
        (None, "bike-share", 7, "3", "2025-08-01T10:00:00Z", None, None, "2025-08-02T00:00:00Z"),
        (2, "motor-traffic", 8, "-1", "2025-08-01T10:00:00Z", None, None, "2025-08-02T00:00:00Z"),
    ]
    r = Q.quality_report(LH.compact(bronze_df(spark, rows))).first()
    assert (r.rows, r.missing_keys, r.duplicate_ids, r.negative_values, r.passed) == (3, 1, 1, 0, False)
    empty = Q.quality_report(spark.createDataFrame([], schemas.SILVER)).first()
    assert (empty.rows, empty.duplicate_ids, empty.passed, empty.first_observation) == (0, 0, True, None)


# ---- stations (F5, F10) ------------------------------------------------------------------------


def test_station_status_and_region(spark):
    streams = spark.createDataFrame(
        [
            stream_row(1, "Bikeshare-Station A", [10.0, 53.58], "14", "2026-08-09T09:41:00Z"),
            stream_row(2, "", [10.0, 53.58], "0", "2026-08-09T09:12:00Z"),
            stream_row(3, None, [10.0, 53.58], "1", "2026-08-09T08:30:00Z"),
            stream_row(4, "D", [10.0, 53.58], "31", "2026-08-09T02:20:00Z"),
            stream_row(5, "E", [10.0, 53.58, 5.0], "9", "2026-08-09T09:55:00Z"),
            stream_row(6, "F", [9.0, 53.50], "2.7", "2026-08-09T06:59:59.999Z"),
            stream_row(7, "G", [9.0, 53.50], "0", "2026-08-09T07:00:00Z"),
        ],
        schemas.DATASTREAMS,
    )
    got = {r.id: r for r in ST.station_snapshot(streams, sources_df(spark)).collect()}
    assert [got[i].status for i in (1, 2, 3, 4)] == ["healthy", "empty", "low", "stale"]
    assert got[1].name == "A" and got[2].name == "Station 2" and got[1].region == "central"
    assert 5 not in got
    assert got[6].status == "stale" and got[6].available_bikes == 2 and got[6].region == "south"
    assert got[7].status == "empty"
    anomalies = {r.id: r.kind for r in ST.station_anomalies(ST.station_snapshot(streams, sources_df(spark))).collect()}
    assert anomalies == {2: "empty", 4: "stale", 6: "stale", 7: "empty"}


def test_live_stations_differ_from_snapshot(spark):
    streams = spark.createDataFrame(
        [stream_row(1, "bikeshare-station\t  X", [10.0, 53.58, 1.0], "-1", "2026-08-09T09:55:00Z"),
         stream_row(2, "", [10.0, 53.58], "2.7", "2026-08-09T09:55:00Z")],
        schemas.DATASTREAMS,
    )
    live = {r.id: r for r in ST.live_stations(streams, sources_df(spark), datetime(2026, 8, 9, 10, tzinfo=UTC)).collect()}
    assert live[1].name == "X" and live[1].available_bikes == -1.0 and live[1].status == "low"
    assert live[2].name == "" and live[2].available_bikes == 2.7 and live[2].status == "healthy"


def test_rankings_metrics_and_co2(spark):
    st = spark.createDataFrame(
        [(i, f"n{i}", 53.5, 10.0, b, None, s, "central")
         for i, b, s in [(1, 5, "stale"), (2, 9, "healthy"), (3, 9, "low"), (4, 0, "empty")]],
        "id long, name string, latitude double, longitude double, available_bikes int, observed_at timestamp, "
        "status string, region string",
    )
    assert [r.id for r in ST.top_stations(st, 2).collect()] == [2, 3]
    assert [r.id for r in ST.history_candidates(st, 4).orderBy("rank").collect()] == [2, 3, 4, 1]
    m = ST.network_metrics(st, spark.range(10)).first()
    assert (m.stations, m.available_bikes, m.active_stations, m.fresh_percent, m.snapshot_rows) == (4, 23, 3, 75.0, 14)
    thousand = spark.createDataFrame([(1000,)], "available_bikes int")
    co2 = ST.co2_scenario(thousand).first()
    assert round(co2.avoided_kg, 6) == 473.6 and co2.avoided_kg_shown == 474


# ---- series and forecasts (F6, F9, W5) -------------------------------------------------------------


def test_hourly_history_means(spark):
    rows = spark.createDataFrame(
        [(datetime(2026, 8, 9, 8, 1), 3.0), (datetime(2026, 8, 9, 8, 20), 10.0), (datetime(2026, 8, 9, 8, 59), 14.0), (datetime(2026, 8, 9, 9, 30), 21.0),
         (datetime(2026, 8, 9, 10, 5), 2.0), (datetime(2026, 8, 9, 10, 6), 3.0),
         (datetime(2026, 8, 9, 11, 5), 4.0), (datetime(2026, 8, 9, 11, 6), None)],
        "observed_at timestamp, numeric_result double",
    )
    h = {r.hour.hour: (r.available_bikes, r.observations) for r in SE.hourly_history(rows).collect()}
    assert h == {8: (9, 3), 9: (21, 1), 10: (2, 2), 11: (4, 1)}
    live = {r.hour.hour: (r.available_bikes, r.observations) for r in SE.hourly_history_live(rows).collect()}
    assert live[10] == (3, 2) and live[11] == (2, 2)


def _series(spark, values):
    return spark.createDataFrame(
        [(1, datetime(2026, 8, 9, h), float(v)) for h, v in enumerate(values)], "datastream_id long, hour timestamp, value double"
    )


def test_backtest_and_moving_average(spark):
    s = _series(spark, [10, 12, 14, 16, 18, 20])
    b = SE.forecast_backtest(s, ["datastream_id"]).first()
    assert (b.backtest_points, b.mae, b.confidence) == (3, 4.0, 78)
    short = SE.forecast_backtest(_series(spark, [10, 12, 14]), ["datastream_id"]).first()
    assert (short.backtest_points, short.mae, short.confidence) == (0, 0.0, 98)
    f = SE.moving_average_forecast(s, ["datastream_id"]).orderBy("step").collect()
    assert [r.value for r in f[:3]] == [18.0, 18.67, 18.89] and len(f) == 12
    assert f[0].method == "rolling mean (3 observations)"
    assert SE.moving_average_forecast(_series(spark, [1, 2]), ["datastream_id"]).count() == 0


def test_drift_forecast(spark):
    f = SE.drift_forecast(_series(spark, [10, 12, 14, 16, 18, 20]), ["datastream_id"]).orderBy("step").collect()
    assert [r.value for r in f] == [18, 19, 19, 19, 20, 20, 21, 21, 21, 22, 22, 22]
    assert f[0].hour == datetime(2026, 8, 9, 6)


def test_history_tail(spark):
    h = spark.createDataFrame([(datetime(2026, 8, 9, i), i % 5) for i in range(20)], "hour timestamp, available_bikes long")
    t = SE.history_tail(h, 6).orderBy("hour").collect()
    assert [r.hour.hour for r in t] == list(range(14, 20)) and {r.chart_max for r in t} == {4}
    with pytest.raises(ValueError):
        SE.history_tail(h, 7)


# ---- catalog (F11) ---------------------------------------------------------------------------------


def test_catalog_count_precedence_and_estimates(spark):
    rows = [
        ("traffic-lights", 1, "svc_sig", None, datetime(2009, 1, 1, tzinfo=UTC), None, 80276, 100, 40),
        ("motor-traffic", 3, "svc_road", "layer_road", datetime(2026, 7, 25, 22, 15, tzinfo=UTC), 15, 829, 10, 15),
        ("cycle-counters", 4, "svc_cyc", "layer_cyc", datetime(2020, 1, 17, tzinfo=UTC), 5, 359, 0, 25),
        ("bike-share", 5, "svc_bike", "layer_bikes", datetime(2019, 7, 26, 9, 0, 43, 213000, tzinfo=UTC), 5, 360, 10, 30),
    ]
    src = sources_df(spark, rows)
    counts = spark.createDataFrame([("bike-share", 360)], "source string, streams long")
    est = spark.createDataFrame([(210118023,)], "estimated_rows long")
    cat = {r.source: r for r in C.source_catalog(src, counts, est, datetime(2026, 8, 9, tzinfo=UTC)).collect()}
    assert cat["traffic-lights"].stream_count == 100 and cat["traffic-lights"].estimated_rows is None
    assert cat["cycle-counters"].stream_count == 0 and cat["cycle-counters"].count_status == "live"
    assert cat["motor-traffic"].estimated_rows == 10 * 1351
    assert cat["bike-share"].estimated_rows == 210118023
    years = {r.year: r for r in C.annual_capacity(C.source_catalog(src, counts, est, datetime(2026, 8, 9, tzinfo=UTC)), [2018, 2026]).collect()}
    assert years[2018].active_sources == 1 and years[2018].annual_capacity == 0.0 and years[2026].domains == 6


# ---- map layers (F7, F8) ---------------------------------------------------------------------------


def features_df(spark, rows):
    return spark.createDataFrame(rows, schemas.FEATURES)


def test_centroids_any_depth(spark):
    f = features_df(spark, [
        ("traffic", "traffic/2026-08-01/page-1", 0, "a", "Polygon", "[[[9.8, 53.2], [10.4, 53.3], [10.1, 53.7]]]", {}),
        ("traffic", "traffic/2026-08-01/page-1", 1, "b", "Polygon", "[[[0,0],[4,0],[4,4],[0,4],[0,0]]]", {}),
        ("traffic", "traffic/2026-08-01/page-1", 2, "c", "Point", "[10.0, 53.5, 12.0]", {}),
        ("traffic", "traffic/2026-08-01/page-1", 3, "d", "Point", "[]", {}),
        ("traffic", "traffic/2026-08-01/page-1", 4, "e", None, None, {}),
        ("traffic", "traffic/2026-08-01/page-1", 5, "f", "MultiPolygon", "[[[[1,1],[3,3]]],[[[5,5],[7,7]]]]", {}),
        ("traffic", "traffic/2026-08-01/page-1", 6, "g", "GeometryCollection", "[[[[[[1, 2], [3, 4, 9]]]]], [[5e0, 6]]]", {}),
        ("traffic", "traffic/2026-08-01/page-1", 7, "h", "Point", '["[1,2]", 3]', {}),
        ("traffic", "traffic/2026-08-01/page-1", 8, "i", "Point", "[[1, 2], [3", {}),
    ])
    c = {r.position: r for r in G.feature_centroids(f).collect()}
    assert round(c[0].longitude, 6) == 10.1 and round(c[0].latitude, 6) == 53.4
    assert (c[1].longitude, c[1].latitude, c[1].vertices) == (1.6, 1.6, 5)
    assert (c[2].longitude, c[2].latitude) == (10.0, 53.5)
    assert c[3].vertices == 0 and c[3].longitude is None and c[4].vertices == 0
    assert (c[5].longitude, c[5].vertices) == (4.0, 4)
    assert (c[6].longitude, c[6].latitude, c[6].vertices) == (3.0, 4.0, 3)
    assert c[7].vertices == 0 and c[8].vertices == 0


def test_traffic_and_transit_normalisers(spark):
    f = features_df(spark, [
        ("traffic", "t/1/page-1", 0, None, "Point", "[10, 53]", {"titel": "", "ort": "Ring 3", "type": "FULL CLOSURE", "meldung": "", "description": "until May", "fid": ""}),
        ("traffic", "t/1/page-1", 1, "", "Point", "[10, 53]", {"art": "Stau nach Sperrung", "id": "x1"}),
        ("traffic", "t/1/page-1", 2, "k", "Point", "[10, 53]", {"art": "", "typ": "Stau"}),
        ("traffic", "t/1/page-1", 3, "k2", "Point", "[10, 53]", {"lage": "gesperrt"}),
        ("transit", "s/1/page-1", 0, None, "Point", "[10, 53]", {"name": "", "bezeichnung": "Pier", "mode": "ferry", "linie": "62;;73", "halte_id": "", "id": "p"}),
        ("transit", "s/1/page-1", 1, "s2", "Point", "[10, 53]", {"linien": "U1; ,S3,", "abfahrten": "12.0"}),
        ("transit", "s/1/page-1", 2, "s3", "Point", "[10, 53]", {"lines": '[1, " U2"]', "departures": " 7 "}),
        ("transit", "s/1/page-1", 3, "s4", "Point", "[]", {"name": "gone"}),
    ])
    t = {r.position: r for r in G.traffic_events(f).collect()}
    assert (t[0].status, t[0].title, t[0].id, t[0].description) == ("closure", "Ring 3", "traffic", "until May")
    assert (t[1].status, t[1].id, t[1].title) == ("closure", "x1", "City")
    assert t[2].status == "congestion" and t[3].status == "construction"
    s = {r.position: r for r in G.transit_stops(f).collect()}
    assert (s[0].name, s[0].lines, s[0].departures, s[0].mode) == ("Pier", ["62", "73"], 0, "ferry")
    assert s[1].lines == ["U1", "S3"] and s[1].departures is None and s[1].name == "transit stop"
    assert s[2].lines == ["1", " U2"] and s[2].departures == 7
    assert 3 not in s


def test_viewport_and_clusters(spark):
    pts = spark.createDataFrame(
        [(1, 10.0, 53.55), (2, 10.0001, 53.5501), (3, 9.5, 53.0), (4, 10.35, 53.75)],
        "id long, longitude double, latitude double",
    )
    v = {r.box: r.stations for r in G.viewport_counts(pts).collect()}
    assert v == {"city": 3, "centre": 2}
    cl = G.point_clusters(pts).where("zoom = 13 and id is null").collect()
    assert len(cl) == 1 and cl[0].point_count == 2 and cl[0].size_class == "small"
    assert G.point_clusters(pts).where("zoom = 14").count() == 4
    ez = G.cluster_expansion_zoom(pts).where("zoom = 9").collect()
    assert all(9 < r.expansion_zoom <= 14 for r in ez)


def test_alerts_order_and_cut(spark):
    traffic = spark.createDataFrame(
        [("c", i, f"t{i}", "closure", f"title{i}", f"text{i}") for i in range(5)],
        "collection string, position int, id string, status string, title string, description string",
    )
    stations = spark.createDataFrame(
        [(i, f"n{i}", 0, datetime(2026, 8, 9, 8, 0), "empty" if i % 2 else "stale") for i in range(5)],
        "id long, name string, available_bikes int, observed_at timestamp, status string",
    )
    a = G.operational_alerts(traffic, stations).orderBy("alert_position").collect()
    assert [r.type for r in a] == ["closure"] * 3 + ["stale", "empty", "stale"]
    assert a[3].detail == "0 bikes · 10:00"
    one = G.operational_alerts(traffic.limit(1), stations).collect()
    assert len(one) == 5


def test_newest_rows_are_the_same_for_every_count(spark):
    rows = spark.createDataFrame([(None, 1, datetime(2026, 8, 9)), (None, 2, None), ("a", 3, None)], "source string, observation_id long, observed_at timestamp")
    for n in (2, 1000, 1001, 5000):
        got = SE.newest_per_key(rows, ["source"], n, "observed_at", "observation_id").collect()
        assert sorted((r.observation_id, r.rank) for r in got) == [(1, 1), (2, 2), (3, 1)]


def test_time_range_prunes_by_utc_month(spark):
    late = (1, "bike-share", 7, "3", "2026-05-31T23:00:00Z", None, None, "2026-06-02T00:00:00Z")
    early = (2, "bike-share", 7, "3", "2026-06-01T01:00:00Z", None, None, "2026-06-02T00:00:00Z")
    silver = LH.compact(bronze_df(spark, [late, early]))
    east, west = timezone(timedelta(hours=2)), timezone(timedelta(hours=-2))
    assert {r.observation_id for r in LH.time_range(silver, start=datetime(2026, 6, 1, tzinfo=east)).collect()} == {1, 2}
    assert {r.observation_id for r in LH.time_range(silver, end=datetime(2026, 5, 31, 23, 30, tzinfo=west)).collect()} == {1, 2}


def test_coverage_without_a_valid_channel_is_an_error(spark):
    coverage = spark.createDataFrame([], "source string, coverage_start timestamp, coverage_end timestamp")
    with pytest.raises(Exception, match="no channel of bike-share"):
        C.coverage_estimate(coverage).collect()


def test_a_reading_beyond_every_count_does_not_stop_the_snapshot(spark):
    streams = spark.createDataFrame([stream_row(1, "A", [10.0, 53.58], "1e30", "2026-08-09T09:41:00Z"), stream_row(2, "B", [10.0, 53.58], "4", "2026-08-09T09:41:00Z")], schemas.DATASTREAMS)
    assert {r.id: r.available_bikes for r in ST.station_snapshot(streams, sources_df(spark)).collect()} == {1: None, 2: 4}


def test_layers_document_survives_an_empty_previous_one(spark):
    layers = spark.createDataFrame([("traffic", "t", 0, "a", "b", "c", 1.0, 2.0)], "layer string, collection string, position int, id string, title string, kind string, latitude double, longitude double")
    previous = spark.createDataFrame([("kept", (5.0,))], "provenance string, emissionsModel struct<factor: double>")
    for given, want in ((None, ("new", 1.0)), (previous.limit(0), ("new", 1.0)), (previous, ("kept", 5.0))):
        doc = SV.layers_document(layers, given, "new", {"factor": 1.0}).first()
        assert (doc.provenance, doc.emissionsModel.factor, doc.counts.traffic) == (*want, 1)


# ---- activity -------------------------------------------------------------------------------


def test_turnover_counts_changes_between_readings(spark):
    at = lambda h, m: f"2026-06-01T{h:02}:{m:02}:00Z"
    values = [(1, 5, at(9, 0)), (2, 3, at(9, 10)), (3, 4, at(9, 50)), (4, 1, "2026-06-03T07:00:00Z")]
    rows = [(i, "bike-share", 7, str(v), t, t, None, "2026-06-04T00:00:00Z") for i, v, t in values]
    staged = LH.stage_observations(LH.bike_observations(LH.compact(bronze_df(spark, rows))))
    got = A.station_turnover(staged).orderBy("hour").collect()
    assert [(r.taken, r.returned, r.readings, r.closing_bikes) for r in got] == [(2, 1, 3, 4), (3, 0, 1, 1)]


def test_status_holds_until_the_next_reading(spark):
    values = [(1, '"Free "', "2026-06-01T18:00:00Z"), (2, '"free"', "2026-06-01T21:00:00Z"), (3, '""', "2026-06-03T06:00:00Z")]
    rows = [(i, "ev-charging", 7, v, t, t, None, "2026-06-04T00:00:00Z") for i, v, t in values + [(4, '"x"', "2026-06-03T12:00:00Z")]]
    got = A.status_durations(LH.compact(bronze_df(spark, rows))).orderBy("day", "status").collect()
    assert [(r.day.day, r.status, r.seconds / 3600, r.share) for r in got] == [
        (1, "free", 6, 1), (2, "free", 24, 1), (3, "free", 6, 0.5), (3, "unknown", 6, 0.5)
    ]

"""Nearest places, boxes, outages and station forecasts against plain comparisons and hand-worked values."""

import math
import random
from datetime import datetime, timedelta, timezone

from urbanlake.operators import activity as A
from urbanlake.operators import geo as G
from urbanlake.operators import series as SE
from urbanlake.operators.nearest import nearest_place

START = datetime(2026, 7, 30, tzinfo=timezone.utc)
AS_OF = datetime(2026, 8, 1, tzinfo=timezone.utc)
PLACE = "collection string, position int, title string, latitude double, longitude double"


def metres(a, b):
    (lat1, lon1), (lat2, lon2) = ([math.radians(v) for v in p] for p in (a, b))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6_371_000 * math.asin(math.sqrt(min(1, h)))


def test_nearest_place_equals_a_comparison_of_all_pairs(spark):
    random.seed(1)
    near = lambda: (random.gauss(53.5, 0.1), random.gauss(10, 0.1))
    anywhere = lambda: (random.uniform(-90, 90), random.uniform(-180, 180))
    places = [(f"c{i % 3}", i, f"p{i}", *(anywhere() if i % 4 == 0 else near())) for i in range(300)]
    places += [("c9", 1, "copy", *places[0][3:]), ("c0", 900, "later copy", *places[1][3:]), ("c0", 901, "nowhere", None, None)]
    points = [(i, *(anywhere() if i % 2 else near())) for i in range(120)] + [(500, *places[0][3:]), (501, 53.5, 179.9999), (502, 90.0, 0.0), (503, None, 1.0)]
    points_df = spark.createDataFrame(points, "id long, latitude double, longitude double").repartition(3)
    places_df = spark.createDataFrame(places, PLACE).repartition(3)
    got = {r.id: r for r in nearest_place(points_df, places_df, ["collection", "position"], ["collection", "position", "title"]).collect()}
    assert len(got) == len(points) and got[503].distance_m is None and got[503].title is None
    for i, *at in points[:-1]:
        _, name, number, title = min((metres(at, p[3:]), *p[:3]) for p in places if p[3] is not None)
        assert (got[i].collection, got[i].position, got[i].title) == (name, number, title)
        assert abs(got[i].distance_m - metres(at, places[[p[:2] for p in places].index((name, number))][3:])) < 0.01
    none = nearest_place(points_df, places_df.limit(0), ["collection", "position"], ["title"]).collect()
    assert len(none) == len(points) and {(r.title, r.distance_m) for r in none} == {(None, None)}


def test_a_table_of_boxes_counts_as_a_plain_comparison(spark):
    random.seed(2)
    points = [(random.choice([10.0, 10.5, random.uniform(9, 11)]), random.uniform(53, 54)) for _ in range(400)]
    boxes = [("world", -180.0, 180.0, -90.0, 90.0), ("spot", *(points[0][:1] * 2), *(points[0][1:] * 2)), ("turned", 11.0, 9.0, 53.0, 54.0), ("edge", 10.0, 10.5, 53.0, 54.0)]
    for i in range(200):
        (a, b), (c, d) = (sorted(random.uniform(*r) for _ in range(2)) for r in ((9, 11), (53, 54)))
        boxes.append((f"b{i}", a, b, c, d))
    schema = "box string, min_lon double, max_lon double, min_lat double, max_lat double"
    found = G.viewport_counts(spark.createDataFrame(points, "longitude double, latitude double"), spark.createDataFrame(boxes, schema))
    assert "NestedLoop" not in found._jdf.queryExecution().toString()
    assert {r.box: r.stations for r in found.collect()} == {n: sum(a <= x <= b and c <= y <= d for x, y in points) for n, a, b, c, d in boxes}


def test_outages_within_and_across_days_and_until_now(spark):
    hours = {1: [0, 1, 1, 4, 4.5, 30, 46], 2: [0, 3], 3: [47.5]}
    rows = [("bike-share", c, START + timedelta(hours=h)) for c, times in hours.items() for h in times] + [("ev-charging", 4, START), ("bike-share", 5, None), ("bike-share", 6, AS_OF)]
    silver = spark.createDataFrame(rows, "source string, datastream_id long, observed_at timestamp")
    sources = spark.createDataFrame([("bike-share", 60), ("ev-charging", None)], "source_id string, cadence_minutes int")
    got = {(r.datastream_id, r.outage_start.day, r.minutes, r.outage_end is None, r.due_readings) for r in A.feed_outages(silver, sources, AS_OF).collect()}
    assert got == {(1, 30, 25.5 * 60, False, 25), (1, 31, 16 * 60.0, False, 16), (2, 30, 45 * 60.0, True, 45)}


def test_station_forecasts_of_a_rising_an_empty_and_a_short_series(spark):
    rows = [(1, START + timedelta(hours=i), float(v)) for i, v in enumerate([10, 12, 14, 16, 18, 20])] + [(2, START, 7.0), (2, START, None)]
    readings = spark.createDataFrame(rows, "datastream_id long, observed_at timestamp, numeric_result double")
    got = {(r.datastream_id, r.step): r for r in SE.station_forecasts(spark.range(1, 4), readings, AS_OF).collect()}
    assert len(got) == 36 and {k[0]: (r.mae, r.backtest_points, r.confidence) for k, r in got.items()} == {1: (4.0, 3, 78), 2: (0.0, 0, 98), 3: (0.0, 0, 98)}
    assert [got[1, k].value for k in (1, 12)] == [18, 22] and got[2, 5].value == 7 and got[3, 12].value == 0
    hour = {(i, k): got[i, k].hour.replace(tzinfo=None) for i, k in ((1, 1), (3, 12))}
    assert hour[1, 1].hour == 6 and hour[3, 12].hour == 12

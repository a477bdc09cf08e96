"""The availability model on made-up hourly series."""

import math
from datetime import datetime, timedelta, timezone

from urbanlake.plans.availability import forecast_availability

START = datetime(2026, 7, 1, tzinfo=timezone.utc)
SPLIT = START + timedelta(days=8)


def series(spark, change=0.0):
    """Two stations with a daily rhythm and one that is new; ``change`` alters the last hour."""
    rows = [(s, START + timedelta(hours=h), 10.0 + s + 6 * math.sin(h * math.pi / 12) + (h * 7 % 5)) for s in (1, 2) for h in range(240)]
    rows[-1] = (*rows[-1][:2], rows[-1][2] + change)
    return spark.createDataFrame([*rows, (3, SPLIT, 4.0)], "datastream_id long, hour timestamp, value double")


def test_forecasts_use_earlier_hours_only_and_beat_the_baseline(spark, scratch):
    key = lambda r: (r.datastream_id, r.hour)
    got = {key(r): r for r in forecast_availability(series(spark), SPLIT, f"{scratch}/a").collect()}
    changed = {key(r): r for r in forecast_availability(series(spark, 50.0), SPLIT, f"{scratch}/b").collect()}
    assert len(got) == 2 * 48 + 1 and all(abs(got[k].predicted - changed[k].predicted) < 1e-6 for k in got)
    new = next(r for r in got.values() if r.datastream_id == 3)
    assert new.baseline is None and new.predicted >= 0 and new.actual == 4.0
    errors = spark.read.parquet(f"{scratch}/a/errors").first()
    assert errors.hours == 96 and errors.model_mae < errors.baseline_mae


def test_without_earlier_values_nothing_is_forecast(spark, scratch):
    rows = forecast_availability(series(spark), START, scratch).collect()
    assert len(rows) == 481 and {r.predicted for r in rows} == {None}

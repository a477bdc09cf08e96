"""Declared schemas of every table the library reads or writes; nothing is inferred."""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I, D, B = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.BooleanType()
TS, DATE = T.TimestampType(), T.DateType()


def _struct(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SOURCES = _struct(
    ("source_id", S),
    ("position", I),
    ("service_name", S),
    ("layer_name", S),
    ("coverage_start", TS),
    ("cadence_minutes", I),
    ("verified_stream_count", L),
    ("refreshed_stream_count", L),
    ("sample_target", I),
)

THING = _struct(("description", S), ("locations", T.ArrayType(T.ArrayType(D))))
LATEST = T.ArrayType(_struct(("result", S), ("phenomenon_time", S)))

DATASTREAMS = _struct(
    ("datastream_id", L),
    ("name", S),
    ("phenomenon_time", S),
    ("service_name", S),
    ("layer_name", S),
    ("thing", THING),
    ("latest", LATEST),
)

# A raw observation record as it lands in a bronze file (one JSON object per line).
RAW_RECORD = _struct(
    ("observation_id", L),
    ("source", S),
    ("datastream_id", L),
    ("result", S),
    ("phenomenon_time", S),
    ("result_time", S),
    ("parameters", S),
    ("ingested_at", S),
)

# Landed records together with the file each one landed in.
LANDED = _struct(*[(f.name, f.dataType) for f in RAW_RECORD.fields], ("file_path", S))

# Bronze as read back: raw fields, source and request window from the folder path.
BRONZE = _struct(
    *[(f.name, f.dataType) for f in RAW_RECORD.fields],
    ("window_year", I),
    ("window_month", I),
)

SILVER = _struct(
    ("observation_id", L),
    ("source", S),
    ("datastream_id", L),
    ("result", S),
    ("numeric_result", D),
    ("observed_at", TS),
    ("observed_until", TS),
    ("received_at", TS),
    ("ingested_at", TS),
    ("year", I),
    ("month", I),
)

FEATURES = _struct(
    ("layer", S),
    ("collection", S),
    ("position", I),
    ("feature_id", S),
    ("geometry_type", S),
    ("coordinates", S),
    ("properties", T.MapType(S, S)),
)

BACKFILL_REQUESTS = _struct(
    ("request_id", L),
    ("source", S),
    ("start_date", DATE),
    ("end_date", DATE),
    ("station_limit", I),
    ("overwrite", B),
    ("requested_at", TS),
)

FINISHED_WINDOWS = _struct(
    ("datastream_id", L),
    ("source", S),
    ("window_start", DATE),
    ("window_end", DATE),
    ("row_count", L),
    ("truncated", B),
    ("finished_at", TS),
)

# Responses of the sensor API; only the first page of a window names it.
RECORDED_PAGES = _struct(
    ("page_url", S),
    ("source", S),
    ("datastream_id", L),
    ("window_start", DATE),
    ("window_end", DATE),
    ("body", S),
)

TABLES = {
    "sources": SOURCES,
    "datastreams": DATASTREAMS,
    "landed_observations": LANDED,
    "features": FEATURES,
    "backfill_requests": BACKFILL_REQUESTS,
    "finished_windows": FINISHED_WINDOWS,
    "recorded_pages": RECORDED_PAGES,
}

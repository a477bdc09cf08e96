"""Reference SQL of the named queries, for checking them against an independent engine.

Each constant is one DuckDB statement over views named after the tables
(``landed_observations``, ``datastreams``, ``sources``, ...). They state what the Spark
queries in ``queries.py`` return, in plain SQL, without sharing any of their code. Times
are compared as UTC instants; rounding is spelled out where engines differ.
"""

from __future__ import annotations

# An ISO-8601 instant (date and time, optional fraction and zone).
_ISO = r"\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?"


def _instant(x: str) -> str:
    return f"(CASE WHEN regexp_full_match({x}, '{_ISO}') THEN TRY_CAST({x} AS TIMESTAMPTZ) END)"


def _utc(x: str) -> str:
    return f"({x} AT TIME ZONE 'UTC')"


def _hour(x: str) -> str:
    return f"(date_trunc('hour', {_utc(x)}) AT TIME ZONE 'UTC')"


def _secs(x: str) -> str:
    return f"CAST(floor(epoch_us({x}) / 1000000.0) AS BIGINT)"


def _round2(x: str) -> str:
    return f"round({x}, 2)"


_START = "split_part(phenomenon_time, '/', 1)"
_END = "(CASE WHEN contains(phenomenon_time, '/') THEN substr(phenomenon_time, strpos(phenomenon_time, '/') + 1) ELSE phenomenon_time END)"
_TEXT = """(CASE WHEN result IS NULL OR result = 'null' THEN NULL
      WHEN regexp_full_match(result, '".*"') THEN substr(result, 2, length(result) - 2)
      ELSE result END)"""
_NUMBER = r"""(CASE WHEN regexp_full_match(result, '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?') THEN TRY_CAST(result AS DOUBLE)
      WHEN regexp_full_match(result, '"-?\d+(\.\d+)?"') THEN TRY_CAST(substr(result, 2, length(result) - 2) AS DOUBLE) END)"""

BRONZE_CTE = """bronze AS (
  SELECT observation_id,
         NULLIF(regexp_extract(file_path, 'source=([^/]+)', 1), '') AS source,
         datastream_id, result, phenomenon_time, result_time, parameters, ingested_at,
         TRY_CAST(NULLIF(regexp_extract(file_path, 'year=(\\d+)', 1), '') AS INTEGER) AS window_year,
         TRY_CAST(NULLIF(regexp_extract(file_path, 'month=(\\d+)', 1), '') AS INTEGER) AS window_month
  FROM landed_observations
)"""

TYPED_CTE = f"""typed AS (
  SELECT CAST(observation_id AS BIGINT) AS observation_id, source, CAST(datastream_id AS BIGINT) AS datastream_id,
         {_TEXT} AS result,
         {_NUMBER} AS numeric_result,
         {_instant(_START)} AS observed_at,
         {_instant(_END)} AS observed_until,
         {_instant('result_time')} AS received_at,
         {_instant('ingested_at')} AS ingested_at
  FROM bronze
)"""

SILVER_CTE = f"""{BRONZE_CTE},
{TYPED_CTE},
silver AS (
  SELECT observation_id, source, datastream_id, result, numeric_result, observed_at, observed_until,
         received_at, ingested_at,
         CAST(year({_utc('observed_at')}) AS INTEGER) AS year, CAST(month({_utc('observed_at')}) AS INTEGER) AS month
  FROM typed
  QUALIFY row_number() OVER (PARTITION BY source, observation_id ORDER BY ingested_at DESC NULLS LAST,
          received_at DESC NULLS LAST, observed_at DESC NULLS LAST, observed_until DESC NULLS LAST,
          datastream_id DESC NULLS LAST, result DESC NULLS LAST) = 1
)"""

STAGED_CTE = f"""{SILVER_CTE},
bikes AS (
  SELECT observation_id, datastream_id,
         CASE WHEN round_even(numeric_result, 0) BETWEEN -2147483648 AND 2147483647
              THEN CAST(round_even(numeric_result, 0) AS INTEGER) END AS available_bikes,
         observed_at, received_at, ingested_at, year, month
  FROM silver WHERE source = 'bike-share'
),
staged AS (
  SELECT observation_id, datastream_id, available_bikes, observed_at, received_at, ingested_at,
         {_hour('observed_at')} AS observed_hour,
         {_secs('received_at')} - {_secs('observed_at')} AS source_latency_seconds
  FROM bikes
  WHERE observation_id IS NOT NULL AND datastream_id IS NOT NULL AND available_bikes >= 0
)"""

MART_CTE = f"""{STAGED_CTE},
mart AS (
  SELECT observed_hour, datastream_id, count(*) AS observation_count,
         {_round2('avg(available_bikes)')} AS avg_available_bikes,
         min(available_bikes) AS min_available_bikes, max(available_bikes) AS max_available_bikes,
         {_round2('avg(source_latency_seconds)')} AS avg_source_latency_seconds
  FROM staged GROUP BY observed_hour, datastream_id
)"""

TAGGED_CTE = """tagged AS (
  SELECT d.*, s.source_id AS source
  FROM datastreams d JOIN sources s
    ON d.service_name = s.service_name AND (s.layer_name IS NULL OR s.layer_name = d.layer_name)
)"""

BRONZE_SCAN_SQL = f"WITH {BRONZE_CTE} SELECT * FROM bronze"

TYPED_OBSERVATIONS_SQL = f"""WITH {BRONZE_CTE}, {TYPED_CTE}
SELECT observation_id, source, datastream_id, result, numeric_result, observed_at, observed_until, received_at,
       ingested_at, CAST(year({_utc('observed_at')}) AS INTEGER) AS year, CAST(month({_utc('observed_at')}) AS INTEGER) AS month
FROM typed"""

COMPACT_SILVER_SQL = f"WITH {SILVER_CTE} SELECT * FROM silver"

DEDUP_OBSERVATIONS_SQL = f"""WITH {BRONZE_CTE}
SELECT observation_id, source, datastream_id, result, phenomenon_time, result_time, parameters, ingested_at
FROM bronze
QUALIFY row_number() OVER (PARTITION BY source, observation_id ORDER BY {_instant('ingested_at')} DESC NULLS LAST,
        {_instant('result_time')} DESC NULLS LAST, {_instant(_START)} DESC NULLS LAST, {_instant(_END)} DESC NULLS LAST,
        datastream_id DESC NULLS LAST, {_TEXT} DESC NULLS LAST, result DESC NULLS LAST, phenomenon_time DESC NULLS LAST,
        result_time DESC NULLS LAST, parameters DESC NULLS LAST) = 1"""

BIKE_OBSERVATIONS_SQL = f"WITH {STAGED_CTE} SELECT * FROM bikes"

STAGED_BIKE_OBSERVATIONS_SQL = f"WITH {STAGED_CTE} SELECT * FROM staged"

HOURLY_STATION_AVAILABILITY_SQL = f"WITH {MART_CTE} SELECT * FROM mart"

QUALITY_CHECK_SQL = f"""WITH {SILVER_CTE},
r AS (
  SELECT count(*) AS rows,
         count(*) FILTER (WHERE observation_id IS NULL OR datastream_id IS NULL OR source IS NULL) AS missing_keys,
         count(*) - (SELECT count(*) FROM (SELECT DISTINCT source, observation_id FROM silver
                                          WHERE source IS NOT NULL AND observation_id IS NOT NULL)) AS duplicate_ids,
         count(*) FILTER (WHERE source = 'bike-share' AND numeric_result < 0) AS negative_values,
         count(*) FILTER (WHERE observed_at IS NULL) AS invalid_timestamps,
         count(DISTINCT source) AS sources,
         min(observed_at) AS first_observation, max(observed_at) AS last_observation
  FROM silver
)
SELECT CAST(rows AS BIGINT) AS rows, CAST(missing_keys AS BIGINT) AS missing_keys,
       CAST(duplicate_ids AS BIGINT) AS duplicate_ids, CAST(negative_values AS BIGINT) AS negative_values,
       CAST(invalid_timestamps AS BIGINT) AS invalid_timestamps, CAST(sources AS BIGINT) AS sources,
       first_observation, last_observation,
       missing_keys = 0 AND duplicate_ids = 0 AND negative_values = 0 AND invalid_timestamps = 0 AS passed
FROM r"""

QUALITY_BY_SOURCE_MONTH_SQL = f"""WITH {SILVER_CTE}
SELECT source, year, month, count(*) AS rows,
       count(*) FILTER (WHERE observation_id IS NULL OR datastream_id IS NULL) AS missing_keys,
       count(*) - count(DISTINCT observation_id) AS duplicate_ids,
       count(*) FILTER (WHERE source = 'bike-share' AND numeric_result < 0) AS negative_values,
       count(*) FILTER (WHERE observed_at IS NULL) AS invalid_timestamps,
       (count(*) FILTER (WHERE observation_id IS NULL OR datastream_id IS NULL)) = 0
         AND count(*) - count(DISTINCT observation_id) = 0
         AND (count(*) FILTER (WHERE source = 'bike-share' AND numeric_result < 0)) = 0
         AND (count(*) FILTER (WHERE observed_at IS NULL)) = 0 AS passed
FROM silver GROUP BY source, year, month"""

MODEL_TESTS_SQL = f"""WITH {MART_CTE}
SELECT 'staging' AS model, 'observation_id' AS "column", 'unique' AS test,
       CAST((SELECT count(*) FROM (SELECT observation_id FROM staged WHERE observation_id IS NOT NULL
             GROUP BY observation_id HAVING count(*) > 1)) AS BIGINT) AS failures
UNION ALL SELECT 'staging', 'observation_id', 'not_null', CAST(count(*) FILTER (WHERE observation_id IS NULL) AS BIGINT) FROM staged
UNION ALL SELECT 'staging', 'datastream_id', 'not_null', CAST(count(*) FILTER (WHERE datastream_id IS NULL) AS BIGINT) FROM staged
UNION ALL SELECT 'staging', 'observed_at', 'not_null', CAST(count(*) FILTER (WHERE observed_at IS NULL) AS BIGINT) FROM staged
UNION ALL SELECT 'staging', 'available_bikes', 'not_null', CAST(count(*) FILTER (WHERE available_bikes IS NULL) AS BIGINT) FROM staged
UNION ALL SELECT 'mart', 'observed_hour', 'not_null', CAST(count(*) FILTER (WHERE observed_hour IS NULL) AS BIGINT) FROM mart
UNION ALL SELECT 'mart', 'datastream_id', 'not_null', CAST(count(*) FILTER (WHERE datastream_id IS NULL) AS BIGINT) FROM mart"""

TIME_RANGE_FILTER_SQL = f"""WITH {SILVER_CTE}
SELECT * FROM silver
WHERE observed_at >= TIMESTAMPTZ '2026-06-01 00:00:00+00' AND observed_at < TIMESTAMPTZ '2026-07-01 00:00:00+00'"""

SOURCE_VOLUME_DAILY_SQL = f"""WITH {SILVER_CTE}
SELECT source, CAST({_utc('observed_at')} AS DATE) AS day, count(*) AS rows, count(DISTINCT datastream_id) AS channels,
       count(numeric_result) AS numeric_rows, count(*) FILTER (WHERE result IS NULL) AS null_results,
       avg(numeric_result) AS mean_value
FROM silver WHERE observed_at IS NOT NULL GROUP BY ALL"""

FRESHNESS_AGE_SQL = f"""WITH {SILVER_CTE},
l AS (SELECT source, max(observed_at) AS latest_observation FROM silver WHERE observed_at IS NOT NULL GROUP BY source),
a AS (SELECT *, greatest(0, CAST(floor((epoch_us(TIMESTAMPTZ '2026-08-01 00:00:00+00') - epoch_us(latest_observation))
                                        / 1000000.0) AS BIGINT)) AS s FROM l)
SELECT source, latest_observation,
       CAST(CASE WHEN s < 60 THEN s WHEN s < 3600 THEN s // 60 ELSE s // 3600 END AS BIGINT) AS age_value,
       CASE WHEN s < 60 THEN 'seconds' WHEN s < 3600 THEN 'minutes' ELSE 'hours' END AS age_unit
FROM a"""

STREAM_COMPLETENESS_SQL = f"""WITH {SILVER_CTE},
d AS (SELECT source, datastream_id, CAST({_utc('observed_at')} AS DATE) AS day, count(*) AS observed
      FROM silver WHERE observed_at IS NOT NULL GROUP BY ALL)
SELECT d.source, d.datastream_id, d.day, d.observed, CAST(1440 // s.cadence_minutes AS BIGINT) AS expected,
       d.observed / (1440 // s.cadence_minutes) AS completeness
FROM d JOIN sources s ON s.source_id = d.source WHERE s.cadence_minutes IS NOT NULL"""

RECENT_OBSERVATIONS_SQL = f"""WITH {SILVER_CTE}
SELECT * FROM (
  SELECT source, datastream_id, observation_id, observed_at, numeric_result,
         CAST(row_number() OVER (PARTITION BY source, datastream_id
              ORDER BY observed_at DESC NULLS LAST, observation_id DESC NULLS LAST) AS INTEGER) AS rank
  FROM silver) WHERE rank <= 288"""

HOURLY_HISTORY_LIVE_SQL = f"""WITH {SILVER_CTE}
SELECT {_hour('observed_at')} AS hour, CAST(floor(avg(coalesce(numeric_result, 0)) + 0.5) AS BIGINT) AS available_bikes,
       count(*) AS observations
FROM silver WHERE source = 'bike-share' AND observed_at IS NOT NULL GROUP BY 1"""

STREAM_CATALOG_SCAN_SQL = f"""WITH {TAGGED_CTE}
SELECT datastream_id, source, name, service_name, layer_name FROM tagged"""

STREAM_COUNTS_SQL = f"""WITH {TAGGED_CTE}
SELECT s.source_id AS source, CAST(count(t.datastream_id) AS BIGINT) AS streams
FROM sources s LEFT JOIN tagged t ON t.source = s.source_id GROUP BY s.source_id"""

FIRST_STREAMS_SQL = f"""WITH {TAGGED_CTE}
SELECT * FROM (SELECT source, datastream_id,
                      CAST(row_number() OVER (PARTITION BY source ORDER BY datastream_id) AS INTEGER) AS rank
               FROM tagged) WHERE rank <= 5"""

STREAM_COVERAGE_CTE = f"""{TAGGED_CTE},
coverage AS (
  SELECT datastream_id, source, {_instant(_START)} AS coverage_start,
         {_instant("substr(phenomenon_time, strpos(phenomenon_time, '/') + 1)")} AS coverage_end
  FROM tagged WHERE contains(phenomenon_time, '/')
)"""

STREAM_COVERAGE_SQL = f"""WITH {STREAM_COVERAGE_CTE}
SELECT * FROM coverage WHERE coverage_start IS NOT NULL AND coverage_end IS NOT NULL"""

COVERAGE_ESTIMATE_SQL = f"""WITH {STREAM_COVERAGE_CTE}
SELECT min(coverage_start) AS first_observation, max(coverage_end) AS newest_observation,
       CAST(sum(greatest(0, floor((epoch_us(coverage_end) - epoch_us(coverage_start)) / 300000000.0))) AS BIGINT)
         AS estimated_rows
FROM coverage WHERE coverage_start IS NOT NULL AND coverage_end IS NOT NULL AND source = 'bike-share'"""

CADENCE_ESTIMATE_SQL = f"""WITH {TAGGED_CTE},
c AS (SELECT s.source_id AS source, count(t.datastream_id) AS streams FROM sources s
      LEFT JOIN tagged t ON t.source = s.source_id GROUP BY s.source_id)
SELECT c.source, CAST(c.streams AS BIGINT) AS streams,
       CAST(CASE WHEN s.cadence_minutes IS NOT NULL THEN c.streams * greatest(0, floor(
         (epoch_us(TIMESTAMPTZ '2026-08-01 00:00:00+00') - epoch_us(s.coverage_start))
         / (s.cadence_minutes * 60000000.0))) END AS BIGINT) AS estimated_rows
FROM c JOIN sources s ON s.source_id = c.source"""

_VALID_REQUESTS = """valid AS (
  SELECT r.*, coalesce(r.end_date, CAST(r.requested_at AT TIME ZONE 'UTC' AS DATE)) AS end_at
  FROM backfill_requests r
  WHERE r.source IN (SELECT source_id FROM sources)
    AND coalesce(r.end_date, CAST(r.requested_at AT TIME ZONE 'UTC' AS DATE)) > r.start_date
),
windows AS (
  SELECT request_id, source,
         CAST(greatest(start_date, m) AS DATE) AS window_start,
         CAST(least(end_at, m + INTERVAL 1 MONTH) AS DATE) AS window_end,
         station_limit, overwrite
  FROM valid, unnest(generate_series(date_trunc('month', start_date), date_trunc('month', end_at - 1), INTERVAL 1 MONTH)) AS g(m)
)"""

MONTH_WINDOWS_SQL = f"""WITH {_VALID_REQUESTS}
SELECT request_id, window_start, window_end FROM windows"""

_PLAN = f"""{TAGGED_CTE},
{_VALID_REQUESTS},
ranked AS (SELECT source, datastream_id, row_number() OVER (PARTITION BY source ORDER BY datastream_id) AS rn FROM tagged),
plan AS (
  SELECT w.request_id, w.source, k.datastream_id, w.window_start, w.window_end, w.overwrite
  FROM windows w JOIN ranked k ON k.source = w.source
   AND (w.station_limit IS NULL OR w.station_limit <= 0 OR k.rn <= w.station_limit)
)"""

BACKFILL_PLAN_SQL = f"""WITH {_PLAN}
SELECT request_id, source, datastream_id, window_start, window_end FROM plan"""

PENDING_WINDOWS_SQL = f"""WITH {_PLAN}
SELECT p.request_id, p.source, p.datastream_id, p.window_start, p.window_end FROM plan p
WHERE p.overwrite OR NOT EXISTS (
  SELECT 1 FROM finished_windows f
  WHERE NOT f.truncated AND f.datastream_id = p.datastream_id AND f.source = p.source
    AND f.window_start <= p.window_start AND f.window_end >= p.window_end)"""

CHARGE_POINT_UTILISATION_SQL = f"""
WITH one AS (
  SELECT datastream_id, CAST(observed_at AS TIMESTAMP) AS b, coalesce(nullif(lower(trim(result)), ''), 'unknown') AS status
  FROM ({COMPACT_SILVER_SQL}) WHERE source = 'ev-charging' AND observed_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY datastream_id, observed_at ORDER BY observation_id DESC NULLS LAST) = 1),
held AS (SELECT *, lead(b) OVER (PARTITION BY datastream_id ORDER BY b) AS e FROM one),
days AS (SELECT *, unnest(generate_series(date_trunc('day', b)::TIMESTAMP, e, INTERVAL 1 DAY)) AS d FROM held WHERE e IS NOT NULL),
spent AS (
  SELECT datastream_id, CAST(d AS DATE) AS day, status, sum(epoch_us(least(e, d + INTERVAL 1 DAY)) - epoch_us(greatest(b, d))) AS us
  FROM days GROUP BY ALL HAVING us > 0)
SELECT datastream_id, day, status, us / 1e6 AS seconds, us / sum(us) OVER (PARTITION BY datastream_id, day) AS share FROM spent"""

COUNTER_HOURLY_VOLUME_SQL = f"""
WITH one AS (
  SELECT * FROM ({COMPACT_SILVER_SQL})
  WHERE source IN ('motor-traffic', 'cycle-counters') AND observed_at IS NOT NULL AND numeric_result IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY source, datastream_id, observed_at ORDER BY received_at DESC NULLS LAST, observation_id DESC NULLS LAST) = 1)
SELECT source, datastream_id, date_trunc('hour', observed_at) AS hour, sum(numeric_result) AS volume, count(*) AS intervals,
  CAST(60 AS DOUBLE) / any_value(cadence_minutes) AS expected_intervals
FROM one LEFT JOIN sources ON source_id = source GROUP BY 1, 2, 3"""

STATION_TURNOVER_SQL = f"""
WITH moved AS (
  SELECT *, available_bikes - lag(available_bikes) OVER (PARTITION BY datastream_id ORDER BY observed_at, observation_id) AS change
  FROM ({STAGED_BIKE_OBSERVATIONS_SQL}) WHERE observed_at IS NOT NULL)
SELECT datastream_id, observed_hour AS hour, CAST(coalesce(sum(greatest(-change, 0)), 0) AS BIGINT) AS taken,
  CAST(coalesce(sum(greatest(change, 0)), 0) AS BIGINT) AS returned, count(*) AS readings,
  last(available_bikes ORDER BY observed_at, observation_id) AS closing_bikes
FROM moved GROUP BY 1, 2"""

FEED_OUTAGES_SQL = f"""
WITH gaps AS (
  SELECT source, datastream_id, cadence_minutes, observed_at AS outage_start,
    lead(observed_at) OVER (PARTITION BY source, datastream_id ORDER BY observed_at) AS outage_end,
    (epoch_us(coalesce(outage_end, TIMESTAMPTZ '2026-08-01 00:00:00+00')) - epoch_us(observed_at)) / 6e7 AS minutes
  FROM ({COMPACT_SILVER_SQL}) JOIN sources ON source_id = source
  WHERE cadence_minutes IS NOT NULL AND observed_at < TIMESTAMPTZ '2026-08-01 00:00:00+00')
SELECT source, datastream_id, outage_start, outage_end, minutes, CAST(floor(minutes / cadence_minutes) AS BIGINT) AS due_readings
FROM gaps WHERE minutes > 180"""

COUNTER_USUAL_VOLUME_SQL = f"""
WITH flows AS (
  SELECT source, datastream_id, hour, CAST(isodow(timezone('Europe/Berlin', hour)) AS INTEGER) AS weekday,
    CAST(hour(timezone('Europe/Berlin', hour)) AS INTEGER) AS local_hour, volume / intervals AS flow
  FROM ({COUNTER_HOURLY_VOLUME_SQL}))
SELECT *, median(flow) OVER alike AS usual_flow, count(*) OVER alike AS hours, flow / nullif(median(flow) OVER alike, 0) AS ratio
FROM flows WINDOW alike AS (PARTITION BY source, datastream_id, weekday, local_hour)"""

ALL = {
    "feed_outages": FEED_OUTAGES_SQL,
    "counter_usual_volume": COUNTER_USUAL_VOLUME_SQL,
    "charge_point_utilisation": CHARGE_POINT_UTILISATION_SQL,
    "counter_hourly_volume": COUNTER_HOURLY_VOLUME_SQL,
    "station_turnover": STATION_TURNOVER_SQL,
    "bronze_scan": BRONZE_SCAN_SQL,
    "typed_observations": TYPED_OBSERVATIONS_SQL,
    "compact_silver": COMPACT_SILVER_SQL,
    "dedup_observations": DEDUP_OBSERVATIONS_SQL,
    "bike_observations": BIKE_OBSERVATIONS_SQL,
    "staged_bike_observations": STAGED_BIKE_OBSERVATIONS_SQL,
    "hourly_station_availability": HOURLY_STATION_AVAILABILITY_SQL,
    "quality_check": QUALITY_CHECK_SQL,
    "quality_by_source_month": QUALITY_BY_SOURCE_MONTH_SQL,
    "model_tests": MODEL_TESTS_SQL,
    "time_range_filter": TIME_RANGE_FILTER_SQL,
    "source_volume_daily": SOURCE_VOLUME_DAILY_SQL,
    "freshness_age": FRESHNESS_AGE_SQL,
    "stream_completeness": STREAM_COMPLETENESS_SQL,
    "recent_observations": RECENT_OBSERVATIONS_SQL,
    "hourly_history_live": HOURLY_HISTORY_LIVE_SQL,
    "stream_catalog_scan": STREAM_CATALOG_SCAN_SQL,
    "stream_counts": STREAM_COUNTS_SQL,
    "first_streams": FIRST_STREAMS_SQL,
    "stream_coverage": STREAM_COVERAGE_SQL,
    "coverage_estimate": COVERAGE_ESTIMATE_SQL,
    "cadence_estimate": CADENCE_ESTIMATE_SQL,
}

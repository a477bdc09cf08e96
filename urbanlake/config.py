"""Defaults of the city model: thresholds, bounds, name prefixes and property aliases.

Every operator takes these as keyword parameters; the values here are only the defaults.
"""

from __future__ import annotations

# Source id of the bike-share feed, the one whose readings are available bikes.
BIKE_SOURCE = "bike-share"
CHARGING_SOURCE = "ev-charging"
COUNTER_SOURCES = ("motor-traffic", "cycle-counters")

# Station status thresholds: older than this many minutes is stale, at most LOW_BIKES is low.
STALE_MINUTES = 180
LOW_BIKES = 2

# Region bounds, checked in this order: south below, north above, west below, east above.
REGION_SOUTH_LAT = 53.51
REGION_NORTH_LAT = 53.61
REGION_WEST_LON = 9.94
REGION_EAST_LON = 10.06

# Prefix that bike-station descriptions carry before the station name.
STATION_PREFIX = "Bikeshare-Station "

# Map viewport boxes: name, min lon, max lon, min lat, max lat.
VIEWPORT_BOXES = (
    ("city", 9.69, 10.35, 53.38, 53.75),
    ("centre", 9.94, 10.06, 53.51, 53.61),
)

# Point clustering: cluster radius in pixels, tile size, zooms shown, last clustered zoom.
CLUSTER_RADIUS_PX = 44
TILE_SIZE_PX = 512
CLUSTER_ZOOMS = tuple(range(9, 15))
CLUSTER_MAX_ZOOM = 13

# Property aliases of traffic notices, in priority order.
TRAFFIC_KIND_KEYS = ("art", "typ", "type")
TRAFFIC_TITLE_KEYS = ("strasse", "title", "titel", "ort")
TRAFFIC_TEXT_KEYS = ("beschreibung", "description", "lage", "meldung")
TRAFFIC_START_KEYS = ("beginn", "start", "von")
TRAFFIC_END_KEYS = ("ende", "end", "bis")
TRAFFIC_ID_KEYS = ("id", "fid")
# Substrings that classify a lower-cased traffic kind.
CLOSURE_WORDS = ("sperr", "closure", "gesperrt")
CONGESTION_WORDS = ("stau", "congestion", "stockend")

# Property aliases of transit stops, in priority order.
TRANSIT_ID_KEYS = ("halte_id", "id")
TRANSIT_NAME_KEYS = ("haltestelle", "name", "bezeichnung")
TRANSIT_MODE_KEYS = ("verkehrsmittel", "mode")
TRANSIT_LINES_KEYS = ("linien", "lines", "linie")
TRANSIT_DEPARTURES_KEYS = ("abfahrten", "departures")

# Fallback titles.
CITY_NAME = "City"
DEFAULT_STOP_NAME = "transit stop"

# Emission scenario: one trip per available bike.
TRIP_KM = 3.2
KG_CO2_PER_KM = 0.148

# Forecasts.
FORECAST_HORIZON = 12
FORECAST_WINDOW = 3
DRIFT_DAMPING = 0.18

# Sampling: channels taken per source.
SAMPLE_STREAM_LIMIT = 5

# Dashboard: alerts shown, closures and stations among them.
ALERT_CLOSURES = 3
ALERT_STATIONS = 4
ALERT_LIMIT = 6
CITY_TIMEZONE = "Europe/Berlin"

# Map layers shown from 2023 on in the annual domain count.
GEO_LAYERS = 2
GEO_LAYERS_SINCE = 2023

# ---- distances -------------------------------------------------------------------------------

EARTH_RADIUS_M = 6_371_000.0

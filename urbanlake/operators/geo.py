"""Map layers: feature centroids, traffic notices, transit stops, viewports, clusters, GeoJSON.

Coordinates arrive as JSON text of any depth. One pattern finds the lists that start with two
numbers, so each text is read once and no Python runs per row.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from urbanlake import config
from urbanlake.functions import exprs as X

_NUMBER = r"-?\d+(?:\.\d+)?(?:[eE][+-]?\d+)?"
#: A JSON list that starts with two numbers, with what follows them (an altitude, say).
_VERTEX = rf"\[\s*{_NUMBER}\s*,\s*{_NUMBER}\s*(?=[,\]])(?:[^\[\]]++|\[[^\[\]]*+\])*+\]"
_JSON_TEXT = r'"(?:[^"\\]|\\.)*+"'


def vertices(coords: Column) -> Column:
    """The ``[lon, lat]`` of every vertex in a coordinates text at any depth, in order; none if
    the text is null or not JSON."""
    bare = F.when(F.get_json_object(coords, "$").isNotNull(), F.regexp_replace(coords, _JSON_TEXT, '""'))
    found = F.coalesce(F.regexp_extract_all(bare, F.lit(_VERTEX), F.lit(0)), F.array().cast("array<string>"))
    return F.transform(found, lambda v: F.transform(F.slice(F.split(F.regexp_replace(v, r"[\[\]\s]", ""), ","), 1, 2), lambda x: x.cast("double")))


def centroid_columns(coords: Column) -> tuple[Column, Column, Column]:
    """(vertex count, mean longitude, mean latitude); a ring's closing vertex counts again."""
    vs = vertices(coords)
    n = F.size(vs)
    lon = F.aggregate(vs, F.lit(0.0), lambda a, v: a + F.get(v, 0))
    lat = F.aggregate(vs, F.lit(0.0), lambda a, v: a + F.get(v, 1))
    return n, F.when(n > 0, lon / n), F.when(n > 0, lat / n)


def dedup_features(features: DataFrame) -> DataFrame:
    """Rows equal in (collection, position) are copies of one feature."""
    return features.dropDuplicates(["collection", "position"])


def feature_centroids(features: DataFrame) -> DataFrame:
    n, lon, lat = centroid_columns(F.col("coordinates"))
    return dedup_features(features).select(
        "collection", "position", n.cast("int").alias("vertices"), lon.alias("longitude"), lat.alias("latitude")
    )


def _with_position(df: DataFrame) -> DataFrame:
    n, lon, lat = centroid_columns(F.col("coordinates"))
    return df.withColumn("_n", n).withColumn("_lat", X.round_n(lat, 6)).withColumn("_lon", X.round_n(lon, 6)).where(
        F.col("_n") > 0
    )


def _feature_id(fallback_keys, default: str) -> Column:
    fid = F.nullif(F.col("feature_id"), F.lit(""))
    return F.coalesce(fid, X.first_nonempty("properties", fallback_keys), F.lit(default))


def traffic_events(features: DataFrame, city: str = config.CITY_NAME) -> DataFrame:
    """Traffic notices with status (closure, congestion, construction), title, text, times, position."""
    rows = _with_position(dedup_features(features).where(F.col("layer") == "traffic"))
    kind = F.lower(F.coalesce(X.first_nonempty("properties", config.TRAFFIC_KIND_KEYS), F.lit("construction")))

    def has_any(words):
        out = None
        for w in words:
            c = kind.contains(w)
            out = c if out is None else (out | c)
        return out

    status = (
        F.when(has_any(config.CLOSURE_WORDS), "closure")
        .when(has_any(config.CONGESTION_WORDS), "congestion")
        .otherwise("construction")
    )
    return rows.select(
        "collection",
        "position",
        _feature_id(config.TRAFFIC_ID_KEYS, "traffic").alias("id"),
        status.alias("status"),
        F.coalesce(X.first_nonempty("properties", config.TRAFFIC_TITLE_KEYS), F.lit(city)).alias("title"),
        F.coalesce(X.first_nonempty("properties", config.TRAFFIC_TEXT_KEYS), F.lit("")).alias("description"),
        X.first_nonempty("properties", config.TRAFFIC_START_KEYS).alias("start"),
        X.first_nonempty("properties", config.TRAFFIC_END_KEYS).alias("end"),
        F.col("_lat").alias("latitude"),
        F.col("_lon").alias("longitude"),
    )


def _strip(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def parse_lines(text: Column) -> Column:
    """A JSON array gives its elements as text; other text is split at ',' and ';', pieces
    stripped, empty pieces dropped; absent gives an empty list."""
    as_json = F.when(_strip(text).startswith("["), F.from_json(text, T.ArrayType(T.StringType())))
    pieces = F.filter(F.transform(F.split(text, "[,;]"), _strip), lambda p: p != "")
    empty = F.array().cast(T.ArrayType(T.StringType()))
    return F.when(text.isNull(), empty).otherwise(F.coalesce(as_json, pieces))


def parse_departures(text: Column) -> Column:
    """Integer departures (surrounding white space allowed); 0 when absent, null when not an integer."""
    s = _strip(text)
    return F.when(text.isNull(), F.lit(0)).when(s.rlike(r"^[+-]?\d+$"), s.try_cast("int"))


def transit_stops(features: DataFrame, default_name: str = config.DEFAULT_STOP_NAME) -> DataFrame:
    """Transit stops with name, mode, served lines, departures and position."""
    rows = _with_position(dedup_features(features).where(F.col("layer") == "transit"))
    return rows.select(
        "collection",
        "position",
        _feature_id(config.TRANSIT_ID_KEYS, "stop").alias("id"),
        F.coalesce(X.first_nonempty("properties", config.TRANSIT_NAME_KEYS), F.lit(default_name)).alias("name"),
        F.coalesce(X.first_nonempty("properties", config.TRANSIT_MODE_KEYS), F.lit("rail")).alias("mode"),
        parse_lines(X.first_nonempty("properties", config.TRANSIT_LINES_KEYS)).alias("lines"),
        parse_departures(X.first_nonempty("properties", config.TRANSIT_DEPARTURES_KEYS)).alias("departures"),
        F.col("_lat").alias("latitude"),
        F.col("_lon").alias("longitude"),
    )


def newest_collections(features: DataFrame) -> DataFrame:
    """Features of the collections whose date (middle part of ``collection``) is the newest
    of their layer; all pages of that date count."""
    dated = features.withColumn("_date", F.split_part(F.col("collection"), F.lit("/"), F.lit(2)))
    newest = dated.groupBy("layer").agg(F.max("_date").alias("_date"))
    return dated.join(F.broadcast(newest), ["layer", "_date"]).drop("_date")


def urban_layers(features: DataFrame) -> DataFrame:
    """Both map layers from the newest collections: layer, collection, position, id, title, kind, position."""
    fresh = newest_collections(features)
    traffic = traffic_events(fresh).select(
        F.lit("traffic").alias("layer"), "collection", "position", "id", "title",
        F.col("status").alias("kind"), "latitude", "longitude",
    )
    transit = transit_stops(fresh).select(
        F.lit("transit").alias("layer"), "collection", "position", "id", F.col("name").alias("title"),
        F.col("mode").alias("kind"), "latitude", "longitude",
    )
    return traffic.unionByName(transit)


def rejected_features(features: DataFrame) -> DataFrame:
    """Features of the newest collections left out for lack of coordinates."""
    n, _, _ = centroid_columns(F.col("coordinates"))
    fresh = dedup_features(newest_collections(features))
    return fresh.where(n == 0).select("layer", "collection", "position", "feature_id", F.lit("no coordinates").alias("reason"))


def _box_cells(lon: Column, lat: Column, level: Column) -> tuple[Column, Column]:
    """The grid cell of a place; a cell of level n has an edge of 360 / 2^n degrees."""
    return tuple(F.floor(v * F.pow(F.lit(2.0), level) / 360).alias(n) for v, n in ((lon, "_x"), (lat, "_y")))


def viewport_counts(points: DataFrame, boxes=config.VIEWPORT_BOXES) -> DataFrame:
    """Stations inside each box (edges included); 0 when none.

    ``boxes`` is a list or a table of ``box``, ``min_lon``, ``max_lon``, ``min_lat``, ``max_lat`` of any
    length. A box lies in at most four cells of the grid whose cells are just larger than it. It
    meets the points of these cells, which are then compared exactly.
    """
    schema = "box string, min_lon double, max_lon double, min_lat double, max_lat double"
    bx = boxes if isinstance(boxes, DataFrame) else points.sparkSession.createDataFrame(list(boxes), schema)
    edge = F.greatest(F.col("max_lon") - F.col("min_lon"), F.col("max_lat") - F.col("min_lat"), F.lit(1e-6))
    levelled = bx.withColumn("_level", F.floor(F.log2(F.lit(360.0) / edge)).cast("int"))
    (x1, y1), (x2, y2) = (_box_cells(F.col(f"{m}_lon"), F.col(f"{m}_lat"), F.col("_level")) for m in ("min", "max"))
    cells = levelled.where("min_lon <= max_lon and min_lat <= max_lat").withColumn("_x", F.explode(F.sequence(x1, x2))).withColumn("_y", F.explode(F.sequence(y1, y2)))
    levels = [r[0] for r in levelled.select("_level").distinct().collect() if r[0] is not None]  # at most 29, of any number of boxes
    placed = points.select("longitude", "latitude", F.explode(F.lit(levels or [0])).alias("_level"))
    placed = placed.select("longitude", "latitude", "_level", *_box_cells(F.col("longitude"), F.col("latitude"), F.col("_level")))
    inside = F.col("longitude").between(F.col("min_lon"), F.col("max_lon")) & F.col("latitude").between(F.col("min_lat"), F.col("max_lat"))
    counts = placed.join(cells, ["_level", "_x", "_y"]).where(inside).groupBy("box").agg(F.count(F.lit(1)).alias("stations"))
    return bx.select("box").join(counts, "box", "left").select("box", F.coalesce("stations", F.lit(0)).cast("bigint").alias("stations"))


def mercator(lon: Column, lat: Column) -> tuple[Column, Column]:
    """Web-Mercator x, y in [0, 1]."""
    rad = F.radians(lat)
    x = (lon + F.lit(180.0)) / F.lit(360.0)
    y = (F.lit(1.0) - F.ln(F.tan(rad) + F.lit(1.0) / F.cos(rad)) / F.lit(math.pi)) / F.lit(2.0)
    return x, y


def _cell(v: Column, zoom: Column, radius: int, tile: int) -> Column:
    return F.floor(v * F.lit(float(tile)) * F.pow(F.lit(2.0), zoom) / F.lit(float(radius))).cast("bigint")


def station_cells(points: DataFrame, zooms, radius: int = config.CLUSTER_RADIUS_PX, tile: int = config.TILE_SIZE_PX) -> DataFrame:
    """Each station's grid cell at every zoom: (zoom, cell_x, cell_y, id, longitude, latitude)."""
    x, y = mercator(F.col("longitude"), F.col("latitude"))
    z = F.explode(F.array(*[F.lit(int(v)) for v in zooms])).alias("zoom")
    pts = points.where(F.col("longitude").isNotNull() & F.col("latitude").isNotNull()).select(
        "id", "longitude", "latitude", x.alias("_x"), y.alias("_y"), z
    )
    return pts.select(
        "zoom",
        _cell(F.col("_x"), F.col("zoom"), radius, tile).alias("cell_x"),
        _cell(F.col("_y"), F.col("zoom"), radius, tile).alias("cell_y"),
        "id",
        "longitude",
        "latitude",
    )


def point_clusters(
    points: DataFrame,
    zooms=config.CLUSTER_ZOOMS,
    radius: int = config.CLUSTER_RADIUS_PX,
    max_zoom: int = config.CLUSTER_MAX_ZOOM,
) -> DataFrame:
    """Grid clusters per zoom: cells with 2+ stations up to ``max_zoom`` become one cluster row
    (id null, count, mean position, size class); every other station is its own row."""
    cells = station_cells(points, zooms, radius)
    keys = ["zoom", "cell_x", "cell_y"]
    per_cell = cells.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("point_count"),
        F.avg("longitude").alias("longitude"),
        F.avg("latitude").alias("latitude"),
    )
    is_cluster = (F.col("point_count") >= 2) & (F.col("zoom") <= max_zoom)
    size = F.when(F.col("point_count") < 25, "small").when(F.col("point_count") < 70, "medium").otherwise("large")
    clusters = per_cell.where(is_cluster).select(
        *keys, F.lit(None).cast("bigint").alias("id"), "point_count", "longitude", "latitude", size.alias("size_class")
    )
    lone_cells = per_cell.where(~is_cluster).select(*keys)
    singles = cells.join(lone_cells, keys, "left_semi").select(
        *keys, "id", F.lit(1).cast("bigint").alias("point_count"), "longitude", "latitude",
        F.lit(None).cast("string").alias("size_class"),
    )
    return clusters.unionByName(singles).withColumn("zoom", F.col("zoom").cast("int"))


def cluster_expansion_zoom(
    points: DataFrame,
    zooms=config.CLUSTER_ZOOMS,
    radius: int = config.CLUSTER_RADIUS_PX,
    max_zoom: int = config.CLUSTER_MAX_ZOOM,
) -> DataFrame:
    """First deeper zoom (up to ``max_zoom``) at which each cluster's stations occupy more
    than one cell; ``max_zoom + 1`` if never. Cells nest, so a station's cell at a deeper zoom
    is looked up per station and compared by min and max, with no pairing of stations."""
    levels = [int(z) for z in zooms if int(z) <= max_zoom]
    cells = station_cells(points, levels, radius)
    clusters = point_clusters(points, zooms, radius, max_zoom).where(F.col("id").isNull())
    parent = cells.select(F.col("zoom"), "cell_x", "cell_y", "id")
    child = cells.select(F.col("zoom").alias("z2"), F.col("cell_x").alias("cx2"), F.col("cell_y").alias("cy2"), "id")
    pairs = parent.join(child, "id").where(F.col("z2") > F.col("zoom"))
    splits = (
        pairs.groupBy("zoom", "cell_x", "cell_y", "z2")
        .agg(F.min("cx2").alias("a"), F.max("cx2").alias("b"), F.min("cy2").alias("c"), F.max("cy2").alias("d"))
        .where((F.col("a") != F.col("b")) | (F.col("c") != F.col("d")))
        .groupBy("zoom", "cell_x", "cell_y")
        .agg(F.min("z2").alias("_z"))
    )
    return clusters.join(splits, ["zoom", "cell_x", "cell_y"], "left").select(
        "zoom",
        "cell_x",
        "cell_y",
        "point_count",
        F.coalesce(F.col("_z"), F.lit(max_zoom + 1)).cast("int").alias("expansion_zoom"),
    )


def map_points(stations: DataFrame, layers: DataFrame, layer: str = "all", status: str = "all") -> DataFrame:
    """Points of the chosen layers; the status filter applies to bike stations only."""
    if layer not in ("all", "bikes", "traffic", "transit"):
        raise ValueError(f"unknown layer {layer!r}")
    bikes = stations if status == "all" else stations.where(F.col("status") == status)
    bikes = bikes.select(
        F.lit("bikes").alias("layer"),
        F.col("id").cast("string").alias("id"),
        F.lit(None).cast("string").alias("collection"),
        F.lit(None).cast("int").alias("position"),
        "name",
        "status",
        "latitude",
        "longitude",
    )
    other = layers.select(
        "layer", "id", "collection", "position", F.col("title").alias("name"), F.col("kind").alias("status"),
        "latitude", "longitude",
    )
    out = bikes.unionByName(other)
    return out if layer == "all" else out.where(F.col("layer") == layer)


def geojson_features(stations: DataFrame, layers: DataFrame) -> DataFrame:
    """Map points as GeoJSON Point features (JSON text), with per-layer properties."""

    def feature(props: Column) -> Column:
        geom = F.struct(F.lit("Point").alias("type"), F.array(F.col("longitude"), F.col("latitude")).alias("coordinates"))
        return F.to_json(
            F.struct(F.lit("Feature").alias("type"), geom.alias("geometry"), props.alias("properties")),
            {"ignoreNullFields": "false"},
        )

    observed = F.date_format("observed_at", "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")
    bikes = stations.select(
        F.lit("bikes").alias("layer"),
        F.col("id").cast("string").alias("id"),
        F.lit(None).cast("string").alias("collection"),
        F.lit(None).cast("int").alias("position"),
        feature(
            F.struct(
                F.col("id").alias("id"),
                F.col("name").alias("name"),
                F.col("available_bikes").alias("availableBikes"),
                F.col("status").alias("status"),
                observed.alias("observedAt"),
            )
        ).alias("feature"),
    )
    traffic = layers.where(F.col("layer") == "traffic").select(
        "layer", "id", "collection", "position",
        feature(F.struct(F.col("id").alias("id"), F.col("kind").alias("status"), F.col("title").alias("title"))).alias("feature"),
    )
    transit = layers.where(F.col("layer") == "transit").select(
        "layer", "id", "collection", "position",
        feature(F.struct(F.col("id").alias("id"), F.col("title").alias("name"), F.col("kind").alias("mode"))).alias("feature"),
    )
    return bikes.unionByName(traffic).unionByName(transit)


def operational_alerts(
    traffic: DataFrame,
    stations: DataFrame,
    closures: int = config.ALERT_CLOSURES,
    station_alerts: int = config.ALERT_STATIONS,
    limit: int = config.ALERT_LIMIT,
    tz: str = config.CITY_TIMEZONE,
) -> DataFrame:
    """Up to ``closures`` road closures in input order, then up to ``station_alerts`` empty or
    stale stations in id order; the first ``limit`` of the list, numbered from 1."""
    c = (
        traffic.where(F.col("status") == "closure")
        .orderBy("collection", "position")
        .limit(closures)
        .select(
            F.lit(0).alias("_branch"),
            F.struct(F.col("collection"), F.col("position").cast("bigint").alias("position")).alias("_order"),
            F.col("id").alias("id"),
            F.lit("closure").alias("type"),
            F.col("title").alias("title"),
            F.col("description").alias("detail"),
        )
    )
    local = F.date_format(F.from_utc_timestamp(F.col("observed_at"), tz), "HH:mm")
    s = (
        stations.where(F.col("status").isin("empty", "stale"))
        .orderBy("id")
        .limit(station_alerts)
        .select(
            F.lit(1).alias("_branch"),
            F.struct(F.lit(None).cast("string").alias("collection"), F.col("id").cast("bigint").alias("position")).alias("_order"),
            F.col("id").cast("string").alias("id"),
            F.col("status").alias("type"),
            F.col("name").alias("title"),
            F.concat(F.coalesce(F.col("available_bikes"), F.lit(0)).cast("string"), F.lit(" bikes · "), local).alias("detail"),
        )
    )
    both = c.unionByName(s).orderBy("_branch", "_order").limit(limit)
    w = Window.orderBy("_branch", "_order")
    return both.select(F.row_number().over(w).cast("int").alias("alert_position"), "id", "type", "title", "detail")

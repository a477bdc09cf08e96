import json

from urbanlake.sources.features import read_feature_collections


def test_features_keep_place_text_and_depth(spark, tmp_path):
    # Documents made up for this test.
    point = {"type": "Feature", "id": "a", "geometry": {"type": "Point", "coordinates": [9.5, 53]}, "properties": {"name": " Ä\n", "empty": "", "none": None}}
    deep = {"type": "Feature", "id": None, "geometry": {"type": "MultiPolygon", "coordinates": [[[[1, 2], [3, 4.5]]]]}, "properties": None}
    documents = [
        {"layer": "transit", "collection": "p1", "type": "FeatureCollection", "features": [point, deep, {"geometry": None}]},
        {"layer": "transit", "collection": "p2", "type": "FeatureCollection", "features": []},
        {"layer": "transit", "collection": "p3", "error": "not found"},
    ]
    (tmp_path / "documents.json").write_text("\n".join(map(json.dumps, documents)))
    rows = read_feature_collections(spark, str(tmp_path)).orderBy("position").collect()
    assert [(r.collection, r.position, r.feature_id, r.geometry_type) for r in rows] == [("p1", 0, "a", "Point"), ("p1", 1, None, "MultiPolygon"), ("p1", 2, None, None)]
    assert [r.coordinates and json.loads(r.coordinates) for r in rows] == [[9.5, 53], [[[[1, 2], [3, 4.5]]]], None]
    assert [r.properties for r in rows] == [point["properties"], None, None]

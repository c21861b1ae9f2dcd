"""Tests for catalog rules using boundary and edge-case items."""

import json
import math
from datetime import date

from hexleaf.config import BoundingBox
from hexleaf.operators import catalog
from hexleaf.operators.runs import parse_stage_runs
from hexleaf.sources import catalog_files
from tests.builders import at, make_df, make_georef, item, collect_dicts, collect_tuples
from tests.comparison import assert_same_rows

ITEMS = [
    *[item("plain")] * 3,
    item("negative cloud", cloud=-1.0, nodata=math.nan),
    item("first instant", captured="2024-12-31T19:00:00-05:00"),
    item("too early", captured="2025-01-01T00:59:59+01:00"),
    item("too late", captured="2026-10-01T00:00:00Z"),
    item("at the cloud limit", cloud=80.0),
    item("unknown cloud", cloud=-math.inf),
    item("other tile", tile="t"),
    item("other collection", collection_id="Sentinel-2-l2a"),
    item("withdrawn"),
    item("withdrawn", captured="pending", indexed="2025-08-01T00:00:00.000001"),
    item("mended", assets={"green": None, "Red": {"href": "x"}}),
    item("mended", indexed="2025-08-01"),
    item("bare", props=None, assets=None, bbox=None),
]


def test_search_includes_touching_bboxes_and_excludes_invalid_ones(spark):
    bboxes = {
        "touching": [1.0, 1.0, 2.0, 2.0],
        "apart": [1.1, 0.0, 2.0, 1.0],
        "three-dimensional": [0.0, 0.0, 0.0, 1.0, 1.0, 1.0],
        "not a number": [0.0, 0.0, math.nan, 1.0],
        "short": [0.0],
    }
    items = make_df(
        spark,
        "catalog_items",
        [item(name, tile=None, bbox=bbox) for name, bbox in bboxes.items()],
    )
    assert collect_tuples(
        catalog.search(items, BoundingBox(0.0, 0.0, 1.0, 1.0)), "scene_id"
    ) == [("touching",)]
    assert catalog.search(items, BoundingBox(0.0, 0.0, 1.0, 1.0), tile="it's").isEmpty()


def test_items_round_trip_through_json_files(spark, tmp_path):
    items = make_df(
        spark, "catalog_items", [*ITEMS, item('odd "id"\n', captured="", tile=" é\t")]
    )
    catalog_files.write_items(items, str(tmp_path / "items"))
    assert any(
        '"eo:cloud_cover"' in file.read_text()
        for file in (tmp_path / "items").glob("*.json")
    )
    reloaded = catalog_files.read_items(spark, str(tmp_path / "items"))
    assert_same_rows(
        catalog.get_item_versions(reloaded), catalog.get_item_versions(items)
    )


def test_builds_manifest_from_stac_dump(spark, tmp_path):
    properties = {
        "datetime": "2025-07-01T16:00:00Z",
        "grid:code": "T",
        "eo:cloud_cover": 12,
    }
    feature = {
        "id": "a",
        "collection": "sentinel-2-l2a",
        "properties": properties,
        "assets": item("a")["assets"],
    }
    # The second line is intentionally truncated JSON.
    (tmp_path / "dump.jsonl").write_text(json.dumps(feature) + '\n{"id\n')
    items = catalog_files.read_stac_items(spark, str(tmp_path))
    (scene,) = collect_dicts(
        catalog.build_manifest(items, make_df(spark, "tile_georefs", [make_georef()]))
    )
    assert (scene["captured_at"], scene["cloud_cover"]) == (
        at("2025-07-01T16:00"),
        12.0,
    )
    assert scene["href_b04"].endswith("red.tif")
    assert items.dtypes == make_df(spark, "catalog_items", []).dtypes

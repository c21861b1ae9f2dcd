"""Each stream produces the same tables as its batch query despite out-of-order batches, a crash and a replay."""

import json
import random
from dataclasses import replace

import pytest
from hexleaf.plans import statements
from hexleaf.plans.views import Views
from hexleaf.sources.inputs import InputTables
from hexleaf.streaming import catalog, scenes
from tests.builders import write_input_tables, item, collect_tuples
from tests.comparison import run_sql


@pytest.fixture
def views(spark, lake, odd_data_dir) -> Views:
    return Views(spark, odd_data_dir, lake.settings)


@pytest.fixture
def expected(odd_data_dir):
    return lambda query_name: run_sql(statements.load()[query_name], odd_data_dir)


def test_late_arriving_older_version_does_not_restore_deleted_scene(
    spark, lake, views, tmp_path
):
    for item_version, expected_count in (
        (item("a"), 1),
        (item("a", cloud=99.0, indexed="2025-09-01"), 0),
        (item("a"), 0),
    ):
        items_stream = InputTables(
            spark, write_input_tables(tmp_path, catalog_items=[item_version])
        ).stream("catalog_items")
        catalog.stream_manifest(lake, items_stream, views.georefs).awaitTermination()
        assert lake.manifest.read().count() == expected_count


def test_restart_backfills_previously_seen_items_for_new_tile(
    spark, lake, views, tmp_path
):
    inputs = InputTables(
        spark,
        write_input_tables(tmp_path, catalog_items=[item("a"), item("b", tile="NEW")]),
    )
    for tiles, expected_scene_ids in (
        ("'T'", [("a",)]),
        ("'T', 'NEW'", [("a",), ("b",)]),
    ):
        georefs_df = views.georefs.filter(f"tile IN ({tiles})")
        catalog.stream_manifest(
            lake, inputs.stream("catalog_items"), georefs_df
        ).awaitTermination()
        assert collect_tuples(lake.manifest.read(), "scene_id") == expected_scene_ids

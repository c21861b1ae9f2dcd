"""Tests for the physical plan properties required to run at scale."""

import re
from pathlib import Path

import pytest

from hexleaf.config import DEFAULT_SETTINGS
from hexleaf.operators import zonal
from hexleaf.operators.joins import BROADCAST_LIMIT_CONFIG_KEY, LookupTable
from hexleaf.operators.resample import to_full_block_parts
from hexleaf.operators.silver import get_cell_series
from hexleaf.plans import rasters, warehouse
from hexleaf.plans.views import Views
from hexleaf.session import setting
from tests.builders import collect_tuples
from tests.comparison import assert_same_rows
from tests.execution import executed_plans, get_shuffled_columns


@pytest.fixture
def views(spark, odd_data_dir) -> Views:
    return Views(spark, odd_data_dir, DEFAULT_SETTINGS)


@pytest.fixture
def explain(capsys):
    def run_and_explain(df, mode: str = "formatted") -> str:
        df.collect()
        df.explain(mode)
        return capsys.readouterr().out

    return run_and_explain


def test_bronze_pixels_are_not_shuffled_or_sorted_between_scan_and_aggregate(
    lake, views, explain
):
    lake.bronze.replace(views.bronze)
    measurements_df = zonal.measure_scenes(
        zonal.build_scene_lookup(views.manifest), lake.bronze, views.zones, views.cells
    )
    plan = explain(measurements_df, "simple").split("== Initial Plan ==")[0]
    ((codegen_id, join_to_scan),) = re.findall(
        r"(?s)\*\((\d+)\) ShuffledHashJoin \[stack(.*?)FileScan [^\n]*green_pixels",
        plan,
    )
    assert not re.search("Exchange|Sort", join_to_scan)
    assert re.search(
        rf"\*\({codegen_id}\) HashAggregate\(keys=\[scene_no#\d+L, zone_no#\d+\], functions=\[partial_",
        plan,
    )
    assert not re.search("Python|Arrow|CartesianProduct|NestedLoop|SortAggregate", plan)


def test_bronze_buckets_are_scanned_once_and_not_shuffled_when_broadcast_is_disabled(
    lake, views
):
    lake.bronze.replace(views.bronze)
    expected = zonal.measure_scenes(
        zonal.build_scene_lookup(views.manifest),
        views.rasters,
        views.zones,
        views.cells,
    )
    with setting(lake.spark, BROADCAST_LIMIT_CONFIG_KEY, 0), executed_plans(
        lake.spark
    ) as plans:
        actual = zonal.measure_scenes(
            zonal.build_scene_lookup(views.manifest),
            lake.bronze,
            views.zones,
            views.cells,
        ).toArrow()
    assert_same_rows(actual, expected)
    (plan,) = (plan for plan in plans if "green_pixels" in plan)
    assert (
        len(re.findall("ReadSchema: .*green_pixels", plan)) == 1
        and "Bucketed: true" in plan
    )
    assert "run_zones" in get_shuffled_columns(
        plan
    ) and "green_pixels" not in get_shuffled_columns(plan)


def test_raster_window_filter_is_pushed_down_to_scan(spark, odd_data_dir, explain):
    assert "LessThanOrEqual(block_row,1)" in explain(
        rasters.window_index_stats(spark, odd_data_dir)
    )


def test_top_losses_scans_loads_once_and_prunes_unused_columns(
    spark, odd_data_dir, monkeypatch
):
    plans, dataframe_cls = [], type(spark.range(0))

    def with_plan_capture(action):
        return lambda df: plans.append(
            df._jdf.queryExecution().executedPlan().toString()
        ) or action(df)

    for action in ("checkpoint", "collect", "count"):
        monkeypatch.setattr(
            dataframe_cls, action, with_plan_capture(getattr(dataframe_cls, action))
        )
    warehouse.top_losses(spark, odd_data_dir).collect()
    (plan,) = (plan for plan in plans if "load_no" in plan)
    assert len(re.findall(r"FileScan parquet \[scene_id", plan)) == 1
    assert re.search(r"WindowGroupLimit .*, 1000, Partial", plan)
    assert not re.search("ndwi_mean|ndvi_std|loaded_at|SortAggregate", plan)


def test_superseded_rows_are_dropped_before_the_shuffle(views, explain):
    assert re.search(
        r"WindowGroupLimit .*, 1, Partial", explain(views.silver, "simple")
    )


def test_table_lookups_prune_partitions(spark, lake, views, explain):
    late_df = views.bronze.filter("scene_id = 'S2A_T_20260801_0_L2A'")
    lake.bronze.replace(views.bronze.join(late_df, "scene_id", "left_anti"))
    earlier_files = list(Path(lake.root, "bronze/blocks").rglob("*.parquet"))
    lake.bronze.append(
        to_full_block_parts(late_df), late_df.select("scene_id", "band").distinct()
    )
    for path in earlier_files:
        path.write_bytes(b"corrupted on purpose")
    scene_df = lake.bronze.read(LookupTable(late_df.select("scene_id").distinct()))
    assert set(collect_tuples(scene_df, "scene_id")) == {("S2A_T_20260801_0_L2A",)}
    assert earlier_files and re.search(
        r"PartitionFilters: .*dynamicpruningexpression\(landing", explain(scene_df)
    )

    plan = explain(get_cell_series(lake.silver.replace(views.silver), 3, 2025))
    assert "EqualTo(cell_idx,3)" in plan and re.search(
        r"PartitionFilters: .*StartsWith\(year_month#\d+, 2025-\)", plan
    )

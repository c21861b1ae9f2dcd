"""Scalability tests: driver, task and shuffle data volumes must not grow faster than the input."""

import re

import pytest

from hexleaf.jobs import compaction, silver
from hexleaf.operators import joins
from hexleaf.operators.silver import silver_as_of
from hexleaf.plans import QUERIES, spatial
from hexleaf.session import setting, short_scans
from hexleaf.sources.inputs import InputTables
from tests.builders import at, write_input_tables, make_df, load, collect_tuples
from tests.comparison import assert_same_rows
from tests.execution import executed_plans, count_shuffled_rows
from tests.odd_tables import make_edge_case_tables


def test_grid_build_does_not_broadcast_per_cell_or_per_block_tables(
    spark, odd_data_dir
):
    with executed_plans(spark) as plans:
        spatial.grid_build(spark, odd_data_dir)
    broadcast_columns = " ".join(
        re.findall(r"\) BroadcastExchange\nInput \[\d+\]: (.*)", "\n".join(plans))
    )
    assert "first_id" in broadcast_columns and not re.search(
        "zone_no|hex_q|neighbour|bucket|run_zones", broadcast_columns
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_replicates_only_rows_matching_hot_keys(spark, how):
    skewed = spark.range(1000).selectExpr(
        "CASE WHEN id < 400 THEN 0 WHEN id >= 500 THEN id END AS k", "id"
    )
    lookup = spark.range(800).selectExpr("nullif(id, 1) AS k", "-id AS v")
    joined = joins.salted_join(skewed, lookup, ["k"], ["id"], how)
    assert 1000 < count_shuffled_rows(joined) <= 1000 + 800 + 63
    assert_same_rows(joined, skewed.join(lookup, "k", how))


def test_merge_does_not_shuffle_unchanged_scenes(spark, lake):
    updated_scene = "S2A_T_20250701_0_L2A"
    unchanged_scene = "S2B_T_20250701_0_L2A"
    silver.stage_loads(
        lake,
        make_df(
            spark,
            "measurement_loads",
            [load(updated_scene, 1), load(updated_scene, 2), load(unchanged_scene, 1)],
        ),
    )
    silver.merge_staged(lake)
    silver.stage_loads(
        lake,
        make_df(
            spark, "measurement_loads", [load(updated_scene, 2, ndvi=0.25, load_no=2)]
        ),
    )
    with executed_plans(spark) as plans:
        silver.merge_staged(lake)
    (write_plan,) = (
        plan for plan in plans if "WriteFiles" in plan and "LeftAnti" in plan
    )
    assert (
        ") Union" in write_plan
        and ") Exchange" not in write_plan.rpartition(") Union")[2]
    )
    stored = collect_tuples(lake.silver.read(), "scene_id", "cell_idx", "ndvi_mean")
    assert stored == [
        (updated_scene, 1, 0.5),
        (updated_scene, 2, 0.25),
        (unchanged_scene, 1, 0.5),
    ]


def test_overlapping_short_scans_restore_session_config(spark):
    config_key = "spark.sql.files.maxPartitionBytes"
    first_context = short_scans(spark)
    second_context = short_scans(spark)
    with setting(spark, config_key, "100m"):
        first_context.__enter__()
        with second_context:
            first_context.__exit__(None, None, None)
            assert spark.conf.get(config_key) == str(16 * 2**20)
        assert spark.conf.get(config_key) == "100m"


def test_bootstrap_silver_uses_single_shuffle_with_bounded_partition_size(
    spark, lake, odd_data_dir
):
    loads = InputTables(spark, odd_data_dir).read("measurement_loads")
    with setting(
        spark, joins.ROWS_PER_TASK_CONFIG_KEY, loads.count() // 20
    ), executed_plans(spark) as plans:
        stored = silver.bootstrap_silver(lake, loads)
    (plan,) = (plan for plan in plans if "WindowGroupLimit" in plan)
    before_shuffle, after_shuffle = plan.split(") Exchange")
    assert (
        ") Sort" not in before_shuffle
        and int(re.search(r"(\d+)\), REPARTITION_BY_NUM", after_shuffle)[1]) >= 20
    )
    assert_same_rows(stored, silver_as_of(loads))


def test_compaction_range_partitions_oversized_month_by_cell(spark, lake):
    loads = [
        load(f"S2A_T_20250701_{n}_L2A", cell_idx)
        for n in range(3)
        for cell_idx in range(40)
    ]
    cells = (
        silver.bootstrap_silver(lake, make_df(spark, "measurement_loads", loads))
        .select("cell_idx")
        .distinct()
    )
    with setting(spark, joins.ROWS_PER_TASK_CONFIG_KEY, 10):
        counts = compaction.compact_and_count(lake.silver, cells)
    assert (
        collect_tuples(counts, "rows_before", "rows_after", "files_after")
        == [(3, 3, 1)] * 40
    )
    assert len(lake.silver.read().inputFiles()) == 3


def test_compaction_uses_one_task_per_single_file_month(spark, lake):
    loads = [
        load(f"S2A_T_2025{month:02d}01_0_L2A", 1, f"2025-{month:02d}-01")
        for month in range(1, 13)
    ]
    silver.bootstrap_silver(lake, make_df(spark, "measurement_loads", loads))
    assert (
        collect_tuples(
            compaction.compact(lake.silver), "files_after", "max_files_per_cell"
        )
        == [(1, 1)] * 12
    )
    assert (
        len(
            {
                re.search(r"/part-(\d+)", path)[1]
                for path in lake.silver.read().inputFiles()
            }
        )
        == 12
    )


@pytest.fixture(scope="module")
def checked_data_dir(spark, tmp_path_factory) -> str:
    """Write the edge-case tables, plus a synthetic spot check for every cell and one polygon enclosing the cells."""
    tables = make_edge_case_tables()
    verdicts = ("stable", "conversion")
    cells = enumerate(row["cell_idx"] for row in tables["grid_cells"])
    checks = [
        (n, cell_idx, at("2026-09-01"), verdicts[n % 2], None) for n, cell_idx in cells
    ]
    ring = [
        {"lon": lon, "lat": lat}
        for lon, lat in ((-80.0, 43.5), (-79.0, 43.5), (-79.0, 44.5), (-80.0, 44.5))
    ]
    areas = [(1, "T", "district", "around", [*ring, ring[0]])]
    return write_input_tables(
        tmp_path_factory.mktemp("checked"),
        **tables,
        spot_checks=checks,
        area_polygons=areas,
    )


QUERIES_USING_OBSERVATIONS = [
    "cell_year_composite",
    "conversion_distance",
    "label_confusion",
    "change_classifier",
    "loss_onset",
    "loss_patches",
    "threshold_calibration",
    "vegetation_change",
    "change_summary",
    "area_loss_report",
]


@pytest.mark.parametrize("name", QUERIES_USING_OBSERVATIONS)
def test_query_repartitions_large_observation_input_without_changing_results(
    spark, checked_data_dir, name
):
    row_count = InputTables(spark, checked_data_dir).read("measurement_loads").count()
    with setting(spark, joins.ROWS_PER_TASK_CONFIG_KEY, row_count // 8), executed_plans(
        spark
    ) as plans:
        actual = QUERIES[name](spark, checked_data_dir)
    assert any("hashpartitioning(lane" in plan for plan in plans)
    assert_same_rows(actual, QUERIES[name](spark, checked_data_dir))

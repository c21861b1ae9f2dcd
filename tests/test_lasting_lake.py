"""Lake lifecycle tests: new tiles, later dates, corrupt files and late-arriving data must not cause data loss."""

import struct
from dataclasses import replace
from datetime import date
from pathlib import Path

import numpy as np
import pytest

from hexleaf import cli
from hexleaf.jobs import daily, grid, ingest, onboarding, silver, warehouse
from hexleaf.plans import loading
from hexleaf.sources.inputs import InputTables
from hexleaf.streaming import arrivals
from tests.builders import (
    blocks,
    write_input_tables,
    load,
    collect_dicts,
    collect_tuples,
)
from tests.comparison import assert_same_rows
from tests.two_tiles import (
    TILE_SIZE,
    make_scene_bands,
    scene_item,
    create_two_tile_inputs,
)


@pytest.fixture
def inputs(spark, tmp_path) -> InputTables:
    return create_two_tile_inputs(spark, tmp_path / "inputs")


@pytest.fixture
def run(spark, inputs, lake):
    return lambda *command: cli.main(
        ["--inputs", inputs.folder, "--lake", lake.root, *command], spark
    )


def test_grid_command_preserves_other_tiles_and_rejects_measured_tile(
    lake, run, capsys
):
    assert run("adopt") == run("catalog") == 0
    silver_before = lake.silver.read()
    with pytest.raises(SystemExit):
        run("grid")
    assert (
        "present cells of T;" in capsys.readouterr().err
        and not lake.grid("cells").exists()
    )
    assert (
        run("grid", "--tile", "NEW")
        == run("measure")
        == run("merge")
        == run("models", "--full-refresh")
        == 0
    )

    assert collect_tuples(lake.staging.read().groupBy("tile").sum("valid_count")) == [
        ("NEW", TILE_SIZE**2),
        ("T", TILE_SIZE**2),
    ]
    assert silver_before.exceptAll(lake.silver.read()).isEmpty()
    assert lake.grid("cells").read().join(silver_before, "cell_idx").isEmpty()
    vegetation_change = lake.model("vegetation_change").read()
    assert collect_tuples(
        vegetation_change, "cell_idx", "n_obs_2025", "n_neighbours"
    ) == [(0, 5, 1), (1, 5, 1)]


def test_composites_include_scene_from_later_year(lake, inputs, run):
    scene_id = "A_T_20310701_0"
    write_input_tables(
        Path(inputs.folder),
        catalog_items=[scene_item(scene_id)],
        source_blocks=make_scene_bands(scene_id, 700, fineness=2),
    )
    run("adopt")
    run("daily", "--start", "2031-07-01", "--end", "2031-07-02")
    composite = lake.model("cell_year_composite").read().filter("year = 2031")
    assert collect_tuples(composite, "cell_idx", "ndvi_summer_median") == [
        (0, 0.75),
        (1, 0.75),
    ]
    days = lake.model("dim_date").read().filter("year = 2031 AND n_scenes > 0")
    assert collect_tuples(days, "date_day") == [(date(2031, 7, 1),)]
    with pytest.raises(SystemExit):
        run("daily", "--start", "2024-12-31")


def test_onboarding_resumes_after_failure_and_is_idempotent(lake, inputs, monkeypatch):
    def simulate_failure(*args):
        raise OSError("the cluster went away")

    feeds = daily.Feeds.from_inputs(inputs)
    daily.bootstrap_lake(lake, inputs, with_fact=False)
    grid.import_grid(lake, feeds.grid)
    folders_before = lake.silver.version().folders_of()

    def onboard(*water_scenes: str) -> list[tuple]:
        options = grid.GridOptions(water_scenes=water_scenes)
        return collect_tuples(
            onboarding.onboard_tiles(
                lake, feeds.items, feeds.georefs, feeds.provider, options
            )
        )

    with pytest.raises(ValueError, match="water share"):
        onboard("not landed")
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(silver, "merge_rows", simulate_failure)
        onboard("A_NEW_20250702_0")
    cells = collect_tuples(lake.grid("cells").read(), "tile", "cell_idx", "water_pct")
    assert onboard() == [("NEW",)] and onboard() == []

    assert (
        collect_tuples(lake.grid("cells").read(), "tile", "cell_idx", "water_pct")
        == cells
    )
    assert {row[2] for row in cells[:-2]} == {100.0, None} and cells[-2:] == [
        ("T", 0, 0.0),
        ("T", 1, 0.0),
    ]
    assert (
        lake.silver.version().number == 1
        and folders_before < lake.silver.version().folders_of()
    )
    assert collect_tuples(
        lake.silver.read().filter("load_no IS NULL").groupBy("tile").sum("valid_count")
    ) == [("NEW", TILE_SIZE**2)]


def test_tile_onboarding_summarises_new_and_existing_cells(spark, inputs):
    summary = loading.tile_onboarding(spark, inputs.folder)
    assert collect_tuples(summary.filter("NOT is_new")) == [
        ("T", n, n, False, 20, 0.0, 10, 200, 0.5) for n in (0, 1)
    ]
    for row in collect_dicts(summary.filter("is_new")):
        expected = (
            (1, row["pixels_in_tile"], 0.5, 0.0)
            if row["pixels_in_tile"]
            else (0, 0, None, None)
        )
        assert (
            row["n_rows"],
            row["valid_pixels"],
            row["ndvi_avg"],
            row["water_pct"],
        ) == expected
    assert (
        summary.filter("is_new").selectExpr("sum(pixels_in_tile)").first()[0]
        == TILE_SIZE**2
    )


def test_global_grid_change_identifies_cells_by_h3_id(spark, inputs):
    nir_by_scene = {
        f"B_NEW_{year}080{day}_0": nir
        for year, nir in ((2025, 700), (2026, 300))
        for day in range(1, 5)
    }
    source_blocks = [
        row
        for scene_id, nir in nir_by_scene.items()
        for row in make_scene_bands(scene_id, nir, fineness=2)
    ]
    write_input_tables(
        Path(inputs.folder),
        catalog_items=map(scene_item, nir_by_scene),
        source_blocks=source_blocks,
    )
    report = loading.global_grid_change(spark, inputs.folder)
    valid_id_rows = report.filter("h3_cell RLIKE '^87[0-9a-f]{7}f{6}$'")
    assert report.count() == valid_id_rows.dropDuplicates(["tile", "h3_cell"]).count()
    assert collect_tuples(report.groupBy("tile").sum("pixels_in_tile")) == [
        ("NEW", TILE_SIZE**2),
        ("T", TILE_SIZE**2),
    ]
    columns = (
        "tile",
        "n_obs_2025",
        "n_obs_2026",
        "summer_2025",
        "delta_summer",
        "local_excess",
        "label",
        "loss_rank",
    )
    assert set(collect_tuples(report, *columns)) == {
        ("NEW", 5, 4, 0.75, -0.25, 0.0, "regional", 1),
        ("T", 1, 0, 0.5, None, None, None, None),
    }


def test_scene_stays_pending_until_bands_arrive_then_rewrites_only_affected_partitions(
    spark, lake, inputs
):
    def run_stream() -> None:
        feeds = replace(
            daily.Feeds.from_inputs(inputs), items=inputs.stream("catalog_items")
        )
        arrivals.stream_new_scenes(lake, feeds).awaitTermination()

    late_scene = "A_T_20260812_0"
    tables = {
        name: lake.model(name) for name in warehouse.MODELS if name != "ops_stage_runs"
    }
    tables["manifest"] = lake.manifest
    daily.bootstrap_lake(lake, inputs)
    run_stream()
    folders_before = {name: table.version().folders for name, table in tables.items()}
    checkpoints_before = set(
        Path(spark.conf.get("spark.checkpoint.dir"), "hexleaf").iterdir()
    )
    write_input_tables(Path(inputs.folder), catalog_items=[scene_item(late_scene)])
    run_stream()
    assert collect_tuples(arrivals.get_pending_scenes_table(lake).read()) == [
        ("A_NEW_20250701_0",),
        ("A_NEW_20250702_0",),
        (late_scene,),
    ]
    half_cloudy_scl = blocks(
        np.where(np.arange(TILE_SIZE**2).reshape(TILE_SIZE, TILE_SIZE) % 2, 9, 4),
        scene_id=late_scene,
        band="SCL",
    )
    write_input_tables(
        Path(inputs.folder),
        source_blocks=make_scene_bands(
            late_scene, 700, fineness=2, only=["B03", "B04", "B08"]
        )
        + half_cloudy_scl,
    )
    run_stream()

    assert (late_scene,) not in collect_tuples(
        arrivals.get_pending_scenes_table(lake).read()
    )
    assert collect_tuples(lake.model("vegetation_change").read(), "cell_idx") == [(0,)]
    assert (
        set(Path(spark.conf.get("spark.checkpoint.dir"), "hexleaf").iterdir())
        == checkpoints_before
    )
    rewritten_partitions = {
        name: [
            partition
            for partition, folders in table.version().folders.items()
            if folders != folders_before[name].get(partition)
        ]
        for name, table in tables.items()
    }
    assert rewritten_partitions == {
        **dict.fromkeys(["stg_cells", "stg_neighbours", "dim_region"], []),
        **dict.fromkeys(["stg_measurements", "fact_measurement"], ["2026-08"]),
        **dict.fromkeys(["manifest", "stg_scenes", "dim_scene"], ["202608"]),
        **dict.fromkeys(["dim_date", "vegetation_change"], [""]),
        "cell_year_composite": ["2026"],
    }
    incremental_results = {name: table.read() for name, table in tables.items()}
    cells, _, neighbours = grid.read_external_grid(inputs)
    warehouse.build_models(lake, cells, neighbours, full_refresh=True)
    for name, table in tables.items():
        assert_same_rows(incremental_results[name], table.read())
    assert lake.model("ops_stage_runs").read().count() == lake.log.lines().count() - 1

"""Task counts scale with row counts, even when the session is configured with few shuffle partitions."""

import re
from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from hexleaf.config import DEFAULT_SETTINGS
from hexleaf.jobs import compaction, silver, warehouse
from hexleaf.operators import classifiers, joins, patches
from hexleaf.plans import QUERIES
from hexleaf.plans.views import Views
from hexleaf.session import setting
from hexleaf.sources.inputs import InputTables
from tests.builders import at, cell, write_input_tables, load, collect_tuples
from tests.execution import executed_plans, get_shuffled_columns

SESSION_SHUFFLE_PARTITIONS = 2
SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
PARTITION_SIZING_KEYS = (
    SHUFFLE_PARTITIONS_KEY,
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)


@pytest.fixture(scope="module")
def clearing_dir(tmp_path_factory) -> str:
    """Write a synthetic nine-cell forest. Three cells are cleared in 2026, visible only in that summer's second load."""

    def make_summer_loads(year: int, load_no: int, n_cleared: int) -> list[dict]:
        return [
            load(
                f"S2A_T_{year}070{day}_0_L2A",
                n,
                f"{year}-07-0{day}",
                0.125 if n < n_cleared else 0.75,
                load_no,
            )
            for day in range(1, 5)
            for n in range(9)
        ]

    ring = [
        {"lon": lon, "lat": lat}
        for lon, lat in ((-80.0, 43.5), (-79.0, 43.5), (-79.0, 44.5), (-80.0, 44.5))
    ]
    return write_input_tables(
        tmp_path_factory.mktemp("clearing"),
        grid_cells=[cell(n, q=n % 3, r=n // 3) for n in range(9)],
        measurement_loads=[
            *make_summer_loads(2025, 200, 0),
            *make_summer_loads(2026, 560, 0),
            *make_summer_loads(2026, 610, 3),
        ],
        spot_checks=[
            (n, n, at("2026-09-01"), "conversion" if n < 3 else "stable", None)
            for n in range(9)
        ],
        area_polygons=[(1, "T", "district", "around", [*ring, ring[0]])],
    )


@pytest.fixture(scope="module")
def changes(spark, clearing_dir):
    return Views(spark, clearing_dir, DEFAULT_SETTINGS).changes


@pytest.fixture(scope="module")
def checks(spark, clearing_dir):
    return InputTables(spark, clearing_dir).read("spot_checks")


@contextmanager
def crowded_plans(spark) -> Iterator[list[str]]:
    """Capture executed plans while the session has too few shuffle partitions for the row count."""
    with setting(spark, SHUFFLE_PARTITIONS_KEY, SESSION_SHUFFLE_PARTITIONS), setting(
        spark, joins.ROWS_PER_TASK_CONFIG_KEY, 4
    ):
        with executed_plans(spark) as plans:
            yield plans


def get_min_shuffle_partitions(plans: list[str], keys: str) -> int:
    """Return the minimum partition count among Spark-inserted shuffles on `keys`. At least one must exist."""
    keys_pattern = "".join(rf"{key}#\d+L?, " for key in keys.split())
    return min(
        map(
            int,
            re.findall(
                rf"hashpartitioning\({keys_pattern}(\d+)\), ENSURE_REQUIREMENTS",
                "\n".join(plans),
            ),
        )
    )


def broadcasts_cells(plans: list[str]) -> bool:
    return bool(re.search(r"\) BroadcastExchange\nInput .*cell_idx#", "\n".join(plans)))


def test_overlapping_bounded_tasks_use_max_partition_count_and_restore_session_config(
    spark,
):
    def get_sizing_config() -> list[str | None]:
        return [spark.conf.get(key, None) for key in PARTITION_SIZING_KEYS]

    original_config = get_sizing_config()
    overlapping_context = joins.bounded_tasks(spark.range(3000), copies=3)
    with setting(spark, joins.ROWS_PER_TASK_CONFIG_KEY, 10), pytest.raises(
        ZeroDivisionError
    ):
        with joins.bounded_tasks(spark.range(10)):
            assert get_sizing_config() == original_config
        with joins.bounded_tasks(spark.range(5000)):
            overlapping_context.__enter__()
            raise ZeroDivisionError
    assert get_sizing_config() == ["900", str(16 * 2**20), str(8 * 2**20)]
    overlapping_context.__exit__(None, None, None)
    assert get_sizing_config() == original_config


def test_compaction_report_scales_shuffle_partitions_with_cell_count(
    spark, lake, clearing_dir
):
    silver.bootstrap_silver(
        lake, InputTables(spark, clearing_dir).read("measurement_loads")
    )
    with crowded_plans(spark) as plans:
        report = collect_tuples(
            compaction.compact(lake.silver),
            "n_rows",
            "n_cells",
            "valid_pixels",
            "max_files_per_cell",
        )
    assert (
        get_min_shuffle_partitions(plans, "year_month bucket")
        > SESSION_SHUFFLE_PARTITIONS
    )
    assert report == [(36, 9, 720, 1)] * 2


def test_training_examples_are_joined_to_labels_in_bounded_tasks(
    spark, changes, checks
):
    with crowded_plans(spark) as plans:
        examples_df = classifiers.build_change_examples(
            changes, checks.filter("cell_idx IN (0, 3)")
        )
    assert (
        not broadcasts_cells(plans)
        and get_min_shuffle_partitions(plans, "cell_idx") > SESSION_SHUFFLE_PARTITIONS
    )
    labelled_cells = {0: ("conversion", "test"), 3: ("stable", "train")}
    expected = [(n, *labelled_cells.get(n, (None, "unlabelled"))) for n in range(9)]
    assert (
        collect_tuples(examples_df, "cell_idx", "reviewed_label", "subset") == expected
    )


def test_patches_are_aggregated_in_bounded_tasks_without_shuffling_unused_columns(
    spark, changes, clearing_dir
):
    cells_df = InputTables(spark, clearing_dir).read("grid_cells")
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1), crowded_plans(
        spark
    ) as plans:
        actual = collect_tuples(
            patches.loss_patches(changes, cells_df),
            "patch_id",
            "tile",
            "n_cells",
            "mean_delta",
            "min_delta",
        )
    assert (
        get_min_shuffle_partitions(plans, "patch_id tile") > SESSION_SHUFFLE_PARTITIONS
    )
    assert not {"lat", "lon", "water_pct"} & set(get_shuffled_columns("\n".join(plans)))
    assert actual == [(0, "T", 3, -0.625, -0.625)]


def test_losses_are_ranked_and_written_in_bounded_tasks(spark, lake, changes):
    with crowded_plans(spark) as plans:
        written_df = warehouse.write_vegetation_change(lake, changes)
    assert get_min_shuffle_partitions(plans, "value") > SESSION_SHUFFLE_PARTITIONS
    assert collect_tuples(written_df, "cell_idx", "loss_rank") == [
        (n, 1 if n < 3 else 4) for n in range(9)
    ]

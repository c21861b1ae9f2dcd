"""End-to-end pipeline runs, from the catalog to the warehouse.

Every stage is idempotent, so reprocessing a day is always safe. Rerunning with the same run id also resumes
after the last completed stage.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame

from hexleaf.config import MANUAL_RUN_ID, Interval
from hexleaf.jobs import catalog, checks, ingest, silver, warehouse
from hexleaf.jobs.grid import Grid, read_external_grid
from hexleaf.jobs.lake import Lake
from hexleaf.operators.catalog import SceneSelection
from hexleaf.sources.inputs import InputTables


@dataclass(frozen=True)
class Feeds:
    """The external inputs of a run. `earlier_log` holds log lines that predate the lake's own log."""

    items: DataFrame
    georefs: DataFrame
    provider: ingest.RasterProvider
    grid: Grid
    earlier_log: DataFrame | None = None

    @classmethod
    def from_inputs(
        cls, inputs: InputTables, earlier_log: DataFrame | None = None
    ) -> "Feeds":
        items, georefs, source_blocks = map(
            inputs.read, ("catalog_items", "tile_georefs", "source_blocks")
        )
        return cls(
            items,
            georefs,
            ingest.make_table_provider(source_blocks),
            read_external_grid(inputs),
            earlier_log,
        )


def bootstrap_lake(lake: Lake, inputs: InputTables, with_fact: bool = True) -> None:
    """Initialise a lake from existing rasters and measurements."""

    def import_measurements() -> None:
        silver.bootstrap_silver(lake, inputs.read("measurement_loads"))
        if with_fact:
            warehouse.update_fact(lake, full_refresh=True)

    lake.together(
        import_measurements,
        lambda: ingest.bootstrap_bronze(lake, inputs.read("bronze_blocks")),
    )


def run_interval(
    lake: Lake, feeds: Feeds, interval: Interval, cutoff: date | None = None
) -> checks.CheckSummary | None:
    """Process the scenes captured in an interval and run the warehouse checks. Returns None if there are no scenes."""
    lake = _scope_to_interval(lake, interval)
    _run_stage_once(
        lake,
        "catalog",
        lambda: catalog.refresh_manifest(lake, feeds.items, feeds.georefs),
    )
    if not catalog.has_work(lake, interval):
        return None
    load_scenes(lake, feeds, SceneSelection(interval))
    update_models(lake, feeds, cutoff=cutoff)
    return checks.run_checks(lake)


def run_daily_catchup(
    lake: Lake, feeds: Feeds, interval: Interval
) -> dict[date, checks.CheckSummary | None]:
    """Catch up with one run per day, so that each day's data is available as soon as its run completes.

    The lookback cutoff is computed once up front, so the result matches a single run over the whole interval.
    """
    cutoff = warehouse.get_lookback_cutoff(lake)
    return {
        day.start: run_interval(lake, feeds, day, cutoff) for day in interval.steps()
    }


def backfill(lake: Lake, feeds: Feeds, days_per_batch: int | None = None) -> DataFrame:
    """Process the whole archive, fully refresh the warehouse, and return the vegetation change table.

    Loading a large archive in batches limits shuffle size, scratch space and the work lost to an interruption.
    """
    _run_stage_once(
        lake,
        "catalog",
        lambda: catalog.refresh_manifest(lake, feeds.items, feeds.georefs),
    )
    archive = lake.settings.archive
    for batch in archive.steps(days_per_batch) if days_per_batch else [archive]:
        load_scenes(_scope_to_interval(lake, batch), feeds, SceneSelection(batch))
    update_models(lake, feeds, full_refresh=True)
    return lake.model("vegetation_change").read()


def load_scenes(lake: Lake, feeds: Feeds, selection: SceneSelection) -> None:
    """Ingest the selected scenes from the stored manifest, compute their measurements, and merge them into silver."""
    cells, zones, _ = feeds.grid
    _run_stage_once(
        lake, "ingest", lambda: ingest.ingest(lake, feeds.provider, selection)
    )
    compute_entry = _run_stage_once(
        lake,
        "silver_compute",
        lambda: silver.compute_measurements(lake, zones, cells, selection),
    )
    # Another run may have staged rows since this one was interrupted, so a resumed merge pins its own staging version.
    _run_stage_once(
        lake,
        "silver_merge",
        lambda: silver.merge_staged(lake, compute_entry.get("staging_version")),
    )


def update_models(lake: Lake, feeds: Feeds, **kwargs) -> None:
    """Run the models stage, forwarding keyword arguments to `warehouse.build_models`."""
    cells, _, neighbours = feeds.grid
    _run_stage_once(
        lake,
        "models",
        lambda: warehouse.build_models(
            lake, cells, neighbours, feeds.earlier_log, **kwargs
        ),
    )


def _scope_to_interval(lake: Lake, interval: Interval) -> Lake:
    """Append the interval to a non-manual run id, so that only an attempt at the same interval can be resumed."""
    return (
        lake
        if lake.run_id == MANUAL_RUN_ID
        else replace(lake, run_id=f"{lake.run_id}_{interval.start}_{interval.end}")
    )


def _run_stage_once(lake: Lake, stage: str, stage_fn: Callable[[], object]) -> dict:
    """Run a stage unless a previous attempt of this run completed it. Returns that attempt's log entry, if any."""
    prev_entry = (
        {} if lake.run_id == MANUAL_RUN_ID else lake.log.last_entries().get(stage, {})
    )
    if prev_entry.get("status") == "ok":
        return prev_entry
    stage_fn()
    return {}

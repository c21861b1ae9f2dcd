"""Run a single stage, the daily pipeline, a streaming job or a query from the command line."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import UTC, date, datetime, time, timedelta
from functools import cached_property
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from hexleaf import plans
from hexleaf.config import DEFAULT_SETTINGS, MANUAL_RUN_ID, Interval, Settings
from hexleaf.jobs import (
    catalog,
    checks,
    compaction,
    corrections,
    daily,
    grid,
    ingest,
    onboarding,
    silver,
    warehouse,
)
from hexleaf.jobs.daily import Feeds
from hexleaf.jobs.georeference import audit_files
from hexleaf.jobs.grid import Grid, GridOptions
from hexleaf.jobs.ingest import RasterProvider
from hexleaf.jobs.lake import Lake
from hexleaf.operators.catalog import SceneSelection
from hexleaf.operators.inventory import list_expected_bands
from hexleaf.operators.silver import get_cell_series
from hexleaf.session import build_session
from hexleaf.sources.band_source import scan_band_files
from hexleaf.sources.catalog_files import read_stac_items
from hexleaf.sources.geotiff import read_blocks
from hexleaf.sources.inputs import InputTables
from hexleaf.streaming.arrivals import (
    enqueue_scenes,
    stream_new_scenes,
    get_pending_scenes_table,
)
from hexleaf.streaming.catalog import stream_late_scenes, stream_manifest
from hexleaf.streaming.change import follow_measurements
from hexleaf.streaming.health import stream_run_log
from hexleaf.streaming.scenes import stream_blocks, stream_uploads

EXIT_CHECKS_FAILED = 1
# Schedulers can be configured to skip downstream stages on this exit code.
EXIT_NOTHING_TO_DO = 99

# How far ahead the archive extends for a long-running stream. After that, the stream times out and must be restarted.
_STREAM_LIFETIME = timedelta(days=3650)
_OPTIONS = {
    "--start": {
        "type": date.fromisoformat,
        "help": "first UTC day (default: the start of the archive)",
    },
    "--end": {
        "type": date.fromisoformat,
        "help": "the day after the last (default: the end of the archive)",
    },
    "--limit": {"type": int, "help": "only the earliest scenes, this many"},
    "--stac": {
        "help": "read the catalog from these STAC JSON-lines files instead of catalog_items"
    },
    "--geotiffs": {
        "help": "fetch bands from this folder, or from the manifest's 'links', instead of source_blocks"
    },
    "--day-by-day": {
        "action": "store_true",
        "help": "one run per day instead of one for all",
    },
    "--days-per-step": {
        "type": int,
        "help": "load the archive in steps of this many days instead of at once",
    },
    "--full-refresh": {
        "action": "store_true",
        "help": "rebuild the fact instead of looking back",
    },
    "--changed-rows": {
        "action": "store_true",
        "help": "follow all changed rows of silver instead of looking back",
    },
    "--afresh": {
        "action": "store_true",
        "help": "read all months and models, also those that were checked before",
    },
    "--h3": {
        "action": "store_true",
        "help": "H3 cells instead of regular hexagons on the tile's map",
    },
    "--tile": {"action": "append", "help": "only this tile; may be repeated"},
    "--water-scene": {
        "action": "append",
        "default": [],
        "help": "take its tile's water share from this scene",
    },
    "--scene": {
        "action": "append",
        "default": [],
        "help": "take its tile's georeference from this scene",
    },
    "--month": {
        "action": "append",
        "help": "only this month, as yyyy-MM; may be repeated",
    },
    "--target-mb": {
        "type": int,
        "default": compaction.TARGET_FILE_BYTES >> 20,
        "help": "size of a compacted file",
    },
    "--every": {"help": "keep running at this interval, such as '10 minutes'"},
    "--out": {
        "help": "write the result to this new Parquet folder instead of printing its first rows"
    },
    "--version": {"type": int, "help": "a version that the command `history` lists"},
    "cell": {"type": int, "help": "a cell_idx"},
    "year": {"type": int},
    "folder": {"help": "where to write the files"},
    "statement": {"help": "Spark SQL that names models like tables"},
    "stream": {
        "choices": [
            "manifest",
            "late-scenes",
            "uploads",
            "blocks",
            "measurements",
            "run-log",
            "new-scenes",
        ]
    },
    "query": {
        "choices": sorted(plans.QUERIES),
        "metavar": "query",
        "help": "one of: %(choices)s",
    },
}


def _with_options(*options: str) -> Callable:
    def decorator(command: Callable) -> Callable:
        command.options = options
        return command

    return decorator


class Commands:
    """CLI subcommands. Each method decorated with `_with_options` returns an exit code, or None on success."""

    def __init__(
        self, spark: SparkSession, settings: Settings, args: argparse.Namespace
    ) -> None:
        self.arguments = args
        self.inputs = InputTables(spark, args.inputs)
        self.lake = Lake(spark, args.lake, settings, args.run_id)

    @_with_options()
    def adopt(self) -> None:
        """Bootstrap a lake from the bronze blocks and measurement loads in the input tables."""
        daily.bootstrap_lake(self.lake, self.inputs)

    @_with_options("--start", "--end", "--day-by-day", "--stac", "--geotiffs")
    def daily(self) -> int | None:
        """Run all stages for a date range, and exit with 1 if the warehouse then fails a data quality check."""
        if self.arguments.day_by_day:
            results = daily.run_daily_catchup(
                self.lake, self._feeds(), self._interval()
            ).values()
        else:
            results = [daily.run_interval(self.lake, self._feeds(), self._interval())]
        check_summaries = [result for result in results if result]
        return self._announce(check_summaries[-1]) if check_summaries else None

    @_with_options("--days-per-step", "--stac", "--geotiffs")
    def backfill(self) -> None:
        """Process scenes for all dates and run a full refresh of the warehouse."""
        daily.backfill(self.lake, self._feeds(), self.arguments.days_per_step)

    @_with_options("--stac")
    def catalog(self) -> None:
        """Rebuild the manifest."""
        catalog.refresh_manifest(self.lake, self._items(), self._georefs)

    @_with_options("--stac", "--out")
    def manifests(self) -> None:
        """Rebuild the manifest as of today's run, and list the runs in which each scene version was visible."""
        today = self.lake.settings.as_of.date()
        self._deliver(
            catalog.record_manifest_history(
                self.lake, self._items(), self._georefs, today
            )
        )

    @_with_options("--start", "--end")
    def gate(self) -> int | None:
        """Exit with 99 if the interval has no scenes."""
        return (
            None
            if catalog.has_work(self.lake, self._interval())
            else EXIT_NOTHING_TO_DO
        )

    @_with_options("--start", "--end", "--limit", "--geotiffs")
    def ingest(self) -> None:
        """Ingest missing bands into bronze."""
        ingest.ingest(self.lake, self._provider(), self._selection())

    @_with_options("--geotiffs", "--scene", "--out")
    def georefs(self) -> None:
        """Read each tile's georeference from the band files, and list the location that each file declares."""
        band_files = ingest.resolve_band_paths(
            list_expected_bands(self.lake.manifest.read()), self._band_folder
        )
        self._deliver(
            audit_files(self.lake, band_files, self._georefs, self.arguments.scene)
        )

    @_with_options("--h3", "--tile", "--water-scene")
    def grid(self) -> None:
        """Build the grid for tiles that have no measurements yet, leaving other tiles unchanged."""
        georefs = self._georefs
        tiles = self.arguments.tile
        grid.rebuild_grid(
            self.lake,
            georefs.filter(georefs.tile.isin(tiles)) if tiles else georefs,
            self._grid_options(),
        )

    @_with_options("--h3", "--water-scene", "--stac", "--geotiffs")
    def onboard(self) -> None:
        """Build the grid, ingest bands and compute measurements for tiles that have no cells yet."""
        onboarding.onboard_tiles(
            self.lake,
            self._items(),
            self._georefs,
            self._provider(),
            self._grid_options(),
        )

    @_with_options("--start", "--end", "--limit")
    def measure(self) -> None:
        """Compute measurements for complete scenes and write them to staging."""
        silver.compute_measurements(
            self.lake, self._grid.zones, self._grid.cells, self._selection()
        )

    @_with_options()
    def merge(self) -> None:
        """Upsert staging into silver."""
        merge_result = silver.merge_staged(self.lake)
        print(
            f"{merge_result.counts}, of which {merge_result.rows_changed} changed silver"
        )

    @_with_options()
    def rebuild(self) -> None:
        """Recompute measurements for all ingested scenes and overwrite silver, retaining the previous version."""
        silver.compute_measurements(self.lake, self._grid.zones, self._grid.cells)
        silver.replace_with_staged(self.lake)

    @_with_options("--geotiffs", "--out")
    def reprocess(self) -> None:
        """Re-ingest bands that the provider has changed, and update silver and the warehouse."""
        self._deliver(
            corrections.reprocess_scenes(
                self.lake, self._offered_blocks(), self._georefs, self._grid
            )
        )

    @_with_options()
    def purge(self) -> None:
        """Quarantine measurements that violate the fact table's constraints, and update the warehouse."""
        print(
            f"{corrections.purge_violations(self.lake, self._grid.cells, self._grid.neighbours)} rows removed"
        )

    @_with_options("--full-refresh", "--changed-rows")
    def models(self) -> None:
        """Build the warehouse from silver."""
        cells, _, neighbours = self._grid
        refresh_options = {
            "full_refresh": self.arguments.full_refresh,
            "changed_rows": self.arguments.changed_rows,
        }
        warehouse.build_models(self.lake, cells, neighbours, **refresh_options)

    @_with_options("--afresh")
    def check(self) -> int | None:
        """Run the data quality checks, and exit with 1 if an error-level check fails."""
        return self._announce(checks.run_checks(self.lake, self.arguments.afresh))

    @_with_options("statement", "--out")
    def sql(self) -> None:
        """Run a SQL query against the warehouse."""
        self._deliver(warehouse.sql(self.lake, self.arguments.statement))

    @_with_options("cell", "year", "--version", "--out")
    def series(self) -> None:
        """List a cell's time series for one year, from the current or an earlier version of silver."""
        silver_df = self.lake.silver.read(version=self.arguments.version)
        self._deliver(
            get_cell_series(silver_df, self.arguments.cell, self.arguments.year)
        )

    @_with_options("--target-mb", "--month", "--out")
    def compact(self) -> None:
        """Compact silver and cluster it by cell."""
        self._deliver(
            compaction.compact(
                self.lake.silver, self.arguments.target_mb << 20, self.arguments.month
            )
        )

    @_with_options("cell")
    def count(self) -> None:
        """Print the number of silver rows for a cell."""
        print(compaction.count_cell_rows(self.lake.silver, self.arguments.cell))

    @_with_options("--out")
    def history(self) -> None:
        """List the merges and overwrites of silver, with the table version that each produced."""
        self._deliver(silver.history(self.lake))

    @_with_options("folder")
    def export(self) -> None:
        """Write bronze bands and zone rasters as GeoTIFF files."""
        ingest.export_rasters(
            self.lake, self._georefs, self._grid.zones, self.arguments.folder
        )

    @_with_options("stream", "--every", "--geotiffs")
    def follow(self) -> None:
        """Run a streaming job, resuming from its last checkpoint."""
        lake = self.lake
        read_stream = self.inputs.stream
        trigger_interval = self.arguments.every
        stream_jobs = {
            "manifest": lambda: stream_manifest(
                lake, read_stream("catalog_items"), self._georefs, trigger_interval
            ),
            "late-scenes": lambda: stream_late_scenes(
                lake, read_stream("catalog_items"), trigger_interval
            ),
            "uploads": lambda: stream_uploads(
                lake, read_stream("object_listing"), trigger_interval
            ),
            "blocks": lambda: stream_blocks(
                lake,
                read_stream("bronze_blocks"),
                lake.manifest.read(),
                self._grid.zones,
                self._grid.cells,
                trigger_interval,
            ),
            "measurements": lambda: follow_measurements(
                lake,
                read_stream("measurement_loads"),
                self._grid.cells,
                self._grid.neighbours,
                trigger_interval,
            ),
            "run-log": lambda: stream_run_log(
                lake, read_stream("stage_log"), trigger_interval
            ),
            "new-scenes": lambda: stream_new_scenes(
                lake,
                Feeds(
                    read_stream("catalog_items"),
                    self._georefs,
                    self._provider(),
                    self._grid,
                ),
                trigger_interval,
            ),
        }
        streaming_query = stream_jobs[self.arguments.stream]()
        if not streaming_query.awaitTermination(_STREAM_LIFETIME.total_seconds()):
            streaming_query.stop()
            raise TimeoutError(
                "the stream has reached the end of its archive; start it again"
            )

    @_with_options()
    def retry(self) -> None:
        """Requeue all pending scenes for the new-scenes stream, including those that exhausted their retries."""
        enqueue_scenes(self.lake, get_pending_scenes_table(self.lake).read())

    @_with_options("query", "--out")
    def query(self) -> None:
        """Run a predefined query directly on the input tables."""
        self._deliver(
            plans.QUERIES[self.arguments.query](
                self.lake.spark, self.inputs.folder, self.lake.settings
            )
        )

    @cached_property
    def _georefs(self) -> DataFrame:
        return self.inputs.read("tile_georefs")

    @cached_property
    def _delivered_grid(self) -> Grid | None:
        return (
            grid.read_external_grid(self.inputs)
            if self.inputs.has("grid_cells")
            else None
        )

    @cached_property
    def _grid(self) -> Grid:
        return grid.get_current_grid(self.lake, self._delivered_grid)

    @property
    def _band_folder(self) -> str | None:
        return None if self.arguments.geotiffs == "links" else self.arguments.geotiffs

    def _grid_options(self) -> GridOptions:
        return GridOptions(
            self.arguments.h3, self.arguments.water_scene, self._delivered_grid
        )

    def _interval(self) -> Interval:
        archive = self.lake.settings.archive
        return Interval(
            self.arguments.start or archive.start, self.arguments.end or archive.end
        )

    def _selection(self) -> SceneSelection:
        return SceneSelection(self._interval(), self.arguments.limit)

    def _items(self) -> DataFrame:
        stac_path = self.arguments.stac
        return (
            read_stac_items(self.lake.spark, stac_path)
            if stac_path
            else self.inputs.read("catalog_items")
        )

    def _provider(self) -> RasterProvider:
        if self.arguments.geotiffs:
            return ingest.make_file_provider(self._band_folder, self._georefs)
        return ingest.make_table_provider(self.inputs.read("source_blocks"))

    def _offered_blocks(self) -> DataFrame:
        block_size = self.lake.settings.block_size
        if self._band_folder:
            return scan_band_files(self.lake.spark, self._band_folder, block_size)
        if self.arguments.geotiffs:
            band_files = ingest.resolve_band_paths(
                list_expected_bands(self.lake.manifest.read())
            )
            return read_blocks(band_files.drop("tile"), block_size).drop("fault")
        return self.inputs.read("source_blocks")

    def _feeds(self) -> Feeds:
        return Feeds(self._items(), self._georefs, self._provider(), self._grid)

    def _announce(self, summary: checks.CheckSummary) -> int | None:
        summary.report.filter("status != 'pass'").show(100, truncate=False)
        return None if summary.passed else EXIT_CHECKS_FAILED

    def _deliver(self, df: DataFrame) -> None:
        if self.arguments.out:
            df.write.parquet(self.arguments.out)
        else:
            df.show(50, truncate=False)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    parser = _build_parser()
    args = parser.parse_args(argv)
    settings = _resolve_settings(args)
    if (getattr(args, "start", None) or date.max) < settings.archive.start:
        parser.error(
            f"the archive starts on {settings.archive.start}; move it with --settings"
        )
    spark = spark or build_session(
        args.master, settings, dict(pair.split("=", 1) for pair in args.conf)
    )
    try:
        return getattr(Commands(spark, settings, args), args.command)() or 0
    except grid.TileInUseError as error:
        parser.error(str(error))


def _resolve_settings(args: argparse.Namespace) -> Settings:
    """Load the settings and adjust the archive and calendar to the run, so a fixed date never causes skipped scenes.

    Only predefined queries keep the configured dates, unless `--today` is given.
    """
    settings = (
        Settings.from_toml(args.settings.read_text())
        if args.settings
        else DEFAULT_SETTINGS
    )
    if args.command == "query" and not args.today:
        return settings
    today = args.today or datetime.now(UTC).date()
    last_day = today + _STREAM_LIFETIME if getattr(args, "every", None) else today
    if end := getattr(args, "end", None):
        last_day = max(last_day, end - timedelta(1))
    calendar = settings.calendar._replace(
        start=min(settings.calendar.start, settings.archive.start)
    )
    return replace(
        settings, as_of=datetime.combine(today, time(), UTC), calendar=calendar
    ).until(last_day)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="hexleaf", description=__doc__)
    parser.add_argument(
        "--inputs",
        default="inputs",
        help="folder of the input tables (default: %(default)s)",
    )
    parser.add_argument(
        "--lake",
        default="lake",
        help="folder of the stored tables (default: %(default)s)",
    )
    parser.add_argument(
        "--settings",
        type=Path,
        help="TOML file that overrides fields of hexleaf.config.Settings",
    )
    parser.add_argument(
        "--today",
        type=date.fromisoformat,
        help="the last day of the archive (default: by the clock)",
    )
    parser.add_argument(
        "--run-id",
        default=MANUAL_RUN_ID,
        help="name of this run; repeat it to resume after a stop",
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit sets one")
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, command in vars(Commands).items():
        if hasattr(command, "options"):
            subparser = subparsers.add_parser(
                name, help=inspect.getdoc(command), description=inspect.getdoc(command)
            )
            for option in command.options:
                subparser.add_argument(option, **_OPTIONS[option])
    return parser

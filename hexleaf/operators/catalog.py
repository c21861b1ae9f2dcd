"""Build the manifest of scenes to process from the provider's catalog."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from hexleaf.config import DEFAULT_SETTINGS, BoundingBox, Interval, Settings
from hexleaf.functions.expressions import (
    array_literal,
    derive_columns,
    literal,
    to_aliased_columns,
)
from hexleaf.functions.numbers import finite_or_null
from hexleaf.functions.spectral import BANDS
from hexleaf.functions.times import (
    date_sequence,
    parse_iso_timestamp,
    utc_date,
    utc_timestamp,
    in_interval,
    year_month,
)
from hexleaf.operators.joins import repartition_for_fanout
from hexleaf.operators.ordering import (
    GRAND_TOTAL_KEY,
    get_latest_records,
    aggregate_with_quantiles,
    with_grand_total_rows,
)
from hexleaf.scratch import checkpoint_dataframe

HREF_COLUMNS = {band: f"href_{band.lower()}" for band in BANDS}
MANIFEST_COLUMNS = [
    "scene_id",
    "captured_at",
    "tile",
    "cloud_cover",
    "nodata_pct",
    *HREF_COLUMNS.values(),
]
ITEM_KEY = ["scene_id", "indexed_at"]
CAPTURE_DATE_SQL = utc_date("captured_at")
# The UTC hour at which the daily run starts.
DAILY_RUN_HOUR = 12

_ITEM_COLUMNS = [*MANIFEST_COLUMNS, "collection_id", "indexed_at", "reject_reason"]
_FIELD_EXPRESSIONS = {
    "captured_at": parse_iso_timestamp("props.datetime"),
    "tile": "props.grid_code",
    "cloud_cover": finite_or_null("props.cloud_cover"),
    "nodata_pct": finite_or_null("props.nodata_pct"),
}


class SceneSelection(NamedTuple):
    """Optional filters for the scenes that a stage processes. `limit` keeps the earliest scenes."""

    interval: Interval | None = None
    limit: int | None = None
    scene_ids: DataFrame | None = None

    def of(self, manifest: DataFrame) -> DataFrame:
        scenes = (
            manifest.filter(in_interval(CAPTURE_DATE_SQL, self.interval))
            if self.interval
            else manifest
        )
        if self.scene_ids is not None:
            scenes = scenes.join(self.scene_ids, "scene_id", "left_semi")
        return (
            scenes.orderBy("captured_at", "scene_id").limit(self.limit)
            if self.limit
            else scenes
        )


ALL_SCENES = SceneSelection()


def flatten_items(items: DataFrame) -> DataFrame:
    """Add the manifest columns to every item, plus a `reject_reason` that is null for valid items."""
    is_missing_asset = " OR ".join(f"{href} IS NULL" for href in HREF_COLUMNS.values())
    return derive_columns(
        items,
        **_FIELD_EXPRESSIONS,
        **{
            HREF_COLUMNS[band]: f"try_element_at(assets, '{asset}').href"
            for band, asset in BANDS.items()
        },
        reject_reason=f"""CASE WHEN props.datetime IS NULL THEN 'missing_datetime'
                               WHEN captured_at IS NULL THEN 'bad_datetime'
                               WHEN {is_missing_asset} THEN 'missing_asset' END""",
    )


def get_item_versions(items: DataFrame) -> DataFrame:
    """Return all item versions, flattened and deduplicated."""
    flattened = flatten_items(items).selectExpr(
        *ITEM_KEY, *MANIFEST_COLUMNS[1:], "reject_reason"
    )
    return flattened.distinct()


def get_rejected_items(items: DataFrame) -> DataFrame:
    """Return invalid item versions in their source schema, deduplicated, with a `reject_reason`."""
    rejected = flatten_items(items).filter("reject_reason IS NOT NULL")
    return rejected.selectExpr(*items.columns, "reject_reason").dropDuplicates(ITEM_KEY)


def get_latest_items(items: DataFrame) -> DataFrame:
    """Return the latest version of each item, flattened, even if that version is invalid."""
    flattened = flatten_items(items).selectExpr(*_ITEM_COLUMNS)
    return get_latest_records(flattened, ["scene_id"], "indexed_at")


def select_scenes(
    latest_items: DataFrame, georefs: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return manifest rows for the latest items that are valid, match the settings and cover a monitored tile."""
    return _filter_usable_items(latest_items, georefs, settings).selectExpr(
        *MANIFEST_COLUMNS
    )


def build_manifest(
    items: DataFrame, georefs: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build the manifest from each item's latest version, so a revision that fails the filters removes its scene."""
    return select_scenes(get_latest_items(items), georefs, settings)


def manifest_history(
    items: DataFrame, georefs: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each item version that appeared in a daily run's manifest, with its first and last run dates.

    A run starts at `DAILY_RUN_HOUR` on every day of the archive. It reads the items indexed by then and keeps scenes
    captured up to the run date. `seen_when_due` is true if the run on the day after capture included the version.
    """
    day_micros = 86_400 * 10**6
    shifted_micros = f"(unix_micros(indexed_at) - {DAILY_RUN_HOUR * 3600 * 10**6 + 1})"
    seen_from = f"date_from_unix_date(int(({shifted_micros} - pmod({shifted_micros}, {day_micros})) div {day_micros}) + 1)"
    flattened = flatten_items(items).selectExpr(
        *_ITEM_COLUMNS, f"{seen_from} AS seen_from"
    )
    # Only the latest version before each run matters, so a scene's window partition has at most one row per day.
    superseded_on = "lead(seen_from) OVER (PARTITION BY scene_id ORDER BY seen_from)"
    versions = derive_columns(
        get_latest_records(flattened, ["scene_id", "seen_from"], "indexed_at"),
        first_run=f"greatest(seen_from, {CAPTURE_DATE_SQL})",
        last_run=f"date_sub(least({superseded_on}, {literal(settings.archive.end)}), 1)",
    )
    valid_versions = _filter_usable_items(versions, georefs, settings).filter(
        "first_run <= last_run"
    )
    seen_when_due = f"date_add({CAPTURE_DATE_SQL}, 1) BETWEEN first_run AND last_run AS seen_when_due"
    return valid_versions.selectExpr(
        *ITEM_KEY,
        "tile",
        "captured_at",
        "cloud_cover",
        "nodata_pct",
        "first_run",
        "last_run",
        seen_when_due,
    )


def search(
    items: DataFrame,
    bbox: BoundingBox,
    tile: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return the latest items that intersect `bbox` and match the configured collection, dates and cloud limit."""
    west, south, east, north = (
        finite_or_null(f"get(bbox, {index})") for index in range(4)
    )
    conditions = [
        _item_filter_sql(settings),
        in_interval(CAPTURE_DATE_SQL, settings.archive),
        "size(bbox) = 4",
        f"{west} <= {literal(bbox.east)} AND {east} >= {literal(bbox.west)}",
        f"{south} <= {literal(bbox.north)} AND {north} >= {literal(bbox.south)}",
        "true" if tile is None else f"tile = {literal(tile)}",
    ]
    output_cols = ["scene_id", "captured_at", "tile", "cloud_cover"]
    flagged = derive_columns(items, **_FIELD_EXPRESSIONS).selectExpr(
        *output_cols, "indexed_at", f"{' AND '.join(conditions)} AS matches"
    )
    return (
        get_latest_records(flagged, ["scene_id"], "indexed_at")
        .filter("matches")
        .selectExpr(*output_cols)
    )


def compute_gate_decisions(
    manifest: DataFrame, georefs: DataFrame, interval: Interval
) -> DataFrame:
    """Count scenes for every tile and day, with status 'ok' if there are any to process and 'skip' otherwise."""
    tile_days = repartition_for_fanout(georefs.select("tile"), "tile").selectExpr(
        "tile", f"explode({date_sequence(interval)}) AS day"
    )
    counts = manifest.groupBy("tile", *to_aliased_columns(day=CAPTURE_DATE_SQL)).count()
    return tile_days.join(counts, ["tile", "day"], "left").selectExpr(
        "tile",
        "day AS interval_start",
        "date_add(day, 1) AS interval_end",
        "coalesce(count, 0) AS scenes",
        "if(count > 0, 'ok', 'skip') AS status",
    )


def profile(manifest: DataFrame) -> DataFrame:
    """Compute summary statistics of the reported cloud and nodata percentages, per tile and overall as tile '*'."""
    measures = ["cloud_cover", "nodata_pct"]
    unpivoted = checkpoint_dataframe(manifest.select("tile", *measures)).unpivot(
        "tile", measures, "measure", "share"
    )
    stats = aggregate_with_quantiles(
        with_grand_total_rows(unpivoted, "tile"),
        ["tile", "measure"],
        "share",
        {"p25": 0.25, "p50": 0.5, "p75": 0.75},
        n_scenes="count(*)",
        n_values="count(share)",
        mean_value="avg(share)",
        std_value="stddev_samp(share)",
        min_value="min(share)",
        max_value="max(share)",
    )
    grand_total_keys = manifest.sparkSession.sql(
        f"SELECT '{GRAND_TOTAL_KEY}' AS tile, explode({array_literal(measures)}) AS measure"
    )
    summary = stats.join(grand_total_keys, ["tile", "measure"], "full").fillna(
        0, ["n_scenes", "n_values"]
    )
    return summary.selectExpr("* EXCEPT (max_value)", "max_value")


def select_clearest_scenes(
    manifest: DataFrame, max_nodata_pct: float = 5.0
) -> DataFrame:
    """Return the least cloudy scene per tile and month among those with nodata below `max_nodata_pct`."""
    by_tile_month = manifest.filter(f"nodata_pct < {literal(max_nodata_pct)}").groupBy(
        "tile", *to_aliased_columns(year_month=year_month(CAPTURE_DATE_SQL))
    )
    clearest = by_tile_month.agg(
        *to_aliased_columns(
            best="min(struct(cloud_cover, captured_at, scene_id, nodata_pct))",
            n_candidates="count(*)",
        )
    )
    scene_cols = (
        f"best.{name}"
        for name in ("scene_id", "captured_at", "cloud_cover", "nodata_pct")
    )
    return clearest.selectExpr("tile", "year_month", *scene_cols, "n_candidates")


def extract_item_arrivals(
    items: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the index time, tile and capture day of each matching item version. Supports streaming input."""
    matching_items = derive_columns(items, **_FIELD_EXPRESSIONS).filter(
        f"{_item_filter_sql(settings)} AND tile IS NOT NULL"
    )
    arrivals = matching_items.selectExpr(
        "tile", f"{CAPTURE_DATE_SQL} AS capture_day", "scene_id", "indexed_at"
    )
    return arrivals.filter("capture_day IS NOT NULL")


def count_late_scenes(
    first_arrivals: DataFrame, run_delay_hours: int = DAILY_RUN_HOUR
) -> DataFrame:
    """Count late-arriving scenes per tile and day. A day's run starts `run_delay_hours` after the day ends."""
    is_late = f"indexed_at > {utc_timestamp('capture_day', 24 + run_delay_hours)}"
    return first_arrivals.groupBy("tile", "capture_day").agg(
        *to_aliased_columns(
            n_scenes="count(*)",
            n_late=f"count_if({is_late})",
            needs_replay=f"bool_or({is_late})",
        )
    )


def _filter_usable_items(
    flattened: DataFrame, georefs: DataFrame, settings: Settings
) -> DataFrame:
    matching_items = flattened.filter(
        f"reject_reason IS NULL AND {_item_filter_sql(settings)} AND {in_interval(CAPTURE_DATE_SQL, settings.archive)}"
    )
    return matching_items.join(georefs, "tile", "left_semi")


def _item_filter_sql(settings: Settings) -> str:
    return f"collection_id = {literal(settings.collection)} AND cloud_cover < {literal(settings.max_cloud_pct)}"

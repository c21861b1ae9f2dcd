"""Zonal statistics: aggregate scene pixels per cell or area. This is the most expensive step in the pipeline.

Zones are shuffled; band data is not. A zone raster is run-length encoded to a few megabytes per full-size tile and
shuffled to the tasks that hold the matching band blocks. Bronze is therefore scanned once for any number of tiles, and
neither zones nor scenes are broadcast. Each block is exploded and partially aggregated within its task, so a large
scene or a skewed tile or month cannot cause stragglers. Zone blocks must be valid.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hexleaf.config import DEFAULT_SETTINGS, Settings
from hexleaf.functions.arrays import to_images, to_pixel_lists
from hexleaf.functions.expressions import (
    derive_columns,
    literal,
    to_aliased_columns,
    is_in,
)
from hexleaf.functions.numbers import percent
from hexleaf.functions.spectral import (
    BANDS,
    WATER_CLASS,
    is_observed,
    is_valid,
    ndvi,
    ndwi,
)
from hexleaf.operators.blocks import (
    PARTITION_KEY,
    POSITION_COLUMNS,
    STACKS_PER_TILE,
    BandBlockSource,
    RasterSource,
    band_values_sql,
    with_stack,
)
from hexleaf.operators.catalog import CAPTURE_DATE_SQL
from hexleaf.operators.clouds import NEAR_CLOUD_BAND, build_cloud_buffer_blocks
from hexleaf.operators.joins import (
    LookupTable,
    force_shuffle_join,
    repartition_for_fanout,
)
from hexleaf.operators.silver import with_coverage_fractions
from hexleaf.scratch import checkpoint_dataframe

UNASSIGNED_ZONE = -1
WATER_COUNT_AGGS = {
    "n_classified": "count_if(scl != 0)",
    "n_water": f"count_if(scl = {WATER_CLASS})",
}
SCL_ONLY_BANDS = {"SCL": "scl"}

_TILE_BLOCK_KEY = ["tile", *POSITION_COLUMNS]
_POLYGONS_PER_BUCKET = 64
_MAX_PUSHDOWN_TILES = 256
_HASHED_BYTES_PER_TASK = 256 * 2**20
_COUNT_AGGS = {
    "observed_count": "count_if(is_observed)",
    "valid_count": "count(clear_ndvi)",
}
_NDVI_AGGS = {"ndvi_mean": "avg(clear_ndvi)", "ndvi_std": "stddev_pop(clear_ndvi)"}
_RLE_COLUMNS = ("run_zones", "run_starts", "run_lengths")


def filter_complete_scenes(
    manifest: DataFrame, rasters: RasterSource, bands: Sequence[str] = tuple(BANDS)
) -> DataFrame:
    """Return the manifest rows for scenes that have all of `bands`. Incomplete scenes are left for a later run."""
    return manifest.join(rasters.scenes_with(bands), "scene_id", "left_semi")


def build_scene_lookup(scenes: DataFrame) -> LookupTable:
    """Build the lookup table of scenes to measure from manifest rows.

    Grouping pixels by the surrogate key `scene_no` is three times as fast as hashing a scene id for each pixel. The
    table is materialised before use, so the keys remain stable even if an executor is lost.
    """
    columns = (
        "monotonically_increasing_id() AS scene_no",
        "scene_id",
        "tile",
        f"{CAPTURE_DATE_SQL} AS observed_on",
    )
    return LookupTable(
        scenes.selectExpr(*columns), tiles="sort_array(collect_set(tile))"
    )


def aggregate_by_zone(
    scenes: LookupTable,
    rasters: RasterSource,
    zones: DataFrame,
    bands: Mapping[str, str],
    /,
    **aggregates: str,
) -> DataFrame:
    """Aggregate each scene's pixels by the zones of its tile, including zones with no data, and add `pixel_count`.

    Aggregates can reference one column per band and, given all four bands, is_observed, clear_ndvi and clear_ndwi.
    """
    zone_runs = LookupTable(
        _run_length_encode_zones(_filter_zones_for_scenes(scenes, zones))
    )
    blocks, scene_versions, num_partitions = rasters.aligned(scenes, bands)
    # Attach each stack's scenes to its runs as a map. Using the scene as a join key would shuffle the blocks.
    scene_map_expr = "map_from_entries(collect_list(struct(edition, scene_no)))"
    stacks = (
        with_stack(scene_versions)
        .groupBy("tile", "stack")
        .agg(*to_aliased_columns(scene_nos=scene_map_expr))
    )
    stack_runs = zone_runs.rows.join(force_shuffle_join(stacks), "tile")
    join_strategy = (
        "shuffle_hash"
        if STACKS_PER_TILE * zone_runs.bytes <= num_partitions * _HASHED_BYTES_PER_TASK
        else "merge"
    )
    joined = derive_columns(
        blocks.join(stack_runs.hint(join_strategy), PARTITION_KEY),
        scene_no="try_element_at(scene_nos, edition)",
    )
    spans = joined.filter("scene_no IS NOT NULL").selectExpr(
        "*", "posexplode(run_zones) AS (run, zone_no)"
    )
    spans = derive_columns(
        spans,
        r="int(run_starts[run] div zone_width)",
        first_c="run_starts[run] % zone_width",
    )
    totals = _aggregate_spans(
        derive_columns(spans, last_c="first_c + run_lengths[run] - 1"),
        "zone_no",
        bands,
        aggregates,
    )
    span_lengths = zone_runs.rows.selectExpr(
        "tile", "inline(arrays_zip(run_zones, run_lengths)) AS (zone_no, length)"
    )
    return _expand_to_all_scenes(scenes, span_lengths, totals, "zone_no")


def measure_scenes(
    scenes: LookupTable, rasters: RasterSource, zones: DataFrame, cells: DataFrame
) -> DataFrame:
    """Compute silver rows: each scene's cloud-masked spectral indices for every cell of its tile that has pixels."""
    index_aggs = {**_NDVI_AGGS, "ndwi_mean": "avg(clear_ndwi)"}
    totals = _with_cell_ids(
        aggregate_by_zone(scenes, rasters, zones, BANDS, **index_aggs, **_COUNT_AGGS),
        cells,
    )
    return with_coverage_fractions(
        totals.select(
            "scene_id",
            "cell_idx",
            "tile",
            "observed_on",
            *index_aggs,
            "pixel_count",
            *_COUNT_AGGS,
        )
    )


def compute_water_fractions(
    scenes: LookupTable,
    rasters: RasterSource,
    zones: DataFrame,
    cells: DataFrame,
    regions: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compute the water percentage per scene and cell, and whether it disagrees with the cell's `is_land` flag."""
    totals = _with_cell_ids(
        aggregate_by_zone(scenes, rasters, zones, SCL_ONLY_BANDS, **WATER_COUNT_AGGS),
        cells,
    )
    return totals.join(regions.select("cell_idx", "is_land"), "cell_idx").selectExpr(
        "scene_id",
        "cell_idx",
        *WATER_COUNT_AGGS,
        f"{percent('n_water', 'n_classified')} AS water_pct",
        f"(water_pct < {literal(settings.max_land_water_pct)}) != is_land AS land_flag_differs",
    )


def compute_cloud_buffer_effect(
    scenes: LookupTable,
    blocks: DataFrame,
    zones: DataFrame,
    cells: DataFrame,
    block_size: int,
    buffer_radius: int = 2,
) -> DataFrame:
    """Compute each cell's NDVI with and without also masking pixels within `buffer_radius` of cloud or shadow."""
    rasters = BandBlockSource(
        blocks.unionByName(
            build_cloud_buffer_blocks(
                scenes.restrict(blocks, "scene_id"), block_size, buffer_radius
            )
        )
    )
    buffered_ndvi_expr = "if(near_cloud = 0, clear_ndvi, NULL)"
    aggregates = {
        "valid_count": "count(clear_ndvi)",
        "ndvi_mean": "avg(clear_ndvi)",
        "buffered_count": f"count({buffered_ndvi_expr})",
        "buffered_ndvi_mean": f"avg({buffered_ndvi_expr})",
    }
    totals = aggregate_by_zone(
        scenes, rasters, zones, {**BANDS, NEAR_CLOUD_BAND: "near_cloud"}, **aggregates
    )
    return _with_cell_ids(totals, cells).selectExpr("scene_id", "cell_idx", *aggregates)


def measure_areas(
    scenes: LookupTable, rasters: RasterSource, spans: DataFrame
) -> DataFrame:
    """Compute cloud-masked NDVI per scene and polygon, using spans from `scanline.compute_covered_spans`.

    Unlike zones, polygons may overlap, so each has its own list of spans per block. To limit skew, a block with many
    polygons is replicated across salt buckets (`lane`), each of which processes a subset of the polygons.
    """
    polygon_spans = spans.groupBy(*_TILE_BLOCK_KEY, "polygon_id").agg(
        *to_aliased_columns(
            spans="collect_list(struct(r, first_c, last_c))",
            length="sum(last_c - first_c + 1)",
        )
    )
    polygon_spans = checkpoint_dataframe(polygon_spans)
    bucket_counts = LookupTable(
        polygon_spans.groupBy(*_TILE_BLOCK_KEY).agg(
            *to_aliased_columns(lanes=f"int(ceil(count(*) / {_POLYGONS_PER_BUCKET}))")
        )
    )
    salted_spans = bucket_counts.attach(
        polygon_spans, *_TILE_BLOCK_KEY, salt_by=["polygon_id"]
    )
    salted_spans = derive_columns(salted_spans, lane="pmod(hash(polygon_id), lanes)")
    blocks, scene_versions, _ = rasters.aligned(scenes, BANDS)
    blocks = LookupTable(scene_versions.select("edition", "scene_no", "tile")).attach(
        blocks, "edition"
    )
    blocks = bucket_counts.attach(blocks, *_TILE_BLOCK_KEY, salt_by=["scene_no"])
    replicated_blocks = repartition_for_fanout(
        derive_columns(blocks, lane="explode(sequence(0, lanes - 1))").drop("lanes"),
        "scene_no",
        *POSITION_COLUMNS,
        "lane",
    )
    joined = LookupTable(salted_spans).attach(
        replicated_blocks, *_TILE_BLOCK_KEY, "lane", salt_by=["scene_no"]
    )
    totals = _aggregate_spans(
        joined.selectExpr("*", "inline(spans)"),
        "polygon_id",
        BANDS,
        _COUNT_AGGS | _NDVI_AGGS,
    )
    measurements = _expand_to_all_scenes(scenes, polygon_spans, totals, "polygon_id")
    return measurements.selectExpr(
        "polygon_id", "scene_id", "pixel_count", *_COUNT_AGGS, *_NDVI_AGGS
    )


def _filter_zones_for_scenes(scenes: LookupTable, zones: DataFrame) -> DataFrame:
    """Filter zones to the scenes' tiles.

    A short tile list is pushed down to the scan. A long one would bloat every query plan, so it is joined instead.
    """
    tiles = scenes.figures["tiles"]
    if len(tiles) <= _MAX_PUSHDOWN_TILES:
        return zones.filter(is_in("tile", tiles))
    return LookupTable(scenes.rows.select("tile").distinct()).restrict(zones, "tile")


def _run_length_encode_zones(zones: DataFrame) -> DataFrame:
    """Run-length encode each pixel row of the zone blocks, omitting unassigned pixels."""

    def encode_image(image: np.ndarray) -> tuple[np.ndarray, ...]:
        is_start = np.full(image.shape, True)
        is_start[:, 1:] = image[:, 1:] != image[:, :-1]
        starts = np.flatnonzero(is_start)
        values = image[is_start]
        return tuple(
            column[values != UNASSIGNED_ZONE]
            for column in (values, starts, np.diff(starts, append=image.size))
        )

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            encoded = batch.drop_columns("pixels")
            columns = zip(
                *map(
                    encode_image,
                    to_images(batch["pixels"], batch["zone_width"], UNASSIGNED_ZONE),
                )
            )
            for name, column in zip(_RLE_COLUMNS, columns):
                encoded = encoded.append_column(name, to_pixel_lists(column))
            yield encoded

    schema = f"tile string, block_row int, block_col int, zone_width int, {', '.join(f'{n} array<int>' for n in _RLE_COLUMNS)}"
    return zones.selectExpr(
        *_TILE_BLOCK_KEY, "width AS zone_width", "pixels"
    ).mapInArrow(encode_batches, schema)


def _aggregate_spans(
    spans: DataFrame,
    area_key: str,
    bands: Mapping[str, str],
    aggregates: Mapping[str, str],
) -> DataFrame:
    """Aggregate the pixel spans (row `r`, columns `first_c` to `last_c`) of aligned blocks by scene and `area_key`."""
    pixels = spans.selectExpr("*", "explode(sequence(first_c, last_c, 1)) AS c")
    values = pixels.selectExpr("scene_no", area_key, *band_values_sql(bands))
    if set(BANDS) <= set(bands):
        values = derive_columns(
            values,
            is_observed=is_observed(),
            _is_valid=is_valid(),
            clear_ndvi=f"if(_is_valid, {ndvi()}, NULL)",
            clear_ndwi=f"if(_is_valid, {ndwi()}, NULL)",
        )
    return values.groupBy("scene_no", area_key).agg(*to_aliased_columns(**aggregates))


def _expand_to_all_scenes(
    scenes: LookupTable, span_lengths: DataFrame, totals: DataFrame, area_key: str
) -> DataFrame:
    """Return a row per area and scene of its tile, with `length` summed as `pixel_count` and missing counts set to 0."""
    area_sizes = span_lengths.groupBy("tile", area_key).agg(
        *to_aliased_columns(pixel_count="sum(length)")
    )
    count_columns = [
        name
        for name, dtype in totals.drop("scene_no", area_key).dtypes
        if dtype == "bigint"
    ]
    scene_areas = scenes.attach(area_sizes, "tile", salt_by=[area_key])
    return scene_areas.join(
        force_shuffle_join(totals), ["scene_no", area_key], "left"
    ).fillna(0, count_columns)


def _with_cell_ids(totals: DataFrame, cells: DataFrame) -> DataFrame:
    return totals.join(
        force_shuffle_join(cells.select("tile", "zone_no", "cell_idx")),
        ["tile", "zone_no"],
    )

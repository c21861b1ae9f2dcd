"""Scanline rasterization of polygons.

No point-in-polygon tests are needed. Each edge is intersected with the centre lines of the pixel rows, and each pair
of intersections bounds a span of covered pixels. The cost scales with polygon perimeter, not with polygon area or
the number of pixel-polygon pairs.
"""

from pyspark.sql import DataFrame

from hexleaf.functions.expressions import derive_columns, literal, to_aliased_columns
from hexleaf.functions.georeference import grid_col, grid_row
from hexleaf.operators.blocks import POSITION_COLUMNS, generate_tile_blocks
from hexleaf.operators.joins import repartition_for_fanout

_SCANLINE_KEY = ["tile", *POSITION_COLUMNS, "r"]


def compute_covered_spans(edges: DataFrame, block_size: int) -> DataFrame:
    """Return the spans of pixels whose centres lie in each polygon by the even-odd rule, clipped to the tile.

    `edges` has polygon_id, the map coordinates (x, y) and (next_x, next_y), and the tile's georeference
    columns. Each output row is a span within one block: row `r`, columns `first_c` to `last_c`.
    """
    start, end = (
        f"struct({grid_row(x, y)} AS row, {grid_col(x, y)} AS col)"
        for x, y in (("x", "y"), ("next_x", "next_y"))
    )
    # Orient every edge downwards, so polygons that share an edge get identical intersections and leave no gap.
    oriented_edges = edges.selectExpr(
        "tile",
        "polygon_id",
        "width",
        f"least({start}, {end}) AS upper",
        f"greatest({start}, {end}) AS lower",
        f"{_first_pixel_at_or_after('upper.row', 'height')} AS first_row",
        f"{_first_pixel_at_or_after('lower.row', 'height')} - 1 AS last_row",
    )
    edge_rows = oriented_edges.selectExpr(
        "*", f"explode({_inclusive_range('first_row', 'last_row')}) AS pixel_row"
    )
    intersection_expr = "upper.col + (pixel_row + 0.5D - upper.row) * (lower.col - upper.col) / (lower.row - upper.row)"
    # The collected list is bounded: a scanline has no more intersections than the ring has vertices.
    scanlines = edge_rows.groupBy("tile", "polygon_id", "pixel_row").agg(
        *to_aliased_columns(
            cuts=f"sort_array(collect_list({_first_pixel_at_or_after(intersection_expr, 'width')}))"
        )
    )
    pairs_expr = "transform(sequence(0, size(cuts) - 1, 2), i -> struct(cuts[i] AS lo, get(cuts, i + 1) - 1 AS hi))"
    spans = scanlines.selectExpr(
        "tile", "polygon_id", "pixel_row", f"inline({pairs_expr})"
    ).filter("lo <= hi")
    return spans.selectExpr(
        "*",
        f"explode(sequence(int(lo div {block_size}), int(hi div {block_size}))) AS block_col",
    ).selectExpr(
        "tile",
        "polygon_id",
        f"int(pixel_row div {block_size}) AS block_row",
        "block_col",
        f"pixel_row % {block_size} AS r",
        f"greatest(0, lo - {block_size} * block_col) AS first_c",
        f"least({block_size - 1}, hi - {block_size} * block_col) AS last_c",
    )


def rasterize_spans(
    spans: DataFrame, georefs: DataFrame, block_size: int, nodata: int | None = None
) -> DataFrame:
    """Rasterize spans into blocks that fully cover each tile.

    `pixels` holds the highest polygon id at each pixel, or `nodata`, and `depths` the number of polygons covering it.
    Identical spans are pre-aggregated, so the work per block is bounded by the block size, regardless of how many
    polygons overlap it.
    """
    span_counts = spans.groupBy(*_SCANLINE_KEY, "first_c", "last_c").agg(
        *to_aliased_columns(top_id="max(polygon_id)", depth="count(*)")
    )
    background = generate_tile_blocks(georefs, block_size).selectExpr(
        "tile",
        *POSITION_COLUMNS,
        "explode(sequence(0, height - 1)) AS r",
        "0 AS first_c",
        "width - 1 AS last_c",
        "0L AS depth",
    )
    layers = repartition_for_fanout(
        span_counts.unionByName(background, allowMissingColumns=True),
        "tile",
        *POSITION_COLUMNS,
    )
    scanlines = layers.groupBy(*_SCANLINE_KEY).agg(
        *to_aliased_columns(
            width="max(last_c) + 1",
            layers="collect_list(struct(first_c, last_c + 1 AS stop, top_id, depth))",
        )
    )
    # Split each scanline at every span boundary. Within a segment, all pixels are covered by the same spans.
    runs = derive_columns(
        scanlines,
        _cuts="sort_array(array_union(layers.first_c, layers.stop))",
        _pieces="""transform(sequence(1, size(_cuts) - 1), i -> struct(
            _cuts[i] - _cuts[i - 1] AS length,
            filter(layers, layer -> layer.first_c < _cuts[i] AND layer.stop >= _cuts[i]) AS layers))""",
        runs=f"""transform(_pieces, piece -> struct(
            piece.length AS length,
            coalesce(array_max(piece.layers.top_id), {literal(nodata)}) AS value,
            aggregate(piece.layers, 0L, (total, layer) -> total + layer.depth) AS depth))""",
    )
    ordered_runs_expr = "flatten(sort_array(collect_list(struct(r, runs))).runs)"
    blocks = runs.groupBy("tile", *POSITION_COLUMNS).agg(
        *to_aliased_columns(
            height="int(count(*))", width="max(width)", runs=ordered_runs_expr
        )
    )
    return derive_columns(
        blocks,
        pixels="flatten(transform(runs, run -> array_repeat(run.value, run.length)))",
        depths="flatten(transform(runs, run -> array_repeat(run.depth, run.length)))",
    ).drop("runs")


def _first_pixel_at_or_after(position: str, num_pixels: str) -> str:
    """Return SQL for the first row or column index whose centre is at or after `position`, or `num_pixels` if none is."""
    return f"int(ceil(least(greatest({position} - 0.5D, 0), {num_pixels})))"


def _inclusive_range(first: str, last: str) -> str:
    return f"if({first} <= {last}, sequence({first}, {last}), array())"

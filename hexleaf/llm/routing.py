"""Route vectors and queries to the cells of an inverted file (IVF) index.

The vector space is partitioned into cells around k-means centroids. Each row is assigned to its nearest centroid, and
each query probes its nearest cells. The number of probes is estimated rather than configured because it depends on the
data: clustered vectors need only a few regardless of row count, while uniformly distributed high-dimensional vectors
need a large fraction of the cells.

Vector tables have `vec_id`, a finite `embedding` and its size as `dimensions`. Each dimensionality has its own cells.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hexleaf.functions.expressions import derive_columns
from hexleaf.llm.batches import to_list_array, flatten_list_array

_ROWS_PER_BATCH = 512
_MIN_SAMPLES_PER_CELL = 16
_MAX_SAMPLES_PER_CELL = 256
_KMEANS_ITERATIONS = 8
_MAX_ABS_COMPONENT = 1e150


@dataclass(frozen=True)
class RoutingSettings:
    """Settings for fitting centroids and estimating the number of probes.

    Centroids are fitted on a sample of at most `sample_values` vector components, which also bounds their total size.
    Up to `trial_queries` queries are evaluated by brute force to obtain ground truth. All queries then probe as many
    cells as are needed to reach the target `recall` on that sample.
    """

    sample_values: int = 2**22
    trial_queries: int = 256
    recall: float = 0.97


class IvfCells(NamedTuple):
    """Cell IDs and centroids for one dimensionality."""

    numbers: np.ndarray
    centroids: np.ndarray

    def nearest(self, vectors: np.ndarray, num_cells: int | None = None) -> np.ndarray:
        """Return the IDs of each vector's `num_cells` nearest cells (all if None), nearest first."""
        distances = _relative_squared_distances(vectors, self.centroids)
        indices = (
            distances.argmin(axis=1)[:, None]
            if num_cells == 1
            else distances.argsort(axis=1, kind="stable")[:, :num_cells]
        )
        return self.numbers[indices]


# Maps each dimensionality to its cells. A dimensionality with no entry has a single cell with ID 0.
IvfLayout = dict[int, IvfCells]


def fit_layout(
    vectors: DataFrame, rows_per_cell: int, settings: RoutingSettings
) -> IvfLayout:
    """Fit cells of about `rows_per_cell` distinct vectors, or fewer, larger cells if the sample is too small."""
    num_rows, max_dimensions = vectors.selectExpr(
        "count(*)", "coalesce(max(dimensions), 1)"
    ).first()
    sample_size = min(
        num_rows // rows_per_cell * _MAX_SAMPLES_PER_CELL,
        settings.sample_values // max_dimensions,
    )
    sample = _sample_vectors(vectors, sample_size)
    layout = {}
    for dimensions, group in _group_by_dimensions(sample):
        points = np.unique(_clip_components(to_embedding_matrix(group)), axis=0)
        num_cells = min(
            round(num_rows / rows_per_cell * len(points) / len(sample)),
            len(points) // _MIN_SAMPLES_PER_CELL,
        )
        if num_cells > 1:
            layout[dimensions] = _fit_kmeans(points, num_cells)
    return layout


def read_layout(cells: DataFrame) -> IvfLayout:
    """Load a layout from (dimensions, cell, centroid) rows, ignoring duplicates and null centroids."""
    centroids = (
        cells.filter("centroid IS NOT NULL")
        .selectExpr("dimensions", "cell", "centroid AS embedding")
        .distinct()
    )
    groups = _group_by_dimensions(centroids.toArrow().sort_by("cell"))
    return {
        dimensions: IvfCells(group["cell"].to_numpy(), to_embedding_matrix(group))
        for dimensions, group in groups
    }


def route_to_cells(
    vectors: DataFrame, layout: IvfLayout, probes: int | None
) -> DataFrame:
    """Return one row per vector and `cell` for its `probes` nearest cells, or for all cells if `probes` is None."""

    def add_cells(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for dimensions, batch in _iter_mini_batches(batches):
            cell_ids = np.zeros((len(batch), 1), np.int32)
            if dimensions in layout:
                cell_ids = layout[dimensions].nearest(
                    to_embedding_matrix(batch), probes
                )
            yield batch.append_column(
                "cells",
                to_list_array(
                    cell_ids.ravel(), np.arange(len(batch) + 1) * cell_ids.shape[1]
                ),
            )

    if not layout:
        return derive_columns(vectors, cell="0")
    routed = vectors.mapInArrow(
        add_cells,
        StructType([*vectors.schema, *StructType.fromDDL("cells array<int>")]),
    )
    return routed.selectExpr(*vectors.columns, "explode(cells) AS cell")


def estimate_num_probes(
    points: DataFrame,
    queries: DataFrame,
    layout: IvfLayout,
    k: int,
    settings: RoutingSettings,
) -> int:
    """Estimate the minimum probes for the target recall, using the exact `k` nearest neighbours of sampled queries.

    `points` has dimensions, cell and embedding columns, and is scanned once without a shuffle. The closest match is
    excluded because it may be the query vector itself.
    """
    if not layout:
        return 1
    sample = _sample_vectors(
        queries.filter(F.col("dimensions").isin(*layout)), settings.trial_queries
    )
    trial_queries = {
        dimensions: to_embedding_matrix(group)
        for dimensions, group in _group_by_dimensions(sample)
    }
    candidates = points.select("dimensions", "cell", "embedding").mapInArrow(
        lambda batches: _find_nearest_in_partition(batches, trial_queries, k + 1),
        "dimensions int, trial int, cell int, gap double",
    )
    ranked = derive_columns(
        candidates,
        rank="row_number() OVER (PARTITION BY dimensions, trial ORDER BY gap, cell)",
    )
    required_probes = []
    for dimensions, group in _group_by_dimensions(
        ranked.filter(f"rank <= {k + 1} AND rank > 1").toArrow()
    ):
        cells = layout[dimensions]
        cell_ranks = cells.nearest(trial_queries[dimensions]).argsort(axis=1)
        required_probes.extend(
            cell_ranks[
                group["trial"].to_numpy(),
                np.searchsorted(cells.numbers, group["cell"].to_numpy()),
            ]
            + 1
        )
    return int(np.quantile(required_probes or [1], settings.recall, method="higher"))


def to_embedding_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Convert embeddings of the same dimensionality to a float64 matrix."""
    return (
        flatten_list_array(rows["embedding"])[0]
        .reshape(len(rows), -1)
        .astype(np.float64)
    )


def _find_nearest_in_partition(
    batches: Iterable[pa.RecordBatch], trial_queries: dict[int, np.ndarray], k: int
) -> Iterator[pa.RecordBatch]:
    """Yield the cell and relative distance (`gap`) of each trial query's `k` nearest points within one partition."""
    top_k = {
        dims: (np.zeros((len(queries), 0)), np.zeros((len(queries), 0), np.int32))
        for dims, queries in trial_queries.items()
    }
    for dimensions, batch in _iter_mini_batches(batches):
        if dimensions in trial_queries:
            distances, cell_ids = top_k[dimensions]
            distances = np.hstack(
                [
                    distances,
                    _relative_squared_distances(
                        trial_queries[dimensions], to_embedding_matrix(batch)
                    ),
                ]
            )
            cell_ids = np.hstack(
                [cell_ids, np.tile(batch["cell"].to_numpy(), (len(cell_ids), 1))]
            )
            top_indices = distances.argpartition(
                min(k, distances.shape[1]) - 1, axis=1
            )[:, :k]
            top_k[dimensions] = np.take_along_axis(
                distances, top_indices, 1
            ), np.take_along_axis(cell_ids, top_indices, 1)
    for dimensions, (distances, cell_ids) in top_k.items():
        trial_ids = np.repeat(
            np.arange(len(distances), dtype=np.int32), distances.shape[1]
        )
        row_dimensions = np.full_like(trial_ids, dimensions)
        yield pa.record_batch(
            {
                "dimensions": row_dimensions,
                "trial": trial_ids,
                "cell": cell_ids.ravel(),
                "gap": distances.ravel(),
            }
        )


def _fit_kmeans(points: np.ndarray, num_cells: int) -> IvfCells:
    cells = IvfCells(
        np.arange(num_cells, dtype=np.int32),
        np.random.default_rng(0).choice(points, num_cells, replace=False),
    )
    batches = np.array_split(points, len(points) // _ROWS_PER_BATCH + 1)
    for _ in range(_KMEANS_ITERATIONS):
        assignments = np.concatenate(
            [cells.nearest(batch, 1).ravel() for batch in batches]
        )
        sizes = np.bincount(assignments, minlength=num_cells)
        sums = np.zeros_like(cells.centroids)
        np.add.at(sums, assignments, points)
        cells.centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return cells


def _sample_vectors(vectors: DataFrame, sample_size: int) -> pa.Table:
    sample = vectors.orderBy(F.xxhash64("vec_id"), F.xxhash64("embedding")).limit(
        sample_size
    )
    return sample.select("dimensions", "embedding").toArrow()


def _group_by_dimensions[Rows: (pa.Table, pa.RecordBatch)](
    rows: Rows,
) -> Iterator[tuple[int, Rows]]:
    row_dimensions = rows["dimensions"].to_numpy()
    for dimensions in np.unique(row_dimensions):
        yield int(dimensions), rows.filter(row_dimensions == dimensions)


def _iter_mini_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_BATCH):
            yield from _group_by_dimensions(batch.slice(start, _ROWS_PER_BATCH))


def _relative_squared_distances(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Compute squared L2 distances minus each query's squared norm, which preserves the ranking of points per query."""
    queries = _clip_components(queries)
    points = _clip_components(points)
    return np.square(points).sum(axis=1) - 2 * queries @ points.T


def _clip_components(vectors: np.ndarray) -> np.ndarray:
    return np.clip(vectors, -_MAX_ABS_COMPONENT, _MAX_ABS_COMPONENT)

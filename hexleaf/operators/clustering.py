"""Unsupervised land cover clustering based on each cell's growing-season NDVI profile."""

import calendar
from typing import NamedTuple

from pyspark.sql import DataFrame

from hexleaf.functions.expressions import (
    derive_columns,
    literal,
    to_aliased_columns,
    is_in,
)
from hexleaf.functions.numbers import median
from hexleaf.operators.ordering import numeric_bucket_sql, with_running_totals
from hexleaf.scratch import checkpoint_dataframe

PROFILE_COLUMN_BY_MONTH = {
    5: "ndvi_may",
    6: "ndvi_jun",
    7: "ndvi_jul",
    8: "ndvi_aug",
    9: "ndvi_sep",
}

_PROFILE_COLUMNS = list(PROFILE_COLUMN_BY_MONTH.values())
_JULY_INDEX = _PROFILE_COLUMNS.index(PROFILE_COLUMN_BY_MONTH[calendar.JULY])
# Sum as decimals so that the clusters do not depend on row order.
_MEAN_PROFILE_SQL = "array({})".format(
    ", ".join(
        f"double(sum(cast({name} AS decimal(18, 14)))) / count(*)"
        for name in _PROFILE_COLUMNS
    )
)

Centroid = list[float]


def build_season_profiles(points: DataFrame) -> DataFrame:
    """Return each cell's monthly median NDVI from May to September, dropping cells with a missing month."""
    medians = {
        name: median(f"if(month(observed_on) = {month}, ndvi, NULL)")
        for month, name in PROFILE_COLUMN_BY_MONTH.items()
    }
    # There is at most one point per cell and day, so no group is large.
    by_cell = (
        points.filter(is_in("month(observed_on)", PROFILE_COLUMN_BY_MONTH))
        .repartition("cell_idx")
        .groupBy("cell_idx")
    )
    return by_cell.agg(*to_aliased_columns(**medians)).dropna()


def cluster_profiles(
    profiles: DataFrame, num_clusters: int = 5, tolerance: float = 0.01
) -> DataFrame:
    """Run k-means and add `cluster_no` (ordered by ascending July NDVI) and the `distance` to the cluster mean.

    Centroids are initialised from equal-sized July NDVI buckets. Unlike Spark ML's random initialisation, this
    is deterministic and never worse than the initial split. Each iteration is one aggregation. The algorithm
    converges when the fraction of cells that would be reassigned is at most `tolerance`.
    """
    profiles = checkpoint_dataframe(profiles)
    centroids = _init_centroids(profiles, num_clusters)
    if not centroids:
        return derive_columns(profiles, cluster_no="int(NULL)", distance="double(NULL)")
    centroids = _reseed_empty_clusters(profiles, centroids, num_clusters)
    means = _run_kmeans_iteration(profiles, centroids, centroids).means
    while (
        iteration := _run_kmeans_iteration(profiles, means, centroids)
    ).moved_share > tolerance:
        if len(iteration.means) == len(means):
            centroids, means = means, iteration.means
        else:
            centroids = _reseed_empty_clusters(profiles, iteration.means, num_clusters)
            means = _run_kmeans_iteration(profiles, centroids, centroids).means
    return _renumber_clusters(
        derive_columns(profiles, cluster=_nearest_centroid_sql(centroids)), means
    )


class _IterationResult(NamedTuple):
    means: list[Centroid]
    moved_share: float


def _run_kmeans_iteration(
    profiles: DataFrame, centroids: list[Centroid], previous_centroids: list[Centroid]
) -> _IterationResult:
    """Assign profiles to their nearest centroid; return the non-empty clusters' means and the fraction reassigned."""
    assigned = derive_columns(
        profiles,
        cluster=_nearest_centroid_sql(centroids),
        before=_nearest_centroid_sql(previous_centroids),
    )
    aggs = to_aliased_columns(
        mean=_MEAN_PROFILE_SQL, cells="count(*)", moved="count_if(cluster != before)"
    )
    clusters = sorted(assigned.groupBy("cluster").agg(*aggs).collect())
    return _IterationResult(
        [c.mean for c in clusters],
        sum(c.moved for c in clusters) / sum(c.cells for c in clusters),
    )


def _init_centroids(profiles: DataFrame, num_clusters: int) -> list[Centroid]:
    july_column = _PROFILE_COLUMNS[_JULY_INDEX]
    ranked = with_running_totals(
        profiles,
        [],
        numeric_bucket_sql(july_column),
        [july_column, "cell_idx"],
        place="1",
    )
    groups = ranked.groupBy(
        *to_aliased_columns(group=f"(place - 1) * {num_clusters} div place_total")
    ).agg(*to_aliased_columns(mean=_MEAN_PROFILE_SQL))
    return [group.mean for group in sorted(groups.collect())]


def _reseed_empty_clusters(
    profiles: DataFrame, centroids: list[Centroid], num_clusters: int
) -> list[Centroid]:
    """Reseed empty clusters from the farthest profiles until there are `num_clusters` or no cluster can be split."""
    profile_sql = f"array({', '.join(_PROFILE_COLUMNS)})"
    while True:
        aggs = to_aliased_columns(
            is_mixed=" OR ".join(
                f"max({name}) - min({name}) > 1e-12" for name in _PROFILE_COLUMNS
            ),
            worst=f"max(struct({_squared_distances_sql(centroids)}[cluster] AS distance, {profile_sql} AS profile))",
        )
        clusters = sorted(
            derive_columns(profiles, cluster=_nearest_centroid_sql(centroids))
            .groupBy("cluster")
            .agg(*aggs)
            .collect()
        )
        centroids = [centroids[c.cluster] for c in clusters]
        seed_candidates = [c.worst for c in clusters if c.is_mixed]
        if len(centroids) == num_clusters or not seed_candidates:
            return centroids
        centroids.append(max(seed_candidates).profile)


def _renumber_clusters(assigned: DataFrame, means: list[Centroid]) -> DataFrame:
    cluster_order = sorted(
        range(len(means)),
        key=lambda cluster: (means[cluster][_JULY_INDEX], means[cluster]),
    )
    return assigned.selectExpr(
        "cell_idx",
        *_PROFILE_COLUMNS,
        f"int(array_position(array({', '.join(map(str, cluster_order))}), cluster) - 1) AS cluster_no",
        f"sqrt({_squared_distances_sql(means)}[cluster]) AS distance",
    )


def _squared_distances_sql(centroids: list[Centroid]) -> str:
    """Build SQL for an array of the squared distances from a profile to each centroid."""
    distance_exprs = (
        " + ".join(
            f"pow({name} - {literal(value)}, 2)"
            for name, value in zip(_PROFILE_COLUMNS, centroid)
        )
        for centroid in centroids
    )
    return f"array({', '.join(distance_exprs)})"


def _nearest_centroid_sql(centroids: list[Centroid]) -> str:
    return f"int(array_position({_squared_distances_sql(centroids)}, array_min({_squared_distances_sql(centroids)})) - 1)"

"""Balance shards by bytes, tokens and rows using vector bin packing.

Documents with identical text form a group, which is never split across shards. A group's demand vector holds its
bytes, tokens and rows as fractions of the corpus totals. Groups are assigned in descending order of weight, each to the
shard whose remaining capacity has the highest dot product with its demand (Panigrahy et al., "Heuristics for vector bin
packing", 2011). The capacity is normalized to unit length; otherwise a shard holding many short duplicates would not be
selected again until no long texts were left.

The heuristic is sequential, so it is parallelized over hash buckets (the `lane` column). The few heavy groups are
assigned first. Each shard's remaining capacity is then split among the buckets in proportion to their total demand, and
each bucket streams its groups into its own allocation.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexleaf.functions.expressions import derive_columns, literal, to_aliased_columns
from hexleaf.llm.groups import salted_join, with_group_row_number
from hexleaf.operators.joins import repartition_for_fanout
from hexleaf.scratch import stage_as_parquet, staging

WORD_COUNT_SQL = r"regexp_count(text, '\\S+')"

_LOAD_COLUMNS = ("n_bytes", "n_tokens", "n_rows")
_GROUPS_PER_LANE = 512
_MAX_LANES = 1024
_EPSILON = 1e-300
# A group is heavy if fewer than this many copies of it would fill one bucket's allocation of a shard. This bounds the
# number of heavy groups per dimension by this value * buckets * shards, regardless of corpus size.
_LIGHT_GROUPS_PER_PART = 2


def assign_shards(
    docs: DataFrame, num_shards: int, token_count_sql: str = WORD_COUNT_SQL
) -> DataFrame:
    """Assign each row of `docs` to a shard, returning doc_id, size, n_tokens, text_crc32, shard and slot.

    `size` is the text's UTF-8 byte length plus 1. `token_count_sql` is a SQL expression over `docs` and defaults to the
    word count. `slot` is the row's zero-based position in its shard, in pseudorandom order. Bytes are the hard
    constraint: a group goes to a shard where its bytes fit, falling back to the shard with the most free bytes, so a
    shard exceeds its capacity only when a group fits nowhere.

    Null texts form one group, each with size 1, zero tokens and the checksum of an empty string. Duplicate rows and
    null IDs get slots like any other row. Ties are broken by the lowest shard ID.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    with staging(docs.sparkSession) as stage:
        doc_stats = stage(
            docs.selectExpr(
                "doc_id",
                "bigint(coalesce(octet_length(text), 0)) + 1 AS size",
                f"bigint(greatest({token_count_sql}, 0)) AS n_tokens",
                "crc32(coalesce(text, '')) AS text_crc32",
                "coalesce(unhex(md5(text)), X'') AS digest",
            )
        )
        groups = doc_stats.groupBy("digest").agg(
            *to_aliased_columns(
                n_bytes="sum(size)", n_tokens="sum(n_tokens)", n_rows="count(*)"
            )
        )
        assignments = stage_as_parquet(
            salted_join(
                doc_stats,
                _assign_groups_to_shards(stage(groups), num_shards),
                "digest",
                "doc_id",
            ).drop("digest")
        )
    return with_group_row_number(assignments, "shard", ["doc_id", "text_crc32"], "slot")


def write_shards(docs: DataFrame, assignments: DataFrame, output_dir: str) -> None:
    """Write document texts to a new Parquet directory, partitioned by shard and sorted by slot.

    `doc_id` is the join key, so null or duplicate IDs raise a ValueError before anything is written.
    """
    if (
        invalid_key := assignments.groupBy("doc_id")
        .count()
        .filter("doc_id IS NULL OR count > 1")
        .first()
    ):
        raise ValueError(
            f"every document needs an id of its own, but {invalid_key['count']} have {invalid_key['doc_id']}"
        )
    sharded_docs = docs.select("doc_id", "text").join(
        assignments.select("doc_id", "shard", "slot"), "doc_id"
    )
    sorted_docs = sharded_docs.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_docs.write.partitionBy("shard").parquet(output_dir)


def assign_greedily(demands: np.ndarray, capacity: np.ndarray) -> np.ndarray:
    """Assign each demand vector to a shard in order, subtracting it from that shard's `capacity` in place."""
    shard_ids = np.empty(len(demands), np.int32)
    free_bytes = capacity[:, 0]
    for i, demand in enumerate(demands):
        fits = free_bytes >= demand[0]
        shard = np.where(
            fits,
            capacity @ demand / (np.hypot.reduce(capacity, axis=1) + _EPSILON),
            -np.inf,
        ).argmax()
        shard_ids[i] = shard = shard if fits[shard] else free_bytes.argmax()
        capacity[shard] -= demand
    return shard_ids


def _assign_groups_to_shards(groups: DataFrame, num_shards: int) -> DataFrame:
    """Return the shard assigned to each text digest."""
    num_groups, *totals = groups.selectExpr(
        "count(*)", *(f"greatest(sum({name}), 1)" for name in _LOAD_COLUMNS)
    ).first()
    num_buckets = min(num_groups // _GROUPS_PER_LANE + 1, _MAX_LANES)
    demands = groups.selectExpr(
        "digest",
        *(f"{name} / {total} AS {name}" for name, total in zip(_LOAD_COLUMNS, totals)),
    )
    demands = derive_columns(
        demands,
        weight=" + ".join(_LOAD_COLUMNS),
        lane=f"pmod(xxhash64(digest), {num_buckets})",
    )
    is_heavy = f"greatest({', '.join(_LOAD_COLUMNS)}) > {literal(1 / (_LIGHT_GROUPS_PER_PART * num_buckets * num_shards))}"

    heavy_groups = (
        demands.filter(is_heavy)
        .toArrow()
        .sort_by([("weight", "descending"), ("digest", "ascending")])
    )
    capacity = np.full((num_shards, len(_LOAD_COLUMNS)), 1 / num_shards)
    heavy_assignments = pa.table(
        {
            "digest": heavy_groups["digest"],
            "shard": assign_greedily(_to_demand_matrix(heavy_groups), capacity),
        }
    )
    capacity = np.maximum(capacity, 0)
    capacity_fractions = capacity / np.maximum(capacity.sum(axis=0), _EPSILON)

    light_groups = demands.filter(f"NOT {is_heavy}")
    bucket_demands = (
        light_groups.groupBy("lane")
        .agg(*to_aliased_columns(**{name: f"sum({name})" for name in _LOAD_COLUMNS}))
        .toArrow()
    )
    # Floating-point sums depend on summation order. Round to whole bytes, tokens and rows to keep them deterministic.
    bucket_totals = dict(
        zip(
            bucket_demands["lane"].to_pylist(),
            np.round(_to_demand_matrix(bucket_demands) * totals) / totals,
        )
    )

    def assign_light_groups(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        capacity_by_bucket = {}
        for batch in batches:
            bucket_ranges = np.unique(
                batch["lane"].to_numpy(), return_index=True, return_counts=True
            )
            for bucket, start, length in zip(*bucket_ranges):
                bucket_rows = batch.slice(start, length)
                bucket_capacity = capacity_by_bucket.setdefault(
                    bucket, capacity_fractions * bucket_totals[bucket]
                )
                yield pa.record_batch(
                    {
                        "digest": bucket_rows["digest"],
                        "shard": assign_greedily(
                            _to_demand_matrix(bucket_rows), bucket_capacity
                        ),
                    }
                )

    sorted_groups = repartition_for_fanout(light_groups, "lane").sortWithinPartitions(
        "lane", F.desc("weight"), "digest"
    )
    light_assignments = sorted_groups.mapInArrow(
        assign_light_groups, "digest binary, shard int"
    )
    return light_assignments.union(
        groups.sparkSession.createDataFrame(heavy_assignments, light_assignments.schema)
    )


def _to_demand_matrix(groups: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.column_stack([groups[name].to_numpy() for name in _LOAD_COLUMNS])

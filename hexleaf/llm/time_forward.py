"""Build Merkle trees of any size with time-forward processing (Chiang et al., "External-memory graph algorithms", 1995).

Each node is keyed by (level, position), so children sort before their parents and no node lookups are needed. The
forward pass visits nodes in key order: each pops its input messages from a priority queue and pushes its digest under
its parent's key. A backward pass in reverse order propagates the proof suffix from each parent to its children.

The priority queue is external: messages are staged in one table per tier (a group of consecutive levels), and Spark
sorts each tier by key. Subtrees within a tier are independent, so they are processed in parallel, and the in-memory
heap only holds the pending messages of one subtree. A tree is split into subtrees regardless of its size.

Node tables have the columns `tree` (numeric ID), `position` (zero-based index within the level), `width` (number of
nodes in that level) and `digest` (hex string).
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from hashlib import sha256
from heapq import heappop, heappush
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from hexleaf.functions.expressions import derive_columns
from hexleaf.operators.joins import repartition_for_fanout
from hexleaf.scratch import Stage

# One step per level from leaf to root, holding the sibling digests to the left and right of the path.
PROOF_SCHEMA = "array<struct<before: string, after: string>>"

_PROOF_STEP_TYPE = pa.struct({"before": pa.string(), "after": pa.string()})
_NODE_SCHEMA = "tree bigint, position bigint, width bigint, digest string"

_NodeKey = tuple[int, int]


@dataclass(frozen=True)
class TreeShape:
    """Merkle tree layout. Each node hashes `fanout` children; the last node of a level hashes the remainder, even just one.

    `tier_levels` does not affect digests. It limits task memory to `fanout ** tier_levels` nodes and their proofs.
    """

    fanout: int = 2
    tier_levels: int = 10

    def __post_init__(self) -> None:
        if self.fanout < 2 or not 2 <= self.subtree_width <= 2**16:
            raise ValueError(
                "a node needs two children or more, and a subtree from 2 to 65,536 leaves"
            )

    @property
    def subtree_width(self) -> int:
        return self.fanout**self.tier_levels


class MerkleForest:
    """Merkle trees over materialized leaves, with at most `max_width` leaves each. The constructor runs the forward pass."""

    def __init__(
        self, leaves: DataFrame, max_width: int, shape: TreeShape, stage: Stage
    ) -> None:
        self._shape, self._tiers = shape, [leaves]
        while max_width > 1:
            messages = (
                self._tiers[-1]
                .filter("width > 1")
                .select("tree", "position", "width", "digest")
            )
            self._tiers.append(
                stage(
                    _apply_per_subtree(
                        messages,
                        shape,
                        _compute_subtree_root,
                        StructType.fromDDL(_NODE_SCHEMA),
                    )
                )
            )
            max_width = -(-max_width // shape.subtree_width)

    def roots(self) -> DataFrame:
        """Return the `tree` and `digest` of each root. The root of a single-leaf tree is the leaf itself."""
        return reduce(
            DataFrame.union,
            (tier.filter("width = 1").select("tree", "digest") for tier in self._tiers),
        )

    def proofs(self, suffixes: DataFrame) -> DataFrame:
        """Run the backward pass and return each leaf with its `proof`, ending in its tree's entry in suffixes(tree, proof)."""
        proofs_df = None
        for tier in reversed(self._tiers):
            root_proofs = tier.filter("width = 1").join(suffixes, "tree")
            if proofs_df is None:
                proofs_df = root_proofs
                continue
            parent_proofs = proofs_df.selectExpr(
                "tree", f"position * {self._shape.subtree_width} AS position", "proof"
            )
            messages = tier.filter("width > 1").unionByName(
                parent_proofs, allowMissingColumns=True
            )
            proofs_df = _apply_per_subtree(
                messages, self._shape, _compute_node_proofs, messages.schema
            ).unionByName(root_proofs)
        return proofs_df


def hash_subtree(
    digests: list[str], levels: int, fanout: int
) -> tuple[str, dict[_NodeKey, list[str]]]:
    """Return the root digest of a subtree and the child digests of each of its internal nodes."""
    queue = [
        ((1, position // fanout), position, digest)
        for position, digest in enumerate(digests)
    ]
    children_by_node = {}
    while True:
        level, position = node_key = queue[0][0]
        children = children_by_node[node_key] = []
        while queue and queue[0][0] == node_key:
            children.append(heappop(queue)[2])
        digest = sha256("".join(children).encode()).hexdigest()
        if level == levels:
            return digest, children_by_node
        heappush(queue, ((level + 1, position // fanout), position, digest))


def build_subtree_proofs(
    children_by_node: dict[_NodeKey, list[str]], suffix: list[dict], fanout: int
) -> pa.ListArray:
    """Build the proofs of a subtree's leaves from its root's proof. Keys are negated so the largest is popped first."""
    steps = [(step["before"], step["after"]) for step in suffix]
    proofs = []
    queue = [(-max(children_by_node)[0], 0, tuple(range(len(steps))))]
    while queue:
        level, position, path = heappop(queue)
        if level == 0:
            proofs.append(path)
            continue
        children = children_by_node[-level, -position]
        for child_index in range(len(children)):
            heappush(
                queue, (level + 1, position * fanout - child_index, (len(steps), *path))
            )
            steps.append(
                ("".join(children[:child_index]), "".join(children[child_index + 1 :]))
            )
    step_indices = pa.array(proofs[::-1], pa.list_(pa.int32()))
    return pa.ListArray.from_arrays(
        step_indices.offsets,
        pa.array(steps, _PROOF_STEP_TYPE).take(step_indices.values),
    )


def _compute_subtree_root(nodes: pa.Table, shape: TreeShape) -> pa.Table:
    (first_node,) = nodes.slice(0, 1).to_pylist()
    position = first_node["position"] // shape.subtree_width
    width = -(-first_node["width"] // shape.subtree_width)
    return pa.Table.from_pylist(
        [
            first_node
            | {
                "position": position,
                "width": width,
                "digest": _hash_tier_nodes(nodes, shape)[0],
            }
        ]
    )


def _compute_node_proofs(messages: pa.Table, shape: TreeShape) -> pa.Table:
    """Add proofs to a subtree's nodes. Rehashing the subtree is cheaper than storing and shuffling its internal nodes."""
    suffix = messages["proof"][0].as_py()
    nodes = messages.slice(1).drop_columns("proof")
    return nodes.append_column(
        "proof",
        build_subtree_proofs(_hash_tier_nodes(nodes, shape)[1], suffix, shape.fanout),
    )


def _hash_tier_nodes(
    nodes: pa.Table, shape: TreeShape
) -> tuple[str, dict[_NodeKey, list[str]]]:
    """Hash a subtree up to the next tier or the root of the tree, whichever comes first."""
    width, levels = nodes["width"][0].as_py(), 1
    while levels < shape.tier_levels and shape.fanout**levels < width:
        levels += 1
    return hash_subtree(nodes["digest"].to_pylist(), levels, shape.fanout)


def _apply_per_subtree(
    messages: DataFrame,
    shape: TreeShape,
    func: Callable[[pa.Table, TreeShape], pa.Table],
    schema: StructType,
) -> DataFrame:
    """Apply `func` to each subtree's sorted messages. A message from the parent tier has a null digest, so it sorts first."""

    def split_by_subtree(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[tuple, pa.RecordBatch]]:
        for batch in batches:
            subtree_keys = np.column_stack(
                [batch["tree"], batch["position"].to_numpy() // shape.subtree_width]
            )
            unique_keys, starts, counts = np.unique(
                subtree_keys, axis=0, return_index=True, return_counts=True
            )
            yield from zip(map(tuple, unique_keys), map(batch.slice, starts, counts))

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, parts in groupby(split_by_subtree(batches), itemgetter(0)):
            yield from func(
                pa.Table.from_batches(part for _, part in parts).combine_chunks(), shape
            ).to_batches()

    partitioned_df = repartition_for_fanout(
        derive_columns(messages, subtree=f"position div {shape.subtree_width}"),
        "tree",
        "subtree",
    ).drop("subtree")
    return partitioned_df.sortWithinPartitions("tree", "position", "digest").mapInArrow(
        process_partition, schema.toNullable()
    )

"""Pack document chunks into training sequences with little padding and no further splitting.

Chunk lengths are rounded up to at most 1,024 size classes. Only their histogram is collected to the driver, where the
cutting-stock solver produces packing patterns and a sequence count for each. Chunks are then ranked within each size
class, and the rank alone determines which sequence a chunk is assigned to.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexleaf.functions.expressions import derive_columns, to_aliased_columns
from hexleaf.llm.cutting_stock import solve_cutting_stock
from hexleaf.llm.groups import with_group_row_number
from hexleaf.llm.tokens import TOKEN_ID_BYTES
from hexleaf.scratch import stage_as_parquet

DEFAULT_SIZE_CLASSES = 1024

_SLOT_COLUMNS = [
    "size_class",
    "first_rank",
    "end_rank",
    "per_sequence",
    "first_sequence",
]


def pack_chunks(
    chunks: DataFrame, capacity: int, size_classes: int = DEFAULT_SIZE_CLASSES
) -> DataFrame:
    """Add `sequence_id` and `offset`, both contiguous from 0, to chunks(doc_id, start, length).

    Each chunk must have 1 to `capacity` tokens. Other columns are materialized and shuffled with the chunks, so drop
    any that are not needed. Duplicate chunks and null ids are packed like any other. Rounding up to a size class adds
    half a class width of padding per chunk on average.
    """
    class_width = -(-capacity // size_classes)
    bin_capacity = capacity // class_width
    passthrough_columns = [
        name for name in chunks.columns if name not in ("sequence_id", "offset")
    ]
    size_class = f"""if(length BETWEEN 1 AND {capacity}, least((length + {class_width - 1}) DIV {class_width}, {bin_capacity}),
                        raise_error('a piece must have 1 to {capacity} tokens'))"""
    bucketed = stage_as_parquet(
        chunks.select(
            F.struct(*passthrough_columns).alias("piece"),
            F.expr(f"{size_class} AS size_class"),
        )
    )

    histogram = bucketed.groupBy("size_class").count().toArrow().sort_by("size_class")
    sizes = histogram["size_class"].to_numpy()
    slots = _build_slot_table(
        sizes, solve_cutting_stock(sizes, histogram["count"].to_numpy(), bin_capacity)
    )
    # Safe to broadcast: the plan has only a few patterns per size class, regardless of corpus size.
    slots = F.broadcast(chunks.sparkSession.createDataFrame(slots))

    ranked = with_group_row_number(
        bucketed, "size_class", ["piece.doc_id", "piece.start", "piece.length"], "rank"
    )
    assigned = ranked.join(slots, "size_class").filter(
        "rank >= first_rank AND rank < end_rank"
    )
    assigned = derive_columns(
        assigned, sequence_id="first_sequence + (rank - first_rank) DIV per_sequence"
    )
    cumulative_length = "sum(piece.length) OVER (PARTITION BY sequence_id ORDER BY size_class DESC, rank)"
    return assigned.selectExpr(
        "piece.*", "sequence_id", f"{cumulative_length} - piece.length AS offset"
    )


def assemble_sequences(
    packed: DataFrame, capacity: int, padding_id: int = 0
) -> DataFrame:
    """Concatenate the `ids` of packed chunks, returning sequence_id, ids padded to `capacity`, doc_ids and lengths."""
    agg_exprs = to_aliased_columns(
        pieces="sort_array(collect_list(struct(offset, doc_id, length, ids)))"
    )
    concatenated_ids = (
        "aggregate(pieces.ids, X'', (so_far, ids) -> concat(so_far, ids))"
    )
    padding_hex = padding_id.to_bytes(TOKEN_ID_BYTES, "little").hex()
    return (
        packed.groupBy("sequence_id")
        .agg(*agg_exprs)
        .selectExpr(
            "sequence_id",
            f"rpad({concatenated_ids}, {capacity * TOKEN_ID_BYTES}, X'{padding_hex}') AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.length AS lengths",
        )
    )


def _build_slot_table(
    sizes: np.ndarray, plan: list[tuple[np.ndarray, int]]
) -> pa.Table:
    """Build a lookup table of the rank range and first sequence id for each pattern and size class."""
    slots, first_ranks, first_sequence = [], np.zeros(len(sizes), np.int64), 0
    for pattern, num_sequences in plan:
        end_ranks = first_ranks + num_sequences * pattern
        slots += [
            (sizes[i], first_ranks[i], end_ranks[i], pattern[i], first_sequence)
            for i in np.flatnonzero(pattern)
        ]
        first_ranks, first_sequence = end_ranks, first_sequence + num_sequences
    return pa.table(
        list(np.array(slots, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T),
        names=_SLOT_COLUMNS,
    )

"""Helpers for processing text as Arrow and NumPy arrays inside a task, in batches of a few megabytes."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hexleaf.functions.arrays import concat_ranges
from hexleaf.functions.expressions import derive_columns

_SLICE_BYTES = 2 * 2**20
_BYTES_PER_ROW = 64
_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
# The multipliers of the SplitMix64 finaliser.
_HASH_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded texts, so that per-token work runs once for each distinct token.

    Text i consists of the tokens `ids[bounds[i]:bounds[i + 1]]`, which are indices into `vocabulary`.
    """

    vocabulary: pa.Array
    ids: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each entry of `ids` belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def totals(self, vocab_values: np.ndarray) -> np.ndarray:
        """Sum `vocab_values`, which has one value per vocabulary entry, over the tokens of each text."""
        return segment_sums(vocab_values[self.ids], self.bounds)


def map_texts(
    df: DataFrame, func: Callable[[pa.Array], Sequence], output_ddl: str
) -> DataFrame:
    """Replace `text` with the columns in `output_ddl`, which `func` computes from an array of non-null texts."""
    schema = StructType([*df.drop("text").schema, *StructType.fromDDL(output_ddl)])
    arrow_schema = to_arrow_schema(schema)

    def process_slices(slices: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices:
            yield pa.record_batch(
                [*batch.drop_columns("text").columns, *func(batch["text"])],
                schema=arrow_schema,
            )

    return map_slices(df, process_slices, schema)


def map_slices(
    df: DataFrame,
    func: Callable,
    schema: StructType | str,
    slice_bytes: int = _SLICE_BYTES,
) -> DataFrame:
    """Run `mapInArrow` over slices with about `slice_bytes` of `text`, which is made valid UTF-8 and non-null.

    Arrow batches and Python workers use the executor's limited off-heap memory. This function therefore sets a small
    Arrow batch size on the session unless one is already configured, and switches workers to the system allocator,
    which returns freed memory to the OS.
    """
    if df.sparkSession.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        df.sparkSession.conf.set(_MAX_BATCH_BYTES_CONF, _SLICE_BYTES // 2)

    def run_with_system_pool(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pa.set_memory_pool(pa.system_memory_pool())
        for result in func(_rebatch_by_text_size(batches, slice_bytes)):
            yield result
            pa.system_memory_pool().release_unused()

    return derive_columns(df, text="coalesce(make_valid_utf8(text), '')").mapInArrow(
        run_with_system_pool, schema
    )


def _rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], slice_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split and merge batches at row boundaries, so that a slice exceeds `slice_bytes` by at most one text."""

    def assign_slice_ids() -> Iterator[tuple[int, pa.RecordBatch]]:
        total_bytes = 0
        for batch in batches:
            offsets = total_bytes + lengths_to_offsets(
                pc.binary_length(batch["text"]).to_numpy() + _BYTES_PER_ROW
            )
            slice_ids, starts, counts = np.unique(
                offsets[1:] // slice_bytes, return_index=True, return_counts=True
            )
            yield from zip(slice_ids, map(batch.slice, starts, counts))
            total_bytes = offsets[-1]

    for _, chunks in groupby(assign_slice_ids(), itemgetter(0)):
        yield from pa.Table.from_batches(
            chunk for _, chunk in chunks
        ).combine_chunks().to_batches()


def tokenize_whitespace(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts by splitting on ASCII whitespace."""
    return dictionary_encode_tokens(pc.ascii_split_whitespace(texts))


def tokenize_letters(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts into lowercased runs of letters."""
    tokens = tokenize_whitespace(texts)
    subtokens = dictionary_encode_tokens(
        pc.split_pattern_regex(pc.utf8_lower(tokens.vocabulary), r"[^\pL\pM]+")
    )
    lengths = subtokens.counts[tokens.ids]
    ids = subtokens.ids[concat_ranges(subtokens.bounds[tokens.ids], lengths)]
    return TokenizedTexts(
        subtokens.vocabulary, ids, lengths_to_offsets(lengths)[tokens.bounds]
    )


def dictionary_encode_tokens(token_lists: pa.ListArray) -> TokenizedTexts:
    """Dictionary-encode the token lists returned by a split function, dropping empty strings."""
    tokens = token_lists.flatten()
    is_nonempty = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.filter(is_nonempty).dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        lengths_to_offsets(is_nonempty)[token_lists.offsets.to_numpy()],
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments with these lengths, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each of the consecutive segments that make up `values`. An empty segment sums to 0."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]))
    is_nonempty = offsets[1:] > offsets[:-1]
    sums[is_nonempty] = np.add.reduceat(
        values, offsets[:-1][is_nonempty], axis=0, dtype=np.float64
    )
    return sums


def count_values_by_group(
    group_ids: np.ndarray, values: np.ndarray, n_groups: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each group's distinct 32-bit values in ascending order, their counts, and the group offsets."""
    packed_keys, counts = np.unique(
        group_ids.astype(np.int64) << 32 | values.astype(np.int64), return_counts=True
    )
    return (
        packed_keys & 0xFFFFFFFF,
        counts,
        np.searchsorted(packed_keys, np.arange(n_groups + 1) << 32),
    )


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def flatten_list_array(
    lists: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and the offsets of a list column."""
    return pc.list_flatten(lists).to_numpy(), lengths_to_offsets(
        pc.list_value_length(lists).to_numpy()
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(strings))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash of unsigned 64-bit integers."""
    values = (values ^ values >> 30) * _HASH_MULTIPLIERS[0]
    values = (values ^ values >> 27) * _HASH_MULTIPLIERS[1]
    return values ^ values >> 31

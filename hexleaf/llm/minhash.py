"""Shingle sets, MinHash signatures, and an inverted-index similarity join over one bounded tile of documents."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from hexleaf.functions.arrays import concat_ranges
from hexleaf.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    flatten_list_array,
    hash_strings,
    mix64,
    segment_sums,
    tokenize_whitespace,
)

SKETCH_SCHEMA = "n_shingles bigint, fingerprint binary, signature array<bigint>"
# When sizing blocks, each document counts as at least this many shingles.
MIN_WEIGHT = 1024

_CELLS_PER_BATCH = 2**22
_FINE_SIGNATURE_BITS = 2048
_SHINGLES_PER_BATCH = 128
_SIZE_SORT_KEYS = [("n_shingles", "ascending"), ("doc_id", "ascending")]


@dataclass(frozen=True)
class SimilarityConfig:
    """Jaccard similarity settings.

    Two sets of `shingle_words`-word shingles are similar if 100 * intersection >= `percent` * union.

    `miss_rate` bounds the false negative rate: the probability that a pair exactly at the threshold is filtered out
    for having too few collisions in its signatures or fine signatures. That probability drops steeply as similarity
    increases.
    """

    percent: int = 80
    shingle_words: int = 5
    coordinates: int = 64
    miss_rate: float = 1e-6

    @cached_property
    def min_collisions(self) -> int:
        """Minimum signature collisions for a candidate pair. The count is binomial, with p equal to the similarity."""
        cdf = _binomial_cdf(self.coordinates, self.percent / 100)
        if cdf[0] > self.miss_rate:
            raise ValueError(
                f"{self.coordinates} coordinates are too few for a similarity of {self.percent}%"
            )
        return int(np.argmax(cdf > self.miss_rate))

    @cached_property
    def max_differing_bits(self) -> int:
        """Maximum Hamming distance between fine signatures, given the miss rate remaining after `min_collisions`."""
        remaining_miss_rate = (
            self.miss_rate
            - _binomial_cdf(self.coordinates, self.percent / 100)[
                self.min_collisions - 1
            ]
        )
        return _FINE_SIGNATURE_BITS - int(
            np.argmax(
                _binomial_cdf(_FINE_SIGNATURE_BITS, (100 + self.percent) / 200)
                > remaining_miss_rate
            )
        )

    def holds(self, intersection_size, size, other_size):
        return 100 * intersection_size >= self.percent * (
            size + other_size - intersection_size
        )


def compute_sketches(
    texts: pa.Array, config: SimilarityConfig, with_sets: bool = False
) -> list:
    """Compute the `SKETCH_SCHEMA` columns and, optionally, the shingle sets. Equal sets have equal fingerprints."""
    shingle_sets = compute_shingle_sets(texts, config.shingle_words)
    salts = mix64(np.arange(1, config.coordinates + 1, dtype=np.uint64))
    multipliers = salts.astype(np.uint32)[:, None] | 1
    signatures = np.concatenate(
        [_minhash_shingles(shingles, multipliers) ^ salts for shingles in shingle_sets]
    )
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    columns = [
        sizes,
        [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets],
        to_list_array(
            signatures.view(np.int64),
            np.arange(len(shingle_sets) + 1) * config.coordinates,
        ),
    ]
    return (
        [
            *columns,
            to_list_array(
                np.concatenate(shingle_sets).view(np.int64), lengths_to_offsets(sizes)
            ),
        ]
        if with_sets
        else columns
    )


def compute_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct shingles.

    A text with at least one word but fewer than `shingle_size` produces a single shingle.
    """
    words = tokenize_whitespace(pc.ascii_lower(texts))
    starts = words.bounds[:-1] + np.arange(len(texts)) * shingle_size
    padded = np.zeros(len(words.ids) + (len(texts) + 1) * shingle_size, np.uint64)
    padded[concat_ranges(starts, words.counts)] = hash_strings(words.vocabulary)[
        words.ids
    ]
    hashes = np.zeros(len(padded) - shingle_size, np.uint64)
    for shift in range(shingle_size):
        hashes = mix64(hashes + padded[shift : shift + len(hashes)])
    counts = np.maximum(words.counts - shingle_size + 1, words.counts > 0)
    return [
        _sorted_unique(hashes[start : start + count])
        for start, count in zip(starts, counts)
    ]


def compute_fine_signatures(shingle_sets: pa.Array) -> pa.ListArray:
    """Compute 1-bit MinHash signatures over 2,048 extra permutations (Li and König, "b-bit minwise hashing", 2010).

    Each bit differs between two sets with probability equal to half their Jaccard distance. These 256 bytes can
    therefore distinguish 75% from 85% similarity, which the regular signature cannot.
    """
    shingles, offsets = flatten_list_array(shingle_sets)
    keys = (shingles >> 32).astype(np.uint32)[:, None] | 1
    multipliers = (
        mix64(np.arange(1, _FINE_SIGNATURE_BITS + 1, dtype=np.uint64)).astype(np.uint32)
        | 1
    )
    packed_bits = np.empty((len(shingle_sets), _FINE_SIGNATURE_BITS // 64), np.int64)
    for row, (start, end) in enumerate(pairwise(offsets)):
        batches = (
            keys[i : min(i + _SHINGLES_PER_BATCH, end)]
            for i in range(start, end, _SHINGLES_PER_BATCH)
        )
        min_hashes = reduce(
            np.minimum, ((batch * multipliers).min(axis=0) for batch in batches)
        )
        packed_bits[row] = np.packbits(
            mix64(min_hashes.astype(np.uint64)) & 1 == 1
        ).view(np.int64)
    return to_list_array(
        packed_bits.ravel(), np.arange(len(shingle_sets) + 1) * packed_bits.shape[1]
    )


def screen_tile(
    tile: pa.Table, config: SimilarityConfig, docs_per_block: int
) -> pa.Table:
    """Use signatures alone to find the documents that need an exact comparison. Return tile, doc_id, home and `part`.

    Pairs with the same `home` or `side` are skipped. The tile is split into blocks whose shingle sets fit in one task.
    Each part covers two blocks and holds the documents that form a candidate pair between them, so a shingle set is
    fetched at most once per candidate and at most once per block.
    """
    tile = tile.sort_by(_SIZE_SORT_KEYS)
    sizes, homes, sides = (
        tile[name].to_numpy() for name in ("n_shingles", "home", "side")
    )
    signatures = _to_matrix(tile["signature"])
    fine_signatures = _to_matrix(tile["fine_signature"]).view(np.uint64)
    blocks = lengths_to_offsets(np.maximum(sizes, MIN_WEIGHT))[:-1] // (
        docs_per_block * MIN_WEIGHT
    )
    n_blocks, doc_block_keys = blocks[-1] + 1, []
    for block, probes in groupby(
        enumerate(_merge_posting_lists(tile, config)), lambda item: blocks[item[0]]
    ):
        is_candidate = np.full(len(tile), False)
        for probe, candidates in probes:
            candidates = candidates[
                (homes[candidates] != homes[probe])
                & (sides[candidates] != sides[probe])
            ]
            candidates = candidates[
                _count_collisions(signatures, candidates, probe)
                >= config.min_collisions
            ]
            candidates = candidates[
                np.bitwise_count(
                    fine_signatures[candidates] ^ fine_signatures[probe]
                ).sum(axis=1)
                <= config.max_differing_bits
            ]
            is_candidate[candidates] = True
            doc_block_keys.append(probe * n_blocks + _sorted_unique(blocks[candidates]))
        doc_block_keys.append(np.flatnonzero(is_candidate) * n_blocks + block)
    doc_indices, other_blocks = np.divmod(
        _sorted_unique(np.concatenate(doc_block_keys)), n_blocks
    )
    part_ids = np.minimum(blocks[doc_indices], other_blocks) * n_blocks + np.maximum(
        blocks[doc_indices], other_blocks
    )
    return (
        tile.select(["tile", "doc_id", "home"])
        .take(doc_indices)
        .append_column("part", pa.array(part_ids))
    )


def link_tile(tile: pa.Table, config: SimilarityConfig) -> pa.Table:
    """Return enough (doc_id, other_id) edges to connect all similar documents in a tile that share a `prefix` entry.

    Edges are verified against the full shingle sets. Documents already in the probe's connected component, including
    those with the same `home`, are skipped.
    """
    tile = tile.sort_by(_SIZE_SORT_KEYS)
    doc_ids, sizes, components = (
        tile[name].to_numpy().copy() for name in ("doc_id", "n_shingles", "home")
    )
    signatures = _to_matrix(tile["signature"])
    shared_shingles, shared_offsets, n_shingle_ids = _keep_shared_shingles(
        *flatten_list_array(tile["shingles"])
    )
    shared_sizes = np.diff(shared_offsets)

    edges = []
    is_in_probe = np.full(n_shingle_ids, False)
    for probe, candidates in enumerate(_merge_posting_lists(tile, config)):
        max_overlap = np.minimum(shared_sizes[candidates], shared_sizes[probe])
        candidates = candidates[
            (components[candidates] != components[probe])
            & config.holds(max_overlap, sizes[candidates], sizes[probe])
        ]
        collisions = _count_collisions(signatures, candidates, probe)
        descending_order = np.argsort(-collisions)[
            : np.count_nonzero(collisions >= config.min_collisions)
        ]
        probe_shingles = shared_shingles[
            shared_offsets[probe] : shared_offsets[probe + 1]
        ]
        is_in_probe[probe_shingles] = True
        for other in candidates[descending_order]:
            if components[other] != components[probe]:
                overlap = np.count_nonzero(
                    is_in_probe[
                        shared_shingles[
                            shared_offsets[other] : shared_offsets[other + 1]
                        ]
                    ]
                )
                if config.holds(overlap, sizes[other], sizes[probe]):
                    components[components == components[probe]] = components[other]
                    edges.append((probe, other))
        is_in_probe[probe_shingles] = False
    id_pairs = doc_ids[np.array(edges, np.intp).reshape(-1, 2)]
    return pa.table({"doc_id": id_pairs[:, 0], "other_id": id_pairs[:, 1]})


def _merge_posting_lists(
    tile: pa.Table, config: SimilarityConfig
) -> Iterator[np.ndarray]:
    """For each document, yield the indices of the earlier documents in the posting lists of its `prefix`.

    The tile must be sorted by ascending set size. In each list, a probe skips to the first document large enough to
    match. Its other, longer posting lists are never scanned, because a candidate's collisions are counted from its
    signature (Li, Lu and Lu, "Efficient merging and filtering algorithms for approximate string searches", 2008).
    """
    sizes = tile["n_shingles"].to_numpy()
    entries, prefix_offsets = flatten_list_array(tile["prefix"])
    doc_indices = np.repeat(np.arange(len(tile)), np.diff(prefix_offsets))
    list_base_keys = np.unique(entries, return_inverse=True)[1] * len(tile)
    postings = np.sort(list_base_keys + doc_indices)
    min_candidate_indices = np.searchsorted(100 * sizes, config.percent * sizes)
    scan_starts = np.searchsorted(
        postings, list_base_keys + min_candidate_indices[doc_indices]
    )
    scan_lengths = np.searchsorted(postings, list_base_keys + doc_indices) - scan_starts
    postings %= len(tile)
    for start, end in pairwise(prefix_offsets):
        yield np.flatnonzero(
            np.bincount(
                postings[concat_ranges(scan_starts[start:end], scan_lengths[start:end])]
            )
        )


def _count_collisions(
    signatures: np.ndarray, candidates: np.ndarray, probe: int
) -> np.ndarray:
    return (signatures.take(candidates, axis=0) == signatures[probe]).sum(
        axis=1, dtype=np.int32
    )


def _to_matrix(list_array: pa.ChunkedArray) -> np.ndarray:
    return flatten_list_array(list_array)[0].reshape(len(list_array), -1)


def _binomial_cdf(n_trials: int, probability: float) -> np.ndarray:
    """Return the probability of at most k successes, for each k from 0 to `n_trials`."""
    return np.cumsum(reduce(np.convolve, [[1 - probability, probability]] * n_trials))


def _keep_shared_shingles(
    shingles: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, int]:
    """Drop shingles that occur in only one set. Return the rest as 0-based ids, their offsets and the id range size."""
    _, shingle_ids, counts = np.unique(
        shingles, return_inverse=True, return_counts=True
    )
    is_shared = counts[shingle_ids] > 1
    return (
        shingle_ids[is_shared],
        lengths_to_offsets(segment_sums(is_shared, offsets)),
        len(counts),
    )


def _minhash_shingles(shingles: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """Return the shingle with the minimum hash under each permutation, or zeros for an empty set.

    The signature stores the full shingle rather than the minimum hash, because minima cluster near zero and would
    collide in a large corpus.
    """
    if not len(shingles):
        return np.zeros(len(multipliers), np.uint64)
    keys = shingles.astype(np.uint32) | 1
    batch_size = max(_CELLS_PER_BATCH // len(keys), 1)
    min_indices = [
        (multipliers[start : start + batch_size] * keys).argmin(axis=1)
        for start in range(0, len(multipliers), batch_size)
    ]
    return shingles[np.concatenate(min_indices)]


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return np.concatenate(
        [sorted_values[:1], sorted_values[1:][sorted_values[1:] != sorted_values[:-1]]]
    )

"""Detect benchmark passages in training documents, using spaced seeds to tolerate word substitutions.

A seed is the hash of the words selected by a mask such as 1110010111, so it is unaffected by changes at the ignored
positions (Ma, Tromp and Li, "PatternHunter", 2002). Benchmark seeds are joined to corpus seeds, and each hit is
verified by comparing the two texts word by word. Everything is built from SQL functions.

The corpus has several seeds per word, far too many to shuffle. They are prefiltered with a Bloom filter of the
benchmark's seeds, in the stage that scans the texts. The filter has a fixed maximum size, so it is always safe to
broadcast. The benchmark itself is broadcast only if its measured size is small. Otherwise, adaptive query execution
handles the skew caused by frequently quoted items.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexleaf.counters import WriteMetrics
from hexleaf.functions.expressions import (
    derive_columns,
    derive_columns_with_barrier,
    literal,
    to_aliased_columns,
    is_in,
)
from hexleaf.llm.groups import broadcast_if_small, exclude_doc_ids
from hexleaf.scratch import stage_as_parquet, staging

# In scripts that are written without spaces, each character counts as a word.
_WORD_PATTERN = r"[぀-ヿ㐀-鿿]|[\p{L}\p{M}\p{N}&&[^぀-ヿ㐀-鿿]]+"
_BLOOM_INDEX_BITS = 21
_SEGMENT_WORDS = 256
# Fallback masks for items shorter than the window, most selective first. The last one is always lossless.
_SHORT_MASKS = ("1110111", "11011", "1111", "111", "11", "1")


def _mask_offsets(mask: str) -> list[int]:
    return [offset for offset, bit in enumerate(mask) if bit == "1"]


@dataclass(frozen=True)
class SeedConfig:
    """Spaced-seed masks and matching thresholds for overlap detection.

    An overlap is `window` consecutive words of an item that a document matches with at most `substitutions`
    mismatches. A shorter item uses its own length as the window, with the substitution limit scaled proportionally
    and rounded down. The masks must be lossless: for any placement of the substitutions, some mask avoids them all.
    """

    masks: tuple[str, ...] = ("1111111", "1110010111", "10101110011")
    window: int = 13
    substitutions: int = 2

    def __post_init__(self) -> None:
        if not self._finds_all(self.masks, self.window):
            raise ValueError(
                f"the masks would miss some windows with {self.substitutions} substitutions"
            )

    def masks_for(self, width: int) -> tuple[str, ...]:
        """Return lossless masks for a window of this width."""
        return next(
            masks
            for masks in (self.masks, *zip(_SHORT_MASKS))
            if self._finds_all(masks, width)
        )

    def _finds_all(self, masks: Sequence[str], width: int) -> bool:
        placements = [
            {start + offset for offset in _mask_offsets(mask)}
            for mask in masks
            for start in range(width - len(mask) + 1)
        ]
        mismatch_sets = combinations(
            range(width), width * self.substitutions // self.window
        )
        return all(
            any(placement.isdisjoint(mismatches) for placement in placements)
            for mismatches in mismatch_sets
        )


def find_overlaps(
    docs_df: DataFrame, benchmark_df: DataFrame, config: SeedConfig = SeedConfig()
) -> DataFrame:
    """Find overlaps between documents and the items of benchmark_df(item_id, text), with one row per alignment.

    The columns are doc_id, item_id, doc_start, item_start, n_words and n_substitutions. Starts are zero-based word
    offsets. The span runs from the first to the last matching word of the overlapping windows, and `n_substitutions`
    counts the mismatches within it. Words are lowercased runs of letters and digits. Null texts never match,
    duplicate rows count once, and documents with a null id are excluded. Items with a null id are reported with a
    null item_id.
    """
    texts_df = docs_df.select("doc_id", "text")
    with staging(docs_df.sparkSession) as stage:
        items_df = derive_columns_with_barrier(
            benchmark_df.select("item_id", "text"), words=_word_hashes()
        ).drop("text")
        items_df = derive_columns(
            items_df.filter("size(words) > 0").distinct(), passage="xxhash64(words)"
        )
        metrics = WriteMetrics(
            widths="sort_array(collect_set(width))",
            longest="coalesce(max(size(words)), 0)",
        )
        items_df = stage(
            metrics.watch(
                derive_columns(items_df, width=f"least(size(words), {config.window})")
            )
        )
        widths, max_item_words = metrics.read().values()
        mask_width_pairs = [
            (mask, width) for width in widths for mask in config.masks_for(width)
        ]
        masks = sorted({mask for mask, _ in mask_width_pairs}) or config.masks
        index_df = _generate_seeds(
            items_df.drop("item_id").distinct(), ["passage", "width"], masks
        )
        index_df = index_df.filter(
            is_in(
                "concat(mask, ' ', width)",
                (f"{masks.index(mask)} {n}" for mask, n in mask_width_pairs),
            )
        )
        index_df = stage(
            index_df.selectExpr("seed", "passage", "position AS item_position")
        )
        candidates_df = _apply_bloom_filter(
            _generate_seeds(
                derive_columns(texts_df, words=_word_hashes()), ["doc_id"], masks
            ),
            index_df,
        )
        hits_df = candidates_df.join(broadcast_if_small(index_df), "seed")
        hits_df = stage(
            hits_df.selectExpr(
                "doc_id", "passage", "position - item_position AS shift"
            ).distinct()
        )
        return stage_as_parquet(
            _verify_overlaps(
                _extract_hit_spans(texts_df, hits_df, max_item_words), items_df, config
            ).distinct()
        )


def flag_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, config: SeedConfig = SeedConfig()
) -> DataFrame:
    """Return doc_id, contaminated, n_items, and the item_id and n_words of the longest overlap for each input row.

    Ties go to the lowest item_id. A clean document has a null item_id and 0 words. Items of any length count, so
    filter on `n_words` if the benchmark contains very short items such as "yes".
    """
    overlaps = find_overlaps(docs_df, benchmark_df, config).groupBy("doc_id")
    overlaps = overlaps.agg(
        *to_aliased_columns(
            n_items="count(DISTINCT item_id)",
            longest="min(struct(-n_words AS rank, item_id))",
        )
    )
    return (
        docs_df.select("doc_id")
        .join(overlaps, "doc_id", "left")
        .selectExpr(
            "doc_id",
            "longest IS NOT NULL AS contaminated",
            "coalesce(n_items, 0) AS n_items",
            "longest.item_id",
            "coalesce(-longest.rank, 0) AS n_words",
        )
    )


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    config: SeedConfig = SeedConfig(),
    min_words: int = 1,
) -> DataFrame:
    """Drop rows whose doc_id has an overlap of at least `min_words` words. All columns and null-id rows are kept."""
    return exclude_doc_ids(
        docs_df,
        find_overlaps(docs_df, benchmark_df, config).filter(
            f"n_words >= {min_words:d}"
        ),
    )


def _word_hashes() -> str:
    return f"transform(regexp_extract_all(lower(text), {literal(_WORD_PATTERN)}, 0), word -> xxhash64(word))"


def _generate_seeds(
    df: DataFrame, keep_cols: Sequence[str], masks: Sequence[str]
) -> DataFrame:
    """Generate the `position`, `mask` index and `seed` for every mask at every word position where it fits."""
    hash_exprs = (
        f"{mask_index}, if(position + {len(mask)} <= size(words), "
        f"xxhash64({mask_index}, {', '.join(f'words[position + {offset}]' for offset in _mask_offsets(mask))}), NULL)"
        for mask_index, mask in enumerate(masks)
    )
    # With a non-outer explode, Spark would infer a non-empty array filter and tokenize every text twice.
    positions_df = df.selectExpr(
        *keep_cols, "words", "posexplode_outer(words) AS (position, word)"
    )
    seeds_df = positions_df.selectExpr(
        *keep_cols,
        "position",
        f"stack({len(masks)}, {', '.join(hash_exprs)}) AS (mask, seed)",
    )
    return seeds_df.filter("seed IS NOT NULL")


def _apply_bloom_filter(candidates_df: DataFrame, index_df: DataFrame) -> DataFrame:
    """Keep the candidates whose seed may be in the index, using a blocked Bloom filter.

    The seed's high bits select a 64-bit block, and its low bits select four bits within that block.
    """
    block_expr = f"shiftrightunsigned(seed, {64 - _BLOOM_INDEX_BITS})"
    bitmask_expr = " | ".join(
        f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))"
        for shift in (0, 6, 12, 18)
    )
    bloom_df = index_df.groupBy(F.expr(f"{block_expr} AS filter_row")).agg(
        *to_aliased_columns(bits=f"bit_or({bitmask_expr})")
    )
    return candidates_df.join(
        F.broadcast(bloom_df),
        F.expr(f"{block_expr} = filter_row AND (~bits & ({bitmask_expr})) = 0"),
        "left_semi",
    )


def _extract_hit_spans(
    texts_df: DataFrame, hits_df: DataFrame, max_item_words: int
) -> DataFrame:
    """Attach to each hit up to `max_item_words` document words from its `shift`, null-padded before the text starts.

    Texts are split into overlapping segments first, so a long text with many hits is neither copied for each hit nor
    concentrated on a single skewed join key.
    """
    stride = max(_SEGMENT_WORDS, max_item_words)
    matched_df = texts_df.join(
        broadcast_if_small(hits_df.select("doc_id").distinct()), "doc_id", "left_semi"
    )
    padded_df = derive_columns_with_barrier(
        matched_df,
        padded=f"concat(array_repeat(bigint(NULL), {max_item_words}), {_word_hashes()})",
    )
    segments_expr = f"transform(sequence(0, size(padded), {stride}), start -> slice(padded, start + 1, {stride + max_item_words}))"
    segments_df = padded_df.selectExpr(
        "doc_id", f"posexplode_outer({segments_expr}) AS (segment, segment_words)"
    )
    segment_hits_df = derive_columns(
        hits_df, segment=f"int((shift + {max_item_words}) div {stride})"
    )
    span_expr = f"slice(segment_words, (shift + {max_item_words}) % {stride} + 1, {max_item_words}) AS stretch"
    return segments_df.join(
        segment_hits_df.hint("merge"), ["doc_id", "segment"]
    ).selectExpr("doc_id", "passage", "shift", span_expr)


def _verify_overlaps(
    hit_spans_df: DataFrame, items_df: DataFrame, config: SeedConfig
) -> DataFrame:
    """Compare each item with the document span that a hit aligns it to, and discard false positives."""
    compared_df = derive_columns_with_barrier(
        hit_spans_df.join(broadcast_if_small(items_df), "passage"),
        marks="array_join(transform(words, (word, i) -> if(word <=> get(stretch, i), '=', 'x')), '')",
        _allowed=f"width * {config.substitutions} div {config.window}",
        starts="""filter(sequence(1, size(words) - width + 1),
                         start -> length(replace(substr(marks, start, width), '=')) <= _allowed)""",
    )
    overlaps_df = derive_columns(
        compared_df.filter("size(starts) > 0"),
        item_start="locate('=', marks, starts[0]) - 1",
        span="trim(TRAILING 'x' FROM substr(marks, item_start + 1, array_max(starts) + width - 1 - item_start))",
    )
    return overlaps_df.selectExpr(
        "doc_id",
        "item_id",
        "item_start + shift AS doc_start",
        "item_start",
        "length(span) AS n_words",
        "length(replace(span, '=')) AS n_substitutions",
    )

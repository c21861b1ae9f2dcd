"""Sample the documents most similar to a target corpus (Xie et al., "Data selection for language models via
importance resampling", 2023).

Each corpus is represented by the counts of its word n-grams, hashed into a fixed number of buckets. Each bucket gets
the log ratio of its target and source probabilities, and a document's weight is the mean log ratio of its n-grams.
Adding Gumbel noise and taking the top scores gives a weighted sample without replacement. Values are stored as integer
thousandths, so results do not depend on summation order.

Texts are never decoded or shuffled. A single byte translation table lowercases them and replaces separators with
spaces, and n-gram checksums are computed incrementally word by word, so n-grams are never materialized.
"""

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hexleaf.functions.expressions import derive_columns, to_aliased_columns
from hexleaf.llm.batches import map_slices, map_texts
from hexleaf.operators.ordering import with_running_totals
from hexleaf.scratch import stage_as_parquet

# Lowercase ASCII letters and map non-alphanumeric ASCII to a space. Multi-byte characters are left unchanged.
_WORD_TRANSLATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()
_STRETCH_BYTES = 2**18


@dataclass(frozen=True)
class ResamplingConfig:
    """Settings for importance resampling.

    Features are n-grams of up to `longest_run` words. The sample contains `percent` percent of the documents that have
    at least `min_words` words.
    """

    buckets: int = 10_000
    longest_run: int = 2
    min_words: int = 20
    percent: int = 25
    seed: int = 7

    def __post_init__(self) -> None:
        if (
            not 1 <= self.buckets <= 2**20
            or self.longest_run < 1
            or not 0 <= self.percent <= 100
        ):
            raise ValueError(
                "there must be 1 to 2**20 buckets, runs of a word or more, and a percentage to draw"
            )


def resample(
    docs_df: DataFrame,
    target: DataFrame,
    settings: ResamplingConfig = ResamplingConfig(),
) -> DataFrame:
    """Return one row per input row with doc_id, n_words, n_features, weight, score and, if sampled, a 1-based `rank`.

    A null or empty text has no features and weight 0. An empty `target` is treated as a uniform distribution over the
    buckets. Score ties go to the lower id. Duplicate rows are counted separately and get consecutive ranks. A row with
    a null id contributes to the feature counts, but has no score and is excluded from sampling.
    """
    log_ratios = compute_log_ratios(
        count_features(docs_df, settings), count_features(target, settings)
    )
    return draw(
        stage_as_parquet(compute_importance_weights(docs_df, log_ratios, settings)),
        settings,
    )


def count_features(
    texts_df: DataFrame, settings: ResamplingConfig = ResamplingConfig()
) -> np.ndarray:
    """Count the features in each hash bucket across all texts. Each task emits at most one row per bucket."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = Counter()
        for batch in batches:
            for text in _to_bytes_array(batch["text"]):
                for _, buckets in iter_hashed_features(text, settings):
                    counter.update(buckets.tolist())
        yield pa.record_batch(
            {
                "bucket": pa.array(counter.keys(), pa.int32()),
                "n": pa.array(counter.values(), pa.int64()),
            }
        )

    partial_counts_df = map_slices(
        texts_df.select("text"), count_partition, "bucket int, n bigint"
    )
    totals = (
        partial_counts_df.groupBy("bucket")
        .agg(*to_aliased_columns(n="sum(n)"))
        .toArrow()
    )
    counts = np.zeros(settings.buckets, np.int64)
    counts[totals["bucket"].to_numpy()] = totals["n"].to_numpy()
    return counts


def compute_log_ratios(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Return each bucket's target-to-source log probability ratio in thousandths, using add-one smoothing."""
    ratios = (
        (target + 1.0)
        * float(source.sum() + len(source))
        / ((source + 1.0) * float(target.sum() + len(target)))
    )
    return np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios], np.int64)


def compute_importance_weights(
    docs_df: DataFrame,
    log_ratios: np.ndarray,
    settings: ResamplingConfig = ResamplingConfig(),
) -> DataFrame:
    """Return doc_id, n_words, n_features and `weight`, the mean log ratio of the document's features rounded down."""

    def compute_text_stats(text: bytes) -> tuple[int, int, int]:
        n_words = n_features = total = 0
        for n_chunk_words, buckets in iter_hashed_features(text, settings):
            n_words += n_chunk_words
            n_features += len(buckets)
            total += int(log_ratios[buckets].sum())
        return n_words, n_features, total // max(n_features, 1)

    def compute_batch_stats(texts: pa.Array) -> np.ndarray:
        return np.array(
            [compute_text_stats(text) for text in _to_bytes_array(texts)], np.int64
        ).T

    return map_texts(
        docs_df.select("doc_id", "text"),
        compute_batch_stats,
        "n_words bigint, n_features bigint, weight bigint",
    )


def draw(
    weights_df: DataFrame, settings: ResamplingConfig = ResamplingConfig()
) -> DataFrame:
    """Add `score` and `rank` to the materialized output of `compute_importance_weights`.

    The Gumbel noise is derived from the id, so task retries are deterministic. It also limits skew: duplicates of a
    text are spread over thousands of scores, and rows are only sorted within each score.
    """
    uniform_expr = f"(bigint(conv(left(sha2(concat('{settings.seed:d}:', doc_id), 256), 8), 16, 10)) + 0.5D) / {2**32}"
    scored_df = derive_columns(
        weights_df, score=f"weight + floor(-1000 * ln(-ln({uniform_expr})))"
    )
    is_eligible = f"n_words >= {settings.min_words:d} AND doc_id IS NOT NULL"
    ranked_df = with_running_totals(
        scored_df.filter(is_eligible), [], "-score", ["doc_id", "n_features"], place="1"
    )
    rank_expr = (
        f"if(place <= {settings.percent:d} * place_total div 100, place, NULL) AS rank"
    )
    return ranked_df.selectExpr(*scored_df.columns, rank_expr).unionByName(
        scored_df.filter(f"NOT ({is_eligible})"), True
    )


def iter_hashed_features(
    text: bytes, settings: ResamplingConfig
) -> Iterator[tuple[int, np.ndarray]]:
    """For each chunk of a text, yield its word count and the hash buckets of the n-grams that end in it."""
    normalized = text.translate(_WORD_TRANSLATION_TABLE) + b" "
    start = 0
    overlap = []
    while start < len(text):
        end = normalized.index(b" ", min(start + _STRETCH_BYTES, len(text)))
        words = overlap + normalized[start:end].split()
        ngram_hashes = list(map(crc32, words))
        checksums = ngram_hashes[len(overlap) :]
        for prefix_length in range(1, settings.longest_run):
            ngram_hashes = list(
                map(
                    crc32, words[prefix_length:], map(crc32, repeat(b" "), ngram_hashes)
                )
            )
            checksums += ngram_hashes[max(len(overlap) - prefix_length, 0) :]
        yield len(words) - len(overlap), np.fromiter(
            checksums, np.int64, len(checksums)
        ) % settings.buckets
        start = end
        overlap = words[max(len(words) + 1 - settings.longest_run, 0) :]


def _to_bytes_array(texts: pa.Array) -> np.ndarray:
    return texts.cast(pa.binary()).to_numpy(zero_copy_only=False)

"""Text quality classifier using boosted trees over language-agnostic, document-level statistics."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from hexleaf.llm.batches import (
    TokenizedTexts,
    dictionary_encode_tokens,
    map_texts,
    mix64,
    segment_sums,
    tokenize_whitespace,
    count_values_by_group,
)
from hexleaf.llm.boosting import BoostingParams, TreeEnsemble, fit_boosted_trees
from hexleaf.llm.training import sample_labelled_documents
from hexleaf.operators.ordering import get_latest_records

STATISTIC_NAMES = (
    "words",
    "word_length",
    "distinct_share",
    "top_word_share",
    "stutter_share",
    "repeated_phrase_share",
    "plain_share",
    "short_share",
    "upper_share",
    "title_share",
    "digit_share",
    "symbol_share",
    "sentence_end_share",
    "line_length",
    "repeated_line_share",
    "closed_line_share",
)

_NGRAM_SIZE = 3
_SENTENCE_END_PATTERN = r"[\pL\pN][.!?。][\"')»”]?$"


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    boosting: BoostingParams = BoostingParams(),
) -> TreeEnsemble:
    """Train on at most `max_examples` documents from labels(doc_id, label), where 1 means good quality.

    Features are computed on the executors, and only those 16 values per example are collected for training.
    """
    sample = sample_labelled_documents(docs, labels, max_examples)
    feature_schema = ", ".join(f"{name} double" for name in STATISTIC_NAMES)
    examples = map_texts(
        sample, lambda texts: list(compute_text_statistics(texts).T), feature_schema
    )
    examples = (
        get_latest_records(examples, ["doc_id"], *STATISTIC_NAMES)
        .toArrow()
        .sort_by("doc_id")
    )
    features = np.column_stack([examples[name].to_numpy() for name in STATISTIC_NAMES])
    return fit_boosted_trees(features, examples["label"].to_numpy(), boosting)


def score_quality(docs: DataFrame, model: TreeEnsemble) -> DataFrame:
    """Return doc_id and `score`, the probability that the text is good, for every input row including duplicates.

    All statistics of a null or empty text are 0. A model trained without labels scores every text 0.5.
    """
    texts = docs.select("doc_id", "text")
    return map_texts(
        texts,
        lambda batch: [model.predict(compute_text_statistics(batch))],
        "score double",
    )


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Return one feature row per text, in `STATISTIC_NAMES` order. Shares are fractions of words or non-empty lines."""
    stats = _compute_word_statistics(
        tokenize_whitespace(texts)
    ) | _compute_line_statistics(
        dictionary_encode_tokens(pc.split_pattern(texts, "\n"))
    )
    return np.column_stack([stats[name] for name in STATISTIC_NAMES])


def _compute_word_statistics(words: TokenizedTexts) -> dict[str, np.ndarray]:
    vocabulary = words.vocabulary
    text_indices = words.owners()
    n_texts = len(words.counts)
    lengths = pc.utf8_length(vocabulary)
    _, frequencies, offsets = count_values_by_group(text_indices, words.ids, n_texts)
    max_frequency = np.zeros(n_texts, np.int64)
    np.maximum.at(
        max_frequency, np.repeat(np.arange(n_texts), np.diff(offsets)), frequencies
    )
    is_consecutive_repeat = (words.ids[1:] == words.ids[:-1]) & (
        text_indices[1:] == text_indices[:-1]
    )
    total_words = np.maximum(words.counts, 1)
    return {
        "words": words.counts,
        "word_length": _mean_per_text(words, lengths),
        "distinct_share": np.diff(offsets) / total_words,
        "top_word_share": max_frequency / total_words,
        "stutter_share": np.bincount(
            text_indices[1:][is_consecutive_repeat], minlength=n_texts
        )
        / total_words,
        "repeated_phrase_share": _count_repeated_ngrams(words, text_indices)
        / total_words,
        "plain_share": _mean_per_text(
            words, pc.match_substring_regex(vocabulary, r"^\pP?[\pL\pM'’-]+\pP?$")
        ),
        "short_share": _mean_per_text(
            words, pc.and_(pc.less_equal(lengths, 3), pc.utf8_is_alpha(vocabulary))
        ),
        "upper_share": _mean_per_text(words, pc.utf8_is_upper(vocabulary)),
        "title_share": _mean_per_text(words, pc.utf8_is_title(vocabulary)),
        "digit_share": _mean_per_text(
            words, pc.match_substring_regex(vocabulary, r"\pN")
        ),
        "symbol_share": _mean_per_text(
            words, pc.match_substring_regex(vocabulary, r"[\pS#%&*@\\_{}]")
        ),
        "sentence_end_share": _mean_per_text(
            words, pc.match_substring_regex(vocabulary, _SENTENCE_END_PATTERN)
        ),
    }


def _compute_line_statistics(lines: TokenizedTexts) -> dict[str, np.ndarray]:
    _, _, offsets = count_values_by_group(lines.owners(), lines.ids, len(lines.counts))
    trimmed = pc.utf8_rtrim_whitespace(lines.vocabulary)
    return {
        "line_length": _mean_per_text(lines, pc.utf8_length(trimmed)),
        "repeated_line_share": (lines.counts - np.diff(offsets))
        / np.maximum(lines.counts, 1),
        "closed_line_share": _mean_per_text(
            lines, pc.match_substring_regex(trimmed, _SENTENCE_END_PATTERN)
        ),
    }


def _count_repeated_ngrams(
    words: TokenizedTexts, text_indices: np.ndarray
) -> np.ndarray:
    """Count the word trigrams in each text that already occurred earlier in the same text."""
    n_ngrams = max(len(words.ids) - _NGRAM_SIZE + 1, 0)
    ngram_hashes = np.zeros(n_ngrams, np.uint64)
    for shift in range(_NGRAM_SIZE):
        ngram_hashes = mix64(
            ngram_hashes + words.ids[shift : shift + n_ngrams].astype(np.uint64) + 1
        )
    is_within_text = text_indices[:n_ngrams] == text_indices[_NGRAM_SIZE - 1 :]
    _, frequencies, offsets = count_values_by_group(
        text_indices[:n_ngrams][is_within_text],
        ngram_hashes[is_within_text] >> 32,
        len(words.counts),
    )
    return segment_sums(frequencies - 1, offsets)


def _mean_per_text(tokens: TokenizedTexts, token_values: pa.Array) -> np.ndarray:
    return tokens.totals(token_values.to_numpy(zero_copy_only=False)) / np.maximum(
        tokens.counts, 1
    )

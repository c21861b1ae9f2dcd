"""Language identification using averaged subword embeddings and a linear softmax classifier.

The model follows Joulin et al., "Bag of tricks for efficient text classification" (2017). Subwords are the character
n-grams of each word, including its boundary markers, hashed into a fixed-size table.

Probabilities are calibrated on held-out examples, with a higher temperature for shorter texts. A prediction is
rejected if its probability is too low for the target precision, or if the fraction of the text's subwords seen in
training is unusually low, as happens with a language missing from the training data.
"""

from dataclasses import dataclass, replace
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexleaf.functions.arrays import concat_ranges
from hexleaf.functions.expressions import derive_columns
from hexleaf.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    flatten_list_array,
    tokenize_letters,
    map_texts,
    mix64,
    segment_sums,
    count_values_by_group,
)
from hexleaf.operators.ordering import get_latest_records

UNDETERMINED = "und"

_MAX_SUBWORD_LENGTH = 4
_BUCKET_BITS = 17
_MIN_SUBWORDS = 8
_CALIBRATION_STRIDE = 8
_SAMPLES_PER_CALIBRATION_TEXT = 8

# Sparse representation of a text: its distinct subword buckets and their counts.
_SubwordBag = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. Samples at most `examples_per_language` documents per language and `max_examples` in total."""

    examples_per_language: int = 1000
    max_examples: int = 20_000
    dimensions: int = 16
    epochs: int = 5
    min_steps: int = 15_000
    learning_rate: float = 0.5
    precision: float = 0.99
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    embeddings: np.ndarray
    weights: np.ndarray
    is_seen: np.ndarray
    temperature: float = 1.0
    half_trust_subwords: float = 0.0
    min_score: float = 0.0
    min_familiarity: float = 0.0

    def probabilities(
        self, mean_embeddings: np.ndarray, n_subwords: np.ndarray
    ) -> np.ndarray:
        logit_scale = (
            n_subwords
            / np.maximum(n_subwords + self.half_trust_subwords, 1)
            / self.temperature
        )
        return _softmax(mean_embeddings @ self.weights * logit_scale[:, None])

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's most likely language, its probability, and whether the prediction is rejected."""
        if not self.languages:
            return (
                np.full(len(texts), UNDETERMINED),
                np.zeros(len(texts)),
                np.full(len(texts), True),
            )
        words = tokenize_letters(texts)
        buckets, offsets = hash_subwords(words.vocabulary)
        n_subwords = words.totals(np.diff(offsets))
        word_ids, word_counts, text_offsets = count_values_by_group(
            words.owners(), words.ids, len(texts)
        )

        def mean_pool(bucket_values: np.ndarray) -> np.ndarray:
            word_sums = segment_sums(bucket_values[buckets], offsets)
            return segment_sums(
                word_sums[word_ids] * word_counts, text_offsets
            ) / np.maximum(n_subwords, 1)

        mean_embeddings = np.column_stack(
            [mean_pool(column) for column in np.ascontiguousarray(self.embeddings.T)]
        )
        probabilities = self.probabilities(mean_embeddings, n_subwords)
        word_has_letter = pc.match_substring_regex(words.vocabulary, r"\pL").to_numpy(
            zero_copy_only=False
        )
        has_letter = words.totals(word_has_letter) > 0
        scores = np.where(has_letter, probabilities.max(axis=1), 0)
        is_accepted = (
            has_letter
            & (scores >= self.min_score)
            & (mean_pool(self.is_seen) >= self.min_familiarity)
        )
        predictions = np.array(self.languages)[probabilities.argmax(axis=1)]
        return np.where(has_letter, predictions, UNDETERMINED), scores, ~is_accepted


def fit_language_model(
    docs_df: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train a model on a bounded sample of the documents that have an id, a `lang` and at least one letter.

    Subwords are counted on the executors, and only the counts are collected to the driver. Every eighth example of
    each language is held out for calibration.
    """
    labelled_df = docs_df.select("doc_id", "text", "lang").filter(
        "doc_id IS NOT NULL AND lang IS NOT NULL"
    )
    sample_df = labelled_df.join(
        F.broadcast(_sample_by_language(labelled_df.drop("text"), config)),
        ["doc_id", "lang"],
    )
    examples = map_texts(
        sample_df, _count_subwords, "buckets array<int>, counts array<int>"
    )
    examples = get_latest_records(
        examples, ["lang", "draw"], "buckets", "counts"
    ).toArrow()
    examples = examples.sort_by([("lang", "ascending"), ("draw", "ascending")])
    examples = examples.filter(pc.greater(pc.list_value_length(examples["buckets"]), 0))

    languages, labels = np.unique(examples["lang"].to_numpy(), return_inverse=True)
    (buckets, offsets), (counts, _) = flatten_list_array(
        examples["buckets"]
    ), flatten_list_array(examples["counts"])
    bags = [
        (buckets[start:end], counts[start:end])
        for start, end in zip(offsets, offsets[1:])
    ]
    is_holdout = examples["draw"].to_numpy() % _CALIBRATION_STRIDE == 0
    train_bags, holdout_bags = (
        [bags[row] for row in np.flatnonzero(mask)]
        for mask in (~is_holdout, is_holdout)
    )
    rng = np.random.default_rng(config.seed)
    model = _train_sgd(tuple(languages), train_bags, labels[~is_holdout], config, rng)
    return (
        _calibrate(model, holdout_bags, labels[is_holdout], config, rng)
        if holdout_bags
        else model
    )


def identify_language(docs_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Return doc_id, lang_pred, its probability as `score`, and `rejected` for every input row, including duplicates.

    A text that is null or has no letters is labelled 'und' with score 0 and rejected. The same applies to all texts if
    the model had no training examples. Ties go to the language that sorts first.
    """
    return map_texts(
        docs_df.select("doc_id", "text"),
        model.predict,
        "lang_pred string, score double, rejected boolean",
    )


def hash_subwords(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets of each word's character 1- to 4-grams, with boundary markers, and per-word offsets."""
    marked_words = (
        "".join(map("<{}>".format, vocabulary.to_numpy(zero_copy_only=False)))
        + " " * _MAX_SUBWORD_LENGTH
    )
    code_points = np.frombuffer(marked_words.encode("utf-32-le"), np.uint32)
    lengths = pc.utf8_length(vocabulary).to_numpy() + 2
    offsets = lengths_to_offsets(lengths)
    remaining_chars = np.repeat(offsets[1:], lengths) - np.arange(offsets[-1])
    hashes = np.zeros(offsets[-1], np.uint64)
    buckets = np.empty((offsets[-1], _MAX_SUBWORD_LENGTH), np.int32)
    for shift in range(_MAX_SUBWORD_LENGTH):
        hashes = mix64(hashes + code_points[shift : shift + offsets[-1]])
        buckets[:, shift] = hashes >> (64 - _BUCKET_BITS)
    is_valid = np.arange(_MAX_SUBWORD_LENGTH) < remaining_chars[:, None]
    is_valid[offsets[:-1], 0] = is_valid[offsets[1:] - 1, 0] = False
    return buckets[is_valid], lengths_to_offsets(is_valid.sum(axis=1))[offsets]


def _sample_by_language(labels_df: DataFrame, config: TrainingConfig) -> DataFrame:
    """Take a stratified sample of at most `max_examples` (doc_id, lang) rows.

    Within each language, rows are ordered by hash and numbered in `draw`. Each language is first downsampled to about
    twice its quota, so that no single task has to rank every row of a large language.
    """
    counts_df = (
        labels_df.groupBy("lang")
        .count()
        .orderBy(F.desc("count"), "lang")
        .limit(config.max_examples)
    )
    hashed_df = derive_columns(
        labels_df.join(F.broadcast(counts_df), "lang"),
        lot=f"pmod(xxhash64(doc_id), {2**52}) / {2**52}",
    )
    downsampled_df = hashed_df.filter(
        f"lot * count < {2 * config.examples_per_language + 50}"
    )
    ranked_df = derive_columns(
        downsampled_df,
        draw="row_number() OVER (PARTITION BY lang ORDER BY lot, doc_id)",
    )
    return (
        ranked_df.filter(f"draw <= {config.examples_per_language}")
        .orderBy("draw", "lang")
        .limit(config.max_examples)
    )


def _count_subwords(texts: pa.Array) -> list[pa.Array]:
    words = tokenize_letters(texts)
    buckets, offsets = hash_subwords(words.vocabulary)
    lengths = np.diff(offsets)
    bags = []
    for start, end in zip(words.bounds, words.bounds[1:]):
        word_ids, word_counts = np.unique(words.ids[start:end], return_counts=True)
        unique_buckets, inverse = np.unique(
            buckets[concat_ranges(offsets[word_ids], lengths[word_ids])],
            return_inverse=True,
        )
        bags.append(
            (
                unique_buckets,
                np.bincount(inverse, np.repeat(word_counts, lengths[word_ids])).astype(
                    np.int32
                ),
            )
        )
    bag_offsets = lengths_to_offsets(
        [len(unique_buckets) for unique_buckets, _ in bags]
    )
    return [to_list_array(np.concatenate(column), bag_offsets) for column in zip(*bags)]


def _train_sgd(
    languages: tuple[str, ...],
    bags: list[_SubwordBag],
    labels: np.ndarray,
    config: TrainingConfig,
    rng: np.random.Generator,
) -> LanguageModel:
    """Minimize cross-entropy with SGD, one example per step, decaying the learning rate linearly to zero."""
    embeddings = np.zeros((2**_BUCKET_BITS, config.dimensions), np.float32)
    weights = rng.normal(0, 1, (config.dimensions, len(languages)))
    is_seen = np.full(len(embeddings), False)
    for buckets, _ in bags:
        is_seen[buckets] = True
    n_steps = max(config.epochs * len(bags), config.min_steps) if bags else 0
    for step, example_idx in enumerate(rng.integers(max(len(bags), 1), size=n_steps)):
        buckets, counts = _subsample_bag(bags[example_idx], rng)
        frequencies = counts / counts.sum()
        mean_embedding = frequencies @ embeddings[buckets]
        error = _softmax(mean_embedding @ weights)
        error[labels[example_idx]] -= 1
        error *= config.learning_rate * (1 - step / n_steps)
        embeddings[buckets] -= np.outer(frequencies, weights @ error)
        weights -= np.outer(mean_embedding, error)
    return LanguageModel(languages, embeddings, weights, is_seen)


def _calibrate(
    model: LanguageModel,
    bags: list[_SubwordBag],
    labels: np.ndarray,
    config: TrainingConfig,
    rng: np.random.Generator,
) -> LanguageModel:
    """Grid-search the maximum-likelihood temperature, then pick the lowest score that meets the target precision."""
    samples = [
        _subsample_bag(bag, rng)
        for bag in bags
        for _ in range(_SAMPLES_PER_CALIBRATION_TEXT)
    ]
    labels = np.repeat(labels, _SAMPLES_PER_CALIBRATION_TEXT)
    n_subwords = np.array([counts.sum() for _, counts in samples])
    mean_embeddings = (
        np.array([counts @ model.embeddings[buckets] for buckets, counts in samples])
        / n_subwords[:, None]
    )
    coverage = (
        np.array([counts @ model.is_seen[buckets] for buckets, counts in samples])
        / n_subwords
    )

    def log_likelihood(candidate: LanguageModel) -> float:
        return np.log(
            candidate.probabilities(mean_embeddings, n_subwords)[
                np.arange(len(labels)), labels
            ]
            + 1e-12
        ).sum()

    grid = product(np.geomspace(0.25, 8, 16), (0, 4, 16, 64, 256))
    model = max(
        (
            replace(model, temperature=temperature, half_trust_subwords=smoothing)
            for temperature, smoothing in grid
        ),
        key=log_likelihood,
    )
    probabilities = model.probabilities(mean_embeddings, n_subwords)
    scores = probabilities.max(axis=1)
    descending_order = np.argsort(-scores, kind="stable")
    precisions = np.cumsum(
        (probabilities.argmax(axis=1) == labels)[descending_order]
    ) / np.arange(1, len(labels) + 1)
    min_score = scores[descending_order][precisions >= config.precision].min(
        initial=1.0
    )
    return replace(
        model,
        min_score=float(min_score),
        min_familiarity=float(np.quantile(coverage, 0.002)),
    )


def _subsample_bag(bag: _SubwordBag, rng: np.random.Generator) -> _SubwordBag:
    """Randomly subsample a text's subwords, from about one word to the full text, so the model learns short texts too."""
    buckets, counts = bag
    fraction = min(_MIN_SUBWORDS / counts.sum(), 1) ** rng.random()
    sampled_counts = (counts * fraction + rng.random(len(counts))).astype(np.int64)
    return (
        (buckets[sampled_counts > 0], sampled_counts[sampled_counts > 0])
        if sampled_counts.any()
        else bag
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)

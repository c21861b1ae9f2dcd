"""Toxicity classifier using a factorization machine over hashed terms (Rendle, "Factorization machines", 2010).

Each term has a weight and a latent factor vector. A text's margin is the sum of its term weights plus the dot products
of all term pairs, so an insult and the name of a group can score higher together than separately. The pairwise sum is
computed in linear time as half the difference between the square of the sum and the sum of the squares.

Terms are the words of a text plus their prefixes, which act as stems and generalize to other inflections. Features are
binary and are not normalized by length, so a long text does not dilute a single abusive sentence.

Any hash bucket can be selected as a feature, with no limit on the number selected. Training starts with the terms that
are individually associated with the label. It then estimates factors for all buckets from the residuals, adds the terms
whose interactions explain some of the error, and refits for as long as the fit improves (based on Blondel et al.,
"Convex factorization machines", 2015). The parameters of all other buckets stay zero.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexleaf.functions.arrays import concat_ranges
from hexleaf.functions.expressions import (
    derive_columns,
    literal,
    to_aliased_columns,
    is_in,
)
from hexleaf.llm.batches import (
    TokenizedTexts,
    to_list_array,
    lengths_to_offsets,
    flatten_list_array,
    hash_strings,
    tokenize_letters,
    map_texts,
    mix64,
    segment_sums,
    count_values_by_group,
)
from hexleaf.llm.training import sample_labelled_documents, log_odds, sigmoid
from hexleaf.operators.ordering import get_latest_records
from hexleaf.scratch import staging

_HASH_BITS = 24
_STEM_LENGTHS = (3, 4, 5, 7)
_NUM_SKETCHES = 8
_TERMS_PER_SKETCH = 12
_DEFAULT_MARGIN = -5.0
_SUBSPACE_ITERATIONS = 8
_PAIR_SEARCH_BATCH_SIZE = 256


@dataclass(frozen=True)
class TrainingSettings:
    """Training hyperparameters. `max_examples` caps the number of labelled documents sampled.

    A term is selected if its G statistic against the label reaches `min_evidence` (10.8: p < 0.001). A pair is selected
    if its score statistic does, after a multiple-testing correction over all pairs. Interaction terms are kept only if
    they reduce the deviance by `min_evidence` per term. The interaction search continues while the ratio of
    misclassified examples to minority class size exceeds `tolerated_errors`; 0 searches until no errors remain, at the
    cost of one refit per search. Each step masks a `dropout` fraction of the terms to prevent co-adaptation.
    """

    max_examples: int = 40_000
    min_evidence: float = 10.8
    tolerated_errors: float = 0.2
    rank: int = 8
    steps: int = 400
    batch_rows: int = 4096
    learning_rate: float = 0.15
    weight_l1: float = 0.3
    factor_l2: float = 10.0
    dropout: float = 0.2
    seed: int = 0


@dataclass(frozen=True)
class FactorizationMachine:
    """Model parameters. `terms` holds term hashes in ascending order; `weights` and `factors` have one row per term."""

    terms: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def predict(self, texts: pa.Array) -> np.ndarray:
        term_indices, offsets = _lookup_term_indices(self.terms, *hash_terms(texts))
        return sigmoid(self.margins(term_indices, offsets)[0])

    def margins(
        self, term_indices: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the margin and the sum of factor vectors for each text, given as indices into `terms`."""
        factor_sums = segment_sums(self.factors[term_indices], offsets)
        adjusted_weights = self.weights - (self.factors**2).sum(axis=1) / 2
        return (
            self.bias
            + segment_sums(adjusted_weights[term_indices], offsets)
            + (factor_sums**2).sum(axis=1) / 2,
            factor_sums,
        )


class _FitResult(NamedTuple):
    model: FactorizationMachine
    doc_ids: np.ndarray
    errors: np.ndarray
    deviance: float
    error_share: float


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, training: TrainingSettings = TrainingSettings()
) -> FactorizationMachine:
    """Train the classifier on a bounded sample of labels(doc_id, label), where 1 means toxic.

    Terms are hashed and counted in Spark; only the occurrences needed by each fitting stage are collected to the driver.
    Exact duplicates with the same label count as one example, as do most near duplicates.
    """

    def extract_features(texts: pa.Array) -> list[pa.Array]:
        hashes, offsets = hash_terms(texts)
        return [
            to_list_array(hashes.astype(np.int32), offsets),
            _compute_sketches(hashes, offsets),
        ]

    sample_df = sample_labelled_documents(docs, labels, training.max_examples)
    features_df = map_texts(
        sample_df, extract_features, "terms array<int>, sketches array<bigint>"
    )
    with staging(docs.sparkSession) as stage:
        examples = _drop_near_duplicates(
            stage(get_latest_records(features_df, ["doc_id"], "terms"))
        )
        fit = _fit_and_score(
            examples, _select_informative_terms(examples, training), training
        )
        while fit.error_share > training.tolerated_errors:
            terms = np.union1d(
                fit.model.terms,
                _select_interaction_terms(examples, fit.doc_ids, fit.errors, training),
            )
            max_deviance = fit.deviance - training.min_evidence * (
                len(terms) - len(fit.model.terms)
            )
            if (
                not 0 < max_deviance < fit.deviance
                or (candidate_fit := _fit_and_score(examples, terms, training)).deviance
                > max_deviance
            ):
                break
            fit = candidate_fit
    return fit.model


def score_toxicity(docs: DataFrame, model: FactorizationMachine) -> DataFrame:
    """Return `doc_id` and `score`, the probability that the text is toxic, for every row of `docs`, including duplicates.

    A null or empty text is scored from the bias alone. A model trained without labels scores every text below 0.01.
    """
    return map_texts(
        docs.select("doc_id", "text"),
        lambda texts: [model.predict(texts)],
        "score double",
    )


def hash_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct term hashes of each text, and the offsets that delimit the texts.

    Words and stems have even hashes. The odd value `hash + 1` indicates that several distinct words in the text share
    that stem.
    """
    words = tokenize_letters(texts)
    lengths = pc.utf8_length(words.vocabulary).to_numpy()
    hashes = [hash_strings(words.vocabulary)]
    is_term = [~np.isin(lengths, _STEM_LENGTHS)]
    for stem_length in _STEM_LENGTHS:
        stems = pc.utf8_slice_codeunits(
            words.vocabulary, 0, stem_length
        ).dictionary_encode()
        hashes.append(hash_strings(stems.dictionary)[stems.indices.to_numpy()])
        is_term.append(lengths >= stem_length)
    hashes = np.column_stack(hashes) >> (64 - _HASH_BITS) << 1
    is_term = np.column_stack(is_term)
    word_ids, _, offsets = count_values_by_group(words.owners(), words.ids, len(texts))
    doc_indices = np.repeat(
        TokenizedTexts(words.vocabulary, word_ids, offsets).owners(),
        is_term.sum(axis=1)[word_ids],
    )
    unique_hashes, counts, offsets = count_values_by_group(
        doc_indices, hashes.astype(np.int32)[word_ids][is_term[word_ids]], len(texts)
    )
    capped_counts = np.minimum(counts, 2)
    return (
        concat_ranges(unique_hashes, capped_counts),
        lengths_to_offsets(capped_counts)[offsets],
    )


def _compute_sketches(hashes: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Sketch each text by digesting the first few hashes after fixed anchor points. Near duplicates share some sketches."""
    anchors = np.arange(_NUM_SKETCHES) * 2**_HASH_BITS // _NUM_SKETCHES
    windows = [
        np.append(terms, 0).take(
            np.searchsorted(terms, anchors)[:, None] + np.arange(_TERMS_PER_SKETCH),
            mode="wrap",
        )
        for terms in np.split(hashes, offsets[1:-1])
    ]
    digests = mix64(np.array(windows, np.uint64)).sum(axis=2)
    return to_list_array(
        digests.view(np.int64).ravel(), np.arange(len(offsets)) * _NUM_SKETCHES
    )


def _drop_near_duplicates(examples: DataFrame) -> DataFrame:
    """Deduplicate a materialized sample, keeping examples with the lowest `doc_id` for their label in all their sketch buckets.

    Otherwise, a toxic page with a thousand copies would make all of its ordinary words look toxic.
    """
    exploded_df = examples.selectExpr(
        "doc_id", "label", "posexplode(sketches) AS (point, sketch)"
    )
    min_ids_df = exploded_df.groupBy("label", "point", "sketch").agg(
        *to_aliased_columns(doc_id="min(doc_id)")
    )
    canonical_ids_df = (
        min_ids_df.groupBy("doc_id")
        .count()
        .filter(f"count = {_NUM_SKETCHES}")
        .select("doc_id")
    )
    return examples.join(F.broadcast(canonical_ids_df), "doc_id", "left_semi").drop(
        "sketches"
    )


def _select_informative_terms(
    examples: DataFrame, training: TrainingSettings
) -> np.ndarray:
    """Return the terms that pass a G-test of association with the label, sorted by hash."""
    n, n_toxic = examples.selectExpr("count(*)", "count_if(label = 1)").first()
    term_counts = examples.selectExpr("explode(terms) AS term", "label").groupBy("term")
    term_counts = term_counts.agg(
        *to_aliased_columns(toxic="sum(label)", seen="count(*)")
    )
    contingency_cells = [
        ("toxic", "seen", n_toxic),
        ("seen - toxic", "seen", n - n_toxic),
        (f"{n_toxic} - toxic", f"{n} - seen", n_toxic),
        (f"{n - n_toxic} - seen + toxic", f"{n} - seen", n - n_toxic),
    ]
    cell_exprs = (
        f"if({cell} > 0, ({cell}) * ln(({cell}) * {n} / (({row_total}) * {column_total})), 0)"
        for cell, row_total, column_total in contingency_cells
    )
    scored_df = derive_columns(term_counts, evidence=f"2 * ({' + '.join(cell_exprs)})")
    scored_df = scored_df.filter(f"evidence >= {literal(training.min_evidence)}")
    return np.sort(scored_df.toArrow()["term"].to_numpy())


def _fit_and_score(
    examples: DataFrame, terms: np.ndarray, training: TrainingSettings
) -> _FitResult:
    """Fit a model on the given terms and score the examples in batches."""
    train_table = derive_columns(
        examples, terms=f"filter(terms, term -> {is_in('term', terms.tolist())})"
    ).toArrow()
    train_table = train_table.sort_by("doc_id")
    doc_ids = train_table["doc_id"].to_numpy()
    labels = train_table["label"].to_numpy()
    batches = (
        _lookup_term_indices(terms, *flatten_list_array(batch["terms"]))
        for batch in train_table.to_batches(training.batch_rows)
    )
    feature_batches = [
        to_list_array(term_indices.astype(np.int32), offsets)
        for term_indices, offsets in batches
    ]
    model = _fit_factorization_machine(
        terms,
        pa.chunked_array(feature_batches, pa.list_(pa.int32())).combine_chunks(),
        labels,
        training,
    )
    margins = np.concatenate(
        [
            [],
            *(
                model.margins(*flatten_list_array(batch))[0]
                for batch in feature_batches
            ),
        ]
    )
    deviance = 2 * np.logaddexp(0, margins * (1 - 2 * labels)).sum()
    minority_count = np.bincount(labels, minlength=2).min()
    return _FitResult(
        model,
        doc_ids,
        labels - sigmoid(margins),
        deviance,
        np.sum((margins >= 0) != labels) / max(minority_count, 1),
    )


def _select_interaction_terms(
    examples: DataFrame,
    doc_ids: np.ndarray,
    residuals: np.ndarray,
    training: TrainingSettings,
) -> np.ndarray:
    """Return the terms whose pairwise interactions explain the residuals, using a batch importance-sampled by residual size."""
    rng = np.random.default_rng(training.seed)
    sample_probs = np.minimum(
        np.abs(residuals)
        * min(10, training.batch_rows / max(np.abs(residuals).sum(), 1)),
        1,
    )
    sample_indices = np.flatnonzero(rng.random(len(residuals)) < sample_probs)
    batch = (
        examples.filter(is_in("doc_id", doc_ids[sample_indices].tolist()))
        .toArrow()
        .sort_by("doc_id")
    )
    hashes, offsets = flatten_list_array(batch["terms"])
    terms, term_indices = np.unique(hashes, return_inverse=True)
    if len(terms) < 2 or not training.rank:
        return terms[:0]
    # Downweight long texts, which have so many pairs that they would otherwise dominate.
    lengths = np.diff(offsets) + 1
    residuals = (
        residuals[sample_indices]
        / sample_probs[sample_indices]
        * np.minimum(np.median(lengths) / lengths, 1)
    )
    factors = _estimate_interaction_factors(
        term_indices, offsets, residuals, rng.normal(size=(len(terms), training.rank))
    )
    top_indices = np.sort(
        np.argsort(-np.linalg.norm(factors, axis=1), kind="stable")[
            :_PAIR_SEARCH_BATCH_SIZE
        ]
    )
    columns, offsets = _lookup_term_indices(top_indices, term_indices, offsets)
    doc_term_matrix = np.zeros((len(residuals), len(top_indices)))
    doc_term_matrix[np.repeat(np.arange(len(residuals)), np.diff(offsets)), columns] = 1
    centred = doc_term_matrix - doc_term_matrix.mean(axis=0)
    weighted = centred * residuals[:, None]
    score_stats = (weighted.T @ centred) ** 2 / (
        weighted.T**2 @ centred**2 + residuals.var() + 1e-12
    )
    np.fill_diagonal(score_stats, 0)
    return terms[
        top_indices[
            score_stats.max(axis=1) >= training.min_evidence + 4 * np.log(len(terms))
        ]
    ]


def _estimate_interaction_factors(
    term_indices: np.ndarray,
    offsets: np.ndarray,
    residuals: np.ndarray,
    factors: np.ndarray,
) -> np.ndarray:
    """Find the directions in which near-zero factors grow fastest. The gradient is linear in them, so use subspace iteration."""
    doc_indices = np.repeat(np.arange(len(residuals)), np.diff(offsets))
    num_terms = len(factors)
    doc_freqs = np.bincount(term_indices, minlength=num_terms) / len(residuals)
    self_interactions = (
        np.bincount(term_indices, residuals[doc_indices], num_terms)
        * (1 - 2 * doc_freqs)
        + residuals.sum() * doc_freqs**2
    )
    for _ in range(_SUBSPACE_ITERATIONS):
        factors = np.linalg.qr(factors)[0]
        for factor in factors.T:
            weighted_projections = residuals * (
                segment_sums(factor[term_indices], offsets) - doc_freqs @ factor
            )
            factor[:] = (
                np.bincount(term_indices, weighted_projections[doc_indices], num_terms)
                - doc_freqs * weighted_projections.sum()
                - self_interactions * factor
            )
    return factors


def _lookup_term_indices(
    terms: np.ndarray, hashes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Map hashes to their indices in `terms`, dropping unknown hashes and adjusting the offsets to match."""
    is_known = np.isin(hashes, terms, kind="table")
    return (
        np.searchsorted(terms, hashes[is_known]),
        lengths_to_offsets(is_known)[offsets],
    )


def _fit_factorization_machine(
    terms: np.ndarray,
    features: pa.ListArray,
    labels: np.ndarray,
    training: TrainingSettings,
) -> FactorizationMachine:
    """Minimize the regularized log loss with mini-batch Adam (Kingma and Ba 2015) and linear learning rate decay."""
    rng = np.random.default_rng(training.seed)
    bias = np.array([log_odds(labels) if len(labels) else _DEFAULT_MARGIN])
    model = FactorizationMachine(
        terms,
        bias,
        np.zeros(len(terms)),
        rng.normal(0, 0.05, (len(terms), training.rank)),
    )
    if not len(terms):
        return model
    parameters = (model.bias, model.weights, model.factors)
    moments = [(np.zeros_like(param), np.zeros_like(param)) for param in parameters]
    for step in range(1, training.steps + 1):
        batch_indices = rng.permutation(len(labels))[: training.batch_rows]
        term_indices, offsets = flatten_list_array(features.take(batch_indices))
        keep_mask = rng.random(len(term_indices)) >= training.dropout
        bias_grad, weights_grad, factors_grad = _compute_gradients(
            model,
            term_indices[keep_mask],
            lengths_to_offsets(keep_mask)[offsets],
            labels[batch_indices],
        )
        weights_grad = weights_grad + training.weight_l1 / len(labels) * np.sign(
            model.weights
        )
        factors_grad = factors_grad + training.factor_l2 / len(labels) * model.factors
        learning_rate = training.learning_rate * (1 - (step - 1) / training.steps)
        for param, gradient, (first_moment, second_moment) in zip(
            parameters, (bias_grad, weights_grad, factors_grad), moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            param -= (
                learning_rate
                * first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-9)
            )
    return model


def _compute_gradients(
    model: FactorizationMachine,
    term_indices: np.ndarray,
    offsets: np.ndarray,
    labels: np.ndarray,
) -> tuple:
    """Return the gradients of the mean log loss with respect to the bias, weights and factors."""
    margins, factor_sums = model.margins(term_indices, offsets)
    margins_grad = (sigmoid(margins) - labels) / len(labels)

    def sum_by_term(doc_values: np.ndarray) -> np.ndarray:
        return np.bincount(
            term_indices, np.repeat(doc_values, np.diff(offsets)), len(model.terms)
        )

    weights_grad = sum_by_term(margins_grad)
    factors_grad = -weights_grad[:, None] * model.factors
    for factor_index, column in enumerate(factor_sums.T):
        factors_grad[:, factor_index] += sum_by_term(margins_grad * column)
    return margins_grad.sum(keepdims=True), weights_grad, factors_grad

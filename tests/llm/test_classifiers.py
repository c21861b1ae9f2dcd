"""Tests for the quality, toxicity and language classifiers: held-out accuracy, model properties, and edge cases."""

import random
import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import regex

from hexleaf.llm import language, quality, queries, toxicity
from hexleaf.llm.batches import mix64
from hexleaf.llm.boosting import BoostingParams, fit_boosted_trees
from tests.builders import make_df, collect_dicts, collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    replace_words,
    with_conflicting_columns,
)

SYLLABLES = {
    "aa": "ka lo mi ne ru sa",
    "bb": "sch ung ein ter ich au",
    "cc": "ción ño que ll os ra",
}


def make_labels(spark, labels, *extra_rows):
    return make_df(spark, "doc_id bigint, label int", [*enumerate(labels), *extra_rows])


def assert_scores_edge_case_rows(spark, score_fn) -> list[dict]:
    rows = collect_dicts(
        score_fn(
            make_documents(
                spark,
                [*EDGE_CASE_TEXTS, generate_text(1, 100_000)],
                (3, "x"),
                (None, "x"),
            )
        )
    )
    rows.sort(key=lambda row: (row["doc_id"] is None, row["doc_id"]))
    assert len(rows) == len(EDGE_CASE_TEXTS) + 3 and all(
        0 <= row["score"] <= 1 for row in rows
    )
    assert rows[0]["score"] == rows[1]["score"] and rows[3] == rows[4]
    assert score_fn(make_documents(spark, [])).isEmpty()
    return rows


@pytest.mark.parametrize(
    ("query", "label", "threshold", "rare"),
    [
        (queries.quality_scores, "quality", 0.3, 0),
        (queries.toxicity_scores, "toxic", 0.5, 1),
    ],
)
def test_predicts_held_out_labels(
    spark, largest_data_dir, query, label, threshold, rare
):
    rows = collect_dicts(
        query(spark, largest_data_dir).join(
            queries.read(spark, largest_data_dir, "labels"), "doc_id"
        )
    )
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0)
        for row in rows
    )
    assert all(row["predicted"] == (row["score"] >= threshold) for row in rows)
    held_out = [row for row in rows if row["held_out"]]
    true_ids, predicted_ids = (
        {row["doc_id"] for row in held_out if row[name] == rare}
        for name in (label, "predicted")
    )
    assert (
        len(true_ids & predicted_ids)
        >= 0.9 * max(len(true_ids), len(predicted_ids))
        > 0
    )


def test_predicts_held_out_languages(spark, larger_data_dir):
    docs = queries.read(spark, larger_data_dir, "documents")
    rows = collect_dicts(
        queries.language_predictions(spark, larger_data_dir).join(docs, "doc_id")
    )
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1)
        for row in rows
    )
    assert (
        np.mean([row["lang_pred"] == row["lang"] for row in rows if row["held_out"]])
        > 0.98
    )
    assert np.mean([row["rejected"] for row in rows]) < 0.03


def test_held_out_labels_do_not_leak_into_training(spark, data_dir, tmp_path):
    flip_exprs = (
        f"if(crc32(string(doc_id)) % 5 = 0, 1 - {name}, {name}) AS {name}"
        for name in ("quality", "toxic")
    )
    queries.read(spark, data_dir, "labels").selectExpr(
        "doc_id", *flip_exprs
    ).write.parquet(f"{tmp_path}/labels.parquet")
    docs = queries.read(spark, data_dir, "documents").repartition(3)
    docs = docs.selectExpr(
        "doc_id", "text", "if(crc32(string(doc_id)) % 3 = 1, 'xx', lang) AS lang"
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    for query in (
        queries.quality_scores,
        queries.toxicity_scores,
        queries.language_predictions,
    ):
        expected, actual = (
            np.array(collect_tuples(query(spark, path), "doc_id", "score"))
            for path in (data_dir, str(tmp_path))
        )
        assert actual == pytest.approx(expected, abs=1e-9)


def test_boosted_trees_match_recursive_traversal_and_learn_xor():
    features = np.random.default_rng(0).random((3000, 3))
    labels = (features[:, 0] > 0.3) ^ (features[:, 1] > 0.6)
    model = fit_boosted_trees(
        features[:2000], labels[:2000].astype(int), BoostingParams(trees=30, depth=3)
    )
    assert np.mean((model.predict(features[2000:]) > 0.5) == labels[2000:]) > 0.97

    def traverse(row: np.ndarray, tree: int, node: int = 0) -> float:
        if node >= 7:
            return model.leaves[tree, node - 7]
        goes_right = row[model.features[tree, node]] > model.thresholds[tree, node]
        return traverse(row, tree, 2 * node + (2 if goes_right else 1))

    margins = np.array(
        [
            model.prior + sum(traverse(row, tree) for tree in range(30))
            for row in features[:50]
        ]
    )
    assert model.predict(features[:50]) == pytest.approx(1 / (1 + np.exp(-margins)))


def test_text_statistics_match_hand_computed_values():
    empty_stats, stats = quality.compute_text_statistics(
        pa.array(["", "Go go go go go.\n\nA1 | OK!\nA1 | OK!"])
    )
    counts = {
        "distinct": 6,
        "top_word": 3,
        "stutter": 2,
        "repeated_phrase": 1,
        "plain": 7,
        "short": 4,
        "upper": 4,
    }
    counts |= {"title": 3, "digit": 2, "symbol": 2, "sentence_end": 3}
    expected = {f"{name}_share": count / 11 for name, count in counts.items()} | {
        "words": 11,
        "word_length": 23 / 11,
    }
    expected |= {
        "line_length": 31 / 3,
        "repeated_line_share": 1 / 3,
        "closed_line_share": 1,
    }
    assert (
        dict(zip(quality.STATISTIC_NAMES, stats)) == pytest.approx(expected)
        and not empty_stats.any()
    )


def test_factorization_machine_matches_explicit_pairwise_sum():
    rng = np.random.default_rng(1)
    model = toxicity.FactorizationMachine(
        np.arange(6), np.array([0.3]), rng.normal(size=6), rng.normal(size=(6, 4))
    )
    indices = [0, 2, 3, 5]
    pairwise_sum = sum(
        model.factors[a] @ model.factors[b] for a, b in combinations(indices, 2)
    )
    margins, _ = model.margins(np.array(indices), np.array([0, 0, 4]))
    assert margins == pytest.approx(
        [0.3, 0.3 + model.weights[indices].sum() + pairwise_sum]
    )


def test_learns_term_interactions_that_linear_model_cannot(spark):
    # The insults and groups are fictional. Each insult is toxic only when it co-occurs with one specific group.
    rng = random.Random(3)
    cases = [
        (rng.choice(["zorp", "blug", ""]), rng.choice(["martians", "venusians", ""]))
        for _ in range(900)
    ]
    labels = [
        int(case in (("zorp", "martians"), ("blug", "venusians"))) for case in cases
    ]
    docs = make_documents(
        spark,
        [
            f"{insult} {generate_text(seed, 15)} {group}"
            for seed, (insult, group) in enumerate(cases)
        ],
    )

    def compute_accuracy(rank: int) -> float:
        model = toxicity.fit_toxicity_model(
            docs, make_labels(spark, labels[:600]), toxicity.TrainingSettings(rank=rank)
        )
        scores = collect_tuples(toxicity.score_toxicity(docs, model))[600:]
        return np.mean([(score >= 0.5) == labels[doc_id] for doc_id, score in scores])

    assert compute_accuracy(rank=8) > 0.99 and compute_accuracy(rank=0) < 0.92


@pytest.mark.parametrize(("kinds", "examples", "length"), [(2, 600, 15), (6, 4000, 60)])
def test_learns_term_interactions_without_main_effects(spark, kinds, examples, length):
    # The insults and groups are fictional. Each insult is toxic with half of the groups, and vice versa.
    insults = "zorp blug frex quim glax yuth".split()
    groups = "martians jovians elves orcs hobbits wights".split()
    cases = [divmod(i % kinds**2, kinds) for i in range(examples + 360)]
    labels = [(insult + group) % 2 for insult, group in cases]
    texts = [
        f"{insults[insult]} {generate_text(seed, length)} {groups[group]}"
        for seed, (insult, group) in enumerate(cases)
    ]
    model = toxicity.fit_toxicity_model(
        make_documents(spark, texts), make_labels(spark, labels[:examples])
    )
    assert (
        np.mean((model.predict(pa.array(texts[examples:])) >= 0.5) == labels[examples:])
        >= 0.95
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    indices = np.array([0, 2, 3, 1, 2])
    offsets = np.array([0, 3, 5])
    labels = np.arange(2)
    model = toxicity.FactorizationMachine(
        np.arange(4), np.array([0.3]), rng.normal(size=4), rng.normal(size=(4, 2))
    )

    def compute_loss() -> float:
        return np.logaddexp(
            0, model.margins(indices, offsets)[0] * (1 - 2 * labels)
        ).mean()

    gradients = toxicity._compute_gradients(model, indices, offsets, labels)
    base_loss = compute_loss()
    for params, gradient in zip((model.bias, model.weights, model.factors), gradients):
        for idx in np.ndindex(params.shape):
            params[idx] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradient[idx], abs=1e-5
            )
            params[idx] -= 1e-7


def test_near_duplicates_of_toxic_page_do_not_make_benign_words_toxic(spark):
    # "zorp" is a fictional insult.
    page = generate_text(1000, 200)
    texts = [
        generate_text(seed, 40) + " zorp" * (seed % 10 == 0) for seed in range(400)
    ]
    texts += [f"{replace_words(page, position)} zorp" for position in range(200)]
    model = toxicity.fit_toxicity_model(
        make_documents(spark, texts),
        make_labels(spark, [int("zorp" in text) for text in texts]),
    )
    benign_score, toxic_score = model.predict(
        pa.array([page, f"{generate_text(1001, 40)} zorp"])
    )
    assert benign_score < 0.5 < toxic_score


@pytest.mark.parametrize(
    ("fit", "score", "unlearned"),
    [
        (quality.fit_quality_model, quality.score_quality, 0.5),
        (toxicity.fit_toxicity_model, toxicity.score_toxicity, 0),
    ],
)
def test_fit_and_score_handle_edge_case_rows_and_labels(spark, fit, score, unlearned):
    docs = make_documents(
        spark,
        EDGE_CASE_TEXTS + ["zorp !!", generate_text(1, 9)] * 20,
        (3, "x"),
        (None, "x"),
    )
    model = fit(
        docs, make_labels(spark, [1, None, *[0, 1] * 23], (2, 1), (None, 1), (999, 0))
    )
    assert_scores_edge_case_rows(spark, lambda df: score(df, model))
    assert collect_tuples(score(docs, fit(docs, make_labels(spark, []))))[0] == (
        0,
        pytest.approx(unlearned, abs=0.01),
    )
    assert (
        collect_tuples(score(docs, fit(docs, make_labels(spark, [1] * 40))))[0][1] > 0.9
    )


def reference_subwords(text: str) -> list[int]:
    padded_words = [f"<{word}>" for word in regex.findall(r"[\pL\pM]+", text.lower())]
    ngrams = [
        word[i : i + n]
        for word in padded_words
        for n in range(1, 5)
        for i in range(len(word) - n + 1)
    ]
    buckets = []
    for ngram in (ngram for ngram in ngrams if ngram not in "<>"):
        hash_state = np.zeros(1, np.uint64)
        for char in ngram:
            hash_state = mix64(hash_state + ord(char))
        buckets.append(int(hash_state[0]) >> 47)
    return buckets


def test_language_scores_match_softmax_of_mean_subword_embedding():
    rng = np.random.default_rng(0)
    languages = ("aa", "bb", "cc")
    embeddings = rng.normal(size=(2**17, 4))
    weights = rng.normal(size=(4, 3))
    model = language.LanguageModel(
        languages,
        embeddings,
        weights,
        np.full(2**17, True),
        0.5,
        half_trust_subwords=16,
    )
    texts = [
        "x",
        "Año, AÑO; año-2 naïve",
        "東京 タワー",
        *(generate_text(1, 40, syllables) for syllables in SYLLABLES.values()),
    ]
    for text, predicted, score, _ in zip(
        texts, *model.predict(pa.array(texts)), strict=True
    ):
        buckets = reference_subwords(text)
        exp_logits = np.exp(
            embeddings[buckets].mean(axis=0)
            @ weights
            * len(buckets)
            / (len(buckets) + 16)
            / 0.5
        )
        assert (predicted, score) == (
            languages[exp_logits.argmax()],
            pytest.approx(exp_logits.max() / exp_logits.sum()),
        )


def test_ties_resolve_to_first_language():
    model = language.LanguageModel(
        ("aa", "bb"), np.zeros((2**17, 1)), np.ones((1, 2)), np.full(2**17, True)
    )
    predicted, scores, _ = model.predict(pa.array(["word"]))
    assert (predicted[0], scores[0]) == ("aa", 0.5)


def test_language_model_is_calibrated_and_rejects_unknown_or_ambiguous_texts(spark):
    examples = [
        (generate_text(seed, 60, SYLLABLES[lang]), lang)
        for seed in range(80)
        for lang in SYLLABLES
    ]
    examples += [(text, "aa") for text in EDGE_CASE_TEXTS] + [
        ("kalo", None),
        ("42", "digits"),
    ]
    rows = [(doc_id, *example) for doc_id, example in enumerate(examples)]
    docs = with_conflicting_columns(
        make_df(
            spark,
            "doc_id bigint, text string, lang string",
            [*rows, rows[0], (None, "ka", "aa")],
        )
    )
    model = language.fit_language_model(docs)
    assert model.languages == tuple(SYLLABLES)

    labels = list(SYLLABLES) * 200
    predicted, scores, _ = model.predict(
        pa.array(
            [
                generate_text(seed, 1, SYLLABLES[lang])
                for seed, lang in enumerate(labels)
            ]
        )
    )
    assert (
        np.mean(predicted == labels) == pytest.approx(scores.mean(), abs=0.05)
        and np.mean(predicted == labels) > 0.95
    )
    predicted, scores, rejected = model.predict(
        pa.array(
            [generate_text(999, 30, SYLLABLES["bb"]).upper(), "совсем другой язык"]
        )
    )
    assert (
        predicted[0] == "bb" and scores[0] > 0.99 and rejected.tolist() == [False, True]
    )

    rows = assert_scores_edge_case_rows(
        spark, lambda df: language.identify_language(df, model)
    )
    assert [row["doc_id"] for row in rows if row["lang_pred"] == "und"] == [
        0,
        1,
        2,
        4,
        5,
        7,
    ]
    untrained_predictions = language.identify_language(
        docs, language.fit_language_model(docs.limit(0))
    )
    assert set(collect_tuples(untrained_predictions.drop("doc_id"))) == {
        ("und", 0.0, True)
    }

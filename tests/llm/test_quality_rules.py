"""Tests for metrics and cutoffs against reference implementations, and the false rejection bound on unlabelled data."""

import random
import re
from collections import Counter
from fractions import Fraction
from itertools import count

import numpy as np
import pytest

from hexleaf.llm import quality_rules, queries
from hexleaf.llm.quality_rules import (
    BASE_COUNT_COLUMNS,
    RATIO_EXPRESSIONS,
    QualityRuleSettings,
)
from tests.builders import make_df, collect_dicts, collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    no_broadcasts,
    generate_text,
    with_conflicting_columns,
)


def reference_counts(text: str | None) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\v\f\r")]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    symbol_count = sum(map((text or "").count, "#*$%&|<>"))
    base_failed = len(words) < 50 or 2 * repeated_words > len(words)
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        repeated_words,
        base_failed,
    )


def reference_max_rejections(
    trials: int, rate: Fraction, significance: Fraction
) -> int:
    """Compute the binomial bound on rejections using exact integer arithmetic to avoid rounding errors."""
    reject_weight = rate.numerator
    accept_weight = rate.denominator - rate.numerator
    tail = 0
    term = accept_weight**trials
    limit = int(significance * rate.denominator**trials)
    for rejections in count():
        tail += term
        if tail > limit:
            return rejections - 1
        term = (
            term
            * (trials - rejections)
            * reject_weight
            // ((rejections + 1) * accept_weight)
        )


def make_labels(spark, rows):
    return make_df(spark, "doc_id bigint, label int", rows)


def test_rule_verdicts_match_reference_counts_and_keep_good_documents_without_python_udfs(
    spark, largest_data_dir, capsys
):
    docs = queries.read(spark, largest_data_dir, "documents")
    actual = queries.rule_verdicts(spark, largest_data_dir)
    expected = [
        (doc_id, *reference_counts(text))
        for doc_id, text in collect_tuples(docs, "doc_id", "text")
    ]
    assert (
        collect_tuples(actual, "doc_id", *BASE_COUNT_COLUMNS, "base_failed") == expected
    )
    assert actual.where("base_failed AND kept").isEmpty()
    labelled = actual.where("NOT base_failed").join(
        queries.read(spark, largest_data_dir, "labels"), "doc_id"
    )
    retention_rates = dict(
        collect_tuples(
            labelled.selectExpr("quality", "int(kept) AS kept")
            .groupBy("quality")
            .avg("kept")
        )
    )
    assert retention_rates[1] > 0.99 and retention_rates[0] < 0.5
    quality_rules.compute_quality_metrics(docs).explain()
    actual.explain()
    assert not re.search("Python|Arrow|Pandas|ExistingRDD", capsys.readouterr().out)


def test_edge_case_counts_match_reference_and_only_base_rules_apply_without_labels(
    spark,
):
    unique_words = " ".join(f"w{n}" for n in range(30))
    texts = [
        *EDGE_CASE_TEXTS,
        "a b",
        "a a a",
        "a a a a",
        "x\n \n \nx\r\nx\n<x>\vy z",
        "0 " * 200_000,
        generate_text(1, 100_000),
    ]
    texts += [
        f"{unique_words} {'r ' * 30}",
        f"{unique_words} {'r ' * 31}",
        generate_text(2, 49),
        generate_text(2, 50),
    ]
    extra_rows = [(3, "x"), (None, generate_text(3, 60))]
    actual = quality_rules.apply_quality_rules(
        make_documents(spark, texts, *extra_rows),
        make_labels(spark, []),
        stratum="NULL",
    )
    expected = [
        (doc_id, *reference_counts(text), not reference_counts(text)[-1])
        for doc_id, text in [*enumerate(texts), *extra_rows]
    ]
    assert Counter(
        collect_tuples(actual, "doc_id", *BASE_COUNT_COLUMNS, "base_failed", "kept")
    ) == Counter(expected)
    assert quality_rules.apply_quality_rules(
        make_documents(spark, []), make_labels(spark, [(1, 1)]), stratum="NULL"
    ).isEmpty()


@pytest.mark.parametrize(("rate", "level"), [("1/80", "1/320"), ("1/4", "1/20")])
def test_binomial_bound_is_exact(spark, rate, level):
    rate, level, sample_sizes = (
        Fraction(rate),
        Fraction(level),
        [0, 1, 10, 11, 458, 459, 2000, 20_000],
    )
    bound_sql = quality_rules.max_rejections_sql("n", float(rate), float(level))
    actual = make_df(spark, "n bigint", zip(sample_sizes)).selectExpr("n", bound_sql)
    assert collect_tuples(actual) == [
        (n, reference_max_rejections(n, rate, level)) for n in sample_sizes
    ]


def test_per_stratum_cutoffs_match_exhaustive_search_and_generalise_to_unlabelled_documents(
    spark,
):
    # Every text has 1,000 non-whitespace characters. Symbols are common in "code", and good and bad distributions overlap.
    rng, cases = random.Random(5), []
    for stratum, mean_symbols, size in (
        ("prose", 30, 1600),
        ("code", 200, 1600),
        (None, 100, 1600),
        ("rare", 30, 40),
    ):
        for is_good in rng.choices([True, False], k=size):
            cases.append(
                (
                    stratum,
                    is_good,
                    max(0, round(rng.gauss(mean_symbols + 25 * (not is_good), 10))),
                )
            )

    def make_text(doc_id: int, symbol_count: int) -> str:
        return (
            " ".join(f"{n:02d}" for n in range(50))
            + f" {doc_id:05d}"
            + "#" * symbol_count
            + "a" * (895 - symbol_count)
        )

    rows = [
        (doc_id, stratum, make_text(doc_id, symbol_count))
        for doc_id, (stratum, _, symbol_count) in enumerate(cases)
    ]
    label_rows = [(doc_id, int(cases[doc_id][1])) for doc_id in range(0, len(cases), 2)]
    original_id = next(
        doc_id for doc_id, label in label_rows if label and cases[doc_id][0] == "rare"
    )
    duplicate_ids = range(10_000, 10_500)
    docs = make_df(
        spark,
        "doc_id bigint, lang string, text string",
        rows + [(n, *rows[original_id][1:]) for n in duplicate_ids],
    )
    labels = make_labels(
        spark,
        [
            *label_rows,
            *label_rows[:50],
            *((n, 1) for n in duplicate_ids),
            (original_id, 0),
            (1, None),
            (None, 0),
        ],
    )
    ratios = {name: RATIO_EXPRESSIONS[name] for name in ("symbols", "capitals")}
    rules = QualityRuleSettings(shares=ratios, max_false_rejection=0.1, good_worth=1)
    with no_broadcasts(spark):
        metrics = quality_rules.compute_quality_metrics(
            with_conflicting_columns(docs), rules=rules
        ).checkpoint()
        cutoffs = quality_rules.calibrate_cutoffs(metrics, labels, rules)
        kept_by_id = dict(
            collect_tuples(
                quality_rules.apply_cutoffs(metrics, cutoffs, rules), "doc_id", "kept"
            )
        )

    expected = {}
    for stratum in ("prose", "code", None):
        good, bad = (
            np.array([n for *case, n in cases[::2] if case == [stratum, label]])
            for label in (True, False)
        )
        max_rejections = reference_max_rejections(
            len(good), Fraction(1, 20), Fraction(1, 20 * 2 * 4)
        )
        valid_cutoffs = [
            cutoff for cutoff in range(1000) if (good > cutoff).sum() <= max_rejections
        ]
        expected[stratum] = max(
            valid_cutoffs,
            key=lambda cutoff: ((bad > cutoff).sum() - (good > cutoff).sum(), cutoff),
        )
        for label, min_retention, max_retention in ((True, 0.95, 1), (False, 0, 0.6)):
            held_out_kept = [
                kept_by_id[n]
                for n in range(1, len(cases), 2)
                if cases[n][:2] == (stratum, label)
            ]
            assert min_retention <= np.mean(held_out_kept) <= max_retention
    assert {
        row["stratum"]: round(1000 * row["cutoff"]) for row in collect_dicts(cutoffs)
    } == expected
    assert all(
        kept_by_id[n] == (symbol_count <= expected.get(stratum, 1000))
        for n, (stratum, _, symbol_count) in enumerate(cases)
    )

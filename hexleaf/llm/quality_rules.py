"""Rule-based quality filtering with statistically calibrated cutoffs (Angelopoulos et al., "Learn then test", 2021).

A rule rejects a text if a ratio, such as its fraction of symbols, exceeds a cutoff. Typical values vary by language and
source, so cutoffs are calibrated per stratum from labelled documents. A cutoff is certified only if an exact binomial
test rejects the hypothesis that its false rejection rate exceeds the rule's portion of the allowed rate. A Bonferroni
correction covers all strata and rules. The cutoffs of one rule are nested, so testing them in sequence from the most
lenient needs no further correction, and any certified cutoff may be chosen.

Only built-in SQL functions are used. Metrics are computed map-side, so only counts are shuffled.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexleaf.functions.expressions import (
    derive_columns,
    derive_columns_with_barrier,
    literal,
    to_aliased_columns,
)
from hexleaf.llm.groups import broadcast_if_small
from hexleaf.scratch import stage_as_parquet, staging

BASE_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)

# Each expression is a ratio from 0 to 1, where higher means lower quality.
RATIO_EXPRESSIONS = {
    "symbols": "n_symbols / greatest(word_chars, 1)",
    "capitals": "n_capitals / greatest(word_chars, 1)",
    "duplicate_lines": "n_dup_lines / greatest(n_lines, 1)",
    "repeated_words": "n_repeat_words / greatest(n_words, 1)",
}

_WORD_PATTERN = literal(r"[^\x20\x09-\x0D]+")
_CUTOFF_BINS = 1000
_TERMS_PER_BATCH = 4096


@dataclass(frozen=True)
class QualityRuleSettings:
    """Thresholds for the two fixed base rules, and calibration settings for the ratio rules.

    With probability `confidence` over the labelled sample, each stratum's cutoffs together reject at most
    `max_false_rejection` of its good documents that pass the base rules. The certified cutoff with the lowest loss on
    the labels is chosen, where rejecting a good document costs `good_worth` times as much as keeping a bad one.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    shares: Mapping[str, str] = field(default_factory=RATIO_EXPRESSIONS.copy)
    max_false_rejection: float = 0.05
    confidence: float = 0.95
    good_worth: int = 4

    def __post_init__(self) -> None:
        if not (
            self.shares
            and 0 < self.max_false_rejection < 1
            and 0.5 < self.confidence < 1
        ):
            raise ValueError(
                "rules need a share to judge, a rate between 0 and 1, and a confidence between 0.5 and 1"
            )


def apply_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    rules: QualityRuleSettings = QualityRuleSettings(),
) -> DataFrame:
    """Return the `compute_quality_metrics` columns, the failed rules (`rejected_by`) and `kept` for each input row.

    `labels` has doc_id and label columns, where 1 means good. `stratum` is a SQL expression over `docs`, and null is
    treated as its own stratum. A null or empty text has no words and fails the base rules. A ratio equal to its cutoff
    passes. Only the base rules apply to a stratum with too few good labels to certify a cutoff. Duplicate rows get the
    same result.
    """
    metrics = stage_as_parquet(compute_quality_metrics(docs, stratum, rules))
    return apply_cutoffs(metrics, calibrate_cutoffs(metrics, labels, rules), rules)


def compute_quality_metrics(
    docs: DataFrame,
    stratum: str = "lang",
    rules: QualityRuleSettings = QualityRuleSettings(),
) -> DataFrame:
    """Return doc_id, stratum, text_hash, `BASE_COUNT_COLUMNS`, n_lines, n_capitals and base_failed for each row.

    Words are split on ASCII whitespace, and blank lines are ignored. A line is a duplicate if it equals an earlier one.
    A word is repeated if it belongs to a trigram that occurs more than once.
    """

    def char_count_sql(char_class: str) -> str:
        return (
            f"bigint(length(regexp_replace(text, {literal(f'[^{char_class}]+')}, '')))"
        )

    texts = docs.selectExpr(
        "doc_id", f"string({stratum}) AS stratum", "coalesce(text, '') AS text"
    )
    tokenized = derive_columns_with_barrier(
        texts,
        words=f"regexp_extract_all(text, {_WORD_PATTERN}, 0)",
        lines=rf"filter(split(text, '\n'), line -> line RLIKE {_WORD_PATTERN})",
    )
    metrics = derive_columns_with_barrier(
        _with_repeated_word_count(tokenized),
        text_hash="xxhash64(text)",
        n_words="bigint(size(words))",
        word_chars="bigint(length(array_join(words, '')))",
        n_symbols=char_count_sql("#*$%&|<>"),
        n_dup_lines="bigint(size(lines) - size(array_distinct(lines)))",
        n_lines="bigint(size(lines))",
        n_capitals=char_count_sql(r"\p{Lu}"),
    ).drop("text", "words", "lines")
    too_repetitive = f"100 * n_repeat_words > {rules.max_repeat_percent:d} * n_words"
    return derive_columns(
        metrics, base_failed=f"n_words < {rules.min_words:d} OR {too_repetitive}"
    )


def calibrate_cutoffs(
    metrics: DataFrame,
    labels: DataFrame,
    rules: QualityRuleSettings = QualityRuleSettings(),
) -> DataFrame:
    """Return a materialized row for each stratum and `rule` that has a certified `cutoff` with positive gain.

    `metrics` is the materialized output of `compute_quality_metrics`. Each row also reports n_good, the maximum false
    rejections `allowed`, good_rejected and bad_rejected. Cutoffs are multiples of 0.001, and ties go to the highest.
    Labels are not sampled. Duplicate texts count as one trial, which is good if any of its labels is; null ids and
    labels are ignored.
    """
    doc_labels = (
        labels.filter("label IS NOT NULL")
        .groupBy("doc_id")
        .agg(*to_aliased_columns(is_good="max(int(label)) > 0"))
    )
    stack_args = ", ".join(
        f"{literal(rule)}, {_ratio_bin_sql(ratio_sql)}"
        for rule, ratio_sql in rules.shares.items()
    )
    metric_columns = metrics.drop("doc_id").columns
    trials = (
        metrics.filter("NOT base_failed")
        .join(doc_labels, "doc_id")
        .groupBy(metric_columns)
        .agg(*to_aliased_columns(is_good="max(is_good)"))
    )
    trials = trials.selectExpr(
        "stratum",
        "is_good",
        f"stack({len(rules.shares)}, {stack_args}) AS (rule, step)",
    )
    agg_exprs = to_aliased_columns(
        good="count_if(is_good)", bad="count_if(NOT is_good)"
    )
    with staging(metrics.sparkSession) as stage:
        histogram = stage(trials.groupBy("stratum", "rule", "step").agg(*agg_exprs))
        strata = histogram.groupBy(*to_aliased_columns(of="stratum")).agg(
            *to_aliased_columns(n_good=f"sum(good) div {len(rules.shares)}")
        )
        rate_per_rule = rules.max_false_rejection / len(rules.shares)
        alpha = (1 - rules.confidence) / (len(rules.shares) * max(strata.count(), 1))
        strata = stage(
            derive_columns(
                strata, allowed=max_rejections_sql("n_good", rate_per_rule, alpha)
            )
        )

        # These window partitions stay small: one row per histogram bin.
        descending_window = "OVER (PARTITION BY stratum, rule ORDER BY step DESC)"
        candidates = derive_columns(
            histogram,
            good_rejected=f"sum(good) {descending_window}",
            bad_rejected=f"sum(bad) {descending_window}",
        )
        certified = candidates.join(strata, F.expr("stratum <=> of")).filter(
            "step > 0 AND good_rejected <= allowed"
        )
        positive_gain = derive_columns(
            certified, gain=f"bad_rejected - {rules.good_worth:d} * good_rejected"
        ).filter("gain > 0")
        ranked = derive_columns(
            positive_gain,
            place="row_number() OVER (PARTITION BY stratum, rule ORDER BY gain DESC, step DESC)",
        )
        diagnostic_columns = ("n_good", "allowed", "good_rejected", "bad_rejected")
        best_cutoffs = ranked.filter("place = 1").selectExpr(
            "stratum",
            "rule",
            f"(step - 1) / {_CUTOFF_BINS} AS cutoff",
            *diagnostic_columns,
        )
        return stage_as_parquet(best_cutoffs)


def apply_cutoffs(
    metrics: DataFrame,
    cutoffs: DataFrame,
    rules: QualityRuleSettings = QualityRuleSettings(),
) -> DataFrame:
    """Add `rejected_by` and `kept` to quality metrics, using materialized cutoffs from this corpus or a similar one."""
    cutoff_map = (
        f"map_from_entries(collect_list(struct(rule, round(cutoff * {_CUTOFF_BINS}))))"
    )
    cutoffs_by_stratum = broadcast_if_small(
        cutoffs.groupBy(*to_aliased_columns(of="stratum")).agg(
            *to_aliased_columns(limits=cutoff_map)
        )
    )
    rejection_exprs = (
        f"if({_ratio_bin_sql(ratio_sql)} > try_element_at(limits, {literal(rule)}), {literal(rule)}, NULL)"
        for rule, ratio_sql in rules.shares.items()
    )
    return metrics.join(
        cutoffs_by_stratum, F.expr("stratum <=> of"), "left"
    ).selectExpr(
        *metrics.columns,
        f"array_compact(array({', '.join(rejection_exprs)})) AS rejected_by",
        "NOT base_failed AND size(rejected_by) = 0 AS kept",
    )


def max_rejections_sql(trials: str, rate: float, alpha: float) -> str:
    """Return SQL for the largest k with P(Binomial(trials, rate) <= k) <= alpha, or -1 if none. Requires alpha < 0.5.

    Up to that k, the Clopper-Pearson upper bound stays within `rate`. The tail is summed in log space to avoid
    underflow, in batches of a few thousand terms.
    """
    max_k = f"floor({trials} * {literal(rate)})"
    next_log_pmf = (
        f"sums.term + ln(({trials} - k) / (k + 1) * {literal(rate / (1 - rate))})"
    )
    log_cdf = "greatest(sums.tail, sums.term) + log1p(exp(-abs(sums.tail - sums.term)))"
    next_state = f"struct({next_log_pmf} AS term, {log_cdf} AS tail, if({log_cdf} <= ln({literal(alpha)}), k, sums.most) AS most)"
    initial_state = f"struct({trials} * log1p({literal(-rate)}) AS term, double('-inf') AS tail, -1L AS most)"
    k_values = f"sequence(part * {_TERMS_PER_BATCH}, least({max_k}, (part + 1) * {_TERMS_PER_BATCH} - 1))"
    batch_indices = f"sequence(0L, {max_k} div {_TERMS_PER_BATCH})"
    return f"aggregate({batch_indices}, {initial_state}, (so_far, part) -> aggregate({k_values}, so_far, (sums, k) -> {next_state})).most"


def _with_repeated_word_count(texts: DataFrame) -> DataFrame:
    """Add n_repeat_words. Equal trigrams are found by sorting, which scales to very long texts.

    All trigrams are first sorted as integers, with the hash in the high bits and the start position in the low bits.
    Only those that share a hash are then sorted as strings.
    """

    def adjacent_duplicate_indices_sql(
        array_column: str, equality_template: str
    ) -> str:
        equals_next = equality_template.format(
            f"get({array_column}, i)", f"get({array_column}, i + 1)"
        )
        match_indices = f"filter(sequence(0, size({array_column})), i -> {equals_next})"
        return (
            f"array_distinct(flatten(transform({match_indices}, i -> array(i, i + 1))))"
        )

    sort_key = "shiftleft(bigint(hash(words[i], words[i + 1], word)), 32) | i"
    candidate_starts = f"transform({adjacent_duplicate_indices_sql('keys', 'shiftright({} ^ {}, 32) = 0')}, i -> int(keys[i] & {2**32 - 1}))"
    trigram = "struct(concat_ws(' ', words[start], words[start + 1], words[start + 2]) AS run, start AS start)"
    repeated_positions = f"transform({adjacent_duplicate_indices_sql('runs', '{}.run = {}.run')}, i -> sequence(runs[i].start, runs[i].start + 2))"
    with_keys = derive_columns(
        texts,
        keys=f"sort_array(transform(slice(words, 3, size(words)), (word, i) -> {sort_key}))",
    )
    with_candidates = derive_columns(
        with_keys, runs=f"sort_array(transform({candidate_starts}, start -> {trigram}))"
    )
    return derive_columns(
        with_candidates,
        n_repeat_words=f"bigint(size(array_distinct(flatten({repeated_positions}))))",
    ).drop("keys", "runs")


def _ratio_bin_sql(ratio_sql: str) -> str:
    return f"least(greatest(ceil({_CUTOFF_BINS}D * ({ratio_sql}) - 1e-9), 0), {_CUTOFF_BINS})"

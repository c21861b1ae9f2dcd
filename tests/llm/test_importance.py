"""Tests for importance resampling against a naive string-based reference implementation."""

import math
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest

from hexleaf.llm import importance, queries
from hexleaf.llm.importance import ResamplingConfig
from tests.builders import collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    no_broadcasts,
    generate_text,
)


def split_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )


def hash_ngrams(text: str | None, config: ResamplingConfig) -> list[int]:
    words = split_words(text)
    lengths = range(1, config.longest_run + 1)
    ngrams = (
        words[start : start + length]
        for length in lengths
        for start in range(len(words) - length + 1)
    )
    return [crc32(" ".join(ngram).encode()) % config.buckets for ngram in ngrams]


def reference_selection(
    docs: list[tuple], target: list, config: ResamplingConfig = ResamplingConfig()
) -> Counter:
    source_counts = Counter(
        bucket for _, text in docs for bucket in hash_ngrams(text, config)
    )
    target_counts = Counter(
        bucket for text in target for bucket in hash_ngrams(text, config)
    )
    n_source = source_counts.total() + config.buckets
    n_target = target_counts.total() + config.buckets
    log_ratios = {
        bucket: math.floor(
            1000
            * math.log(
                (target_counts[bucket] + 1)
                * n_source
                / ((source_counts[bucket] + 1) * n_target)
            )
        )
        for bucket in source_counts
    }
    eligible, ineligible = [], []
    for doc_id, text in docs:
        buckets, score = hash_ngrams(text, config), None
        weight = sum(map(log_ratios.get, buckets)) // len(buckets) if buckets else 0
        if doc_id is not None:
            id_hash = int(
                sha256(f"{config.seed}:{doc_id}".encode()).hexdigest()[:8], 16
            )
            score = weight + math.floor(
                -1000 * math.log(-math.log((id_hash + 0.5) / 2**32))
            )
        is_eligible = doc_id is not None and len(split_words(text)) >= config.min_words
        (eligible if is_eligible else ineligible).append(
            (doc_id, len(buckets), weight, score)
        )
    eligible.sort(key=lambda row: (-row[3], row[0]))
    sample_size = config.percent * len(eligible) // 100
    return Counter(
        (*row, rank if rank <= sample_size else None)
        for rank, row in enumerate(eligible + ineligible, 1)
    )


def test_query_matches_brute_force(spark, larger_data_dir):
    docs = collect_tuples(
        queries.read(spark, larger_data_dir, "documents"), "doc_id", "text"
    )
    target = [
        text
        for (text,) in collect_tuples(
            queries.read(spark, larger_data_dir, "benchmark"), "text"
        )
    ]
    result_df = queries.benchmark_like_sample(spark, larger_data_dir)
    assert {dtype for _, dtype in result_df.dtypes} == {"bigint"}
    assert Counter(collect_tuples(result_df)) == reference_selection(docs, target)


@pytest.mark.parametrize("longest_run", [1, 2, 4])
def test_chained_checksums_match_ngram_hashes_for_any_chunk_size(
    monkeypatch, longest_run
):
    text = "Ab_c É é\x85x  9z`Z{ ,,, " + generate_text(1, 30) + " 東京\0end"
    config = ResamplingConfig(longest_run=longest_run)
    for chunk_bytes in (1, 7, 10_000):
        monkeypatch.setattr(importance, "_STRETCH_BYTES", chunk_bytes)
        counts, buckets = zip(*importance.iter_hashed_features(text.encode(), config))
        assert sum(counts) == len(split_words(text))
        assert sorted(np.concatenate(buckets)) == sorted(hash_ngrams(text, config))


@pytest.mark.parametrize("target", [[], [None, "", generate_text(2, 500)]])
def test_handles_edge_case_rows_duplicates_and_ties(spark, target):
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 100_000), *[generate_text(2, 25)] * 600]
    extra_rows = [(20, texts[20]), (20, texts[20]), (None, texts[20])]
    with no_broadcasts(spark):
        actual = collect_tuples(
            importance.resample(
                make_documents(spark, texts, *extra_rows), make_documents(spark, target)
            ).drop("n_words")
        )
    assert Counter(actual) == reference_selection(
        [*enumerate(texts), *extra_rows], target
    )
    sampled = {(doc_id, score) for doc_id, _, _, score, rank in actual if rank}
    assert len({score for _, score in sampled}) < len(sampled)


def test_oversamples_texts_similar_to_target_and_handles_empty_input(spark):
    target_syllables = "sch ung ein ter ich au"
    texts = [
        (
            generate_text(seed, 80, target_syllables)
            if seed % 4 == 0
            else generate_text(seed, 80)
        )
        for seed in range(400)
    ]
    target = make_documents(
        spark,
        [generate_text(seed, 400, target_syllables) for seed in range(1000, 1100)],
    )
    sampled_df = importance.resample(
        make_documents(spark, texts), target, ResamplingConfig(percent=10)
    ).filter("rank IS NOT NULL")
    assert (
        np.mean([doc_id % 4 == 0 for (doc_id,) in collect_tuples(sampled_df, "doc_id")])
        > 0.55
    )
    assert importance.resample(make_documents(spark, []), target).isEmpty()

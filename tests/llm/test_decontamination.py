"""Tests that spaced seeds find exactly the same overlaps as a brute-force comparison of all alignments."""

import random
import re
from contextlib import nullcontext
from itertools import combinations

import pytest

from hexleaf.llm import queries
from hexleaf.llm.decontamination import (
    SeedConfig,
    drop_contaminated,
    find_overlaps,
    flag_contaminated,
)
from tests.builders import make_df, collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    no_broadcasts,
    generate_text,
    replace_words,
    with_conflicting_columns,
)

BENCHMARK_ITEM = " ".join(f"q{i}" for i in range(13))


def make_benchmark(spark, texts, *extra_rows):
    return with_conflicting_columns(
        make_df(spark, "item_id bigint, text string", [*enumerate(texts), *extra_rows])
    )


def split_words(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.lower())


def find_overlapping_shifts(doc: list[str], item: list[str]) -> list[int]:
    width = min(len(item), 13)
    max_mismatches = (width >= 7) + (width == 13)

    def has_overlap(shift: int) -> bool:
        matches = [
            0 <= i + shift < len(doc) and doc[i + shift] == word
            for i, word in enumerate(item)
        ]
        return any(
            matches[start : start + width].count(False) <= max_mismatches
            for start in range(len(item) - width + 1)
        )

    return [shift for shift in range(-len(item), len(doc)) if has_overlap(shift)]


def test_tolerates_any_two_substitutions_but_not_three(spark):
    substitutions = [*combinations(range(13), 2), *combinations(range(13), 3)]
    docs = make_documents(
        spark,
        [
            f"before {replace_words(BENCHMARK_ITEM, *positions)} after"
            for positions in substitutions
        ],
    )
    assert collect_tuples(
        find_overlaps(docs, make_benchmark(spark, [BENCHMARK_ITEM])), "doc_id"
    ) == [(doc_id,) for doc_id in range(78)]


def test_overlaps_match_brute_force_without_broadcast_joins(spark):
    rng = random.Random(2)
    items = [generate_text(seed, 30, "a b") for seed in range(4)] + ["ha " * 15]
    excerpts = [
        " ".join(rng.choice(items).split()[rng.randint(0, 12) :]) for _ in range(60)
    ]
    excerpts = [replace_words(text, *rng.sample(range(30), 7)) for text in excerpts]
    texts = [
        f"{generate_text(seed, seed % 9, 'a b')} {text}"
        for seed, text in enumerate(excerpts)
    ]
    expected = [
        (doc_id, item_id, shift)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        for shift in find_overlapping_shifts(split_words(text), split_words(item))
    ]
    with no_broadcasts(spark):
        overlaps = find_overlaps(
            make_documents(spark, texts), make_benchmark(spark, items)
        )
    assert (
        collect_tuples(
            overlaps.selectExpr("doc_id", "item_id", "doc_start - item_start")
        )
        == expected
    )
    assert 10 < len({doc_id for doc_id, _, _ in expected}) < 55


def test_locates_overlap_ignoring_case_and_punctuation(spark):
    item = " ".join(f"q{i}" for i in range(30))
    excerpt = ",\n".join(replace_words(item, 12).upper().split()[5:25])
    overlaps = find_overlaps(
        make_documents(spark, [f"One, two -- three: {excerpt}! The end"]),
        make_benchmark(spark, [item]),
    )
    assert collect_tuples(overlaps) == [(0, 0, 3, 5, 20, 1)]


def test_detects_short_items_and_does_not_flag_edge_case_texts(spark):
    short_item = "s1 s2 s3 s4 s5 s6 s7 s8 s9"
    cjk_item = "一二三四五六七八九十百千万円"
    items = make_benchmark(
        spark,
        [
            BENCHMARK_ITEM,
            BENCHMARK_ITEM,
            short_item,
            "just these four words",
            None,
            "",
            cjk_item,
        ],
        (0, BENCHMARK_ITEM),
    )
    long_text = f"{generate_text(1, 60_000)} {BENCHMARK_ITEM}"
    texts = [
        BENCHMARK_ITEM,
        f"x {short_item}",
        replace_words(short_item, 8),
        "just these four words",
        f"約{cjk_item}です",
        long_text,
    ]
    docs = make_documents(
        spark, texts + EDGE_CASE_TEXTS, (0, BENCHMARK_ITEM), (None, BENCHMARK_ITEM)
    )
    flags = collect_tuples(flag_contaminated(docs, items))
    full_match = (True, 2, 0, 13)
    flagged = [row for row in flags if row[1]]
    short_matches = [(1, True, 1, 2, 9), (2, True, 1, 2, 8), (3, True, 1, 3, 4)]
    assert flagged == [
        (0, *full_match),
        (0, *full_match),
        *short_matches,
        (4, True, 1, 6, 14),
        (5, *full_match),
    ]
    assert {row[1:] for row in flags if not row[1]} == {(False, 0, None, 0)} and len(
        flags
    ) == docs.count()
    clean_df = drop_contaminated(docs.select(docs.columns[::-1]), items, min_words=9)
    assert clean_df.columns == docs.columns[::-1] and clean_df.count() == len(flags) - 5


def test_overlaps_match_brute_force_for_all_item_lengths(spark):
    items = [generate_text(length, length, "a b c") for length in range(1, 15)]
    variants = (
        replace_words(item, i, j)
        for item in items
        for i in range(-1, 14, 2)
        for j in (-1, 4)
    )
    texts = [f"x {variant}" for variant in variants]
    expected = [
        (doc_id, item_id, shift)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        for shift in find_overlapping_shifts(split_words(text), split_words(item))
    ]
    overlaps = find_overlaps(make_documents(spark, texts), make_benchmark(spark, items))
    assert (
        collect_tuples(
            overlaps.selectExpr("doc_id", "item_id", "doc_start - item_start")
        )
        == expected
    )


@pytest.mark.parametrize(
    ("plans", "length"), [(nullcontext, 500_000), (no_broadcasts, 50_000)]
)
def test_long_text_of_one_repeated_word_overlaps_at_every_offset(spark, plans, length):
    with plans(spark):
        docs = make_df(spark, "doc_id bigint, text string", [(1, "0 " * length)])
        assert (
            find_overlaps(docs, make_benchmark(spark, ["0 " * 15])).count()
            == length - 14 + 2 * 4
        )


def test_empty_tables_have_no_overlaps(spark):
    assert (
        drop_contaminated(
            make_documents(spark, [BENCHMARK_ITEM]), make_benchmark(spark, [])
        ).count()
        == 1
    )
    assert flag_contaminated(
        make_documents(spark, []), make_benchmark(spark, [BENCHMARK_ITEM])
    ).isEmpty()


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="would miss"):
        SeedConfig(masks=("1111111",))


def test_query_flags_documents_containing_benchmark_items(spark, larger_data_dir):
    items = [
        " ".join(split_words(text))
        for (text,) in collect_tuples(
            queries.read(spark, larger_data_dir, "benchmark"), "text"
        )
    ]
    docs = collect_tuples(
        queries.read(spark, larger_data_dir, "documents"), "doc_id", "text"
    )
    expected = [
        (doc_id, any(map(" ".join(split_words(text)).__contains__, items)))
        for doc_id, text in docs
    ]
    assert (
        collect_tuples(
            queries.benchmark_contamination(spark, larger_data_dir),
            "doc_id",
            "contaminated",
        )
        == expected
    )
    assert any(is_contaminated for _, is_contaminated in expected)

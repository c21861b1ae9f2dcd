"""Tests for near-duplicate clustering against a brute-force all-pairs comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from hexleaf.llm import near_duplicates, queries
from hexleaf.llm.minhash import (
    SimilarityConfig,
    compute_fine_signatures,
    compute_sketches,
)
from hexleaf.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from tests.builders import collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    no_broadcasts,
    generate_text,
    replace_words,
)

COLUMNS = ("doc_id", "n_shingles", "component_id", "kept")


def get_shingles(text: str | None) -> set:
    words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def reference_components(
    texts: dict[int, str | None], threshold_percent: int
) -> list[tuple]:
    shingles = {doc_id: get_shingles(text) for doc_id, text in texts.items()}
    components = {doc_id: {doc_id} for doc_id in texts}
    for a, b in combinations(texts, 2):
        n_shared = len(shingles[a] & shingles[b])
        if n_shared and 100 * n_shared >= threshold_percent * len(
            shingles[a] | shingles[b]
        ):
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return [
        (
            doc_id,
            len(shingles[doc_id]),
            min(components[doc_id]),
            doc_id == min(components[doc_id]),
        )
        for doc_id in sorted(texts)
    ]


def make_overlapping_texts() -> list[str]:
    """Generate copies with varying edit counts, a chain of sliding windows, and texts dominated by a shared passage."""
    rng = random.Random(1)
    base_text = generate_text(1, 150)
    words = generate_text(2, 420).split()
    passage = generate_text(3, 100)
    texts = [
        replace_words(
            base_text, *rng.sample(range(150), rng.randint(0, 5)), mark=rng.choice("ab")
        )
        for _ in range(120)
    ]
    texts += [replace_words(text, 149, mark="z") for text in texts[:40]]
    texts += [
        " ".join(words[start : start + 100])
        for start in range(0, 320, 7)
        if start != 154
    ]
    texts += [f"{passage} {generate_text(seed, seed % 30)}" for seed in range(100, 170)]
    rng.shuffle(texts)
    return texts


def make_templated_texts(count: int, slots: int, values: int) -> list[str]:
    """Generate pages from one template, filling slots from small value pools so that no page has a unique shingle."""
    rng = random.Random(2)
    segments = [generate_text(slot + 20, 9) for slot in range(slots)]
    return [
        " ".join(f"{segment} value{rng.randrange(values)}" for segment in segments)
        for _ in range(count)
    ]


def spy_on_row_counts(monkeypatch, func_name: str) -> list[int]:
    """Patch a `near_duplicates` function and return a list that records the output row count of each call."""

    def spy(*args):
        counts.append((df := original_func(*args)).count())
        return df

    counts = []
    original_func = getattr(near_duplicates, func_name)
    monkeypatch.setattr(near_duplicates, func_name, spy)
    return counts


@pytest.mark.parametrize(("percent", "block_documents"), [(85, 512), (80, 7), (85, 1)])
def test_clusters_match_brute_force(spark, percent, block_documents):
    texts = make_overlapping_texts()
    clusters = cluster_near_duplicates(
        make_documents(spark, texts), SimilarityConfig(percent), block_documents
    )
    assert collect_tuples(clusters, *COLUMNS) == reference_components(
        dict(enumerate(texts)), percent
    )


def test_clusters_match_brute_force_without_broadcast_joins_when_edges_span_tasks(
    spark, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "_LINKS_PER_TASK", 20)
    texts = make_overlapping_texts()
    with no_broadcasts(spark):
        actual = collect_tuples(
            cluster_near_duplicates(
                make_documents(spark, texts), SimilarityConfig(85), 16
            ),
            *COLUMNS,
        )
    assert actual == reference_components(dict(enumerate(texts)), 85)


def test_avoids_pairwise_comparison_for_large_near_duplicate_and_template_groups(
    spark, monkeypatch
):
    tile_row_counts = spy_on_row_counts(monkeypatch, "_tiles")
    original = generate_text(6, 200)
    template = generate_text(7, 100)
    texts = [
        original,
        *(replace_words(original, i % 200, mark=f"edit{i}") for i in range(1500)),
    ]
    texts += [
        f"{template} page{i} {generate_text(i + 10, 12 + i % 9)}" for i in range(1500)
    ]
    actual = collect_tuples(
        cluster_near_duplicates(make_documents(spark, texts), SimilarityConfig(85), 32),
        "doc_id",
        "component_id",
    )
    assert actual == [
        (doc_id, 0 if doc_id <= 1500 else doc_id) for doc_id in range(len(texts))
    ]
    assert tile_row_counts[0] < len(texts)


@pytest.mark.parametrize(("block_documents", "most_visits"), [(512, 1), (16, 8)])
def test_fetches_shingle_sets_only_for_similar_pairs_of_templated_texts(
    spark, monkeypatch, block_documents, most_visits
):
    tile_row_counts = spy_on_row_counts(monkeypatch, "_tiles")
    retained_row_counts = spy_on_row_counts(monkeypatch, "_retained")
    texts = make_templated_texts(1000, slots=10, values=4)
    actual = collect_tuples(
        cluster_near_duplicates(
            make_documents(spark, texts), SimilarityConfig(85), block_documents
        ),
        *COLUMNS,
    )
    assert actual == reference_components(dict(enumerate(texts)), 85)
    assert (
        0
        < sum(not is_kept for *_, is_kept in actual)
        < retained_row_counts[0]
        < 2 * len(texts)
    )
    assert tile_row_counts[0] <= most_visits * len(texts)


def test_threshold_is_inclusive_and_edge_case_texts_have_well_defined_shingles(spark):
    words = [f"w{i}" for i in range(104)]
    boundary_texts = [" ".join(words), " ".join(words[:89]), " ".join(words[16:])]
    short_texts = ["A  b\vC", "a b c", "a b c d", "É", "é", "a b c", "x x x x x x x x"]
    texts = [
        *boundary_texts,
        *short_texts,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        generate_text(4, 80_000),
        generate_text(4, 79_000),
    ]
    docs = make_documents(spark, texts, (0, texts[0]), (None, "x"))
    actual = collect_tuples(
        cluster_near_duplicates(docs, SimilarityConfig(85)), *COLUMNS
    )
    assert actual == reference_components(dict(enumerate(texts)), 85)
    assert actual[:3] == [(0, 100, 0, True), (1, 85, 0, False), (2, 84, 2, True)]


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = generate_text(5, 200)
    docs = make_documents(
        spark,
        [text, replace_words(text, 50), "other", None, None],
        (0, text),
        (None, text),
    )
    deduplicated_df = drop_near_duplicates(docs.select(docs.columns[::-1]))
    assert deduplicated_df.columns == docs.columns[::-1]
    assert collect_tuples(deduplicated_df, "doc_id") == [
        (0,),
        (2,),
        (3,),
        (4,),
        (None,),
    ]
    assert drop_near_duplicates(make_documents(spark, [])).isEmpty()


def test_minhash_collisions_are_binomial_in_jaccard_similarity():
    texts = [
        " ".join(f"{pair}-{word + shift}" for word in range(94))
        for pair in range(2000)
        for shift in (0, 10)
    ]
    signatures = np.array(
        compute_sketches(pa.array(texts), SimilarityConfig())[2].to_pylist()
    )
    collisions = (signatures[::2] == signatures[1::2]).sum(axis=1)
    assert collisions.mean() == pytest.approx(64 * 0.8, abs=0.3)
    assert collisions.var() == pytest.approx(64 * 0.8 * 0.2, rel=0.12)
    assert 32 < SimilarityConfig().min_collisions <= collisions.min()
    with pytest.raises(ValueError, match="too few"):
        assert SimilarityConfig(percent=10, coordinates=8).min_collisions


@pytest.mark.parametrize(("words", "shift"), [(13, 1), (94, 10), (364, 40)])
def test_fine_signature_hamming_distance_is_binomial_in_half_jaccard_distance(
    words, shift
):
    texts = [
        " ".join(f"{pair}-{word + offset}" for word in range(words))
        for pair in range(1000)
        for offset in (0, shift)
    ]
    shingle_sets = compute_sketches(
        pa.array(texts), SimilarityConfig(), with_sets=True
    )[3]
    signatures = np.array(compute_fine_signatures(shingle_sets).to_pylist()).view(
        np.uint64
    )
    hamming_distances = np.bitwise_count(signatures[::2] ^ signatures[1::2]).sum(axis=1)
    assert hamming_distances.mean() == pytest.approx(2048 * 0.1, abs=1.5)
    assert hamming_distances.var() == pytest.approx(2048 * 0.1 * 0.9, rel=0.15)
    assert (
        hamming_distances.max() <= SimilarityConfig().max_differing_bits < 2048 * 0.14
    )
    assert SimilarityConfig(percent=100).max_differing_bits == 0


def test_query_matches_brute_force(spark, larger_data_dir):
    texts = dict(
        collect_tuples(
            queries.read(spark, larger_data_dir, "documents"), "doc_id", "text"
        )
    )
    assert collect_tuples(
        queries.near_duplicate_classes(spark, larger_data_dir)
    ) == reference_components(texts, 85)

"""Tests for the cutting stock solver against known optima, and for sequence packing against reference token ids."""

import os
import random
import zlib
from collections import defaultdict
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from hexleaf.llm import cutting_stock, packing, queries, tokens
from hexleaf.llm.batches import to_list_array
from tests.builders import make_df, collect_dicts, collect_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, generate_text


def get_tokenizer_path(filename: str = queries.TOKENIZER_FILENAME) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def reference_token_ids(
    texts: list[str | None], filename: str = queries.TOKENIZER_FILENAME
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(get_tokenizer_path(filename))
    tokenizer.encode_special_tokens = True
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def get_sequence_lengths(chunks: list[dict], capacity: int) -> list[int]:
    """Return each sequence's length, asserting that sequence ids and offsets have no gaps and capacity is respected."""
    lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk["offset"]):
        assert chunk["offset"] == lengths[chunk["sequence_id"]]
        lengths[chunk["sequence_id"]] += chunk["length"]
    assert (
        sorted(lengths) == list(range(len(lengths)))
        and max(lengths.values()) <= capacity
    )
    return list(lengths.values())


def test_knapsack_finds_highest_value_pattern_containing_each_size():
    sizes = np.array([2, 3, 5, 7])
    prices = np.array([0.1, -0.2, 0.34, 0.45])
    patterns = np.array(
        [pattern for pattern in product(range(9), repeat=4) if sizes @ pattern <= 16]
    )
    actual = cutting_stock.find_best_patterns(sizes, prices, 16)
    assert actual @ prices == pytest.approx(
        [(patterns[patterns[:, i] > 0] @ prices).max() for i in range(4)]
    )
    assert (actual @ sizes <= 16).all() and actual.diagonal().all()


def test_solver_packs_perfectly_where_first_fit_decreasing_needs_two_ninths_more_bins():
    sizes = np.array([23, 26, 27, 51])
    demands = np.array([12, 6, 6, 6]) * 10**9
    plan = cutting_stock.solve_cutting_stock(sizes, demands, 100)
    assert sorted((pattern.tolist(), bins) for pattern, bins in plan) == [
        ([1, 1, 0, 1], 6e9),
        ([2, 0, 2, 0], 3e9),
    ]


@pytest.mark.parametrize("pieces", [1, 300, 200_000])
def test_plan_meets_demand_exactly_with_low_waste(pieces):
    lengths = (
        np.random.default_rng(pieces).lognormal(4, 1, pieces).astype(int) % 512 + 1
    )
    sizes, demands = np.unique(lengths, return_counts=True)
    plan = cutting_stock.solve_cutting_stock(sizes, demands, 512)
    assert sum(pattern * bins for pattern, bins in plan).tolist() == demands.tolist()
    assert all(0 < pattern @ sizes <= 512 and bins > 0 for pattern, bins in plan)
    assert sum(bins for _, bins in plan) <= 1.001 * lengths.sum() / 512 + 2


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILENAME, "byte_bpe_50k.json"])
def test_encoding_distinct_words_matches_full_text_tokenization(name):
    rng = random.Random(0)
    fragments = [
        *map(chr, range(0x250)),
        *"ΣσςİẞǅÅ東🙂́ 　",
        *[" ", "the", "The", ".", "'s", "é"] * 60,
    ]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(1500)] + [
        "a <|endoftext|> b"
    ]
    encode = tokens.build_encoder(Path(get_tokenizer_path(name)).read_text())
    for batch in (texts, [""], ["plain"], ["42"]):
        assert to_list_array(
            *encode(pa.array(batch))
        ).to_pylist() == reference_token_ids(batch, name)


@pytest.mark.parametrize(("capacity", "size_classes"), [(64, 512), (101, 16)])
def test_token_ids_round_trip_through_assembled_sequences(
    spark, capacity, size_classes
):
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * (capacity - 1),
        "a " * capacity,
        *(generate_text(seed, seed) for seed in range(60)),
    ]
    chunks = tokens.tokenize_and_chunk(
        make_documents(spark, texts), get_tokenizer_path(), 2, capacity
    )
    packed = packing.pack_chunks(chunks, capacity, size_classes)
    assembled = collect_dicts(
        packing.assemble_sequences(packed, capacity, padding_id=70_000)
    )
    sequences = {
        row["sequence_id"]: np.frombuffer(row["ids"], "<u4").tolist()
        for row in assembled
    }
    restored_ids = defaultdict(list)
    for doc_id, _, sequence_id, offset, length in collect_tuples(
        packed, "doc_id", "start", "sequence_id", "offset", "length"
    ):
        restored_ids[doc_id] += sequences[sequence_id][offset : offset + length]
    assert list(restored_ids.values()) == [
        ids + [2] for ids in reference_token_ids(texts)
    ]
    padding_count = sum(ids.count(70_000) for ids in sequences.values())
    assert padding_count == capacity * len(sequences) - sum(
        get_sequence_lengths(collect_dicts(packed), capacity)
    )


def test_packing_handles_duplicate_chunks_null_ids_and_conflicting_columns(spark):
    rows = [(None, 0, 3, "extra", "extra")] * 200 + [(1, 0, 4, "extra", "extra")] * 100
    chunks = make_df(
        spark,
        "doc_id bigint, start bigint, length bigint, rank string, size_class string",
        rows,
    )
    packed = collect_dicts(packing.pack_chunks(chunks, 10))
    assert get_sequence_lengths(packed, 10) == [10] * 100 and {
        row["rank"] for row in packed
    } == {"extra"}
    assert queries.pack_documents(make_documents(spark, [])).isEmpty()
    with pytest.raises(Exception, match="1 to 3 tokens"):
        packing.pack_chunks(chunks, 3)


def test_packed_pieces_covers_every_token_once_with_low_padding(spark, larger_data_dir):
    texts = dict(
        collect_tuples(
            queries.read(spark, larger_data_dir, "documents"), "doc_id", "text"
        )
    )
    expected = [
        (doc_id, start, len(chunk), zlib.crc32(np.array(chunk, "<u4")), len(ids) + 1)
        for doc_id, ids in zip(texts, reference_token_ids(list(texts.values())))
        for start in range(0, len(ids) + 1, 4096)
        for chunk in [[*ids, 2][start : start + 4096]]
    ]
    chunks = queries.packed_pieces(spark, larger_data_dir)
    assert (
        collect_tuples(chunks, "doc_id", "start", "length", "ids_crc32", "doc_tokens")
        == expected
    )
    assert np.mean(get_sequence_lengths(collect_dicts(chunks), 4096)) > 0.985 * 4096

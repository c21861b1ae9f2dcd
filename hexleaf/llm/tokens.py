"""Tokenize text into token IDs, stored as little-endian uint32 values in a binary column."""

import re
import string
from collections.abc import Callable, Iterable, Iterator
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from hexleaf.functions.arrays import concat_ranges
from hexleaf.llm.batches import lengths_to_offsets, map_slices, tokenize_whitespace

TOKEN_ID_BYTES = 4
CHUNK_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
)

# Larger slices contain more repeated words, which makes word-level deduplication more effective.
_SLICE_BYTES = 7 * 2**20
_TEXTS_PER_BATCH = 256
_WORDS_PER_BATCH = 2**16
# A plain word is Latin-1 letters plus optional trailing punctuation, except the apostrophe, which starts its own token.
_LETTERS = "".join(
    letter
    for letter in map(chr, (*range(128), *range(ord("À"), 256)))
    if letter.isalpha()
)
_PUNCTUATION = string.punctuation.replace("'", "")
_PLAIN_WORD_PATTERN = f"^[{_LETTERS}]+[{re.escape(_PUNCTUATION)}]*$"
_PROBE_TEXT = f"The  quick,\tbrown\nFOX'S Größe: École?! 1234 (naïve) así 東京 x+y=z;\r\n {_LETTERS}{_PUNCTUATION} "

# The concatenated token IDs of a batch of texts, and the offsets that delimit each text.
_EncodedBatch = tuple[np.ndarray, np.ndarray]


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_path: str, eos_id: int, max_length: int
) -> DataFrame:
    """Tokenize each row, append `eos_id`, and split into `CHUNK_SCHEMA` rows of at most `max_length` tokens.

    `tokenizer_path` points to a `tokenizers` library file, which only the driver needs to read. Special token strings
    are encoded as ordinary text. A null or empty text yields only the EOS token. Duplicate rows and rows with a null
    `doc_id` are chunked like any other.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")

    def chunk_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = None
        for batch in batches:
            encode = encode or build_encoder(tokenizer_json)
            ids, offsets = encode(batch["text"])
            ids = np.insert(ids, offsets[1:], eos_id)
            token_counts = np.diff(offsets) + 1
            chunk_counts = -(-token_counts // max_length)
            doc_indices = np.repeat(np.arange(len(token_counts)), chunk_counts)
            starts = (
                concat_ranges(np.zeros_like(chunk_counts), chunk_counts) * max_length
            )
            lengths = np.minimum(token_counts[doc_indices] - starts, max_length)
            buffers = [
                None,
                pa.py_buffer(
                    lengths_to_offsets(lengths * TOKEN_ID_BYTES).astype(np.int32)
                ),
                pa.py_buffer(ids),
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "start": starts,
                    "length": lengths,
                    "doc_tokens": token_counts[doc_indices],
                    "ids": pa.Array.from_buffers(pa.binary(), len(lengths), buffers),
                }
            )

    return map_slices(
        docs.selectExpr("bigint(doc_id) AS doc_id", "text"),
        chunk_batches,
        CHUNK_SCHEMA,
        _SLICE_BYTES,
    )


def build_encoder(tokenizer_json: str) -> Callable[[pa.Array], _EncodedBatch]:
    """Return a function that encodes an array of texts.

    A tokenizer that uses an end-of-word suffix and ignores case and whitespace encodes words independently of context.
    In that case each distinct word is encoded once, which is many times faster. Other tokenizers encode full texts.
    """
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if getattr(tokenizer.model, "end_of_word_suffix", None) and tokenizer.pre_tokenizer:
        word_encoder = _WordEncoder(tokenizer)
        probe = pa.array([_PROBE_TEXT])
        if np.array_equal(
            word_encoder(probe)[0], _encode_full_texts(tokenizer, probe)[0]
        ):
            return word_encoder
    return lambda texts: _encode_full_texts(tokenizer, texts)


class _WordEncoder:
    """Encode each distinct word once. Most are plain words, which bypass normalization and pre-tokenization."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        self._model_alone = Tokenizer(tokenizer.model)
        suffix = tokenizer.model.end_of_word_suffix
        vocabulary = tokenizer.get_vocab()
        self._ends_word = np.full(max(vocabulary.values()) + 1, False)
        self._ends_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.endswith(suffix)
            ]
        ] = True
        pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
        self._spellings = {
            ord(letter): "".join(part for part, _ in pre_tokenize(letter))
            for letter in _LETTERS
        }

    def __call__(self, texts: pa.Array) -> _EncodedBatch:
        words = tokenize_whitespace(texts)
        is_plain = pc.match_substring_regex(
            words.vocabulary, _PLAIN_WORD_PATTERN
        ).to_numpy(zero_copy_only=False)
        letters = pc.if_else(
            is_plain, pc.utf8_lower(pc.ascii_rtrim(words.vocabulary, _PUNCTUATION)), ""
        )
        remainder = pc.if_else(
            is_plain, pc.utf8_ltrim(words.vocabulary, _LETTERS), words.vocabulary
        )
        letters = letters.dictionary_encode()
        remainder = remainder.dictionary_encode()
        letter_ids, letter_offsets = self._encode_letters(letters.dictionary)
        remainder_ids, remainder_offsets = _encode_full_texts(
            self._tokenizer, remainder.dictionary
        )
        encoded_parts = np.append(letter_ids, remainder_ids), np.append(
            letter_offsets[:-1], len(letter_ids) + remainder_offsets
        )
        part_indices = np.column_stack(
            [
                letters.indices.to_numpy(),
                len(letters.dictionary) + remainder.indices.to_numpy(),
            ]
        )
        ids, offsets = _gather_encoded(encoded_parts, part_indices.ravel())
        ids, offsets = _gather_encoded((ids, offsets[::2]), words.ids)
        return ids, offsets[words.bounds]

    def _encode_letters(self, words: pa.Array) -> _EncodedBatch:
        pretokenized = (
            " ".join(words.to_numpy(zero_copy_only=False))
            .translate(self._spellings)
            .split()
        )
        id_batches = (
            self._model_alone.encode_batch_fast([batch], True)[0].ids
            for batch in batched(pretokenized, 128)
        )
        ids = np.fromiter(chain.from_iterable(id_batches), "<u4")
        word_offsets = np.append(0, np.flatnonzero(self._ends_word[ids]) + 1)
        return ids, word_offsets.take(
            lengths_to_offsets(pc.binary_length(words).to_numpy() > 0), mode="clip"
        )


def _encode_full_texts(tokenizer: Tokenizer, texts: pa.Array) -> _EncodedBatch:
    batches = batched(texts.to_pylist(), _TEXTS_PER_BATCH)
    encoded = [
        encoding.ids
        for batch in batches
        for encoding in tokenizer.encode_batch_fast(batch, add_special_tokens=False)
    ]
    return np.fromiter(chain.from_iterable(encoded), "<u4"), lengths_to_offsets(
        [len(ids) for ids in encoded]
    )


def _gather_encoded(encoded: _EncodedBatch, indices: np.ndarray) -> _EncodedBatch:
    """Gather the encoded strings at `indices`, in batches to keep the intermediate index arrays small."""
    ids, offsets = encoded
    lengths = np.diff(offsets)
    batches = np.array_split(indices, len(indices) // _WORDS_PER_BATCH + 1)
    return np.concatenate(
        [ids[concat_ranges(offsets[batch], lengths[batch])] for batch in batches]
    ), lengths_to_offsets(lengths[indices])
